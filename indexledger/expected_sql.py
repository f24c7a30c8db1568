"""Reference DuckDB SQL for validating query results against a second engine.

Each statement is stored in the `sql` directory of its query's package and reads the input tables
by name. The statements favour obvious correctness over performance, and no job runs them.
"""

from importlib.resources import files

_PACKAGES = ("operators", "plans", "streaming", "audits", "analytics")


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions, such as `history` and `refined`, to a statement."""
    shared_sql = (
        files("indexledger").joinpath("shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"


def expected_statements() -> dict[str, str]:
    """Map each query name to its reference SQL, including the shared views."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in sorted(
            files("indexledger").joinpath(package, "sql").iterdir(), key=str
        )
    }
