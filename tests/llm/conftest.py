import os
from pathlib import Path

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests.llm.corpus import (
    BENCHMARK,
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    PAGES,
    QUESTION,
    edge_case_documents,
)
from tests.support import read_parquet, write_parquet


def _write_corpus(
    output_dir: Path, docs: list[dict], benchmark_items: list[dict]
) -> str:
    pages = [
        {"page_id": d["doc_id"], "url": d["source"], "html": d["text"]} for d in docs
    ]
    extra_fields = [StructField(name, StringType()) for name in CONFLICTING_COLUMNS]
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("pages", pages, PAGES)):
        records = [dict.fromkeys(CONFLICTING_COLUMNS, "extra") | row for row in rows]
        write_parquet(
            output_dir / f"{name}.parquet",
            records,
            StructType([*schema, *extra_fields]),
        )
    write_parquet(output_dir / "benchmark.parquet", benchmark_items, BENCHMARK)
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a corpus of edge-case documents and pages with extra, possibly conflicting columns."""
    texts = [QUESTION, QUESTION, None, "", "too short"]
    items = [{"item_id": n, "text": text} for n, text in enumerate(texts)]
    return _write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), edge_case_documents(), items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_rows(corpus_dir: str) -> list[dict]:
    """Return the document rows in `corpus_dir`."""
    return read_parquet(corpus_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
