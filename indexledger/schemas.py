"""The declared schemas of every input and stored dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input or table does not match the expected schema."""


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


PAGES = build_schema(
    page_id=LONG,
    index_code=TEXT,
    session_date=DATE,
    view_name=TEXT,
    page_no=INT,
    stored_at=TIME,
    html=TEXT,
)

_CELL_ORIGIN = build_schema(
    page_id=LONG,
    row_no=INT,
    index_code=TEXT,
    session_date=DATE,
    page_no=INT,
    stored_at=TIME,
)
TICKER_CELLS = build_schema(
    *_CELL_ORIGIN,
    ticker=TEXT,
    company=TEXT,
    share_class=TEXT,
    quantity_text=TEXT,
    weight_text=TEXT,
)
SECTOR_CELLS = build_schema(
    *_CELL_ORIGIN, sector=TEXT, ticker=TEXT, weight_text=TEXT, cum_weight_text=TEXT
)

# Snapshot rows as collectors upload them, with their source file and a day-first date string.
UPLOADED_ROWS = build_schema(
    object_key=TEXT,
    index_code=TEXT,
    landed_at=TIME,
    ticker=TEXT,
    company=TEXT,
    share_class=TEXT,
    quantity=LONG,
    weight_pct=DOUBLE,
    date_text=TEXT,
    sector=TEXT,
    sector_weight_pct=DOUBLE,
    sector_cum_weight_pct=DOUBLE,
)

UPLOAD_EVENTS = build_schema(
    event_id=LONG, event_time=TIME, event_name=TEXT, object_key=TEXT, size_bytes=LONG
)

# Snapshot rows as this library stores them, with a typed date.
SNAPSHOTS = build_schema(
    index_code=TEXT,
    session_date=DATE,
    ticker=TEXT,
    company=TEXT,
    share_class=TEXT,
    quantity=LONG,
    weight_pct=DOUBLE,
    sector=TEXT,
    sector_weight_pct=DOUBLE,
    sector_cum_weight_pct=DOUBLE,
)

REFINED = build_schema(
    session_date=DATE,
    company=TEXT,
    sector=TEXT,
    total_quantity=LONG,
    previous_quantity=LONG,
    quantity_change=LONG,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are not parsed as SQL syntax."""
    return "`" + name.replace("`", "``") + "`"


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a `SchemaError` listing any expected columns that are missing or of the wrong type."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = [
        (
            f"{field.name!r} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name!r} is missing"
        )
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{source}: " + "; ".join(errors))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    missing = {name: lit(None) for name in schema.names if name not in df.columns}
    return df.withColumns(missing).selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) {quoted(f.name)}"
            for f in schema
        )
    )
