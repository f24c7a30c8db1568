"""Standalone snapshot files that still use the source pages' header labels as column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from indexledger import schemas
from indexledger.sources.checked_files import read_checked

# Maps each snapshot column name to the label that collectors write.
FILE_LABELS = {
    "ticker": "Código",
    "company": "Ação",
    "share_class": "Tipo",
    "quantity": "Qtde. Teórica",
    "weight_pct": "Part. (%)",
    "date_text": "Data",
    "sector": "Setor",
    "sector_weight_pct": "Setor - Part. (%)",
    "sector_cum_weight_pct": "Setor - Part. (%)Acum.",
}


def labelled_schema(labels: Mapping[str, str]) -> StructType:
    """Build a file schema from a mapping of snapshot column names to file labels."""
    types = {
        label: schemas.UPLOADED_ROWS[name].dataType for name, label in labels.items()
    }
    return schemas.build_schema(**types)


def read_loose_files(
    spark: SparkSession, root: str, index_code: str | None = None
) -> DataFrame:
    """Recursively read the files under `root` and rename their columns to the snapshot names.

    Pass `index_code` for files from a single-index collector, which omit that column.
    Raises a `SchemaError` if any file is missing an expected column.
    """
    labels = FILE_LABELS if index_code else {"index_code": "index_code", **FILE_LABELS}
    df = read_checked(spark, labelled_schema(labels), root).toDF(*labels)
    return df.select(lit(index_code).alias("index_code"), "*") if index_code else df


def with_file_labels(df: DataFrame) -> DataFrame:
    """Rename snapshot columns to the collectors' labels, for consumers that still expect them."""
    return df.withColumnsRenamed(FILE_LABELS)
