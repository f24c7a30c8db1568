"""Streaming state stored as date-partitioned Parquet instead of in Spark's state store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from indexledger import schemas
from indexledger.session import persisted
from indexledger.sources.partitioned import PartitionedDataset


class Journal(PartitionedDataset):
    """A log of micro-batch rows, partitioned by session date and batch ID.

    Rows can arrive arbitrarily late, so state never expires. Storing it here avoids any processing
    cost for a date until another batch contains rows for it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        journal_schema = schemas.build_schema(*schema, batch_id=schemas.LONG)
        super().__init__(spark, root, journal_schema, ["session_date", "batch_id"])

    def record(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's rows and return their dates. A replay overwrites the same partitions."""
        with persisted(df):
            counts = self.count_partitions(df)
            self.replace_partitions(df.withColumn("batch_id", lit(batch_id)), counts)
        return list(counts)
