"""The collection job: write the latest page snapshots, stamped with the collection date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indexledger.functions.dates import date_as_text, format_session_date
from indexledger.operators import views
from indexledger.operators.calendar import latest_snapshots, stamp_session
from indexledger.plans.ingest import check_numbers
from indexledger.session import persisted
from indexledger.sources.loose_files import FILE_LABELS, with_file_labels
from indexledger.sources.pages import page_body_rows, small_page_batches


def deliver_collection(
    pages: DataFrame,
    root: str,
    collection_date: date | None = None,
    strict: bool = False,
) -> str:
    """Write each index's latest pages to one labelled dataset under `root`, and return its name.

    Both the rows and the name, `dd-MM-yyyy.parquet`, use `collection_date`, even on a non-trading
    day. It defaults to today, resolved once so that a run crossing midnight uses a single date.
    A rerun for the same date overwrites the dataset, but only after all its pages have been read.
    """
    run_date = collection_date or date.today()
    dataset_name = f"{date_as_text(run_date)}.parquet"
    body_rows = page_body_rows(stamp_session(latest_snapshots(pages), run_date))
    with small_page_batches(pages.sparkSession), persisted(body_rows):
        check_numbers(body_rows, strict)
        date_text = format_session_date(col("session_date"))
        snapshots = views.snapshots(body_rows).withColumn("date_text", date_text)
        labelled = with_file_labels(snapshots.select("index_code", *FILE_LABELS))
        labelled.write.parquet(
            f"{root.rstrip('/')}/{dataset_name}", mode="overwrite", compression="snappy"
        )
    return dataset_name
