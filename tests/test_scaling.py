"""Tests for the query plan properties needed to scale to a large, skewed history."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from indexledger import schemas
from indexledger.analytics.queries import top_movers
from indexledger.operators import calendar, change
from indexledger.operators.groups import with_group_aggregates
from indexledger.session import materialize, new_scratch_path, session_setting
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import read_history
from tests import golden
from tests.support import list_data_files, make_history_df


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def execute_and_explain(df):
        df.collect()
        with session_setting(
            df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"
        ):
            df.explain()
        return capsys.readouterr().out

    return execute_and_explain


def test_refine_pushes_down_date_filter_prunes_columns_and_shuffles_once(
    spark, sample_dir, final_plan
):
    refined_df = change.latest_change(read_history(spark, sample_dir))
    plan = final_plan(refined_df).split("Initial Plan")[0]
    assert re.search(
        r"PushedFilters: \[In\(date_text, \[01-04-2024,[-\d]{10}\]\)\]", plan
    )
    assert (
        "struct<company:string,quantity:bigint,date_text:string,sector:string>" in plan
    )
    assert plan.count("Exchange") == 1


def test_refine_prunes_snapshot_store_partitions(spark, tmp_path, final_plan):
    store = SnapshotStore(spark, str(tmp_path))
    store.replace_all(
        calendar.with_valid_session_date(make_history_df(spark, golden.HISTORY))
    )
    plan = final_plan(change.latest_change(store.read()))
    assert re.search(r"PartitionFilters: [^\]]*IN \(2025-02-03,2025-01-31\)", plan)


def test_top_movers_are_limited_before_the_shuffle(spark, odd_dir, final_plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", final_plan(top_movers(spark, odd_dir))
    )


def test_group_aggregate_join_splits_skewed_partitions(spark, final_plan):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with_totals_df = with_group_aggregates(df, ["key"], expr("sum(id) AS total"))
    regrouped_df = (
        with_totals_df.groupBy("key")
        .agg(expr("max(id / total) AS share"))
        .agg(F.min("share"))
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"
        ),
    ):
        assert "skew=true" in final_plan(regrouped_df)


def test_only_dates_above_advisory_partition_size_are_written_by_multiple_tasks(
    spark, tmp_path
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "date_add(DATE '2025-01-01', int(if(id < 30, id, 0))) AS session_date",
        "xxhash64(id) AS quantity",
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
    ):
        SnapshotStore(spark, str(tmp_path)).replace_all(df)
    hot_partition_files = list_data_files(tmp_path / "session_date=2025-01-01")
    assert len(hot_partition_files) > 1
    assert len(list_data_files(tmp_path)) == len(hot_partition_files) + 29


def test_large_batch_of_duplicates_is_written_by_multiple_tasks_without_loss(
    spark, tmp_path
):
    duplicates_df = spark.range(1_500_000, numPartitions=16).selectExpr(
        "DATE '2025-01-01' session_date"
    )
    store = SnapshotStore(spark, str(tmp_path))
    store.replace_snapshots(schemas.conform(duplicates_df, schemas.SNAPSHOTS))
    assert len(list_data_files(tmp_path)) > 2
    assert store.read().count() == 1_500_000


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    settings = {"spark.checkpoint.dir": "hdfs://shared/scratch/"}
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf=settings, sparkContext=fake_context)
    assert new_scratch_path(fake_spark, "totals").startswith(
        "hdfs://shared/scratch/indexledger/totals-"
    )
    settings.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "totals")


def test_materialize_truncates_lineage(spark, final_plan):
    plan = final_plan(materialize(spark.range(3), "numbers"))
    assert "FileScan parquet" in plan and "Range" not in plan
