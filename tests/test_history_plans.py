"""Check that full-history jobs shuffle the history once and do not buffer it in the scan stage."""

import re

import pytest

from indexledger.operators.groups import prefilter_by_keys
from indexledger.session import session_setting
from tests.support import assert_rows, holding_row, march, capture_query_plans


@pytest.fixture
def run(spark, answer):
    """Run a query on uploaded rows and return its result rows and query plans."""

    def run_and_capture_plans(name, history):
        rows = []
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            plans = capture_query_plans(
                spark, lambda: rows.extend(answer(name, history).collect())
            )
        return rows, plans

    return run_and_capture_plans


def split_plan_stages(plan: str) -> list[str]:
    """Split the plan downstream of its first scan at shuffle boundaries, scan stage first."""
    return re.split(r"\bExchange\b", plan.split("Scan parquet")[0])[::-1]


def has_sort_or_aggregate(stage: str) -> bool:
    return "Sort" in stage or "Aggregate" in stage


def test_duplicate_detection_does_not_sort_or_aggregate_in_scan_stage(run):
    history = [
        holding_row(3, quantity=quantity) for quantity in (5, 5, 5, 7, None, None)
    ]
    rows, plans = run("duplicate_inflation", history)
    assert_rows(rows, [(march(3), "ALFA", "Energia", 22, 12, 10, 3)])
    assert not has_sort_or_aggregate(split_plan_stages(plans[-1])[0])


def test_deduplicated_rows_are_written_after_single_shuffle(run):
    rows, plans = run(
        "dedupe_snapshot_rows",
        [holding_row(3), holding_row(3, quantity=9), holding_row(4)],
    )
    deduplicated = [(row.session_date, row.quantity, row.copies) for row in rows]
    assert_rows(deduplicated, [(march(3), 9, 2), (march(4), 1, 1)])
    scan_stage, *later_stages = split_plan_stages(plans[0])
    assert not has_sort_or_aggregate(scan_stage)
    assert len(later_stages) == 1 and "WriteFiles" in later_stages[0]


def test_only_changed_holdings_are_reshuffled(run):
    history = [
        holding_row(day, quantity=quantity)
        for day, quantity in [(3, 5), (4, 5), (5, 7), (5, 7)]
    ]
    history += [
        holding_row(4, "ALFA4", quantity=30),
        holding_row(3, index_code="GAP", quantity=100),
    ]
    rows, plans = run("like_for_like_changes", history)
    assert_rows(
        rows,
        [
            (march(4), "ALFA", -70, 0, -100, 30, 0),
            (march(5), "ALFA", -21, 7, 0, -30, 2),
        ],
    )
    scan_stage, holding_stage, *later_stages = split_plan_stages(plans[-1])
    assert not has_sort_or_aggregate(scan_stage)
    assert re.search("Filter.*Generate.*Window", holding_stage, re.DOTALL)
    assert holding_stage.count("Sort") == 1 and len(later_stages) == 2


def test_repair_shuffles_collected_holdings_once(run):
    history = [holding_row(day, weight_pct=60.0) for day in (3, 4, 5)]
    history += [holding_row(day, "BETA3", weight_pct=40.0) for day in (3, 5)]
    rows, plans = run("repair_skipped_pages", history)
    source_dates = [
        (row.session_date, row.source_date) for row in rows if row.ticker == "BETA3"
    ]
    assert_rows(
        source_dates, [(march(3), march(3)), (march(4), march(3)), (march(5), march(5))]
    )
    reduce_stages, *_, output_stages = [
        split_plan_stages(plan) for plan in plans if "WriteFiles" in plan
    ]
    assert len(reduce_stages) == 2 and not has_sort_or_aggregate(reduce_stages[0])
    assert len(output_stages) == 1 and not has_sort_or_aggregate(output_stages[0])


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = prefilter_by_keys(df, df.filter("id % 10 = 0").select("key"), ["key"])
    assert filtered_df.columns == df.columns
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 50_000, 10))
    assert len(ids) == len(set(ids)) < 5_100


def test_daily_rows_are_merged_into_versions_before_second_shuffle(run):
    history = [
        holding_row(3),
        holding_row(5),
        holding_row(6, quantity=2),
        holding_row(7, "BETA3"),
        holding_row(8, quantity=2),
    ]
    rows, plans = run(
        "holding_versions", [*history, holding_row(4, "GAMA3", index_code="OTHER")]
    )
    periods = [(row.valid_from, row.valid_to) for row in rows if row.ticker == "ALFA3"]
    assert_rows(periods, [(march(3), march(6)), (march(6), march(7)), (march(8), None)])
    scan_stage, holding_stage, *_ = split_plan_stages(
        next(plan for plan in plans if "WriteFiles" in plan)
    )
    assert not has_sort_or_aggregate(scan_stage)
    assert re.search("Aggregate.*Window", holding_stage, re.DOTALL)
