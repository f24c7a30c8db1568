from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from indexledger.operators import calendar, change
from tests import brute_force, golden
from tests.golden import FRIDAY, MONDAY, THURSDAY
from tests.support import assert_rows, make_df, make_history_df, uploaded


def test_latest_change_compares_with_previous_session(spark):
    history_df = make_history_df(spark, golden.HISTORY)
    assert_rows(change.latest_change(history_df), golden.REFINED_MONDAY)
    typed_df = calendar.with_valid_session_date(history_df).drop("date_text")
    assert_rows(change.latest_change(typed_df), golden.REFINED_MONDAY)


def test_first_session_has_no_baseline_and_no_change(spark):
    refined_df = change.latest_change(
        make_history_df(spark, golden.HISTORY), as_of=THURSDAY
    )
    assert_rows(
        refined_df,
        [
            (THURSDAY, "ALFA S/A", "Energia", 90, None, 0),
            (THURSDAY, "GAMA", "Varejo", 10, None, 0),
        ],
    )
    assert dict(refined_df.dtypes)["quantity_change"] == "bigint"


def test_as_of_accepts_non_session_date(spark):
    history_df = make_history_df(spark, golden.HISTORY)
    assert calendar.latest_sessions(history_df, 2, as_of=date(2025, 2, 2)) == [
        FRIDAY,
        THURSDAY,
    ]
    assert change.latest_change(history_df, as_of=date(2025, 1, 1)).isEmpty()


def test_filter_before_session(spark):
    filtered_df = calendar.filter_before_session(
        make_history_df(spark, golden.HISTORY), MONDAY
    )
    assert calendar.list_sessions(filtered_df) == [THURSDAY, FRIDAY]


def test_adjacent_sessions():
    sessions = [THURSDAY, FRIDAY, MONDAY]
    saturday = date(2025, 2, 1)
    assert calendar.with_following([THURSDAY], sessions) == [THURSDAY, FRIDAY]
    assert calendar.with_following([saturday, MONDAY], sessions) == [MONDAY]
    assert calendar.with_preceding([THURSDAY], sessions) == [THURSDAY]
    assert calendar.with_preceding([MONDAY], sessions) == [FRIDAY, MONDAY]


def test_change_history_supports_custom_columns(spark):
    sales_df = make_df(
        spark,
        [
            (datetime(2025, 1, 30, 8), 1, 5),
            (datetime(2025, 1, 31, 9), 1, 3),
            (datetime(2025, 1, 31, 23), 1, 4),
            (None, 1, 100),
        ],
        "sold_at timestamp_ntz, shop int, units int",
    )
    refined_df = change.change_history(
        sales_df, ["shop"], "units", date_column="sold_at"
    )
    assert refined_df.columns[1:] == [
        "shop",
        "total_units",
        "previous_units",
        "units_change",
    ]
    assert_rows(refined_df, [(THURSDAY, 1, 5, None, 0), (FRIDAY, 1, 7, 5, 2)])


ROWS = st.tuples(
    st.sampled_from(["31-01-2025", "03-02-2025", "01-01-0001", "30-02-2025"]),
    st.sampled_from(["A", "A", "a", "", None]),
    st.sampled_from(["S", "S", "", None]),
    st.none() | st.integers(-(2**40), 2**40),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=10, max_size=40), st.integers(1, 5))
def test_backfill_matches_incremental_runs(spark, rows, num_partitions):
    history_df = make_history_df(
        spark, [uploaded(day, company=c, sector=s, quantity=q) for day, c, s, q in rows]
    ).repartition(num_partitions)
    parsed = [(brute_force.day(text), *rest) for text, *rest in rows]
    expected = brute_force.refined(row for row in parsed if row[0])
    assert_rows(change.change_history(history_df), expected)
    daily_dfs = [
        change.latest_change(history_df, day)
        for day in calendar.list_sessions(history_df)
    ]
    assert_rows([row for df in daily_dfs for row in df.collect()], expected)
