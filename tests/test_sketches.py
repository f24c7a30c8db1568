"""Check that sketch estimates stay within their error bounds, even on high-cardinality inputs."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, sort_array, trunc

from indexledger.analytics import sketches
from indexledger.operators.calendar import with_valid_session_date
from indexledger.sources.tables import read_history


@pytest.fixture(params=["sample_dir", "odd_dir", "many values"])
def history(spark, request):
    if request.param != "many values":
        return read_history(spark, request.getfixturevalue(request.param))
    return spark.range(300_000, numPartitions=5).selectExpr(
        "'03-02-2025' AS date_text",
        "'Energia' AS sector",
        "string(id % 7) AS index_code",
        "string(id % 90000) AS ticker",
        "string(if(id % 2 = 0, floor(sqrt(id)), -id)) AS company",
        "xxhash64(id) AS quantity",
    )


def test_distinct_counts(history):
    month = trunc("session_date", "month")
    exact_df = (
        with_valid_session_date(history)
        .groupBy(month, "sector")
        .agg(
            F.count("*"),
            count_distinct("ticker"),
            count_distinct("company"),
            count_distinct("index_code", "ticker"),
        )
    )
    exact_counts = {row[:2]: row[2:] for row in exact_df.collect()}
    estimates = {
        row[:2]: row[2:] for row in sketches.distinct_constituents(history).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == row_count
        assert list(estimates[key][1:]) == pytest.approx(distinct_counts, rel=0.03)

    estimates_with_duplicates = sketches.distinct_constituents(
        history.union(history).repartition(3)
    ).collect()
    assert {row[:2]: row[3:] for row in estimates_with_duplicates} == {
        k: v[1:] for k, v in estimates.items()
    }


def test_quantiles(history):
    quantities_df = (
        with_valid_session_date(history)
        .groupBy("session_date")
        .agg(sort_array(collect_list("quantity")))
    )
    sorted_values = {
        day: quantities for day, quantities in quantities_df.collect() if quantities
    }
    rows = sketches.quantity_quantiles(history).collect()
    assert len(rows) == len(sorted_values)
    for day, count, minimum, maximum, *estimates in rows:
        assert (count, minimum, maximum) == (
            len(sorted_values[day]),
            sorted_values[day][0],
            sorted_values[day][-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_values[day], estimate) + 1
            max_rank = bisect_right(sorted_values[day], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_most_held_companies(history):
    counts = dict(
        history.filter("company IS NOT NULL").groupBy("company").count().collect()
    )
    total = sum(counts.values())
    rows = sketches.most_held_companies(history).collect()
    assert {row.company for row in rows} >= {
        c for c, n in counts.items() if n >= total / 1000
    }
    for company, estimate, total_rows in rows:
        assert total_rows == total
        assert counts[company] >= total / 2000 >= abs(estimate - counts[company])
