"""Tests for model accuracy on held-out data and for the absence of target leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from indexledger.expected_sql import with_shared_views
from indexledger.functions.dates import date_as_text
from indexledger.models import queries
from indexledger.models.anomalies import detect_quality_anomalies
from indexledger.models.clusters import cluster_indexes
from indexledger.models.exits import predict_exit_scores
from indexledger.models.forecast import forecast_totals
from indexledger.models.sector_inference import infer_sectors, move_profiles
from indexledger.sources.tables import read_history
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_history_df,
    run_sql,
    uploaded,
)

EXIT_EXAMPLES_SQL = """
    WITH members AS (
        SELECT index_code, ticker, session_date, max(weight_pct) AS weight
        FROM weighted GROUP BY ALL
    ),
    turns AS (
        SELECT *, lead(session_date) OVER (PARTITION BY index_code ORDER BY session_date) AS next,
               date_trunc('month', max(session_date) OVER ()) AS newest_month
        FROM (SELECT DISTINCT index_code, session_date FROM members)
    )
    SELECT index_code, ticker, session_date,
           (index_code, ticker, next) NOT IN (
               SELECT (index_code, ticker, session_date) FROM members) AS exited, weight
    FROM members JOIN turns USING (index_code, session_date)
    WHERE session_date < newest_month AND next >= newest_month
"""
FORECAST_EXAMPLES_SQL = """
    SELECT *, lag(total_quantity) OVER w AS last_quantity FROM daily_totals
    WINDOW w AS (PARTITION BY company ORDER BY session_date)
    QUALIFY row_number() OVER w > 20 AND dense_rank() OVER (ORDER BY session_date DESC) <= 10
"""
TICKER_LABELS_SQL = """
    SELECT ticker, count(DISTINCT session_date) AS session_count,
           (SELECT sector FROM weighted o WHERE o.ticker = w.ticker AND sector IS NOT NULL
            GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 1) AS known_sector
    FROM weighted w GROUP BY ticker HAVING session_count >= 40
"""
SECTOR_WEIGHTS_SQL = """
    SELECT index_code, sector, ticker, max(weight_pct) AS weight
    FROM weighted WHERE sector IS NOT NULL AND weight_pct > 0
    GROUP BY index_code, session_date, sector, ticker
    QUALIFY session_date = max(session_date) OVER (PARTITION BY index_code)
"""


def expected(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, with_shared_views(statement)).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_exit_scores_cover_all_holdings_at_latest_month_boundary(spark, data_dir):
    scores_pdf = queries.predict_index_exits(spark, data_dir).toPandas()
    examples_pdf = expected(data_dir, EXIT_EXAMPLES_SQL)
    assert_rows(scores_pdf.iloc[:, :4].to_numpy(), examples_pdf.iloc[:, :4].to_numpy())
    assert scores_pdf.exit_score.between(0, 1).all()


def test_exit_score_auc_is_at_least_weight_baseline(spark, sample_dir):
    scores_pdf = queries.predict_index_exits(spark, sample_dir).toPandas()
    eval_pdf = scores_pdf.merge(expected(sample_dir, EXIT_EXAMPLES_SQL))
    assert area_under_roc(eval_pdf.exited, eval_pdf.exit_score) >= area_under_roc(
        eval_pdf.exited, -eval_pdf.weight
    )


def test_exit_scores_have_no_leakage_from_latest_month(spark, sample_dir):
    history = read_history(spark, sample_dir)
    renamed_ticker = expr("if(date_text LIKE '%-04-2024', 'X' || ticker, ticker)")
    modified_scores_df = predict_exit_scores(
        history.withColumn("ticker", renamed_ticker)
    )
    assert modified_scores_df.where("NOT exited").isEmpty()
    assert_rows(
        modified_scores_df.drop("exited"), predict_exit_scores(history).drop("exited")
    )


def test_lowest_weight_ticker_has_highest_exit_score_without_training_data(spark):
    rows = [
        uploaded("31-01-2025", "LIGHT", weight_pct=0.0),
        uploaded("31-01-2025", "HEAVY"),
    ]
    scores_df = predict_exit_scores(
        make_history_df(spark, [*rows, uploaded("03-02-2025", "HEAVY")])
    )
    assert [row.ticker for row in scores_df.orderBy("exit_score").collect()] == [
        "HEAVY",
        "LIGHT",
    ]


def test_forecasts_cover_latest_dates(spark, data_dir):
    forecasts_df = queries.forecast_company_totals(spark, data_dir)
    observed_df = forecasts_df.drop("forecast", "lower_bound", "upper_bound")
    assert_matches_sql(observed_df, data_dir, with_shared_views(FORECAST_EXAMPLES_SQL))
    assert forecasts_df.where(
        "(forecast BETWEEN lower_bound AND upper_bound) IS NOT TRUE"
    ).isEmpty()


def test_forecasts_beat_naive_baseline_with_calibrated_intervals(spark, sample_dir):
    pdf = queries.forecast_company_totals(spark, sample_dir).toPandas()
    actual = pdf.total_quantity
    assert (actual - pdf.forecast).abs().sum() <= 0.9 * (
        actual - pdf.last_quantity
    ).abs().sum()
    assert 0.85 <= actual.between(pdf.lower_bound, pdf.upper_bound).mean() <= 0.95


def test_forecasts_have_no_leakage_from_target_date(spark, sample_dir):
    history = read_history(spark, sample_dir)
    inflated_quantity = expr("quantity * if(date_text = '01-04-2024', 9, 1)")
    modified_df = history.withColumn("quantity", inflated_quantity)
    assert_rows(
        *(forecast_totals(df).drop("total_quantity") for df in (history, modified_df))
    )


def test_prediction_intervals_widen_for_flat_series_with_large_jumps(spark):
    rng, start = random.Random(0), date(2025, 1, 1)
    rows = []
    for company_id in range(1200):
        days = [start + timedelta(company_id % 20 + offset) for offset in range(21)]
        final_quantity = rng.randrange(10_000, 900_000) if rng.random() < 0.25 else 100
        for day, quantity in zip(days, [*[100] * 20, final_quantity]):
            rows.append(
                uploaded(date_as_text(day), company=f"C{company_id}", quantity=quantity)
            )
    pdf = forecast_totals(make_history_df(spark, rows)).toPandas()
    assert len(pdf) == 600
    assert (
        0.85
        <= pdf.total_quantity.between(pdf.lower_bound, pdf.upper_bound).mean()
        <= 0.95
    )


def test_tickers_with_enough_sessions_are_assigned_a_known_sector(spark, data_dir):
    inferred_df = queries.infer_ticker_sector(spark, data_dir)
    labels_df = inferred_df.drop("predicted_sector")
    assert_matches_sql(labels_df, data_dir, with_shared_views(TICKER_LABELS_SQL))
    inferred_pdf = inferred_df.toPandas()
    assert set(inferred_pdf.predicted_sector) <= set(inferred_pdf.known_sector.dropna())


def test_sector_inference_is_accurate_without_label_leakage(spark, sample_dir):
    history = read_history(spark, sample_dir)
    inferred_pdf = infer_sectors(history).toPandas().sort_values("ticker")
    assert (inferred_pdf.predicted_sector == inferred_pdf.known_sector).mean() > 0.85

    is_first_ticker = col("ticker") == inferred_pdf.ticker.iloc[0]
    relabelled_df = history.withColumn(
        "sector", when(is_first_ticker, "Unique").otherwise(col("sector"))
    )
    predicted = (
        infer_sectors(relabelled_df).where(is_first_ticker).first().predicted_sector
    )
    assert predicted == inferred_pdf.predicted_sector.iloc[0]


def test_ticker_without_weight_changes_gets_most_common_sector_of_other_tickers(spark):
    labels = {"AA3": "Rare", "BB3": "Usual", "CC3": "Usual", "DD3": None}
    history = make_history_df(
        spark, [uploaded("03-02-2025", t, sector=s) for t, s in labels.items()]
    )
    assert_rows(
        infer_sectors(history, min_sessions=1).select("ticker", "predicted_sector"),
        [("AA3", "Usual"), ("BB3", "Rare"), ("CC3", "Rare"), ("DD3", "Usual")],
    )


def test_sector_predictions_are_independent_of_block_size(spark, sample_dir):
    history = read_history(spark, sample_dir)
    assert_rows(infer_sectors(history, block_cells=800), infer_sectors(history))


def test_move_profiles_retain_weight_changes_of_any_magnitude(spark):
    weights = [1.0, 1.01, 90.0, 0.001]
    rows = [
        uploaded(f"0{day}-02-2025", weight_pct=weight)
        for day, weight in enumerate(weights, 1)
    ]
    profile = (
        move_profiles(make_history_df(spark, rows)).orderBy("session_date").collect()
    )
    small_increase, large_increase, large_decrease = (row.move for row in profile)
    assert 0 < small_increase < large_increase < -large_decrease


def test_clustering_separates_high_dimensional_sector_allocations(spark):
    sectors_by_index = {
        "WIDE": [f"A{n}" for n in range(1100)],
        **{f"I{n}": [f"Z{n}"] for n in range(80)},
    }
    rows = [
        uploaded("03-02-2025", sector, index_code=index, sector=sector)
        for index, sectors in sectors_by_index.items()
        for sector in sectors
    ]
    clusters_df = cluster_indexes(make_history_df(spark, rows), clusters=100)
    assert_rows(
        clusters_df.select("cluster_id", "distance"), [(n, 0.0) for n in range(81)]
    )


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    clusters_pdf = (
        queries.cluster_indexes(spark, data_dir)
        .toPandas()
        .set_index("index_code")
        .sort_index()
    )
    tickers_pdf = expected(data_dir, SECTOR_WEIGHTS_SQL)
    weights_pdf = tickers_pdf.pivot_table("weight", "index_code", "sector", "sum")
    allocations_pdf = weights_pdf.fillna(0).div(weights_pdf.sum(axis=1), axis=0)
    assert list(clusters_pdf.index) == list(allocations_pdf.index)
    assert set(clusters_pdf.cluster_id) == set(range(8))
    assert (
        clusters_pdf.cluster_size
        == clusters_pdf.groupby("cluster_id").distance.transform("size")
    ).all()

    centroids = allocations_pdf.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(allocations_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster_id)
    assert list(clusters_pdf.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_identical_sector_allocations_share_a_cluster(spark):
    weights = {"A": (0.1, 0.2), "B": (30.0, 60.0), "C": (5.0, 5.0)}
    rows = [
        uploaded(
            "03-02-2025", sector, index_code=index, sector=sector, weight_pct=weight
        )
        for index, sector_weights in weights.items()
        for sector, weight in zip("XY", sector_weights)
    ]
    assignments = {
        row.index_code: row
        for row in cluster_indexes(make_history_df(spark, rows)).collect()
    }
    assert (
        assignments["A"].cluster_id
        == assignments["B"].cluster_id
        == 1 - assignments["C"].cluster_id
    )
    assert [assignments[index].distance for index in "ABC"] == [0, 0, 0]


def test_only_injected_faults_are_flagged_as_anomalies(spark, tmp_path):
    rng, start = random.Random(0), date(2025, 1, 6)
    missing_pages_date = start + timedelta(30)
    null_sectors_date = start + timedelta(32)
    rows = []
    for day in (start + timedelta(offset) for offset in range(45)):
        company_count = 50 if day == missing_pages_date else rng.randint(98, 100)
        for company_id in range(company_count):
            sector = None if day == null_sectors_date and company_id < 30 else "Energia"
            rows.append(
                uploaded(date_as_text(day), company=f"C{company_id}", sector=sector)
            )
    scored_df = queries.learned_quality_anomalies(
        spark, write_tables(tmp_path, snapshot_rows=rows)
    )
    assert_rows(
        scored_df.where(
            "is_anomaly AND metric IN ('row_count', 'sector.null_count')"
        ).select("session_date", "metric"),
        [(missing_pages_date, "row_count"), (null_sectors_date, "sector.null_count")],
    )


def test_month_start_anomalies_use_earlier_month_starts_as_baseline(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(160)]
    month_start_counts = {
        date(2025, month, 1): n for month, n in enumerate([400, 380, 430, 900, 410], 2)
    }
    rows = [(day, "change", 1000, 0, month_start_counts.get(day, 20)) for day in days]
    base_schema = (
        "session_date date, column_name string, row_count long, null_count long"
    )
    scored_df = detect_quality_anomalies(
        make_df(spark, rows, f"{base_schema}, distinct_count long")
    )
    assert_rows(
        scored_df.where("is_anomaly").select("session_date"), [(date(2025, 5, 1),)]
    )
