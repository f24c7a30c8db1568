"""Predict which tickers will exit an index at the monthly rebalance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, trunc

from indexledger.operators.calendar import session_dates
from indexledger.operators.groups import with_group_aggregates
from indexledger.operators.holdings import (
    HAS_WEIGHT,
    HOLDING_KEY,
    SNAPSHOT_KEY,
    track_holdings,
)
from indexledger.session import materialize

# Rebalancing drops the lowest-weight constituents, and recent additions are more likely to exit.
_FEATURES = (
    "log_weight",
    "log_weight - usual_weight",
    "(log_weight - usual_weight) / (weight_spread + 0.01)",
    "ln(member_count)",
    "tenure",
)
_REGULARIZATION = 0.01


def month_end_examples(history: DataFrame) -> DataFrame:
    """Return each index's month-end holdings, labeled by whether they `exited` on its next date.

    `is_test` marks the transition into the latest month of the history. To avoid leakage,
    `features` use only data up to and including the example's date.
    """
    weighted_rows = history.filter(HAS_WEIGHT)
    latest_month = (
        session_dates(weighted_rows).agg(trunc(F.max("session_date"), "month")).scalar()
    )
    examples = (
        track_holdings(weighted_rows, "weight_pct")
        .withColumn("tenure", col("held_dates") / (col("session_no") + 1))
        .filter("next_date > last_day(session_date)")
        .select(
            *HOLDING_KEY,
            "session_date",
            "tenure",
            expr("ln(weight_pct + 0.001) AS log_weight"),
            expr("NOT held_after AS exited"),
            (col("next_date") >= latest_month).alias("is_test"),
        )
    )
    return with_group_aggregates(
        materialize(examples, "month-ends"),
        SNAPSHOT_KEY,
        expr("avg(log_weight) AS usual_weight"),
        expr("stddev_pop(log_weight) AS weight_spread"),
        expr("count(*) AS member_count"),
    ).withColumn("features", array_to_vector(array(*map(expr, _FEATURES))))


def predict_exit_scores(history: DataFrame) -> DataFrame:
    """Score exits at the latest rebalance with a logistic regression trained on earlier ones."""
    examples = month_end_examples(history)
    train_df = examples.filter("NOT is_test").selectExpr(
        "features", "double(exited) AS label"
    )
    test_df = examples.filter("is_test")
    exit_rate = train_df.agg(avg("label")).first()[0]
    if exit_rate in (None, 0, 1):
        # The training set is empty or single-class, so fall back to scoring lower weights higher.
        score = 1 / (1 + exp("log_weight"))
    else:
        test_df = (
            LogisticRegression(regParam=_REGULARIZATION)
            .fit(train_df)
            .transform(test_df)
        )
        score = vector_to_array(col("probability"))[1]
    return test_df.select(
        *HOLDING_KEY, "session_date", "exited", F.round(score, 9).alias("exit_score")
    )
