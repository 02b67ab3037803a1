"""Repurchase and spend prediction from RFM features using MLlib.

Models are trained on customer metrics as of one cutoff and applied to metrics one horizon later,
which prevents data leakage from the prediction period. ``forecast_customers`` predicts the next
horizon. The other predictors backtest on the last horizon, so each prediction has a known outcome.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.ranking import with_global_row_number
from tillwise.functions.money import money_as_double
from tillwise.functions.numeric import ratio
from tillwise.operators.backtest import HORIZON_DAYS, customer_outcomes
from tillwise.operators.rfm import METRICS
from tillwise.operators.sales import grand_total
from tillwise.operators.segments import customer_count

_LOG_FEATURES = [f"log1p(double({name}))" for name in METRICS]

# Include interaction terms: inactivity is a stronger signal for regular than for one-time buyers.
_FEATURES = [
    *_LOG_FEATURES,
    f"{_LOG_FEATURES[0]} * {_LOG_FEATURES[1]}",
    f"{_LOG_FEATURES[1]} * {_LOG_FEATURES[2]}",
]

# Light L2 regularization keeps the coefficients finite under perfect separation.
_L2_PENALTY = 1e-3


def _split_training_and_scoring(
    clean: DataFrame, horizon_days: int, periods_back: int = 1
) -> list[DataFrame]:
    features = array_to_vector(F.array(*map(F.expr, _FEATURES)))
    cutoffs = (periods_back + 1, periods_back)
    outcomes = customer_outcomes(clean, horizon_days, cutoffs).withColumn(
        "features", features
    )
    return [outcomes.filter(F.col("periods_back") == cutoff) for cutoff in cutoffs]


def _with_probability(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    labelled = training_set.selectExpr("features", "double(repurchased) AS label")
    base_rate = labelled.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return scoring_set.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4, predictionCol="").fit(
        labelled
    )
    # Avoid ``transform``: it serializes the model's training summary, which references the
    # SparkSession, and a session that has ever observed a metric is not serializable.
    terms = (
        F.expr(feature) * weight
        for feature, weight in zip(_FEATURES, model.coefficients.tolist())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return scoring_set.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _with_predicted_log_spend(
    training_set: DataFrame, scoring_set: DataFrame
) -> DataFrame:
    labelled = training_set.selectExpr(
        "features", "log1p(double(later_spend)) AS label"
    )
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_set.withColumn("predicted_log_spend", F.lit(max_label or 0.0))
    model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(labelled)
    clipped_prediction = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(max_label))
    return model.transform(scoring_set).withColumn(
        "predicted_log_spend", clipped_prediction
    )


def predict_repurchase(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's repurchase ``probability`` and actual outcome for the last horizon."""
    scored = _with_probability(*_split_training_and_scoring(clean, horizon_days))
    return money_as_double(
        scored.select("customer_id", *METRICS, "repurchased", "probability")
    )


def repurchase_gains(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Build a gains table to evaluate the output of ``predict_repurchase``.

    Customers are split into equal-sized bands by descending probability, each with its predicted
    and actual repurchase rate. ``lift`` is the band's actual rate divided by the overall rate.
    ``captured_share`` is the cumulative share of all repurchasers up to and including that band.
    """
    ranked = with_global_row_number(
        scored.select("customer_id", "probability", "repurchased"),
        [F.desc("probability"), "customer_id"],
        "position",
        total="population",
    )
    actual_rate = ratio("repurchasers", "customers")
    total_repurchasers = grand_total("repurchasers")
    cumulative_repurchasers = F.sum("repurchasers").over(Window.orderBy("band"))
    return (
        ranked.groupBy(
            F.expr(f"int((position - 1) * {bands} DIV population + 1) AS band")
        )
        .agg(
            customer_count(),
            F.count_if("repurchased").alias("repurchasers"),
            F.avg("probability").alias("predicted_rate"),
        )
        .select(
            "*",
            actual_rate.alias("actual_rate"),
            ratio(
                actual_rate, ratio(total_repurchasers, grand_total("customers"))
            ).alias("lift"),
            ratio(cumulative_repurchasers, total_repurchasers).alias("captured_share"),
        )
        .orderBy("band")
    )


def predict_future_spend(
    clean: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's predicted ``ln(1 + spend)`` and actual spend for the last horizon."""
    scored = _with_predicted_log_spend(
        *_split_training_and_scoring(clean, horizon_days)
    )
    actual = F.col("later_spend").alias("actual_spend")
    return money_as_double(
        scored.select("customer_id", *METRICS, actual, "predicted_log_spend")
    )


def forecast_customers(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Predict repurchase probability and log spend for the horizon starting at the snapshot."""
    training_set, scoring_set = _split_training_and_scoring(
        clean, horizon_days, periods_back=0
    )
    scored = _with_predicted_log_spend(
        training_set, _with_probability(training_set, scoring_set)
    )
    prediction_columns = ("probability", "predicted_log_spend")
    return money_as_double(scored.select("customer_id", *METRICS, *prediction_columns))
