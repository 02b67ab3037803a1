"""The five-stage conversion funnel.

Invoices only record paying customers, so ``estimate_funnel`` back-calculates earlier stages from
assumed conversion rates. Its drop-off rates reflect those assumptions, not observed behaviour. The
rate, KPI and bottleneck operators accept any stage table, including the measured one in ``visits``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import percent, ratio, round_half_even

STAGES = ("visit", "browse", "cart", "checkout", "paid")

# Assumed conversion rates into browse, cart, checkout and paid, each from the previous stage.
ASSUMED_RATES = (0.68, 0.50, 0.60, 0.38)


def unpivot_stage_counts(
    counts: DataFrame, user_counts: Sequence[Column], *keys: str
) -> DataFrame:
    """Unpivot each row of ``counts`` into five rows of ``stage_order``, ``stage`` and ``users``."""
    stages = [
        F.struct(
            F.lit(order).alias("stage_order"),
            F.lit(stage).alias("stage"),
            n.alias("users"),
        )
        for order, (stage, n) in enumerate(
            zip(STAGES, user_counts, strict=True), start=1
        )
    ]
    return counts.select(*keys, F.inline(F.array(*stages)))


def validate_rates(rates: Sequence[float]) -> None:
    """Raise ``ValueError`` unless there is one rate in (0, 1] for each stage transition."""
    if len(rates) != len(STAGES) - 1 or not all(0 < rate <= 1 for rate in rates):
        raise ValueError(
            f"expected {len(STAGES) - 1} rates above 0 and up to 1, got {rates}"
        )


def _estimate_stage_users(
    clean: DataFrame, rates: Sequence[float], truncate_each_step: bool
) -> DataFrame:
    validate_rates(rates)
    user_counts = [F.col("paid")]
    for rate in reversed(rates):
        next_stage_users = (
            F.floor(user_counts[0]) if truncate_each_step else user_counts[0]
        )
        user_counts.insert(0, next_stage_users / float(rate))
    paid_count = clean.agg(F.count_distinct("customer_id").alias("paid"))
    return unpivot_stage_counts(paid_count, [F.floor(count) for count in user_counts])


def estimate_funnel(
    clean: DataFrame, rates: Sequence[float] = ASSUMED_RATES
) -> DataFrame:
    """Estimate users per stage backwards from the paying customers, rounding down at each step.

    ``clean`` can be any DataFrame with the ``customer_id`` of every paying customer.
    """
    return _estimate_stage_users(clean, rates, truncate_each_step=True)


def estimate_funnel_compound(
    clean: DataFrame, rates: Sequence[float] = ASSUMED_RATES
) -> DataFrame:
    """Estimate users as in ``estimate_funnel``, but round down only the final stage counts."""
    return _estimate_stage_users(clean, rates, truncate_each_step=False)


def with_funnel_rates(stages: DataFrame, *keys: str) -> DataFrame:
    """Add overall conversion, step conversion and drop-off percentages for each stage.

    ``keys`` are the columns to partition by when the table holds multiple funnels.
    """
    funnel_window = Window.partitionBy(*keys).orderBy("stage_order")
    prev_users = F.lag("users").over(funnel_window)
    return stages.withColumns(
        {
            "overall_pct": percent("users", F.first("users").over(funnel_window)),
            "step_pct": F.when(prev_users.isNull(), 100.0).otherwise(
                percent("users", prev_users)
            ),
        }
    ).withColumn("loss_pct", round_half_even(100 - F.col("step_pct"), 1))


def conversion_funnel(
    clean: DataFrame, rates: Sequence[float] = ASSUMED_RATES
) -> DataFrame:
    """Return the estimated funnel with conversion and drop-off rates."""
    return with_funnel_rates(estimate_funnel(clean, rates))


def funnel_kpis(stages: DataFrame) -> DataFrame:
    """Return one row with paying users, cart-to-checkout drop-off and overall conversion."""
    users = {
        stage: F.expr(f"max(users) FILTER (WHERE stage = '{stage}')")
        for stage in STAGES
    }
    cart_drop_off_pct = (1 - ratio(users["checkout"], users["cart"])) * 100
    return stages.agg(
        users["paid"].alias("paying_users"),
        round_half_even(cart_drop_off_pct, 1).alias("cart_to_checkout_loss"),
        percent(users["paid"], users["visit"]).alias("overall_conversion"),
    )


def funnel_bottlenecks(funnel: DataFrame, threshold_pct: float = 50) -> DataFrame:
    """Compute each stage's size relative to the first and flag drop-off above ``threshold_pct``."""
    first_stage_users = F.first("users").over(Window.orderBy("stage_order"))
    return funnel.select(
        "stage_order",
        "stage",
        "users",
        ratio("users", first_stage_users).alias("relative_size"),
        "loss_pct",
        F.coalesce(F.col("loss_pct") > threshold_pct, F.lit(False)).alias(
            "is_bottleneck"
        ),
    )
