"""Customer target lists for marketing campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.ranking import with_global_row_number
from tillwise.distributed.workspace import materialize
from tillwise.functions.money import money_as_double
from tillwise.operators.cleaning import drop_undated_lines
from tillwise.operators.funnel import STAGES
from tillwise.operators.visits import filter_signed_in_events

_CART, _CHECKOUT, _PAID = (
    STAGES.index(stage) + 1 for stage in ("cart", "checkout", "paid")
)


def win_back_list(
    clean: DataFrame, customers: DataFrame, segment: str = "At Risk"
) -> DataFrame:
    """Rank a segment's customers by highest spend, with their latest country and favourite product.

    Ties are broken by the smallest customer ID, country or stock code.
    """
    target_customers = with_global_row_number(
        customers.filter(F.col("segment") == segment).select(
            "customer_id", "recency", "monetary"
        ),
        [F.desc("monetary"), "customer_id"],
        "priority",
    )
    # Negate times and amounts so min(struct) picks the highest, breaking ties by smallest name.
    country_sort_key = (
        "struct(TIMESTAMP_NTZ '1970-01-01' - invoice_date AS age, country)"
    )
    preferences = (
        join_dimension(clean, target_customers.select("customer_id"), "customer_id")
        .groupBy("customer_id", "stock_code")
        .agg(
            F.expr("sum(total_amount) AS spend"),
            F.expr(
                f"min({country_sort_key}) FILTER (WHERE invoice_date IS NOT NULL AND country IS NOT NULL)"
            ).alias("latest"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr("min(latest).country AS country"),
            F.expr(
                "min(struct(-spend, stock_code)) FILTER (WHERE stock_code IS NOT NULL).stock_code"
            ).alias("favourite_stock_code"),
        )
    )
    ranked = target_customers.select("customer_id", "priority", "recency", "monetary")
    return money_as_double(ranked.join(preferences, "customer_id", "left"))


def overdue_customers(
    clean: DataFrame,
    customers: DataFrame,
    min_purchase_days: int = 4,
    gap_multiplier: float = 3,
) -> DataFrame:
    """Return regular buyers inactive for over ``gap_multiplier`` times their usual purchase gap.

    The recency score uses the same thresholds for everyone, so a weekly buyer who stopped a month
    ago still scores as a champion. The usual gap is the median interval between purchase dates.
    """
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    purchase_intervals = (
        drop_undated_lines(clean)
        .selectExpr("customer_id", "date(invoice_date) AS day")
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"), F.median("gap").alias("usual_gap_days")
        )
        .filter(F.col("purchase_days") >= min_purchase_days)
    )
    return (
        customers.select("customer_id", "segment", "monetary", "recency")
        .join(purchase_intervals, "customer_id")
        .filter(F.col("recency") > gap_multiplier * F.col("usual_gap_days"))
        .transform(money_as_double)
    )


def abandoned_carts(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return signed-in customers with no payment since their latest cart event, and their segment.

    ``open_cart_events`` counts the cart events since their last payment. Customers without an
    invoice are included with a null segment.
    """
    funnel_events = filter_signed_in_events(events).filter(f"stage_order >= {_CART}")
    open_carts = materialize(
        funnel_events.groupBy("customer_id")
        .agg(
            F.expr(
                f"max(IF(stage_order = {_CART}, occurred_at, NULL)) AS last_cart_at"
            ),
            F.expr(
                f"max(IF(stage_order = {_CHECKOUT}, occurred_at, NULL)) AS last_checkout_at"
            ),
            F.expr(
                f"max(IF(stage_order = {_PAID}, occurred_at, NULL)) AS last_paid_at"
            ),
        )
        .filter(
            "last_cart_at IS NOT NULL AND (last_paid_at >= last_cart_at) IS NOT TRUE"
        )
        .withColumn(
            "reached_checkout", F.expr("(last_checkout_at >= last_cart_at) IS TRUE")
        )
    )
    return (
        join_dimension(
            funnel_events.filter(f"stage_order = {_CART}"), open_carts, "customer_id"
        )
        .filter("last_paid_at IS NULL OR occurred_at > last_paid_at")
        .groupBy("customer_id", "last_cart_at", "reached_checkout")
        .agg(F.count_distinct("event_id").alias("open_cart_events"))
        .select("customer_id", "last_cart_at", "open_cart_events", "reached_checkout")
        .join(
            customers.select("customer_id", "segment", "monetary"),
            "customer_id",
            "left",
        )
        .transform(money_as_double)
    )
