"""Market basket analysis: product association rules and next-best-offer recommendations."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.ranking import with_global_row_number
from tillwise.distributed.workspace import materialize, spill

MAX_PARTNERS = 10
MIN_SHARED_BASKETS = 5

# To limit skew, larger baskets are split across tasks in parts of about this many stock codes.
CODES_PER_PART = 256

# Target task sizes. Each task sorts its lines and holds one counter per distinct product pair. In
# a large catalogue, nearly all pairs are distinct.
LINES_PER_TASK = 500_000
PAIRS_PER_TASK = 1_000_000

_BASKET_KEYS = ("customer_id", "invoice_no")
_BASKET_PART_KEYS = (*_BASKET_KEYS, "part")


def _estimate_num_tasks(df: DataFrame, size_expr: str, size_per_task: int) -> int:
    """Estimate the task count from the sum of ``size_expr``, with at least one task per core."""
    total_size = df.selectExpr(f"sum({size_expr})").first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism, total_size // size_per_task
    )


def _count_code_and_basket_lines(lines: DataFrame) -> DataFrame:
    """Count lines per stock code and per large basket. Basket rows have a null ``stock_code``."""
    counts = lines.groupingSets(
        [_BASKET_KEYS, ["stock_code"]], *_BASKET_KEYS, "stock_code"
    ).count()
    return materialize(counts.filter(f"invoice_no IS NULL OR count > {CODES_PER_PART}"))


def _index_frequent_products(line_counts: DataFrame, min_lines: int) -> DataFrame:
    """Assign a ``product`` index to codes on at least ``min_lines`` lines, most frequent first."""
    frequent = line_counts.filter(
        f"stock_code IS NOT NULL AND count >= {min_lines}"
    ).drop(*_BASKET_KEYS)
    indexed = with_global_row_number(
        frequent, [F.desc("count"), "stock_code"], "product"
    )
    return indexed.selectExpr("int(product) AS product", "stock_code")


def _collect_basket_items(
    lines: DataFrame, line_counts: DataFrame, codes: DataFrame
) -> DataFrame:
    """Collect sorted, distinct ``products`` per basket, or per ``part`` of a large basket.

    Checkpointing preserves partitioning, so each downstream task reads about ``LINES_PER_TASK``
    lines. A Parquet input split with such a narrow schema would hold many times more.
    """
    large_baskets = line_counts.filter("invoice_no IS NOT NULL").drop("stock_code")
    num_parts = F.ceil(F.col("count") / CODES_PER_PART)
    return materialize(
        join_dimension(
            join_dimension(lines, large_baskets, *_BASKET_KEYS, how="left"),
            codes,
            "stock_code",
            how="left",
        )
        .select(
            *_BASKET_KEYS,
            F.pmod(F.xxhash64("stock_code"), num_parts).alias("part"),
            "product",
        )
        .repartition(
            _estimate_num_tasks(
                line_counts.filter("invoice_no IS NULL"), "count", LINES_PER_TASK
            ),
            *_BASKET_PART_KEYS,
        )
        .groupBy(*_BASKET_PART_KEYS)
        .agg(F.sort_array(F.collect_set("product")).alias("products"))
    )


class Baskets(NamedTuple):
    """Clean lines grouped by customer and invoice, so reports can avoid rescanning the lines.

    Attributes:
        items: each invoice's ``products``, in a single row or one row per ``part``.
        codes: lookup table from ``product`` index to ``stock_code``.
        min_lines: minimum number of lines for a stock code to be included.
    """

    items: DataFrame
    codes: DataFrame
    min_lines: int

    @classmethod
    def of(cls, clean: DataFrame, min_lines: int = MIN_SHARED_BASKETS) -> Self:
        """Eagerly build baskets from lines with a stock code, including unnumbered invoices."""
        lines = clean.filter("stock_code IS NOT NULL").select(
            *_BASKET_KEYS, "stock_code"
        )
        line_counts = _count_code_and_basket_lines(lines)
        codes = _index_frequent_products(line_counts, min_lines)
        return cls(_collect_basket_items(lines, line_counts, codes), codes, min_lines)

    def purchases(self) -> DataFrame:
        """Return the ``customer_id`` and ``stock_code`` of each product on each invoice."""
        customer_products = self.items.selectExpr(
            "customer_id", "explode(products) AS product"
        )
        return join_dimension(customer_products, self.codes, "product").drop("product")


def _shared_baskets(
    small: DataFrame, large: DataFrame, num_partitions: int
) -> DataFrame:
    """Count the baskets containing each product pair, where ``partner`` has the lower index.

    Each product is shuffled with an array of its partners, rather than as one row per pair. The
    most frequent products have the lowest indices and therefore the fewest partners. A basket's
    first product has none and is skipped. Large baskets are split across tasks to limit skew.
    """
    large_chunks = (
        large.filter("size(products) > 1")
        .selectExpr(
            "*", f"explode(sequence(1, size(products) - 1, {CODES_PER_PART})) AS start"
        )
        .selectExpr(
            f"slice(products, 1, start + {CODES_PER_PART}) AS products", "start"
        )
        .repartition(
            _estimate_num_tasks(
                large, "bigint(pow(size(products), 2) / 2)", PAIRS_PER_TASK
            )
        )
    )
    return (
        small.filter("size(products) > 1")
        .withColumn("start", F.lit(1))
        .union(large_chunks)
        .selectExpr("products", "explode(sequence(start, size(products) - 1)) AS place")
        .selectExpr(
            "products[place] AS product", "slice(products, 1, place) AS partners"
        )
        .repartition(num_partitions, "product")
        .selectExpr("product", "explode(partners) AS partner")
        .groupBy("product", "partner")
        .agg(F.count("*").alias("shared_baskets"))
    )


def bought_together(
    clean: DataFrame | Baskets,
    max_partners: int = MAX_PARTNERS,
    min_shared: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Return each product's most frequent co-purchases with lift above 1, and their confidence.

    A basket is the set of stock codes on one customer's invoice. Lines without an invoice number
    are excluded. Pass precomputed ``Baskets`` to avoid rescanning the lines.
    """
    has_invoice_no = F.col("invoice_no") != "nan"
    baskets = (
        clean
        if isinstance(clean, Baskets)
        else Baskets.of(clean.filter(has_invoice_no), min_shared)
    )
    if min_shared < baskets.min_lines:
        raise ValueError(
            f"these baskets lack the codes on fewer than {baskets.min_lines} lines"
        )
    items = baskets.items.filter(has_invoice_no)
    codes = baskets.codes
    small_baskets = items.filter("part IS NULL").select("products")
    large_baskets = spill(
        items.filter("part IS NOT NULL")
        .groupBy(*_BASKET_KEYS)
        .agg(F.sort_array(F.flatten(F.collect_list("products"))).alias("products"))
        .select("products")
    )
    all_baskets = small_baskets.union(large_baskets)
    counts = (
        all_baskets.selectExpr("posexplode(products) AS (place, product)")
        .groupBy("product")
        .agg(F.count("*").alias("baskets"), F.sum("place").alias("pairs"))
    )
    counts = materialize(join_dimension(counts, codes, "product"))
    num_baskets = all_baskets.count()
    frequent = counts.filter(f"baskets >= {min_shared}").select(
        "product", "stock_code", "baskets"
    )
    symmetric_pairs = "stack(2, product, partner, partner, product)"
    pair_counts = materialize(
        _shared_baskets(
            small_baskets,
            large_baskets,
            _estimate_num_tasks(counts, "pairs", PAIRS_PER_TASK),
        )
        .filter(F.col("shared_baskets") >= min_shared)
        .selectExpr(f"{symmetric_pairs} AS (product, partner)", "shared_baskets")
    )
    partner_counts = frequent.toDF("partner", "partner_code", "partner_baskets")
    rank_window = Window.partitionBy("stock_code").orderBy(
        F.desc("shared_baskets"), "partner_code"
    )
    as_decimal = "CAST({} AS decimal(19, 0))".format
    return (
        join_dimension(
            join_dimension(pair_counts, frequent, "product"), partner_counts, "partner"
        )
        .filter(
            f"{as_decimal('shared_baskets')} * {num_baskets} > {as_decimal('baskets')} * partner_baskets"
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= max_partners)
        .selectExpr(
            "stock_code",
            "position",
            "partner_code",
            "baskets",
            "partner_baskets",
            "shared_baskets",
            "shared_baskets / baskets AS confidence",
            f"shared_baskets * {num_baskets}D / (double(baskets) * partner_baskets) AS lift",
        )
    )


def next_best_offers(clean: DataFrame, association_rules: DataFrame) -> DataFrame:
    """Recommend the highest-confidence partner product that each customer has not yet bought.

    The first pass joins each purchase to its product's top rule only. The remaining rules matter
    only if the customer already bought that partner, and are checked only if they outrank the
    customer's best first-pass offer.
    """
    purchases = clean.select("customer_id", "stock_code").filter(
        "customer_id IS NOT NULL AND stock_code IS NOT NULL"
    )
    distinct_purchases = purchases.distinct()
    join_keys = ["customer_id", "partner_code"]
    rule = F.struct("rank", "partner_code", "stock_code")
    rules_by_product = materialize(
        association_rules.withColumn("rank", -F.col("confidence"))
        .groupBy("stock_code")
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )
    top_rules = rules_by_product.selectExpr("inline(slice(rules, 1, 1))")
    # Both sides of the join reuse the shuffle that deduplicates the purchases.
    first_pass = spill(
        join_dimension(distinct_purchases, top_rules, "stock_code")
        .join(
            distinct_purchases.toDF(*join_keys).withColumn("owned", F.lit(True)),
            join_keys,
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("owned").isNull(), rule)).alias("best"),
            F.collect_list(F.when(F.col("owned"), F.col("stock_code"))).alias(
                "blocked"
            ),
        )
    )
    fallback_purchases = first_pass.selectExpr(
        "customer_id", "best", "explode(blocked) AS stock_code"
    )
    fallback_offers = (
        join_dimension(fallback_purchases, rules_by_product, "stock_code")
        .selectExpr(
            "customer_id",
            "inline(filter(rules, (rule, index) -> index > 0 AND (best IS NULL OR rule < best)))",
        )
        .join(purchases.toDF(*join_keys), join_keys, "left_anti")
    )
    return (
        first_pass.filter("best IS NOT NULL")
        .selectExpr("customer_id", "best.*")
        .unionByName(fallback_offers)
        .groupBy("customer_id")
        .agg(F.min(rule).alias("best"))
        .selectExpr(
            "customer_id",
            "best.partner_code AS offer_code",
            "best.stock_code AS because_of",
            "-best.rank AS confidence",
        )
    )
