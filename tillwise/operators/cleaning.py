"""Clean raw invoice lines for use by all downstream reports.

Five rules apply in order. The first four are row-level filters. The fifth trims price outliers
using percentiles of the lines that pass the first four, so cleaning is not idempotent. Duplicate
lines are kept because the same item can be scanned twice.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.quantiles import percentiles_from_counts
from tillwise.distributed.workspace import materialize
from tillwise.functions.money import line_total, split_line_total
from tillwise.functions.text import require_parsed, parse_time, strip_whitespace
from tillwise.functions.times import month_label, weekday_name
from tillwise.schema import INVOICE_LINES_SCHEMA, normalize_headers, require_columns

RULES = (
    "missing_customer",
    "cancelled",
    "non_positive_quantity",
    "non_positive_price",
    "price_outlier",
)

# Cancelled-invoice prefix, placeholder for null invoice numbers, and price percentile bounds.
CANCELLATION_PREFIX = "C"
UNNUMBERED_INVOICE = "nan"
LOWER_PERCENTILE = 0.01
UPPER_PERCENTILE = 0.99

# The only columns required by the revenue, order and customer reports.
SALE_COLUMNS = ("invoice_no", "customer_id", "invoice_date", "total_amount")


class PriceBounds(NamedTuple):
    """Inclusive price bounds for outlier removal; ``None`` if there were no prices."""

    lower: float | None = None
    upper: float | None = None

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        lower: float = LOWER_PERCENTILE,
        upper: float = UPPER_PERCENTILE,
    ) -> Self:
        """Compute percentile bounds from price counts, as returned by ``count_lines_by_price``."""
        return cls(
            *percentiles_from_counts(
                counts.select("unit_price", "count"), [lower, upper]
            )
        )

    def admit(self, price: Column) -> Column:
        """Check whether ``price`` is within the bounds. Always true if the bounds are unset."""
        return (
            F.lit(True) if self.lower is None else price.between(self.lower, self.upper)
        )


def _has_customer_id() -> Column:
    return F.col("customer_id").isNotNull()


def _is_not_cancelled(prefix: str = CANCELLATION_PREFIX) -> Column:
    invoice_no = F.col("invoice_no")
    return invoice_no.isNull() | ~invoice_no.startswith(prefix)


def _has_positive_quantity() -> Column:
    return F.col("quantity") > 0


def _has_positive_price() -> Column:
    return (F.col("unit_price") > 0) & ~F.isnan("unit_price")


def drop_missing_customers(lines: DataFrame) -> DataFrame:
    """Drop guest purchases, which have a null ``customer_id``. Blank IDs are kept."""
    return lines.filter(_has_customer_id())


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop lines whose invoice number starts with exactly ``prefix``. The original sale is kept."""
    return lines.filter(_is_not_cancelled(prefix))


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity is null, zero or negative."""
    return lines.filter(_has_positive_quantity())


def keep_positive_price(lines: DataFrame) -> DataFrame:
    """Drop lines whose price is null, NaN, zero or negative."""
    return lines.filter(_has_positive_price())


def valid_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that pass the four row-level rules."""
    return (
        raw.transform(drop_missing_customers)
        .transform(drop_cancellations)
        .transform(keep_positive_quantity)
        .transform(keep_positive_price)
    )


def count_lines_by_price(lines: DataFrame) -> DataFrame:
    """Count lines per ``unit_price`` and materialize the result."""
    return materialize(lines.groupBy("unit_price").count())


def price_bounds(
    raw: DataFrame, lower: float = LOWER_PERCENTILE, upper: float = UPPER_PERCENTILE
) -> PriceBounds:
    """Compute exact price percentiles of the valid lines, weighting each line equally.

    The bounds are computed eagerly so later scans can use them as literals for predicate pushdown.
    """
    return PriceBounds.from_counts(count_lines_by_price(valid_lines(raw)), lower, upper)


def trim_price_outliers(
    lines: DataFrame, lower: float = LOWER_PERCENTILE, upper: float = UPPER_PERCENTILE
) -> DataFrame:
    """Keep the lines priced within the given percentiles of ``lines``, inclusive."""
    bounds = PriceBounds.from_counts(count_lines_by_price(lines), lower, upper)
    return lines.filter(bounds.admit(F.col("unit_price")))


def first_failed_rule(bounds: PriceBounds) -> Column:
    """Return the name of the first rule a raw line fails, or null if it passes them all."""
    checks = (
        _has_customer_id(),
        _is_not_cancelled(),
        _has_positive_quantity(),
        _has_positive_price(),
        bounds.admit(F.col("unit_price")),
    )
    return F.coalesce(
        *[F.when(~check.eqNullSafe(True), rule) for rule, check in zip(RULES, checks)]
    )


def normalize_ids(lines: DataFrame) -> DataFrame:
    """Trim whitespace from customer IDs and fill null invoice numbers with a shared placeholder."""
    return lines.withColumns(
        {
            "invoice_no": F.coalesce(
                F.col("invoice_no").cast("string"), F.lit(UNNUMBERED_INVOICE)
            ),
            "customer_id": strip_whitespace(F.col("customer_id").cast("string")),
        }
    )


def parse_invoice_dates(lines: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse a string ``invoice_date`` as ``timestamp_ntz``; malformed values fail the job.

    ``formats`` are Spark datetime patterns to try after the two default point-of-sale formats. A
    non-string column is left unchanged.
    """
    if dict(lines.dtypes).get("invoice_date") != "string":
        return lines
    raw_date = F.col("invoice_date")
    fallbacks = [
        F.from_csv(
            raw_date,
            "time timestamp_ntz",
            {"timestampNTZFormat": pattern, "sep": "\x1f"},
        ).time
        for pattern in formats
    ]
    parsed = F.coalesce(parse_time(raw_date), *fallbacks)
    return lines.withColumn(
        "invoice_date", require_parsed(parsed, raw_date, "invoice_date")
    )


def line_amount(lines: DataFrame) -> DataFrame:
    """Add ``total_amount``, quantity times price, as an exact decimal."""
    return lines.withColumn(
        "total_amount", line_total(F.col("quantity"), F.col("unit_price"))
    )


def with_raw_line_amount(raw: DataFrame) -> DataFrame:
    """Add ``total_amount`` as a double, to support amounts that would overflow a decimal."""
    decimal_amount, overflow_amount = split_line_total(
        F.col("quantity"), F.col("unit_price")
    )
    return raw.withColumn(
        "total_amount", decimal_amount.cast("double") + overflow_amount
    )


def calendar_features(lines: DataFrame) -> DataFrame:
    """Add ``year_month``, ``day_of_week`` and ``hour``, which are null on undated lines."""
    invoice_date = F.col("invoice_date")
    return lines.withColumns(
        {
            "year_month": month_label(invoice_date),
            "day_of_week": weekday_name(F.weekday(invoice_date)),
            "hour": F.hour(invoice_date),
        }
    )


def validate_raw_schema(raw: DataFrame) -> DataFrame:
    """Normalize column names and raise ``SchemaError`` on a mismatch. Dates may remain strings."""
    lines = normalize_headers(raw)
    require_columns(parse_invoice_dates(lines), INVOICE_LINES_SCHEMA)
    return lines


def filter_and_normalize_lines(
    raw: DataFrame, bounds: PriceBounds | None = None
) -> DataFrame:
    """Return the lines that pass all five rules, with normalized IDs and parsed dates."""
    lines = validate_raw_schema(raw)
    bounds = bounds or price_bounds(lines)
    return (
        valid_lines(lines)
        .filter(bounds.admit(F.col("unit_price")))
        .transform(normalize_ids)
        .transform(parse_invoice_dates)
    )


def clean_transactions(raw: DataFrame, bounds: PriceBounds | None = None) -> DataFrame:
    """Apply the five rules, normalize the IDs and add the amount and calendar columns.

    By default, ``bounds`` are computed from ``raw``. With explicit bounds this is only a filter and
    projection, so it supports streaming. String dates are parsed only on lines that pass the rules.
    """
    return (
        filter_and_normalize_lines(raw, bounds)
        .transform(line_amount)
        .transform(calendar_features)
    )


def deduplicate_sales(feed: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Clean a stored feed and return distinct rows of ``line_id`` and ``SALE_COLUMNS``."""
    return clean_transactions(feed, bounds).select("line_id", *SALE_COLUMNS).distinct()


def drop_undated_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``invoice_date``."""
    return lines.filter(F.col("invoice_date").isNotNull())
