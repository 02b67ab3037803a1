"""Tests for cleaning rule edge cases and input validation."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, make_df, line, rows
from tillwise.operators import cleaning, refunds
from tillwise.operators.cleaning import PriceBounds
from tillwise.schema import SchemaError

BOUNDS = PriceBounds(1.0, 10.0)


def test_audit_and_filter_agree_on_edge_cases(spark):
    cases = [
        ({"customer_id": None, "invoice_no": "C1", "quantity": -1}, "missing_customer"),
        ({"customer_id": " "}, None),
        ({"invoice_no": "C1", "quantity": -1}, "cancelled"),
        ({"invoice_no": "c1"}, None),
        ({"invoice_no": " C1"}, None),
        ({"invoice_no": None}, None),
        ({"quantity": 0, "unit_price": 0.0}, "non_positive_quantity"),
        ({"quantity": None}, "non_positive_quantity"),
        ({"unit_price": None}, "non_positive_price"),
        ({"unit_price": float("nan")}, "non_positive_price"),
        ({"unit_price": 1.0}, None),
        ({"unit_price": 10.0}, None),
        ({"unit_price": 10.0001}, "price_outlier"),
        ({"unit_price": float("inf")}, "price_outlier"),
    ]
    records = [
        line(stock_code=str(n), **overrides) for n, (overrides, _) in enumerate(cases)
    ]
    raw = make_df(spark, "invoice_lines", records)
    assert rows(raw.select(cleaning.first_failed_rule(BOUNDS))) == [
        (rule,) for _, rule in cases
    ]
    valid_df = cleaning.clean_transactions(raw, BOUNDS).select("stock_code")
    assert rows(valid_df) == [
        (str(n),) for n, (_, rule) in enumerate(cases) if rule is None
    ]


def test_cleaning_normalizes_lines_and_keeps_duplicates(spark):
    record = line(
        invoice_no=None,
        customer_id="\t7\xa0",
        quantity=3,
        invoice_date=at("2024-03-10 02:30"),
    )
    clean = cleaning.clean_transactions(
        make_df(spark, "invoice_lines", [record] * 2), BOUNDS
    )
    columns = (
        "invoice_no",
        "customer_id",
        "total_amount",
        "year_month",
        "day_of_week",
        "hour",
    )
    assert (
        rows(clean.select(*columns)) == [("nan", "7", 7.5, "2024-03", "Sunday", 2)] * 2
    )


def test_schema_error_reports_all_violations(spark):
    raw = (
        make_df(spark, "invoice_lines", [])
        .drop("country")
        .withColumn("quantity", F.lit("1"))
    )
    with pytest.raises(
        SchemaError, match="quantity is string, not bigint; country is missing"
    ):
        cleaning.clean_transactions(raw)


def test_unparseable_date_raises_only_for_retained_lines(spark):
    def run_cleaning(**overrides):
        raw = make_df(spark, "invoice_lines", [line(description="soon", **overrides)])
        invalid_date_df = raw.withColumn("invoice_date", F.col("description"))
        return cleaning.clean_transactions(invalid_date_df, BOUNDS).collect()

    assert run_cleaning(customer_id=None) == []
    with pytest.raises(PySparkException, match="unreadable invoice_date: soon"):
        run_cleaning()


def test_parse_invoice_dates_accepts_additional_formats(spark):
    lines = spark.createDataFrame(
        [("10.03.2024, 02:30",), ("1/2/2024 3:04",)], ["invoice_date"]
    )
    parsed = cleaning.parse_invoice_dates(lines, formats=["dd.MM.yyyy, HH:mm"])
    assert rows(parsed) == [(at("2024-03-10 02:30"),), (at("2024-01-02 03:04"),)]


def test_trim_percentiles_and_cancellation_prefix_are_configurable(spark):
    records = [line(unit_price=float(n), invoice_no="RC"[n % 2]) for n in range(1, 6)]
    raw = make_df(spark, "invoice_lines", records)
    trimmed = cleaning.trim_price_outliers(raw, lower=0.25, upper=0.75)
    assert rows(trimmed.select("unit_price")) == [(2.0,), (3.0,), (4.0,)]
    assert rows(
        cleaning.drop_cancellations(trimmed, prefix="R").select("unit_price")
    ) == [(3.0,)]


def test_refunds_match_only_prior_unreturned_purchases(spark):
    records = [
        line(invoice_no=invoice_no, quantity=units, invoice_date=at(f"2024-01-0{day}"))
        for invoice_no, units, day in [
            ("C1", -2, 1),
            ("2", 5, 3),
            ("C3", -3, 6),
            ("C4", -3, 8),
        ]
    ]
    matched = refunds.match_refunds(make_df(spark, "invoice_lines", records)).orderBy(
        "refund_date"
    )
    assert rows(matched.select("days_since_sale", "unmatched_units")) == [
        (None, 2),
        (3, 0),
        (5, 1),
    ]
