"""Report tests on small inputs, with hand-computed results for ties, nulls and boundaries."""

from datetime import date

from tests.support import assert_same_rows, at, make_event, make_df, line, rows
from tillwise.distributed.constants import literal_table
from tillwise.operators import (
    backtest,
    baskets,
    campaigns,
    cleaning,
    cohorts,
    distributions,
    history,
    quality,
    sales,
    sensitivity,
    visits,
)


def make_segments_df(spark, *customers):
    schema = "customer_id string, segment string, recency bigint, monetary double"
    return literal_table(spark, customers, schema)


def make_sale(
    customer_id: str, timestamp: str | None, quantity: int = 1, **overrides
) -> dict:
    """Build an invoice line with a unit price of 1 and its timestamp as the invoice number."""
    defaults = {
        "invoice_no": str(timestamp),
        "invoice_date": timestamp and at(timestamp),
        "unit_price": 1.0,
    }
    return line(customer_id=customer_id, quantity=quantity, **defaults | overrides)


def clean(spark, *lines):
    raw_df = make_df(spark, "invoice_lines", lines)
    return cleaning.clean_transactions(raw_df, cleaning.PriceBounds(0.0, 9.0))


def steps(spark, *records):
    """Build funnel events from (visitor, customer, stage, hour) tuples, duplicating each event."""
    events = [
        make_event(
            event_id,
            stage,
            f"2024-01-10 {hour}:00",
            visitor_id=visitor_id,
            customer_id=customer_id,
        )
        for event_id, (visitor_id, customer_id, stage, hour) in enumerate(records)
    ]
    return make_df(spark, "funnel_events", events * 2)


def test_abandoned_carts(spark):
    events_df = steps(
        spark,
        *[(1, "paid at once", stage, 10) for stage in ("cart", "paid")],
        *[(2, "a", stage, 10) for stage in ("cart", "paid")],
        (2, "a", "cart", 11),
        (3, " a\t", "cart", 12),
        (3, "a", "checkout", 12),
        (4, "stranger", "checkout", 10),
        (4, "stranger", "cart", 11),
        (5, None, "cart", 11),
        (6, " ", "cart", 11),
    )
    customers_df = make_segments_df(spark, ("a", "Loyal", 1, 9.0))
    assert sorted(rows(campaigns.abandoned_carts(events_df, customers_df))) == [
        ("a", at("2024-01-10 12:00"), 2, True, "Loyal", 9.0),
        ("stranger", at("2024-01-10 11:00"), 1, False, None, None),
    ]


def test_win_back_list(spark):
    lines_df = clean(
        spark,
        make_sale("9", "2024-01-02", 2, stock_code="B", country="Spain"),
        make_sale("9", "2024-01-02", 1, stock_code="A", country="Malta"),
        make_sale("9", None, 1, stock_code="A", country="Chile"),
        make_sale("9", "2024-01-03", 5, stock_code=None, country=None),
        make_sale("10", "2024-01-03", 9, stock_code=None, country=None),
    )
    scored = [
        ("9", "At Risk", 5, 9.0),
        ("10", "At Risk", 5, 9.0),
        ("1", "Lost", 5, 99.0),
    ]
    assert sorted(
        rows(campaigns.win_back_list(lines_df, make_segments_df(spark, *scored)))
    ) == [
        ("10", 1, 5, 9.0, None, None),
        ("9", 2, 5, 9.0, "Malta", "A"),
    ]


def test_overdue_customers(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-04", "2024-01-30"]
    lines = [
        make_sale(customer_id, day)
        for customer_id in ("late", "just in time")
        for day in days
    ]
    lines += [
        make_sale("rare", timestamp)
        for timestamp in [*days[:3], "2024-01-04 18:00", None]
    ]
    scored = [
        ("late", "New", 7, 4.0),
        ("just in time", "New", 6, 4.0),
        ("rare", "New", 99, 5.0),
    ]
    result_df = campaigns.overdue_customers(
        clean(spark, *lines), make_segments_df(spark, *scored)
    )
    assert rows(result_df) == [("late", "New", 4.0, 7, 4, 2.0)]


def test_segment_history_and_migration(spark):
    lines_df = clean(
        spark,
        make_sale("a", "2024-01-31 23:59", 5, invoice_no="1"),
        make_sale("a", "2024-03-01 00:00", 1, invoice_no="1"),
        make_sale("b", "2024-01-01 00:00", 5),
        make_sale("b", None, 100),
        make_sale("c", "2024-03-31 00:00", 9),
    )
    history_df = history.segment_history(lines_df)
    assert sorted(rows(history_df)) == [
        ("2024-01", "a", 0, 1, 5, 5, 1, 1, 7, "New"),
        ("2024-01", "b", 31, 1, 5, 1, 5, 1, 7, "At Risk"),
        ("2024-03", "a", 31, 1, 6, 3, 1, 3, 7, "New"),
        ("2024-03", "b", 91, 1, 5, 1, 3, 1, 5, "At Risk"),
        ("2024-03", "c", 1, 1, 9, 5, 5, 5, 15, "Champion"),
    ]
    assert sorted(rows(history.segment_migration(history_df))) == [
        ("2024-01", "Absent", "At Risk", 1, 0.5),
        ("2024-01", "Absent", "New", 1, 0.5),
        ("2024-03", "Absent", "Champion", 1, 1.0),
        ("2024-03", "At Risk", "At Risk", 1, 1.0),
        ("2024-03", "New", "New", 1, 1.0),
    ]


def test_segment_backtest_with_cutoff_on_january_first(spark):
    lines_df = clean(
        spark,
        make_sale("a", "2023-12-31 23:59", 2),
        make_sale("a", "2024-01-01 00:00", 7),
        make_sale("b", "2023-06-01", 1),
        make_sale("b", None, 50),
        make_sale("newcomer", "2024-03-30", 9),
    )
    assert sorted(rows(backtest.backtest_segments(lines_df))) == [
        ("At Risk", 1, 0, 0.0, 0.0, 0.0),
        ("Loyal", 1, 1, 7.0, 1.0, 7.0),
    ]


def test_cohort_retention(spark):
    timestamps = ["2023-12-31 23:59", "2024-01-01", "2024-01-01", "2024-03-15", None]
    lines_df = clean(
        spark,
        make_sale("b", "2023-12-01", 4),
        *[make_sale("a", ts) for ts in timestamps],
    )
    assert sorted(rows(cohorts.cohort_retention(lines_df))) == [
        ("2023-12", 0, 2, 5.0, 2, 1.0),
        ("2023-12", 1, 1, 2.0, 2, 0.5),
        ("2023-12", 3, 1, 1.0, 2, 0.5),
    ]


def test_repeat_purchase_curve(spark):
    purchase_days = {
        "a": (1, 1, 3, 4),
        "b": (1, 6),
        "c": (1,),
        "seen two days": (4,),
        "seen one day": (5,),
    }
    lines = [
        make_sale(customer_id, f"2024-01-0{day}")
        for customer_id, days in purchase_days.items()
        for day in days
    ]
    curve_df = cohorts.repeat_purchase_curve(clean(spark, make_sale("c", None), *lines))
    assert_same_rows(
        rows(curve_df), [(2, 4, 1, 1 / 4), (5, 2, 1, 1 - 3 / 4 * 1 / 2)], ordered=True
    )


def test_rolling_active_customers(spark):
    lines_df = clean(
        spark,
        make_sale("a", "2024-01-01", 1),
        make_sale("b", "2024-01-01", 2),
        make_sale("b", "2024-01-30 23:59", 4),
        make_sale("c", "2024-01-31", 8),
        make_sale("d", None, 16),
    )
    assert sorted(rows(sales.rolling_active_customers(lines_df))) == [
        (date(2024, 1, 1), 2, 3.0, 2, 3.0),
        (date(2024, 1, 30), 1, 4.0, 2, 7.0),
        (date(2024, 1, 31), 1, 8.0, 2, 12.0),
    ]


def test_revenue_concentration(spark):
    metrics_df = make_segments_df(
        spark, ("a", None, 1, 4.0), ("b", None, 1, 2.0), ("c", None, 1, 4.0)
    )
    bands = (
        [(1, 4.0, 4.0, 0.4)] * 33
        + [(2, 8.0, 4.0, 0.8)] * 33
        + [(3, 10.0, 2.0, 1.0)] * 34
    )
    expected = [(percent, *band) for percent, band in enumerate(bands, start=1)]
    assert sorted(rows(distributions.revenue_concentration(metrics_df))) == expected


def test_net_spend_segments(spark):
    refunds = [
        make_sale(customer_id, None, -6, invoice_no="C1")
        for customer_id in ("b", " b ", "stranger")
    ]
    ignored = [make_sale("a", None, -1, invoice_no="c1")]
    ignored.append(make_sale("a", None, -1, invoice_no="C2", unit_price=2.0))
    raw_lines = [
        make_sale("a", "2024-01-01", 5),
        make_sale("b", "2024-02-01", 10),
        *refunds,
        *ignored,
    ]
    assert sorted(
        rows(sensitivity.net_spend_segments(make_df(spark, "invoice_lines", raw_lines)))
    ) == [
        ("a", 5.0, "Lost", 0.0, 5.0, 5, "Lost"),
        ("b", 10.0, "Champion", 12.0, -2.0, 1, "Loyal"),
    ]


def test_price_trim_sensitivity(spark):
    raw_lines = [
        make_sale("a", "2024-01-01", 2),
        make_sale("b", None),
        make_sale("c", "2024-02-01", unit_price=900.0),
    ]
    assert sorted(
        rows(
            sensitivity.price_trim_sensitivity(
                make_df(spark, "invoice_lines", raw_lines)
            )
        )
    ) == [
        ("Absent", "Champion", 1, 0.0, 900.0),
        ("Loyal", "Lost", 1, 2.0, 2.0),
        ("Unscored", "Unscored", 1, 1.0, 1.0),
    ]


def test_untrimmed_totals_include_prices_that_overflow_decimal(spark):
    raw_lines = [
        make_sale("a", "2024-01-01", 2),
        make_sale("b", None),
        make_sale("c", "2024-02-01", unit_price=1e35),
    ]
    assert sorted(
        rows(
            sensitivity.price_trim_sensitivity(
                make_df(spark, "invoice_lines", raw_lines)
            )
        )
    ) == [
        ("Absent", "Champion", 1, 0.0, 1e35),
        ("Loyal", "Lost", 1, 2.0, 2.0),
        ("Unscored", "Unscored", 1, 1.0, 1.0),
    ]


def test_audit_handles_decimal_overflow_and_keeps_other_amounts_exact(spark):
    raw_lines = [
        *[make_sale("a", "2024-01-01", unit_price=0.1)] * 3,
        make_sale("a", "2024-01-01", 2, unit_price=1e35),
        make_sale("a", "2024-01-01", unit_price=float("inf")),
        *[
            make_sale("a", "2024-01-01", quantity, unit_price=1e35)
            for quantity in (-1, 0, None)
        ],
        *[make_sale("a", "2024-02-01", unit_price=9e33)] * 2,
    ]
    audit_df = quality.cleaning_audit_by_month(
        make_df(spark, "invoice_lines", raw_lines), cleaning.PriceBounds(0.0, 9.0)
    )
    assert sorted(rows(audit_df.select("year_month", "line_count", "amount"))) == [
        ("2024-01", 2, 2e35),
        ("2024-01", 3, -1e35),
        ("2024-01", 3, 0.3),
        ("2024-02", 2, 1.8e34),
    ]


def test_raw_line_amount_supports_any_finite_price(spark):
    expected = {
        (3, 0.1): 0.3,
        (-2, 1e35): -2e35,
        (None, 1e35): None,
        (1, float("inf")): None,
    }
    raw_lines = [
        line(quantity=quantity, unit_price=price) for quantity, price in expected
    ]
    lines = cleaning.with_raw_line_amount(
        make_df(spark, "invoice_lines", raw_lines)
    ).collect()
    assert {
        (row.quantity, row.unit_price): row.total_amount for row in lines
    } == expected


def test_funnel_by_segment(spark):
    events_df = steps(
        spark,
        (1, "undated", "visit", 10),
        (1, " a", "browse", 11),
        (1, None, "cart", 12),
        (2, "a", "visit", 10),
        (3, "", "visit", 10),
        (4, "stranger", "browse", 10),
        (5, "undated", "visit", 10),
    )
    customers_df = make_segments_df(
        spark, ("a", "Loyal", 1, 1.0), ("undated", None, None, 1.0)
    )
    users_by_segment = {}
    for row in (
        visits.funnel_by_segment(events_df, customers_df)
        .orderBy("stage_order")
        .collect()
    ):
        users_by_segment.setdefault(row.segment, []).append(row.users)
    assert users_by_segment == {
        "Loyal": [2, 1, 1, 0, 0],
        "Guest": [1, 0, 0, 0, 0],
        "Absent": [0, 0, 0, 0, 0],
        "Unscored": [1, 0, 0, 0, 0],
    }


def test_bought_together_and_offers_with_chunked_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "CODES_PER_PART", 2)
    purchases = {"a": "AABE", "b": "ABE", "c": "AE", "d": "E"}
    lines = [
        make_sale(customer_id, None, stock_code=code)
        for customer_id, codes in purchases.items()
        for code in codes
    ]
    lines = clean(spark, *lines, make_sale("d", None, stock_code="B", invoice_no=None))
    rules_df = baskets.bought_together(lines, min_shared=2)
    expected = [
        ("A", 1, "B", 3, 2, 2, 2 / 3, 4 / 3),
        ("B", 1, "A", 2, 3, 2, 1.0, 4 / 3),
    ]
    assert_same_rows(rows(rules_df), expected)
    offers_df = baskets.next_best_offers(lines, rules_df)
    assert_same_rows(rows(offers_df), [("c", "B", "A", 2 / 3), ("d", "A", "B", 1.0)])


def test_next_best_offers_skip_already_purchased_products(spark):
    rules = [
        ("A", "B", 0.9),
        ("A", "C", 0.8),
        ("A", "D", 0.5),
        ("B", "E", 0.5),
        ("F", "D", 0.6),
    ]
    schema = "stock_code string, partner_code string, confidence double"
    purchases = {
        "first": "A",
        "second": "AB",
        "tie": "ABC",
        "other": "ABCF",
        "only": "ABCE",
    }
    purchases["none"] = "ABCDE"
    lines = [
        make_sale(customer_id, None, stock_code=code)
        for customer_id, codes in purchases.items()
        for code in codes
    ]
    offers_df = baskets.next_best_offers(
        clean(spark, *lines), literal_table(spark, rules, schema)
    )
    assert sorted(rows(offers_df)) == [
        ("first", "B", "A", 0.9),
        ("only", "D", "A", 0.5),
        ("other", "D", "F", 0.6),
        ("second", "C", "A", 0.8),
        ("tie", "D", "A", 0.5),
    ]
