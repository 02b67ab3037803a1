"""Tests for detecting invoice numbers that span multiple customers, countries or days."""

import re

from tests.support import at, make_df, line, rows
from tillwise.operators import cleaning, quality
from tillwise.operators.cleaning import PriceBounds


def test_distinct_counts_run_only_on_invoices_with_multiple_variants(spark, capsys):
    cases = {
        "repeated": {},
        "gaps": {"country": None, "invoice_date": None},
        "shared": {"customer_id": "102"},
        "moved": {"country": "france"},
        "late": {"invoice_date": at("2024-01-11")},
    }
    records = [
        line(invoice_no=name, **overrides)
        for name in cases
        for overrides in ({}, cases[name])
    ]
    clean = cleaning.clean_transactions(
        make_df(spark, "invoice_lines", records), PriceBounds(1, 9)
    )
    inconsistent_df = quality.inconsistent_invoices(clean)
    inconsistent_df.explain()
    assert re.search(
        "Expand.*REPARTITION_BY_NUM.*LeftSemi", capsys.readouterr().out, re.DOTALL
    )
    assert sorted(rows(inconsistent_df)) == [
        ("late", 1, 1, 2, 2, 5.0),
        ("moved", 1, 2, 1, 2, 5.0),
        ("shared", 2, 1, 1, 2, 5.0),
    ]
