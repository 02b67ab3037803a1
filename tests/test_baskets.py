"""Tests for market basket analysis: edge-case invoice lines and partitioning."""

import pytest

from tests.support import assert_matches_sql, line, write_shop
from tillwise.distributed import joins
from tillwise.operators import baskets
from tillwise.queries import inputs, sales, sales_sql


def make_basket(customer_id, invoice_no, stock_codes) -> list[dict]:
    return [
        line(customer_id=customer_id, invoice_no=invoice_no, stock_code=code)
        for code in stock_codes
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    # Synthetic data with null and empty keys, duplicate lines, and one basket holding most lines.
    lines = [
        *[
            record
            for n in range(6)
            for record in make_basket(f"c{n}", "1", ["A", "B", "", None, "A"])
        ],
        *[record for n in range(6) for record in make_basket("", f"2{n}", "BCDEF")],
        *[
            record
            for n in range(9)
            for record in make_basket("rare", f"3{n}", [f"R{n}"])
        ],
        *make_basket("reseller", "4", "ABCDEFGH" * 30),
        *make_basket("repeater", "5", "A" * 9),
        *make_basket("codeless", "6", [None] * 5),
        *make_basket("unnumbered", None, "ACD"),
        *make_basket(None, "7", "AB"),
    ]
    return write_shop(tmp_path_factory.mktemp("baskets"), invoice_lines=lines)


@pytest.mark.parametrize(
    "codes_per_part, broadcast_bytes", [(256, 2**20), (2, 2**20), (3, 0)]
)
def test_product_pairs_match_sql_across_chunk_sizes_and_join_strategies(
    spark, shop, monkeypatch, codes_per_part, broadcast_bytes
):
    monkeypatch.setattr(baskets, "CODES_PER_PART", codes_per_part)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_matches_sql(
        sales.bought_together(spark, shop), sales_sql.BOUGHT_TOGETHER, shop
    )


def test_pairing_partition_count_scales_with_line_count(spark, shop, monkeypatch):
    partition_counts = []
    original_shared_baskets = baskets._shared_baskets

    def record_partition_count(items_df, *args):
        partition_counts.append(items_df.rdd.getNumPartitions())
        return original_shared_baskets(items_df, *args)

    monkeypatch.setattr(baskets, "_shared_baskets", record_partition_count)
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 8)
    sales.bought_together(spark, shop)
    lines_in_baskets = 312
    assert partition_counts[0] >= lines_in_baskets // 8


def test_precomputed_baskets_match_sql_and_reject_lower_min_shared(spark, shop):
    precomputed_baskets = baskets.Baskets.of(inputs.load_clean_lines(spark, shop))
    assert_matches_sql(
        baskets.bought_together(precomputed_baskets), sales_sql.BOUGHT_TOGETHER, shop
    )
    with pytest.raises(ValueError, match="fewer than 5 lines"):
        baskets.bought_together(precomputed_baskets, min_shared=4)
