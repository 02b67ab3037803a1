"""Export a mailing list per value segment, with a product recommendation for each customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import money_as_double
from tillwise.operators import baskets, cleaning, rfm
from tillwise.paths import join_path
from tillwise.sources.csv_files import write_result


def write_campaign_lists(
    raw_lines: DataFrame, out_dir: str, labels: Mapping[str, str]
) -> DataFrame:
    """Overwrite the CSV lists in ``campaign_lists`` under ``out_dir`` and read them back.

    ``labels`` renames segments, and segments with the same label share a list. Partitions are
    numbered in segment order, from ``list=1``, because a label may not be a valid file name.
    """
    clean_lines = cleaning.clean_transactions(raw_lines)
    customers = rfm.customer_segments(clean_lines, labels=labels).filter(
        "segment IS NOT NULL"
    )
    # Products too infrequent for the baskets appear in no product pair, so they affect no offer.
    basket_data = baskets.Baskets.of(clean_lines)
    offers = baskets.next_best_offers(
        basket_data.purchases(), baskets.bought_together(basket_data)
    )
    ordered_labels = F.lit(
        [labels.get(segment, segment) for segment in rfm.SEGMENT_RULES]
    )
    campaign_lists = (
        customers.selectExpr("customer_id", "segment AS label", "monetary")
        .join(offers, "customer_id", "left")
        .withColumn("list", F.array_position(ordered_labels, F.col("label")))
        .transform(money_as_double)
    )
    return write_result(
        campaign_lists, join_path(out_dir, "campaign_lists"), "list"
    ).drop("list")
