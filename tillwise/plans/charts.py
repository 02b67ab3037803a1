"""Aggregates for the eight standard charts, so plotting needs no line- or customer-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering.features import build_cluster_features
from tillwise.clustering.validation import best_cluster_count, kmeans_sweep
from tillwise.distributed.workspace import run_concurrently, spill
from tillwise.operators import cleaning, distributions, funnel, rfm, sales, segments
from tillwise.plans.manifest import compute_control_totals
from tillwise.sources.tables import write_tables

# Maps each chart table to the column summed for its control total.
CHARTS = {
    "peak_months": "revenue",
    "top_countries": "revenue",
    "funnel_bottlenecks": "users",
    "rfm_histograms": "customers",
    "segment_positions": "customers",
    "segment_revenue": "revenue",
    "best_cluster_count": "k",
    "rfm_correlation": "correlation",
}


def build_chart_tables(raw_lines: DataFrame) -> dict[str, DataFrame]:
    """Build every table in ``CHARTS`` from a single aggregation of the cleaned invoice lines."""
    invoices = spill(sales.invoice_totals(cleaning.clean_transactions(raw_lines)))
    metrics = rfm.rfm_metrics(invoices)
    customers, sweep, medians, histograms = run_concurrently(
        raw_lines.sparkSession,
        lambda: rfm.score_and_segment(metrics),
        lambda: kmeans_sweep(build_cluster_features(metrics)),
        lambda: distributions.rfm_medians(metrics).drop("value_count"),
        lambda: distributions.rfm_histograms(metrics),
    )
    return {
        "peak_months": sales.peak_months(sales.monthly_sales(invoices)),
        "top_countries": sales.top_countries(invoices),
        "funnel_bottlenecks": funnel.funnel_bottlenecks(
            funnel.conversion_funnel(metrics)
        ),
        "rfm_histograms": histograms.join(F.broadcast(medians), "series"),
        "segment_positions": segments.segment_positions(customers),
        "segment_revenue": segments.segment_revenue(customers),
        "best_cluster_count": best_cluster_count(sweep),
        "rfm_correlation": distributions.rfm_correlation(customers),
    }


def export_chart_tables(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the chart tables under ``out_dir`` and return control totals of the written data."""
    return compute_control_totals(
        write_tables(build_chart_tables(raw_lines), out_dir), CHARTS, "chart"
    )
