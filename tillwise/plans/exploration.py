"""Exploratory analysis of a new dataset, from column profiling to segment validation."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import reports
from tillwise.clustering.validation import validate_segments
from tillwise.distributed.workspace import run_concurrently, spill
from tillwise.functions.money import money_as_double
from tillwise.operators import (
    cleaning,
    distributions,
    funnel,
    quality,
    rfm,
    sales,
    segments,
)
from tillwise.paths import join_path
from tillwise.plans.ingestion import ingest_exports
from tillwise.sources.csv_files import write_results
from tillwise.sources.tables import write_tables
from tillwise.sources.till_exports import read_exports

TOP_COUNTRIES = 10


@dataclass(frozen=True)
class ExplorationResult:
    """The outputs of a run: small Parquet ``findings`` tables and two CSV ``results``."""

    findings: dict[str, DataFrame]
    results: dict[str, DataFrame]

    def verdict(self) -> DataFrame:
        """Return each segment's revenue metrics and whether most of it is in one fitted cluster."""
        agreement = reports.segment_cluster_agreement(self.results["rfm_results"])
        return self.results["segment_revenue"].join(agreement, "segment")


def explore(raw_lines: DataFrame, out_dir: str) -> ExplorationResult:
    """Profile and analyse raw invoice lines, overwriting previous output under ``out_dir``."""
    raw_lines = cleaning.validate_raw_schema(raw_lines)
    bounds, audit = quality.compute_bounds_and_audit(raw_lines)
    invoices = spill(
        sales.invoice_totals(cleaning.clean_transactions(raw_lines, bounds))
    )
    metrics = rfm.rfm_metrics(invoices)
    write_findings = partial(write_tables, out_dir=join_path(out_dir, "findings"))

    def write_sales_reports() -> dict[str, DataFrame]:
        compound_funnel = funnel.estimate_funnel_compound(metrics)
        return write_findings(
            {
                "column_profile": quality.column_profile(raw_lines),
                "cleaning_audit": audit,
                "monthly_sales": sales.monthly_sales(invoices),
                "country_stats": sales.country_stats(invoices).limit(TOP_COUNTRIES),
                "conversion_funnel_compound": funnel.with_funnel_rates(compound_funnel),
                "describe_rfm": distributions.describe_rfm(metrics),
            }
        )

    def write_segment_reports() -> list[dict[str, DataFrame]]:
        customers = rfm.score_and_segment(metrics).select(*rfm.SEGMENT_COLUMNS)
        validation = validate_segments(customers)
        findings = {
            "segment_counts": segments.segment_counts(customers),
            "kmeans_sweep": validation.sweep,
            "cluster_profile": reports.cluster_profile(validation.customers),
            "segment_cluster_crosstab": reports.segment_cluster_crosstab(
                validation.customers
            ),
        }
        results = {
            "rfm_results": money_as_double(validation.customers),
            "segment_revenue": segments.segment_revenue(customers).drop("avg_recency"),
        }
        return run_concurrently(
            raw_lines.sparkSession,
            partial(write_findings, findings),
            partial(write_results, results, out_dir),
        )

    sales_findings, (segment_findings, results) = run_concurrently(
        raw_lines.sparkSession, write_sales_reports, write_segment_reports
    )
    return ExplorationResult(sales_findings | segment_findings, results)


def explore_exports(
    spark: SparkSession, exports_path: str, out_dir: str
) -> ExplorationResult:
    """Ingest and explore till exports, quarantining unreadable input under ``out_dir``."""
    return explore(ingest_exports(read_exports(spark, exports_path), out_dir), out_dir)
