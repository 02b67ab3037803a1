"""End-to-end tests for batch jobs: return values, written output, reruns and restarts."""

import logging
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    write_shop,
)
from tillwise.plans import exploration
from tillwise.plans.report_run import STEPS, ReportRun
from tillwise.queries import (
    customers_sql,
    funnel_sql,
    quality_sql,
    sales_sql,
    segments_sql,
)
from tillwise.schema import LINE_COLUMNS
from tillwise.sources.tables import invoice_lines, write_table

REPORTS = {
    "segment_revenue": segments_sql.SEGMENT_REVENUE,
    "funnel_analysis": funnel_sql.CONVERSION_FUNNEL,
    "monthly_sales": sales_sql.MONTHLY_SALES,
    "country_stats": sales_sql.COUNTRY_STATS,
    "top_products": sales_sql.TOP_PRODUCTS,
}
CHART_TOTALS = {
    "peak_months": (sales_sql.PEAK_MONTHS, "revenue"),
    "top_countries": (sales_sql.TOP_COUNTRIES, "revenue"),
    "funnel_bottlenecks": (funnel_sql.FUNNEL_BOTTLENECKS, "users"),
    "rfm_histograms": (customers_sql.RFM_HISTOGRAMS, "customers"),
    "segment_positions": (segments_sql.SEGMENT_POSITIONS, "customers"),
    "segment_revenue": (segments_sql.SEGMENT_REVENUE, "revenue"),
    "rfm_correlation": (customers_sql.RFM_CORRELATION, "correlation"),
    "best_cluster_count": (
        f"""SELECT range AS k FROM range(2, 9) WHERE k < (
            SELECT count(DISTINCT (recency, frequency, monetary))
            FROM ({customers_sql.RFM_METRICS}) WHERE recency IS NOT NULL)""",
        "k",
    ),
}
REPORT_TOTALS = {
    "clean_invoice_lines": (quality_sql.CLEAN_INVOICE_LINES, "total_amount"),
    "customer_segments": (customers_sql.CUSTOMER_SEGMENTS, "monetary"),
    "conversion_funnel": (funnel_sql.CONVERSION_FUNNEL, "users"),
    **{
        name: (sql, "revenue")
        for name, sql in REPORTS.items()
        if name != "funnel_analysis"
    },
}


def compute_control_totals(specs, data_dir):
    selects = [
        f"SELECT '{name}', count(*), coalesce(sum({column}), 0)::DOUBLE FROM ({sql})"
        for name, (sql, column) in specs.items()
    ]
    return run_sql(" UNION ALL ".join(selects), data_dir)[1]


def with_exports_as_history(answer, output_dir):
    """Return a copy of `answer` pointing to invoice lines parsed from its till exports in Python."""
    contents = pq.read_table(f"{answer.data_dir}/invoice_files.parquet")[
        "content"
    ].to_pylist()
    records = [
        record
        for content in contents
        for record in brute_force.parse_export(content)[1]
    ]
    typed_records = filter(None, map(brute_force.typed_record, filter(None, records)))
    lines = [dict(zip(LINE_COLUMNS, values)) for values in typed_records]
    return answer._replace(data_dir=write_shop(output_dir, invoice_lines=lines))


def assert_valid_summary(answer):
    sql = f"""
        SELECT original_count, clean_count, unique_customers, total_revenue, date_range,
            overall_conversion, cart_to_checkout_loss
        FROM ({quality_sql.CLEANING_SUMMARY}) POSITIONAL JOIN ({funnel_sql.FUNNEL_KPIS})"""
    [(*metrics, silhouette)] = answer.rows
    assert_same_rows([metrics], run_sql(sql, answer.data_dir)[1])
    if answer.sql(customers_sql.RFM_METRICS)["recency"].count() > 1:
        assert 0.2 < silhouette < 1
    else:
        assert silhouette is None


def test_exploration_persists_all_findings(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sample"]
    findings = exploration.explore(
        invoice_lines(spark, data_dir), str(tmp_path)
    ).findings
    reference_sql = {
        "column_profile": quality_sql.COLUMN_PROFILE,
        "cleaning_audit": quality_sql.CLEANING_AUDIT,
        "monthly_sales": sales_sql.MONTHLY_SALES,
        "country_stats": f"{sales_sql.COUNTRY_STATS} LIMIT 10",
        "conversion_funnel_compound": funnel_sql.CONVERSION_FUNNEL_COMPOUND,
        "describe_rfm": customers_sql.DESCRIBE_RFM,
        "segment_counts": segments_sql.SEGMENT_COUNTS,
    }
    for name, sql in reference_sql.items():
        assert_matches_sql(findings[name], sql, data_dir)
    cluster_sizes = [
        dict(rows(df.groupBy("cluster").sum("customers")))
        for df in (
            findings["kmeans_sweep"].where("k = 4"),
            findings["cluster_profile"],
            findings["segment_cluster_crosstab"],
        )
    ]
    assert (
        len(cluster_sizes[0]) == 4
        and cluster_sizes[0] == cluster_sizes[1] == cluster_sizes[2]
    )


def test_restart_skips_completed_tables_and_rebuilds_partial_tables(
    spark, data_dirs, tmp_path
):
    def get_file_mtimes(name: str) -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in (tmp_path / name).iterdir()}

    raw = invoice_lines(spark, data_dirs["sample"])
    completed_tables = ReportRun(spark, str(tmp_path)).run(raw, max_tables=2)
    mtimes_before = list(map(get_file_mtimes, completed_tables))
    write_table(spark.range(1), str(tmp_path / "top_products"))

    restarted = ReportRun(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        restarted.table("top_products")
    assert set(restarted.run(raw.limit(0))) == set(STEPS) - set(completed_tables)
    assert restarted.run(raw) == []
    assert list(map(get_file_mtimes, completed_tables)) == mtimes_before
    assert_same_rows(
        rows(restarted.manifest()),
        compute_control_totals(REPORT_TOTALS, data_dirs["sample"]),
    )
