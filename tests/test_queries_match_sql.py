"""Tests that every query with a SQL equivalent matches DuckDB on typical and edge-case data."""

import pytest

from tests.support import SHOPS, Question, assert_same_rows, run_sql
from tillwise.queries import (
    clusters,
    clusters_sql,
    customers,
    customers_sql,
    funnel,
    funnel_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
)

SQL_BY_QUERY = {
    quality.clean_invoice_lines: quality_sql.CLEAN_INVOICE_LINES,
    quality.rejected_lines: quality_sql.REJECTED_LINES,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.cleaning_summary: quality_sql.CLEANING_SUMMARY,
    quality.price_trim_bounds: quality_sql.PRICE_TRIM_BOUNDS,
    quality.cleaning_audit_by_month: quality_sql.CLEANING_AUDIT_BY_MONTH,
    quality.repeated_line_impact: quality_sql.DUPLICATE_LINE_IMPACT,
    quality.inconsistent_invoices: quality_sql.INCONSISTENT_INVOICES,
    quality.matched_refunds: quality_sql.MATCHED_REFUNDS,
    quality.drop_missing_customers: quality_sql.DROP_MISSING_CUSTOMERS,
    quality.drop_cancellations: quality_sql.DROP_CANCELLATIONS,
    quality.keep_positive_quantity: quality_sql.KEEP_POSITIVE_QUANTITY,
    quality.keep_positive_price: quality_sql.KEEP_POSITIVE_PRICE,
    quality.trim_price_outliers: quality_sql.TRIM_PRICE_OUTLIERS,
    quality.normalize_ids: quality_sql.NORMALIZE_IDS,
    quality.line_amount: quality_sql.LINE_AMOUNT,
    quality.calendar_features: quality_sql.CALENDAR_FEATURES,
    sales.monthly_sales: sales_sql.MONTHLY_SALES,
    sales.peak_months: sales_sql.PEAK_MONTHS,
    sales.country_stats: sales_sql.COUNTRY_STATS,
    sales.top_countries: sales_sql.TOP_COUNTRIES,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.product_sales_export: sales_sql.PRODUCT_RANKING,
    sales.product_classes: sales_sql.PRODUCT_CLASSES,
    sales.split_products: sales_sql.MULTI_DESCRIPTION_PRODUCTS,
    sales.bought_together: sales_sql.BOUGHT_TOGETHER,
    sales.weekday_hour_sales: sales_sql.WEEKDAY_HOUR_SALES,
    sales.country_month_sales: sales_sql.COUNTRY_MONTH_SALES,
    sales.rolling_active_customers: sales_sql.ROLLING_ACTIVE_CUSTOMERS,
    funnel.estimate_funnel: funnel_sql.ESTIMATE_FUNNEL,
    funnel.estimate_funnel_compound: funnel_sql.ESTIMATE_FUNNEL_COMPOUND,
    funnel.conversion_funnel: funnel_sql.CONVERSION_FUNNEL,
    funnel.conversion_funnel_compound: funnel_sql.CONVERSION_FUNNEL_COMPOUND,
    funnel.funnel_kpis: funnel_sql.FUNNEL_KPIS,
    funnel.funnel_bottlenecks: funnel_sql.FUNNEL_BOTTLENECKS,
    funnel.measured_funnel: funnel_sql.MEASURED_FUNNEL,
    funnel.funnel_rate_check: funnel_sql.FUNNEL_RATE_CHECK,
    funnel.funnel_sessions: funnel_sql.FUNNEL_SESSIONS,
    funnel.abandoned_carts: funnel_sql.ABANDONED_CARTS,
    funnel.funnel_by_segment: funnel_sql.FUNNEL_BY_SEGMENT,
    customers.snapshot_date: customers_sql.SNAPSHOT_DATE,
    customers.rfm_metrics: customers_sql.RFM_METRICS,
    customers.customer_segments: customers_sql.CUSTOMER_SEGMENTS,
    customers.segments_at_given_snapshot: customers_sql.SEGMENTS_AT_GIVEN_SNAPSHOT,
    customers.segments_within_country: customers_sql.SEGMENTS_WITHIN_COUNTRY,
    customers.frequency_rank: customers_sql.FREQUENCY_RANK,
    customers.recency_score: customers_sql.RECENCY_SCORE,
    customers.frequency_score: customers_sql.FREQUENCY_SCORE,
    customers.monetary_score: customers_sql.MONETARY_SCORE,
    customers.rfm_total_score: customers_sql.RFM_TOTAL_SCORE,
    customers.rfm_overview: customers_sql.RFM_OVERVIEW,
    customers.describe_rfm: customers_sql.DESCRIBE_RFM,
    customers.rfm_histograms: customers_sql.RFM_HISTOGRAMS,
    customers.rfm_medians: customers_sql.RFM_MEDIANS,
    customers.rfm_correlation: customers_sql.RFM_CORRELATION,
    customers.revenue_concentration: customers_sql.REVENUE_CONCENTRATION,
    segments.segment_counts: segments_sql.SEGMENT_COUNTS,
    segments.segment_profile: segments_sql.SEGMENT_PROFILE,
    segments.segment_revenue: segments_sql.SEGMENT_REVENUE,
    segments.segment_positions: segments_sql.SEGMENT_POSITIONS,
    segments.score_boundaries: segments_sql.SCORE_BOUNDARIES,
    segments.rfm_score_grid: segments_sql.RFM_SCORE_GRID,
    segments.segment_monthly_sales: segments_sql.SEGMENT_MONTHLY_SALES,
    segments.segment_top_products: segments_sql.SEGMENT_TOP_PRODUCTS,
    segments.win_back_list: segments_sql.WIN_BACK_LIST,
    segments.overdue_customers: segments_sql.OVERDUE_CUSTOMERS,
    segments.segment_history: segments_sql.SEGMENT_HISTORY,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    segments.segment_backtest: segments_sql.SEGMENT_BACKTEST,
    segments.cohort_retention: segments_sql.COHORT_RETENTION,
    segments.repeat_purchase_curve: segments_sql.REPEAT_PURCHASE_CURVE,
    segments.revenue_bridge: segments_sql.REVENUE_BRIDGE,
    segments.price_trim_sensitivity: segments_sql.PRICE_TRIM_SENSITIVITY,
    segments.net_spend_segments: segments_sql.NET_SPEND_SEGMENTS,
    clusters.log_features: clusters_sql.LOG_FEATURES,
    clusters.cluster_features: clusters_sql.CLUSTER_FEATURES,
    clusters.nearest_centre_clusters: clusters_sql.NEAREST_CENTRE_CLUSTERS,
    clusters.cluster_inertia: clusters_sql.CLUSTER_INERTIA,
    clusters.sampled_silhouette: clusters_sql.SAMPLED_SILHOUETTE,
    clusters.cluster_profile: clusters_sql.CLUSTER_PROFILE,
    clusters.segment_cluster_crosstab: clusters_sql.SEGMENT_CLUSTER_CROSSTAB,
    clusters.segment_cluster_agreement: clusters_sql.SEGMENT_CLUSTER_AGREEMENT,
}

ORDERED_QUERIES = {
    sales.monthly_sales,
    sales.peak_months,
    sales.country_stats,
    sales.top_countries,
    sales.top_products,
    funnel.conversion_funnel,
    segments.segment_counts,
    segments.segment_revenue,
    segments.repeat_purchase_curve,
    segments.revenue_bridge,
}

QUERY_CASES = [Question(query, shop) for query in SQL_BY_QUERY for shop in SHOPS]


@pytest.mark.parametrize(
    ("answer", "query"),
    [pytest.param(case, case.query, id=str(case)) for case in QUERY_CASES],
    indirect=["answer"],
)
def test_query_matches_reference_sql(answer, query):
    columns, expected = run_sql(SQL_BY_QUERY[query], answer.data_dir)
    assert answer.columns == columns
    assert_same_rows(answer.rows, expected, ordered=query in ORDERED_QUERIES)
