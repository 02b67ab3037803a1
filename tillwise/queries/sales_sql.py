"""DuckDB SQL equivalents of the sales queries."""

from tillwise.queries.inputs_sql import (
    BUYERS,
    ORDERS,
    REVENUE,
    UNITS,
    WITH_CLEAN,
    percent,
    ratio,
    rounded,
)

REVENUE_PER_CUSTOMER = f"{rounded('revenue / customers', 2)} AS revenue_per_customer"

MONTHLY_SALES = f"""{WITH_CLEAN}
SELECT year_month, {REVENUE}, {ORDERS}, {BUYERS}, {REVENUE_PER_CUSTOMER}
FROM clean WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month"""

PEAK_MONTHS = f"""
SELECT year_month, revenue, customers, customers = max(customers) OVER () AS is_peak
FROM ({MONTHLY_SALES}) ORDER BY year_month"""

COUNTRY_STATS = f"""{WITH_CLEAN}
SELECT country, {REVENUE}, {BUYERS}, {ORDERS}, {REVENUE_PER_CUSTOMER},
    {percent("revenue", "sum(sum(total_amount)) OVER ()", 2)} AS revenue_pct
FROM clean WHERE country IS NOT NULL GROUP BY country ORDER BY revenue DESC, country"""

TOP_COUNTRIES = f"""
SELECT country, row_number() OVER (ORDER BY revenue DESC, country)::INT AS position, revenue,
    customers, {percent("revenue", "sum(revenue::DECIMAL(38, 4)) OVER ()")} AS share_pct
FROM ({COUNTRY_STATS} LIMIT 8) ORDER BY position"""

PRODUCT_RANKING = f"""{WITH_CLEAN}
SELECT stock_code, description,
    row_number() OVER (ORDER BY sum(total_amount) DESC, stock_code, description) AS position,
    {REVENUE}, {UNITS}, {ORDERS}
FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code, description"""

TOP_PRODUCTS = (
    f"SELECT * EXCLUDE (position) FROM ({PRODUCT_RANKING}) ORDER BY position LIMIT 10"
)

PRODUCT_CLASSES = f"""{WITH_CLEAN},
products AS (
    SELECT stock_code, description, sum(total_amount) AS amount,
        row_number() OVER best_first AS position, sum(sum(total_amount)) OVER best_first AS so_far,
        sum(sum(total_amount)) OVER () AS total
    FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY stock_code, description
    WINDOW best_first AS (ORDER BY sum(total_amount) DESC, stock_code, description))
SELECT stock_code, description, position, amount::DOUBLE AS revenue,
    {ratio("so_far", "total")} AS cumulative_share,
    CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM products"""

MULTI_DESCRIPTION_PRODUCTS = f"""
SELECT stock_code, count(*) AS descriptions, arg_min(description, position) AS main_description,
    sum(revenue) AS revenue, list_sum(list(revenue ORDER BY position)[2:]) AS other_revenue
FROM ({PRODUCT_RANKING}) GROUP BY stock_code HAVING descriptions > 1"""

WEEKDAY_HOUR_SALES = f"""{WITH_CLEAN}
SELECT day_of_week, hour, {REVENUE}, {UNITS}, {ORDERS}, {BUYERS},
    {ratio("revenue", "sum(sum(total_amount)) OVER ()")} AS revenue_share
FROM clean WHERE invoice_date IS NOT NULL GROUP BY day_of_week, hour"""

COUNTRY_MONTH_SALES = f"""{WITH_CLEAN}
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, year_month) + 1] AS level,
    country, year_month, {REVENUE}, {ORDERS}, {BUYERS}
FROM clean WHERE country IS NOT NULL AND year_month IS NOT NULL
GROUP BY CUBE (country, year_month) HAVING count(*) > 0"""

ROLLING_ACTIVE_CUSTOMERS = f"""{WITH_CLEAN},
purchases AS (
    SELECT invoice_date::DATE AS day, customer_id, sum(total_amount) AS amount
    FROM clean GROUP BY ALL)
SELECT sale_date, count(*) FILTER (day = sale_date) AS customers,
    (sum(amount) FILTER (day = sale_date))::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS customers_30d, sum(amount)::DOUBLE AS revenue_30d
FROM (SELECT DISTINCT day AS sale_date FROM purchases)
JOIN purchases ON day BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date"""

BOUGHT_TOGETHER = f"""{WITH_CLEAN},
items AS (
    SELECT DISTINCT customer_id, invoice_no, stock_code FROM clean
    WHERE stock_code IS NOT NULL AND invoice_no != 'nan'),
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM items),
pairs AS (
    SELECT a.stock_code, b.stock_code AS partner_code, a.baskets, b.baskets AS partner_baskets,
        count(*) AS shared_baskets,
        (SELECT count(DISTINCT (customer_id, invoice_no)) FROM items) AS total
    FROM counted a JOIN counted b USING (customer_id, invoice_no)
    WHERE a.stock_code != b.stock_code GROUP BY 1, 2, 3, 4)
SELECT stock_code,
    row_number() OVER (PARTITION BY stock_code ORDER BY shared_baskets DESC, partner_code)::INT
        AS position,
    partner_code, baskets, partner_baskets, shared_baskets, shared_baskets / baskets AS confidence,
    shared_baskets * total / (baskets * partner_baskets) AS lift
FROM pairs WHERE shared_baskets >= 5 AND shared_baskets * total > baskets * partner_baskets
QUALIFY position <= 10"""
