"""Independent SQL statements of what the main jobs return, for DuckDB.

Each constant is a complete query over the raw tables registered as views
under their own names (``order_feed``, ``customer_feed``, ...). They restate
the cleaning rules in another engine so that tests can compare results row
for row. Date text is parsed with the same six formats, each guarded by the
shape of its fields, because DuckDB alone would accept unpadded days.
"""

from __future__ import annotations

_MONTHS = "(?i:january|february|march|april|may|june|july|august|september|october|november|december)"


def _parse(col: str) -> str:
    guarded = [
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        (_MONTHS + "/[0-9]{2}/[0-9]{4}", "%B/%d/%Y"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        (_MONTHS + " [0-9]{2}, [0-9]{4}", "%B %d, %Y"),
    ]
    parts = [f"CASE WHEN regexp_full_match({col}, '{shape}') THEN try_strptime({col}, '{fmt}') END" for shape, fmt in guarded]
    return f"CAST(COALESCE({', '.join(parts)}) AS DATE)"


_SALES_VALUES = (
    "order_id, customer_id, product_id, store_id, order_date, quantity, unit_price, revenue, "
    "sales_rep, channel, payment_ref, po_number, gift_note"
)
_LINEAGE_FIRST = (
    "min(struct_pack(t := ctrl_timestamp, p := ctrl_filepath, f := ctrl_filename)) AS l"
)
_LINEAGE_OUT = "l.f AS ctrl_filename, l.p AS ctrl_filepath, l.t AS ctrl_timestamp"

DROP_NULLS_SALES = """
SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
  AND order_date IS NOT NULL AND quantity IS NOT NULL
  AND unit_price IS NOT NULL AND NOT isnan(unit_price) AND revenue IS NOT NULL AND NOT isnan(revenue)
"""

PARSE_DATES_SALES = f"SELECT * REPLACE ({_parse('order_date')} AS order_date) FROM order_feed"

DROP_DUPLICATES_SALES = f"""
SELECT {_LINEAGE_OUT}, {_SALES_VALUES}
FROM (SELECT {_SALES_VALUES}, {_LINEAGE_FIRST} FROM order_feed GROUP BY ALL)
"""

VALIDATE_PRIMARY_KEY_SALES = "SELECT * FROM order_feed WHERE coalesce(regexp_full_match(order_id, '0RD[0-9]{8}'), false)"

VALIDATE_FOREIGN_KEYS_SALES = """
SELECT * FROM order_feed
WHERE coalesce(regexp_full_match(customer_id, 'C[0-9]{6}'), false)
  AND coalesce(regexp_full_match(product_id, 'P[0-9]{4}'), false)
"""

COMMON_RULES_SALES = f"""
SELECT {_LINEAGE_OUT}, {_SALES_VALUES}
FROM (
  SELECT {_SALES_VALUES}, {_LINEAGE_FIRST}
  FROM (SELECT * REPLACE ({_parse('order_date')} AS order_date) FROM ({DROP_NULLS_SALES}))
  GROUP BY ALL
)
"""

SILVER_SALES = f"""
SELECT * FROM ({COMMON_RULES_SALES})
WHERE regexp_full_match(order_id, '0RD[0-9]{{8}}')
  AND regexp_full_match(customer_id, 'C[0-9]{{6}}')
  AND regexp_full_match(product_id, 'P[0-9]{{4}}')
"""


def _clean_dimension(table: str, values: str, date_col: str, key_check: str) -> str:
    cols = ["ctrl_filename", "ctrl_filepath", "ctrl_timestamp", *[c.strip() for c in values.split(",")]]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""
SELECT {_LINEAGE_OUT}, {values}
FROM (
  SELECT {values}, {_LINEAGE_FIRST}
  FROM (SELECT * REPLACE ({_parse(date_col)} AS {date_col}) FROM {table} WHERE {complete})
  GROUP BY ALL
)
WHERE {key_check}
"""


_CUSTOMER_VALUES = "customer_id, customer_name, email, segment, city, country, signup_date"
SILVER_CUSTOMERS = _clean_dimension(
    "customer_feed", _CUSTOMER_VALUES, "signup_date", "regexp_full_match(customer_id, 'C[0-9]{6}')"
)
SILVER_PRODUCTS = _clean_dimension(
    "product_feed", "product_id, product_name, brand, category, cocoa_pct, weight_g, list_price, launch_date",
    "launch_date", "regexp_full_match(product_id, 'P[0-9]{4}')",
)
SILVER_STORES = _clean_dimension(
    "store_feed", "store_id, store_name, store_type, city, country, opened_date, floor_sqm", "opened_date",
    "store_id IS NOT NULL",
)
SILVER_CALENDAR = _clean_dimension(
    "calendar_feed", "date, year, month, day_name, is_holiday, fiscal_period", "date", "date IS NOT NULL"
)

MONTHLY_REVENUE = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS monthly_revenue
FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

PREVIOUS_PERIOD = f"""
SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM ({MONTHLY_REVENUE})
"""

MONTHLY_METRICS = f"""
SELECT *, CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
  ELSE CAST(round((CAST(monthly_revenue AS DECIMAL(20,2)) - CAST(prev_month_revenue AS DECIMAL(20,2))) * 100
                  / CAST(prev_month_revenue AS DECIMAL(20,2)), 2) AS DOUBLE) END AS mom_growth_rate
FROM ({PREVIOUS_PERIOD})
"""

LAPSED_CUSTOMERS = f"""
SELECT customer_id,
       count(DISTINCT order_id) FILTER (WHERE year(order_date) = 2023) AS base_orders,
       CAST(round(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE year(order_date) = 2023), 2) AS DOUBLE) AS base_revenue,
       max(order_date) FILTER (WHERE year(order_date) = 2023) AS last_order_date
FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL
GROUP BY customer_id
HAVING count(*) FILTER (WHERE year(order_date) = 2023) > 0 AND count(*) FILTER (WHERE year(order_date) = 2024) = 0
"""

STORE_METRICS = f"""
WITH s AS (SELECT * FROM ({SILVER_SALES})),
ids AS (SELECT store_id FROM ({SILVER_STORES}) UNION SELECT store_id FROM s),
per AS (SELECT store_id, count(DISTINCT order_id) AS n, count(DISTINCT customer_id) AS c,
               sum(CAST(revenue AS DECIMAL(18,2))) AS r FROM s GROUP BY store_id)
SELECT ids.store_id, coalesce(n, 0) AS n_orders, coalesce(c, 0) AS n_customers,
       CAST(round(coalesce(r, 0), 2) AS DOUBLE) AS total_revenue,
       CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE CAST(round(r / n, 2) AS DOUBLE) END AS avg_order_value
FROM ids LEFT JOIN per USING (store_id)
"""

CUSTOMER_LOYALTY_TIERS = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM ({SILVER_CUSTOMERS})),
per AS (SELECT customer_id, count(DISTINCT order_id) AS n, sum(CAST(revenue AS DECIMAL(18,2))) AS r,
               min(order_date) AS f, max(order_date) AS l FROM ({SILVER_SALES}) GROUP BY customer_id)
SELECT ids.customer_id, coalesce(n, 0) AS n_orders, CAST(round(coalesce(r, 0), 2) AS DOUBLE) AS revenue,
       CASE WHEN coalesce(n, 0) = 0 THEN 'inactive' WHEN n <= 7 THEN 'occasional' WHEN n <= 12 THEN 'regular'
            ELSE 'loyal' END AS tier,
       f AS first_order_date, l AS last_order_date
FROM ids LEFT JOIN per USING (customer_id)
"""

LOYALTY_METRICS = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM ({SILVER_CUSTOMERS})),
per AS (SELECT customer_id, count(DISTINCT order_id) AS n, sum(CAST(revenue AS DECIMAL(18,2))) AS r
        FROM ({SILVER_SALES}) GROUP BY customer_id),
c AS (SELECT coalesce(n, 0) AS n, coalesce(r, 0) AS r,
             CASE WHEN coalesce(n, 0) = 0 THEN 'inactive' WHEN n <= 7 THEN 'occasional' WHEN n <= 12 THEN 'regular'
                  ELSE 'loyal' END AS tier
      FROM ids LEFT JOIN per USING (customer_id)),
tiers AS (SELECT * FROM (VALUES ('inactive'), ('occasional'), ('regular'), ('loyal')) AS t(tier))
SELECT tiers.tier, count(c.tier) AS n_customers, coalesce(sum(c.n), 0) AS n_orders,
       CAST(round(coalesce(sum(c.r), 0), 2) AS DOUBLE) AS total_revenue,
       CASE WHEN count(c.tier) = 0 THEN NULL ELSE CAST(round(sum(c.r) / count(c.tier), 2) AS DOUBLE) END
         AS avg_revenue_per_customer
FROM tiers LEFT JOIN c USING (tier) GROUP BY tiers.tier
"""

TOP_PRODUCTS_MONTHLY = f"""
SELECT * FROM (
  SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY r DESC, product_id) AS INTEGER) AS rank,
         product_id, CAST(round(r, 2) AS DOUBLE) AS revenue, n_orders
  FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, product_id,
               sum(CAST(revenue AS DECIMAL(18,2))) AS r, count(DISTINCT order_id) AS n_orders
        FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
"""

CHANNEL_MIX_MONTHLY = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       coalesce(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), 'unknown') AS channel,
       count(DISTINCT order_id) AS n_orders, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL GROUP BY ALL
"""

STORE_MONTHLY_METRICS = f"""
SELECT *, CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
  ELSE CAST(round((CAST(monthly_revenue AS DECIMAL(20,2)) - CAST(prev_month_revenue AS DECIMAL(20,2))) * 100
                  / CAST(prev_month_revenue AS DECIMAL(20,2)), 2) AS DOUBLE) END AS mom_growth_rate
FROM (
  SELECT *, lag(monthly_revenue) OVER (PARTITION BY store_id ORDER BY year, month) AS prev_month_revenue
  FROM (SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS monthly_revenue
        FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL GROUP BY ALL)
)
"""

ORPHAN_FOREIGN_KEYS = f"""
WITH s AS (SELECT * FROM ({SILVER_SALES}))
SELECT 'customer_id' AS key_column, customer_id AS key_value, count(*) AS n_rows,
       CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM s WHERE customer_id NOT IN (SELECT customer_id FROM ({SILVER_CUSTOMERS})) GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, count(*), CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE)
FROM s WHERE product_id NOT IN (SELECT product_id FROM ({SILVER_PRODUCTS})) GROUP BY product_id
"""

DISTINCT_TABLES = "SELECT DISTINCT SourceName, TableName FROM config_rules"

LATEST_RUN_STATUS = """
WITH runs AS (
  SELECT pipeline_name, environment, run_id, max(start_time) AS start_time,
         bool_or(status IN ('FAILED', 'FAILURE')) AS failed
  FROM run_log GROUP BY ALL)
SELECT pipeline_name, environment,
       arg_max(run_id, (start_time, run_id)) AS last_run_id, max(start_time) AS last_start,
       CASE WHEN arg_max(failed, (start_time, run_id)) THEN 'FAILED' ELSE 'SUCCESS' END AS last_status,
       max(start_time) FILTER (WHERE NOT failed) AS last_success_start,
       count(*) AS runs, count(*) FILTER (WHERE failed) AS failed_runs
FROM runs GROUP BY pipeline_name, environment
"""

# Query name -> SQL, for the jobs that have a statement here.
BY_QUERY = {
    "drop_nulls_sales": DROP_NULLS_SALES,
    "parse_dates_sales": PARSE_DATES_SALES,
    "drop_duplicates_sales": DROP_DUPLICATES_SALES,
    "validate_primary_key_sales": VALIDATE_PRIMARY_KEY_SALES,
    "validate_foreign_keys_sales": VALIDATE_FOREIGN_KEYS_SALES,
    "common_rules_sales": COMMON_RULES_SALES,
    "clean_sales": SILVER_SALES,
    "clean_customers": SILVER_CUSTOMERS,
    "clean_products": SILVER_PRODUCTS,
    "clean_stores": SILVER_STORES,
    "clean_calendar": SILVER_CALENDAR,
    "monthly_revenue": MONTHLY_REVENUE,
    "previous_period": PREVIOUS_PERIOD,
    "monthly_metrics": MONTHLY_METRICS,
    "lapsed_customers": LAPSED_CUSTOMERS,
    "store_metrics": STORE_METRICS,
    "customer_loyalty_tiers": CUSTOMER_LOYALTY_TIERS,
    "loyalty_metrics": LOYALTY_METRICS,
    "top_products_monthly": TOP_PRODUCTS_MONTHLY,
    "channel_mix_monthly": CHANNEL_MIX_MONTHLY,
    "store_monthly_metrics": STORE_MONTHLY_METRICS,
    "orphan_foreign_keys": ORPHAN_FOREIGN_KEYS,
    "latest_run_status": LATEST_RUN_STATUS,
}


_DATED = f"(SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL)"

CUSTOMER_COHORT_RETENTION = f"""
WITH cm AS (SELECT DISTINCT customer_id, y * 12 + m - 1 AS mi FROM {_DATED}),
f AS (SELECT customer_id, min(mi) AS first_mi FROM cm GROUP BY customer_id),
per AS (SELECT first_mi, CAST(mi - first_mi AS INTEGER) AS month_offset, count(*) AS customers
        FROM cm JOIN f USING (customer_id) GROUP BY ALL)
SELECT make_date(CAST(p.first_mi // 12 AS INTEGER), CAST(p.first_mi % 12 + 1 AS INTEGER), 1) AS cohort_month,
       p.month_offset, p.customers, s.customers AS cohort_size,
       CAST(round(CAST(p.customers AS DECIMAL(38,6)) / s.customers, 4) AS DOUBLE) AS retention
FROM per p JOIN per s ON p.first_mi = s.first_mi AND s.month_offset = 0
"""

NEW_VS_RETURNING_MONTHLY = f"""
WITH cm AS (SELECT customer_id, y, m, y * 12 + m - 1 AS mi, sum(CAST(revenue AS DECIMAL(18,2))) AS r FROM {_DATED} GROUP BY ALL),
f AS (SELECT customer_id, min(mi) AS first_mi FROM cm GROUP BY customer_id)
SELECT y AS year, m AS month,
       count(*) FILTER (WHERE mi = first_mi) AS new_customers,
       count(*) FILTER (WHERE mi > first_mi) AS returning_customers,
       CAST(round(coalesce(sum(r) FILTER (WHERE mi = first_mi), 0), 2) AS DOUBLE) AS new_revenue,
       CAST(round(coalesce(sum(r) FILTER (WHERE mi > first_mi), 0), 2) AS DOUBLE) AS returning_revenue
FROM cm JOIN f USING (customer_id) GROUP BY y, m
"""

YEARLY_LAPSE_RATES = f"""
WITH cy AS (SELECT customer_id, y, sum(CAST(revenue AS DECIMAL(18,2))) AS r FROM {_DATED} GROUP BY ALL),
j AS (SELECT a.*, b.customer_id IS NULL AS lapsed FROM cy a LEFT JOIN cy b ON a.customer_id = b.customer_id AND b.y = a.y + 1
      WHERE a.y < (SELECT max(y) FROM cy))
SELECT y AS base_year, count(*) AS active, count(*) FILTER (WHERE lapsed) AS lapsed,
       CAST(round(CAST(count(*) FILTER (WHERE lapsed) AS DECIMAL(38,6)) / count(*), 4) AS DOUBLE) AS lapse_rate,
       CAST(round(coalesce(sum(r) FILTER (WHERE lapsed), 0), 2) AS DOUBLE) AS lapsed_revenue
FROM j GROUP BY y
"""

MONTHLY_REVENUE_CALENDAR = f"""
WITH months AS (SELECT year, month FROM ({SILVER_CALENDAR}) UNION SELECT year, month FROM ({MONTHLY_REVENUE})),
full_months AS (SELECT year, month, coalesce(monthly_revenue, 0) AS monthly_revenue
                FROM months LEFT JOIN ({MONTHLY_REVENUE}) USING (year, month)),
prev AS (SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM full_months)
SELECT *, CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
  ELSE CAST(round((CAST(monthly_revenue AS DECIMAL(20,2)) - CAST(prev_month_revenue AS DECIMAL(20,2))) * 100
                  / CAST(prev_month_revenue AS DECIMAL(20,2)), 2) AS DOUBLE) END AS mom_growth_rate
FROM prev
"""

FISCAL_PERIOD_REVENUE = f"""
WITH cal AS (SELECT * FROM ({SILVER_CALENDAR})),
b AS (SELECT fiscal_period, min(date) AS first_day, max(date) AS last_day FROM cal GROUP BY fiscal_period),
s AS (SELECT s.order_id, s.revenue, cal.fiscal_period FROM ({SILVER_SALES}) s LEFT JOIN cal ON s.order_date = cal.date
      WHERE s.order_date IS NOT NULL),
per AS (SELECT fiscal_period, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
               count(DISTINCT order_id) AS n_orders FROM s GROUP BY fiscal_period)
SELECT per.fiscal_period, revenue, n_orders, first_day, last_day FROM per LEFT JOIN b ON per.fiscal_period = b.fiscal_period
"""

CURRENT_CUSTOMERS = f"""
SELECT customer_id,
       arg_max(customer_name, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS customer_name,
       arg_max(email, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS email,
       arg_max(segment, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS segment,
       arg_max(city, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS city,
       arg_max(country, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS country,
       arg_max(signup_date, (ctrl_timestamp, customer_name, email, segment, city, country, signup_date)) AS signup_date,
       max(ctrl_timestamp) AS ctrl_timestamp, min(ctrl_timestamp) AS first_seen, count(*) AS versions
FROM ({SILVER_CUSTOMERS}) GROUP BY customer_id
"""

_LATEST_PRODUCT = f"""(SELECT product_id, arg_max(product_name, (ctrl_timestamp, product_name, brand, category)) AS product_name,
       arg_max(brand, (ctrl_timestamp, product_name, brand, category)) AS brand,
       arg_max(category, (ctrl_timestamp, product_name, brand, category)) AS category
FROM ({SILVER_PRODUCTS}) GROUP BY product_id)"""

BRAND_CATEGORY_REVENUE = f"""
SELECT y AS year, p.brand, p.category, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders
FROM {_DATED} s LEFT JOIN {_LATEST_PRODUCT} p USING (product_id) GROUP BY ALL
"""

SALES_ENRICHED = f"""
SELECT s.order_id, s.customer_id, s.product_id, s.store_id, s.order_date, s.quantity, s.revenue,
       p.product_name, p.brand, p.category, st.store_name, st.store_type, st.store_city, c.segment
FROM ({SILVER_SALES}) s
LEFT JOIN {_LATEST_PRODUCT} p USING (product_id)
LEFT JOIN (SELECT store_id, arg_max(store_name, (ctrl_timestamp, store_name, store_type, city)) AS store_name,
                  arg_max(store_type, (ctrl_timestamp, store_name, store_type, city)) AS store_type,
                  arg_max(city, (ctrl_timestamp, store_name, store_type, city)) AS store_city
           FROM ({SILVER_STORES}) GROUP BY store_id) st USING (store_id)
LEFT JOIN (SELECT customer_id, arg_max(segment, (ctrl_timestamp, segment)) AS segment
           FROM ({SILVER_CUSTOMERS}) GROUP BY customer_id) c USING (customer_id)
"""

DATE_FORMAT_PROFILE = f"""
WITH g AS (
  SELECT CASE
    WHEN order_date IS NULL THEN 'null'
    WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
    WHEN regexp_full_match(order_date, '{_MONTHS}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(order_date, '%B/%d/%Y') IS NOT NULL THEN 'MMMM/dd/yyyy'
    WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
    WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy'
    WHEN regexp_full_match(order_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND try_strptime(order_date, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy'
    WHEN regexp_full_match(order_date, '{_MONTHS} [0-9]{{2}}, [0-9]{{4}}') AND try_strptime(order_date, '%B %d, %Y') IS NOT NULL THEN 'MMMM dd, yyyy'
    ELSE 'none' END AS category,
    coalesce(regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL
      AND try_strptime(order_date, '%d/%m/%Y') <> try_strptime(order_date, '%m/%d/%Y'), false) AS amb
  FROM order_feed),
cats AS (SELECT * FROM (VALUES ('dd/MM/yyyy'), ('MMMM/dd/yyyy'), ('yyyy-MM-dd'), ('MM/dd/yyyy'), ('dd-MM-yyyy'),
                              ('MMMM dd, yyyy'), ('none'), ('null')) AS t(category))
SELECT cats.category, count(g.category) AS rows, count(*) FILTER (WHERE g.amb) AS ambiguous
FROM cats LEFT JOIN g USING (category) GROUP BY cats.category
"""

BRONZE_LOAD_HISTORY = f"""
WITH g AS (SELECT *, count(*) AS n FROM order_feed GROUP BY ALL),
d AS (SELECT *, {_parse('order_date')} AS d FROM g)
SELECT ctrl_filepath, ctrl_timestamp, min(ctrl_filename) AS ctrl_filename, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT order_id) AS distinct_orders, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       min(d) AS min_order_date, max(d) AS max_order_date,
       CAST(coalesce(sum(n) FILTER (WHERE CAST(left(ctrl_timestamp, 10) AS DATE) - d > 28), 0) AS BIGINT) AS late_rows
FROM d GROUP BY ctrl_filepath, ctrl_timestamp
"""

RFM_SCORES = f"""
WITH per AS (SELECT customer_id, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
                    count(DISTINCT order_id) AS frequency,
                    CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS monetary
             FROM {_DATED} GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM per, n
"""

RUN_FAILURE_SUMMARY = """
WITH runs AS (SELECT pipeline_name, run_id, min(start_time) AS s, bool_or(status IN ('FAILED', 'FAILURE')) AS failed,
                     max(epoch_us(end_time) - epoch_us(start_time)) AS dur
              FROM run_log GROUP BY pipeline_name, run_id)
SELECT pipeline_name, CAST(date_trunc('month', timezone('UTC', s)) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (WHERE failed) AS failed_runs,
       CAST(round(CAST(count(*) FILTER (WHERE failed) AS DECIMAL(38,6)) / count(*), 4) AS DOUBLE) AS failure_rate,
       max(dur) / 1000000.0 AS max_duration_s
FROM runs GROUP BY ALL
"""

BY_QUERY.update({
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "new_vs_returning_monthly": NEW_VS_RETURNING_MONTHLY,
    "yearly_lapse_rates": YEARLY_LAPSE_RATES,
    "monthly_revenue_calendar": MONTHLY_REVENUE_CALENDAR,
    "fiscal_period_revenue": FISCAL_PERIOD_REVENUE,
    "current_customers": CURRENT_CUSTOMERS,
    "brand_category_revenue": BRAND_CATEGORY_REVENUE,
    "sales_enriched": SALES_ENRICHED,
    "date_format_profile": DATE_FORMAT_PROFILE,
    "bronze_load_history": BRONZE_LOAD_HISTORY,
    "rfm_scores": RFM_SCORES,
    "run_failure_summary": RUN_FAILURE_SUMMARY,
})


def _reasons(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in checks)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_REQUIRED = ["order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "unit_price", "revenue"]
_NULL_REASONS = _reasons(
    [(f"{c} IS NULL" + (f" OR isnan({c})" if c in ("unit_price", "revenue") else ""), f"null:{c}") for c in _REQUIRED]
)
_KEY_REASONS = _reasons([
    ("NOT regexp_full_match(order_id, '0RD[0-9]{8}')", "key:order_id"),
    ("NOT regexp_full_match(customer_id, 'C[0-9]{6}')", "key:customer_id"),
    ("NOT regexp_full_match(product_id, 'P[0-9]{4}')", "key:product_id"),
])
_ORDER_COLS = (
    "ctrl_filename, ctrl_filepath, ctrl_timestamp, order_id, customer_id, product_id, store_id, order_date, quantity, "
    "unit_price, revenue, sales_rep, channel, payment_ref, po_number, gift_note"
)

QUARANTINE_SALES = f"""
WITH flagged AS (SELECT *, {_NULL_REASONS} AS reasons FROM order_feed),
passed AS (SELECT * EXCLUDE (reasons), order_date AS raw_date FROM flagged WHERE len(reasons) = 0),
dedup AS (
  SELECT order_id, customer_id, product_id, store_id, {_parse('order_date')} AS parsed_date, quantity, unit_price, revenue,
         sales_rep, channel, payment_ref, po_number, gift_note,
         min(struct_pack(t := ctrl_timestamp, p := ctrl_filepath, f := ctrl_filename, d := raw_date)) AS l
  FROM passed GROUP BY ALL),
keyed AS (SELECT *, {_KEY_REASONS} AS reasons FROM dedup)
SELECT {_ORDER_COLS}, reasons FROM flagged WHERE len(reasons) > 0
UNION ALL
SELECT l.f, l.p, l.t, order_id, customer_id, product_id, store_id, l.d, quantity, unit_price, revenue,
       sales_rep, channel, payment_ref, po_number, gift_note, reasons
FROM keyed WHERE len(reasons) > 0
"""

_CUSTOMER_ALL = ["ctrl_filename", "ctrl_filepath", "ctrl_timestamp", "customer_id", "customer_name", "email", "segment",
                 "city", "country", "signup_date"]

QUARANTINE_CUSTOMERS = f"""
WITH flagged AS (SELECT *, {_reasons([(f"{c} IS NULL", f"null:{c}") for c in _CUSTOMER_ALL])} AS reasons FROM customer_feed),
dedup AS (
  SELECT customer_id, customer_name, email, segment, city, country, {_parse('signup_date')} AS parsed,
         min(struct_pack(t := ctrl_timestamp, p := ctrl_filepath, f := ctrl_filename, d := signup_date)) AS l
  FROM flagged WHERE len(reasons) = 0 GROUP BY ALL)
SELECT {", ".join(_CUSTOMER_ALL)}, reasons FROM flagged WHERE len(reasons) > 0
UNION ALL
SELECT l.f, l.p, l.t, customer_id, customer_name, email, segment, city, country, l.d, ['key:customer_id']
FROM dedup WHERE NOT regexp_full_match(customer_id, 'C[0-9]{{6}}')
"""

CHANGES_SINCE = """
SELECT * FROM order_feed WHERE ctrl_timestamp > '2024-06-01 00:00:00' AND ctrl_timestamp <= '2024-09-30 23:59:59'
"""

_RULE_KEYS = (
    "bronze_target_schema", "bronze_table_name", "silver_target_schema", "silver_table_name", "transformation_path",
    "transformation_function", "primary_key_column", "expected_primary_key_format", "foreign_key_columns",
    "expected_foreign_key_format",
)

CONFIG_PIVOT = "SELECT SourceName, TableName, " + ", ".join(
    f"max(Value) FILTER (WHERE KeyName = '{k}') AS {k}" for k in _RULE_KEYS
) + " FROM config_rules GROUP BY SourceName, TableName"

BRONZE_TARGETS = """
SELECT SourceName, TableName,
       max(Value) FILTER (WHERE KeyName = 'bronze_target_schema') AS bronze_target_schema,
       max(Value) FILTER (WHERE KeyName = 'bronze_table_name') AS bronze_table_name,
       max(Value) FILTER (WHERE KeyName = 'bronze_target_schema') || '.' ||
       max(Value) FILTER (WHERE KeyName = 'bronze_table_name') AS bronze_table
FROM config_rules WHERE KeyName IN ('bronze_target_schema', 'bronze_table_name') GROUP BY SourceName, TableName
"""

QUARANTINE_TREND = f"""
SELECT CAST(left(ctrl_timestamp, 7) || '-01' AS DATE) AS load_month, reason, count(*) AS rows
FROM (SELECT ctrl_timestamp, unnest(reasons) AS reason FROM ({QUARANTINE_SALES})) GROUP BY ALL
"""

BY_QUERY.update({
    "quarantine_sales": QUARANTINE_SALES,
    "quarantine_customers": QUARANTINE_CUSTOMERS,
    "changes_since": CHANGES_SINCE,
    "quarantine_trend": QUARANTINE_TREND,
})


_FK_OK = (
    "json_valid(fk) AND json_type(fk) = 'OBJECT' AND json_type(fk, '$.column_name') = 'ARRAY' "
    "AND json_type(fk, '$.expected_format') = 'ARRAY' "
    "AND json_array_length(fk, '$.column_name') = json_array_length(fk, '$.expected_format')"
)

KEY_RULES = f"""
WITH w AS (
  SELECT SourceName, TableName,
         max(Value) FILTER (WHERE KeyName = 'primary_key_column') AS pk,
         max(Value) FILTER (WHERE KeyName = 'expected_primary_key_format') AS pf,
         max(Value) FILTER (WHERE KeyName = 'foreign_key_columns') AS fk
  FROM config_rules GROUP BY SourceName, TableName)
SELECT SourceName, TableName, 'primary' AS role, pk AS column_name, pf AS pattern FROM w WHERE pk IS NOT NULL
UNION ALL
SELECT SourceName, TableName, 'foreign' AS role,
       unnest(from_json(json_extract(fk, '$.column_name'), '["VARCHAR"]')) AS column_name,
       unnest(from_json(json_extract(fk, '$.expected_format'), '["VARCHAR"]')) AS pattern
FROM w WHERE fk IS NOT NULL AND {_FK_OK}
"""

KEY_RULE_REJECTS = """
WITH r AS (
  SELECT SourceName, TableName, Value AS fk,
         Value IS NOT NULL AND json_valid(Value) AND json_type(Value) = 'OBJECT' AS obj
  FROM config_rules WHERE KeyName = 'foreign_key_columns'),
c AS (
  SELECT *,
    CASE WHEN fk IS NULL THEN 'null_value'
         WHEN NOT obj THEN 'not_parsable'
         WHEN coalesce(json_type(fk, '$.column_name'), '') <> 'ARRAY'
              OR coalesce(json_type(fk, '$.expected_format'), '') <> 'ARRAY' THEN 'missing_list'
         WHEN json_array_length(fk, '$.column_name') <> json_array_length(fk, '$.expected_format') THEN 'length_mismatch'
    END AS reason,
    CASE WHEN obj AND json_type(fk, '$.column_name') = 'ARRAY' THEN CAST(json_array_length(fk, '$.column_name') AS INTEGER) END AS n_columns,
    CASE WHEN obj AND json_type(fk, '$.expected_format') = 'ARRAY' THEN CAST(json_array_length(fk, '$.expected_format') AS INTEGER) END AS n_formats
  FROM r)
SELECT SourceName, TableName, reason, n_columns, n_formats FROM c WHERE reason IS NOT NULL
"""


def _duplicate_profile(feed: str, key: str) -> str:
    lineage = "ctrl_filename, ctrl_filepath, ctrl_timestamp"
    return f"""
SELECT '{feed}' AS table_name,
       (SELECT count(*) FROM {feed}) AS rows,
       (SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS exact_repeats,
       (SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({lineage}) FROM {feed})) AS reloads,
       (SELECT count(DISTINCT {key}) FROM {feed}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * EXCLUDE ({lineage}) FROM {feed})
                              WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2)) AS repeated_keys
"""


# Primary keys of the retail feeds, as their configuration names them.
_FEED_KEYS = {"order_feed": "order_id", "customer_feed": "customer_id", "product_feed": "product_id",
              "store_feed": "store_id", "calendar_feed": "date"}

DUPLICATE_PROFILE = "\nUNION ALL\n".join(_duplicate_profile(f, k) for f, k in _FEED_KEYS.items())

BY_QUERY.update({
    "duplicate_profile": DUPLICATE_PROFILE,
})


ROW_COUNTS = f"""
SELECT 'silver' AS stage, 'order_feed' AS table_name, (SELECT count(*) FROM order_feed) AS rows_in, (SELECT count(*) FROM ({SILVER_SALES})) AS rows_out
UNION ALL SELECT 'silver', 'customer_feed', (SELECT count(*) FROM customer_feed), (SELECT count(*) FROM ({SILVER_CUSTOMERS}))
UNION ALL SELECT 'silver', 'product_feed', (SELECT count(*) FROM product_feed), (SELECT count(*) FROM ({SILVER_PRODUCTS}))
UNION ALL SELECT 'silver', 'store_feed', (SELECT count(*) FROM store_feed), (SELECT count(*) FROM ({SILVER_STORES}))
UNION ALL SELECT 'silver', 'calendar_feed', (SELECT count(*) FROM calendar_feed), (SELECT count(*) FROM ({SILVER_CALENDAR}))
UNION ALL SELECT 'gold', 'monthly_metrics', NULL, (SELECT count(*) FROM ({MONTHLY_METRICS}))
UNION ALL SELECT 'gold', 'lapsed_customers', NULL, (SELECT count(*) FROM ({LAPSED_CUSTOMERS}))
UNION ALL SELECT 'gold', 'store_metrics', NULL, (SELECT count(*) FROM ({STORE_METRICS}))
UNION ALL SELECT 'gold', 'loyalty_metrics', NULL, (SELECT count(*) FROM ({LOYALTY_METRICS}))
"""


def _violations(feed: str, column: str, role: str, pattern: str | None) -> str:
    bad = f"({column} IS NOT NULL AND NOT regexp_full_match({column}, '{pattern}'))" if pattern else "false"
    return f"""
SELECT '{feed}' AS table_name, '{column}' AS column_name, '{role}' AS role, count(*) AS n_rows,
       count(*) FILTER (WHERE {column} IS NULL) AS n_null, count(*) FILTER (WHERE {bad}) AS n_invalid,
       count(DISTINCT {column}) FILTER (WHERE {bad}) AS n_distinct_invalid,
       CAST(min({column}) FILTER (WHERE {bad}) AS VARCHAR) AS sample_invalid
FROM {feed}"""


# Key rules of the retail feeds as the configuration states them: (feed, column, role, pattern).
_RETAIL_KEY_RULES = (
    ("order_feed", "order_id", "primary", "0RD[0-9]{8}"),
    ("order_feed", "customer_id", "foreign", "C[0-9]{6}"),
    ("order_feed", "product_id", "foreign", "P[0-9]{4}"),
    ("customer_feed", "customer_id", "primary", "C[0-9]{6}"),
    ("product_feed", "product_id", "primary", "P[0-9]{4}"),
    ("store_feed", "store_id", "primary", None),
    ("calendar_feed", "date", "primary", None),
)
KEY_FORMAT_VIOLATIONS = "\nUNION ALL\n".join(_violations(*r) for r in _RETAIL_KEY_RULES)

_SNAPSHOT_ATTRS = "customer_name, email, segment, city, country, signup_date"


def _snapshot(day: str) -> str:
    cleaned = SILVER_CUSTOMERS.replace("FROM customer_feed WHERE", f"FROM customer_feed WHERE starts_with(ctrl_timestamp, '{day}') AND")
    return f"(SELECT customer_id, max(({_SNAPSHOT_ATTRS})) AS v FROM ({cleaned}) GROUP BY customer_id)"


CUSTOMER_SNAPSHOT_SYNC = f"""
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete'
            WHEN o.v IS NOT DISTINCT FROM n.v THEN 'unchanged' ELSE 'update' END AS action,
       coalesce(n.v, o.v) AS v
FROM {_snapshot('2024-01-01')} o FULL OUTER JOIN {_snapshot('2024-07-01')} n ON o.customer_id = n.customer_id
"""
CUSTOMER_SNAPSHOT_SYNC = f"""
SELECT customer_id, action, v[1] AS customer_name, v[2] AS email, v[3] AS segment, v[4] AS city, v[5] AS country,
       v[6] AS signup_date
FROM ({CUSTOMER_SNAPSHOT_SYNC})
"""

_INFO = """
  CASE WHEN json_valid(additional_info) AND json_type(additional_info) = 'OBJECT' THEN 'json'
       WHEN contains(additional_info, '''') AND json_valid(replace(additional_info, '''', '"'))
            AND json_type(replace(additional_info, '''', '"')) = 'OBJECT' THEN 'legacy'
       ELSE 'other' END"""

RUN_INFO_PARSE = f"""
WITH r AS (SELECT *, {_INFO} AS info_format FROM run_log WHERE additional_info IS NOT NULL),
j AS (SELECT *, CASE info_format WHEN 'json' THEN additional_info WHEN 'legacy' THEN replace(additional_info, '''', '"') END AS js FROM r)
SELECT run_id, start_time, info_format, json_extract_string(js, '$.table') AS table_name,
       CAST(json_extract(js, '$.records_before') AS BIGINT) AS records_before,
       CAST(json_extract(js, '$.records_after') AS BIGINT) AS records_after,
       coalesce(records_processed, CAST(json_extract(js, '$.records_after') AS BIGINT)) AS records_processed
FROM j
"""

TABLE_FRESHNESS = f"""
WITH loads AS (
  SELECT 'order_feed' AS table_name, max(ctrl_timestamp) AS ts FROM order_feed
  UNION ALL SELECT 'customer_feed', max(ctrl_timestamp) FROM customer_feed
  UNION ALL SELECT 'product_feed', max(ctrl_timestamp) FROM product_feed
  UNION ALL SELECT 'store_feed', max(ctrl_timestamp) FROM store_feed
  UNION ALL SELECT 'calendar_feed', max(ctrl_timestamp) FROM calendar_feed),
refreshed AS (
  SELECT json_extract_string(CASE WHEN json_valid(additional_info) THEN additional_info
                                  ELSE replace(additional_info, '''', '"') END, '$.table') AS table_name,
         max(end_time) AS last_refresh
  FROM run_log WHERE status = 'SUCCESS' AND pipeline_name = 'raw_to_refined' AND environment = 'prod'
  GROUP BY 1)
SELECT loads.table_name, timezone('UTC', CAST(ts AS TIMESTAMP)) AS last_load, last_refresh,
       last_refresh IS NULL OR last_refresh < timezone('UTC', CAST(ts AS TIMESTAMP)) AS stale
FROM loads LEFT JOIN refreshed USING (table_name)
"""

BY_QUERY.update({
    "row_counts": ROW_COUNTS,
    "key_format_violations": KEY_FORMAT_VIOLATIONS,
    "customer_snapshot_sync": CUSTOMER_SNAPSHOT_SYNC,
    "run_info_parse": RUN_INFO_PARSE,
    "table_freshness": TABLE_FRESHNESS,
})

_VERSION = "customer_name, email, segment, city, country, signup_date"

CUSTOMER_HISTORY = f"""
WITH daily AS (
  SELECT * FROM (SELECT * REPLACE ({_parse('signup_date')} AS signup_date), CAST(left(ctrl_timestamp, 10) AS DATE) AS day
                 FROM customer_feed WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(customer_id, 'C[0-9]{{6}}'))
  QUALIFY row_number() OVER (PARTITION BY customer_id, day
    ORDER BY customer_name DESC, email DESC, segment DESC, city DESC, country DESC, signup_date DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM (SELECT *, lag(row({_VERSION})) OVER along AS before, row_number() OVER along AS n FROM daily
                 WINDOW along AS (PARTITION BY customer_id ORDER BY day))
  WHERE n = 1 OR before IS DISTINCT FROM row({_VERSION})
)
SELECT customer_id, {_VERSION}, day AS valid_from, lead(day) OVER along AS valid_to, lead(day) OVER along IS NULL AS is_current
FROM starts WINDOW along AS (PARTITION BY customer_id ORDER BY day)
"""

TERRITORY_REVENUE = f"""
WITH history AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first FROM ({CUSTOMER_HISTORY})
)
SELECT CAST(year(order_date) AS INTEGER) AS year, country, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT s.customer_id) AS n_customers
FROM ({SILVER_SALES}) s LEFT JOIN history h ON s.customer_id = h.customer_id
  AND (is_first OR order_date >= valid_from) AND (valid_to IS NULL OR order_date < valid_to)
WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

_ORDER_VALUES = "customer_id, product_id, store_id, order_date, quantity, unit_price, revenue"

CURRENT_ORDERS = f"""
WITH silver AS ({SILVER_SALES}),
versions AS (SELECT order_id, {_ORDER_VALUES}, min(ctrl_timestamp) AS since FROM silver GROUP BY ALL),
sums AS (SELECT order_id, sum(CAST(revenue AS DECIMAL(18,2))) AS total FROM silver GROUP BY 1)
SELECT order_id, {_ORDER_VALUES}, versions, CAST(total - CAST(revenue AS DECIMAL(18,2)) AS DOUBLE) AS excess_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS versions FROM versions
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY since DESC, customer_id DESC, product_id DESC, store_id DESC,
        order_date DESC NULLS LAST, quantity DESC, unit_price DESC, revenue DESC) = 1) JOIN sums USING (order_id)
"""

STORE_CHANNEL_SHARE = f"""
SELECT store_id, year, quarter, channel, CAST(r AS DOUBLE) AS revenue, CAST(r AS DOUBLE) / nullif(CAST(sum(r) OVER (PARTITION BY store_id, year, quarter) AS DOUBLE), 0) AS share
FROM (SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
        coalesce(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), 'unknown') AS channel, sum(CAST(revenue AS DECIMAL(18,2))) AS r
      FROM ({SILVER_SALES}) WHERE order_date IS NOT NULL GROUP BY ALL)
"""

PRODUCT_AFFINITY_PAIRS = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_line_feed
  WHERE regexp_full_match(order_id, '0RD[0-9]{8}') AND regexp_full_match(product_id, 'P[0-9]{4}')
), total AS (SELECT count(DISTINCT order_id) AS n FROM baskets), single AS (SELECT product_id, count(*) AS k FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders, count(*)::DOUBLE / any_value(n) AS support,
       count(*)::DOUBLE * any_value(n) / (any_value(x.k) * any_value(y.k)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id, total
GROUP BY 1, 2 HAVING count(*) * 1000 > any_value(n)
"""

CONFIG_TARGET_CONFLICTS = f"""
WITH named AS (
  SELECT SourceName, TableName, 'bronze' AS layer, lower(bronze_target_schema || '.' || bronze_table_name) AS target FROM ({CONFIG_PIVOT})
  UNION ALL SELECT SourceName, TableName, 'silver', lower(silver_target_schema || '.' || silver_table_name) FROM ({CONFIG_PIVOT})
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY target) AS n_writers FROM named WHERE target IS NOT NULL) WHERE n_writers > 1
"""

BY_QUERY.update({
    "customer_history": CUSTOMER_HISTORY,
    "territory_revenue": TERRITORY_REVENUE,
    "current_orders": CURRENT_ORDERS,
    "store_channel_share": STORE_CHANNEL_SHARE,
    "product_affinity_pairs": PRODUCT_AFFINITY_PAIRS,
})
