"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant states, in plain SQL over the landed tables registered as
views under their own names, what one report returns.  They are written
independently of the Spark code (different engine, different idioms: an
``ASOF JOIN`` instead of expanded rate intervals, ``row_number`` instead of
struct maxima) so that agreement between the two is evidence.

The mixed-format time rule is spelled out once, as a SQL expression builder,
and shared by the constants.
"""

from __future__ import annotations

_MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
           "october", "november", "december")

_ISO = r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?([+-]\d{2}:\d{2})?)?"
_TIME = r"(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?"
_DMY_DASH = r"(\d{1,2})-(\d{1,2})-(\d{4})" + _TIME
_SLASH = r"(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME
_YMD_SLASH = r"(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME
_NAMED = r"([A-Za-z]+) (\d{1,2}),? (\d{4})"
_DOTTED = r"(\d{4})\.(\d{1,2})\.(\d{1,2})"


def _g(c: str, pattern: str, i: int) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '{pattern}', {i}), '') AS BIGINT)"


def _ts(c, pattern, y, m, d, h=None, mi=None, s=None, frac=None, month_expr=None) -> str:
    hour = f"coalesce({_g(c, pattern, h)}, 0)" if h else "0"
    minute = f"coalesce({_g(c, pattern, mi)}, 0)" if mi else "0"
    sec = f"coalesce({_g(c, pattern, s)}, 0)" if s else "0"
    month = month_expr or _g(c, pattern, m)
    base = f"try(make_timestamp({_g(c, pattern, y)}, {month}, {_g(c, pattern, d)}, {hour}, {minute}, {sec}))"
    if frac:
        f = f"nullif(regexp_extract({c}, '{pattern}', {frac}), '')"
        base = f"({base} + to_microseconds(coalesce(try_cast(rpad({f}, 6, '0') AS BIGINT), 0)))"
    return base


def parse_time_sql(x: str) -> str:
    """DuckDB expression for the mixed-format text time rule applied to column ``x``."""
    c = (f"regexp_replace(regexp_replace(trim({x}), '([0-9])(st|nd|rd|th)', '\\1', 'gi'), ' {{2,}}', ' ', 'g')")
    off = f"regexp_extract({c}, '{_ISO}', 8)"
    off_minutes = (f"(CASE WHEN {off} = '' THEN 0 ELSE (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                   f"(CAST(substr({off}, 2, 2) AS BIGINT) * 60 + CAST(substr({off}, 5, 2) AS BIGINT)) END)")
    iso = f"({_ts(c, _ISO, 1, 2, 3, 4, 5, 6, 7)} - to_minutes({off_minutes}))"
    names = ", ".join(f"'{m}'" for m in _MONTHS)
    shorts = ", ".join(f"'{m[:3]}'" for m in _MONTHS)
    mname = f"lower(regexp_extract({c}, '{_NAMED}', 1))"
    month_no = (f"coalesce(nullif(list_position([{names}], {mname}), 0), "
                f"nullif(list_position([{shorts}], {mname}), 0))")
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN regexp_full_match({c}, '{_ISO}') THEN {iso} "
        f"WHEN regexp_full_match({c}, '{_DMY_DASH}') THEN {_ts(c, _DMY_DASH, 3, 2, 1, 4, 5, 6)} "
        f"WHEN regexp_full_match({c}, '{_SLASH}') THEN coalesce({_ts(c, _SLASH, 3, 1, 2, 4, 5, 6)}, "
        f"{_ts(c, _SLASH, 3, 2, 1, 4, 5, 6)}) "
        f"WHEN regexp_full_match({c}, '{_YMD_SLASH}') THEN {_ts(c, _YMD_SLASH, 1, 2, 3, 4, 5, 6)} "
        f"WHEN regexp_full_match({c}, '{_NAMED}') THEN {_ts(c, _NAMED, 3, None, 2, month_expr=month_no)} "
        f"WHEN regexp_full_match({c}, '{_DOTTED}') THEN {_ts(c, _DOTTED, 1, 2, 3)} "
        f"END)"
    )


_MONEY = "DECIMAL(14,2)"

# Current orders of all regions on the canonical schema (latest load_date per region and id).
_CURRENT_ORDERS = f"""
ao AS (
  SELECT order_id, order_no AS order_reference, cust_id AS customer_id, status AS order_status,
         {parse_time_sql('order_time')} AS order_timestamp,
         CAST(subtotal_jpy AS {_MONEY}) AS subtotal, CAST(tax_jpy AS {_MONEY}) AS tax_amount,
         CAST(shipping_jpy AS {_MONEY}) AS shipping_amount, CAST(discount_jpy AS {_MONEY}) AS discount_amount,
         CAST(total_jpy AS {_MONEY}) AS total_amount, 'JPY' AS currency, campaign_id, _region, load_date
  FROM asia_orders),
eo AS (
  SELECT order_id, order_reference, customer_id, order_status, CAST(order_timestamp AS TIMESTAMP) AS order_timestamp,
         CAST(subtotal_eur AS {_MONEY}) AS subtotal, CAST(vat_amount_eur AS {_MONEY}) AS tax_amount,
         CAST(shipping_eur AS {_MONEY}) AS shipping_amount, CAST(discount_eur AS {_MONEY}) AS discount_amount,
         CAST(total_eur AS {_MONEY}) AS total_amount, 'EUR' AS currency, campaign_id, _region, load_date
  FROM eu_orders),
uo AS (
  SELECT order_id, order_number AS order_reference, customer_id, order_status, CAST(order_date AS TIMESTAMP) AS order_timestamp,
         CAST(subtotal_usd AS {_MONEY}) AS subtotal, CAST(tax_amount_usd AS {_MONEY}) AS tax_amount,
         CAST(shipping_amount_usd AS {_MONEY}) AS shipping_amount,
         CAST(discount_amount_usd AS {_MONEY}) AS discount_amount,
         CAST(total_amount_usd AS {_MONEY}) AS total_amount, 'USD' AS currency, campaign_id, _region, load_date
  FROM us_orders),
all_orders AS (SELECT * FROM ao UNION ALL SELECT * FROM eo UNION ALL SELECT * FROM uo),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _region, order_id ORDER BY load_date DESC,
           order_reference DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM all_orders) WHERE rn = 1)"""

# Valid FX quotes deduplicated to one price per (symbol, fetched_at).
_RATES = r"""
q AS (
  SELECT upper(trim(symbol)) AS symbol, CAST(fetched_at AS TIMESTAMP) AS fetched_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.price') END AS ptype,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.price') END AS ptext
  FROM fx_quotes),
qv AS (
  SELECT symbol, fetched_at,
         CAST(round(try_cast(ptext AS DECIMAL(38,18)), 8) AS DECIMAL(18,8)) AS price
  FROM q
  WHERE ptype IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
     OR (ptype = 'VARCHAR' AND regexp_full_match(ptext, '[0-9]+(\.[0-9]+)?'))),
rates AS (SELECT symbol, fetched_at, max(price) AS price FROM qv WHERE price > 0 GROUP BY symbol, fetched_at)"""

_CONVERTED = """
keyed AS (SELECT *, CASE currency WHEN 'JPY' THEN 'JPYUSD' WHEN 'EUR' THEN 'EURUSD' END AS sym FROM cur),
conv AS (
  SELECT k.*, CASE WHEN k.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8))
                   WHEN k.order_timestamp IS NULL THEN NULL ELSE r.price END AS fx_rate
  FROM keyed k ASOF LEFT JOIN rates r ON k.sym = r.symbol AND k.order_timestamp >= r.fetched_at),
usd AS (SELECT *, CAST(round(total_amount * fx_rate, 2) AS DECIMAL(14,2)) AS total_amount_usd FROM conv)"""

COMBINED_ORDERS_SQL = f"""
WITH {_CURRENT_ORDERS}
SELECT _region, order_id, order_reference, customer_id, order_status, order_timestamp,
       subtotal, tax_amount, shipping_amount, discount_amount, total_amount, currency
FROM cur"""

ORDERS_IN_USD_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES}, {_CONVERTED}
SELECT _region, order_id, currency, order_timestamp, total_amount, fx_rate, total_amount_usd FROM usd"""

REGIONAL_MONTHLY_SALES_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES}, {_CONVERTED}
SELECT _region, CAST(date_trunc('month', order_timestamp) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
       count(*) FILTER (WHERE total_amount_usd IS NULL) AS unconverted_orders
FROM usd GROUP BY ALL"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES}, {_CONVERTED}
SELECT _region, customer_id, count(*) AS orders, min(order_timestamp) AS first_order_at,
       max(order_timestamp) AS last_order_at,
       CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
       count(*) FILTER (WHERE total_amount_usd IS NULL) AS unconverted_orders
FROM usd WHERE customer_id IS NOT NULL GROUP BY ALL"""

DAILY_REVENUE_RUNNING_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES}, {_CONVERTED},
daily AS (
  SELECT _region, CAST(order_timestamp AS DATE) AS day, count(*) AS orders,
         CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(20,2)) AS revenue_usd
  FROM usd WHERE order_timestamp IS NOT NULL GROUP BY ALL)
SELECT d._region, d.day, d.orders, d.revenue_usd,
       (SELECT CAST(sum(e.revenue_usd) AS DECIMAL(24,2)) FROM daily e WHERE e._region = d._region AND e.day <= d.day) AS running_usd,
       (SELECT CAST(sum(e.revenue_usd) AS DECIMAL(24,2)) FROM daily e
         WHERE e._region = d._region AND e.day BETWEEN d.day - 6 AND d.day) AS rolling_7d_usd
FROM daily d"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {_CURRENT_ORDERS}
SELECT _region, CAST(date_trunc('month', order_timestamp) AS DATE) AS month, lower(trim(order_status)) AS status,
       count(*) AS orders
FROM cur GROUP BY ALL"""

ORDER_AMOUNT_MISMATCHES_SQL = f"""
WITH {_CURRENT_ORDERS},
e AS (SELECT *, CAST(subtotal + tax_amount + shipping_amount - discount_amount AS DECIMAL(16,2)) AS expected FROM cur)
SELECT _region, order_id, currency, expected, total_amount, CAST(total_amount - expected AS DECIMAL(16,2)) AS difference,
       CASE WHEN subtotal IS NULL OR tax_amount IS NULL OR shipping_amount IS NULL OR discount_amount IS NULL
                 OR total_amount IS NULL THEN 'incomplete' ELSE 'mismatch' END AS issue
FROM e
WHERE subtotal IS NULL OR tax_amount IS NULL OR shipping_amount IS NULL OR discount_amount IS NULL
   OR total_amount IS NULL OR total_amount <> expected"""

COHORT_RETENTION_SQL = f"""
WITH {_CURRENT_ORDERS},
act AS (SELECT DISTINCT _region, customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
        FROM cur WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
coh AS (SELECT _region, customer_id, min(month) AS cohort_month FROM act GROUP BY ALL),
sizes AS (SELECT _region, cohort_month, count(*) AS cohort_size FROM coh GROUP BY ALL)
SELECT c._region, c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM act a JOIN coh c USING (_region, customer_id) JOIN sizes s ON s._region = c._region AND s.cohort_month = c.cohort_month
GROUP BY c._region, c.cohort_month, months_since, s.cohort_size"""

RFM_SCORES_SQL = f"""
WITH {_CURRENT_ORDERS},
per AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(CAST(order_timestamp AS DATE)) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM cur WHERE _region = 'asia' AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score,
       CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm
FROM per"""

TOP_VARIANTS_BY_MONTH_SQL = f"""
WITH {_CURRENT_ORDERS},
lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) AS rn FROM asia_order_items)
  WHERE rn = 1),
m AS (
  SELECT CAST(date_trunc('month', o.order_timestamp) AS DATE) AS month, l.variant_id,
         CAST(sum(l.qty) AS BIGINT) AS units, CAST(sum(l.qty * l.unit_price_jpy) AS DECIMAL(20,0)) AS revenue
  FROM lines l JOIN cur o ON o._region = 'asia' AND o.order_id = l.order_id AND o.order_timestamp IS NOT NULL
  WHERE l.variant_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, variant_id ASC NULLS LAST) AS INTEGER) AS rank FROM m)
SELECT month, rank, variant_id, units, revenue FROM r WHERE rank <= 10"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {_CURRENT_ORDERS},
pay AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn FROM asia_payments) WHERE rn = 1),
per AS (
  SELECT order_id, count(*) AS payments,
         sum(amount_jpy) FILTER (WHERE lower(trim(status)) = 'completed') AS paid,
         count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
         sum(amount_jpy) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunded
  FROM pay GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,0)) AS paid, CAST(coalesce(p.refunded, 0) AS DECIMAL(20,0)) AS refunded,
       CASE WHEN o.total_amount IS NULL THEN 'unknown'
            WHEN coalesce(p.completed, 0) = 0 THEN 'unpaid'
            WHEN coalesce(p.paid, 0) = o.total_amount THEN 'matched'
            WHEN coalesce(p.paid, 0) < o.total_amount THEN 'underpaid' ELSE 'overpaid' END AS state
FROM cur o LEFT JOIN per p USING (order_id) WHERE o._region = 'asia'"""

LATE_ARRIVALS_SQL = f"""
WITH ev AS (
  SELECT 'asia' AS _region, {parse_time_sql('order_time')} AS event_at, load_date FROM asia_orders
  UNION ALL SELECT 'eu', CAST(order_timestamp AS TIMESTAMP), load_date FROM eu_orders
  UNION ALL SELECT 'us', CAST(order_date AS TIMESTAMP), load_date FROM us_orders)
SELECT _region, CAST(date_trunc('month', event_at) AS DATE) AS month, count(*) AS landed_rows,
       count(*) FILTER (WHERE load_date - CAST(event_at AS DATE) > 7) AS late_rows,
       CAST(max(load_date - CAST(event_at AS DATE)) AS INTEGER) AS max_lag_days
FROM ev WHERE event_at IS NOT NULL GROUP BY ALL"""

ASIA_ORDER_TIMES_SQL = f"""
SELECT order_id, load_date, order_time, {parse_time_sql('order_time')} AS order_at FROM asia_orders"""

CLEANED_EMAILS_SQL = r"""
SELECT cust_id, load_date, email,
       CASE WHEN regexp_full_match(lower(trim(email)), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
            THEN lower(trim(email)) END AS email_clean
FROM asia_customers"""

GENDER_CODES_SQL = """
SELECT cust_id, load_date, sex,
       CASE WHEN lower(sex) IN ('m', 'male') THEN 'Male' WHEN lower(sex) IN ('f', 'female') THEN 'Female'
            WHEN lower(sex) IN ('o', 'other') THEN 'Other' END AS gender
FROM asia_customers"""

SHARED_EMAILS_SQL = r"""
WITH c AS (
  SELECT DISTINCT lower(trim(email)) AS email_clean, cust_id FROM asia_customers
  WHERE regexp_full_match(lower(trim(email)), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'))
SELECT email_clean, count(*) AS customers, list_sort(list(cust_id)) AS customer_ids
FROM c GROUP BY email_clean HAVING count(*) >= 2"""

FX_RATE_HISTORY_SQL = f"""
WITH {_RATES}
SELECT symbol, price, fetched_at FROM rates"""

FX_DAILY_CLOSE_SQL = f"""
WITH {_RATES},
span AS (SELECT symbol, CAST(min(fetched_at) AS DATE) AS a, CAST(max(fetched_at) AS DATE) AS b FROM rates GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
cnt AS (SELECT symbol, CAST(fetched_at AS DATE) AS day, count(*) AS quotes FROM rates GROUP BY ALL)
SELECT d.symbol, d.day,
       (SELECT r.price FROM rates r WHERE r.symbol = d.symbol AND CAST(r.fetched_at AS DATE) <= d.day
        ORDER BY r.fetched_at DESC LIMIT 1) AS close,
       coalesce(c.quotes, 0) AS quotes, c.quotes IS NULL AS carried
FROM days d LEFT JOIN cnt c USING (symbol, day)"""

ORDER_STATUS_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, load_date, lower(trim(status)) AS status FROM asia_orders),
v1 AS (SELECT order_id, load_date, max(status) AS status FROM v GROUP BY ALL),
w AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY load_date) AS previous_status,
             row_number() OVER (PARTITION BY order_id ORDER BY load_date) AS n FROM v1)
SELECT order_id, load_date, status, previous_status FROM w
WHERE n = 1 OR status IS DISTINCT FROM previous_status"""

REPEATED_LANDINGS_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name, load_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
    FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY load_date HAVING sum(n) > count(*))"""
    for t in ("asia_customers", "eu_customers", "asia_products", "asia_variants", "asia_campaigns",
              "asia_orders", "eu_orders", "us_orders", "asia_order_items", "asia_payments", "asia_shipments"))

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'asia_products' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(product_id AS VARCHAR) AS row_key,
       count(*) AS rows FROM asia_products WHERE name IS NULL GROUP BY product_id
UNION ALL
SELECT 'asia_order_items', 'range', 'qty', CAST(order_item_id AS VARCHAR), count(*)
FROM asia_order_items WHERE qty < 1 GROUP BY order_item_id
UNION ALL
SELECT 'asia_variants', 'unique', 'sku', sku, count(*)
FROM asia_variants WHERE sku IS NOT NULL GROUP BY sku HAVING count(DISTINCT variant_id) >= 2
UNION ALL
SELECT 'asia_order_items', 'foreign_key', 'variant_id', CAST(order_item_id AS VARCHAR), count(*)
FROM asia_order_items i WHERE variant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM asia_variants v WHERE v.variant_id = i.variant_id) GROUP BY order_item_id
UNION ALL
SELECT 'asia_orders', 'foreign_key', 'cust_id', CAST(order_id AS VARCHAR), count(*)
FROM asia_orders o WHERE cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM asia_customers c WHERE c.cust_id = o.cust_id) GROUP BY order_id"""

CALENDAR_DAYS_SQL = f"""
WITH {_CURRENT_ORDERS},
span AS (SELECT CAST(min(order_timestamp) AS DATE) AS a, CAST(max(order_timestamp) AS DATE) AS b FROM cur),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE a IS NOT NULL)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       year(date) AS year, quarter(date) AS quarter, month(date) AS month, day(date) AS day,
       isodow(date) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM d
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

_FULL_ORDERS = f"""
fo AS (
  SELECT order_id, order_no AS order_reference, cust_id AS customer_id, status AS order_status,
         {parse_time_sql('order_time')} AS order_timestamp,
         CAST(subtotal_jpy AS {_MONEY}) AS subtotal, CAST(tax_jpy AS {_MONEY}) AS tax_amount,
         CAST(shipping_jpy AS {_MONEY}) AS shipping_amount, CAST(discount_jpy AS {_MONEY}) AS discount_amount,
         CAST(total_jpy AS {_MONEY}) AS total_amount, 'JPY' AS currency, billing_addr_id AS billing_address_id,
         shipping_addr_id AS shipping_address_id, campaign_id, discount_id, CAST(NULL AS BOOLEAN) AS invoice_required,
         {parse_time_sql('processed_date')} AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at, _region, _source, load_date
  FROM asia_orders
  UNION ALL
  SELECT order_id, order_reference, customer_id, order_status, CAST(order_timestamp AS TIMESTAMP),
         CAST(subtotal_eur AS {_MONEY}), CAST(vat_amount_eur AS {_MONEY}), CAST(shipping_eur AS {_MONEY}),
         CAST(discount_eur AS {_MONEY}), CAST(total_eur AS {_MONEY}), 'EUR', billing_address_id, shipping_address_id,
         campaign_id, discount_id, invoice_required, CAST(created_at AS TIMESTAMP), CAST(updated_at AS TIMESTAMP),
         _region, _source, load_date
  FROM eu_orders
  UNION ALL
  SELECT order_id, order_number, customer_id, order_status, CAST(order_date AS TIMESTAMP),
         CAST(subtotal_usd AS {_MONEY}), CAST(tax_amount_usd AS {_MONEY}), CAST(shipping_amount_usd AS {_MONEY}),
         CAST(discount_amount_usd AS {_MONEY}), CAST(total_amount_usd AS {_MONEY}), 'USD', billing_address_id,
         shipping_address_id, campaign_id, discount_id, CAST(NULL AS BOOLEAN), CAST(created_at AS TIMESTAMP),
         CAST(updated_at AS TIMESTAMP), _region, _source, load_date
  FROM us_orders)"""

CONFORMED_ORDERS_SQL = f"""
WITH {_FULL_ORDERS}
SELECT * EXCLUDE (load_date) FROM fo"""

CURRENT_ORDERS_FULL_SQL = f"""
WITH {_FULL_ORDERS}
SELECT * EXCLUDE (load_date, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _region, order_id ORDER BY load_date DESC, order_reference DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn FROM fo) WHERE rn = 1"""

CONFORMED_ORDER_LINES_SQL = f"""
SELECT order_item_id, order_id, variant_id, qty AS quantity, CAST(unit_price_jpy AS {_MONEY}) AS unit_price,
       CAST(NULL AS DECIMAL(5,2)) AS vat_rate, CAST(total_price_jpy AS {_MONEY}) AS total_price, 'JPY' AS currency,
       {parse_time_sql('created')} AS created_at, _region, _source
FROM asia_order_items"""

CONFORMED_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, method AS payment_method, status AS payment_status,
       CAST(amount_jpy AS {_MONEY}) AS payment_amount, 'JPY' AS currency,
       {parse_time_sql('payment_time')} AS payment_timestamp, transaction_ref AS transaction_id,
       gateway_resp AS gateway_response, CAST(NULL AS BOOLEAN) AS psd2_compliant,
       {parse_time_sql('created')} AS created_at, _region, _source
FROM asia_payments"""

CONFORMED_SHIPMENTS_SQL = f"""
SELECT shipment_id, order_id, tracking_no AS tracking_number, carrier, method AS shipping_method,
       {parse_time_sql('shipped_time')} AS shipped_timestamp, {parse_time_sql('est_delivery')} AS estimated_delivery_date,
       {parse_time_sql('actual_delivery')} AS actual_delivery_timestamp, status AS shipment_status,
       {parse_time_sql('created')} AS created_at, {parse_time_sql('updated')} AS updated_at, _region, _source
FROM asia_shipments"""

CONFORMED_CAMPAIGNS_SQL = f"""
SELECT campaign_id, name AS campaign_name, type AS campaign_type, channel,
       {parse_time_sql('start_dt')} AS start_date, {parse_time_sql('end_dt')} AS end_date,
       CAST(budget_jpy AS {_MONEY}) AS budget, 'JPY' AS currency, target AS target_audience,
       status AS campaign_status, CAST(NULL AS BOOLEAN) AS is_gdpr_compliant, {parse_time_sql('created')} AS created_at,
       _region, _source
FROM asia_campaigns"""

CONFORMED_VARIANTS_SQL = f"""
SELECT variant_id, product_id, sku AS product_sku, variant_name, variant_type, variant_value,
       CAST(price_diff_jpy AS {_MONEY}) AS price_diff, 'JPY' AS currency,
       CASE WHEN lower(status) = 'active' THEN true WHEN lower(status) IN ('inactive', 'discontinued') THEN false END
         AS is_active,
       {parse_time_sql('created')} AS created_at, _region, _source
FROM asia_variants"""

_TITLE = ("array_to_string(list_transform(string_split(trim({x}), ' '), "
          "lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')")

_SIDE = "try_cast(trim(string_split({side}, 'mm')[1]) AS DOUBLE) / 10"

CONFORMED_PRODUCTS_SQL = f"""
SELECT product_id, trim(item_code) AS product_sku, {_TITLE.format(x='name')} AS product_name,
       description AS product_description, cat_id AS category_id, CAST(price_jpy AS {_MONEY}) AS price,
       CAST(cost_jpy AS {_MONEY}) AS cost, 'JPY' AS currency, CAST(NULL AS DECIMAL(5,2)) AS vat_rate,
       CAST(weight_g / 1000 AS DECIMAL(14,4)) AS weight_kg,
       {_SIDE.format(side="list_filter(string_split(size_info, ' '), lambda w: w LIKE '%mm')[1]")} AS length_cm,
       {_SIDE.format(side="list_filter(string_split(size_info, 'x')[2:], lambda w: w LIKE '%mm%')[1]")} AS width_cm,
       CASE WHEN string_split(size_info, 'x')[2] LIKE '%mm%' THEN
       {_SIDE.format(side="string_split(size_info, 'x')[3]")} END AS height_cm,
       CAST(NULL AS VARCHAR) AS energy_rating, coalesce(lower(active_status) = 'active', false) AS is_active,
       {parse_time_sql('create_date')} AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at, _region, _source
FROM asia_products"""

TITLE_CASE_NAMES_SQL = f"""
SELECT cust_id, load_date, {_TITLE.format(x='fname')} AS first_name, {_TITLE.format(x='lname')} AS last_name
FROM asia_customers"""

_STRIP = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

EMAIL_DIGESTS_SQL = f"""
SELECT customer_id, load_date, email_hash,
       CASE WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[0-9A-Fa-f]{{64}}') THEN {_STRIP.format(x='email_hash')}
            WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
            THEN sha256({_STRIP.format(x='email_hash')}) END AS email
FROM eu_customers"""

MASKED_NAMES_SQL = f"""
SELECT customer_id, load_date,
       CASE WHEN {_STRIP.format(x='first_name_masked')} <> ''
            THEN upper(substr({_STRIP.format(x='first_name_masked')}, 1, 1)) || '***' END AS first_name,
       CASE WHEN {_STRIP.format(x='last_name_masked')} <> ''
            THEN upper(substr({_STRIP.format(x='last_name_masked')}, 1, 1)) || '***' END AS last_name
FROM eu_customers"""

_PHONE = "replace(replace({s}, ' ', ''), '.', '')".format(s=_STRIP.format(x="phone_masked"))

MASKED_PHONES_SQL = f"""
SELECT customer_id, load_date, phone_masked,
       CASE WHEN phone_masked IS NULL OR phone_masked = '' THEN NULL
            WHEN regexp_full_match({_PHONE}, '\\+[0-9]{{1,3}}.*?[0-9]{{4}}')
            THEN regexp_extract({_PHONE}, '^(\\+[0-9]{{1,3}})(.*?)([0-9]{{4}})$', 1) || '-***-***-' || right({_PHONE}, 4)
            ELSE '+XX-***-***-XXXX' END AS phone
FROM eu_customers"""

VALID_CUSTOMER_EMAILS_SQL = r"""
SELECT cust_id, load_date, lower(trim(email)) AS email_clean FROM asia_customers
WHERE cust_id IS NOT NULL AND regexp_full_match(lower(trim(email)), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')"""

FIRST_ORDER_ROWS_SQL = """
SELECT order_id, load_date, order_no, status, order_time FROM asia_orders
ORDER BY order_id, load_date LIMIT 10"""

PII_LEAKS_SQL = f"""
WITH c AS (
  SELECT customer_id, load_date,
         CASE WHEN email_hash IS NOT NULL AND {_STRIP.format(x='email_hash')} <> ''
                   AND NOT regexp_full_match({_STRIP.format(x='email_hash')}, '[0-9A-Fa-f]{{64}}') THEN 'email_hash' END AS a,
         CASE WHEN first_name_masked IS NOT NULL AND {_STRIP.format(x='first_name_masked')} <> ''
                   AND NOT regexp_full_match({_STRIP.format(x='first_name_masked')}, '.\\*\\*\\*') THEN 'first_name_masked' END AS b,
         CASE WHEN last_name_masked IS NOT NULL AND {_STRIP.format(x='last_name_masked')} <> ''
                   AND NOT regexp_full_match({_STRIP.format(x='last_name_masked')}, '.\\*\\*\\*') THEN 'last_name_masked' END AS d,
         CASE WHEN phone_masked IS NOT NULL AND {_STRIP.format(x='phone_masked')} <> ''
                   AND NOT regexp_full_match({_STRIP.format(x='phone_masked')},
                                             '\\+[0-9]{{1,3}}-\\*\\*\\*-\\*\\*\\*-[0-9]{{4}}|\\+XX-\\*\\*\\*-\\*\\*\\*-XXXX')
              THEN 'phone_masked' END AS e
  FROM eu_customers),
f AS (SELECT customer_id, load_date, unnest([a, b, d, e]) AS column_name FROM c)
SELECT customer_id, load_date, column_name, count(*) AS rows FROM f WHERE column_name IS NOT NULL GROUP BY ALL"""

CAMPAIGN_RESULTS_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES},
keyed AS (SELECT *, CASE currency WHEN 'JPY' THEN 'JPYUSD' WHEN 'EUR' THEN 'EURUSD' END AS sym FROM cur WHERE _region = 'asia'),
conv AS (SELECT k.*, CASE WHEN k.order_timestamp IS NULL THEN NULL ELSE r.price END AS fx_rate
         FROM keyed k ASOF LEFT JOIN rates r ON k.sym = r.symbol AND k.order_timestamp >= r.fetched_at),
per AS (SELECT campaign_id, count(*) AS orders,
               sum(CAST(round(total_amount * fx_rate, 2) AS DECIMAL(14,2))) AS rev,
               sum(CAST(round(discount_amount * fx_rate, 2) AS DECIMAL(14,2))) AS disc
        FROM conv WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
camp AS (SELECT campaign_id, name AS campaign_name, _region, {parse_time_sql('start_dt')} AS start_date,
                CAST(budget_jpy AS {_MONEY}) AS budget, 'JPYUSD' AS sym FROM asia_campaigns),
cb AS (SELECT c.*, CASE WHEN c.start_date IS NULL THEN NULL ELSE r.price END AS rate
       FROM camp c ASOF LEFT JOIN rates r ON c.sym = r.symbol AND c.start_date >= r.fetched_at),
out AS (
  SELECT cb._region, cb.campaign_id, cb.campaign_name, coalesce(p.orders, 0) AS orders,
         CAST(coalesce(p.rev, 0) AS DECIMAL(20,2)) AS revenue_usd, CAST(coalesce(p.disc, 0) AS DECIMAL(20,2)) AS discount_usd,
         CAST(round(cb.budget * cb.rate, 2) AS DECIMAL(14,2)) AS budget_usd
  FROM cb LEFT JOIN per p USING (campaign_id))
SELECT *, CASE WHEN budget_usd IS NULL OR budget_usd = 0 THEN NULL ELSE CAST(revenue_usd AS DOUBLE) / CAST(budget_usd AS DOUBLE) END AS roi
FROM out"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {_CURRENT_ORDERS},
lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) AS rn FROM asia_order_items) WHERE rn = 1),
v AS (SELECT DISTINCT ON (variant_id) variant_id, product_id FROM asia_variants ORDER BY variant_id, load_date DESC),
p AS (SELECT DISTINCT ON (product_id) product_id, cat_id FROM asia_products ORDER BY product_id, load_date DESC)
SELECT p.cat_id AS category_id, CAST(date_trunc('month', o.order_timestamp) AS DATE) AS month,
       count(DISTINCT l.order_id) AS orders, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(sum(l.qty * l.unit_price_jpy) AS DECIMAL(20,0)) AS revenue
FROM lines l JOIN cur o ON o._region = 'asia' AND o.order_id = l.order_id AND o.order_timestamp IS NOT NULL
LEFT JOIN v ON v.variant_id = l.variant_id LEFT JOIN p ON p.product_id = v.product_id
GROUP BY ALL"""

CARRIER_MONTHLY_DELIVERY_SQL = f"""
WITH s AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY load_date DESC) AS rn FROM asia_shipments) WHERE rn = 1),
c AS (SELECT lower(trim(carrier)) AS carrier, {parse_time_sql('shipped_time')} AS shipped,
             {parse_time_sql('est_delivery')} AS est, {parse_time_sql('actual_delivery')} AS actual FROM s)
SELECT carrier, CAST(date_trunc('month', shipped) AS DATE) AS month, count(*) AS shipments,
       count(actual) AS delivered,
       count(*) FILTER (WHERE actual IS NOT NULL AND CAST(actual AS DATE) <= CAST(est AS DATE)) AS on_time,
       avg(epoch_us(actual) - epoch_us(shipped)) / 3600000000.0 AS avg_delivery_hours
FROM c GROUP BY ALL"""

LINE_FACTS_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES},
lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) AS rn FROM asia_order_items) WHERE rn = 1),
j AS (
  SELECT l.*, o.order_timestamp AS order_at, 'JPYUSD' AS sym,
         EXISTS (SELECT 1 FROM asia_variants v WHERE v.variant_id = l.variant_id) AS known
  FROM lines l LEFT JOIN cur o ON o._region = 'asia' AND o.order_id = l.order_id),
c AS (SELECT j.*, CASE WHEN j.order_at IS NULL THEN NULL ELSE r.price END AS rate
      FROM j ASOF LEFT JOIN rates r ON j.sym = r.symbol AND j.order_at >= r.fetched_at)
SELECT _region, order_item_id, order_id, variant_id,
       CASE WHEN known THEN variant_id ELSE -1 END AS product_key,
       coalesce(CAST(year(order_at) * 10000 + month(order_at) * 100 + day(order_at) AS INTEGER), -1) AS date_key,
       qty AS quantity, CAST(unit_price_jpy AS {_MONEY}) AS unit_price,
       CAST(qty * CAST(unit_price_jpy AS {_MONEY}) AS DECIMAL(18,2)) AS line_amount,
       CAST(round(CAST(qty * CAST(unit_price_jpy AS {_MONEY}) AS DECIMAL(18,2)) * rate, 2) AS DECIMAL(18,2)) AS line_amount_usd
FROM c"""

PROCESSED_TIME_REPLAY_SQL = f"""
WITH o AS (
  SELECT order_id, status AS order_status, {parse_time_sql('order_time')} AS order_timestamp,
         CAST(total_jpy AS {_MONEY}) AS total_amount, {parse_time_sql('processed_date')} AS cursor_at, load_date
  FROM asia_orders),
t AS (SELECT * FROM o WHERE cursor_at IS NOT NULL),
b AS (SELECT load_date, max(cursor_at) AS m FROM t GROUP BY load_date),
cur AS (SELECT load_date, max(m) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c FROM b),
loaded AS (SELECT t.* FROM t JOIN cur USING (load_date) WHERE cur.c IS NULL OR t.cursor_at > cur.c)
SELECT order_id, order_status, order_timestamp, total_amount, cursor_at, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cursor_at DESC, load_date DESC, order_status DESC NULLS LAST,
         total_amount DESC NULLS LAST) AS rn FROM loaded) WHERE rn = 1"""

VARIANT_PAIRS_SQL = """
WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) AS rn FROM asia_order_items) WHERE rn = 1 AND order_id IS NOT NULL),
b AS (SELECT DISTINCT order_id, variant_id FROM l WHERE variant_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM l),
h AS (SELECT variant_id, count(*) AS baskets FROM b GROUP BY variant_id),
p AS (SELECT x.variant_id AS variant_a, y.variant_id AS variant_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.variant_id < y.variant_id GROUP BY ALL HAVING count(*) >= 5)
SELECT variant_a, variant_b, orders, orders / n.n AS support, orders / ha.baskets AS confidence,
       (orders / n.n) / ((ha.baskets / n.n) * (hb.baskets / n.n)) AS lift
FROM p, n, h ha, h hb WHERE ha.variant_id = p.variant_a AND hb.variant_id = p.variant_b"""

EU_CUSTOMER_PERIODS_SQL = f"""
WITH c AS (
  SELECT customer_id, load_date,
         CASE WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[0-9A-Fa-f]{{64}}') THEN {_STRIP.format(x='email_hash')}
              WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
              THEN sha256({_STRIP.format(x='email_hash')}) END AS email,
         CASE WHEN {_STRIP.format(x='first_name_masked')} <> ''
              THEN upper(substr({_STRIP.format(x='first_name_masked')}, 1, 1)) || '***' END AS first_name,
         CASE WHEN {_STRIP.format(x='last_name_masked')} <> ''
              THEN upper(substr({_STRIP.format(x='last_name_masked')}, 1, 1)) || '***' END AS last_name,
         CASE WHEN phone_masked IS NULL OR phone_masked = '' THEN NULL
              WHEN regexp_full_match({_PHONE}, '\\+[0-9]{{1,3}}.*?[0-9]{{4}}')
              THEN regexp_extract({_PHONE}, '^(\\+[0-9]{{1,3}})(.*?)([0-9]{{4}})$', 1) || '-***-***-' || right({_PHONE}, 4)
              ELSE '+XX-***-***-XXXX' END AS phone,
         country_code,
         CASE WHEN status_code = 1 THEN true WHEN status_code IN (0, 2, 3) THEN false END AS is_active,
         customer_tier AS customer_segment
  FROM eu_customers),
v AS (SELECT DISTINCT ON (customer_id, load_date) * FROM c
      ORDER BY customer_id, load_date, email DESC NULLS LAST, first_name DESC NULLS LAST),
w AS (SELECT *, lag(struct_pack(email, first_name, last_name, phone, country_code, is_active, customer_segment))
                  OVER (PARTITION BY customer_id ORDER BY load_date) AS prev,
             row_number() OVER (PARTITION BY customer_id ORDER BY load_date) AS n FROM v),
s AS (SELECT * FROM w WHERE n = 1 OR prev IS DISTINCT FROM
        struct_pack(email, first_name, last_name, phone, country_code, is_active, customer_segment))
SELECT customer_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS valid_to,
       lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) IS NULL AS is_current,
       email, first_name, last_name, phone, country_code, is_active, customer_segment
FROM s"""

ORDER_CHANGE_HIGH_WATER_SQL = f"""
SELECT 'asia' AS _region, 'orders' AS entity, max(t) AS high_water, count(*) FILTER (WHERE t IS NULL) AS null_time_rows,
       max(t) IS NOT NULL AS has_new_data
FROM (SELECT {parse_time_sql('processed_date')} AS t FROM asia_orders)
UNION ALL
SELECT 'eu', 'orders', max(CAST(updated_at AS TIMESTAMP)), count(*) FILTER (WHERE updated_at IS NULL),
       max(updated_at) IS NOT NULL FROM eu_orders
UNION ALL
SELECT 'us', 'orders', max(CAST(updated_at AS TIMESTAMP)), count(*) FILTER (WHERE updated_at IS NULL),
       max(updated_at) IS NOT NULL FROM us_orders"""

_EU_MASKED = f"""
CASE WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[0-9A-Fa-f]{{64}}') THEN {_STRIP.format(x='email_hash')}
     WHEN regexp_full_match({_STRIP.format(x='email_hash')}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
     THEN sha256({_STRIP.format(x='email_hash')}) END AS email,
CASE WHEN {_STRIP.format(x='first_name_masked')} <> ''
     THEN upper(substr({_STRIP.format(x='first_name_masked')}, 1, 1)) || '***' END AS first_name,
CASE WHEN {_STRIP.format(x='last_name_masked')} <> ''
     THEN upper(substr({_STRIP.format(x='last_name_masked')}, 1, 1)) || '***' END AS last_name,
CASE WHEN phone_masked IS NULL OR phone_masked = '' THEN NULL
     WHEN regexp_full_match({_PHONE}, '\\+[0-9]{{1,3}}.*?[0-9]{{4}}')
     THEN regexp_extract({_PHONE}, '^(\\+[0-9]{{1,3}})(.*?)([0-9]{{4}})$', 1) || '-***-***-' || right({_PHONE}, 4)
     ELSE '+XX-***-***-XXXX' END AS phone"""

RETENTION_PURGE_SQL = f"""
WITH c AS (SELECT customer_id, load_date, {_EU_MASKED}, CAST(data_retention_until AS TIMESTAMP) AS data_retention_until
           FROM eu_customers),
cur AS (SELECT DISTINCT ON (customer_id) * FROM c
        ORDER BY customer_id, load_date DESC, email DESC NULLS LAST, first_name DESC NULLS LAST),
p AS (SELECT *, coalesce(data_retention_until < TIMESTAMP '2025-01-01', false) AS purged FROM cur)
SELECT customer_id, CASE WHEN purged THEN NULL ELSE email END AS email,
       CASE WHEN purged THEN NULL ELSE first_name END AS first_name,
       CASE WHEN purged THEN NULL ELSE last_name END AS last_name,
       CASE WHEN purged THEN NULL ELSE phone END AS phone, data_retention_until, purged
FROM p"""

VARIANT_DIMENSION_SQL = f"""
WITH p AS (
  SELECT product_id, trim(item_code) AS product_sku, {_TITLE.format(x='name')} AS product_name, cat_id AS category_id,
         CAST(price_jpy AS {_MONEY}) AS price, CAST(weight_g / 1000 AS DECIMAL(14,4)) AS weight_kg FROM asia_products)
SELECT v.variant_id AS product_key, v._region, v.variant_id, v.product_id, v.sku AS variant_sku, p.product_sku,
       p.product_name, v.variant_name, p.category_id,
       CAST(p.price + CAST(v.price_diff_jpy AS {_MONEY}) AS DECIMAL(15,2)) AS list_price, 'JPY' AS currency,
       CASE WHEN lower(v.status) = 'active' THEN true WHEN lower(v.status) IN ('inactive', 'discontinued') THEN false END
         AS is_active,
       p.weight_kg
FROM asia_variants v LEFT JOIN p USING (product_id)
UNION ALL
SELECT -1, 'unknown', -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

CAMPAIGN_DIMENSION_SQL = f"""
WITH {_RATES},
c AS (SELECT campaign_id, _region, name AS campaign_name, type AS campaign_type, channel,
             {parse_time_sql('start_dt')} AS start_date, {parse_time_sql('end_dt')} AS end_date,
             CAST(budget_jpy AS {_MONEY}) AS budget, 'JPY' AS currency, 'JPYUSD' AS sym FROM asia_campaigns),
r AS (SELECT c.*, CASE WHEN c.start_date IS NULL THEN NULL ELSE x.price END AS rate
      FROM c ASOF LEFT JOIN rates x ON c.sym = x.symbol AND c.start_date >= x.fetched_at)
SELECT campaign_id AS campaign_key, _region, campaign_id, campaign_name, campaign_type, channel, start_date, end_date,
       budget, currency, CAST(round(budget * rate, 2) AS DECIMAL(14,2)) AS budget_usd FROM r
UNION ALL
SELECT -1, 'unknown', -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

ORDER_FACTS_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES},
known_customers AS (SELECT DISTINCT 'asia' AS _region, cust_id AS customer_id FROM asia_customers
                    UNION SELECT DISTINCT 'eu', customer_id FROM eu_customers),
keyed AS (SELECT *, CASE currency WHEN 'JPY' THEN 'JPYUSD' WHEN 'EUR' THEN 'EURUSD' END AS sym FROM cur),
conv AS (
  SELECT k.*, CASE WHEN k.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8))
                   WHEN k.order_timestamp IS NULL THEN NULL ELSE r.price END AS fx_rate
  FROM keyed k ASOF LEFT JOIN rates r ON k.sym = r.symbol AND k.order_timestamp >= r.fetched_at)
SELECT o._region, o.order_id, o.customer_id,
       CASE WHEN kc.customer_id IS NULL THEN -1
            ELSE (CASE o._region WHEN 'asia' THEN 0 WHEN 'eu' THEN 1 ELSE 2 END) * 1099511627776 + o.customer_id END
         AS customer_key,
       o.campaign_id,
       CASE WHEN o._region = 'asia' AND o.campaign_id IN (SELECT campaign_id FROM asia_campaigns) THEN o.campaign_id
            ELSE -1 END AS campaign_key,
       coalesce(CAST(year(o.order_timestamp) * 10000 + month(o.order_timestamp) * 100 + day(o.order_timestamp)
                     AS INTEGER), -1) AS date_key,
       o.order_status, o.currency, o.total_amount, o.discount_amount,
       CAST(round(o.total_amount * o.fx_rate, 2) AS DECIMAL(14,2)) AS total_amount_usd,
       CAST(round(o.discount_amount * o.fx_rate, 2) AS DECIMAL(14,2)) AS discount_amount_usd
FROM conv o LEFT JOIN known_customers kc ON kc._region = o._region AND kc.customer_id = o.customer_id"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH p AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn FROM asia_payments) WHERE rn = 1),
per AS (
  SELECT CAST(date_trunc('month', {parse_time_sql('payment_time')}) AS DATE) AS month,
         lower(trim(method)) AS payment_method, count(*) AS payments,
         count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
         CAST(coalesce(sum(amount_jpy) FILTER (WHERE lower(trim(status)) = 'completed'), 0) AS DECIMAL(20,0))
           AS completed_jpy
  FROM p GROUP BY ALL),
tot AS (SELECT month, sum(completed_jpy) AS m FROM per GROUP BY month)
SELECT per.*, CASE WHEN tot.m > 0 THEN CAST(per.completed_jpy AS DOUBLE) / CAST(tot.m AS DOUBLE) END AS completed_share
FROM per JOIN tot ON per.month IS NOT DISTINCT FROM tot.month"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES}, {_CONVERTED},
per AS (
  SELECT _region, customer_id, count(*) AS orders,
         CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
         CAST(CAST(max(order_timestamp) AS DATE) - CAST(min(order_timestamp) AS DATE) AS INTEGER) AS tenure_days
  FROM usd WHERE customer_id IS NOT NULL GROUP BY ALL),
pay AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn FROM asia_payments) WHERE rn = 1),
ref AS (
  SELECT order_id, CAST(amount_jpy AS DECIMAL(14,2)) AS amount, {parse_time_sql('payment_time')} AS paid_at,
         'JPYUSD' AS sym
  FROM pay WHERE lower(trim(status)) = 'refunded'),
refc AS (SELECT ref.*, CASE WHEN ref.paid_at IS NULL THEN NULL ELSE r.price END AS rate
         FROM ref ASOF LEFT JOIN rates r ON ref.sym = r.symbol AND ref.paid_at >= r.fetched_at),
per_ref AS (
  SELECT o.customer_id, sum(CAST(round(refc.amount * refc.rate, 2) AS DECIMAL(14,2))) AS refunded
  FROM refc JOIN cur o ON o._region = 'asia' AND o.order_id = refc.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT p._region, p.customer_id, p.orders, p.revenue_usd,
       CAST(coalesce(r.refunded, 0) AS DECIMAL(20,2)) AS refunded_usd,
       CAST(p.revenue_usd - coalesce(r.refunded, 0) AS DECIMAL(20,2)) AS net_revenue_usd, p.tenure_days
FROM per p LEFT JOIN per_ref r ON p._region = 'asia' AND r.customer_id = p.customer_id"""

CAMPAIGN_MONTHLY_ATTRIBUTION_SQL = f"""
WITH {_CURRENT_ORDERS}, {_RATES},
keyed AS (SELECT *, 'JPYUSD' AS sym FROM cur WHERE _region = 'asia' AND campaign_id IS NOT NULL),
conv AS (SELECT k.*, CASE WHEN k.order_timestamp IS NULL THEN NULL ELSE r.price END AS fx_rate
         FROM keyed k ASOF LEFT JOIN rates r ON k.sym = r.symbol AND k.order_timestamp >= r.fetched_at),
camp AS (SELECT DISTINCT campaign_id, name AS campaign_name FROM asia_campaigns)
SELECT c.campaign_id, camp.campaign_name, CAST(date_trunc('month', c.order_timestamp) AS DATE) AS month,
       count(*) AS orders,
       CAST(coalesce(sum(CAST(round(c.total_amount * c.fx_rate, 2) AS DECIMAL(14,2))), 0) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(coalesce(sum(CAST(round(c.discount_amount * c.fx_rate, 2) AS DECIMAL(14,2))), 0) AS DECIMAL(20,2)) AS discount_usd
FROM conv c JOIN camp USING (campaign_id)
GROUP BY ALL"""


# Order fulfilment per month (the approximate median is left out; it is checked by running).
FULFILMENT_LAG_SQL = f"""
WITH o AS (SELECT * EXCLUDE (rn) FROM (
  SELECT order_id, {parse_time_sql('order_time')} AS order_at,
         row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_no DESC NULLS LAST,
                            cust_id DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM asia_orders) WHERE rn = 1 AND order_at IS NOT NULL),
s AS (SELECT * EXCLUDE (rn) FROM (
  SELECT shipment_id, order_id, {parse_time_sql('shipped_time')} AS shipped_at,
         row_number() OVER (PARTITION BY shipment_id ORDER BY load_date DESC) AS rn FROM asia_shipments) WHERE rn = 1),
per AS (SELECT order_id, count(*) AS parcels, min(shipped_at) AS first_shipped FROM s
        WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_at) AS DATE) AS month, count(*) AS orders,
       count(p.first_shipped) AS shipped_orders, count(*) FILTER (WHERE coalesce(p.parcels, 0) >= 2) AS split_orders,
       avg(epoch_us(p.first_shipped) - epoch_us(o.order_at)) / 3600000000.0 AS avg_hours_to_ship
FROM o LEFT JOIN per p USING (order_id) GROUP BY ALL"""

