"""What each query returns, stated a second time as DuckDB SQL.

These statements are an independent implementation used by the tests: the raw
tables are registered as DuckDB views under their own names, each statement is
run, and its rows are compared with the Spark job's.  They follow the same
rules - whole-table rejection, lenient and strict stamp parsing, title case,
rounding half to even on the binary value - written in plain SQL.

Every statement starts with :data:`CLEAN_CTES`, which defines the clean tables
(``c_*``), their acceptance flags (``ok_*``) and the star tables (``s_*`` for
the loaded warehouse, ``d_*`` for dimensions built on their own).  DuckDB only
evaluates the parts a statement uses.
"""

from __future__ import annotations

from cartwheel.schemas import CONTRACTS, RAW_TABLES, STAR_ORDER, STAR_TABLES, TEXT_WIDTHS

# Strict stamp text: yyyy-MM-dd HH:mm:ss with an optional fraction, real date and hour 0-23.
_STAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"


def _ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{_STAMP_RE}') AND substr({col}, 12, 2) < '24' "
            f"THEN try_cast({col} AS TIMESTAMP) END)")


def _title(col: str) -> str:
    runs = r"[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+"
    return (f"array_to_string(list_transform(regexp_extract_all({col}, '{runs}'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _slug(col: str) -> str:
    return f"replace(lower({col}), ' ', '_')"


def _days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6 / 86400.0)"


def _dup(table: str, key: str) -> str:
    return (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1))")


def _round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def _datekey(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


CLEAN_CTES = f"""
WITH
st_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {_title('customer_city')} AS customer_city, customer_state
  FROM raw_customers),
ok_customers AS (
  SELECT (SELECT count(*) FROM st_customers WHERE customer_id IS NULL OR customer_unique_id IS NULL
            OR customer_city IS NULL OR customer_state IS NULL OR customer_zip_code_prefix < 1000) = 0
     AND {_dup('st_customers', 'customer_id')} = 0 AS ok),
c_customers AS (SELECT * FROM st_customers WHERE (SELECT ok FROM ok_customers)),

st_geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         {_title('geolocation_city')} AS geolocation_city, geolocation_state
  FROM (SELECT DISTINCT * FROM raw_geolocation)),
ok_geolocation AS (
  SELECT (SELECT count(*) FROM st_geolocation WHERE geolocation_lat IS NULL OR geolocation_lat < -90
            OR geolocation_lat > 90 OR geolocation_lng IS NULL OR geolocation_lng < -180 OR geolocation_lng > 180
            OR geolocation_city IS NULL OR geolocation_state IS NULL OR geolocation_zip_code_prefix < 1000) = 0 AS ok),
c_geolocation AS (SELECT * FROM st_geolocation WHERE (SELECT ok FROM ok_geolocation)),

st_orders AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_ts('order_approved_at')} AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders),
ok_orders AS (
  SELECT (SELECT count(*) FROM st_orders WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
            OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL) = 0
     AND {_dup('st_orders', 'order_id')} = 0 AS ok),
c_orders AS (SELECT * FROM st_orders WHERE (SELECT ok FROM ok_orders)),

st_payments AS (
  SELECT order_id, payment_sequential, coalesce(payment_type, 'not_defined') AS payment_type,
         CASE WHEN payment_installments = 0 THEN 1 ELSE payment_installments END AS payment_installments,
         payment_value
  FROM raw_order_payments),
ok_payments AS (
  SELECT (SELECT count(*) FROM st_payments WHERE order_id IS NULL OR payment_value IS NULL OR payment_value < 0
            OR payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
            OR payment_sequential < 1 OR payment_installments < 1) = 0 AS ok),
c_payments AS (SELECT * FROM st_payments WHERE (SELECT ok FROM ok_payments)),

rv_numbered AS (SELECT *, row_number() OVER () AS __file_row FROM raw_order_reviews),
rv_first AS (
  SELECT * EXCLUDE (__rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY __file_row) AS __rank FROM rv_numbered)
  WHERE __rank = 1),
st_reviews AS (
  SELECT review_id, order_id, review_score,
         coalesce(review_comment_title, '') AS review_comment_title,
         coalesce(review_comment_message, '') AS review_comment_message,
         {_ts('review_creation_date')} AS review_creation_date,
         {_ts('review_answer_timestamp')} AS review_answer_timestamp,
         review_creation_date AS raw_creation, review_answer_timestamp AS raw_answer
  FROM rv_first),
ok_reviews AS (
  SELECT (SELECT count(*) FROM st_reviews WHERE review_id IS NULL OR order_id IS NULL OR review_creation_date IS NULL
            OR review_score < 1 OR review_score > 5
            OR (raw_answer IS NOT NULL AND review_answer_timestamp IS NULL)) = 0
     AND {_dup('st_reviews', 'review_id')} = 0 AS ok),
c_reviews AS (SELECT * EXCLUDE (raw_creation, raw_answer) FROM st_reviews WHERE (SELECT ok FROM ok_reviews)),

pr_sized AS (
  SELECT * FROM raw_products
  WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
    AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL),
pr_medians AS (
  SELECT CAST(median(product_name_lenght) AS DOUBLE) AS m_name,
         CAST(median(product_description_lenght) AS DOUBLE) AS m_desc FROM pr_sized),
st_products AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
         coalesce(CAST(product_name_lenght AS DOUBLE), (SELECT m_name FROM pr_medians)) AS product_name_length,
         coalesce(CAST(product_description_lenght AS DOUBLE), (SELECT m_desc FROM pr_medians))
           AS product_description_length,
         coalesce(product_photos_qty, 1) AS product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM pr_sized),
ok_products AS (
  SELECT (SELECT count(*) FROM st_products WHERE product_id IS NULL OR product_name_length < 0
            OR product_description_length < 0 OR product_photos_qty < 0 OR product_weight_g < 0
            OR product_length_cm < 0 OR product_height_cm < 0 OR product_width_cm < 0) = 0
     AND {_dup('st_products', 'product_id')} = 0 AS ok),
c_products AS (SELECT * FROM st_products WHERE (SELECT ok FROM ok_products)),

st_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, {_title('seller_city')} AS seller_city, seller_state
  FROM raw_sellers),
ok_sellers AS (
  SELECT (SELECT count(*) FROM st_sellers WHERE seller_id IS NULL OR seller_city IS NULL OR seller_state IS NULL
            OR seller_zip_code_prefix < 1000) = 0
     AND {_dup('st_sellers', 'seller_id')} = 0 AS ok),
c_sellers AS (SELECT * FROM st_sellers WHERE (SELECT ok FROM ok_sellers)),

st_translation AS (
  SELECT {_slug("coalesce(product_category_name, 'unknown')")} AS product_category_name,
         {_slug('product_category_name_english')} AS product_category_name_english
  FROM (SELECT DISTINCT * FROM raw_category_translation)),
ok_translation AS (
  SELECT (SELECT count(*) FROM st_translation WHERE product_category_name IS NULL
            OR product_category_name_english IS NULL) = 0
     AND {_dup('st_translation', 'product_category_name')} = 0 AS ok),
c_translation AS (SELECT * FROM st_translation WHERE (SELECT ok FROM ok_translation)),

st_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_date, price, freight_value,
         price + freight_value AS total_price, price - freight_value AS profit_margin
  FROM raw_order_items),
ok_items AS (
  SELECT (SELECT ok FROM ok_orders) AND (SELECT ok FROM ok_payments)
     AND (SELECT count(*) FROM st_items WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
            OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL OR price < 0
            OR freight_value < 0 OR order_item_id < 1) = 0 AS ok),
pay_per_order AS (
  SELECT order_id, CAST(coalesce(sum(payment_installments), 0) AS BIGINT) AS payment_installments,
         count(*) AS payment_rows
  FROM c_payments GROUP BY order_id),
c_items AS (
  SELECT i.*, {_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_time_days,
         p.payment_installments
  FROM st_items i
  LEFT JOIN c_orders o USING (order_id)
  LEFT JOIN pay_per_order p USING (order_id)
  WHERE (SELECT ok FROM ok_items)),

centroids AS (
  SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng, count(*) AS point_count
  FROM c_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix),
d_date AS (
  SELECT d AS date, {_datekey('d')} AS date_id, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM (SELECT DISTINCT d FROM (
          SELECT CAST(order_purchase_timestamp AS DATE) AS d FROM c_orders
          UNION ALL SELECT CAST(order_delivered_customer_date AS DATE) FROM c_orders) WHERE d IS NOT NULL)),
d_customers AS (
  SELECT c.*, g.geolocation_lat, g.geolocation_lng
  FROM c_customers c LEFT JOIN centroids g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
d_products AS (
  SELECT p.*, CASE WHEN (SELECT ok FROM ok_translation) THEN t.product_category_name_english ELSE 'Unknown' END
           AS product_category_name_english
  FROM c_products p LEFT JOIN c_translation t USING (product_category_name)),
d_sellers AS (SELECT * FROM c_sellers),
d_fact AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
         {_datekey('o.order_purchase_timestamp')} AS purchase_date_id,
         coalesce({_datekey('o.order_delivered_customer_date')}, 0) AS delivery_date_id,
         i.price, i.freight_value, i.total_price, i.profit_margin,
         coalesce(CAST(trunc({_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}) AS INTEGER), 0)
           AS delivery_time,
         i.payment_installments
  FROM c_items i LEFT JOIN c_orders o USING (order_id)),
ok_load AS (
  SELECT (SELECT ok FROM ok_items) AND (SELECT ok FROM ok_customers) AND (SELECT ok FROM ok_products)
     AND (SELECT ok FROM ok_sellers) AND (SELECT ok FROM ok_orders) AS ok),
s_date AS (SELECT * FROM d_date WHERE (SELECT ok FROM ok_load)),
s_customers AS (SELECT * FROM d_customers WHERE (SELECT ok FROM ok_load)),
s_products AS (SELECT * FROM d_products WHERE (SELECT ok FROM ok_load)),
s_sellers AS (SELECT * FROM d_sellers WHERE (SELECT ok FROM ok_load)),
s_fact AS (SELECT * FROM d_fact WHERE (SELECT ok FROM ok_load)),

delivered_lines AS (
  SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, o.delivery_time_days
  FROM c_items i
  JOIN c_products p USING (product_id)
  JOIN (SELECT order_id,
               {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_time_days
        FROM c_orders
        WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL) o USING (order_id)
  WHERE o.delivery_time_days > 0),
category_delivery AS (
  SELECT order_id, product_id, product_category_name, delivery_time_days,
         {_round2('avg(delivery_time_days) OVER (PARTITION BY product_category_name ORDER BY delivery_time_days, order_id, order_item_id NULLS LAST, product_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS rolling_avg_3d,
         {_round2('avg(delivery_time_days) OVER (PARTITION BY product_category_name ORDER BY delivery_time_days, order_id, order_item_id NULLS LAST, product_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS rolling_avg_7d,
         {_round2('avg(delivery_time_days) OVER (PARTITION BY product_category_name ORDER BY delivery_time_days, order_id, order_item_id NULLS LAST, product_id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)')} AS rolling_avg_14d,
         {_round2('avg(delivery_time_days) OVER (PARTITION BY product_category_name)')} AS category_mean
  FROM delivered_lines)
"""


def _q(body: str) -> str:
    return CLEAN_CTES + body


CLEAN_CUSTOMERS_SQL = _q("SELECT * FROM c_customers")
CLEAN_GEOLOCATION_SQL = _q("SELECT * FROM c_geolocation")
CLEAN_ORDERS_SQL = _q("SELECT * FROM c_orders")
CLEAN_ORDER_PAYMENTS_SQL = _q("SELECT * FROM c_payments")
CLEAN_ORDER_REVIEWS_SQL = _q("SELECT * FROM c_reviews")
CLEAN_PRODUCTS_SQL = _q("SELECT * FROM c_products")
CLEAN_SELLERS_SQL = _q("SELECT * FROM c_sellers")
CLEAN_CATEGORY_TRANSLATION_SQL = _q("SELECT * FROM c_translation")
CLEAN_ORDER_ITEMS_SQL = _q("SELECT * FROM c_items")

DIM_DATE_SQL = _q("SELECT * FROM d_date")
DIM_CUSTOMERS_SQL = _q("SELECT * FROM d_customers")
DIM_PRODUCTS_SQL = _q("SELECT * FROM d_products")
DIM_SELLERS_SQL = _q("SELECT * FROM d_sellers")
FACT_ORDER_ITEMS_SQL = _q("SELECT * FROM d_fact")
DIM_PRODUCTS_UNTRANSLATED_SQL = _q("SELECT *, 'Unknown' AS product_category_name_english FROM c_products")
DIM_CUSTOMERS_UNGEOCODED_SQL = _q(
    "SELECT *, CAST(NULL AS DOUBLE) AS geolocation_lat, CAST(NULL AS DOUBLE) AS geolocation_lng FROM c_customers")
FACT_ORDER_ITEMS_DEFAULT_INSTALLMENTS_SQL = _q("""
SELECT f.* EXCLUDE (payment_installments),
       CASE WHEN NOT (SELECT ok FROM ok_payments) THEN 1 ELSE coalesce(p.payment_installments, 1) END
         AS payment_installments
FROM d_fact f LEFT JOIN pay_per_order p USING (order_id)""")

MONTHLY_CATEGORY_SALES_SQL = _q("""
SELECT d.year, d.month, p.product_category_name, count(*) AS line_count,
       count(DISTINCT f.order_id) AS order_count, CAST(sum(CAST(f.total_price AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM d_fact f JOIN d_products p USING (product_id) JOIN d_date d ON f.purchase_date_id = d.date_id
GROUP BY d.year, d.month, p.product_category_name""")

QUARTERLY_SALES_SQL = _q("""
SELECT d.year, d.quarter, count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(CAST(f.price AS DECIMAL(18,4))) AS DOUBLE) AS total_price_sum, CAST(sum(CAST(f.freight_value AS DECIMAL(18,4))) AS DOUBLE) AS total_freight
FROM d_fact f JOIN d_date d ON f.purchase_date_id = d.date_id
GROUP BY d.year, d.quarter""")

WEEKDAY_SALES_SQL = _q("""
SELECT d.day_of_week, d.is_weekend, count(*) AS line_count, CAST(sum(CAST(f.total_price AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM d_fact f JOIN d_date d ON f.purchase_date_id = d.date_id
GROUP BY d.day_of_week, d.is_weekend""")

SELLER_STATE_SALES_SQL = _q("""
SELECT s.seller_state, count(DISTINCT f.seller_id) AS active_sellers, count(*) AS line_count,
       CAST(sum(CAST(f.total_price AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM d_fact f JOIN d_sellers s USING (seller_id)
GROUP BY s.seller_state""")

STATE_MONTHLY_ORDERS_SQL = _q("""
SELECT c.customer_state, d.year, d.month, count(DISTINCT f.order_id) AS order_count,
       count(DISTINCT c.customer_unique_id) AS person_count
FROM d_fact f JOIN d_customers c USING (customer_id) JOIN d_date d ON f.purchase_date_id = d.date_id
GROUP BY c.customer_state, d.year, d.month""")

SELLER_MONTHLY_RUNNING_SALES_SQL = _q("""
SELECT seller_id, year, month, CAST(month_sales AS DOUBLE) AS month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY seller_id ORDER BY year, month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sales,
       CAST(dense_rank() OVER (PARTITION BY seller_id ORDER BY month_sales DESC) AS INTEGER) AS month_rank
FROM (SELECT f.seller_id, d.year, d.month, sum(CAST(f.price AS DECIMAL(18,4))) AS month_sales
      FROM d_fact f JOIN d_date d ON f.purchase_date_id = d.date_id
      GROUP BY f.seller_id, d.year, d.month)""")

SELLER_CUSTOMER_DISTANCE_SQL = _q("""
SELECT f.order_id, f.order_item_id, f.seller_id, f.customer_id,
       2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin((radians(cg.geolocation_lat) - radians(sg.geolocation_lat)) / 2), 2)
         + cos(radians(sg.geolocation_lat)) * cos(radians(cg.geolocation_lat))
           * pow(sin((radians(cg.geolocation_lng) - radians(sg.geolocation_lng)) / 2), 2)))) AS distance_km
FROM d_fact f
JOIN d_sellers s USING (seller_id)
JOIN d_customers c USING (customer_id)
JOIN centroids sg ON s.seller_zip_code_prefix = sg.geolocation_zip_code_prefix
JOIN centroids cg ON c.customer_zip_code_prefix = cg.geolocation_zip_code_prefix""")

CUSTOMER_GEO_COVERAGE_SQL = _q("""
SELECT customer_state, count(*) AS customers,
       count(*) FILTER (WHERE geolocation_lat IS NULL) AS without_coordinates,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_zip
FROM d_customers GROUP BY customer_state""")

CUSTOMER_SALES_SQL = _q(f"""
SELECT customer_unique_id, order_id, price, cumulative_sales, total_customer_sales,
       {_round2('CASE WHEN total_customer_sales = 0 THEN NULL ELSE cumulative_sales / total_customer_sales * 100 END')}
         AS percent_of_total,
       price_rank
FROM (
  SELECT c.customer_unique_id, i.order_id, i.price,
         CAST(sum(CAST(i.price AS DECIMAL(18,4))) OVER (PARTITION BY c.customer_unique_id
                            ORDER BY i.shipping_limit_date, i.order_id, i.order_item_id NULLS LAST, i.price
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales,
         CAST(sum(CAST(i.price AS DECIMAL(18,4))) OVER (PARTITION BY c.customer_unique_id) AS DOUBLE)
           AS total_customer_sales,
         CAST(dense_rank() OVER (PARTITION BY c.customer_unique_id ORDER BY i.price DESC) AS INTEGER) AS price_rank
  FROM c_items i JOIN c_orders o USING (order_id) JOIN c_customers c USING (customer_id))""")

CATEGORY_DELIVERY_TIME_SQL = _q("SELECT * FROM category_delivery")

CATEGORY_DELIVERY_MEDIAN_SQL = _q("""
SELECT product_category_name, count(*) AS line_count, CAST(median(delivery_time_days) AS DOUBLE) AS median_days,
       max(delivery_time_days) AS max_days
FROM delivered_lines GROUP BY product_category_name""")

CUSTOMER_LIFETIME_SPEND_SQL = _q("""
SELECT c.customer_unique_id, count(DISTINCT i.order_id) AS order_count, count(*) AS line_count,
       CAST(sum(CAST(i.price AS DECIMAL(18,4))) AS DOUBLE) AS total_spend, CAST(sum(CAST(i.freight_value AS DECIMAL(18,4))) AS DOUBLE) AS total_freight,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM c_items i JOIN c_orders o USING (order_id) JOIN c_customers c USING (customer_id)
GROUP BY c.customer_unique_id""")

CUSTOMER_ORDER_FREQUENCY_SQL = _q("""
SELECT n AS orders_per_person, count(*) AS person_count
FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
      FROM c_orders o JOIN c_customers c USING (customer_id) GROUP BY c.customer_unique_id)
GROUP BY n""")

LATE_DELIVERY_BY_STATE_SQL = _q("""
SELECT c.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*)
         AS late_share
FROM c_orders o JOIN c_customers c USING (customer_id)
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state""")

PAYMENT_TYPE_SUMMARY_SQL = _q("""
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS order_count,
       CAST(sum(CAST(payment_value AS DECIMAL(18,4))) AS DOUBLE) AS total_value, avg(payment_installments) AS mean_installments
FROM c_payments GROUP BY payment_type""")

ORDER_PAYMENT_RECONCILIATION_SQL = _q("""
SELECT order_id, CAST(i.items_total AS DOUBLE) AS items_total, CAST(p.paid_total AS DOUBLE) AS paid_total,
       CAST(p.paid_total - i.items_total AS DOUBLE) AS difference
FROM (SELECT order_id, sum(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) AS items_total
      FROM c_items GROUP BY order_id) i
FULL OUTER JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,4))) AS paid_total
                 FROM c_payments GROUP BY order_id) p
USING (order_id)""")

CATEGORY_REVIEW_SCORES_SQL = _q("""
SELECT product_category_name, count(*) AS review_count, avg(review_score) AS mean_score
FROM (SELECT DISTINCT r.review_id, p.product_category_name, r.review_score
      FROM c_reviews r JOIN c_items i USING (order_id) JOIN c_products p USING (product_id))
GROUP BY product_category_name""")

SELLER_REVIEW_SCORES_SQL = _q("""
SELECT seller_id, count(*) AS review_count, avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM (SELECT DISTINCT r.review_id, i.seller_id, r.review_score
      FROM c_reviews r JOIN c_items i USING (order_id))
GROUP BY seller_id""")

ORDER_STATUS_COUNTS_SQL = _q("""
SELECT order_status, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS handed_to_carrier,
       count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase
FROM c_orders GROUP BY order_status""")

ORDER_INSTALLMENTS_SQL = _q("SELECT * FROM pay_per_order")

ZIP_CENTROIDS_SQL = _q("SELECT * FROM centroids")

PRODUCT_LENGTH_MEDIANS_SQL = _q(
    "SELECT m_name AS median_name_length, m_desc AS median_description_length FROM pr_medians")

CITY_NAME_TITLE_CASE_SQL = _q(f"""
SELECT raw_city, {_title('raw_city')} AS clean_city
FROM (SELECT customer_city AS raw_city FROM raw_customers
      UNION SELECT seller_city FROM raw_sellers
      UNION SELECT geolocation_city FROM raw_geolocation)
WHERE raw_city IS NOT NULL""")

_LOAD_ROWS = """
SELECT table_name,
       CASE WHEN (SELECT ok FROM ok_load) THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN (SELECT ok FROM ok_load) THEN n ELSE 0 END AS row_count
FROM (SELECT 'dim_date' AS table_name, (SELECT count(*) FROM d_date) AS n
      UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM d_customers)
      UNION ALL SELECT 'dim_products', (SELECT count(*) FROM d_products)
      UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM d_sellers)
      UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM d_fact))"""

LOAD_WAREHOUSE_SQL = _q(_LOAD_ROWS)


CHECK_PRIMARY_KEYS_SQL = _q("""
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE date_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT date_id FROM d_date WHERE date_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS repeated_keys FROM d_date
UNION ALL
SELECT 'dim_customers', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       (SELECT count(*) FROM (SELECT customer_id FROM d_customers WHERE customer_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) FROM d_customers
UNION ALL
SELECT 'dim_products', count(*), count(*) FILTER (WHERE product_id IS NULL),
       (SELECT count(*) FROM (SELECT product_id FROM d_products WHERE product_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) FROM d_products
UNION ALL
SELECT 'dim_sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL),
       (SELECT count(*) FROM (SELECT seller_id FROM d_sellers WHERE seller_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) FROM d_sellers
UNION ALL
SELECT 'fact_order_items', count(*), count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL),
       (SELECT count(*) FROM (SELECT order_id, order_item_id FROM d_fact
                              WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
                              GROUP BY 1, 2 HAVING count(*) > 1)) FROM d_fact""")

CHECK_FOREIGN_KEYS_SQL = _q("""
SELECT 'product_id' AS fact_column, count(*) FILTER (WHERE product_id IS NULL) AS null_rows, 0 AS sentinel_rows,
       count(*) FILTER (WHERE product_id IS NOT NULL
                        AND product_id NOT IN (SELECT product_id FROM d_products)) AS orphan_rows FROM d_fact
UNION ALL
SELECT 'seller_id', count(*) FILTER (WHERE seller_id IS NULL), 0,
       count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM d_sellers)) FROM d_fact
UNION ALL
SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM d_customers)) FROM d_fact
UNION ALL
SELECT 'purchase_date_id', count(*) FILTER (WHERE purchase_date_id IS NULL), 0,
       count(*) FILTER (WHERE purchase_date_id IS NOT NULL
                        AND purchase_date_id NOT IN (SELECT date_id FROM d_date)) FROM d_fact
UNION ALL
SELECT 'delivery_date_id', count(*) FILTER (WHERE delivery_date_id IS NULL),
       count(*) FILTER (WHERE delivery_date_id = 0),
       count(*) FILTER (WHERE delivery_date_id IS NOT NULL AND delivery_date_id <> 0
                        AND delivery_date_id NOT IN (SELECT date_id FROM d_date)) FROM d_fact""")

CUSTOMER_SPEND_STREAM_SQL = _q("""
SELECT c.customer_unique_id, count(*) AS line_count, CAST(sum(CAST(i.price AS DECIMAL(18,4))) AS DOUBLE) AS total_spend
FROM raw_order_items i JOIN c_orders o USING (order_id) JOIN c_customers c USING (customer_id)
GROUP BY c.customer_unique_id""")

CATEGORY_DELIVERY_STREAM_SQL = _q(f"""
SELECT p.product_category_name, count(*) AS line_count, avg(o.delivery_time_days) AS mean_days
FROM raw_order_items i
JOIN c_products p USING (product_id)
JOIN (SELECT order_id, {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_time_days
      FROM c_orders) o USING (order_id)
WHERE o.delivery_time_days > 0
GROUP BY p.product_category_name""")

DAILY_ORDERS_STREAM_SQL = f"""
SELECT CAST({_ts('order_purchase_timestamp')} AS DATE) AS purchase_date, count(*) AS order_count
FROM raw_orders WHERE {_ts('order_purchase_timestamp')} IS NOT NULL
GROUP BY 1"""


def _raw_null_profile_sql() -> str:
    parts = []
    for name, cols in RAW_TABLES.items():
        for col, _ in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _raw_duplicate_profile_sql() -> str:
    parts = []
    for name, cols in RAW_TABLES.items():
        first = cols[0][0]
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(*) FROM (SELECT {first} FROM {name} WHERE {first} IS NOT NULL "
            f"GROUP BY {first} HAVING count(*) > 1)) AS repeated_first_values")
    return "\nUNION ALL\n".join(parts)


# Staged (cleaned, not yet accepted) table of each contract, as named in CLEAN_CTES.
_STAGED = {
    "customers": "st_customers", "geolocation": "st_geolocation", "order_items": "st_items",
    "order_payments": "st_payments", "order_reviews": "st_reviews", "orders": "st_orders",
    "products": "st_products", "sellers": "st_sellers", "category_translation": "st_translation",
}
_RAW_TEXT = {("order_reviews", "review_creation_date"): "raw_creation",
             ("order_reviews", "review_answer_timestamp"): "raw_answer"}


def _validation_report_sql() -> str:
    parts = []
    for table in ("customers", "geolocation", "order_items", "order_payments", "order_reviews", "orders",
                  "products", "sellers", "category_translation"):
        staged = _STAGED[table]
        for rule in CONTRACTS[table].rules:
            col = rule.column
            if rule.kind == "not_null":
                n = f"(SELECT count(*) FROM {staged} WHERE {col} IS NULL)"
            elif rule.kind == "min":
                n = f"(SELECT count(*) FROM {staged} WHERE {col} < {rule.value})"
            elif rule.kind == "max":
                n = f"(SELECT count(*) FROM {staged} WHERE {col} > {rule.value})"
            elif rule.kind == "allowed_values":
                allowed = ", ".join(f"'{v}'" for v in rule.value)
                n = f"(SELECT count(*) FROM {staged} WHERE {col} NOT IN ({allowed}))"
            elif rule.kind == "unique":
                n = _dup(staged, col)
            elif (table, col) in _RAW_TEXT:
                n = f"(SELECT count(*) FROM {staged} WHERE {_RAW_TEXT[(table, col)]} IS NOT NULL AND {col} IS NULL)"
            else:
                n = f"(SELECT count(*) FROM raw_order_items WHERE {col} IS NOT NULL AND {_ts(col)} IS NULL)"
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule.kind}' AS rule, "
                         f"CAST({n} AS BIGINT) AS violations")
    return "\nUNION ALL\n".join(parts)


def _warehouse_columns_sql() -> str:
    star = {"dim_date": "d_date", "dim_customers": "d_customers", "dim_products": "d_products",
            "dim_sellers": "d_sellers", "fact_order_items": "d_fact"}
    parts = []
    for name in STAR_ORDER:
        spec = STAR_TABLES[name]
        for col, _ in spec.columns:
            if col not in TEXT_WIDTHS and col not in spec.not_null:
                continue
            too_long = f"count(*) FILTER (WHERE length({col}) > {TEXT_WIDTHS[col]})" if col in TEXT_WIDTHS else "0"
            nulls = f"count(*) FILTER (WHERE {col} IS NULL)" if col in spec.not_null else "0"
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                         f"CAST({too_long} AS BIGINT) AS too_long, CAST({nulls} AS BIGINT) AS nulls FROM {star[name]}")
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = _raw_null_profile_sql()
RAW_DUPLICATE_PROFILE_SQL = _raw_duplicate_profile_sql()
VALIDATION_REPORT_SQL = _q(_validation_report_sql())
CHECK_WAREHOUSE_COLUMNS_SQL = _q(_warehouse_columns_sql())


# Acceptance of each cleaning stage and its row count; order lines are skipped
# when orders or payments are rejected, the analytics when any of their inputs is.
_STAGE_ROWS = f"""
items_own_ok AS (
  SELECT (SELECT count(*) FROM st_items WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
            OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL OR price < 0
            OR freight_value < 0 OR order_item_id < 1) = 0 AS ok),
analytics_ok AS (
  SELECT (SELECT ok FROM ok_orders) AND (SELECT ok FROM ok_items) AND (SELECT ok FROM ok_customers)
     AND (SELECT ok FROM ok_products) AS ok),
stages AS (
  SELECT 'customers' AS stage_name, CASE WHEN (SELECT ok FROM ok_customers) THEN 'ok' ELSE 'failed' END AS status,
         (SELECT count(*) FROM c_customers) AS row_count
  UNION ALL SELECT 'geolocation', CASE WHEN (SELECT ok FROM ok_geolocation) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_geolocation)
  UNION ALL SELECT 'order_payments', CASE WHEN (SELECT ok FROM ok_payments) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_payments)
  UNION ALL SELECT 'order_reviews', CASE WHEN (SELECT ok FROM ok_reviews) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_reviews)
  UNION ALL SELECT 'orders', CASE WHEN (SELECT ok FROM ok_orders) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_orders)
  UNION ALL SELECT 'products', CASE WHEN (SELECT ok FROM ok_products) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_products)
  UNION ALL SELECT 'sellers', CASE WHEN (SELECT ok FROM ok_sellers) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_sellers)
  UNION ALL SELECT 'category_translation', CASE WHEN (SELECT ok FROM ok_translation) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_translation)
  UNION ALL SELECT 'order_items',
         CASE WHEN NOT ((SELECT ok FROM ok_orders) AND (SELECT ok FROM ok_payments)) THEN 'skipped'
              WHEN (SELECT ok FROM items_own_ok) THEN 'ok' ELSE 'failed' END,
         (SELECT count(*) FROM c_items)
  UNION ALL SELECT 'customer_sales', CASE WHEN (SELECT ok FROM analytics_ok) THEN 'ok' ELSE 'skipped' END,
         CASE WHEN (SELECT ok FROM analytics_ok) THEN (SELECT count(*) FROM c_items JOIN c_orders USING (order_id)
                                                      JOIN c_customers USING (customer_id)) ELSE 0 END
  UNION ALL SELECT 'category_delivery_time', CASE WHEN (SELECT ok FROM analytics_ok) THEN 'ok' ELSE 'skipped' END,
         CASE WHEN (SELECT ok FROM analytics_ok) THEN (SELECT count(*) FROM delivered_lines) ELSE 0 END)
"""

CLEAN_ALL_TABLES_SQL = _q(f", {_STAGE_ROWS} SELECT stage_name, status, CAST(row_count AS BIGINT) AS row_count FROM stages")

RUN_END_TO_END_SQL = _q(f""", {_STAGE_ROWS},
load AS ({_LOAD_ROWS})
SELECT stage_name, status, CAST(row_count AS BIGINT) AS row_count FROM stages
UNION ALL SELECT table_name, status, CAST(row_count AS BIGINT) FROM load""")

EXPORT_CLEAN_CSV_SQL = _q(f""", {_STAGE_ROWS}
SELECT CASE WHEN stage_name IN ('customer_sales', 'category_delivery_time') THEN 'window_' ELSE 'clean_' END
         || stage_name AS folder_name, CAST(row_count AS BIGINT) AS row_count
FROM stages WHERE status = 'ok'""")

WRITE_FACT_PARTITIONED_SQL = _q("""
SELECT CAST(purchase_date_id // 10000 AS INTEGER) AS purchase_year,
       CAST((purchase_date_id // 100) % 100 AS INTEGER) AS purchase_month, count(*) AS row_count
FROM s_fact GROUP BY 1, 2""")

CONFORM_STAR_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', '{col}', {pos}, '{typ}', true)"
    for name in STAR_ORDER for pos, (col, typ) in enumerate(STAR_TABLES[name].columns, start=1)
) + ") AS t(table_name, column_name, position, data_type, nullable)"


def _raw_schema_check_sql() -> str:
    """Every declared raw column present; only stamp texts can be unreadable in typed exports."""
    parts = []
    for name, cols in RAW_TABLES.items():
        for col, typ in cols:
            bad = (f"(SELECT count(*) FROM {name} WHERE {col} IS NOT NULL AND {_ts(col)} IS NULL)"
                   if typ == "timestamp" else "0")
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, 'ok' AS status, "
                         f"CAST({bad} AS BIGINT) AS bad_values")
    return "\nUNION ALL\n".join(parts)


RAW_SCHEMA_CHECK_SQL = _raw_schema_check_sql()

# A faithful round trip reads back every row of each table unchanged.
INGEST_RAW_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, CAST(0 AS BIGINT) AS unmatched_rows"
    for name in RAW_TABLES)

EXPORT_WAREHOUSE_JDBC_SQL = _q("""
SELECT table_name, CAST(n AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS unmatched_rows
FROM (SELECT 'dim_date' AS table_name, (SELECT count(*) FROM s_date) AS n
      UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM s_customers)
      UNION ALL SELECT 'dim_products', (SELECT count(*) FROM s_products)
      UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM s_sellers)
      UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM s_fact))""")

SELLER_DELIVERY_LATENESS_SQL = _q("""
SELECT i.seller_id, count(*) AS delivered_lines,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_lines,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*) AS late_share
FROM c_items i JOIN c_orders o USING (order_id)
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY i.seller_id""")

CATEGORY_FREIGHT_SHARE_SQL = _q("""
SELECT year(o.order_purchase_timestamp) AS year, month(o.order_purchase_timestamp) AS month, p.product_category_name,
       sum(i.freight_value) AS total_freight, sum(i.total_price) AS total_value,
       sum(i.freight_value) / nullif(sum(i.total_price), 0) AS freight_share
FROM c_items i JOIN c_products p USING (product_id) JOIN c_orders o USING (order_id)
GROUP BY ALL""")

REVIEW_RESPONSE_TIME_SQL = _q(f"""
, answers AS (SELECT *, {_days('review_creation_date', 'review_answer_timestamp')} AS days FROM c_reviews)
SELECT 'score' AS breakdown, review_score, NULL AS seller_id, count(*) AS review_count, count(days) AS answered_count,
       avg(days) AS mean_days
FROM answers GROUP BY review_score
UNION ALL
SELECT 'seller', NULL, seller_id, count(*), count(days), avg(days)
FROM (SELECT DISTINCT a.review_id, i.seller_id, a.days FROM answers a JOIN c_items i USING (order_id))
GROUP BY seller_id""")

COHORT_RETENTION_SQL = _q("""
, bought AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
             FROM c_orders o JOIN c_customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL)
, started AS (SELECT *, min(month) OVER (PARTITION BY person) AS cohort_month FROM bought)
, sizes AS (SELECT cohort_month, count(DISTINCT coalesce(person, '')) AS cohort_size FROM started GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active_persons, cohort_size,
       count(*) / cohort_size AS retention
FROM started JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size""")

SHIPPING_LANES_SQL = _q(f"""
, lines AS (SELECT s.seller_state, c.customer_state, i.order_id, i.seller_id, i.freight_value,
                   {_days('o.order_approved_at', 'o.order_delivered_carrier_date')} AS handling,
                   {_days('o.order_delivered_carrier_date', 'o.order_delivered_customer_date')} AS transit
            FROM c_items i JOIN c_orders o USING (order_id) JOIN c_customers c USING (customer_id)
            JOIN c_sellers s ON s.seller_id = i.seller_id)
SELECT seller_state, customer_state, count(*) AS shipments, avg(handling) AS mean_handling_days,
       avg(transit) AS mean_transit_days, sum(freight) / count(*) AS mean_freight
FROM (SELECT seller_state, customer_state, order_id, seller_id, any_value(handling) AS handling,
             any_value(transit) AS transit, sum(freight_value) AS freight FROM lines GROUP BY ALL)
GROUP BY seller_state, customer_state""")

REVIEW_WORD_SCORES_SQL = _q(r"""
SELECT word, count(*) AS review_count, avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM (SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message),
                                                                 '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'))) AS word FROM c_reviews)
GROUP BY word""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _q("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM c_items)
, holders AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
, pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
            FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, order_count, a.orders AS orders_a, b.orders AS orders_b,
       order_count * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN holders a ON a.product_id = product_a JOIN holders b ON b.product_id = product_b""")

PERSON_LOCATION_HISTORY_SQL = _q("""
, events AS (SELECT c.customer_unique_id AS person, c.customer_zip_code_prefix AS zip, c.customer_state AS state,
                    o.order_purchase_timestamp AS bought, o.order_id
             FROM c_orders o JOIN c_customers c USING (customer_id))
, moves AS (SELECT *, row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS moved
            FROM events WINDOW w AS (PARTITION BY person ORDER BY bought NULLS FIRST, order_id))
, numbered AS (SELECT *, CAST(sum(moved::INT) OVER (PARTITION BY person ORDER BY bought NULLS FIRST, order_id) AS INT) AS version FROM moves)
, runs AS (SELECT person, version, zip, state, min(bought) AS valid_from, count(*) AS order_count FROM numbered GROUP BY ALL)
SELECT person AS customer_unique_id, version, zip AS customer_zip_code_prefix, state AS customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY person ORDER BY version) AS valid_to, order_count FROM runs""")

UNIFY_CITY_NAMES_SQL = _q("""
, places AS (SELECT customer_state AS state, customer_city AS city FROM c_customers
             UNION ALL SELECT seller_state, seller_city FROM c_sellers
             UNION ALL SELECT geolocation_state, geolocation_city FROM c_geolocation)
, spellings AS (SELECT state, city, count(*) AS row_count,
                       regexp_replace(trim(lower(strip_accents(city))), '\\s+', ' ', 'g') AS folded FROM places GROUP BY ALL)
SELECT state, city, first(city) OVER (PARTITION BY state, folded ORDER BY row_count DESC, city) AS unified_city, row_count FROM spellings""")
