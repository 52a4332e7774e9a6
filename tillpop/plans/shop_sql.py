"""Reference SQL (DuckDB dialect) for the till-log jobs of :mod:`tillpop.plans.shop`.

Each constant states in plain SQL what the matching job returns, over the
tables ``shop_log`` and ``invoice_lines``.  Tests run them with DuckDB and
compare the results with the Spark jobs.
"""

# Parsing of till lines, shared by every statement below: drop trailing commas,
# split at every comma, strict integers for quantity (32-bit) and customer (64-bit).
SHOP_LINES_CTE = """
WITH shop_split AS (
    SELECT file_name, line_no, arrived_at, line, string_split(rtrim(line, ','), ',') AS f
    FROM shop_log
), shop_lines AS (
    SELECT file_name, line_no, arrived_at, line AS value, len(f) AS n_fields,
           f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+')
                THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
           f[5] AS invoice_date, f[6] AS unit_price,
           CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+')
                THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id,
           f[8] AS country
    FROM shop_split
), shop_reasons AS (
    SELECT *,
           CASE WHEN n_fields < 8 THEN 'too_few_fields'
                WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN quantity > 0 AND customer_id IS NULL THEN 'bad_customer_id'
           END AS reason
    FROM shop_lines
), shop_transactions AS (
    SELECT transaction_id, product_id, description, quantity, invoice_date,
           unit_price, customer_id, country
    FROM shop_lines WHERE n_fields >= 8 AND quantity IS NOT NULL
), shop_purchases AS (
    SELECT country, product_id, customer_id FROM shop_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL
), shop_pairs AS (
    SELECT DISTINCT product_id, customer_id FROM shop_purchases
), shop_popularity AS (
    SELECT product_id, COUNT(*) AS popularity FROM shop_pairs GROUP BY product_id
), shop_country_popularity AS (
    SELECT country, product_id, COUNT(DISTINCT customer_id) AS popularity
    FROM shop_purchases GROUP BY country, product_id
)
"""

PARSE_TRANSACTIONS_SQL = SHOP_LINES_CTE + "SELECT * FROM shop_transactions"

REJECTED_ROWS_SQL = SHOP_LINES_CTE + """
SELECT value, reason FROM shop_reasons WHERE reason IS NOT NULL
"""

FILTER_POSITIVE_QUANTITY_SQL = SHOP_LINES_CTE + """
SELECT * FROM shop_transactions WHERE quantity > 0
"""

UK_TRANSACTIONS_SQL = SHOP_LINES_CTE + """
SELECT * FROM shop_transactions WHERE country = 'United Kingdom'
"""

PURCHASES_SQL = SHOP_LINES_CTE + "SELECT product_id, customer_id FROM shop_purchases"

ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM shop_log"

DISTINCT_PAIRS_SQL = SHOP_LINES_CTE + "SELECT product_id, customer_id FROM shop_pairs"

PAIR_COUNT_SQL = SHOP_LINES_CTE + "SELECT COUNT(*) AS pair_count FROM shop_pairs"

POPULARITY_SQL = SHOP_LINES_CTE + "SELECT product_id, popularity FROM shop_popularity"

TOP_PRODUCTS_SQL = SHOP_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position,
       product_id, popularity
FROM shop_popularity
ORDER BY popularity DESC, product_id
LIMIT 10
"""

LIST_PRODUCTS_SQL = SHOP_LINES_CTE + """
SELECT product_id, popularity FROM shop_popularity ORDER BY product_id
"""

POPULARITY_BY_COUNTRY_SQL = SHOP_LINES_CTE + """
SELECT country, product_id, popularity FROM shop_country_popularity
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = SHOP_LINES_CTE + """
SELECT country, position, product_id, popularity FROM (
    SELECT country, product_id, popularity,
           CAST(row_number() OVER (PARTITION BY country
                                   ORDER BY popularity DESC, product_id) AS INTEGER) AS position
    FROM shop_country_popularity)
WHERE position <= 10
"""

PAIR_COUNT_BY_COUNTRY_SQL = SHOP_LINES_CTE + """
SELECT country, COUNT(DISTINCT (product_id, customer_id)) AS pair_count
FROM shop_purchases GROUP BY country
"""

REJECTED_COUNTS_SQL = SHOP_LINES_CTE + """
SELECT file_name, arrived_at, reason, COUNT(*) AS lines
FROM shop_reasons WHERE reason IS NOT NULL
GROUP BY file_name, arrived_at, reason
"""

ROW_COUNT_BY_FILE_SQL = """
SELECT file_name, arrived_at, COUNT(*) AS lines FROM shop_log GROUP BY file_name, arrived_at
"""

POPULARITY_ALL_SOURCES_SQL = SHOP_LINES_CTE + """
SELECT product_id, COUNT(DISTINCT customer_id) AS popularity FROM (
    SELECT product_id, customer_id FROM shop_purchases
    UNION ALL
    SELECT stock_code, customer_id FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL)
GROUP BY product_id
"""

# The report of the whole job, for H = 10 and every country.
POPULARITY_REPORT_SQL = SHOP_LINES_CTE + """
SELECT 1 AS section, 0 AS position, '' AS product_id,
       printf('Number of rows = %d', (SELECT COUNT(*) FROM shop_log)) AS line
UNION ALL
SELECT 2, 0, '', printf('Product-Customer Pairs = %d', (SELECT COUNT(*) FROM shop_pairs))
UNION ALL
SELECT 3, 0, '', 'Top 10 Products and their Popularities'
UNION ALL
SELECT 4, position, product_id, printf('Product: %s Popularity: %d;', product_id, popularity)
FROM (SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER)
             AS position, product_id, popularity
      FROM shop_popularity)
WHERE position <= 10
"""

# The report for H = 0: every product in byte order of its id.
POPULARITY_REPORT_LISTING_SQL = SHOP_LINES_CTE + """
SELECT 1 AS section, 0 AS position, '' AS product_id,
       printf('Number of rows = %d', (SELECT COUNT(*) FROM shop_log)) AS line
UNION ALL
SELECT 2, 0, '', printf('Product-Customer Pairs = %d', (SELECT COUNT(*) FROM shop_pairs))
UNION ALL
SELECT 3, 0, '', 'List of increasing lexicographic order of ProductID'
UNION ALL
SELECT 4, 0, product_id, printf('Product: %s Popularity: %d;', product_id, popularity)
FROM shop_popularity
"""

# The report for a negative H: the two counts only.
POPULARITY_REPORT_COUNTS_SQL = SHOP_LINES_CTE + """
SELECT 1 AS section, 0 AS position, '' AS product_id,
       printf('Number of rows = %d', (SELECT COUNT(*) FROM shop_log)) AS line
UNION ALL
SELECT 2, 0, '', printf('Product-Customer Pairs = %d', (SELECT COUNT(*) FROM shop_pairs))
"""

# The report for H = 10 and the country 'United Kingdom' (exact text).
POPULARITY_REPORT_COUNTRY_SQL = SHOP_LINES_CTE + """,
uk_pairs AS (
    SELECT DISTINCT product_id, customer_id FROM shop_purchases
    WHERE country = 'United Kingdom'
), uk_popularity AS (
    SELECT product_id, COUNT(*) AS popularity FROM uk_pairs GROUP BY product_id
)
SELECT 1 AS section, 0 AS position, '' AS product_id,
       printf('Number of rows = %d', (SELECT COUNT(*) FROM shop_log)) AS line
UNION ALL
SELECT 2, 0, '', printf('Product-Customer Pairs = %d', (SELECT COUNT(*) FROM uk_pairs))
UNION ALL
SELECT 3, 0, '', 'Top 10 Products and their Popularities'
UNION ALL
SELECT 4, position, product_id, printf('Product: %s Popularity: %d;', product_id, popularity)
FROM (SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER)
             AS position, product_id, popularity
      FROM uk_popularity)
WHERE position <= 10
"""

# The typed log table: every line that can be typed, with its origin.
LOG_INGEST_TABLE_SQL = SHOP_LINES_CTE + """
SELECT file_name, line_no, arrived_at, transaction_id, product_id, description, quantity,
       invoice_date, unit_price, customer_id, country
FROM shop_lines WHERE n_fields >= 8 AND quantity IS NOT NULL
"""

# The table keyed by (file_name, line_no) holding each file's latest delivery.
LOG_MERGE_LATEST_DELIVERY_SQL = SHOP_LINES_CTE + """,
latest AS (SELECT file_name, max(arrived_at) AS arrived_at FROM shop_log GROUP BY file_name)
SELECT DISTINCT l.file_name, l.line_no, l.arrived_at, transaction_id, product_id, description,
       quantity, invoice_date, unit_price, customer_id, country
FROM shop_lines l JOIN latest ON l.file_name = latest.file_name AND l.arrived_at = latest.arrived_at
WHERE n_fields >= 8 AND quantity IS NOT NULL
"""

# The two counts: every line, and distinct product-customer pairs.
LINE_AND_PAIR_COUNTS_SQL = SHOP_LINES_CTE + """
SELECT (SELECT COUNT(*) FROM shop_log) AS row_count,
       (SELECT COUNT(*) FROM shop_pairs) AS pair_count
"""

# Distinct customers per product per invoice month (months read from the invoice time).
POPULARITY_BY_MONTH_SQL = SHOP_LINES_CTE + """
SELECT month, product_id, COUNT(DISTINCT customer_id) AS popularity FROM (
    SELECT nullif(regexp_extract(invoice_date, '^([0-9]{4}-[0-9]{2})-[0-9]{2}', 1), '') AS month,
           product_id, customer_id
    FROM shop_transactions WHERE quantity > 0 AND customer_id IS NOT NULL)
GROUP BY month, product_id
"""

# Distinct products bought per customer.
CUSTOMER_REACH_SQL = SHOP_LINES_CTE + """
SELECT customer_id, COUNT(*) AS products FROM shop_pairs GROUP BY customer_id
"""

# Customers per product who bought it on at least two invoices, beside its popularity.
REPEAT_CUSTOMERS_SQL = SHOP_LINES_CTE + """
SELECT product_id, COUNT(*) AS popularity, COUNT(*) FILTER (invoices > 1) AS repeat_customers
FROM (SELECT product_id, customer_id, COUNT(DISTINCT transaction_id) AS invoices
      FROM shop_transactions WHERE quantity > 0 AND customer_id IS NOT NULL
      GROUP BY product_id, customer_id)
GROUP BY product_id
"""

QUARANTINE_REPLAY_SQL = SHOP_LINES_CTE + """, pieces AS (
    SELECT file_name, line_no, arrived_at, string_split(rtrim(value, ','), '"') AS p
    FROM shop_reasons WHERE reason IN ('too_few_fields', 'bad_quantity')
), again AS (
    SELECT file_name, line_no, arrived_at, string_split(array_to_string(list_transform(p, lambda x, i:
        CASE WHEN i % 2 = 1 THEN replace(x, ',', chr(1)) ELSE x END), ''), chr(1)) AS f
    FROM pieces
)
SELECT file_name, line_no, arrived_at, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
       TRY_CAST(f[4] AS INTEGER) AS quantity, f[5] AS invoice_date, f[6] AS unit_price,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id,
       f[8] AS country
FROM again
WHERE len(f) >= 8 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""
