"""Jobs over the web shop table (``invoice_lines``).

The web shop export is already typed: a purchase is a row with quantity
above zero and a customer; the product id is ``stock_code`` exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop import operators as ops
from tillpop.plans.report import report_from_tally, tally_keys, write_report
from tillpop.session import checkpointed, job_dir
from tillpop.sources.invoices import read_invoice_lines

TOP_H = 10

# What the web shop jobs return, in DuckDB SQL over the table invoice_lines.
INVOICE_PURCHASES_CTE = """
WITH invoice_pairs AS (
    SELECT DISTINCT stock_code AS product_id, customer_id FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL
), invoice_popularity AS (
    SELECT product_id, COUNT(*) AS popularity FROM invoice_pairs GROUP BY product_id
)
"""

INVOICE_POPULARITY_SQL = INVOICE_PURCHASES_CTE + "SELECT * FROM invoice_popularity"

INVOICE_TOP_PRODUCTS_SQL = INVOICE_PURCHASES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position,
       product_id, popularity
FROM invoice_popularity ORDER BY popularity DESC, product_id LIMIT 10
"""

INVOICE_PAIR_COUNT_SQL = INVOICE_PURCHASES_CTE + """
SELECT (SELECT COUNT(*) FROM invoice_lines) AS row_count,
       (SELECT COUNT(*) FROM invoice_pairs) AS pair_count
"""

INVOICE_POPULARITY_BY_COUNTRY_SQL = """
SELECT country, stock_code AS product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY country, stock_code
"""

INVOICE_REPORT_SQL = INVOICE_PURCHASES_CTE + """
SELECT 1 AS section, 0 AS position, '' AS product_id,
       printf('Number of rows = %d', (SELECT COUNT(*) FROM invoice_lines)) AS line
UNION ALL
SELECT 2, 0, '', printf('Product-Customer Pairs = %d', (SELECT COUNT(*) FROM invoice_pairs))
UNION ALL
SELECT 3, 0, '', 'Top 10 Products and their Popularities'
UNION ALL
SELECT 4, position, product_id, printf('Product: %s Popularity: %d;', product_id, popularity)
FROM (SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER)
             AS position, product_id, popularity
      FROM invoice_popularity)
WHERE position <= 10
"""


def invoice_purchases(invoice_lines: DataFrame) -> DataFrame:
    """(country, product_id, customer_id) of every web shop purchase, repeats kept."""
    return (invoice_lines
            .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
            .select("country", F.col("stock_code").alias("product_id"), "customer_id"))


def invoice_tally(invoice_lines: DataFrame) -> DataFrame:
    """Rows per distinct purchase key; all non-purchase rows share the NULL key."""
    purchase = (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    keyed = invoice_lines.select(F.when(purchase, F.col("stock_code")).alias("product_id"),
                                 F.when(purchase, F.col("customer_id")).alias("customer_id"))
    return tally_keys(keyed)


def web_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per web shop product."""
    buys = invoice_purchases(read_invoice_lines(spark, tables_dir))
    return ops.popularity(ops.distinct_pairs(buys))


def web_top_ten(spark: SparkSession, tables_dir: str, h: int = TOP_H) -> DataFrame:
    """The most popular web shop products."""
    return ops.top_products(web_popularity(spark, tables_dir), h)


def web_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all web shop rows, and distinct product-customer pairs (one scan)."""
    tally = invoice_tally(read_invoice_lines(spark, tables_dir))
    return tally.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("customer_id").alias("pair_count"))


def web_country_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web shop popularity of every product in every country."""
    return ops.popularity_by_country(invoice_purchases(read_invoice_lines(spark, tables_dir)))


def web_report(spark: SparkSession, tables_dir: str, h: int = TOP_H,
               out_base: str | None = None) -> DataFrame:
    """The report job over the web shop table, written as text.

    The report is written to a new version below ``out_base`` (default: the
    shared folder) and returned from a checkpoint.
    """
    tally = invoice_tally(read_invoice_lines(spark, tables_dir))
    report = checkpointed(report_from_tally(spark, tally, h))
    write_report(report, out_base or job_dir(spark, "invoice_report", "report"))
    return report
