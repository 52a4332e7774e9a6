"""The usual description of every product, taken from what tills and the web shop wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop.plans import shop
from tillpop.plans.shop_sql import SHOP_LINES_CTE
from tillpop.sources.invoices import read_invoice_lines

PRODUCT_CATALOG_SQL = SHOP_LINES_CTE + """, described AS (
    SELECT 'till' AS channel, transaction_id AS invoice, product_id, description FROM shop_transactions
    UNION ALL
    SELECT 'web', invoice_no, stock_code, description FROM invoice_lines
), counted AS (
    SELECT product_id, description, COUNT(DISTINCT (channel, invoice)) AS invoices
    FROM described WHERE description <> '' GROUP BY product_id, description
)
SELECT p.product_id, description, COALESCE(invoices, 0) AS invoices
FROM (SELECT DISTINCT product_id FROM described) p
LEFT JOIN (SELECT * FROM counted
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY invoices DESC, description) = 1)
USING (product_id)
"""


def usual_descriptions(described: DataFrame) -> DataFrame:
    """(product_id, description, invoices): the description found on most invoices.

    ``described`` has channel, invoice, product_id and description.  Ties go to the lowest text;
    null and empty descriptions do not count, and a product without any other has NULL and 0.
    Invoices are counted per product and description first, so a product on a large part of all
    invoices is spread over all tasks.
    """
    text = F.nullif("description", F.lit(""))
    told = text.isNotNull()
    invoices = (described.select("product_id", text.alias("description"), F.when(told, F.col("channel")).alias("channel"),
                                 F.when(told, F.col("invoice")).alias("invoice"))
                .distinct()
                .groupBy("product_id", "description").agg(F.count("channel").alias("invoices")))
    best = F.min(F.struct((-F.col("invoices")).alias("rank"), "description")).alias("best")
    return (invoices.groupBy("product_id").agg(best)
            .select("product_id", "best.description", (-F.col("best.rank")).alias("invoices")))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One description per product of both channels, returns and guest sales included."""
    till = shop.transactions(spark, tables_dir).select(
        F.lit("till").alias("channel"), F.col("transaction_id").alias("invoice"), "product_id", "description")
    web = read_invoice_lines(spark, tables_dir).select(
        F.lit("web").alias("channel"), F.col("invoice_no").alias("invoice"),
        F.col("stock_code").alias("product_id"), "description")
    return usual_descriptions(till.unionByName(web))
