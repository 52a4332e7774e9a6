"""Whether customers won in one month come back in later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.functions.dates import leading_date, utc_date
from tillpop.plans import shop
from tillpop.plans.shop_sql import SHOP_LINES_CTE
from tillpop.sources.invoices import read_invoice_lines

CUSTOMER_RETENTION_SQL = SHOP_LINES_CTE + """, bought AS (
    SELECT customer_id, date_trunc('month', TRY_CAST(left(invoice_date, 10) AS DATE)) AS month FROM shop_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL
          AND regexp_full_match(left(invoice_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    UNION
    SELECT customer_id, date_trunc('month', invoice_ts) FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL
), since AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first_month FROM bought
    WHERE month IS NOT NULL
), counted AS (
    SELECT CAST(first_month AS DATE) AS first_month,
           CAST(datediff('month', first_month, month) AS INTEGER) AS months_later, COUNT(*) AS customers
    FROM since GROUP BY ALL
)
SELECT first_month, months_later, max(customers) OVER (PARTITION BY first_month) AS cohort_size, customers
FROM counted
"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """(first_month, months_later, cohort_size, customers) from (customer_id, bought_on).

    A customer belongs to the month of their first purchase and counts in every month with another.
    Purchases without a date are left out.  A customer is reduced to a list of months, however
    many purchases there are.
    """
    month = F.trunc("bought_on", "month")
    customers = (purchases.select("customer_id", month.alias("month")).where("month IS NOT NULL").distinct()
                 .groupBy("customer_id").agg(F.collect_list("month").alias("months")))
    later = F.months_between("month", "first_month").cast("int")
    counted = (customers.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
               .groupBy("first_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers")))
    # All of a month's customers bought in that month, and never more in a later one.
    size = F.max("customers").over(Window.partitionBy("first_month"))
    return counted.select("first_month", "months_later", size.alias("cohort_size"), "customers")


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of tills and web shop together, by the month that won them."""
    bought = lambda rows: rows.where("quantity > 0 AND customer_id IS NOT NULL")
    till = bought(shop.transactions(spark, tables_dir)).select(
        "customer_id", leading_date(F.col("invoice_date")).alias("bought_on"))
    web = bought(read_invoice_lines(spark, tables_dir)).select(
        "customer_id", utc_date(F.col("invoice_ts")).alias("bought_on"))
    return customer_retention(till.unionByName(web))
