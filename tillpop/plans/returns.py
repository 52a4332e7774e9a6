"""Purchases and what customers gave back of them.

A return gives back the oldest units of the product that the customer still holds.  Returned units
are therefore always the first ones bought, and only their total has to be known.  Running
totals give it: units returned while the customer held none are those by which the returns
up to some moment exceed the purchases up to then, at the worst of all moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.session import checkpointed
from tillpop.sources.invoices import read_invoice_lines

_GOODS = ["customer_id", "product_id"]


def purchases_net_of_returns(invoice_lines: DataFrame) -> DataFrame:
    """(customer_id, product_id, bought_at, bought, returned, kept) of every purchase.

    Lines of one customer, product and time are one purchase and one return, the purchase first;
    lines equal in every column count once, and lines without a customer not at all.  Running
    totals are made within months and then carried from month to month, so that even a customer
    who buys one product all the time is spread over many tasks.
    """
    quantity = F.col("quantity").cast("long")
    units = lambda condition: F.coalesce(F.sum(F.when(condition, F.abs(quantity))), F.lit(0))
    moments = checkpointed(
        invoice_lines.where("customer_id is not null and quantity != 0").distinct()
        .groupBy("customer_id", F.col("stock_code").alias("product_id"), F.col("invoice_ts").alias("bought_at"))
        .agg(units(quantity > 0).alias("bought"), units(quantity < 0).alias("given_back"))
        .withColumn("month", F.date_trunc("month", "bought_at")))
    so_far = Window.partitionBy(*_GOODS, "month").orderBy("bought_at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("bought_in_month", F.sum("bought").over(so_far))
    months = (running.withColumn("held", F.col("bought_in_month") - F.sum("given_back").over(so_far))
              .groupBy(*_GOODS, "month")
              .agg(F.sum("bought").alias("bought"), F.sum("given_back").alias("given_back"),
                   F.min("held").alias("least_held")))
    earlier = Window.partitionBy(*_GOODS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    ever = Window.partitionBy(*_GOODS)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    carried = (months.withColumn("bought_before", before("bought"))
               .withColumn("least_held", F.col("bought_before") - before("given_back") + F.col("least_held"))
               .select(*_GOODS, "month", "bought_before",
                       (F.sum("given_back").over(ever) + F.least(F.min("least_held").over(ever), F.lit(0)))
                       .alias("returned_ever")))
    older = F.col("bought_before") + F.col("bought_in_month") - F.col("bought")
    returned = F.greatest(F.least(F.col("returned_ever") - older, F.col("bought")), F.lit(0))
    return (running.where("bought > 0").join(carried, [*_GOODS, "month"])
            .select(*_GOODS, "bought_at", "bought", returned.alias("returned"),
                    (F.col("bought") - returned).alias("kept")))


def web_purchases_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web shop purchase with the units that came back and those that were kept."""
    return purchases_net_of_returns(read_invoice_lines(spark, tables_dir))
