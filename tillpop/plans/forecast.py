"""Forecasts of how many customers will buy each product in the coming month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.functions.dates import utc_date
from tillpop.session import checkpointed
from tillpop.sources.invoices import read_invoice_lines

#: A month counts so much less than the month after it.  0 repeats the last month, 1 is the plain mean.
DECAYS = (0.0, 0.5, 0.7, 0.85, 0.95, 1.0)
#: Months of history before the first forecast.
WARM_UP = 6


def _weighted_mean(history: Column, decay: float) -> Column:
    """Mean of the monthly counts, the latest with weight 1 and each earlier one with ``decay`` of the next."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))
    return F.aggregate(history, start,
                       lambda sums, n: F.struct((sums["total"] * decay + n).alias("total"),
                                                (sums["weight"] * decay + 1).alias("weight")),
                       lambda sums: sums["total"] / sums["weight"])


def popularity_forecast(purchases: DataFrame, warm_up: int = WARM_UP) -> DataFrame:
    """(month, product_id, forecast, popularity) from (product_id, customer_id, bought_on).

    There is a row for every product and month after its first purchase, from ``warm_up`` months
    after the earliest purchase of all to the month after the latest one, whose popularity is null.

    A forecast is a weighted mean of the product's months since its first purchase, as it is or,
    which suits rarely bought products, rounded.  Each month takes the weights of ``DECAYS`` and
    the rounding that had the smallest errors over all products in the months before, so forecasts follow trends where there are any and average out chance where
    there are none.  Nothing from the month itself or later is used.  Purchases without a date
    are left out.
    """
    monthly = checkpointed(
        purchases.select("product_id", "customer_id", F.trunc("bought_on", "month").alias("month"))
        .where("month IS NOT NULL").distinct()
        .groupBy("product_id", "month").agg(F.count("customer_id").alias("popularity")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    span = 0 if first is None else 12 * (last.year - first.year) + last.month - first.month

    number = F.months_between("month", F.lit(first).cast("date")).cast("int")
    products = (monthly.groupBy("product_id")
                .agg(F.map_from_entries(F.collect_list(F.struct(number, "popularity"))).alias("counts"))
                .withColumn("since", F.array_min(F.map_keys("counts"))))
    known = lambda month: F.try_element_at("counts", month)
    history = F.transform(F.sequence("since", F.col("at") - 1), lambda month: F.coalesce(known(month), F.lit(0)))
    guesses = (products.withColumn("at", F.explode(F.sequence(F.col("since") + 1, F.lit(span + 1))))
               .withColumn("history", history)
               .select("product_id", "at",
                       F.when(F.col("at") <= span, F.coalesce(known(F.col("at")), F.lit(0))).alias("popularity"),
                       F.array(*(_weighted_mean(F.col("history"), decay) for decay in DECAYS)).alias("means"))
               .withColumn("guesses", F.concat("means", F.transform("means", lambda n: F.floor(n + 0.5).cast("double")))))

    # One row per month, however many products there are.
    ways = range(2 * len(DECAYS))
    errors = guesses.groupBy("at").agg(*(
        F.sum(F.abs(F.col("guesses")[i] - F.col("popularity"))).alias(f"error_{i}") for i in ways))
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.array(*(F.sum(f"error_{i}").over(before) for i in ways))
    best = (errors.select("at", so_far.alias("errors"))
            .select("at", F.array_position("errors", F.array_min("errors")).cast("int").alias("best")))
    return (guesses.where(F.col("at") >= warm_up).join(best, "at")
            .select(F.add_months(F.lit(first).cast("date"), F.col("at")).alias("month"), "product_id",
                    F.element_at("guesses", F.col("best")).alias("forecast"), "popularity"))


def web_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's popularity of every web shop product, and how past forecasts did."""
    bought = read_invoice_lines(spark, tables_dir).where("quantity > 0 AND customer_id IS NOT NULL")
    return popularity_forecast(bought.select(
        F.col("stock_code").alias("product_id"), "customer_id", utc_date(F.col("invoice_ts")).alias("bought_on")))
