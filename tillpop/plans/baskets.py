"""Products with common customers: on one invoice, or over all their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop.operators.aggregates import popularity
from tillpop.operators.ranking import top_products
from tillpop.plans import shop
from tillpop.plans.shop_sql import SHOP_LINES_CTE
from tillpop.session import checkpointed

#: Products of a customer that one task pairs with as many others.
BLOCK = 256
PAIRS_PER_TASK = 2_000_000
BEST_SELLERS = 100

BOUGHT_TOGETHER_SQL = SHOP_LINES_CTE + """, items AS (
    SELECT DISTINCT customer_id, transaction_id, product_id FROM shop_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(DISTINCT a.customer_id) AS customers
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.transaction_id = b.transaction_id
     AND a.product_id < b.product_id
GROUP BY ALL
"""

AUDIENCE_OVERLAP_SQL = SHOP_LINES_CTE + """, best AS (
    SELECT * FROM shop_popularity ORDER BY popularity DESC, product_id LIMIT 100
), both_bought AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
    FROM shop_pairs a JOIN shop_pairs b ON a.customer_id = b.customer_id
    WHERE a.product_id IN (SELECT product_id FROM best)
    GROUP BY ALL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COALESCE(n, 0) AS bought_both,
       a.popularity - COALESCE(n, 0) AS only_a, b.popularity - COALESCE(n, 0) AS only_b
FROM best a JOIN shop_popularity b ON a.product_id <> b.product_id
LEFT JOIN both_bought ON product_a = a.product_id AND product_b = b.product_id
"""


def bought_together(transactions: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_a, product_b, customers) of products that a customer bought on one invoice.

    ``product_a`` is the lower id; a customer counts once per pair, on however many invoices.  A
    customer's products are moved, not their far more numerous pairs: all invoices of a customer meet
    in one task, which pairs the products and drops repeated pairs.  The products of a customer with
    many pairs are dealt into blocks and every two blocks meet by themselves, so many tasks share them.
    """
    invoice = ["customer_id", "transaction_id"]
    items = checkpointed(transactions.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()
                                            & F.col("transaction_id").isNotNull())
                         .select(*invoice, "product_id").distinct())
    made = checkpointed(items.groupBy(*invoice).agg(F.pow(F.count("*"), F.lit(2)).alias("pairs"))
                        .groupBy("customer_id").agg(F.sum("pairs").alias("pairs")))
    tasks = max(int((made.agg(F.sum("pairs")).first()[0] or 0) / 2 / PAIRS_PER_TASK) + 1,
                int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = made.select("customer_id", F.ceil(F.sqrt("pairs") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (items.join(blocks, "customer_id", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    meeting = ["customer_id", "low", "high"]
    of_block = lambda which: F.collect_list(F.when(F.col("block") == F.col(which), F.col("product_id")))
    together = (dealt.select(*invoice, "product_id", "block", F.least("block", "met").alias("low"),
                             F.greatest("block", "met").alias("high"))
                .repartition(tasks, *meeting)
                .groupBy(*meeting, "transaction_id").agg(of_block("low").alias("ones"), of_block("high").alias("others")))
    return (together.select(*meeting, F.explode("ones").alias("one"), "others")
            .select(*meeting, "one", F.explode("others").alias("other"))
            .where((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
            .select(*meeting, F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))
            .distinct().groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers")))


def audience_overlap(pairs: DataFrame, best_sellers: int = BEST_SELLERS) -> DataFrame:
    """How the audience of every best seller overlaps with that of every other product.

    ``pairs`` has distinct (product_id, customer_id).  Returns product_a (the best seller),
    product_b, bought_both, only_a and only_b, zeros included.  Each customer carries the list of
    best sellers they bought, at most ``best_sellers`` long, so counting an overlap never joins two
    audiences.
    """
    pairs = checkpointed(pairs)
    products = checkpointed(popularity(pairs))
    best = top_products(products, best_sellers).select(
        F.col("product_id").alias("product_a"), F.col("popularity").alias("audience_a"))
    liked = (pairs.join(F.broadcast(best), F.col("product_id") == F.col("product_a"))
             .groupBy("customer_id").agg(F.collect_list("product_a").alias("liked")))
    both = (pairs.join(liked, "customer_id")
            .select(F.explode("liked").alias("product_a"), F.col("product_id").alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n")))
    # One row per best seller and product is the result itself; the best sellers are few.
    wanted = (products.select(F.col("product_id").alias("product_b"), F.col("popularity").alias("audience_b"))
              .join(F.broadcast(best), F.col("product_a") != F.col("product_b")))
    n = F.coalesce("n", F.lit(0))
    return (wanted.join(both, ["product_a", "product_b"], "left")
            .select("product_a", "product_b", n.alias("bought_both"), (F.col("audience_a") - n).alias("only_a"),
                    (F.col("audience_b") - n).alias("only_b")))


def bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together on till invoices, for bundles and shelf placement."""
    return bought_together(shop.transactions(spark, tables_dir))


def best_seller_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audiences of the best sellers against those of all products, for recommendations."""
    return audience_overlap(shop.pairs(spark, tables_dir))
