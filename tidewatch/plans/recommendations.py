"""Products that shoppers put into carts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.session import configure, materialize
from tidewatch.sources import events as E
from tidewatch.sources import tables as T

#: Sessions with more products than this (bots, mostly) are not turned into pairs of products.
MANY_PRODUCTS = 200


def _pairs(baskets: DataFrame) -> DataFrame:
    """How many baskets hold both of two products, for each product and each other one."""
    both = baskets.join(baskets.toDF("sessionId", "related"), "sessionId").where("productId <> related")
    return both.groupBy("productId", "related").agg(F.count("*").alias("sessions"))


def _with_large(pairs: DataFrame, large: DataFrame, held: DataFrame, n: int) -> DataFrame:
    """Add to the pairs of small baskets what the large ones hold, as far as the first ``n`` need it.

    Products in the same large baskets form a set. A product that shares no small basket with another
    one is told from the rest of its set only by how many sessions hold it, and by its name. So the
    first ``n`` others of each set are enough, however many products a large basket has.
    """
    sets = materialize(large.groupBy("productId").agg(F.sort_array(F.collect_set("sessionId")).alias("baskets")), "product-sets")
    shared = F.size(F.array_intersect("baskets", "others"))
    others = sets.toDF("related", "others")
    counted = pairs.join(sets, "productId", "left").join(others, "related", "left")
    counted = counted.select("productId", "related", (F.col("sessions") + F.coalesce(F.when(shared > 0, shared), F.lit(0))).alias("sessions"))

    order = Window.partitionBy("others").orderBy("held", "related")
    first = others.join(held, "related").withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1)
    met = sets.select("baskets").distinct().withColumn("basket", F.explode("baskets"))
    met = met.join(met.toDF("others", "basket"), "basket").select("baskets", "others", shared.alias("sessions")).distinct()
    more = sets.join(met, "baskets").join(first, "others").where("productId <> related").select("productId", "related", "sessions")
    return counted.unionByName(more.join(pairs, ["productId", "related"], "left_anti"))


def related_products(spark: SparkSession, tables_dir: str, n: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """For each product the ``n`` others that most sessions hold as well, best first.

    Of equally common ones the product that fewer sessions hold comes first, then the lesser name.
    """
    configure(spark)
    carts = E.carts(E.decode(T.read_table(spark, tables_dir, "topic_records").where(F.col("topic") == E.CART_TOPIC)))
    baskets = carts.select("sessionId", *E.flat_params(["productId"])).dropna().distinct()
    baskets = materialize(baskets, "baskets")
    held = baskets.groupBy(F.col("productId").alias("related")).agg(F.count("*").alias("held"))
    large = baskets.groupBy("sessionId").count().where(F.col("count") > many).select("sessionId")
    pairs = _pairs(baskets.join(large, "sessionId", "left_anti"))
    if not large.isEmpty():
        pairs = _with_large(materialize(pairs, "product-pairs"), baskets.join(large, "sessionId", "left_semi"), held, n)
    best = Window.partitionBy("productId").orderBy(F.desc("sessions"), "held", "related")
    ranked = pairs.join(held, "related").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("productId", "rank", "related", F.col("sessions").cast("long").alias("sessions"))
