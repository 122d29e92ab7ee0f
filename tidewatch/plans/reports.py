"""Reports that people read: fire incidents, sensor health, published averages, referrers, sellers and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import bucket_of, time_of_seconds, to_celsius
from tidewatch.operators.asof import asof_join
from tidewatch.operators.intervals import merge_intervals, next_in_order, range_lookup
from tidewatch.operators.keyed_table import KeyedTable
from tidewatch.operators.latest import latest_per_key
from tidewatch.operators.running import SPLIT, Running, running_aggregate, with_even_buckets
from tidewatch.plans import sensors as S
from tidewatch.plans.clickstream import ASOF_BUCKET_S
from tidewatch.session import configure, fresh_dir, materialize
from tidewatch.sources import events as E
from tidewatch.sources import tables as T

#: Stands for the end of a period that has not ended.
_NEVER = (1 << 63) - 1


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return T.read_table(spark, tables_dir, "readings")


def fire_incidents(spark: SparkSession, tables_dir: str, threshold: float = S.ALERT_F) -> DataFrame:
    """Fire alerts by sensor and uninterrupted period of high smoke, with the first and last
    alert, their number and the peak temperature. ``high_until`` is NULL while smoke is high."""
    levels = S.smoke_level_intervals(spark, tables_dir).where("level = 'HIGH'")
    levels = levels.withColumn("valid_until", F.coalesce("valid_until", F.lit(_NEVER))).where("valid_until > valid_from")
    # One feed, one key: levels that touch are one period.
    merged = merge_intervals(levels.withColumn("feed", F.lit("smoke")), ["feed"], "valid_from", "valid_until", "seq", S.TIME_BUCKET_MS)
    periods = merged.select(F.col("open_from").alias("high_from"), F.nullif("open_until", F.lit(_NEVER)).alias("high_until"))

    t = F.col("temperature")
    hot = _readings(spark, tables_dir).where((t > F.lit(threshold)) & ~F.isnan(t))
    alerts = range_lookup(
        T.counted_readings(hot).select("seq", "id", "timestamp", "temperature"), periods, [], "timestamp",
        "high_from", "high_until", S.TIME_BUCKET_MS, how="inner", payload=["high_from", "high_until"],
        salt_source="seq", times_from=hot,
    )
    return alerts.groupBy("id", "high_from", "high_until").agg(
        F.min("timestamp").alias("first_alert"), F.max("timestamp").alias("last_alert"),
        F.count("*").alias("alerts"), F.max("temperature").alias("max_temperature"),
    )


def _averages(spark: SparkSession, tables_dir: str, window_ms: int, delay_ms: int) -> DataFrame:
    """Each window's live mean, over the readings that came before it closed (NULL if there were
    none), its complete mean, and how many readings it ``missed``."""
    counted = T.counted_readings(_readings(spark, tables_dir)).select("seq", "id", "timestamp", "temperature")
    newest = Running("newest", F.col("timestamp"), "max", "exclusive")
    seen = running_aggregate(counted, [], bucket_of("seq", S.SEQ_BUCKET), ["seq"], [newest])
    stamp = (bucket_of("timestamp", window_ms) + 1) * window_ms
    missed = F.coalesce(stamp <= F.col("newest") - delay_ms, F.lit(False))
    celsius = to_celsius("temperature")
    return seen.groupBy("id", stamp.alias("timestamp")).agg(
        F.avg(F.when(~missed, celsius)).alias("live_temperature"), F.avg(celsius).alias("temperature"), F.count_if(missed).alias("missed"),
    )


def late_average_repair(
    spark: SparkSession, tables_dir: str, window_ms: int = S.AVG_WINDOW_MS, delay_ms: int = S.WATERMARK_MS
) -> DataFrame:
    """Windows whose live average was published before all readings had arrived: the published
    mean (NULL if there was none), the complete one, and how many readings came too late.

    ``repair_published_averages`` brings a published table up to date with them.
    """
    return _averages(spark, tables_dir, window_ms, delay_ms).where("missed > 0")


def published_table(spark: SparkSession, path: str) -> KeyedTable:
    """The published averages: a mean that misses fewer readings never replaces a repaired one."""
    return KeyedTable(spark, path, ["id", "timestamp"], ["missed"], ["temperature"])


def _publish(spark: SparkSession, averages: DataFrame, path: str) -> None:
    live = averages.where("live_temperature is not null")
    published_table(spark, path).merge(live.select("id", "timestamp", F.lit(0).cast("long").alias("missed"), F.col("live_temperature").alias("temperature")))


def publish_averages(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Publish the averages as the live job does, from the readings that came in time."""
    _publish(spark, _averages(spark, tables_dir, S.AVG_WINDOW_MS, S.WATERMARK_MS), path)


def repair_published_averages(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Merge the complete means of all windows that missed readings; a second repair changes nothing."""
    published_table(spark, path).merge(late_average_repair(spark, tables_dir))


def published_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published one-second averages after the repair, in a new table in the shared folder.

    Both steps need the same means, so these are worked out once.
    """
    path = fresh_dir(spark, "published-averages")
    averages = materialize(_averages(spark, tables_dir, S.AVG_WINDOW_MS, S.WATERMARK_MS), "averages")
    _publish(spark, averages, path)
    published_table(spark, path).merge(averages.where("missed > 0"))
    return published_table(spark, path).read().select("id", "timestamp", "temperature", "missed")


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings sent, those without a time or a temperature, late ones, the first and
    last time seen, and the longest time between two readings."""
    once = T.once_per_seq(_readings(spark, tables_dir))
    absent = F.coalesce(F.isnan("temperature"), F.lit(True))
    sent = once.groupBy("id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("timestamp").isNull()).alias("without_time"),
        F.count_if(absent | F.col("temperature").isNull()).alias("without_temperature"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )
    late = S.late_readings(spark, tables_dir).groupBy("id").agg(F.count("*").alias("late"))
    # Copies leave no gap, so the times need no de-duplication.
    times = _readings(spark, tables_dir).where("timestamp is not null").select("id", "timestamp", "seq")
    times = with_even_buckets(times, ["id"], ["timestamp", "seq"], S.TIME_BUCKET_MS, S.BUCKET_TARGET_ROWS)
    before = Running("before", F.col("timestamp"), "max", "exclusive")
    gaps = running_aggregate(times, ["id"], F.col(SPLIT), ["timestamp", "seq"], [before]).where("before is not null")
    silence = gaps.groupBy("id").agg(F.max(F.col("timestamp") - F.col("before")).alias("longest_silence_ms"))
    joined = sent.join(late, "id", "left").join(silence, "id", "left")
    alone = F.col("readings") - F.col("without_time") < 2
    return joined.select(
        "id", "readings", "without_time", "without_temperature", F.coalesce("late", F.lit(0)).alias("late"),
        "first_seen", "last_seen", F.when(~alone, F.col("longest_silence_ms")).alias("longest_silence_ms"),
    )


def _sent_once(events: DataFrame, columns: list[str]) -> DataFrame:
    """The first record of each event id and topic; events without an id all stay."""
    unnamed = F.col("eventId").isNull()
    place = [F.when(unnamed, F.col(c)).alias(f"own_{c}") for c in ("partition", "offset")]
    first = events.groupBy("topic", "eventId", *place).agg(F.min(F.struct("partition", "offset", *columns)).alias("e"))
    return first.select("topic", "e.*")


def referrer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referrer: session starts, starts that led to a cart, and their carts. A cart belongs
    to the start in force at its time; carts without one count for the NULL referrer."""
    configure(spark)
    events = E.decode(T.read_table(spark, tables_dir, "topic_records"))
    events = events.select("topic", "eventId", "partition", "offset", "sessionId", "eventTime", F.col("params")["referrer"].alias("referrer"))
    events = materialize(_sent_once(events, ["sessionId", "eventTime", "referrer"]), "referrer-events").drop("eventId")
    starts, carts = E.session_versions(events).drop("topic"), E.carts(events).drop("topic", "referrer")
    matched = asof_join(carts, starts, "sessionId", "eventTime", ["partition", "offset"], ["referrer"], ASOF_BUCKET_S)
    by_start = matched.groupBy("v_partition", "v_offset", "v_referrer").agg(F.count("*").alias("carts"))
    none = F.lit(0).cast("long")
    rows = starts.select("referrer", F.lit(1).cast("long").alias("starts"), none.alias("converted_starts"), none.alias("carts")).union(
        by_start.select("v_referrer", none, F.col("v_offset").isNotNull().cast("long"), "carts")
    )
    return rows.groupBy("referrer").agg(*[F.sum(c).alias(c) for c in ("starts", "converted_starts", "carts")])


#: A plain decimal: up to nine digits before the point and after it.
_DECIMAL = r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z"


def _readable(quantity: Column, price: Column) -> Column:
    """Whether a cart's quantity is a positive whole number and its price a plain decimal."""
    known = quantity.rlike(r"\A[0-9]{1,9}\z") & (quantity.try_cast("long") > 0) & price.rlike(_DECIMAL)
    return F.coalesce(known, F.lit(False))


def _cart_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart once, with its seller, quantity, price and whether these can be read."""
    configure(spark)
    records = T.read_table(spark, tables_dir, "topic_records").where(F.col("topic") == E.CART_TOPIC)
    names = ["sellerId", "quantity", "discountedPrice"]
    carts = E.decode(records).select("topic", "eventId", "partition", "offset", "eventTime", *E.flat_params(names))
    return _sent_once(carts, ["eventTime", *names]).withColumn("readable", _readable(F.col("quantity"), F.col("discountedPrice")))


def seller_cart_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts, units and value put into carts by UTC hour and seller; carts whose quantity or price
    cannot be read are counted apart."""
    hour = F.date_trunc("hour", time_of_seconds("eventTime")).alias("hour")
    units = F.when(F.col("readable"), F.col("quantity").try_cast("long"))
    value = units * F.col("discountedPrice").try_cast("double")
    return _cart_values(spark, tables_dir).groupBy(hour, "sellerId").agg(
        F.count("*").alias("carts"), F.count_if(~F.col("readable")).alias("unreadable"),
        F.coalesce(F.sum(units), F.lit(0)).alias("units"), F.coalesce(F.sum(value), F.lit(0.0)).alias("cart_value"),
    )


def unreadable_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records, unchanged, of the carts that ``seller_cart_value`` cannot read."""
    places = _cart_values(spark, tables_dir).where("not readable").select("topic", "partition", "offset")
    return T.read_table(spark, tables_dir, "topic_records").join(places, ["topic", "partition", "offset"], "left_semi")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and article, each price that carts show, with the time it was first seen and the
    time of the next price (NULL for the last). Of carts of the same second the last one counts."""
    configure(spark)
    records = T.read_table(spark, tables_dir, "topic_records").where(F.col("topic") == E.CART_TOPIC)
    carts = E.decode(records).select("partition", "offset", "eventTime", *E.flat_params(["sellerId", "skuId", "discountedPrice"]))
    priced = carts.where(F.col("discountedPrice").rlike(_DECIMAL)).dropna(subset=["eventTime", "sellerId", "skuId"])
    priced = priced.withColumn("price", F.col("discountedPrice").cast("decimal(18,9)"))
    article = ["sellerId", "skuId"]
    seen = materialize(latest_per_key(priced, [*article, "eventTime"], ["partition", "offset"], ["price"]), "prices")
    before = Running("before", F.struct("eventTime", "price"), "max", "exclusive")
    seen = running_aggregate(seen, article, bucket_of("eventTime", ASOF_BUCKET_S), ["eventTime"], [before])
    starts = seen.where(F.col("before").isNull() | (F.col("before.price") != F.col("price")))
    periods = next_in_order(starts.select(*article, "price", "eventTime"), article, "eventTime", "price", ASOF_BUCKET_S, name="valid_until")
    return periods.select(*article, "price", F.col("eventTime").alias("valid_from"), "valid_until")
