"""Validity intervals and interval (range) lookups.

Spark has no range join. A lookup "which interval ``[from, until)`` holds time t" is turned
into an equi-join on a time bucket plus a range filter. An interval has a row in each bucket that it
reaches. If that makes too many rows, as with very long intervals, it has one in the bucket it
starts in, and one in each later bucket that it reaches and that holds probe rows. As intervals
of a key do not overlap, only the latest earlier one can reach a bucket, so the table has at most
``intervals + buckets with probe rows`` rows, however long an interval or a gap in time is.

That table is written first. When it is small (its bytes are counted) it is broadcast, so the
large probe side is neither shuffled nor sorted. Above the limit the join shuffles on
``(key, bucket, salt)``: interval rows are copied to every salt and probe rows take one salt
each, which spreads a hot bucket over several tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import bucket_of
from tidewatch.operators.running import SPLIT, Running, running_aggregate, with_even_buckets
from tidewatch.session import materialize

IV_BUCKET = "_iv_bucket"
IV_SALT = "_iv_salt"

# Interval tables up to this many bytes are broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Buckets that all intervals may reach together before those without probe rows are left out.
FEW_BUCKETS = 1_000_000
# Neighbouring buckets that one task scans for the interval that reaches into them.
BUCKETS_PER_SCAN = 64


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    width: int,
    name: str = "next_time",
) -> DataFrame:
    """Add ``name``: the ``time`` of the next row of the same key in ``(time, tiebreak)`` order,
    NULL for the last row. A bucketed running minimum over the reversed order."""
    t, s = F.col(time), F.col(tiebreak)
    reversed_order = [t.desc(), s.desc()]
    out = running_aggregate(
        df,
        keys,
        bucket=-bucket_of(t, width),
        order=reversed_order,
        specs=[Running("_next", F.struct(t.alias("t"), s.alias("s")), "min", "exclusive")],
    )
    return out.withColumn(name, F.col("_next.t")).drop("_next")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: str,
    width: int,
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Union of ``[start, end)`` intervals per key as maximal disjoint intervals
    ``(keys..., open_from, open_until)``; intervals that overlap or touch merge.

    Gaps and islands in two bucketed scans: an interval opens a new island when it starts after
    every earlier interval of the key has ended; the island is named by its first start. Buckets
    with very many intervals of a key are cut into even ones.
    """
    s, e = F.col(start), F.col(end)
    order = [start, end, tiebreak]
    df = with_even_buckets(df, keys, order, width, target_rows)
    step1 = running_aggregate(
        df, keys, F.col(SPLIT), order, [Running("_prev_end", e, "max", "exclusive")]
    )
    step1 = step1.withColumn(
        "_new_island", F.col("_prev_end").isNull() | (s > F.col("_prev_end"))
    ).drop("_prev_end")
    step2 = running_aggregate(
        step1,
        keys,
        F.col(SPLIT),
        order,
        [Running("_island", F.when(F.col("_new_island"), s), "max", "inclusive")],
    )
    return step2.groupBy(*keys, "_island").agg(
        F.min(s).alias("open_from"), F.max(e).alias("open_until")
    ).drop("_island")


def bucketed_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, width: int, probed: DataFrame
) -> DataFrame:
    """Each interval in the bucket it starts in and in those of ``probed`` that it reaches.

    ``probed`` has the keys and ``_iv_bucket``. Empty intervals give no rows; one with a NULL end
    reaches every later bucket of its key.
    """
    s, e, b = F.col(start), F.col(end), F.col(IV_BUCKET)
    own = intervals.where(e.isNull() | (e > s)).withColumn(IV_BUCKET, bucket_of(s, width))
    values = [start, end, *[c for c in intervals.columns if c not in {start, end, *keys}]]
    marks = own.select(*keys, IV_BUCKET, F.struct(*values).alias("_iv")).unionByName(
        probed.select(*keys, IV_BUCKET).distinct(), allowMissingColumns=True
    )
    is_interval = F.col("_iv").isNotNull()
    scanned = running_aggregate(
        marks,
        keys,
        bucket=F.floor(b / F.lit(BUCKETS_PER_SCAN)).cast("long"),
        order=[b, is_interval],
        specs=[Running("_held", F.col("_iv"), "max", "exclusive")],
    )
    reached = scanned.where(~is_interval & F.col("_held").isNotNull()).select(*keys, "_held.*", IV_BUCKET)
    return own.unionByName(reached.where(e.isNull() | (e > b * F.lit(width))))


def range_lookup(
    left: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    width: int,
    how: str = "left",
    payload: Sequence[str] = (),
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = 16,
    salt_source: str | None = None,
    times_from: DataFrame | None = None,
) -> DataFrame:
    """Join each ``left`` row to the interval of the same key with ``start <= time < end``.

    ``intervals`` must not overlap within a key, so a left row matches at most once.
    ``how`` is ``left`` (payload columns NULL when nothing holds) or ``left_semi``.
    An interval with NULL ``end`` is open-ended: it holds every later time of its key.
    ``times_from`` may name a table that is cheaper to read than ``left`` and has all its keys
    and times, for example the raw scan before de-duplication.
    """
    iv_cols = {k: f"_iv_k_{k}" for k in keys}
    iv = intervals.select(
        *[F.col(k).alias(v) for k, v in iv_cols.items()],
        F.col(start).alias("_iv_from"),
        F.col(end).alias("_iv_until"),
        *[F.col(p) for p in payload],
    )
    t = F.col(time)
    probed = (left if times_from is None else times_from).where(t.isNotNull())
    iv = materialize(iv.where(F.col("_iv_until").isNull() | (F.col("_iv_until") > F.col("_iv_from"))), "intervals")
    # Where intervals reach few buckets in all, each is simply copied to every bucket from first to last.
    latest = probed.agg(F.max(t)).first()[0]
    last = F.least(bucket_of(F.col("_iv_until") - 1, width), F.lit(None if latest is None else latest // width).cast("long"))
    first = bucket_of("_iv_from", width)
    reached = iv.agg(F.sum(F.greatest(last - first, F.lit(0)).cast("double") + 1)).first()[0] or 0
    if reached <= FEW_BUCKETS:
        exploded = iv.where(last >= first).withColumn(IV_BUCKET, F.explode(F.sequence(first, last)))
    else:
        buckets = probed.select(*[F.col(k).alias(v) for k, v in iv_cols.items()], bucket_of(t, width).alias(IV_BUCKET))
        exploded = materialize(bucketed_intervals(iv, list(iv_cols.values()), "_iv_from", "_iv_until", width, buckets), "interval-buckets")
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in [*iv_cols.values(), *payload]]
    size = exploded.agg(F.sum(sum(text, F.lit(32)))).first()[0] or 0
    probe = left.withColumn(IV_BUCKET, bucket_of(t, width))

    cond: list[Column] = [probe[IV_BUCKET] == exploded[IV_BUCKET]]
    cond += [probe[k] == exploded[v] for k, v in iv_cols.items()]
    cond += [
        exploded["_iv_from"] <= probe[time],
        exploded["_iv_until"].isNull() | (probe[time] < exploded["_iv_until"]),
    ]

    if size <= broadcast_bytes:
        joined = probe.join(F.broadcast(exploded), on=_and(cond), how=how)
    else:
        salt_col = F.col(salt_source) if salt_source else F.col(time)
        probe = probe.withColumn(IV_SALT, F.pmod(F.xxhash64(salt_col), F.lit(salts)))
        exploded = exploded.withColumn(IV_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = [
            probe[IV_BUCKET] == exploded[IV_BUCKET],
            probe[IV_SALT] == exploded[IV_SALT],
            *[probe[k] == exploded[v] for k, v in iv_cols.items()],
            exploded["_iv_from"] <= probe[time],
            exploded["_iv_until"].isNull() | (probe[time] < exploded["_iv_until"]),
        ]
        joined = probe.join(exploded, on=_and(cond), how=how)
    keep = [probe[c] for c in left.columns]
    if how in ("left_semi", "left_anti"):
        return joined.select(*left.columns)
    return joined.select(*keep, *[exploded[p] for p in payload])


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
