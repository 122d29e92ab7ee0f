"""As-of (event-time temporal) left join against a keyed version history.

For each left row: the right row with the same key and the greatest ``(time, tiebreak...)``
whose time is ``<=`` the left row's time, or NULL. Every left row is kept exactly once and
rows never multiply.

Both sides become one tagged stream ordered by ``(key, time, side, tiebreak)`` with versions
before probes at equal times, and the matched version is a running maximum of the version
struct - a bucketed running aggregate, so a key holding a large share of the rows (a bot
session) is spread over time buckets rather than sorted in one task. The join needs one
shuffle of the union and no range condition or candidate lists. Buckets that a key crowds are cut
into even ones, between rows of equal time too.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.running import SPLIT, Running, running_aggregate, with_even_buckets


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[str],
    payload: Sequence[str],
    bucket_width: int,
    prefix: str = "v_",
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Left rows with ``{prefix}{time}``, ``{prefix}{tiebreak}`` and ``{prefix}{payload}`` of
    the version in force at their time (NULL when none). Left rows with a NULL key or time
    never match; right rows need a key and a time. Left tiebreak columns make the order of
    left rows unique and must exist on the left side too."""
    left_cols = left.columns
    version_fields = [time, *tiebreak, *payload]
    version = F.struct(*[F.col(c).alias(c) for c in version_fields])

    probe_ok = F.col(key).isNotNull() & F.col(time).isNotNull()
    probes = left.where(probe_ok)
    unmatched = left.where(~probe_ok)

    tagged_left = probes.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.lit(1).alias("_side"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak)],
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
        F.lit(None).cast(_struct_type(right, version_fields)).alias("_ver"),
    )
    tagged_right = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak)],
        F.lit(None).cast(_struct_type(left, left_cols)).alias("_left"),
        version.alias("_ver"),
    )
    order = ["_t", "_side", *[f"_o{i}" for i in range(len(tiebreak))]]
    union = with_even_buckets(tagged_left.unionByName(tagged_right), ["_k"], order, bucket_width, target_rows)
    scanned = running_aggregate(
        union, ["_k"], F.col(SPLIT), order, [Running("_match", F.col("_ver"), "max")]
    )
    matched = scanned.where(F.col("_side") == 1).select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        *[F.col(f"_match.{c}").alias(prefix + c) for c in version_fields],
    )
    nulls = unmatched.select(
        *left_cols,
        *[F.lit(None).cast(right.schema[c].dataType).alias(prefix + c) for c in version_fields],
    )
    return matched.unionByName(nulls)


def _struct_type(df: DataFrame, cols: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{c}`:{df.schema[c].dataType.simpleString()}" for c in cols) + ">"

