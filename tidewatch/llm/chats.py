"""Keeps each logged chat once, at its fullest, and renders it as training text.

Chat logs often hold a snapshot after every turn, so most conversations are the beginning of a
longer one. Each turn gets a rolling hash of all turns up to it; a conversation whose last hash is
the hash of an inner turn elsewhere is such a beginning and goes. Of equal conversations the one
with the smallest id stays.

Turns are ordered by number; rows without a turn number come first, and equal numbers are ordered
by role and text. Repeated rows count once. A null role or text differs from an empty one in
hashes and renders as empty. Extra columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a turn is written; ``{role}`` and ``{text}`` are replaced.
TEMPLATE = "<|{role}|>\n{text}\n"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its place, a 128-bit hash of the turns up to it, and the number of turns."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    placed = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    absent = [F.col(c).isNull() for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text", *absent) for seed in (1, 2)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "place", "role", "text", F.count("*").over(whole).alias("n_turns"),
        *[F.bit_xor(h).over(so_far).alias(name) for h, name in zip(hashes, ("hash_a", "hash_b"))],
    )


def fullest(turns: DataFrame) -> DataFrame:
    """Ids and lengths of the conversations that no longer or equal one contains from its start."""
    rows = _prefixes(turns.select("conv_id", "turn", "role", "text"))
    key = ["place", "hash_a", "hash_b"]
    inner = rows.where("place < n_turns").select(*key).distinct()
    ends = rows.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    return ends.join(inner, key, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"), "n_logged")


def render(role: Column, text: Column, template: str = TEMPLATE) -> Column:
    """One turn as training text."""
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("")), F.lit(between), F.coalesce(text, F.lit("")), F.lit(after))


def chat_texts(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """The fullest conversations as texts: ``conv_id``, ``n_turns``, ``n_logged`` and ``text``."""
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = turns.distinct().join(fullest(turns), "conv_id")
    line = F.struct("turn", "role", F.col("text").alias("said"), render(F.col("role"), F.col("text"), template).alias("line"))
    lines = kept.groupBy("conv_id", "n_turns", "n_logged").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return lines.select("conv_id", "n_turns", "n_logged", F.array_join("lines.line", "").alias("text"))


def formatted_chats(spark, tables: str) -> DataFrame:
    """Training texts of the conversations of a tables folder."""
    return chat_texts(spark.read.parquet(f"{tables}/conversations.parquet"))
