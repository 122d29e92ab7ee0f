"""Quality rules as a ledger: each text is measured once, each rule fails or passes once.

``ledger`` turns a text column into measurements and a bit mask of failed rules. A policy is a
named, versioned choice of rules; applying one, or asking what each of its rules costs, reads
only the masks, so a new policy never scans the texts again.

A null text counts as empty: every measurement is 0 and the length rule fails. Repeated rows
are judged alike. Extra columns of the input, whatever their names, play no part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.text import LEAD, SPACE, text_slices, windows

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_lower", "n_marks",
)
_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

#: Marks that markup, tables and code junk leave between words.
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Marks of excited or decorated text.
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?=_~^@", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))

#: Rule name -> condition under which a text fails it. A rule's bit is its place in this table,
#: so new rules go at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 14 * n_words",
    # Measured on A-Z and a-z: an acronym in a text of another script is no shouting.
    "capitals": "n_upper > n_lower and 3 * n_upper > word_chars",
    "marks": "2 * n_marks > n_words",
}

#: Policy and version -> the rules that it applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "corpus-1": tuple(RULES),
}


def _repeated(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    found = windows(words, size)
    order = np.sort(found)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    hit = np.isin(found, again)
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : len(found) + k] |= hit
    return int(covered.sum())


@F.arrow_udf(_TYPE)
def _measure(texts: pa.Array) -> pa.Array:
    out = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
    for part in text_slices(texts):
        here = slice(part.first, part.first + len(part))
        starts, ends, first = part.words()
        out["n_words"][here] = np.diff(first)
        out["word_chars"][here] = part.counts(LEAD & ~SPACE)
        for name, table in (("n_symbols", _SYMBOLS), ("n_marks", _MARKS), ("n_upper", _UPPER), ("n_lower", _LOWER)):
            out[name][here] = part.counts(table)
        words = part.hashes(starts, ends)
        breaks = np.flatnonzero(part.data == 10)
        cuts = np.searchsorted(breaks, part.offsets)
        for k in range(len(part)):
            begin, end = part.offsets[k], part.offsets[k + 1]
            out["n_repeat_words"][part.first + k] = _repeated(words[first[k] : first[k + 1]])
            own = breaks[cuts[k] : cuts[k + 1]]
            line_starts, line_ends = np.append(begin, own + 1), np.append(own, end)
            full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
            out["n_lines"][part.first + k] = full.sum()
            if full.sum() > 1:
                lines = part.hashes(line_starts[full], line_ends[full])
                out["n_dup_lines"][part.first + k] = len(lines) - len(np.unique(lines))
    return pa.StructArray.from_arrays([pa.array(out[name]) for name in MEASURES], list(MEASURES))


def measurements(text: Column) -> Column:
    """All measurements of a text column, as one struct."""
    return _measure(text)


def failure_bits() -> Column:
    """Bit mask of the failed rules, from columns that hold the measurements."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: key, measurements and the bits of the rules that it fails."""
    measured = docs.select(F.col(key), measurements(F.col(text)).alias("measured"))
    return measured.select(key, "measured.*").withColumn("failed_rules", failure_bits())


def passes(policy: str, bits: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects: in all, and alone (texts kept if it were dropped).

    The ledger is first counted by mask, of which there are few, whatever the corpus size.
    """
    masks = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).count()
    names = list(RULES)
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << names.index(rule))) != 0, F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("mask") == 1 << names.index(rule), F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
        for rule in POLICIES[policy]
    ]
    return masks.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "corpus-1", text: str = "text") -> DataFrame:
    """The rows whose text passes a policy, with their columns unchanged."""
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measurements(F.col(text)).alias("measured"))
    bits = judged.select("row", "measured.*").withColumn("failed_rules", failure_bits())
    return bits.where(passes(policy)).select("row.*")


def quality_ledger(spark, tables: str, policy: str = "corpus-1") -> DataFrame:
    """Measurements and verdict for every document of a tables folder."""
    rows = ledger(spark.read.parquet(f"{tables}/documents.parquet"))
    base_failed = ~passes("base-1")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept"), "failed_rules",
    )
