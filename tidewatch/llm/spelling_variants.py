"""Groups words that differ by one letter, and names the usual spelling of each.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's
form is its most frequent near word, if that is at least twice as frequent; following the forms
leads to its root.

Every word generates its own edits: each letter left out, and each letter replaced by every smaller
one. That meets each near pair once, from one side. An edit's hash follows from the word's hash in
constant time, so no string is built. Edits are looked up in Bloom filters of the vocabulary, one for
each word length, whose blocks are single 64-bit numbers. Only those that a filter knows are shuffled
and joined with the vocabulary, which removes the filter's errors.

What is broadcast stays within ``FILTER_BLOCKS``: a larger vocabulary is cut by hash into several
turns, each with filters of its own. A word has at most a few hundred near words, so no group grows
with the corpus.

Texts that are null or have no words add nothing; repeated rows count as often as they stand there,
other columns play no part, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import union_all, written
from tidewatch.llm.text import mix

#: Letters that words are made of, besides capital A-Z, which count as a-z.
LETTERS = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(ord("À"), ord("ÿ") + 1))]
CAPITALS, SMALL = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))

MIN_LETTERS = 5
MIN_COUNT = 3
#: How much more frequent a form must be than the word.
FORM_RATIO = 2

#: Blocks in the filters of one turn: 16 MB.
FILTER_BLOCKS = 1 << 21
#: Words that share a block on average: 16 bits for each, of which 4 are set.
_BLOCK_WORDS = 4
#: Longer words share one filter.
_LENGTHS = 64

_U = np.uint64
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = _U(pow(_BASE, -1, 1 << 64))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of at least ``MIN_LETTERS`` letters that stand in the texts ``MIN_COUNT`` times or more."""
    words = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"[{''.join(LETTERS)}]+"), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


class _Words:
    """The letters of a batch of words, with the sums from which the hash of any edit follows."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        powers = np.full(int(self.lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.weights = np.cumprod(powers)[np.arange(len(self.letters)) - self.starts[self.owner]]
        self.sums = np.append(_U(0), np.cumsum(self.value(self.letters) * self.weights, dtype=np.uint64))
        self.totals = self.sums[self.ends] - self.sums[self.starts]

    @staticmethod
    def value(letters: np.ndarray) -> np.ndarray:
        return mix(letters * _U(0x9E3779B97F4A7C15))

    def keys(self) -> np.ndarray:
        return mix(self.totals)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Words and the hashes of their edits, with the change in length; no edit of a word comes twice."""
        new = np.append(True, self.letters[1:] != self.letters[:-1]) if len(self.letters) else np.zeros(0, bool)
        new[self.starts[self.lengths > 0]] = True
        at = np.flatnonzero(new)
        owner = self.owner[at]
        before, after = self.sums[at] - self.sums[self.starts[owner]], self.sums[self.ends[owner]] - self.sums[at + 1]
        yield owner, mix(before + after * _BASE_INVERSE), -1
        for letter in map(ord, LETTERS):
            at = np.flatnonzero(self.letters > letter)
            change = self.value(np.array([letter], np.uint64)) - self.value(self.letters[at])
            yield self.owner[at], mix(self.totals[self.owner[at]] + change * self.weights[at]), 0


@F.arrow_udf(T.LongType())
def _key(words: pa.Array) -> pa.Array:
    return pa.array(_Words(words).keys().view(np.int64))


def _filters(words: DataFrame, turns: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of one turn's words: where each length's blocks begin, and all blocks."""
    words = words.where(F.expr(f"(shiftrightunsigned(key, 24) & 255) % {turns} = {turn}")).withColumn("size", F.least("letters", F.lit(_LENGTHS)))
    counts = {row["size"]: row["count"] for row in words.groupBy("size").count().collect()}
    blocks = np.array([1 + counts.get(size, 0) // _BLOCK_WORDS for size in range(_LENGTHS + 1)], np.int64)
    per_size = F.array(*[F.lit(int(b)) for b in blocks])
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {6 * k}) & 63 as int))" for k in range(4))
    placed = words.select("size", (F.expr("shiftrightunsigned(key, 32)") % F.get(per_size, F.col("size"))).alias("block"), F.expr(bits).alias("bits"))
    table = placed.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    firsts = np.append(0, np.cumsum(blocks))
    out = np.zeros(firsts[-1], np.uint64)
    out[firsts[table["size"].to_numpy()] + table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return firsts, out


def _candidates(words: DataFrame, turns: int, turn: int) -> DataFrame:
    """Pairs of a word's key and the key of an edit that this turn's filters know."""
    shared = words.sparkSession.sparkContext.broadcast(_filters(words, turns, turn))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, blocks = shared.value
        for batch in batches:
            batch_words = _Words(batch["word"])
            keys = batch_words.keys()
            for owner, edits, change in batch_words.edits():
                size = np.minimum(batch_words.lengths[owner] + change, _LENGTHS)
                counts = (firsts[size + 1] - firsts[size]).astype(np.uint64)
                found = blocks[firsts[size] + ((edits >> _U(32)) % counts).astype(np.int64)]
                known = (edits >> _U(24) & _U(255)) % _U(turns) == _U(turn)
                for k in range(4):
                    known &= found >> (edits >> _U(6 * k) & _U(63)) & _U(1) == 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[owner[known]].view(np.int64)), pa.array(edits[known].view(np.int64))], ["key", "edit"])

    return words.select("word").mapInArrow(look_up, "key long, edit long")


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of near words, once, with their counts: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has ``word`` and ``n``, each word once.
    """
    words = written(words.select("word", "n", _key("word").alias("key"), F.length("word").alias("letters")), "vocabulary")
    turns = 1 + words.count() // (_BLOCK_WORDS * FILTER_BLOCKS)
    found = union_all([_candidates(words, turns, turn) for turn in range(turns)])
    near = words.select(F.col("key").alias("edit"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = found.join(near, "edit").join(words.select("key", "word", "n"), "key")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Last form reached from each ``word`` that has a ``form``; each turn doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left")
        roots = written(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def spelling_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of the texts with its ``form`` and ``root``, its count ``n``, ``n_near`` near words and ``form_n``."""
    words = written(vocabulary(docs, text), "words")
    pairs = near_pairs(words)
    sides = F.inline(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("best")),
    ))
    best = pairs.select(sides).groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    forms = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
