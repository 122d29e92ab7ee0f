"""Finds stretches where a text repeats itself over and over, and collapses them to one round.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that holds at
least ``MIN_ROUNDS`` rounds and ``MIN_WORDS`` words, and that no neighbouring word continues.

Each word extends the match on a diagonal, the lag to an earlier occurrence; a diagonal that ends
long enough gives a run. Comparing a word with all its occurrences would be quadratic in a text like
"ha ha ha", so diagonals are sparse: at width ``m``, each window of ``m`` words looks only at its
nearest earlier occurrence. For periods up to ``m`` that is enough: the rotations of a shortest
period all differ, so a window inside a run last occurred exactly one period earlier. Widths
double, and a window is only looked at where both its halves occur again, which ordinary prose
ends within a few steps. Time is n log(n) at each width, memory a few numbers per word.

A null or blank text has no runs and collapses to an empty text. Repeated rows each get their
result, other columns stay as they are, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.text import mix, text_slices, windows

MIN_WORDS = 6
MIN_ROUNDS = 4

#: Width of the first windows: the longest that fits behind one period in every shortest run.
_FIRST_WIDTH = 4
_U = np.uint64
_LEFT, _RIGHT = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F)

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_TYPE = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


def _occurrences(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occurred before with the lag to the last time, and all that occur twice."""
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    later, earlier = places[order[same + 1]], places[order[same]]
    by_place = np.argsort(later)
    return later[by_place], (later - earlier)[by_place], np.union1d(later, earlier)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a sequence of word hashes, by start and period."""
    width, found = _FIRST_WIDTH, [np.zeros((0, 3), np.int64)]
    hashes = windows(words, width)
    places = np.arange(len(hashes))
    while len(places) > 1:
        at, lag, repeated = _occurrences(places, hashes[places])
        near = (lag <= width) & ((lag > width // 2) | (width == _FIRST_WIDTH))
        at, lag = at[near], lag[near]
        if len(at):
            ends = np.append((np.diff(at) != 1) | (np.diff(lag) != 0), True)
            begins = np.append(True, ends[:-1])
            period = lag[begins]
            start = at[begins] - period
            length = at[ends] + width - start
            enough = length >= np.maximum(MIN_WORDS, MIN_ROUNDS * period)
            found.append(np.stack([start, length, period], axis=1)[enough])
        again = np.zeros(len(words), bool)
        again[repeated] = True
        places = repeated[repeated + 2 * width <= len(words)]
        places = places[again[places + width]]
        wider = np.zeros(len(words), np.uint64)
        wider[places] = mix(hashes[places] * _LEFT + hashes[places + width] * _RIGHT)
        hashes, width = wider, 2 * width
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside runs, and the first round of each run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _examined(texts: pa.Array) -> Iterator[tuple[np.ndarray, str]]:
    for part in text_slices(texts):
        starts, ends, first = part.words()
        # Words of different texts differ, so that no match leaves its text.
        owner = np.repeat(np.arange(1, len(part) + 1, dtype=np.uint64), np.diff(first))
        runs = find_runs(mix(part.hashes(starts, ends) + owner * _LEFT))
        cuts = np.searchsorted(runs[:, 0], first)
        data = part.data.tobytes()
        for k in range(len(part)):
            own = runs[cuts[k] : cuts[k + 1]] - [first[k], 0, 0]
            words = data[part.offsets[k] : part.offsets[k + 1]].split()
            yield own, b" ".join(_without_repeats(words, own) if len(own) else words).decode()


@F.arrow_udf(_TYPE)
def _examine(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for own, text in _examined(texts):
        runs.append(own)
        collapsed.append(text)
    sizes = [len(own) for own in runs]
    values = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    structs = pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), structs)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``repeats``: the ``runs`` of each text, and its words ``collapsed`` to one round of each."""
    return docs.withColumn("repeats", _examine(F.col(text)))


def run_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period.
    """
    rows = with_runs(docs.select(key, text), text).select(key, "repeats.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("quick"))))
    rows = rows.select("*", longest.alias("longest"))
    return rows.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.quick")).alias("period"),
        F.expr("1000 * longest.length div -longest.quick").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
