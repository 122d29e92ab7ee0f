"""Periodic runs against a comparison of all lags."""

import hashlib
import random

import pytest

from tidewatch.llm import periodic_runs

TEXTS = [None, "", " \t\n", "ha", "ha " * 5, "ha " * 6, "a b " * 3, "a b " * 4, "x a b a b a b a b a y", "é 漢\n" * 9 + "end"]


def runs_of(words):
    """Every run, by trying each period on the whole text."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k + q - start >= max(6, 4 * q) and not any((start, k + q - start) == span for span in found):
                found[start, k + q - start] = q
            k += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    """Random words over tiny alphabets, with stretches repeated on purpose for the test."""
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 20))]
            repeated = unit * rng.randint(2, 9)
            words[(at := rng.randint(0, len(words))) : at] = repeated[: rng.randint(1, len(repeated))]
        yield rng.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def rows():
    return list(enumerate([*TEXTS, *made_up_texts()]))


def test_runs_equal_a_comparison_of_all_lags(spark, rows):
    docs = spark.createDataFrame([(key, text, 1, "x") for key, text in rows], "doc_id long, text string, runs int, collapsed string")
    got = {row.doc_id: row for row in periodic_runs.run_summary(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        words = (text or "").split()
        runs = runs_of(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
        row = got[key]
        assert row.n_runs == len(runs), (text, runs)
        assert (row.start, row.length, row.period) == (best or (None, None, None))
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        kept = " ".join(word for k, word in enumerate(words) if k not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_long_texts_and_empty_tables(spark):
    texts = [(1, "same " * 300_000), (2, " ".join(str(k % 70_000) for k in range(300_000)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = [tuple(row)[:5] for row in periodic_runs.run_summary(docs).orderBy("doc_id").collect()]
    assert got == [(1, 1, 0, 300_000, 1), (2, 1, 0, 300_000, 70_000)]
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0
