"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tidewatch.llm import spelling_variants


def distance_is_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def expected(texts):
    low = {k: k + 32 for k in range(65, 91)}
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(low)))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    forms, out = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if distance_is_one(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        out[word] = (len(near), counts[best] if forms[word] else None)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, *out[word]))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Words misspelled on purpose for the test, with odd texts."""
    rng = random.Random(3)
    stems = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(4, 8))) for _ in range(60)] + ["aaaaa", "x" * 90]
    words = []
    for stem in stems:
        for _ in range(6):
            word = list(stem)
            for _ in range(rng.choice([0, 1, 1, 2])):
                k = rng.randrange(len(word))
                word[k : k + rng.randint(0, 1)] = rng.choice(["", "a", "É", "÷", "z"])
            words += ["".join(word)] * rng.choice([1, 3, 4, 6, 12, 40])
    rng.shuffle(words)
    return [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", "12 漢字 ß", "Hello-HELLO_hello", "hallo " * 7]


@pytest.mark.parametrize("blocks", [spelling_variants.FILTER_BLOCKS, 8])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch, blocks):
    monkeypatch.setattr(spelling_variants, "FILTER_BLOCKS", blocks)
    docs = spark.createDataFrame([(text, 1, "w") for text in texts], "text string, n int, word string").repartition(3)
    got = [tuple(row) for row in spelling_variants.spelling_groups(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(row[1] != row[2] and row[1] for row in got), "no word has a form with a form of its own"


def test_very_long_words_and_empty_tables(spark):
    # Made-up strings of 20,000 letters that differ in one.
    long = "ab" * 10_000
    texts = [(long,)] * 6 + [(long[:-1] + "c",)] * 3
    docs = spark.createDataFrame(texts, "text string")
    rows = {row.word[-1]: row for row in spelling_variants.spelling_groups(docs).collect()}
    assert (rows["c"].form, rows["b"].form, rows["b"].n_near) == (long, None, 1)
    assert spelling_variants.spelling_groups(docs.limit(0)).count() == 0
