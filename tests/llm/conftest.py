import random

import pytest


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts invented for the tests: prose, copies with small edits, junk, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("aeiounstrl") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + [".\n"]) for _ in range(n))
    texts: list[str | None] = [prose(rng.randint(60, 300)) for _ in range(40)]
    for k in range(0, 20, 2):
        parts = texts[k].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), texts[k].upper(), texts[k]]
    texts += [texts[1] + texts[3], prose(12_000), "same " * 300, "|#| " * 90, "one two", "one two", "é 　 漢字 かな", "  \n\t ", "", None]
    return list(enumerate(texts, 100))


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with extra columns whose names the operators use themselves."""
    rows = [(key, text, "en" if key % 3 else None, "s", None, 1, "x") for key, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words int, id string").repartition(3)
