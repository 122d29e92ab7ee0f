import math

from pyspark.sql import functions as F

from tidewatch.functions import shortest_decimal, split_tokens, to_celsius


def test_split_keeps_inner_and_leading_empties_and_drops_trailing(spark):
    cases = {
        "sensor_1": ["sensor", "1"],
        "a__b": ["a", "", "b"],
        "_a": ["", "a"],
        "a__": ["a"],
        "__": [],
        "": [""],
        " a_ é_": [" a", " é"],
        "a.b_c": ["a.b", "c"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "id string")
    got = {r.id: list(r.t) for r in df.select("id", split_tokens("id").alias("t")).collect()}
    assert got == cases


def test_shortest_decimal_plain_notation(spark):
    values = [101.0, 100.5, 3276.7, -459.67, 1e7, 12345678.9, 1.5e22, 0.0005, 0.000123, -2.5e-5, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r.s for r in df.select(shortest_decimal("t").alias("s")).collect()]
    for v, s in zip(values, got):
        assert "E" not in s and "." in s, s
        assert float(s) == v, (v, s)
    assert got[:6] == ["101.0", "100.5", "3276.7", "-459.67", "10000000.0", "12345678.9"]
    assert got[7] == "0.0005"


def test_celsius_is_double_arithmetic(spark):
    df = spark.createDataFrame([(212.0,), (32.0,), (None,), (float("nan"),), (100.0,)], "t double")
    got = [r.c for r in df.select(to_celsius("t").alias("c")).collect()]
    assert got[0] == 100.0 and got[1] == 0.0 and got[2] is None and math.isnan(got[3])
    assert got[4] == (100.0 - 32) * (5.0 / 9.0)


def _java_split(s: str) -> list[str]:
    """Model: split at every '_', then drop trailing empty tokens; '' stays one empty token."""
    if s == "":
        return [""]
    parts = s.split("_")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_model_on_random_ids(spark):
    import random

    rng = random.Random(2)
    alphabet = ["a", "_", " ", "é", "Z", "_", "1", "\n"]
    ids = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ids)], "k int, id string")
    got = {r.k: list(r.t) for r in df.select("k", split_tokens("id").alias("t")).collect()}
    assert all(got[i] == _java_split(s) for i, s in enumerate(ids))


def test_shortest_decimal_round_trips_random_doubles(spark):
    import random
    import struct

    rng = random.Random(3)
    values = [rng.uniform(-1e9, 1e9) for _ in range(200)] + [rng.uniform(-1e-3, 1e-3) for _ in range(100)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(100)]
    values = [v for v in values if math.isfinite(v) and (v == 0 or 1e-300 < abs(v) < 1e300)]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r.s for r in df.select(shortest_decimal("t").alias("s")).collect()]
    for v, s in zip(values, got):
        assert float(s) == v and "E" not in s and "." in s, (v, s)
        digits = s.replace("-", "").replace(".", "").strip("0")
        assert len(digits) <= len(repr(abs(v)).replace("e", "E").split("E")[0].replace(".", "").strip("0")) + 1
