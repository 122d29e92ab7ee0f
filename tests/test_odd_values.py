"""Single rows with extreme or oddly written values must not stop a job or change on their way."""

import datetime as dt

from tidewatch.plans import sensors

LAST = 2**63 - 1
NOON = dt.datetime(2026, 3, 2, 12)


def carts(*values):
    return [("addToCart", 0, k, NOON, value) for k, value in enumerate(values)]


def test_a_switch_may_stay_open_for_ever(spark, tables):
    d = tables(switches=[("a", 1000, LAST, 0), ("a", 5000, 10, 1)], readings=[("a", 999, 1.0, 0), ("a", 10**13, 2.0, 1)])
    assert sorted(r.deadline for r in sensors.scan_switches(spark, d).collect()) == [5010, LAST]
    assert [tuple(r) for r in sensors.gate_open_intervals(spark, d).collect()] == [("a", 1000, LAST)]
    assert [r.temperature for r in sensors.gated_readings(spark, d).collect()] == [2.0]


def test_stored_readings_keep_the_sign_of_zero(spark, tables):
    d = tables(readings=[("a", 1, -0.0, 0), ("a", 1, -0.0, 0), ("a", 2, 0.0, 1), ("a", None, -0.0, 2)])
    assert sorted((r.seq, str(r.temperature)) for r in sensors.scan_readings(spark, d).collect()) == [(0, "-0.0"), (1, "0.0")]
    assert [str(r.temperature) for r in sensors.quarantined_readings(spark, d).collect()] == ["-0.0"]
