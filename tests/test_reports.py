"""Reports: open periods, and totals that must add up to the jobs they summarise."""

import os

import support
from tidewatch.plans import recommendations
from tidewatch.plans import reports as R
from tidewatch.plans import sensors as S


def test_incidents_span_repeated_high_rows_and_may_stay_open(spark, tables):
    d = tables(
        smoke_levels=[(1000, "HIGH", 0), (2000, "HIGH", 1), (3000, "LOW", 2), (5000, "HIGH", 3)],
        readings=[("a", 1500, 101.0, 0), ("a", 2500, 140.0, 1), ("a", 3000, 150.0, 2), ("a", 10**9, 120.0, 3)],
    )
    got = sorted(tuple(r) for r in R.fire_incidents(spark, d).collect())
    assert got == [("a", 1000, 3000, 1500, 2500, 2, 140.0), ("a", 5000, None, 10**9, 10**9, 1, 120.0)]


def test_totals_add_up(spark):
    d = os.path.join(support.data_root(), "sf0.01")
    assert R.fire_incidents(spark, d).agg({"alerts": "sum"}).first()[0] == S.fire_alerts(spark, d).count() > 0
    assert R.seller_cart_value(spark, d).agg({"unreadable": "sum"}).first()[0] == R.unreadable_carts(spark, d).count() > 0


def test_large_baskets_change_no_recommendation(spark):
    """The bot's basket, and others, count the same whether or not they are turned into pairs."""
    d = os.path.join(support.data_root(), "sf0.001")
    want = support.spark_rows(recommendations.related_products(spark, d, many=10**9))
    for many in (1, 3, 8):
        got = support.spark_rows(recommendations.related_products(spark, d, many=many))
        assert got == want, support.diff(got, want)


def test_published_averages_are_worked_out_once_for_both_steps(spark, tables, monkeypatch):
    d = tables(readings=[("a", 0, 50.0, 0), ("a", 20_000, 50.0, 1), ("a", 500, 68.0, 2), ("b", 700, 32.0, 3)])
    calls, averages = [], R._averages
    monkeypatch.setattr(R, "_averages", lambda *args: calls.append(args) or averages(*args))
    got = {(r.id, r.timestamp): (round(r.temperature, 6), r.missed) for r in R.published_averages(spark, d).collect()}
    assert got == {("a", 1000): (15.0, 1), ("a", 21_000): (10.0, 0), ("b", 1000): (0.0, 1)}
    assert len(calls) == 1
