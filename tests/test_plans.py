"""Plan shapes the jobs rely on at scale."""

import os

import support
from tidewatch.plans import sensors as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dir():
    return os.path.join(support.data_root(), "sf0.01")


def test_dedup_is_a_hash_aggregate_and_filters_reach_the_scan(spark):
    plan = _plan(S.avg_celsius(spark, _dir()))
    assert "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(temperature)]" in plan


def test_control_lookup_broadcasts_intervals_and_never_sorts_readings(spark):
    plan = _plan(S.control_join(spark, _dir()))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_gate_is_a_broadcast_semi_join(spark):
    plan = _plan(S.gated_readings(spark, _dir()))
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
