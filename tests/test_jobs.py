"""The standalone batch runner writes results, reject tables and one folder per destination."""

import os

import pytest

import support
from tidewatch import jobs
from tidewatch.streaming import jobs as live_jobs


def test_runner_prints_results(spark, tables, capsys):
    d = tables(readings=[("sensor_7", 1000, 50.0, 0)])
    jobs.run(spark, "to_celsius", d, "-")
    assert "sensor_7" in capsys.readouterr().out


def test_broker_addresses():
    assert live_jobs.broker_options("kafka://a:1,b:2/sessionStart,addToCart") == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "sessionStart,addToCart", "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        live_jobs.broker_options("kafka://a:1")
