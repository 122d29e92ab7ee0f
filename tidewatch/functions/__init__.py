"""Column expressions shared by the jobs."""

from tidewatch.functions.expressions import (
    FIVE_NINTHS,
    bucket_of,
    fire_message,
    shortest_decimal,
    split_tokens,
    time_of_millis,
    time_of_seconds,
    to_celsius,
    window_start,
)

__all__ = [
    "FIVE_NINTHS",
    "bucket_of",
    "fire_message",
    "shortest_decimal",
    "split_tokens",
    "time_of_millis",
    "time_of_seconds",
    "to_celsius",
    "window_start",
]
