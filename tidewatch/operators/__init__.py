"""Reusable DataFrame operators: bucketed running aggregates, validity intervals and range
lookups, tumbling and early-firing windows, latest-version selection and keyed upserts."""
