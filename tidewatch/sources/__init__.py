"""Schemas, table readers, cleaning rules and JSON event decoding."""
