"""Finds credentials in texts: well-known forms, and strings that do not compress where a secret is due.

The known forms are assignments to a name like ``password`` or ``api_key``, access keys that
start with ``AKIA``, and hexadecimal strings of 24 digits or more. Other secrets have no form of
their own, so any long string behind a sensitive word is measured: how many bytes does it add to
its surroundings when zstandard is primed with a dictionary of identifiers and code? Words, paths
and placeholders cost little; random keys cost nearly all their bytes and are reported as
``novel``. Strings of 8 to 15 characters are measured too where they are assigned to a name that
can only mean a credential, like ``pwd``. So short a string of lower-case letters alone may cost as
little as a word, and is then not reported.

Spans of one kind never overlap and are found from the left. Places count code points, ends are
exclusive. A null text counts as empty.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.personal_data import span_text

KINDS = ("assign", "access", "hex", "novel")
#: Marginal compressed bytes per character from which a string counts as random.
NOVELTY = 0.7
#: The same for strings of fewer than ``_LONG`` characters, in which a random one saves more by chance.
SHORT_NOVELTY = 0.6
_LONG = 16
#: Characters before a candidate that it is measured against.
_CONTEXT = 200

_KNOWN = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_SENSITIVE = re.compile(
    r"""(?:auth|bearer|credential|private|passphrase|secret|token|key|pwd)[A-Za-z_]{0,20}["'\x20:=]{1,8}([A-Za-z0-9+/_.=-]{16,})""",
    re.IGNORECASE | re.ASCII,
)
_CREDENTIAL = re.compile(
    r"""(?:pwd|passphrase|credentials?|auth(?![A-Za-z])|(?:secret|private|access|auth)[_-]?(?:key|token))[A-Za-z_]{0,20}["'\x20]{0,3}[:=]["'\x20:=]{0,4}([A-Za-z0-9+/_.=-]{8,15})(?![A-Za-z0-9+/_.=-])""",
    re.IGNORECASE | re.ASCII,
)
#: Names and idioms that surround secrets in code and settings, to prime the compressor with.
_IDENTIFIERS = (
    "import os from environ get config settings username password passwd secret token api_key apikey access_key "
    "private_key public_key client_id client_secret authorization bearer basic header request response session cookie "
    "database host port localhost example.com https://www. http:// /usr/local/bin /home/user/ /var/lib/ .json .yaml .txt "
    "return function class static const string value default null true false none undefined your_password_here changeme "
    "xxxxxxxxxxxxxxxx 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ AAAAAAAAAAAAAAAA 0000000000000000 "
).encode()


class _Scanner:
    def __init__(self) -> None:
        import zstandard

        primer = zstandard.ZstdCompressionDict(_IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress_short = zstandard.ZstdCompressor(level=19, write_checksum=False, write_content_size=False).compress
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=primer, write_checksum=False, write_content_size=False).compress

    def novelty(self, before: str, candidate: str) -> float:
        """Compressed bytes that a string adds to what stands before it, per character."""
        start, compress = before.encode(), self.compress
        if len(candidate) < _LONG:  # little text is stored as it is, so the identifiers go before it
            start, compress = _IDENTIFIERS + start, self.compress_short
        return (len(compress(start + candidate.encode())) - len(compress(start))) / len(candidate)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of all secrets, by start, then kind."""
        found = [
            (m.start(), k, m.end())
            for k, kind in enumerate(KINDS[:3]) for m in _KNOWN[kind].finditer(text) if kind != "assign" or len(m[1]) >= 6
        ]
        known = bytearray(len(text)) if found else b""
        for start, _, end in found:
            known[start:end] = b"\1" * (end - start)
        last = 0
        for start, end in sorted({m.span(1) for form in (_SENSITIVE, _CREDENTIAL) for m in form.finditer(text)}):
            if start < last or 1 in known[start:end]:
                continue
            limit = NOVELTY if end - start >= _LONG else SHORT_NOVELTY
            if self.novelty(text[max(0, start - _CONTEXT) : start], text[start:end]) >= limit:
                found.append((start, 3, end))
                last = end
        return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """All secrets of a text column: an array of kind, start and end."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def find(texts: pa.Array) -> pa.Array:
        scanner = _Scanner()
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(text.as_py() or "")] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(find, T.ArrayType(span))(text)


def secrets(spark, tables: str) -> DataFrame:
    """Counts and places of secrets in every document of a tables folder."""
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(span_text("found", KINDS[:3]), 256).alias("base_sha256"), span_text("found").alias("spans"), count("novel"),
    )
