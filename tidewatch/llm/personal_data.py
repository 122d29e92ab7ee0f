"""Finds personal data by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus signs, digits,
address schemes and words that announce an account number. From each anchor a parser grows the
boundaries of what it may belong to, and validates it:

* ``email``: an address around an at-sign; ``phone``: 9 to 15 digits after a plus sign;
* ``ip``: four numbers up to 255; ``card``: 13 to 19 digits with a valid check digit;
* ``handle``: what follows a scheme such as ``skype:``; ``account``: an identifier with six digits
  or more after a cue such as ``IBAN`` or ``account``.

Spans of one kind never overlap and are found from the left. Places count code points, ends are
exclusive. A null text counts as empty. Work is linear in the text's length.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "handle", "account")
_SCHEMES = ("mailto:", "skype:", "sip:", "xmpp:", "tel:", "telegram:")
_CUES = ("iban", "account", "passport", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HANDLE = re.compile(r"[A-Za-z0-9._+-]{3,64}")
_ACCOUNT = re.compile(r"(?: (?:no|nr|number)\b)?[ .:#=]{1,4}([A-Z]{0,3}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


class _Finder:
    def __init__(self) -> None:
        import ahocorasick

        self.anchors = ahocorasick.Automaton()
        for anchor, kind in [("@", "email"), ("+", "phone"), *[(d, "number") for d in "0123456789"]]:
            self.anchors.add_word(anchor, kind)
        for words, kind in ((_SCHEMES, "handle"), (_CUES, "account")):
            for word in words:
                for form in (word, word.capitalize(), word.upper()):
                    self.anchors.add_word(form, kind)
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of all personal data, by kind, then start."""
        found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
        done = dict.fromkeys(KINDS, 0)
        for at, kind in self.anchors.iter(text):
            if kind == "number":
                if at >= done["ip"] and not (at and "0" <= text[at - 1] <= "9") and (m := _IP.match(text, at)):
                    done["ip"] = m.end()
                    if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
                        found["ip"].append(m.span())
                if at >= done["card"] and (m := _CARD.match(text, at)):
                    done["card"] = m.end()
                    if 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                        found["card"].append(m.span())
            elif kind == "email":
                start = at
                while start > done[kind] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (m := _DOMAIN.match(text, at)):
                    found[kind].append((start, m.end()))
                    done[kind] = m.end()
            elif kind == "phone":
                if at >= done[kind] and (m := _PHONE.match(text, at)):
                    done[kind] = m.end()
                    if 9 <= len(_digits(m[0])) <= 15:
                        found[kind].append(m.span())
            elif kind == "handle":
                if at >= done[kind] and (m := _HANDLE.match(text, at + 1)):
                    found[kind].append(m.span())
                    done[kind] = m.end()
            elif at >= done[kind] and (m := _ACCOUNT.match(text, at + 1)) and len(_digits(m[1])) >= 6:
                found[kind].append(m.span(1))
                done[kind] = m.end()
        return [(kind, *span) for kind in KINDS for span in found[kind]]


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def personal_spans(text: Column) -> Column:
    """All personal data of a text column: an array of kind, start and end."""

    def find(texts: pa.Array) -> pa.Array:
        finder = _Finder()
        rows = [[dict(zip(("kind", "start", "end"), span)) for span in finder.spans(text.as_py() or "")] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(find, T.ArrayType(_SPAN))(text)


def span_text(spans: str, only: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    rows = F.col(spans) if only is None else F.filter(spans, lambda s: s["kind"].isin(*only))
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def personal_data(spark, tables: str) -> DataFrame:
    """Counts and places of personal data in every document of a tables folder."""
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", personal_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        "doc_id", *[count(kind) for kind in KINDS[:4]],
        F.sha2(span_text("found", KINDS[:4]), 256).alias("base_sha256"), span_text("found").alias("spans"),
        *[count(kind) for kind in KINDS[4:]],
    )
