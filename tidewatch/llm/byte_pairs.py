"""Byte-level BPE: encodes texts to token ids and decodes ids to bytes, given a rank file.

A text is cut by the vocabulary's split pattern; each piece then starts as one token per byte,
and its adjacent pair of lowest rank, leftmost first, is merged until no pair has a rank. Encoding is
a recursive DuckDB query that joins token rows with the merge table, run by the Python workers on the
distinct pieces of their texts. Decoding looks up the bytes of every id, in order. Long pieces are encoded in blocks whose seams are then mended, so the time
follows their length. Pieces recur, so each task keeps those it has met, up to
``KEPT_PIECES``, and lets go of them at its end.

A null text counts as empty and has no tokens; a null id list decodes to no bytes. Special tokens
are ordinary text. Rows and their other columns stay as they are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a task remembers, about 200 bytes each.
KEPT_PIECES = 600_000
#: Pieces that one query encodes, and the length from which a piece counts as long.
_QUERY_PIECES, _LONG_BYTES = 20_000, 256
#: Bytes of the blocks that long pieces are cut into, and tokens merged anew on each side of a seam.
_BLOCK_BYTES, _SEAM_TOKENS = 64, 8
#: Characters of text whose pieces are looked up together.
_LOOKUP_CHARS = 4 << 20

#: One turn merges the best pair of every piece. ``best`` packs rank, place and next place.
_MERGE_BEST = """
WITH RECURSIVE parts(piece, pos, id, open) AS (
    SELECT piece, pos, id, true FROM bytes
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT near.*, merges.merged
        FROM (SELECT piece, pos, id, lead(id) OVER w AS right_id, lead(pos) OVER w AS next_pos
              FROM parts WHERE open WINDOW w AS (PARTITION BY piece ORDER BY pos)) near
        LEFT JOIN merges ON merges.left_id = near.id AND merges.right_id = near.right_id),
    firsts AS (
        SELECT piece, min((merged::BIGINT << 40) + (pos::BIGINT << 20) + next_pos) AS best FROM pairs GROUP BY piece)
    SELECT piece, pos, CASE WHEN pos = (best >> 20) & 1048575 THEN (best >> 40)::INTEGER ELSE id END, best IS NOT NULL
    FROM pairs JOIN firsts USING (piece) WHERE best IS NULL OR pos <> best & 1048575))
SELECT piece, list(id ORDER BY pos) AS ids FROM parts WHERE NOT open GROUP BY piece ORDER BY piece"""

#: The same for long strings, which are left where a text repeats itself: one turn merges every occurrence of the best pair, each second one in
#: a row of overlapping ones. Where the merged token could begin a pair of still lower rank
#: (``alone``), only the first occurrence is merged.
_MERGE_ALIKE = """
WITH RECURSIVE parts(piece, pos, id, open) AS (
    SELECT piece, pos, id, true FROM bytes
    UNION ALL
    SELECT piece, pos, CASE WHEN taken THEN merged ELSE id END, best IS NOT NULL
    FROM (SELECT *, coalesce(lag(taken) OVER (PARTITION BY piece ORDER BY pos), false) AS gone
          FROM (SELECT *, hit AND (NOT alone OR pos = best & 4294967295)
                    AND row_number() OVER (PARTITION BY piece, run, hit ORDER BY pos) % 2 = 1 AS taken
                FROM (SELECT *, count(*) FILTER (NOT hit) OVER (PARTITION BY piece ORDER BY pos) AS run
                      FROM (SELECT *, coalesce(merged = best >> 32, false) AS hit
                            FROM (SELECT near.*, merges.merged, merges.alone,
                                         min((merges.merged::BIGINT << 32) + pos) OVER (PARTITION BY piece) AS best
                                  FROM (SELECT piece, pos, id, lead(id) OVER (PARTITION BY piece ORDER BY pos) AS right_id
                                        FROM parts WHERE open) near
                                  LEFT JOIN merges ON merges.left_id = near.id AND merges.right_id = near.right_id)))))
    WHERE NOT gone)
SELECT piece, list(id ORDER BY pos) AS ids FROM parts WHERE NOT open GROUP BY piece ORDER BY piece"""


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank, and every pair of tokens that together make a token."""

    name: str
    tokens: list[bytes]
    merges: np.ndarray
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file: a token in base64 and its rank on each line, ranks from 0 without gaps.

    Without a path it is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    merges = [
        (ranks[token[:k]], ranks[token[k:]], rank)
        for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
    ]
    return Vocabulary(os.path.basename(path), sorted(ranks, key=ranks.get), np.array(merges, np.int32))


class _Encoder:
    """A task's DuckDB connection with the vocabulary's tables, and the pieces met so far."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        import duckdb
        import regex

        tokens, merges = vocabulary.tokens, vocabulary.merges
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = np.array([self.ranks[bytes([k])] for k in range(256)], np.int32)
        self.split = regex.compile(vocabulary.pattern).findall
        self.encoded: dict[str, bytes | None] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        lowest = np.full(len(tokens), len(tokens))
        np.minimum.at(lowest, merges[:, 0], merges[:, 2])
        np.minimum.at(lowest, merges[:, 1], merges[:, 2])
        self._fill("merges", left_id=merges[:, 0], right_id=merges[:, 1], merged=merges[:, 2], alone=lowest[merges[:, 2]] < merges[:, 2])

    def _fill(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merged(self, data: list[bytes]) -> list[np.ndarray]:
        """Ids of every byte string, by the recursive queries."""
        out: list[np.ndarray] = [self.single[:0]] * len(data)
        for query, chosen in (
            (_MERGE_BEST, [k for k, x in enumerate(data) if len(x) < _LONG_BYTES]),
            (_MERGE_ALIKE, [k for k, x in enumerate(data) if len(x) >= _LONG_BYTES]),
        ):
            for at in range(0, len(chosen), _QUERY_PIECES):
                block = chosen[at : at + _QUERY_PIECES]
                sizes = np.array([len(data[k]) for k in block])
                flat = np.frombuffer(b"".join(data[k] for k in block), np.uint8)
                places = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                self._fill("bytes", piece=np.repeat(np.arange(len(block), dtype=np.int32), sizes), pos=places.astype(np.int32), id=self.single[flat])
                ids = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
                flat, ends = ids.values.to_numpy().astype(np.int32, copy=False), ids.offsets.to_numpy()
                for row, k in enumerate(block):
                    out[k] = flat[ends[row] : ends[row + 1]]
        self.db.execute("DROP TABLE IF EXISTS bytes")
        return out

    def _joined(self, seams: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """Ids of each two neighbouring strings as one, given the ids of both.

        Ids encode a string if every two neighbours among them do. So only the tokens around the
        seam are merged anew, and more of them where the outermost ones change.
        """
        out: list[np.ndarray] = [self.single[:0]] * len(seams)
        reach, open_seams = _SEAM_TOKENS, list(range(len(seams)))
        while open_seams:
            near = [np.concatenate([seams[k][0][-reach:], seams[k][1][:reach]]) for k in open_seams]
            changed = []
            for k, old, new in zip(open_seams, near, self._merged([b"".join([self.tokens[i] for i in ids]) for ids in near])):
                left, right = seams[k]
                if (len(left) <= reach or old[0] == new[0]) and (len(right) <= reach or old[-1] == new[-1]):
                    out[k] = np.concatenate([left[:-reach], new, right[reach:]])
                else:
                    changed.append(k)
            reach, open_seams = 2 * reach, changed
        return out

    def _merge(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids; long ones in blocks, of which neighbours are joined in turns."""
        data = [piece.encode() for piece in pieces]
        blocks = [[x[at : at + _BLOCK_BYTES] for at in range(0, len(x), _BLOCK_BYTES)] if len(x) >= _LONG_BYTES else [x] for x in data]
        merged = iter(self._merged([block for found in blocks for block in found]))
        parts = [[next(merged) for _ in found] for found in blocks]
        while cut := [k for k, found in enumerate(parts) if len(found) > 1]:
            joined = iter(self._joined([pair for k in cut for pair in zip(parts[k][::2], parts[k][1::2])]))
            for k in cut:
                parts[k] = [next(joined) for _ in parts[k][1::2]] + parts[k][len(parts[k]) // 2 * 2 :]
        for piece, (ids,) in zip(pieces, parts):
            self.encoded[piece] = ids.tobytes()

    def _learn(self, units: set[str]) -> None:
        """Encode text units: a word with what follows it up to the next space."""
        pieces = {unit: self.split(unit) for unit in units}
        new = {piece for found in pieces.values() for piece in found} - self.encoded.keys()
        for piece in new:
            if (rank := self.ranks.get(piece.encode())) is not None:
                self.encoded[piece] = np.int32(rank).tobytes()
        self._merge([piece for piece in new if piece not in self.encoded])
        for unit, found in pieces.items():
            self.encoded[unit] = b"".join([self.encoded[piece] for piece in found])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text.

        Texts are looked up by units that begin at a space. Where white space follows a space,
        the split pattern looks across units, so such a text is cut by the pattern as a whole.
        """
        out, ends, waiting, size = [], [0], [], 0
        for row, text in enumerate(texts):
            text = text.as_py() or ""
            first, *rest = text.split(" ")
            if all(rest) and not any(unit[0].isspace() for unit in set(rest)):
                waiting.append([first, *[" " + unit for unit in rest]] if first else [" " + unit for unit in rest])
            else:
                waiting.append(self.split(text))
            size += len(text)
            if size < _LOOKUP_CHARS and row < len(texts) - 1:
                continue
            if len(self.encoded) > KEPT_PIECES:
                self.encoded.clear()
            if unknown := set().union(*waiting) - self.encoded.keys():
                self._learn(unknown)
            for units in waiting:
                out.append(b"".join([self.encoded[unit] for unit in units]))
                ends.append(ends[-1] + len(out[-1]) // 4)
            waiting, size = [], 0
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column."""

    # As a function of all batches it runs once for each text, even where its ids are used several times.
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        try:
            for texts in batches:
                yield encoder.encode(texts)
        finally:
            encoder.db.close()

    return F.arrow_udf(ids, T.ArrayType(T.IntegerType()))(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that lists of token ids stand for: those of their tokens, one after the other."""
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def joined(lists: pa.Array) -> pa.Array:
        ends = lists.offsets.to_numpy()
        found = tokens.take(lists.values.slice(ends[0], ends[-1] - ends[0]))
        _, places, data = found.buffers()
        ends = np.frombuffer(places, np.int64)[ends - ends[0]]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data]).cast(pa.binary())

    return F.arrow_udf(joined, T.BinaryType())(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids") -> DataFrame:
    """The documents with their token ids in one more column."""
    return docs.withColumn(into, encode(F.col(text), vocabulary))


def encoded_documents(spark, tables: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids, and of the bytes decoded from them, for every document."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), read_vocabulary(vocabulary_path))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For every document the number of tokens and the SHA-256 of its ids and decoded bytes."""
    ids = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    both = ids.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("bytes"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("bytes"), 256).alias("decoded_sha256"),
    )
