"""Byte-level BPE encoding and decoding with DuckDB queries inside each task.

Every distinct word of a task becomes rows of token and position.  A recursive
query joins neighbouring tokens with the merge table and contracts, in each
word, the leftmost pair of lowest rank, until no pair of any word can merge.
Decoding joins ids with the bytes of their tokens and aggregates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.pieces import PieceEncoder, cut_before_spaces, touches_white_space
from llm.words import slices

#: Matches are encoded one by one; the pattern of the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: One contraction in every word of ``state`` that still has a pair to merge.
#: Positions are unique over all words, so one order serves them all.
CONTRACT_SQL = """
    WITH pairs AS MATERIALIZED (
        SELECT t.word, t.pos, t.token, t.round, (m.rank << 32) + t.pos AS pair
        FROM (SELECT *, lead(token) OVER w AS following, lead(word) OVER w AS next_word
              FROM state WINDOW w AS (ORDER BY pos)) AS t
        LEFT JOIN merges AS m
        ON m.left_token = t.token AND m.right_token = t.following AND t.next_word = t.word
    )
    SELECT word, pos, if(pair = best, pair >> 32, token) AS token, round + 1 AS round
    FROM (
        SELECT pairs.*, best, lag(pair) OVER (ORDER BY pos) AS before
        FROM pairs
        JOIN (SELECT word, min(pair) AS best FROM pairs GROUP BY word HAVING best IS NOT NULL)
        USING (word)
    )
    WHERE before IS DISTINCT FROM best
"""

ENCODE_SQL = f"""
    WITH RECURSIVE state AS (
        SELECT word, pos, token, 0 AS round FROM word_bytes
        UNION ALL
        ({CONTRACT_SQL})
    )
    SELECT word, token
    FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
    ORDER BY pos
"""

DECODE_SQL = """
    SELECT text_no, unhex(array_to_string(list(hex ORDER BY pos), '')) AS data
    FROM ids JOIN vocabulary USING (token)
    GROUP BY text_no ORDER BY text_no
"""

#: The recursion takes a round for each contraction of a word.  In longer words, such as
#: encoded data, all pairs of the lowest rank are contracted in one step where that is safe.
LONG_WORD_BYTES = 300
_NO_PAIR = np.iinfo(np.int64).max


class BytePairs:
    """The merge table and vocabulary of one rank file in a DuckDB of the worker."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        merges = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                           for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks])
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], merges[order, 2]
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._table("merges", left_token=merges[:, 0], right_token=merges[:, 1], rank=merges[:, 2])
        self._table("vocabulary", token=list(ranks.values()), hex=[t.hex() for t in ranks])
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.encoder = PieceEncoder(cut_before_spaces, self.encode_pieces, touches_white_space,
                                    keep=400_000)

    def _table(self, name: str, **columns) -> None:
        self.db.register("new_rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM new_rows")
        self.db.unregister("new_rows")

    def _rows_of_bytes(self, words: list[bytes]) -> None:
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        self._table("word_bytes", word=np.repeat(np.arange(len(words)), sizes),
                    pos=np.arange(len(data)),
                    token=self.byte_ids[data])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``_NO_PAIR`` if it can't merge."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ranks[place], _NO_PAIR)

    def _long_word(self, word: bytes) -> bytes:
        """Contract pairs from the left, as many of the lowest rank at once as give no pair
        of a lower one, which would have to go first."""
        tokens = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        ranks = self._ranks(tokens[:-1], tokens[1:])
        while len(ranks) and (low := ranks.min()) < _NO_PAIR:
            at = np.flatnonzero(ranks == low)
            # Of pairs that overlap, as in a run of one token, every second one goes.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            merged = np.full(len(at), low)
            beside = np.concatenate((tokens, [-1]))  # no token has this id
            ahead = np.minimum(self._ranks(beside[at - 1], merged), self._ranks(merged, beside[np.minimum(at + 2, len(tokens))]))
            ahead[1:][np.diff(at) == 2] = np.minimum(ahead[1:], self._ranks(merged, merged)[1:])[np.diff(at) == 2]
            if (ahead < low).any():
                at = at[:(ahead < low).argmax() + 1]
            tokens[at] = low
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            new = np.concatenate((at - 1, at))
            new = new[(new >= 0) & (new < len(ranks))]
            ranks[new] = self._ranks(tokens[new], tokens[new + 1])
        return tokens.astype("<u4").tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids (little-endian unsigned 32-bit) of distinct, non-empty words."""
        data = {w: w.encode() for w in words}
        out = {w: self._long_word(d) for w, d in data.items() if len(d) > LONG_WORD_BYTES}
        short = [w for w in words if w not in out]
        for a in range(0, len(short), 50_000):
            group = short[a:a + 50_000]
            self._rows_of_bytes([data[w] for w in group])
            rows = self.db.execute(ENCODE_SQL).fetchnumpy()
            raw = rows["token"].astype("<u4").tobytes()
            ends = np.searchsorted(rows["word"], np.arange(1, len(group) + 1)).tolist()
            start = 0
            for w, end in zip(group, ends, strict=True):
                out[w] = raw[4 * start:4 * end]
                start = end
        return out

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        matches = [self.pattern.findall(p) for p in pieces]
        words = set(chain.from_iterable(matches))
        ids = {w: i for w in words if (i := self.encoder.known.get(w)) is not None}
        ids |= self.encode_words(list(words.difference(ids)))
        return [b"".join([ids[w] for w in m]) for m in matches]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of consecutive runs of ids with the given sizes."""
        self.db.register("ids", pa.table({
            "text_no": np.repeat(np.arange(len(sizes)), sizes),
            "pos": np.arange(len(ids)), "token": ids}))
        out = [b""] * len(sizes)
        found = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("ids")
        for text_no, data in found:
            out[text_no] = data
        return out


_LOADED: dict[str, BytePairs] = {}


def _load(path: str) -> BytePairs:
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def encode(texts: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Columns ``key`` and ``ids`` (array of int): the whole text of every row by
    the ranks of a tiktoken file, without special tokens.  A null or empty text
    has no ids.  ``ranks_path`` is read on every machine."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(ranks_path).encoder
        for batch in batches:
            values = batch.column(1).to_pylist()
            for a, b in slices([len(t or "") for t in values], 2_000_000):
                found = encoder(values[a:b])
                offsets = np.cumsum([0, *(len(i) // 4 for i in found)]).astype("i4")
                ids = np.frombuffer(b"".join(found), dtype="<i4")
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.ListArray.from_arrays(offsets, ids)], [key, "ids"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """The rows with a binary column ``decoded``: the bytes of their ids (null
    ids: no bytes).  An existing column ``decoded`` is replaced."""
    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _load(ranks_path)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for a, b in slices(sizes.tolist(), 500_000):
                values = column[a:b].flatten().to_numpy(zero_copy_only=False)
                data = pairs.decode(values, sizes[a:b])
                yield pa.record_batch([*batch.slice(a, b - a).columns, pa.array(data, pa.binary())],
                                      [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, decoded binary")


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of its ids (decimal,
    joined by commas) and of the text decoded from them."""
    return decode(encode(documents, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
