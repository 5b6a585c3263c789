"""Pack tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a plan, and there are no
more lengths than tokens in a sequence.  The plan is therefore made on these
counts: gaps are filled exactly by one, two or three pieces where such a sum is
available, and what is left is packed best-fit.  Every plan entry stands for many
equal sequences; pieces are numbered within their length to take their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbor.session import run_dir
from llm.pieces import word_level_encoder

SEQUENCE_TOKENS = 4096


class _Stock:
    """Pieces left of each length, and the sums that they can make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths with this sum, the longest such first."""
        if total < 2:
            return ()
        half = self.left[: total // 2 + 1]
        other = self.left[total - len(half) + 1: total + 1][::-1]
        found = np.flatnonzero((half > 0) & (other > 0))
        found = found[found > 0]
        if len(found) and found[-1] * 2 == total and self.left[total // 2] < 2:
            found = found[:-1]
        return (int(total - found[0]), int(found[0])) if len(found) else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that fill the gap exactly."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        for first in np.flatnonzero(self.left[: gap - 1])[::-1].tolist():
            self.left[first] -= 1
            rest = self.pair(gap - first)
            self.left[first] += 1
            if rest:
                return (first, *rest)
        return ()

    def take(self, lengths: tuple[int, ...]) -> int:
        """Take these pieces together as often as they are there."""
        need = {n: lengths.count(n) for n in lengths}
        times = min(int(self.left[n]) // k for n, k in need.items())
        for n, k in need.items():
            self.left[n] -= k * times
        return times


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for the given number of pieces per length (1 to capacity): tuples
    of piece lengths, each with the number of sequences made that way."""
    stock, done = _Stock(counts, capacity), []
    rest: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            stock.left[length] -= 1
            found = stock.exact(capacity - length) if length < capacity else ()
            stock.left[length] += 1
            if length < capacity and not found:
                rest[length] = int(stock.left[length])
                stock.left[length] = 0
            else:
                done.append(((length, *found), stock.take((length, *found))))
    # Best fit: each length goes where the least room stays, many bins at a time.
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in rest.items():
        while n:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                each = min(capacity // length, n)
                open_bins[capacity - each * length].append(((length,) * each, n // each))
                n %= each
                continue
            lengths, times = open_bins[room].pop()
            used = min(times, n)
            if times > used:
                open_bins[room].append((lengths, times - used))
            open_bins[room - length].append(((*lengths, length), used))
            n -= used
    return done + [entry for bins in open_bins.values() for entry in bins]


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, end_id: int,
                     capacity: int = SEQUENCE_TOKENS, keep: int = 400_000) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document (null text: empty)
    with ``end_id`` behind it: doc_id, piece, start, length, ids_crc32."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_level_encoder(tokenizer_path, keep)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   encoder.batches(batch.column(1).to_pylist()), strict=True):
                data = memoryview(ids + end)
                for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shares: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with column ``length``.

    Pieces are numbered within their length in ``shares`` parts each, so that a
    length which most pieces have is not numbered by one task.
    """
    counted = (pieces.withColumn("_share", F.pmod(F.xxhash64(*pieces.columns), F.lit(shares)))
               .select("*"))
    sums = counted.groupBy("length", "_share").count()
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # Places by length: the piece numbered n in its length finds its slot by search.
    given, slots, sequence = defaultdict(int), [], 0
    for lengths, times in plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                              for c in ("length", "_number"))
            slot = table[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(slot[:, 2] + number - slot[:, 1]), pa.array(slot[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = Window.partitionBy("length", "_share").orderBy(*pieces.columns)
    numbered = (counted.withColumn("_in_share", F.row_number().over(order) - 1)
                .join(bases, ["length", "_share"])
                .select(*pieces.columns, (F.col("_in_share") + F.col("_base")).alias("_number")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack(documents: DataFrame, tokenizer_path: str, end_id: int,
         capacity: int = SEQUENCE_TOKENS, keep: int = 400_000) -> DataFrame:
    """Tokenize the documents once, store the pieces and give each its place.

    ``keep`` words are remembered by each worker: fewer take less memory, which stays
    in use after this job, and more time."""
    spark = documents.sparkSession
    folder = run_dir(spark, "packing")
    tokenized_pieces(documents, tokenizer_path, end_id, capacity, keep).write.parquet(folder)
    return place(spark.read.parquet(folder), capacity)
