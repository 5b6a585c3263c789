"""Files of token ids with one compressed frame per document.

A file holds blocks.  A block keeps the frames of consecutive documents, the
offset of each frame, the id type and the hash of the shared zstandard
dictionary, so one short document is read by decompressing its frame alone.
Blocks are rows of Parquet files: Spark's writers commit them whole, and a block
is found by the ``doc_id`` range in the file statistics.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbor.session import run_dir
from llm.pieces import byte_level_encoder
from llm.words import slices

#: Documents whose ids train the dictionary, and ids taken from each at most.
DICTIONARY_DOCUMENTS, DICTIONARY_IDS = 400, 4096
DICTIONARY_BYTES = 64 << 10
BLOCK_CHARS = 4_000_000
LEVEL = 1

BLOCK_SCHEMA = ("part int, start_in_part bigint, first_doc_id bigint, last_doc_id bigint, "
                "n_tokens bigint, id_type string, dictionary_sha256 string, doc_ids array<bigint>, "
                "offsets array<int>, frames binary")


def train_dictionary(documents: DataFrame, tokenizer_path: str, end_id: int, id_type: str) -> bytes:
    """A zstandard dictionary from the id arrays of a small hashed sample of
    documents.  It only affects compression; too small a sample gives none."""
    total = documents.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total // DICTIONARY_DOCUMENTS)))
    sample = documents.where(share == 0).select(F.left("text", F.lit(4 * DICTIONARY_IDS)).alias("text"))
    texts = [r.text for r in sample.limit(2 * DICTIONARY_DOCUMENTS).collect()]
    encoder = byte_level_encoder(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    arrays = [np.frombuffer(i + end, dtype="<u4")[:DICTIONARY_IDS].astype(id_type).tobytes()
              for i in encoder.batches(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def write(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
          id_type: str = "<u2") -> None:
    """Write the ids of every whole text and ``end_id`` in ascending ``doc_id``
    order to a new folder.  Null texts are empty.  ``id_type`` is the numpy type
    that holds every id of the tokenizer."""
    documents = documents.select("doc_id", "text")
    dictionary = train_dictionary(documents, tokenizer_path, end_id, id_type)
    digest = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_path)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(LEVEL)  # else each frame would prepare it anew
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices([len(t or "") for t in texts], BLOCK_CHARS):
                doc_ids = batch.column(0)[a:b].to_pylist()
                frames, total = [], 0
                for ids in encoder.batches(texts[a:b]):
                    values = np.frombuffer(ids + end, dtype="<u4")
                    total += len(values)
                    frames.append(pack.compress(values.astype(id_type).tobytes()))
                known = [i for i in doc_ids if i is not None] or [None]
                offsets = np.cumsum([0, *map(len, frames)]).tolist()
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start_in_part": start, "first_doc_id": known[0],
                    "last_doc_id": known[-1], "n_tokens": total, "id_type": id_type,
                    "dictionary_sha256": digest, "doc_ids": doc_ids, "offsets": offsets,
                    "frames": b"".join(frames)}], schema=_arrow_schema())
                start += total

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(folder + "/blocks")
    spark = documents.sparkSession
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_sha256 string, dictionary binary"
                          ).write.parquet(folder + "/dictionary")


def _arrow_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("first_doc_id", pa.int64()),
                      ("last_doc_id", pa.int64()), ("n_tokens", pa.int64()), ("id_type", pa.string()),
                      ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                      ("offsets", pa.list_(pa.int32())), ("frames", pa.binary())])


def frame_ids(frame: bytes, id_type: str, reader: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids (unsigned 32-bit) held in one frame."""
    return np.frombuffer(reader.decompress(frame), dtype=id_type).astype("<u4")


def _reader(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(folder + "/dictionary").first()
    return row["dictionary_sha256"], bytes(row["dictionary"])


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its frame alone; None if it isn't there."""
    digest, dictionary = _dictionary(spark, folder)
    place = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    found = (spark.read.parquet(folder + "/blocks")
             .where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id) & (place > 0))
             .select("id_type", "dictionary_sha256", F.element_at("offsets", place).alias("a"),
                     F.element_at("offsets", place + 1).alias("b"), "frames")
             .select("id_type", "dictionary_sha256",
                     F.expr("substring(frames, a + 1, b - a)").alias("frame")).first())
    if found is None:
        return None
    if found["dictionary_sha256"] != digest:
        raise ValueError(f"{folder}: a block was written with another dictionary")
    return frame_ids(bytes(found["frame"]), found["id_type"], _reader(dictionary)).tolist()


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit integers)."""
    digest, dictionary = _dictionary(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(dictionary)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_sha256"] != digest:
                    raise ValueError(f"{folder}: a block was written with another dictionary")
                frames, offsets = memoryview(block["frames"]), block["offsets"]
                sizes, checks = [], []
                for a, b in zip(offsets, offsets[1:]):
                    ids = frame_ids(frames[a:b], block["id_type"], reader)
                    sizes.append(len(ids))
                    checks.append(zlib.crc32(ids))
                starts = block["start_in_part"] + np.cumsum([0, *sizes[:-1]])
                yield pa.record_batch(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array([block["part"]] * len(sizes), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(checks, pa.int64())],
                    ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(folder + "/blocks")
    # One row per written part: few enough to be summed in order by one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("base")))
    documents = blocks.select("part", "start_in_part", "id_type", "dictionary_sha256", "doc_ids",
                              "offsets", "frames").mapInArrow(
        run, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the documents to token files in the shared workspace, read them back
    and return what ``read`` does."""
    spark = documents.sparkSession
    folder = run_dir(spark, "token-files")
    write(documents, folder, tokenizer_path, end_id)
    return read(spark, folder)
