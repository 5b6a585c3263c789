"""Near-duplicate texts by MinHash with tensored banding.

A table key combines one short group of minima from a left collection with one
from a right collection.  ``GROUPS`` groups a side give GROUPS**2 tables from only
2 * GROUPS * GROUP_HASHES hash functions.  Texts that meet in a table are
compared by their full sets.  At a similarity of 0.8 a pair is missed by all tables
with a probability of 0.04 %, at 0.9 with 0.00003 %.

Equal sets are one node.  In each bucket all texts are first compared with the
lowest one, which joins nearly every group of copies.  Texts that are then still
apart from the main component of a bucket are compared with all of it, in tiles of
bounded size, so large groups need neither all pairs as rows nor one large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbor.session import run_dir
from llm.components import components
from llm.memory import release_memory
from llm.words import mix, shingle_sets, slices

GROUPS = 12
GROUP_HASHES = 3
TILE_DOCUMENTS = 200

_KEYS = mix(np.arange(1, 2 * GROUPS * GROUP_HASHES + 1, dtype=np.uint64))


def minima_groups(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per non-empty set 2 * GROUPS values, each made of GROUP_HASHES minima."""
    out = np.zeros((len(starts) - 1, 2 * GROUPS), dtype=np.uint64)
    for i, key in enumerate(_KEYS):
        low = np.minimum.reduceat(mix(sets ^ key), starts[:-1])
        out[:, i // GROUP_HASHES] = mix(out[:, i // GROUP_HASHES] ^ low)
    return out


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set of word runs, two hashes of the whole set
    and the minima groups (null for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices([len(t or "") for t in texts], 1_000_000):
                sets, starts = shingle_sets(texts[a:b], words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                groups: list = [None] * (b - a)
                whole = np.zeros((2, b - a), dtype=np.uint64)
                if len(full):
                    bounds = np.append(starts[full], len(sets))
                    for i, values in zip(full, minima_groups(sets, bounds).view("i8"), strict=True):
                        groups[i] = values
                    whole[0, full] = np.add.reduceat(mix(sets), bounds[:-1])
                    whole[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), bounds[:-1])
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(sizes, pa.int64()), pa.array(whole[0].view("i8")),
                     pa.array(whole[1].view("i8")), pa.array(groups, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "minima"])
        release_memory()

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, minima array<bigint>")


def _buckets(sets: DataFrame) -> DataFrame:
    """Rows of table key and text for every key that several texts share."""
    left, right = F.slice("minima", 1, GROUPS), F.slice("minima", GROUPS + 1, GROUPS)
    keys = F.flatten(F.transform(left, lambda a, i: F.transform(right, lambda b, j: F.xxhash64(a, b, i, j))))
    rows = sets.select("doc_id", F.explode(keys).alias("key"))
    shared = (rows.groupBy("key").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
              .where("n > 1"))
    return rows.join(shared, "key")


def _linked(common: np.ndarray, own: np.ndarray, other: int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (own + other - common)


def _confirm_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) those whose full sets are similar enough."""
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            keep = np.zeros(len(a), dtype=bool)
            for start, end in slices([len(x) + len(y) for x, y in zip(a, b)], 1_000_000):
                (left, at), (right, to) = (shingle_sets(t[start:end], words) for t in (a, b))
                for i in range(end - start):
                    x, y = left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep[start + i] = _linked(common, len(x), len(y), percent)
            yield batch.select([0, 1]).filter(pa.array(keep))
        release_memory()

    return both.mapInArrow(run, "a bigint, b bigint")


def _tile_links(words: int, percent: int):
    """Compare each probe of a tile with each of its documents; one link per probe
    and component is enough."""
    def run(key: tuple, documents: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(documents) and len(probes):
            sets, starts = shingle_sets(documents.text.tolist(), words)
            known, code = np.unique(sets, return_inverse=True)
            sizes, labels, ids = np.diff(starts), documents.component.to_numpy(), documents.doc_id.to_numpy()
            found, at = shingle_sets(probes.text.tolist(), words)
            for i, probe in enumerate(probes.doc_id):
                own = found[at[i]:at[i + 1]]
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                marks = np.zeros(len(known), dtype=np.int64)
                marks[place[known[place] == own]] = 1
                common = np.add.reduceat(marks[code], starts[:-1])
                near = np.flatnonzero(_linked(common, sizes, len(own), percent) & (ids != probe))
                first = np.unique(labels[near], return_index=True)[1]
                out += [(probe, ids[j]) for j in near[first]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def _tile_rows(rest: DataFrame, labels: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents and probes of every tile.  ``rest`` has the texts (doc_id) that
    share a bucket with a component (main) and are not in it."""
    mains = rest.select("main").distinct()
    family = (labels.join(mains, F.col("component") == F.col("main"), "left_semi")
              .select("doc_id", F.col("component").alias("main"))
              .union(mains.select(F.col("main").alias("doc_id"), "main")).union(rest).distinct())
    tiles = lambda rows, name: rows.groupBy("main").agg(
        F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias(name))
    sizes = tiles(family, "rows").join(tiles(rest, "columns"), "main")
    own = lambda name: F.pmod(F.xxhash64("doc_id"), F.col(name)).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    with_text = lambda rows: rows.join(texts, "doc_id")
    documents = (family.join(sizes, "main").select("doc_id", "main", own("rows").alias("row"), each("columns").alias("column")))
    probes = (rest.join(sizes, "main").select("doc_id", "main", each("rows").alias("row"), own("columns").alias("column")))
    component = F.coalesce("component", "doc_id").alias("component")
    documents = with_text(documents.join(labels, "doc_id", "left").select("doc_id", "main", "row", "column", component))
    # New column identities: both sides come from the same stored texts.
    return documents, with_text(probes).toDF("doc_id", "main", "row", "column", "text")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word runs overlap by at least ``percent`` of
    their union, directly or through others.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (lowest
    ``doc_id`` reachable) and ``kept`` (whether it is the document's own).  A null
    or wordless text is linked with nothing.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "near-duplicates")
    documents = documents.select("doc_id", "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(documents, words), "signatures")
    sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima")))
    buckets = stored(_buckets(sets), "buckets")
    texts = stored(documents.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    pairs = buckets.where("doc_id <> lowest").select(F.col("doc_id").alias("a"), F.col("lowest").alias("b"))
    links = stored(_confirm_pairs(pairs.distinct(), texts, words, percent), "links")
    labels = components(links).toDF("doc_id", "component")

    # Texts that share a bucket with others than its lowest text and are not in the
    # component that most of the bucket's texts are in.
    open_rows = (buckets.where("n > 2").join(labels, "doc_id", "left")
                 .select("key", "doc_id", "lowest", F.coalesce("component", "doc_id").alias("component")))
    mains = (open_rows.groupBy("key", "component").count().groupBy("key")
             .agg(F.max_by("component", F.struct("count", -F.col("component"))).alias("main")))
    rest = stored(open_rows.join(mains, "key").where("component <> main")
                  .select("doc_id", "main").distinct(), "rest")
    tiled, probes = _tile_rows(rest, labels, texts)
    tile = ["main", "row", "column"]
    more = tiled.groupBy(*tile).cogroup(probes.groupBy(*tile)).applyInPandas(
        _tile_links(words, percent), "a bigint, b bigint")
    labels = components(links.union(stored(more, "more-links"))).toDF("doc_id", "component")

    grouped = sets.drop("minima").join(labels, "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.join(grouped, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))
