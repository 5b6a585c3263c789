"""Near-duplicate embeddings with a flat, robustly pruned neighbour graph.

Vectors go to the shard of their nearest centre in each of two independent sets of
centres, and to the second nearest where it is nearly as close, so the shards overlap.  In each shard a graph is built: every vector is searched for in the graph so far, and from
what the search meets only neighbours are kept that no closer neighbour stands for.
The adjacency lists that a vector has in its shards are united.  Then each vector
is searched for in its shards, greedily from the medoid; once something within
range is met, the search expands through all that is.  Links are verified in double
precision.

Equal vectors are one node with a count.  Large shards are cut into tiles, and each
search visits all tiles of its shard, so a large group of near copies has no large
task.  ``recall`` measures what the search finds against a full comparison.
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

#: Vectors per centre aimed at, sets of centres, most centres of a set (they are
#: sent to all tasks).
SHARD_VECTORS, SETS, MOST_CENTRES = 1000, 2, 20_000
#: A vector also goes to the second nearest centre if its cosine is at most this lower.
MARGIN = 0.12
TILE_VECTORS = 2000
DEGREE, RANDOM_LINKS, BEAM, SPREAD = 24, 6, 48, 1.2


def unit_vectors(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key`` and ``unit``: the vector over its length as bytes of doubles, null where
    the vector is null, empty or zero or has a null or non-finite component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch.column(1).to_pylist():
                x = np.array([np.nan if v is None else v for v in values or [0.0]], dtype=float)
                top = np.abs(x).max()
                ok = np.isfinite(top) and top > 0
                units.append((x / top / np.linalg.norm(x / top)).tobytes() if ok else None)
            yield pa.record_batch([batch.column(0), pa.array(units, pa.binary())], [key, "unit"])

    return embeddings.select(key, vector).mapInArrow(run, f"`{key}` bigint, unit binary")


def _matrix(units) -> np.ndarray:
    data = list(units)
    return np.frombuffer(b"".join(data), dtype=float).reshape(len(data), -1)


def _prune(x: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Robust pruning for all rows at once.  ``near`` lists candidates of each node in
    ``own`` (-1: none); the nearest is kept, and drops those closer to it than, by the
    factor SPREAD, to the node."""
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    far = 1 - np.einsum("nkd,nd->nk", x[near], x[own])
    far[near < 0] = np.inf
    order = np.argsort(far, axis=1)[:, :2 * BEAM]
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    vectors, alive = x[near], np.isfinite(far)
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for place in range(DEGREE):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[some, place] = near[rows, first][some]
        between = 1 - np.einsum("nkd,nd->nk", vectors, vectors[rows, first])
        alive &= SPREAD * between > far
        alive[rows, first] = False
    return kept


def _search(x: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
            least: float | None = None, places: np.ndarray | None = None
            ) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for all queries together, from the node ``start`` and, where a
    query is itself in the graph (at ``places``, else -1), from there too.  Returns the best BEAM nodes of each,
    and with ``least`` also which nodes are known to be at least that similar, after
    expanding every one of them."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(x)), dtype=bool)
    seen[:, start] = True
    beam = np.full((n, BEAM), -1)
    beam[:, 0] = start
    score = np.full((n, BEAM), -np.inf, dtype=np.float32)
    score[:, 0] = queries @ x[start]
    done = np.zeros((n, BEAM), dtype=bool)
    within = np.zeros_like(seen)
    within[:, start] = score[:, 0] >= (np.inf if least is None else least)
    if places is not None:
        own = np.flatnonzero((places >= 0) & (places != start))
        beam[own, 1], score[own, 1] = places[own], 1
        seen[own, places[own]] = within[own, places[own]] = True

    def look(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours of nodes not seen yet by their query, with similarities."""
        found = graph[node]
        fresh = (found >= 0) & ~seen[query[:, None], found]
        similar = np.where(fresh, np.einsum("nkd,nd->nk", x[found], queries[query]), -np.inf)
        q = np.broadcast_to(query[:, None], found.shape)[fresh]
        seen[q, found[fresh]] = True
        if least is not None:
            hit = similar[fresh] >= least
            within[q[hit], found[fresh][hit]] = True
        return found, similar

    while True:
        open_scores = np.where(done | (beam < 0), -np.inf, score)
        best = open_scores.argmax(axis=1)
        active = np.flatnonzero(np.isfinite(open_scores[rows, best]))
        if not len(active):
            break
        done[active, best[active]] = True
        found, similar = look(active, beam[active, best[active]])
        nodes = np.concatenate((beam[active], found), axis=1)
        scores = np.concatenate((score[active], similar.astype(np.float32)), axis=1)
        flags = np.concatenate((done[active], np.zeros_like(found, dtype=bool)), axis=1)
        order = np.argpartition(-scores, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], score[active] = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
        done[active] = np.take_along_axis(flags, order, 1)
        beam[~np.isfinite(score)] = -1
    expanded = np.zeros_like(within)
    while least is not None:
        query, node = np.nonzero(within & ~expanded)
        if not len(query):
            break
        expanded[query, node] = True
        for a in range(0, len(query), 20_000):
            look(query[a:a + 20_000], node[a:a + 20_000])
    return beam, within


def _medoid(x: np.ndarray) -> int:
    return int((x @ x.mean(axis=0)).argmax())


def build_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours (-1: none) of every row: what a search in a random graph meets and
    who was linked from there, pruned.  A few random links stay, as pruning may cut a
    tight group of near copies off from the rest."""
    n, own = len(x), np.arange(len(x))
    chance = np.random.default_rng(n).integers(0, n, (n, DEGREE))
    found = np.concatenate([_search(x, chance, _medoid(x), x[a:a + 1000])[0] for a in range(0, n, 1000)])
    graph = _prune(x, own, np.concatenate((found, chance), axis=1))
    source, target = np.repeat(own, DEGREE)[graph.ravel() >= 0], graph[graph >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < 2 * DEGREE
    back = np.full((n, 2 * DEGREE), -1)
    back[target[fits], place[fits]] = source[fits]
    graph = _prune(x, own, np.concatenate((graph, back), axis=1))
    return np.concatenate((graph, chance[:, :RANDOM_LINKS]), axis=1)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows.node.to_numpy()
    graph = build_graph(_matrix(rows.unit).astype(np.float32))
    return pd.DataFrame({"node": ids, "neighbours": [ids[g[g >= 0]] for g in graph]})


def _local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Lowest node reachable over the links a-b among n nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _find(least: float):
    def run(key: tuple, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame({"node": [], "links": [], "label": []}, dtype="int64")
        ids, x = data.node.to_numpy(), _matrix(data.unit)
        place = pd.Series(np.arange(len(ids)), index=ids)
        graph = np.full((len(ids), max(1, max(map(len, data.neighbours)))), -1)
        for i, near in enumerate(data.neighbours):
            known = place.reindex(near).dropna().to_numpy(dtype=int)
            graph[i, :len(known)] = known
        small, start, own = x.astype(np.float32), _medoid(x), queries.node.to_numpy()
        places = place.reindex(own).fillna(-1).to_numpy(dtype=int)
        there, here = (np.stack(rows.shards).reshape(len(rows), -1, 2) for rows in (data, queries))
        nodes, at = np.unique(np.concatenate((ids, own)), return_inverse=True)
        links, back, pairs = np.zeros(len(own), dtype=np.int64), np.zeros(len(ids), dtype=np.int64), []
        for a in range(0, len(own), 1000):
            q = _matrix(queries.unit[a:a + 1000])
            _, within = _search(small, graph, start, q.astype(np.float32), least - 1e-4,
                                places[a:a + 1000])
            query, node = np.nonzero(within)
            true = np.concatenate([np.einsum("nd,nd->n", q[query[i:i + 100_000]], x[node[i:i + 100_000]]) >= least
                                   for i in range(0, len(query), 100_000)] or [np.zeros(0, dtype=bool)])
            query, node = query[true] + a, node[true]
            other = ids[node] != own[query]
            query, node = query[other], node[other]
            pairs.append((at[len(ids) + query], at[node]))
            # A pair that also shares a shard of an earlier set was counted there.
            fresh = ~(there[node, :key[0]] == here[query, :key[0], :1]).any(axis=(1, 2))
            query, node = query[fresh], node[fresh]
            links += np.bincount(query, data.copies.to_numpy()[node], len(own)).astype(np.int64)
            # A node that isn't searched for where the query is stored can't find it.
            blind = ~(there[node, :, :1] == here[query]).any(axis=(1, 2))
            back += np.bincount(node[blind], queries.copies.to_numpy()[query[blind]], len(ids)).astype(np.int64)
        label = nodes[_local_components(*(np.concatenate(p) for p in zip(*pairs)), len(nodes))]
        counts = np.bincount(at, np.concatenate((back, links)), len(nodes)).astype(np.int64)
        return pd.DataFrame({"node": nodes, "links": counts, "label": label})

    return run


def _centres(nodes: DataFrame, total: int) -> list[np.ndarray]:
    """Sets of centres picked by hash, without those much alike, which one can stand for."""
    wanted = min(MOST_CENTRES, -(-total // SHARD_VECTORS))
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(SETS * wanted).select("unit").collect()
    sets = []
    for x in (_matrix(r.unit for r in rows[i::SETS]) for i in range(min(SETS, len(rows)))):
        like = np.tril(x @ x.T, -1).max(axis=1)
        sets.append(x[like < 0.7])
    return sets


def _shards(nodes: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """The nodes with ``shards``: for each set of centres the nearest, and the second
    nearest or -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1).to_pylist())
                near = []
                for similar in (x @ c.T for c in centres):
                    order = np.argsort(-similar, axis=1, kind="stable")[:, :2]
                    best = np.take_along_axis(similar, order, 1)
                    second = order[:, -1].copy()
                    second[(best[:, 0] - best[:, -1] > MARGIN) | (order[:, 0] == second)] = -1
                    near += [order[:, 0], second]
                near = np.stack(near, axis=1)
                yield pa.record_batch([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                      [*batch.schema.names, "shards"])

    return nodes.select("node", "unit", "copies").mapInArrow(
        run, "node bigint, unit binary, copies bigint, shards array<int>")


def near_duplicates(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns per row ``vec_id``, ``n_links`` (other vectors found directly linked),
    ``component_id`` (lowest ``vec_id`` reachable) and ``kept`` (whether it is its
    own).  Vectors without a direction or with missing components have no links.
    Vectors must have one length.
    """
    spark, folder = embeddings.sparkSession, run_dir(embeddings.sparkSession, "near-embeddings")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    units = stored(unit_vectors(embeddings), "units")
    nodes = units.dropna().groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    total = nodes.count()
    if not total:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                            F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = stored(_shards(nodes, _centres(nodes, total)), "shards")
    shard = ["at", "shard"]
    tile = [*shard, "tile"]
    members = (placed.select("*", F.posexplode("shards").alias("place", "shard")).where("shard >= 0")
               .withColumn("at", F.floor(F.col("place") / 2).cast("int")))
    tiles = members.groupBy(*shard).agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("tiles"))
    queries = (members.where("place % 2 = 0").drop("place").join(tiles, shard)
               .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles"))
    members = (members.join(tiles, shard)
               .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int")).drop("tiles", "place"))
    graph = (members.groupBy(*tile).applyInPandas(_build, "node bigint, neighbours array<bigint>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    data = members.join(graph, "node")
    queries = queries.toDF(*queries.columns)  # both sides come from the same stored rows
    found = stored(data.groupBy(*tile).cogroup(queries.groupBy(*tile)).applyInPandas(
        _find(least), "node bigint, links bigint, label bigint"), "found")
    labels = components(found.where("node <> label").select("node", "label"))
    results = (found.groupBy("node").agg(F.sum("links").alias("links")).join(labels, "node", "left")
               .join(nodes, "node").select("unit", "copies", "links", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return units.join(results, "unit", "left").select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def recall(embeddings: DataFrame, result: DataFrame, least: float = 0.9, every: int = 50) -> float:
    """Share of the true links of the vectors with ``vec_id`` divisible by ``every``
    that ``result`` counts, from comparing them with all vectors in blocks."""
    units = unit_vectors(embeddings).dropna()
    asked = units.where(F.col("vec_id") % every == 0).toPandas()
    queries = _matrix(asked.unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (queries @ _matrix(batch.column(1).to_pylist()).T >= least).sum(axis=1)
                yield pa.record_batch([pa.array(asked.vec_id), pa.array(near)], ["vec_id", "n"])

    true = units.mapInArrow(run, "vec_id bigint, n bigint").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    row = true.join(result, "vec_id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return row[0] / row[1] if row[1] else 1.0
