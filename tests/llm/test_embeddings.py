"""Near-duplicate embeddings against a full comparison of made-up vectors."""

import numpy as np

from llm import embeddings


def test_links_match_full_comparison(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(600, 16))
    x[100:160] = x[0] + 0.05 * draw.normal(size=(60, 16))
    x[200:210] = x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    result = embeddings.near_duplicates(frame)
    found = {r.vec_id: r for r in result.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= near.sum(axis=1) - 1).all()
    assert links.sum() >= 0.9 * (near.sum() - 600)
    assert found[205].component_id == 1 and not found[205].kept
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert embeddings.recall(frame, result) >= 0.9


def test_links_count_on_both_sides(spark):
    """Made-up vectors in many shards: whoever is linked by another counts the link too."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(700, 12))
    x = np.concatenate([centres + 0.12 * draw.normal(size=centres.shape) for _ in range(5)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embeddings.near_duplicates(frame).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found.n_links <= near).all() and found.n_links.sum() >= 0.97 * near.sum()
    together = found.groupby("component_id").n_links.transform("size") > 1
    assert (found.n_links[together] > 0).all()


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicates(frame).first().n_links == 0
    assert embeddings.near_duplicates(frame.where("vec_id > 1")).count() == 0
