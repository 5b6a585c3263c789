"""The corpus pipeline on a small corpus made up for the test."""

import os
import random

import corpus_pipeline


def _corpus(spark, folder, rows):
    draw = random.Random(1)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("#" not in (r[1] or "")), 0) for r in rows if draw.random() < 0.8]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(2)
    words = ["".join(draw.choice("bcdfgl") + draw.choice("aeo") for _ in range(3)) for _ in range(500)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    good = [text(120) for _ in range(150)]
    junk = [" ".join("".join(draw.choices("bcd#", k=6)) + "#" for _ in range(120)) for _ in range(60)]
    passage = text(80)
    rows = [*good, *junk, good[0], good[1], f"{good[2]} {passage}", f"{good[3]} {passage} {text(60)}", None, "", "12 👍"]
    _corpus(spark, tmp_path, [(i, t, "aa", None, len(t or "")) for i, t in enumerate(rows)])
    pieces = {r.doc_id: r.length for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(pieces.keys() & range(150)) >= 148                  # clean texts stay
    assert not pieces.keys() & {210, 211, 214, 215, 216}          # copies, and texts without letters
    assert len(pieces.keys() & range(150, 210)) <= 3              # junk goes


def test_no_documents(spark, tmp_path):
    _corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert os.listdir(tmp_path)
