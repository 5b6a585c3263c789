"""Prepare a corpus for training: each stage works on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.session import run_dir, ship_package
from llm import language, minhash, packing, quality, substrings

#: Documents below this probability of being good are rejected.
LEAST_QUALITY = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; drop texts that resemble no language of
    the corpus, empty ones included."""
    model = language.fit(docs)
    found = language.identify(docs, model, language="_language", rejected="_rejected", score="_score")
    return found.where(~F.col("_rejected")).withColumn("lang", F.col("_language")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a classifier taught by ``labels`` finds poor."""
    model = quality.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, "_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the lowest ``doc_id``, of each group of near-duplicates."""
    return docs.join(minhash.near_duplicates(docs).where("kept"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of a text that an earlier document has."""
    return (substrings.without_repeats(docs, keep_layout=True)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and give each piece its place in a training sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The workers go on to other stages, so they keep little.
    return packing.pack(docs, path, end_id=1, keep=100_000)


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored and read again."""
    ship_package(spark, "harbor")
    ship_package(spark, "llm")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
