"""Jobs over the tables of a data folder, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.session import ship_package
from llm import (bpe, embeddings, fingerprints, language, minhash, packing, quality,
                 substrings, token_files, toxicity, whitening)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ship_package(spark, "harbor")
    ship_package(spark, "llm")
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids, decode the ids and return digests."""
    return bpe.token_digests(_table(spark, sf_dir, "documents"),
                             _tokenizer("byte_bpe_multi_50k.tiktoken"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it."""
    return fingerprints.edited_fingerprints(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    return token_files.write_and_read(_table(spark, sf_dir, "documents"),
                                      _tokenizer("byte_bpe_50k.json"), end_id=0)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs overlap by 80 % or more."""
    return minhash.near_duplicates(_table(spark, sf_dir, "documents"), words=2, percent=80)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; two thirds of the documents teach."""
    documents = _table(spark, sf_dir, "documents")
    held_out = _held_out(3, 1)
    model = language.fit(documents.where(~held_out).select("text", "lang"))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_rejected").alias("rejected"))


def _scored(documents: DataFrame, score: str, least: float) -> DataFrame:
    return documents.select("doc_id", _held_out(4, 2).alias("held_out"), F.col(score).alias("score"),
                            (F.col(score) >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; three quarters of the labels teach."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.fit_on(documents, _table(spark, sf_dir, "labels").where(~_held_out(4, 2)))
    return _scored(quality.score(documents, model), "quality_score", 0.7)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity; three quarters of the labels teach."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on(documents, _table(spark, sf_dir, "labels").where(~_held_out(4, 2)))
    return _scored(toxicity.score(documents, model), "toxicity_score", 0.3)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take out passages of 50 words or more that an earlier document has."""
    return substrings.repeat_report(_table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicates(_table(spark, sf_dir, "embeddings"), least=0.9)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every embedding on the four strongest components, each with variance 1."""
    rows = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows, wanted=4)
    explained = [] if model is None else model.explained.tolist()
    whitened = (rows.where("false").withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0)})
                if model is None else whitening.whiten(rows, model))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
