"""Review text features: cleaning, labels, TF-IDF and stable splits.

TF-IDF follows the smoothed form: idf = ln((1 + n)/(1 + df)) + 1, raw
weight = term count × idf, each document scaled to unit Euclidean length.
The vocabulary holds unigrams and bigrams of tokens with at least two
characters, within document-frequency bounds, capped by total count.  All
of it is computed in long form (document, term) with joins and
aggregations; the vocabulary is at most ``max_features`` rows, so it is
broadcast to the term table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbor.functions.text import ENGLISH_STOP_WORDS, clean_text

_HASH_RANGE = 1 << 53


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with exact copies collapsed."""
    return reviews.distinct()


def clean_reviews(reviews: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(review_id, processed_summary): normalised text per review."""
    return distinct_reviews(reviews).select(
        "review_id", clean_text(F.col("summary"), stop_words).alias("processed_summary"))


def sentiment(rate: Column) -> Column:
    """positive for rate ≥ 4, neutral for 3, negative otherwise (NaN, null too)."""
    valid = rate.isNotNull() & ~F.isnan(rate)
    return (F.when(valid & (rate >= 4), "positive")
            .when(valid & (rate == 3), "neutral").otherwise("negative"))


def sentiment_class(label: Column) -> Column:
    return F.when(label == "positive", 1).when(label == "neutral", 2).otherwise(3)


def sentiment_labels(reviews: DataFrame) -> DataFrame:
    s = sentiment(F.col("rate"))
    return distinct_reviews(reviews).select(
        "review_id", "rate", s.alias("sentiment"), sentiment_class(s).cast("int").alias("sentiment_label"))


def document_term_array(docs: DataFrame, text_col: str = "processed_summary") -> DataFrame:
    """terms: tokens of ≥ 2 characters followed by adjacent pairs; it takes the text's place."""
    kept = [c for c in docs.columns if c != text_col]
    toks = F.filter(F.split(F.col(text_col), " "), lambda t: F.length(t) >= 2)
    with_toks = docs.select(*kept, toks.alias("t"))
    # pairs zip the tokens with themselves shifted by one; no lambda refers to
    # the token array, so the optimizer cannot re-evaluate it per element
    m = F.greatest(F.size("t") - 1, F.lit(0))
    bigrams = F.zip_with(F.slice("t", 1, m), F.slice("t", 2, m), lambda a, b: F.concat_ws(" ", a, b))
    return with_toks.select(*kept, F.concat("t", bigrams).alias("terms"))


def document_terms(docs: DataFrame, text_col: str = "processed_summary") -> DataFrame:
    """(review_id, term) per occurrence."""
    return document_term_array(docs, text_col).select("review_id", F.explode("terms").alias("term"))


def term_counts(docs: DataFrame) -> DataFrame:
    """(review_id, term, tf)."""
    return document_terms(docs).groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(docs: DataFrame, min_df: int = 5, max_df: float = 0.95,
               max_features: int = 1000) -> DataFrame:
    """(term, term_index, df, total_count) of the chosen vocabulary."""
    n = docs.count()
    stats = term_counts(docs).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_count"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n)))
    top = kept.orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    # at most max_features rows reach this window
    w = Window.orderBy("term")
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      F.col("df").cast("long"), F.col("total_count").cast("long"))


def tfidf_long(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, term, term_index, weight), unit length per document."""
    n = docs.count()
    v = F.broadcast(vocab.select("term", "term_index", "df"))
    tf = term_counts(docs).join(v, "term")
    raw = tf.withColumn("raw", F.col("tf") * (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0))
    norms = raw.groupBy("review_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "review_id").select(
        "review_id", "term", "term_index", (F.col("raw") / F.col("norm")).alias("weight"))


def tfidf_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, features): one sparse TF-IDF vector per document.

    Built JVM-side with Spark ML: term counts over the fixed vocabulary
    (indices = term_index), scaled by idf, then L2-normalised.  Equal to the
    long form of ``tfidf_long``.  The vocabulary is at most the feature cap,
    so passing it through the driver is bounded.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    n = docs.count()
    rows = vocab.orderBy("term_index").select("term", "df").collect()
    terms = [r["term"] for r in rows]
    idf = [math.log((1.0 + n) / (1.0 + r["df"])) + 1.0 for r in rows]
    model = PipelineModel(stages=[
        CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_raw"),
        Normalizer(p=2.0, inputCol="_raw", outputCol="features"),
    ])
    return model.transform(document_term_array(docs)).select("review_id", "features")


def uniform_hash(key: Column, seed: int) -> Column:
    """A fixed pseudo-random number in [0, 1) from a key and a seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_HASH_RANGE)) / float(_HASH_RANGE)


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds split 'train'/'test' from a hash of the key: stable under any partitioning."""
    return df.withColumn("split", F.when(uniform_hash(F.col(key), seed) < test_fraction, "test")
                         .otherwise("train"))


def stratified_split(df: DataFrame, key: str, stratum: str, fractions: dict[str, float],
                     seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Exact per-stratum shares: each row's rank within its stratum by hash.

    Ranks are exact without sorting a whole stratum in one task: rows are
    counted per (stratum, hash bucket), the bucket offsets come from a
    window over that small table, and rows are ranked inside their bucket.
    """
    h = uniform_hash(F.col(key), seed)
    rows = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") * buckets).cast("int"))
    counts = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wcum = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(stratum, "_b", F.coalesce(F.sum("_n").over(wcum), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy(stratum)).alias("_m"))
    ranked = rows.join(F.broadcast(offsets), [stratum, "_b"]).withColumn(
        "_r", F.col("_off") + F.row_number().over(
            Window.partitionBy(stratum, "_b").orderBy("_h", key)) - 1)
    pos = F.col("_r") / F.col("_m")
    edge, expr = 0.0, None
    names = list(fractions)
    for name in names[:-1]:
        edge += fractions[name]
        expr = (F.when(pos < edge, name) if expr is None else expr.when(pos < edge, name))
    expr = expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])
    return ranked.withColumn("split", expr).drop("_h", "_b", "_off", "_m", "_r")


# English nouns whose singular isn't found by taking off an ending
IRREGULAR_NOUNS = {
    "men": "man", "women": "woman", "children": "child", "feet": "foot", "teeth": "tooth", "geese": "goose",
    "mice": "mouse", "oxen": "ox", "dice": "die", "knives": "knife", "wives": "wife", "lives": "life",
    "leaves": "leaf", "halves": "half", "shelves": "shelf", "loaves": "loaf", "thieves": "thief",
    "wolves": "wolf", "calves": "calf", "scarves": "scarf", "hooves": "hoof", "elves": "elf",
    "criteria": "criterion", "phenomena": "phenomenon", "analyses": "analysis", "crises": "crisis"}


def _ends_as_plural(word: Column) -> Column:
    return word.rlike("^.{3,}s$") & ~word.endswith("ss")


def noun_forms(words: DataFrame) -> DataFrame:
    """(word, noun): the singular of every distinct word that has one.

    An ending is taken off (-s, else -es, else -ies → -y) only if the shorter word is
    itself among ``words``, so that "always" stays as it is; irregular nouns come
    from a table.  Words of up to three letters and those in -ss stay too.
    """
    known = words.select("word").distinct()
    shorter = F.array(F.regexp_replace("word", "s$", ""), F.regexp_replace("word", "es$", ""),
                      F.regexp_replace("word", "ies$", "y"))
    tried = known.where(_ends_as_plural(F.col("word")) & ~F.col("word").isin(list(IRREGULAR_NOUNS))) \
        .select("word", F.posexplode(shorter).alias("nth", "noun")).where(F.length("noun") >= 2)
    regular = tried.join(known.withColumnRenamed("word", "noun"), "noun").where("noun != word") \
        .groupBy("word").agg(F.min_by("noun", "nth").alias("noun"))
    table = F.create_map(*[F.lit(w) for pair in IRREGULAR_NOUNS.items() for w in pair])
    irregular = known.where(F.col("word").isin(list(IRREGULAR_NOUNS))).select("word", table[F.col("word")].alias("noun"))
    return regular.unionByName(irregular)


def lemmatised_reviews(reviews: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(review_id, lemmatized_summary): the cleaned words of each distinct review, nouns in the singular."""
    rows = distinct_reviews(reviews)
    words = F.split(clean_text(F.col("summary"), stop_words), " ")
    singular = noun_forms(rows.select(F.explode(words).alias("word"))) \
        .select("word", F.struct("word", "noun").alias("form"))
    # Only words that may be plurals are looked up.  A review without any keeps one row, under
    # a name that is no word and differs between reviews, so that these rows spread over tasks.
    plurals = F.filter(F.array_distinct(words), lambda w: _ends_as_plural(w) | w.isin(list(IRREGULAR_NOUNS)))
    none = F.array(F.concat(F.lit(" "), F.col("review_id").cast("string")))
    found = rows.select(*reviews.columns, plurals.alias("_plurals")).select(
        *reviews.columns, F.explode(F.when(F.size("_plurals") > 0, F.col("_plurals")).otherwise(none)).alias("word"))
    per_review = found.join(singular, "word", "left").groupBy(*reviews.columns) \
        .agg(F.map_from_entries(F.collect_list("form")).alias("forms"))
    return per_review.select("review_id", "forms", words.alias("words")).select(
        "review_id", F.array_join(F.transform("words", lambda w: F.coalesce(F.col("forms")[w], w)), " ")
        .alias("lemmatized_summary"))


def distinguishing_terms(reviews: DataFrame, catalog: DataFrame, least: int = 5) -> DataFrame:
    """(category, term, negative_with, other_with, log_odds) of terms in at least ``least`` reviews of a category.

    log_odds compares how often negative and other reviews of the category hold the
    term, with half a review added to every count; above 0 the term marks complaints.
    Reviews of unknown products form a category of their own, null.
    """
    rows = distinct_reviews(reviews).select(
        "product_id", (sentiment(F.col("rate")) == "negative").alias("negative"),
        clean_text(F.col("summary")).alias("text"))
    categories = catalog.select("product_id", F.lower(F.trim("category")).alias("category")).distinct()
    # reviews and terms are counted per product before the categories are joined
    counts = [F.count_if("negative").alias("negative"), F.count_if(~F.col("negative")).alias("other")]
    sums = [F.sum("negative").alias("negative"), F.sum("other").alias("other")]
    totals = rows.groupBy("product_id").agg(*counts).join(categories, "product_id", "left") \
        .groupBy("category").agg(*sums)
    terms = document_term_array(rows, "text").select("product_id", "negative", F.explode(F.array_distinct("terms")).alias("term"))
    held = terms.groupBy("product_id", "term").agg(*counts).join(categories, "product_id", "left") \
        .groupBy("category", "term").agg(*sums).where(F.col("negative") + F.col("other") >= least)

    def odds(kind: str) -> Column:
        return F.log((F.col(f"h.{kind}") + 0.5) / (F.col(f"t.{kind}") - F.col(f"h.{kind}") + 0.5))

    return held.alias("h").join(totals.alias("t"), F.col("h.category").eqNullSafe(F.col("t.category"))).select(
        "h.category", "h.term", F.col("h.negative").alias("negative_with"), F.col("h.other").alias("other_with"),
        (odds("negative") - odds("other")).alias("log_odds"))
