"""Review jobs: text cleaning, sentiment labels, TF-IDF, splits and classifiers.

The chain is clean → label → vocabulary → TF-IDF → split → tune.  The
vocabulary is fitted on all cleaned reviews, as the source analysis does;
models are trained on 0-based class numbers (sentiment_label − 1).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbor.operators import classify as K
from harbor.operators import text as X
from harbor.operators.linear import class_shares, sparse_rows
from harbor.functions.text import tokens, without_stop_words
from harbor.published import job_table
from harbor.session import run_dir
from harbor.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens without punctuation or stop words, per review."""
    return X.clean_reviews(_reviews(spark, data_dir))


def review_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned review words with nouns in the singular."""
    return X.lemmatised_reviews(_reviews(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs that set negative reviews apart from the others in each product category."""
    return X.distinguishing_terms(_reviews(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """positive / neutral / negative and class 1 / 2 / 3 from the rating."""
    return X.sentiment_labels(_reviews(spark, data_dir))


def _clean_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text_clean(spark, data_dir)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram vocabulary within the document-frequency bounds, ≤ 1000 terms."""
    return job_table(spark, data_dir, "tfidf_vocabulary", ["reviews"],
                     lambda: X.vocabulary(_clean_docs(spark, data_dir)))


def _vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_vocabulary(spark, data_dir)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, unit-length TF-IDF weights per review and term.

    Also stores one sparse vector per review for training.
    """
    docs = _clean_docs(spark, data_dir)
    vocab = _vocab(spark, data_dir)
    _vectors(spark, data_dir)
    return X.tfidf_long(docs, vocab)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_table(spark, data_dir, "tfidf_vectors", ["reviews"],
                     lambda: X.tfidf_vectors(_clean_docs(spark, data_dir), _vocab(spark, data_dir)))


def tfidf_vocabulary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 vocabulary terms in index order."""
    return _vocab(spark, data_dir).where("term_index < 20").orderBy("term_index") \
        .select("term_index", "term")


def tfidf_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and sparsity of the review TF-IDF matrix (three counts)."""
    docs = _clean_docs(spark, data_dir)
    vocab = _vocab(spark, data_dir)
    n_docs, n_feat = docs.count(), vocab.count()
    nnz = X.tfidf_long(docs, vocab).count()
    cells = n_docs * n_feat
    sparsity = (1.0 - nnz / cells) * 100.0 if cells else None
    return spark.createDataFrame(
        [(n_docs, n_feat, nnz, sparsity)],
        "n_documents bigint, n_features bigint, nonzeros bigint, sparsity_pct double")


def review_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 80/20 split by a hash of review_id with seed 42."""
    ids = X.distinct_reviews(_reviews(spark, data_dir)).select("review_id").distinct()
    return X.random_split(ids, "review_id", 0.2, 42)


def review_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 0.6 / 0.2 / 0.2 split per sentiment class, seed 42."""
    labels = sentiment_labels(spark, data_dir).select("review_id", "sentiment_label")
    return X.stratified_split(labels, "review_id", "sentiment_label",
                              {"train": 0.6, "val": 0.2, "test": 0.2}, 42) \
        .select("review_id", "sentiment_label", "split")


# -- classifiers ----------------------------------------------------------

STAND_IN_POSITIVE = ("great", "love", "excellent", "perfect")
STAND_IN_NEGATIVE = ("broken", "terrible", "awful", "refund")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted metrics of a keyword stand-in prediction against rating labels.

    Prediction: 1 if a positive keyword occurs, else 3 if a negative one
    occurs, else 2.
    """
    toks = without_stop_words(tokens(F.col("summary")))
    def has(words):
        return F.exists(toks, lambda t: t.isin(list(words)))

    pred = F.when(has(STAND_IN_POSITIVE), 1).when(has(STAND_IN_NEGATIVE), 3).otherwise(2)
    pairs = X.distinct_reviews(_reviews(spark, data_dir)).select(
        X.sentiment_class(X.sentiment(F.col("rate"))).alias("label"), pred.alias("prediction"))
    return K.weighted_metrics(pairs)


def _training_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors = _vectors(spark, data_dir)
    labels = sentiment_labels(spark, data_dir).select(
        "review_id", (F.col("sentiment_label") - 1).cast("double").alias("label"))
    split = review_train_test_split(spark, data_dir)
    data = vectors.join(labels, "review_id").join(split, "review_id")
    path2 = run_dir(spark, "review_training_set")
    data.write.mode("overwrite").parquet(path2)
    data = spark.read.parquet(path2)
    return data.where("split = 'train'").drop("split"), data.where("split = 'test'").drop("split")


CLASSIFIERS = {"logistic_regression": K.logistic_regression_cv, "naive_bayes": K.naive_bayes_cv,
               "linear_svm": K.linear_svm_cv}


def _tuned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The tuned classifier of this name: its setting, scores and weights, kept while the reviews stay the same."""
    def fit() -> DataFrame:
        r = CLASSIFIERS[name](*_training_sets(spark, data_dir))
        return spark.createDataFrame(
            [(r.best.get("C"), r.best.get("penalty"), r.best.get("alpha"), r.cv_f1, r.test_accuracy, r.test_f1,
              r.weights.tolist())],
            "best_c double, best_penalty string, best_alpha double, cv_f1 double, test_accuracy double, "
            "test_f1 double, weights array<array<double>>")

    return job_table(spark, data_dir, f"classifier_{name}", ["reviews"], fit)


def logistic_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune C × penalty by 5-fold CV on weighted F1, refit, test; the model is kept."""
    return _tuned(spark, data_dir, "logistic_regression") \
        .select("best_c", "best_penalty", "cv_f1", "test_accuracy", "test_f1")


def naive_bayes_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the smoothing α by 5-fold CV on weighted F1, refit, test; the model is kept."""
    return _tuned(spark, data_dir, "naive_bayes").select("best_alpha", "cv_f1", "test_accuracy", "test_f1")


def linear_svm_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune C × penalty of squared hinge loss by 5-fold CV, refit, test; the model is kept."""
    return _tuned(spark, data_dir, "linear_svm") \
        .select("best_c", "best_penalty", "cv_f1", "test_accuracy", "test_f1")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tuned classifiers side by side, ranked by test F1."""
    def short(number: str) -> Column:
        return F.regexp_replace(F.col(number).cast("string"), r"\.0$", "")

    params = F.coalesce(F.concat(F.lit("alpha="), short("best_alpha")),
                        F.concat(F.lit("C="), short("best_c"), F.lit(", penalty="), "best_penalty"))
    rows = reduce(DataFrame.unionByName, [
        _tuned(spark, data_dir, name).withColumn("model", F.lit(name)) for name in CLASSIFIERS])
    # three rows reach this window
    rank = F.row_number().over(Window.orderBy(F.desc("test_f1"), "model"))
    return rows.select("model", params.alias("params"), "cv_f1", "test_accuracy", "test_f1", rank.alias("rank"))


def review_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every review, the three most likely classes by the classifier of highest test F1.

    Scores add up to 1.  Those of a support-vector classifier are scaled margins,
    not calibrated probabilities.
    """
    best = classifier_comparison(spark, data_dir).where("rank = 1").first()["model"]
    weights = np.array(_tuned(spark, data_dir, best).first()["weights"])
    rows = sparse_rows(_vectors(spark, data_dir), weights.shape[1] - 1)
    return K.top_classes(class_shares(rows, weights, "review_id"))


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review counts by sentiment, mean valid rating and category."""
    reviews = X.distinct_reviews(_reviews(spark, data_dir))
    s = X.sentiment(F.col("rate"))
    valid = F.col("rate").between(1, 5) & ~F.isnan("rate")
    per = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == "positive").alias("positive"),
        F.count_if(s == "neutral").alias("neutral"),
        F.count_if(s == "negative").alias("negative"),
        F.avg(F.when(valid, F.col("rate"))).alias("mean_rate"))
    cat = read_table(spark, data_dir, "product_catalog").select(
        "product_id", F.lower(F.trim("category")).alias("category"))
    return per.join(cat, "product_id", "left").select(
        "product_id", "category", "reviews", "positive", "neutral", "negative", "mean_rate")


# Reference SQL (DuckDB).  Token rule: maximal runs of letters and digits.

def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _stop_list_sql() -> str:
    from harbor.functions.text import ENGLISH_STOP_WORDS
    return _sql_list(ENGLISH_STOP_WORDS)


REVIEW_TEXT_CLEAN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
t AS (SELECT review_id, regexp_extract_all(lower(COALESCE(summary, '')), '[\\pL\\pN]+') AS toks FROM r)
SELECT review_id,
       array_to_string(list_filter(toks, lambda x: NOT list_contains({_stop_list_sql()}, x)), ' ')
         AS processed_summary
FROM t
"""

_SENTIMENT_SQL = """CASE WHEN rate IS NOT NULL AND NOT isnan(rate) AND rate >= 4 THEN 'positive'
            WHEN rate IS NOT NULL AND NOT isnan(rate) AND rate = 3 THEN 'neutral'
            ELSE 'negative' END"""

SENTIMENT_LABELS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT review_id, rate, {_SENTIMENT_SQL} AS sentiment FROM r)
SELECT review_id, rate, sentiment,
       CAST(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 2 ELSE 3 END AS INTEGER)
         AS sentiment_label
FROM s
"""

_TERMS_SQL = f"""
docs AS ({REVIEW_TEXT_CLEAN_SQL}),
tok AS (SELECT review_id,
               list_filter(string_split(processed_summary, ' '), lambda x: length(x) >= 2) AS t
        FROM docs),
occ AS (
  SELECT review_id, unnest(t) AS term FROM tok
  UNION ALL
  SELECT review_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM tok),
tf AS (SELECT review_id, term, count(*) AS tf FROM occ GROUP BY ALL),
stats AS (SELECT term, count(*) AS df, sum(tf) AS total_count FROM tf GROUP BY term),
top AS (
  SELECT * FROM stats
  WHERE df >= 5 AND df <= 0.95 * (SELECT count(*) FROM docs)
  ORDER BY total_count DESC, term LIMIT 1000),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
         CAST(df AS BIGINT) AS df, CAST(total_count AS BIGINT) AS total_count FROM top)"""

TFIDF_VOCABULARY_SQL = f"""
WITH {_TERMS_SQL}
SELECT * FROM vocab
"""

TFIDF_VOCABULARY_LISTING_SQL = f"""
WITH {_TERMS_SQL}
SELECT term_index, term FROM vocab WHERE term_index < 20 ORDER BY term_index
"""

TFIDF_FEATURES_SQL = f"""
WITH {_TERMS_SQL},
raw AS (
  SELECT tf.review_id, tf.term, v.term_index,
         tf.tf * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + v.df)) + 1.0) AS raw
  FROM tf JOIN vocab v ON tf.term = v.term)
SELECT review_id, term, term_index,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM raw
"""

TFIDF_MATRIX_STATS_SQL = f"""
WITH {_TERMS_SQL},
nz AS (SELECT count(*) AS c FROM tf JOIN vocab v ON tf.term = v.term)
SELECT (SELECT count(*) FROM docs)::BIGINT AS n_documents, (SELECT count(*) FROM vocab)::BIGINT AS n_features,
       (SELECT c FROM nz)::BIGINT AS nonzeros,
       (1.0 - (SELECT c FROM nz) / ((SELECT count(*) FROM docs) * (SELECT count(*) FROM vocab))) * 100.0
         AS sparsity_pct
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH labels AS ({SENTIMENT_LABELS_SQL}),
clean AS ({REVIEW_TEXT_CLEAN_SQL}),
p AS (
  SELECT l.sentiment_label AS t,
         CASE WHEN list_has_any(string_split(c.processed_summary, ' '), {_sql_list(STAND_IN_POSITIVE)}) THEN 1
              WHEN list_has_any(string_split(c.processed_summary, ' '), {_sql_list(STAND_IN_NEGATIVE)}) THEN 3
              ELSE 2 END AS p
  FROM labels l JOIN clean c USING (review_id)),
classes AS (SELECT t AS c FROM p UNION SELECT p FROM p),
per AS (
  SELECT c, (SELECT count(*) FROM p WHERE t = c) AS n_true, (SELECT count(*) FROM p WHERE p.p = c) AS n_pred,
         (SELECT count(*) FROM p WHERE t = c AND p.p = c) AS n_ok FROM classes),
m AS (
  SELECT n_true, n_ok,
         CASE WHEN n_pred > 0 THEN n_ok / n_pred ELSE 0 END AS pr,
         CASE WHEN n_true > 0 THEN n_ok / n_true ELSE 0 END AS rc FROM per)
SELECT sum(n_true)::BIGINT AS n, sum(n_ok) / sum(n_true) AS accuracy,
       sum(pr * n_true) / sum(n_true) AS precision_weighted,
       sum(rc * n_true) / sum(n_true) AS recall_weighted,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * n_true) / sum(n_true) AS f1_weighted
FROM m
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT product_id, rate, {_SENTIMENT_SQL} AS sentiment FROM r)
SELECT s.product_id, lower(trim(c.category)) AS category, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       avg(rate) FILTER (WHERE rate BETWEEN 1 AND 5 AND NOT isnan(rate)) AS mean_rate
FROM s LEFT JOIN product_catalog c ON s.product_id = c.product_id
GROUP BY s.product_id, c.category
"""

COMPLAINT_TERMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM reviews)),
c AS (SELECT DISTINCT product_id, lower(trim(category)) AS category FROM product_catalog),
s AS (SELECT n, c.category, {_SENTIMENT_SQL} = 'negative' AS negative,
             list_filter(regexp_extract_all(lower(COALESCE(summary, '')), '[\\pL\\pN]+'),
                         lambda x: length(x) >= 2 AND NOT list_contains({_stop_list_sql()}, x)) AS t
      FROM r LEFT JOIN c USING (product_id)),
occ AS (SELECT n, unnest(t) AS term FROM s
        UNION
        SELECT n, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM s),
totals AS (SELECT category, count(*) FILTER (WHERE negative) AS nt, count(*) FILTER (WHERE NOT negative) AS mt
           FROM s GROUP BY category),
held AS (SELECT category, term, count(*) FILTER (WHERE negative) AS nw, count(*) FILTER (WHERE NOT negative) AS mw
         FROM occ JOIN s USING (n) GROUP BY category, term HAVING count(*) >= 5)
SELECT h.category, term, nw AS negative_with, mw AS other_with,
       ln((nw + 0.5) / (nt - nw + 0.5)) - ln((mw + 0.5) / (mt - mw + 0.5)) AS log_odds
FROM held h JOIN totals t ON h.category IS NOT DISTINCT FROM t.category
"""
