import pytest
from pyspark.ml.functions import vector_to_array
from harbor.operators import text as X
from harbor.plans import reviews as R
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (R.review_text_clean, R.REVIEW_TEXT_CLEAN_SQL),
    (R.sentiment_labels, R.SENTIMENT_LABELS_SQL),
    (R.tfidf_vocabulary, R.TFIDF_VOCABULARY_SQL),
    (R.tfidf_vocabulary_listing, R.TFIDF_VOCABULARY_LISTING_SQL),
    (R.tfidf_features, R.TFIDF_FEATURES_SQL),
    (R.tfidf_matrix_stats, R.TFIDF_MATRIX_STATS_SQL),
    (R.classification_metrics, R.CLASSIFICATION_METRICS_SQL),
    (R.product_sentiment_summary, R.PRODUCT_SENTIMENT_SUMMARY_SQL),
    (R.complaint_terms, R.COMPLAINT_TERMS_SQL),
])
def test_review_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_sentiment_rules(spark):
    rates = [5.0, 4.0, 3.5, 3.0, 1.0, None, float("nan"), 0.0]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rates)], "review_id long, rate double")
    got = [r.sentiment for r in X.sentiment_labels(df).orderBy("review_id").collect()]
    assert got == ["positive", "positive", "negative", "neutral", "negative", "negative",
                   "negative", "negative"]


def test_vectors_equal_long_form(spark, sf001):
    docs = R.review_text_clean(spark, sf001)
    vocab = R.tfidf_vocabulary(spark, sf001)
    long = {(r.review_id, r.term_index): r.weight for r in X.tfidf_long(docs, vocab).collect()}
    vec = X.tfidf_vectors(docs, vocab).select("review_id", vector_to_array("features").alias("a"))
    seen = 0
    for r in vec.collect():
        for i, w in enumerate(r.a):
            if w != 0.0:
                assert long[(r.review_id, i)] == pytest.approx(w, rel=1e-9)
                seen += 1
    assert seen == len(long)


def test_splits(spark, sf001):
    s = R.review_train_test_split(spark, sf001)
    n, test = s.count(), s.where("split = 'test'").count()
    assert abs(test / n - 0.2) <= 3 * (0.16 / n) ** 0.5
    again = {r.review_id: r.split for r in s.repartition(3).collect()}
    assert again == {r.review_id: r.split for r in R.review_train_test_split(spark, sf001).collect()}
    three = R.review_three_way_split(spark, sf001)
    for c in three.groupBy("sentiment_label").pivot("split").count().collect():
        m = (c["train"] or 0) + (c["val"] or 0) + (c["test"] or 0)
        for name, target in (("train", 0.6), ("val", 0.2), ("test", 0.2)):
            assert abs((c[name] or 0) / m - target) <= 1 / m + 0.01


def test_nouns_in_the_singular(spark):
    rows = [(1, "Great movies always, all sizes!"), (1, "one movie"), (2, "Children love this size"), (3, None),
            (4, "glass boxes and a box; batteries"), (5, "battery gas ga news"), (6, "the"), (6, "the")]
    df = spark.createDataFrame(rows, "review_id long, summary string")
    got = sorted(tuple(r) for r in X.lemmatised_reviews(df).collect())
    assert got == [(1, "great movie always size"), (1, "one movie"), (2, "child love size"), (3, ""),
                   (4, "glass box box battery"), (5, "battery gas ga news"), (6, "")]
