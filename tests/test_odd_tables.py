"""Jobs against independent SQL on the small tables that hold nulls, repeated
rows and repeated keys."""

import os

import pytest
from harbor.plans import reviews as Rv
from harbor.plans import scoring as Sc
from harbor.plans import streams as St
from harbor.plans import warehouse as W
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job, sql", [
    (W.staging_to_core_load, W.STAGING_TO_CORE_LOAD_SQL),
    (W.staging_order_rejects, W.STAGING_ORDER_REJECTS_SQL),
    (W.key_integrity_check, W.KEY_INTEGRITY_CHECK_SQL),
    (W.sql_job_runner, W.SQL_JOB_RUNNER_SQL),
    (Rv.tfidf_features, Rv.TFIDF_FEATURES_SQL),
    (Rv.product_sentiment_summary, Rv.PRODUCT_SENTIMENT_SUMMARY_SQL),
    (Sc.request_batch_scoring, Sc.REQUEST_BATCH_SCORING_SQL),
    (Sc.scoring_rejects, Sc.SCORING_REJECTS_SQL),
    (St.request_monitoring_windows, St.REQUEST_MONITORING_WINDOWS_SQL),
])
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
