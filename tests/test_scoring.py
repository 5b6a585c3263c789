import datetime as dt

import pytest

from harbor.operators import runs as R
from harbor.operators import scoring as S
from harbor.plans import scoring as P
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (P.current_city_models, P.CURRENT_CITY_MODELS_SQL),
    (P.request_batch_scoring, P.REQUEST_BATCH_SCORING_SQL),
    (P.scoring_rejects, P.SCORING_REJECTS_SQL),
    (P.served_forecast_accuracy, P.SERVED_FORECAST_ACCURACY_SQL),
    (P.best_epoch_per_run, P.BEST_EPOCH_PER_RUN_SQL),
    (P.run_metric_pivot, P.RUN_METRIC_PIVOT_SQL),
])
def test_scoring_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_scored_plus_rejected_is_all_requests(spark, sf001):
    scored = P.request_batch_scoring(spark, sf001)
    rejected = P.scoring_rejects(spark, sf001)
    ids = spark.read.parquet(f"{sf001}/gmv_requests.parquet").select("request_id").distinct()
    assert scored.count() + rejected.count() == ids.count()


def test_prediction_rules(spark):
    t = dt.datetime(2024, 9, 1)
    models = spark.createDataFrame(
        [("alpha", "v1", 1.0, {"x": 2.0, "y": 3.0}, 0.5, t),
         ("alpha", "v2", 10.0, {"x": 1.0}, None, t + dt.timedelta(days=1))],
        "city string, model_version string, intercept double, coefficients map<string,double>, "
        "seasonal_weight double, registered_at timestamp")
    # made-up requests: retry, unknown key, null value, blank and unknown city
    reqs = spark.createDataFrame(
        [(1, t, t, " Alpha ", {"x": 4.0, "z": 9.0}), (1, t, t + dt.timedelta(hours=1), "alpha", {"x": 0.0}),
         (2, t, t, "ALPHA", {"x": None}), (3, t, t, "   ", {}), (4, t, t, "beta", {})],
        "request_id long, ts timestamp, received_at timestamp, city string, features map<string,double>")
    scored, rejected = S.score_requests(reqs, models)
    got = {r.request_id: r for r in scored.collect()}
    assert got[1].predicted_gmv == 14.0 and got[1].model_version == "v2"
    assert got[1].confidence_interval.lower == pytest.approx(13.3)
    assert got[2].predicted_gmv == 10.0
    assert {r.request_id: r.reason for r in rejected.collect()} == {3: "missing city", 4: "model not found"}
    cur = S.current_models(models).first()
    assert cur.model_version == "v2" and cur.blend_ok is False


def test_best_epoch_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("r", "e", i, "val_loss", v, t) for i, v in enumerate([3.0, 2.0, 2.0, 5.0])]
    rows += [("r", "e", 4, "val_loss", float("nan"), t), ("q", "e", 0, "val_loss", None, t)]
    df = spark.createDataFrame(rows, "run_id string, experiment string, epoch int, metric string, "
                                     "value double, logged_at timestamp")
    got = R.best_epochs(df).collect()
    assert len(got) == 1 and got[0].best_epoch == 1 and got[0].epochs == 4


def test_row_that_decides_a_request(spark):
    t0, t1 = dt.datetime(2024, 8, 1, 8), dt.datetime(2024, 8, 1, 9)
    models = spark.createDataFrame([("oslo", "v1", 1.0, {"x": 1.0}, None, t0)],
                                   "city string, model_version string, intercept double, "
                                   "coefficients map<string,double>, seasonal_weight double, registered_at timestamp")
    # made-up requests: a copy without a city at the same time, a later retry, and
    # copies that differ in their features only
    rows = [(1, t0, t0, None, {}), (1, t0, t0, "Oslo", {}), (1, t0, t1, "Bergen", {}),
            (2, None, t0, "Oslo", {}), (2, t0, None, "Bergen", {}),
            (3, t0, t0, "Oslo", {"x": float("nan")}), (3, t0, t0, "Oslo", {"x": 5.0}), (3, t0, t0, "Oslo", {"x": 2.0}),
            (3, t0, t0, "Oslo", {"x": 7.0})]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "request_id bigint, ts timestamp, received_at timestamp, "
                                          "city string, features map<string,double>").coalesce(1)
        got = {r.request_id: (r.city, r.predicted_gmv) for r in S.decided_requests(df, models).collect()}
        assert got == {1: ("Oslo", 1.0), 2: ("Oslo", 1.0), 3: ("Oslo", 3.0)}


def test_early_stopping_replay(spark):
    nan = float("nan")
    # made-up losses: one run improves too little, one late, one is never a number
    runs = {"late": [1.0, 0.5] + [0.4995] * 10 + [0.1, 0.2], "short": [3.0, nan, 2.0, None], "none": [nan] * 11,
            "steady": [1 / (i + 1) for i in range(30)]}
    rows = [(run, i + 1, loss) for run, losses in runs.items() for i, loss in enumerate(losses)]
    df = spark.createDataFrame(rows[::-1], "run_id string, epoch int, val_loss double")
    got = {r.run_id: tuple(r)[1:] for r in R.replay_early_stopping(df).collect()}
    assert got["late"] == (14, 12, 2, 0.4995, pytest.approx(0.3995))
    assert got["short"] == (3, None, 0, 2.0, 0.0)
    assert got["none"] == (11, 10, 1, None, None)
    assert got["steady"][1:3] == (None, 0)
