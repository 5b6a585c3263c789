"""Streaming jobs: whole-table results, many micro-batches, restarts and replays."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harbor.operators import scoring as S
from harbor.operators.orders import CORE_TABLE_COLUMNS, CoreOrderStore
from harbor.plans import scoring as SP
from harbor.plans import streams as P
from harbor.plans import warehouse as W
from harbor.sources.tables import read_table, read_table_stream
from harbor.streaming import gmv as G
from harbor.streaming.monitoring import RequestMonitor, monitoring_counts
from harbor.streaming.orders import CoreOrderStream
from tests.oracle import assert_matches_sql, normalise, spark_rows


@pytest.mark.parametrize("job, sql", [
    (P.core_orders_stream_upsert, W.CORE_ORDERS_UPSERT_SQL),
    (P.city_gmv_stream_totals, P.CITY_GMV_STREAM_TOTALS_SQL),
    (P.request_stream_scoring, SP.REQUEST_BATCH_SCORING_SQL),
    (P.request_stream_rejects, SP.SCORING_REJECTS_SQL),
    (P.request_monitoring_windows, P.REQUEST_MONITORING_WINDOWS_SQL),
])
def test_stream_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def _same_rows(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b.select(*a.columns)))


def _chunked_copy(src_dir, dest_dir, name, bounds, sort_by=None, shuffle_seed=None):
    """Write table ``name`` as a folder of part files cut at row positions ``bounds``.

    Files get increasing modification times so the file stream reads them
    in order.  Returns the sorted (or shuffled) full table.
    """
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    if shuffle_seed is not None:
        import numpy as np
        table = table.take(np.random.default_rng(shuffle_seed).permutation(table.num_rows))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    cuts = [0, *bounds, table.num_rows]
    paths = []
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _stamp(paths, start=1_700_000_000):
    for i, p in enumerate(paths):
        os.utime(p, (start + i, start + i))


def _hold(paths, data):
    """Move files out of the table folder until ``_release``."""
    hold = os.path.join(data, "hold")
    os.makedirs(hold, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(hold, os.path.basename(p)))


def _release(paths, data):
    for p in paths:
        os.rename(os.path.join(data, "hold", os.path.basename(p)), p)


def _link(src_dir, dest_dir, name):
    os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dest_dir, f"{name}.parquet"))


@pytest.fixture()
def fresh_workspace(spark):
    """A workspace folder of its own, so stream checkpoints start empty."""
    old = spark.conf.get("harbor.workspace.dir")
    spark.conf.set("harbor.workspace.dir", tempfile.mkdtemp(prefix="harbor-ws-"))
    yield
    spark.conf.set("harbor.workspace.dir", old)


def test_core_orders_stream_many_batches_and_restart(spark, sf0001, fresh_workspace):
    data = tempfile.mkdtemp(prefix="harbor-stream-")
    n = pq.read_metadata(os.path.join(sf0001, "staging_orders.parquet")).num_rows
    cuts = [n // 7, n // 3, n // 2, (2 * n) // 3, (5 * n) // 6]
    paths = _chunked_copy(sf0001, data, "staging_orders", cuts, sort_by="ingested_at")
    _stamp(paths)
    _hold(paths[3:], data)
    # the first run sees only part of the table and leaves its newest batch open
    folder = os.path.join(data, "state")
    job = CoreOrderStream(spark, CoreOrderStore(spark, folder + "/store"), folder)
    job.run(read_table_stream(spark, data, "staging_orders", max_files_per_trigger=1))
    assert job._open_rows().count() > 0
    _release(paths[3:], data)
    _stamp(paths)
    job.run(read_table_stream(spark, data, "staging_orders", max_files_per_trigger=1))
    want = W.core_orders_upsert(spark, data)
    _same_rows(job.current().select(*CORE_TABLE_COLUMNS), want)
    # rerunning with nothing new changes nothing
    job.run(read_table_stream(spark, data, "staging_orders", max_files_per_trigger=1))
    _same_rows(job.current().select(*CORE_TABLE_COLUMNS), want)
    assert spark.read.parquet(folder + "/late").count() == 0


def test_core_orders_stream_replayed_epoch_applies_once(spark, sf0001):
    staged = read_table(spark, sf0001, "staging_orders")
    batches = sorted(r[0] for r in staged.select("ingested_at").distinct().collect())
    cut = batches[len(batches) // 2]
    folder = tempfile.mkdtemp(prefix="harbor-replay-")
    job = CoreOrderStream(spark, CoreOrderStore(spark, folder + "/store"), folder)
    first = staged.where(F.col("ingested_at") <= cut)
    job.handle(first, 0)
    job.handle(first, 0)  # Spark hands a failed epoch over again
    job.handle(staged.where(F.col("ingested_at") > cut), 1)
    job.flush()
    _same_rows(job.store.current().select(*CORE_TABLE_COLUMNS), W.core_orders_upsert(spark, sf0001))


def test_core_orders_stream_fails_on_conflicting_rows(spark, data_root, fresh_workspace):
    # the odd tables hold order_ids repeated with different values inside one batch
    with pytest.raises(Exception, match="order_id repeated"):
        P.core_orders_stream_upsert(spark, os.path.join(data_root, "odd"))


def test_gmv_stream_any_order_with_restart(spark, data_root, fresh_workspace):
    odd = os.path.join(data_root, "odd")
    data = tempfile.mkdtemp(prefix="harbor-gmv-")
    n = pq.read_metadata(os.path.join(odd, "merchant_daily.parquet")).num_rows
    paths = _chunked_copy(odd, data, "merchant_daily", [n // 4, n // 2, (3 * n) // 4], shuffle_seed=7)
    _stamp(paths)
    _hold(paths[2:], data)
    P.city_gmv_stream_totals(spark, data, max_files_per_trigger=1)
    _release(paths[2:], data)
    _stamp(paths)
    got = P.city_gmv_stream_totals(spark, data, max_files_per_trigger=1)
    raw = read_table(spark, data, "merchant_daily")
    _same_rows(got, G.city_day_totals(G.latest_per_merchant_day(G.prepare_reports(raw))))


def test_gmv_late_correction_replaces_total(spark):
    t = dt.datetime(2024, 3, 1, 12)
    d = dt.date(2024, 3, 1)
    schema = "merchant_id long, city string, ds date, gmv double, order_count int, reported_at timestamp"

    def rows(*r):
        return spark.createDataFrame(list(r), schema)

    job = G.CityGmvStream(spark, tempfile.mkdtemp(prefix="harbor-gmvc-"))
    job.handle(rows((1, " Alpha", d, 10.0, 1, t), (2, "alpha ", d, float("nan"), 1, t)), 0)
    job.handle(rows((1, "ALPHA", d, 4.0, 1, t + dt.timedelta(days=2)),
                    (3, None, d, 99.0, 1, t)), 1)
    job.handle(rows((1, "alpha", d, 50.0, 1, t + dt.timedelta(days=1))), 2)  # older than the fix
    got = job.totals().collect()
    assert [(r.city, r.ds, r.gmv, r.merchants) for r in got] == [("alpha", d, 4.0, 2)]


def test_request_streams_many_batches_and_restart(spark, data_root, fresh_workspace):
    odd = os.path.join(data_root, "odd")
    data = tempfile.mkdtemp(prefix="harbor-req-")
    _link(odd, data, "city_models")
    n = pq.read_metadata(os.path.join(odd, "gmv_requests.parquet")).num_rows
    paths = _chunked_copy(odd, data, "gmv_requests", [n // 5, n // 2, (4 * n) // 5],
                          sort_by="received_at")
    _stamp(paths)
    _hold(paths[-1:], data)
    P.request_stream_scoring(spark, data, max_files_per_trigger=1)
    _release(paths[-1:], data)
    _stamp(paths)
    scored = P.request_stream_scoring(spark, data, max_files_per_trigger=1)
    rejected = P.request_stream_rejects(spark, data, max_files_per_trigger=1)
    raw = read_table(spark, data, "gmv_requests")
    models = read_table(spark, data, "city_models")
    want_scored, want_rejected = S.score_requests(raw, models)
    _same_rows(scored, want_scored)
    _same_rows(rejected, want_rejected)
    assert scored.groupBy("request_id").count().where("count > 1").count() == 0

    windows = P.request_monitoring_windows(spark, data, max_files_per_trigger=1)
    _same_rows(windows, monitoring_counts(raw, models))
    assert windows.agg(F.sum("requests")).first()[0] == n


def test_monitoring_buckets_and_unknown_city(spark):
    t = dt.datetime(2024, 9, 1, 10, 30)
    models = spark.createDataFrame(
        [("alpha", "v1", 1.0, {"x": 1.0}, None, t)],
        "city string, model_version string, intercept double, coefficients map<string,double>, "
        "seasonal_weight double, registered_at timestamp")
    s = dt.timedelta(seconds=1)
    # made-up requests: latencies on bucket edges, a null city, a negative latency
    reqs = spark.createDataFrame(
        [(1, t, t + s, "Alpha"), (2, t, t + 5 * s, "alpha"), (3, t, t + 60 * s, " ALPHA "),
         (4, t, t + 61 * s, None), (5, t + 9 * s, t, "beta"),
         (6, t, t + dt.timedelta(minutes=40), "alpha")],
        "request_id long, ts timestamp, received_at timestamp, city string")
    got = {(r.window_start.hour, r.city): tuple(r)[2:] for r in monitoring_counts(reqs, models).collect()}
    assert got == {(10, "alpha"): (3, 3, 1, 1, 1, 0), (10, "unknown"): (1, 0, 0, 0, 0, 1),
                   (10, "beta"): (1, 0, 1, 0, 0, 0), (11, "alpha"): (1, 1, 0, 0, 0, 1)}


def _models(spark, t):
    return spark.createDataFrame(
        [("alpha", "v1", 1.0, {"x": 1.0}, None, t)],
        "city string, model_version string, intercept double, coefficients map<string,double>, "
        "seasonal_weight double, registered_at timestamp")


def test_retries_count_by_the_first_rows_decision(spark):
    t = dt.datetime(2024, 9, 1, 10, 0)
    m = dt.timedelta(minutes=1)
    # made-up requests: 1 starts in a city with a model and retries elsewhere,
    # 2 does the opposite; 3 arrives hours later, so the 10:00 window is written
    rows = [(1, t, t, "alpha"), (1, t, t + m, "beta"), (2, t, t, "beta"), (2, t, t + 2 * m, "Alpha"),
            (3, t + 180 * m, t + 180 * m, "alpha")]
    schema = "request_id long, ts timestamp, received_at timestamp, city string"
    want = {("alpha", 2, 1), ("beta", 2, 1)}
    batch = monitoring_counts(spark.createDataFrame(rows, schema), _models(spark, t))
    assert {(r.city, r.requests, r.predictions) for r in batch.where("hour(window_start) = 10").collect()} == want

    job = RequestMonitor(spark, _models(spark, t), tempfile.mkdtemp(prefix="harbor-mon-"))
    # the rows that decide come last, when the window has been written without them
    for epoch, i in enumerate((4, 1, 3)):
        job.handle(spark.createDataFrame([rows[i]], schema), epoch)
    written = {(r.city, r.requests, r.predictions) for r in job.windows().collect()}
    assert written == {("beta", 1, 0), ("alpha", 1, 1)}
    for epoch, i in ((3, 0), (4, 2), (4, 2)):  # the last one is handed over twice
        job.handle(spark.createDataFrame([rows[i]], schema), epoch)
    assert {(r.city, r.requests, r.predictions) for r in job.windows().collect()} == want
    assert [(r.city, r.requests, r.predictions) for r in job.open_windows().collect()] == [("alpha", 1, 1)]


def test_monitoring_with_newest_files_first(spark, data_root, fresh_workspace):
    odd = os.path.join(data_root, "odd")
    data = tempfile.mkdtemp(prefix="harbor-late-")
    _link(odd, data, "city_models")
    n = pq.read_metadata(os.path.join(odd, "gmv_requests.parquet")).num_rows
    paths = _chunked_copy(odd, data, "gmv_requests", [n // 5, n // 2, (4 * n) // 5], sort_by="received_at")
    _stamp(paths[::-1])
    windows = P.request_monitoring_windows(spark, data, max_files_per_trigger=1)
    _same_rows(windows, monitoring_counts(read_table(spark, data, "gmv_requests"), read_table(spark, data, "city_models")))
