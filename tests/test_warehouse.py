from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from harbor.operators.orders import (_ROWS_SCHEMA, CoreOrderStore, DuplicateOrderError,
                                     clean_staged_orders, fold_committed_rows, staging_rejects)
from harbor.plans import warehouse as W
from harbor.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql
from tests.plans import shuffle_keys


@pytest.mark.parametrize("job, sql", [
    (W.staging_to_core_load, W.STAGING_TO_CORE_LOAD_SQL),
    (W.staging_order_rejects, W.STAGING_ORDER_REJECTS_SQL),
    (W.core_orders_upsert, W.CORE_ORDERS_UPSERT_SQL),
    (W.customer_rollup, W.CUSTOMER_ROLLUP_SQL),
    (W.cohort_retention, W.COHORT_RETENTION_SQL),
    (W.key_integrity_check, W.KEY_INTEGRITY_CHECK_SQL),
])
def test_warehouse_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)



def _staged(spark, rows):
    import datetime as dt
    base = dict(order_id=None, customer_id=None, order_date=None, order_status=None,
                total_amount=None, payment_method=None, shipping_address=None, city=None,
                province=None, postal_code=None, created_at=dt.datetime(2024, 1, 1),
                updated_at=None, ingested_at=dt.datetime(2024, 1, 2))
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], SCHEMAS["staging_orders"])


def test_first_order_ties_and_copies(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    df = _staged(spark, [
        dict(order_id="a", customer_id="c1 ", order_date=t0),
        dict(order_id="b", customer_id="c1 ", order_date=t0),   # tie at the first time
        dict(order_id="c", customer_id="c2", order_date=t0),
        dict(order_id="c", customer_id="c2", order_date=t0),    # exact copy of a first order
        dict(order_id="d", customer_id="c3", order_date=t0),
        dict(order_id="e", customer_id="c3", order_date=t1),
        dict(order_id=" f\t", customer_id=" c4", order_date=t1, order_status=" shipped "),
        dict(order_id=None, customer_id="c5", order_date=t1),
    ])
    out = {r.order_id: r for r in clean_staged_orders(df, load_time=F.current_timestamp()).collect()}
    assert not out["a"].is_first_order and not out["b"].is_first_order
    assert not out["c"].is_first_order
    assert out["d"].is_first_order and not out["e"].is_first_order
    assert out["f\t"].is_first_order and out["f\t"].order_status == "SHIPPED"
    assert out["f\t"].customer_id == "c4"
    assert float(out["d"].total_amount) == 0.0
    assert len(out) == 6
    assert [r.reject_reason for r in staging_rejects(df).collect()] == ["missing order_id"]


def test_copies_of_staged_rows_meet_without_another_shuffle(spark):
    cleaned = clean_staged_orders(_staged(spark, [dict(order_id="a")]), load_time=F.current_timestamp())
    assert not any("shipping_address" in keys for keys in shuffle_keys(cleaned))


def test_upsert_store_rules(spark, tmp_path):
    import datetime as dt
    d1, d2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    t = dt.datetime(2024, 1, 1, 9)
    batch1 = _staged(spark, [
        dict(order_id="o1", customer_id="c", order_date=t, order_status="new", total_amount=Decimal("5"),
             city="x", ingested_at=d1),
        dict(order_id="o2", customer_id="c", order_date=t, order_status="new", ingested_at=d1),
    ])
    batch2 = _staged(spark, [
        dict(order_id="o1", customer_id="c9", order_date=t, order_status=None, total_amount=Decimal("7"),
             city="y", ingested_at=d2),
        dict(order_id="o3", customer_id="c", order_date=t + dt.timedelta(hours=1),
             order_status="new", ingested_at=d2),
    ])
    store = CoreOrderStore(spark, str(tmp_path / "core"))
    assert store.apply(batch1) == 1
    assert store.apply(batch1.unionByName(batch2)) == 1
    before = sorted(map(tuple, store.current().collect()))
    assert store.apply(batch1.unionByName(batch2)) == 0      # rerun changes nothing
    assert sorted(map(tuple, store.current().collect())) == before
    rows = {r.order_id: r for r in store.current().collect()}
    assert rows["o1"].order_status is None                   # null status overwrites
    assert float(rows["o1"].total_amount) == 7.0
    assert rows["o1"].city == "x" and rows["o1"].customer_id == "c"   # other columns stay
    assert rows["o1"].dw_updated_at == d2 and rows["o1"].dw_created_at == d1
    assert rows["o3"].dw_updated_at is None and rows["o2"].dw_updated_at is None
    # the first-order flag looks only at the order's own batch: o3 is the
    # customer's only order in batch 2 although batch 1 held earlier ones
    assert rows["o3"].is_first_order
    assert not rows["o1"].is_first_order and not rows["o2"].is_first_order


def test_compacted_store_equals_full_history(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 9)
    d1, d2, d3, d4 = (dt.datetime(2024, 1, d) for d in (2, 3, 4, 5))

    def batch(day, rows):
        return _staged(spark, [dict(customer_id="c", order_date=t, ingested_at=day, **r) for r in rows])

    # commits in this order; the third holds a batch older than the second
    commits = [
        batch(d1, [dict(order_id="o1", order_status="new", total_amount=Decimal("5"), city="x"),
                   dict(order_id="o2", order_status="new")]),
        batch(d3, [dict(order_id="o1", order_status="paid", total_amount=Decimal("6"), city="y")]),
        batch(d2, [dict(order_id="o1", order_status=None, total_amount=Decimal("9")),
                   dict(order_id="o3", order_status="new", total_amount=None)]),
        batch(d4, [dict(order_id="o2", order_status="shipped")]),
    ]
    full = CoreOrderStore(spark, str(tmp_path / "full"), compact_every=None)
    compacted = CoreOrderStore(spark, str(tmp_path / "compacted"), compact_every=1)
    for b in commits:
        assert full.apply(b) == compacted.apply(b) == 1
        assert sorted(map(tuple, compacted.current().collect())) == \
            sorted(map(tuple, full.current().collect()))
    assert compacted.base_upto() == max(compacted.loads()) and full.base_upto() is None
    before = sorted(map(tuple, compacted.current().collect()))
    assert compacted.apply(commits[1]) == 0                  # rerun after compaction: no change
    assert sorted(map(tuple, compacted.current().collect())) == before
    rows = {r.order_id: r for r in compacted.current().collect()}
    assert rows["o1"].order_status == "PAID" and rows["o1"].city == "x"
    assert rows["o1"].dw_updated_at == d3 and rows["o2"].order_status == "SHIPPED"


def test_upsert_rejects_conflicting_rows_in_one_batch(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 9)
    bad = _staged(spark, [
        dict(order_id="o1", customer_id="c", order_date=t, order_status="new"),
        dict(order_id="o1 ", customer_id="c", order_date=t, order_status="paid"),
    ])
    store = CoreOrderStore(spark, str(tmp_path / "core"))
    with pytest.raises(DuplicateOrderError):
        store.apply(bad)
    assert store.loads() == []


def test_every_batch_is_its_own_commit(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 9)
    rows = [dict(order_id="o1", customer_id="c", order_date=t, order_status=f"s{d}", ingested_at=dt.datetime(2024, 1, d))
            for d in (4, 2, 3, 6, 7)]
    # made-up conflict: the batch of the 6th holds one order in two versions
    rows.append(dict(order_id=" o1", customer_id="c", order_date=t, order_status="other", ingested_at=dt.datetime(2024, 1, 6)))
    store = CoreOrderStore(spark, str(tmp_path / "core"))
    for _ in range(2):  # the second run goes on from the last commit and stops again
        with pytest.raises(DuplicateOrderError, match="o1 @ 2024-01-06"):
            store.apply(_staged(spark, rows))
        assert [(r.commit, r.batch.day) for r in store.log().orderBy("commit").collect()] == [(0, 2), (1, 3), (2, 4)]
        assert [store.as_of(i).first().order_status for i in range(3)] == ["S2", "S3", "S4"]
        assert store.current().first().order_status == "S4"


def test_sql_job_matches_sql(spark, sf001):
    assert_matches_sql(W.sql_job_runner(spark, sf001), W.SQL_JOB_RUNNER_SQL, sf001)


def test_sql_job_logs_and_fails_on_error(spark, tmp_path):
    from harbor.operators.sqljob import SqlJobError, run_sql_script, split_statements
    script = """
        -- a comment; not a statement
        CREATE OR REPLACE TEMPORARY VIEW job_v AS SELECT 'x;y' AS s;
        SELECT s FROM job_v;
        SELECT * FROM no_such_table_anywhere;
        SELECT 1"""
    assert len(split_statements(script)) == 4
    with pytest.raises(SqlJobError) as err:
        run_sql_script(spark, script, "demo")
    statuses = [(r[1], r[3]) for r in err.value.records]
    assert statuses == [(1, "succeeded"), (2, "succeeded"), (3, "failed")]
    assert err.value.records[-1][4]
    run = run_sql_script(spark, script.rsplit("SELECT * FROM no_such", 1)[0], "demo")
    assert [r.s for r in run.result.collect()] == ["x;y"]
    assert run.log_frame(spark).count() == 2


def test_sql_job_failure_writes_run_log(spark, tmp_path):
    bad = _staged(spark, [dict(order_id="a", customer_id="c", order_date=None)]) \
        .drop("total_amount")
    out = str(tmp_path / "core")
    import datetime as dt
    with pytest.raises(Exception):
        W.run_staging_to_core_script(spark, bad, out, dt.datetime(2024, 1, 2))
    log = spark.read.parquet(out + "_run_log").orderBy("statement_no").collect()
    assert log[-1].status == "failed" and all(r.status == "succeeded" for r in log[:-1])


def test_pending_batches_are_found_without_moving_the_staged_rows(spark, sf0001, tmp_path):
    staging = spark.read.parquet(f"{sf0001}/staging_orders.parquet")
    pending = CoreOrderStore(spark, str(tmp_path / "core")).pending(staging)
    assert "SortMergeJoin" not in pending._jdf.queryExecution().executedPlan().toString()
    assert pending.count() == staging.count()


def test_committed_rows_are_sorted_once(spark):
    rows = spark.createDataFrame([], _ROWS_SCHEMA)
    plan = fold_committed_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("+- Sort [") == 1


def test_core_orders_shuffle_only_the_columns_read(spark):
    rows = spark.createDataFrame([], _ROWS_SCHEMA)
    plan = fold_committed_rows(rows).select("order_id", "customer_id")._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "customer_id" in moved and "shipping_address" not in moved
