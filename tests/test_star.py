import datetime as dt

from pyspark.sql import functions as F

from harbor.operators.dimensions import check_history, customer_versions, history_report, order_line_facts
from harbor.plans import star as S
from harbor.plans.warehouse import core_orders
from tests.oracle import assert_matches_sql
from tests.plans import below_join, shuffle_keys


def test_dim_date_matches_sql(spark, sf001):
    assert_matches_sql(S.dim_date_build(spark, sf001), S.DIM_DATE_BUILD_SQL, sf001)


def test_revenue_by_segment_matches_sql(spark, sf001):
    assert_matches_sql(S.revenue_by_segment_month(spark, sf001), S.REVENUE_BY_SEGMENT_MONTH_SQL, sf001)


def test_revenue_joins_customer_versions_to_sums(spark, sf001):
    # a customer with a large share of the lines must not land in one task
    assert "Aggregate" in below_join(S.revenue_by_segment_month(spark, sf001), "customer_key")


def test_lines_are_not_shuffled_by_customer(spark):
    lines = spark.createDataFrame([], "order_id string, line_no int, product_id string, quantity int, "
                                      "unit_price decimal(12,2), discount double")
    core = spark.createDataFrame([], "order_id string, customer_id string, order_date date, city string, province string")
    products = spark.createDataFrame([], "product_id string, product_key long, unit_cost decimal(12,2)")
    locations = spark.createDataFrame([], "city string, province string, location_key long")
    customers = spark.createDataFrame([], "customer_id string, customer_key long, customer_segment string, "
                                          "effective_date date, expiration_date date")
    facts = order_line_facts(lines, core, products, locations, customers, F.current_timestamp())
    assert "quantity" not in below_join(facts, "customer_id")
    assert not any("quantity" in keys for keys in shuffle_keys(facts))


def test_customer_dimension_needs_no_written_core_orders(spark, sf001):
    load = S.WarehouseLoad(spark, sf001)
    assert set(load.run(["dim_customers"])) == {"dim_customers"}


def test_scd2_laws(spark, sf001):
    dim = S.dim_customers_scd2(spark, sf001)
    assert dim.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")) \
        .where("c <> 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                     & (F.col("a.effective_date") < F.col("b.effective_date"))
                     & (F.col("a.expiration_date").isNull()
                        | (F.col("a.expiration_date") > F.col("b.effective_date"))))
    assert overlap.count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()
    again = S.dim_customers_scd2(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_scd2_rules(spark):
    d1, d2, d3 = dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30)
    rows = [
        ("a", d1, "Ann", None, " Consumer "), ("a", d2, "ann", None, "consumer"),   # no change
        ("a", d3, "Ann", "x@y", "consumer"),                                        # null -> value
        ("b", d1, "Bo", None, "vip"), ("b", d3, "Bo", None, "corporate"),           # absent at d2
        ("c", d2, "Cy", None, "vip"), ("c", d2, "Cy", None, "vip"),                 # exact copy
    ]
    snaps = spark.createDataFrame(rows, "customer_id string, snapshot_date date, customer_name string, "
                                        "email string, customer_segment string")
    got = {(r.customer_id, r.effective_date): r for r in customer_versions(snaps).collect()}
    assert set(got) == {("a", d1), ("a", d3), ("b", d1), ("b", d3), ("c", d2)}
    assert got[("a", d1)].expiration_date == d3 and not got[("a", d1)].is_current
    assert got[("a", d1)].customer_segment == "Consumer"
    assert got[("b", d1)].expiration_date == d3 and got[("b", d3)].is_current


def test_dimension_keys_stable_on_rerun(spark, sf001):
    first = {r.product_id: r.product_key for r in S.dim_products_load(spark, sf001).collect()}
    second = {r.product_id: r.product_key for r in S.dim_products_load(spark, sf001).collect()}
    assert first == second and len(set(first.values())) == len(first)
    assert min(first.values()) > 0
    loc = S.dim_locations_load(spark, sf001)
    assert loc.select("location_key").distinct().count() == loc.count()


def test_fact_rows_and_keys(spark, sf001):
    facts = S.fact_orders_load(spark, sf001)
    assert facts.select("order_key").distinct().count() == facts.count()
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").distinct()
    core = core_orders(spark, sf001).select("order_id")
    assert facts.count() == lines.join(core, "order_id", "left_semi").count()
    bad = facts.where("profit_margin IS NOT NULL AND net_revenue IS NULL")
    assert bad.count() == 0


def test_star_schema_tables_defaults_and_rules(spark, sf001):
    report = {(r.table_name, r.rule, r.columns): r for r in S.star_schema_create(spark, sf001).collect()}
    assert {t for t, _, _ in report} == set(S.STAR_TABLES)
    assert all(r.violations == 0 for r in report.values())
    facts = S.fact_orders_load(spark, sf001)
    assert report[("fact_orders", "primary key", "order_key")].checked_rows == facts.count()
    # creating again keeps the tables; the declared defaults fill omitted columns
    root = S.state_dir(spark, "star_schema", sf001)
    names = S.create_star_schema(spark, root, "star_" + root.rsplit("/", 1)[-1])
    dim = spark.table(names["dim_customers"])
    assert dim.count() == report[("dim_customers", "primary key", "customer_key")].checked_rows
    assert dim.where("dw_created_at IS NULL").count() == 0
    types = dict(spark.table(names["fact_orders"]).dtypes)
    assert types["net_revenue"] == "decimal(12,2)" and types["order_month"] == "date"


def test_rule_violations_count_each_break(spark):
    from harbor.operators.table_rules import TableRules, rule_violations
    # made-up rows: a repeated key, a null key, a null name and an orphan reference
    facts = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (None, "b", 11), (2, None, 99), (3, "c", None)],
        "k bigint, name string, dim_ref int")
    dims = {"dim": spark.createDataFrame([(10,), (11,), (11,)], "dim_key int")}
    rules = TableRules(["k"], ["name"], [("dim_ref", "dim", "dim_key")])
    got = {r.rule: (r.checked_rows, r.violations)
           for r in rule_violations("facts", facts, rules, dims).collect()}
    assert got == {"primary key": (5, 2), "not null": (5, 1), "references dim.dim_key": (5, 1)}


def test_customer_history_rules(spark, sf001):
    assert [r.violations for r in S.dim_customers_history_check(spark, sf001).collect()] == [0, 0, 0]
    day = lambda n: None if n is None else dt.date(2024, 1, n)
    # made-up histories, as (start, end, current)
    histories = {"sound": [(1, 5, False), (5, None, True)], "two current": [(1, 5, True), (5, None, True)],
                 "overlap": [(1, 9, False), (2, 3, False), (9, None, True)], "gap": [(1, 3, False), (6, None, True)],
                 "ended": [(1, 3, False)], "empty range": [(1, 4, False), (4, 4, False), (4, None, True)]}
    rows = [(c, day(a), day(b), now) for c, spans in histories.items() for a, b, now in spans]
    checked = check_history(spark.createDataFrame(
        rows, "customer_id string, effective_date date, expiration_date date, is_current boolean"))
    broken = {name: {(r.customer_id, r.effective_date.day) for r in checked.where(name).collect()}
              for name in ("overlaps", "gap")}
    assert broken == {"overlaps": {("overlap", 1), ("overlap", 2)}, "gap": {("gap", 1)}}
    report = {r.rule: (r.customers, r.versions, r.violations) for r in history_report(checked).collect()}
    assert report == {"one current version": (6, 13, 2), "no overlap": (6, 13, 2), "no gap": (6, 13, 1)}
