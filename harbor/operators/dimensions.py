"""Star-schema loads: date, product, location and type-2 customer dimensions,
the order-line fact table and its checks.

Surrogate keys are stable hashes (``harbor.functions.keys``) so they need no
global ordering.  Dimension joins are plain equi-joins: with adaptive query
execution on, Spark turns them into broadcast joins when the dimension turns
out small at run time and splits skewed partitions (one customer with a
large share of the orders) when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbor.functions.columns import weekday0
from harbor.functions.keys import assign_keys, hash_key

CUSTOMER_ATTRIBUTES = ["customer_name", "email", "customer_segment"]


def date_dimension(first: Column, last: Column, source: DataFrame) -> DataFrame:
    """One row per day between two date expressions evaluated over ``source``."""
    bounds = source.agg(first.alias("d0"), last.alias("d1"))
    days = bounds.select(F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        weekday0("date").cast("int").alias("day_of_week"),
        (weekday0("date") >= 5).alias("is_weekend"))


def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def product_dimension(catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products with trimmed names and brands and lower-cased categories."""
    cleaned = catalog.select(
        "product_id",
        F.trim("product_name").alias("product_name"),
        F.lower(F.trim("category")).alias("category"),
        F.trim("brand").alias("brand"),
        "list_price", "unit_cost")
    keys = assign_keys(cleaned, ["product_id"], "product_key",
                       existing.select("product_id", "product_key") if existing is not None else None)
    return cleaned.join(keys, "product_id").select(
        "product_key", "product_id", "product_name", "category", "brand", "list_price", "unit_cost")


def location_of(city: Column, province: Column) -> list[Column]:
    return [F.lower(F.trim(city)).alias("city"), F.lower(F.trim(province)).alias("province")]


def location_dimension(orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct (city, province) pairs, trimmed and lower-cased; null is a value."""
    pairs = orders.select(*location_of(F.col("city"), F.col("province"))).distinct()
    return assign_keys(pairs, ["city", "province"], "location_key", existing) \
        .select("location_key", "city", "province")


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of customer attributes from dated extracts.

    Extracts apply in snapshot date order.  A version opens at a customer's
    first extract and whenever an extract's attributes (trimmed, compared
    ignoring case, nulls equal) differ from the customer's previous
    extract; it closes at the date the next version opens.  Absence from an
    extract changes nothing.  The window is per customer, so each window
    partition holds one row per extract of one customer.
    """
    attrs = [F.trim(F.col(c)).alias(c) for c in CUSTOMER_ATTRIBUTES]
    rows = snapshots.select("customer_id", "snapshot_date", *attrs)
    sig = F.struct(*[F.lower(F.col(c)).alias(c) for c in CUSTOMER_ATTRIBUTES])
    # one row per customer and extract date even if an extract repeats a customer
    per_day = (rows.groupBy("customer_id", "snapshot_date")
               .agg(F.min(F.struct(sig.alias("sig"), *CUSTOMER_ATTRIBUTES)).alias("v"))
               .select("customer_id", "snapshot_date", "v.sig", *[f"v.{c}" for c in CUSTOMER_ATTRIBUTES]))
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    prev = F.lag("sig").over(w)
    starts = per_day.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("sig").eqNullSafe(F.col("_prev")))
    wv = Window.partitionBy("customer_id").orderBy("snapshot_date")
    versions = starts.select(
        "customer_id", *CUSTOMER_ATTRIBUTES,
        F.col("snapshot_date").alias("effective_date"),
        F.lead("snapshot_date").over(wv).alias("expiration_date"))
    return versions.withColumn("is_current", F.col("expiration_date").isNull()) \
        .withColumn("customer_key", hash_key(["customer_id", "effective_date"]))


def customer_dimension(snapshots: DataFrame, totals: DataFrame) -> DataFrame:
    """Customer versions with lifetime totals from core orders (0 when none)."""
    v = customer_versions(snapshots)
    return v.join(totals, "customer_id", "left").select(
        "customer_key", "customer_id", *CUSTOMER_ATTRIBUTES,
        F.coalesce("total_lifetime_value", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)")
        .alias("total_lifetime_value"),
        F.coalesce("total_orders", F.lit(0)).cast("int").alias("total_orders"),
        "effective_date", "expiration_date", "is_current")


HISTORY_RULES = {"one current version": "not_one_current", "no overlap": "overlaps", "no gap": "gap"}


def check_history(dim: DataFrame) -> DataFrame:
    """Customer versions with a flag for each rule of ``HISTORY_RULES`` that they break.

    A version is valid from effective_date up to, not including, expiration_date, or
    without end.  Overlaps are found from a version's neighbours in start order.  For gaps,
    starts and ends are swept by day: their running sum is the number of valid versions.
    """
    customer = Window.partitionBy("customer_id")
    end = F.coalesce("expiration_date", F.lit("9999-12-31").cast("date"))
    rows = (dim.withColumn("_end", end).withColumn("_real", F.col("effective_date") < F.col("_end"))
            .withColumn("not_one_current", F.count_if("is_current").over(customer) != 1))
    ordered = Window.partitionBy("customer_id", "_real").orderBy("effective_date", "_end")
    before = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.col("_real") & (F.coalesce(before > F.col("effective_date"), F.lit(False))
                                 | F.coalesce(F.lead("effective_date").over(ordered) < F.col("_end"), F.lit(False)))
    rows = rows.withColumn("overlaps", overlaps).withColumn("_last", F.max("effective_date").over(customer))
    change = rows.where("_real").select("customer_id", F.explode(F.array(
        F.struct(F.col("effective_date").alias("day"), F.lit(1).alias("n")),
        F.struct(F.col("_end").alias("day"), F.lit(-1).alias("n")))).alias("c"))
    per_day = change.groupBy("customer_id", F.col("c.day").alias("_end")).agg(F.sum("c.n").alias("n"))
    valid = per_day.select("customer_id", "_end", F.sum("n").over(customer.orderBy("_end")).alias("_valid"))
    followed = F.col("expiration_date").isNotNull() & (F.col("_last") > F.col("expiration_date"))
    # A version without a real span has no day of its own in the sweep, nor can it leave a gap.
    return (rows.join(valid, ["customer_id", "_end"], "left")
            .withColumn("gap", followed & F.coalesce(F.col("_valid") == 0, F.lit(False)))
            .drop("_end", "_real", "_last", "_valid"))


def history_report(checked: DataFrame) -> DataFrame:
    """One row per rule: customers, versions and violations.  The rule on current versions
    counts customers, the others versions."""
    broken = [F.count_distinct(F.when(F.col(flag), F.col("customer_id"))) if flag == "not_one_current"
              else F.count_if(flag) for flag in HISTORY_RULES.values()]
    counts = checked.agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("versions"),
                         F.array(*[F.struct(F.lit(rule).alias("rule"), n.alias("violations"))
                                   for rule, n in zip(HISTORY_RULES, broken)]).alias("rules"))
    return counts.select("customers", "versions", F.explode("rules").alias("r")).select(
        "r.rule", "customers", "versions", "r.violations")


def valid_on(dim: DataFrame, day: Column) -> Column:
    """The as-of condition: effective_date ≤ day < expiration_date (open end)."""
    return (dim["effective_date"] <= day) & (dim["expiration_date"].isNull() | (day < dim["expiration_date"]))


def attach_customer_version(orders: DataFrame, dim: DataFrame, day_col: str = "order_date") -> DataFrame:
    """Left as-of join of orders to the customer version valid on their day."""
    d = dim.select(F.col("customer_id").alias("_cid"), "customer_key", "customer_segment",
                   "effective_date", "expiration_date")
    cond = (orders["customer_id"] == d["_cid"]) & valid_on(d, orders[day_col])
    return orders.join(d, cond, "left").drop("_cid", "effective_date", "expiration_date")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines without exact copies, shuffled by order: copies meet there, and a join with orders
    needs no other shuffle."""
    return lines.repartition("order_id").distinct()


def order_line_facts(lines: DataFrame, core: DataFrame, products: DataFrame,
                     locations: DataFrame, customers: DataFrame, load_time: Column) -> DataFrame:
    """Order-line facts with measures and dimension keys.

    Measures are decimal: g = unit_price·quantity, discount_amount = g·d,
    net_revenue = g·(1 − d), profit_margin = net_revenue − quantity·unit_cost,
    each rounded half-up to 2 places (d = discount, 0 when null).

    Orders get the keys of their customer and location before their lines join them, so
    lines are not shuffled by customer, where one may hold a large share of them.
    """
    orders = attach_customer_version(core.select("order_id", "customer_id", "order_date", "city", "province"), customers)
    loc = locations.select(F.col("city").alias("_lc"), F.col("province").alias("_lp"), "location_key")
    lc, lp = location_of(orders["city"], orders["province"])
    orders = orders.join(loc, lc.eqNullSafe(loc["_lc"]) & lp.eqNullSafe(loc["_lp"]), "left") \
        .select("order_id", "order_date", "customer_key", "location_key")
    prod = products.select("product_id", "product_key", F.col("unit_cost").alias("_unit_cost"))
    facts = distinct_lines(lines).join(orders, "order_id").join(prod, "product_id", "left")
    d = F.coalesce(F.col("discount"), F.lit(0.0)).cast("decimal(12,6)")
    g = F.col("unit_price") * F.col("quantity")
    net = g * (F.lit(1).cast("decimal(12,6)") - d)
    money = "decimal(12,2)"
    out = facts.select(
        "order_id", "line_no", "customer_key", "product_key",
        date_key(F.col("order_date")).alias("date_key"), "location_key", "quantity", "unit_price",
        F.round(g * d, 2).cast(money).alias("discount_amount"),
        F.round(net, 2).cast(money).alias("net_revenue"),
        F.round(net - F.col("quantity") * F.col("_unit_cost"), 2).cast(money).alias("profit_margin"),
        load_time.cast("timestamp").alias("dw_created_at"),
        F.lit(None).cast("timestamp").alias("dw_updated_at"),
        "product_id", "discount", "order_date")
    return out


def fact_key_columns() -> list[str]:
    return ["order_id", "line_no", "product_id", "quantity", "unit_price", "discount"]


def missing_references(facts: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(fk_name, order_id, line_no) per fact row and foreign key that is
    null or absent from its dimension."""
    out = None
    for fk, (dim, key) in dims.items():
        keys = dim.select(F.col(key).alias("_k")).distinct()
        bad = facts.join(keys, facts[fk] == keys["_k"], "left_anti") \
            .select(F.lit(fk).alias("fk_name"), "order_id", "line_no")
        out = bad if out is None else out.unionByName(bad)
    return out
