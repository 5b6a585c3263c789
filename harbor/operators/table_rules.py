"""Key rules declared on catalog tables, and their checks.

Parquet tables cannot enforce primary or foreign keys, so a table declares
them as properties (``rule.primary_key``, ``rule.not_null``,
``rule.references``) and :func:`check_table_rules` counts the rows that
break them.  Each check is a distributed job over the whole table: one
aggregation for nulls, a grouped count for key uniqueness (combined
map-side, so a hot key does not land whole in one task) and, per
reference, a join of the distinct referencing values with the keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ("table_name", "rule", "columns", "checked_rows", "violations")


@dataclass
class TableRules:
    primary_key: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    # (column, referenced table, referenced column)
    references: list[tuple[str, str, str]] = field(default_factory=list)


def _names(text: str | None) -> list[str]:
    return [c.strip() for c in (text or "").split(",") if c.strip()]


def declared_rules(spark: SparkSession, table: str) -> TableRules:
    """The key rules stored in the properties of ``table``."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    refs = []
    for pair in _names(props.get("rule.references")):
        col, target = (p.strip() for p in pair.split("=", 1))
        ref_table, ref_col = target.rsplit(".", 1)
        refs.append((col, ref_table, ref_col))
    return TableRules(_names(props.get("rule.primary_key")),
                      _names(props.get("rule.not_null")), refs)


def _row(name: str, rule: str, cols: list[str], checked, violations) -> DataFrame:
    return checked.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                          F.lit(", ".join(cols)).alias("columns"),
                          F.col("checked_rows").cast("long"),
                          F.coalesce(violations, F.lit(0)).cast("long").alias("violations"))


def rule_violations(name: str, df: DataFrame, rules: TableRules,
                    dims: dict[str, DataFrame]) -> DataFrame:
    """One row per rule of a table: rows checked and rows breaking it.

    A primary key is broken by a row with a null key column or by every
    row beyond the first of a repeated key; a not-null column by each null;
    a reference by each present value missing from the referenced table
    (``dims`` maps referenced table names to their DataFrames).
    """
    parts = []
    if rules.primary_key:
        pk = rules.primary_key
        any_null = F.greatest(*[F.col(c).isNull() for c in pk]) if len(pk) > 1 \
            else F.col(pk[0]).isNull()
        per_key = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
        summary = per_key.agg(
            F.sum("n").alias("checked_rows"),
            F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(F.col("n") - 1)).alias("v"))
        parts.append(_row(name, "primary key", pk, summary, F.col("v")))
    if rules.not_null:
        counts = df.agg(F.count(F.lit(1)).alias("checked_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}")
                          for i, c in enumerate(rules.not_null)])
        for i, c in enumerate(rules.not_null):
            parts.append(_row(name, "not null", [c], counts, F.col(f"null_{i}")))
    for col, ref_table, ref_col in rules.references:
        # count rows per value first, so a hot value is one row in the join
        per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        keys = dims[ref_table].select(F.col(ref_col).alias("_ref")).distinct()
        joined = per_value.join(keys, per_value[col] == keys["_ref"], "left")
        orphan = F.col(col).isNotNull() & F.col("_ref").isNull()
        summary = joined.agg(F.sum("n").alias("checked_rows"),
                             F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("v"))
        parts.append(_row(name, f"references {ref_table}.{ref_col}", [col], summary, F.col("v")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_table_rules(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rule checks of every table in ``tables`` (logical name -> catalog name).

    References name tables by their logical names.
    """
    frames = {logical: spark.table(real) for logical, real in tables.items()}
    out = None
    for logical, real in tables.items():
        part = rule_violations(logical, frames[logical], declared_rules(spark, real), frames)
        out = part if out is None else out.unionByName(part)
    return out
