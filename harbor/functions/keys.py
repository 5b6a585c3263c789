"""Stable surrogate keys for dimension and fact rows.

A key is a positive 63-bit hash of the natural key, so every partition can
compute it without a global ordering step, and the same natural key gets
the same value on every run.  Keys already stored are kept; the rare hash
collision among new keys is found by an aggregation and resolved by
re-hashing the later natural keys with a bumped salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_ROUNDS = 8
_MOD = (1 << 63) - 1


def hash_key(cols: list[str], salt: Column | int = 0) -> Column:
    """Positive long in [1, 2^63 - 1] from the natural key columns."""
    s = F.lit(salt) if isinstance(salt, int) else salt
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], s), F.lit(_MOD)) + F.lit(1)


def assign_keys(naturals: DataFrame, cols: list[str], key_col: str,
                existing: DataFrame | None = None) -> DataFrame:
    """Attach ``key_col`` to every distinct natural key of ``naturals``.

    ``existing`` (natural key columns + key_col) holds keys given before;
    they are kept unchanged.  Returns natural key columns + key_col.
    """
    nat = naturals.select(*cols).distinct()
    if existing is not None:
        old = existing.select(*cols, key_col)
        new = nat.join(old.select(*cols), on=[nat[c].eqNullSafe(old[c]) for c in cols],
                       how="left_anti")
    else:
        old = None
        new = nat
    salted = new.withColumn("_salt", F.lit(0)).withColumn(key_col, hash_key(cols))
    for _ in range(_MAX_ROUNDS):
        pool = salted.select(*cols, key_col, F.lit(1).alias("_new"))
        if old is not None:
            pool = pool.unionByName(old.select(*cols, key_col, F.lit(0).alias("_new")))
        clash = pool.groupBy(key_col).count().where("count > 1").select(key_col)
        if clash.limit(1).count() == 0:
            break
        # within a clash the stored key wins, then the smallest natural key
        w = Window.partitionBy(key_col).orderBy(
            F.col("_new"), *[F.col(c).asc_nulls_first() for c in cols])
        losers = (pool.join(clash, key_col, "left_semi")
                  .withColumn("_pos", F.row_number().over(w))
                  .where("_pos > 1 AND _new = 1").select(*cols))
        flagged = salted.join(losers.withColumn("_bump", F.lit(1)).alias("l"),
                              on=[salted[c].eqNullSafe(F.col("l." + c)) for c in cols],
                              how="left").select(salted["*"], F.col("_bump"))
        salted = (flagged
                  .withColumn("_salt", F.col("_salt") + F.coalesce(F.col("_bump"), F.lit(0)))
                  .withColumn(key_col, hash_key(cols, F.col("_salt"))).drop("_bump")
                  .cache())
    else:
        raise RuntimeError(f"could not resolve surrogate key collisions for {key_col}")
    out = salted.select(*cols, key_col)
    if old is not None:
        out = old.unionByName(out)
    return out


def has_repeated_values(df: DataFrame, col: str) -> bool:
    """Whether some value of ``col`` appears on more than one row.

    Reads only that column; one aggregation, stopped at the first repeat.
    """
    return df.groupBy(col).count().where("count > 1").limit(1).count() > 0


def with_unique_keys(df: DataFrame, cols: list[str], key_col: str) -> DataFrame:
    """Add a positive hash key per row; rows must be distinct on ``cols``.

    Rows whose key collides with another's are re-hashed with a salt taken
    from their position (by natural key) inside the collision, until every
    key is unique.  The check is one aggregation over the keys.
    """
    out = df.withColumn("_salt", F.lit(0)).withColumn(key_col, hash_key(cols))
    for _ in range(_MAX_ROUNDS):
        clash = out.groupBy(key_col).count().where("count > 1").select(key_col)
        if clash.limit(1).count() == 0:
            return out.drop("_salt")
        w = Window.partitionBy(key_col).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        hit = (out.join(clash, key_col, "left_semi")
               .withColumn("_salt", F.col("_salt") * 31 + F.row_number().over(w) - 1)
               .withColumn(key_col, hash_key(cols, F.col("_salt"))))
        out = out.join(clash, key_col, "left_anti").unionByName(hit).cache()
    raise RuntimeError(f"could not make {key_col} unique")
