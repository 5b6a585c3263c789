"""Surrogate keys: stable hashes, collision resolution and repeat detection."""

from harbor.functions.keys import assign_keys, has_repeated_values, hash_key, with_unique_keys


def test_has_repeated_values(spark):
    assert has_repeated_values(spark.createDataFrame([(1,), (2,), (2,)], "k long"), "k")
    assert not has_repeated_values(spark.createDataFrame([(1,), (2,), (3,)], "k long"), "k")


def test_unique_keys_resolve_clashes(spark):
    # two equal natural keys hash alike, which exercises the re-hashing path
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "s string, n int")
    out = with_unique_keys(df, ["s", "n"], "key")
    rows = out.collect()
    assert len(rows) == 4 and len({r.key for r in rows}) == 4
    assert all(r.key > 0 for r in rows)
    plain = df.select(hash_key(["s", "n"]).alias("key")).distinct().collect()
    # every natural key keeps its plain hash once; only the extra copy moves
    assert {r.key for r in plain} <= {r.key for r in rows}


def test_assign_keys_keeps_stored_keys(spark):
    stored = spark.createDataFrame([("a", 7)], "s string, key long")
    naturals = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "s string")
    out = {r.s: r.key for r in assign_keys(naturals, ["s"], "key", stored).collect()}
    assert out["a"] == 7 and set(out) == {"a", "b", None}
    assert len(set(out.values())) == 3
    again = {r.s: r.key for r in assign_keys(naturals, ["s"], "key",
                                             spark.createDataFrame(list(out.items()), "s string, key long"))
             .collect()}
    assert again == out
