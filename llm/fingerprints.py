"""Order-independent document fingerprints built from DataFrame functions.

A text is taken as a multiset of passages: paragraphs cut further at sentence
ends and behind some words, so that short texts have several of them too.  Each passage is hashed to a wide vector, and the
fingerprint is the sum of these vectors modulo powers of two.  Hence

* texts with the same passages have the same fingerprint, in whatever order;
* a passage is inserted or deleted by adding or subtracting its vector;
* part of the vector counts single hash bits, and the angle between two such
  parts estimates the share of common passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Passages are short and cut by what the text holds, so an insertion moves no other cut.
PASSAGE_END = r"(?<=\n|[.!?,;|estEST] )(?!\s)"
#: Sums of 40-bit values tell fingerprints apart.
VALUES, VALUE_MASK = 3, (1 << 40) - 1
#: Sums of three counters each (20 bits wide) count single hash bits.
COUNTERS, COUNTER_ONES, COUNTER_MASK = 30, 1 | 1 << 20 | 1 << 40, (1 << 60) - 1
_BEFORE_ALL = -(1 << 63)


def _vector(passage: Column) -> list[Column]:
    """Addends of one passage: ``VALUES`` values, then ``COUNTERS`` bit groups."""
    hashes = [F.xxhash64(passage, F.lit(i)) for i in range(VALUES)]
    bits = [F.shiftrightunsigned(hashes[i // 20], i % 20).bitwiseAND(F.lit(COUNTER_ONES))
            for i in range(COUNTERS)]
    return [h.bitwiseAND(F.lit(VALUE_MASK)) for h in hashes] + bits


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of longs (null text: as empty)."""
    masks = [VALUE_MASK] * VALUES + [COUNTER_MASK] * COUNTERS
    start = F.struct(*[F.lit(0).cast("long").alias(f"s{i}") for i in range(len(masks))])

    def add(sums: Column, passage: Column) -> Column:
        return F.struct(*[(sums[f"s{i}"] + x).bitwiseAND(F.lit(m)).alias(f"s{i}")
                          for i, (x, m) in enumerate(zip(_vector(passage), masks, strict=True))])

    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    return F.aggregate(passages, start, add,
                       lambda sums: F.array(*[sums[f"s{i}"] for i in range(len(masks))]))


def as_text(sums: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    return F.concat_ws("", F.transform(sums, lambda s: F.lower(F.lpad(F.hex(s), 15, "0"))))


def _bit_counts(sums: Column) -> Column:
    """How often each counted hash bit was set."""
    return F.flatten(F.transform(F.slice(sums, VALUES + 1, COUNTERS), lambda s: F.array(*[
        F.shiftright(s, 20 * k).bitwiseAND(F.lit((1 << 20) - 1)).cast("double") for k in range(3)])))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def _product(a: Column, b: Column) -> Column:
    return _total(F.zip_with(a, b, lambda x, y: x * y))


def with_likeness(rows: DataFrame, sums: str, others: dict[str, str]) -> DataFrame:
    """Add the estimated likeness (0 to 1) of the fingerprint ``sums`` to others, given
    by column with the name of the result: the cosine of the bit counts, each less its
    mean."""
    names = [sums, *others]
    rows = rows.withColumns({f"_c_{n}": _bit_counts(F.col(n)) for n in names})
    rows = rows.withColumns({f"_t_{n}": _total(F.col(f"_c_{n}")) for n in names})

    def centred(a: str, b: str) -> Column:
        return (_product(F.col(f"_c_{a}"), F.col(f"_c_{b}"))
                - F.col(f"_t_{a}") * F.col(f"_t_{b}") / (3 * COUNTERS))

    rows = rows.withColumns({f"_n_{n}": centred(n, n) for n in names}
                            | {f"_p_{n}": centred(sums, n) for n in others})
    alike = {result: F.try_divide(F.col(f"_p_{n}"), F.sqrt(F.col(f"_n_{sums}") * F.col(f"_n_{n}")))
             for n, result in others.items()}
    return (rows.withColumns({r: F.greatest(F.least(F.coalesce(x, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
                              for r, x in alike.items()})
            .drop(*[c for c in rows.columns if c[:3] in ("_c_", "_t_", "_n_", "_p_")]))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next lower key; the lowest
    key is followed by the highest.  Rows without a key come last.

    The rows are cut into key ranges at quantiles.  The highest row of a range
    is copied to the range above it, so every range is ordered on its own.
    """
    at = F.coalesce(F.col(key), F.lit(_BEFORE_ALL))
    parts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(at.alias("k")).agg(
        F.percentile_approx("k", [i / parts for i in range(1, parts)], 20 * parts).alias("cuts"),
        F.max("k").alias("top")).first()
    cuts = sorted({*(found["cuts"] or []), *([] if found["top"] is None else [found["top"]])})
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)] or [[0]]
    # The range of a key is the number of cuts below it, found in two steps.
    group = F.size(F.filter(F.lit([g[-1] for g in groups]), lambda c: c < F.col("_at")))
    cut = F.element_at(F.lit([g + [g[-1]] * (width - len(g)) for g in groups]), F.col("_group") + 1)
    place = F.col("_group") * width + F.size(F.filter(cut, lambda c: c < F.col("_at")))
    own = F.struct(F.col("_range").alias("part"), F.lit(False).alias("copy"))
    above = F.struct(((F.col("_range") + 1) % max(1, len(cuts))).alias("part"), F.lit(True).alias("copy"))
    laid = (rows.withColumn("_at", at).withColumn("_group", group).withColumn("_range", place)
            .withColumn("_place", F.explode(F.when(
                F.array_contains(cut, F.col("_at")), F.array(own, above)).otherwise(F.array(own)))))
    order = Window.partitionBy("_place.part").orderBy("_place.copy", F.desc("_at"), *columns)
    return (laid.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_place.copy")).drop("_at", "_group", "_range", "_place"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint of each whole text and of its edited text, whose last half is
    replaced by as many first characters of the next document in descending
    ``doc_id``, and how alike the fingerprints are."""
    texts = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("sums", fingerprint(F.col("text"))))
    half = F.expr("n_chars div 2")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    edited_rows = (with_next(texts, "doc_id", ["text", "sums"])
                   .withColumn("n_chars", F.length("text").cast("long"))
                   .select("doc_id", "n_chars", "sums", "next_sums", edited.alias("edited"))
                   .withColumn("edited_sums", fingerprint(F.col("edited"))))
    return (with_likeness(edited_rows, "sums", {"edited_sums": "near_edited", "next_sums": "near_next"})
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("sums")).alias("fingerprint"),
                    as_text(F.col("edited_sums")).alias("edited_fingerprint"), "near_edited", "near_next"))
