"""Operators on texts against plain versions, on rows made up for the tests."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm import (bpe, fingerprints, language, minhash, packing, quality, samples, substrings,
                 token_files, toxicity)

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n", "a", "a  b", " a\n\n b \t c\n", "x" * 700, "it's 'll\r\n ok", "日本語 テキスト é́",
       "<|endoftext|> a", "a\0b c", "1234567 !!! ?!", "word " * 3000, "tie tie", "tie tie"]


@pytest.fixture(scope="module")
def documents(spark):
    """Random words with copies, near copies, shared passages and odd texts; the extra
    columns have names that the operators use themselves."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=70))
    for i in range(20):
        near = texts[i].split()
        near[len(near) // 2] = "changed"
        texts += [texts[i], " ".join(near), f"{texts[i + 20]}\n{passage} {texts[i + 40]}"]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts + ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, key int").repartition(5)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_byte_pair_ids_and_round_trip(documents):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(bpe.decode(bpe.encode(documents, path), path))
    for r in documents.collect():
        assert found[r.doc_id].ids == plain.encode_ordinary(r.text or "")
        assert bytes(found[r.doc_id].decoded).decode() == (r.text or "")


def test_long_words():
    """Made-up words without a break, as encoded data has them."""
    path, draw = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), random.Random(8)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(draw.choices(letters, k=100_000)), "a" * 5001, "ab" * 900, "the" * 500, "日本語" * 300]
    words += ["".join(draw.choices(draw.sample(letters, draw.randint(1, 9)), k=700)) for _ in range(50)]
    found = bpe.BytePairs(path).encode_words(words)
    assert all(np.frombuffer(found[w], "<u4").tolist() == plain.encode_ordinary(w) for w in words)


def test_token_files_hold_every_id(spark, documents):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    folder = token_files.run_dir(spark, "test-token-files")
    token_files.write(documents, folder, path, end_id=0)
    found, start = by_id(token_files.read(spark, folder)), 0
    for r in sorted(documents.collect()):
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert (found[r.doc_id].start, found[r.doc_id].n_tokens) == (start, len(ids))
        assert found[r.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    assert token_files.read_document(spark, folder, 184) == [64, 0]  # the text "a"
    assert token_files.read_document(spark, folder, -1) is None


def test_packing_places_every_piece_once(documents):
    rows = packing.pack(documents, os.path.join(FOLDER, "word_bpe_49k.json"), 1, capacity=256).toPandas()
    assert set(rows.doc_id) == {r.doc_id for r in documents.collect()}
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 4}, {6: 3, 4: 2, 3: 5, 2: 1, 1: 1}, {7: 10, 1: 3}])
def test_plan_uses_every_piece(counts):
    used = {}
    for lengths, times in packing.plan(counts, 10):
        assert sum(lengths) <= 10 and times > 0
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts


def test_near_duplicates_match_all_pairs(documents):
    def runs(text, k=2):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = {r.doc_id: runs(r.text) for r in documents.collect()}
    lowest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    found = by_id(minhash.near_duplicates(documents, words=2))
    assert {i: (r.component_id, r.n_shingles, r.kept) for i, r in found.items()} == {
        i: (lowest[i], len(sets[i]), lowest[i] == i) for i in sets}


def test_pairs_at_the_threshold_share_a_table():
    """Pairs of made-up sets with 80 of 100 values in common."""
    pairs = 5000
    values = np.random.default_rng(5).integers(0, 1 << 63, (pairs, 100), dtype=np.uint64)
    starts = np.arange(pairs + 1) * 90
    a, b = (minhash.minima_groups(v.ravel(), starts) for v in (values[:, :90], values[:, 10:]))
    same = (a == b).reshape(pairs, 2, minhash.GROUPS).any(axis=2)
    assert (~same.all(axis=1)).sum() <= 10


def test_repeated_passages_match_plain_search(documents):
    first, want = {}, {}
    for r in sorted(documents.collect()):
        words = (r.text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - substrings.WINDOW + 1):
            if first.setdefault(tuple(words[i:i + substrings.WINDOW]), r.doc_id) < r.doc_id:
                keep[i:i + substrings.WINDOW] = [False] * substrings.WINDOW
        left = b" ".join(w for w, k in zip(words, keep) if k)
        want[r.doc_id] = len(words), keep.count(False), hashlib.sha256(left).hexdigest()
    found = by_id(substrings.repeat_report(documents))
    assert {i: tuple(r)[1:] for i, r in found.items()} == want


def test_fingerprints_of_edited_texts(documents):
    rows = sorted(documents.collect(), reverse=True)
    texts = [r.text or "" for r in rows]
    found = by_id(fingerprints.edited_fingerprints(documents))
    for r, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[r.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[r.doc_id].near_edited <= 1
    assert found[120].fingerprint == found[0].fingerprint != found[1].fingerprint


def test_fingerprint_ignores_order_of_passages(spark):
    row = spark.createDataFrame([("one.\ntwo.\n", "two.\none.\n")], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")).first()
    assert row.a == row.b


def test_classifiers_on_held_out_texts(spark):
    """Languages, quality and toxicity of made-up texts."""
    draw = random.Random(3)
    vowels = {"aa": "ae", "bb": "ou"}
    make = lambda lang: " ".join("".join(draw.choice("bcdfg") + draw.choice(vowels[lang]) for _ in range(3))
                                 for _ in range(40))
    rows = [(i, make(lang), lang) for i in range(200) for lang in vowels]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.where("doc_id < 150"))
    found = language.identify(frame.where("doc_id >= 150"), model).toPandas()
    assert (found.language == found.lang).mean() > 0.95 and not found.language_rejected.any()
    odd = model.predict([None, "", "12 !", "👍 😀", "𝟙 𐍈"])
    assert odd.language.tolist()[:4] == ["und"] * 4 and odd.rejected[:4].all()
    assert odd.language[4] != "und"  # the last character is a Gothic letter

    good = [(t, 1) for _, t, _ in rows[:150]]
    bad = [(t.upper().replace(" ", "!! "), 0) for _, t, _ in rows[150:300]]
    scores = quality.fit(draw.sample(good + bad, 300)).score(
        [rows[399][1], rows[399][1].upper().replace(" ", "!! "), None, ""])
    assert scores[0] > 0.7 > scores[1] and ((0 <= scores) & (scores <= 1)).all()

    toxic = [(t + " nastyword " + t, 1) for t, _ in good]
    model = toxicity.fit(draw.sample(toxic + [(t, 0) for _, t, _ in rows[150:300]], 300))
    clean = rows[398][1]
    scores = model.score([clean + " nastyword", clean, None])
    assert scores[0] > 0.3 > scores[1]
    assert model.hits("a nastyward b")[0][2] is False  # one edit away


def test_rare_language_beside_a_large_one(spark):
    """Made-up texts: one language has half a million different sequences."""
    draw = random.Random(4)
    large = ["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(5000)) for _ in range(100)]
    frame = spark.createDataFrame([(t, "aa") for t in large] + [("some rare words", "zz")], "text string, lang string")
    model = language.fit(frame)
    assert model.languages == ["aa", "zz"]
    assert model.predict(["rare words", large[0]]).language.tolist() == ["zz", "aa"]


def test_misspelt_short_terms():
    """Made-up texts; the terms have four and five letters."""
    draw = random.Random(6)
    words = ["".join(draw.choices("bcdfgaeou", k=6)) for _ in range(300)]
    make = lambda *more: " ".join(draw.sample(words, 30) + list(more))
    model = toxicity.fit([(make(draw.choice(["vile", "nasty"])), 1) if i % 3 == 0 else (make(), 0) for i in range(600)])
    for term in ("vile", "v1le", "vi!e", "vlie", "viile", "n@sty", "nas~ty", "nsty"):
        assert model.score([make(term)])[0] > 0.3, term
    assert model.score([make(), make("nice")]).max() < 0.3


def test_scores_follow_the_share_of_all_labels(spark):
    """Texts that tell nothing, three quarters of them positive."""
    documents = spark.range(400).selectExpr("id as doc_id", "'same words' as text")
    labels = documents.selectExpr("doc_id", "int(doc_id % 4 > 0) as quality", "int(doc_id % 4 > 0) as toxic")
    for kind in (quality, toxicity):
        assert kind.fit_on(documents, labels, per_class=40).score(["same words"])[0] == pytest.approx(0.75, abs=0.03)


def test_dictionaries_take_all_of_a_text():
    """Made-up texts that turn bad after a clean opening."""
    draw = random.Random(9)
    clean = lambda: " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(400))
    junk = lambda: " ".join("".join(draw.choices("XYZ!", k=5)) for _ in range(400))
    model = quality.fit(draw.sample([(clean() + clean(), 1) for _ in range(300)]
                                    + [(clean() + junk(), 0) for _ in range(300)], 600))
    assert model.score([junk()])[0] < 0.3 < 0.7 < model.score([clean()])[0]


def test_labelled_texts_are_taken_from_all_over(spark):
    text = "".join(f"{i:06d} " for i in range(20_000))
    documents = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None)], "doc_id long, quality int")
    found = dict(map(reversed, samples.labelled_texts(documents, labels, "quality", 10)))
    assert found[0] == "short" and len(found[1]) == 50_000
    assert found[1][:500] == text[:500] and found[1][-500:] == text[-500:]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    ranks = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    assert bpe.token_digests(empty, ranks).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    unknown = language.fit(text.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify(text, unknown).first().language == "und"
    assert language.identify(empty, unknown).count() == 0
    for kind in (quality, toxicity):
        model = kind.fit_on(empty, labels)
        assert kind.score(empty, model).count() == 0 and 0 <= kind.score(text, model).first()[-1] <= 1
    assert minhash.near_duplicates(empty).count() == 0
    assert substrings.repeat_report(empty).count() == 0
    assert fingerprints.edited_fingerprints(empty).count() == 0
    assert packing.pack(empty, os.path.join(FOLDER, "word_bpe_49k.json"), 1).count() == 0
    assert token_files.write_and_read(empty, os.path.join(FOLDER, "byte_bpe_50k.json"), 0).count() == 0
