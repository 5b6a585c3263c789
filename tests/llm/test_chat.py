"""Chat formatting: what is written is read back.  All turns are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from llm import chat

TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (1, 0, "user", r"<|a <\|b <\\|c << <|"), (1, None, "user", "last"),
    (2, 0, "assistant", None), (2, 1, "assistant", "Grüße\n\n"), (2, 1, "assistant", "Grüße\n\n"),
    (3, 0, None, "x"), (3, 1, "odd\nrole %0A <|", ""), (3, 2, "assistant", "|> " * 5000), (None, 0, "user", "a")]


def test_round_trip(spark):
    turns = (spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
             .withColumn("segments", F.lit(1)).withColumn("parts", chat.text_part(F.col("text"))))
    formatted = chat.format_conversations(turns)
    texts = formatted.select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in texts.collect()}
    digests = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, 3, None):
        rows = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
        want = [(role or "", text or "") for _, _, role, text in rows]
        assert found[conv] == want
        learned = "".join(text for role, text in want if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in want)
        row = digests[conv]
        assert (row.n_turns, row.loss_chars) == (len(want), len(learned))
        assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_typed_parts(spark):
    parts = [{"kind": "text", "text": "see <"}, {"kind": "text", "text": "|image|>"},
             {"kind": "image", "reference": "a.png", "width": 57, "height": 28},
             {"kind": "audio", "reference": "b.wav", "seconds": 1.5}, {"kind": "text", "text": "and"},
             {"kind": "document", "reference": None, "pages": 2}, {"kind": "image"}, {"kind": None, "text": "end"}]
    frame = spark.createDataFrame([(7, 0, "user", parts), (7, 1, "assistant", None)],
                                  f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(frame).withColumn("text", chat.formatted_text(F.col("segments"))).first()
    assert row.text == ("<|im_start|>user\nsee <<|text|>|image|><|image|><|audio|><|text|>and<|document|><|image|>"
                        "<|text|>end<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 2048), ("image", None, 0)]
    assert row.expanded_tokens == 2089
