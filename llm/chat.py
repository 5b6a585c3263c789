"""Chat-formatted training texts built from DataFrame functions.

A turn is a list of typed parts: text, images, audio and documents.  A visitor turns
each part into what stands for it in the text.  Attachments become placeholders in
their order, and what they refer to is recorded with the number of tokens that will
take the placeholder's place.

A formatted conversation is a list of segments, each with a flag that says whether
the model learns from it; joined they are the text.  Control strings inside a text are
escaped by a backslash, so the turns can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

#: A part has the fields of its kind; the others are null.
PART_FIELDS = {"kind": "string", "text": "string", "reference": "string", "width": "int", "height": "int",
               "seconds": "double", "pages": "int"}
PART = f"struct<{', '.join(f'{name}: {kind}' for name, kind in PART_FIELDS.items())}>"

#: Behind "<", backslashes that stand before "|": one more escapes, one less restores.
_CONTROL, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends where its line does."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


class PartVisitor:
    """Says how many tokens each kind of attachment is expanded to.

    Subclass it for a model with other rates, or with other kinds: ``kinds`` names
    them, and each has a method ``visit_<kind>``.
    """

    kinds = ("image", "audio", "document")
    patch_pixels, audio_rate, page_tokens = 28, 25, 1024

    def visit_image(self, part: Column) -> Column:
        """One token per patch, patches at the border included."""
        return F.ceil(part.width / self.patch_pixels) * F.ceil(part.height / self.patch_pixels)

    def visit_audio(self, part: Column) -> Column:
        return F.ceil(part.seconds * self.audio_rate)

    def visit_document(self, part: Column) -> Column:
        return part.pages.cast("long") * self.page_tokens

    def tokens(self, part: Column) -> Column:
        """Tokens of an attachment; 0 where its size isn't known."""
        sizes = [F.when(part.kind == kind, getattr(self, f"visit_{kind}")(part)) for kind in self.kinds]
        return F.coalesce(*sizes, F.lit(0)).cast("long")

    def is_attachment(self, part: Column) -> Column:
        """Parts of no known kind, or of none, are text."""
        return F.coalesce(part.kind.isin(*self.kinds), F.lit(False))

    def written(self, part: Column, place: Column) -> Column:
        """What stands for a part.  A text behind another part has a mark before it, so
        that the two stay apart."""
        text = escape(F.coalesce(part.text, F.lit("")))
        return (F.when(self.is_attachment(part), F.concat(F.lit("<|"), part.kind, F.lit("|>")))
                .when(place > 0, F.concat(F.lit("<|text|>"), text)).otherwise(text))

    def flatten(self, parts: Column) -> tuple[Column, Column]:
        """The written parts as one text, and the attachments in order."""
        text = F.array_join(F.transform(parts, self.written), "")
        attachments = F.transform(F.filter(parts, self.is_attachment), lambda p: F.struct(
            p.kind.alias("kind"), p.reference.alias("reference"), self.tokens(p).alias("tokens")))
        return text, attachments


def text_part(text: Column) -> Column:
    """A turn's parts where it has nothing but a text."""
    given = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name)
                              for name, kind in PART_FIELDS.items()]))


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def format_conversations(turns: DataFrame, parts: str = "parts", visitor: PartVisitor | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and parts.

    Returns ``segments`` (array of ``text`` and ``learned``), ``attachments`` (array of
    ``kind``, ``reference`` and ``tokens``, in the order of their placeholders) and
    ``expanded_tokens``, the sum of the attachments' tokens.  Turns follow ``turn``; equal
    ones follow role and text, and those without a number come last.  Null roles, parts
    and texts are empty; repeated rows are kept.
    """
    text, attachments = (visitor or PartVisitor()).flatten(F.coalesce(parts, F.array().cast(f"array<{PART}>")))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"), role.alias("role"),
        text.alias("text"), attachments.alias("attachments")).alias("_turn"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        _segment(F.concat(F.lit(TURN_START), _escape_role(t.role), F.lit("\n")), F.lit(False)),
        _segment(t.text, t.role == LEARNED_ROLE),
        _segment(F.lit(TURN_END), F.lit(False)))))
    return (grouped.select("conv_id", segments.alias("segments"),
                           F.flatten(F.transform("_turns", lambda t: t.attachments)).alias("attachments"))
            .withColumn("expanded_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda total, a: total + a.tokens)))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column) -> Column:
    """All text that the model learns from, unescaped."""
    learned = F.filter(segments, lambda s: s.learned)
    return F.array_join(F.transform(learned, lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text.  Texts are unescaped;
    placeholders and marks of parts stay."""
    written = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(written, lambda t: F.struct(
        _unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.substr(t, F.locate("\n", t) + 1), "<|im_end|>", 1)).alias("text")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold: their turns, as lines of role and
    text, and the text that the model learns from."""
    rows = formatted.select("conv_id", formatted_text(F.col("segments")).alias("text"),
                            learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
