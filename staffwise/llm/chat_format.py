"""Conversations as training text, with typed content parts.

A turn holds parts of type text, image, audio or document. Texts are written out, and every
attachment becomes a placeholder in its place, with its reference and the number of tokens it
takes once expanded. Control strings open with ``<``, and no text keeps that character as it is,
so nothing a user writes can pass for a turn of the template. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
PART = "struct<type: string, text: string, ref: string, tokens: int>"


def escape(text: Column) -> Column:
    """Text without ``<``; the escape sign itself is doubled up first, so this can be undone."""
    return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def _role(role: Column) -> Column:
    """A role stands on a line of its own, so its line breaks are escaped too."""
    return F.replace(escape(role), F.lit("\n"), F.lit("~2"))


def flatten(part: Column) -> Column:
    """What one part becomes: its text, or the placeholder of an attachment."""
    text = escape(F.coalesce(part["text"], F.lit("")))
    kinds = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
    content = F.when(F.coalesce(part["type"], F.lit("text")) == "text", text)
    for kind, placeholder in kinds.items():
        content = content.when(part["type"] == kind, F.lit(placeholder))
    return content.otherwise(text)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Turns of plain text, in the column ``text``, as turns with one text part."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"))
    return turns.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows by turn: ``conv_id``, ``turn``, ``role``, ``parts``.

    Returns ``formatted``; ``loss_spans`` (start and length, in characters, of each assistant
    turn's content); ``attachments`` (turn, type, ref and expanded tokens, in order); and
    ``expanded_tokens``, their sum. Turns go by number, and equal numbers by role and content.
    A null role or text counts as empty, a part of unknown type as text, and a null list of parts
    as none. Repeated rows repeat the turn. An empty table gives no rows.
    """
    content = F.concat_ws("", F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), flatten))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        content.alias("content"),
        F.concat(F.lit(TURN), _role(role), F.lit("\n")).alias("head"),
        F.filter("parts", lambda p: p["type"].isin("image", "audio", "document")).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("content") + len(END)
    rows = rows.withColumns({"place": F.row_number().over(order), "at": F.coalesce(F.sum(length).over(before), F.lit(0))})
    whole = F.sort_array(F.collect_list(F.struct("place", "turn", "role", "at", "head", "content", "attached")))
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == "assistant"),
        lambda t: F.struct((t["at"] + F.length(t["head"])).alias("start"), F.length(t["content"]).alias("length")),
    )
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                F.coalesce(t["attached"], F.array().cast(f"array<{PART}>")),
                lambda p: F.struct(t["turn"].alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")),
            ),
        )
    )
    return (
        rows.groupBy("conv_id")
        .agg(whole.alias("turns"))
        .select(
            "conv_id",
            F.concat_ws("", F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END)))).alias("formatted"),
            spans.alias("loss_spans"),
            attachments.alias("attachments"),
        )
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit("~2"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["length"]))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what can be read back from the result."""
    formatted = format_conversations(with_text_parts(turns))
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), read_loss_text("formatted", "loss_spans").alias("loss"))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
