"""Chat formatting: typed message parts as one training text with a loss mask.

A conversation becomes ``<|turn|>role<|says|>content<|end|>`` per message. One
visitor per kind of part writes text as it is and every attachment as a
numbered placeholder such as ``<|image:2|>``, with the attachment's reference
and the number of tokens it expands to recorded beside the text. Texts cannot
forge control strings, not even in several parts: ``\\`` is doubled, ``<|`` becomes
``<\\|`` and a leading ``|`` becomes ``\\|``, and reading the text back undoes it all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,uri:string,tokens:long>>"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """``text`` such that no control string is in it or arises where it is joined to other escaped texts; null is empty."""
    inside = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(inside.startswith("|"), F.concat(F.lit("\\"), inside)).otherwise(inside)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def visit(part: Column, attachments_before: Column) -> Column:
    """What one part adds: ``piece`` of text, ``attachment`` reference (null for text) and its ``tokens``."""
    number = attachments_before.cast("string")
    piece = escape(part.text)
    for kind in ATTACHMENTS:
        piece = F.when(part.type == kind, F.concat(F.lit(f"<|{kind}:"), number, F.lit("|>"))).otherwise(piece)
    attached = F.coalesce(part.type.isin(*ATTACHMENTS), F.lit(False))
    return F.struct(
        piece.alias("piece"),
        F.when(attached, F.struct(part.type.alias("type"), part.uri.alias("uri"), F.coalesce(part.tokens, F.lit(0)).alias("tokens"))).alias("attachment"),
    )


def text_part(text: Column) -> Column:
    """A message that is one text, as parts."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("tokens"))).cast(PARTS)


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_mask``, ``attachments`` and ``attachment_tokens``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``); other columns are ignored. Messages are ordered by turn, nulls
    first, then by role and parts, and repeated rows stay. Null roles and texts
    are empty, null parts are none, and parts of an unknown type count as text.
    ``loss_mask`` lists the character spans (``start``, ``length``) of messages
    by ``trained_role``. Attachments are numbered from 0 within a conversation.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(F.col("parts").cast(PARTS), F.lit([]).cast(PARTS)).alias("parts"))
    turns = messages.select("conv_id", one.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    # Attachments before each message number the placeholders inside it.
    is_attached = lambda part: F.coalesce(part.type.isin(*ATTACHMENTS), F.lit(False))
    counts = F.transform("turns", lambda t: F.size(F.filter(t.parts, is_attached)))
    turns = turns.withColumn("counts", counts)
    before = lambda i: F.aggregate(F.slice("counts", 1, i), F.lit(0), lambda total, n: total + n)
    seen = lambda t, i: F.when(F.col("counts")[i] == 0, F.lit(0)).otherwise(before(i))

    def written(t: Column, i: Column) -> Column:
        visited = F.transform(t.parts, lambda part, k: visit(part, seen(t, i) + F.size(F.filter(F.slice(t.parts, 1, k), is_attached))))
        return F.struct(t.role.alias("role"), F.array_join(F.transform(visited, lambda v: v.piece), "").alias("content"), F.filter(F.transform(visited, lambda v: v.attachment), lambda a: a.isNotNull()).alias("attachments"))

    pieces = turns.select("conv_id", F.transform("turns", written).alias("pieces"))
    head = lambda p: F.concat(F.lit(TURN), escape(p.role), F.lit(SAYS))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done.at + F.length(head(p)) + F.length(p.content) + len(END)).alias("at"),
            F.when(
                p.role == trained_role,
                F.concat(done.spans, F.array(F.struct((done.at + F.length(head(p))).alias("start"), F.length(p.content).alias("length")))),
            ).otherwise(done.spans).alias("spans"),
        ),
        lambda done: done.spans,
    )
    attachments = F.flatten(F.transform("pieces", lambda p: p.attachments))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(head(p), p.content, F.lit(END))), "").alias("formatted"),
        spans.alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a.tokens).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and contents of a formatted conversation, as written by ``format_conversations``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, SAYS, 1)).alias("role"),
            unescape(F.regexp_replace(F.substring_index(t, SAYS, -1), r"<\|end\|>\z", "")).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")
