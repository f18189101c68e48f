"""Conversations as one text each, in a template that marks turns and their parts.

    <|turn|>user<|text|>What is this?<|image|><|end|><|turn|>assistant<|text|>A map.<|end|>

A turn holds typed parts.  Each kind of part has a visitor, which turns the part into a marker
with its text, and an attachment into a reference with the number of tokens that its marker
later expands to.  Control strings inside texts are escaped, so no text can end a turn or open
another, and the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings that chat tokenizers read as control tokens.  The first opens this template's own markers.
CONTROLS = ("<|", "<s>", "</s>", "<bos>", "<eos>", "<start_of_turn>", "<end_of_turn>", "[INST]", "[/INST]")
_OPEN = "[" + re.escape("".join(sorted({c[0] for c in CONTROLS}))) + "]"
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    """The text with a backslash after the first character of each control string.

    One that already has backslashes there gets one more, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, rf"({_OPEN})(\\*){_REST}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_OPEN})(\\*)\\{_REST}", "$1$2")


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens attachments take: per image tile, second of audio and document page."""

    tile_side: int = 512
    tile: int = 256
    second: float = 25.0
    page: int = 1024


Field = Callable[[str], Column]


def _visit_image(field: Field, costs: TokenCosts) -> Column:
    def tiles(side: str) -> Column:
        return F.greatest(F.ceil(F.coalesce(field(side), F.lit(0)) / costs.tile_side), F.lit(1))
    return tiles("width") * tiles("height") * costs.tile


def _visit_audio(field: Field, costs: TokenCosts) -> Column:
    return F.ceil(F.coalesce(field("seconds"), F.lit(0)) * costs.second)


def _visit_document(field: Field, costs: TokenCosts) -> Column:
    return F.greatest(F.coalesce(field("pages"), F.lit(1)), F.lit(1)) * costs.page


# What each kind of attachment expands to; a part of any other kind but text becomes an "other" of no tokens.
ATTACHMENTS = {"image": _visit_image, "audio": _visit_audio, "document": _visit_document}


def _visit(part: Column, names: set[str], spoken: Column, costs: TokenCosts) -> Column:
    """A part's marker, its escaped text, whether that is learned, and its attachment, if it is one."""
    def field(name: str) -> Column:
        return part[name] if name in names else F.lit(None)

    kind = F.coalesce(field("kind").cast("string"), F.lit("other"))
    tokens = F.lit(0).cast("long")
    for k, visitor in ATTACHMENTS.items():
        tokens = F.when(kind == k, visitor(field, costs).cast("long")).otherwise(tokens)
    kind = F.when(kind.isin("text", *ATTACHMENTS), kind).otherwise("other")
    text = F.when(kind == "text", escape(F.coalesce(field("text").cast("string"), F.lit("")))).otherwise("")
    attachment = F.struct(kind.alias("kind"), field("ref").cast("string").alias("ref"), tokens.alias("tokens"))
    return F.struct(F.concat(F.lit("<|"), kind, F.lit("|>")).alias("marker"), text.alias("text"),
                    (spoken & (kind == "text")).alias("loss"), F.when(kind != "text", attachment).alias("attachment"))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "text", learned: str = "assistant", costs: TokenCosts = TokenCosts()) -> DataFrame:
    """One row per conversation with its formatted text.

    ``content`` is a text, or an array of parts: structs with ``kind`` (text, image, audio or
    document) and, as far as they apply, ``text``, ``ref``, ``width``, ``height``, ``seconds`` and
    ``pages``.  Returns ``conv_id``; ``formatted``; ``segments`` (``text, loss``), the formatted
    text cut where learning starts or stops, with ``loss`` true for the texts of the role
    ``learned``; and ``attachments`` (``turn, kind, ref, tokens``) in the order of their markers,
    ``turn`` counting from 0.

    Turns are ordered by ``turn``, nulls first, and ties by role and content.  Repeated rows are
    turns of their own.  Null roles and texts are empty, a turn without parts is an empty text,
    and rows without a ``conv_id`` form one conversation.  An empty table gives an empty result;
    other columns are not read.  A conversation is one row, so it has to fit into one.
    """
    kind = turns.schema[content].dataType
    if isinstance(kind, T.ArrayType):
        names, parts = set(kind.elementType.names), F.col(content)
    else:
        names = {"kind", "text"}
        parts = F.array(F.struct(F.lit("text").alias("kind"), F.col(content).cast("string").alias("text")))
    who = F.coalesce(F.col(role).cast("string"), F.lit(""))
    empty = F.array(F.struct(F.lit("<|text|>").alias("marker"), F.lit("").alias("text"), F.lit(False).alias("loss"),
                             F.lit(None).cast("struct<kind: string, ref: string, tokens: bigint>").alias("attachment")))
    visited = F.transform(parts, lambda p: _visit(p, names, who == learned, costs))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), escape(who).alias("role"),
        F.when(F.size(parts) > 0, visited).otherwise(empty).alias("parts")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def fixed(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def segments(t: Column) -> Column:
        spoken = F.transform(t["parts"], lambda p: F.array(fixed(p["marker"]), F.struct(p["text"], p["loss"])))
        return F.concat(F.array(fixed(F.concat(F.lit("<|turn|>"), t["role"]))), F.flatten(spoken),
                        F.array(fixed(F.lit("<|end|>"))))

    def attachments(t: Column, i: Column) -> Column:
        return F.transform(F.filter(t["parts"], lambda p: p["attachment"].isNotNull()), lambda p: F.struct(
            i.alias("turn"), p["attachment"]["kind"].alias("kind"), p["attachment"]["ref"].alias("ref"),
            p["attachment"]["tokens"].alias("tokens")))

    chats = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                         F.flatten(F.transform("turns", attachments)).alias("attachments"))
    return chats.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments", "attachments")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``parts`` (``kind, text``)."""
    def part(marked: Column) -> Column:
        kind = F.substring_index(marked, "|>", 1)
        return F.struct(kind.alias("kind"), unescape(F.substring(marked, F.length(kind) + 3, F.length(marked))).alias("text"))

    def turn(text: Column) -> Column:
        marked = F.split(text, r"<\|")  # role, parts, end
        return F.struct(unescape(marked[0]).alias("role"),
                        F.transform(F.slice(marked, 2, F.size(marked) - 2), part).alias("parts"))
    turns = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(turns, 2, F.size(turns)), turn)
