"""Chat formatting: conversations with typed content parts to training text.

A turn holds parts of kind text, image, audio or document.  One visitor per
kind flattens them in order: text is escaped, everything else leaves a
placeholder and a record of what it stands for and how many tokens it takes.
Markers start with ``<|``.  Escaping puts something behind every ``<`` of a
text, so that neither a text nor neighbouring parts together make that pair,
and the formatted conversation can be split and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """Double every backslash and write ``\\;`` behind every ``<``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("<\\;"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\)|\\;", "$1")


def text_part(text: Column) -> Column:
    """A part of kind text."""
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
                    F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"))


def _tokens(part: Column, tile: int, tile_tokens: int, second_tokens: float, page_tokens: int) -> Column:
    """Tokens that a placeholder expands to; unknown sizes count as one unit."""
    def tiles(side: str) -> Column:
        return F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / tile)
    return (F.when(part["kind"] == "image", tiles("width") * tiles("height") * tile_tokens)
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * second_tokens))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * page_tokens)).cast("long")


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", trained_roles: tuple[str, ...] = ("assistant",), tile: int = 336,
                 tile_tokens: int = 144, second_tokens: float = 12.5, page_tokens: int = 512) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``attachments``
    (in the order of their placeholders: turn, kind, ref, n_tokens) and
    ``loss_spans`` (start from 0 and length of each trained text, in
    characters of ``formatted``).

    Turns follow their number, equal numbers role and text, and repeated rows
    all stay.  Null roles, texts and part lists are empty; a part of another
    or null kind counts as text.  Rows without a conversation id form one
    conversation.  A conversation's result is one row, so its turns meet in
    one task; only one sort by conversation and turn is needed.
    """
    attached = ("image", "audio", "document")

    def visit(part: Column) -> Column:
        return F.when(part["kind"].isin(*attached), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
            escape(F.coalesce(part["text"], F.lit(""))))

    given = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    said = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.array_join(F.transform(given, visit), "").alias("content"),
        F.transform(F.filter(given, lambda p: p["kind"].isin(*attached)), lambda p: F.struct(
            F.col(turn).alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            _tokens(p, tile, tile_tokens, second_tokens, page_tokens).alias("n_tokens"))).alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = (said.withColumn("piece", F.concat(head, "content", F.lit(END)))
              .withColumn("until", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("place", F.row_number().over(order)))
    span = F.struct((F.col("until") - len(END) - F.length("content")).cast("int").alias("start"),
                    F.length("content").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", "attachments", F.when(F.col("role").isin(*trained_roles), span).alias("span")))).alias("all"))
    return whole.select(
        "conv_id", F.array_join(F.col("all")["piece"], "").alias("formatted"),
        F.flatten(F.col("all")["attachments"]).alias("attachments"),
        F.filter(F.col("all")["span"], lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The role and text of every turn, read back from formatted text."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
        unescape(F.substring_index(x, SAYS, -1)).alias("text")))


def read_trained(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, turn after turn with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(formatted.substr(s["start"] + 1, s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats a table of plain text turns and reads it back: per conversation
    the number of turns, digests of turns and trained text, and the lengths."""
    parts = turns.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))
    said = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(parts)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
