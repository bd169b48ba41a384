"""Chat formatting: one training text per conversation, with the parts that carry loss marked.

A turn reads ``### role: text</turn>`` and a line end. Neighbouring turns of one role share a
header, with ``</part>`` between their texts. Inside roles and texts the strings that control
the format are written as escapes, so any text can be read back exactly. Everything is built-in
Spark expressions over the sorted array of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, HEADER_END, PART_END, TURN_END = "### ", ": ", "</part>", "</turn>\n"

#: What is escaped, and as what. The backslash comes first when writing and last when reading.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</", "\\l"), (":", "\\c"))


def escape(text: Column, role: bool = False) -> Column:
    """Write control strings as escapes; a colon ends a role only, so only roles escape it."""
    for plain, code in ESCAPES if role else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: every backslash in an escaped text begins exactly one escape."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _blocks(turns: Column) -> Column:
    """Merge neighbouring turns of one role: an array of (role, texts)."""
    n = F.size(turns)
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))

    def merged(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda first, k: F.struct(
                F.get(turns, first)["role"].alias("role"),
                F.slice(turns["text"], first + 1, F.coalesce(F.get(starts, k + 1), n) - first).alias("texts"),
            ),
        )

    return F.get(F.transform(F.array(starts), merged), F.lit(0))


def _segments(block: Column, loss_role: str) -> Column:
    """The pieces of one merged block, each with whether the model learns to write it."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    header = F.concat(F.lit(HEADER), escape(block["role"], role=True), F.lit(HEADER_END))
    parts = F.transform(
        block["texts"],
        lambda text, i: F.array(
            piece(F.when(i == 0, header).otherwise(F.lit(PART_END)), F.lit(False)),
            piece(escape(text), block["role"] == loss_role),
        ),
    )
    return F.concat(F.flatten(parts), F.array(piece(F.lit(TURN_END), F.lit(False))))


def format_conversations(df: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as one row per conversation.

    Returns ``conv_id``, ``formatted`` (the whole text) and ``segments``: the same text cut into
    pieces, ``loss`` true on those written by ``loss_role``. Turns are ordered by ``turn``, nulls
    first, and equal ones by role and text; repeated rows stay. A null role or text counts as
    empty, and rows without a conversation id form one conversation. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = df.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    blocks = sorted_turns.select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", lambda b: _segments(b, loss_role))).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda b: b != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, HEADER_END, 1)
        body = F.substr(block, F.length(header) + len(HEADER_END) + 1)
        role = unescape(F.substr(header, F.lit(len(HEADER) + 1)))
        return F.transform(F.split(body, PART_END), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """The original text under the loss mask, in order, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what the formatted text holds when read back.

    ``turns_sha256`` covers role, line end, text, line end of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the text that carries loss.
    """
    back = format_conversations(conversations).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
