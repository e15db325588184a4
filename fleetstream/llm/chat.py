"""Chats as training text that reads back exactly as it was.

Every turn is rendered as ``<s>role``, a line break, its text and ``</s>``.  A text
may itself hold these marks, or others that tokenizers treat as control strings.
Each rendered turn is therefore parsed again: where the parser does not recover
the turn, its control strings are escaped, and the result must then be recovered.
All of it is column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import stored

BEGIN, END = "<s>", "</s>"
#: Strings that must not stand in a text as they are: a backslash after their
#: first character takes their meaning.
CONTROL = (BEGIN, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Roles whose texts a model learns to write.
LEARNED_ROLES = ("assistant",)

_PLACES = "|".join(rf"(?<={re.escape(m[0])}){{0}}(?=\\*{re.escape(m[1:])})" for m in CONTROL)
_UNESCAPED = "|".join(map(re.escape, CONTROL))


def escape(text: Column) -> Column:
    """Add a backslash to every control string, escaped ones included."""
    return F.regexp_replace(text, _PLACES.format(""), r"\\")


def unescape(text: Column) -> Column:
    """Take a backslash from every escaped control string."""
    return F.regexp_replace(text, _PLACES.format(r"\\"), "")


def render(role: Column, content: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), content, F.lit(END))


def parse(text: Column) -> Column:
    """The turns of rendered text, as role and content; the content is still escaped.

    A turn ends at the next END.  Its role is what stands between BEGIN and the
    first line break.  Content holds no control string as it is.
    """
    pieces = F.split(text, re.escape(END))
    # Nothing stands behind the last END.
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.substring(F.substring_index(piece, "\n", 1), len(BEGIN) + 1, 1 << 30).alias("role"),
        F.substr(piece, F.length(F.substring_index(piece, "\n", 1)) + 2).alias("content")))


def settled(role: Column, text: Column) -> Column:
    """The content under which a turn is recovered: the text itself if that will do, else escaped."""
    def recovers(content: Column) -> Column:
        turns = parse(render(role, content))
        return (~content.rlike(_UNESCAPED) & (F.size(turns) == 1) & (F.get(turns, 0)["role"] == role)
                & (unescape(F.get(turns, 0)["content"]) == text))

    failed = F.raise_error(F.concat(F.lit("a turn cannot be recovered from its rendered text: "), F.left(text, F.lit(200))))
    return F.when(recovers(text), text).when(recovers(escape(text)), escape(text)).otherwise(failed)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its ``segments``, text with or without ``loss``.

    The segments, joined, are the formatted conversation; those with ``loss`` are
    the texts that a model learns to write.  ``turns`` has conv_id, turn, role and text.

    Turns are in the order of turn, then role and text, nulls first; repeated
    rows are turns of their own.  A null role or text is empty, a role is
    URL-encoded.  Rows with a null conv_id form one conversation.  A
    conversation is one training text, so it must fit a row.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    text = F.coalesce("text", F.lit(""))
    content = settled(role, text)
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        # The text is kept once unless it had to be escaped.
        F.when(content != text, content).alias("escaped")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        body, loss = F.coalesce(t["escaped"], t["text"]), t["role"].isin(*LEARNED_ROLES)
        part = lambda text, learned: F.struct(text.alias("text"), learned.alias("loss"))
        head = F.concat(F.lit(BEGIN), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(part(head, F.lit(False)), part(body, loss), part(F.lit(END), F.lit(False)))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations: conv_id, text (as a model sees it), turns and learned (all text with loss, unescaped)."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    turns = F.transform(parse(F.col("text")), lambda t: F.struct(F.url_decode(t["role"]).alias("role"), unescape(t["content"]).alias("text")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return formatted.select("conv_id", text.alias("text"), learned.alias("learned")).select(
        "conv_id", "text", turns.alias("turns"), "learned")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, write them, and digest what is read back.

    ``turns_sha256`` is over role, line break, text and line break of every
    turn, ``loss_sha256`` over the learned text; sizes are in code points.
    """
    read = read_chats(stored(format_chats(turns), "formatted-chats"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha(spoken).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), sha(F.col("learned")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
