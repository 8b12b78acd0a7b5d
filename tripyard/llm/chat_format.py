"""Conversations as training text, proved by reading them back.

Grammar: a turn is ``<s>[role]``, the text, ``</s>``. A deterministic parser splits the rendered
text at these marks and must give back the source turns exactly. Where it doesn't, because a text
holds marks or the escape character itself, that conversation's texts are escaped (``~`` to
``~0``, ``<`` to ``~1``), after which no text can hold a mark. The first line of the rendered text
says which of the two forms it has, so reading needs nothing else.

Defined results: turns are ordered by number, then role and text, so repeated turns stay and ties
are settled; NULL texts and roles are empty; NULL conversation ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, ESCAPED = "plain\n", "escaped\n"
OPEN, ROLE_END, CLOSE = "<s>[", "]", "</s>"


def escape(text: Column) -> Column:
    """Text without ``<``; ``unescape`` gives back the original."""
    return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def _role(role: Column) -> Column:
    """Roles are always escaped, with ``]`` too, since they are short and parsed first."""
    return F.replace(escape(role), F.lit("]"), F.lit("~2"))


def render(turns: Column, escaped: bool) -> Column:
    """Rendered text of an array of ``role, text`` turns."""
    text = lambda t: escape(t["text"]) if escaped else t["text"]
    parts = F.transform(turns, lambda t: F.concat(F.lit(OPEN), _role(t["role"]), F.lit(ROLE_END), text(t), F.lit(CLOSE)))
    return F.concat(F.lit(ESCAPED if escaped else PLAIN), F.array_join(parts, ""))


def parse(rendered: Column) -> Column:
    """Turns of a rendered conversation; text that breaks the grammar gives other turns, never an error."""
    escaped = rendered.startswith(ESCAPED)
    body = F.when(escaped, F.substring(rendered, len(ESCAPED) + 1, 2**31 - 1)).otherwise(F.substring(rendered, len(PLAIN) + 1, 2**31 - 1))
    pieces = F.split(body, r"</s>(?:<s>\[|$)", -1)

    def turn(piece: Column, k: Column) -> Column:
        piece = F.when(k == 0, F.substring(piece, len(OPEN) + 1, 2**31 - 1)).otherwise(piece)
        end = F.locate(ROLE_END, piece)
        text = F.substr(piece, end + 1)
        role = unescape(F.replace(F.substr(piece, F.lit(1), end - 1), F.lit("~2"), F.lit("]")))
        return F.struct(role.alias("role"), F.when(escaped, unescape(text)).otherwise(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the rendered text, and the turns read back from it."""
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = messages.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    turns = turns.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    plain = turns.withColumn("formatted", render(F.col("source"), escaped=False))
    same = parse(F.col("formatted")) == F.col("source")
    settled = plain.withColumn("formatted", F.when(same, F.col("formatted")).otherwise(render(F.col("source"), escaped=True)))
    return settled.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"))


def training_digest(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, and of the assistant text under the loss mask."""
    marked = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    return conversations.withColumn("loss", F.array_join(loss, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(marked, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
