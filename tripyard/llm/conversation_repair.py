"""The cheapest edits that turn damaged conversations into alternating ones.

A sound conversation is empty, or an optional system turn and then pairs of user and assistant.
Blank and repeated turns must go (3 points); others may stay (0), get the role that is due (2) or go
(3), an empty turn with the role that is due may be put in anywhere (2), and each truncated turn that
stays costs one more. Of the cheapest ways, the one whose edits spell the least text is taken.

Both wishes are one whole number: its high digits are the cost, and its low digits, a fixed number of
places, the letters of the edits from the left, with zeros after the last. Walking the turns from the
end, an edit puts its letter before what follows, and the least number wins at each step.

Texts never gather in memory: a first pass over the sorted turns keeps a few bytes for each turn of
one conversation, and a second one writes the repaired turns as it reads.

Defined results: NULL roles and texts count as one space, so such a text is blank. Turns are taken by
number, NULL first, then by role and text. Rows without a conversation id are one conversation. A turn
with an empty role can't keep it. Other columns are ignored, and an empty table gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.saved import saved

#: Edits by their digit, which follows the order of the letters: delete, insert, keep, re-role.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
#: What the last turn was, and the role that may follow: its initial leads to the next state.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEIGHBOURS = {"su", "ua", "au"}

PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the edits for turns given as role initial and fault ('', or its first letter)."""
    width = 3 * (3 * len(turns) + 2)  # three bits a letter; two turns at most are put in at any place
    low, never = (1 << width) - 1, 1 << width + 40

    def edit(letter: int, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | letter << width - 3 | (rest & low) >> 3

    def filled(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(best[s], edit(INSERT, 2, best[DUE[s]])) for s in range(4)]
        return best

    best = filled([0, never, never, 0])
    for initial, fault in reversed(turns):
        choices = [[edit(DELETE, 3, rest)] for rest in best]
        if fault in ("", "t"):
            extra = int(fault == "t")
            for state, ways in enumerate(choices):
                ways.append(edit(REROLE, 2 + extra, best[DUE[state]]))
                if initial in ALLOWED[state]:
                    ways.append(edit(KEEP, extra, best[ALLOWED[state][initial]]))
        best = filled([min(ways) for ways in choices])
    spelled = [LETTERS[best[BEGIN] >> k & 7] for k in range(width - 3, -1, -3)]
    return best[BEGIN] >> width, "".join(spelled).rstrip()


class _Conversation:
    """What the plan needs to know of one conversation's turns."""

    def __init__(self) -> None:
        self.turns: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.numbers: list[int] = []  # first, last, and how many different ones

    def add(self, turn: int | None, initial: str, blank: bool, ended: bool, digest: bytes) -> None:
        fault = "b" if blank else "d" if digest in self.seen else "" if ended else "t"
        self.seen.add(digest)
        self.turns.append((initial, fault))
        if turn is not None:
            first, last, count = self.numbers or (turn, None, 0)
            self.numbers = [first, turn, count + (turn != last)]

    def plan(self) -> tuple:
        first, last, count = self.numbers or (0, -1, 0)
        faults = [fault for _, fault in self.turns]
        pairs = zip(self.turns, self.turns[1:])
        illegal = sum(a + b not in NEIGHBOURS for (a, _), (b, _) in pairs)
        return (last - first + 1 - count, *(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(self.turns))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its turns come one after the other, over any number of batches."""
    key = found = schema = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((key, *found.plan()), schema)], names)

    names = ["conv_id", *(part.split()[0] for part in PLAN.split(", "))]
    for batch in batches:
        schema = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
        for conversation, *facts in zip(*(column.to_pylist() for column in batch.columns)):
            if found is None or conversation != key:
                if found:
                    yield done()
                key, found = conversation, _Conversation()
            found.add(*facts)
    if found:
        yield done()


def _cleaned(turns: DataFrame) -> DataFrame:
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``conv_id, turn, role, text``: its faults, and the cost and letters of the edits.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each other.
    """
    rows = _cleaned(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    facts = rows.select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest"),
    )
    return facts.mapInArrow(_plans, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PLAN}")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's edits. Its plan stands before its turns, and once more after them,
    where the turns to put in at the end are still to be written."""
    letters, place, state, written = iter(""), 0, BEGIN, hashlib.sha256()
    for batch in batches:
        out = []

        def put(conversation: object, role: str, text: str) -> None:
            nonlocal place, state
            written.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            place, state = place + 1, ALLOWED[state][role[0]]
            out.append((conversation, place, role, text, written.hexdigest()))

        for conversation, part, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if part == 0:
                letters, place, state, written = iter(text), 0, BEGIN, hashlib.sha256()
                continue
            for letter in letters:
                if letter == "I":
                    put(conversation, ROLES[DUE[state]], "")
                    continue
                if letter != "D":
                    put(conversation, role if letter == "K" else ROLES[DUE[state]], text)
                break
        kinds = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 3]
        columns = [list(c) for c in zip(*out)] or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "place", "role", "text", "sha256"])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 1, ``role``, ``text``, and the digest of all lines
    ``role:text`` up to this one, joined by newlines. ``plans`` are those of the same turns."""
    edits = lambda part: plans.select("conv_id", F.lit(part).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _cleaned(turns).withColumn("part", F.lit(1)).unionByName(edits(0)).unionByName(edits(2))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string, sha256 string"
    return rows.select("conv_id", "part", "role", "text").mapInArrow(_repaired, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation and the digest of its repaired lines."""
    plans = saved(plan_repairs(turns))
    last = apply_repairs(turns, plans).groupBy(F.col("conv_id").alias("of")).agg(F.max_by("sha256", "place").alias("repaired_sha256"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    joined = plans.join(last, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
