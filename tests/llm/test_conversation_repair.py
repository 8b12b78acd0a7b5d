"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

from tripyard.llm.conversation_repair import apply_repairs, cheapest_edits, plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
ENDS, SPACES = ".!?", " \t\n\v\f\r"


def every_way(turns):
    """Cost, letters and role initials of all edits, with up to two turns put in at any place."""
    fills = [(2 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    ways = fills
    for initial, fault in turns:
        choices = [(3, "D", "")]
        if fault not in ("b", "d"):
            extra = int(fault == "t")
            choices += [(extra, "K", initial or "-"), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        ways = [tuple(map(sum, zip(w[:1], c[:1], f[:1]))) + (w[1] + c[1] + f[1], w[2] + c[2] + f[2]) for w in ways for c in choices for f in fills]
    return ways


def test_edits_equal_the_best_of_all():
    draw = random.Random(3)
    cases = [[], [("s", "")], [("s", ""), ("a", "")], [("", ""), ("u", "")]]
    cases += [[(draw.choice(["s", "u", "a", " ", "u", "a"]), draw.choice(["", "", "t", "b", "d"])) for _ in range(draw.randint(1, 3))] for _ in range(60)]
    for turns in cases:
        best = min((cost, letters) for cost, letters, roles in every_way(turns) if re.fullmatch("(s?(ua)+)?", roles))
        assert cheapest_edits(turns) == best, turns


def test_a_long_conversation():
    turns = [("u", ""), ("a", "")] * 3000
    assert cheapest_edits(turns) == (0, "K" * 6000)


def rows_of_odd_conversations():
    draw = random.Random(4)
    rows = [(1, 0, "system", "Hi."), (1, 1, "user", "A"), (1, 1, "user", "A"), (1, 4, "assistant", " \t"), (2, None, None, None), (None, 3, "user", "x" * 200_000)]
    texts = ["Yes.", "No", "", None, "Yes. ", "(ok!)", "é?"]
    for conv in range(3, 40):
        rows += [(conv, draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(["user", "assistant", "system", None, ""]), draw.choice(texts)) for _ in range(draw.randint(1, 7))]
    return [(*row, "other") for row in rows]


def test_reports_follow_from_the_rows(spark):
    rows = rows_of_odd_conversations()
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, report in found.items():
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults = []
        for k, (_, role, text) in enumerate(turns):
            seen = (role, text) in [t[1:] for t in turns[:k]]
            end = text.rstrip(SPACES)
            faults.append("b" if not end else "d" if seen else "" if end[-1] in ENDS else "t")
        numbers = {t[0] for t in turns if t[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(list(zip(initials, faults)))
        lines, left, due = [], iter(turns), "user"
        for letter in audit:
            role, text = next(left)[1:] if letter != "I" else (None, "")
            if letter != "D":
                role = role if letter == "K" else due
                due = "assistant" if role == "user" else "user"
                lines.append(f"{role}:{text}")
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert tuple(report)[1:] == (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest), conv


def test_repaired_turns_alternate_and_need_no_repair(spark):
    turns = spark.createDataFrame(rows_of_odd_conversations(), SCHEMA)
    repaired = apply_repairs(turns, plan_repairs(turns)).withColumnRenamed("place", "turn").collect()
    for _, group in itertools.groupby(sorted(repaired, key=lambda r: (str(r.conv_id), r.turn)), key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))


def test_an_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
