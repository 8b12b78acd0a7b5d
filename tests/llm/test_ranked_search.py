import math
import random
import re
from collections import Counter

import pytest

from tripyard.llm import ranked_search

TERM = re.compile(ranked_search.TERM)
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def ranked(docs, items, most):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        found = []
        for doc, c in counts:
            damped = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damped))
                for t in words
                if t in c
            )
            if score:
                found.append((-score, doc is None, doc or 0))
        out += [(item, k + 1, None if none else doc, -score) for k, (score, none, doc) in enumerate(sorted(found)[:most])]
    return sorted(out, key=str)


def made_up_tables():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["É", "Ü1", "THE"]
    text = lambda n: " ".join(draw.choice(words[: draw.choice([5, 63])]) for _ in range(n))
    docs = [(k, text(draw.randint(0, 30))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, " ?! "), (None, docs[3][1]), (7, docs[7][1]), (403, text(40_000)), (404, "the The THE-thé")]
    items = [(k, text(draw.randint(1, 12))) for k in range(12)] + [(20, None), (21, "unknown"), (None, "the w1"), (3, "w59 w58"), (0, "w1")]
    return docs, items


@pytest.mark.parametrize("items_at_once", [500, 5])
def test_ranks_equal_a_plain_search(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "PART_ITEMS", items_at_once)
    docs, items = made_up_tables()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, score int")
    found = ranked_search.search(rows.repartition(3), wanted, most=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    blank = spark.createDataFrame([(1, 1, None), (2, 2, " ")], none.schema)
    for docs, items in ((none, some), (some, none), (blank, some), (some, blank)):
        assert ranked_search.search(docs, items).collect() == []
