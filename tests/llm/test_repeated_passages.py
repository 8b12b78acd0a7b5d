import hashlib
import random
import re

from pyspark.sql import types as T

from tripyard.llm.repeated_passages import WINDOW_WORDS, drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """Plain restatement: a window goes when a document with a smaller id has it too."""
    words = {i: WORD.findall(text or "") for i, text in rows}
    earliest = {}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW_WORDS + 1):
            earliest.setdefault(tuple(words[i][k : k + WINDOW_WORDS]), i)
    out = set()
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - WINDOW_WORDS + 1):
            if earliest[tuple(own[k : k + WINDOW_WORDS])] < i:
                gone.update(range(k, k + WINDOW_WORDS))
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        out.add((i, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def test_passages_equal_a_window_by_window_search(spark):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["é x", "Ω"]
    passages = [[draw.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 40, 90)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "short text")]
    for i in range(4, 80):
        words = []
        for _ in range(draw.randint(1, 6)):
            own = [draw.choice(vocabulary) for _ in range(draw.randint(0, 30))]
            shared = draw.choice(passages)
            cut = draw.randint(0, len(shared) - 1)
            words += own + (shared[cut:] if draw.random() < 0.5 else shared)
        rows.append((i, draw.choice([" ", "\n", "  "]).join(words)))
    rows += [(100 + i, rows[10 + i % 3][1]) for i in range(9)]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
    found = drop_repeated_passages(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in found.collect()} == expected(rows)
    assert drop_repeated_passages(spark.createDataFrame([], schema)).count() == 0
