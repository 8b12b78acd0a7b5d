import random
import re

import numpy as np

from tripyard.llm.token_counts import STRETCH, build, count_pieces, count_tokens


def greedy(text, pieces):
    total = 0
    for part in re.findall(rb" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+(?=\x20[^\x20\x09-\x0D])|[\x20\x09-\x0D]+", (text or "").encode()):
        while part:
            size = next(n for n in range(len(part), 0, -1) if n == 1 or part[:n] in pieces)
            part, total = part[size:], total + 1
    return total


def test_counts_equal_greedy_splitting(spark):
    draw = random.Random(1)
    letters = "aab c\né"
    pieces = {"".join(draw.choice(letters) for _ in range(draw.randint(2, 7))).encode() for _ in range(300)}
    texts = [None, "", " ", "\n\n a", "  b", "a" * 5000] + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 80))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in count_tokens(rows, build(list(pieces))).collect()}
    assert found == {k: greedy(t, pieces) for k, t in enumerate(texts)}


def test_long_texts_without_spaces():
    draw = random.Random(2)
    pieces = [bytes(draw.choice(b"abc") for _ in range(draw.randint(2, 9))) for _ in range(200)] + [b"a" * 7, b"a" * 3]
    texts = [bytes(draw.choice(b"abc") for _ in range(n)) for n in (1, STRETCH, STRETCH + 1, 20 * STRETCH + 5)] + [b"a" * 5000, b"ab" * 3000]
    ends = np.cumsum([len(t) for t in texts])
    found = count_pieces(build(pieces), np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[:-1]), ends)
    assert found.tolist() == [greedy(t.decode(), {*pieces}) for t in texts]
