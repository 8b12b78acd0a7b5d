import hashlib
import random
from collections import Counter

from tripyard.llm import repeated_bytes
from tripyard.llm.repeated_bytes import SPAN_BYTES, drop_repeated_bytes


def expected(rows):
    """Plain restatement: count every string of the length, then cover those that occur twice."""
    texts = {i: (text or "").encode() for i, text in rows}
    seen = {}
    for data in texts.values():
        for k in range(len(data) - SPAN_BYTES + 1):
            seen[data[k : k + SPAN_BYTES]] = seen.get(data[k : k + SPAN_BYTES], 0) + 1
    out = set()
    for i, data in texts.items():
        gone = bytearray(len(data))
        for k in range(len(data) - SPAN_BYTES + 1):
            if seen[data[k : k + SPAN_BYTES]] > 1:
                gone[k : k + SPAN_BYTES] = b"\1" * SPAN_BYTES
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(data), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def test_bytes_equal_a_string_by_string_search(spark):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 260, 900)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "ab" * 400), (4, passages[4] * 2), (5, "x" * 200), (6, "y" * 201)]
    for i in range(7, 60):
        shared = draw.choice(passages)
        rows.append((i, text(draw.randint(0, 300)) + shared[draw.randint(0, 40) :] + text(draw.randint(0, 300))))
    rows += [(100 + i, rows[20 + i % 2][1]) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in drop_repeated_bytes(frame).collect()} == expected(rows)
    assert drop_repeated_bytes(frame.limit(0)).count() == 0


def test_strings_that_differ_in_one_byte_are_not_equal():
    draw = random.Random(6)
    text = lambda n: bytes(draw.choice(b"ab") for _ in range(n))
    shared = [text(n) for n in (210, 260, 400)]
    passages = list({text(draw.randint(0, 60)) + draw.choice(shared)[draw.randint(0, 10) :] + text(draw.randint(0, 60)) for _ in range(40)})
    strings = {(i, k): p[k : k + SPAN_BYTES] for i, p in enumerate(passages) for k in range(len(p) - SPAN_BYTES + 1)}
    seen = Counter(strings.values())
    owner, offset, _, twice = repeated_bytes.repeated_strings(passages)
    assert dict(zip(zip(owner.tolist(), offset.tolist()), twice.tolist())) == {at: seen[s] > 1 for at, s in strings.items()}


def test_a_repeated_row_is_no_second_document(spark):
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("abcdefg ") for _ in range(n))
    shared = text(230)
    rows = [(1, text(300) + shared + text(300)), (2, text(250) + shared), (3, text(500))]
    frame = spark.createDataFrame(rows + rows[:1] + rows[2:], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_repeated_bytes(frame).collect()) == sorted(expected(rows))


def test_matches_across_shards_of_one_anchor():
    import pyarrow as pa

    draw = random.Random(2)
    core = bytes(draw.randrange(256) for _ in range(230))
    passages = [bytes(draw.randrange(256) for _ in range(20)) + core for _ in range(6)]
    batch = pa.table({"anchor": [7] * 6, "digest": list(range(6)), "passage": passages, "copies": [1] * 6}).to_batches()
    whole = repeated_bytes.SHARD_BYTES
    try:
        repeated_bytes.SHARD_BYTES = 300
        found = {(r["digest"], r["offset"] + k) for b in repeated_bytes._shards(iter(batch)) for r in b.to_pylist() for k in range(r["size"])}
    finally:
        repeated_bytes.SHARD_BYTES = whole
    assert found == {(d, 20 + k) for d in range(6) for k in range(31)}
