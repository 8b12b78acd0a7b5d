import hashlib
import random
import re

from pyspark.sql import types as T

from tripyard.llm.exact_dedup import exact_duplicates
from tripyard.llm.near_dedup import SHINGLE_WORDS, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("component", T.StringType())]
)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < SHINGLE_WORDS:
        return {tuple(words)}
    return {tuple(words[k : k + SHINGLE_WORDS]) for k in range(len(words) - SHINGLE_WORDS + 1)}


def expected_groups(rows):
    """Plain restatement: compare all pairs of sets and follow the links."""
    sets = {i: shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def documents():
    """Originals, edited copies in long chains, a crowded group and odd rows, made up for the test."""
    draw = random.Random(11)
    vocabulary = [f"Word{k}" for k in range(900)] + ["é", "Ω"]
    rows = [(0, None, None), (1, "", None), (2, " \n ", None), (3, "Two words", None), (4, "two\tWORDS", None), (5, "two", None)]
    for base in range(25):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(5, 150))]
        for _ in range(60 if base == 0 else draw.randint(1, 5)):
            rows.append((len(rows), " ".join(words), "x"))
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    rows.append((len(rows), " ".join(draw.choice(vocabulary) for _ in range(60_000)), "long"))
    return rows


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rows = documents()
    docs = spark.createDataFrame(rows + rows[10:12], SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected_groups(rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_of_a_passage_are_linked_among_many_texts_that_embed_it(spark):
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows, pairs = [], []
    for _ in range(4):
        passage = words(44)
        for _ in range(1500):
            own = words(draw.randint(16, 40))
            at = draw.randint(0, len(own))
            rows.append((len(rows), " ".join(own[:at] + passage + own[at:]), None))
        pairs.append((passage, passage[:20] + words(1) + passage[21:]))
    for pair in pairs:
        rows += [(len(rows) + k, " ".join(text), None) for k, text in enumerate(pair)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).filter("NOT kept").select("doc_id", "component_id")
    first = len(rows) - 2 * len(pairs)
    assert {tuple(r) for r in found.collect()} == {(first + k + 1, first + k) for k in range(0, 2 * len(pairs), 2)}


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = documents() + [(10_000 + k, "the same text", None) for k in range(500)]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0
