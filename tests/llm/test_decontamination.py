import random
import re

from tripyard.llm import decontamination
from tripyard.llm.decontamination import WINDOW_WORDS, ItemAutomaton, find_items, remove_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def split(text):
    return WORD.findall(lowered(text))


def expected(docs, items):
    out = {}
    for i, text in docs:
        words, hits, found = split(text), set(), set()
        for item, other in items:
            own = split(other)
            n = min(len(own), WINDOW_WORDS)
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else ()
            for k in range(len(words) - n + 1):
                if n and tuple(words[k : k + n]) in windows:
                    hits.update(range(k, k + n))
                    found.add(item)
        out[i] = (len(words), sorted(hits), sorted(found - {None}))
    return out


def without_spans(text, hits, most_words, most_share):
    """Plain restatement: the text that stays, or False for a document that is dropped."""
    words = list(WORD.finditer(lowered(text)))
    spans = []
    for k in hits:
        if spans and spans[-1][1] == k:
            spans[-1][1] = k + 1
        else:
            spans.append([k, k + 1])
    spans = [(a, b) for a, b in spans if b - a > (most_words or 0)]
    if most_share is not None and sum(b - a for a, b in spans) > most_share * len(words):
        return False
    for a, b in reversed(spans if most_words is not None else []):
        text = text[: words[a].start()] + (text[words[b].start() :] if b < len(words) else "")
    return text


def test_hits_equal_a_search_for_every_window(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(25)] + ["Éa", "über", "B2"]
    run = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", run(draw.choice([1, 3, 4, 9, 10, 11, 25]))) for k in range(1, 30)]
    items = [x for x in items if len(split(x[1])) > 1] + [("one", "single"), ("copy", items[3][1]), ("none", None), ("blank", " .,"), (None, run(12))]
    docs = [(0, None), (1, ""), (2, "a Single word"), (3, "?!")]
    for i in range(4, 90):
        texts = [draw.choice(items)[1] or "" for _ in range(2)]
        docs.append((i, f"{run(draw.randint(0, 30))}, {texts[0].upper() if texts[0].isascii() else texts[0]}-{run(6)}\n{texts[1][5:]}"))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "text")
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in find_items(frame, table).collect()}
    truth = expected(docs, items)
    assert found == truth
    clean = {r.doc_id for r in remove_items(frame, table, most_words=None, most_share=0.0).collect()}
    assert clean == {i for i, (_, hits, _) in truth.items() if not hits}
    for limits in [(2, 0.5), (0, None), (None, 0.3), (9, 0.9)]:
        rest = {i: without_spans(text, truth[i][1], *limits) for i, text in docs}
        found = remove_items(frame, table, *limits).collect()
        assert {r.doc_id: r.text for r in found} == {i: text for i, text in rest.items() if text is not False}
    assert find_items(frame, table.limit(0)).filter("size(hits) > 0").count() == 0
    assert find_items(frame.limit(0), table).count() == 0


def test_items_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    draw = random.Random(5)
    run = lambda n: " ".join(f"w{draw.randint(0, 9)}" for _ in range(n))
    items = [(f"i{k}", run(draw.choice([2, 5, 10, 60]))) for k in range(25)]
    docs = [(k, f"{run(20)} {draw.choice(items)[1]} {run(5)}") for k in range(60)]
    docs += [(100, " ".join([items[0][1]] * 3000)), (100, items[1][1]), (None, items[1][1])]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    truth = [(i, *expected([(i, text)], items)[i]) for i, text in docs]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, truth))


def test_building_grows_in_line_with_the_items():
    draw = random.Random(6)
    items = [(str(k), [draw.randint(0, 5000) for _ in range(draw.choice([5, 40]))]) for k in range(20_000)]
    automaton = ItemAutomaton(items)
    assert any("7" in which for _, _, which in automaton.matches(items[7][1]))


def test_a_long_document_loses_only_the_passage(spark):
    own = [f"own{k}" for k in range(500)]
    question = [f"q{k}" for k in range(12)]
    docs = [(1, " ".join(own[:250] + question + own[250:]), "a"), (None, "Well: " + " ".join(question), "b"), (3, "They said yes.", "c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    items = spark.createDataFrame([("long", " ".join(question)), ("answer", "Yes")], "item_id string, text string")
    assert {tuple(r) for r in remove_items(frame, items).collect()} == {(1, " ".join(own), "a"), docs[2]}
