"""Benchmark items inside documents, found with a generalised suffix automaton.

The automaton holds every run of words of the items. A document's words stream through it; the
state gives the longest run that ends at each word and also occurs in an item. A run of
``WINDOW_WORDS`` words of an item, or the whole of a shorter item, is contamination.

A window is filed under the least hash of the word pairs in it. Runs of windows with one such anchor,
of items and of documents alike, meet in a task that holds the automaton of its own block of anchors,
so neither a task nor the Spark driver ever holds all items. Documents send only windows whose word
pairs all occur in items, as far as a bit map of fixed size tells. Blocks exist in ``COPIES`` copies,
among which the documents are dealt, so a passage that many of them share is not searched by one task.

Defined results: NULL and empty texts have no words and no hits; items without words never occur;
items without an id count as hits but are not listed; repeated items are one item; an empty item
table finds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.llm.saved import saved
from tripyard.sources.tables import table_path

WINDOW_WORDS = 10
#: Words of items in one automaton, about.
BLOCK_WORDS = 200_000
#: Tasks that share the documents of one block.
COPIES = 16
#: Bits of the map of word pairs in items.
MAP_BITS = 1 << 26
#: Hits in a row of so many words stay: a bare answer such as a name stands in texts of any kind.
MOST_WORDS = 2
#: Largest share of a document's words that may be cut out; beyond it the document is dropped.
MOST_SHARE = 0.5


class ItemAutomaton:
    """States of all runs of item words; ``windows`` and ``whole`` say which runs are matches."""

    def __init__(self, items: list[tuple[str | None, list[int]]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, set] = {}
        self.whole: dict[int, set] = {}
        ends = [self._add(words) for _, words in items]
        short = {end for end, (_, words) in zip(ends, items) if len(words) < WINDOW_WORDS}
        self.above = [0] * len(self.link)  # the nearest whole item that ends each run
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in short else self.above[self.link[state]]
        for end, (item, words) in zip(ends, items):
            if len(words) < WINDOW_WORDS:
                self.whole.setdefault(end, set()).add(item)
                continue
            state = 0
            for k, word in enumerate(words):
                state = self.step[state][word]
                if k + 1 >= WINDOW_WORDS:
                    self.windows.setdefault(self.window_state(state), set()).add(item)

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run that ends ``state`` and ``word``, cut out of a longer one if needed."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _add(self, words: list[int]) -> int:
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self._split(last, word, self.step[last][word])
                continue
            new, state = self._new(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.step[state]:
                self.step[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.step[state][word])
            last = new
        return last

    def window_state(self, state: int) -> int:
        """The state that holds the last ``WINDOW_WORDS`` words of a longer run."""
        while self.length[self.link[state]] >= WINDOW_WORDS:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Last word, number of words and items of each match in a stream of words."""
        state, long = 0, 0
        for k, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                long = self.length[state]
            if word not in self.step[state]:
                continue
            state, long = self.step[state][word], long + 1
            if long >= WINDOW_WORDS:
                found = self.windows.get(self.window_state(state))
                if found:
                    yield k, WINDOW_WORDS, found
            short = self.above[state]
            if short and self.length[short] > long:
                short = self.above[self.link[short]]
            while short > 0:
                yield k, self.length[short], self.whole[short]
                short = self.above[self.link[short]]


def _runs(words: wh.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bits of all word pairs, and of the single words, in the map of what items hold."""
    return tuple((h % np.uint64(MAP_BITS)).astype(np.int64) for h in (wh.run_hashes(words.hashes, 2), words.hashes))


def _item_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in wh.slices(batch, "text"):
            words = wh.words_of(part.column("text"), wh.ALPHANUMERIC, lower=True)
            pairs, single = _runs(words)
            alone = words.first[:-1][np.diff(words.first) == 1]
            bits = np.concatenate([pairs[wh.within_rows(words.first, 2, len(pairs))], single[alone]])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(bits))], ["bit"])


def _windows(words: wh.Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor of each run of wanted windows of ``size`` words with one anchor."""
    rows = wh.rows_of(words.first)
    at = np.flatnonzero(wanted & wh.within_rows(words.first, size, len(wanted)))
    if not len(at):
        return at, at, at
    anchors = wh.window_minima(words.hashes if size == 1 else wh.run_hashes(words.hashes, 2), max(size - 1, 1))[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (anchors[1:] != anchors[:-1]) | (rows[at[1:]] != rows[at[:-1]])
    return at[new], at[np.append(new[1:], True)] + size, anchors[new].view(np.int64)


def _pieces(sizes: list[int], bits: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over texts that gives the number of words and the runs of windows, filed by anchor.

    With a map of bits these are the windows of every size whose pairs it holds; without one, those
    of an item: all of the greatest size, or the whole of a shorter text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text"):
                words = wh.words_of(part.column("text"), wh.ALPHANUMERIC, lower=True)
                counts, found = np.diff(words.first), []
                known = None if bits is None else [(bits[x >> 6] >> (x & 63) & 1).astype(bool) for x in _runs(words)]
                for size in sizes:
                    n = len(words.hashes) - size + 1
                    if n <= 0:
                        continue
                    if known is None:
                        wanted = np.repeat(np.minimum(counts, WINDOW_WORDS) == size, counts)[:n]
                    else:
                        wanted = wh.window_minima(known[size == 1], max(size - 1, 1))
                    found.append(_windows(words, size, wanted))
                begins, ends, anchors = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
                order = np.argsort(begins, kind="stable")
                begins, ends, anchors = begins[order], ends[order], anchors[order]
                bounds = np.append(0, np.cumsum(ends - begins))
                each = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], ends - begins)
                starts = begins - words.first[np.searchsorted(words.first, begins, side="right") - 1]
                fields = [pa.array(anchors, pa.int64()), pa.array(starts, pa.int32()), wh.lists(words.hashes[each].view(np.int64), bounds, pa.int64())]
                pieces = pa.StructArray.from_arrays(fields, ["anchor", "start", "words"])
                pieces = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), pieces)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pieces], ["id", "n_words", "pieces"])

    return cut


PIECES = "n_words long, pieces array<struct<anchor: long, start: int, words: array<long>>>"


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words hit and items found in pieces of documents; the pieces of a block's items come first."""
    group, items, automaton = None, [], None
    for batch in batches:
        out = []
        for block, copy, digest, item, start, words in zip(*(c.to_pylist() for c in batch.columns)):
            if group != (block, copy):
                group, items, automaton = (block, copy), [], None
            if digest is None:
                items.append((item, words))
                continue
            automaton = automaton or ItemAutomaton(items)
            hits, names = set(), set()
            for k, n, which in automaton.matches(words):
                hits.update(range(start + k - n + 1, start + k + 1))
                names |= which
            if hits:
                out.append((digest, sorted(hits), sorted(names - {None})))
        columns = list(zip(*out)) or [[], [], []]
        kinds = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["digest", "hits", "items"])


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _search(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For rows of ``id, text``, the number of words of each row; and the words hit and the items found
    in each text with any, by the text's digest."""
    items = items.select(F.col("item_id").cast("string").alias("id"), "text").distinct()
    own = saved(items.mapInArrow(_pieces(list(range(1, WINDOW_WORDS + 1)), None), f"id string, {PIECES}"))
    size = F.least("n_words", F.lit(WINDOW_WORDS)).cast("int")
    sizes, total = own.filter("n_words > 0").agg(F.collect_set(size), F.sum("n_words")).first()
    slots = items.mapInArrow(_item_bits, "bit long").groupBy(F.expr("bit div 64").alias("slot"))
    slots = slots.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(MAP_BITS // 64, np.int64)  # at most this size on the driver, however many items there are
    bits[slots.slot] = slots.bits

    texts = docs.select(F.struct("id", _digest("text").alias("digest")).alias("id"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    texts = saved(texts.mapInArrow(_pieces(sorted(sizes), bits), f"id {id_type}, {PIECES}").select("id.*", "n_words", "pieces"))
    block = F.pmod(F.xxhash64("piece.anchor"), F.lit((total or 0) // BLOCK_WORDS + 1)).alias("block")
    piece = F.explode("pieces").alias("piece")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))).alias("copy")
    sought = own.select("id", piece).select(block, copies, F.lit(None).cast("binary").alias("digest"), F.col("id").alias("item"), "piece.start", "piece.words")
    copy = F.pmod(F.xxhash64("digest", "piece.start"), F.lit(COPIES)).alias("copy")
    streamed = texts.select("digest", piece).select(block, copy, "digest", F.lit(None).cast("string").alias("item"), "piece.start", "piece.words")
    met = sought.unionByName(streamed).repartition("block", "copy").sortWithinPartitions("block", "copy", F.col("digest").asc_nulls_first())
    hits = met.mapInArrow(_match, "digest binary, hits array<int>, items array<string>").groupBy("digest")
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hits", "items")]
    return texts.drop("pieces"), saved(hits.agg(*merged))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its number of words, the words hit and the ids of the items found."""
    texts, hits = _search(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), items)
    found = [F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c) for c in ("hits", "items")]
    return texts.join(hits, "digest", "left").select(F.col("id").alias("doc_id"), "n_words", *found)


def _cutter(most_words: int | None, most_share: float | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over searched documents that cuts long hits out and leaves out covered documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text"):
                texts, kept = part.column("text"), np.ones(part.num_rows, bool)
                hit = np.flatnonzero(np.diff(part.column("hits").offsets.to_numpy()))
                if len(hit):
                    words = wh.words_of(texts, wh.ALPHANUMERIC, lower=True)
                    data, offsets = wh.text_bytes(texts)
                    texts = texts.to_pylist()
                for row in hit:
                    hits = np.array(part.column("hits")[row].as_py())
                    spans = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
                    spans = [x for x in spans if len(x) > (most_words or 0)]
                    n = words.first[row + 1] - words.first[row]
                    kept[row] = most_share is None or sum(map(len, spans)) <= most_share * n
                    if kept[row] and spans and most_words is not None:
                        # Up to the next word, so the marks and spaces after a hit go with it.
                        starts = np.append(words.starts[words.first[row] : words.first[row + 1]], offsets[row + 1])
                        ends = [offsets[row], *(starts[x[-1] + 1] for x in spans)]
                        begins = [*(starts[x[0]] for x in spans), offsets[row + 1]]
                        texts[row] = b"".join(data[a:b].tobytes() for a, b in zip(ends, begins)).decode()
                done = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
                yield done.filter(pa.array(kept))

    return cut


def remove_items(
    docs: DataFrame, items: DataFrame, most_words: int | None = MOST_WORDS, most_share: float | None = MOST_SHARE
) -> DataFrame:
    """The documents without the passages of the items; all columns are kept.

    Words hit in a row are one span. Spans of more than ``most_words`` words are cut out of the
    text, and a document is dropped only if they make up more than ``most_share`` of its words.
    Either limit can be None: then nothing is cut, and all hits count for the share, or no
    document is dropped. Every row is judged by its own text, whatever its id.
    """
    hits = _search(docs.select(F.lit(None).cast("long").alias("id"), "text"), items)[1].select("digest", "hits")
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc_id")
    found = docs.select(others, "text", _digest("text").alias("digest")).join(hits, "digest", "left")
    rest = found.select("doc_id", "text", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"))
    rest = rest.mapInArrow(_cutter(most_words, most_share), rest.select("doc_id", "text").schema)
    return rest.select("doc_id.*", "text").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document of the documents table."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_items(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
