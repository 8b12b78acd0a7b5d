"""Ranked search of all documents for every item, one group of terms after another.

Documents are cut into blocks, and each block into lists: per term of the items, the documents that
hold it. Terms belong to ``OWNERS`` owners. An item goes through them in turn, as one row per block
that carries the scores of the documents found so far; at each owner it meets the lists of that
owner's terms, which add to the scores. Last, it meets the block's ids and keeps its best documents,
and the best of all blocks are ranked. Scores are whole numbers, so the order of adding has no effect.

No step holds more than one block's lists and scores, however common a term is. The items are taken in
parts of about ``PART_ITEMS`` items and ``PART_CHARS`` characters, whose terms every task knows by hash.

A term's weight falls with the number of documents that hold it, and its share in a score rises with
its count in the document and falls with the document's length against the mean.

Defined results: NULL and empty texts have no terms, so they are never found, and items without terms
find nothing. Rows with the same item id are one item. Every document row is ranked for itself, also
without an id or with one that others have; among equal scores a NULL id is last. Empty tables give no
rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.llm.saved import saved
from tripyard.sources.tables import table_path

#: Characters of a term, once A-Z are lower-cased: digits, letters and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
OWNERS = 4
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 4096, 1 << 20
PART_ITEMS, PART_CHARS = 500, 4 << 20

LISTS = "block long, term int, rows array<int>, counts array<int>, lengths array<int>"
BUNDLES = "block long, item int, rows array<int>, scores array<long>"


def item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def _term_lists(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over documents that gives each block's lists of ``terms`` (sorted hashes), and a list
    without a term that has the block's ids and lengths."""

    def block(number: int, found: list[tuple]) -> pa.RecordBatch:
        """Turn counts by document into lists by term."""
        ids, lengths, row, term, count = (list(x) for x in zip(*found))
        lengths = np.concatenate(lengths)
        sizes = np.cumsum([0, *(len(x) for x in ids)])
        row = np.concatenate([r + start for r, start in zip(row, sizes)])
        term, count = np.concatenate(term), np.concatenate(count)
        order = np.argsort(term, kind="stable")
        row, term, count = row[order], term[order], count[order]
        first = np.flatnonzero(np.diff(term, prepend=-1))
        bounds = np.concatenate([first, [len(row)], [len(row) + len(lengths)]])
        everyone = np.arange(len(lengths))
        columns = [
            pa.array(np.full(len(first) + 1, (TaskContext.get().partitionId() << 32) + number)),
            pa.array([*term[first], None], pa.int32()),
            wh.lists(np.concatenate([row, everyone]), bounds, pa.int32()),
            wh.lists(np.concatenate([count, everyone * 0]), bounds, pa.int32()),
            wh.lists(np.concatenate([lengths[row], lengths]), bounds, pa.int32()),
            pa.array([*[None] * len(first), pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "term", "rows", "counts", "lengths", "ids"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found, documents, entries = 0, [], 0, 0
        for batch in batches:
            for part in wh.slices(batch, "text"):
                words = wh.words_of(part.column("text"), wh.ALPHANUMERIC, lower=True)
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[at] == words.hashes
                held, count = np.unique(wh.rows_of(words.first)[known] * len(terms) + at[known], return_counts=True)
                found.append((part.column("doc_id"), np.diff(words.first), held // len(terms), held % len(terms), count))
                documents, entries = documents + part.num_rows, entries + len(held)
                if documents >= BLOCK_DOCUMENTS or entries >= BLOCK_ENTRIES:
                    yield block(number, found)
                    number, found, documents, entries = number + 1, [], 0, 0
        if found:
            yield block(number, found)

    return work


def _add_terms(wanted: dict[int, np.ndarray], weights: np.ndarray, mean: tuple[int, int]) -> Callable:
    """One owner's stage on one block: the terms that each item wants there add to its scores."""
    documents, words = mean

    def stage(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        block = (lists if lists.num_rows else bundles).column("block")[0].as_py()
        shares, size = {}, 0
        lists = lists.combine_chunks()
        for term, rows, counts, lengths in zip(*(lists.column(c) for c in ("term", "rows", "counts", "lengths"))):
            rows, count, length = (x.values.to_numpy().astype(np.int64) for x in (rows, counts, lengths))
            damped = 10 + 90 * length * documents // words
            shares[term.as_py()] = rows, weights[term.as_py()] * (1_000_000_000 * count // (1000 * count + 8 * damped))
            size = max(size, int(rows[-1]) + 1)
        carried = {}
        for item, rows, scores in zip(*(bundles.column(c) for c in ("item", "rows", "scores"))):
            carried[item.as_py()] = rows.values.to_numpy(), scores.values.to_numpy()
            size = max(size, int(carried[item.as_py()][0][-1]) + 1)
        out = []
        for item in wanted.keys() | carried.keys():
            total = np.zeros(size, np.int64)
            if item in carried:
                total[carried[item][0]] = carried[item][1]
            for term in wanted.get(item, ()):
                if term in shares:
                    rows, share = shares[term]
                    total[rows] += share
            rows = np.flatnonzero(total)
            if len(rows):
                out.append((item, rows, total[rows]))
        bounds = np.cumsum([0, *(len(rows) for _, rows, _ in out)])
        joined = lambda k: np.concatenate([np.zeros(0, np.int64), *(x[k] for x in out)])
        columns = [
            pa.array([block] * len(out), pa.int64()),
            pa.array([x[0] for x in out], pa.int32()),
            wh.lists(joined(1), bounds, pa.int32()),
            wh.lists(joined(2), bounds, pa.int64()),
        ]
        return pa.Table.from_arrays(columns, ["block", "item", "rows", "scores"])

    return stage


def _best(most: int) -> Callable:
    """The last stage on one block: the best documents of each item by score, then id."""

    def stage(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        ids, out = lists.column("ids")[0].values, []
        for item, rows, scores in zip(*(bundles.column(c) for c in ("item", "rows", "scores"))):
            scores, rows = scores.values.to_numpy(), rows.values.to_numpy()
            least = np.partition(scores, -most)[-most] if len(scores) > most else 0
            good = np.flatnonzero(scores >= least)
            found = pa.table({"doc_id": ids.take(pa.array(rows[good])), "score": scores[good]})
            found = found.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, most)
            out.append(found.append_column("item", pa.array([item.as_py()] * found.num_rows, pa.int32())))
        empty = pa.table({"doc_id": ids.slice(0, 0), "score": pa.array([], pa.int64()), "item": pa.array([], pa.int32())})
        return pa.concat_tables([empty, *out]).select(["item", "doc_id", "score"])

    return stage


def _search_part(docs: DataFrame, wanted: DataFrame, most: int) -> DataFrame | None:
    """The best documents of each block for one part of the items, given as ``item_id, term``."""
    spark = docs.sparkSession
    pairs = wanted.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
    names = sorted({t for pair in pairs for t in pair.terms})
    if not names:
        return None
    hashes = wh.words_of(pa.array(names, pa.string()), wh.ALPHANUMERIC).hashes
    order = np.argsort(hashes)
    place = {names[k]: n for n, k in enumerate(order)}
    terms = [np.array([place[t] for t in pair.terms]) for pair in pairs]

    kind = docs.schema["doc_id"].dataType.simpleString()
    lists = saved(docs.select("doc_id", "text").mapInArrow(_term_lists(hashes[order]), f"{LISTS}, ids array<{kind}>"))
    whole = lists.where(F.col("term").isNull())
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x)
    documents, words = whole.agg(F.sum(F.size(F.filter("lengths", lambda x: x > 0))), F.sum(length)).first()
    if not words:
        return None
    held = lists.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum(F.size("rows")).alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("held") + 1))).cast("long")
    weights = np.zeros(len(names), np.int64)
    for term, value in held.select("term", weight).collect():
        weights[term] = value

    bundles = spark.createDataFrame([], BUNDLES)
    for owner in range(OWNERS):
        own = {item: t[t % OWNERS == owner] for item, t in enumerate(terms)}
        met = lists.where(F.col("term") % OWNERS == owner).drop("ids")
        stage = _add_terms(own, weights, (documents, words))
        bundles = bundles.groupBy("block").cogroup(met.groupBy("block")).applyInArrow(stage, BUNDLES)
    best = bundles.groupBy("block").cogroup(whole.groupBy("block")).applyInArrow(_best(most), f"item int, doc_id {kind}, score long")
    items = wanted.select(F.lit(0).alias("item"), "item_id").schema
    items = spark.createDataFrame([(k, pair.item_id) for k, pair in enumerate(pairs)], items)
    return best.join(F.broadcast(items), "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of ``doc_id, text`` for each item of ``item_id, text``: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``. Only scores above 0 count; equal ones go by id."""
    chars, count = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count(F.lit(1))).first()
    parts = max(chars // PART_CHARS, count // PART_ITEMS) + 1
    terms = item_terms(items)
    kinds = ", ".join(f"{name} {frame.schema[name].dataType.simpleString()}" for frame, name in ((items, "item_id"), (docs, "doc_id")))
    found = docs.sparkSession.createDataFrame([], f"{kinds}, score long")
    for part in range(parts):
        best = _search_part(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), most)
        found = found.unionByName(best) if best else found
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, of the whole documents table."""
    return search(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
