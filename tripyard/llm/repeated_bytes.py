"""Removal of byte strings that occur twice, by suffix arrays over passages that may repeat.

A string of ``SPAN_BYTES`` bytes is filed under its anchor, the run of ``GRAM_BYTES`` bytes with the
least hash in it (the leftmost, if several). Equal strings have equal anchors, so only strings whose
anchor occurs twice can repeat. Their passages are dealt by anchor to shards of bounded size:

1. A shard's suffix array is sorted by prefix doubling that refines unsettled groups only, as
   Larsson and Sadakane do. Strings that are still in one group at the full length are equal.
2. Where the passages of one anchor fill several shards, the sorted strings of the earlier shards
   are searched by binary search for those of the next, so matches across shards count too.

Equal passages enter a shard once, with their number. Documents equal as a whole are settled by
digest, and one of them stands for all.

Defined results: NULL text is empty; rows that repeat an id are the same document and yield one
row; rows without an id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.llm.saved import saved
from tripyard.sources.tables import table_path

SPAN_BYTES = 200
GRAM_BYTES = 32
SHARD_BYTES = 1 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, anchor place and anchor of every string that lies within one row."""
    n = len(data) - SPAN_BYTES + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, np.zeros(0, np.uint64)
    places = np.arange(len(data) - GRAM_BYTES + 1)
    grams = wh.sum_hashes(wh.prefix_sums(wh.BYTE_CODES[data]), places, places + GRAM_BYTES)
    least = wh.window_minima((grams & _HIGH) | places.astype(np.uint64), SPAN_BYTES - GRAM_BYTES + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    starts = np.flatnonzero(np.arange(n) + SPAN_BYTES <= offsets[1:][rows])
    at = (least[starts] & ~_HIGH).astype(np.int64)
    return rows[starts], starts, at, grams[at]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal entries in all columns begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in wh.slices(batch, "text", wh.SLICE_BYTES // 2):
            data, offsets = wh.text_bytes(part.column("text"))
            rows, _, at, anchors = _strings(data, offsets)
            first = _changes(rows, at)
            bounds = np.searchsorted(rows[first], np.arange(part.num_rows + 1))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
            columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(digests, pa.binary())]
            columns.append(wh.lists(anchors[first].view(np.int64), bounds, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "digest", "anchors"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages around each row's repeated anchors: all strings with that anchor, as one text."""
    for batch in batches:
        for part in wh.slices(batch, "text", wh.SLICE_BYTES // 2):
            data, offsets = wh.text_bytes(part.column("text"))
            rows, starts, at, anchors = _strings(data, offsets)
            wanted = part.column("repeated")
            owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy())).astype(np.uint64)
            wanted = wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            first = _changes(rows, at)
            last = np.append(first[1:], len(rows))[: len(first)] - 1
            marked = np.isin(wh.mix(anchors[first] + rows[first].astype(np.uint64)), wh.mix(wanted + owner))
            first, last = first[marked], last[marked]
            spans = zip(starts[first], starts[last] + SPAN_BYTES)
            columns = [
                part.column("doc_id").take(pa.array(rows[first])),
                pa.array(starts[first] - offsets[rows[first]]),
                pa.array(anchors[first].view(np.int64)),
                pa.array([data[a:b].tobytes() for a, b in spans], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "anchor", "passage"])


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``SPAN_BYTES`` bytes, and each suffix's group.

    Two suffixes of at least that length are in one group exactly if those bytes are equal.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(SPAN_BYTES + 8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : n + k]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + SPAN_BYTES, np.int64)
    begins = _changes(key[order])
    rank[order] = np.repeat(begins, np.diff(np.append(begins, n))) + 1
    depth = 8
    while depth < SPAN_BYTES:
        step = min(depth, SPAN_BYTES - depth)
        ranks = rank[order]
        begins = _changes(ranks)
        sizes = np.diff(np.append(begins, n))
        open_ = np.flatnonzero(np.repeat(sizes > 1, sizes))  # places in order of unsettled groups
        if not len(open_):
            break
        members = order[open_]
        pair = (rank[members].astype(np.uint64) << np.uint64(32)) | rank[members + step].astype(np.uint64)
        turn = np.argsort(pair, kind="stable")
        members, pair = members[turn], pair[turn]
        order[open_] = members
        begins = _changes(pair)
        rank[members] = np.repeat(open_[begins], np.diff(np.append(begins, len(members)))) + 1
        depth += step
    return order, rank[:n]


def repeated_strings(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of a shard in suffix order: passage, offset in it, hash, and whether it occurs twice."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    sizes = np.array([len(p) for p in passages])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order, group = suffix_array(data)
    order = order[order + SPAN_BYTES <= bounds[1:][owner[order]]]
    begins = _changes(group[order])
    sizes = np.diff(np.append(begins, len(order)))
    twice = np.repeat(sizes > 1, sizes)
    hashes = wh.sum_hashes(wh.prefix_sums(wh.BYTE_CODES[data]), order, order + SPAN_BYTES)
    return owner[order], order - bounds[:-1][owner[order]], hashes, twice


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur twice among passages that arrive sorted by anchor, as runs of offsets."""
    # Strings of the earlier shards of the anchor that goes on: sorted hashes, digests and offsets.
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    last, earlier = None, none

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        nonlocal last, earlier
        anchors, digests, copies = (np.array([r[k] for r in rows], np.int64) for k in (0, 1, 3))
        owner, offset, hashes, twice = repeated_strings([r[2] for r in rows])
        twice |= copies[owner] > 1
        seen = earlier if anchors[0] == last else none
        found = np.zeros((3, 0), np.int64)
        if len(seen[0]):
            at = np.minimum(np.searchsorted(seen[0], hashes), len(seen[0]) - 1)
            hit = seen[0][at] == hashes
            twice |= hit
            back = np.unique(at[hit])
            found = np.stack([np.full(len(back), last), seen[1][back], seen[2][back]])
        going = anchors[owner] == anchors[-1]
        old = seen if anchors[0] == anchors[-1] else none
        joined = [np.concatenate([o, n[going]]) for o, n in zip(old, (hashes, digests[owner], offset))]
        kept = np.unique(joined[0], return_index=True)[1]
        last, earlier = anchors[-1], tuple(c[kept] for c in joined)
        turn = np.lexsort((offset[twice], owner[twice]))
        owner, offset = owner[twice][turn], offset[twice][turn]
        if len(owner):
            first = _changes(owner, offset - np.arange(len(offset)))
            runs = np.stack([anchors[owner[first]], digests[owner[first]], offset[first], np.diff(np.append(first, len(owner)))])
        else:
            runs = np.zeros((4, 0), np.int64)
        runs = np.concatenate([runs, np.concatenate([found, np.ones((1, found.shape[1]), np.int64)])], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in runs], ["anchor", "digest", "offset", "size"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "passage", "copies"))):
            rows.append(row)
            held += len(row[2])
            if held >= SHARD_BYTES:
                yield settle(rows)
                rows, held = [], 0
    if rows:
        yield settle(rows)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and digest the bytes that stay when the listed runs of strings go."""
    for batch in batches:
        out = []
        for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "sizes"))):
            data = np.frombuffer(text.encode(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.array(starts) + np.array(sizes) + SPAN_BYTES - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).digest()))
        columns = [pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "removed", "spans", "left"])


def _repeated_runs(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs of strings that occur twice among the documents of ``firsts``, by document."""
    held = firsts.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = held.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    marks = held.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))
    passages = texts.join(marks, "doc_id").mapInArrow(_passages, "doc_id long, start long, anchor long, passage binary")
    passages = passages.withColumn("digest", F.xxhash64("passage"))
    # places, not rows, are counted: a document whose row is repeated doesn't repeat itself
    place = F.struct("doc_id", "start")
    copies = F.when(F.min(place) < F.max(place), 2).otherwise(1).cast("long").alias("copies")
    different = passages.groupBy("anchor", "digest").agg(F.first("passage").alias("passage"), copies)
    sharded = different.repartition("anchor").sortWithinPartitions("anchor")
    runs = sharded.mapInArrow(_shards, "anchor long, digest long, offset long, size long")
    return passages.join(runs, ["anchor", "digest"]).select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "size")


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its bytes, how many go in how many spans, and the digest of the rest."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    read = texts.mapInArrow(_anchors, "doc_id long, n_bytes long, digest binary, anchors array<long>")
    read = saved(read.dropDuplicates(["doc_id"]))
    long = read.filter(F.col("n_bytes") >= SPAN_BYTES)
    same = long.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    starting = long.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    gone = _repeated_runs(texts, starting).groupBy("doc_id")
    gone = gone.agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    left = texts.join(gone, "doc_id").mapInArrow(_without, "doc_id long, removed long, spans long, left binary")
    copied = F.col("copies") > 1
    sizes = read.select("doc_id", "n_bytes", "digest").join(same, "digest", "left")
    return sizes.join(left.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.coalesce("left", "digest")))).alias("kept_sha256"),
    )


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the documents table that stay once repeated strings are gone."""
    return drop_repeated_bytes(spark.read.parquet(table_path(data_dir, "documents")))
