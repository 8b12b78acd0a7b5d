"""Removal of word passages that an earlier document already holds.

Windows of ``WINDOW_WORDS`` words are the edges of a De Bruijn graph whose nodes are the runs one
word shorter. Most edges of a corpus occur once, and most repeated ones lie on long paths without
a branch, so single edges are the exception here:

1. Every window is filed under its anchor, the run of ``ANCHOR_WORDS`` words with the least hash
   in it. Equal windows have equal anchors, so a window whose anchor only one document holds is
   unique, and only about a fifth of all positions are anchors.
2. Consecutive windows with the same repeated anchor are one path. Joins on whole paths settle all
   paths that occur unbranched: their windows share the document they first occur in, and the
   digests at both source coordinates confirm the match.
3. Where an anchor has different paths (a branch), each different path is opened once into its
   edges, and the edges are joined singly.

Documents with the same words throughout are settled first, by their digest.

Defined results: NULL, empty and blank texts have no words; rows that repeat an id are the same
document and yield one row; rows without an id are left out.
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

WINDOW_WORDS = 13
ANCHOR_WORDS = 4


def _windows(words: wh.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and anchor of every window of the slice."""
    runs = wh.run_hashes(words.hashes, ANCHOR_WORDS)
    anchors = wh.window_minima(runs, WINDOW_WORDS - ANCHOR_WORDS + 1) if len(words.hashes) >= WINDOW_WORDS else runs[:0]
    keep = np.flatnonzero(wh.within_rows(words.first, WINDOW_WORDS, len(anchors)))
    return wh.rows_of(words.first)[keep], keep, anchors[keep]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in wh.slices(batch, "text"):
            words = wh.words_of(part.column("text"))
            rows, _, anchors = _windows(words)
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
            rows, anchors = rows[new], anchors[new]
            order = np.lexsort((anchors, rows))
            rows, anchors = rows[order], anchors[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
            rows, anchors = rows[new], anchors[new]
            data, offsets = wh.text_bytes(part.column("text"))
            digests = [hashlib.sha256(b" ".join(data[a:b].tobytes().split())).digest() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(digests, pa.binary()),
                    wh.lists(anchors.view(np.int64), np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int64()),
                ],
                ["doc_id", "n_words", "digest", "anchors"],
            )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of windows with one repeated anchor; each row lists its own repeated anchors."""
    for batch in batches:
        for part in wh.slices(batch, "text"):
            words = wh.words_of(part.column("text"))
            rows, starts, anchors = _windows(words)
            wanted = part.column("repeated")
            owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
            wanted = wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            marked = np.isin(wh.mix(anchors + rows.astype(np.uint64)), wh.mix(wanted + owner.astype(np.uint64)))
            rows, starts, anchors = rows[marked], starts[marked], anchors[marked]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
            at = np.flatnonzero(new)
            edges = wh.run_hashes(words.hashes, WINDOW_WORDS)[starts]
            sizes = np.diff(np.append(at, len(rows)))
            sums = wh.prefix_sums(edges)
            bounds = np.append(at, len(rows))
            paths = wh.sum_hashes(sums, bounds[:-1], bounds[1:])
            checks = np.bitwise_xor.reduceat(wh.mix(edges + np.uint64(1)), at) if len(at) else edges
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(rows[at])),
                    pa.array(anchors[at].view(np.int64)),
                    pa.array(paths.view(np.int64)),
                    pa.array(checks.view(np.int64)),
                    pa.array(starts[at] - words.first[rows[at]], pa.int32()),
                    pa.array(sizes, pa.int32()),
                ],
                ["doc_id", "anchor", "path", "check", "start", "size"],
            )


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed paths."""
    for batch in batches:
        for part in wh.slices(batch, "text"):
            words = wh.words_of(part.column("text"))
            edges = wh.run_hashes(words.hashes, WINDOW_WORDS)
            listed = part.column("starts")
            rows = np.repeat(np.arange(part.num_rows), np.diff(listed.offsets.to_numpy()))
            starts = listed.flatten().to_numpy(zero_copy_only=False)
            sizes = part.column("sizes").flatten().to_numpy(zero_copy_only=False)
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows, starts = np.repeat(rows, sizes), np.repeat(starts, sizes) + within
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(rows)),
                    pa.array(starts, pa.int32()),
                    pa.array(edges[words.first[rows] + starts].view(np.int64)),
                ],
                ["doc_id", "start", "edge"],
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and digest the words that stay when the listed windows go."""
    for batch in batches:
        removed, digests = [], []
        for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "sizes"))):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.array(starts) + np.array(sizes) + WINDOW_WORDS - 1, -1)
            keep = np.cumsum(gone)[:-1] == 0
            removed.append(int(len(words) - keep.sum()))
            digests.append(hashlib.sha256(b" ".join([words[i] for i in np.flatnonzero(keep)])).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.binary())],
            ["doc_id", "removed", "left"],
        )


def removed_windows(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs of windows that a smaller id holds too, as ``doc_id, start, size``.

    ``firsts`` has the documents to compare, with their ``anchors``.
    """
    # Each large list is dealt out once by its key; counting and joining both use that exchange.
    held = firsts.select("doc_id", F.explode("anchors").alias("anchor")).repartition("anchor")
    spread = held.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = spread.filter("first < last").select("anchor")
    marks = held.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("repeated"))
    paths = texts.join(marks, "doc_id").mapInArrow(
        _paths, "doc_id long, anchor long, path long, check long, start int, size int"
    ).repartition("anchor", "path")
    source = paths.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "start", "check", "size")).alias("source"))
    placed = paths.join(source, ["anchor", "path"]).select(
        "doc_id",
        "anchor",
        "start",
        "size",
        (F.col("source.doc_id") == F.col("doc_id")).alias("first_here"),
        (F.col("source.start") == F.col("start")).alias("source_start"),
        (F.col("source.check") == F.col("check")).alias("confirmed"),
    )
    placed = saved(placed)
    whole = placed.filter("NOT first_here AND confirmed").select("doc_id", "start", "size")
    sources = placed.filter("first_here AND source_start")
    branches = sources.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    branched = placed.filter("first_here").join(branches, "anchor").groupBy("doc_id")
    branched = branched.agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    branched = branched.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes"))
    opened = texts.join(branched, "doc_id").mapInArrow(_edges, "doc_id long, start int, edge long").repartition("edge")
    earliest = opened.groupBy("edge").agg(F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("last"))
    earliest = earliest.filter("source.doc_id < last").select("edge", F.col("source.doc_id").alias("first"))
    single = opened.join(earliest, "edge").filter("first < doc_id").select("doc_id", "start", F.lit(1).alias("size"))
    return whole.unionByName(single)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, how many of them go, and the digest of those that stay."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    read = texts.mapInArrow(_anchors, "doc_id long, n_words long, digest binary, anchors array<long>")
    read = saved(read)
    long = read.filter(F.col("n_words") >= WINDOW_WORDS)
    firsts = long.groupBy("digest").agg(F.min("doc_id").alias("first"))
    sizes = read.select("doc_id", "n_words", "digest").dropDuplicates(["doc_id"]).join(firsts, "digest", "left")
    starting = long.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    gone = removed_windows(texts, starting).groupBy("doc_id")
    gone = gone.agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    left = texts.join(gone, "doc_id").mapInArrow(_without, "doc_id long, removed long, left binary")
    copy = F.col("first") < F.col("doc_id")
    return sizes.join(left.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.coalesce("left", "digest")))).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents table that stay once repeated passages are gone."""
    return drop_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
