"""Near-duplicate documents by banded MinHash signatures and a search by rare word shingles.

Every document becomes a MinHash signature, which is read cyclically from ``ORDERS`` starts.
Documents that share the first values from one start form a region. Where at most ``SMALL_REGION``
documents do, all of them are compared. In a crowded region each member is compared with two
leaders only, and once more with two leaders among those that share a longer prefix, so that
thousands of copies of one text cost a few comparisons each instead of all pairs. Both prefix
lengths are fixed (``DEPTHS``). Links that the leaders miss are found by the rarest shingles of
all members of crowded regions.

Candidates are confirmed on full shingle sets. Documents with equal sets are one class from the
start, so exact copies are never compared. A pair at a similarity of exactly 0.75 shares no region
with a probability of 2e-6.

Defined results: a text with fewer words than a shingle has its whole word sequence as its only
shingle; NULL, empty and blank texts have none and are linked with nothing; rows that repeat an
id count as one document; rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.llm.components import connected_components
from tripyard.llm.saved import saved
from tripyard.sources.tables import table_path

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
LEAST_PERCENT = 75
ORDERS = 24
DEPTHS = (3, 5)
SMALL_REGION = 12
HASHES = ORDERS * DEPTHS[0]

_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (3, HASHES), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: wh.Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and where each row's set begins."""
    first, n = words.first, len(words.first) - 1
    sizes = np.diff(first)
    runs = wh.run_hashes(words.hashes, SHINGLE_WORDS)
    keep = wh.within_rows(first, SHINGLE_WORDS, len(runs))
    rows, values = wh.rows_of(first)[: len(runs)][keep], runs[keep]
    short = [(r, sizes[r]) for r in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))]
    if short:
        whole = [wh.run_hashes(words.hashes[first[r] : first[r] + size], int(size))[0] for r, size in short]
        rows = np.concatenate([rows, [r for r, _ in short]])
        values = np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[fresh], values[fresh]
    return values, np.searchsorted(rows, np.arange(n + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in wh.slices(batch, "text"):
            values, bounds = shingle_sets(wh.words_of(rows.column("text"), lower=True))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), HASHES), np.uint32)
            prints = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                at, low = bounds[:-1][full], (values >> np.uint64(32)).astype(np.uint32)
                for k, (a, b, c) in enumerate(_SEEDS.T):
                    x = (low ^ a) * b
                    x ^= x >> np.uint32(15)
                    signature[full, k] = np.minimum.reduceat(x * c, at)
                prints[0, full] = np.add.reduceat(values, at)
                prints[1, full] = np.add.reduceat(wh.mix(values + np.uint64(1)), at)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    wh.lists(signature.view(np.int32).ravel(), np.arange(len(sizes) + 1) * HASHES, pa.int32()),
                ],
                ["doc_id", "n_shingles", "print1", "print2", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in wh.slices(batch, "text"):
            values, bounds = shingle_sets(wh.words_of(rows.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), wh.lists(values.view(np.int64), bounds, pa.int64())], ["doc_id", "shingles"]
            )


def _prefix(depth: int) -> Column:
    """The first ``depth`` values of the order, read cyclically from its start in the signature."""
    turned = F.concat("signature", F.slice("signature", 1, DEPTHS[-1]))
    return F.xxhash64("tree", F.slice(turned, F.col("tree") * DEPTHS[0] + 1, depth))


def _alike(one: Column, other: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(one, other) >= LEAST_PERCENT * F.greatest(one, other)


def _pairs(found: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs of two documents, without those whose set sizes rule out a link."""
    found = found.filter(_alike(F.col(f"{one}.n"), F.col(f"{other}.n")))
    a, b = F.col(f"{one}.doc_id"), F.col(f"{other}.doc_id")
    return found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b")


def _regions(rows: DataFrame, prefix: str) -> DataFrame:
    """The rows whose prefix others share, with the size of the region and two leaders of it."""
    turn = F.struct(F.xxhash64("doc.doc_id", "tree").alias("turn"), "doc")
    found = rows.groupBy(prefix).agg(
        F.count(F.lit(1)).alias("size"), F.min("doc").alias("leader"), F.min(turn).getField("doc").alias("other")
    )
    return rows.join(found.filter("size > 1"), prefix)


def _candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs with the smallest id of each region; all pairs within small regions and, in crowded
    ones, pairs with leaders that differ from order to order, at two depths; and the members of
    crowded regions."""
    doc = F.struct("doc_id", F.col("n_shingles").alias("n")).alias("doc")
    rows = classes.select(doc, "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    rows = rows.select("doc", "tree", _prefix(DEPTHS[0]).alias("region"), _prefix(DEPTHS[1]).alias("deeper"))
    rows = saved(_regions(rows, "region"))
    lists = rows.filter((F.col("size") > 2) & (F.col("size") <= SMALL_REGION))
    lists = lists.groupBy("region").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    lists = lists.select("docs", F.posexplode("docs").alias("at", "one"))
    small = lists.select("one", F.explode(F.slice("docs", F.col("at") + 2, SMALL_REGION)).alias("two"))
    crowded = rows.filter(F.col("size") > SMALL_REGION)
    deeper = _regions(crowded.select("doc", "tree", "deeper"), "deeper")
    more = _pairs(small, "one", "two").unionByName(_pairs(crowded, "doc", "other")).unionByName(_pairs(deeper, "doc", "other"))
    return _pairs(rows, "doc", "leader").distinct(), more.distinct(), crowded.select("doc.doc_id").distinct()


def _apart(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs that known links don't join yet; links within a component change nothing."""
    return (
        pairs.join(known.toDF("a", "component_a"), "a", "left")
        .join(known.toDF("b", "component_b"), "b", "left")
        .filter("NOT coalesce(component_a, a) <=> coalesce(component_b, b)")
        .select("a", "b")
    )


def _rarest(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, as ``region, doc_id``, with the set's size and how many
    shingles it has from there on.

    Two sets that are similar enough share at least one shingle of the first quarter (and one)
    of either, in any common order. With the rarest first, boilerplate brings no sets together.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("region"))
    shared = each.groupBy("region").agg(F.count(F.lit(1)).alias("held"))
    ranked = each.join(shared, "region").groupBy("doc_id", "n")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("held", "region"))).alias("order"))
    most = F.floor(F.col("n") * (100 - LEAST_PERCENT) / 100).cast("int") + 1
    first = ranked.select("doc_id", "n", F.posexplode(F.slice("order", F.lit(1), most)).alias("at", "x"))
    return first.filter("x.held > 1").select("x.region", "doc_id", "n", (F.col("n") - F.col("at")).alias("left"))


def _strays(regions: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a region's few members outside its main component with the others."""
    placed = regions.join(known.toDF("doc_id", "component"), "doc_id", "left").select(
        "region", "doc_id", "n", "left", F.coalesce("component", "doc_id").alias("component")
    )
    main = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    main = main.groupBy("region").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
    main = main.filter("components > 1").select("region", F.col("main.component").alias("main"))
    placed = saved(placed.join(main, "region"))
    a, b = placed.filter("component != main").alias("a"), placed.alias("b")
    # At the first shingle that both hold, what is left of the shorter side bounds the overlap.
    possible = (100 + LEAST_PERCENT) * F.least("a.left", "b.left") >= LEAST_PERCENT * (F.col("a.n") + F.col("b.n"))
    same = (F.col("a.region") == F.col("b.region")) & (F.col("a.component") != F.col("b.component"))
    met = a.join(b, same & possible)
    return met.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    sizes = F.size("left") + F.size("right")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .filter(100 * shared >= LEAST_PERCENT * (sizes - shared))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its set size, and the smallest id that links lead to."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    signed = texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, print1 long, print2 long, signature array<int>"
    )
    signed = saved(signed.dropDuplicates(["doc_id"]))
    equal = ["n_shingles", "print1", "print2"]
    heads = signed.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("head"))
    member = signed.select("doc_id", *equal).join(heads, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")
    )
    classes = signed.join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    leaders, more, crowded = _candidates(classes)
    leaders, more = saved(leaders), saved(more)
    either = leaders.unionByName(more)
    # Members of crowded regions are searched by rare shingles even if no pair has them.
    needed = either.select(F.col("a").alias("doc_id")).union(either.select("b")).union(crowded).distinct()
    sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")
    sets = saved(sets.dropDuplicates(["doc_id"]))

    links = saved(_confirmed(leaders, sets))
    links = saved(links.unionByName(_confirmed(_apart(more, connected_components(links)), sets)))
    rarest = _rarest(sets.join(crowded, "doc_id", "left_semi"))
    strays = _strays(rarest, connected_components(links))
    links = links.unionByName(_confirmed(strays.distinct(), sets))
    found = connected_components(links).toDF("head", "component")
    return member.join(found, "head", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "head").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "head")).alias("kept"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts over the whole documents table."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
