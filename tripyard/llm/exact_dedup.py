"""Exact deduplication of texts, with frequent texts removed map-side.

A few texts can make up a large part of a corpus, and shuffling all their copies to one task
does not scale. So the digests are split: a Misra-Gries summary finds every digest that may hold
more than ``1 / MOST_FREQUENT`` of the rows, an exact count confirms them and picks the row that
stays, and these few winners are written once and broadcast. Only the remaining digests are shuffled, and none of
their groups can be large.

Defined results: NULL text counts as empty; rows without an id never stay when a row with one has
the same text; rows that repeat the staying id are all marked kept, because they are the same
document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.saved import saved
from tripyard.sources.tables import table_path

#: Size of the frequency summary, and so the most digests that are ever broadcast.
MOST_FREQUENT = 2000

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the group's size and its digest."""
    digests = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
    ).checkpoint()  # 40 bytes a row, read three times below; the texts are read once
    summary = digests.select(F.hex("digest").alias("d")).freqItems(["d"], 1 / MOST_FREQUENT)
    frequent = summary.select(F.explode("d_freqItems").alias("d")).select(F.unhex("d").alias("digest"))
    # Which digests the summary names depends on the order of its parts, so it is taken only once:
    # both halves below must agree on the winners.
    winners = saved(
        digests.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    split = digests.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = split.filter("group_size IS NULL").select(
        "doc_id",
        "digest",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return (
        split.filter("group_size IS NOT NULL")
        .select("doc_id", "digest", "keep_id", "group_size")
        .unionByName(rest)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the whole documents table; of equal texts the largest id stays."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
