"""Mix document sources to target weights by iterative proportional fitting.

Token counts are summed per cell (one combination of the margins' values). Raking then scales the
cells until the token shares of every margin equal its targets, and each document is drawn with
its cell's probability. The draw is a hash of the id, so it is the same on every run.

Defined results: NULL in a margin is a value of its own; a margin value without a target keeps
its present share; documents without text have no tokens and are drawn as their cell is; rows
that repeat an id are drawn together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.sources.tables import table_path

#: Shares are raised to this power to form the default targets: below 1 small sources gain.
FLATTENING = 0.9
TOLERANCE = 0.001
MOST_PASSES = 50


def topic(text: Column) -> Column:
    """A coarse topic by what a text holds: legal terms, links and addresses, figures, or prose."""
    return (
        F.when(text.rlike("(?i)licen[sc]e|copyright"), "legal")
        .when(text.rlike("://|[a-z]@[a-z]"), "contact")
        .when(text.rlike("[0-9]{4}"), "figures")
        .otherwise("prose")
    )


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``: the raked number of tokens over the present one.

    ``targets`` has a table ``value, share`` for each margin column. The table of cells is small:
    it grows with the combinations of margin values, not with documents.
    """
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    cells = cells.filter("tokens > 0").withColumn("all_tokens", total).withColumn("raked", F.col("tokens").cast("double"))
    for name, wanted in targets.items():
        own = F.sum("tokens").over(Window.partitionBy(name)) / F.col("all_tokens")
        wanted = wanted.select(F.col("value").alias("_value"), F.col("share").alias("_share"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("_value")), "left")
        cells = cells.withColumn(f"share_{name}", F.coalesce("_share", own)).drop("_value", "_share")
    for _ in range(MOST_PASSES):
        cells = cells.withColumn("before", F.col("raked"))
        for name in targets:
            present = F.sum("raked").over(Window.partitionBy(name))
            cells = cells.withColumn("raked", F.col("raked") * F.col(f"share_{name}") * F.col("all_tokens") / present)
        cells = cells.checkpoint()
        change = cells.agg(F.max(F.abs(F.col("raked") / F.col("before") - 1))).first()[0]
        if change is None or change < TOLERANCE:
            break
    return cells.withColumn("weight", F.col("raked") / F.col("tokens"))


def flattened_targets(cells: DataFrame, name: str, power: float = FLATTENING) -> DataFrame:
    """Targets of one margin: its present token shares raised to ``power``, then normalised."""
    shares = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return shares.select("value", (F.col("part") / F.sum("part").over(Window.partitionBy(F.lit(0)))).alias("share"))


def draw_documents(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    drawn_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document: its margins, tokens, probability and whether it is drawn.

    The largest weight gets probability 1, so as many documents as possible stay. Rows that agree
    in the columns ``drawn_by`` share their random number.
    """
    text = F.coalesce("text", F.lit(""))
    margins = ["source", "lang", "topic"]
    turn = F.pmod(F.xxhash64(F.lit(seed), *drawn_by), F.lit(1 << 30)) / (1 << 30)
    read = docs.select(F.col(id_col).alias("doc_id"), turn.alias("turn"), "source", "lang", topic(text).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    read = read.checkpoint()
    cells = read.groupBy(*margins).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")).checkpoint()
    raked = rake(cells, targets or {name: flattened_targets(cells.filter("tokens > 0"), name) for name in margins})
    most = F.max("weight").over(Window.partitionBy(F.lit(0)))
    raked = raked.select(*(F.col(m).alias(f"_{m}") for m in margins), (F.col("weight") / most).alias("_p"))
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in margins]
    chance = F.coalesce("_p", F.lit(1.0))
    return read.join(raked, same, "left").select("doc_id", *margins, "tokens", chance.alias("probability"), (F.col("turn") < chance).alias("drawn"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decisions for the whole documents table, by source, language and topic."""
    return draw_documents(spark.read.parquet(table_path(data_dir, "documents")))
