"""From raw documents to a training mix: five stages, each written and read again by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from tripyard.llm.saved import saved
from tripyard.sources.tables import shared_work_dir, table_path


#: Number of each row, given by the first stage and dropped by the last: ids can be missing or repeated.
#: A column of this name in the input, as in a stage's own result, is given anew.
KEY = "_pipeline_row"


def _keep(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not among ``dropped``, with their own columns."""
    return docs.join(dropped.select(KEY), KEY, "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give documents without a language the one that their text is in, which the mix counts by, and drop
    those that can't have one: no text, or no letter in it. Number the others.

    Rows pass through whole, so their numbers are given once, as they are written.
    """
    docs = docs.drop(KEY)
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = language_id.identify(rows, language_id.train_on(docs)).filter("has_letter")
    lang = F.coalesce("doc_id.lang", F.nullif("lang_pred", F.lit(language_id.UNKNOWN))).alias("lang")
    columns = [lang if name == "lang" else F.col("doc_id")[name].alias(name) for name in docs.columns]
    return found.select(*columns, F.monotonically_increasing_id().alias(KEY))


def unique_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id."""
    rows = docs.select(F.struct("doc_id", KEY).alias("doc_id"), "text")
    return _keep(docs, exact_dedup.exact_duplicates(rows).filter("NOT kept").select(f"doc_id.{KEY}"))


def unlike_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    groups = near_dedup.near_duplicates(docs, KEY).select(F.col("doc_id").alias(KEY), "component_id")
    groups = saved(groups.join(docs.select(KEY, "doc_id"), KEY))
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", KEY)).alias("first"))
    return _keep(docs, groups.join(first.select(f"first.{KEY}"), KEY, "left_anti"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark items out; drop documents that mostly consist of them."""
    rest = decontamination.remove_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    if "n_chars" not in docs.columns:
        return rest
    return rest.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the documents to the target weights of sources, languages and topics."""
    drawn = mixing.draw_documents(docs, id_col=KEY, drawn_by=("doc_id", "text"))
    return _keep(docs, drawn.filter("NOT drawn").select(F.col("doc_id").alias(KEY))).drop(KEY)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", unique_texts),
    ("near duplicates", unlike_texts),
    ("benchmarks", without_benchmarks),
    ("mix", target_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is a table in the shared work folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
