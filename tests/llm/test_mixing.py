from pyspark.sql import functions as F

from tripyard.llm.mixing import draw_documents, rake


def test_raked_cells_meet_every_margin(spark):
    rows = [("a", "en", 900), ("a", "fr", 100), ("b", "en", 50), ("b", "fr", 150), (None, "en", 10), (None, "fr", 30), ("c", "fr", 0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    share = lambda values: spark.createDataFrame(values, "value string, share double")
    wanted = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"en": 0.4, "fr": 0.6}}
    raked = rake(cells, {k: share(list(v.items())) for k, v in wanted.items()})
    for name, targets in wanted.items():
        found = {r[0]: r[1] / 1240 for r in raked.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        assert all(abs(found[k] - v) < 0.002 for k, v in targets.items())


def test_draw_follows_the_probabilities(spark):
    docs = spark.range(20000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10 < 8 THEN 'big' WHEN id % 10 = 8 THEN 'small' END AS source",
        "IF(id % 3 = 0, 'fr', 'en') AS lang", "IF(id % 100 = 0, NULL, 'some words here') AS text",
    )
    found = draw_documents(docs).groupBy("source").agg(F.avg("probability").alias("p"), F.avg(F.col("drawn").cast("double")).alias("d")).collect()
    assert all(abs(r.p - r.d) < 0.03 for r in found)
    by = {r.source: r.p for r in found}
    assert by["small"] > by["big"] and draw_documents(docs).count() == 20000
    assert draw_documents(docs.limit(0)).count() == 0
