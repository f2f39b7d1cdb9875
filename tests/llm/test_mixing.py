"""Target shares, thresholds and reruns of source mixes."""

import pytest
from pyspark.sql import functions as F

from moorline.llm import mixing


def test_excess_is_shared_again_by_weight():
    sizes = {"a": 10, "b": 100, "c": 890}
    found = mixing.targets(sizes, {"a": 5, "b": 2, "c": 1}, 1000, 3)
    assert found == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_sources_are_weighed_in_order_with_null_last():
    assert mixing.cycle_weights((5, 2, 1))(["b", None, "B", "é"]) == {"B": 5, "b": 2, "é": 1, None: 5}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "hot" if i % 3 else ("rare" if i % 60 == 0 else None), i % 17, 1.5)
            for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, source string, words int, target double")


def test_sources_come_near_their_targets(docs):
    mixed = mixing.mix(docs, F.col("words"), mixing.cycle_weights((5, 2, 1)))
    sums = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most"), F.first("source_size").alias("held"), F.sum("size").alias("n"))
    for r in sums.collect():
        assert r["held"] == r["n"]
        assert r["most"] <= 3
        assert abs(r["taken"] - r["target"]) <= 16
    again = mixing.mix(docs.repartition(7), F.col("words"), mixing.cycle_weights((5, 2, 1)))
    assert mixed.exceptAll(again.select(mixed.columns)).count() == 0
    assert mixing.take(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_a_smaller_mix_is_part_of_a_larger_one(docs):
    def taken(share):
        mixed = mixing.mix(docs, F.col("words"), mixing.cycle_weights((1,)), share=share)
        return {r["doc_id"] for r in mixed.where("copies > 0").collect()}

    assert taken(0.1) < taken(0.3)


def test_empty_tables_and_empty_texts(docs):
    assert mixing.mix(docs.limit(0), F.col("words"), mixing.cycle_weights((1,))).count() == 0
    blank = mixing.mix(docs, F.lit(0), mixing.cycle_weights((1,)))
    assert blank.agg(F.sum("copies")).first()[0] == 0
