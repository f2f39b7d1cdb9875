"""Every corpus job on tables with NULLs, blanks, repeats and clashing columns.

Texts and credentials are made up for these tests.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moorline.llm import common, jobs

WORDS = "the ship left port early and met calm seas on its way north to the old harbour of the town "
ROWS = [
    (1, WORDS * 3, "en", "a"), (2, WORDS * 3, "en", "a"), (3, None, "en", "a"), (4, "", None, None),
    (5, " \n\t ", "de", "b"), (6, "ein kurzer Text über nichts", "de", "b"), (7, "123 456", None, "b"),
    (8, WORDS * 4000, "en", "a"), (8, WORDS * 4000, "en", "a"), (None, "no id here", "en", None),
    (9, "user=alice key=abcdefgh1 password=abcdefgh12 " + WORDS[20:], "en", "b"),
    (10, "a passage of ten words that the benchmark also has inside it", "en", "a"),
]
JOBS = [jobs.personal_data, jobs.near_duplicate_groups, jobs.quality_verdicts, jobs.toxicity_scores,
        jobs.source_mix, jobs.quality_scores, jobs.secrets, jobs.license_notices, jobs.languages,
        jobs.benchmark_overlap, jobs.target_like_documents, jobs.shingle_groups]


def store(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    for extra in ("size", "score", "kept", "copies"):
        docs = docs.withColumn(extra, F.lit("clash"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 0, 1), (8, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "passage of ten words that the benchmark also has inside"), (2, None)],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return store(spark, str(tmp_path_factory.mktemp("odd")), ROWS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return store(spark, str(tmp_path_factory.mktemp("empty")), [])


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_returns_a_row_for_each_document(spark, odd, empty, job):
    found = job(spark, odd)
    assert sorted(str(r["doc_id"]) for r in found.collect()) == sorted(str(r[0]) for r in ROWS)
    assert job(spark, empty).count() == 0


def test_texts_without_letters_have_no_language(spark, odd):
    found = {r["doc_id"]: r["lang_pred"] for r in jobs.languages(spark, odd).collect()}
    assert {found[i] for i in (3, 4, 5, 7)} == {"und"}


def test_pipeline_keeps_what_its_stages_promise(spark, odd, empty):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).drop("size", "copies")
    columns = docs.columns
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near duplicates"](spark, docs, odd)
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and 9 in ids
    clean = stages["benchmark decontamination"](spark, docs, odd)
    assert {r[0] for r in ROWS} - {r["doc_id"] for r in clean.collect()} == {10}
    masked = stages["secret scan"](spark, docs, odd)
    assert masked.columns == kept.columns == clean.columns == columns
    (text,) = [r["text"] for r in masked.collect() if r["doc_id"] == 9]
    assert text.startswith("[SECRET] [SECRET] [SECRET] ")
    assert corpus_pipeline.run(spark, odd).count() > 0
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    other = "a wholly different report about cranes and the price of grain in the winter months"
    third = "nobody has written down how many lamps were lit along the quay that evening in june"
    docs = spark.createDataFrame([
        (1, WORDS), (2, WORDS), (2, other), (3, third), (3, third), (None, WORDS),
        (None, "no id but copied " * 9), (None, "no id but copied " * 9),
    ], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [
        ("1", WORDS), ("2", other), ("3", third), ("None", "no id but copied " * 9)]


def test_stages_keep_columns_of_any_name(spark, odd):
    names = ["toxicity", "overlap", "secrets", "secrets_fixed", "_row", "_key", "row", "number", "key", "stretch", "bits"]
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).where("doc_id IN (6, 9)")
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) == 2, name
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names), name


def test_rows_are_taken_out_by_number_however_many(spark):
    rows = common.with_row_numbers(spark.range(100_000, numPartitions=3).withColumnRenamed("id", "v"))
    gone = rows.where("row.v % 7 < 3").select("number")
    for most_bytes in (1 << 29, 1):
        left = common.without_rows(rows, gone, most_bytes).select("row.v")
        assert left.count() == left.distinct().count() == left.where("v % 7 >= 3").count()
        assert left.count() == rows.where("row.v % 7 >= 3").count()
    assert common.without_rows(rows, gone.limit(0)).count() == 100_000
