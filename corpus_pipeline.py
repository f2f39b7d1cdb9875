"""Prepares a corpus for training: ``documents`` in, a mixed training set out.

Each stage takes the documents that the one before kept. Toxic texts go, one
of each group of near copies stays, texts with benchmark passages go, secrets
are masked, and the sources are mixed to their target weights. ``run`` writes
every stage's result to the shared scratch folder, so that a lost executor
costs no more than the stage at work. All stages but the last return the columns they are given,
whatever these are called. Rows with a NULL id or text are treated as rows of their own with an empty
text, repeated rows are near copies of each other, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.llm import credentials, decontamination, jobs, mixing, simhash, toxicity
from moorline.llm.common import read_table, with_row_numbers, without_rows, words
from moorline.sources.workspace import scratch_location


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, beside what the operators read, so that no added column can replace one."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below 0.7 for toxicity."""
    model = jobs.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(_packed(docs), model)
    return scored.where(F.col("toxicity.score") < 0.7).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, one row: the one with the smallest id.

    Ids may repeat or be missing, so rows are told apart by a number of their
    own. Rows with an id come first; those with the same id are ordered by text.
    """
    rows = with_row_numbers(docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id",
                   F.xxhash64("row.text").alias("text"), "number")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "row.text"), shingle=4, max_bits=4,
                                     id_col="key")
    others = groups.where(F.col("key.number") != F.col("component_id.number")).select("key.number")
    return without_rows(rows, others).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no window of words with the benchmark."""
    found = decontamination.find_benchmark(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return found.where(F.col("overlap.n_hit") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = credentials.find_secrets(_packed(docs))
    found = found.withColumn("text", credentials.mask_spans(F.col("text"), F.col("secrets"), "[SECRET]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many copies it takes of each."""
    size = F.size(words(F.col("text")))
    return mixing.mix(docs, size, mixing.cycle_weights((5, 2, 1))).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
