"""The corpus operators applied to stored tables.

Every job has the form ``job(spark, tables_dir)`` and reads ``documents`` (or
``embeddings``) whole, with ``labels`` or ``benchmark`` where it needs them. Results have one row per
document: its id and what the operator found, as counts, digests or scores.
Models are trained on labelled documents that a checksum of the id sets
apart, so that the others (``held_out``) can measure them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.llm import (
    credentials,
    decontamination,
    importance,
    language,
    licenses,
    mixing,
    ngram_join,
    passage_quality,
    pii,
    quality_rules,
    simhash,
    toxicity,
    whitening,
)
from moorline.llm.common import labelled_sample, read_table, words
from moorline.llm.spans import count_kind, spell_spans

#: Labelled texts that a classifier is trained on, at most about so many of each label.
TRAINING_TEXTS = 2_000
#: Texts of each language that language identification is trained on.
LANGUAGE_TEXTS = 500


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id falls into the part kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part


def training_texts(docs: DataFrame, labels: DataFrame, label: str, parts: int,
                   part: int) -> tuple[list[str | None], list[int]]:
    """A bounded sample of labelled texts outside the held-out part, in order of their ids."""
    chosen = labelled_sample(
        labels.where(~held_out(F.col("doc_id"), parts, part)).select("doc_id", label),
        label, "doc_id", TRAINING_TEXTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return [r["text"] for r in rows], [int(r[label]) for r in rows]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed by place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))
    return found.select(
        "doc_id", *[count_kind(F.col("pii_fixed"), k).alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(spell_spans(F.col("pii_fixed")), 256).alias("base_sha256"),
        spell_spans(F.col("pii")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it is in."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, shingle=4, max_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and the abusive terms found in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), F.col("toxicity.score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), F.col("toxicity.terms"))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(*training_texts(docs, labels, "toxic", 3, 1))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix(docs, F.size(words(F.col("text"))), mixing.cycle_weights((5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, judged by its passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = passage_quality.fit(*training_texts(docs, labels, "quality", 5, 0))
    scored = passage_quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed by place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs)
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets_fixed"), k).alias(f"n_{k}") for k in credentials.KINDS],
        F.sha2(spell_spans(F.col("secrets_fixed")), 256).alias("base_sha256"),
        spell_spans(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, with the similarity of the nearest notice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs)
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.col("licenses.license"))).alias("licenses"),
        F.array_max(F.col("licenses.dice")).alias("dice"), F.col("licenses.notice").alias("notices"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and how sure the classifier is."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
    rows = labelled_sample(known, "lang", "doc_id", LANGUAGE_TEXTS).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    model = language.fit([r["text"] for r in rows], [r["lang"] for r in rows])
    return language.identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("language.name").alias("lang_pred"), F.col("language.score"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    o = F.col("overlap")
    return found.select(
        "doc_id", o["n_words"].alias("n_words"), o["n_hit"].alias("n_hit"),
        F.size(o["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", o["items"]), 256).alias("items_sha256"),
        (o["n_hit"] > 0).alias("contaminated"), o["longest"].alias("longest_match"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark's texts."""
    return importance.resample(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"), percent=5, least_words=20)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four main components, one row each."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    w = F.col("whitening")
    parts = F.arrays_zip(w["whitened"].alias("whitened"), w["explained"].alias("explained"))
    return whitening.whiten(vectors, components=4).select(
        "vec_id", w["n"].alias("n"), w["deviation"].alias("deviation"),
        w["identity_error"].alias("identity_error"), F.posexplode(parts).alias("i", "part"),
    ).select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "part.whitened",
             "part.explained", "identity_error")


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), shingle=4, percent=85)
