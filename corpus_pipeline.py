"""Corpus preparation in five stages, each over all documents that the stage before it kept.

Bad text goes first, since it is cheap to find; then near copies, benchmark passages and
personal data; last the sources are mixed to their target weights. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.decontamination import leaks
from trestle.llm.mixing import mix_sources, word_count
from trestle.llm.near_duplicates import near_duplicates
from trestle.llm.personal_data import FOUND, personal_data
from trestle.llm.quality import labelled_documents, quality_scores, train
from trestle.session import fresh_dir, intermediate_tables
from trestle.sources.tables import table_path


def _aside(docs: DataFrame, *added: str) -> DataFrame:
    """``docs`` with its own columns of the names that an operator adds moved out of the way."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in added})


def _back(docs: DataFrame, found: DataFrame, *added: str) -> DataFrame:
    """``found`` with the columns of ``docs`` under their own names."""
    return found.select(*[F.col(f"`_own_{name}`" if name in added else f"`{name}`").alias(name) for name in docs.columns])


def _row() -> Column:
    """What tells a row from others, also where ids are missing or repeat: its id and a hash of its text."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))


def good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that are likelier good than bad. The classifier learns from the labelled ones."""
    scored = quality_scores(_aside(docs, "score"), train(labelled_documents(spark, table_dir)))
    return _back(docs, scored.where("score >= 0.5"), "score")


def distinct_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; a missing id counts as the largest.

    Different texts stay also under one id or without any.
    """
    kept = near_duplicates(docs.select(_row().alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", _row()).join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Rows are judged by their own text, whatever their ids."""
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    rows = docs.withColumn("_row", F.xxhash64("text"))
    leaking = leaks(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaking, "_row", "left_anti").select(*docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    found = personal_data(_aside(docs, *FOUND), keep=True)
    clean = found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("bigint")})
    return _back(docs, clean, *FOUND)


def mixed_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight takes it, with its ``copy`` number.

    A column ``copy`` that ``docs`` already has is replaced.
    """
    mixed = mix_sources(_aside(docs, "mix"), word_count())
    copy = F.explode(F.expr("sequence(1, int(mix.copies))"))
    taken = mixed.where("mix.copies > 0").select(*[c for c in mixed.columns if c not in ("mix", "copy")], copy.alias("copy"))
    return taken.withColumnsRenamed({"_own_mix": "mix"})


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", redacted_documents),
    ("mixing sources", mixed_documents),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training mix of all documents in ``table_dir``. Each stage's result is stored before the next, and its other tables go."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for name, stage in STAGES:
        stored = fresh_dir(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            stage(spark, docs, table_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
