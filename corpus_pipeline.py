"""A training corpus from raw documents, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on what the stage before it kept. Its
result is written as Parquet and read again before the next stage starts, so a lost executor costs one
stage at most. ``sf_dir`` holds the tables; the labels of the quality classifier come from there.

All columns of the documents stay as they are, whatever their names; the stages use ``doc_id``, ``text``, ``lang`` and
``source``. A text that is null or has no letter fits no language, so it goes in the second stage at the latest. Rows
without an id or source are rows like others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import table_path, work_dir
from tessera.llm.jaccard_join import near_duplicate_groups
from tessera.llm.jobs import vocabulary_path
from tessera.llm.language_models import fit_models, identify_language
from tessera.llm.quality_votes import fit_voters, score_quality
from tessera.llm.source_mixing import mix
from tessera.llm.unigram_pieces import encode_texts


def whole_row(docs: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble good labelled ones."""
    voters = fit_voters(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, voters, keep=(whole_row(docs),)).where("predicted = 1").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fit the language model of one of the corpus's languages."""
    models = fit_models(docs.select("lang", "text"))
    return identify_language(docs, models, keep=(whole_row(docs),)).where("accepted").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id; rows without an id come last.

    Groups are found by a number of each row's own, so missing and repeated ids lose or keep nothing. The
    numbers are stored first, which makes them the same in every later step.
    """
    folder = work_dir(spark, "numbered")
    docs.select(whole_row(docs), F.monotonically_increasing_id().alias("number")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicate_groups(rows.select("number", "row.text"), id_column="number")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = (groups.join(rows.select("number", "row.doc_id"), "number")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every source at its target weight; documents may repeat."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good),
    ("language id", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
