"""The corpus jobs and pipeline stages over small tables, and on workers without the package."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs

REPO = Path(jobs.__file__).resolve().parents[2]
COLUMNS = "doc_id long, text string, lang string, source string, row string, number int, kept string, size long, target double, id string, pieces int"


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with documents in two made-up languages, good and bad, and their labels."""
    draw = random.Random(9)
    words = {"ka": "kala mano tuli vesi ranta metsa".split(), "st": "stroft genk plint dorg wesp kruit".split()}
    rows = []
    for number in range(400):
        lang = ("ka", "st")[number % 2]
        text = " ".join(draw.choices(words[lang], k=40)) + ("" if number % 5 else " BUY!! $$$ ### NOW!! $$$" * 12)
        rows.append((number, text, lang, "abc"[number % 3], "r", number, "k", 1, 0.5, "i", 3))
    frame = spark.createDataFrame(rows, COLUMNS)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    frame.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def crc(number: int) -> int:
    return zlib.crc32(str(number).encode())


def test_held_out_labels_are_not_used(spark, tables, tmp_path):
    scores = by_id(jobs.document_quality_scores(spark, tables))
    langs = by_id(jobs.document_languages(spark, tables))
    assert all(row.held_out == (crc(number) % 5 == 0) for number, row in scores.items())
    assert all(row.held_out == (crc(number) % 3 == 1) for number, row in langs.items())
    assert sum(row.predicted == (number % 5 != 0) for number, row in scores.items()) >= 396
    assert all(row.lang_pred == ("ka", "st")[number % 2] for number, row in langs.items())
    # with other labels on the held-out documents, every score stays the same
    changed = f"{tmp_path}/changed"
    held = lambda folds, value: F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == value
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    docs.withColumn("lang", F.when(held(3, 1), "xx").otherwise(F.col("lang"))).write.parquet(f"{changed}/documents.parquet")
    labels.withColumn("quality", F.when(held(5, 0), 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{changed}/labels.parquet")
    assert {n: row.score for n, row in by_id(jobs.document_quality_scores(spark, changed)).items()} == pytest.approx(
        {n: row.score for n, row in scores.items()}, abs=1e-4)
    assert {n: row.lang_pred for n, row in by_id(jobs.document_languages(spark, changed)).items()} == {n: row.lang_pred for n, row in langs.items()}


def test_similar_documents_share_nine_tenths_of_three_word_shingles(spark, tmp_path):
    base = [f"w{i}" for i in range(200)]  # made-up words
    changed = lambda words: words[:len(words) // 2] + ["other"] + words[len(words) // 2 + 1:]
    texts = [base[:60], changed(base[:60]), base[100:150], changed(base[100:150])]  # 55 of 61 and 45 of 51 shingles in common
    spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {n: (row.n_shingles, row.component_id) for n, row in by_id(jobs.similar_documents(spark, str(tmp_path))).items()} == {
        0: (58, 0), 1: (58, 0), 2: (48, 2), 3: (48, 3)}


def test_every_twentieth_vector_is_a_query(spark, tmp_path):
    spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.nearest_vectors(spark, str(tmp_path)).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 20), (20, 20), (40, 20)]


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    empty_row = spark.createDataFrame([(None,) * len(docs.columns)], docs.schema)
    for name, stage in corpus_pipeline.STAGES[:4]:
        with_empty = stage(spark, docs.unionAll(empty_row), tables)
        assert with_empty.columns == docs.columns, name
        assert with_empty.where("doc_id is not null").exceptAll(docs.unionAll(docs)).isEmpty(), name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    good, known, one_of_each, mixed = (stage(spark, docs.unionAll(empty_row), tables) for _, stage in corpus_pipeline.STAGES[:4])
    assert sum(row.doc_id is not None and row.doc_id % 5 > 0 for row in good.select("doc_id").collect()) >= 316
    assert good.where("doc_id % 5 = 0").count() <= 4
    assert known.count() >= 396 and known.where("text is null").isEmpty()
    assert one_of_each.where("doc_id is not null").count() == docs.count()
    assert mixed.where("doc_id is not null").groupBy("doc_id").count().where("count > 2").isEmpty()


WITHOUT_PACKAGE = """
import sys, tempfile
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())

def importable(rows):
    import importlib.util
    yield importlib.util.find_spec("tessera") is not None

assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from tessera.llm import jobs
for job in (jobs.token_counts, jobs.document_quality_rules, jobs.document_languages, jobs.document_quality_scores, jobs.similar_documents,
            jobs.document_pieces, jobs.license_notices, jobs.exact_copies, corpus_pipeline.run):
    assert job(spark, sys.argv[2]).count() > 0, job
print("all jobs ran")
"""


def test_workers_need_no_package(tables, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    environment = {name: value for name, value in os.environ.items() if not name.startswith(("PYTHONPATH", "PYSPARK", "SPARK"))}
    done = subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, str(REPO), tables], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert "all jobs ran" in done.stdout, done.stderr[-3000:]
