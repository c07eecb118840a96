"""The corpus operators as jobs over a folder of tables.

Each job is a function of ``(spark, data_dir)`` that applies one operator to a whole table with its
production settings. Jobs that need a public vocabulary read it from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import table_path, work_dir
from tessera.llm.byte_pair_counts import count_tokens
from tessera.llm.exact_duplicates import exact_duplicates, lower_ascii
from tessera.llm.fertility_rules import fertility_rules
from tessera.llm.jaccard_join import near_duplicate_groups
from tessera.llm.language_models import fit_models, identify_language
from tessera.llm.license_scan import scan_licenses
from tessera.llm.pivot_search import search
from tessera.llm.quality_votes import fit_voters, score_quality
from tessera.llm.source_mixing import mixed_sizes
from tessera.llm.unigram_pieces import encode_texts
from tessera.llm.warc_transactions import captured_pages, read_transactions, write_captures

VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(key: str, folds: int) -> Column:
    """A fixed fold number of each id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document, and which exceed a context of 4,096 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), vocabulary_path())


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition and vocabulary fit of every document, with a verdict."""
    return fertility_rules(read(spark, data_dir, "documents"), vocabulary_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    models = fit_models(docs.where(~held_out).select("lang", "text"))
    return identify_language(docs, models, keep=("doc_id", held_out.alias("held_out")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a fifth of them are held out from training."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(docs, fit_voters(docs, labels),
                         keep=("doc_id", (fold("doc_id", 5) == 0).alias("held_out")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixed_sizes(read(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, link by link."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, percent=90)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for capitals, with the one that stays and a digest of the text."""
    digest = F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    return exact_duplicates(read(spark, data_dir, "documents"), keep=(digest,))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as the best-scoring pieces of the vocabulary, decoded again as a check."""
    return encode_texts(read(spark, data_dir, "documents"), vocabulary_path())


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back as one transaction."""
    folder = work_dir(spark, "captures")
    write_captures(read(spark, data_dir, "pages"), folder)
    return captured_pages(read_transactions(spark, f"{folder}/archives", with_payload=False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
