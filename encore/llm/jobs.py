"""Text-corpus jobs over a folder of tables: each applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.collocations import collocations
from encore.llm.fingerprints import fingerprint_documents
from encore.llm.infill import infill_examples, restored_text
from encore.llm.language import held_out, identify, prototypes
from encore.llm.language_model import score_texts
from encore.llm.licenses import scan_licenses
from encore.llm.mixing import mix_sources
from encore.llm.packing import pack_documents
from encore.llm.repeats import remove_repeats
from encore.llm.similar import similar_documents
from encore.llm.token_counts import count_tokens
from encore.llm.topk import exact_top_k, quantized
from encore.sources.plays import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary ``byte_bpe_50k.json`` from a folder, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other vectors by integer inner product for every hundredth vector."""
    vectors = quantized(spark.read.parquet(table_path(data_dir, "embeddings")), 1024.0, "vec_id", "embedding")
    return exact_top_k(vectors.where(F.col("id") % 100 == 0), vectors, 10)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is kept out of training."""
    return score_texts(read_documents(spark, data_dir), held_out("doc_id", 7, 2), tokenizer_json())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes in training sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_json(), tokens=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and its number of links."""
    return similar_documents(read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_documents(spark, data_dir)
    away = held_out("doc_id", 3, 1)
    found = identify(docs.select("doc_id", "text"), *prototypes(docs.where(~away)))
    return found.select("doc_id", away.alias("held_out"), F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_json())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur again."""
    cleaned = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "_repeats.n_words", "_repeats.n_removed", F.sha2(F.col("_repeats.kept"), 256).alias("kept_sha256"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprint_documents(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences the notices in each document name, and where."""
    return scan_licenses(read_documents(spark, data_dir))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, as digests of the example and of the text restored from it."""
    found = infill_examples(read_documents(spark, data_dir))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations(read_documents(spark, data_dir))
