"""A training corpus from raw documents, in five stages that each read what the one before kept.

``STAGES`` lists them in order. Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but
the last return the columns of ``documents``. ``run`` writes each stage's result as Parquet to the shared
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jobs import read_documents, tokenizer_json
from encore.llm.language import UNKNOWN, identify, prototypes
from encore.llm.mixing import apply_mix, mix_sources
from encore.llm.packing import pack_documents
from encore.llm.repeats import remove_repeats
from encore.llm.similar import one_of_each
from encore.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language, which replaces a missing label; texts without any letter go.

    Without a label to learn from, all texts with letters stay and their language is unknown.
    """
    docs = docs.select(*COLUMNS)
    languages, vectors = prototypes(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, languages, vectors).where(F.col("_language.lang") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", F.col("_language.lang"))).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose word 5-grams are at least 80% alike."""
    return one_of_each(docs.select(*COLUMNS))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without their repeated passages of 35 words or more; untouched texts stay as they are."""
    cleaned = remove_repeats(docs.select(*COLUMNS))
    cut = F.col("_repeats.n_removed") > 0
    text = F.when(cut, F.col("_repeats.kept")).otherwise(F.col("text"))
    cleaned = cleaned.where(~cut | (F.col("_repeats.kept") != "")).withColumn("text", text)
    return cleaned.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them; at most one in a pass is cut."""
    return apply_mix(docs.select(*COLUMNS), mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every piece of every document, and their place in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``; returns the packed pieces with their tokens."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
