"""From raw documents to packed training sequences, in five stages.

Every stage but the last takes rows of documents (doc_id, text, lang, source, n_chars) and returns such
rows. :func:`run` writes each stage's result and reads it back, so a lost executor costs one stage at
most and a stage never recomputes the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm import packing, quality, repeats, similarity, toxicity
from contactlake.session import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good_documents(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the cut; the lexicon is learned from the labels in ``sf_dir``."""
    return toxicity.drop_toxic_documents(spark, docs, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles along links."""
    return similarity.keep_one_of_each_group(docs, words=5, threshold=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one earlier, already holds."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of fixed length."""
    return packing.pack_corpus(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    folder = work_dir(spark, sf_dir, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
