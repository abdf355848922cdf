"""A pipeline from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept, and the
folder that holds the labels, and returns a DataFrame. All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.llm import line_dedup, ngram_join, packing, quality_classifier, quality_rules
from controlscope.llm.queries import ACCEPTED_SCORE, held_out, table, tokenizer
from controlscope.session import new_output_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the trained quality classifier accepts."""
    model = quality_classifier.train(docs, table(spark, sf_dir, "labels"), usable=~held_out())
    return quality_classifier.score(docs, model, "__score").where(F.col("__score") >= ACCEPTED_SCORE).select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the learned ones."""
    rules = quality_rules.learn_rules(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return quality_rules.keep(docs, rules)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_by_rules),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Every stage's result is written to
    shared storage and read again, so a failure costs one stage at most."""
    docs = table(spark, sf_dir, "documents")
    folder = new_output_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
