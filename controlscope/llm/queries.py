"""The corpus jobs over the tables ``documents``, ``labels`` and ``pages``.

Each takes the session and the folder of the tables, applies one operator with
its usual parameters to the whole table, and returns a compact description of
the result: ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.llm import bpe_codec, exact_dedup, license_scan, line_dedup, ngram_join, packing, prefix_bpe, quality_classifier, quality_rules, sharding, warc_archive

ACCEPTED_SCORE = 0.7
SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Text of a tokenizer's JSON file in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out() -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels
    that aren't held out."""
    documents = table(spark, folder, "documents")
    model = quality_classifier.train(documents, table(spark, folder, "labels"), usable=~held_out())
    scored = quality_classifier.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens and describe
    each piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find license notices in all documents."""
    return license_scan.scan(table(spark, folder, "documents"), license_scan.notices(spark))


def token_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to byte-level tokens, decode them again, and give
    digests of both."""
    definition = tokenizer("byte_bpe_50k.json")
    decoded = bpe_codec.decode(bpe_codec.encode(table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text"), definition)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and describe
    every record."""
    archives = warc_archive.archive_folder(spark)
    manifest = warc_archive.write_archives(table(spark, folder, "pages"), archives)
    return warc_archive.read_archives(manifest, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by quality rules learned from the labels that
    aren't held out."""
    documents = table(spark, folder, "documents")
    rules = quality_rules.learn_rules(documents, table(spark, folder, "labels").where(~held_out()))
    return quality_rules.judge(documents, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards with row counts at most one apart.
    Sizes and checksums are taken of the texts that arrived in the shards."""
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    return sharding.shuffle_into_shards(table(spark, folder, "documents"), SHARDS).select("doc_id", size, checksum, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document has and give a digest of what
    stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of copies, group of near duplicates and number of links of every
    document."""
    return ngram_join.similar_texts(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equal texts stays. The lower half of
    the ids is taken as the history that the others are looked up in."""
    documents = table(spark, folder, "documents")
    middle = documents.agg(F.expr("try_divide(min(doc_id), 2) + try_divide(max(doc_id), 2)")).first()[0] or 0
    found = exact_dedup.deduplicate(documents, F.col("doc_id") <= middle)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def prefix_token_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text through the last tokens of its byte prefixes, decode
    the ids again, and give digests of both."""
    ranks = prefix_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    decoded = prefix_bpe.decode(prefix_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
