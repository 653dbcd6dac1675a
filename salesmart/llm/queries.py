"""One function per corpus job: (spark, folder of tables) -> result over the whole table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    conversation_repair, decontamination, language, packing, personal_data, quality, resampling, similar_documents,
    token_counts, token_files, web_archive,
)
from salesmart.llm.encoding import tokenizer_file
from salesmart.runtime import materialize, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    # Workers import this package too; where it was not shipped to them, they look where the driver found it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens to sequence files; checksums of what the files hold."""
    target = scratch_path(spark, "tokens")
    written = token_files.write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    return token_files.read_token_files(spark, target, written).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    judged = quality.judge(read_table(spark, folder, "documents"))
    return judged.select(F.col("document.doc_id").alias("doc_id"), *(c for c in judged.columns if c != "document"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.select("*", (F.col("n_tokens") > 2048).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from the labelled documents of three folds; predict every document's."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(documents, language.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archive packages and read their records back."""
    target = scratch_path(spark, "web-archive")
    written = web_archive.write_packages(read_table(spark, folder, "pages"), target)
    return web_archive.read_packages(spark, target, written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word shingles."""
    return similar_documents.similar_documents(read_table(spark, folder, "documents"), words_per_shingle=3, percent=90)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts, and draw a quarter of them."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repaired_conversations(conversations: DataFrame, known: DataFrame, segment_turns: int = conversation_repair.SEGMENT) -> DataFrame:
    """The faults, the cheapest repair and a digest of the repaired turns of every ``known`` conversation."""
    turns = materialize(conversation_repair.number_turns(conversations), "turns")
    repairs = materialize(conversation_repair.plan_repairs(turns, segment_turns), "repairs")
    repaired = conversation_repair.repaired_turns(turns, repairs)
    digests = conversation_repair.digest(repaired, F.concat_ws(":", "role", "text"))
    found = known.join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learn notations of personal data from the documents' own, and find it in all of them."""
    documents = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
