"""The corpus operators applied to a folder of tables, each ``(spark, base_dir) -> DataFrame``.

Tokenizer and vocabulary files are read from the folder that ``TOKENIZER_DIR`` names, which
every machine must have.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    chunk_encoding, context_mixing, language, line_dedup, outliers, packing, resampling, secrets, simhash, sketches, toxicity,
)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def fold(of: int) -> Column:
    """A fixed split of the documents by their ids."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(of))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch every document, an edited copy of it and the next one, and compare them."""
    found = sketches.compare_with_edits(documents(spark, base_dir))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out for testing."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    labels = labels.where(fold(3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    model = toxicity.train(docs, labels=labels)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return with_checksum(packing.pack_documents(documents(spark, base_dir), vocabulary_file("byte_bpe_50k.json")))


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by its text statistics."""
    judged = outliers.judge_documents(documents(spark, base_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from nine tenths of them."""
    training = "pmod(crc32(coalesce(cast(doc_id as string), '')), 10) <> 0"
    scored = context_mixing.score_documents(documents(spark, base_dir), training)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of them is held out for testing."""
    docs = documents(spark, base_dir)
    model = language.train(docs.where(fold(5) != 0), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, decode them again and give digests of both."""
    coded = chunk_encoding.encode_documents(documents(spark, base_dir), vocabulary_file("byte_bpe_50k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in all documents. Each document counts as a repository of its source."""
    found = secrets.secret_spans(documents(spark, base_dir), F.col("doc_id"), F.col("source"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "mixed")
    n_live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), n_live)


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents hold from all documents."""
    docs = documents(spark, base_dir)
    found = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs, min_docs=10))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like those of the benchmark."""
    return resampling.resample(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"), percent=10, runs=1)
