"""Turn raw documents into packed training sequences.

Each stage works on all that the one before it kept. ``run`` writes every stage's rows to
the session's shared folder and goes on from there, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import language, outliers, packing, queries, secrets, simhash
from millrace.session import run_folder

# A text is rejected when even its likeliest language is less likely than this.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in one of the corpus's languages."""
    model = language.train(docs, queries.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    found = language.identify(docs, model)
    clear = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text statistics are usual for their language and source."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    judged = outliers.judge_documents(docs.withColumn("_key", key))
    rejected = judged.where("not kept").select("_key").distinct()
    return docs.withColumn("_key", key).join(rejected, "_key", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials; all documents stay."""
    masked = secrets.mask_secrets(docs, F.col("doc_id"), F.col("source"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, queries.vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = queries.documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
