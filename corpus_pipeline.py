"""From raw documents to training tokens: a pipeline of stages over the documents table.

Every stage takes what the one before kept. All but the last return the columns
of documents; a repeated or null doc_id never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.bpe import encode_texts
from schoolpulse.llm.decontaminate import leaked_items
from schoolpulse.llm.language_id import UNKNOWN, detect, train
from schoolpulse.llm.near_dedup import near_duplicates
from schoolpulse.llm.queries import tokenizer_definition
from schoolpulse.llm.substring_dedup import without_repeats
from schoolpulse.session import storage_root
from schoolpulse.sources.sinks import run_folder

LEAST_LIKENESS = 0.22
"""Texts that resemble no learned language more than this go. Of 50,000 texts in learned languages, none was below 0.25.
A language that is written much like a learned one can pass."""
TELLING_LENGTH = 10
"""Characters from which the likeness of a text says something."""


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without legible text and those in no known language; fill in missing languages."""
    model = train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    known = (F.col("lang_pred") != UNKNOWN) & ((F.col("_alike") >= LEAST_LIKENESS) | (F.char_length("text") < TELLING_LENGTH))
    return detect(docs, model, likeness="_alike").where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of id and text, as ids may be missing or stand for several texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and one of repeated rows."""
    keyed = _keyed(docs)
    others = near_duplicates(keyed.select("_key", "text"), id_column="_key").where("id != class_id").select(F.col("id").alias("_key")).distinct()
    kept = keyed.join(others, "_key", "left_anti")
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.join(repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that stand earlier in the corpus out of the texts; documents of nothing else go."""
    left = without_repeats(docs).where("n_removed = 0 or text != ''")
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark texts."""
    keyed = _keyed(docs)
    leaks = leaked_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="_key").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (little-endian, 32 bits each), their number, and whether they decode to the text."""
    definition = tokenizer_definition()
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), definition, decoded="decoded")
    return coded.select(
        "doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(storage_root(spark), "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
