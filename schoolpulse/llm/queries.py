"""One job per operator over a whole table of a data folder, each a function of (spark, source_dir)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import (
    bpe, decontaminate, hidden_markov, html_text, language_id, line_dedup, near_dedup, nearest, sharding, substring_dedup, token_alignment, warc)
from schoolpulse.session import storage_root
from schoolpulse.sources.sinks import cut_lineage, run_folder


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, class_id (its smallest doc_id)."""
    return near_dedup.near_duplicates(read(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain 80 % or more of a benchmark text, with the share covered."""
    return decontaminate.leaked_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = language_id.train(docs.where("not held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    return language_id.detect(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    pages = read(spark, source_dir, "pages").select(
        F.col("page_id").cast("long").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    folder = run_folder(storage_root(spark), "warc")
    warc.write_archives(warc.mark_revisits(pages), folder, f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}")
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, ':([0-9-]+)>', 1) as long)")
    return warc.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def mixture_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in 16 shards that all follow the mixture of sources."""
    docs = read(spark, source_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(docs, F.col("source"), F.col("doc_id"), shards=16)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document with digests of its tokens and of the text decoded from them."""
    definition = tokenizer_definition()
    coded = bpe.encode_texts(read(spark, source_dir, "documents").select("doc_id", "text"), definition, decoded="decoded")
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated runs of 20 words takes from every document, with a digest of the rest."""
    left = substring_dedup.repeated_words(read(spark, source_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language model scores of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = hidden_markov.score_texts(read(spark, source_dir, "documents"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align_texts(read(spark, source_dir, "documents").select("doc_id", "text"), tokenizer_definition(), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = run_folder(storage_root(spark), "aligned_tokens")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(path)
    stored = spark.read.parquet(path)
    return token_alignment.score_links(stored, cut_lineage(token_alignment.link_counts(stored)), "row").drop("row")


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps without the lines that ten or more documents share."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    left = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
