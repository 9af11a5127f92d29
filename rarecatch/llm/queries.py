"""Corpus jobs with production settings; each takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.llm import bpe, decontamination, html_text, infilling, language, licenses, secrets, sharding, toxicity
from rarecatch.llm.near_copies import near_copies
from rarecatch.llm.similarity_join import jaccard_components


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _remainder(column: str, parts: int) -> F.Column:
    """Which of ``parts`` fixed parts of the ids a row belongs to."""
    return F.crc32(F.col(column).cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = _documents(spark, folder).select("doc_id", "text")
    held_out = _remainder("doc_id", 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(documents.where(~held_out).join(labels, "doc_id"))
    scored = toxicity.toxicity(documents, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; shards have nearly equal bytes."""
    placed = sharding.shards_by_size(_documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda x: x["kind"] != "random")
    return secrets.find_secrets(_documents(spark, folder)).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_components(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license that a document holds a notice of."""
    return licenses.scan_licenses(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract(pages, keep=["url"]).withColumn("n_chars", F.length("text").cast("long")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = _documents(spark, folder)
    held_out = _remainder("doc_id", 4) == 2
    model = language.fit_languages(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the example and of the text rebuilt from it."""
    return infilling.fill_in_middle(_documents(spark, folder)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of every document by SuperMinHash, and which document to keep."""
    return near_copies(_documents(spark, folder))
