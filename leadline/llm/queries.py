"""The corpus jobs, each over the whole tables of a data folder.

``data_dir`` holds ``documents.parquet`` and, where a job needs them,
``embeddings``, ``benchmark`` and ``labels``.  The operators return texts,
matches or tokens; the jobs here reduce them to counts and digests, which are
easy to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import (audit, bpe, decontaminate, licenses, lines, neighbours, passages, quality, shards, simhash, tokencounts,
                          toxicity)
from leadline.session import ensure_checkpoint_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items; those without an id are not listed."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.verbatim_matches(docs, read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item"]))))
    hit = decontaminate.hit_words("matches")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in the documents, one row per document and licence."""
    return licenses.find_licenses(read(spark, data_dir, "documents"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the bytes they decode to."""
    tokens = bpe.encode(read(spark, data_dir, "documents").select("doc_id", "text"), bpe.read_ranks(), bytes_col="decoded")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), _sha256(ids).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    kept = lines.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str, shards_: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is appended."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(docs, "doc_id", shards_).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shards.jump_shard(F.col("doc_id"), shards_ + 1).alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its source."""
    return quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by category."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.fit_chain(docs, read(spark, data_dir, "labels")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words that no earlier document holds in the same passage."""
    kept = passages.drop_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def counted_documents(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed the length of a training sequence."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    return tokencounts.count_tokens(docs, tokencounts.read_model()).withColumn("over_limit", F.col("n_tokens") > limit)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run."""
    return audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
