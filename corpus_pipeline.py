"""From raw documents to the tokens of a training corpus.

Each stage takes what the stage before it kept: bad documents go, then lines
that many documents share, near duplicates, and documents that hold passages
of the benchmark; the rest is encoded.  Every stage is stored before the next
one reads it, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import bpe, decontaminate, lines, quality, simhash
from leadline.llm.queries import read
from leadline.session import new_run_id, shared_path


def with_row_key(docs: DataFrame) -> DataFrame:
    """A stored table with ``row_key``, the file and place of each row: every read finds it again, and no two rows share it.

    Document ids may be missing or repeated, so they can't tell rows apart.
    """
    return docs.withColumn("row_key", F.struct("_metadata.file_path", "_metadata.row_index"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each row judged by its own text."""
    rows = with_row_key(docs)
    bad = quality.judge(rows, read(spark, data_dir, "labels"), row_col="row_key").where(~F.col("good")).select("row_key")
    return rows.join(bad, "row_key", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without lines that three or more documents hold."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or one without an id if none has any."""
    rows = with_row_key(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = simhash.near_duplicates(rows.select(order.alias("order"), "text"), "order")
    first = groups.where(F.col("component_id") == F.col("order")).select("order.row_key")
    return rows.join(first, "row_key", "left_semi").select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.verbatim_matches(docs, read(spark, data_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens in place of texts; ``exact`` says that they decode to the same bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    decoded = bpe.encode(docs.withColumn("text_crc32", checksum), bpe.read_ranks(), bytes_col="decoded")
    return decoded.withColumns({"n_tokens": F.size("tokens"), "exact": F.crc32("decoded") == F.col("text_crc32")}).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the encoded corpus."""
    docs = read(spark, data_dir, "documents")
    folder = shared_path(spark, "corpus", new_run_id())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
