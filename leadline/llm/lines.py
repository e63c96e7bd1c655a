"""Lines that many documents share, found in levelled sorted runs of line hashes.

Navigation, footers and notices repeat over thousands of documents.  A batch
of documents adds one run: for every line its hash, the number of documents
that hold it and the largest of their ids, sorted by hash.  When a level holds
``fanout`` runs they are merged into one run of the next level, so a corpus
that grows batch by batch is rewritten a logarithmic number of times and a
lookup merges few runs.  Documents then drop the lines that the merged runs
call repeated.

Everything runs on Spark's own columns.  Line hashes are aggregated within each
task before they are shuffled, so a line in a third of all documents arrives as
one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.session import new_run_id, shared_path

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column, min_chars: int) -> Column:
    """128-bit hashes of a text's line keys, NULL for keys that are too short to count."""
    return F.transform(F.transform(_lines(text), line_key),
                       lambda key: F.when(F.char_length(key) >= min_chars, F.md5(key.cast("binary"))))


@dataclass
class LineRuns:
    """The runs of one corpus, each a sorted table in a folder of shared storage."""

    spark: SparkSession
    folder: str
    min_chars: int = 20
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add a batch of documents; rows without an id are left out, repeated ids count as documents of their own."""
        keys = F.array_distinct(_hashes(F.col(text_col), self.min_chars))
        batch = (docs.where(F.col(id_col).isNotNull())
                     .select(F.col(id_col).alias("id"), F.explode(keys).alias("line"))
                     .where(F.col("line").isNotNull())
                     .select(F.unhex("line").alias("line"), F.lit(1).cast("bigint").alias("docs"), F.col("id").alias("last_id")))
        self._store(batch, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/{new_run_id()}"
        merged = rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))
        merged.sortWithinPartitions("line").write.mode("errorifexists").parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self.spark.read.parquet(*full), level + 1)

    def repeated(self, min_docs: int) -> DataFrame:
        """(line, last_id) of every line that at least ``min_docs`` documents hold."""
        paths = [path for level in self.levels for path in level]
        return (self.spark.read.parquet(*paths).groupBy("line")
                    .agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))
                    .where(F.col("docs") >= min_docs).select("line", "last_id"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                        min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents hold, except in the one with the largest id.

    Lines are compared by ``line_key``; keys shorter than ``min_chars``
    characters always stay.  ``n_lines`` and ``n_dropped`` count lines before
    and dropped (existing columns of these names are replaced), and a NULL text
    is one empty line.  Rows without an id keep their text and count for no
    line.  Documents enter the runs in ``batches`` parts.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    runs = LineRuns(spark, shared_path(spark, "line-runs", new_run_id()), min_chars)
    for batch in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64(id_col), F.lit(batches)) == batch), id_col, text_col)

    # A repeated id may come with another text, so places are kept per id and text.
    version = F.xxhash64(text_col)
    places = (docs.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("__id"), version.alias("__version"),
                          F.posexplode(_hashes(F.col(text_col), min_chars)).alias("place", "line"))
                  .where(F.col("line").isNotNull()).withColumn("line", F.unhex("line")))
    # Stored, so that Spark shuffles both sides for the join alone and can split a very common line.
    repeated = runs.repeated(min_docs).checkpoint()
    drops = (places.join(repeated, "line").where(F.col("__id") != F.col("last_id"))
                   .groupBy("__id", "__version").agg(F.array_sort(F.collect_set("place")).alias("__drops")))
    lines, drop = _lines(F.col(text_col)), F.coalesce("__drops", F.array().cast("array<int>"))
    ends = F.concat(F.array(F.lit(-1)), F.col("__drop"), F.array(F.size("__lines")))
    between = F.transform(F.sequence(F.lit(0), F.size("__drop")), lambda i: F.slice(
        F.col("__lines"), F.get(F.col("__ends"), i) + 2, F.get(F.col("__ends"), i + 1) - F.get(F.col("__ends"), i) - 1))
    kept = F.when(F.size("__drop") == 0, F.col(text_col)).otherwise(F.array_join(F.flatten(between), "\n"))
    joined = docs.withColumn("__version", version).join(
        drops.withColumnRenamed("__version", "__v"),
        (F.col(id_col) == F.col("__id")) & (F.col("__version") == F.col("__v")), "left")
    return (joined.withColumns({"__lines": lines, "__drop": drop}).withColumn("__ends", ends)
                  .select(*[kept.alias(c) if c == text_col else F.col(c) for c in columns],
                          F.size("__lines").cast("bigint").alias("n_lines"),
                          F.size("__drop").cast("bigint").alias("n_dropped")))
