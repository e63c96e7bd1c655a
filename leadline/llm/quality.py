"""Quality of documents from their own text and from the sites they come from.

A linear classifier judges each text by how its words end and how often a word
repeats the one before, which shows markup debris, tables, shouting and padding
in any language.  A single text
is weak evidence when it is short, so the judgement is combined with what is
known about its host and about the path within the host.  Both are posteriors
of an empirical Bayes model: a host's share of good documents is drawn towards
the share in the whole corpus, a path's towards that of its host, and the fewer
documents a site has, the stronger it is drawn.  How strongly follows from how
much the sites differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm import words as W
from leadline.llm.linear import Sparse, fit_logistic

# Features are a word's last two bytes; the number that no word has stands for repeating the word before.
ENDINGS = 1 << 16
REPEATS = 0
# Texts of about this many words or fewer show their features only faintly.
FAINT_WORDS = 10
SAMPLE_ROWS = 8000
# Shares are kept this far from 0 and 1, so that no site overrules every text.
LEAST_SHARE = 0.02


def _features(block: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, feature, strength), sorted by document; the strength follows from the share of words that show it."""
    doc = block.doc_of_word()
    last = block.data[block.ends - 1].astype(np.int64)
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0).astype(np.int64)
    again = doc[1:][(block.hashes[1:] == block.hashes[:-1]) & (doc[1:] == doc[:-1])]
    shown = np.concatenate([doc * ENDINGS + before * 256 + last, again * ENDINGS + REPEATS])
    keys, counts = np.unique(shown, return_counts=True)
    doc = keys // ENDINGS
    return doc, keys % ENDINGS, np.sqrt(counts / (np.diff(block.bounds)[doc] + FAINT_WORDS))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of all features and the intercept, from at most ``sample_rows`` labelled documents.

    The sample follows a hash of the id and is the same in every run.  Rows
    with a NULL label are left out.  With labels of one class or none, all
    weights are zero and the intercept is neutral.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                   .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
                   .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [], []
            for block in W.split(batch.column(0), W.NON_SPACE):
                doc, feature, strength = _features(block)
                cuts = np.searchsorted(doc, np.arange(1, block.docs))
                columns += [x.astype(np.int32) for x in np.split(feature, cuts)]
                values += [x.astype(np.float32) for x in np.split(strength, cuts)]
            yield pa.record_batch([pa.array(columns, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32())),
                                   batch.column(1)], ["columns", "values", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (read := list(batches)):
            return
        table = pa.Table.from_batches(read)
        y = table["label"].to_numpy()
        if len(set(y.tolist())) < 2:
            return
        rows = np.repeat(np.arange(len(y)), [len(x) for x in table["columns"]])
        columns = table["columns"].combine_chunks().flatten().to_numpy()
        values = table["values"].combine_chunks().flatten().to_numpy()
        weights = fit_logistic(Sparse.of(rows, columns, values, (len(y), ENDINGS)), y, ridge=0.3)
        yield pa.record_batch([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    rows = sample.select("text", "label").mapInArrow(features, "columns array<int>, values array<float>, label double")
    fitted = rows.repartition(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0][0]) if fitted else np.zeros(ENDINGS + 1)


def classify(docs: DataFrame, weights: np.ndarray, text_col: str = "text", evidence_col: str = "evidence") -> DataFrame:
    """``docs`` with the log-odds that each text is good; a text without words has none and gets NULL.

    The text column gives way to its evidence; an existing column of that name is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            scores = [np.zeros(0)]
            for block in W.split(texts, W.NON_SPACE):
                doc, feature, strength = _features(block)
                score = np.bincount(doc, strength * weights[feature], block.docs) + weights[-1]
                scores.append(np.where(np.diff(block.bounds) > 0, score, np.nan))
            yield pa.record_batch([*others, pa.array(np.concatenate(scores), from_pandas=True)],
                                  [*batch.schema.names[:-1], evidence_col])

    kept = docs.drop(text_col, evidence_col)
    schema = kept.withColumn(evidence_col, F.lit(0.0).cast("double")).schema
    schema[evidence_col].nullable = True
    return docs.select(*[F.col(c) for c in kept.columns], F.col(text_col)).mapInArrow(run, schema)


def _odds(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(1 - LEAST_SHARE)), F.lit(LEAST_SHARE))
    return F.log(share / (1 - share))


def _strength(shares: DataFrame, share: str, towards: str) -> float:
    """How many documents the prior of a level is worth, by the method of moments."""
    spread = F.sum(F.col("n") * F.pow(F.col(share) - F.col(towards), 2))
    noise = F.sum(F.col(towards) * (1 - F.col(towards)))
    size = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    found = shares.agg(spread.alias("spread"), noise.alias("noise"), size.alias("size"),
                       F.avg(F.col(towards) * (1 - F.col(towards))).alias("one")).first()
    between = ((found.spread or 0) - (found.noise or 0)) / found["size"] if found["size"] else 0
    return min(max((found.one or 0) / between - 1, 1.0), 1e6) if between > 0 else 1e6


def site_shares(scored: DataFrame, host_col: str, path_col: str, evidence_col: str = "evidence") -> tuple[DataFrame, float]:
    """(host, path, share) with the posterior share of good documents at every path, and the share in the corpus.

    NULL hosts and paths are sites like any other.
    """
    good = 1 / (1 + F.exp(-F.coalesce(F.col(evidence_col), F.lit(0.0))))
    paths = (scored.groupBy(F.col(host_col).alias("host"), F.col(path_col).alias("path"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")).checkpoint())
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    total = 0.5 if total is None else total
    hosts = (paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                  .withColumns({"share": F.col("good") / F.col("n"), "corpus": F.lit(total)}))
    weight = _strength(hosts, "share", "corpus")
    hosts = hosts.select(F.col("host").alias("__host"), ((F.col("good") + weight * total) / (F.col("n") + weight)).alias("of_host"))
    both = paths.join(hosts, F.col("host").eqNullSafe(F.col("__host"))).withColumn("share", F.col("good") / F.col("n"))
    weight = _strength(both, "share", "of_host")
    return both.select("host", "path", ((F.col("good") + weight * F.col("of_host")) / (F.col("n") + weight)).alias("share")), total


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          path_col: str = "lang", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS,
          row_col: str | None = None) -> DataFrame:
    """(id, evidence, site_share, quality, good) of every document.

    ``path_col`` names the part of its host that a document comes from.  The
    default, the language, stands in for the path of a URL, which tables of
    documents without URLs don't have.

    ``quality`` is the probability that the document is good, given its text
    and its site.  A text without words is judged by its site alone and is never
    good.  Repeated documents are judged alike.  ``row_col`` names a column that
    is returned too, to tell rows apart whose ids are missing or repeated.
    """
    row = [row_col] if row_col else []
    weights = fit_classifier(docs, labels, id_col, text_col, label_col, sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
                       F.col(text_col).alias("text"), *row)
    scored = classify(rows, weights).checkpoint()
    shares, total = site_shares(scored, "host", "path")
    shares = shares.select(F.col("host").alias("__host"), F.col("path").alias("__path"), "share")
    log_odds = F.coalesce("evidence", F.lit(0.0)) + _odds(F.col("share")) - _odds(F.lit(total))
    quality = 1 / (1 + F.exp(-log_odds))
    site = F.col("host").eqNullSafe(F.col("__host")) & F.col("path").eqNullSafe(F.col("__path"))
    return scored.join(shares, site).select(
        F.col("id").alias(id_col), "evidence", F.col("share").alias("site_share"), quality.alias("quality"),
        (F.col("evidence").isNotNull() & (quality >= 0.5)).alias("good"), *row)
