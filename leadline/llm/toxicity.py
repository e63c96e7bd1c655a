"""Toxic documents, found category by category with a chain of classifiers.

Kinds of abuse go together, so the categories are predicted one after the
other and every later model also sees the probabilities of the earlier ones.
In training those probabilities come from models that did not see the document
(out-of-fold predictions); otherwise later models would learn to trust
predictions that are better than any new document will get.

The features are the words of a text that are known from the sample, each
counted once however often it occurs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm import words as W
from leadline.llm.linear import Sparse, fit_logistic, sigmoid

SAMPLE_ROWS = 12000
# A word counts as known if this many documents of the sample hold it.
LEAST_DOCS = 5
FOLDS = 3

# Labels say only whether a document is toxic. These words tell the kind of a toxic document in the sample.
CATEGORY_WORDS = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser", "fool", "dumb"],
    "contempt": ["trash", "scum", "worthless", "pathetic", "garbage", "disgusting", "vermin"],
}
OVERALL = "toxic"


def _word_sets(block: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, word hash), each pair once, sorted by document."""
    order = np.lexsort((block.hashes, doc := block.doc_of_word()))
    doc, word = doc[order], block.hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])
    return doc[new], word[new]


@dataclass
class Chain:
    """Linear models in the order of their categories; each has weights for all words, the earlier categories and one."""

    names: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, names: list[str], rows: np.ndarray, word: np.ndarray, labels: np.ndarray, least_docs: int, folds: int) -> Chain:
        words, column, counts = np.unique(word, return_inverse=True, return_counts=True)
        known = counts >= least_docs
        place = np.cumsum(known) - 1
        rows, column, words = rows[known[column]], place[column[known[column]]], words[known]
        n, fold = len(labels), np.arange(len(labels)) % folds
        earlier = np.zeros((n, 0))
        weights = []
        for k in range(len(names)):
            every = np.repeat(np.arange(n), k)
            x = Sparse.of(np.concatenate([rows, every]), np.concatenate([column, np.tile(len(words) + np.arange(k), n)]),
                          np.concatenate([np.ones(len(rows)), earlier.ravel()]), (n, len(words) + k))
            held_out = np.zeros(n)
            for f in range(folds if k + 1 < len(names) else 0):
                w = fit_logistic(x, labels[:, k], fold != f)
                held_out[fold == f] = sigmoid(x.times(w[:-1]) + w[-1])[fold == f]
            weights.append(fit_logistic(x, labels[:, k]))
            earlier = np.column_stack([earlier, held_out])
        return cls(names, words, weights)

    def predict(self, block: W.Words) -> np.ndarray:
        """Probabilities of all categories for each document of a block."""
        out = np.zeros((block.docs, 0))
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, block.hashes), len(self.words) - 1)
            known = self.words[place] == block.hashes
            pairs = np.unique(block.doc_of_word()[known] * len(self.words) + place[known])
            doc, column = np.divmod(pairs, len(self.words))
        else:
            doc = column = np.zeros(0, np.int64)
        for w in self.weights:
            score = np.bincount(doc, w[column], block.docs) + out @ w[len(self.words):-1] + w[-1]
            out = np.column_stack([out, sigmoid(score)])
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
              categories: dict[str, list[str]] = CATEGORY_WORDS, sample_rows: int = SAMPLE_ROWS,
              least_docs: int = LEAST_DOCS, folds: int = FOLDS) -> Chain | None:
    """The chain learnt from at most ``sample_rows`` labelled documents, or None if they don't show both classes.

    The sample follows a hash of the id and is the same in every run.  NULL
    labels are left out.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                   .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                   .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    of_kind = [next(W.split(pa.array([" ".join(terms)]), W.ALPHANUMERIC, True)).hashes for terms in categories.values()]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for block in W.split(batch.column(1), W.ALPHANUMERIC, True):
                doc, word = _word_sets(block)
                sets += [x.tobytes() for x in np.split(word, np.searchsorted(doc, np.arange(1, block.docs)))]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)], ["id", "words", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (read := list(batches)):
            return
        table = pa.Table.from_batches(read).sort_by("id")
        toxic = table["label"].to_numpy()
        if len(set(toxic.tolist())) < 2:
            return
        sets = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
        kinds = [toxic * np.array([np.isin(terms, x).any() for x in sets]) for terms in of_kind]
        chain = Chain.fit([*categories, OVERALL], np.repeat(np.arange(len(sets)), [len(x) for x in sets]),
                          np.concatenate(sets), np.column_stack([*kinds, toxic]), least_docs, folds)
        yield pa.record_batch([pa.array([pickle.dumps(chain)], pa.binary())], ["chain"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.select("id", "text", "label").mapInArrow(features, f"id {kind}, words binary, label int")
    fitted = rows.repartition(1).mapInArrow(fit, "chain binary").collect()
    return pickle.loads(fitted[0][0]) if fitted else None


def score(docs: DataFrame, chain: Chain | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one probability per category, toxic boolean) of every document.

    Texts without words, NULL ones included, have probability zero, and so has
    every text without a chain.
    """
    names = chain.names if chain else [*CATEGORY_WORDS, OVERALL]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(names)))]
            for block in W.split(batch.column(1), W.ALPHANUMERIC, True):
                some = (np.diff(block.bounds) > 0)[:, None]
                found.append(chain.predict(block) * some if chain else np.zeros((block.docs, len(names))))
            yield pa.record_batch([batch.column(0), *map(pa.array, np.concatenate(found).T)], ["id", *columns])

    columns = [f"p_{name}" for name in names]
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, ", ".join([f"id {kind}", *(f"{c} double" for c in columns)]))
    return rows.select(F.col("id").alias(id_col), *columns, (F.col(columns[-1]) >= 0.5).alias("toxic"))
