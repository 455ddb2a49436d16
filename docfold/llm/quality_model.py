"""Quality classifier: logistic regression over hashed word n-grams.

A text is read as single words and pairs of neighbours, each also in its shape (letters,
capitals, digits and signs in runs), hashed into a fixed number of weights. The weights are
learnt by follow-the-regularised-leader updates, which leave those of rare features at zero.
A score is the sparse dot product of a text's features and the weights.

The classifier is fitted on a bounded sample of the labelled rows, chosen by a hash of their
id: ``MAX_LABELS`` rows at most go through one task. All documents are scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common
from docfold.llm.words import WordTable

#: The most labelled rows that the classifier is fitted on.
MAX_LABELS = 20_000
WEIGHTS = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD_ROW = np.dtype([("word", "u8"), ("shape", "u8")])


def describe(word: str) -> tuple[int, int]:
    """Hashes of the word in lower case and of its shape, such as ``a,`` or ``A0``."""
    if word.isalpha():
        shape = "A" if word.isupper() else "a"
    else:
        letters = re.sub(r"[^\W\d_]+", "A" if word.isupper() else "a", re.sub(r"\d+", "0", word))
        shape = re.sub(r"(.)\1+", r"\1\1", letters)
    return xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest("shape " + shape)


def features(text: str, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Different feature numbers of a text and their values, scaled to length 1.

    The last word pairs with an end, so that every text, also an empty one, has a feature.
    A word that follows itself makes the same pair whatever the word.
    """
    rows = table.look_up(text.split())
    parts = [np.array([1], np.uint64), rows["word"], rows["shape"]]
    for name in ("word", "shape"):
        h = rows[name]
        pairs = h[:-1] * MIX + h[1:]
        parts.append(np.where(h[:-1] == h[1:], np.uint64(2), pairs) if name == "word" else pairs)
    hashed = np.concatenate(parts) * MIX >> np.uint64(64 - WEIGHTS.bit_length() + 1)
    which, counts = np.unique(hashed.astype(np.int32), return_counts=True)
    values = np.log1p(counts)
    return which, (values / np.sqrt((values * values).sum())).astype(np.float32)


def fit(rows: Iterator[tuple[int, np.ndarray, np.ndarray]], *, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.0) -> np.ndarray:
    """Weights after one follow-the-regularised-leader update a row of (label, which, values)."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for label, which, values in rows:
        w = weights(z[which], n[which])
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        square = gradient * gradient
        z[which] += gradient - (np.sqrt(n[which] + square) - np.sqrt(n[which])) / alpha * w
        n[which] += square
    return weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text", max_labels: int = MAX_LABELS, passes: int = 3, seed: int = 0) -> np.ndarray:
    """The weights fitted on the labelled documents, or on ``max_labels`` of them.

    Rows with a NULL label are left out. Without labelled documents all weights are zero.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).cast("bigint").alias("of"), F.col(label_col).cast("int").alias("label"),
                      F.xxhash64(F.col(id_col).cast("bigint"), F.lit(seed)).alias("turn"))
              .orderBy("turn", "label").limit(max_labels))
    # At most max_labels rows of 20 bytes are sent to every task.
    texts = docs.join(F.broadcast(chosen), docs[id_col] == chosen["of"]).select(
        "turn", "label", F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(describe, WORD_ROW)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [features(t.as_py(), table) for t in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([f.tobytes() for f, _ in found], pa.binary()),
                     pa.array([v.tobytes() for _, v in found], pa.binary())], ["turn", "label", "which", "scaled"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(y, np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for b in batches
                for y, f, v in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist())]
        weights = fit(row for _ in range(passes) for row in rows)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    ordered = (texts.mapInArrow(extract, "turn bigint, label int, which binary, scaled binary")
               .repartition(1).sortWithinPartitions("turn", "label"))
    found = ordered.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(WEIGHTS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every document: the probability of label 1. NULL texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, w = WordTable(describe, WORD_ROW), sent.value
        for batch in batches:
            dots = [float(w[which] @ values) for which, values in (features(t.as_py(), table) for t in batch.column(1))]
            scores = 1 / (1 + np.exp(-np.clip(np.array(dots), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = (common.read(spark, tables_dir, t) for t in ("documents", "labels"))
    weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
