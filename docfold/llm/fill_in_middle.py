"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut in three at the ends of two of its units (words with the white space before
them), and the middle is moved to the end: ``<P>prefix<S>suffix<M>middle`` or
``<S>suffix<P>prefix<M>middle``. The document's id decides whether and where, so reruns agree.

A Fenwick tree over fixed blocks of the text holds how many units end and how many
characters begin in each block. A cut is found by descending the tree to its block and
looking through that block alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK = 4096


class UnitIndex:
    """Finds the end of any unit of a UTF-8 text."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        white = (data == 32) | ((data >= 9) & (data <= 13))
        # A unit ends where white space follows a word, and with the text.
        self.ends = ~white
        self.ends[:-1] &= white[1:]
        self.ends[-1:] = True
        self.begins = (data & 0xC0) != 0x80
        self.block = block
        starts = np.arange(0, len(data), block)
        # tree[k] sums the blocks k - (k & -k) to k - 1: [units that end, characters that begin].
        self.tree = [[0, 0], *([int(n), int(c)] for n, c in zip(
            np.add.reduceat(self.ends, starts, dtype=np.int64), np.add.reduceat(self.begins, starts, dtype=np.int64)))]
        for k in range(1, len(self.tree)):
            if (above := k + (k & -k)) < len(self.tree):
                self.tree[above][0] += self.tree[k][0]
                self.tree[above][1] += self.tree[k][1]
        self.units = int(np.count_nonzero(self.ends))

    def end(self, unit: int) -> tuple[int, int]:
        """(bytes, characters) up to the end of the given unit, counted from 1; (0, 0) for 0."""
        if unit == 0:
            return 0, 0
        at, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step][0] < unit:
                at += step
                unit -= self.tree[at][0]
                chars += self.tree[at][1]
        start = at * self.block
        stop = start + int(np.flatnonzero(self.ends[start:start + self.block])[unit - 1]) + 1
        return stop, chars + int(np.count_nonzero(self.begins[start:stop]))


def rearrange(doc_id: str, text: bytes, seed: int, moved_percent: int, suffix_first_percent: int) -> tuple:
    """(units, form, characters of the prefix and of the middle, the new text)."""
    if not text:
        return 0, "plain", None, None, text
    index = UnitIndex(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, other, moved, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if moved % 100 >= moved_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, text
    (a, before), (b, upto) = map(index.end, sorted((one % (index.units + 1), other % (index.units + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return index.units, "spm", before, upto - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return index.units, "psm", before, upto - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, *, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its middle moved to the end, or as it was.

    Returns doc_id, n (units), form (plain, psm or spm), prefix_chars and middle_chars (NULL if
    plain) and output. Texts that are empty, NULL (read as empty) or hold one of the marks stay
    plain. Rows with the same doc_id are cut by the same numbers; a NULL id counts as an empty
    one. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(0).to_pylist()
                found = zip(*(rearrange("" if i is None else str(i), text.as_py(), seed, moved_percent, suffix_first_percent)
                              for i, text in zip(ids, part.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.binary()).cast(f.type) if f.name == "output" else pa.array(c, f.type)
                                       for c, f in zip(found, list(schema)[1:]))], schema=schema)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), common.utf8(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    def between(mark: bytes, end: bytes) -> Column:
        return F.substring_index(F.substring_index(output, mark.decode(), -1), end.decode(), 1)

    middle = F.substring_index(output, MIDDLE.decode(), -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged: where they are cut, and digests of the new and the restored text."""
    moved = fill_in_middle(common.read(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
