"""SimHash near-duplicate detection over a byte-position inverted index.

Each text becomes a 64-bit fingerprint: every shingle of consecutive words is hashed, and
a bit is set if more than half of the hashes have it. Two fingerprints are linked if they
differ in at most two bits.

Two such fingerprints differ in at most two of their eight bytes, so they share at least
six positional bytes (a byte value at a byte position). The inverted index finds the pairs
that reach this guaranteed minimum. A posting list for a single positional byte would hold
a 256th of the corpus, and tallying its pairs would grow with the square of that; so the
index keeps one list for each set of six positional bytes. A pair then meets only where it
already shares six. Of the pairs that meet, the shared bytes are tallied, each pair is kept
once, and the bit distance decides.

Only distinct fingerprints enter the index, so copies of one text cost nothing there, and
a list can never hold more than the 65,536 values of the two bytes it leaves open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common
from docfold.llm.components import components

SEED = 42
BYTES = 8


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    ones, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 65536)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), common.utf8(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def fingerprint_links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) for all pairs of ``nodes(node, fingerprint)`` within ``max_bits`` differing bits.

    The fingerprints must be distinct; a and b are nodes.
    """
    shared = BYTES - max_bits
    if shared < 1:
        raise ValueError("the index needs at least one byte that linked fingerprints share")
    masks = [sum(255 << 8 * p for p in held) for held in combinations(range(BYTES), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = nodes.select("node", "fingerprint", F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("list", "held"))
    left = postings.select("list", "held", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = postings.select("list", "held", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    fa, fb = F.col("fa"), F.col("fb")
    tally = sum((_byte(fa, p) == _byte(fb, p)).cast("int") for p in range(BYTES))
    # A node has many postings, which Spark's size estimate leaves out: unhinted, it would
    # take them for a small table and gather all of them to broadcast.
    return (left.join(right.hint("merge"), ["list", "held"])
            .where((fa < fb) & (tally >= shared) & (F.bit_count(fa.bitwiseXOR(fb)) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the smallest
    doc_id that can be reached. NULL and empty texts have fingerprint zero and are linked
    like any other; a repeated doc_id keeps all its rows; other columns are ignored.
    """
    prints = common.store(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words),
                          "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # A repeated doc_id may carry several texts and so be the node of several fingerprints;
    # its rows are then one node.
    found = components(fingerprint_links(nodes, max_bits))
    # All of these tables grow with the documents. They compress so well that Spark would take
    # them for small and gather them to broadcast.
    groups = nodes.join(found.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without all but the first of each near-duplicate group, with their own
    columns. The first has the smallest doc_id, NULL last; of rows that share it one stays."""
    docs = common.keyed(docs, id_col)
    groups = near_duplicates(docs, id_col=common.ROW_KEY, **options)
    # Few rows go, so they are what is sent around. The first of a group has its smallest number.
    later = groups.where("doc_id != component_id").select(F.col("doc_id").alias(common.ROW_KEY))
    return docs.join(later, common.ROW_KEY, "left_anti").drop(common.ROW_KEY)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(common.read(spark, tables_dir, "documents"))
