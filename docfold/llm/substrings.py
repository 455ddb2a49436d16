"""Substring de-duplication over sliding runs of sentences.

At every sentence a run begins and a run ends: the fewest consecutive sentences that reach
``min_words`` words from there on, and up to there. Runs are hashed and counted across the
corpus. Of each repeated run the first occurrence stays (smallest doc_id, then place in the
text); the sentences that any other occurrence covers are removed. Every sentence of a
repeated passage lies in a run that does not leave the passage, so it goes as a whole.

Counting a run takes its hash and smallest doc_id only and is summed before it shuffles, so
a passage that a third of all documents share is one row from each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docfold.llm import common

#: A sentence ends after its closing punctuation and white space, or with its line.
SENTENCE_END = re.compile(r"[.!?…]+[\"')\]»”]*\s+|[。！？]+\s*|\s*\n\s*")


def sentences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, words in lower case) of every sentence with a word. The white space
    after a sentence belongs to it."""
    found, start = [], 0
    for end in [m.end() for m in SENTENCE_END.finditer(text)] + [len(text)]:
        if words := " ".join(text[start:end].lower().split()):
            found.append((start, end, words))
            start = end
    return found


def runs(text: str, min_words: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The text's different runs as (hash, start, end), and where a run recurs in the text itself."""
    parts = sentences(text)
    sizes = [words.count(" ") + 1 for _, _, words in parts]
    hashes = [xxhash.xxh3_64_digest(words) for _, _, words in parts]
    total = [0, *accumulate(sizes)]
    spans, begin = set(), 0
    for end in range(1, len(total)):
        while total[end] - total[begin] >= min_words:
            spans.add((begin, end))
            begin += 1
        # The last run that is long enough by this end is the shortest that ends here.
        if begin:
            spans.add((begin - 1, end))
    first, again, seen = [], [], set()
    for begin, end in sorted(spans):
        run = xxhash.xxh3_64_intdigest(b"".join(hashes[begin:end])) - (1 << 63)
        span = (parts[begin][0], parts[end - 1][1])
        if run in seen:
            again.append(span)
        else:
            seen.add(run)
            first.append((run, *span))
    return first, again


RUNS = "doc_id bigint, runs array<struct<run: bigint, start: int, end: int>>, again array<struct<start: int, end: int>>"


def document_runs(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("doc_id", pa.int64()),
            ("runs", pa.list_(pa.struct([("run", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))),
            ("again", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [runs(text.as_py(), min_words) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _structs([f for f, _ in found], schema.field("runs").type),
                     _structs([a for _, a in found], schema.field("again").type)], schema=schema)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, RUNS)


def _structs(rows: list[list[tuple]], kind: pa.ListType) -> pa.ListArray:
    """Lists of tuples as an Arrow array of lists of structs."""
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    columns = list(zip(*(t for row in rows for t in row))) or [()] * kind.value_type.num_fields
    fields = [kind.value_type.field(i) for i in range(kind.value_type.num_fields)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))


def repeated_spans(docs: DataFrame, *, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(of, spans): per document with text to remove, the character spans that are repeats."""
    found = common.store(document_runs(docs, min_words, id_col, text_col), "sentence-runs")
    each = found.select("doc_id", F.explode("runs").alias("r")).select("doc_id", "r.run", "r.start", "r.end")
    repeated = each.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = each.join(repeated, "run").where("doc_id > first_doc").select("doc_id", F.struct("start", "end").alias("span"))
    within = found.select("doc_id", F.explode("again").alias("span"))
    return later.unionAll(within).groupBy(F.col("doc_id").alias("of")).agg(
        F.array_sort(F.collect_set("span")).alias("spans"))


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the characters in their spans, which are sorted by start and may overlap."""
    def cut(text: str | None, spans: Iterator[tuple[int, int]]) -> str | None:
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at:start])
            at = max(at, end)
        return "".join([*kept, text[at:]])

    return pd.Series([None if t is None else cut(t, zip(s, e)) for t, s, e in zip(texts, starts, ends)], dtype=object)


def drop_repeats(docs: DataFrame, *, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated run of sentences removed but for its first occurrence.

    All documents and columns stay; ``n_chars`` follows the text. A text that holds nothing
    of its own becomes empty; NULL stays NULL. Case and white space do not tell runs apart.
    Every row is a document of its own, also if its doc_id is repeated or NULL (which comes last).
    """
    docs = common.keyed(docs, id_col)
    spans = repeated_spans(docs, min_words=min_words, id_col=common.ROW_KEY, text_col=text_col)
    spans = spans.select(F.col("of").alias("__of"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, docs[common.ROW_KEY] == spans["__of"], "left")
    text, spans = docs[text_col], F.col("__spans")
    left = without_spans(F.when(spans.isNotNull(), text), spans["start"], spans["end"])
    return common.with_text(joined, docs, F.when(spans.isNull(), text).otherwise(left), text_col).drop(common.ROW_KEY)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return drop_repeats(common.read(spark, tables_dir, "documents"))
