"""Score texts with an interpolated modified Kneser-Ney n-gram model of the corpus.

Counting: tasks count the runs of ``order`` words that they read, and the partial counts meet in
shards by a hash of the run, so frequent words spread over all shards. A shard writes its runs as
sorted arrays of hashes and counts. It then passes on what the model needs of the shorter runs:
how often and after how many different words a run occurs, and how much follows it. These meet in
shards of their own, down to single words. The number of shards follows the size of the corpus.

Scoring: each worker maps the arrays into memory and looks up the runs of its documents.
Only the pages that are searched are read, and the system can drop them at any time.

The arrays are files in the session's shared folder, which must be mounted on the workers:
memory mapping needs a file path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import runtime
from docfold.llm import common
from docfold.llm.words import WordTable

#: Words that the model looks at together: each word and those just before it. A longer run tells
#: more, but nearly every run of three words is a new one, so the arrays and what is shuffled for
#: them grow to more than twice those of pairs.
ORDER = 2
#: Two strings that are never words stand for the start and the end of a text. They are
#: the first words of every table, so these are their row numbers too.
START, END, MARKS = 0, 1, (b"", b"\n")
#: Words are told apart by 48 bits of their hash, runs of words by 64.
WORD_BYTES = 6
#: Bytes of training text for one shard.
SHARD_BYTES = 16 << 20
#: Words that a task counts or scores at once.
COUNT_WORDS, SCORE_WORDS = 2 << 20, 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)

#: What is known of a run of words: its occurrences, the number of different words before it, the
#: sum of what follows it, and the runs one word longer that count once, twice, and more often.
#: Runs of full length only have their occurrences.
FIELDS = ("count", "before", "follow", "one", "two", "more")
PIECES = "shard int, words binary, values binary"
#: Per length of a run: tokens, different runs, and runs that count once to four times.
SUMMARY_FIELDS = ["length", "tokens", "types", "n1", "n2", "n3", "n4"]
SUMMARY = "length int, tokens bigint, types bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"


def extended(hashes: np.ndarray | np.uint64, words: np.ndarray) -> np.ndarray:
    """The hashes of runs, each with one more word at its end. An empty run has zero."""
    mixed = (hashes * MIX + words) * MIX
    return mixed ^ (mixed >> np.uint64(32))


def run_hash(words: np.ndarray) -> np.ndarray:
    """The hash of each column of ``words``, which has a row for each place in the run."""
    hashes = np.uint64(0)
    for row in words:
        hashes = extended(hashes, row)
    return hashes


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards hold ranges of hashes, so a sorted array is cut where they end."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 64 - 8 * WORD_BYTES


def _pack(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // WORD_BYTES, 8), np.uint8)
    wide[:, :WORD_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, WORD_BYTES)
    return wide.view("<u8").ravel()


def _pack_runs(words: np.ndarray) -> bytes:
    """Runs, sorted by their words, in a few bytes each: a table of their words, and the steps
    from one run's places in it to the next."""
    table, places = np.unique(words, return_inverse=True)
    places = places.reshape(words.shape).astype(np.min_scalar_type(len(table)))
    steps = np.diff(places, axis=1, prepend=places.dtype.type(0))
    return zstandard.compress(np.uint32(len(table)).tobytes() + _pack(table) + steps.tobytes(), 1)


def _unpack_runs(packed: bytes, length: int) -> np.ndarray:
    data = zstandard.decompress(packed)
    size = int(np.frombuffer(data, np.uint32, 1)[0])
    table, steps = data[4:4 + size * WORD_BYTES], data[4 + size * WORD_BYTES:]
    steps = np.frombuffer(steps, np.min_scalar_type(size)).reshape(length, -1)
    # Steps back are stored as what they are in unsigned numbers, and add up all the same.
    return _unpack(table)[np.cumsum(steps, axis=1, dtype=steps.dtype)]


def _pack_values(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").tobytes(), 1)


def _unpack_values(packed: bytes, fields: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i8").reshape(fields, -1)


class Block:
    """Consecutive texts as one array of word numbers. Each text is closed by its end, and has
    enough starts before it that every word has a full run."""

    def __init__(self, ids: list, texts: list[np.ndarray], table: WordTable, order: int):
        self.ids, self.table = ids, table
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        starts = np.full(order - 1, START, np.int32)
        self.words = np.concatenate([part for text in texts for part in (starts, text)])
        #: Where the words and ends lie among the starts.
        self.at = np.arange(self.sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * (order - 1), self.sizes)


def blocks(batches: Iterator[pa.RecordBatch], size: int, order: int) -> Iterator[Block]:
    """The texts of (id, text) batches in blocks of about ``size`` words; A-Z are lower-cased."""
    table, ids, texts, held = WordTable(word_hash, np.uint64), [], [], 0
    table.numbers(MARKS)
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            words = text.as_py().lower().split()
            words.append(MARKS[END])
            ids.append(key.as_py())
            texts.append(table.numbers(words).astype(np.int32))
            held += len(words)
            if held >= size:
                yield Block(ids, texts, table, order)
                ids, texts, held = [], [], 0
                if len(table) > table.limit:
                    table.clear()
                    table.numbers(MARKS)
    if ids:
        yield Block(ids, texts, table, order)


def _summed(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different runs in the order of their hashes, with the sums of their values (a row for each field)."""
    hashes = run_hash(words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    if len(starts):
        values = np.stack([np.add.reduceat(row[order], starts) for row in values])
    return hashes[starts], words[:, order[starts]], values


def _pieces(hashes: np.ndarray, words: np.ndarray, values: np.ndarray, shards: int) -> Iterator[tuple]:
    """Runs and their values as one row for each shard that has any."""
    shard = shard_of(hashes, shards).astype(np.uint16 if shards < 1 << 16 else np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(ends)):
        part = order[ends[s]:ends[s + 1]]
        yield int(s), _pack_runs(words[:, part]), _pack_values(values[:, part])


def _count_runs(order: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, COUNT_WORDS, order):
            rows, ranks = np.unique(block.table.rows[:len(block.table)], return_inverse=True)
            ranked = ranks[block.words]
            places = [ranked[block.at - back] for back in range(order - 1, -1, -1)]
            # Each run gets a number by its first words and its last, so the runs come sorted by their words.
            number = places[0]
            for place in places[1:]:
                _, first, number, counts = np.unique(number << 32 | place, return_index=True,
                                                     return_inverse=True, return_counts=True)
            words = np.stack([rows[place[first]] for place in places])
            for row in _pieces(run_hash(words), words, counts[None], shards):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.binary(), pa.binary()))],
                    ["shard", "words", "values"])
    return run


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array of the model; a repeated task replaces the file with an equal one."""
    part = f"{folder}/{name}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, f"{folder}/{name}.npy")


def fields_of(length: int, order: int) -> tuple[str, ...]:
    """What the model keeps of runs of ``length`` words."""
    return FIELDS if length == 1 else FIELDS[:1] if length == order else FIELDS[1:]


def _store_runs(folder: str, length: int, order: int, shards: int):
    """Store a shard's runs of ``length`` words, and pass on what they say of shorter ones.

    Rows with a negative shard carry the totals over the runs of one length.
    """
    fields = FIELDS[:1] if length == order else FIELDS
    kept = fields_of(length, order)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        shard = int(frame["shard"].iloc[0])
        if shard < 0:
            rows = [(shard, b"", _pack_values(sum(_unpack_values(b, 1) for b in frame["values"])))]
        else:
            words = np.concatenate([_unpack_runs(b, length) for b in frame["words"]], axis=1)
            values = np.concatenate([_unpack_values(b, len(fields)) for b in frame["values"]], axis=1)
            hashes, words, values = _summed(words, values)
            # Each field takes as many bytes as its greatest value needs.
            facts = {f: v for f, v in zip(fields, values) if f in kept}
            stored = np.empty(len(hashes), [(f, np.min_scalar_type(int(v.max()))) for f, v in facts.items()])
            for field, row in facts.items():
                stored[field] = row
            _write(folder, f"runs-{length}-{shard}", hashes)
            _write(folder, f"facts-{length}-{shard}", stored)
            # Shorter runs count by the different words before them. Only starts have none.
            counts = values[0 if length == order else 1]
            seen = np.flatnonzero(counts)
            occurrences, counts, words = values[0, seen], counts[seen], words[:, seen]
            totals = [occurrences.sum(), len(seen), *((counts == k).sum() for k in (1, 2, 3, 4))]
            rows = [(-length, b"", _pack_values(np.array(totals)))]
            if length > 1:
                one, none = np.ones_like(counts), np.zeros_like(counts)
                before = np.stack([none, none, counts, counts == 1, counts == 2, counts > 2])
                after = np.stack([occurrences, one, none, none, none, none])
                hashes, words, values = _summed(np.concatenate([words[:-1], words[1:]], axis=1),
                                                np.concatenate([before, after], axis=1))
                order_of_words = np.lexsort(words[::-1])
                rows += _pieces(hashes[order_of_words], words[:, order_of_words], values[:, order_of_words], shards)
        if length > 1:
            return pd.DataFrame(rows, columns=["shard", "words", "values"])
        return pd.DataFrame([(-s, *_unpack_values(v, 1)[0].tolist()) for s, _, v in rows], columns=SUMMARY_FIELDS)
    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more, from the number
    of items counted once to four times. Without enough counts to estimate it, a half."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.1), k) for k, d in zip((0.9, 1.9, 2.9), found))])


def train(docs: DataFrame, *, text_col: str = "text", order: int = ORDER) -> dict:
    """Count the model on ``docs`` and return what ``score`` needs: the folder with its arrays,
    the number of shards, and totals and discounts for each length of a run. NULL texts count as
    empty. ``order`` is at least 2."""
    if order < 2:
        raise ValueError("a word needs at least one word before it")
    spark = docs.sparkSession
    folder = urlsplit(runtime.run_folder(spark, "language-model"))
    if folder.scheme not in ("", "file"):
        raise ValueError(f"the model's arrays are mapped into memory and need a mounted folder, not {folder.scheme}://")
    folder = unquote(folder.path)
    os.makedirs(folder)
    texts = docs.select(F.lit(0).alias("id"), common.utf8(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    found = texts.mapInArrow(_count_runs(order, shards), PIECES)
    for length in range(order, 0, -1):
        found = found.groupBy("shard").applyInPandas(_store_runs(folder, length, order, shards), PIECES if length > 1 else SUMMARY)
    sums = {r[0]: r[1:] for r in found.groupBy("length").agg(*(F.sum(c) for c in SUMMARY_FIELDS[1:])).collect()}
    totals = [sums.get(length, (0,) * 6) for length in range(1, order + 1)]
    return {"folder": folder, "shards": shards, "order": order, "tokens": totals[0][0], "types": [t[1] for t in totals],
            "word_levels": [*totals[0][2:4], totals[0][1] - sum(totals[0][2:4])], "discounts": [discounts(*t[2:]) for t in totals]}


class Model:
    """Looks runs of words up in the arrays of a trained model."""

    def __init__(self, trained: dict):
        self.trained = trained

    def _find(self, length: int, hashes: np.ndarray) -> list[np.ndarray]:
        """What is kept of runs of ``length`` words, field by field; zeros for unknown ones."""
        fields = fields_of(length, self.trained["order"])
        # In sorted order the searches go through the mapped pages from front to back.
        keys, place = np.unique(hashes, return_inverse=True)
        found = np.zeros((len(fields), len(keys)), np.int64)
        shards = self.trained["shards"]
        ends = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            path = f"{self.trained['folder']}/{{}}-{length}-{shard}.npy"
            if not os.path.exists(path.format("facts")):  # nothing was counted in this range
                continue
            stored, facts = (np.load(path.format(n), mmap_mode="r") for n in ("runs", "facts"))
            part = keys[ends[shard]:ends[shard + 1]]
            at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
            known = np.flatnonzero(stored[at] == part)
            rows = facts[at[known]]
            for field, row in zip(fields, found):
                row[ends[shard] + known] = rows[field]
        return [row[place] for row in found]

    def log10(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each word's probability after those before it, and its training count."""
        t = self.trained
        words = block.table.rows[block.words]
        hashes = extended(np.uint64(0), words)
        occurrences, preceded, *after = self._find(1, hashes)
        # How many different words come before a word, with the discounted rest spread evenly
        # over the vocabulary and one unknown word.
        pairs, d = max(t["types"][1], 1), t["discounts"][0]
        rest = (np.array(t["word_levels"]) * d[1:]).sum() / pairs if t["types"][1] else 1.0
        likely = (preceded - d[np.minimum(preceded, 3)]) / pairs + rest / (t["types"][0] + 1)
        # Each longer run corrects the one without its first word. What is known of the words
        # before a word was looked up at the place before it.
        for length in range(2, t["order"] + 1):
            d = t["discounts"][length - 1]
            follow, *levels = (np.roll(row, 1) for row in after)
            hashes = extended(np.roll(hashes, 1), words)
            counts, *after = self._find(length, hashes)
            spread = sum(n * off for n, off in zip(levels, d[1:]))
            longer = (counts - d[np.minimum(counts, 3)] + spread * likely) / np.maximum(follow, 1)
            likely = np.where(follow > 0, longer, likely)
        return np.log10(likely[block.at]), occurrences[block.at]


SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score(docs: DataFrame, trained: dict, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of whole texts.

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (single words with 0.1 added to each count) and score (the
    model). An empty or NULL text has its end as only token; a NULL id stays NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n, v = Model(trained), trained["tokens"], trained["types"][0]
        for block in blocks(batches, SCORE_WORDS, trained["order"]):
            logs, counts = model.log10(block)
            base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))
            columns = (pa.array(block.ids, pa.int64()), block.sizes, np.add.reduceat((counts > 0).astype(np.int64), block.starts),
                       np.full(len(block.ids), n), np.add.reduceat(base, block.starts), np.add.reduceat(logs, block.starts))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [
                "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), common.utf8(text_col).alias("text")).mapInArrow(run, SCORES)


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by their id, is never learnt from. Those without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents not held out."""
    docs = common.read(spark, tables_dir, "documents")
    trained = train(docs.where(~held_out(F.col("doc_id"))))
    scored = score(docs, trained)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
