"""Find benchmark items in documents, also where their numbers, names or units were changed.

Texts are read as templates: a number, a name and a unit each become a typed placeholder, and
neighbours of one kind share it ("Mary Ann" is one name).
Windows of consecutive template words are hashed and joined with those of the benchmark.
A window with fewer ordinary words than placeholders would match too much, so it goes by its exact
words; so does an item that is shorter than a window.
Matching windows that lie at about the same distance from each other in both texts form one
alignment. It counts as a leak if it covers enough of the item and its names are consistent:
wherever the item has one name, the document has one name too, and the other way round.
Numbers and units may fall together or differ, as they do when a question gets new values.

The hashes of the benchmark's windows go to every task as a filter, so only matching windows
leave it. Their number is checked first; a benchmark beyond the bound is joined unfiltered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common
from docfold.llm.words import WordTable

WORD, NUMBER, UNIT, NAME = 0, 1, 2, 3
#: Written-out numbers that stand for a numeral.
NUMBER_WORDS = frozenset(
    "zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split())
#: Units of length, mass, time, volume, money and speed.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres mg g kg "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons second seconds minute minutes hour hours day days "
    "week weeks month months year years ml l liter liters litre litres gallon gallons cent cents dollar dollars euro "
    "euros eur usd mph kmh percent".split())
NUMERAL = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?$")
EDGE = re.compile(r"^[^\w$€£+-]+|[^\w%]+$")
#: The most window hashes that are sent to every task: 8 bytes each.
FILTER_LIMIT = 2_000_000
#: Shifts that differ by this much or less belong to one alignment.
SLACK = 4
SPREAD = 0x9E3779B97F4A7C15

#: Of a word's row, the low bits tell its kind, whether it ends a sentence and whether
#: nothing is left of it without punctuation; the others are the word's hash.
KIND, ENDS, BLANK = 3, 4, 8


def describe(word: str) -> int:
    core = word if word.isalpha() else EDGE.sub("", word)
    low = core.lower()
    if low.isalpha():
        kind = NUMBER if low in NUMBER_WORDS else UNIT if low in UNITS else NAME if core.istitle() else WORD
    else:
        kind = NUMBER if NUMERAL.match(core) else NAME if core[:1].isupper() and not core.isupper() else WORD
    return xxhash.xxh3_64_intdigest(low) & ~15 | kind | ENDS * (word[-1] in ".!?:") | BLANK * (not core)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The polynomial hash of every ``size`` neighbours, from hashes of runs that double in length."""
    total, held = np.zeros(len(hashes) - size + 1, np.uint64), 0
    run, length, factor = hashes, 1, SPREAD
    while True:
        if size & length:
            total = total * np.uint64(factor) + run[held:held + len(total)] if held else run[:len(total)]
            held += length
        if held == size:
            return total ^ total >> np.uint64(29)
        run = run[:-length] * np.uint64(factor) + run[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)


class Template:
    """A text as template words: their kinds, and hashes of what they stand for and of their exact words.

    Words of mere punctuation are left out. A capital letter marks a name only inside a sentence.
    """

    def __init__(self, text: str, table: WordTable):
        self.words = text.split()
        rows = table.look_up(self.words)
        kinds = rows & KIND
        names = np.flatnonzero(kinds == NAME)
        kinds[names[(names == 0) | (rows[names - 1] & ENDS > 0)]] = WORD
        exact = rows >> 4
        if (rows & BLANK).any():
            full = rows & BLANK == 0
            exact, kinds, self.words = exact[full], kinds[full], [w for w, keep in zip(self.words, full) if keep]
        self.starts = None
        follows = (kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)
        if follows.any():
            self.starts = np.flatnonzero(np.concatenate([[True], ~follows]))
            exact, kinds = np.add.reduceat(exact, self.starts), kinds[self.starts]
        self.exact, self.kinds = exact, kinds

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window, by its start."""
        if len(self.kinds) < size:
            return np.empty(0, np.uint64)
        plain = self.kinds == WORD
        hashes = window_hashes(np.where(plain, self.exact, self.kinds), size)
        if not plain.all():
            ordinary = np.concatenate([[0], np.cumsum(plain)])
            vague = np.flatnonzero(2 * (ordinary[size:] - ordinary[:-size]) < size)
            if len(vague):
                hashes[vague] = self.exact_windows(size, vague)
        return hashes

    def exact_windows(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the exact words of the windows that start at ``at``. They depend on the size."""
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(SPREAD) + self.exact[at + k]
        return total ^ total >> np.uint64(31)

    def slots(self, at: int, size: int) -> list[str]:
        """A string for each placeholder of a window: its kind, place and words."""
        found = []
        for k in range(at, at + size):
            if self.kinds[k] != WORD:
                start, end = (k, k + 1) if self.starts is None else (self.starts[k], [*self.starts[k + 1:k + 2], len(self.words)][0])
                found.append(f"{self.kinds[k]} {k - at} {' '.join(EDGE.sub('', w).lower() for w in self.words[start:end])}")
        return found


WINDOWS = "id bigint, at int, window bigint, n_windows int, n_words int, slots array<string>"


def template_windows(texts: DataFrame, size: int, *, short: Sequence[int] = (), shorter_from: int | None = None,
                     wanted: np.ndarray | None = None) -> DataFrame:
    """The windows of ``texts(id, text)``, or those whose hash is in the sorted array ``wanted``.

    ``short`` names more sizes, whose windows go by their exact words. A text of at least
    ``shorter_from`` words that is shorter than a window is one itself. ``slots`` is as in ``Template``.
    """
    sent = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, only = WordTable(describe, np.uint64), None if sent is None else sent.value
        if only is not None:
            # Most windows are told apart by a table of flags, at least 16 a hash, before the exact search.
            low = np.uint64((1 << max(16, (16 * len(only)).bit_length())) - 1)
            flags = np.zeros(int(low) + 1, bool)
            flags[only & low] = True
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                read = Template(text.as_py(), table)
                n = len(read.kinds)
                found = [(size, read.windows(size))]
                sizes = [n] if shorter_from is not None and shorter_from <= n < size else [k for k in short if k <= n]
                found += [(k, read.exact_windows(k, np.arange(n - k + 1))) for k in sizes]
                for width, hashes in found:
                    hits = np.arange(len(hashes))
                    if only is not None:
                        hits = np.flatnonzero(flags[hashes & low])
                        hits = hits[np.searchsorted(only, hashes[hits], "right") > np.searchsorted(only, hashes[hits])]
                    for at in hits.tolist():
                        out.append((key, at, int(hashes[at].astype(np.int64)), len(hashes), width, read.slots(at, width)))
                if len(out) >= 20_000:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

    return texts.mapInArrow(run, WINDOWS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["id", "at", "window", "n_windows", "n_words", "slots"])


def leaks(docs: DataFrame, benchmark: DataFrame, *, window_words: int = 8, min_words: int = 4, min_share: float = 0.5,
          id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
          item_text_col: str = "text", filter_limit: int = FILTER_LIMIT) -> DataFrame:
    """(doc_id, item_id, share, n_slots, n_changed) for every benchmark item found in a document.

    ``share`` is the covered part of the item's windows, ``n_slots`` the different slot
    values and ``n_changed`` how many of them differ from the item's. Items with fewer than
    ``min_words`` words are too short to be told from ordinary text and are not looked
    for; NULL texts hold nothing.
    """
    named = lambda frame, key, text: frame.select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    items = common.store(template_windows(named(benchmark, item_col, item_text_col), window_words, shorter_from=min_words),
                         "item-windows")
    # At most one size for each number of words below a window's.
    short = [r[0] for r in items.where(F.col("n_words") < window_words).select("n_words").distinct().collect()]
    hashes = items.select("window").distinct().limit(filter_limit + 1)
    wanted = None
    if hashes.count() <= filter_limit:
        wanted = np.sort(hashes.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
    found = template_windows(named(docs, id_col, text_col), window_words, short=short, wanted=wanted)

    theirs = items.select("window", F.col("id").alias("item_id"), F.col("at").alias("item_at"),
                          F.col("n_windows").alias("item_windows"), F.col("slots").alias("item_slots"))
    met = found.join(theirs, "window").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "item_windows",
        F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")).alias("slots"))
    # A word more or less moves what follows it. Bands of shifts overlap, so close ones share one.
    bands = F.array(F.floor(F.col("shift") / (2 * SLACK)) * 2, F.floor((F.col("shift") + SLACK) / (2 * SLACK)) * 2 + 1)
    aligned = met.withColumn("band", F.explode(bands)).groupBy("doc_id", "item_id", "band").agg(
        (F.count_distinct("item_at") / F.max("item_windows")).alias("share"),
        F.array_distinct(F.flatten(F.collect_set(F.transform("slots", _values)))).alias("slots"))
    names = F.filter("slots", lambda s: s["theirs"].startswith(f"{NAME} "))
    ours, theirs = F.size(F.array_distinct(names["ours"])), F.size(F.array_distinct(names["theirs"]))
    n = F.size("slots")
    return (aligned.where((F.col("share") >= min_share) & (ours == F.size(names)) & (theirs == F.size(names)))
            .select("doc_id", "item_id", "share", n.alias("n_slots"),
                    F.size(F.filter("slots", lambda s: s["ours"] != s["theirs"])).alias("n_changed"))
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("share", "n_slots", "n_changed"), "share").alias("best"))
            .select("doc_id", "item_id", "best.*"))


def _values(slot):
    """A slot's kind and word in both texts, without its place."""
    plain = lambda s: F.regexp_replace(s, r"^(\d) \d+ ", "$1 ")
    return F.struct(plain(slot["theirs"]).alias("theirs"), plain(slot["ours"]).alias("ours"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    docs = common.keyed(docs, id_col)
    found = leaks(docs, benchmark, **options | {"id_col": common.ROW_KEY}).select(
        F.col("doc_id").alias(common.ROW_KEY)).distinct()
    return docs.join(found, common.ROW_KEY, "left_anti").drop(common.ROW_KEY)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(common.read(spark, tables_dir, "documents"), common.read(spark, tables_dir, "benchmark"))
