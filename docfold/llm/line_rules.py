"""Quality rules: repetition inside a text, and lines that recur across a host's documents.

A document fails the base rules if it has too few words or repeats itself too much. Of the
rest, lines that occur in too many documents of one host (notices, menus, licence lines) are
removed, and a document that has hardly any words left without them is rejected. The limit
grows with the host; headings and other short lines are left alone.

Copies of a text are not boilerplate: they stay for de-duplication to judge. So documents
that share most of their words with others count as one. A document counts for one over
the number of documents that hold its typical line, which is the one that is reached at half of its
words when its lines are taken from the rarest to the most frequent. Among n near
copies that is 1/n for each; a page with a text of its own counts in full.
Everything runs in Spark's own operators. The texts are read once; what the rules need of
them, a hash and a word count for each line, is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common

WINDOW_WORDS = 5


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once a row however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours in the sorted array.
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            def twin(row: Column, at: Column, step: int) -> Column:
                return F.coalesce(F.get(rows, at + step)["h"] == row["h"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(rows, lambda row, at: twin(row, at, -1) | twin(row, at, 1)), lambda row: row["i"]))

        # Each repeated window adds the words that the one before it does not reach.
        return F.aggregate(
            _let(ordered, starts), F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(window))).alias("n")),
            lambda a: a["n"])

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(F.size(w) > window, _let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return _let(words, count).cast("bigint")


def normal_line(line: Column) -> Column:
    """A line in the form in which it is compared: lower case, one space between words,
    every number as 0."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), common.WHITE, " "), r"\d+", "0"))


def _facts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row a document: the base counts and (hash, words) of its different lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(common.WORD))
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), text.alias("text"),
                       common.word_array(F.col(text_col)).alias("words"), lines.alias("lines"))
    return read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("host").alias("site"),
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.regexp_replace("text", common.WHITE, "")).cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(
            line_hash(line, F.col("host")).alias("line"), F.size(common.word_array(line)).alias("words"))).alias("lines"))


def line_hash(line: Column, host: Column) -> Column:
    """Equal for lines that read alike, on one host."""
    return F.xxhash64(normal_line(line), host)


def boilerplate(facts: DataFrame, max_documents: int, max_percent: float, min_line_words: int) -> DataFrame:
    """(of, boilerplate, boilerplate_words): per row of ``facts`` with lines that too many documents
    of its host share, their hashes and their number of words."""
    limit = F.greatest(F.lit(float(max_documents)), F.col("documents") * (max_percent / 100))
    found = facts.select("site", F.explode(F.array_distinct("lines.line")).alias("line"))
    hosts = facts.groupBy("site").agg(F.count(F.lit(1)).alias("documents"))
    # Counting near copies as one only lowers a count, so only lines above the limit need a closer look.
    often = (found.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
             .join(hosts, "site").select("line", "n", limit.alias("limit")).where("n > limit"))
    lines = facts.select("row", "n_words", F.explode("lines").alias("l")).select("row", "n_words", "l.line", "l.words")
    shared = lines.where(F.col("words") >= min_line_words).join(often, "line").groupBy("row", "n_words").agg(
        F.array_sort(F.collect_list(F.struct("n", "line", "words", "limit"))).alias("shared"))
    total = lambda: F.aggregate("shared", F.lit(0).cast("bigint"), lambda a, s: a + s["words"])
    # The document's own lines come first; past half of the words, the next lines no longer matter.
    start = F.struct((F.col("n_words") - total()).alias("reached"), F.lit(1).cast("bigint").alias("n"))
    typical = F.aggregate("shared", start, lambda a, s: F.when(2 * a["reached"] >= F.col("n_words"), a).otherwise(
        F.struct((a["reached"] + s["words"]).alias("reached"), s["n"].alias("n"))), lambda a: a["n"])
    weighed = common.store(shared.select("row", "shared", (1 / typical).alias("weight")), "shared-lines")
    frequent = (weighed.select("weight", F.explode(F.array_distinct(F.transform(
                    "shared", lambda s: F.struct(s["line"].alias("line"), s["limit"].alias("limit"))))).alias("s"))
                .groupBy("s.line").agg(F.sum("weight").alias("documents"), F.max("s.limit").alias("limit"))
                .where("documents > limit + 1e-6").select("line"))
    return (weighed.select("row", F.explode("shared").alias("s")).select("row", "s.line", "s.words")
            .join(frequent, "line").groupBy(F.col("row").alias("of"))
            .agg(F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate")))


def judge(docs: DataFrame, *, min_words: int = 10, max_repeat_percent: int = 20, max_documents: int = 10,
          max_percent: float = 1, min_line_words: int = 5, min_left_percent: int = 10,
          id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The base counts of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, boilerplate_words (words in lines that too many documents of the host
    share), boilerplate (hashes of those lines) and kept. Too many are more than
    ``max_documents`` and more than ``max_percent`` of the host's; lines under ``min_line_words`` words
    do not count. A document is depleted, and
    rejected, if fewer than ``min_left_percent`` of its words remain. NULL texts have no words; a NULL
    host is a host of its own; every row is judged by itself, also if its doc_id is repeated or NULL.
    """
    facts = common.store(_facts(docs, id_col, text_col, host_col), "line-facts")
    shared = boilerplate(facts, max_documents, max_percent, min_line_words)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    removed = F.coalesce("boilerplate_words", F.lit(0))
    return facts.join(shared, facts["row"] == shared["of"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        removed.alias("boilerplate_words"), F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"),
        (~failed & (100 * (F.col("n_words") - removed) >= min_left_percent * F.col("n_words"))).alias("kept"))


def clean(docs: DataFrame, *, text_col: str = "text", host_col: str = "source", id_col: str = "doc_id", **rules) -> DataFrame:
    """The kept documents with their own columns, without the lines that too many documents
    of their host share. A column ``n_chars`` follows the text."""
    docs = common.keyed(docs, id_col)
    verdict = judge(docs, **rules, id_col=common.ROW_KEY, text_col=text_col, host_col=host_col)
    # Most documents are kept as they are, so only the others are looked up.
    changed = verdict.where("NOT kept OR size(boilerplate) > 0").select(
        F.col("doc_id").alias("__of"), F.col("kept").alias("__kept"), F.col("boilerplate").alias("__drop"))
    joined = docs.join(changed, docs[common.ROW_KEY] == changed["__of"], "left").where("__kept IS NULL OR __kept")
    lines = F.filter(F.split(docs[text_col], "\n"), lambda line: ~(line.rlike(common.WORD) & F.array_contains(
        "__drop", line_hash(line, docs[host_col].cast("string")))))
    text = F.when(F.coalesce(F.size("__drop"), F.lit(0)) <= 0, docs[text_col]).otherwise(F.array_join(lines, "\n"))
    return common.with_text(joined, docs, text, text_col).drop(common.ROW_KEY)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and verdict for every document."""
    return judge(common.read(spark, tables_dir, "documents")).drop("boilerplate")
