"""Turn mail-like threads into conversations: link quotations to the messages they quote.

Replies quote earlier messages in lines that begin with ``>``, nested once for each reply.
Each message is split into its own text and its quoted passages by level. Sentences are
hashed in a normal form, so rewrapped lines still match. Joined by conversation and hash,
the quotes name the message that is answered: the one with the most sentences at the
outermost level that has any. Following these links up gives each message its thread.

Every message stays a row of its own, ordered by (conv_id, thread, turn): a message always
comes after the one it answers, and a conversation may have any number of messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm import common
from docfold.llm.substrings import sentences

QUOTE = re.compile(r"\s{0,3}((?:>\s?)+)")
#: A line such as "On Monday, A wrote:" right above a quote, in four languages.
ATTRIBUTION = re.compile(r".{0,200}\b(wrote|writes|schrieb|schreibt|a écrit|écrit|escribió|escribe)\b.{0,80}:\s*$", re.I)


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their levels (1 is the outermost)."""
    own, quoted = [], []
    for line in text.split("\n"):
        if mark := QUOTE.match(line):
            level, body = mark[1].count(">"), line[mark.end():]
            if quoted and quoted[-1][0] == level and quoted[-1][2] == len(own):
                quoted[-1][1].append(body)
            else:
                if own and (not quoted or quoted[-1][2] != len(own)) and ATTRIBUTION.match(own[-1]):
                    own.pop()
                quoted.append((level, [body], len(own)))
        else:
            own.append(line)
    return "\n".join(own).strip(), [(level, "\n".join(lines)) for level, lines, _ in quoted]


def passage_hashes(text: str) -> set[int]:
    """Hashes of the sentences of a text, whatever its line breaks, case and spaces."""
    return {xxhash.xxh3_64_intdigest(words) - (1 << 63) for _, _, words in sentences(" ".join(text.split()))}


PARSED = "conv_id bigint, turn bigint, role string, text string, whole string, own array<bigint>, quotes array<struct<level: int, passage: bigint>>"


def parse(messages: DataFrame) -> DataFrame:
    """Messages with their own text, the ``whole`` one if they quote, and the passages of both kinds."""
    quotes = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, whole, own, quoted = [], [], [], []
            for text in batch.column(3).to_pylist():
                kept, found = split_quotes(text)
                texts.append(kept)
                whole.append(text if found else None)
                own.append(sorted(passage_hashes(kept)))
                quoted.append([{"level": level, "passage": p} for level, q in found for p in sorted(passage_hashes(q))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(whole, pa.string()), pa.array(own, pa.list_(pa.int64())), pa.array(quoted, quotes)],
                ["conv_id", "turn", "role", "text", "whole", "own", "quotes"])

    return messages.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"),
        F.coalesce("text", F.lit("")).alias("text")).distinct().mapInArrow(run, PARSED)


def answered(parsed: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to) for every message that quotes an earlier one."""
    # A phrase that many messages share stands for the first of them, so it adds one row.
    first = parsed.select("conv_id", "turn", F.explode("own").alias("passage")).groupBy("conv_id", "passage").agg(
        F.min("turn").alias("said"))
    asked = parsed.select("conv_id", "turn", F.explode("quotes").alias("q")).select("conv_id", "turn", "q.*").distinct()
    votes = asked.join(first, ["conv_id", "passage"]).where("said < turn").groupBy("conv_id", "turn", "level", "said").count()
    return votes.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "count", "said"))["said"].alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """(conv_id, turn, thread, depth): the first message above each and how many replies lie between.

    Each round doubles the distance that a message looks up, so a chain of any length needs
    as many rounds as its length has binary digits. A message that has found the top of its
    thread takes no part in later rounds.
    """
    state = common.store(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
                                      F.lit(False).alias("settled")), "threads")
    while not state.where("not settled").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("up"),
                             F.col("depth").alias("more"), F.col("settled").alias("top"))
        moved = state.where("not settled").join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("up", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("top", F.lit(True)).alias("settled"))
        state = common.store(state.where("settled").unionByName(moved), "threads")
    return state.drop("settled")


def conversations(messages: DataFrame, *, template: str = "<|%s|>\n%s\n") -> DataFrame:
    """``messages(conv_id, turn, role, text)`` without quotes, placed in their threads.

    Returns conv_id, thread (turn of the thread's first message), turn, depth, reply_to
    (NULL if the message quotes none), role, text and formatted, the message in the chat
    ``template``. Equal rows are one message; rows that share conv_id and turn share their
    place. Lines that only look like a quote, as no earlier message says them, stay in the text of a
    message that quotes nothing else. A message without conv_id or turn is a thread of its own; a NULL text is empty
    and a NULL role is written as unknown.
    """
    parsed = common.store(parse(messages), "messages")
    links = common.store(answered(parsed), "replies")
    placed = threads(links).join(links, ["conv_id", "turn"])
    text = F.when(F.col("reply_to").isNull(), F.coalesce("whole", "text")).otherwise(F.col("text"))
    return parsed.join(placed, ["conv_id", "turn"], "left").withColumn("text", text).select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", F.coalesce("depth", F.lit(0)).alias("depth"),
        "reply_to", "role", "text", F.format_string(template, F.coalesce("role", F.lit("unknown")), "text").alias("formatted"))
