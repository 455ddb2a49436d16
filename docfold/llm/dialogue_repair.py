"""Repair conversations whose turns are missing, repeated, empty or in the wrong order.

A sound conversation is empty, or is an optional system turn and then user and assistant
in turn. Edits lead there, each with a price: keep a turn (K), delete it (D), give it the
role that is due (R), or insert an empty turn of that role (I). Blank and repeated turns
must go; a turn that breaks off costs extra if it stays.

The cheapest edits are found by iterative-deepening A*. A depth-first search tries the edits
of each turn in alphabetical order under a cost bound, which rises until a path is accepted;
so among equally cheap edits the alphabetically first are found. A table keeps what is known
to be needed from each state (turn, grammar state) that failed, and no state is searched
again with less than that.

A long conversation is searched in blocks, from the last to the first: what the later blocks
cost from each grammar state is the price of ending a block there. A search then never
spans more than a block, and the work grows in proportion to the number of turns.

Spark sorts each conversation and streams it through a task, which holds one character a
turn (its role and fault), as the resulting row does. Texts pass by and are not collected.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docfold.llm import common

#: From each grammar state (start, after system, after user, after assistant), the state
#: that a role's initial leads to, and the role that an inserted or changed turn gets.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DUE = ("user", "user", "assistant", "user")
DELETE, INSERT, CHANGE_ROLE, BROKEN_OFF = 4, 3, 3, 3
#: The turns inserted to close a conversation in each state, and their price.
CLOSING = ("", "II", "I", "")
BLOCK = 16

#: How a turn is written for the search: its role's initial, a capital if the text breaks
#: off, GONE if it must be deleted.
GONE = "x"


@lru_cache(maxsize=100_000)
def _search(turns: str, closing: tuple[int, ...], start: int) -> tuple[int, str, int]:
    """(cost, edits, last state) of the cheapest way through ``turns`` from state ``start``,
    where ending in a state costs its entry in ``closing``."""
    at_least = [min(closing)]
    for turn in reversed(turns):
        at_least.append(at_least[-1] + (DELETE if turn == GONE else BROKEN_OFF if turn.isupper() else 0))
    at_least.reverse()
    needed: dict[tuple[int, int], int] = {}

    def need(at: int, state: int) -> int:
        return closing[state] if at == len(turns) else needed.get((at, state), at_least[at])

    def search(at: int, state: int, left: int) -> tuple[str, int] | None:
        if need(at, state) > left:
            return None
        if at == len(turns):
            return "", state
        turn, due = turns[at], STEPS[state][DUE[state][0]]
        edits = [("D", DELETE, at + 1, state), ("I", INSERT, at, due)]
        if turn != GONE:
            extra = BROKEN_OFF if turn.isupper() else 0
            if turn.lower() in STEPS[state]:
                edits.append(("K", extra, at + 1, STEPS[state][turn.lower()]))
            edits.append(("R", CHANGE_ROLE + extra, at + 1, due))
        for edit, cost, then, reached in edits:
            if found := search(then, reached, left - cost):
                return edit + found[0], found[1]
        needed[at, state] = min(cost + need(then, reached) for _, cost, then, reached in edits)
        return None

    while not (found := search(0, start, bound := need(0, start))):
        pass
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the edits, in order, that make a conversation sound."""
    closing = tuple(INSERT * len(c) for c in CLOSING)
    total, blocks = 0, []
    for at in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        # Only the differences between the states matter to a block.
        total, least = total + min(closing), min(closing)
        prices = tuple(c - least for c in closing)
        ways = [_search(turns[at:at + BLOCK], prices, state) for state in (range(len(STEPS)) if at else (0,))]
        blocks.append(ways)
        closing = tuple(cost for cost, _, _ in ways)
    edits, state = io.StringIO(), 0
    for ways in reversed(blocks):
        _, some, state = ways[state]
        edits.write(some)
    edits.write(CLOSING[state])
    return total + closing[0], edits.getvalue()


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _ordered(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text without NULLs in role and text, and ``mark``, which is equal
    for equal role and text and orders turns of one number."""
    read = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    return read.withColumn("mark", F.concat_ws(":", "role", F.md5("text")))


def _fault(text: Column, copy: Column) -> Column:
    return (F.when(~text.rlike(common.WORD), "blank").when(copy > 1, "duplicate")
            .when(~text.rlike(rf"[.!?]{common.WHITE[:-1]}*\z"), "truncated"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and the
    cheapest edits that repair it.

    Returns conv_id and

    * gaps: turn numbers missing between the first and the last;
    * blank, duplicate, truncated: turns without a word, with the role and text of an earlier
      turn, or whose last character is not ``.``, ``!`` or ``?``; the first that holds counts;
    * illegal: neighbouring turns other than system-user, user-assistant and assistant-user;
    * cost and audit: the price of the edits and their letters in order.

    Turns are taken by number, NULL first, and by role and text where numbers are equal. A NULL
    role or text is read as one space. With ``conversations``, each of its conv_ids gets a row,
    also without any turn. Other columns are ignored; an empty table gives an empty result.
    """
    small = _ordered(turns).select(
        "conv_id", "turn", "mark", F.substring("role", 1, 1).alias("role"),
        _fault(F.col("text"), F.lit(1)).alias("fault"))
    if conversations is not None:
        small = small.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # The window and the order below find each conversation in one partition already.
    same = Window.partitionBy("conv_id", "mark").orderBy("turn")
    faults = small.repartition("conv_id").withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "mark", "role",
        F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")).alias("fault"))
    ordered = faults.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "mark")
    ddl = f"conv_id {_id_type(turns)}, {REPORT}"
    schema = _arrow(ddl)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            numbers = illegal = 0
            first = last = before = None
            written = io.StringIO()
            for _, turn, _, role, fault in rows:
                if role is None:
                    continue
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + role not in ("su", "ua", "au")
                before = role
                known = role if role in ("s", "u", "a") else "o"
                written.write(GONE if fault in ("blank", "duplicate") else known.upper() if fault else known)
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, *cheapest_edits(written.getvalue())

    return ordered.select("conv_id", "turn", "mark", "role", "fault").mapInArrow(
        lambda batches: _batches(reports(batches), schema), ddl)


def _replay(rows: Iterator[tuple], edits: str) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of a repaired conversation, from its turns in order."""
    state = 0
    for edit in edits:
        if edit == "I":
            role, text = DUE[state], ""
        else:
            _, _, role, text = next(rows)
            if edit == "D":
                continue
            role = DUE[state] if edit == "R" else role
        state = STEPS[state][role[0]]
        yield edit, role, text


def _with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns in order, each conversation after a row with its report."""
    report = F.struct(*(c for c in found.columns if c != "conv_id"))
    rows = found.select("conv_id", report.alias("report")).unionByName(_ordered(turns), allowMissingColumns=True)
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("report").isNull(), F.col("turn").asc_nulls_first(), "mark")
            .select("conv_id", "report", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text and the edit (K, R or I)
    that each turn comes from. NULLs and order are as in ``audit``."""
    ddl = f"conv_id {_id_type(turns)}, place bigint, role string, text string, edit string"
    schema = _arrow(ddl)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            for place, (edit, role, text) in enumerate(_replay(rows, next(rows)[1]["audit"])):
                yield conv_id, place, role, text, edit

    return _with_edits(turns, audit(turns)).mapInArrow(lambda batches: _batches(repaired(batches), schema), ddl)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``audit`` with repaired_sha256, the digest of the repaired conversation written as lines
    ``role:text``."""
    ddl = f"conv_id {_id_type(turns)}, {REPORT}, repaired_sha256 string"
    schema = _arrow(ddl)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            report = next(rows)[1]
            digest, between = hashlib.sha256(), ""
            for _, role, text in _replay(rows, report["audit"]):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, *report.values(), digest.hexdigest()

    return _with_edits(turns, audit(turns, conversations)).mapInArrow(
        lambda batches: _batches(digests(batches), schema), ddl)
