"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, as often as documents may
repeat. A document's virtual finish time is the number of words its source has sent up to
and including it, divided by the source's target. Sorted by finish time, the queues
interleave in proportion to their targets at every point; the mix is the beginning of that
order up to the total budget.

Running totals over a whole source or the whole order are taken in two levels: within
blocks of the order, and over the sums of the blocks. No task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm import common

#: Blocks of an order over which running totals are summed before they are taken within.
BLOCKS = 4096
#: Shares into which a source's queue is split where it meets what is known of the source.
SHARES = 64


def running_total(rows: DataFrame, group: list[str], block: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with column ``total``: the sum of ``value`` up to and including the row.

    ``block`` is a number that never falls along ``order`` within a group.
    """
    sums = rows.groupBy(*group, block).agg(F.sum(value).alias("block_sum"))
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(c).alias(f"of_{c}") for c in (*group, block)),
                         F.coalesce(F.sum("block_sum").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("within", F.sum(value).over(within))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*group, block)]
    return summed.join(starts, same).select(*rows.columns, (F.col("start") + F.col("within")).alias("total"))


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), budget_share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Words to take from each source of ``sizes(source, source_size)``.

    Sources in code-point order, NULL last, get the weights in turn and share
    ``budget_share`` of all words. A target stops at ``max_repeats`` times its source; the
    excess is shared by weight among the others until none is above. Returns source,
    source_size and target.
    """
    if budget_share > max_repeats:
        raise ValueError("the budget is larger than all sources with their repeats")
    # One row a source: the windows over all of them stay small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.withColumn("place", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("place").cast("int") + 1))
    # Sources reach their cap in the order of cap over weight. The level at which the rest
    # shares what is left is right where no later source would be above its cap.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = (ranked.withColumn("cap", cap)
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(budget_share))
                          - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
              .withColumn("rest", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("rest"))
              .withColumn("step", F.row_number().over(by_fill)))
    fits = F.col("level") <= F.col("cap") / F.col("weight")
    level = F.min(F.when(fits, F.struct("step", "level"))).over(everything)
    return levels.withColumn("found", level["level"]).select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("found") * F.col("weight"), F.col("cap"))).alias("target"))


def word_count(text: Column) -> Column:
    return F.size(common.word_array(text)).cast("bigint")


def mix(docs: DataFrame, *, seed: int = 0, max_repeats: int = 2, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, size (words), source_size, target (words of its source), copies (how
    often the mix takes the document) and taken (copies * size). NULL is a source of its
    own; texts without words are never taken; reruns over the same documents agree. Every
    row is a document of its own, also if its doc_id is repeated or NULL.
    """
    return _mix(docs, F.monotonically_increasing_id(), seed=seed, max_repeats=max_repeats, id_col=id_col,
                text_col=text_col, source_col=source_col, **shares).drop("row")


def _mix(docs: DataFrame, row: Column, *, seed: int = 0, max_repeats: int = 2, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """``mix`` with a column ``row``, which tells the rows apart. The order goes by ``mark``,
    the doc_id or else the text's hash, as row numbers depend on how the rows are dealt out."""
    text = F.col(text_col)
    sized = common.store(docs.select(
        row.alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("bigint"), F.xxhash64(text)).alias("mark"),
        F.col(source_col).alias("source"), word_count(text).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = common.store(source_targets(sources, max_repeats=max_repeats, **shares), "targets")

    queued = (sized.where("size > 0")
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("place", F.xxhash64("mark", "round", F.lit(seed)))
              # The blocks of a later round follow those of the earlier ones.
              .withColumn("block", F.col("round") * BLOCKS + F.shiftright("place", 52) + BLOCKS // 2))
    sent = running_total(queued, ["source"], "block", ["place", "mark", "size", "row"], "size")
    goal = targets.select(F.col("source").alias("of"), "target")
    timed = sent.join(goal, sent["source"].eqNullSafe(goal["of"])).where("target > 0").select(
        "row", "mark", "source", "round", "size", (F.col("total") / F.col("target")).alias("finish"))
    # At time 1 every source has sent its target but for a part of one document, so the
    # budget ends shortly after. Nothing that finishes after time 2 can be due.
    timed = timed.where("finish <= 2").withColumn("slot", F.floor(F.col("finish") * BLOCKS))
    budget = targets.agg(F.sum("target").alias("budget"))
    queue = common.store(
        running_total(timed, [], "slot", ["finish", "mark", "round", "row"], "size").crossJoin(F.broadcast(budget))
        .select("row", "mark", "source", "round", "size", (F.col("total") <= F.col("budget") + 0.5).alias("due")), "queue")
    taken = _settle(queue, targets).where("due").groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    known = sized.join(taken, "row", "left")
    return known.join(targets, known["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", known["source"], "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"),
        (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"))


def _settle(queue: DataFrame, targets: DataFrame) -> DataFrame:
    """Bring each source nearer to its target by taking or leaving one more document.

    The end of the budget falls inside some document of each source. In a small source
    that may be a good part of the target, so the one document whose change brings the
    source nearest to it is switched.
    """
    sent = queue.where("due").groupBy(F.col("source").alias("by")).agg(F.sum("size").alias("sent"))
    gaps = targets.join(sent, targets["source"].eqNullSafe(sent["by"]), "left").select(
        F.col("source").alias("of"), (F.col("target") - F.coalesce("sent", F.lit(0))).alias("gap"))
    # Every share of a source meets a copy of its gap, so a large source is not one task's work.
    gaps = gaps.withColumn("gap_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = queue.withColumn("share", F.pmod(F.hash("row"), F.lit(SHARES)))
    change = F.when(F.col("due"), -F.col("size")).otherwise(F.col("size"))
    left = F.abs(F.col("gap") - change)
    met = shared.join(gaps, shared["source"].eqNullSafe(gaps["of"]) & (shared["share"] == gaps["gap_share"]))
    switched = (met.where(left < F.abs("gap"))
                .groupBy("of").agg(F.min(F.struct(left.alias("left"), F.col("mark"), F.col("round"), F.col("row"))).alias("best"))
                .select(F.col("best.row").alias("row"), F.col("best.round").alias("round"), F.lit(True).alias("switch")))
    return queue.join(switched, ["row", "round"], "left").withColumn(
        "due", F.col("due") != F.coalesce("switch", F.lit(False)))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents the mix takes, with their own columns, as many rows as copies."""
    docs = common.keyed(docs, id_col)
    copies = _mix(docs, F.col(common.ROW_KEY), id_col=id_col, **options).where("copies > 0").select(
        F.col("row").alias("taken"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, docs[common.ROW_KEY] == copies["taken"]).select(
        *(docs[c] for c in docs.columns if c != common.ROW_KEY))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents: size, source size, target and words taken for each."""
    return mix(common.read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
