"""The corpus pipeline on a small corpus: which documents leave at which stage. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from docfold.llm import common
from tests.llm.test_corpus_operators import prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_takes_out_its_own_cases(spark, tmp_path):
    clean = {k: prose(700 + k, 90) for k in range(12)}
    passage, item = prose(800, 63), prose(801, 40)
    texts = clean | {20: "too short", 21: "the same words again and again " * 20, 22: clean[3], 23: f"{prose(802, 63)} {passage}",
                     24: f"{prose(803, 63)} {passage}", 25: f"{prose(804, 63)} {item}", 26: None, 27: ""}
    rows = [(k, t, None, "ab"[k % 2], len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, gone = common.read(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        docs = common.store(stage(spark, docs, str(tmp_path)), "stage")
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        gone.append((set(before) - set(after), {k for k in after if after[k] != before[k]}))
    assert gone[:4] == [({20, 21, 26, 27}, set()), ({22}, set()), (set(), {24}), ({25}, set())]
    # The mix takes each of the rest at most twice, and its size is one and a half times theirs.
    taken = [r["doc_id"] for r in docs.collect()]
    kept = set(clean) | {23, 24}
    assert set(taken) <= kept and max(map(taken.count, taken)) <= 2 and abs(len(taken) - 1.5 * len(kept)) <= 3
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(taken)
