"""Rearranged and tokenized texts, against plain versions and exact round trips. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from docfold.llm import byte_bpe, fill_in_middle

TEXTS = [None, "", " ", " \n\t ", "one", " one two ", "é ü 漢字　x y", "a <P> b c", "<<S>", "ends with <", "a\x1cb\x85c d",
         "word " * 30_000, *(" ".join("wörd 漢 x\n".split(" ")[k % 3] for k in range(n)) for n in range(3, 60))]
DOCS = "doc_id bigint, text string, output string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "own", "own") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(5, "same id", "", ""), (None, "no id here at all", "", "")], DOCS)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_index_finds_the_end_of_every_unit(block):
    for text in filter(None, TEXTS[:11] + TEXTS[14:30]):
        ends = [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)]
        index = fill_in_middle.UnitIndex(text.encode(), block)
        assert index.units == len(ends)
        assert [index.end(k) for k in range(len(ends) + 1)] == [(len(text[:e].encode()), e) for e in [0, *ends]]


def test_middles_move_and_return(docs):
    rows = fill_in_middle.fill_in_middle(docs).withColumn(
        "again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    texts = {**dict(enumerate(TEXTS)), None: "no id here at all"}
    forms = set()
    for row in (r for r in rows if r["output"] != "same id" and r["again"] != "same id"):
        text, key = texts[row["doc_id"]] or "", "" if row["doc_id"] is None else row["doc_id"]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = [int(x, 16) for x in re.findall("." * 8, hashlib.sha256(f"42:{key}".encode()).hexdigest())]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(row) == (row["doc_id"], len(units), form, *sizes, want, text)
        forms.add(form)
    assert len(rows) == len(TEXTS) + 2 and forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def test_joined_halves_are_the_encoding_of_the_whole(tokenizer):
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    dice = random.Random(2)
    letters = ["a", "ab", "etaoinshrdlu", "漢字語日本", "éüößa", "=-", "  \n"]
    texts = ["a" * 5001, "<|endoftext|>", *("".join(dice.choice(dice.choice(letters)) for _ in range(n)) for n in range(1, 1500, 7))]
    for text in texts:
        assert tokenizer.encode(text).tolist() == exact.encode_ordinary(text)


def test_few_tokens_and_every_split_of_a_word(tokenizer):
    """With ranks that contradict each other, joining still equals merging at once."""
    dice = random.Random(3)
    for _ in range(60):
        some = {"".join(dice.choice("abc") for _ in range(dice.randrange(2, 6))).encode() for _ in range(12)}
        tokens = [b"a", b"b", b"c", *sorted(some, key=lambda t: dice.random())]
        small = byte_bpe.ByteBpe({t: k for k, t in enumerate(tokens)})
        for _ in range(20):
            word = "".join(dice.choice("abc") for _ in range(dice.randrange(2, 40))).encode()
            for cut in range(1, len(word)):
                assert small.join(small.merge(word[:cut]), small.merge(word[cut:])) == small.merge(word)


def test_documents_return_from_their_tokens(docs, tokenizer):
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, tokenizer), tokenizer).collect()
    texts = {**dict(enumerate(TEXTS)), None: "no id here at all"}
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] and row["decoded"] == tokenizer.decode(ids.tolist())
        assert row["decoded"].decode() in (texts[row["doc_id"]] or "", "same id")
    assert byte_bpe.encode_texts(docs.limit(0), tokenizer).count() == 0
