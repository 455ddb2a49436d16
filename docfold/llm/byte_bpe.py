"""Byte-level BPE encoding and decoding as a tree of joins.

A text is split by a pattern, and each piece is encoded for itself: of all neighbouring
tokens whose bytes together are a token, those with the lowest rank merge first, the leftmost
of equals.

A long piece is halved until its parts are short. Two encoded halves are joined by encoding
the tokens around their border anew, in a window that grows until the tokens beside it are
stable. Two neighbours are stable if their bytes alone encode to just these two tokens. A
sequence whose neighbours are all stable is the encoding of the whole: the first merge across
a border would depend on the two tokens there alone, and so would happen between them
alone too. Inside an encoded half all neighbours are stable for the same reason, so
only those at the ends of the window need a look.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common

#: How texts are split for the rank files of the GPT-2 family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and pairs a task remembers at most, and the longest piece that it remembers.
MEMORY, LONGEST = 500_000, 64
#: Bytes that are encoded at once, and token ids that are decoded at once.
LEAF, LEAF_IDS = 32, 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode by merging from single bytes."""
        end = list(range(1, len(data) + 1))  # end[k]: where the part that starts at k ends; 0 once it is merged away
        before = list(range(-1, len(data)))
        waiting = [(rank, k, k + 2) for k in range(len(data) - 1) if (rank := self.ranks.get(data[k:k + 2])) is not None]
        heapify(waiting)

        def offer(start: int, stop: int) -> None:
            if (rank := self.ranks.get(data[start:stop])) is not None:
                heappush(waiting, (rank, start, stop))

        while waiting:
            _, start, stop = heappop(waiting)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if start:
                offer(before[start], stop)
            if stop < len(data):
                offer(start, end[stop])
        found, at = [], 0
        while at < len(data):
            found.append(self.ranks[data[at:end[at]]])
            at = end[at]
        return found

    def stable(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, encode to themselves."""
        pair = left, right
        if pair not in self.pairs:
            if len(self.pairs) >= MEMORY:
                self.pairs.clear()
            self.pairs[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return self.pairs[pair]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded parts side by side."""
        if self.stable(left[-1], right[0]):
            return left + right
        start, stop = len(left) - 1, 1
        while True:
            window = self.merge(self.decode(left[start:] + right[:stop]))
            whole_left = not start or self.stable(left[start - 1], window[0])
            whole_right = stop == len(right) or self.stable(window[-1], right[stop])
            if whole_left and whole_right:
                return left[:start] + window + right[stop:]
            if not whole_left:
                start = max(0, 2 * start - len(left))
            if not whole_right:
                stop = min(len(right), 2 * stop)

    def tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.tree(data[:middle]), self.tree(data[middle:]))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        ids: list[int] = []
        for piece in self.split.findall(text):
            found = self.known.get(piece)
            if found is None:
                data = piece.encode()
                whole = self.ranks.get(data)
                found = (whole,) if whole is not None else tuple(self.tree(data))
                if len(piece) <= LONGEST:
                    if len(self.known) >= MEMORY:
                        self.known.clear()
                    self.known[piece] = found
            ids += found
        return np.array(ids, "<u4")

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of a sequence of token ids."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, tokenizer: ByteBpe, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) for every document; ids are little-endian unsigned 32-bit numbers,
    as data loaders map them. A NULL text has no tokens; other columns are ignored."""
    # A worker process keeps the broadcast object, and with it the pieces it remembers.
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [sent.value.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary")


def decode_texts(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """``encoded(doc_id, n_tokens, ids)`` with a column ``decoded``: the UTF-8 bytes of the text."""
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [sent.value.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in part.column(2)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again: their number and digests of the ids and of the
    decoded text. The rank file is by default the one in the folder that TOKENIZER_DIR names."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = ByteBpe(read_ranks(path))
    decoded = decode_texts(encode_texts(common.read(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
