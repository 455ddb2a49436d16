"""Count a text's tokens under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character. For each
position only the best score and the number of pieces that reach it are kept. Ties are
decided as unigram tokenizers decide them: the longest last piece wins. A character that no
piece covers costs ten less than the worst piece and counts as its UTF-8 bytes.

No piece reaches over the start of a word, so texts are counted word by word, and a task
remembers the counts of the words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words a task remembers at most, and the longest that it remembers.
MEMORY, LONGEST = 500_000, 64


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Counter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        over = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        lines = any("\n" in piece for piece, _ in vocabulary)
        # Cut where no piece can reach over: before the white space of a word, around a line end.
        self.parts = re.compile("(?s:.+)" if over or lines else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.known: dict[str, int] = {}

    def viterbi(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``."""
        best, count = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done = 0

        def unknown(end: int, single: bool, found: bool) -> None:
            if not single and (not found or best[end - 1] + self.unknown > best[end]):
                best[end] = best[end - 1] + self.unknown
                count[end] = count[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))

        single = found = True
        for last, (size, score) in self.pieces.iter(text):
            end = last + 1
            if end != done:
                unknown(done, single, found)
                for skipped in range(done + 1, end):
                    unknown(skipped, False, False)
                done, single, found = end, False, False
            reached = best[end - size] + score
            if not found or reached > best[end]:
                best[end], count[end], found = reached, count[end - size] + 1, True
            single |= size == 1
        unknown(done, single, found)
        for skipped in range(done + 1, len(text) + 1):
            unknown(skipped, False, False)
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, to which a leading space is added; none for an empty text."""
        if not text:
            return 0
        total, known = 0, self.known
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                n = self.viterbi(part)
                if len(part) <= LONGEST:
                    if len(known) >= MEMORY:
                        known.clear()
                    known[part] = n
            total += n
        return total


_counters: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) for every document; NULL texts have no tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process runs many tasks and keeps the counter of the last vocabulary.
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(sent.value)
        counter = _counters[key]
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document. The vocabulary is a SentencePiece model, by default the one
    in the folder that TOKENIZER_DIR names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(common.read(spark, tables_dir, "documents"), read_vocabulary(path))
