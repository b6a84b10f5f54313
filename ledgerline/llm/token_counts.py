"""Token counts of documents under a unigram vocabulary, by dynamic programming on a trie.

A pre-token is a word with its leading blank mark. Its best segmentation is the one of
highest total score, found from left to right: the best score of a prefix depends only on
the prefix. The distinct words of a block are therefore visited as a trie: in sorted order,
with the scores of the current path on a stack, every shared prefix is scored once, and the
token count at a word's last node is stored. Each worker keeps the counts of words it has
seen for later blocks.

Pieces are scored by the logarithm of their rank in the vocabulary, since the vocabulary file
lists them by merge order and has no probabilities. Counts are thus those of a unigram
segmentation and may differ from what the vocabulary's own merge rules give. A character that
no piece holds counts one token for each of its bytes. Null and empty texts have no tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.arrays import blocks, words
from ledgerline.sources.tables import read_table

MARK = "▁"
MOST_WORDS = 1 << 20


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a vocabulary file with rank-based log-probabilities; control and byte pieces are left out."""
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    total = math.log(size) + math.log(math.log(size) + 1)
    usual = (i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(usual)}


def count_tokens(texts: list[str], pieces: dict[str, float]) -> list[int]:
    """Tokens of the best segmentation of each text; ties go to fewer tokens."""
    longest = max(map(len, pieces), default=1)
    worst = min(pieces.values(), default=0.0) - 10
    out = [0] * len(texts)
    scores, tokens, path = [0.0], [0], ""
    for k in sorted(range(len(texts)), key=texts.__getitem__):
        text = texts[k]
        shared = len(os.path.commonprefix((path, text)))
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            spelled = len(text[end - 1].encode())
            best, least = scores[end - 1] + worst * spelled, tokens[end - 1] + spelled
            for start in range(max(0, end - longest), end):
                score = pieces.get(text[start:end])
                if score is not None:
                    score += scores[start]
                    if score > best or score == best and tokens[start] + 1 < least:
                        best, least = score, tokens[start] + 1
            scores.append(best)
            tokens.append(least)
        path, out[k] = text, tokens[-1]
    return out


class WordCounts:
    """Token counts of words by their hashes, kept between blocks up to ``MOST_WORDS`` words."""

    def __init__(self, model_file: str):
        self.pieces = load_pieces(model_file)
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        found = words(column)
        distinct, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        counts = count_tokens([MARK + found.text(i) for i in first[new]], self.pieces)
        hashes = np.append(self.hashes, distinct[new])
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], np.append(self.counts, np.array(counts, np.int64))[order]
        tokens = self.counts[np.searchsorted(self.hashes, distinct)][which]
        return found.counts, np.bincount(found.row, tokens, len(column)).astype(np.int64)


_known: dict[str, WordCounts] = {}


def count_document_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words`` and ``n_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _known:
            _known[model_file] = WordCounts(model_file)
        for block in blocks(batches, "text"):
            counts = _known[model_file].of(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long"
    )


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_document_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
