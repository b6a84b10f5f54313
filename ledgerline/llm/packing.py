"""Pack tokenised documents into training sequences of several lengths.

Hierarchical multi-length packing: context-size tiers run from ``longest`` down to
``shortest`` tokens by halves. What a document has beyond full windows of the longest
tier, or a shorter document whole, belongs to the smallest tier that holds it. Each
task collects such pieces in a pool and packs the tiers from the longest down: the
longest piece opens a sequence of its tier, and the longest pieces of shorter tiers
that fit fill the gap. Where none fits, the shortest one is cut to close the gap, so
few documents are ever cut. All lengths are powers of two and every sequence is full:
there is no padding. What is left when a task ends becomes sequences of ever shorter
tiers.

Sequences of one tier form step groups of about ``step_tokens`` tokens, across all
tasks, so that a training step gets one shape and every step costs alike: the groups
of a tier differ by one sequence at most.

Texts are read once and never shuffled. A task holds a bounded pool of tokens. The
packed pieces are checkpointed, since the size of the groups depends on all of them.
Sequence ids hold the partition and a running number: they are unique but not gapless.

Texts are tokenised word by word. The vocabulary's pre-tokeniser never joins text
across white space, so a word's ids don't depend on its neighbours, and each task
remembers the ids of the words it has seen. Null and empty texts give only the end
token. Repeated rows are packed as often as they come.
"""

from __future__ import annotations

import bisect
import collections
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.arrays import blocks, words
from ledgerline.sources.tables import checkpoint_dir, read_table

END_ID = 2
MOST_WORDS = 1 << 20
BATCH = 4096

# A task packs when its pool exceeds either number, and keeps half of it to choose from.
POOL_TOKENS = 1 << 21
POOL_PIECES = 1 << 14

# ``place`` counts the sequences of a tier in a task.
PLACED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tier int, task int, place long, ids array<int>"
)


class WordIds:
    """Token ids of words by their hashes, kept between batches up to ``MOST_WORDS`` words."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a string column, and how many each row has."""
        found = words(column)
        distinct, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        new |= at == len(self.hashes)
        if new.any():
            self._add(distinct[new], [found.text(i) for i in first[new]])
            at = np.searchsorted(self.hashes, distinct)
        size = np.diff(self.start)[at][which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[at][which] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.append(0, ends)[np.append(0, np.cumsum(found.counts))])

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        coded = []
        for i in range(0, len(texts), BATCH):
            coded += [x.ids for x in self.tokenizer.encode_batch_fast(texts[i : i + BATCH], add_special_tokens=False)]
        sizes = np.append(np.diff(self.start), np.fromiter(map(len, coded), np.int64, len(coded)))
        starts = np.append(self.start[:-1], len(self.ids) + np.cumsum(sizes[len(self.hashes) :]) - sizes[len(self.hashes) :])
        flat = np.append(self.ids, np.fromiter((y for x in coded for y in x), np.uint32))
        order = np.argsort(np.append(self.hashes, hashes))
        sizes, starts = sizes[order], starts[order]
        self.hashes = np.append(self.hashes, hashes)[order]
        self.start = np.append(0, np.cumsum(sizes))
        self.ids = flat[np.repeat(starts - self.start[:-1], sizes) + np.arange(len(flat))]


_known: dict[str, WordIds] = {}


def _word_ids(tokenizer_file: str) -> WordIds:
    """One table for each Python worker, used again by its later tasks."""
    if tokenizer_file not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        _known[tokenizer_file] = WordIds(tokenizer_file)
    return _known[tokenizer_file]


class _Packer:
    """Places pieces of documents into sequences."""

    def __init__(self, task: int, longest: int, shortest: int, with_ids: bool):
        self.task, self.longest, self.shortest, self.with_ids = task, longest, shortest, with_ids
        self.sequences, self.closed = 0, collections.Counter()
        self.rows: list[tuple] = []
        self.sizes: list[int] = []  # of the pooled pieces, in rising order
        self.pool: list[tuple] = []
        self.tokens = 0

    def document(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write the full windows of a document, and pool what is left."""
        n = len(ids)
        rest = n - n % self.longest
        for start in range(0, rest, self.longest):
            self.close(self.longest, [(doc_id, start, ids[start : start + self.longest], n)])
        if rest < n:
            self.put((doc_id, rest, ids[rest:].copy() if rest else ids, n))

    def put(self, piece: tuple) -> None:
        at = bisect.bisect_left(self.sizes, len(piece[2]))
        self.sizes.insert(at, len(piece[2]))
        self.pool.insert(at, piece)
        self.tokens += len(piece[2])

    def take(self, at: int) -> tuple:
        self.tokens -= self.sizes.pop(at)
        return self.pool.pop(at)

    def pack(self, tokens: int = 0, pieces: int = 0) -> None:
        """Write sequences until the pool holds no more than so many tokens and pieces."""
        while self.tokens > tokens or len(self.pool) > pieces:
            window = [self.take(-1)]
            filled = len(window[0][2])
            tier = max(self.shortest, 1 << (filled - 1).bit_length())
            while filled < tier and self.pool:
                fits = bisect.bisect_right(self.sizes, tier - filled)
                piece = self.take(max(fits - 1, 0))
                if not fits:
                    doc_id, start, ids, n = piece
                    cut = tier - filled
                    piece = (doc_id, start, ids[:cut], n)
                    self.put((doc_id, start + cut, ids[cut:], n))
                window.append(piece)
                filled += len(piece[2])
            if filled == tier:
                self.close(tier, window)
            else:
                self.cut_up(window, filled)

    def cut_up(self, pieces: list[tuple], filled: int) -> None:
        """Cut the last pieces of a task into full sequences of ever shorter tiers."""
        while filled:
            tier, taken, left = 1 << (filled.bit_length() - 1), [], []
            room = tier
            for doc_id, start, ids, n in pieces:
                if room:
                    taken.append((doc_id, start, ids[:room], n))
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], n))
                room -= min(room, len(ids))
            self.close(tier, taken)
            pieces, filled = left, filled - tier

    def close(self, tier: int, pieces: list[tuple]) -> None:
        """Write one full sequence."""
        sequence, offset = (self.task << 32) + self.sequences, 0
        for doc_id, start, ids, n in pieces:
            crc = zlib.crc32(ids.astype("<u4", copy=False).tobytes())
            self.rows.append((doc_id, start, len(ids), crc, n, sequence, offset, tier, self.task, self.closed[tier], ids.astype(np.int32) if self.with_ids else None))
            offset += len(ids)
        self.sequences += 1
        self.closed[tier] += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 11
        self.rows = []
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
        names = [x.split()[0] for x in PLACED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def group_steps(placed: DataFrame, step_tokens: int) -> DataFrame:
    """Replace ``task`` and ``place`` by ``step_group``: a tier's sequences in equal groups of ``step_tokens`` at most."""
    sequences = placed.where("offset = 0").groupBy("tier", "task").agg(F.count(F.lit(1)).alias("here"))
    tier = Window.partitionBy("tier")
    earlier = F.coalesce(F.sum("here").over(tier.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = sequences.select("tier", "task", earlier.alias("earlier"), F.sum("here").over(tier).alias("total"))
    groups = F.ceil(F.col("total") * F.col("tier") / F.greatest(F.lit(step_tokens), "tier"))
    number = F.floor((F.col("earlier") + F.col("place")) * groups / F.col("total"))
    # A few rows of numbers for each task, whatever its tokens.
    grouped = placed.join(F.broadcast(counts), ["tier", "task"])
    return grouped.withColumn("step_group", F.shiftleft(F.col("tier").cast("long"), 40) + number).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group", "ids"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, longest: int = 4096, shortest: int = 256, step_tokens: int = 1 << 20, with_ids: bool = True
) -> DataFrame:
    """Per piece of a document: where it begins (``start``), its ``length``, ``ids`` and their checksum, the tokens of
    its document, its ``sequence_id`` and ``offset`` there, and the sequence's ``tier`` and ``step_group``.

    ``longest`` and ``shortest`` are powers of two. Without ``with_ids`` the ids are null and only their checksum stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_ids(tokenizer_file)
        packer = _Packer(TaskContext.get().partitionId(), longest, shortest, with_ids)
        for block in blocks(batches, "text"):
            ids, counts = table.encode(block.column("text"))
            at = 0
            for doc_id, n in zip(block.column("doc_id").to_pylist(), counts.tolist()):
                packer.document(doc_id, np.append(ids[at : at + n], np.uint32(END_ID)))
                at += n
                if packer.tokens > POOL_TOKENS or len(packer.pool) > POOL_PIECES:
                    packer.pack(POOL_TOKENS // 2, POOL_PIECES // 2)
            yield packer.batch()
        packer.pack()
        yield packer.batch()

    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return group_steps(texts.mapInArrow(run, PLACED).checkpoint(), step_tokens)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False).drop("ids")
