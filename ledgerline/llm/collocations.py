"""Phrase collocations per language from a weighted de Bruijn graph of words.

Texts are cut into pieces at punctuation and line ends, and pieces into words. In the
graph a node is a run of three words, and an edge joins two nodes that overlap in two
words: it stands for four words in a row, weighted by how often they occur. Every word of
the corpus starts exactly one edge, or, within three words of a piece's end, a shorter rest.
So shorter phrases are never counted by themselves: the occurrences of a phrase are the flow
out of it, the sum of all edges that begin with its words, plus the rests that do.

Phrases below ``least`` occurrences are of no interest, and most of a corpus consists of
them. A first pass counts pairs of words, and a bit array of a fixed size (``FILTER_BITS``)
marks the frequent ones. Where a pair is not marked, no frequent phrase can run across it, so
it ends a piece like punctuation does. Two pairs that share a bit only leave more edges to
count; no count changes.

Paths without a branch are compacted: where an edge is followed by one edge only, and that
edge preceded by it only, both belong to one passage. ``passage_words`` tells how long the
passage around a phrase is, which sets fixed wording (licences, page footers) apart from
collocations.

Null texts are empty, a null language is ``und``. Repeated rows count each. Without phrases
that are frequent enough the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrays import Words, blocks, mix, text_bytes, word_hashes, words
from ledgerline.llm.lineage import frees_shuffles
from ledgerline.operators.graph import connected_components
from ledgerline.sources.tables import checkpoint_dir, read_table

LONGEST = 4
#: The marks of frequent word pairs take 16 MB, whatever the size of the corpus.
FILTER_BITS = 27
BLOCK_BYTES = 4 << 20

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_ENDS_PIECE
_WORD[list(b" \t")] = False
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def _pieces(block: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a block, whether each is followed by another one of its piece, and the hash of its language."""
    found = words(block.column("text"), lower=True, letters=_WORD)
    ends = np.append(0, np.cumsum(_ENDS_PIECE[found.raw], dtype=np.int64))
    follows = np.zeros(len(found.start), bool)
    follows[:-1] = (ends[found.start[1:]] == ends[found.end[:-1]]) & (found.row[1:] == found.row[:-1])
    raw, offsets = text_bytes(block.column("lang"))
    # Spread once more: a language named like a word must not be interchangeable with it in sums of hashes.
    return found, follows, mix(word_hashes(raw, offsets[:-1], offsets[1:]) + _PLACE)[found.row]


def _pairs(found: Words, lang: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; the last entry means nothing."""
    return mix(found.hash * _PLACE + np.append(found.hash[1:], np.uint64(0)) + lang)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", BLOCK_BYTES):
        found, follows, lang = _pieces(block)
        pairs, counts = np.unique(_pairs(found, lang)[follows], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """Bits of the word pairs with at least ``least`` occurrences in a language."""
    slot = F.shiftrightunsigned("pair", 64 - FILTER_BITS)
    marks = docs.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least
    ).groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(pair, {64 - FILTER_BITS}) & 31 AS INT))")).alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy().astype(np.uint32)
    return bits


def _phrases(found: Words, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """Texts of runs of words, joined by single blanks."""
    ends = np.cumsum(found.end - found.start + 1)
    joined = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[ends - 1] = False
    joined[letters] = found.raw[_WORD[found.raw]]
    start = (ends - (found.end - found.start + 1))[first]
    length = ends[first + size - 1] - 1 - start
    offsets = np.append(0, np.cumsum(length))
    picked = joined[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())


def _edges(bits: np.ndarray):
    """Per block: the longest run of up to ``LONGEST`` words that starts at each word, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            found, follows, lang = _pieces(block)
            slot = (_pairs(found, lang) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            follows &= (bits[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1
            size = np.ones(len(follows), np.int64)
            run_hash, runs = found.hash + lang, np.ones(len(follows), bool)
            for k in range(1, LONGEST):
                runs = runs & np.append(follows[k - 1 :], np.zeros(k - 1, bool))
                at = np.flatnonzero(runs)
                run_hash[at] = mix(run_hash[at] * _PLACE + found.hash[at + k])
                size[at] += 1
            _, first, counts = np.unique(run_hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [block.column("lang").take(pa.array(found.row[first])), _phrases(found, first, size[first]), pa.array(counts)],
                ["lang", "phrase", "n"],
            )

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of all phrases of one to four words with ``least`` occurrences or more.

    The empty phrase (0 words) counts all words of its language.
    """
    edges = docs.mapInArrow(_edges(frequent_pairs(docs, least)), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")
    )
    size = F.size(F.split("phrase", " "))
    flow = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), size)).alias("words")).select(
        "lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words", "n"
    )
    return flow.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def passages(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``passage_words`` of the edges on paths without a branch."""
    edges = counts.where(F.col("words") == LONGEST).select(
        "lang", "phrase", F.xxhash64("lang", "phrase").alias("edge"),
        F.xxhash64("lang", F.substring_index("phrase", " ", LONGEST - 1)).alias("tail"),
        F.xxhash64("lang", F.substring_index("phrase", " ", 1 - LONGEST)).alias("head"),
    )
    into = edges.groupBy("head").agg(F.min("edge").alias("a"), F.count("*").alias("n")).where("n = 1")
    out_of = edges.groupBy("tail").agg(F.min("edge").alias("b"), F.count("*").alias("n")).where("n = 1")
    steps = into.join(out_of, F.col("head") == F.col("tail")).select("a", "b")
    paths = connected_components(steps)
    sizes = paths.groupBy("component").agg((F.count("*") + LONGEST - 1).alias("passage_words"))
    return edges.join(paths.join(sizes, "component"), F.col("edge") == F.col("node")).select("lang", "phrase", "passage_words")


@frees_shuffles
def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language of ``docs`` (``text``, ``lang``).

    ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut that holds it together least,
    and ``n`` all words of the language. ``score`` is twice ``a`` over ``l + r``, in millionths.
    A phrase that mostly occurs within a longer frequent phrase (80 % of its count) is left out.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = phrase_counts(docs, least).checkpoint()
    candidates = counts.where("words > 1")

    part = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("of_part"))
    cuts = candidates.select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k)")).join(part, ["lang", "part"]).withColumnRenamed("of_part", "l")
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k - words)")).join(part, ["lang", "part"]).withColumnRenamed("of_part", "r")
    cuts = cuts.withColumn("score", F.expr("(2000000 * CAST(f AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    places = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    within = candidates.where("words > 2").select("lang", F.explode(places).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("f_longer")
    )
    kept = scored.join(within, ["lang", "phrase"], "left").where("f_longer IS NULL OR 100 * f_longer < 80 * f")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    total = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").join(passages(counts), ["lang", "phrase"], "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score",
        F.coalesce("passage_words", F.size(F.split("phrase", " "))).cast("long").alias("passage_words"),
    )


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 phrases of every language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
