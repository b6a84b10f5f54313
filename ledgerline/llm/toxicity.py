"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence is toxic with a probability from a logistic model over its features: its words, and
the first 4 to 8 letters of longer words, so that all forms of an inflected word share a weight,
even those that no training text holds. A document is
toxic if any of its sentences is (noisy-or), so its probability is one minus the product
of the sentences' complements. Fitting that to document labels finds which sentences are
to blame, though no sentence was ever labelled.

The model is fitted on a bounded sample (``most`` rows, half of each label) whose rows are
weighted back to the labels' true shares. Its features are those that come significantly more
often in toxic documents than in others. Words are ASCII lower-cased runs of letters and digits;
sentences end at ``.``, ``!``, ``?`` or a line break. Whole texts are read. A null or empty
text has no sentence and gets score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import ALNUM, blocks, mix, text_bytes, word_hashes, words
from ledgerline.llm.samples import fold, labelled_sample
from ledgerline.sources.tables import read_table

_END = np.zeros(256, bool)
_END[[10, 33, 46, 63]] = True
THRESHOLD = 0.3
#: Lengths, in characters, of the word beginnings that are features.
BEGINNINGS = range(4, 9)


@dataclass
class Sentences:
    """The sentences with words of a block of texts, and the hashes of their features."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    feature: np.ndarray
    of: np.ndarray

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a sentence and a place in the sorted ``features``, one for each that it has."""
        if not len(features):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.searchsorted(features, self.feature).clip(0, len(features) - 1)
        hit = features[at] == self.feature
        pair = np.unique(self.of[hit] * len(features) + at[hit])
        return pair // len(features), pair % len(features)


def sentences(column: pa.Array) -> Sentences:
    found = words(column, lower=True, letters=ALNUM)
    ends = np.concatenate([[0], np.cumsum(_END[found.raw])])
    place = ends[found.start]
    new = np.append(True, (place[1:] != place[:-1]) | (found.row[1:] != found.row[:-1]))[: len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    base = text_bytes(column)[1][:-1]
    row, of = found.row[first], np.cumsum(new) - 1
    features, owners = [found.hash], [of]
    opens = (found.raw & 0xC0) != 0x80  # the first byte of a character
    chars = np.append(np.flatnonzero(opens), np.full(max(BEGINNINGS), len(found.raw)))
    nth = np.cumsum(opens)[found.start] - 1
    for size in BEGINNINGS:
        end = chars[nth + size]
        longer = end < found.end
        # Mixed once more, so that a beginning differs from the whole word of the same letters.
        features.append(mix(word_hashes(found.raw, found.start[longer], end[longer])))
        owners.append(of[longer])
    return Sentences(row, found.start[first] - base[row], found.end[last] - base[row], np.concatenate(features), np.concatenate(owners))


@dataclass
class Model:
    """Log-odds of a sentence: ``bias`` plus the weights of its known features, each counted once."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        sentence, feature = found.known(self.features)
        logit = self.bias + np.bincount(sentence, self.weights[feature], len(found.row))
        return 1 / (1 + np.exp(-logit.clip(-30, 30)))


def noisy_or(scores: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return 1 - np.exp(np.bincount(row, np.log1p(-scores.clip(0, 1 - 1e-12)), rows))


def fit(features: np.ndarray, rows: np.ndarray, sentence: np.ndarray, feature: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 400) -> Model:
    """Maximise the weighted likelihood of the labels.

    ``rows`` has the document of each sentence; ``sentence`` and ``feature`` are pairs as of ``Sentences.known``.
    """
    labels = labels.astype(float)
    w, b = np.zeros(len(features)), -6.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):  # Adam
        logit = b + np.bincount(sentence, w[feature], len(rows))
        p = 1 / (1 + np.exp(-logit.clip(-30, 30)))
        toxic = noisy_or(p, rows, len(labels)).clip(1e-9, 1 - 1e-9)
        # d log-likelihood / d logit of a sentence is p (y - P) / P.
        pull = p * (weights * (labels - toxic) / toxic)[rows]
        slope = np.bincount(feature, pull[sentence], len(w)) - 0.5 * w
        slope = np.append(slope, pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
        w, b = w + move[:-1], b + move[-1]
    return Model(features, w, float(b))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label a feature comes."""
    for block in blocks(batches, "text"):
        found = sentences(block.column("text"))
        toxic = block.column("toxic").to_numpy()
        features, at = np.unique(found.feature, return_inverse=True)
        held = np.unique(found.row[found.of] * len(features) + at)
        row, at = held // max(1, len(features)), held % max(1, len(features))
        counts = [pa.array(np.bincount(at[toxic[row] == k], minlength=len(features)).astype(np.int64)) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), *counts], ["feature", "others", "toxic"])


def telling_features(sample: DataFrame) -> np.ndarray:
    """The features whose share of toxic documents exceeds that of others by more than chance, sorted."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}  # one row a label
    others, toxic = (float(max(1, sizes.get(k, 0))) for k in (0, 1))
    counted = sample.mapInArrow(_document_counts, "feature long, others long, toxic long").groupBy("feature").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")
    )
    share = (F.col("others") + F.col("toxic")) / (others + toxic)
    spread = F.sqrt(share * (1 - share) * (1 / others + 1 / toxic) + 1e-12)
    chosen = counted.where((F.col("others") + F.col("toxic") >= 5) & ((F.col("toxic") / toxic - F.col("others") / others) / spread > 5))
    return np.sort(chosen.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def train(rows: DataFrame, most: int = 8000, docs: DataFrame | None = None) -> Model:
    """Fit on ``rows`` (``doc_id``, ``text``, ``toxic`` 0 or 1); rows without a label teach nothing.

    With ``docs``, texts come from there and ``rows`` needs none, so that only sampled texts move.
    """
    rows = rows.where("toxic IN (0, 1)").withColumn("toxic", F.col("toxic").cast("int"))
    sample, counts = labelled_sample(rows, "toxic", most)
    if docs is not None:
        sample = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    sample = sample.select("toxic", "text").persist()
    features = telling_features(sample)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = sentences(block.column("text"))
            sentence, feature = found.known(features)
            inner = pa.ListArray.from_arrays(_offsets(sentence, len(found.row)), pa.array(feature.astype(np.int32)))
            outer = pa.ListArray.from_arrays(_offsets(found.row, block.num_rows), inner)
            yield pa.RecordBatch.from_arrays([block.column("toxic"), outer], ["toxic", "sentences"])

    taken = sample.mapInArrow(known, "toxic int, sentences array<array<int>>").toArrow()
    sample.unpersist()
    labels = taken["toxic"].to_numpy()
    found = taken["sentences"].combine_chunks()
    each = found.flatten()
    rows_of = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    sentence = np.repeat(np.arange(len(each)), each.value_lengths().to_numpy())
    share = {k: counts.get(k, 0) / max(1, (labels == k).sum()) for k in (0, 1)}
    weights = np.array([share[k] for k in labels.tolist()])
    weights = weights / max(1e-9, weights.mean()) if len(weights) else weights
    return fit(features, rows_of, sentence, each.flatten().to_numpy(), labels, weights)


def _offsets(owner: np.ndarray, owners: int) -> pa.Array:
    """Offsets of the lists that sorted ``owner`` numbers stand for."""
    return pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=owners))).astype(np.int32))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score`` and the sentences to blame, with their places in bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("text", pa.string())]))
        for block in blocks(batches, "text"):
            found = sentences(block.column("text"))
            scores = model.sentence_scores(found)
            raw, offsets = text_bytes(block.column("text"))
            blamed: list[list[dict]] = [[] for _ in range(block.num_rows)]
            for i in np.flatnonzero(scores >= THRESHOLD):
                r, a, b = found.row[i], int(found.start[i]), int(found.end[i])
                text = raw[offsets[r] + a : offsets[r] + b].tobytes().decode("utf-8", "replace")
                blamed[r].append({"start": a, "end": b, "score": float(scores[i]), "text": text})
            total = noisy_or(scores, found.row, block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(total), pa.array(blamed, kind)], ["doc_id", "score", "blamed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, blamed array<struct<start:bigint,end:bigint,score:double,text:string>>"
    )


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in four is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "toxic")
    model = train(labels.join(docs, "doc_id", "left_semi"), docs=docs)
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "blamed"
    )
