"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams (hashed to ``DIMENSIONS`` places,
lower-cased, ASCII characters other than letters taken as blanks), weighted by TF-IDF and
normalised. Each language has up to ``clusters`` centroids, from spherical k-means over
its training texts, since one language may be written in several styles. The nearest
centroid by cosine names the language.

A text too far from every centroid is marked as rejected. Short texts have lower cosines
than long ones, so the limit is set for each order of length, from the training texts: a
text is rejected if it is less than a third as near as all but one in a hundred of them.

The model is fitted on a bounded sample (``most`` rows, in equal parts from each
language). Whole texts are read, in training and in prediction. Null texts and texts
without a letter get the language ``und`` and score 0 and count as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import blocks, text_bytes
from ledgerline.llm.samples import fold, labelled_sample
from ledgerline.sources.tables import read_table

DIMENSIONS = 4096
ROWS = 256
UNKNOWN = "und"
_LETTER = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Hashed trigram counts of each text."""
    raw, offsets = text_bytes(pc.utf8_lower(column))
    codes = _LETTER[raw]
    places = max(0, len(codes) - 2)
    grams = codes[:places] | codes[1 : places + 1] << np.uint32(8) | codes[2 : places + 2] << np.uint32(16)
    slots = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)).astype(np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))[:places]
    inside = np.ones(places, bool)
    for k in (1, 2):  # trigrams that would reach into the next text
        ends = offsets[1:] - k
        inside[ends[(ends >= 0) & (ends < places)]] = False
    return np.bincount((row * DIMENSIONS + slots)[inside], minlength=len(column) * DIMENSIONS).reshape(len(column), DIMENSIONS)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    language: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts).astype(np.float32) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its share among all (softmax of the cosines), and whether the text is rejected."""
        near = self.vectors(counts) @ self.centroids.T
        best = np.stack([near[:, self.language == k].max(axis=1) for k in range(len(self.languages))], axis=1)
        which = best.argmax(axis=1)
        top = best[np.arange(len(best)), which]
        share = 1 / np.exp(20 * (best - top[:, None])).sum(axis=1)
        return which, share.astype(float), top < self.limits[_order(counts)]


def _order(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1) + 1).astype(int).clip(0, 31)


def _centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from spread-out first centres; empty clusters go."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[nearest == j].sum(axis=0) for j in range(len(centres)) if (nearest == j).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(counts: np.ndarray, labels: list[str], clusters: int = 4) -> Model:
    """A model of the labelled texts; without any it knows no language and rejects only texts without letters."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros(0), np.zeros((0, DIMENSIONS)), np.zeros(0, int), np.zeros(32))
    which = np.searchsorted(languages, labels)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = Model(languages, weights, np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, int), np.zeros(32))
    x = model.vectors(counts)
    parts = [_centroids(x[which == k], clusters) for k in range(len(languages))]
    model.centroids, model.language = np.vstack(parts), np.repeat(np.arange(len(languages)), [len(p) for p in parts])
    near, order = (x @ model.centroids.T).max(axis=1), _order(counts)
    least = np.array([np.quantile(near[order == k], 0.01) / 3 if (order == k).sum() >= 5 else np.nan for k in range(32)])
    known = np.flatnonzero(~np.isnan(least))
    if len(known):
        # Between known lengths the limit is interpolated; below them it falls to 0.
        model.limits = np.interp(np.arange(32), np.append(0, known), np.append(0, least[known]))
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        for part in (block.slice(i, ROWS) for i in range(0, block.num_rows, ROWS)):
            counts = trigram_counts(part.column("text")).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])


def train(rows: DataFrame, most: int = 2000, clusters: int = 4) -> Model:
    """Fit on ``rows`` (``doc_id``, ``text``, ``lang``); rows without text, letter or language teach nothing."""
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sample = labelled_sample(rows, "lang", most)[0].select("lang", "text").mapInArrow(_features, "lang string, counts binary").toArrow()
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.int32).reshape(-1, DIMENSIONS)
    return fit(counts, sample["lang"].to_pylist(), clusters)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``lang_pred``, ``score`` and ``rejected``; other columns are kept."""
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected", "has_letter")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            for part in (block.slice(i, ROWS) for i in range(0, block.num_rows, ROWS)):
                known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                if model.languages:
                    which, share, far = model.predict(trigram_counts(part.column("text")))
                else:
                    which, share, far = np.zeros(len(known), int), np.zeros(len(known)), ~known
                language = [model.languages[k] if ok and model.languages else UNKNOWN for k, ok in zip(which, known)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(language, pa.string()), pa.array(np.where(known, share, 0.0)), pa.array(~known | far)],
                    [*names, "lang_pred", "score", "rejected"],
                )

    rows = docs.select(*names, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(run, f"{columns}, lang_pred string, score double, rejected boolean")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in five is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(fold("doc_id", 5) != 0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected"
    )
