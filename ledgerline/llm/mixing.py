"""Mix sources to target weights by balanced sampling.

Sources get weights 1, 2, 3 in turn, in the order of their names with null last, and
share the corpus's words by weight. No source is asked for more than ``most`` times
its own words; what that leaves is shared again among the others.

A source whose target is r times its size needs each document r times on average.
Every document is taken floor(r) times, and once more with probability r - floor(r).
The cube method makes that choice: starting from the vector of probabilities, it moves
along directions that keep both the expected number of documents and the expected
number of words of the source, until a coordinate reaches 0 or 1, and goes on with the
others. In the end two or three documents of a source are undecided, too few to keep both
totals. With a dozen more of all lengths, held back for this, they are set outright, to what
comes nearest.

Spark runs the flight in blocks of about ``block_rows`` documents of one source, split
by a hash of the id, then once more over what the blocks left undecided, in blocks
again while there are many. A source with most of the rows is many blocks. Blocks and
draws depend on the rows alone, so reruns agree on any cluster.

Null and empty texts have size 0 and are drawn like others. Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import blocks, mix, words
from ledgerline.sources.tables import checkpoint_dir, read_table

WEIGHTS = (1, 2, 3)
#: Documents of a source that are left to the landing.
HELD = 12


def share_targets(sizes: dict[str | None, int], most: float = 3.0) -> dict[str | None, float]:
    """Words asked of each source; python compares texts by code point."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    targets, rest, free = {}, float(sum(sizes.values())), list(names)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = most * float(sizes[s])
            rest -= targets[s]
            free.remove(s)
    return targets


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few open documents so that words, then documents, come nearest to what was expected."""
    rows = np.flatnonzero((chance > 0) & (chance < 1))
    chosen = np.arange(1 << len(rows))[:, None] >> np.arange(len(rows)) & 1
    words_off = np.abs(chosen @ size[rows] - size[rows] @ chance[rows])
    documents_off = np.abs(chosen.sum(axis=1) - chance[rows].sum())
    out = chance.copy()
    out[rows] = chosen[np.lexsort((documents_off, words_off))[0]]
    return out


def cube_flight(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1 while their sum and their size-weighted sum stay; three or fewer are left over."""
    out = chance.tolist()
    size = size.tolist()
    pending = [i for i, p in enumerate(out) if 0 < p < 1][::-1]
    active: list[int] = []
    for draw in draws.tolist():
        while len(active) < 3 and pending:
            active.append(pending.pop())
        if len(active) < 3:
            break
        a, b, c = active
        # The direction in which neither total changes.
        u = (float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b]))
        if not any(u):
            u = (1.0, -1.0, 0.0)
        ahead = min(((1 - out[i]) / x if x > 0 else -out[i] / x) for i, x in zip(active, u) if x)
        back = min((out[i] / x if x > 0 else (out[i] - 1) / x) for i, x in zip(active, u) if x)
        step = ahead if draw * (ahead + back) < back else -back
        for i, x in zip(active, u):
            p = out[i] + step * x
            out[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [i for i in active if 0 < out[i] < 1]
    return np.array(out)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return (mix(seed) >> np.uint64(11)) / float(1 << 53)


def _fly(last: bool):
    def run(table: pa.Table) -> pa.Table:
        # Long documents first, so that those left open are short and weigh little.
        table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
        chance = table["chance"].to_numpy().copy()
        seed = table["draw"].to_numpy().view(np.uint64)
        size, held = table["size"].to_numpy(), np.zeros(0, int)
        if last:
            # Documents of all lengths stay for the landing, which can then make up for any long one left open.
            still = np.flatnonzero((chance > 0) & (chance < 1))
            held = still[np.unique(np.linspace(0, len(still) - 1, min(len(still), HELD)).round().astype(int))]
        waiting = chance[held].copy()
        chance[held] = 0
        chance = cube_flight(chance, size, _uniform(seed))
        chance[held] = waiting
        if last:
            chance = land(chance, size)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return run


def _count_words(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            counts = words(block.column("text"), hashed=False).counts
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(counts.astype(np.int64))], [*names, "size"])

    return run


def mix_sources(docs: DataFrame, most: float = 3.0, block_rows: int = 5_000) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``): ``size``, ``source_size``, ``target``, ``copies``, ``row_key``.

    ``row_key`` is a hash of id and text, to join the decision back to the texts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text"),
    )
    sized = keyed.mapInArrow(_count_words(["doc_id", "source", "row_key"]), "doc_id long, source string, row_key long, size long").checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).collect()  # one row a source
    targets = share_targets({r.source: r.source_size for r in totals}, most)
    plan = spark.createDataFrame(
        [(r.source, r.source_size, targets[r.source], targets[r.source] / max(1, r.source_size), -(-r.rows // block_rows)) for r in totals],
        "source string, source_size long, target double, rate double, blocks long",
    )
    rows = sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "*", F.xxhash64("row_key", "source").alias("draw"), (F.col("rate") - F.floor("rate")).alias("chance")
    )
    schema = rows.schema
    undecided, decided, divide = rows, None, 1
    while True:
        block = F.pmod(F.col("draw"), F.greatest(F.lit(1), F.floor(F.col("blocks") / divide)))
        last = divide >= max([1, *(-(-r.rows // block_rows) for r in totals)])
        flown = undecided.groupBy("source", block.alias("block")).applyInArrow(_fly(last), schema).checkpoint()
        settled = flown if last else flown.where("chance <= 0 OR chance >= 1")
        decided = settled if decided is None else decided.union(settled)
        if last:
            break
        undecided = flown.where("chance > 0 AND chance < 1")
        divide *= block_rows // 4  # a block leaves three documents at most
    return decided.select(
        "doc_id", "row_key", "size", "source_size", "target", (F.floor("rate") + F.col("chance")).cast("long").alias("copies")
    )


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
