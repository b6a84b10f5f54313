"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its distinct runs of ``size`` lower-cased words. Two
documents link when their sets' intersection is at least ``percent`` % of their
union; the result names each document's connected component.

Method: adaptive multi-match prefixes. All n-grams have one global order, rare
ones first. Linked documents must share one n-gram within their first
``n - required + 1`` ones, and k n-grams if both prefixes are k - 1 longer. Each
document picks the k whose estimated cost is least: more postings against fewer
candidates to verify. A pair is verified only when the two prefixes share as many
n-grams as the smaller k asks for. ``required`` is smaller towards shorter partners
than towards those at least as long, so the first part of a prefix is marked as its
core: of two linked documents, the shorter one meets the other within its core.

Steps, each a Spark job over all documents:

1. Count words and n-grams into tables of a fixed size, which estimate how many
   documents hold an n-gram. They only set the order and the cost, so their
   rounding cannot lose a link. Levels are integers: each executor sorts alike.
2. Write each document's size, set hashes, prefix and parities. Equal sets collapse to one
   representative, so groups of exact copies cost one row.
3. Within the documents that share a prefix n-gram, compare all with one pivot, then
   with some more, instead of with each other. What links merges, and a pivot leaves
   once all its pairs are decided. A large group of near copies is thus joined through
   its pivots, in rows proportional to its size.
4. Where different components still meet after that, many documents are nearly but not
   quite alike. These lists are cut into blocks, and each pair of blocks is compared in
   one task: first by parities, which are small, in large blocks; then what may link by
   whole sets, in small ones. Tasks return links only, and no link between components is missed.

Whole sets are moved only for documents whose parities allow a link. N-grams fall into
buckets, one or two for each; a parity is one bit that tells if a bucket holds an odd number
of them. Every bit in which two documents differ stands for an n-gram that only one of them
has, so too many such bits rule a link out, and no link is ever lost.

Null and empty texts have no n-grams and link with nothing. A text of fewer than
``size`` words is one n-gram. Rows that share a document id are one node of the
graph; a row with a null id takes the component of equal texts, or null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import Words, blocks, mix, shingles, words
from ledgerline.llm.lineage import frees_shuffles
from ledgerline.operators.graph import connected_components
from ledgerline.sources.tables import checkpoint_dir, read_table

WORD_BUCKETS = 1 << 16
NGRAM_BUCKETS = 1 << 17
#: A level is the binary logarithm of the expected number of holders, plus ``ONE``.
LEVELS, ONE = 64, 20
MOST_MATCHES = 4
#: Pivots per n-gram in the passes before the blocks, and documents in a block of parities and of whole sets.
PIVOTS = (1, 64)
PARITY_BLOCK = 4096
SET_BLOCK = 256
#: Up to so many document ids (some 30 MB as a hash table) are broadcast; more are joined by a shuffle.
SMALL = 1_000_000


def _count_buckets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_BUCKETS + NGRAM_BUCKETS, np.int64)
        for block in blocks(batches, "text"):
            found = words(block.column("text"), lower=True)
            grams, _ = shingles(found, size)
            counts[:WORD_BUCKETS] += np.bincount(_bucket(found.hash, WORD_BUCKETS), minlength=WORD_BUCKETS)
            counts[WORD_BUCKETS:] += np.bincount(_bucket(grams, NGRAM_BUCKETS), minlength=NGRAM_BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["bucket", "n"])

    return run


def _bucket(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes & np.uint64(size - 1)).astype(np.int64)


def rarity_tables(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels of words (eighths of log2 of their share) and of n-grams that stand out from their bucket."""
    rows = docs.select("text").mapInArrow(_count_buckets(size), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # WORD_BUCKETS + NGRAM_BUCKETS rows at most
    counts = np.zeros(WORD_BUCKETS + NGRAM_BUCKETS)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    word, gram = counts[:WORD_BUCKETS], counts[WORD_BUCKETS:]
    total = max(1.0, word.sum())
    shares = np.round(8 * np.log2(np.maximum(word, 1) / total)).astype(np.int32)
    usual = np.median(gram)
    excess = np.maximum(gram - usual - 6 * np.sqrt(usual + 1), 1)
    common = np.where(excess > 1, np.round(np.log2(excess)) + ONE, 0).astype(np.int32)
    # The last entry makes a product of shares the expected number of runs of words.
    return np.append(shares, np.int32(round(8 * np.log2(total)))), common


def _ordered_tokens(found: Words, size: int, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram tokens, whose top bits hold the level so that they sort rare first, and each text's count."""
    shares, common = tables
    grams, counts = shingles(found, size)
    share = shares[:-1][_bucket(found.hash, WORD_BUCKETS)]
    expected = share.copy()
    for k in range(1, size):
        expected[: max(0, len(share) - k)] += share[k:]
    first = np.repeat(np.cumsum(found.counts) - found.counts, counts)
    place = first + np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The words of a text shorter than a run say nothing of it: their sum reaches into the next text.
    level = np.where(np.repeat(found.counts, counts) < size, ONE, (expected[place] + shares[-1]) // 8 + ONE)
    level = np.clip(np.maximum(level, common[_bucket(grams, NGRAM_BUCKETS)]), 0, LEVELS - 1)
    return (level.astype(np.uint64) << np.uint64(58)) | (grams >> np.uint64(6)), counts


def _matches(tokens: np.ndarray, required: int) -> int:
    """How many shared prefix n-grams to ask for: the choice of least estimated cost."""
    n = len(tokens)
    holders = 2.0 ** ((tokens[: n - required + MOST_MATCHES] >> np.uint64(58)).astype(np.int64) - ONE)
    hits = np.cumsum(holders)
    best, least = 1, np.inf
    for k in range(1, min(MOST_MATCHES, required) + 1):
        # Of the documents that hold prefix n-grams, at most hits / k hold k of them.
        # One unit is an n-gram moved: each posting is one, each candidate to verify a whole set.
        cost = (n - required + k) + hits[n - required + k - 1] / k * n
        if cost < least:
            best, least = k, cost
    return best


def _sets(size: int, tables: tuple[np.ndarray, np.ndarray]):
    """Yield (block, its row, the row's distinct tokens in global order)."""

    def run(batches: Iterator[pa.RecordBatch]):
        for block in blocks(batches, "text"):
            tokens, counts = _ordered_tokens(words(block.column("text"), lower=True), size, tables)
            ends, out = np.cumsum(counts), []
            for end, n in zip(ends, counts):
                row = np.sort(tokens[end - n : end])
                out.append(row[np.append(True, row[1:] != row[:-1])] if n else row)
            yield block, out

    return run


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(x) for x in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).view(np.int64)))


def _parities(row: np.ndarray) -> np.ndarray:
    """One bit per bucket, in a power of two of 64-bit words; buckets are the low bits of tokens, so halves fold."""
    width = 64 << max(0, (len(row) - 1) // 64).bit_length()
    odd = np.bincount((row & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _signatures(size: int, percent: int, tables: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _sets(size, tables)(batches):
            prefixes, cores, matches, sums = [], [], [], np.zeros((2, len(rows)), np.uint64)
            parities = [_parities(row) for row in rows]
            for i, row in enumerate(rows):
                required = -(-percent * len(row) // 100)
                k = _matches(row, required) if len(row) else 1
                prefixes.append(row[: len(row) - required + k])
                # Towards a partner at least as long, this much of the row must be shared.
                cores.append(len(row) - -(-2 * percent * len(row) // (100 + percent)) + k)
                matches.append(k)
                sums[0, i], sums[1, i] = mix(row).sum(), mix(~row).sum()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) for x in rows], pa.int64()), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.array(matches, pa.int32()), pa.array(cores, pa.int32()), _arrays(prefixes), _arrays(parities)],
                ["doc_id", "n_shingles", "hash_a", "hash_b", "matches", "core", "prefix", "parities"],
            )

    return run


def _token_sets(size: int, tables: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _sets(size, tables)(batches):
            yield pa.RecordBatch.from_arrays([block.column("node"), _arrays(rows)], ["node", "tokens"])

    return run


def _links(rows: list[tuple[int, int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Linked pairs of (node, component, tokens) rows from different components."""
    sizes = np.array([len(t) for _, _, t in rows])
    of, values = np.repeat(np.arange(len(rows)), sizes), np.concatenate([t for _, _, t in rows])
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    held = holders[column] > 1
    column = (np.cumsum(holders > 1) - 1)[column[held]]
    of, order = of[held], np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    both = np.zeros((len(rows), len(rows)), np.float32)
    width = 4096
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (left, left + width))
        part = np.zeros((len(rows), width), np.float32)
        part[of[a:b], column[a:b] - left] = 1
        both += part @ part.T
    component = np.array([c for _, c, _ in rows])
    linked = (100 + percent) * both.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    return [(rows[i][0], rows[j][0]) for i, j in np.argwhere(linked & (component[:, None] < component))]


def _may_link(rows: list[tuple[int, int, int, np.ndarray]], percent: int) -> np.ndarray:
    """Which of the (node, component, size, parities) rows may link with one of another component."""
    component, sizes = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    widths, may = np.array([len(r[3]) for r in rows]), np.zeros(len(rows), bool)
    for width in np.unique(widths):
        wide = np.flatnonzero(widths >= width)
        folded = np.stack([np.bitwise_xor.reduce(rows[i][3].view(np.uint64).reshape(-1, width)) for i in wide])
        for at in np.flatnonzero(widths[wide] == width):
            i = wide[at]
            differ = np.maximum(np.bitwise_count(folded ^ folded[at]).sum(axis=1, dtype=np.int64), np.abs(sizes[wide] - sizes[i]))
            near = (component[wide] != component[i]) & ((100 + percent) * differ <= (100 - percent) * (sizes[wide] + sizes[i]))
            may[wide[near]] = True
            may[i] |= near.any()
    return may


def _each_cell(batches: Iterator[pa.RecordBatch], columns: list[str], array: str) -> Iterator[tuple[int, list[tuple]]]:
    """Cells of at most two blocks each, from rows sorted by cell; a row's last part is its array."""
    rows: list[tuple] = []
    now = None
    for batch in batches:
        keys = (batch.column(c).to_pylist() for c in ("cell", *columns))
        for values, (cell, *row) in zip(batch.column(array), zip(*keys)):
            if cell != now:
                if len(rows) > 1:
                    yield now, rows
                now, rows = cell, []
            rows.append((*row, values.values.to_numpy()))
    if len(rows) > 1:
        yield now, rows


def _narrow_cells(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _each_cell(batches, ["token", "node", "component", "n_shingles"], "parities"):
            kept = [rows[i][:3] for i in np.flatnonzero(_may_link([r[1:] for r in rows], percent))]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)], ["token", "node", "component"])

    return run


def _compare_cells(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _each_cell(batches, ["node", "component"], "tokens"):
            if found := _links(rows, percent):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return run


def _cells(lists: DataFrame, block: int) -> DataFrame:
    """Cut each list (``token``, ``node``, ``component``) into blocks and send every row to a cell for each pair with its block."""
    parts = lists.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.ceil(F.count("*") / block).alias("parts"))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = lists.join(parts.where("lo < hi").select("token", "parts"), "token").select("token", "node", "component", own.alias("own"), other.alias("other"))
    return placed.select(F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "token", "node", "component")


def _differing_parities(a: str, b: str) -> Column:
    """Number of bits in which two parity columns differ, the longer one folded to the shorter."""
    width = F.least(F.size(a), F.size(b))

    def word(parities: str, k: Column) -> Column:
        places = F.sequence(k, F.size(parities) - 1, width)
        return F.aggregate(places, F.lit(0).cast("long"), lambda folded, i: folded.bitwiseXOR(F.get(parities, i)))

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), lambda n, k: n + F.bit_count(word(a, k).bitwiseXOR(word(b, k))))


def _only(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of some nodes; ``nodes`` is a checkpoint."""
    return rows.join(F.broadcast(nodes) if nodes.count() <= SMALL else nodes, "node", "left_semi")


def _with(pairs: DataFrame, facts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Attach what is known of both documents of each pair (``a``, ``b``), as ``<name>_a`` and ``<name>_b``.

    ``facts`` looks up rows of the nodes that it is given.
    """
    pairs = pairs.checkpoint()
    found = facts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint())
    for side in "ab":
        named = found.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in found.columns))
        pairs = pairs.join(named, side)
    return pairs


def _with_partner_in_length(lists: DataFrame, percent: int) -> DataFrame:
    """Keep the postings whose list has another document of about the same size.

    Sizes fall into bands as wide as two linked documents may differ, so linked ones lie in one band or in neighbours.
    """
    band = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent) if percent < 100 else 1e-6)).cast("long")
    near = lists.select("token", "node", "in_core", F.explode(F.array(band, band + 1)).alias("band")).groupBy("token", "band").agg(
        F.min("node").alias("lo"), F.max("node").alias("hi"), F.max("in_core").alias("any_core")
    ).where("lo < hi AND any_core").select(F.col("token").alias("near"), F.col("band").alias("near_band"))
    either = lists.withColumn("band", F.explode(F.array(band, band + 1)))
    return either.join(near, (F.col("token") == F.col("near")) & (F.col("band") == F.col("near_band")), "left_semi").drop("band").distinct()


@frees_shuffles
def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest document id that links reach, the document itself included.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tables = rarity_tables(docs, size)
    signed = docs.mapInArrow(
        _signatures(size, percent, tables),
        "doc_id long, n_shingles long, hash_a long, hash_b long, matches int, core int, prefix array<long>, parities array<long>",
    ).checkpoint()

    same = ["n_shingles", "hash_a", "hash_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = signed.join(classes.withColumnRenamed("node", "doc_id"), [*same, "doc_id"], "left_semi").withColumnRenamed("doc_id", "node")
    postings = nodes.select(F.posexplode("prefix").alias("place", "token"), "node", "n_shingles", "core").select(
        "token", "node", "n_shingles", (F.col("place") < F.col("core")).alias("in_core")
    )
    shared = postings.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.max("in_core").alias("any_core"))
    shared = shared.where("lo < hi AND any_core").select("token")
    open_lists = postings.join(shared, "token").withColumn("component", F.col("node"))
    open_lists = _with_partner_in_length(open_lists, percent).checkpoint()
    known = signed.withColumnRenamed("doc_id", "node").select("node", "n_shingles", "matches", "prefix", "parities")
    texts = docs.withColumnRenamed("doc_id", "node")

    def facts(nodes: DataFrame) -> DataFrame:
        return _only(known, nodes)

    def sets(nodes: DataFrame) -> DataFrame:
        return _only(texts, nodes).mapInArrow(_token_sets(size, tables), "node long, tokens array<long>").checkpoint()

    links = components = None
    for pivots_per_list in PIVOTS:
        group = F.pmod(F.xxhash64("node", F.lit(pivots_per_list)), F.lit(pivots_per_list))
        chosen = open_lists.groupBy("token", group.alias("part")).agg(F.min("node").alias("node")).drop("part")
        pivots = open_lists.join(chosen, ["token", "node"], "left_semi").checkpoint()
        named = pivots.select(*(F.col(c).alias(f"pivot_{c}") for c in pivots.columns))
        shorter, longer = F.least("n_shingles", "pivot_n_shingles"), F.greatest("n_shingles", "pivot_n_shingles")
        may_link = (
            (F.col("component") != F.col("pivot_component")) & (100 * shorter >= percent * longer)
            & (F.col("in_core") | (F.col("n_shingles") > F.col("pivot_n_shingles")))
            & (F.col("pivot_in_core") | (F.col("pivot_n_shingles") > F.col("n_shingles")))
        )
        pairs = open_lists.join(named, (F.col("token") == F.col("pivot_token")) & may_link).select(
            F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b")
        ).distinct()
        likely = _with(pairs, facts).where(
            (F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("matches_a", "matches_b"))
            & ((100 + percent) * _differing_parities("parities_a", "parities_b")
               <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))
        ).select("a", "b")
        both = F.size(F.array_intersect("tokens_a", "tokens_b"))
        found = _with(likely, sets).where(
            (100 + percent) * both >= percent * (F.size("tokens_a") + F.size("tokens_b"))
        ).select("a", "b").checkpoint()
        rest = open_lists.join(pivots.select("token", "node"), ["token", "node"], "left_anti")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
            rest = rest.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = rest.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("token")
        open_lists = rest.join(mixed, "token").checkpoint()
        if open_lists.isEmpty():
            break
        if pivots_per_list == PIVOTS[-1]:
            parities = facts(open_lists.select("node").distinct().checkpoint()).select("node", "n_shingles", "parities")
            near = _cells(open_lists, PARITY_BLOCK).join(parities, "node").repartition("cell").sortWithinPartitions("cell").mapInArrow(
                _narrow_cells(percent), "token long, node long, component long"
            ).distinct().checkpoint()
            compared = sets(near.select("node").distinct().checkpoint())
            found = _cells(near, SET_BLOCK).join(compared, "node").select("cell", "node", "component", "tokens").repartition("cell").sortWithinPartitions(
                "cell"
            ).mapInArrow(_compare_cells(percent), "a long, b long").distinct().checkpoint()
            if not found.isEmpty():
                components = connected_components(found if links is None else links.union(found))

    of_class = classes if components is None else classes.join(components, "node", "left").withColumn(
        "node", F.coalesce("component", "node")
    ).drop("component")
    return signed.select("doc_id", *same).join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id")
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` whose 3-word shingles overlap by 90 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=90)
