"""Remove long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts at any
other place, in the same or another text; overlapping places count and matches
never run from one text into the next. All places are judged on the input.

Sorting every suffix of the corpus would shuffle many times its size, so suffixes
are first thinned out without losing a match:

1. Each window of ``length`` bytes is served by one anchor in it: the leftmost
   place whose ``length // 2`` bytes hash lowest. Equal windows have equal anchors
   at equal offsets. A segment is what all windows of one anchor cover, about one
   for each ``length / 4`` bytes of text.
2. Segments that are equal throughout are found by their hashes, which Spark counts
   with partial aggregation. Anchors that occur once are done.
3. What is left are segments that share an anchor but differ around it, at the ends
   of passages and at edits. Their suffixes from the anchor on are sorted deep-shallow:
   multikey quicksort to a shallow depth, then a blind trie for each group that still
   agrees. Common prefixes to the right and common extensions to the left give
   every window that two segments share.
4. An anchor with more than ``most`` different segments (a passage in very many
   surroundings) isn't gathered in one task: the hashes of its windows are counted instead.

Null texts count as empty. Texts shorter than ``length`` stay as they are. Repeated
rows are places of their own, so a text that comes twice goes from both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import blocks, inverse_powers, mix, prefix_hashes, span_hashes, text_bytes
from ledgerline.llm.lineage import frees_shuffles
from ledgerline.sources.tables import checkpoint_dir, read_table

SHALLOW = 32
MOST_SEGMENTS = 50_000
_PLACE = np.uint64(0xC2B2AE3D27D4EB4F)


def anchored_segments(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, row, start in the row, length and anchor offset of each segment of a block."""
    gram, windows = length // 2, length - length // 2 + 1
    sizes = np.diff(offsets)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    sums = prefix_hashes(raw)
    places = len(raw) - gram + 1
    bits = np.uint64(len(raw).bit_length())
    keys = mix((sums[gram:] - sums[:-gram]) * inverse_powers(places))
    keys = (keys >> bits << bits) | np.arange(places, dtype=np.uint64)
    # The least key of each window, from running minima of blocks as long as a window.
    padded = np.append(keys, np.full(-places % windows, np.iinfo(np.uint64).max)).reshape(-1, windows)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(raw) - length + 1
    anchors = (np.minimum(behind[:starts], ahead[windows - 1 : windows - 1 + starts]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(raw) + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside[:starts], dtype=np.int8))
    anchors = anchors[valid]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(valid) > 1))
    first = valid[new]
    end = valid[np.append(np.flatnonzero(new)[1:] - 1, len(valid) - 1)] + length
    anchor = anchors[new]
    row = np.searchsorted(offsets, first, side="right") - 1
    left = anchor - first
    segment = mix(span_hashes(sums, first, end) + left.astype(np.uint64) * _PLACE + (end - first).astype(np.uint64))
    return span_hashes(sums, anchor, anchor + gram), segment, row, first - offsets[row], end - first, left


def _segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            anchor, segment, row, start, size, left = anchored_segments(*text_bytes(block.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)), block.column("row_key").take(pa.array(row)),
                 pa.array(start), pa.array(size.astype(np.int32)), pa.array(left.astype(np.int32))],
                ["anchor", "segment", "row_key", "start", "size", "left"],
            )

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differs.bit_length() + 7) // 8


def _blind_trie(suffixes: list[bytes], items: list[int], depth: int) -> Iterable[int]:
    """Order suffixes that agree up to ``depth``.

    A node holds the depth where its branches part and one suffix below it. A new
    suffix goes down by the branching bytes alone, is compared once with the suffix
    it meets, and then joins where they part.
    """
    root: list = [len(suffixes[items[0]]), items[0], {-1: items[0]}]
    same: dict[int, list[int]] = {}
    byte = lambda s, d: s[d] if d < len(s) else -1
    for item in items[1:]:
        s, node = suffixes[item], root
        while isinstance(node, list):
            node = node[2].get(byte(s, node[0]), node[1])
        other = suffixes[node]
        part = depth + _common(s[depth:], other[depth:])
        if part == len(s) == len(other):
            same.setdefault(node, []).append(item)
            continue
        above, node = None, root
        while isinstance(node, list) and node[0] < part:
            above, node = node, node[2][byte(s, node[0])]
        if isinstance(node, list) and node[0] == part:
            node[2][byte(s, part)] = item
            continue
        below = node[1] if isinstance(node, list) else node
        split = [part, below, {byte(suffixes[below], part): node, byte(s, part): item}]
        if above is None:
            root = split
        else:
            above[2][byte(s, above[0])] = split
    stack: list = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [child for _, child in sorted(node[2].items(), reverse=True)]
        else:
            yield node
            yield from same.get(node, ())


def deep_shallow_order(suffixes: list[bytes], depth: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Indices of the suffixes in byte order; all agree in their first ``depth`` bytes.

    Multikey quicksort, eight bytes a step, runs ``shallow`` bytes deep; blind tries finish the rest.
    """
    out: list[int] = []
    stack: list[tuple[list[int], int | None]] = [(list(range(len(suffixes))), depth)]
    while stack:
        items, at = stack.pop()
        if len(items) < 2 or at is None:
            out += items
        elif at >= depth + shallow:
            out += _blind_trie(suffixes, items, at)
        else:
            # Shorter suffixes come first: their end sorts before any byte.
            key = {i: (suffixes[i][at : at + 8], len(suffixes[i]) >= at + 8) for i in items}
            pivot = key[items[len(items) // 2]]
            less, equal, more = [], [], []
            for i in items:
                (less if key[i] < pivot else more if key[i] > pivot else equal).append(i)
            stack += [(more, at), (equal, at + 8 if pivot[1] else None), (less, at)]
    return out


def shared_windows(segments: list[bytes], left: list[int], length: int) -> list[tuple[int, int, int]]:
    """(segment, start, end) of the bytes whose windows also lie in another segment of the same anchor."""
    right = [s[k:] for s, k in zip(segments, left)]
    before = [s[:k][::-1] for s, k in zip(segments, left)]
    order = deep_shallow_order(right, length // 2)
    common = [_common(right[a], right[b]) for a, b in zip(order, order[1:])]
    out = []

    def close(first: int, last: int, depth: int, outer: int) -> None:
        """All of order[first..last] agree on ``depth`` bytes to the right; some other range has those that agree on ``outer``."""
        least = length - depth
        members = sorted((i for i in order[first : last + 1] if left[i] >= least), key=before.__getitem__)
        shared = [_common(before[a], before[b]) for a, b in zip(members, members[1:])]
        for k, i in enumerate(members):
            most = max(shared[k - 1] if k else -1, shared[k] if k < len(shared) else -1)
            most = min(most, length - outer - 1)
            if most >= least:
                out.append((i, left[i] - most, left[i] - least + length))

    stack: list[tuple[int, int]] = []  # depth of a range of suffixes, and its first
    for k, depth in enumerate([*common, 0]):
        first = k
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            close(first, k, inner, max(depth, stack[-1][0] if stack else 0))
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
    return out


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted segments out of their texts."""
    names = ["anchor", "row_key", "start", "left", "alone", "few"]
    for block in blocks(batches, "text"):
        raw, offsets = text_bytes(block.column("text"))
        wanted = block.column("wanted")
        row = np.repeat(np.arange(block.num_rows), np.diff(wanted.offsets.to_numpy()))
        parts = wanted.flatten()
        start = offsets[row] + parts.field("start").to_numpy()
        end = start + parts.field("size").to_numpy()
        cut = pa.array([raw[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
        columns = {"row_key": block.column("row_key").take(pa.array(row))}
        yield pa.RecordBatch.from_arrays([*(columns[n] if n in columns else parts.field(n) for n in names), cut], [*names, "bytes"])


def _compare(length: int):
    """Over rows sorted by anchor: the shared windows of each anchor's segments."""

    def found(rows: list[dict]) -> list[tuple[int, int, int]]:
        hits = shared_windows([r["bytes"] for r in rows], [r["left"] for r in rows], length) if len(rows) > 1 else []
        return [(rows[i]["row_key"], rows[i]["start"] + a, rows[i]["start"] + b) for i, a, b in hits if rows[i]["alone"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if rows and rows[0]["anchor"] != r["anchor"]:
                    out += found(rows)
                    rows = []
                rows.append(r)
            yield _intervals(out)
        yield _intervals(found(rows))

    return run


def _intervals(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row_key", "start", "end"])


def _window_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                raw = np.frombuffer(r["bytes"], np.uint8)
                at = np.arange(len(raw) - length + 1)
                hashes = span_hashes(prefix_hashes(raw), at, at + length).view(np.int64)
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.full(n, r["row_key"])), pa.array(r["start"] + at), pa.array(np.full(n, r["alone"]))],
                    ["window", "row_key", "start", "alone"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered bytes; a run is a longest range of them."""
    for block in blocks(batches, "text"):
        raw, offsets = text_bytes(block.column("text"))
        spans = block.column("spans")
        kept, removed, runs = [], [], []
        edges = spans.offsets.to_numpy() - spans.offsets[0].as_py()  # a slice keeps the offsets of the whole
        flat = spans.flatten()
        low, high = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            text = raw[a:b]
            lo, hi = low[edges[i] : edges[i + 1]], high[edges[i] : edges[i + 1]]
            cover = np.bincount(lo, minlength=len(text) + 1) - np.bincount(hi, minlength=len(text) + 1)
            gone = np.cumsum(cover[: len(text)]) > 0 if len(lo) else np.zeros(len(text), bool)
            change = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            kept.append(text[~gone].tobytes() if len(lo) else text.tobytes())
            removed.append(int(gone.sum()))
            runs.append([{"start": int(x), "end": int(y)} for x, y in zip(change[::2], change[1::2])])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*(block.column(c) for c in block.schema.names if c not in ("text", "spans")), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(runs, kind), pa.array(kept, pa.binary())],
            [*(c for c in block.schema.names if c not in ("text", "spans")), "n_bytes", "n_removed", "removed", "kept"],
        )


@frees_shuffles
def remove_repeated_spans(docs: DataFrame, length: int = 400, most: int = MOST_SEGMENTS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_removed``, ``removed`` (ranges) and ``kept`` (binary).

    ``row`` may be a struct column with further columns to carry along.
    """
    checkpoint_dir(docs.sparkSession)
    carried = [c for c in ("doc_id", "row") if c in docs.columns]
    texts = docs.select(*carried, F.col("text").cast("string").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    segments = texts.select("row_key", "text").mapInArrow(
        _segments(length), "anchor long, segment long, row_key long, start long, size int, left int"
    )
    places = segments.groupBy("anchor", "segment").agg(F.count("*").alias("n"))
    anchors = places.groupBy("anchor").agg(F.sum("n").alias("places"), F.count("*").alias("kinds"), F.min("n").alias("fewest")).where("places > 1")
    # Written first: Spark can then split a passage's rows over many tasks in the join.
    marks = places.join(anchors, "anchor").drop("places").checkpoint()
    repeated = segments.join(marks, ["anchor", "segment"]).checkpoint()

    # Equal segments: one stands for all where others share its anchor.
    mixed = repeated.where("kinds > 1 AND fewest = 1")
    first = mixed.where("n > 1").groupBy("anchor", "segment").agg(F.min("row_key").alias("row_key"))
    many = mixed.where("n > 1").join(first, ["anchor", "segment", "row_key"]).groupBy("anchor", "segment", "row_key", "size", "left", "kinds", "n").agg(F.min("start").alias("start"))
    columns = ["anchor", "row_key", "start", "size", "left", "kinds", "n"]
    stands = mixed.where("n = 1").select(columns).union(many.select(columns))
    wanted = stands.groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "start", "size", "left", (F.col("n") == 1).alias("alone"), (F.col("kinds") <= most).alias("few"))).alias("wanted")
    )
    cut = texts.select("row_key", "text").join(wanted, "row_key").mapInArrow(
        _fetch, "anchor long, row_key long, start long, left int, alone boolean, few boolean, bytes binary"
    ).checkpoint()
    compared = cut.where("few").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "row_key long, start long, end long")
    windows = cut.where("NOT few").mapInArrow(_window_hashes(length), "window long, row_key long, start long, alone boolean")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    by_hash = windows.where("alone").join(again, "window").select("row_key", "start", (F.col("start") + length).alias("end"))

    whole = repeated.where("n > 1").select("row_key", "start", (F.col("start") + F.col("size")).alias("end"))
    spans = whole.union(compared).union(by_hash).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    covered = texts.join(spans, "row_key", "left").select(*carried, "text", F.coalesce("spans", none).alias("spans"))
    kinds = ", ".join(f"{c} {covered.schema[c].dataType.simpleString()}" for c in carried)
    return covered.mapInArrow(
        _cut, f"{kinds}, n_bytes long, n_removed long, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs, a digest of what stays, and that text.

    A cut may fall inside a character; its rest shows as a replacement character in ``text``, not in the digest.
    """
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
