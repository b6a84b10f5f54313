"""The conversation trie against a plain walk over all prefixes, on made-up conversations."""

import hashlib
import random

import numpy as np

from ledgerline.llm.conversation_trie import _rank_block, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, place int, part string"


def expected(turns, silent=()):
    """Rows (conv_id, depth, parent, members, children, leaves, saved, digest, nodes)."""
    talks = {c: [] for c in silent}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    members = {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members.setdefault(tuple(talks[c][:d]), []).append(c)
    sums, out = {}, []
    for p in sorted(members, key=len, reverse=True):
        below = [sums[q] for q in members if len(q) == len(p) + 1 and q[: len(p)] == p]
        own = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
        sums[p] = (1 + sum(s[0] for s in below), max(1, sum(s[1] for s in below)), own + sum(s[2] for s in below))
        ends = ",".join(str(c) for c in members[p] if len(talks[c]) == len(p))
        out.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(below), sums[p][1], sums[p][2],
                    hashlib.sha256(ends.encode()).hexdigest(), sums[p][0]))
    return sorted(out, key=lambda r: r[:2])


def result(spark, turns, silent=(), parts=3):
    rows = spark.createDataFrame([(*t, 1, "x") for t in turns], TURNS).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    return sorted((tuple(r) for r in conversation_trie(rows, ids).collect()), key=lambda r: r[:2])


def test_trie_matches_a_plain_walk(spark):
    rng = random.Random(5)
    turns = []
    for c in range(160):
        for t in range(rng.randrange(1, 7)):
            turns.append((c * 7 % 160 + 1000 * (c % 3), t, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no", "é" * 9])))
    turns += [(5000, t, "user", "again") for t in range(120)]  # one conversation much longer than the others
    turns += [(c, 0, "user", "yes") for c in range(6000, 6090)]  # many that end at one node
    turns += [(7000, None, None, None), (7000, 0, "user", "yes"), (7000, 0, "user", "yes"), (7000, 0, "assistant", ""), (None, 1, "user", "lost")]
    assert result(spark, turns, (3, 8000, 8001)) == expected(turns, (3, 8000, 8001))


def test_few_or_no_conversations(spark):
    assert result(spark, []) == []
    assert result(spark, [], (4, 9)) == expected([], (4, 9))
    assert result(spark, [(2, 0, "user", "hello")]) == expected([(2, 0, "user", "hello")])


def test_block_ranks_up_to_where_the_tour_leaves():
    ids = np.array([4, 5, 9])
    # 4 enters 5, whose tour goes on to 7 outside; 9 comes back to 5's exit.
    after = np.array([10, -1, 14, 9, 19, 11])
    weights = np.array([[1], [0], [1], [0], [1], [0]])
    out, total = _rank_block(ids, after, weights)
    assert out.tolist() == [14, -1, 14, -1, -1, -1]
    assert total.ravel().tolist() == [2, 0, 1, 0, 1, 0]
