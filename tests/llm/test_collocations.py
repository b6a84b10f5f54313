"""Collocations against a plain count of all phrases, over small made-up texts."""

import collections
import random
import re

from ledgerline.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f array<int>"


def expected(rows, least, most=2000):
    counts = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            longer = [
                n for q, n in frequent.items()
                if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) and 100 * n >= 80 * a
            ]
            if not longer:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "é", "ÉTÉ", "a-b", "x", "new york", "new\tyork  city", "<|x|>", "w w", "ß"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", " ; "]) for _ in range(rng.randrange(60)))
        rows.append((i, text + " all rights are reserved by us" * (i % 5 == 0), rng.choice(["en", "en", None, "fr"]), "p", [1]))
    return rows + rows[:10] + [(200, None, "en", "p", [1]), (201, "", None, None, None), (None, "a b c " * 3000, "de", "", [])]


def test_collocations_match_a_plain_count(spark):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, most in ((2, 2000), (12, 7)):
        got = collocations(docs.repartition(5), least, most)
        assert sorted(tuple(r)[:8] for r in got.collect()) == expected(rows, least, most)


def test_words_named_like_languages_count_in_their_own_language(spark):
    # Made-up texts: each language has the other one's name as a word.
    rows = [(i, text, lang, "", []) for i in range(6) for text, lang in (("en a b en", "fr"), ("fr a b fr, fr", "en"))]
    got = collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), 2)
    assert sorted(tuple(r)[:8] for r in got.collect()) == expected(rows, 2)


def test_fixed_wording_is_one_passage(spark):
    rows = [(i, f"n{i} this page was written by nobody at all m{i}", "en", "", []) for i in range(40)]
    found = {r.phrase: r.passage_words for r in collocations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["this page was written"] == found["by nobody at all"] == 8


def test_no_rows_and_no_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b", "en", "", [])], SCHEMA)).count() == 0
