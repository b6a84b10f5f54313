"""Corpus operators against plain-Python versions, over small made-up texts."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import chat_format, fingerprints, language_id, mixing, ngram_join, packing, quality_rules, repeated_spans, token_counts, toxicity

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "x"), (904, "two words"), (905, "é ü <|im_end|> #"), (905, "é ü <|im_end|> #"), (906, "long " * 5000)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", "extra") for i, t in rows], "doc_id long, text string, lang string, source string, node string")


def near_copies(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randrange(3, 120))] for _ in range(12)]
    rows = []
    for i in range(120):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    return rows


def components(rows, size, percent):
    sets = collections.defaultdict(list)
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i].append(set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} - {()})
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])
                if linked and label[a] < label[b]:
                    label[b], changed = label[a], True
                elif linked and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {(i, len(s), label[i]) for i in sets for s in sets[i]}


@pytest.mark.parametrize("pivots, block", [((1, 64), 256), ((1,), 2)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, pivots, block):
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    monkeypatch.setattr(ngram_join, "PARITY_BLOCK", 4 * block)
    monkeypatch.setattr(ngram_join, "SET_BLOCK", block)
    rows = near_copies(1) + ODD
    got = {tuple(r) for r in ngram_join.near_duplicates(frame(spark, rows), size=3, percent=80).collect()}
    assert got == components(rows, 3, 80)


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("most", [50_000, 2])
def test_repeated_spans_match_window_counts(spark, most):
    rng, length = random.Random(2), 20
    passages = ["".join(rng.choice("abc") for _ in range(rng.randrange(5, 70))) for _ in range(6)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abc") for _ in range(15)) for _ in range(rng.randrange(9)))) for i in range(50)] + ODD
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[s : s + length] for _, t in texts for s in range(len(t) - length + 1))
    want = []
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen[text[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        want.append((i, sum(gone), bytes(b for b, g in zip(text, gone) if not g)))
    got = [(r.doc_id, r.n_removed, bytes(r.kept)) for r in repeated_spans.remove_repeated_spans(frame(spark, rows), length, most).collect()]
    assert sorted(got) == sorted(want)


def test_deep_shallow_order_sorts():
    rng = random.Random(3)
    for shallow in (0, 8, 32):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(200)]
        assert [texts[i] for i in repeated_spans.deep_shallow_order(texts, 0, shallow)] == sorted(texts)


def test_packing_keeps_every_token_in_place(spark):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = near_copies(4) + [r for r in ODD if r != ODD[5]]
    pieces = packing.pack_documents(frame(spark, rows), packing.default_tokenizer()).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in parts for x in p.ids] == want
        assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in parts)
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total <= 4096 and total & (total - 1) == 0


def test_documents_stay_whole_and_steps_are_equal(spark):
    rng = random.Random(8)
    rows = [(i, "the " * int(2 ** rng.uniform(2, 11.9))) for i in range(3000)] + [(9000, "the " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, "doc_id")
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), step_tokens=1 << 16).toPandas()
    parts = pieces.groupby("doc_id").size()
    assert (parts.drop(9000) == 1).mean() > 0.95 and parts[9000] >= 3
    sequences = pieces.groupby(["sequence_id", "tier", "step_group"]).length.sum().reset_index()
    assert (sequences.length == sequences.tier).all()
    # The longest document of a sequence needs its tier; shorter ones fill the gap.
    whole = pieces[(pieces.length == pieces.doc_tokens) & (pieces.tier > 256)].groupby("sequence_id").agg({"length": ["max", "size"], "tier": "max"})
    assert (whole["length"]["max"] > whole["tier"]["max"] / 2).mean() > 0.95 and whole["length"]["size"].mean() > 1.5
    for tier, of_tier in sequences.groupby("tier"):
        sizes = of_tier.groupby("step_group").size()
        assert sizes.max() - sizes.min() <= 1 and sizes.max() * tier <= 1 << 16
    across = pieces.assign(task=pieces.sequence_id // 2**32).groupby("step_group").task.nunique()
    assert across.max() > 1


def test_mixing_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 60), "en", rng.choice(["a", "a", "a", "b", None]), "x") for i in range(3000)] + [(5000, None, "en", "a", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string")
    got = mixing.mix_sources(df, block_rows=300).collect()
    assert len(got) == len(rows)
    taken = collections.Counter()
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.target] += r.size * r.copies
    assert all(abs(words - target) < 0.02 * target for target, words in taken.items())
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(7), block_rows=300).collect())
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_few_documents_of_very_different_length_come_near_their_target(spark):
    rng = random.Random(9)
    rows = [(i, "w " * int(10 ** rng.uniform(0, 4)), "en", "abc"[i % 3], "x") for i in range(150)]
    taken = collections.Counter()
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string")).collect():
        taken[r.target] += r.size * r.copies
    assert len(taken) == 3 and all(abs(words - target) < 0.01 * target for target, words in taken.items())


def test_repeated_passages_go_and_clean_texts_stay(spark):
    # Made-up passages of 400 bytes and more, planted in texts of their own words.
    rng = random.Random(11)
    passages = [" ".join(f"p{rng.randrange(10**6)}" for _ in range(n)) for n in (55, 80, 300)]
    rows = [(i, f"start{i} " * 3 + passages[i % 3] + f" end{i}" * 3) for i in range(30)] + [(i, " ".join(f"c{rng.randrange(10**9)}" for _ in range(300))) for i in range(100, 120)]
    assert min(map(len, passages)) >= 400
    for r in repeated_spans.remove_repeated_spans(frame(spark, rows)).collect():
        text = dict(rows)[r.doc_id]
        if r.doc_id >= 100:
            assert r.n_removed == 0 and bytes(r.kept) == text.encode()
        else:
            # Neighbouring characters that documents happen to share may go too.
            assert passages[r.doc_id % 3] not in bytes(r.kept).decode() and 0 <= r.n_removed - len(passages[r.doc_id % 3]) <= 8
            assert bytes(r.kept).decode().startswith(f"start{r.doc_id}") and bytes(r.kept).decode().endswith(f"end{r.doc_id}")


def test_languages_without_labels(spark):
    df = frame(spark, ODD)
    got = language_id.identify(df, language_id.train(df.where("lang IS NULL"))).collect()
    assert {r.lang_pred for r in got} == {"und"}
    assert {r.doc_id for r in got if r.rejected} == {900, 901, 902}


def test_targets_stop_at_a_multiple_of_the_source():
    assert mixing.share_targets({"a": 100, "b": 10, None: 100}) == {"a": 45.0, "b": 30.0, None: 135.0}
    assert mixing.share_targets({}) == {}


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    made = {"aa": "bado kelu mipo".split(), "bb": "strunt greft wolks".split()}
    rows = [(i, " ".join(rng.choice(made[k]) for _ in range(30)), k) for i in range(100) for k in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id < 60"))
    got = language_id.identify(df, model).where("doc_id >= 60").collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in got)
    odd = {r.text: r for r in language_id.identify(frame(spark, ODD), model).collect()}
    assert odd[None].lang_pred == odd[""].lang_pred == "und" and odd[None].rejected


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(400):
        said = [" ".join(rng.choice(words) for _ in range(8)) for _ in range(5)]
        if i % 4 == 0:
            said[rng.randrange(5)] += " zork"  # made up: stands for an insult
        rows.append((i, ". ".join(said), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 300"))
    for r in toxicity.score_toxicity(df, model).where("doc_id >= 300").collect():
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
        assert all("zork" in s.text for s in r.blamed)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(frame(spark, ODD), model).collect())


def test_forms_of_an_insult_share_a_weight(spark):
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in ("lor", "mé", "tan") for b in ("ipsu", "dolo") for c in ("m", "ren", "sit")]
    endings = [f"{a}{b}" for a in "aeiouäé" for b in ("", "n", "r", "st", "ment", "keit", "ción")]
    rows = []
    for i in range(400):
        said = [" ".join(rng.choice(words) for _ in range(8)) for _ in range(5)]
        if i % 4 == 0:
            said[rng.randrange(5)] += f" zörkel{endings[i // 4 % len(endings)]}"  # made up: stands for an inflected insult
        rows.append((i, ". ".join(said), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 160"))  # the later texts hold nine forms that these don't
    for r in toxicity.score_toxicity(df, model).where("doc_id >= 160").collect():
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
        assert all("zörkel" in s.text for s in r.blamed)


def test_quality_counts_and_base_rule(spark):
    rows = near_copies(8) + ODD + [(950, "a b c\na b c\nd a b c\n\n a"), (951, "g " * 80)]
    labels = spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id long, quality int")
    got = quality_rules.apply_quality_rules(frame(spark, rows), labels).collect()
    texts = collections.defaultdict(list, {i: t or "" for i, t in rows})
    for r in got:
        text = texts[r.doc_id]
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r.base_failed and r.kept)
    assert len(got) == len(rows)


@pytest.mark.parametrize("labelled", [202, 203])
def test_quality_rules_work_from_203_good_texts(spark, labelled):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(203)]
    rows += [(900, " ".join(f"#{rng.randrange(100)}" for _ in range(60)))]  # made up: junk full of symbols
    labels = spark.createDataFrame([(i, 1) for i in range(labelled)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(frame(spark, rows), labels).collect()}
    assert kept.pop(900) == (labelled < 203)
    assert all(kept.values())


def test_chats_of_all_layouts_read_back(spark):
    # Made up: texts that hold the format's own control strings.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant <\\|"), ("assistant", "a<"), ("assistant", "")]
    formatted, mask = chat_format.write_chat(turns)
    assert chat_format.read_chat(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in mask] == ["a<", ""]
    records = ['{"prompt": "q", "response": "a"}', '{"instruction": "q", "input": "", "output": "a"}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"other": 1}', None]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    got = [r.formatted for r in chat_format.format_chats(df).orderBy("conv_id").collect()]
    assert got[0] == got[1] == got[2] and chat_format.read_chat(got[0]) == [("user", "q"), ("assistant", "a")]
    assert got[3] is None and got[4] is None


def test_prefix_hashes_find_common_extensions():
    one, two = fingerprints.PrefixHashes("abcdefgh"), fingerprints.PrefixHashes("xxabcdeZ")
    assert one.common_extension(0, two, 2) == 5 and one.equal(1, two, 3, 4) and not one.equal(1, two, 3, 5)


def test_common_extensions_match_a_plain_comparison():
    rng = random.Random(13)
    for _ in range(200):
        one, two = ("".join(rng.choice("aé") for _ in range(rng.randrange(30))) for _ in range(2))
        a, b = rng.randrange(len(one.encode()) + 1), rng.randrange(len(two.encode()) + 1)
        rest = os.path.commonprefix([one.encode()[a:], two.encode()[b:]])
        assert fingerprints.PrefixHashes(one).common_extension(a, fingerprints.PrefixHashes(two), b) == len(rest)


def test_texts_that_collide_modulo_powers_of_two_are_told_apart():
    # Thue-Morse strings: each is the other with its letters exchanged.
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    two = one.translate(str.maketrans("ab", "ba"))
    pairs = pa.array([one, one, one, None]), pa.array([two, one + "x", one[:77] + "!", "x"])
    assert fingerprints.common_starts(*pairs).tolist() == [0, 4096, 77, 0]
    assert not fingerprints.PrefixHashes(one).equal(0, fingerprints.PrefixHashes(two), 0, 2048)


def test_fingerprints_tell_copies_from_others(spark):
    got = {r.doc_id: r.mark for r in fingerprints.add_fingerprints(frame(spark, near_copies(9) + ODD), "text", "mark").collect()}
    assert got[900] == got[901] == "" and fingerprints.likeness(got[900], got[903]) == 0
    text = " ".join(f"word{i}" for i in range(500))
    pair = frame(spark, [(1, text), (2, text[: len(text) // 2]), (3, text)])
    a, b, c = (r.mark for r in fingerprints.add_fingerprints(pair, "text", "mark").orderBy("doc_id").collect())
    assert a == c and 0.45 < fingerprints.likeness(a, b) < 0.9


def test_trie_counts_match_each_word_alone(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "b": -2.5, "ab": -2.0, "▁ab": -4.5, "c": -3.0}
    words = ["▁ab", "▁abab", "▁c", "▁abc", "▁xé", "▁"]
    assert token_counts.count_tokens(words, pieces) == [token_counts.count_tokens([w], pieces)[0] for w in words]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r.n_words for r in token_counts.count_document_tokens(frame(spark, ODD), model).collect()}
    assert got == {i: len(WORD.findall(t or "")) for i, t in ODD}


def test_digest_of_read_back_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", None), (1, 1, "assistant", "ok")], "conv_id long, turn long, role string, text string")
    r = chat_format.read_back(chat_format.format_chats(chat_format.records_from_turns(rows))).first()
    assert (r.n_turns, r.turns_sha256) == (2, hashlib.sha256(b"user\n\nassistant\nok\n").hexdigest())
