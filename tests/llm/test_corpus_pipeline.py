"""Every pipeline stage on empty tables and on odd, made-up rows with columns whose names the stages use themselves."""

import collections

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, has_letter int, row_key map<string,int>, copies array<int>, row string, node double"
TEXT = " ".join(f"word{i}" for i in range(60))


def documents(spark):
    texts = [(1, TEXT), (2, TEXT), (3, TEXT + " more"), (None, TEXT), (4, None), (5, ""), (6, "!!! 123"), (7, "own " + " ".join(f"other{i}" for i in range(80))),
             (7, "own " + " ".join(f"other{i}" for i in range(80))), (None, "text without an id"), (8, " ".join(f"long{i}" for i in range(9_000)))]
    return spark.createDataFrame([(i, t, "en", None if i == 8 else "s", len(t or ""), "s", 7, {"k": i or 0}, [1], "r", 0.5) for i, t in texts], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_odd_rows(spark, name, stage):
    docs = documents(spark)
    out = stage(spark, docs, "")
    rows = out.collect()
    assert stage(spark, docs.limit(0), "").count() == 0
    if name == "packing":
        assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
        return
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert all((r.score, r.has_letter, r.copies, r.row, r.node) == ("s", 7, [1], "r", 0.5) and r.row_key == {"k": r.doc_id or 0} for r in rows)
    ids = collections.Counter(r.doc_id for r in rows)
    if name == "language ID":
        assert not {4, 5, 6} & set(ids) and ids[1] == 1
    elif name == "n-gram Jaccard join":
        assert ids == {1: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, None: 1}
    elif name == "suffix-array dedup":
        assert {4, 5, 6, 8} <= set(ids) and not {1, 2, 7} & set(ids)
