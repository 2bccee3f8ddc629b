"""The stages of the corpus pipeline on small rows made up for the tests, with missing and repeated ids."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)


def _kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_near_duplicates_keep_one_of_each_group(spark):
    rows = [(1, _text(1)), (2, _text(1)), (3, _text(3)), (None, _text(4)), (5, None), (6, "")]
    docs = _table(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert _kept(kept) == sorted([rows[0], rows[2], rows[3], rows[4]], key=repr)


def test_near_duplicates_keep_one_row_where_ids_are_missing_or_repeated(spark):
    a, b, c, d = (_text(seed) for seed in (11, 12, 13, 14))
    rows = [(7, a), (7, a), (None, a), (None, b), (None, b), (3, c), (7, c), (None, c), (9, d)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _table(spark, rows), "")
    assert _kept(kept) == sorted([(7, a), (None, b), (3, c), (9, d)], key=repr)
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert _kept(cut) == _kept(kept)


def test_contaminated_rows_go_and_clean_ones_stay(spark, tmp_path):
    passage = _text(9, 20)
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    dirty = f"{_text(2)} {passage}"
    rows = [(1, _text(1)), (2, dirty), (2, _text(3)), (None, dirty), (None, _text(4)), (5, None), (6, "")]
    kept = corpus_pipeline.drop_contaminated(spark, _table(spark, rows), str(tmp_path))
    assert _kept(kept) == sorted((r for r in rows if r[1] != dirty), key=repr)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages])
def test_no_documents(spark, stage):
    assert stage(spark, _table(spark, []), "").count() == 0


def test_repeated_passages_stay_in_the_first_document(spark):
    shared = _text(7, 50)
    rows = [(1, f"{_text(1)} | {shared} | é"), (2, f"{_text(2)} / {shared} / ü"), (None, _text(3)), (4, None)]
    kept = corpus_pipeline.cut_repeated_passages(spark, _table(spark, rows), "")
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[1] == rows[0][1] and texts[None] == rows[2][1]
    assert shared not in texts[2] and texts[2].startswith(_text(2)) and texts[2].endswith("/ ü")
    assert all(r["n_chars"] == len(r["text"] or "") for r in kept.collect())
