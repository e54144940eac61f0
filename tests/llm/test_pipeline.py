"""The stages of the corpus pipeline on small rows made up for the test: shared ids, nulls, empty and extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, kept string"
WORDS = {"en": "the of and that with for this from have not water paper green little house".split(),
         "de": "der die und das nicht ein mit auch werden wasser papier klein baum haus tag".split()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark passages, as the stages read them."""
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


PASSAGE = "Which river runs through seven old towns before it meets the northern sea? The answer is the long silver Arrun."


def _text(seed: int, lang: str = "en", size: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "n", "."]) for _ in range(size))


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", 1, "w", "k") for i, text, lang in rows], SCHEMA).repartition(3)


def _run(spark, stage, rows, folder):
    docs = _frame(spark, rows)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.where("false"), folder).count() == 0
    return sorted(((r["doc_id"], r["text"], r["lang"]) for r in found.collect()), key=str)


def test_languages_are_told_where_missing(spark, folder):
    rows = [(i, _text(i, lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    odd = [(1, _text(900, "de"), None), (None, _text(901), None), (70, None, "en"), (71, "", None), (72, "12 ?", "de")]
    found = _run(spark, "language", rows + odd, folder)
    assert found == sorted(rows + [(1, odd[0][1], "de"), (None, odd[1][1], "en")], key=str)


def test_only_good_texts_stay(spark, folder):
    rows = [(i, _text(i), "en") for i in range(40)] + [(1, _text(77), None), (None, _text(78), "en")]
    assert _run(spark, "quality", rows + [(50, None, "en"), (51, "", "en"), (52, "same " * 200, "en")], folder) == sorted(rows, key=str)


def test_no_text_is_lost_where_documents_share_an_id(spark, folder):
    a, b, c, d, e = (_text(i) for i in range(5))
    rows = [(1, a, "x"), (2, b, "x"), (2, a, "x"), (3, c, "x"), (3, d, "x"), (4, d + " more", "x"), (None, e, "x"), (None, b, "x"),
            (5, None, "x"), (5, "", "x"), (6, e, "x"), (6, e, "x")]
    found = [text for _, text, _ in _run(spark, "near_duplicates", rows, folder)]
    assert sorted(found, key=str) == sorted([a, b, c, d + " more", e, None, ""], key=str)
    alone = [(1, a, "x"), (2, a, "x"), (7, b, "x")]
    assert _run(spark, "near_duplicates", alone, folder) == [(1, a, "x"), (7, b, "x")]


def test_documents_with_benchmark_passages_go(spark, folder):
    rows = [(i, _text(i), "en") for i in range(10)] + [(3, _text(33), "en"), (None, None, "en"), (12, "", None)]
    assert _run(spark, "decontamination", rows + [(3, f"{_text(5)} {PASSAGE} {_text(6)}", "en")], folder) == sorted(rows, key=str)


def test_packing_takes_every_row(spark, folder):
    rows = [(1, _text(1), "en"), (1, _text(2), "en"), (2, None, "en"), (None, "", None)]
    found = corpus_pipeline.packed(spark, _frame(spark, rows), folder).collect()
    assert sum(r["start"] == 0 for r in found) == len(rows)
