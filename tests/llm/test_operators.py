"""Every text operator against a direct computation on small, made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import io
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm import (decontamination, language, language_model, licenses, packing, quality,
                         separators, token_files, warc)
from barflow.llm.files import writing
from barflow.llm.tokens import TextEncoder, default_tokenizer
from barflow.session import work_dir

SCHEMA = "doc_id long, text string, lang string, score string, leaks string, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = {"en": "the of and that with for this from have not house water paper green little".split(),
         "de": "der die und das nicht ein mit auch werden grün wasser häuser papier klein über".split()}


def _text(rng: random.Random, lang: str, size: int) -> str:
    return " ".join(rng.choice(NAMES[lang]) + rng.choice(["", "", "s", ".", "er"]) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = [(i, _text(rng, lang, rng.randrange(60, 200)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    changed = out[3][1].split()
    changed[20] = "other"
    out += [(100, out[2][1], "en"), (101, " ".join(changed), "de"), (102, None, None), (103, "", "en"),
            (104, " \n\t ", None), (105, "12 34 ?", None), (106, "One two", None), (107, "one TWO", None),
            (None, "no id here", None), (108, "w" * 70_000 + " end", None), (109, "a b c " * 4000, None),
            (110, "Été \x85 ß, don't <|endoftext|>\nthe MIT License; Apache  License", None)]
    return out + [out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)


def test_encoder_equals_the_tokenizer_on_whole_texts(rows):
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), TextEncoder(default_tokenizer())
    for _, text, _ in rows:
        assert list(np.frombuffer(encoder.encode((text or "").encode()), "<u4")) == tokenizer.encode(
            text or "", add_special_tokens=False).ids


def test_packing_holds_every_token_once_without_padding(docs, nothing, ids):
    pieces = packing.pack_documents(docs, default_tokenizer()).collect()
    windows: dict[int, list] = {}
    for piece in pieces:
        windows.setdefault(piece["sequence_id"], []).append(piece)
    for own in windows.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == list(np.cumsum([0] + [p["length"] for p in own])[:-1])
        size = sum(p["length"] for p in own)
        assert size <= 2048 and size & (size - 1) == 0
    assert sum(p["length"] for p in pieces) == sum(n * (len(i) + 1) for (_, i), n in ids.items())
    whole = {key[0]: [*key[1], 1] for key in ids if key[0] is not None}
    for p in pieces:
        if p["doc_id"] is not None:
            assert list(np.frombuffer(p["ids"], "<u4")) == whole[p["doc_id"]][p["start"]:p["start"] + p["length"]]
    assert packing.pack_documents(nothing, default_tokenizer()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_patched_blocks_give_any_range_back(size):
    ids = np.random.default_rng(size).integers(0, 60, size).astype(np.uint32)
    ids[::17] = 4_294_967_295
    packed = token_files.pack_ids(ids)
    for start, stop in ((0, size), (size // 3, size // 2), (size, size + 5)):
        assert (token_files.unpack_ids(packed, start, stop) == ids[start:stop]).all()


def test_token_files_round_trip_in_order(spark, docs, nothing, ids):
    folder = work_dir(spark, "test-ids")
    files = token_files.write_token_files(docs, default_tokenizer(), folder).checkpoint()
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in found] == sorted(r["doc_id"] or -1 for r in found)
    assert Counter((r["doc_id"], zlib.crc32(r["ids"])) for r in found) == Counter(
        {(i, _crc([*own, 2])): n for (i, own), n in ids.items()})
    assert token_files.read_token_files(token_files.write_token_files(
        nothing, default_tokenizer(), folder).checkpoint()).count() == 0


def test_documents_of_many_blocks_stay_in_their_tasks(spark):
    folder = work_dir(spark, "many_blocks")
    with writing(folder, "ids.bin") as out:
        out.write(np.array([1, 9] * 3000, "<u2").tobytes())
    spark.createDataFrame([(f"{folder}/ids.bin",)], "path string").write.parquet(f"{folder}/files")
    found = separators.document_lengths(spark.read.parquet(f"{folder}/files"), end_id=9, block_ids=20)
    assert len(found.collect()) == 3000
    # Only the blocks' edges, the right side, may be collected for the join.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan.split("Initial Plan")[0]


def test_separators_are_stitched_across_blocks(spark):
    folder = work_dir(spark, "test-flat")
    files = {"a": [5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], "b": [9], "c": [], "d": [1, 2, 3, 4, 5, 6, 7]}
    for name, own in files.items():
        with writing(folder, name) as out:
            out.write(np.array(own, "<u2").tobytes())
    listed = spark.createDataFrame([(f"{folder}/{name}",) for name in [*files, "a"]], "path string")
    found = separators.document_lengths(listed, end_id=9, block_ids=3).collect()
    assert sorted((r["path"][-1], r["document"], r["start"], r["n_tokens"], r["closed"]) for r in found) == [
        ("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 7, True), ("a", 3, 11, 1, False),
        ("b", 0, 0, 0, True), ("d", 0, 0, 7, False)]


def test_archives_round_trip_and_store_equal_pages_once(spark):
    page = "<p>" + "é made-up page " * 20 + "</p>"
    pages = [(3, "http://a/1", page), (1, "http://a/2", page), (7, None, page), (2, "http://b\r\nX: y", "short"),
             (4, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "test-warc")
    files = warc.write_archives(warc.with_revisits(table), folder).checkpoint()
    chunks = warc.read_archives(files, chunk_bytes=64).collect()
    last = {r["page_id"]: r for r in chunks if r["is_last"]}
    assert len({r["record_id"] for r in chunks}) == len(pages)
    for number, _, html in pages:
        data, row = (html or "").encode(), last[number]
        assert (row["payload_length"], row["digest_so_far"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert row["refers_to"] == (1 if number in (3, 7) else None)
        own = sorted((r["chunk_no"], bytes(r["chunk"])) for r in chunks if r["page_id"] == number)
        assert all(len(chunk) <= 64 for _, chunk in own)
        assert b"".join(chunk for _, chunk in own) == (b"" if number in (3, 7) else data)


@pytest.mark.parametrize("refers_to", [None, 3])
def test_records_have_what_the_format_requires(refers_to):
    records = [warc._record(None, "http://a/ b", b"x", "ab", refers_to, "http://b", "2025-01-01T00:00:00Z") for _ in range(2)]
    heads = [dict(line.split(": ", 1) for line in record.decode().split("\r\n\r\n")[0].split("\r\n")[1:]) for record in records]
    for head, record in zip(heads, records):
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", head["WARC-Record-ID"]) and head["WARC-Date"] == "2025-01-01T00:00:00Z"
        assert int(head["Content-Length"]) == len(record.split(b"\r\n\r\n", 1)[1]) - 4
    assert heads[0]["WARC-Record-ID"] != heads[1]["WARC-Record-ID"]


def test_a_passage_of_one_sentence_must_be_there_by_four_fifths(spark, docs):
    rng = random.Random(12)
    words = [f"q{rng.randrange(9999)}" for _ in range(40)]
    passage = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    cut = lambda share: "one two three " + " ".join(w if i % 10 < share else "other" for i, w in enumerate(words)) + " four five"
    texts = spark.createDataFrame([(900 + share, cut(share)) for share in (7, 8, 10)], "doc_id long, text string")
    found = decontamination.with_leaks(docs.select("doc_id", "text").unionByName(texts), passage).where("size(leaks) > 0").collect()
    assert {r["doc_id"]: r["leaks"][0]["first_word"] for r in found} == {908: 3, 910: 3}


def test_a_cut_archive_is_an_error():
    record = warc._record(1, None, b"x" * 5000, "", None, None, "2025-01-01T00:00:00Z")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    with pytest.raises(ValueError):
        list(warc.archive_chunks(io.BytesIO(packer.compress(record[:3000]) + packer.flush())))


def test_quality_counts_and_decisions(spark, docs, nothing, rows):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(3, 0, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    ratios = quality.gram_ratios(docs, labels)
    found = quality.rate_quality(docs, ratios).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row["text"] or ""
        words = WORD.findall(text)
        threes = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])
        assert row["kept"] or failed or row["trust"] < quality.LOWEST_RATIO
    assert quality.rate_quality(nothing, ratios).count() == 0
    assert set(quality.gram_ratios(docs, labels.limit(0))) == {0.0}


def test_many_good_texts_do_not_hide_a_few_bad_ones(spark):
    rng = random.Random(6)
    good = [(n, " ".join(f"good{rng.randrange(3000)}" for _ in range(100))) for n in range(2400)]
    bad = [(5000 + n, " ".join(f"bad{i}" for i in range(100))) for n in range(5)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string").repartition(4).checkpoint()
    labels = spark.createDataFrame([(n, 1, 0) for n, _ in good], "doc_id long, quality int, toxic int")
    found = quality.rate_quality(texts, quality.gram_ratios(texts, labels)).where("kept").select("doc_id").collect()
    assert {r["doc_id"] for r in found} == {n for n, _ in good}


def test_reworded_benchmark_passages_are_found(spark, docs, nothing, rows):
    rng = random.Random(9)
    rare = [f"{a}{b}" for a in ("mor", "tal", "ven", "sic", "dup") for b in ("ando", "isk", "olut", "erep", "ummi")]
    items = [(n, " ".join(rng.choice(rare) for _ in range(25)) + ". " + " ".join(rng.choice(rare) for _ in range(5)))
             for n in range(6)]
    benchmark = spark.createDataFrame([*items, items[0], (8, ""), (9, None), (None, "x")], "item_id long, text string")
    leaked = []
    for number, text in items:
        words = text.split()
        words[7] = words[15] = "reworded"
        leaked.append((1000 + number, f"{rows[number][1]} {' '.join(words)} {rows[number + 6][1]}"))
    more = spark.createDataFrame(leaked, "doc_id long, text string")
    found = decontamination.with_leaks(docs.select("doc_id", "text").unionByName(more), benchmark).collect()
    assert {(r["doc_id"], leak["item_id"]) for r in found for leak in r["leaks"]} == {(1000 + n, n) for n in range(6)}
    assert decontamination.with_leaks(nothing, benchmark).count() == 0
    assert decontamination.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_copies_are_found_among_many_and_long_passages(spark, docs):
    rng = random.Random(2)
    made_up = lambda size: " ".join(f"w{rng.randrange(4000)}" for _ in range(size))
    items = [(n, made_up(40)) for n in range(1200)] + [(n, made_up(n - 1900)) for n in range(2050, 2300, 50)]
    copied = [*items[::100], *items[1200:]]
    copies = spark.createDataFrame([(5000 + n, f"{made_up(90)} {text} {made_up(70)}") for n, text in copied],
                                   "doc_id long, text string")
    found = decontamination.with_leaks(docs.select("doc_id", "text").unionByName(copies),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], leak["item_id"], leak["overlap"]) for r in found for leak in r["leaks"]} == {
        (5000 + n, n, 1.0) for n, _ in copied}


def test_languages_of_held_out_texts(docs, nothing, rows):
    aside = language.held_out("doc_id", 4, 2)
    found = language.identify_languages(docs, docs.where(~aside)).withColumn("aside", aside).collect()
    tested = [r for r in found if r["aside"] and r["lang"] and r["text"]]
    assert len(tested) > 10 and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in tested)
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {102, 103, 104, 105}
    unlabelled = language.identify_languages(docs, nothing).collect()
    assert {r["lang_pred"] for r in unlabelled} == {None, "und"} and len(unlabelled) == len(rows)


def test_text_scores(docs, nothing, rows, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 50)
    aside = language.held_out("doc_id", 10, 0)
    texts = {(i, tuple(WORD.findall(_lower(t))) + (None,)) for i, t, _ in rows}
    tried = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t, _ in rows if not tried(i) for w in [*WORD.findall(_lower(t)), None])
    total, kinds = sum(counts.values()), len(counts)
    want = {(i, len(own), sum(counts[w] > 0 for w in own), round(sum(
        np.log10((counts[w] + .1) / (total + .1 * (kinds + 1))) for w in own), 4)) for i, own in texts}
    found = language_model.score_texts(docs, ~aside).collect()
    assert {r["train_tokens"] for r in found} == {total} and len(found) == len(rows)
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found} == want
    assert sum(r["score"] for r in found if tried(r["doc_id"])) > sum(r["base_score"] for r in found if tried(r["doc_id"]))
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_the_models_predictions_add_up_to_one():
    mass = np.random.default_rng(1).integers(0, 90, language_model.UNITS).astype(float)
    model = language_model.first_model(mass)
    sums = language_model.normalisers(model)
    logits = model.out @ (model.near[3] + model.far[8]) + model.bias
    assert np.exp(logits - sums[3, 8]).sum() == pytest.approx(1, abs=1e-4)


def test_licences(docs, nothing, rows):
    extra = [(900, licenses.NOTICES[0][1].replace(" to deal", " and to deal"), "mit"), (901, "released under CC BY-NC 4.0!", "cc-by-nc"),
             (902, "hereby free of charge", ""), (903, "General Public License MIT license", "gpl,mit"),
             # The key phrase alone is enough, however often the corpus has its words.
             *[(910 + n, f"{key} or so it says", ",".join(sorted({label} | {licenses.NAMES[name] for name in licenses.NAMES if name in key})))
               for n, (label, _, key) in enumerate(licenses.NOTICES)]]
    table = docs.select("doc_id", "text").unionByName(
        docs.sparkSession.createDataFrame([row[:2] for row in extra], "doc_id long, text string"))
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table, licenses.word_frequencies(table)).collect()}
    for number, text, *_ in [*rows, *extra]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        at = [i for phrase in licenses.NAMES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        row = found[number]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(at), min(at, default=None), max(at, default=None))
    assert [found[n]["labels"] for n, *_ in extra] == [labels for *_, labels in extra]
    assert found[110]["labels"] == "apache,mit"
    assert licenses.scan_licenses(nothing, {}).count() == 0


def test_languages_are_told_some_texts_at_a_time():
    rng = np.random.default_rng(5)
    made_up = ["".join(rng.choice(list("abc  "), 200)) for _ in range(40)]
    windows = np.concatenate([language.text_windows(text.encode()) for text in made_up])
    classifier = language.Classifier(language.train(windows, ["x", "y"] * 20, epochs=1))
    texts = pd.Series([made_up[i % 40] * 100 for i in range(1998)] + [None, "1"])
    tracemalloc.start()
    try:
        found = language.predicted(texts, classifier)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < texts.str.len().sum()
    shares = classifier.texts([text.encode() for text in texts[:40]])
    assert np.allclose(found["score"][:1998], np.resize(shares.max(axis=1), 1998))
    assert list(found["lang_pred"][-2:]) == ["und", "und"] and set(found["lang_pred"][:1998]) <= {"x", "y"}
