"""Personal data against plain patterns, and revealing words against direct counts. All values are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from barflow.llm.personal_data import find_entities, passes_luhn, personal_data_report, revealing_words, sanitise

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def _plain(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if _holds(kind, m[0])]


def test_entities_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["a@b.c", "@", ".", "x", "1.2.3.4", "0255", "256.1.1.1", "+1 (743) 555-3824", "+", " ", "-", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "é", "7", "12", "\n", "@b.c@d.e", "٣", "+49", "()", "a..b@c-d.e.", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert find_entities(text) == _plain(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text, number", [("1" * 300_000, 0), ("a" * 300_000 + "@", 0), ("+1" + " " * 300_000, 0),
                                          ("1 " * 150_000, 0), ("@a" * 100_000, 0), ("999." * 75_000, 0),
                                          ("1." * 150_000, 37_500), ("a.b@" * 70_000, 35_000)])
def test_long_runs_take_no_longer(text, number):
    assert len(find_entities(text)) == number


FILLER = "the of and that with for this from have not water paper green little house tree".split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    filler = lambda n: " ".join(rng.choices(FILLER, k=n))
    out = [filler(60) for _ in range(60)]
    # Zorb stands beside the address in many surroundings; Quill only in copies of one text.
    out += [f"{filler(20)} Zorb {filler(2)} zorb@mail.example {filler(20)}" for _ in range(12)]
    out += [f"here is Quill with quill@mail.example as before {filler(20)}"] * 12
    out += ["Ask Zorb, not me.", "Quill wrote this.", None, "", "Été +1 (743) 555-3824 é 227.5.221.1", "4111 1111 1111 1111"]
    return list(enumerate(out)) + [(None, "a@b.example"), (3, "again 1.2.3.4")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, spans string, word string").repartition(5)


def test_revealing_words_are_generalised_everywhere(docs, rows):
    found = {row["doc_id"]: row for row in sanitise(docs.where("doc_id > 59")).collect()}
    assert found[84]["text"] in ("Ask [name], not me.", "Ask , not me.") and found[85]["text"] == "Quill wrote this."
    assert found[86]["text"] is None and found[87]["text"] == ""
    assert found[88]["text"] == "Été [phone] é [ip]" and found[89]["text"] == "[card]"
    assert "orb" not in found[60]["text"] and "[email]" in found[60]["text"]
    assert found[72]["text"].startswith("here is Quill with [email] as before")


def test_strength_equals_a_direct_count(docs, rows):
    beside, total, words = 0, 0, 0
    exposed = 0
    for _, text in rows:
        plain = text or ""
        for kind, start, end in _plain(plain):
            if plain[start:end] == "zorb@mail.example":
                left, right = plain[:start], plain[end:]
                near = {m[0].lower() for side, low, high in ((left, len(left) - 80, len(left)), (right, 0, 80))
                        for m in re.finditer("[0-9A-Za-zé]+", side) if m.start() >= low and m.end() <= high}
                exposed += len(near)
                beside += "zorb" in near
        for kind, start, end in _plain(plain):
            plain = plain[:start] + " " * (end - start) + plain[end:]
        own = re.findall("[^\\W_]+", plain.lower())
        words += len(own)
        total += own.count("zorb")
    expected = 1 + math.log(beside / total) / math.log(words / exposed)
    assert revealing_words(docs).agg(F.max("strength")).first()[0] == pytest.approx(expected)


def test_report_equals_plain_patterns(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data_report(spark, str(tmp_path)).collect()
    listed = lambda text: ",".join(f"{k}:{s}:{e}" for k, s, e in _plain(text or ""))
    expected = sorted((str(i), hashlib.sha256(listed(text).encode()).hexdigest()) for i, text in rows)
    assert sorted((str(row["doc_id"]), row["base_sha256"]) for row in found) == expected
    for row in found:
        assert row["n_email"] == row["spans"].count("email:") and row["n_phone"] == row["spans"].count("phone:")
    assert sanitise(docs.where("false")).count() == 0
