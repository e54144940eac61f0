"""Finding personal data, and words that give it away although it is removed.

E-mail addresses, network addresses, card and phone numbers are found by their
form. Each such value is a protected entity. From all places where it stands,
the corpus tells which words reveal it: those that occur beside it far more
often than chance would have it. The information that a word gives about the
entity is set against all there is about it; above one threshold the word is
generalised, above a higher one removed, wherever it stands.

Words beside an entity count only if they are found there in different
surroundings, so that copies of one passage reveal nothing by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from barflow.llm.words import Words, hashed_words, some_at_a_time
from barflow.session import shared_root
from barflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
#: Share of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Characters on either side of an entity whose words stand beside it.
BESIDE = 80
#: Different surroundings in which a word must be found beside an entity; the commonest may make up half of all.
SURROUNDINGS = 3
#: Words that tasks look for in one pass over the documents; more of them take more passes.
WORDS_PER_PASS = 500_000

SPANS = "array<struct<kind: string, start: long, end: long>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats never go back, so that long runs of digits take no longer than others.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Turns every ASCII character but letters and digits into a space.
_APART = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        start = done + len(text[done:at].rstrip(_LOCAL))
        if start < at:
            done = match.end()
            yield start, done


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of personal data by its form, by kind and place."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _ADDRESS.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256
                                                                       for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() > 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def without_entities(text: str, entities: list[tuple[str, int, int]]) -> str:
    """The text with spaces in place of the entities, which leaves all other places as they are."""
    done, parts = 0, []
    for start, end in sorted(span[1:] for span in entities):
        if end > done:
            start = max(start, done)
            parts += text[done:start], " " * (end - start)
            done = end
    return "".join(parts) + text[done:]


def _texts(column: pa.Array) -> tuple[list[str], list[list[tuple[str, int, int]]]]:
    """Texts without their entities, and the entities; a null text is empty."""
    texts = [text or "" for text in column.to_pylist()]
    entities = [find_entities(text) for text in texts]
    return [without_entities(text, own) if own else text for text, own in zip(texts, entities)], entities


def _words(texts: list[str]) -> Words:
    """Hashes of runs of letters and digits."""
    return hashed_words(pa.array([text.encode().translate(_APART) for text in texts], pa.large_binary()))


def _beside(text: str, start: int, end: int) -> tuple[str, str]:
    """The whole words on either side of an entity."""
    left, right = text[max(0, start - BESIDE - 1):start], text[end:end + BESIDE + 1]
    if len(left) > BESIDE:
        left = left[m.end():] if (m := _WORD.match(left)) else left
    if len(right) > BESIDE and _WORD.match(right[-1]):
        right = right[:[m.start() for m in _WORD.finditer(right)][-1]]
    return left, right


def _identity(kind: str, value: str) -> int:
    value = value.lower() if kind in ("email", "ip") else "".join(_DIGIT.findall(value))
    return int.from_bytes(blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little", signed=True)


def words_beside_entities(docs: DataFrame) -> DataFrame:
    """``entity, word, joint, contexts, commonest``: how often a word stands beside an entity.

    ``contexts`` counts its different surroundings, told by the two words on
    either side of the entity, and ``commonest`` how often the most frequent
    of them occurs.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in some_at_a_time(batches):
            names, sides = [], []
            for text, masked, own in zip(batch.column("text").to_pylist(), *_texts(batch.column("text"))):
                for kind, start, end in own:
                    names.append(_identity(kind, text[start:end]))
                    sides += _beside(masked, start, end)
            words = _words(sides)
            contexts, near = [], []
            for i in range(len(names)):
                left, middle, right = words.first[2 * i:2 * i + 3]
                closest = words.hashes[max(left, middle - 2):min(right, middle + 2)]
                contexts.append(int.from_bytes(blake2b(closest, digest_size=8).digest(), "little", signed=True))
                near.append(np.unique(words.hashes[left:right]).view(np.int64))
            sizes = [len(own) for own in near]
            yield pa.RecordBatch.from_pydict({
                "entity": pa.array(np.repeat(np.array(names, np.int64), sizes)),
                "context": pa.array(np.repeat(np.array(contexts, np.int64), sizes)),
                "word": pa.array(np.concatenate([np.zeros(0, np.int64), *near]))})

    return (docs.select("text").mapInArrow(collect, "entity long, context long, word long")
            .groupBy("entity", "word", "context").agg(F.count("*").alias("times"))
            .groupBy("entity", "word").agg(F.sum("times").alias("joint"), F.count("*").alias("contexts"),
                                           F.max("times").alias("commonest")))


def _places(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each hash in ``wanted``, which is sorted, or -1."""
    if not len(wanted):
        return np.full(len(hashes), -1)
    place = np.searchsorted(wanted, hashes).clip(max=len(wanted) - 1)
    return np.where(wanted[place] == hashes, place, -1)


def word_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``word, total, everything``: in how many places the wanted words stand, of how many places there are.

    A text's equal words count once for each of their places outside of entities.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, everything = np.zeros(len(wanted), np.int64), 0
        for batch in some_at_a_time(batches):
            hashes = _words(_texts(batch.column("text"))[0]).hashes
            place = _places(hashes, wanted)
            counts += np.bincount(place[place >= 0], minlength=len(wanted))
            everything += len(hashes)
        yield pa.RecordBatch.from_pydict({"word": wanted.view(np.int64), "total": counts,
                                          "everything": np.full(len(wanted), everything)})

    return (docs.select("text").mapInArrow(count, "word long, total long, everything long")
            .groupBy("word").agg(F.sum("total").alias("total"), F.sum("everything").alias("everything")))


def _in_parts(words: DataFrame) -> list[Column]:
    """Conditions on ``word`` that part the distinct words into lists short enough for every task."""
    parts = -(-words.select("word").distinct().count() // WORDS_PER_PASS)
    return [F.pmod(F.xxhash64("word"), F.lit(parts)) == part for part in range(parts)]


def _sorted_words(words: DataFrame) -> np.ndarray:
    return np.sort(words.select("word").distinct().toArrow()["word"].to_numpy().view(np.uint64))


def revealing_words(docs: DataFrame) -> DataFrame:
    """``word, strength``: hashes of words that reveal an entity, and how much of its information they give.

    With ``joint`` of a word's places beside the entity, the strength is their
    pointwise mutual information over the entity's own information. It is 1 for
    a word that stands nowhere else.
    """
    shared_root(docs.sparkSession)
    beside = words_beside_entities(docs).checkpoint()
    exposed = beside.groupBy("entity").agg(F.sum("joint").alias("exposed"))
    likely = (beside.where((F.col("contexts") >= SURROUNDINGS) & (2 * F.col("commonest") <= F.col("joint")))
              .join(exposed, "entity").checkpoint())
    found = docs.sparkSession.createDataFrame([], "word long, strength double")
    for part in _in_parts(likely):
        own = likely.where(part)
        # No more rows than WORDS_PER_PASS, or about that.
        counts = F.broadcast(word_counts(docs, _sorted_words(own)))
        strength = 1 + F.ln(F.least(F.lit(1.0), F.col("joint") / F.col("total"))) / F.ln(
            F.greatest(F.lit(2.0), F.col("everything") / F.col("exposed")))
        found = found.unionByName(own.join(counts, "word").groupBy("word").agg(F.max(strength).alias("strength")))
    return found.where(F.col("strength") >= GENERALISE)


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _as_spans(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in own] for own in found], _SPAN_TYPE)


def _entity_spans(text: pa.Array) -> pa.Array:
    return _as_spans([find_entities(own or "") for own in text.to_pylist()])


def _word_spans(words: DataFrame) -> Column:
    """The places of the given words, which are few enough for every task."""
    rows = words.toArrow().sort_by("word")
    hashes = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, kinds = hashes[order], np.where(rows["strength"].to_numpy()[order] >= REMOVE, "removed", "generalised")

    @arrow_udf(SPANS)
    def spans(text: pa.Array) -> pa.Array:
        texts, _ = _texts(text)
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        words = _words(texts)
        place = _places(words.hashes, hashes)
        hits = np.flatnonzero(place >= 0)
        owners = np.searchsorted(words.first, hits, side="right") - 1
        for owner in np.unique(owners).tolist():
            own = hits[owners == owner]
            matches = [m.span() for m in _WORD.finditer(texts[owner])]
            found[owner] = [(str(kinds[place[hit]]), *matches[hit - words.first[owner]]) for hit in own]
        return _as_spans(found)

    return spans("text")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Adds the array ``spans`` to every row of ``docs``: what to hide in its ``text``.

    A span has a ``kind`` of ``KINDS``, and ``start`` and ``end`` (exclusive)
    in characters. Values found by their form come first, then revealing
    words, which never overlap them. A null or empty text has no spans, and a
    column called ``spans`` is replaced. Without documents nothing reveals
    anything.
    """
    revealing = revealing_words(docs).checkpoint()
    found = arrow_udf(_entity_spans, SPANS)("text")
    for part in _in_parts(revealing):
        found = F.concat(found, _word_spans(revealing.where(part)))
    order = F.transform(found, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return docs.withColumn("spans", F.transform(F.sort_array(order), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def _stand_in(kind: str, value: str) -> str:
    if kind == "removed":
        return ""
    if kind == "generalised":
        return "[number]" if value.isdigit() else "[name]" if value[:1].isupper() else "[word]"
    return f"[{kind}]"


def _replaced(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for own, found in zip(text.to_pylist(), spans.to_pylist()):
        done, parts = 0, []
        for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])) if own else []:
            if span["start"] >= done:
                parts += own[done:span["start"]], _stand_in(span["kind"], own[span["start"]:span["end"]])
                done = span["end"]
        out.append(own and "".join(parts) + own[done:])
    return pa.array(out, pa.string())


def sanitise(docs: DataFrame) -> DataFrame:
    """Replaces personal data in ``text`` by its kind, and revealing words by more general ones or nothing.

    A null text stays null; other columns stay as they are, but for ``spans``, which ``with_personal_data`` sets.
    """
    return with_personal_data(docs).withColumn("text", arrow_udf(_replaced, "string")("text", "spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and revealing words in all documents, one row per document.

    ``base_sha256`` is the hash of the spans found by their form, written as
    ``kind:start:end`` with commas between; ``spans`` lists all of them so.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_form = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_personal_data(docs).select("doc_id", *map(number, KINDS[:4]), F.sha2(listed(by_form), 256).alias("base_sha256"),
                                           listed("spans").alias("spans"))
