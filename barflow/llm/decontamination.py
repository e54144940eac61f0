"""Finding benchmark passages in documents, reworded ones too, by latent semantic retrieval.

Benchmark passages are TF-IDF vectors, with document frequencies counted over
the whole corpus; a long passage has one for each of several overlapping
pieces. A randomised singular value decomposition gives the latent space in
which they are compared with windows of the documents by cosine. Both sides
are measured by their lengths in that space, as it keeps the less of a vector
the more passages there are. Windows whose benchmark terms weigh too little
for any piece are passed over before that. What remains is confirmed by the
longest common subsequence with the whole passage and by looking for its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from barflow.llm.words import SOME_TEXTS, Words, hashed_words, some_at_a_time
from barflow.session import shared_root
from barflow.sources.tables import read_table

#: Pieces of passages searched for in one pass over the documents; more of them take more passes.
PIECES_PER_PASS = 20_000
DIMENSIONS = 256
#: Words from one window to the next, and the windows' sizes in such steps.
STEP, SIZES = 8, (2, 4, 8)
#: Words of a piece at most: those of the longest window.
PIECE = STEP * SIZES[-1]
#: Steps whose windows are held at once.
SOME_STEPS = 2048
#: Cosine from which a window is compared word by word.
LEAST_COSINE = 0.4
#: Share of a piece's weight that its terms in such a window must have.
LEAST_COVER = 0.45
#: Share of a passage's words found in order: alone, and together with half of its answer.
LEAST_OVERLAP, LEAST_OVERLAP_WITH_ANSWER = 0.8, 0.6

LEAK = "struct<item_id: long, similarity: double, overlap: double, answer_found: boolean, first_word: long>"

_SENTENCE_END = re.compile(r"[.?!\n]\s+(?=\S)")


class Passages(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]
    answer_from: list[int]
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # squared inverse document frequency of each term, and 0 for other words
    vectors: np.ndarray  # each term's weighted place in the latent space, and 0 for other words
    own_terms: list[np.ndarray]  # the terms of each passage
    pieces: np.ndarray  # the passage of each piece, and the piece's first word in it
    places: np.ndarray  # of the pieces in the latent space, of length 1
    lengths: np.ndarray  # of the pieces before that
    heavy: np.ndarray  # weight of the words of each piece
    piece_terms: np.ndarray  # sorted: number of the piece times the number of terms, plus the term's


def piece_starts(size: int) -> list[int]:
    """Where the pieces of a passage of so many words start; each shares half of its words or more with the next."""
    last = max(1, -(-2 * size // PIECE) - 1) - 1
    return [max(0, size - PIECE) * i // max(1, last) for i in range(last + 1)]


def _term_numbers(words: Words, terms: np.ndarray) -> np.ndarray:
    """The number of each word's term, or that of no term."""
    begins_like_term = np.zeros(1 << 16, bool)
    begins_like_term[terms >> np.uint64(48)] = True
    out = np.full(len(words.hashes), len(terms))
    likely = np.flatnonzero(begins_like_term[words.hashes >> np.uint64(48)])
    found = np.searchsorted(terms, words.hashes[likely]).clip(max=len(terms) - 1)
    same = terms[found] == words.hashes[likely]
    out[likely[same]] = found[same]
    return out


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term stands, and the number of documents with words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)  # the last one counts documents
        for batch in some_at_a_time(batches):
            words = hashed_words(batch.column("text"))
            lengths = np.diff(words.first)
            text = np.repeat(np.arange(len(lengths)), lengths)
            numbers = _term_numbers(words, terms)
            own = numbers < len(terms)
            seen = np.zeros(len(terms) * min(64, len(lengths)), bool)
            for at in range(0, len(lengths), 64):  # a table of 64 documents at a time
                part = slice(words.first[at], words.first[min(at + 64, len(lengths))])
                seen[:] = False
                seen[((text[part] - at) * len(terms) + numbers[part])[own[part]]] = True
                counts[:-1] += seen.reshape(-1, len(terms)).sum(axis=0)
            counts[-1] += (lengths > 0).sum()
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some, pa.int64()), "docs": counts[some]})

    out = np.zeros(len(terms) + 1, np.int64)
    for term, number in (docs.select("text").mapInArrow(count, "term long, docs long")
                         .groupBy("term").agg(F.sum("docs")).collect()):
        out[term] = number
    return out[:-1], int(out[-1])


def weighed(column: pa.Array, terms: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of each piece of the passages, and their TF-IDF values at a length of 1."""
    words = hashed_words(column)
    for first, stop in zip(words.first[:-1], words.first[1:]):
        for start in piece_starts(stop - first):
            piece = words.hashes[first + start:min(first + start + PIECE, stop)]
            own, times = np.unique(np.searchsorted(terms, piece), return_counts=True)
            values = times * weights[own]
            yield own, values / (np.linalg.norm(values) or 1)


def _through_passages(items: DataFrame, terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The TF-IDF matrix of the passages' pieces, transposed, times itself, times ``basis``.

    Every task multiplies its own passages; the products are added up by term.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, seen = np.zeros_like(basis), np.zeros(len(terms), bool)
        for batch in batches:
            for own, values in weighed(batch.column("text"), terms, weights):
                product[own] += np.outer(values, values @ basis[own])
                seen[own] = True
        some = np.flatnonzero(seen)
        for at in range(0, len(some), 1000):
            part = some[at:at + 1000]
            rows = pa.FixedSizeListArray.from_arrays(pa.array(product[part].reshape(-1)), basis.shape[1])
            yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.int64()), "part": rows.cast(pa.list_(pa.float64()))})

    total = Summarizer.sum(array_to_vector("part"))
    added = (items.select("text").mapInArrow(multiply, "term long, part array<double>")
             .groupBy("term").agg(vector_to_array(total).alias("total")).toArrow())
    out = np.zeros_like(basis)
    out[added["term"].to_numpy()] = added["total"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
    return out


def latent_space(items: DataFrame, terms: np.ndarray, weights: np.ndarray, dimensions: int = DIMENSIONS,
                 rounds: int = 2, seed: int = 5) -> np.ndarray:
    """The leading right singular vectors of the pieces' TF-IDF matrix, by a randomised decomposition.

    The matrix stays spread over the tasks; only the basis, of one row per
    term, comes back to be made orthogonal.
    """
    basis = np.random.default_rng(seed).normal(size=(len(terms), min(dimensions, len(terms))))
    for _ in range(rounds):
        basis = np.linalg.qr(_through_passages(items, terms, weights, basis))[0]
    small = basis.T @ _through_passages(items, terms, weights, basis)
    return (basis @ np.linalg.eigh(small)[1][:, ::-1]).astype(np.float32)


def prepare(items: DataFrame, docs: DataFrame) -> Passages | None:
    """Weighs the passages' terms over all documents. Passages without words are left out.

    ``items`` holds passages of at most about ``PIECES_PER_PASS`` pieces, which every task gets whole.
    """
    items = items.checkpoint()
    rows = sorted((row["item_id"], row["text"]) for row in items.collect())
    words = hashed_words(pa.array([text for _, text in rows], pa.string()))
    cut = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    kept = [i for i, own in enumerate(cut) if len(own)]
    if not kept:
        return None
    terms = np.unique(words.hashes)
    counts, total = document_frequencies(docs, terms)
    weights = np.log((total + 2) / (counts + 1))
    answers = []
    for i in kept:
        ends = [m.end() for m in _SENTENCE_END.finditer(rows[i][1])]
        # A passage of one sentence has no answer of its own.
        answers.append(len(rows[i][1][:ends[-1]].encode().split()) if ends else len(cut[i]))
    return with_places([rows[i][0] for i in kept], [cut[i] for i in kept], answers, terms, weights,
                       latent_space(items, terms, weights))


def with_places(ids: list[int], words: list[np.ndarray], answer_from: list[int], terms: np.ndarray,
                weights: np.ndarray, space: np.ndarray) -> Passages:
    """Places every piece of the passages in the latent space ``space``."""
    vectors = np.append(space * weights[:, None], np.zeros((1, space.shape[1])), axis=0).astype(np.float32)
    squares = np.append(weights ** 2, 0.0)
    numbers = [np.searchsorted(terms, own) for own in words]
    pieces = [(item, start) for item, own in enumerate(words) for start in piece_starts(len(own))]
    cut = [numbers[item][start:start + PIECE] for item, start in pieces]
    places = np.array([vectors[own].sum(axis=0) for own in cut])
    lengths = np.linalg.norm(places, axis=1)
    return Passages(ids, words, answer_from, terms, squares, vectors, [np.unique(own) for own in numbers],
                    np.array(pieces), places / lengths[:, None].clip(1e-9), lengths,
                    np.array([squares[own].sum() for own in cut]),
                    np.concatenate([piece * len(terms) + np.unique(own) for piece, own in enumerate(cut)]))


def _covered(passages: Passages, numbers: np.ndarray, start: np.ndarray, stop: np.ndarray,
             piece: np.ndarray) -> np.ndarray:
    """Whether each window has the least share of its piece's weight."""
    out = np.zeros(len(piece), bool)
    for at in range(0, len(piece), 4096):
        own = piece[at:at + 4096, None]
        place = start[at:at + 4096, None] + np.arange((stop - start).max())
        inside = place < stop[at:at + 4096, None]
        terms = np.where(inside, numbers[np.where(inside, place, 0)], len(passages.terms))
        wanted = own * len(passages.terms) + terms
        found = passages.piece_terms[np.searchsorted(passages.piece_terms, wanted).clip(max=len(passages.piece_terms) - 1)]
        weight = np.where(found == wanted, passages.weights[terms], 0).sum(axis=1)
        out[at:at + 4096] = weight >= LEAST_COVER * passages.heavy[own[:, 0]]
    return out


def common_words(wanted: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit per wanted word."""
    masks: dict[int, int] = {}
    for at, word in enumerate(wanted.tolist()):
        masks[word] = masks.get(word, 0) | 1 << at
    full = row = (1 << len(wanted)) - 1
    for word in text.tolist():
        if word in masks:
            match = row & masks[word]
            row = (row + match | row - match) & full
    return len(wanted) - row.bit_count()


def _first_common(wanted: np.ndarray, text: np.ndarray) -> int:
    """The last place from which the text still has all that it has in common with ``wanted``."""
    most, low, high = common_words(wanted, text), 0, len(text)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if common_words(wanted, text[middle:]) == most else (low, middle)
    return low


def find_leaks(column: pa.Array, passages: Passages) -> list[dict[int, tuple]]:
    """For each text, the passages in it as ``item_id: (item_id, similarity, overlap, answer_found, first_word)``."""
    words = hashed_words(column)
    leaks: list[dict[int, tuple]] = [{} for _ in range(len(column))]
    if not len(words.hashes):
        return leaks
    numbers = _term_numbers(words, passages.terms)
    # Windows start every few words of a text and end with it at the latest.
    lengths = np.diff(words.first)
    steps = -(-lengths // STEP)
    first_step = np.append(0, np.cumsum(steps))
    text = np.repeat(np.arange(len(lengths)), steps)
    start = words.first[text] + STEP * (np.arange(first_step[-1]) - first_step[text])
    left = first_step[text + 1] - np.arange(first_step[-1])
    weight = np.append(0, np.cumsum(passages.weights[numbers]))
    stops = {size: np.minimum(start + size * STEP, words.first[text + 1]) for size in SIZES}
    able = {size: weight[stop] - weight[start] >= LEAST_COVER * passages.heavy.min() for size, stop in stops.items()}
    tried: set[tuple[int, int, int]] = set()
    for at in range(0, len(start), SOME_STEPS):
        upto = min(at + SOME_STEPS, len(start))
        if not able[SIZES[-1]][at:upto].any():
            continue
        # The last windows reach into the steps after these.
        end = min(upto + SIZES[-1], len(start))
        vectors, size = np.zeros((end - at, passages.vectors.shape[1]), np.float32), 1
        for word in range(STEP):
            place = start[at:end] + word
            there = place < words.first[text[at:end] + 1]
            vectors += passages.vectors[np.where(there, numbers[np.where(there, place, 0)], len(passages.terms))]
        while size < SIZES[-1]:
            # Each window and the one behind it, if the text goes on, make one of twice the size.
            more = np.flatnonzero(left[at:end - size] > size)
            longer = vectors.copy()
            longer[more] += vectors[more + size]
            vectors, size = longer, 2 * size
            if size in SIZES:
                some = np.flatnonzero(able[size][at:upto])
                for part in np.array_split(some, 1 + len(some) // 256):
                    if len(part):
                        _compare(words, numbers, passages, vectors[part], text[at + part], start[at + part],
                                 stops[size][at + part], leaks, tried)
    return leaks


def _compare(words: Words, numbers: np.ndarray, passages: Passages, vectors: np.ndarray, text: np.ndarray,
             start: np.ndarray, stop: np.ndarray, leaks: list[dict[int, tuple]],
             tried: set[tuple[int, int, int]]) -> None:
    """Compares some windows with all pieces by cosine, and then the text around them with the whole passage by words.

    ``tried`` holds the passages and places in the texts that have been compared by words.
    """
    products = vectors @ passages.places.T
    sizes = np.linalg.norm(vectors, axis=1)[:, None]
    alike = (products >= LEAST_COSINE * sizes) & (products >= LEAST_COVER * passages.lengths) & (sizes > 0)
    in_passage = np.zeros(len(passages.terms) + 1, bool)
    window, piece = np.nonzero(alike)
    if not len(window):
        return
    covered = _covered(passages, numbers, start[window], stop[window], piece)
    for window, piece in zip(window[covered], piece[covered]):
        item, piece_from = passages.pieces[piece].tolist()
        found, wanted = leaks[text[window]], passages.words[item]
        item_id = passages.ids[item]
        if item_id in found and found[item_id][2] == 1:
            continue
        low = int(max(words.first[text[window]], start[window] - len(wanted)))
        high = int(min(words.first[text[window] + 1], stop[window] + len(wanted)))
        hits = np.zeros(high - low + 1, np.int64)
        in_passage[passages.own_terms[item]] = True
        np.cumsum(in_passage[numbers[low:high]], out=hits[1:])
        in_passage[passages.own_terms[item]] = False
        # Only as much text as the passage takes: where most of its words are, and where the piece puts it.
        spare = len(wanted) // 4 + 2
        span = min(high - low, len(wanted) + spare)
        there = hits[span:] - hits[:len(hits) - span]
        by_piece = int(start[window]) - piece_from - spare // 2 - low
        for best in {int(there.argmax()), min(max(0, by_piece), len(there) - 1)}:
            if there[best] < LEAST_OVERLAP_WITH_ANSWER * len(wanted) or (item, low + best, span) in tried:
                continue
            tried.add((item, low + best, span))
            near = words.hashes[low + best:low + best + span]
            overlap = common_words(wanted, near) / len(wanted)
            if overlap < LEAST_OVERLAP_WITH_ANSWER:
                continue
            answer = wanted[passages.answer_from[item]:]
            answered = len(answer) > 0 and 2 * common_words(answer, near) >= len(answer)
            if overlap >= LEAST_OVERLAP or answered:
                if item_id not in found or overlap > found[item_id][2]:
                    similarity = float(min(1, products[window, piece] / sizes[window, 0]))
                    begins = low + best + _first_common(wanted, near)
                    found[item_id] = (item_id, similarity, overlap, answered, int(begins - words.first[text[window]]))


def _leaks(passages: Passages) -> Column:
    kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("overlap", pa.float64()),
                      ("answer_found", pa.bool_()), ("first_word", pa.int64())])

    @arrow_udf(f"array<{LEAK}>")
    def leaks(text: pa.Array) -> pa.Array:
        names = [field.name for field in kind]
        found = [leaks for at in range(0, len(text), SOME_TEXTS) for leaks in find_leaks(text.slice(at, SOME_TEXTS), passages)]
        return pa.array([[dict(zip(names, leak)) for leak in own.values()] for own in found], pa.list_(kind))

    return leaks("text")


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds the array ``leaks`` to every row of ``docs``: the benchmark passages found in its ``text``.

    ``benchmark`` needs ``item_id`` and ``text``. A null or empty text has no
    leaks, and a passage without words or id is not searched for; one that is
    listed twice is reported once. A column named ``leaks`` is replaced.
    """
    shared_root(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    pieces = F.greatest(F.lit(1), F.ceil(2 * F.size(F.split("text", r"[ \t\n\x0B\f\r]+")) / PIECE) - 1)
    passes = max(1, -(-(items.agg(F.sum(pieces)).first()[0] or 0) // PIECES_PER_PASS))
    found = F.array().cast(f"array<{LEAK}>")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        passages = prepare(part, docs)
        if passages:
            found = F.concat(found, _leaks(passages))
    return docs.withColumn("leaks", found)


def leaked_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, one row per document and passage."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
