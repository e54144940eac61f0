"""Scoring texts with a log-bilinear language model.

The model predicts a word's unit from the two words before it: the most
frequent words are units of their own, all others share units by their last
letters, within which a word has its share by frequency. Vectors are trained
with noise-contrastive estimation, by every task on its own documents, and
averaged. As contexts are pairs of units, the sums that normalise the
predictions are worked out once for all pairs, by matrix products; scoring a
token is then a dot product and some look-ups.

Word counts cover the whole training corpus. Tasks hold the counts of the
most frequent words; rarer ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.language import held_out
from barflow.llm.words import hashed_words, some_at_a_time
from barflow.session import shared_root
from barflow.sources.tables import read_table

#: Words whose counts every task holds (16 bytes each).
HELD_WORDS = 400_000
#: Units: frequent words and the end of a text first, then groups of endings.
UNITS, OWN_UNITS = 1024, 640
DIMENSIONS, NOISE, BATCH, RATE = 24, 64, 4096, 0.08
SMOOTHING = 0.1

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x656E64)


class Vocabulary(NamedTuple):
    words: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray
    units: np.ndarray  # of each, or -1 where its ending says it
    total: int
    distinct: int


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, their endings, and where each text's begin. Every text has an end."""
    words = hashed_words(column)
    return (np.insert(words.hashes, words.first[1:], END), np.insert(words.endings, words.first[1:], 0),
            words.first + np.arange(len(words.first)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, unit, count`` for every distinct token; ``unit`` is that of its ending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, _ = tokens(batch.column("text"))
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "unit": _ending_units(endings[first]),
                                              "count": counts})

    return (docs.select("text").mapInArrow(count, "word long, unit long, count long")
            .groupBy("word").agg(F.min("unit").alias("unit"), F.sum("count").alias("count")))


def _ending_units(endings: np.ndarray) -> np.ndarray:
    spread = (endings.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return OWN_UNITS + spread.astype(np.int64) % (UNITS - OWN_UNITS)


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The most frequent words, and each unit's tokens and distinct words over the whole corpus."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Words are taken by how often they occur, in steps of a few per cent, as far as about HELD_WORDS reach.
    step = F.floor(16 * F.log2("count"))
    reached, lowest = 0, 0
    for at, words_ in sorted(counts.groupBy(step).agg(F.count("*")).collect(), reverse=True):
        reached += words_
        if reached > HELD_WORDS:
            lowest = at + 1
            break
    top = counts.where(step >= lowest).toArrow().to_pandas().sort_values(["count", "word"], ascending=[False, True])
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    own = np.full(len(words), -1)
    own[:OWN_UNITS] = np.arange(min(len(words), OWN_UNITS))
    mass, kinds = np.zeros(UNITS), np.zeros(UNITS)
    for unit, tokens_, words_ in counts.groupBy("unit").agg(F.sum("count"), F.count("*")).collect():
        mass[unit], kinds[unit] = tokens_, words_
    # Words with units of their own leave the group of their ending.
    frequent = top.head(OWN_UNITS)
    np.subtract.at(mass, frequent["unit"].to_numpy(np.int64), frequent["count"].to_numpy())
    np.subtract.at(kinds, frequent["unit"].to_numpy(np.int64), 1)
    mass[:len(frequent)] = frequent["count"]
    kinds[:len(frequent)] = 1
    order = np.argsort(words)
    found = Vocabulary(words[order], top["count"].to_numpy(np.int64)[order], own[order], int(total), int(distinct))
    return found, mass, kinds


def token_units(hashes: np.ndarray, endings: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each token's unit, and its place among the held words or -1."""
    place = np.searchsorted(known.words, hashes).clip(max=max(0, len(known.words) - 1))
    held = known.words[place] == hashes if len(known.words) else np.zeros(len(hashes), bool)
    place = np.where(held, place, -1)
    own = np.where(held, known.units[place], -1) if len(known.words) else place
    return np.where(own >= 0, own, _ending_units(endings)), place


def contexts(units: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two tokens before; before a text stands its end."""
    one, two = np.roll(units, 1), np.roll(units, 2)
    starts = first[:-1]
    one[starts] = two[starts] = end
    seconds = starts[np.diff(first) > 1] + 1
    two[seconds] = end
    return one, two


class Model(NamedTuple):
    """Vectors of units one and two places before, and of predicted units."""

    near: np.ndarray
    far: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.reshape(-1) for part in self])


def _model(flat: np.ndarray) -> Model:
    parts = np.split(flat.astype(np.float32), np.arange(1, 4) * UNITS * DIMENSIONS)
    return Model(*[part.reshape(UNITS, DIMENSIONS) for part in parts[:3]], parts[3])


def first_model(mass: np.ndarray, seed: int = 3) -> Model:
    """Small random vectors; the biases predict every unit by its frequency."""
    rng = np.random.default_rng(seed)
    near, far, out = rng.normal(0, 0.1, (3, UNITS, DIMENSIONS)).astype(np.float32)
    share = (mass + SMOOTHING) / (mass + SMOOTHING).sum()
    return Model(near, far, out, np.log(share).astype(np.float32))


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds values to rows of ``total``, repeated rows too."""
    order = np.argsort(rows, kind="stable")
    found, begin = np.unique(rows[order], return_index=True)
    total[found] += np.add.reduceat(values[order], begin)


def train_pass(model: Model, squares: Model, units: np.ndarray, one: np.ndarray, two: np.ndarray, noise: np.ndarray,
               rng: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over the tokens, in place, with Adagrad.

    A batch's tokens share their noise, so that it is scored by one matrix product.
    """
    log_noise = np.log(noise * NOISE).astype(np.float32)
    steps = np.cumsum(noise)
    for at in range(0, len(units), BATCH):
        own, near, far = units[at:at + BATCH], one[at:at + BATCH], two[at:at + BATCH]
        drawn = np.searchsorted(steps, rng.random(NOISE) * steps[-1]).clip(max=UNITS - 1)
        context = model.near[near] + model.far[far]
        target = model.out[own]
        right = (context * target).sum(axis=1) + model.bias[own] - log_noise[own]
        wrong = context @ model.out[drawn].T + (model.bias - log_noise)[drawn]
        up = 1 / (1 + np.exp(right.clip(-30, 30)))
        down = 1 / (1 + np.exp(-wrong.clip(-30, 30)))
        back = up[:, None] * target - down @ model.out[drawn]
        grads = Model(*[np.zeros_like(part) for part in model])
        _add_rows(grads.near, near, back)
        _add_rows(grads.far, far, back)
        _add_rows(grads.out, own, up[:, None] * context)
        np.subtract.at(grads.out, drawn, down.T @ context)
        grads.bias[:] = np.bincount(own, up, UNITS) - np.bincount(drawn, down.sum(axis=0), UNITS)
        for part, grad, square in zip(model, grads, squares):
            grad /= len(own)
            square += grad * grad
            part += RATE * grad / np.sqrt(square + 1e-10)


def train(docs: DataFrame, known: Vocabulary, mass: np.ndarray) -> Model:
    """Every task trains on all of its documents; the result is the mean, weighted by tokens."""
    start = first_model(mass)
    noise = (mass + SMOOTHING) / (mass + SMOOTHING).sum()
    end = int(known.units[np.searchsorted(known.words, END)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*[part.copy() for part in start])
        squares = Model(*[np.zeros_like(part) for part in start])
        rng, seen = np.random.default_rng(TaskContext.get().partitionId()), 0
        for batch in some_at_a_time(batches):
            hashes, endings, first = tokens(batch.column("text"))
            units, _ = token_units(hashes, endings, known)
            train_pass(model, squares, units, *contexts(units, first, end), noise, rng)
            seen += len(units)
        if seen:
            flat = model.flat().astype(np.float64) * seen
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat) + 1), "value": np.append(flat, seen)})

    sums = (docs.select("text").mapInArrow(fit, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy())
    return _model(sums[:-1] / sums[-1]) if len(sums) else start


def normalisers(model: Model) -> np.ndarray:
    """The log of the sum over all units, for each pair of units before."""
    out = np.empty((UNITS, UNITS), np.float32)
    far = np.exp(model.far @ model.out.T)
    for unit in range(UNITS):
        out[unit] = np.log(far @ np.exp(model.out @ model.near[unit] + model.bias))
    return out


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Adds scores to ``doc_id`` of every row of ``docs``, learning from the rows where ``learn`` is true.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has one
    token, its end. ``base_score`` sums each token's log10 frequency,
    ``score`` is the model's log10 probability of the text, ``n_known``
    counts tokens seen in training and ``train_tokens`` all tokens there.
    With nothing to learn from, every word is unseen. Rows that share an id
    are scored each on their own.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = docs.where(learn)
    counts = word_counts(training).checkpoint()
    known, mass, kinds = vocabulary(counts)
    model = train(training, known, mass) if known.total else first_model(mass)
    sums = normalisers(model)
    end = int(known.units[np.searchsorted(known.words, END)]) if known.total else 0
    everywhere = np.log10(known.total + SMOOTHING * (known.distinct + 1))
    # A word's share of its unit; a unit of one word is that word.
    within = np.log10(mass + SMOOTHING * (kinds + 1))
    in_unit = np.log10(known.counts + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in some_at_a_time(batches):
            hashes, endings, first = tokens(batch.column("text"))
            units, place = token_units(hashes, endings, known)
            one, two = contexts(units, first, end)
            held = place >= 0
            # An unseen word counts 0; the join corrects rarer words that were seen.
            frequency = np.where(held, in_unit[place], np.log10(SMOOTHING)) if len(in_unit) else np.full(
                len(units), np.log10(SMOOTHING))
            logits = np.einsum("ij,ij->i", model.near[one] + model.far[two], model.out[units]) + model.bias[units]
            value = (logits - sums[one, two]) / np.log(10) + np.where(
                units < OWN_UNITS, 0, frequency - within[units])
            begin = first[:-1]
            rare = np.cumsum(np.append(0, ~held))[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(row + np.arange(len(begin))), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(held.astype(np.int64), begin)),
                 pa.array(np.add.reduceat(frequency - everywhere, begin)),
                 pa.array(np.add.reduceat(value.astype(np.float64), begin)),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~held].view(np.int64)))],
                ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += len(begin)

    scored = texts.mapInArrow(score, "doc_id long, row long, n_tokens long, n_known long, base_score double, "
                                     "score double, rare array<long>").checkpoint()
    gain = F.log10(F.col("count") + SMOOTHING) - float(np.log10(SMOOTHING))
    seen = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(gain).alias("gain")))
    return scored.join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def text_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents, learning from nine tenths of them."""
    aside = held_out("doc_id", 10, 0)
    scores = score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~aside)
    return scores.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
