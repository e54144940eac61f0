"""Telling a text's language with a small convolutional network over its bytes.

Filters of two, three and four bytes are laid over windows of 256 bytes; the
strongest response of each filter in a window goes into a softmax over the
languages. The network is trained in numpy on windows of labelled texts. As
a filter's response is a sum of table entries, applying it needs two look-ups
per byte and no multiplication.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barflow.llm.tokens import forget_encoders, text_bytes
from barflow.llm.words import SOME_TEXTS
from barflow.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SYMBOLS = 64
#: Labelled texts per language, and windows of each, that training reads at most.
TRAINING_TEXTS, TRAINING_WINDOWS = 400, 4
UNKNOWN = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class LanguageModel(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # of each byte
    filters: list[np.ndarray]  # per width: (place, symbol, filter)
    weights: np.ndarray
    bias: np.ndarray


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="replace")))


def text_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of a window's bytes, the last one filled up with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], epochs: int = 6, batch: int = 128, rate: float = 0.01,
          seed: int = 7) -> LanguageModel:
    """Fits filters and softmax with Adam; the same windows give the same model."""
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    common = np.argsort(-np.bincount(folded[windows].reshape(-1), minlength=256), kind="stable")[:SYMBOLS - 1]
    symbol = np.zeros(256, np.uint8)
    symbol[common] = np.arange(1, SYMBOLS)
    symbol = symbol[folded]
    data = symbol[windows]

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(data), batch):
            rows = order[at:at + batch]
            x, n = data[rows], len(rows)
            best, pooled = [], []
            for table in params[:len(WIDTHS)]:
                response = sum(table[j][x[:, j:WINDOW - len(table) + 1 + j]] for j in range(len(table)))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = _softmax(hidden @ params[-2] + params[-1])
            error[np.arange(n), wanted[rows]] -= 1
            error /= n
            back = (error @ params[-2].T) * (hidden > 0)
            grads = []
            for k, width in enumerate(WIDTHS):
                grad = np.zeros_like(params[k])
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    seen = np.take_along_axis(x, best[k] + j, 1)
                    np.add.at(grad[j], (seen, np.arange(FILTERS)), own)
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, grad, (mean, square) in zip(params, grads, moments):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, symbol, params[:len(WIDTHS)], params[-2], params[-1])


class Classifier:
    """A trained network with its filters laid out by pairs of symbols."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        none = np.zeros((SYMBOLS, SYMBOLS, FILTERS), np.float32)
        two, three, four = model.filters
        pair = lambda first, second: first[:, None] + second[None]
        self.first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])],
                                    axis=2).reshape(SYMBOLS ** 2, -1)
        self.second = np.concatenate([none, none + three[2][:, None], pair(four[2], four[3])],
                                     axis=2).reshape(SYMBOLS ** 2, -1)

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        out = []
        for at in range(0, len(rows), 256):
            x = np.ascontiguousarray(self.model.symbols[rows[at:at + 256]].T).astype(np.intp)
            pairs = x[:-1] * SYMBOLS + x[1:]
            best = np.full((x.shape[1], self.first.shape[1]), -np.inf, np.float32)
            for place in range(WINDOW - 3):
                response = self.first.take(pairs[place], axis=0, mode="clip")
                response += self.second.take(pairs[place + 2], axis=0, mode="clip")
                np.maximum(best, response, out=best)
            out.append(_softmax(np.maximum(best, 0) @ self.model.weights + self.model.bias))
        return np.concatenate(out)

    def texts(self, texts: list[bytes]) -> np.ndarray:
        """The mean over all windows of each text."""
        cut = [text_windows(text) for text in texts]
        sizes = np.array([len(rows) for rows in cut])
        sums = np.add.reduceat(self.windows(np.concatenate(cut)), np.cumsum(sizes) - sizes)
        return sums / sizes[:, None]


def training_windows(docs: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[np.ndarray, list[str]]:
    """Windows of at most about ``texts`` texts per language, spread over each text.

    Which texts are taken depends on a hash of their id. Texts without a letter are left out.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, lang, text in zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(),
                                          text_bytes(batch.column("text"))):
                rows = text_windows(text)
                chosen = np.unique(np.linspace(0, len(rows) - 1, TRAINING_WINDOWS).round().astype(int))
                found = [rows[i].tobytes() for i in chosen if has_letter(rows[i].tobytes())]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id] * len(found), pa.int64()),
                                                  "lang": pa.array([lang] * len(found), pa.string()),
                                                  "bytes": pa.array(found, pa.binary())})

    rows = (labelled.where(place < share[F.col("lang")])
            .select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
            .mapInArrow(cut, "doc_id long, lang string, bytes binary").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["lang"], row["bytes"]))
    windows = np.frombuffer(b"".join(row["bytes"] for row in rows), np.uint8).reshape(-1, WINDOW)
    return windows, [row["lang"] for row in rows]


def predicted(texts: pd.Series, classifier: Classifier | None) -> pd.DataFrame:
    """``lang_pred, score`` of each text. Only ``SOME_TEXTS`` at a time are encoded and cut into windows."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for at in range(0, len(texts), SOME_TEXTS):
        data = [(text or "").encode() for text in texts.iloc[at:at + SOME_TEXTS]]
        known = [i for i, text in enumerate(data) if has_letter(text)]
        rows = np.array(known, int) + at
        if known and classifier:
            shares = classifier.texts([data[i] for i in known])
            names[rows] = np.array(classifier.model.languages, object)[shares.argmax(axis=1)]
            scores[rows] = shares.max(axis=1).clip(0, 1)
        elif known:
            names[rows], scores[rows] = None, np.nan
    return pd.DataFrame({"lang_pred": names, "score": scores})


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole text.

    The network learns from ``doc_id``, ``text`` and ``lang`` of ``labelled``
    and predicts from ``text`` alone. A text that is null or has no letter is
    ``und`` with score 0. Where nothing was labelled, both columns are null
    for all other texts. Columns named like the new ones are replaced.
    """
    windows, labels = training_windows(labelled)
    model = train(windows, labels) if labels else None
    classifier: list[Classifier] = []

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_encoders()
        if model and not classifier:
            classifier.append(Classifier(model))
        for texts in batches:
            yield predicted(texts, classifier[0] if model else None)

    # Without this mark, a filter on the result would run the network a second time.
    found = pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return (docs.withColumn("_language", found("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"),
                          "score": F.nanvl("_language.score", F.lit(None).cast("double"))})
            .drop("_language"))


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a row is set aside for testing, by the checksum of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out("doc_id", 4, 2)))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
