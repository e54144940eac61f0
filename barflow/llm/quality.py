"""Quality rules, and how much a text resembles trusted ones, in DataFrame functions only.

Words and word pairs are hashed into a fixed number of buckets. The bucket
frequencies of trusted texts and of the whole corpus are two multinomials; a
text's mean log-ratio under them says whether it reads like the trusted ones.
Texts below a fixed limit are rejected, so equal texts meet equal decisions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.sources.tables import read_table

BUCKETS = 1 << 14
#: N-grams added to each bucket in the corpus's own proportion of trusted ones, so that few occurrences say little.
PRIOR_GRAMS = 20
#: Trusted texts from which the target frequencies are counted, at most (about).
TRUSTED_TEXTS = 20_000
#: Mean log-ratio per n-gram below which a text is rejected.
LOWEST_RATIO = -0.08

_SYMBOLS = "[#*$%&|<>]+"


def spaced(text: Column) -> Column:
    """The text cut at every white-space character; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")


def words(text: Column) -> Column:
    """The text's words; a null text has none."""
    return F.array_remove(spaced(text), "")


def word_bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(BUCKETS - 1).cast("int")


def pair_bucket(word: Column, following: Column) -> Column:
    """The bucket of two neighbouring words, or of a text's last word and nothing."""
    return F.xxhash64(F.xxhash64(word), F.xxhash64(following)).bitwiseAND(BUCKETS - 1).cast("int")


def trusted_ids(labels: DataFrame, most: int = TRUSTED_TEXTS) -> DataFrame:
    """Ids of texts labelled good and not toxic, about ``most`` of them, taken by a hash of the id.

    An id with contradictory labels is not trusted.
    """
    good = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id"))
    share = min(1.0, most / max(1, good.count()))
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def gram_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each bucket, the log of its frequency in trusted texts over that in all texts.

    The corpus is counted whole. Without trusted texts every ratio is 0.
    """
    # At most about TRUSTED_TEXTS ids, whatever the size of the tables.
    trusted = F.broadcast(trusted_ids(labels).withColumn("trusted", F.lit(1)))
    pair = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("following"))
    seen = (docs.select("doc_id", "text").join(trusted, "doc_id", "left")
            .select("trusted", words(F.col("text")).alias("words"))
            .select("trusted", F.explode(pair).alias("pair"))
            .select("trusted", F.explode(F.array(word_bucket(F.col("pair.word")),
                                                 pair_bucket(F.col("pair.word"), F.col("pair.following"))))
                    .alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).collect())
    everywhere, target = [0] * BUCKETS, [0] * BUCKETS
    for bucket, total, good in seen:
        everywhere[bucket] = total
        target[bucket] = good
    if not any(target):
        return [0.0] * BUCKETS
    share = sum(target) / sum(everywhere)
    return [math.log((t / share + PRIOR_GRAMS) / (e + PRIOR_GRAMS)) for t, e in zip(target, everywhere)]


def rate_quality(docs: DataFrame, ratios: list[float], lowest: float = LOWEST_RATIO) -> DataFrame:
    """Adds the counts, the mean log-ratio ``trust`` and the decision ``kept`` to every row.

    ``word_chars`` counts the characters in words, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in repeated windows of three. Under 50
    words, or with more than half of them repeated, a text is ``base_failed``.
    A null text counts as empty. Columns named like the new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The ratios reach the tasks as one constant.
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    following = lambda i: F.get("_hashes", i + 1)

    def ratio(word: Column, i: Column) -> Column:
        pair = F.xxhash64(word, following(i)).bitwiseAND(BUCKETS - 1).cast("int")
        return F.get(table, word.bitwiseAND(BUCKETS - 1).cast("int")) + F.get(table, pair)

    # Each window of three words becomes one number: its hash above, its place
    # in the text below. Sorting brings equal windows together.
    def window(word: Column, i: Column) -> Column:
        found = F.shiftrightunsigned(F.xxhash64(word, following(i), F.get("_hashes", i + 2)), 1)
        return found.bitwiseAND(-F.col("_places")).bitwiseOR(i)

    equal = lambda one, other: one.bitwiseXOR(other) < F.col("_places")
    repeated = F.filter("_windows", lambda w, i: (equal(w, F.get("_windows", i - 1))
                                                  | equal(w, F.get("_windows", i + 1))))
    # A repeated window covers its three words, or those up to the next one.
    covered = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.get("_repeated", i + 1) - at))
    total = lambda values, zero: F.aggregate(values, zero, lambda sum_, value: sum_ + value)
    n_words = F.size("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs
            .withColumns({"_parts": spaced(F.col("text")),
                          "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
            .withColumn("_words", F.array_remove("_parts", ""))
            .withColumns({"_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
                          "_places": F.coalesce(F.call_function(
                              "shiftleft", F.lit(1).cast("long"), F.length(F.bin(n_words))), F.lit(1).cast("long")),
                          "n_words": n_words.cast("long"),
                          "word_chars": (F.length(text) + 1 - F.size("_parts")).cast("long"),
                          "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long"),
                          "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
            .withColumns({"_windows": F.sort_array(F.transform(
                              F.slice("_hashes", 1, F.greatest(n_words - 2, F.lit(0))), window)),
                          "trust": total(F.transform("_hashes", ratio), F.lit(0.0)) / F.greatest(2 * n_words, F.lit(1))})
            .withColumn("_repeated", F.sort_array(F.transform(
                repeated, lambda w: w.bitwiseAND(F.col("_places") - 1))))
            .withColumn("n_repeat_words", total(covered, F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            # A filter on the decision must not be moved below the columns it is made of, which
            # would write all their expressions out in it; a term bound to the task holds it here.
            .withColumn("kept", ~F.col("base_failed") & (F.col("trust") >= lowest) & (F.spark_partition_id() >= 0))
            .drop("_parts", "_words", "_lines", "_hashes", "_places", "_windows", "_repeated"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates all documents against those that people labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = gram_ratios(docs, read_table(spark, tables_dir, "labels"))
    return rate_quality(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "trust")
