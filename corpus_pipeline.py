"""Prepares a document corpus for training: from raw documents to packed token sequences.

Each stage works on all documents that the one before it kept. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.decontamination import with_leaks
from barflow.llm.language import UNKNOWN, identify_languages
from barflow.llm.near_duplicates import near_duplicates
from barflow.llm.packing import pack_documents
from barflow.llm.quality import gram_ratios, rate_quality
from barflow.llm.tokens import default_tokenizer
from barflow.operators.ids import with_consecutive_ids
from barflow.session import work_dir
from barflow.sources.tables import read_table


#: Numbers the rows of documents while copies are looked for.
_ROW = "_row_id"


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tells each text's language, and drops texts without a letter, which have none; nulls and empty ones too.

    The language that the network finds becomes the document's ``lang`` where that is missing.
    """
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), docs)
    known = found.where(F.coalesce(F.col("lang_pred") != UNKNOWN, F.lit(True)))
    return known.select(*[F.coalesce("row.lang", "lang_pred").alias("lang") if name == "lang" else F.col("row")[name].alias(name)
                          for name in docs.columns])


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that fail the quality rules or don't read like those labelled as good; nulls and empty ones too."""
    ratios = gram_ratios(docs, read_table(spark, sf_dir, "labels"))
    return rate_quality(docs.select(F.struct("*").alias("row"), "text"), ratios).where("kept").select("row.*")


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest id that no other row has.

    Each row is judged by its own text: of rows that share an id or have none,
    all stay that are no copies. Texts without words are
    copies of nothing.
    """
    several = (docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
               .unionByName(docs.where("doc_id IS NULL").select("doc_id").limit(1)).checkpoint())
    rows = docs.withColumn(_ROW, F.col("doc_id").cast("long"))
    if not several.isEmpty():
        shared = docs.alias("d").join(several.alias("s"), F.expr("d.doc_id <=> s.doc_id"), "left_semi")
        highest = docs.agg(F.max("doc_id")).first()[0] or 0
        numbered, _ = with_consecutive_ids(shared, max(highest, 0), _ROW)
        rows = rows.join(several, "doc_id", "left_anti").where("doc_id IS NOT NULL").select(rows.columns).unionByName(numbered)
    found = near_duplicates(rows.select(F.col(_ROW).alias("doc_id"), "text"))
    copies = found.where("NOT kept").select(F.col("doc_id").alias(_ROW)).checkpoint()
    return rows.join(copies, _ROW, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage. Null and empty texts hold none."""
    found = with_leaks(docs.select(F.struct("*").alias("row"), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of several context sizes, one row per piece of a document.

    A null or empty text is packed too, as its end alone.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("quality", good_texts),
    ("near_duplicates", single_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is written and read again."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
