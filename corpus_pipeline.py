"""From raw documents to sharded training data.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``folder`` holds
the other tables, and returns the documents it keeps. ``run`` writes every step's result as
Parquet to the cluster's shared folder and reads it again for the next one.

Stages tell rows apart by a hash of all their columns, so rows that share a doc_id, or have
none, are judged one by one. NULL and empty texts are in no language and leave in the first
stage; the later ones would keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpulse.llm.decontamination import find_leaks
from millpulse.llm.jaccard import ngram_jaccard_join
from millpulse.llm.language import UNKNOWN, identify_language, train_trigrams
from millpulse.llm.mixing import mix_sources
from millpulse.llm.queries import LANGUAGES
from millpulse.llm.sharding import hilbert_shards
from millpulse.session import run_folder


BATCH_BYTES = "8m"  # of texts that a Python worker gets at once; some are very long
BLOCK_NGRAMS = 500_000  # held by a task of the near-duplicate join, twice


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which tells different rows apart, and keep batches of texts small."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.withColumn("_key", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages, and set lang where it was NULL."""
    docs = _keyed(docs).drop("_key")
    found = identify_language(docs, train_trigrams(docs, LANGUAGES), LANGUAGES, text=F.col("text"),
                              declared=F.col("lang"), host=F.col("source"))
    return found.where(F.col("language") != UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "language")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates (80 % of 5-word shingles shared), keep one. Documents without a word
    stay."""
    keyed = _keyed(docs)
    groups = ngram_jaccard_join(keyed.select(F.col("_key").alias("doc_id"), "text"), n=5, percent=80, block_ngrams=BLOCK_NGRAMS)
    rows = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_key")).agg(
        F.first("component_id").alias("_group"), F.count("*").alias("_rows")).checkpoint()
    kept = keyed.join(rows.where("_key != _group or _rows > 1"), "_key", "left_anti")
    # Rows that are equal in every column share a key; where it stands for its group, one of them stays.
    repeated = keyed.join(rows.where("_key = _group and _rows > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def mix_languages_and_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw nine tenths of the tokens, each document once at most, so that English and Spanish
    come closer to their target weights and no source outweighs the others."""
    form = F.when(F.length("text") >= 5000, "long").otherwise("short")
    drawn = mix_sources(docs.withColumn("_form", form), ["_form", "lang", "source"],
                        {"lang": {"en": 3.0, "es": 1.5}}, share=0.9, max_epochs=1, seed=1)
    return drawn.select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in one of 40 shards."""
    return hilbert_shards(docs, ["lang", "source", "n_chars"], 40)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_languages_and_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
