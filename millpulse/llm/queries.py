"""The corpus operators as ready-to-run queries.

Each function takes the session and a folder with one Parquet dataset per table, and
applies one operator with production parameters to its whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpulse.llm.compression import compress_vectors
from millpulse.llm.decontamination import find_leaks
from millpulse.llm.jaccard import ngram_jaccard_join
from millpulse.llm.language import identify_language, train_trigrams
from millpulse.llm.mixing import count_words, mix_sources
from millpulse.llm.quality import apply_quality_rules
from millpulse.llm.repeats import remove_repeats
from millpulse.llm.resampling import resample_towards
from millpulse.llm.secrets import scan_secrets, train_field
from millpulse.llm.sharding import hilbert_shards
from millpulse.llm.topk import top_k
from millpulse.llm.toxicity import score_toxicity, train_toxicity

LANGUAGES = ("de", "en", "es", "fr")
# Weights of each value among its siblings in the training mix; others have weight 1.
MIX_LEVELS = ("form", "lang", "source")
MIX_WEIGHTS = {"form": {"long": 2.0, "short": 3.0}, "lang": {"en": 3.0, "es": 1.5}}
LONG_TEXT = 5000  # characters


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = _table(spark, root, "embeddings")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return ngram_jaccard_join(_table(spark, root, "documents"), n=3, percent=90)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    found = remove_repeats(_table(spark, root, "documents"), 13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"),
                        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document contains, also with other numbers or names."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a training mix of half as many tokens as the corpus has, by
    form (long or short), language and source."""
    docs = _table(spark, root, "documents")
    docs = docs.withColumn("form", F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short"))
    drawn = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.5, max_epochs=4, seed=1)
    return drawn.select("doc_id", *MIX_LEVELS, count_words().alias("n_tokens"), "epoch")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a curve through language, source
    and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "lang", "source")
    return hilbert_shards(docs, ["lang", "source", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve_index")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    model = train_trigrams(_table(spark, root, "documents"), LANGUAGES)
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    shown = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)
    found = identify_language(
        pages, model, LANGUAGES, text=shown,
        declared=F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1),
        host=host, suffix=F.substring_index(host, ".", -1))
    return found.select("page_id", "url", "language", "confidence")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document. A quarter of the documents, by a checksum of the id, is
    held out from training, so that accuracy can be measured on it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, root, "documents").select("doc_id", "text")
    classifier = train_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of the patterns' spans, and
    all spans, those that the model adds included."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_field(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = written(F.filter("spans", lambda s: s["kind"] != "model"))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs for each language that reject at
    most 2 % of good documents. Texts of under 20 words, or with over 30 % of their words in
    repeated passages, always fail."""
    found = apply_quality_rules(
        _table(spark, root, "documents"), _table(spark, root, "labels"), stratum=F.col("lang"),
        base_failed=F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that most resembles the benchmark's texts, by importance."""
    return resample_towards(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10, min_words=20)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector in eight bytes, with its error, the error of all vectors with its label,
    and a digest of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, root, "embeddings"), parts=8, entries=16, rounds=6, keep=["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
