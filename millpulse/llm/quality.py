"""Quality rules whose cutoffs are proven to reject few good documents.

Rules such as the share of symbols or of repeated words need a cutoff. Here labelled good
documents choose it, in every stratum (a language, say) on its own. One half of them
suggests cutoffs for all rules at once, from those that hardly any good document exceeds to
ever stricter ones. The other half, the holdout, counts how many good documents each set of
cutoffs would reject. The exact binomial distribution says whether such a count can be
trusted: a set passes if a true rate of ``max_false_rejection`` would rarely give so few.

Sets are tested from the mildest on, up to the first that fails, so many can be tried without
more risk of a wrong pass, and the allowed risk is divided by the number of strata. With the
given confidence, then, no stratum loses more good documents than allowed. A stratum with too
few labels to prove anything keeps all its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import Slice, mix, slices
from millpulse.session import ensure_checkpoint_dir

WINDOW = 8  # words of a repeated window
# Sets of cutoffs from mild to strict. The first ones lie beyond all suggesting documents, at
# these multiples of the highest value's distance from the median; each later one leaves this
# share of them beyond every rule's cutoff.
STRETCHES = (3.0, 2.0, 1.5, 1.2)
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.003, 0.005, 0.0075, 0.01, 0.015, 0.02, 0.03, 0.05)
SMALL_TABLE = 100_000  # strata whose cutoffs are broadcast; more are joined by a shuffle

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")
# What each rule looks at; high values are bad.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / n_letters",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
    "long words": "word_chars / n_words",
    "short words": "-word_chars / n_words",
}

_U = np.uint64
_VALUES = np.arange(256)
_SPACE = (_VALUES == 32) | ((_VALUES >= 9) & (_VALUES <= 13))
_CAPITAL = (_VALUES >= 65) & (_VALUES <= 90)
_KINDS = {
    "word_chars": ~_SPACE & ((_VALUES & 0xC0) != 0x80),  # the first byte of every character
    "n_symbols": np.isin(_VALUES, list(b"#*$%&|<>")),
    "n_letters": _CAPITAL | ((_VALUES >= 97) & (_VALUES <= 122)),
    "n_capitals": _CAPITAL,
}


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _measure(part: Slice) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of every text of a slice."""
    texts = np.arange(len(part))
    out = {"n_words": np.diff(part.bounds)}
    for name, kind in _KINDS.items():
        out[name] = _per_text(kind[part.data], part.offsets)

    breaks = np.flatnonzero(part.data == 10)
    starts = np.sort(np.concatenate((part.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, part.offsets[1:])))
    filled = np.searchsorted(part.starts, starts) < np.searchsorted(part.starts, ends)
    starts, ends = starts[filled], ends[filled]
    lines = Slice(part.first, part.data, part.offsets, starts, ends, np.searchsorted(starts, part.offsets))
    out["n_lines"] = np.diff(lines.bounds)
    own = np.repeat(texts, out["n_lines"])
    _, first = np.unique(mix(lines.hashes() + own.astype(_U)), return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(own[first], minlength=len(part))

    windows, bounds = part.ngrams(part.hashes(), WINDOW)
    own = np.repeat(texts, np.diff(bounds))
    _, which, times = np.unique(mix(windows + own.astype(_U)), return_inverse=True, return_counts=True)
    at = (np.arange(len(windows)) + (part.bounds[:-1] - bounds[:-1])[own])[times[which] > 1]
    n = len(part.starts) + 1
    covered = np.cumsum(np.bincount(at, minlength=n) - np.bincount(at + WINDOW, minlength=n)) > 0
    out["n_repeat_words"] = _per_text(covered[:-1], part.bounds)
    return out


def measure_texts(docs: DataFrame) -> DataFrame:
    """Replace the column text by counts, all long:

    n_words (runs of other characters than white space), word_chars (their characters),
    n_symbols (``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one), n_repeat_words (words in windows of ``WINDOW`` words that the text has twice
    or more), n_letters and n_capitals (a-z and A-Z). All are 0 for NULL and empty texts.
    """
    others = [f for f in docs.schema.fields if f.name not in (*MEASURES, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {m: np.zeros(batch.num_rows, np.int64) for m in MEASURES}
            for part in slices(batch["text"]):
                for name, values in _measure(part).items():
                    found[name][part.first:part.first + len(part)] = values
            yield pa.RecordBatch.from_arrays(
                [*[batch[i] for i in range(len(others))], *map(pa.array, found.values())], [*[f.name for f in others], *found])

    schema = docs.select(*[F.col(f"`{f.name}`") for f in others], *[F.lit(0).cast("long").alias(m) for m in MEASURES]).schema
    return docs.select(*[F.col(f"`{f.name}`") for f in others], F.col("text").cast("string")).mapInArrow(run, schema)


def binomial_tail(n: int, count: int, rate: float) -> float:
    """The chance of at most ``count`` hits in ``n`` draws that hit at ``rate``; 1 where
    ``count`` reaches the mean, as such counts prove nothing."""
    if count >= n * rate:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(count + 1) - math.lgamma(n - count + 1)
                    + count * math.log(rate) + (n - count) * math.log1p(-rate))
    total = term
    while count and term > total * 1e-17:  # below the mean, terms only fall
        term *= count * (1 - rate) / ((n - count + 1) * rate)
        total += term
        count -= 1
    return total


def _stored(strata: DataFrame) -> DataFrame:
    """Store a table with a row per stratum, and broadcast it in joins if it is small, so that
    a stratum with many documents needn't be gathered."""
    strata = strata.checkpoint()
    return F.broadcast(strata) if strata.count() <= SMALL_TABLE else strata


def choose_cutoffs(good: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """The strictest proven cutoffs of every stratum.

    ``good`` has a row per good document: stratum, values (an array with a place per rule) and
    holdout (whether it tests cutoffs or suggests them). Rows should be independent, so count
    copies once. Returns stratum, cutoffs (NULL if nothing is proven), n (good documents in
    the holdout) and rejected (how many of them the cutoffs reject).
    """
    ensure_checkpoint_dir(good.sparkSession)
    rules = range(len(RULES))
    steps = F.array(F.lit(0.5), *[F.lit(1 - x) for x in LEVELS])  # the median, then from the highest value down

    def cutoffs(found: Column) -> Column:
        median, highest = found[0], found[1]
        return F.concat(F.array(*[median + x * (highest - median) for x in STRETCHES]), F.slice(found, 2, len(LEVELS)))

    suggested = good.where("not holdout").groupBy("stratum").agg(
        F.array(*[F.percentile_approx(F.col("values")[i], steps, 100_000) for i in rules]).alias("_found"),
    ).select("stratum", F.transform("_found", cutoffs).alias("_by_rule"))
    suggested = _stored(suggested)
    over = [F.exists(F.zip_with("values", "_by_rule", lambda v, c: v > F.element_at(c, F.lit(level))), lambda x: x)
            for level in range(1, len(STRETCHES) + len(LEVELS) + 1)]
    tested = good.where("holdout").join(suggested, "stratum").groupBy("stratum").agg(
        F.count("*").alias("n"), F.first("_by_rule").alias("_by_rule"),
        F.array(*[F.count_if(x) for x in over]).alias("_rejected"))
    strata = good.agg(F.count_distinct("stratum").alias("_strata"))

    @F.udf("int")
    def passed(n, rejected, strata):
        for level, count in enumerate(rejected):
            if binomial_tail(n, count, max_false_rejection) > (1 - confidence) / strata:
                return level
        return len(rejected)

    return (
        tested.join(F.broadcast(strata)).withColumn("_passed", passed("n", "_rejected", "_strata"))
        .select("stratum", "n", F.when(F.col("_passed") > 0, F.transform(
            "_by_rule", lambda c: F.element_at(c, F.col("_passed")))).alias("cutoffs"),
                F.when(F.col("_passed") > 0, F.element_at("_rejected", F.col("_passed"))).alias("rejected"))
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: Column, base_failed: Column,
                        max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Measure every document and judge it by the rules.

    ``labels`` has doc_id and quality; 1 marks a good document. ``stratum`` is a column of
    ``docs``, and ``base_failed`` a fixed rule on the ``MEASURES`` that always rejects. Good
    documents which that rule rejects don't count when cutoffs are chosen. Returns one row per
    document: doc_id, stratum, the measures of ``measure_texts``, base_failed and kept.

    NULL strata are one stratum. Labels that are NULL, contradict each other or belong to no
    document are passed over, and documents with equal texts count once in each stratum. NULL and
    empty texts break no rule of their own. Repeated rows are judged alike; an empty table gives
    no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64("text").alias("_hash"), F.col("text").cast("string"))).checkpoint()
    values = F.array(*[F.coalesce(F.try_divide(*[F.expr(x.strip()).cast("double") for x in rule.split("/")]), F.lit(0.0))
                       for rule in RULES.values()])
    measured = measured.withColumn("base_failed", base_failed)

    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("_least"), F.max("quality").alias("_most"))
    good = (
        measured.where(~F.col("base_failed")).join(labels.where("_least = 1 and _most = 1"), "doc_id")
        .groupBy("stratum", "_hash").agg(F.first(values).alias("values"))
        .select("stratum", "values", (F.pmod("_hash", F.lit(2)) == 1).alias("holdout"))
    )
    cutoffs = _stored(choose_cutoffs(good, max_false_rejection, confidence).select("stratum", "cutoffs"))
    beyond = F.exists(F.zip_with(values, F.col("cutoffs"), lambda v, c: v > c), lambda x: x)
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "stratum", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False))).alias("kept"))
