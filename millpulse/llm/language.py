"""Language identification by fusing evidence with Bayes' rule.

For every candidate language, four pieces of evidence are multiplied:

* the likelihood of the text under the language's byte trigrams,
* the language that the page or record declares, which is right most of the time,
* the address suffix, by how often each language has it,
* the host's prior: how its texts spread over languages, smoothed towards its domain,
  whose prior is smoothed towards that of all texts.

The last two come from grouped counts of what the texts alone suggest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import SLICE_BYTES, buffers
from millpulse.session import ensure_checkpoint_dir

UNKNOWN = "und"
CELLS = 1 << 15  # hashed trigrams
# Log-likelihood per trigram of text in no known language.
OTHER = -11.5
OTHER_PRIOR = -7.0  # logarithm of the chance of such a text before reading it
# Neighbouring trigrams overlap, so each one counts for a third.
TRIGRAM_WEIGHT = 1 / 3
DECLARED_RIGHT = 0.9
UNSEEN = 0.05  # share of a language's trigrams that are spread over all cells
SMALL_TABLE = 100_000  # hosts or suffixes that are broadcast; more are joined by a shuffle
SMOOTHING = 10.0  # rows that the prior of the level above counts for

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of the texts: its first row, the trigram cells in order, their bounds per text."""
    data, offsets = buffers(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row:last + 1] - offsets[row]
        x = _LOWER[data[offsets[row]:offsets[last]]]
        cell = ((x[:-2] | x[1:-1] << 8 | x[2:] << 16) * np.uint32(2654435761)) >> np.uint32(17)
        whole = np.ones(len(cell), bool)
        for back in (1, 2):  # not across two texts
            edges = own[1:-1] - back
            whole[edges[(edges >= 0) & (edges < len(cell))]] = False
        counts = np.concatenate(([0], np.cumsum(whole)))
        yield row, cell[whole], counts[np.clip(own, 0, len(cell))]
        row = last


def train_trigrams(docs: DataFrame, languages: Sequence[str], text: str = "text", language: str = "lang") -> np.ndarray:
    """Log-likelihoods of the trigram cells, a row per language, from all labelled texts.

    Only the summed counts reach the driver: at most ``CELLS`` per language.
    """
    places = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col(language)).cast("int")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * CELLS, np.int64)
        for batch in batches:
            own = (batch["place"].to_numpy() - 1) * CELLS
            for row, cell, bounds in _trigrams(batch["text"]):
                total += np.bincount(cell + np.repeat(own[row:row + len(bounds) - 1], np.diff(bounds)), minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "n"])

    sums = (
        docs.select(F.col(text).cast("string").alias("text"), places.alias("place")).where("place > 0")
        .mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(len(languages) * CELLS)
    counts[sums["cell"].to_numpy()] += sums["n"].to_numpy()
    counts = counts.reshape(len(languages), CELLS)
    return np.log((1 - UNSEEN) * counts / np.maximum(counts.sum(1, keepdims=True), 1) + UNSEEN / CELLS)


def _priors(found: DataFrame, languages: int) -> tuple[DataFrame, DataFrame]:
    """(host, _host_prior) and (suffix, _suffix_score): arrays of logarithms, a place per language."""
    n = [f"n{i}" for i in range(languages)]
    hosts = found.where("guess >= 0").groupBy("host", "domain", "suffix").agg(
        *[F.count(F.when(F.col("guess") == i, 1)).alias(c) for i, c in enumerate(n)]).checkpoint()

    def smoothed(table: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
        keys = [c for c in table.columns if c not in n]
        table = table.join(above, on) if on else table.join(F.broadcast(above))
        rows = sum(F.col(c) for c in n)
        return table.select(*keys, *[((F.col(c) + SMOOTHING * F.col(f"p{i}")) / (rows + SMOOTHING)).alias(f"q{i}")
                                     for i, c in enumerate(n)]).withColumnsRenamed({f"q{i}": f"p{i}" for i in range(languages)})

    sums = [F.sum(c).alias(c) for c in n]
    rows = sum((F.sum(c) for c in n), F.lit(0))
    overall = hosts.agg(*[((F.sum(c) + 1) / (rows + languages)).alias(f"p{i}") for i, c in enumerate(n)])
    domains = smoothed(hosts.groupBy("domain").agg(*sums), overall, [])
    by_host = smoothed(hosts.groupBy("host", "domain").agg(*sums), domains, ["domain"])
    # A suffix that a language never has gets the share it has among all texts, once.
    all_rows = hosts.agg(*[F.sum(c).alias(f"all{i}") for i, c in enumerate(n)])
    everything = sum(F.col(f"all{i}") for i in range(languages))
    suffixes = hosts.groupBy("suffix").agg(*sums).join(F.broadcast(all_rows)).select(
        "suffix", F.array(*[F.log((F.col(c) + sum(F.col(x) for x in n) / everything) / (F.col(f"all{i}") + 1))
                            for i, c in enumerate(n)]).alias("_suffix_score"))
    return by_host.select("host", F.array(*[F.log(f"p{i}") for i in range(languages)]).alias("_host_prior")), suffixes


def identify_language(docs: DataFrame, model: np.ndarray, languages: Sequence[str], text: Column,
                      declared: Column | None = None, host: Column | None = None, suffix: Column | None = None,
                      min_confidence: float = 0.5) -> DataFrame:
    """Add ``language`` and ``confidence`` (its posterior probability) to every row; columns
    of these names are replaced. ``model`` comes from ``train_trigrams``.

    The language is 'und' (undetermined) for NULL texts and those under three bytes, for text
    that no known language explains, and where no language reaches ``min_confidence``. Evidence
    that is NULL or names none of the languages favours none. A host's domain is its
    last two labels. Repeated rows each get an answer; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("language", "confidence")
    columns = [F.col(f"`{c}`") for c in docs.columns]

    @F.arrow_udf("array<double>")
    def text_score(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), len(model) + 1))
        for row, cell, bounds in _trigrams(texts):
            counts = np.diff(bounds)
            for i, likelihood in enumerate(model):
                sums = np.concatenate(([0.0], np.cumsum(likelihood[cell])))
                out[row:row + len(counts), i] = np.diff(sums[bounds])
            out[row:row + len(counts), -1] = counts * OTHER + np.sign(counts) * OTHER_PRIOR / TRIGRAM_WEIGHT
        ends = np.arange(len(texts) + 1, dtype=np.int32) * (len(model) + 1)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel() * TRIGRAM_WEIGHT))

    missing = F.lit(None).cast("string")
    name = F.coalesce(F.lower(missing if host is None else host.cast("string")), F.lit(""))
    seen = (
        docs.withColumn("_score", text_score(F.coalesce(text.cast("string"), F.lit(""))))
        .withColumn("_host", name)
        .withColumn("_suffix", F.coalesce(F.lower(missing if suffix is None else suffix.cast("string")), F.lit("")))
        .withColumn("_declared", F.lower(missing if declared is None else F.substring(declared.cast("string"), 1, 2)))
    )
    best = F.array_position("_score", F.array_max("_score")).cast("int") - 1
    guess = F.when((F.element_at("_score", -1) < 0) & (best < len(model)), best).otherwise(-1)
    hosts, suffixes = _priors(seen.select(
        F.col("_host").alias("host"), F.substring_index("_host", ".", -2).alias("domain"),
        F.col("_suffix").alias("suffix"), guess.alias("guess")), len(model))

    hosts, suffixes = (t.where(f"{c} != ''").withColumnRenamed(c, f"_{c}").checkpoint()
                       for t, c in ((hosts, "host"), (suffixes, "suffix")))
    hosts, suffixes = (F.broadcast(t) if t.count() <= SMALL_TABLE else t for t in (hosts, suffixes))

    known = F.col("_declared").isin(*languages)
    wrong = np.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1))
    declaration = F.array(*[F.when(~known | F.col("_declared").isNull(), 0.0)
                            .when(F.col("_declared") == x, float(np.log(DECLARED_RIGHT))).otherwise(float(wrong)) for x in languages])
    none = F.array(*[F.lit(0.0) for _ in languages])
    beside = declaration
    for part in (F.coalesce("_host_prior", none), F.coalesce("_suffix_score", none)):
        beside = F.zip_with(beside, part, lambda a, b: a + b)
    # Text in another language is as likely there as in the average language.
    average = F.log(F.aggregate("_beside", F.lit(0.0), lambda total, x: total + F.exp(x)) / len(model))
    highest = F.array_max("_all")
    confidence = 1 / F.aggregate("_all", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("_all")))
    place = F.array_position("_all", highest).cast("int")
    clear = (F.element_at("_score", -1) < 0) & (place <= len(model)) & (F.col("confidence") >= min_confidence)
    return (
        seen.join(hosts, "_host", "left").join(suffixes, "_suffix", "left")
        .withColumn("_beside", beside)
        .withColumn("_all", F.zip_with("_score", F.concat("_beside", F.array(average)), lambda a, b: a + b))
        .withColumn("confidence", confidence)
        .withColumn("language", F.when(clear, F.element_at(F.array(*[F.lit(x) for x in languages], F.lit(UNKNOWN)), place))
                    .otherwise(UNKNOWN))
        .select(*columns, "language", "confidence")
    )
