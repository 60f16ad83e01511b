"""Find benchmark questions in a corpus, re-parameterised ones included.

Texts are canonicalised to templates: numbers, names and units of measurement become
typed placeholders. Windows of template words are joined by hash with those of the
benchmark items. A question asked again with other numbers or names has the same
template, provided that every slot value was replaced in the same way throughout; the
check of slot consistency drops changed windows where it was not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import Slice, in_batches, mix, slices

WINDOW = 8
# Words of a window that must not be placeholders: rows of figures are no question. Windows with
# fewer match by their exact words only.
LITERALS = 5
# Windows of a document that must match one item (all of them for an item with fewer).
MATCHES = 3
# Benchmark windows that are sent to the tasks at once, as 8-byte hashes.
BLOCK = 1 << 20

# Units of measurement, as they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg gram grams kilogram kilograms oz "
         "ounce ounces lb lbs pound pounds ton tons tonne tonnes ml l liter liters litre litres gallon gallons s sec "
         "second seconds min minute minutes h hour hours day days week weeks month months year years mph kmh hz khz "
         "mhz ghz w kw kwh j kj cal kcal v volt volts a amp amps pa kpa bar psi k c f degree degrees percent dollar "
         "dollars cent cents euro euros usd eur gbp").split()

_U = np.uint64
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_LETTER = _DIGIT | _UPPER | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_POINT = (_BYTES == 44) | (_BYTES == 46)
_NUMBER, _UNIT, _NAME = _U(1), _U(2), _U(3)


def _in_word(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and points and commas between two digits."""
    inside, digit = _LETTER[data], _DIGIT[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    return inside


def _folded(part: Slice) -> np.ndarray:
    """A hash per word without regard to case: A-Z, and the accented Latin capitals whose
    UTF-8 bytes are C3 80 to C3 9E (C3 97 is a sign)."""
    data = part.data.copy()
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)
    data[accented] += 32
    return replace(part, data=data).hashes(lower=True)


_UNIT_HASHES = np.sort(np.concatenate([_folded(s) for s in slices(pa.array(UNITS), _in_word)]))


def _templates(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The template word and the slot value of every word; the value of a literal is 0.

    The first template has placeholders for numbers and units. The second also has some for
    names: capitalised words inside a sentence. Copies often differ in case or punctuation, so
    names that stand in both texts must match as words too.
    """
    words = _folded(part)
    number = _DIGIT[part.data[part.starts]]
    # What follows a word in the same sentence: a single space lies between them.
    follows = np.zeros(len(words), bool)
    follows[1:] = (part.starts[1:] == part.ends[:-1] + 1) & (part.data[part.starts[1:] - 1] == 32)
    follows[part.bounds[:-1][np.diff(part.bounds) > 0]] = False
    unit = follows & np.isin(words, _UNIT_HASHES)
    unit[1:] &= number[:-1]
    name = _UPPER[part.data[part.starts]] & follows
    for kind in (np.select([number, unit], [_NUMBER, _UNIT], _U(0)),
                 np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], _U(0))):
        yield np.where(kind > 0, mix(kind), words), np.where(kind > 0, words, _U(0))


def _runs(part: Slice, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the first word and the text of every window of ``n`` words."""
    windows, bounds = part.ngrams(hashes, n)
    counts = np.diff(bounds)
    first = np.arange(len(windows)) + np.repeat(part.bounds[:-1] - bounds[:-1], counts)
    return windows, first, np.repeat(np.arange(len(part)), counts)


def _windows(texts: pa.Array, short: list[int]) -> Iterator[
        tuple[Slice, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Per slice and kind of window: its number of words, the window hashes, first word of each,
    the text of each, and the slot values of all words. Windows of exact words have no slots:
    those with few literals, and those of each length in ``short``."""
    for part in slices(texts, _in_word):
        if not len(part.starts):
            continue
        plain = None
        for template, slots in _templates(part):
            windows, first, text = _runs(part, template, WINDOW)
            literal = np.concatenate(([0], np.cumsum(slots == 0)))
            telling = literal[first + WINDOW] - literal[first] >= LITERALS
            if plain is None:
                words = np.where(slots > 0, slots, template)
                if not telling.all():
                    yield part, WINDOW, _runs(part, words, WINDOW)[0][~telling], first[~telling], text[~telling], None
            else:
                telling &= windows != plain
            plain = windows
            yield part, WINDOW, windows[telling], first[telling], text[telling], slots
        for n in short:
            yield part, n, *_runs(part, words, n), None


def _window_table(texts: DataFrame, key: str, wanted: dict[int, np.ndarray] | None) -> DataFrame:
    """(key, hash, n_words, at, slots) of the windows; slots is empty for exact words. A text under
    ``WINDOW`` words is one window. With ``wanted``, sorted hashes by number of words, the table
    has the windows in it instead, those under ``WINDOW`` words once per text."""
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)
    short = [n for n in (range(1, WINDOW) if wanted is None else wanted) if n < WINDOW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, n, windows, first, text, slots in _windows(batch["text"], short):
                if shared is None:
                    kept = (n == WINDOW) | (np.diff(part.bounds)[text] == n)
                elif n in shared.value:
                    near = np.searchsorted(shared.value[n], windows)
                    kept = shared.value[n][np.minimum(near, len(shared.value[n]) - 1)] == windows
                else:
                    continue
                windows, first, text = windows[kept], first[kept], text[kept]
                if n < WINDOW:
                    once = np.unique(windows ^ mix(text.astype(_U)), return_index=True)[1]
                    windows, first, text = windows[once], first[once], text[once]
                width = 0 if slots is None else WINDOW
                values = np.zeros(0, np.int64) if slots is None else slots[first[:, None] + np.arange(WINDOW)].ravel().view(np.int64)
                ends = np.arange(len(windows) + 1, dtype=np.int32) * np.int32(width)
                yield from in_batches(pa.RecordBatch.from_arrays([
                    batch[key].take(pa.array(text + part.first)), pa.array(windows.view(np.int64)),
                    pa.array(np.full(len(windows), n, np.int32)), pa.array(first - part.bounds[text]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["key", "hash", "n_words", "at", "slots"]))

    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "key long, hash long, n_words int, at long, slots array<long>")


def _templates_of(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The benchmark's templates and the items that have each of them.

    The first table has a row per window of a template: template, place (the window's number),
    item_at (its first word), hash and n_words. The second has a row per item text: template,
    item_id, item_slots (the slot values of every window by place), exact (no window has slots)
    and n_places, the windows that make up a whole copy: those with slots, or all if exact.
    """
    texts = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("string")).withColumn("key", F.xxhash64("text"))
    windows = _window_table(texts.select("key", "text").dropDuplicates(["key"]), "key", None)
    filled = windows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "hash", "n_words", "slots"))).alias("w"))
    filled = filled.withColumn("template", F.xxhash64("w.at", "w.hash")).checkpoint()
    templates = filled.groupBy("template").agg(F.first(F.arrays_zip("w.at", "w.hash", "w.n_words")).alias("w"))
    templates = templates.select("template", F.posexplode("w").alias("place", "w")).select(
        "template", "place", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash"), F.col("w.n_words").alias("n_words"))
    exact = ~F.exists("w", lambda w: F.size(w["slots"]) > 0)
    whole = F.filter("w", lambda w: F.col("exact") | (F.size(w["slots"]) > 0))
    items = texts.select("item_id", "key").distinct().join(filled.withColumn("exact", exact), "key").select(
        "template", "item_id", F.col("w.slots").alias("item_slots"), "exact",
        F.size(F.array_distinct(F.transform(whole, lambda w: w["at"]))).alias("n_places"))
    return templates.checkpoint(), items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document contains: doc_id, item_id, n_windows (windows
    that match) and reworded (some number, name or unit differs).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A document contains an item
    if ``MATCHES`` windows match in a consistent way, or all windows of a shorter item. This
    holds for text that many items share, too: a document with a question contains all the
    items that ask it with other values, and one with instructions that are part of every
    item's text contains every item. Windows of mostly numbers, names and units match by their
    exact words, and so does an item under ``WINDOW`` words, which must be there as a whole.
    Words are compared without case and punctuation, so a very short item is found wherever its
    words follow each other. Empty and NULL texts match nothing. Rows with the same doc_id are one document, and so are rows with
    the same item_id; those with a NULL id are left out. Other columns are ignored; empty
    tables give no rows.
    """
    templates, items = _templates_of(benchmark)
    hashes = templates.select("hash", "n_words").distinct()
    blocks = max(1, -(-hashes.count() // BLOCK))
    found = None
    for i in range(blocks):
        block = hashes.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == i).toArrow()
        if len(block):
            hashed, n_words = block["hash"].to_numpy().view(_U), block["n_words"].to_numpy()
            wanted = {int(n): np.sort(hashed[n_words == n]) for n in np.unique(n_words)}
            part = _window_table(docs.where("doc_id is not null"), "doc_id", wanted)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.limit(0).select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("item_id"),
                                    F.lit(0).cast("long").alias("n_windows"), F.lit(False).alias("reworded"))

    # One row per place where a template would begin in the document, then one per item that has
    # it: however many items share a template, its windows are matched once.
    starts = found.drop("n_words").withColumnRenamed("key", "doc_id").join(templates, "hash").groupBy(
        "doc_id", "template", (F.col("at") - F.col("item_at")).alias("start")).agg(
        F.collect_set(F.struct("place", "item_at", "slots")).alias("hits"))

    def values(hit: Column) -> Column:
        """The slots of a window: the item's value and the document's."""
        pairs = F.zip_with(F.get("item_slots", hit["place"]), hit["slots"],
                           lambda item, doc: F.struct(item.alias("item"), doc.alias("doc")))
        return F.filter(pairs, lambda s: s["doc"] != 0)

    # Unchanged windows always count. The others count if each value of the item stands for one
    # value of the document; two values of the item may have become equal.
    windows = F.transform("hits", lambda hit: F.struct(
        hit["item_at"].alias("at"), (F.size(hit["slots"]) > 0).alias("slotted"), values(hit).alias("filled")))
    changed = lambda w: F.exists(w["filled"], lambda s: s["item"] != s["doc"])
    matched = starts.join(items, "template").withColumn("windows", windows).withColumn(
        "filled", F.array_distinct(F.flatten(F.transform(F.filter("windows", changed), lambda w: w["filled"]))))
    consistent = F.size(F.array_distinct("filled.item")) == F.size("filled")
    matched = matched.withColumn(
        "counted", F.when(consistent, F.col("windows")).otherwise(F.filter("windows", lambda w: ~changed(w))))
    whole = F.filter("counted", lambda w: F.col("exact") | w["slotted"])
    return (
        matched.where(F.size("counted") > 0).select(
            "doc_id", "item_id", F.size(F.array_distinct("counted.at")).cast("long").alias("n_windows"),
            (F.size("filled") > 0).alias("reworded"),
            (F.size(F.array_distinct(F.transform(whole, lambda w: w["at"]))) == F.col("n_places")).alias("whole"))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("n_windows").alias("n_windows"), F.max("reworded").alias("reworded"), F.max("whole").alias("whole"))
        .where((F.col("n_windows") >= MATCHES) | F.col("whole"))
        .select("doc_id", "item_id", "n_windows", "reworded")
    )
