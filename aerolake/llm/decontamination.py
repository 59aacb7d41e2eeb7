"""Benchmark decontamination: find benchmark items in documents, also with other numbers and names.

Texts are read as templates.  Words are lower-cased and freed of punctuation at
their ends; numbers, units after a number, and names (capitalised words inside a
sentence) become typed placeholders, whose original values are kept as slots.
Windows of five template words are hashed and joined with those of the benchmark.
Capitals don't always mark names, as in headings or texts in one case, so each window
is also hashed with its names as literal words; and since a capitalised word that starts
a sentence may be a name, once more with such words as names.  It counts if any hash is found.

Windows of one item that lie at the same shift in a document form a run.  Within a run,
changed names must be consistent: one name of the item is replaced by one name of the
document, and the other way round.  A changed word at a sentence start that fits no such
replacement discounts only the windows that hold it.  Numbers and units may change freely, since new values
often coincide.  A document contains an item when its
consistent runs cover at least 80 % of the item's windows.

Common phrases occur in many items and documents.  A document with 80 % of an item's windows has at
least one of any set that holds more than 20 % of them, so only the item's rarest windows
are used to find its documents.  The other windows are compared in these documents alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import documents, stored
from aerolake.llm.words import Texts, mixed, slices

WINDOW = 5
SIMILARITY = 0.8
#: A window needs this many literal words, since placeholders alone match anything.
LITERAL_WORDS = 2
#: Shorter items are common phrases, which say nothing about where a document comes from.
SHORTEST_ITEM = 10
#: Distinct benchmark windows that one pass over the documents looks for (8 bytes each).
BLOCK_WINDOWS = 4_000_000
#: Bytes of text whose windows a task holds at once; they take about sixty times as much memory.
SEARCHED_BYTES = 200_000

#: ``START`` is a capitalised word at the start of a sentence: a name or not.
NUMBER, UNIT, NAME, START = 1, 2, 3, 4
#: Each reading of a text replaces the kinds up to this one by placeholders.
READINGS = (UNIT, NAME, START)
UNITS = """% $ € £ ° °c °f mm cm m km in inch inches ft foot feet yd yard yards mile miles mph kmh km/h
mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
ml cl l litre litres liter liters gallon gallons cup cups ms s sec second seconds min minute minutes
h hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent
w kw kwh v a hz khz mhz ghz kb mb gb tb""".split()

DIGIT = np.isin(np.arange(256), list(b"0123456789"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}`*_-"))
SENTENCE_END = np.isin(np.arange(256), list(b".!?:"))


def _lowered(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with ASCII and Latin-1 capitals made small, and where a capital starts."""
    after = np.concatenate((raw[1:], [0]))
    ascii_capital = (raw >= 65) & (raw <= 90)
    latin_capital = (raw == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)
    second = np.concatenate(([False], latin_capital[:-1]))
    return raw + ((ascii_capital | second) * np.uint8(32)), ascii_capital | latin_capital


def _unit_hashes() -> np.ndarray:
    units = Texts(pa.array([u.encode() for u in UNITS]))
    return np.sort(units.hashes(units.offsets[:-1], units.offsets[1:]))


def marked_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash of the lower-cased word, and kind (0 for a literal) of every word."""
    starts, ends = texts.words
    row = texts.word_text
    if not len(starts):
        return row, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lowered, capital = _lowered(texts.raw)
    solid = np.append(np.flatnonzero(~PUNCTUATION[texts.raw]), len(texts.raw) + 1)
    core = solid[np.searchsorted(solid, starts)]
    bare = core < ends  # words of punctuation alone stay as they are
    core_end = np.where(bare, solid[np.searchsorted(solid, ends) - 1] + 1, ends)
    core = np.where(bare, core, starts)
    words = texts.hashes(core, core_end, lowered)
    digits = np.concatenate(([0], np.cumsum(DIGIT[texts.raw])))
    number = digits[core_end] > digits[core]
    lines = np.concatenate(([0], np.cumsum(texts.raw == 10)))
    inner = np.zeros(len(starts), bool)  # follows another word of the same sentence
    inner[1:] = (row[1:] == row[:-1]) & ~SENTENCE_END[texts.raw[ends[:-1] - 1]] & (lines[starts[1:]] == lines[ends[:-1]])
    unit = inner & np.isin(words, UNIT_HASHES) & np.concatenate(([False], number[:-1]))
    return row, words, np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital[core], np.where(inner, NAME, START), 0)))


UNIT_HASHES = _unit_hashes()


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place of the first word, hash, slots and ``free`` of each window with enough literal words.

    A window is returned once per reading that differs: with its names as literal words, as placeholders,
    and as placeholders together with the capitalised words at sentence starts.  Slots hold all words, whatever
    the reading; their last two bits are 1 for numbers and units, 2 for sentence starts, else 0.
    ``free`` tells whether enough literal words are left beside the names.
    """
    row, words, kind = marked_words(texts)
    n = max(len(words) - WINDOW + 1, 0)
    slots = (words & ~np.uint64(3) | np.array([0, 1, 1, 0, 2], np.uint64)[kind]).view(np.int64)

    def in_window(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[WINDOW:][:n] - total[:n]

    whole = row[WINDOW - 1:][:n] == row[:n]
    free = in_window((kind == 0) | (kind == START)) >= LITERAL_WORDS
    places, hashes = [], []
    for last in READINGS:
        replaced = (kind > 0) & (kind <= last)
        template = np.where(replaced, mixed(np.minimum(kind, NAME).astype(np.uint64)), words)
        at = whole & (in_window(~replaced) >= LITERAL_WORDS)
        at = np.flatnonzero(at if last == READINGS[0] else at & (in_window(kind == last) > 0))
        found = np.zeros(len(at), np.uint64)
        for step in range(WINDOW):
            found = mixed(found + template[at + step])
        places.append(at)
        hashes.append(found.view(np.int64))
    at = np.concatenate(places)
    return row[at], at - np.searchsorted(row, row[at]), np.concatenate(hashes), slots[at[:, None] + np.arange(WINDOW)], free[at]


WINDOW_SCHEMA = "place long, template long, slots array<long>, free boolean"


def _window_rows(ids: pa.Array, name: str, found: tuple, keep=slice(None)) -> pa.RecordBatch:
    row, place, template, slots, free = (part[keep] for part in found)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(slots.ravel()), WINDOW).cast(pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(place), pa.array(template), lists, pa.array(free)],
                                      [name, "place", "template", "slots", "free"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_id, place, template, slots, free)`` of all items."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, SEARCHED_BYTES):
                yield _window_rows(part["item_id"], "item_id", windows(Texts(part["text"])))

    return (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, f"item_id long, {WINDOW_SCHEMA}"))


def matching_windows(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(doc_id, place, template, slots, free)`` of the document windows whose template is among ``wanted``."""
    wanted = np.sort(wanted)

    def run(batches):
        # Most windows are told apart by 24 bits of their hash, the rest by a search.
        mask = np.int64(2 ** 24 - 1)
        marked = np.zeros(2 ** 24, bool)
        marked[wanted & mask] = True
        for batch in batches:
            for part in slices(batch, SEARCHED_BYTES):
                found = windows(Texts(part["text"]))
                keep = np.flatnonzero(marked[found[2] & mask])
                keep = keep[np.isin(found[2][keep], wanted)]
                if len(keep):
                    yield _window_rows(part["doc_id"], "doc_id", found, keep)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, f"doc_id long, {WINDOW_SCHEMA}"))


#: The words of a joined window that differ between item (ours) and document (theirs); literal words never do.
CHANGES = """filter(zip_with(slots, doc_slots, (ours, theirs) -> struct(shiftright(ours, 2) AS ours, shiftright(theirs, 2) AS theirs,
    (ours | theirs) & 3 AS kind)), c -> c.ours <> c.theirs)"""
#: Two changes that replace one name by two, or two names by one.
CLASH = "(a.ours = b.ours) <> (a.theirs = b.theirs)"


def rarest_windows(items: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """``(item_id, template)`` of the windows of which every document that contains the item has at least one.

    These are the places with the fewest matches in ``found``: just more than an item may lack, of all its
    places and again of those with enough literal words beside their names.
    """
    counts = found.groupBy("template").agg(F.count("*").alias("n"))
    places = (items.join(counts, "template", "left")
              .groupBy("item_id", "place").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"), F.max("free").alias("free"),
                                               F.collect_set("template").alias("templates")))
    item, free = Window.partitionBy("item_id"), Window.partitionBy("item_id", "free")
    spare = [F.floor((1 - similarity) * F.count("*").over(w) + 1e-9) + 1 for w in (item, free)]
    return (places.withColumn("of_all", F.row_number().over(item.orderBy("n", "place")) <= spare[0])
            .withColumn("of_free", F.col("free") & (F.row_number().over(free.orderBy("n", "place")) <= spare[1]))
            .where("of_all OR of_free").select("item_id", F.explode("templates").alias("template")).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity, exact)``: the benchmark items that each document contains.

    ``similarity`` is the share of the item's windows found in consistent runs: of all, or of those with enough
    literal words beside their names if that share is larger.  ``exact`` tells whether all words found are the
    item's own, apart from case.  Null and empty texts contain nothing and
    are found nowhere, nor are items with fewer than ``SHORTEST_ITEM`` words.  Repeated items are reported under each id, repeated
    documents once.  Benchmarks of any size are searched, in passes of ``BLOCK_WINDOWS`` windows.
    """
    benchmark = benchmark.where(F.regexp_count("text", F.lit(r"\S+")) >= SHORTEST_ITEM)
    items = stored(benchmark_windows(benchmark), "benchmark-windows")
    templates_ = items.select("template").distinct()
    blocks = max(1, -(-templates_.count() // BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        part = templates_.where(F.pmod(F.xxhash64("template"), F.lit(blocks)) == block).toPandas()
        matches = matching_windows(docs, part["template"].to_numpy(np.int64))
        found = matches if found is None else found.union(matches)
    found = stored(found, "matching-windows")  # few rows, and read several times below
    counts = [F.countDistinct("place"), F.countDistinct(F.when(F.col("free"), F.col("place")))]
    sizes = items.groupBy("item_id").agg(counts[0].alias("n_windows"), counts[1].alias("n_free"))
    candidates = found.select("doc_id", "template").join(rarest_windows(items, found, similarity), "template")
    wanted = (candidates.select("doc_id", "item_id").distinct().join(items, "item_id")
              .select(F.col("doc_id").alias("in_doc"), "item_id", F.col("template").alias("item_template"), "place", "slots", "free"))
    pairs = (found.select("doc_id", "template", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots"))
             .join(wanted, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("template") == F.col("item_template")))
             .select("doc_id", "item_id", (F.col("doc_place") - F.col("place")).alias("shift"), "place", "free",
                     F.expr(CHANGES).alias("changes")))
    runs = (pairs.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("place", "free", "changes")).alias("windows"))
            .withColumn("names", F.expr("filter(array_distinct(flatten(windows.changes)), c -> c.kind <> 1)"))
            .where(f"NOT exists(names, a -> a.kind = 0 AND exists(names, b -> b.kind = 0 AND {CLASH}))")
            .withColumn("windows", F.expr(f"""filter(windows, w -> NOT exists(w.changes, a -> a.kind = 2
                AND exists(names, b -> {CLASH})))""")))
    return (runs.select("doc_id", "item_id", F.explode("windows").alias("window")).select("doc_id", "item_id", "window.*")
            .groupBy("doc_id", "item_id").agg(counts[0].alias("found"), counts[1].alias("found_free"),
                                              (F.max(F.size("changes")) == 0).alias("exact"))
            .join(sizes, "item_id")
            .withColumn("similarity", F.expr("greatest(found / n_windows, found_free / nullif(n_free, 0))"))
            .where(F.col("similarity") >= similarity).select("doc_id", "item_id", "similarity", "exact"))


def document_leaks(spark, root: str) -> DataFrame:
    """Items of the benchmark table that documents under ``root`` contain."""
    return contaminated(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
