"""Detection of benchmark questions in documents, also with changed numbers and names.

Numbers, names and units of measurement become typed placeholders, so a
question keeps its template when its details change.  Windows of five template
words are joined by hash between documents and benchmark.  Matches then have
to fit together: at one distance between the two texts, a detail of the
question must have the same counterpart in the document everywhere.

Names are known by their capitals, which a copy in other letter case lacks or
has everywhere.  So a second set of windows takes names as plain words and
ignores case; one of the sets has to cover the question.

Before the join, a bit filter with a fixed size drops the document windows
that no question has, so that little is shuffled however long the documents
are.  The filter never drops a true match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows

WINDOW = 5
MIN_COVERAGE = 0.8
#: Words that a window must have besides placeholders.
MIN_PLAIN = 2
FILTER_BITS = 2**25
MARKS = ".,;:!?\"'()[]{}<>#*$%&|"
UNITS = frozenset("""mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz pound pounds
    ounce ounces gram grams ton tons ml cl l liter liters litre litres gallon gallons ms s sec second seconds min minute
    minutes h hr hour hours day days week weeks month months year years meter meters metre metres kilometer kilometers
    kilometre kilometres kilogram kilograms degrees dollar dollars euro euros cent cents percent mph kph""".split())


POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
SOLID = np.ones(0x110000, bool)
#: Scripts written without blanks (Thai to Khmer, Chinese, Japanese): each character is a word.
ALONE = np.zeros(0x110000, bool)
for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
    ALONE[first:last + 1] = True
SOLID[[c for c in range(0x110000) if chr(c).isspace()] + [ord(c) for c in MARKS]] = False
DIGITS = np.array([chr(c).isdigit() for c in range(0x110000)])
NUMBER, UNIT, NAME = 1, 3, 5  # odd codes are placeholders, even ones plain words
#: Sets the hashes of windows without names apart from the others.
ANY_CASE = np.uint64(0x5851F42D4C957F2D)


def _word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and even hashes of the words, given the characters of a text."""
    solid = np.concatenate(([False], SOLID[codes], [False]))
    alone = np.concatenate(([False], ALONE[codes], [False]))
    edge = (solid[1:] != solid[:-1]) | alone[1:] | alone[:-1]
    starts, ends = np.flatnonzero(edge & solid[1:]), np.flatnonzero(edge & solid[:-1])
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    at = np.flatnonzero(solid[1:-1])
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(at)) - np.repeat(firsts, sizes)
    hashes = np.add.reduceat(codes[at] * POWERS[place % len(POWERS)], firsts)
    return starts, ends, (hashes ^ (hashes >> np.uint64(29))) & ~np.uint64(1)


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


UNIT_HASHES = np.sort(np.concatenate([_word_hashes(_characters(u))[2] for u in sorted(UNITS)]))


def _joined(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same words, with numbers written in groups ("1 200", "1,200") and names of several words as one word each."""
    between = text[ends[:-1]]
    close, blank = starts[1:] == ends[:-1] + 1, (between <= 0x20) | (between == 0xA0)
    again = close & (codes[1:] == codes[:-1]) & ((codes[1:] == NUMBER) | ((codes[1:] == NAME) & blank))
    first, last = np.concatenate(([True], ~again)), np.concatenate((~again, [True]))
    return starts[first], ends[last], codes[first]


def template(text: str) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
    """Starts, ends and template codes of a text's words; once with names and once without.

    White space and punctuation divide words.  Words with a digit are numbers,
    and capitalised ones count as names, also where a sentence begins.  A run of
    numbers or names is one placeholder, as a detail can have any number of
    words.  The codes without names don't depend on letter case.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters have longer lower-case forms
        lowered = "".join(c.lower()[0] for c in text)
    codes, low = _characters(text), _characters(lowered)
    starts, ends, hashes = _word_hashes(low)
    if not len(starts):
        return (starts, ends, hashes), (starts, ends, hashes)
    unit = UNIT_HASHES[np.minimum(np.searchsorted(UNIT_HASHES, hashes), len(UNIT_HASHES) - 1)] == hashes
    hashes[unit] = UNIT
    number = np.logical_or.reduceat(DIGITS[codes], starts)
    hashes[number] = NUMBER
    named = np.where((codes[starts] != low[starts]) & ~number, np.uint64(NAME), hashes)
    return _joined(codes, starts, ends, named), _joined(codes, starts, ends, hashes)


def template_windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows that have enough plain words."""
    count = len(codes) - WINDOW + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, details = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for i in range(WINDOW):
        part = codes[i:i + count]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + part
        details += part & np.uint64(1)
    at = np.flatnonzero(details <= WINDOW - MIN_PLAIN)
    return at, hashes[at]


def windows_of(texts: DataFrame, bits=None) -> DataFrame:
    """Template windows of ``id``, ``text``: their place, hash, number in the text, and their details' values.

    ``any_case`` tells the windows that take names as plain words.

    With ``bits``, the broadcast filter of the other side's hashes, only
    windows that may have a partner are returned.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, hashes, totals, any_case, details = [], [], [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            for folded, (starts, ends, codes) in enumerate(template(text or "")):
                at, found = template_windows(codes)
                total = len(at)
                if folded:
                    found = found ^ ANY_CASE
                if bits is not None and len(at):
                    position = found & np.uint64(FILTER_BITS - 1)
                    hit = bits.value[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8) & 1
                    at, found = at[hit == 1], found[hit == 1]
                rows += [row] * len(at)
                totals += [total] * len(at)
                any_case += [folded == 1] * len(at)
                places.append(at)
                hashes.append(found)
                details += [[text[starts[i]:ends[i]].lower() for i in range(a, a + WINDOW) if codes[i] & np.uint64(1)]
                            for a in at.tolist()]
        ids = batch.column(0).take(pa.array(np.array(rows, np.int64)))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int32)),
             pa.array(np.concatenate([*hashes, np.empty(0, np.uint64)]).view(np.int64)),
             pa.array(totals, pa.int32()), pa.array(any_case, pa.bool_()), pa.array(details, pa.list_(pa.string()))],
            ["id", "place", "window", "total", "any_case", "details"])

    return map_rows(texts, convert, "id long, place int, window long, total int, any_case boolean, details array<string>")


def hash_filter(windows: DataFrame) -> np.ndarray:
    """Bits of all ``window`` hashes; its size doesn't depend on their number."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(part)
        bits[start:start + len(part)] = part
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``item_id``, ``coverage``, ``reworded``.

    ``coverage`` is the share of the item's windows found in the document with
    consistent details, and ``reworded`` tells that some of these differ.  Of the
    windows with and without names, the set that is covered better counts.
    Items with fewer than five words, or made of details alone, prove nothing
    and are never reported; nor are null texts and rows without an id.
    """
    items = windows_of(benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"), F.col("text").cast("string")).distinct())
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(items))
    found = windows_of(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")), bits)
    hits = found.select(F.col("id").alias("doc_id"), "window", "any_case", F.col("place").alias("there"),
                      F.col("details").alias("have")).join(
        items.select(F.col("id").alias("item_id"), "window", "place", "total", "any_case", F.col("details").alias("want")),
        ["window", "any_case"])
    aligned = (hits.groupBy("doc_id", "item_id", "any_case", "total", (F.col("there") - F.col("place")).alias("distance"))
               .agg(F.collect_set("place").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("want", "have")))).alias("pairs")))
    fits = F.size("pairs") == F.size(F.array_distinct("pairs.want"))
    return (aligned.where(fits).groupBy("doc_id", "item_id", "any_case", "total")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
                 F.bool_or(F.exists("pairs", lambda p: p["want"] != p["have"])).alias("reworded"))
            .withColumn("coverage", F.col("covered") / F.col("total"))
            .where(F.col("coverage") >= min_coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.bool_or("reworded").alias("reworded")))
