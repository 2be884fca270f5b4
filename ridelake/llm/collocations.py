"""Phrases whose words belong together, from stripes of next-word counts.

A stripe counts, for one prefix of words, which word follows how often.  The stripe
of the empty prefix holds the words themselves and its total is the number of words.
The stripes of prefixes of up to three words then hold all there is to know: a phrase
is an entry in the stripe of its beginning, its most frequent extension is the largest
entry of its own stripe, and its parts are entries or totals of shorter ones.

Tasks build stripes from their texts and these are merged entry by entry.  Stripes of short
prefixes are cut into slices by the next word, so a very common prefix never lies in one place.
A phrase is no more frequent than any phrase inside it.  Two passes therefore count phrases by
hash first, short ones and then long ones, and the stripes leave out what is too rare.  Different
phrases with one hash can only let more through; the counts themselves are of words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir
from ridelake.llm.batches import slices
from ridelake.llm.hashing import mixed

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase goes if a longer one around it has at least this share (in percent) of its count.
SUBSUMED_PERCENT = 80
# Words counted together in a task before their stripes are handed on.
CHUNK_WORDS = 4_000_000
# Slices of the stripe of the empty prefix; a sixteenth of them for one word, and so on.
SLICES = 256
# Bits of the table of frequent hashes that every task gets: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27

# Pieces end at these characters; each is replaced by a line feed.
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
_END = b"."  # no word is a full stop, since pieces end there


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Language, word numbers (0 ends a piece) and the words they stand for, many texts at once."""
    held: dict[str, list[np.ndarray]] = defaultdict(list)
    numbers: dict[str, defaultdict] = {}
    words = 0

    def release() -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
        for lang, parts in held.items():
            yield lang, np.concatenate(parts), list(numbers[lang])
        held.clear()
        numbers.clear()

    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = (text or "").encode().lower().translate(_PIECE_ENDS).replace(b"\n", b" . ").split()
            found.append(_END)
            if lang not in numbers:
                numbers[lang] = defaultdict(count(1).__next__, {_END: 0})
            held[lang].append(np.fromiter(map(numbers[lang].__getitem__, found), np.int64, len(found)))
            words += len(found)
        if words >= CHUNK_WORDS:
            yield from release()
            words = 0
    yield from release()


def _seen(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes & np.uint64(FILTER_BITS - 1)
    return table[bits >> np.uint64(3)] >> (7 - (bits & np.uint64(7))).astype(np.uint8) & 1 > 0


def _phrases(lang: str, ids: np.ndarray, words: list[bytes], tables: list[np.ndarray],
             max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, where the phrases begin that can be frequent, and their hashes.

    Table 0 knows the phrases of one and two words, table 1 all others; without a table all can be.
    """
    seed = zlib.crc32(lang.encode())
    single = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))[ids]
    hashes, possible = single, ids > 0
    for size in range(1, max_words + 1):
        if size > 1:  # both phrases of one word less must be possible
            possible = np.append(possible[:-1] & possible[1:], False)
        places = np.flatnonzero(possible)
        values = single[places] if size == 1 else mixed(hashes[places], single[places + size - 1])
        level = int(size > 2)
        if level < len(tables):
            kept = _seen(tables[level], values)
            places, values = places[kept], values[kept]
            possible = np.zeros(len(ids), bool)
            possible[places] = True
        hashes = np.zeros(len(ids), np.uint64)
        hashes[places] = values
        yield size, places, values


def _frequent_hashes(texts: DataFrame, tables: list[np.ndarray], sizes: list[int], min_count: int) -> np.ndarray:
    """A bit for every hash that phrases of ``sizes`` words have ``min_count`` times or more.

    Hashes are counted in blocks of 65,536 neighbouring places of the table.  A task sends the
    filled places of a block as distances and counts, byte by byte, which compress to little more
    than a byte for each distinct phrase.
    """
    known = texts.sparkSession.sparkContext.broadcast(tables)
    most = np.iinfo(np.uint16).max
    if min_count > most:
        raise ValueError(f"min_count is at most {most}")

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _chunks(batches):
            values = [v for size, _, v in _phrases(lang, ids, words, known.value, max(sizes)) if size in sizes]
            places, n = np.unique(np.concatenate(values) & np.uint64(FILTER_BITS - 1), return_counts=True)
            blocks, first = np.unique(places >> np.uint64(16), return_index=True)
            n = np.minimum(n, most).astype("<u2")
            rows = []
            for start, end in zip(first, np.append(first, len(places))[1:], strict=True):
                steps = np.diff(places[start:end] & np.uint64(0xFFFF), prepend=np.uint64(0)).astype("<u2")
                rows.append(np.stack([steps, n[start:end]]).view(np.uint8).reshape(2, -1, 2).transpose(0, 2, 1).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(rows, pa.binary())], ["block", "filled"])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(block: int, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, "bits": np.packbits(n >= min_count).tobytes()}],
                                              pa.schema([("block", pa.int32()), ("bits", pa.binary())]))

        current, total = None, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for block, filled in zip(batch["block"].to_pylist(), batch["filled"].to_pylist(), strict=True):
                if block != current:
                    if current is not None:
                        yield bits(current, total)
                    current, total = block, np.zeros(1 << 16, np.int64)
                steps, n = np.frombuffer(filled, np.uint8).reshape(2, 2, -1).transpose(0, 2, 1).copy().view("<u2")[..., 0]
                total[np.cumsum(steps, dtype=np.int64)] += n
        if current is not None:
            yield bits(current, total)

    counted = (texts.mapInArrow(tally, "block int, filled binary").repartition("block").sortWithinPartitions("block")
               .mapInArrow(add_up, "block int, bits binary"))
    table = np.zeros((FILTER_BITS >> 16, 1 << 13), np.uint8)
    for row in counted.collect():  # one for each block: the table's size, whatever the corpus
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def count_stripes(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """The merged stripes: ``lang``, ``prefix`` (up to ``max_words`` - 1 words), ``next`` and ``n``.

    Entries counted fewer than ``min_count`` times are left out, but for one per language with
    an empty prefix and no ``next``, which is the total of that stripe: all words, rare ones too.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    tables = [_frequent_hashes(texts, [], [1, 2], min_count)]
    if max_words > 2:
        tables.append(_frequent_hashes(texts, tables, list(range(3, max_words + 1)), min_count))
    known = docs.sparkSession.sparkContext.broadcast(tables)

    def stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _chunks(batches):
            names = pa.array(words, pa.binary()).cast(pa.string())
            prefixes, number = pa.array([""]), np.zeros(len(ids), np.int64)
            for size, places, _ in _phrases(lang, ids, words, known.value, max_words):
                # A phrase is the number of its prefix and that of its last word.
                phrases, which, n = np.unique(number[places] * len(words) + ids[places + size - 1],
                                              return_inverse=True, return_counts=True)
                before, last = phrases // len(words), phrases % len(words)
                yield from stripe_rows(lang, prefixes, before, names, last, n, max(1, SLICES >> 4 * (size - 1)))
                if size == 1:
                    total = np.array([np.count_nonzero(ids)])
                    yield stripe_batch(lang, prefixes, [-1], [0, 1], pa.array([""]), total)
                after = names.take(last)
                prefixes = after if size == 1 else pc.binary_join_element_wise(prefixes.take(before), after, " ")
                number[places] = which

    def stripe_rows(lang, prefixes, before, names, last, n, slices_each) -> Iterator[pa.RecordBatch]:
        if not len(n):
            return
        part = np.fromiter((zlib.crc32(w) for w in names.take(last).cast(pa.binary()).to_pylist()), np.int64, len(n)) % slices_each \
            if slices_each > 1 else np.zeros(len(n), np.int64)
        stripe = before * slices_each + part
        order = np.argsort(stripe, kind="stable")
        keys, first = np.unique(stripe[order], return_index=True)
        yield stripe_batch(lang, prefixes.take(keys // slices_each), keys % slices_each, np.append(first, len(n)),
                           names.take(last[order]), n[order])

    def stripe_batch(lang, prefix, part, offsets, following, n) -> pa.RecordBatch:
        offsets = pa.array(offsets, pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(prefix), pa.string()), prefix, pa.array(part, pa.int32()),
             pc.binary_join(pa.ListArray.from_arrays(offsets, following), " "), pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))],
            ["lang", "prefix", "slice", "next", "n"])

    key = ["lang", "prefix", "slice"]
    # The next words of a stripe travel as one string, which is shorter than an array.
    entries = (texts.mapInArrow(stripes, "lang string, prefix string, slice int, next string, n array<int>")
               .repartition(*key).withColumn("next", F.split("next", " ")).select(*key, F.inline(F.arrays_zip("next", "n"))))
    # The stripes lie where their entries are added up, so these are not dealt again.
    merged = entries.groupBy(*key, F.nullif("next", F.lit("")).alias("next")).agg(F.sum("n").alias("n")).drop("slice")
    return merged.where((F.col("n") >= min_count) | F.col("next").isNull())


def collocations(docs: DataFrame, per_language: int = 2_000, min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS) -> DataFrame:
    """The phrases of two to ``max_words`` words that hold together best, for each language.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its two
    parts at the weakest cut), ``n`` (all words of the language) and ``score``, which is
    1,000,000 if the parts never occur apart.  Letters A-Z count as lower case, and phrases do
    not cross punctuation or line ends.  A phrase that mostly occurs inside a longer one is left
    out.  A null language is ``und``; null and empty texts hold no words; repeated rows all
    count; other columns are ignored.  No frequent phrase gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stripes = count_stripes(docs, min_count, max_words).checkpoint()
    totals = stripes.where("next IS NULL").select("lang", "n")
    counts = stripes.where("next IS NOT NULL").select(
        "lang", "prefix", F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next").alias("phrase"), F.col("n").alias("a"))
    phrases = counts.where("prefix != ''")

    # Extensions by a word at the end are in the phrase's own stripe, those at the beginning in others.
    longer = phrases.where(F.instr("prefix", " ") > 0)
    around = longer.select("lang", F.col("prefix").alias("phrase"), "a").union(
        longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)"), "a"))
    largest = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "decimal(20,0)"
    mostly_inside = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * SUBSUMED_PERCENT
    kept = phrases.join(largest, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))

    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest"))
    part = counts.select("lang", "phrase", "a")
    cuts = (cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr(f"2000000 * CAST(a AS {exact}) div (CAST(l AS {exact}) + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= per_language).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
