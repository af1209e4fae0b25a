"""Collocations: phrases of two and three words that occur more often than their parts suggest.

Every task counts the words, pairs and triples of its texts, and the counts of equal
phrases are summed after a shuffle. The phrases travel in compressed blocks, those that
begin alike side by side, which takes a fraction of a row for each.

Most phrases occur once or twice. Bitmaps of the hashes of all words, pairs and triples
that occur often enough keep the rare ones out of the shuffle. The bitmaps only save work:
what slips through is dropped by its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written
from quarry.llm.texts import runs, utf8

# Bytes of text that a task counts at a time, rows of a result batch, and bits of a bitmap.
TOGETHER, ROWS, BITS = 1 << 23, 1 << 17, 1 << 26

# Parts that the phrases of a language are dealt into.
GROUPS = 64

# To find common phrases, hashes are cut to 34 bits: PARTS tables of 2^24 counters each.
# Counters stop at FULL, so that two of them add up within a byte.
PARTS, LOW, FULL = 1 << 10, 24, 100

# Texts with A-Z in lower case, tabs as spaces, and full stops for all that ends a piece.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
SPACE, STOP = b" ."


def words_of(texts: pa.Array) -> Iterator[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """The words of a column of texts, with the number of each word's text and piece, run by run."""
    data, bounds = utf8(texts)
    for run in runs(np.diff(bounds) + 1, TOGETHER):
        own = bounds[run.start:run.stop + 1] - bounds[run.start]
        plain = np.frombuffer(data[bounds[run.start]:bounds[run.stop]].tobytes().translate(PLAIN), np.uint8)
        inside = (plain != SPACE) & (plain != STOP)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = own[own < len(plain)]
        begins[edge] = inside[edge]
        at = np.flatnonzero(begins)
        text = np.searchsorted(own, at, side="right") - 1
        chars = plain[inside]
        # Places of words and stops only: a number for every byte would take eight times the text.
        last = inside.copy()
        last[:-1] &= ~inside[1:] | begins[1:]
        ends = np.append(0, np.cumsum(np.flatnonzero(last) + 1 - at))
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(chars)])
        yield words.dictionary_encode(), text + run.start, np.searchsorted(np.flatnonzero(plain == STOP), at) + text


def hashes_of(words: pa.DictionaryArray) -> np.ndarray:
    """One hash per distinct word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0


def phrases_in(hashes: np.ndarray, piece: np.ndarray, known: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where phrases of one, two, ... words start that the bitmaps hold, and the hashes of all that may be common among the next longer.

    ``hashes`` and ``piece`` belong to the words in order. A phrase can be common only if
    both phrases that it has without its last or its first word are.
    """
    at, own, starts = np.arange(len(hashes)), hashes, []
    for size, bitmap in enumerate(known, 1):
        kept = has(bitmap, own)
        at, own = at[kept], own[kept]
        starts.append(at)
        longer = np.flatnonzero(np.diff(at) == 1)
        longer = longer[piece[at[longer]] == piece[at[longer] + size]]
        at, own = at[longer], pair_hashes(own[longer], hashes[at[longer] + size])
    return starts, own


def packed_counts(hashes: np.ndarray) -> pa.RecordBatch:
    """How often each hash occurs: per ``part`` the 3 low bytes (``low``) and the count (``n``, a byte) of its hashes."""
    ordered = np.sort(hashes & np.uint64((PARTS << LOW) - 1))
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    n = np.minimum(np.diff(first, append=len(ordered)), FULL).astype(np.uint8)
    distinct = ordered[first]
    low = np.ascontiguousarray(distinct.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    ends = np.searchsorted(distinct, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(LOW)).astype(np.int32)

    def binary(values: np.ndarray, width: int) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer(ends * np.int32(width)), pa.py_buffer(values)])

    packed = pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), binary(low, 3), binary(n, 1)],
                                        names=["part", "low", "n"])
    return packed.filter(pa.array(np.diff(ends) > 0))


def common_places(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The places in a bitmap of hashes that occur ``least`` times, from :func:`packed_counts` in order of ``part``.

    One table of counters at a time is held, whatever the number of hashes.
    """
    own, table, enough = None, np.zeros(1 << LOW, np.uint8), min(least, FULL)
    for batch in batches:
        places = [np.empty(0, np.int64)]
        for part, low, n in zip(*(batch[c].to_pylist() for c in ("part", "low", "n"))):
            if part != own:
                own = part
                table.fill(0)
            at = np.frombuffer(low, np.uint8).reshape(-1, 3) @ np.array([1, 1 << 8, 1 << 16])
            before = table[at]
            after = np.minimum(before + np.frombuffer(n, np.uint8), enough).astype(np.uint8)
            table[at] = after
            places.append((at[(before < enough) & (after == enough)] + (part << LOW)) % BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places))], names=["place"])


def bitmap_of_common(texts: DataFrame, least: int, known: list[np.ndarray]) -> np.ndarray:
    """A bitmap of the hashes of phrases that occur ``least`` times and are a word longer than the longest of ``known``.

    Its size is fixed. Hashes that meet let through a few rare phrases, and never keep out a common one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, piece in words_of(batch["text"]):
                yield packed_counts(phrases_in(hashes_of(words)[words.indices], piece, known)[1])

    counts = texts.select("text").mapInArrow(count, "part int, low binary, n binary")
    common = (counts.repartition("part").sortWithinPartitions("part")
              .mapInArrow(lambda batches: common_places(batches, least), "place long"))
    place = F.col("place") + 1
    blocks = (common.groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for block, bits in blocks:
        bitmap[block - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def packed_phrases(lang: pa.DictionaryArray, words: pa.DictionaryArray, text: np.ndarray, piece: np.ndarray,
                   known: list[np.ndarray]) -> pa.RecordBatch:
    """How often each phrase occurs in some texts: a row per language and ``part``, with ``phrases``, one a line, and counts ``n``.

    Both are compressed; ``size`` and ``number`` are the bytes and the number of the lines. Phrases with the same
    first two words lie in the same part, next to each other. The empty phrase counts all words of a language.
    """
    own, hashes, langs = np.asarray(words.indices).astype(np.int64), hashes_of(words), np.asarray(lang.indices)
    window, part, found = langs[text].astype(np.int64), np.zeros(len(own), np.uint8), []
    for size, at in enumerate([np.arange(len(own)), *phrases_in(hashes[own], piece, known)[0]]):
        if size:  # number the distinct windows, one more word at a time
            window[at] = window[at] * len(hashes) + own[at + size - 1]
        if size in (1, 2):
            start = hashes[own[at]]
            part[at] = (start if size == 1 else pair_hashes(start, hashes[own[at + 1]])) % np.uint64(GROUPS)
        _, first, window[at], n = np.unique(window[at], return_index=True, return_inverse=True, return_counts=True)
        found.append((at[first], np.full(len(n), size), part[at[first]], n))
    at, size, part, n = (np.concatenate(x) for x in zip(*found))
    group = langs[text[at]].astype(np.int64) * GROUPS + part
    order = np.argsort(group, kind="stable")
    at, size, group, n = at[order], size[order], group[order], n[order].astype("<i4")
    columns = [words.dictionary.take(pa.array(own[np.minimum(at + k, len(own) - 1)], mask=size <= k)) for k in range(3)]
    space, nothing, line = (pa.scalar(x, pa.large_binary()) for x in (b" ", b"", b"\n"))
    phrases = pc.binary_join_element_wise(columns[0].fill_null(nothing), *columns[1:], space, null_handling="skip")
    data, ends = utf8(pc.binary_join_element_wise(phrases, nothing, line))
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    rows = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(group)]):
        lines = data[ends[start]:ends[end] - 1].tobytes()
        rows.append((pa.compress(lines, "zstd", asbytes=True), len(lines),
                     pa.compress(n[start:end].tobytes(), "zstd", asbytes=True), end - start))
    packed = [pa.array(column, kind) for column, kind in
              zip(zip(*rows) if rows else [[]] * 4, (pa.binary(), pa.int32(), pa.binary(), pa.int32()))]
    return pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(group[starts] // GROUPS)),
                                       pa.array((group[starts] % GROUPS).astype(np.int32)), *packed],
                                      names=["lang", "part", "phrases", "size", "n", "number"])


def common_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The phrases that occur ``least`` times, from :func:`packed_phrases` in order of language and part.

    Equal phrases are summed whenever their rows have doubled, so that only distinct ones are held.
    """
    own, waiting, rows, room = None, [], 0, ROWS

    def summed() -> pa.Table:
        table = pa.concat_tables(waiting).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        return pa.table({"phrase": table["phrase"], "n": table["n_sum"]})

    def common() -> Iterator[pa.RecordBatch]:
        if waiting:
            table = summed()
            table = table.filter(pc.or_(pc.greater_equal(table["n"], least), pc.equal(table["phrase"], b"")))
            for some in table.to_batches(max_chunksize=ROWS):
                yield pa.RecordBatch.from_arrays([pa.repeat(own[0], len(some)), some["phrase"].cast(pa.string()), some["n"]],
                                                 names=["lang", "phrase", "n"])

    for batch in batches:
        for lang, part, phrases, size, n, number in zip(*(column.to_pylist() for column in batch.columns)):
            if (lang, part) != own:
                yield from common()
                own, waiting, rows, room = (lang, part), [], 0, ROWS
            lines = pa.array([pa.decompress(phrases, size, "zstd", asbytes=True)], pa.binary())
            counts = np.frombuffer(pa.decompress(n, 4 * number, "zstd", asbytes=True), "<i4")
            waiting.append(pa.table({"phrase": pc.split_pattern(lines, b"\n").values, "n": counts.astype(np.int64)}))
            rows += number
            if rows > room:
                waiting = [summed()]
                rows = len(waiting[0])
                room = max(ROWS, 2 * rows)
    yield from common()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words`` (one to three) and ``n`` of every phrase that occurs ``least`` times.

    The row of a language with no words has the number of all its words.
    """
    known: list[np.ndarray] = []
    for _ in range(3):
        known.append(bitmap_of_common(docs.select("text"), least, known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].dictionary_encode()
            for words, text, piece in words_of(batch["text"]):
                yield packed_phrases(lang, words, text, piece, known)

    packed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text") \
        .mapInArrow(count, "lang string, part int, phrases binary, size int, n binary, number int")
    common = (packed.repartition("lang", "part").sortWithinPartitions("lang", "part")
              .mapInArrow(lambda batches: common_phrases(batches, least), "lang string, phrase string, n long"))
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    return common.select("lang", words.alias("words"), "n")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, hidden: int = 50) -> DataFrame:
    """The best ``most`` phrases of every language of ``docs`` (``lang``, ``text``).

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its two parts, the number ``n`` of all words of the language, and ``score``:
    floor(1000000 * a * a / (l * r)), for the cut between two words that gives the
    lowest score. Phrases have two or three words of one piece of text (pieces end at
    punctuation and line breaks) and occur ``least`` times. A phrase is dropped if
    a longer one holds it in ``hidden`` percent of its occurrences. A null language
    counts as "und" and a null text as empty; a repeated row counts again. Equal scores
    rank by count, then by phrase. Without words there are no rows.
    """
    counts = written(phrase_counts(docs, least), "phrases")
    parts = counts.where(F.size("words") > 0).select("lang", F.concat_ws(" ", "words").alias("part"), "n")
    phrases = counts.where(F.size("words") > 1).select("lang", "words", F.concat_ws(" ", "words").alias("phrase"),
                                                       F.col("n").alias("a"))

    def between(first: int, last: int):
        return F.concat_ws(" ", F.slice("words", first, last - first + 1))

    def cut(k: int, size: int):
        return F.struct(F.lit(k).alias("k"), between(1, k).alias("left"), between(k + 1, size).alias("right"))

    cuts = phrases.select("lang", "phrase", "a", F.inline(F.when(F.size("words") == 2, F.array(cut(1, 2)))
                                                          .otherwise(F.array(cut(1, 3), cut(2, 3)))))
    cuts = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"),
                             "under": exact["l"] * exact["r"]}).withColumn("score", F.expr("over div under"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(between(1, 2), between(2, 3)))
    longer = phrases.where(F.size("words") == 3).select("lang", inner.alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (lowest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < hidden * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")
