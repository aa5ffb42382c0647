"""Finds phrases whose words stand together far more often than their parts would suggest.

All phrases up to a length are counted in depth-truncated suffix trees, built by vertical partitioning. Each word of a text
starts a suffix of at most that many words, which ends where its piece of text ends, or where no longer phrase can be
frequent. Suffixes are dealt into groups by their first word, as many words to a group as its memory budget holds; words
with too many suffixes for one group are told apart by the words that follow. Each group builds its own subtrees by
sorting its suffixes, and reads every phrase's count from the totals of the leaves under it.

Where no longer phrase can be frequent is learnt first, from counts by hash: of all words and pairs, then of longer phrases
whose parts are frequent. The frequent ones are marked in a bitmap of fixed size. Two hashes that share a bit only let a few rare suffixes through, which the exact
counts then leave out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.llm.common import FILTER_BITS, PAGE_BITS, WordHasher, batches_of, byte_class, marked_bits, mix, shuffles_released, stored, table

#: Phrases end at these characters and at line breaks; words end also at spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Texts are read in chunks of this many bytes.
CHUNK_BYTES = 1_000_000
#: Suffixes that one group may hold: about 100 bytes each while its subtrees are built.
GROUP_SUFFIXES = 500_000
#: First words are dealt into this many buckets, which groups are put together from.
PREFIX_BUCKETS = 1 << 16
#: Each language's phrases are ranked in this many parts first.
RANK_PARTS = 32

_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = np.arange(97, 123)


class _Chunk:
    """The words of some texts, with hashes of words and of pairs that also tell languages apart."""

    def __init__(self, hasher: WordHasher, rows: pa.RecordBatch):
        self.raw, offsets, self.starts, self.ends = hasher.spans(rows.column("text"))
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.lang = np.asarray(rows.column("salt")).astype(np.uint64)[self.text]
        self.words = mix(hasher.hashes(self.raw, self.starts, self.ends) ^ self.lang)
        broken = np.cumsum(np.isin(self.raw, np.frombuffer(BREAKS, np.uint8)))[self.starts]
        #: Whether each word and the next stand in one piece of one text.
        self.joined = (broken[1:] == broken[:-1]) & (self.text[1:] == self.text[:-1])

    def longer(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on."""
        out = self.words
        for k in range(1, size):
            out = mix(out[:-1] * _STEP + self.words[k:])
        return out

    def runs(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on stand in one piece."""
        out = np.ones(len(self.words), bool)
        for k in range(1, size):
            out = out[:-1] & self.joined[k - 1 :]
        return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Chunk]]:
    hasher = WordHasher(byte_class(b" \t" + BREAKS))
    for batch in batches:
        for start, stop in batches_of(batch.column("text"), CHUNK_BYTES):
            rows = batch.slice(start, stop - start)
            yield rows, _Chunk(hasher, rows)


def _known(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    bits = grams >> np.uint64(64 - FILTER_BITS)
    return (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _grams(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases of ``size`` words, with their counts in a chunk, where both phrases one word shorter are frequent.

    Without ``frequent``, single words and all pairs.
    """
    for _, chunk in _chunks(batches):
        if frequent is None:
            found = np.concatenate([chunk.words, chunk.longer(2)[chunk.runs(2)]])
        else:
            shorter = _known(chunk.longer(size - 1), frequent)
            found = chunk.longer(size)[chunk.runs(size) & shorter[:-1] & shorter[1:]]
        grams, n = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], names=["hash", "n"])


def _suffixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of at most ``size`` words with their counts; rare words only count for their language."""
    for rows, chunk in _chunks(batches):
        n = len(chunk.words)
        if not n:
            continue
        goes_on = _known(chunk.words, frequent)
        length, key = goes_on.astype(np.int64), np.where(goes_on, chunk.words, chunk.lang)
        for k in range(2, min(size, n) + 1):
            phrases = chunk.longer(k)
            goes_on = goes_on[: len(phrases)] & chunk.runs(k) & _known(phrases, frequent)
            key[: len(phrases)][goes_on] = phrases[goes_on]
            length[: len(phrases)] += goes_on
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        # Words and the gaps between them take turns in this array, which shares the memory of the texts.
        edges = np.stack([chunk.starts, chunk.ends], axis=1).ravel()
        texts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(_LOWER[chunk.raw])])
        words = [pc.fill_null(texts.take(pa.array(2 * (first + k), mask=length[first] <= k)), "").cast(pa.string()) for k in range(size)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("lang").take(pa.array(chunk.text[first])), *words, pa.array(counts)], names=["lang", *_names(size), "n"])


def _names(size: int) -> list[str]:
    return [f"w{k}" for k in range(1, size + 1)]


def _subtrees(suffixes: pa.Table, size: int) -> pa.Table:
    """Every node of a group's subtrees: language, phrase, its number of words and the total of the leaves under it."""
    names = ["lang", *_names(size)]
    ordered = suffixes.sort_by([(name, "ascending") for name in names]).combine_chunks()
    leaves = np.asarray(ordered.column("n"))
    opens = np.zeros(len(leaves), bool)
    opens[0] = True
    parts, phrase = [], None
    for depth, name in enumerate(names):
        column = ordered.column(name).combine_chunks()
        opens[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        starts = np.flatnonzero(opens)
        if depth:
            phrase = column if depth == 1 else pc.binary_join_element_wise(phrase, column, " ")
        totals = np.add.reduceat(leaves, starts)
        real = np.ones(len(starts), bool) if not depth else np.asarray(pc.not_equal(column.take(pa.array(starts)), ""))
        at = pa.array(starts[real])
        parts.append(pa.table({
            "lang": ordered.column("lang").take(at), "phrase": phrase.take(at) if depth else pa.array([""] * len(at), pa.string()),
            "size": pa.array(np.full(len(at), depth, np.int32)), "n": pa.array(totals[real])}))
    return pa.concat_tables(parts)


def _frequent(docs: DataFrame, size: int, least: int) -> np.ndarray:
    """A bitmap, of a fixed size, of the phrases of up to ``size`` words that occur ``least`` times or more, by hash.

    Phrases grow by a word a round, and only where the shorter ones are frequent, so most texts drop out early.
    """
    pages = np.zeros(((1 << FILTER_BITS) // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for k in range(2, max(size, 2) + 1):
        shorter = docs.sparkSession.sparkContext.broadcast(pages.ravel() if k > 2 else None)
        counted = docs.mapInArrow(lambda b, k=k, shorter=shorter: _grams(b, k, shorter.value), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        pages = pages.copy()
        for page, bits in marked_bits(counted.filter(F.col("n") >= least)).collect():
            pages[page] |= np.frombuffer(bits, np.uint8)
    return pages.ravel()


def phrase_counts(docs: DataFrame, size: int = 3, least: int = 10) -> DataFrame:
    """How often each phrase of up to ``size`` words occurs in ``docs`` (lang, text): lang, phrase, size, n.

    Every phrase that occurs ``least`` times or more in its language is there; phrase "" of size 0 counts all words.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("salt", F.xxhash64("lang"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(rows, size, least))
    names = _names(size)
    text_columns = ", ".join(f"{name} string" for name in ("lang", *names))
    leaves = stored(rows.mapInArrow(lambda b: _suffixes(b, frequent.value, size), f"{text_columns}, n long")
                    .groupBy("lang", *names).agg(F.sum("n").alias("n")), "suffixes")

    bucket = F.pmod(F.xxhash64("lang", "w1"), F.lit(PREFIX_BUCKETS))
    held = leaves.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.orderBy("bucket")) - F.col("held")  # one row a bucket
    groups = held.select("bucket", F.floor(before / GROUP_SUFFIXES).alias("group"), F.ceil(F.col("held") / GROUP_SUFFIXES).alias("parts"))
    dealt = leaves.withColumn("bucket", bucket).join(F.broadcast(groups), "bucket").withColumn("part", F.pmod(F.xxhash64(*names), "parts"))
    nodes = dealt.groupBy("group", "part").applyInArrow(
        lambda t: _subtrees(t.select(["lang", *names, "n"]), size), "lang string, phrase string, size int, n long")
    # The parts of a word with too many suffixes for one group each know a share of its phrases' totals.
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, size: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language in ``docs`` (lang, text) that hold together best: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and phrases never cross punctuation or line breaks. Candidates have 2 to ``size`` words and
    occur ``a`` >= ``least`` times. Cut in two, a candidate scores ``a * a / (l * r)`` in millionths, rounded down, with
    ``l`` and ``r`` the counts of its parts; its weakest cut holds, the earliest of equals. A candidate is left out if a
    longer one around it occurs at least ``covered`` percent as often. ``n`` counts all words of the language. The first
    ``top`` are returned, ties ordered by count, then phrase. A null language is ``und``; null and empty texts hold no
    words; repeated rows count each time; other columns are ignored.
    """
    with shuffles_released(docs.sparkSession):
        counts = stored(phrase_counts(docs, size, least).filter((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
    found = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(16,0)") for name in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda at: F.array_join(F.slice("words", at, m), " ")))))
    around = found.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    listed = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for keys in (("lang", "part"), ("lang",)):
        listed = listed.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return listed.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best, for each language of the documents table."""
    return collocations(table(spark, data_dir, "documents").select("lang", "text"))
