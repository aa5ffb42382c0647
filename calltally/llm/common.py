"""Shared helpers: table access, stored intermediate tables, and hashing of words in Arrow text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calltally.session import new_run_dir

#: Bytes of text that a task handles at once; a longer text is handled alone.
CHUNK_BYTES = 3_000_000
#: Rows of text that go to a Python worker at once while a table is stored.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OTHERS = "other_columns"
#: Bitmaps of hashes have two to this power bits, in pages of this many.
FILTER_BITS = 27
PAGE_BITS = 32768
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that no later step computes it again.

    Texts go to Python workers in batches of few rows meanwhile, as both sides hold a batch in memory.
    """
    spark = df.sparkSession
    path, rows = new_run_dir(spark, name), spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, rows)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile give back the disk of their shuffles when they end, not when the driver next collects garbage."""
    before = spark.conf.get(RELEASE_SETTING, "false")
    spark.conf.set(RELEASE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SETTING, before)


def fold(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one column, so that no other name meets one that an operator adds."""
    others = [docs[f"`{c}`"].alias(c) for c in docs.columns if c not in used]
    return docs.select(*(c for c in docs.columns if c in used), *([F.struct(*others).alias(OTHERS)] if others else []))


def unfold(folded: DataFrame, docs: DataFrame, *new: str) -> DataFrame:
    """The rows of ``folded`` with the columns that ``docs`` had before :func:`fold`, and the columns ``new``."""
    others = folded.schema[OTHERS].dataType.names if OTHERS in folded.columns else []
    return folded.select(*(F.col(OTHERS).getField(c).alias(c) if c in others else F.col(c) for c in docs.columns), *new)


def add_columns(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], new: str, *used: str) -> DataFrame:
    """``docs`` with the fields ``new``, which ``run`` adds to its batches, in place of any columns of these names.

    ``run`` sees the columns ``used`` by their names.
    """
    fields = StructType.fromDDL(new)
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in fields.names))
    folded = fold(kept, *used)
    return unfold(folded.mapInArrow(run, StructType([*folded.schema.fields, *fields.fields])), kept, *fields.names)


def remainder(column: str, divisor: int):
    """crc32 of an id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def marked_bits(hashes: DataFrame) -> DataFrame:
    """A bitmap of the top bits of the column ``hash``, as pages of a fixed size: page, bits. All pages together are 16 MB."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    return hashes.groupBy(F.floor(bit / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(bit % PAGE_BITS).alias("bits"))


def only_marked(df: DataFrame, key: Column, marked: DataFrame) -> DataFrame:
    """The rows of ``df`` whose 64-bit hash ``key`` may be among those of ``marked``; a few others stay too."""
    bit = F.shiftrightunsigned(key, 64 - FILTER_BITS)
    byte = F.conv(F.hex(F.substring("bits", (bit % PAGE_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = df.withColumns({"page": F.floor(bit / PAGE_BITS), "at": (bit % 8).cast("int")}).join(F.broadcast(marked), "page")
    return rows.filter(F.getbit(byte, "at") == 1).select(*df.columns)


def batches_of(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or one row where a text alone is longer."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_class(members: bytes) -> np.ndarray:
    """True for each byte value that is not in ``members``: the bytes that words are made of."""
    inside = np.ones(256, dtype=bool)
    inside[list(members)] = False
    return inside


class WordHasher:
    """Hashes every word of many texts at once.

    Words are maximal runs of the bytes in ``inside``; A-Z count as a-z. The 64-bit hash of a word is the
    difference of two prefix sums of random byte values times powers of an odd number, scaled back to the
    word's start, so equal words get equal hashes wherever they stand.
    """

    def __init__(self, inside: np.ndarray):
        self.inside = inside
        values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
        values[65:91] = values[97:123]
        self.values = values
        self._extend(1 << 20)

    def _extend(self, size: int) -> None:
        base = 0x2545F4914F6CDD1D
        for name, factor in (("powers", base), ("inverse", pow(base, -1, 2**64))):
            steps = np.full(size + 1, factor, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, where each text begins (with a closing entry), and each word's start and end."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
        if not size:
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint8), offsets - first, none, none
        raw, offsets = np.frombuffer(data, dtype=np.uint8)[first : first + size], offsets - first
        word = self.inside[raw]
        opens = np.ones(size + 1, dtype=bool)
        opens[1:-1] = ~word[:-1]
        opens[offsets] = True  # a text's first byte opens a word whatever precedes it
        starts = np.flatnonzero(word & opens[:-1])
        closes = np.ones(size, dtype=bool)
        closes[:-1] = ~word[1:]
        edges = offsets[(offsets > 0) & (offsets <= size)] - 1
        closes[edges] = True
        return raw, offsets, starts, np.flatnonzero(word & closes) + 1

    def hashes(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, heads: tuple[int, ...] = ()) -> np.ndarray:
        """The hash of each word, or with ``heads`` a row of hashes as in :meth:`__call__`."""
        size = len(raw)
        if size >= len(self.powers):
            self._extend(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self.values[raw] * self.powers[:size], out=sums[1:])
        scale, opened = self.inverse[starts], sums[starts]
        words = mix((sums[ends] - opened) * scale)
        if not heads:
            return words
        short = [np.where(starts + n < ends, mix((sums[np.minimum(starts + n, ends)] - opened) * scale + np.uint64(n)), words) for n in heads]
        return np.stack([words, *short], axis=1)

    def __call__(self, texts: pa.Array, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its first word (with a closing entry).

        With ``heads``, each word has a row of hashes: its own, and one for its first bytes of each length in
        ``heads`` (its own again if the word is no longer than that).
        """
        raw, offsets, starts, ends = self.spans(texts)
        return self.hashes(raw, starts, ends, heads), np.searchsorted(starts, offsets)


class Lookup:
    """Finds which of many hashes are in a small set; a bitmap over their top bits settles nearly all of them."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known.astype(np.uint64))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.known >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` holds a known one, and the known one's place."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.searchsorted(self.known, hashes[maybe])
        hit = self.known[np.minimum(at, len(self.known) - 1)] == hashes[maybe] if len(self.known) else np.zeros(0, dtype=bool)
        return maybe[hit], at[hit]
