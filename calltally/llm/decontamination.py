"""Finds and removes passages of benchmark items in training texts.

Texts are compared as lower-cased words of letters, digits and non-ASCII characters. Every run of ``size`` words of an
item is a window (a shorter item is one window). Tasks hold the hashes of all windows, hash every run of words of a
document at once, and confirm each match word by word in the benchmark's text. A window takes about 20 bytes, and its
words are not copied. A benchmark whose text exceeds ``slice_bytes`` is scanned in slices of about that size, so what a
task holds stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import Lookup, WordHasher, add_columns, batches_of, byte_class, fold, mix, table, unfold

WINDOW = 10
SLICE_BYTES = 16_000_000

SEPARATORS = bytes(range(0x00, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, hits array<int>, spans array<struct<start: int, end: int>>, items array<string>"

#: Turns separators into spaces.
SPACED = bytes(32 if b in SEPARATORS else b for b in range(256))

_STEP = np.uint64(0xD6E8FEB86659FD93)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * _STEP + words[i : i + n]
    return mix(total)


class Windows(NamedTuple):
    """All windows of a benchmark, as places in one text of its lower-cased words, each followed by a space."""

    text: bytes
    #: Where each word starts in ``text``, with a closing entry.
    starts: np.ndarray
    #: The number of each item's first word, and the items' ids.
    firsts: np.ndarray
    items: list[str | None]
    #: By length in words: the hashes of all windows, and the first word of each in the hashes' order.
    found: dict[int, tuple[Lookup, np.ndarray]]

    def owners(self, k: int, at: int, said: bytes) -> set[str | None]:
        """The items with the window ``said`` of ``k`` words, whose hash first stands at ``at``."""
        lookup, places = self.found[k]
        last = np.searchsorted(lookup.known, lookup.known[at], side="right")
        same = [w for w in places[at:last].tolist() if self.text[self.starts[w] : self.starts[w + k] - 1] == said]
        return {self.items[i] for i in np.searchsorted(self.firsts, same, side="right") - 1}


def _windows(items: Iterable[tuple[str | None, str]], size: int) -> Windows:
    hasher = WordHasher(byte_class(SEPARATORS))
    texts, lengths, firsts, names = [], [np.zeros(1, np.int64)], [], []
    hashes, places = defaultdict(list), defaultdict(list)
    n = 0
    for item, text in items:
        words = text.encode().lower().translate(SPACED).split()
        if words:
            k = min(size, len(words))
            runs = _runs(hasher(pa.array([text]))[0], k)
            hashes[k].append(runs)
            places[k].append(np.arange(n, n + len(runs), dtype=np.int32))
            texts.append(b" ".join(words) + b" ")
            lengths.append(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            firsts.append(n)
            names.append(item)
            n += len(words)
    found = {}
    for k, parts in hashes.items():
        joined = np.concatenate(parts)
        found[k] = (Lookup(joined), np.concatenate(places[k])[np.argsort(joined, kind="stable")])
    return Windows(b"".join(texts), np.cumsum(np.concatenate(lengths)), np.array(firsts, dtype=np.int64), names, found)


def _scan(batches: Iterator[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(byte_class(SEPARATORS))
    for batch in batches:
        texts = batch.column("text")
        for start, stop in batches_of(texts):
            part = texts.slice(start, stop - start)
            words, firsts = hasher(part)
            near = defaultdict(list)  # of each text: where a window may begin, and its length
            for k, (hashes, _) in windows.value.found.items():
                begins, at = hashes(_runs(words, k))
                owner = np.searchsorted(firsts, begins, side="right") - 1
                inside = begins + k <= firsts[owner + 1]
                for row, i, h in zip(owner[inside].tolist(), begins[inside].tolist(), at[inside].tolist(), strict=True):
                    near[row].append((i - int(firsts[row]), k, h))
            met: dict = {}
            hits, spans, items = [[] for _ in part], [[] for _ in part], [[] for _ in part]
            for row, places in near.items():
                matches = list(WORD.finditer(part[row].as_py()))
                seen, owners = set(), set()
                for i, k, h in places:
                    said = " ".join(m[0] for m in matches[i : i + k]).encode().lower()
                    if (k, said) not in met:
                        met[k, said] = windows.value.owners(k, h, said)
                    if met[k, said]:
                        seen.update(range(i, i + k))
                        owners.update(met[k, said])
                hits[row], items[row] = sorted(seen), sorted(owners - {None})
                for i in hits[row]:  # runs of hit words, from the first one's start to the last one's end
                    if i - 1 in seen:
                        spans[row][-1]["end"] = matches[i].end()
                    else:
                        spans[row].append({"start": matches[i].start(), "end": matches[i].end()})
            new = [pa.array(np.diff(firsts)), pa.array(hits, pa.list_(pa.int32())),
                   pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(items, pa.list_(pa.string()))]
            kept = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([*kept.columns, *new], names=[*kept.schema.names, "n_words", "hits", "spans", "items"])


def _joined(spans: Column, text: Column) -> Column:
    """Sorted ``spans``, with those that no word of ``text`` keeps apart made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        apart = F.substring(text, last["end"] + 1, span["start"] - last["end"]).rlike(WORD.pattern)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))

    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.slice(spans, F.lit(2), F.size(spans)), F.slice(spans, 1, 1), add))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add to ``docs`` (with a column text): n_words, hits (places of words inside an occurring window, from 0), spans
    (code points from the first to the last word of each run of hits) and items (ids with an occurring window).

    ``benchmark`` has item_id and text. Null texts have no words; an item without words has no window; an item without
    an id marks words but is not listed. Repeated rows change nothing on the benchmark side and stay in ``docs``. Columns of
    ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop("n_words", "hits", "spans", "items")
    spark = docs.sparkSession
    named = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null").distinct()
    amount = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-amount // slice_bytes))

    def scan(source: DataFrame, k: int) -> DataFrame:
        part = named.filter(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        windows = spark.sparkContext.broadcast(_windows(map(tuple, part.toLocalIterator()), size))
        return add_columns(source, lambda b: _scan(b, windows), FOUND, "text")

    if slices == 1:
        return scan(docs, 0)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    parts = scan(numbered.select("_row", "text"), 0)
    for k in range(1, slices):
        parts = parts.unionByName(scan(numbered.select("_row", "text"), k))
    merged = parts.groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "spans", "items")))
    return numbered.join(merged, "_row").drop("_row").withColumn("spans", _joined(F.col("spans"), F.col("text")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark, with all their columns, whatever their names."""
    return unfold(find_passages(fold(docs, "text"), benchmark, size).filter(F.size("hits") == 0), docs)


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """All rows of ``docs``, with each run of words that a benchmark window covers cut out of the text."""
    pieces = F.expr("""concat(transform(spans, (s, i) -> substring(text, if(i = 0, 0, spans[i - 1].end) + 1,
        s.start - if(i = 0, 0, spans[i - 1].end))), array(substring(text, spans[size(spans) - 1].end + 1)))""")
    found = find_passages(fold(docs, "text"), benchmark, size, slice_bytes)
    return unfold(found.withColumn("text", F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))), docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words stand in a benchmark passage, and of which items."""
    found = find_passages(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
