"""Packs the token sequences of documents into training windows of one length, with little padding.

Documents longer than a window are first cut into full windows. What is left is packed by best-fit decreasing: the longest
piece first, each into the open window with the least room that still holds it. A segment tree over the possible amounts of
room finds that window.

Pieces of one length are alike to this rule, so it runs on how many pieces there are of each length, at most one number per
length however many documents there are. All pieces of one length that go into windows with equal room are placed in one
step. The resulting list of runs says where the first, second, and any later piece of a length goes; Spark then numbers the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.llm.common import batches_of, stored, table

WINDOW = 2048
#: The id that ends each document.
END = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers, and the bytes of text it takes at once.
REMEMBERED_WORDS = 1_000_000
CHUNK_BYTES = 1_000_000
#: Marks that may follow a word; several are one token of their own.
MARKS = ".,;:!?"


#: How the vocabulary writes each byte: visible characters stand for themselves, the other bytes for those from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = dict(zip([b for b in range(256) if b not in _VISIBLE], range(256, 512), strict=False))


class _Ids(dict):
    """Token ids of words, as little-endian 32-bit numbers, looked up once each.

    Words of letters alone, with or without a mark like a comma behind them, go straight to the vocabulary's merges, which
    takes a fraction of the time; all others are encoded in full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(MARKS)
        letters = body.lower()
        if not letters.isalpha() or "Σ" in body or not unicodedata.is_normalized("NFC", body):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif body != word:
            ids = self[body] + self._merged(word[len(body) :])
        else:
            ids = self._merged(letters.encode().decode("latin-1").translate(_BYTES))
        self[word] = ids
        return ids

    def _merged(self, text: str) -> bytes:
        return array("I", [token.id for token in self.merges(text)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text. The vocabulary drops white space and never joins words across it."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


_loaded: dict[str, _Ids] = {}


def _cut(batches: Iterator[pa.RecordBatch], path: str, window: int, end: int) -> Iterator[pa.RecordBatch]:
    if path not in _loaded:
        _loaded[path] = _Ids(path)
    known = _loaded[path]
    closing, task, places = np.array([end], "<u4").tobytes(), TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
    for batch in batches:
        for first, stop in batches_of(batch.column("text"), CHUNK_BYTES):
            rows = batch.slice(first, stop - first)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                ids = known.encode(text or "") + closing
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total, task, int(places[length])))
                    places[length] += 1
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)


_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("task", pa.int64()), ("place", pa.int64())])


def cut_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, end: int = END) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in pieces of at most ``window``: doc_id, start, length, ids, doc_tokens, task, place.

    ``ids`` holds little-endian 32-bit ids; each document ends with the id ``end``, so a null or empty text is that id alone.
    ``place`` numbers the pieces of one length within a task. ``vocabulary`` is a file of the tokenizers library, by default
    the one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda b: _cut(b, path, window, end),
                            "doc_id long, start long, length long, ids binary, doc_tokens long, task long, place long")


class _Rooms:
    """Open windows by the room left in them, with a segment tree that finds the least room that suffices."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.windows = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any_open[node] = bool(self.windows[room])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.windows[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.windows[room].pop()
        self._mark(room)
        return taken

    def least(self, length: int) -> int | None:
        """The least room of at least ``length`` in any open window."""
        node = length + self.leaves
        while not self.any_open[node]:
            while node % 2:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Each run (length, first, end, sequence, per_sequence, offset) places the pieces of a length numbered from ``first`` up to
    ``end``: ``per_sequence`` of them in each sequence from ``sequence`` on, side by side from ``offset``.
    """
    rooms, runs, opened = _Rooms(window), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = rooms.least(length)
            if room is None:
                room, fresh = window, -(-(total - done) // (window // length))
                rooms.put(room, opened, fresh)
                opened += fresh
            first, n = rooms.take(room)
            # The tightest window stays the tightest while it has room, so it takes as many pieces as it can hold.
            each = min(room // length, total - done)
            used = min(n, (total - done) // each)
            runs.append((length, done, done + used * each, first, each, window - room))
            rooms.put(room - each * length, first, used)
            rooms.put(room, first + used, n - used)
            done += used * each
    return runs


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` of :func:`cut_documents`, with columns ``sequence_id`` and ``offset`` for ``task`` and ``place``."""
    pieces = stored(pieces, "pieces")
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    before = held.select("length", "task", (F.sum("held").over(Window.partitionBy("length").orderBy("task")) - F.col("held")).alias("before"))
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row a length
    runs = pieces.sparkSession.createDataFrame(
        best_fit(counts, window), "length long, run_first long, run_end long, sequence long, per_sequence long, run_offset long")
    return (pieces.join(before, ["length", "task"]).withColumn("number", F.expr("before + place"))
            .join(F.broadcast(runs), "length").filter("number >= run_first AND number < run_end")
            .withColumns({"sequence_id": F.expr("sequence + (number - run_first) div per_sequence"),
                          "offset": F.expr("run_offset + (number - run_first) % per_sequence * length")})
            .select(*(c for c in pieces.columns if c not in ("task", "place")), "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, end: int = END) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) packed into sequences of at most ``window``.

    One row a piece: doc_id, start (its document's ids before it), length, ids, doc_tokens, sequence_id, offset. Every row of
    ``docs`` is a document of its own, also if ids are null or repeated; other columns are ignored.
    """
    return pack(cut_documents(docs, vocabulary, window, end), window)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids. A sequence holds at most one window of ids."""
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return rows.select("sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the documents table lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_documents(table(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
