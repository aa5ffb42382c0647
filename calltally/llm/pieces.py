"""Encodes texts into the pieces of a SentencePiece vocabulary, and decodes them back.

An Aho-Corasick automaton over all pieces reads a text once. At each position its output links list every piece that
ends there, and each relaxes the best score of that position (Viterbi). No piece holds a space or a line break except
at its start, so texts are cut there and the pieces of frequent words are remembered.

Characters that no piece covers become byte pieces, so decoding gives back the exact text. In a vocabulary made by
merging pairs, scores are merge ranks; a rank then counts as the log-probability of its place in a Zipf distribution.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from calltally.llm.common import add_columns, batches_of, table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words whose pieces a task remembers at most.
REMEMBERED = 400_000
#: Spaces stand at the start of a word's pieces; a line break is always a byte.
UNITS = re.compile(r" *[^ \n]+|\n| +")


class Pieces:
    """A vocabulary with its automaton.

    ``pieces`` lists each id's text and log-probability; None as text marks control ids. ``byte_ids`` has the id of
    each byte's piece.
    """

    def __init__(self, pieces: list[tuple[str | None, float]], byte_ids: list[int]):
        import ahocorasick  # only this operator needs it

        self.automaton = ahocorasick.Automaton()
        self.bytes: list[bytes] = [b""] * len(pieces)
        for i, (piece, score) in enumerate(pieces):
            if piece is not None:
                self.bytes[i] = piece.replace(SPACE, " ").encode()
                self.automaton.add_word(piece, (len(piece), i, score))
        for byte, i in enumerate(byte_ids):
            self.bytes[i] = bytes([byte])
        self.automaton.make_automaton()
        self.byte_ids = byte_ids
        self.unknown = min((s for _, s in pieces), default=0.0) - 10
        self.units = not any(p and (SPACE in p.lstrip(SPACE) or "\n" in p) for p, _ in pieces)
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a vocabulary with byte pieces from a .model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        scores = [model.get_score(i) for i in range(n)]
        if all(s == int(s) for s in scores):
            scores = [-math.log(2 - s) for s in scores]
        pieces = [(None if out else model.id_to_piece(i), score) for i, (out, score) in enumerate(zip(special, scores, strict=True))]
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def best(self, text: str) -> list[int]:
        """The ids of the best-scoring pieces of ``text``."""
        own = text.replace(" ", SPACE)
        n = len(own)
        score, came = [0.0] + [-math.inf] * n, [None] * (n + 1)
        at = 0
        for end, (length, i, gain) in self.automaton.iter(own):
            end += 1
            while at < end - 1:  # characters that no piece reaches are bytes
                at += 1
                if score[at] < score[at - 1] + self.unknown:
                    score[at], came[at] = score[at - 1] + self.unknown, (1, None)
            start = end - length
            if score[start] + gain > score[end] and SPACE not in text[start:end]:
                score[end], came[end] = score[start] + gain, (length, i)
        while at < n:
            at += 1
            if score[at] < score[at - 1] + self.unknown:
                score[at], came[at] = score[at - 1] + self.unknown, (1, None)
        out: list[int] = []
        while n:
            length, i = came[n]
            out += [i] if i is not None else [self.byte_ids[b] for b in reversed(text[n - 1].encode())]
            n -= length
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        units = UNITS.findall(text) if self.units else [text]
        known = self.known
        for unit in set(units).difference(known):
            if len(known) >= REMEMBERED:
                known.clear()
                return self.encode_anew(units)
            known[unit] = np.array(self.best(unit), dtype=np.int32).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, units)), dtype=np.int32)

    def encode_anew(self, units: list[str]) -> np.ndarray:
        """Encode with a memory of this text's own words, after the common one was full."""
        own = {unit: np.array(self.best(unit), dtype=np.int32).tobytes() for unit in set(units)}
        return np.frombuffer(b"".join(map(own.__getitem__, units)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()


_loaded: dict[str, Pieces] = {}


def _pieces(path: str) -> Pieces:
    """Each task process reads the vocabulary once."""
    if path not in _loaded:
        _loaded[path] = Pieces.load(path)
    return _loaded[path]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``pieces``, the ids of the column ``text``, to ``docs``; null stays null and an empty text has no ids.

    ``path`` is a vocabulary file that every worker can read; it defaults to one in the folder TOKENIZER_DIR. A column
    ``pieces`` that ``docs`` has is replaced.
    """
    path = path or model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            for start, stop in batches_of(batch.column("text")):
                part = batch.slice(start, stop - start)
                ids = [None if t is None else pieces.encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))], names=[*part.schema.names, "pieces"])

    return add_columns(docs, run, "pieces array<int>", "text")


def decode_pieces(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the column ``pieces``, to ``encoded``, in place of any such column; null stays null."""
    path = path or model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            lists = batch.column("pieces")
            texts = pa.array([None if not x.is_valid else pieces.decode(x.values.to_numpy()) for x in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return add_columns(encoded, run, "decoded string", "pieces")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text), decode the ids again, and keep the comparison: doc_id, n_pieces, pieces, exact."""
    back = decode_pieces(encode_texts(docs.select("doc_id", "text"), path), path)
    return back.selectExpr("doc_id", "cast(coalesce(size(pieces), 0) as long) AS n_pieces", "pieces", "decoded <=> text AS exact")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its exact text."""
    return encode_documents(table(spark, data_dir, "documents"))
