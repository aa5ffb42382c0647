"""Helpers that keep long expression chains linear in the plan, and cheap to build.

A decoder is a chain of dependent values (offset, then length, then bytes). Built
as one nested Python expression, every reuse copies the whole sub-tree, and the
optimizer's predicate pushdown substitutes aliases into filters the same way.
Staging each value as a named column keeps the plan linear (the optimizer does
not merge projections that would duplicate costly expressions), and
:func:`seal` ends a decode with a one-row-per-row generator that later filters
cannot be pushed through, so nothing is evaluated twice.

Building a Column costs round trips to the JVM, so the step lists are built
once per process from plain names and offsets, cached, and reused by every job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.binary import WORD, at, padded, small_uint, zeros

Steps = tuple[tuple[str, Column], ...]


def apply_steps(df: DataFrame, steps: Iterable[tuple[str, Column]]) -> DataFrame:
    """Add each named column in order; later steps may read earlier ones."""
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df


def seal(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged row for row, behind a generator that filters cannot cross."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


@lru_cache(maxsize=None)
def bytes_arg_steps(source: str, offset_pos: int, name: str) -> Steps:
    """Steps decoding an ABI ``bytes`` value of ``source`` whose offset word sits at byte ``offset_pos``."""
    b = F.col(source)
    n = F.length(b)
    start, length = F.col(f"{name}_start"), F.col(f"{name}_len")
    body = start + F.lit(WORD)
    pad = padded(length) - length
    ok = F.when(body + padded(length) <= n, at(b, body + length, pad) == at(zeros(WORD), F.lit(0), pad))
    return (
        (f"{name}_start", F.lit(4) + small_uint(F.substring(b, offset_pos + 1, WORD))),
        (f"{name}_len", small_uint(F.when(start + WORD <= n, at(b, start, WORD)))),
        (f"{name}_ok", F.coalesce(ok, F.lit(False))),
        (name, F.when(F.col(f"{name}_ok"), at(b, body, length))),
    )


def with_bytes_arg(df: DataFrame, source: str, offset_pos: int, name: str) -> DataFrame:
    """Decode an ABI ``bytes`` value of column ``source`` whose offset word starts at byte ``offset_pos``.

    The offset counts from byte 4 of ``source``. Adds ``name`` (the bytes) and
    ``name_ok``: true when the offset, the length word, the bytes and their zero
    padding all lie inside ``source`` and the padding is zero.
    """
    return apply_steps(df, bytes_arg_steps(source, offset_pos, name)).drop(f"{name}_start", f"{name}_len")
