"""Byte-level column expressions for calldata.

Calldata is a sequence of 32-byte big-endian words after a 4-byte selector.
Every helper here is a built-in Spark expression, so decoding stays inside the
JVM and whole-stage code generation. Positions passed in are 0-based byte
offsets; Spark's ``substr`` is 1-based, which the helpers hide.

Integers in words can reach 2^256 - 1. Offsets and lengths that can matter for
a real payload fit in four bytes, so :func:`small_uint` reads only the low four
bytes and returns null when any higher byte is set; callers treat null as
"past the end", which keeps a hostile length from raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 32

# Four-byte function selectors of the two call layouts the jobs read.
EXEC_SELECTOR = bytes.fromhex("6a761202")  # execTransaction(...) of a wallet
BATCH_SELECTOR = bytes.fromhex("8d80ff0a")  # multiSend(bytes) of a batch router

_MAX_SIGNED_64 = bytes.fromhex("8000000000000000")


def zeros(n: int) -> Column:
    """A literal of ``n`` zero bytes."""
    return F.lit(bytes(n))


def at(b: Column, offset, length) -> Column:
    """``length`` bytes of ``b`` from 0-based ``offset``; shorter or empty past the end."""
    start = offset + 1 if isinstance(offset, int) else (offset + F.lit(1))
    if isinstance(start, int):
        start = F.lit(start)
    if isinstance(length, int):
        length = F.lit(length)
    return b.substr(start.cast("int"), length.cast("int"))


def head_word(b: Column, i: int) -> Column:
    """Head word ``i`` of a call: bytes ``4 + 32 i`` to ``35 + 32 i``."""
    return F.substring(b, 5 + WORD * i, WORD)


def starts_with(b: Column, prefix: bytes) -> Column:
    """Whether binary ``b`` begins with ``prefix`` (null when ``b`` is null)."""
    return F.substring(b, 1, len(prefix)) == F.lit(prefix)


def small_uint(word: Column) -> Column:
    """A whole 32-byte word as a bigint when it is below 2^32, else null."""
    ok = (F.length(word) == WORD) & (F.substring(word, 1, 28) == zeros(28))
    return F.when(ok, F.conv(F.hex(F.substring(word, 29, 4)), 16, 10).cast("bigint"))


def uint63(word: Column) -> Column:
    """A whole 32-byte word as a bigint when it is at most 2^63 - 1, else null."""
    low = F.substring(word, 25, 8)
    ok = (F.length(word) == WORD) & (F.substring(word, 1, 24) == zeros(24)) & (low < F.lit(_MAX_SIGNED_64))
    return F.when(ok, F.conv(F.hex(low), 16, 10).cast("bigint"))


def byte_value(b: Column) -> Column:
    """The first byte of ``b`` as an int 0-255, null if ``b`` is empty or null."""
    return F.when(F.length(b) >= 1, F.conv(F.hex(F.substring(b, 1, 1)), 16, 10).cast("int"))


def address_word_ok(word: Column) -> Column:
    """A whole word whose upper 12 bytes are zero, as an ABI address must be."""
    return (F.length(word) == WORD) & (F.substring(word, 1, 12) == zeros(12))


def word_address(word: Column) -> Column:
    """The low 20 bytes of a word."""
    return F.substring(word, 13, 20)


def padded(length: Column) -> Column:
    """``length`` rounded up to whole words."""
    return F.ceil(length / F.lit(WORD)).cast("bigint") * F.lit(WORD)


def uint_word(n: Column) -> Column:
    """A non-negative bigint as one 32-byte big-endian word."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 64, "0"))


def byte_of(n: Column) -> Column:
    """An int 0-255 as one byte."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 2, "0"))


def address_word(addr: Column) -> Column:
    """A 20-byte address left-padded to one word."""
    return F.lpad(addr, WORD, F.lit(b"\x00"))


def pad_right(b: Column) -> Column:
    """Bytes zero-padded on the right to whole words."""
    return F.rpad(b, padded(F.length(b)).cast("int"), F.lit(b"\x00"))


def hex_lower(b: Column) -> Column:
    """``0x`` and lower-case hex of binary ``b``."""
    return F.concat(F.lit("0x"), F.lower(F.hex(b)))


def hex_upper(b: Column) -> Column:
    """``0x`` and upper-case hex of binary ``b``."""
    return F.concat(F.lit("0x"), F.hex(b))
