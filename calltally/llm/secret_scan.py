"""Finds secrets in texts: by form, and by how random a token looks.

Assignments to names such as password, access key ids and long hexadecimal runs are found by pattern. Every other long
token that could hold encoded bytes goes through a battery of tests in the alphabet of its inferred encoding: a
chi-squared test that all symbols are equally frequent, a runs test about the alphabet's middle, and the correlation of
neighbouring symbols. Their joint value gives one p-value, by its rank among random tokens of that length. Over the whole corpus, and for each length class on its
own, the Benjamini-Hochberg rule then says which tokens are surely not random; the others are reported. The rule keeps
the share of true secrets among the dismissed tokens under ``rate`` in each class, however many tokens there are.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import add_columns, fold, stored, table, unfold

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Encodings from narrow to wide: what their tokens match, and their symbols.
ENCODINGS = [
    (re.compile(r"[0-9a-f]+\Z"), "0123456789abcdef"),
    (re.compile(r"[0-9A-F]+\Z"), "0123456789ABCDEF"),
    (re.compile(r"[A-Z2-7]+\Z"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r"[a-z0-9]+\Z"), "0123456789abcdefghijklmnopqrstuvwxyz"),
    (re.compile(r"[A-Za-z0-9]+\Z"), "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (re.compile(r"[A-Za-z0-9+/]+\Z"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (re.compile(r"[A-Za-z0-9_-]+\Z"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
]
#: Where no encoding fits a whole token, its longest runs of either 64-symbol alphabet are tested.
RUNS = (re.compile(r"[A-Za-z0-9+/]{20,}"), re.compile(r"[A-Za-z0-9_-]{20,}"))
RATE = 0.01
#: p-values are counted by their logarithm, down to 10 to the -30, in steps of a twentieth.
STEPS, LEAST = 20, -30
#: Random tokens that a token is compared with, and the most symbols that they have.
DRAWS, LONG = 20_000, 256

SPAN = "struct<start: int, kind: int, end: int>"
FOUND = f"base array<{SPAN}>, tokens array<struct<start: int, end: int, length_class: int, step: int>>"


def _battery(at: np.ndarray, k: int) -> np.ndarray:
    """How far each row of ``at``, symbols from 0 to ``k - 1``, is from random in the three tests together.

    Each test's value is centred and scaled as for equally likely symbols; their squares are added up. Uneven symbols
    count, overly even ones don't.
    """
    m, n = at.shape
    counts = np.bincount((np.arange(m)[:, None] * k + at).ravel(), minlength=m * k).reshape(m, k)
    uniform = ((counts**2).sum(axis=1) * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (1 - 1 / n))
    high = 2 * at >= k
    # With symbols equally likely on both sides of the middle, each neighbour differs with chance one half.
    runs = ((high[:, 1:] != high[:, :-1]).sum(axis=1) - (n - 1) / 2) / math.sqrt((n - 1) / 4)
    off = at - (k - 1) / 2
    serial = (off[:, 1:] * off[:, :-1]).sum(axis=1) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    return np.maximum(uniform, 0) ** 2 + runs**2 + serial**2


@functools.lru_cache(maxsize=1024)
def _random_values(n: int, k: int) -> np.ndarray:
    """Sorted battery values of ``DRAWS`` random tokens of ``n`` symbols; always the same ones."""
    rng, rows = np.random.default_rng([n, k]), max(1, 1_000_000 // n)
    return np.sort(np.concatenate([_battery(rng.integers(0, k, (min(rows, DRAWS - i), n)), k) for i in range(0, DRAWS, rows)]))


def randomness(token: str) -> float | None:
    """The p-value that ``token`` is a run of equally likely symbols; None if it can't be encoded bytes.

    A token without a letter is a number; one without a digit is a word or a name, unless capitals follow small letters.
    The three tests depend on each other and are far from normal in short tokens, so the value is ranked among those of
    random tokens of the same alphabet and length (of ``LONG`` symbols for longer ones, where it hardly changes any
    more). Beyond all of these the p-value falls as fast as over their last hundredth.
    """
    if not re.search("[A-Za-z]", token) or not re.search("[0-9]|[a-z].*[A-Z]", token):
        return None
    symbols = next((s for form, s in ENCODINGS if form.match(token)), None)
    if symbols is None:
        return None
    value = _battery(np.array([[symbols.index(c) for c in token]]), len(symbols))[0]
    drawn = _random_values(min(len(token), LONG), len(symbols))
    p = float(DRAWS - np.searchsorted(drawn, value) + 1) / (DRAWS + 1)
    if value > drawn[-1]:
        most, high = math.sqrt(drawn[-1]), math.sqrt(drawn[-DRAWS // 100])
        p *= math.exp(-min(math.log(DRAWS / 100) * (math.sqrt(value) - most) / (most - high), 600.0))
    return p


def _candidates(text: str) -> Iterator[re.Match]:
    """Long tokens; one that mixes both 64-symbol alphabets, such as a path with hyphens, gives its runs of each."""
    for m in TOKEN.finditer(text):
        if re.search("[+/]", m[0]) and re.search("[_-]", m[0]):
            for run in RUNS:
                yield from run.finditer(text, m.start(), m.end())
        else:
            yield m


def _spans(text: str) -> tuple[list[dict], list[dict]]:
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    tokens = []
    for m in TOKEN.finditer(text):
        if m.end() - m.start() >= 32:
            found += [(h.start(), 2, h.end()) for h in HEX.finditer(text, m.start(), m.end())]
    for m in _candidates(text):
        p = randomness(m[0])
        if p is not None:
            step = max(LEAST * STEPS, math.floor(math.log10(p) * STEPS))
            tokens.append({"start": m.start(), "end": m.end(), "length_class": min((m.end() - m.start()).bit_length(), 12), "step": step})
    tokens = [t for t in tokens if not any(a < t["end"] and t["start"] < b for a, _, b in found)]
    return [{"start": a, "kind": kind, "end": b} for a, kind, b in sorted(found)], tokens


def _scan(batches: Iterator[pa.RecordBatch], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_spans(t or "") for t in batch.column("text").to_pylist()]
        new = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "base", "tokens"])


def test_tokens(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` the spans found by form (base) and all other tokens with the step of their p-value (tokens).

    Columns of ``docs`` with these names are replaced.
    """
    number = pa.int32()
    types = [pa.list_(pa.struct([(n, number) for n in names])) for names in (("start", "kind", "end"), ("start", "end", "length_class", "step"))]
    return add_columns(docs, lambda b: _scan(b, types), FOUND, "text")


def dismissal_levels(tested: DataFrame, rate: float = RATE) -> dict[int, int]:
    """For each length class, the highest p-value step at which tokens are dismissed as not random."""
    counts = (tested.select(F.explode("tokens").alias("t")).groupBy("t.length_class", "t.step").count().orderBy("length_class", "step").collect())
    levels: dict[int, int] = {}
    for k in {c[0] for c in counts}:
        own = [(step, n) for c, step, n in counts if c == k]
        total, so_far = sum(n for _, n in own), 0
        for step, n in own:
            so_far += n
            if 10 ** ((step + 1) / STEPS) <= rate * so_far / total:
                levels[k] = step
    return levels


def _all_spans(levels: dict[int, int]) -> Column:
    level = F.create_map(*(F.lit(x) for pair in (levels or {-1: LEAST * STEPS}).items() for x in pair))
    random = F.transform(
        F.filter("tokens", lambda t: t["step"] > F.coalesce(F.try_element_at(level, t["length_class"]), F.lit(LEAST * STEPS - 1))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return F.array_sort(F.concat("base", random))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rate: float = RATE) -> DataFrame:
    """All rows of ``docs``, with every secret in the text replaced by ``mark``; overlapping spans are one secret.

    Null and empty texts stay as they are, and a column n_chars follows the new text. Repeated rows are treated alike. All other
    columns stay, whatever their names.
    """
    levels = dismissal_levels(test_tokens(docs.select("text")), rate)
    found = test_tokens(fold(docs, "text", "n_chars")).withColumn("_spans", _all_spans(levels))
    # Walk the spans by start; ``at`` is the end of what has been copied or replaced.
    text = F.expr(f"""aggregate(_spans, struct('' AS said, 0 AS at), (a, s) -> struct(
        if(s.start >= a.at, concat(a.said, substring(text, a.at + 1, s.start - a.at), '{mark}'), a.said) AS said,
        greatest(a.at, s.end) AS at), a -> concat(a.said, substring(text, a.at + 1)))""")
    out = found.withColumn("text", F.when(F.size("_spans") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return unfold(out, docs)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, where secrets stand in its text: kind, start and end in code points."""
    tested = stored(test_tokens(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "tested_tokens")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return tested.select("doc_id", count(0), count(1), count(2), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(_all_spans(dismissal_levels(tested))).alias("spans"))
