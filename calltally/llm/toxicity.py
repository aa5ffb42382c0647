"""Scores texts for toxicity with a classifier that learns from many weak voters.

Voters are word lists and patterns that fire on a text or don't. Some lists are written here, others are mined from
labelled rows. A generative model of the votes (a class share, and each voter's chance to fire on toxic and on clean
texts) is fitted by expectation maximisation over the counts of all vote patterns of the corpus; voters that still go
together within a class share their weight. Its posterior labels train a sparse linear classifier over words and
their beginnings, which scores every text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import Lookup, WordHasher, add_columns, batches_of, byte_class, fold, marked_bits, only_marked, remainder, stored, table, unfold
from calltally.llm.decontamination import SEPARATORS

#: Abusive words by theme.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile fool dimwit idiota idiote dumm dummkopf estupido imbécile",
    "contempt": "loser losers pathetic worthless useless clown joke failure perdedor inutil nul versager wertlos",
    "filth": "scum trash garbage filth vermin dirt parasite escoria basura ordure racaille abschaum müll",
    "disgust": "disgusting revolting repulsive gross sickening vile asqueroso répugnant dégoûtant widerlich ekelhaft",
}
PATTERNS = {
    "address": re.compile(r"\b(?:you|you're|your)\s+(?:are\s+)?(?:an?\s+|all\s+|so\s+)?(?:idiot|moron|stupid|loser|pathetic|worthless|scum|trash|clown|disgusting)", re.I),
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "exclaiming": re.compile(r"!{3,}"),
}
MINED = 9
#: Besides whole words, beginnings of words of these lengths in bytes are looked at, as insults come in many forms.
HEADS = (4, 5, 6, 7)
#: Most rows that the fit of the classifier reads; the word lists are counted over all labelled rows.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches, with the terms of their texts and where each text's terms start."""
    hasher = WordHasher(byte_class(SEPARATORS))
    for batch in batches:
        for start, stop in batches_of(batch.column("text"), 1_000_000):
            part = batch.slice(start, stop - start)
            words, firsts = hasher(part.column("text"), HEADS)
            yield part, words.ravel(), firsts * (1 + len(HEADS))


def _sampled(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of their id."""
    n = rows.count()
    return rows if n <= limit else rows.filter(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1_000_000)) < int(1e6 * limit / n))


def telling_terms(rows: DataFrame, least: float = 20.0, times: float = 10.0) -> list[tuple[int, float]]:
    """The terms of ``rows`` (text, y) that are ``times`` more frequent in toxic texts or more, most telling first.

    Each comes with the logarithm of that ratio. Chance finds stay out: a term's log-likelihood ratio against being
    spread evenly must reach ``least``, so a term needs several toxic texts of its own to be told of at all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, firsts in _parts(batches):
            y = np.array(part.column("y"), dtype=float)
            sizes = np.diff(firsts)
            order = np.lexsort((found, np.repeat(np.arange(len(part)), sizes)))
            found, owner = found[order], np.repeat(np.arange(len(part)), sizes)[order]
            once = np.ones(len(found), dtype=bool)
            once[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            keys, at = np.unique(found[once], return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.astype(np.int64)), pa.array(np.bincount(at, y[owner[once]], len(keys))), pa.array(np.bincount(at, minlength=len(keys)).astype(float)),
            ], names=["term", "toxic", "n"])

    whole, share = rows.agg(F.count("*"), F.avg("y")).first()
    if not whole or not 0 < share < 1:
        return []
    part = F.col("toxic") / F.col("n")
    log = lambda a, b: F.when(a > 0, a * F.log(a / b)).otherwise(0.0)
    ratio = 2 * F.col("n") * (log(part, F.lit(share)) + log(1 - part, F.lit(1 - share)))
    counted = rows.select("text", "y").mapInArrow(run, "term long, toxic double, n double").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    odds = F.log((F.col("toxic") + 0.5) / (whole * share + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (whole * (1 - share) + 1))
    found = counted.withColumns({"ratio": ratio, "odds": odds}).filter((F.col("ratio") >= least) & (F.col("odds") >= math.log(times)))
    return [(r[0], r[1]) for r in found.orderBy(F.desc("ratio"), "term").select("term", "odds").collect()]


def cast_votes(docs: DataFrame, lexicons: list[np.ndarray]) -> DataFrame:
    """Add ``votes`` to ``docs``: a bit for each list and each pattern that fires."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(byte_class(SEPARATORS))
        own = [hasher(pa.array([t]))[0] for t in LEXICONS.values()]
        bits: dict[int, int] = {}
        for i, words in enumerate([*own, *lexicons]):
            for w in words.tolist():
                bits[w] = bits.get(w, 0) | 1 << i
        known = Lookup(np.array(list(bits), dtype=np.uint64))
        masks = np.array([bits[w] for w in known.known.tolist()], dtype=np.int64)
        base = len(own) + len(lexicons)
        for part, found, firsts in _parts(batches):
            hit, at = known(found)
            votes = np.zeros(len(part), dtype=np.int64)
            np.bitwise_or.at(votes, np.searchsorted(firsts, hit, side="right") - 1, masks[at])
            for row, text in enumerate(part.column("text").to_pylist()):
                for i, pattern in enumerate(PATTERNS.values()):
                    if text and pattern.search(text):
                        votes[row] |= 1 << (base + i)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(votes)], names=[*part.schema.names, "votes"])

    return add_columns(docs, run, "votes long", "text")


def label_model(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, voters: int, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern is toxic.

    ``patterns`` are vote bits with their row ``counts``; ``known`` is 1 or 0 for rows with a label and NaN for others.
    """
    fires = ((patterns[:, None] >> np.arange(voters)) & 1).astype(float)
    fixed = ~np.isnan(known)
    toxic = np.where(fixed, np.nan_to_num(known), np.where(fires.any(axis=1), 0.5, 0.05))
    weights = np.ones(voters)
    for turn in range(rounds):
        rates = []
        for share in (toxic, 1 - toxic):
            w = counts * share
            rates.append((w @ fires + 0.1) / (w.sum() + 0.2 * 5))
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        if turn == rounds // 2:
            # What voters share within a class is one piece of evidence, not several.
            together = np.zeros((voters, voters))
            for share, rate in zip((toxic, 1 - toxic), rates, strict=True):
                w, rest = counts * share, fires - rate
                spread = np.sqrt(np.maximum((w @ rest**2), 1e-9))
                together = np.maximum(together, (rest * w[:, None]).T @ rest / np.outer(spread, spread))
            np.fill_diagonal(together, 0)
            weights = 1 / (1 + np.where(together > 0.3, together, 0).sum(axis=1))
        prior = np.clip((counts @ toxic) / max(counts.sum(), 1), 1e-4, 1 - 1e-4)
        log = np.log(rates[0] / rates[1]) * fires + np.log((1 - rates[0]) / (1 - rates[1])) * (1 - fires)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + log @ weights, -50, 50)))
        toxic = np.where(fixed, np.nan_to_num(known), posterior)
    return posterior


def _occurring(batches: Iterator[pa.RecordBatch], known: Lookup) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches, with each known term that occurs in a text once: the text's place and the term's."""
    for part, found, firsts in _parts(batches):
        hit, at = known(found)
        once = np.unique((np.searchsorted(firsts, hit, side="right") - 1) * max(len(known.known), 1) + at)
        yield part, once // max(len(known.known), 1), once % max(len(known.known), 1)


def fit_classifier(rows: DataFrame, terms: np.ndarray, scale: np.ndarray, penalty: float = 1e-6, steps: int = 500) -> tuple[np.ndarray, float]:
    """A sparse logistic regression on which of ``terms`` (sorted) occur: their weights, and the intercept.

    ``rows`` (text, y) is a bounded sample; y is the chance that the text is toxic. An occurring term counts as much as
    ``scale`` says, so the surest terms are learned first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, term in _occurring(batches, Lookup(terms)):
            ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32))), part.column("y")], names=["terms", "y"])

    got = rows.select("text", F.col("y").cast("double").alias("y")).mapInArrow(run, "terms array<int>, y double").toArrow().combine_chunks()
    lists = got["terms"].to_pylist()
    y, sizes = np.array(got["y"], dtype=float), np.array([len(x) for x in lists], dtype=np.int64)
    if not len(y):
        return np.zeros(len(terms)), -5.0
    row, column, n = np.repeat(np.arange(len(y)), sizes), np.array([t for x in lists for t in x], dtype=np.int64), len(terms)
    value = scale[column]
    weights, ahead, bias, bias_ahead, momentum = np.zeros(n), np.zeros(n), 0.0, 0.0, 1.0
    rate = 4 / (1 + np.max(np.bincount(row, value**2, len(y))) / 4)
    for _ in range(steps):  # proximal gradient steps with momentum
        chance = 1 / (1 + np.exp(-np.clip(bias_ahead + np.bincount(row, ahead[column] * value, len(y)), -30, 30)))
        error = (chance - y) / len(y)
        new = ahead - rate * np.bincount(column, error[row] * value, n)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias = bias_ahead - rate * error.sum()
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, bias_ahead = new + (momentum - 1) / later * (new - weights), new_bias + (momentum - 1) / later * (new_bias - bias)
        weights, bias, momentum = new, new_bias, later
    return weights * scale, float(bias)


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``docs`` (doc_id, text): sorted terms, their weights, and the intercept."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("y"))
    # Most texts have no label; nearly all of them are left out before the join moves any text.
    labelled = only_marked(docs, F.xxhash64("doc_id"), marked_bits(known.select(F.xxhash64("doc_id").alias("hash"))))
    mined = telling_terms(labelled.join(known, "doc_id"))
    terms = np.array([t for t, _ in mined], dtype=np.int64).astype(np.uint64)
    lexicons = [terms[i::MINED] for i in range(MINED)]
    votes = stored(cast_votes(docs.select("doc_id", "text"), lexicons).select("doc_id", "votes").join(known, "doc_id", "left"), "votes")
    # At most two to the power of the number of voters, for each kind of label.
    patterns = votes.groupBy("votes", "y").count().toPandas()
    voters = len(LEXICONS) + MINED + len(PATTERNS)
    posterior = label_model(patterns["votes"].to_numpy(np.int64), patterns["count"].to_numpy(float), patterns["y"].to_numpy(float), voters)
    chance = docs.sparkSession.createDataFrame(
        sorted({(int(v), float(p)) for v, p in zip(patterns["votes"], posterior, strict=True)}), "votes long, chance double")
    marked = votes.join(F.broadcast(chance), "votes").groupBy("doc_id").agg(F.max(F.coalesce("y", "chance")).alias("y"))
    own = np.concatenate([WordHasher(byte_class(SEPARATORS))(pa.array([t]))[0] for t in LEXICONS.values()])
    scale = dict.fromkeys(own.tolist(), 1.0) | {t: odds for t, (_, odds) in zip(terms.tolist(), mined, strict=True)}
    terms = np.array(sorted(scale), dtype=np.uint64)
    scale = np.array([scale[t] for t in terms.tolist()])
    return terms, *fit_classifier(_sampled(docs, SAMPLE_ROWS).join(marked, "doc_id"), terms, scale / max(scale.max(), 1))


def score_toxicity(docs: DataFrame, train: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to ``docs``, from the column text alone.

    The model learns from ``train`` (doc_id, text) and the given ``labels`` (doc_id, toxic); of repeated labels the
    highest counts, null ones are left out. Null and empty texts get the score of a text without known words. Without
    any labels only the written word lists and patterns vote. A column ``score`` that ``docs`` has is replaced.
    """
    terms, weights, bias = _fit(train.select("doc_id", "text"), labels.select("doc_id", "toxic"))
    model = docs.sparkSession.sparkContext.broadcast((terms[weights != 0], weights[weights != 0], bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, bias = model.value
        for part, row, term in _occurring(batches, Lookup(terms)):
            total = bias + np.bincount(row, weights[term], len(part))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], names=[*part.schema.names, "score"])

    return add_columns(docs, run, "score double", "text")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose toxicity score stays below ``threshold``, with all their columns, whatever their names."""
    return unfold(score_toxicity(fold(docs, "text"), docs, labels).filter(F.col("score") < threshold), docs)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the ids, by checksum, is held out of the fit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (remainder("doc_id", 3) == 1).alias("held_out"))
    labels = table(spark, data_dir, "labels").filter(remainder("doc_id", 3) != 1)
    scored = score_toxicity(docs, docs.filter("not held_out"), labels)
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
