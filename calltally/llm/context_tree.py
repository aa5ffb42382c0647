"""Scores texts with a context-tree-weighted byte model of the corpus.

A text is read as its lower-cased words joined by single spaces and closed by a line feed. Each byte is eight binary
decisions. For every decision, each context of the last 0 to ``depth`` bytes keeps a Krichevsky-Trofimov estimate of
the next bit, and context-tree weighting mixes the estimates of all depths: a context stops at its own estimate or
passes on to the longer context, in proportion to how well each codes the training data.

Counts cover every byte of every training text, and every context that occurs is part of the tree. Strings of bytes are
dealt out by the last two bytes of their context, so each task holds whole subtrees: it folds their weights from the
longest contexts to the shortest and hands the mixed estimates back down. Strings of bytes that the texts to score hold but the training texts don't take part with a count of
zero, so each ends up with the estimate of its longest known context.

Byte strings above ``gram_share`` of all training bytes (at most ``1 / gram_share``) are looked up in the task, and so
are words above ``word_share`` of all tokens for the plain unigram score; all others meet their values in a join.
Neither share changes a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import batches_of, remainder, stored, table

DEPTH = 5
GRAM_SHARE = 1e-7
WORD_SHARE = 5e-6
#: What is added to each word's count in the unigram score.
SMOOTHING = 0.1
END = b"\n"

SCORED = ("row long, at binary, times long, text struct<doc_id: long, held_out: boolean, n_tokens: long, n_bytes: long, "
          "score: double, known: long, base: double>")


def _words(texts: pa.Array) -> list[list[bytes]]:
    return [(t or b"").lower().split() for t in texts.cast(pa.binary()).to_pylist()]


def _grams(words: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` bytes before it, as one number; and where each text starts and ends among them.

    ``depth`` line feeds before each text stand for its start, so no context reaches into another text.
    """
    parts = [b" ".join(w) + END for w in words]
    data = np.frombuffer(b"".join(END * depth + p for p in parts), dtype=np.uint8).astype(np.uint64)
    keys = data.copy()
    for back in range(1, depth + 1):
        keys[back:] |= data[:-back] << np.uint64(8 * back)
    ends = np.cumsum([depth + len(p) for p in parts])
    return keys, ends - [len(p) for p in parts], ends


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts, strict=True))
    order = np.argsort(keys)
    keys, firsts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], firsts) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte strings, each combined over as many texts as memory holds."""
    words: Counter = Counter()
    grams: list = []
    held = 0

    def flush() -> pa.RecordBatch:
        keys, counts = _merged(grams)
        return pa.RecordBatch.from_arrays([
            pa.array([*words, *[None] * len(keys)], pa.binary()),
            pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(keys.astype(np.int64))]),
            pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), counts])),
        ], names=["word", "gram", "n"])

    for batch in batches:
        for start, stop in batches_of(batch.column(0)):
            texts = _words(batch.column(0).slice(start, stop - start))
            for t in texts:
                words.update(t)
            words[END] += len(texts)
            keys, begins, _ = _grams(texts, depth)
            inside = np.ones(len(keys), dtype=bool)
            inside[(begins[:, None] - np.arange(1, depth + 1)).ravel()] = False
            grams.append(np.unique(keys[inside], return_counts=True))
            held += len(grams[-1][0])
            if held > 2_000_000:
                grams = [_merged(grams)]
                held = len(grams[0][0])
            if len(words) > 500_000 or held > 1_500_000:
                yield flush()
                words, grams, held = Counter(), [], 0
    yield flush()


def corpus_counts(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each word, and each string of ``depth + 1`` bytes, occurs in the column ``text``: word or gram, n."""
    counted = texts.select("text").mapInArrow(lambda b: _count(b, depth), "word binary, gram long, n long")
    return counted.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def corpus_grams(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Each string of ``depth + 1`` bytes that occurs in the column ``text``, once for each task that meets it: gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(0, np.uint64)
        for batch in batches:
            for start, stop in batches_of(batch.column(0)):
                keys, begins, _ = _grams(_words(batch.column(0).slice(start, stop - start)), depth)
                inside = np.ones(len(keys), dtype=bool)
                inside[(begins[:, None] - np.arange(1, depth + 1)).ravel()] = False
                met = np.union1d(met, pd.unique(keys[inside]))
                if len(met) > 1_500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int64))], names=["gram"])
                    met = np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int64))], names=["gram"])

    return texts.select("text").mapInArrow(run, "gram long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by eight."""
    shift = x.copy()
    for k in range(1, 8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def _weighed(zeros: np.ndarray, ones: np.ndarray, go: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How much nodes trust their own estimates, and the log probability of all they code; ``go`` is that of their children."""
    stop = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)
    stop = np.where(zeros + ones > 0, stop, 0.0)  # exact, as the driver adds up many nodes that never occur
    if go is None:
        return np.ones(len(stop)), stop
    return 1 / (1 + np.exp(np.minimum(go - stop, 700.0))), np.logaddexp(stop, go) - math.log(2)


def _handed_down(above: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rows mixed, left and one of nodes, from those of the shorter contexts ``above`` them.

    ``mixed`` is what contexts up to here say that a one follows, as far as they stop; ``left`` is the share that goes
    on; ``one`` is the estimate if no longer context is known. A node that training never met takes ``one`` over.
    """
    mixed, left, one = above
    estimate = (ones + 0.5) / (zeros + ones + 1)
    one = np.where(zeros + ones > 0, np.clip(mixed + left * estimate, 1e-12, 1 - 1e-12), one)
    return np.stack([mixed + left * weight * estimate, left * (1 - weight), one])


def _subtrees(grams: np.ndarray, counts: np.ndarray, bit: int, depth: int, top: int) -> tuple[list[tuple], np.ndarray]:
    """The nodes for one bit of the next byte, from contexts of ``depth`` bytes to those of ``top``, and what the last ones code.

    A node is a context with the bits of the next byte so far; its key is the context, then a one and those bits. Each
    level has its keys, the place among them of each node of the level before, zeros, ones and weights.
    """
    byte = grams & np.uint64(255)
    keys = grams - byte | np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
    ones = np.where(byte >> np.uint64(7 - bit) & np.uint64(1), counts, 0)
    zeros, total, levels = counts - ones, None, []
    for d in range(depth, top - 1, -1):
        keys, up = np.unique(keys & np.uint64((1 << (8 * d + 8)) - 1), return_inverse=True)
        zeros, ones = (np.bincount(up, x, len(keys)) for x in (zeros, ones))
        weight, total = _weighed(zeros, ones, None if total is None else np.bincount(up, total, len(keys)))
        levels.append((keys, up, zeros, ones, weight))
    return levels, total


def _whole_subtrees(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts of sorted ``batches``, cut only where the last ``top`` bytes of the context change."""
    held: list = []
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("ending", "gram", "n")])
        if sum(len(h[0]) for h in held) >= 500_000:
            ending, grams, counts = map(np.concatenate, zip(*held, strict=True))
            cut = int(np.searchsorted(ending, ending[-1]))
            if cut:
                yield grams[:cut].astype(np.uint64), counts[:cut]
            held = [[ending[cut:], grams[cut:], counts[cut:]]]
    if held:
        _, grams, counts = map(np.concatenate, zip(*held, strict=True))
        yield grams.astype(np.uint64), counts


def gram_logs(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The log10 probability of each gram's last byte after the bytes before it: gram, n, log.

    ``grams`` has each gram of ``depth + 1`` bytes once, with its count n in the training texts, which may be zero;
    ``depth`` is at least 1. Grams are dealt out by the last two bytes of their context, so whole subtrees lie in one
    task. It folds them up to nodes of one context byte, of which there are at most 65,536; these are weighed on the
    driver, and each task then hands their estimates down its subtrees.
    """
    top = min(2, depth)
    ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << (8 * top)) - 1))
    dealt = grams.select(ending.alias("ending"), "gram", "n").repartition("ending").sortWithinPartitions("ending")
    parents = np.uint64((1 << (8 * top)) - 1)

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << (8 * top)))
        for found, counts in _whole_subtrees(batches, top):
            for bit in range(8):
                levels, total = _subtrees(found, counts, bit, depth, top)
                keys, _, zeros, ones, _ = levels[-1]
                at = (keys & parents).astype(np.int64)
                sums += np.stack([np.bincount(at, x, sums.shape[1]) for x in (zeros, ones, total)])
        met = np.flatnonzero(sums[0] + sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (met, *sums[:, met])], names=["key", "zeros", "ones", "total"])

    nodes = dealt.mapInArrow(climb, "key long, zeros double, ones double, total double").groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "total"))).toArrow()
    zeros, ones, go = np.zeros((3, 1 << (8 * top)))
    for name, values in (("zeros", zeros), ("ones", ones), ("total", go)):
        values[nodes["key"].to_numpy()] = nodes[name].to_numpy()
    levels = []
    for d in range(top - 1, -1, -1):
        weight, total = _weighed(zeros, ones, go)
        levels.append((zeros, ones, weight))
        if d:  # rows are the context's oldest byte, which the next level lacks
            zeros, ones, go = (x.reshape(256, -1).sum(axis=0) for x in (zeros, ones, total))
    above = np.array([[0.0], [1.0], [0.5]])
    for zeros, ones, weight in reversed(levels):
        above = _handed_down(np.tile(above, len(zeros) // above.shape[1]), zeros, ones, weight)
    tops = grams.sparkSession.sparkContext.broadcast(above)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, counts in _whole_subtrees(batches, top):
            logs = np.zeros(len(found))
            for bit in range(8):
                levels, _ = _subtrees(found, counts, bit, depth, top)
                said = tops.value[:, (levels[-1][0] & parents).astype(np.int64)]
                for _, up, zeros, ones, weight in reversed(levels):
                    said = _handed_down(said, zeros, ones, weight)[:, up]
                logs += np.log10(np.where(found >> np.uint64(7 - bit) & np.uint64(1), said[2], 1 - said[2]))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts), pa.array(logs)], names=["gram", "n", "log"])

    return dealt.mapInArrow(descend, "gram long, n long, log double")


def _number_keys(numbers: np.ndarray) -> pa.Array:
    """A line feed and eight bytes for each number; no word looks like that."""
    keys = np.full((len(numbers), 9), END[0], dtype=np.uint8)
    keys[:, 1:] = numbers.astype(">u8").view(np.uint8).reshape(-1, 8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(9), len(numbers), [None, pa.py_buffer(keys)]).cast(pa.binary())


def _score(batches: Iterator[pa.RecordBatch], depth: int, grams, frequent) -> Iterator[pa.RecordBatch]:
    """A row for each text, one for each of its words that is not in ``frequent``, and one for each gram not in ``grams``."""
    (known_grams, gram_log), (logs, unseen) = grams.value, frequent.value
    whole = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64()),
                       ("score", pa.float64()), ("known", pa.int64()), ("base", pa.float64())])

    def rows_of(row: pa.Array, at: pa.Array, times: pa.Array | None = None, text: pa.Array | None = None) -> pa.RecordBatch:
        n = len(row)
        return pa.RecordBatch.from_arrays([row, at, pa.nulls(n, pa.int64()) if times is None else times, pa.nulls(n, whole) if text is None else text],
                                          names=["row", "at", "times", "text"])

    for batch in batches:
        for start, stop in batches_of(batch.column("text")):
            part = batch.slice(start, stop - start)
            texts, numbers = _words(part.column("text")), part.column("row").to_numpy()
            keys, begins, ends = _grams(texts, depth)
            codes, found = pd.factorize(keys)
            at = np.searchsorted(known_grams, found)
            hit = known_grams[at] == found
            each = np.where(hit, gram_log[at], 0.0)[codes]
            scores = np.add.reduceat(np.append(each, 0.0), np.stack([begins, ends], 1).ravel())[::2]
            places = np.flatnonzero(~hit[codes])
            owner = np.searchsorted(ends, places, side="right")
            inside = places >= begins[owner]
            pairs, times = np.unique(owner[inside] * len(found) + codes[places[inside]], return_counts=True)
            yield rows_of(pa.array(numbers[pairs // len(found)]), _number_keys(found[pairs % len(found)]), pa.array(times))
            known, base, rows, rare, times = [], [], [], [], []
            for row, words in zip(numbers.tolist(), texts, strict=True):
                n, total = 1 - unseen, logs[END]
                for word, k in Counter(words).items():
                    log = logs.get(word)
                    if log is None:
                        rows.append(row)
                        rare.append(word)
                        times.append(k)
                    else:
                        n += k
                        total += k * log
                known.append(n)
                base.append(total)
            yield rows_of(pa.array(rows, pa.int64()), pa.array(rare, pa.binary()), pa.array(times, pa.int64()))
            columns = [part.column("doc_id"), part.column("held_out"), pa.array([len(w) + 1 for w in texts]), pa.array(ends - begins),
                       pa.array(scores), pa.array(known), pa.array(base, pa.float64())]
            # The top bit keeps the keys of texts apart from those of grams; they only spread these rows over the join.
            yield rows_of(part.column("row"), _number_keys(numbers.astype(np.uint64) | np.uint64(1 << 63)), text=pa.StructArray.from_arrays(columns, fields=list(whole)))


def score_texts(docs: DataFrame, train: DataFrame, depth: int = DEPTH, gram_share: float = GRAM_SHARE,
                word_share: float = WORD_SHARE, fresh: DataFrame | None = None) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out) with a model of the column ``text`` of ``train``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigram log10 probability), score (the tree's log10 probability) and bits_per_byte (code
    length). A null text counts as empty; an empty text is just its end. Repeated rows and ids are scored each on
    their own. Without training texts every bit has probability one half. ``fresh`` may name the rows of ``docs`` whose
    texts are not all in ``train``; without it every row is taken for one.
    """
    spark = docs.sparkSession
    counts = stored(corpus_counts(train, depth), "corpus_counts")
    words = counts.filter("word is not null")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = tokens + SMOOTHING * (vocabulary + 1)
    log = lambda n: math.log10((n + SMOOTHING) / whole)
    frequent = {bytes(w): log(n) for w, n in words.filter(F.col("n") >= max(1.0, tokens * word_share)).select("word", "n").toLocalIterator()}
    ends = words.filter(F.col("word") == F.lit(END)).select("n").first()
    frequent[END] = log(ends[0] if ends else 0)
    known = spark.sparkContext.broadcast((frequent, int(ends is None)))

    trained = counts.filter("gram is not null").select("gram", "n")
    n_bytes = trained.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grams = stored(trained.unionByName(corpus_grams(docs if fresh is None else fresh, depth).withColumn("n", F.lit(0).cast("long"))).groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    logs = stored(gram_logs(grams, depth), "gram_logs")
    often = logs.filter(F.col("n") >= max(1.0, n_bytes * gram_share)).select("gram", "log").toArrow()
    keys, values = often["gram"].to_numpy().astype(np.uint64), often["log"].to_numpy()
    order = np.argsort(keys)
    # The last entry is above all grams, so a search never ends behind the table.
    looked_up = spark.sparkContext.broadcast((np.append(keys[order], np.uint64(2**64 - 1)), np.append(values[order], 0.0)))

    scored = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(
        lambda b: _score(b, depth, looked_up, known), SCORED)
    gram_key = F.concat(F.lit(END), F.unhex(F.lpad(F.hex("gram"), 16, "0")))
    values = words.select(F.col("word").alias("at"), F.log10((F.col("n") + SMOOTHING) / F.lit(whole)).alias("word_log"), F.lit(None).cast("double").alias("gram_log")).unionByName(
        logs.select(gram_key.alias("at"), F.lit(None).cast("double").alias("word_log"), F.col("log").alias("gram_log")))
    # A word that training never met finds no value.
    word_log = F.when(F.col("gram_log").isNull(), F.coalesce("word_log", F.lit(log(0))))
    return (
        scored.join(values, "at", "left")
        .select("row", "text", F.coalesce("text.score", F.col("times") * F.col("gram_log")).alias("score"),
                F.coalesce("text.known", F.when(F.col("word_log").isNotNull(), F.col("times"))).alias("known"),
                F.coalesce("text.base", F.col("times") * word_log).alias("base"))
        .groupBy("row")
        .agg(F.max("text.doc_id").alias("doc_id"), F.max("text.held_out").alias("held_out"), F.max("text.n_tokens").alias("n_tokens"),
             F.sum("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"),
             F.sum("score").alias("score"), (-F.sum("score") * math.log2(10) / F.max("text.n_bytes")).alias("bits_per_byte"))
        .drop("row")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by a checksum of their id."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (remainder("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs, docs.filter("not held_out"), fresh=docs.filter("held_out"))
