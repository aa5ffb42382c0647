"""Groups documents whose sets of word shingles are alike.

Each set gets a sketch by rounds of hashed bin placement: in a round every shingle falls into one hashed bin and the
least value stays; bins filled in an earlier round keep theirs. After as many rounds as there are bins, further rounds
fill one bin each, so every coordinate is always filled and agrees between two sets with their similarity.

Sets that agree on a band of coordinates share a bucket. Buckets only propose pairs; each pair is confirmed on the full
sets. A bucket first compares its members with its hub, the text that shares most buckets with others. Members that are
then linked, directly or through others, need no further comparison. Those left apart are compared with the rest by
their differences from the hub: two sets can only be alike enough if they share a minimum of those differences, which
their sizes and their overlaps with the hub give exactly. So they meet in a join on their rarest differences, and a
group of thousands of copies costs a few comparisons a member, while no proposed link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.llm.common import WHITE_SPACE, WordHasher, batches_of, byte_class, fold, mix, stored, table, unfold

SHINGLE = 5
SIMILARITY = 80
#: Two sets at a similarity of 0.8 miss each other in all 32 bands of 5 coordinates once in 300,000 cases.
BANDS = 32
BAND_ROWS = 5

#: Bytes of text that a task sketches at once; it needs about 45 times as many.
CHUNK_BYTES = 1_000_000

_STEP = np.uint64(0xD6E8FEB86659FD93)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _shingles(hasher: WordHasher, texts: pa.Array, size: int) -> list[np.ndarray]:
    """The hashed shingles of each text, each once; fewer words than ``size`` make one shingle."""
    words, firsts = hasher(texts)
    n = max(len(words) - size + 1, 0)
    runs = np.full(n, size, dtype=np.uint64)
    for i in range(size if n else 0):
        runs = mix(runs * _STEP + words[i : i + n])
    out = []
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - first >= size:
            out.append(np.unique(runs[first : end - size + 1]))
        else:
            whole = np.full(min(end - first, 1), end - first, dtype=np.uint64)
            for word in words[first:end]:
                whole = mix(whole * _STEP + word)
            out.append(whole)
    return out


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each non-empty set of 64-bit values."""
    out = np.full(len(sets) * bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled = np.zeros(len(out), dtype=bool)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        hashed = mix(values ^ mix(np.full(1, turn + 1, np.uint64) * _GOLDEN))
        at = owner * bins + (hashed % np.uint64(bins) if turn < bins else np.uint64(turn - bins)).astype(np.int64)
        free = ~filled[at]
        np.minimum.at(out, at[free], mix(hashed[free]))
        filled[at] = True
        still = ~filled.reshape(-1, bins).all(axis=1)[owner]
        values, owner = values[still], owner[still]
    return out.reshape(-1, bins)


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(byte_class(WHITE_SPACE))
    for batch in batches:
        for start, stop in batches_of(batch.column("text"), CHUNK_BYTES):
            part = batch.slice(start, stop - start)
            sets = _shingles(hasher, part.column("text"), size)
            some = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(some), bands), dtype=np.uint64)
            coordinates = sketches([sets[i] for i in some], bands * rows).reshape(-1, bands, rows)
            keys += np.arange(1, bands + 1, dtype=np.uint64)
            for r in range(rows):
                keys = mix(keys * _STEP + coordinates[:, :, r])
            banded = iter(keys.astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)),
                pa.array([next(banded) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "text_key", "n_shingles", "set_key", "bands"])


def _expand(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(byte_class(WHITE_SPACE))
    for batch in batches:
        for start, stop in batches_of(batch.column("text"), CHUNK_BYTES):
            part = batch.slice(start, stop - start)
            sets = [s.astype(np.int64) for s in _shingles(hasher, part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): every linked node with the component's label.

    In each round every node moves to the neighbour, or itself, that comes first in an order drawn anew, so a fixed
    share of the nodes goes away each time, long chains included. Tables stay distributed and are written each round.
    """
    links = stored(links.select("a", "b").filter("a <> b"), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("label"))
    turn = 0
    while links.limit(1).count():
        turn += 1
        near = links.union(links.select("b", "a")).union(links.select("a", F.col("a").alias("b"))).union(links.select("b", F.col("b").alias("a")))
        order = F.xxhash64(F.lit(turn), "b")
        moves = stored(near.groupBy("a").agg(F.min_by("b", order).alias("to")), "moves")
        nodes = stored(nodes.join(moves.withColumnRenamed("a", "label"), "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        links = stored(
            links.join(moves, "a").select(F.col("to").alias("x"), "b").join(moves.withColumnRenamed("to", "y"), F.col("b") == F.col("a"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).filter("a <> b").distinct(), "links")
    return nodes


def _near_in_size(a: str, b: str, similarity: int) -> Column:
    """Sets whose sizes differ more than this cannot be alike enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * similarity


def _shingle_sets(nodes: DataFrame, docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each of ``nodes``: node, shingles in ascending order."""
    wanted = nodes.join(classes.select("node", "first_id", F.col("text_key").alias("first_key")), "node")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
    return stored(texts.select("node", "text").mapInArrow(lambda b: _expand(b, size), "node long, shingles array<long>").dropDuplicates(["node"]), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs of ``pairs`` (a, b) that are alike enough on their full shingle sets."""
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .filter(both * 100 >= similarity * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _sharing_differences(around: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of texts around one hub, with different labels, that may be alike enough.

    ``around`` has hub, node, label and ``away`` (true if the label is not the hub's); one text of each pair is away.
    Let sets x and y share ``x_h`` and ``y_h`` shingles with the hub h, and ``o`` of their differences from it. They share
    ``x_h + y_h - |h| + o`` shingles, so they are alike enough only if ``unit * o >= need(x) + need(y)`` as below. With all
    differences in one fixed order, the first one shared has at least ``o`` left in both lists, itself included; later
    ones than the least possible ``o`` allows are left out. Those that the fewest texts around the hub have come first, so
    a difference that a whole group shares hardly ever brings two texts together by itself.
    """
    unit = 2 * (100 + similarity)
    met = (around.join(sets.select("node", F.col("shingles").alias("x")), "node")
           .join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("h")), "hub")
           .select("hub", "node", "label", "away", F.size("x").alias("n"), F.size("h").alias("n_hub"),
                   F.array_except("x", "h").alias("added"), F.array_except("h", "x").alias("missing")))
    need = 2 * similarity * F.col("n") - unit * (F.col("n") - F.size("added")) + (100 + similarity) * F.col("n_hub")
    # No text needs less than the hub itself; a text that is not linked with the hub needs more than the opposite of that.
    least = F.when(F.col("away"), -1).otherwise(1) * (100 - similarity) * F.col("n_hub")
    lists = met.select("hub", "node", "label", "away", need.alias("need"), (need + least).alias("floor"), F.concat("added", "missing").alias("differences"))
    lists = stored(lists.withColumn("total", F.size("differences")).filter(unit * F.col("total") >= F.col("floor")), "differences")
    each = lists.select("hub", "node", F.explode("differences").alias("difference"))
    # A difference that no other text has meets nothing, but it counts as one of those that come first.
    common = each.groupBy("hub", "difference").agg(F.count("*").alias("holders")).filter("holders > 1")
    from_last = F.row_number().over(Window.partitionBy("hub", "node").orderBy(F.desc("holders"), F.desc("difference")))
    first = stored(each.join(common, ["hub", "difference"]).withColumn("left", unit * from_last)
                   .join(lists.drop("differences", "total"), ["hub", "node"]).filter(F.col("left") >= F.col("floor"))
                   .select("hub", "difference", "node", "label", "away", "need", "left"), "shared")
    other = first.select("hub", "difference", *(F.col(c).alias(f"{c}_2") for c in ("node", "label", "away", "need", "left")))
    return (first.filter("away").join(other, ["hub", "difference"])
            .filter("label <> label_2 AND (NOT away_2 OR node < node_2) AND least(left, left_2) >= need + need_2")
            .select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")).distinct())


def _grouped(docs: DataFrame, size: int, similarity: int, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, text_key, n_shingles, component_id and group.

    ``group`` is the same for all rows that links connect, also where none has an id; it is null without words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = stored(docs.mapInArrow(
        lambda b: _sign(b, size, bands, rows), "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>"), "signatures")
    filled = signed.filter("n_shingles > 0")
    # Equal sets are one node; one of its texts stands for all.
    classes = stored(filled.groupBy(F.col("set_key").alias("node")).agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands")).select("node", F.col("one.doc_id").alias("first_id"), F.col("one.text_key").alias("text_key"), "least_id", "n", "bands"), "classes")
    members = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    # The text that others were copied from shares most buckets with most texts; it is the best one to compare with.
    central = buckets.groupBy("node").agg(F.sum("members").alias("reach"))
    hubs = buckets.join(central, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node", "n")).alias("hub"))
    buckets = stored(buckets.join(hubs, "bucket").select("bucket", "node", "n", "hub"), "buckets")
    near = stored(buckets.filter(F.col("node") != F.col("hub.node")).select(F.col("hub.node").alias("hub"), F.col("hub.n").alias("n_hub"), "node", "n").distinct(), "pairs")
    sets = _shingle_sets(near.select("node").union(near.select("hub")).distinct(), docs, classes, size)
    first = near.filter(_near_in_size("n", "n_hub", similarity)).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = stored(_confirmed(first, sets, similarity), "links")
    labels = components(links)

    placed = (buckets.filter(F.col("node") != F.col("hub.node")).join(labels, "node", "left")
              .select("bucket", F.col("hub.node").alias("hub"), "node", F.coalesce("label", "node").alias("label")))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high").select("bucket")
    around = stored(placed.join(mixed, "bucket").select("hub", "node", "label").distinct()
              .join(labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label")), "hub", "left")
              .select("hub", "node", "label", (F.col("label") != F.coalesce("hub_label", "hub")).alias("away")), "around")
    more = stored(_confirmed(_sharing_differences(around, sets, similarity), sets, similarity), "links")
    if more.limit(1).count():
        # Whole groups merge, so only their labels are followed, not all links again.
        labels = stored(labels.union(around.select("node", F.col("node").alias("label")).distinct().join(labels, "node", "left_anti")), "labels")
        groups = (more.join(labels.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
                  .join(labels.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        merged = components(groups).select(F.col("node").alias("label"), F.col("label").alias("to"))
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("to", "label").alias("label"))

    joined = classes.select("node", "least_id").join(labels, "node")
    least = joined.groupBy("label").agg(F.min("least_id").alias("component_id"))
    grouped = joined.join(least, "label").select("node", "label", "component_id")
    ids = classes.select("node", "least_id").join(grouped, "node", "left").select(F.col("node").alias("set_key"), F.coalesce("component_id", "least_id").alias("component_id"), F.coalesce("label", "node").alias("group"))
    alone = F.col("n_shingles") == 0
    return (signed.drop("bands").join(ids, "set_key", "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id", F.when(~alone, F.col("group")).alias("group")))


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY,
                          bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, text_key, n_shingles, component_id, kept.

    Two texts are linked if 100 times the shared shingles is at least ``similarity`` times all shingles of both.
    ``component_id`` is the smallest doc_id reachable over links; ``kept`` marks the rows that have it as their own id.
    Words are lower-cased (A-Z) and split at white space. A text of fewer than ``size`` words is one shingle. A null or
    empty text has none and is linked with nothing. Rows without an id are linked through but not marked as kept.
    """
    return _grouped(docs, size, similarity, bands, rows).select(
        "doc_id", "text_key", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Rows without an id come after all others, so one of them stays if its group has no id. Rows without words all stay.
    All columns stay, whatever their names.
    """
    grouped = stored(_grouped(docs, size, similarity), "groups")
    first = grouped.filter("n_shingles > 0").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n_shingles")).alias("one"))
    kept = first.select("one.doc_id", "one.text_key", F.col("one.n_shingles").alias("_n")).union(
        grouped.filter("n_shingles = 0").select("doc_id", "text_key", F.col("n_shingles").alias("_n")).distinct())
    keyed = fold(docs, "doc_id", "text").withColumns({"_id": F.col("doc_id").cast("long"), "_text": F.xxhash64("text")})
    found = keyed.join(kept, keyed["_id"].eqNullSafe(kept["doc_id"]) & (keyed["_text"] == kept["text_key"])).select(*(keyed[c] for c in keyed.columns), "_n")
    place = F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_id"))
    return unfold(found.withColumn("_place", place).filter("_place = 1 OR _n = 0"), docs)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by the similarity of their two-word shingles."""
    grouped = group_near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"), size=2)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
