"""A trie of conversations that open alike: one node for each distinct sequence of first turns.

Training on all conversations repeats the turns that they share; the trie says how much could be saved, and where. A node is
known by two running hashes of the turns that lead to it, so it is found without comparing texts.

Totals over subtrees are rolled up in bands of a fixed height. A node adds its values only to the nodes above it in its own
band. The top nodes of the bands then form a much lower trie of their own, whose totals are found the same way, and each top
node hands its finished total to the nodes of the band above. So a conversation of any length costs at most a band's height
of rows for each of its turns, and the number of rounds grows with the logarithm of the longest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.llm.common import stored

#: Height of a band of nodes.
BAND = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()

_KEY = ["a", "b"]


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's way down the trie, from the root: conv_id, depth, node (a, b), parent (pa, pb), words, last."""
    text = F.coalesce("text", F.lit(""))
    said = [F.coalesce("role", F.lit("")), text]
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    # A turn's hash depends on its place, so the same turns in another order lead elsewhere.
    marked = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    down = Window.partitionBy("conv_id").orderBy("depth")
    walked = marked.withColumns({"a": F.bit_xor("x").over(down), "b": F.bit_xor("y").over(down), "next": F.lead("depth").over(down)}).select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"), "words", F.isnull("next").alias("last"))
    named = rows.select("conv_id", F.lit(False).alias("empty"))
    if conversations is not None:
        named = named.union(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(True)))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = named.groupBy("conv_id").agg(F.min("empty").alias("last")).select(
        "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("pa"), none.alias("pb"), zero.alias("words"), "last")
    return stored(walked.union(roots), "steps")


def _add_up(lines: DataFrame, nodes: F.Column, names: list[str]) -> DataFrame:
    """Each row's values added to every node of its array ``nodes``."""
    return lines.select(F.explode(nodes).alias("node"), *names).groupBy("node.a", "node.b").agg(*(F.sum(n).alias(n) for n in names))


def subtree_totals(steps: DataFrame, values: DataFrame, names: list[str], unit: int = 1, band: int = BAND) -> DataFrame:
    """The sum of each column of ``names`` over each node's subtree, the node included: a, b and the columns.

    ``steps`` has conv_id, depth, a and b for every turn of every conversation, and ``values`` a conversation's id, depth and
    the columns for each node. Only depths that ``unit`` divides are looked at.
    """
    way = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, Window.currentRow)
    above = steps.select("conv_id", "depth", F.collect_list(F.struct(*_KEY)).over(way).alias("line"))
    lines = stored(values.select("conv_id", "depth", *names).join(above, ["conv_id", "depth"]), "lines")
    height = (F.col("depth") / unit).cast("long") % band  # above the top of the node's band
    inside = _add_up(lines, F.slice("line", F.size("line") - height.cast("int"), height.cast("int") + 1), names)
    deepest = lines.agg(F.max("depth")).first()[0] or 0
    if deepest < unit * band:
        return inside
    inside = stored(inside, "bands")
    tops = lines.filter(F.col("depth") % (unit * band) == 0)
    top_values = tops.join(steps, ["conv_id", "depth"]).select("conv_id", "depth", *_KEY).join(inside, _KEY)
    higher = steps.filter(F.col("depth") % (unit * band) == 0)
    done = subtree_totals(higher, top_values, names, unit * band, band)
    handed = (tops.filter("depth > 0").select("conv_id", "depth", "line").join(top_values.select("conv_id", "depth", *_KEY), ["conv_id", "depth"])
              .join(done, _KEY).select("line", *names))
    return inside.union(_add_up(handed, F.slice("line", F.lit(1), F.lit(band)), names)).groupBy(*_KEY).agg(*(F.sum(n).alias(n) for n in names))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, read in order; only the running hash of one node is kept."""
    node, state = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        a, b, ids = (np.asarray(batch.column(name)) for name in ("a", "b", "conv_id"))
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        done = []
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(a)], strict=True):
            if start == stop:
                continue
            text = ",".join(map(str, ids[start:stop].tolist())).encode()
            if node == (a[start], b[start]):
                state.update(b"," + text)
            else:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a[start], b[start]), hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), schema.types, strict=True)], schema=schema)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, state.hexdigest()), schema.types, strict=True)], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row a node.

    A conversation's turns are taken in the order of ``turn``, null first; turns of one number are ordered by their content
    alone. Null roles and texts are empty texts, repeated rows are turns of their own, rows without a conv_id are left out
    and other columns are ignored. ``conversations`` (conv_id) may name further ones, without any turn.

    conv_id is the smallest id of the node's members, the conversations that begin with its turns; parent_conv_id is that of
    its parent, null for the root at depth 0. n_convs counts members and n_children the nodes right below. Over the subtree,
    the node included, n_leaves counts the nodes without children and saved_tokens adds up the words of each node's last
    turn for all members but one. ends_sha256 is the SHA-256 of the ids of members that end here, ascending, comma-joined.
    """
    steps = _steps(turns, conversations)
    nodes = stored(steps.groupBy(*_KEY).agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("pa").alias("pa"),
        F.min("pb").alias("pb"), F.min("words").alias("words"), F.min("last").alias("leaf")), "nodes")
    own = nodes.select("conv_id", "depth", F.col("leaf").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(steps.select("conv_id", "depth", *_KEY), own, ["n_leaves", "saved_tokens"], band=band)
    children = nodes.filter("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    ends = steps.filter("last").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id").mapInArrow(
        _digests, "a long, b long, ends_sha256 string")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, _KEY).join(children, _KEY, "left").join(ends, _KEY, "left").join(parents, ["pa", "pb"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
