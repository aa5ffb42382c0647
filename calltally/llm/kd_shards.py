"""Deals documents into shards of near equal bytes that each hold documents of similar metadata.

The rows are split like a k-d tree: each part is cut at its weighted median along the metadata dimension in which it
is widest, until it has the bytes of one shard. Medians are found by narrowing histograms that Spark adds up, so no
part is sorted or gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.llm.common import OTHERS, stored, table

SHARDS = 16
#: A row's place along a dimension, and the row's own place among equal ones, take so many bits each.
PLACE_BITS = 20
#: A cut may miss its aim by this share of the part's bytes.
TOLERANCE = 5e-4
#: Most histogram bins that the driver receives at once.
BINS = 1 << 15


def _places(items: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Scale each dimension to whole numbers from 0; nulls lie at 0."""
    wide = items.withColumns({f"_d{i}": F.coalesce(c.cast("double"), F.lit(0.0)) for i, c in enumerate(dimensions.values())})
    names = [f"_d{i}" for i in range(len(dimensions))]
    ends = wide.agg(*(f(n) for n in names for f in (F.min, F.max))).first()
    top = (1 << PLACE_BITS) - 1

    def scaled(i: int) -> Column:
        low, high = ends[2 * i], ends[2 * i + 1]
        return F.lit(0) if low is None or not high > low else F.floor((F.col(names[i]) - low) / (high - low) * top)

    return wide.select(*items.columns, F.array(*(scaled(i).cast("long") for i in range(len(names)))).alias("_at"))


def _listed(spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]) -> DataFrame:
    """A small table of whole numbers, made of literals alone."""
    structs = [F.struct(*(F.lit(v).cast("long").alias(n) for v, n in zip(r, names, strict=True))) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _cuts(parts: DataFrame, leaves: dict[int, int], n_dimensions: int) -> list[tuple[int, int, int]]:
    """For each part that has several leaves: the widest dimension, and the place from which rows go to the right."""
    sums = parts.groupBy("_part").agg(F.sum("_size"), *(F.max(F.col("_at")[i]) - F.min(F.col("_at")[i]) for i in range(n_dimensions)))
    wide = {r[0]: (max(range(n_dimensions), key=lambda i, r=r: r[2 + i]), r[1]) for r in sums.collect()}
    aims = {p: wide[p][1] * (n // 2) / n for p, n in leaves.items() if n > 1 and p in wide}
    # Of each part: the bytes left of the current bin, and the bin's first place.
    open_, done, shift = {p: (0, 0) for p in aims}, {}, 2 * PLACE_BITS
    while open_:
        bits = min(shift, max(1, (BINS // len(open_)).bit_length() - 1))
        shift -= bits
        bins = _listed(parts.sparkSession, [(p, wide[p][0], first) for p, (_, first) in open_.items()], ["_part", "_dim", "_first"])
        place = F.shiftright(F.element_at("_at", (F.col("_dim") + 1).cast("int")) * (1 << PLACE_BITS) + F.col("_tie") - F.col("_first"), shift)
        found = (parts.join(F.broadcast(bins), "_part").select("_part", "_size", place.alias("bin"))
                 .filter(F.col("bin").between(0, (1 << bits) - 1)).groupBy("_part", "bin").agg(F.sum("_size")).orderBy("_part", "bin").collect())
        for p, (left, first) in list(open_.items()):
            for _, k, size in (r for r in found if r[0] == p):
                if left + size >= aims[p]:
                    break
                left += size
            at = first + (k << shift)
            if shift and size > TOLERANCE * wide[p][1]:
                open_[p] = (left, at)
            else:
                done[p] = at + (1 << shift if aims[p] - left > size / 2 else 0)
                del open_[p]
    return [(p, wide[p][0], at) for p, at in done.items()]


def split_by_bytes(items: DataFrame, size: Column, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, without gaps, from 0) to ``items``.

    ``size`` is a row's weight in bytes; ``dimensions`` are numeric measures of its metadata, null counting as 0.
    Rows that are equal in a dimension, repeated rows among them, may go to either side of a cut, so one value that
    most rows share still splits evenly. An empty table gives an empty result. Columns ``shard`` and ``slot`` of ``items`` are
    replaced; all others stay, whatever their names.
    """
    kept = items.drop("shard", "slot").columns
    measures = {name: f"measure_{i}" for i, name in enumerate(dimensions)}
    numbered = items.select(F.struct(*(items[f"`{c}`"].alias(c) for c in kept)).alias(OTHERS), size.alias("_size"), F.monotonically_increasing_id().alias("_row"),
                            *(dimensions[name].alias(column) for name, column in measures.items()))
    dimensions = {name: F.col(column) for name, column in measures.items()}
    table_ = stored(
        _places(stored(numbered, "shard_items"), dimensions)
        .withColumn("_tie", F.pmod(F.xxhash64("_row"), F.lit(1 << PLACE_BITS)))
        .withColumn("_part", F.lit(0)), "shard_places")
    # A part's number is its first shard.
    parts, leaves, level = table_, {0: shards}, 0
    while any(n > 1 for n in leaves.values()):
        cuts = _cuts(parts, leaves, len(dimensions))
        if not cuts:
            break
        rows = [(p, d, at, leaves[p] // 2) for p, d, at in cuts]
        plan = _listed(items.sparkSession, rows, ["_part", "_dim", "_cut", "_step"])
        right = F.element_at("_at", (F.col("_dim") + 1).cast("int")) * (1 << PLACE_BITS) + F.col("_tie") >= F.col("_cut")
        parts = (parts.join(F.broadcast(plan), "_part", "left")
                 .withColumn("_part", F.when(right, F.col("_part") + F.col("_step")).otherwise(F.col("_part")))
                 .drop("_dim", "_cut", "_step"))
        leaves = {q: n for p, n in leaves.items() for q, n in ([(p, n // 2), (p + n // 2, n - n // 2)] if n > 1 else [(p, n)])}
        level += 1
        if level % 5 == 0:
            parts = stored(parts, "shard_places")
    # Rows are numbered within the piece of a shard that came from one input partition, then pieces are lined up.
    parts = parts.withColumn("_piece", F.shiftright("_row", 33))
    before = Window.partitionBy("_part").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part", "_piece").agg(F.count("*").alias("_n")).select("_part", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (parts.withColumn("_place", F.row_number().over(Window.partitionBy("_part", "_piece").orderBy("_row")) - 1)
            .join(offsets, ["_part", "_piece"])
            .select(f"{OTHERS}.*", F.col("_part").cast("int").alias("shard"), (F.col("_before") + F.col("_place")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of near equal bytes, by length, language, source and id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    items = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source")
    place = lambda c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(1 << PLACE_BITS)))
    dealt = split_by_bytes(items, F.col("size"), {
        "length": F.log("size"), "language": place("lang"), "source": place("source"), "id": F.col("doc_id")}, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
