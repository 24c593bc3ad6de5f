"""Splitting documents into shards of nearly equal size.

Equal texts form one group that is never split. The groups are put in the order
of their text's hash and cut into contiguous shards so that the largest shard is
as small as possible: the smallest feasible capacity is found by binary search,
and each capacity is tried greedily. Cuts within that capacity are then placed so
that each shard is near an even share and none stays empty. Groups larger than an even share get shards
of their own first, so that they don't set the capacity of the others.

The driver never sees all groups. It works on sums over ranges of hashes and
asks for finer ranges only where a cut may fall, until those hold single groups.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.numbering import numbered
from ironledger.session import materialize

# Group keys lie below this bound.
_KEYS = 1 << 62
# Ranges that each uncertain stretch is divided into.
_RANGES = 1024


class Cell(NamedTuple):
    """A range of group keys: its start, end, total size and number of groups."""

    start: int
    end: int
    size: int
    groups: int


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where new shards start when each takes as many sizes as the capacity allows."""
    cuts, held = [], 0
    for k, size in enumerate(sizes):
        if held and held + size > capacity:
            cuts.append(k)
            held = 0
        held += size
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least size of the largest of ``shards`` contiguous parts."""
    low, high = max([*sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Where new shards start when none exceeds the capacity and each is near an even share.

    No shard stays empty while there are enough sizes. The capacity has to be feasible.
    """
    # The fewest shards that hold all sizes from each one on.
    fewest, held = [0], 0
    for size in reversed(sizes):
        new = not held or held + size > capacity
        held = size if new else held + size
        fewest.append(fewest[-1] + new)
    fewest.reverse()
    cuts, held, left = [], 0, sum(sizes)
    for k, size in enumerate(sizes):
        others = shards - len(cuts) - 1
        if held and fewest[k] <= others and (
                held + size > capacity or len(sizes) - k <= others or (2 * held + size) * (others + 1) > 2 * left):
            cuts.append(k)
            left -= held
            held = 0
        held += size
    return cuts


def _finer(groups: DataFrame, cells: list[Cell], ranges: list[tuple[int, int]]) -> list[Cell]:
    """The cells with those in some key ranges divided further."""
    kept = [c for c in cells if not any(low <= c.start < high for low, high in ranges)]
    return sorted(kept + _summed(groups, ranges))


def _uncertain(cells: list[Cell], shards: int) -> list[tuple[int, int]]:
    """Key ranges, of cells with several groups, that may hold a cut of the best partition."""
    sizes = [c.size for c in cells]
    most = smallest_capacity(sizes, shards)
    least = max([-(-sum(sizes) // shards), *(c.size for c in cells if c.groups == 1)])
    earliest = [k - 1 for k in greedy_cuts(sizes, least)]
    earliest = [*earliest, *[len(cells)] * shards][: shards - 1]
    ranges: list[tuple[int, int]] = []
    before = 0
    for k, cell in enumerate(cells):
        # A cut with number n falls no later than where n full shards of the largest capacity end.
        number = sum(e <= k for e in earliest)
        if cell.groups > 1 and number and before <= number * most:
            if ranges and ranges[-1][1] == cell.start:
                ranges[-1] = (ranges[-1][0], cell.end)
            else:
                ranges.append((cell.start, cell.end))
        before += cell.size
    return ranges


def _summed(groups: DataFrame, ranges: list[tuple[int, int]]) -> list[Cell]:
    """Cells of a finer division of some key ranges; empty cells are left out."""
    part = start = width = F.lit(None).cast("long")
    for n, (low, high) in enumerate(ranges):
        inside = (F.col("key") >= low) & (F.col("key") < high)
        step = max(1, -(-(high - low) // _RANGES))
        part, start, width = (F.when(inside, F.lit(x).cast("long")).otherwise(y) for x, y in ((n, part), (low, start), (step, width)))
    found = groups.select("key", "size", part.alias("part"), F.expr("1").alias("one"),
                          start.alias("start"), width.alias("width")).filter("part is not null")
    found = found.withColumn("cell", F.expr("start + (key - start) div width * width"))
    rows = found.groupBy("part", "cell", "width").agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    return [Cell(r["cell"], min(r["cell"] + r["width"], ranges[r["part"]][1]), r["size"], r["groups"]) for r in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of all shards but the first, for groups with key (0 to 2**62) and size."""
    cells = sorted(_summed(groups, [(0, _KEYS)]))
    while ranges := _uncertain(cells, shards):
        cells = _finer(groups, cells, ranges)
    while True:
        sizes = [c.size for c in cells]
        cuts = even_cuts(sizes, smallest_capacity(sizes, shards), shards) if cells else []
        # Cells beside a cut are divided until it lies between two groups; all are if there are too few to go round.
        beside = {cells[k + side] for k in cuts for side in (-1, 0)} if len(cuts) == shards - 1 else cells
        if not (ranges := sorted((c.start, c.end) for c in beside if c.groups > 1)):
            return [cells[k].start for k in cuts]
        cells = _finer(groups, cells, ranges)


def set_apart(largest: list[tuple[int, int]], total: int, shards: int) -> list[int]:
    """Keys of the groups that exceed an even share of what is left; takes keys and sizes, the largest first."""
    apart: list[int] = []
    for key, size in largest:
        left = shards - len(apart)
        if left == 1 or size * left <= total:
            break
        apart.append(key)
        total -= size
    return apart


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into ``shards`` shards, the largest as small as possible.

    ``docs`` has doc_id and text; other columns are ignored. A document's size
    is the bytes of its text in UTF-8 plus one; a null text has none. Equal
    texts, and all null texts, stay together. A text whose copies exceed an even
    share has a shard to itself, one of the last, and the others share the rest.

    Returns one row per row of ``docs``: doc_id, size, text_crc32, shard (from
    0) and slot, the document's gapless place in its shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 2).alias("key"),
    ), "sized")
    groups = materialize(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    largest = [(r["key"], r["size"]) for r in groups.orderBy(F.desc("size"), "key").limit(shards).collect()]
    apart = set_apart(largest, groups.agg(F.sum("size")).first()[0] or 0, shards)
    shard = F.lit(0)
    for start in shard_starts(groups.filter(~F.col("key").isin(apart)), shards - len(apart)):
        shard = shard + (F.col("key") >= start).cast("int")
    for n, key in enumerate(apart, 1):
        shard = F.when(F.col("key") == key, shards - n).otherwise(shard)
    placed = numbered(rows.withColumn("shard", shard), "shard", ["doc_id", "key"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = sharded(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
