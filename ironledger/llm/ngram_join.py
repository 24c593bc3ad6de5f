"""Similarity join of documents on the Jaccard index of their word n-gram sets.

The join is exact and never compares all pairs:

1. Each document becomes the set of its hashed n-grams. Documents with equal
   sets form one node.
2. N-grams are dealt out by hash and counted. This gives the global order,
   rarest first. Two sets can only be similar if they share an n-gram among
   the first few of each, so most documents drop out here.
3. Nodes that are linked through such n-grams form blocks. In each block the
   sets are stored in a prefix tree, commonest n-gram first. Each set walks the
   tree once: sets with a common path share their partial overlap, and a
   subtree is left as soon as its remaining length can't reach the threshold.
4. The links found are joined to components.

A block with too many n-grams for one task is split into parts. First every
part meets a pilot part, which joins groups of near copies into one component;
then only documents outside the largest component meet the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.selection import without_ids
from ironledger.llm.words import SPACE_SEPARATED, WordHasher, mixed, runs, slices
from ironledger.operators.components import connected_components
from ironledger.session import materialize, ship_functions

# N-grams handled by one task: shards of the counting step, and parts of a block.
SHARD_NGRAMS = 3_000_000
PART_NGRAMS = 2_000_000

# Bits of an n-gram's hash that are sent beside its shard number.
_SENT_BITS = 40
# N-grams that each level of the prefix tree holds.
_STEP = 8


def _sets(batch: pa.RecordBatch, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row; one for all words of a shorter text."""
    hashes, offsets = hasher(batch.column("text"))
    grams = runs(hashes, words)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= words:
            yield np.unique(grams[start : end - words + 1])
        else:
            yield runs(hashes[start:end], max(1, end - start))


def _digest(ngrams: np.ndarray) -> int:
    """A hash of a set, equal for equal sets."""
    parts = np.array([np.bitwise_xor.reduce(ngrams), ngrams.sum(), len(ngrams)], np.uint64)
    return int(runs(mixed(parts), 3).view(np.int64)[0])


def _describe(words: int):
    def run(batches):
        hasher = WordHasher(SPACE_SEPARATED)
        for batch in batches:
            for part in slices(batch):
                sets = list(_sets(part, hasher, words))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                ], names=["doc_id", "n_shingles", "node"])

    return run


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, : _SENT_BITS // 8].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) * 8 // _SENT_BITS, 8), np.uint8)
    out[:, : _SENT_BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, _SENT_BITS // 8)
    return out.view(np.uint64).ravel()


def _deal(words: int, shards: int):
    """Send each text's n-grams to the shards that count them, many texts to a row."""

    def flush(nodes, sizes, sets):
        ngrams = np.concatenate(sets)
        shard = ((ngrams >> np.uint64(_SENT_BITS)) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]
        ngrams = ngrams[order]
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = []
        for k in range(shards):
            lo, hi = bounds[k], bounds[k + 1]
            if lo < hi:
                first = np.flatnonzero(np.diff(owner[lo:hi], prepend=-1))
                own = owner[lo:hi][first]
                rows.append((k, nodes[own].tobytes(), sizes[own].tobytes(),
                             np.diff(first, append=hi - lo).astype(np.int32).tobytes(), _packed(ngrams[lo:hi])))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4), strict=True)],
            names=["shard", "nodes", "sizes", "counts", "ngrams"])

    def run(batches):
        hasher = WordHasher(SPACE_SEPARATED)
        waiting, seen, n = [], set(), 0
        for batch in batches:
            for part in slices(batch):
                for ngrams in _sets(part, hasher, words):
                    if len(ngrams) and (node := _digest(ngrams)) not in seen:
                        seen.add(node)
                        waiting.append((node, ngrams))
                        n += len(ngrams)
                if n >= SHARD_NGRAMS:
                    yield flush(*_columns(waiting))
                    waiting, seen, n = [], set(), 0
        if waiting:
            yield flush(*_columns(waiting))

    return run


def _columns(waiting):
    nodes, sets = zip(*waiting, strict=True)
    return np.array(nodes, np.int64), np.array([len(s) for s in sets], np.int32), sets


def _gathered(table: pa.Table):
    """Node, set size and n-gram of every posting in packed rows."""
    def get(name, kind):
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    counts = get("counts", np.int32)
    return np.repeat(get("nodes", np.int64), counts), np.repeat(get("sizes", np.int32), counts), table


def _count(shards: int):
    """Keep the n-grams of a shard that two nodes or more have, with their number of nodes."""

    def run(table: pa.Table) -> pa.Table:
        node, size, _ = _gathered(table)
        ngram = _unpacked(b"".join(table.column("ngrams").to_pylist()))
        order = np.argsort(ngram, kind="stable")
        sorted_ = ngram[order]
        same = sorted_[1:] == sorted_[:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        ngram, node, size = ngram[order], node[order], size[order]
        order = np.lexsort((node, ngram))
        ngram, node, size = ngram[order], node[order], size[order]
        new = np.ones(len(node), bool)
        new[1:] = (ngram[1:] != ngram[:-1]) | (node[1:] != node[:-1])
        ngram, node, size = ngram[new], node[new], size[new]
        _, which, times = np.unique(ngram, return_inverse=True, return_counts=True)
        times = times[which].astype(np.int32)
        keep = times > 1
        ngram, node, size, times = ngram[keep], node[keep], size[keep], times[keep]
        bucket = (node.view(np.uint64) % np.uint64(shards)).astype(np.int32)
        order = np.lexsort((node, bucket))
        ngram, node, size, times, bucket = (x[order] for x in (ngram, node, size, times, bucket))
        shard = table.column("shard")[0].as_py()
        bounds = np.searchsorted(bucket, np.arange(shards + 1))
        rows = []
        for k in range(shards):
            lo, hi = bounds[k], bounds[k + 1]
            if lo < hi:
                first = np.flatnonzero(np.append(True, node[lo + 1 : hi] != node[lo : hi - 1]))
                rows.append((k, shard, node[lo:hi][first].tobytes(), size[lo:hi][first].tobytes(),
                             np.diff(first, append=hi - lo).astype(np.int32).tobytes(), _packed(ngram[lo:hi]),
                             times[lo:hi].tobytes()))
        schema = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), *[
            (c, pa.binary()) for c in ("nodes", "sizes", "counts", "ngrams", "times")]])
        return pa.table(list(zip(*rows, strict=True)) or [[]] * 7, schema=schema)

    return run


def _prefixes(percent: int):
    """The nodes of a bucket that share an n-gram of their prefix, with all n-grams they share."""

    def run(table: pa.Table) -> pa.Table:
        node, size, _ = _gathered(table)
        ngram = np.concatenate([
            _unpacked(data) | np.uint64(shard << _SENT_BITS)
            for shard, data in zip(table.column("shard").to_pylist(), table.column("ngrams").to_pylist(), strict=True)])
        times = np.frombuffer(b"".join(table.column("times").to_pylist()), np.int32)
        order = np.lexsort((ngram, times, node))
        node, size, ngram, times = node[order], size[order].astype(np.int64), ngram[order], times[order]
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        shared = np.diff(first, append=len(node))
        size = size[first]
        # The n-grams that no other node has come first in the order.
        prefix = size - (percent * size + 99) // 100 + 1 - (size - shared)
        keep = prefix > 0
        offsets = np.append(0, np.cumsum(shared[keep])).astype(np.int32)
        kept = np.repeat(keep, shared)
        return pa.table({
            "node": node[first][keep],
            "size": size[keep],
            "prefix": np.minimum(prefix, shared)[keep].astype(np.int32),
            "ngrams": pa.ListArray.from_arrays(offsets, ngram[kept].view(np.int64)),
            "times": pa.ListArray.from_arrays(offsets, times[kept]),
        })

    return run


class PrefixTree:
    """Sets of ranked n-grams in a tree whose levels hold a few n-grams each."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, n_ranks: int):
        chunks = [np.append(s, np.full(-len(s) % _STEP, n_ranks)).reshape(-1, _STEP).astype(np.int32) for s in sets]
        self.order = sorted(range(len(sets)), key=lambda k: [c.tobytes() for c in chunks[k]])
        self.levels = []
        alive = np.arange(len(sets))
        parents = np.zeros(len(sets), np.int64)
        depth = 0
        lengths = np.array([len(sets[k]) for k in self.order])
        sizes = sizes[self.order]
        while len(alive):
            grams = np.stack([chunks[self.order[k]][depth] for k in alive])
            new = np.ones(len(alive), bool)
            new[1:] = (parents[1:] != parents[:-1]) | (grams[1:] != grams[:-1]).any(axis=1)
            first = np.flatnonzero(new)
            node = np.cumsum(new) - 1
            left = np.maximum(0, lengths[alive] - (depth + 1) * _STEP)
            ends = left == 0
            self.levels.append({
                "grams": grams[first], "last": np.where(grams[first] < n_ranks, grams[first], -1).max(axis=1),
                "parent": parents[first], "left": np.maximum.reduceat(left, first),
                "least": np.minimum.reduceat(sizes[alive], first),
                "from": alive[first], "to": np.append(alive[first[1:] - 1], alive[-1]) + 1,
                "leaf_node": node[ends], "leaf": alive[ends],
            })
            alive, parents = alive[~ends], node[~ends]
            depth += 1

    def overlaps(self, ngrams: np.ndarray, size: int, wanted: np.ndarray, percent: int, member: np.ndarray):
        """Positions in the tree's order of wanted sets that may be similar, and the overlap with each."""
        member[ngrams] = 1
        until = np.append(0, np.cumsum(wanted))
        found, found_overlap = [], []
        carried = np.zeros(1, np.int64)
        for depth, level in enumerate(self.levels):
            parent = level["parent"] if depth else np.zeros(len(level["parent"]), np.int64)
            nodes = np.flatnonzero((carried[parent] >= 0) & (until[level["to"]] > until[level["from"]]))
            if not len(nodes):
                break
            overlap = carried[parent[nodes]] + member[level["grams"][nodes]].sum(axis=1)
            ahead = len(ngrams) - np.searchsorted(ngrams, level["last"][nodes], "right")
            most = overlap + np.minimum(ahead, level["left"][nodes])
            open_ = (100 + percent) * most >= percent * (size + level["least"][nodes])
            carried = np.full(len(parent), -1, np.int64)
            carried[nodes[open_]] = overlap[open_]
            reached = carried[level["leaf_node"]]
            hit = (reached >= 0) & wanted[level["leaf"]]
            found.append(level["leaf"][hit])
            found_overlap.append(reached[hit])
        member[ngrams] = 0
        return (np.concatenate(found), np.concatenate(found_overlap)) if found else (np.zeros(0, int),) * 2


def similar_groups(sets: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Merge group numbers until no two similar sets are in different groups.

    ``sets`` hold ranks of shared n-grams, ascending; ``sizes`` count all n-grams.
    """
    n_ranks = 1 + max(int(s[-1]) for s in sets)
    tree = PrefixTree(sets, sizes, n_ranks)
    order = np.array(tree.order)
    groups, sizes = groups[order].copy(), sizes[order].astype(np.int64)
    member = np.zeros(n_ranks + 1, np.int64)
    later = np.ones(len(sets), bool)
    for k in range(len(sets)):
        later[k] = False
        wanted = later & (groups != groups[k])
        if wanted.any():
            at, overlap = tree.overlaps(sets[order[k]], int(sizes[k]), wanted, percent, member)
            similar = 100 * overlap >= percent * (sizes[k] + sizes[at] - overlap)
            groups[np.isin(groups, groups[at[similar]])] = groups[k]
    out = np.empty_like(groups)
    out[order] = groups
    return out


def _link(percent: int):
    """Links (node, other) that join the similar sets of one cell."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table.column("node").to_numpy()
        lists = table.column("ngrams").combine_chunks()
        ngram, times = lists.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy()
        _, first, which = np.unique(ngram, return_index=True, return_inverse=True)
        rank = np.empty(len(first), np.int64)
        rank[np.lexsort((ngram[first], -times[first]))] = np.arange(len(first))
        sets = [np.sort(s) for s in np.split(rank[which], np.cumsum(lists.value_lengths().to_numpy())[:-1])]
        _, groups = np.unique(table.column("component").to_numpy(), return_inverse=True)
        groups = similar_groups(sets, table.column("size").to_numpy(), groups, percent)
        _, first, which = np.unique(groups, return_index=True, return_inverse=True)
        return pa.table({"node": node, "other": node[first][which]})

    return run


def _linked(cells: DataFrame, percent: int) -> DataFrame:
    found = cells.groupBy("block", "i", "j").applyInArrow(_link(percent), "node long, other long")
    return materialize(found.filter("node <> other"), "similar")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes with their component by the links so far, which may be the node alone."""
    found = connected_components(links, "node", "other")
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _node_links(candidates: DataFrame, percent: int, part_ngrams: int) -> DataFrame:
    """Links that connect exactly the nodes which chains of similar sets connect."""
    postings = candidates.select("node", F.explode(F.slice("ngrams", 1, F.col("prefix"))).alias("ngram"))
    least = postings.groupBy("ngram").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    near = postings.join(least, "ngram").filter("node <> least").select("node", "least").distinct()
    blocks = connected_components(near, "node", "least").withColumnRenamed("component", "block")
    weights = candidates.select("node", F.size("ngrams").alias("weight")).join(blocks, "node")
    parts = weights.groupBy("block").agg(F.ceil(F.sum("weight") / part_ngrams).cast("int").alias("parts"))
    placed = materialize(blocks.join(parts, "block"), "placed")
    nodes = materialize(candidates.join(placed, "node").withColumns({
        "part": F.pmod(F.xxhash64("node"), "parts").cast("int"), "component": F.col("node")}), "blocks")
    pilots = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    links = _linked(nodes.withColumns({"i": F.lit(0), "j": F.explode(pilots)}), percent)
    large = nodes.filter("parts > 1")
    if large.isEmpty():
        return links
    large = materialize(_components(large.drop("component"), links), "blocks")
    sizes = large.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    large = large.join(largest, "block")
    loose = large.filter("component <> largest")
    dealt = loose.groupBy("block").agg(F.ceil(F.sum(F.size("ngrams")) / part_ngrams).cast("int").alias("rows"))
    large = large.join(dealt, "block").withColumn("row", F.pmod(F.xxhash64("node", F.lit(1)), "rows").cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = large.withColumns({"j": F.col("part"), "i": F.explode(F.sequence(F.lit(0), F.col("rows") - 1))}).unionByName(
        large.filter("component <> largest").withColumns({"i": F.col("row"), "j": everywhere}))
    return links.union(_linked(cells.dropDuplicates(["block", "i", "j", "node"]), percent))


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80,
    shard_ngrams: int = SHARD_NGRAMS, part_ngrams: int = PART_NGRAMS,
) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    ``docs`` has doc_id and text; other columns are ignored. A document's set
    holds its distinct runs of ``words`` lower-cased words (A-Z only), or all
    its words as one run when it has fewer. Two documents are similar when
    their sets' intersection is at least ``percent`` per cent of their union.

    Returns one row per row of ``docs``: doc_id, n_shingles (set size) and
    component_id, the least doc_id of the group. A text that is null or has no
    words has an empty set and is its own group. A null doc_id joins groups
    but never names one.
    """
    ship_functions()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, node long"), "sets")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(1, -(-total // shard_ngrams))
    packed = "nodes binary, sizes binary, counts binary, ngrams binary"
    postings = texts.select("text").mapInArrow(_deal(words, shards), f"shard int, {packed}")
    shared = postings.groupBy("shard").applyInArrow(_count(shards), f"bucket int, shard int, {packed}, times binary")
    candidates = materialize(shared.groupBy("bucket").applyInArrow(
        _prefixes(percent), "node long, size long, prefix int, ngrams array<long>, times array<int>"), "candidates")
    rows = _components(rows, _node_links(candidates, percent, part_ngrams))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def similar_document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five words, 80 per cent."""
    return similar_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: each group keeps the one with the least doc_id.

    Of repeated rows (same doc_id and text) one stays. Rows without a doc_id stay.
    """
    groups = materialize(similar_documents(docs).filter("doc_id is not null"), "groups")
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    left = without_ids(docs, groups.filter("component_id <> doc_id"))
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_anti")
    return once.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)
