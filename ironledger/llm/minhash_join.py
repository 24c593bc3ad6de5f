"""Near duplicates through an inverted index of MinHash signatures.

1. Each document becomes the set of its hashed word pairs, and each set a signature.
   A coordinate of it joins a few least hashes, so two sets agree there with their
   Jaccard index to the power of ``DRAWS``. Documents with equal sets form one node.
2. Nodes are posted under each coordinate and its value. Similar nodes agree in at
   least ``MATCHES`` coordinates, so the last few aren't needed to find them. Nodes
   that meet anywhere form blocks; most nodes meet none and are done.
3. In a block, each node's lists are merged and its meetings with others counted. Those
   already linked to it in some way are skipped, which soon leaves few in a large group
   of copies; once fewer are left than its lists hold, they are looked up instead.
4. Pairs with enough meetings are linked if their full sets are similar.

A pair exactly at the threshold of 80 per cent is missed with a chance of about one
in a million, and more similar ones more rarely. Different documents are never linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.ngram_join import _digest as set_digest
from ironledger.llm.ngram_join import _sets as shingle_sets
from ironledger.llm.words import SPACE_SEPARATED, WordHasher, runs, slices
from ironledger.operators.components import connected_components
from ironledger.session import materialize, ship_functions

COORDINATES = 50
DRAWS = 5
MATCHES = 3

# Hashes of sets and signatures that one task joins.
PART_HASHES = 3_000_000


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each set; none of them is empty."""
    factors = np.random.default_rng(20240301).integers(0, 1 << 31, COORDINATES * DRAWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.append(0, np.cumsum([len(s) for s in sets[:-1]])).astype(np.int64)
    product, least = np.empty_like(hashes), np.empty((len(factors) + 1, len(sets)), np.uint64)
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for c in range(COORDINATES):
        for k in range(DRAWS):
            np.multiply(hashes, factors[c * DRAWS + k], out=product)
            least[k] = np.minimum.reduceat(product, starts)
        least[DRAWS] = c
        out[:, c] = runs(least[: DRAWS + 1].T.ravel(), DRAWS + 1)[:: DRAWS + 1]
    return out


def _described(words: int):
    def run(batches):
        hasher = WordHasher(SPACE_SEPARATED)
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part, hasher, words))
                full = [s for s in sets if len(s)]
                signatures = _signatures(full) if full else np.zeros((0, COORDINATES), np.uint64)
                offsets = np.append(0, np.cumsum([COORDINATES * (len(s) > 0) for s in sets])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(offsets, signatures.ravel().view(np.int64)),
                ], names=["doc_id", "text_key", "n_shingles", "node", "signature"])

    return run


def _with_sets(words: int):
    """Add each text's set, once in a task for equal nodes."""

    def run(batches):
        hasher, seen = WordHasher(SPACE_SEPARATED), set()
        for batch in batches:
            for part in slices(batch):
                new = [node not in seen and not seen.add(node) for node in part.column("node").to_pylist()]
                part = part.filter(pa.array(new, pa.bool_()))
                if part.num_rows:
                    sets = list(shingle_sets(part, hasher, words))
                    offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        part.column("node"), part.column("block"), part.column("signature"),
                        pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64)),
                    ], names=["node", "block", "signature", "shingles"])

    return run


def _coded(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].ravel()


class Index:
    """The lists of some nodes under each coordinate and value, and their full sets."""

    def __init__(self, signatures: np.ndarray, sets: list[np.ndarray]):
        self.codes = _coded(signatures).reshape(signatures.shape)
        self.order = np.argsort(self.codes.ravel(), kind="stable") // signatures.shape[1]
        self.bounds = np.append(0, np.cumsum(np.bincount(self.codes.ravel())))
        self.sizes = np.array([len(s) for s in sets])
        self.sets = np.split(_coded(np.concatenate(sets)), np.cumsum(self.sizes)[:-1])
        self.member = np.zeros(1 + max(int(s.max()) for s in self.sets), np.int64)

    def meetings(self, node: int, wanted: np.ndarray) -> np.ndarray:
        """Wanted nodes that ``node`` meets often enough, those it meets most first."""
        own = self.codes[node]
        if np.count_nonzero(wanted) > (self.bounds[own + 1] - self.bounds[own]).sum():
            found = np.concatenate([self.order[self.bounds[v] : self.bounds[v + 1]] for v in own[: 1 - MATCHES or None]])
            found = np.unique(found[wanted[found]])
        else:
            found = np.flatnonzero(wanted)
        matches = (self.codes[found] == own).sum(axis=1)
        enough = np.flatnonzero(matches >= MATCHES)
        return found[enough[np.argsort(-matches[enough], kind="stable")]]

    def link(self, groups: np.ndarray, percent: int) -> np.ndarray:
        """Merge group numbers until no two similar nodes that meet are in different groups."""
        groups, later = groups.copy(), np.ones(len(self.sets), bool)
        for node, own in enumerate(self.sets):
            later[node] = False
            wanted = later & (groups != groups[node])
            if not wanted.any():
                continue
            rest, step = self.meetings(node, wanted), 1
            self.member[own] = 1
            while len(rest):
                tried, rest = rest[:step], rest[step:]
                starts = np.append(0, np.cumsum(self.sizes[tried[:-1]])).astype(np.int64)
                both = np.add.reduceat(self.member[np.concatenate([self.sets[k] for k in tried])], starts)
                similar = tried[100 * both >= percent * (len(own) + self.sizes[tried] - both)]
                if len(similar):
                    groups[np.isin(groups, groups[similar])] = groups[node]
                    rest = rest[groups[rest] != groups[node]]
                step *= 4
            self.member[own] = 0
        return groups


def _joined(percent: int):
    """Links (node, other) between the similar nodes of one cell."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, first = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        signatures = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        shingles = table.column("shingles").combine_chunks()
        sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
        groups = Index(signatures, sets).link(_coded(table.column("component").to_numpy()), percent)
        _, first, which = np.unique(groups, return_index=True, return_inverse=True)
        return pa.table({"node": node, "other": node[first][which]})

    return run


def _links(cells: DataFrame, percent: int) -> DataFrame:
    found = cells.groupBy("block", "i", "j").applyInArrow(_joined(percent), "node long, other long")
    return materialize(found.filter("node <> other"), "links")


def _components(rows: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links, "node", "other")
    return rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _linked(nodes: DataFrame, percent: int, part_hashes: int) -> DataFrame:
    """Links within the blocks of ``nodes``, whatever a block's size.

    Small blocks share a task. A large one is cut into parts, which all meet its first
    part. That mostly joins a group of copies; the nodes still outside the block's
    largest component then meet all parts.
    """
    weight = F.size("shingles") + F.size("signature")
    sizes = nodes.groupBy("block").agg(F.sum(weight).alias("hashes"))
    parts = F.ceil(F.col("hashes") / part_hashes).cast("int")
    tasks = max(1, -(-(sizes.agg(F.sum("hashes")).first()[0] or 0) // part_hashes))
    nodes = nodes.join(sizes.select("block", parts.alias("parts")), "block").withColumn("component", F.col("node"))
    small = nodes.filter("parts = 1").withColumns({
        "block": F.pmod(F.xxhash64("block"), F.lit(tasks)), "i": F.lit(-1), "j": F.lit(-1)})
    large = nodes.filter("parts > 1").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = large.withColumns({"i": F.lit(0), "j": F.explode(met)}).drop("part")
    links = _links(small.unionByName(first), percent)
    if large.isEmpty():
        return links
    large = materialize(_components(large.drop("component"), links), "large-blocks")
    largest = large.groupBy("block", "component").count().groupBy("block").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    large = large.join(largest, "block")
    outside = F.col("component") != F.col("largest")
    rows = large.filter(outside).groupBy("block").agg(F.ceil(F.sum(weight) / part_hashes).cast("int").alias("rows"))
    large = large.join(rows, "block").withColumn("row", F.pmod(F.xxhash64("node", F.lit(1)), "rows").cast("int"))
    cells = large.withColumns({"j": F.col("part"), "i": F.explode(F.sequence(F.lit(0), F.col("rows") - 1))}).unionByName(
        large.filter(outside).withColumns({"i": F.col("row"), "j": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}))
    return links.union(_links(cells, percent))


def near_duplicates(docs: DataFrame, words: int = 2, percent: int = 80, part_hashes: int = PART_HASHES) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    ``docs`` has doc_id and text; other columns are ignored. A document's set holds
    its distinct runs of ``words`` lower-cased words (A-Z only), or all its words as
    one run when it has fewer. Two documents are similar when their sets' intersection
    is at least ``percent`` per cent of their union; below 80, too few coordinates
    may agree for every such pair to be found.

    Returns one row per row of ``docs``: doc_id, n_shingles (set size), component_id
    (the least doc_id of the group) and kept, true for the document of that id. A text
    that is null or has no words is its own group. A null doc_id joins groups but never
    names one, and is kept only where it is alone. Repeated rows get equal results.
    """
    ship_functions()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    rows = materialize(texts.mapInArrow(
        _described(words), "doc_id long, text_key long, n_shingles long, node long, signature array<long>"), "signatures")
    nodes = rows.filter("node is not null").dropDuplicates(["node"]).select("node", "text_key", "signature")
    postings = nodes.select("node", F.explode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("value"))
    lists = postings.groupBy("value").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    near = postings.join(lists, "value").filter("node <> least").select("node", "least").distinct()
    blocks = connected_components(near, "node", "least").withColumnRenamed("component", "block")
    found = materialize(nodes.join(blocks, "node"), "candidates")
    sets = texts.select("text", "text_key").join(found, "text_key").select("node", "block", "signature", "text").mapInArrow(
        _with_sets(words), "node long, block long, signature array<long>, shingles array<long>")
    links = _linked(materialize(sets, "sets"), percent, part_hashes)
    rows = _components(rows.select("doc_id", "n_shingles", "node"), links)
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: two words, 80 per cent."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
