"""A Merkle tree over a dataset, with a proof for every document.

Each document is a leaf, each language a tree of its own, and the languages' roots
form the tree on top. A node joins up to eight neighbours.

The digits of a document's rank in its language, to base eight, say where it stands.
They are grouped away one after another, and every group becomes a struct that holds
its children, so a block of 512 documents ends up as one nested row. The rows of all
blocks are the leaves of the next, 512 times smaller table, and so on to the root. On
the way back each nested row is unfolded into its documents with the neighbours that
they met at every level. Documents aren't joined to anything: only blocks are, each
with the one row that says what lies above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.session import materialize

WIDTH = 8
# Levels of the tree in a nested row.
DIGITS = 3
BLOCK = WIDTH**DIGITS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:string,right:string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _leaf(**changed: Column) -> Column:
    """The digest of a document's fields, each with its length; ``-`` for null."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return _digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number for each group in their order, ``rank`` in it from 0, and its ``size``.

    Rows are sorted over all tasks. Numbers that rise along them give each row's
    rank once it is known how many rows of its group other tasks hold before it,
    so no group has to fit in one task.
    """
    placed = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_at", F.monotonically_increasing_id()), "sorted").withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_from")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "*", F.min("_first").over(whole).alias("tree"), F.sum("_rows").over(whole).alias("size"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    same = (F.col("_task") == F.col("_from")) & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(runs, same).select(
        *rows.columns, "tree", "size", (F.col("_at") - F.col("_first") + F.col("_before")).alias("rank"))


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of neighbours: (tree, size, block, hash, children).

    ``nodes`` has tree, size, rank, hash and item, a struct that is carried along.
    A tree's levels end where one node is left.
    """
    rank = F.col("rank")
    rows = nodes.select(
        "tree", "size", F.floor(rank / BLOCK).alias("block"), F.floor(rank / WIDTH).alias("above"),
        F.struct((rank % WIDTH).alias("place"), "hash", "item").alias("node")).repartition("tree", "block")
    for level in range(DIGITS):
        # All groups of a block are in one task already, so only the first of these moves rows.
        rows = rows.groupBy("tree", "size", "block", "above").agg(F.sort_array(F.collect_list("node")).alias("children"))
        joined = _digest(F.array_join("children.hash", ""))
        hashed = F.when(F.col("size") > WIDTH**level, joined).otherwise(F.col("children")[0]["hash"])
        rows = rows.withColumn("hash", hashed)
        if level < DIGITS - 1:
            rows = rows.select(
                "tree", "size", "block", F.floor(F.col("above") / WIDTH).alias("above"),
                F.struct((F.col("above") % WIDTH).alias("place"), "hash", "children").alias("node"))
    return rows.drop("above")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of nodes, blocks of these blocks, and so on until each tree is one block."""
    levels = [materialize(_nested(nodes), "blocks")]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        levels.append(materialize(_nested(levels[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "hash",
            F.struct("tree", "block").alias("item"))), "blocks"))
    return levels


def _unfolded(children: Column, steps: Column, level: int = DIGITS - 1) -> Column:
    """All nodes below as an array of (hash, item, steps), with the neighbours that they meet from there upwards."""

    def below(child, place):
        left = F.array_join(F.slice(children["hash"], 1, place), "")
        right = F.array_join(F.slice(children["hash"], place + 2, WIDTH), "")
        own = F.when(F.col("size") > WIDTH**level, F.array(F.struct(left.alias("left"), right.alias("right"))))
        path = F.concat(F.coalesce(own, F.array().cast(_STEPS)), steps)
        return _unfolded(child["children"], path, level - 1) if level else F.array(
            F.struct(child["hash"].alias("hash"), child["item"].alias("item"), path.alias("steps")))

    return F.flatten(F.transform(children, below))


def _proofs(levels: list[DataFrame], above: DataFrame, carried: list[str]) -> DataFrame:
    """Go down from the rows ``above`` the last level's blocks to its leaves: (*carried, hash, item, steps)."""
    for blocks in reversed(levels):
        rows = blocks.drop("hash").join(above, ["tree", "block"]).select(
            *carried, F.explode(_unfolded(F.col("children"), F.col("steps"))).alias("node")).select(*carried, "node.*")
        above = rows.select(*carried, "steps", "item.*")
    return rows


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Every document's digest and its proof that it belongs to the dataset.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are ignored.
    Returns doc_id, leaf (the digest of the five fields), subroot (of its language),
    root (of the dataset) and steps: from the leaf to the root, the joined digests to
    the left and to the right of each node that it passes through.

    ``received`` may name a column with each text as someone else holds it. Then
    received_leaf is its document's digest where it differs from the text, else null.

    Documents stand by doc_id, nulls first, and equal ids by their digests; repeated
    rows are leaves of their own. Languages stand in the order of their UTF-8 bytes,
    a missing one first. Without documents there are no rows.
    """
    other = F.lit(None).cast("string")
    if received is not None:
        other = F.when(~F.col(received).eqNullSafe(F.col("text")), _leaf(text=F.col(received)))
    leaves = materialize(docs.select("lang", "doc_id", _leaf().alias("hash"), other.alias("received_leaf")), "leaves")
    documents = _levels(_ranked(leaves, "lang", ["doc_id", "hash"]).select(
        "tree", "size", "rank", "hash", F.struct("doc_id", "received_leaf").alias("item")))
    subroots = documents[-1].select(F.lit(0).alias("all"), F.col("tree").alias("language"), "hash")
    languages = _levels(_ranked(subroots, "all", ["language"]).select(
        "tree", "size", "rank", "hash", F.struct(F.col("language").alias("tree"), F.lit(0).cast("long").alias("block")).alias("item")))
    top = languages[-1].select("tree", "block", F.col("hash").alias("root"), F.array().cast(_STEPS).alias("steps"))
    above = _proofs(languages, top, ["root"]).select("root", F.col("hash").alias("subroot"), "steps", "item.*")
    return _proofs(documents, above, ["root", "subroot"]).select(
        "item.doc_id", F.col("hash").alias("leaf"), "subroot", "root", "steps", "item.received_leaf")


def checked_documents(docs: DataFrame, received: str) -> DataFrame:
    """Whether each document, as received, still belongs to the dataset.

    Returns doc_id, leaf, subroot and root of :func:`manifest`, proof_sha256 (the
    digest of all neighbours on the way to the root), folded_root (what the received
    text and these neighbours give) and verified (whether that is the root).
    """
    neighbours = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    start = F.coalesce("received_leaf", "leaf")
    folded = F.aggregate("steps", start, lambda node, s: _digest(s["left"], node, s["right"]))
    return manifest(docs, received).select(
        "doc_id", "leaf", "subroot", "root", _digest(neighbours).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
