"""Dropping lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words, then by the other words. Words with a digit count as a
variable field. A longer line also takes part in templates that leave one
quarter of its other words variable, so that lines which differ in a name or a
title still meet. Each path through the tree is one hash, so the tree is a
grouping, and everything here is a DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.session import materialize

# Leading words that every template of a line keeps.
LEADING = 3
# Lines of at least so many words may have a variable quarter.
LONG = 8
# A document has a part of its own from so many unshared lines in a row, or from one in so many of its words.
OWN_RUN = 3
OWN_SHARE = 6


def _paths(words: Column) -> Column:
    """The hashes of the templates of a line's words, the plain one first; none for a blank line."""
    n = F.size(words)
    quarter = F.ceil((n - LEADING) / 4).cast("int")
    templates = [F.xxhash64(F.lit(-1), words)]
    for k in range(4):
        before = F.slice(words, 1, LEADING + quarter * k)
        after = F.slice(words, LEADING + quarter * (k + 1) + 1, n)
        templates.append(F.when(n >= LONG, F.xxhash64(n, F.lit(k), before, after)))
    return F.when((n > 1) | (F.get(words, F.lit(0)) != ""), F.array_compact(F.array(*templates))).otherwise(
        F.array().cast("array<bigint>"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A word is looked at once, from its start.
    masked = F.regexp_replace(F.translate(text, "\t\r", "  "), r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+", "<*>")
    words = F.transform(F.split(masked, "\n"), lambda line: F.split(F.trim(line), " "))
    lines = F.transform(words, lambda line, k: F.struct(k.alias("line"), F.size(line).alias("words"), _paths(line).alias("paths")))
    return docs.select(
        F.xxhash64(F.col("doc_id"), text).alias("row"), F.xxhash64(text).alias("same_text"),
        F.filter(lines, lambda line: F.size(line["paths"]) > 0).alias("lines"))


def _families(shared: DataFrame, own: DataFrame) -> DataFrame:
    """The family of each text with shared lines, and the templates it shares."""
    texts = shared.groupBy("same_text").agg(
        F.sort_array(F.collect_set(F.struct("place", "words"))).alias("lines"), F.collect_set("path").alias("paths"),
        F.max("n").alias("n"), F.max("total").alias("total"), F.max("least").alias("least"))
    shared_words = F.aggregate("lines", F.lit(0), lambda held, line: held + line["words"])
    places = F.concat(F.array(F.lit(-1)), F.col("lines.place"), F.array("n"))
    in_a_row = F.exists(F.sequence(F.lit(1), F.size("lines") + 1), lambda k: F.get(places, k) - F.get(places, k - 1) > OWN_RUN)
    distinct = in_a_row | (OWN_SHARE * (F.col("total") - shared_words) >= F.col("total"))
    return texts.join(own, "same_text", "left").select(
        F.when(distinct, F.coalesce("own", "least")).otherwise(F.col("least")).alias("family"), F.explode("paths").alias("path"))


def without_recurring_lines(docs: DataFrame, min_documents: int = 5) -> DataFrame:
    """Documents without the lines whose template recurs across documents.

    ``docs`` has doc_id and text; other columns pass through. A template recurs
    when it stands in at least ``min_documents`` families of documents and these
    make up a third of the distinct texts that have it.

    Documents with the same least template form a family. Only templates in fewer
    than ``min_documents`` texts count for it where a document has a part of its
    own: some lines in a row, or a fair share of its words, without a template
    that more texts have. So the pages of a site are families of their own, however
    much they share. Near copies, which differ in scattered lines, mostly form one
    family, so text that only recurs within groups of copies stays, for whole
    documents to be deduplicated.

    Adds n_lines and n_dropped. Blank lines are kept. A null text stays null and
    has no lines; a text may become empty. Equal rows get equal results.
    """
    keyed = materialize(_keyed(docs), "line-templates")
    texts = keyed.dropDuplicates(["same_text"]).select(F.explode(F.array_distinct(F.flatten("lines.paths"))).alias("path"))
    common = materialize(texts.groupBy("path").count().filter(F.col("count") >= min_documents).select("path"), "common-templates")
    total = F.aggregate("lines", F.lit(0), lambda held, line: held + line["words"])
    lines = keyed.select(
        "row", "same_text", F.size("lines").alias("n"), total.alias("total"), F.array_min(F.flatten("lines.paths")).alias("least"),
        F.posexplode("lines").alias("place", "at"))
    shared = materialize(lines.select(
        "row", "same_text", "n", "total", "least", "place", "at.line", "at.words", F.explode("at.paths").alias("path"),
    ).join(common, "path", "left_semi"), "shared-lines")
    own = keyed.select("same_text", F.explode(F.flatten("lines.paths")).alias("path")).join(common, "path", "left_anti").groupBy(
        "same_text").agg(F.min("path").alias("own"))
    recurring = _families(shared, own).groupBy("path", "family").count().groupBy("path").agg(
        F.count("*").alias("families"), F.sum("count").alias("texts"),
    ).filter((F.col("families") >= min_documents) & (3 * F.col("families") >= F.col("texts"))).select("path")
    dropped = shared.join(recurring, "path", "left_semi").groupBy("row").agg(F.collect_set("line").alias("dropped"))
    row = F.xxhash64(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    split = F.split("doc.text", "\n")
    kept = F.array_join(F.filter(split, lambda _, k: ~F.array_contains("dropped", k)), "\n")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The documents' own columns travel inside a struct, so their names can't clash with those here.
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), row.alias("row")).join(dropped, "row", "left")
    return joined.select(
        *[F.when(F.col("dropped").isNull(), F.col(f"doc.`{c}`")).otherwise(kept).alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in others],
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def documents_without_boilerplate(spark, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines went."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return without_recurring_lines(docs.select("doc_id", "text"))
