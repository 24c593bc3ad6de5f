"""Finding benchmark passages in training documents with a positional inverted index.

The index is a stored table. It is split by document, as search engines split
theirs: a row holds the postings (positions) of all words of some documents, so
no text is shuffled, and a frequent word's postings are spread over all rows.
Once stored, it answers any number of benchmarks without reading a text again.

Every window of benchmark words starts from the term that is rarest in a row.
Its postings, shifted by the term's place in the window, are the possible starts;
the other terms' postings thin them out, rarest first.

A long benchmark is searched in blocks of a fixed size, one after the other, so
what is sent to all tasks at once doesn't grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.selection import without_ids
from ironledger.llm.words import ALPHANUMERIC, WordHasher, runs, slices
from ironledger.session import materialize, scratch_path, ship_functions

# Benchmark text sent to the tasks at once. A longer benchmark is searched in more passes.
BLOCK_BYTES = 8_000_000

# Index rows that a task reads at once, each with the postings of about 2 MB of text.
ROWS_READ = 8

INDEX_COLUMNS = "doc_ids array<long>, ends binary, terms binary, counts binary, postings binary"
MATCH_COLUMNS = (
    "part long, place int, doc_id long, n_words long, spans array<struct<start: int, end: int>>, "
    "items array<string>, near_items array<string>")


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row for each slice of texts; postings are stored as steps from one to the next."""
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        for part in slices(batch):
            hashes, offsets = hasher(part.column("text"))
            order = np.argsort(hashes, kind="stable").astype(np.uint32)
            ordered = hashes[order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
            columns = [
                offsets[1:].astype(np.uint32), ordered[first],
                np.diff(np.append(first, len(ordered))).astype(np.uint32), np.diff(order, prepend=np.uint32(0)),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64()))]
                + [pa.array([column.tobytes()], pa.binary()) for column in columns],
                names=["doc_ids", "ends", "terms", "counts", "postings"])


def positional_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of some documents in the shared folder.

    ``docs`` has doc_id and text; other columns are ignored. The table that is
    returned can be searched with ``search``, or copied elsewhere to be kept.
    """
    ship_functions()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_path(docs.sparkSession, "postings")
    index = texts.mapInArrow(_postings, INDEX_COLUMNS).withColumn("part", F.monotonically_increasing_id())
    # Spark reads a row group at a time, so small ones bound a task's memory.
    index.write.option("compression", "zstd").option("parquet.block.row.count.limit", ROWS_READ).parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


class Windows:
    """The distinct word windows of some benchmark items, and the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        hashes, offsets = WordHasher(ALPHANUMERIC)(pa.array([text for _, text in items], pa.string()))
        self.ids = [item for item, _ in items]
        self.terms, words = np.unique(hashes, return_inverse=True)
        keys, places, owners = [], [], []
        for item, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            size = int(min(length, end - start))
            if size:
                keys.append(runs(hashes[start:end], size))
                at = np.full((end - start - size + 1, length), -1, np.int32)
                at[:, :size] = np.lib.stride_tricks.sliding_window_view(words[start:end], size)
                places.append(at)
                owners.append(np.full(len(at), item))
        if keys:
            places, owners = np.concatenate(places), np.concatenate(owners)
            _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            self.places = places[first]
            order = np.argsort(which, kind="stable")
            self.owners, self.bounds = owners[order], np.searchsorted(which[order], np.arange(len(first) + 1))
        else:
            self.places, self.owners, self.bounds = np.zeros((0, length), np.int32), np.zeros(0, int), np.zeros(1, int)
        self.sizes = (self.places >= 0).sum(axis=1)


class Postings:
    """One row of the index."""

    def __init__(self, ends: bytes, terms: bytes, counts: bytes, postings: bytes):
        self.offsets = np.append(0, np.frombuffer(ends, np.uint32)).astype(np.int64)
        self.terms = np.frombuffer(terms, np.uint64)
        counts = np.frombuffer(counts, np.uint32)
        self.starts = np.append(0, np.cumsum(counts, dtype=np.int64))
        self.postings = np.cumsum(np.frombuffer(postings, np.uint32), dtype=np.uint32).astype(np.int64)
        self.term_at = np.empty(len(self.postings), np.int32)
        self.term_at[self.postings] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.row = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def find(self, windows, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of ``Windows``, start positions, and whether each word is in its place.

        With ``slop``, each word but the rarest may be up to so many places away
        from where the phrase has it. An occurrence lies inside one text.
        """
        none = np.zeros(0, np.int64)
        if not len(windows.places) or not len(self.postings):
            return none, none, none.astype(bool)
        # The benchmark's terms by their numbers in this row; -1 in a short window's unused places, -2 if absent.
        at = np.minimum(np.searchsorted(self.terms, windows.terms), len(self.terms) - 1)
        numbers = np.append(np.where(self.terms[at] == windows.terms, at, -2), -1)
        places = numbers[windows.places]
        possible = np.flatnonzero((places != -2).all(axis=1))
        places, size = places[possible], windows.sizes[possible]
        often = np.where(places >= 0, np.diff(self.starts)[places], np.iinfo(np.int64).max)
        by_rarity = np.argsort(often, axis=1, kind="stable")
        rarest = places[np.arange(len(places)), by_rarity[:, 0]]
        n = self.starts[rarest + 1] - self.starts[rarest]
        which = np.repeat(np.arange(len(possible)), n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = self.postings[self.starts[rarest][which] + nth] - by_rarity[which, 0]
        fits = (start >= 0) & (start + size[which] <= len(self.term_at))
        which, start = which[fits], start[fits]
        inside = self.row[start] == self.row[start + size[which] - 1]
        which, start = which[inside], start[inside]
        exact = np.ones(len(start), bool)
        for k in range(1, places.shape[1]):
            place = by_rarity[which, k]
            term = places[which, place]
            in_place = (term < 0) | (self.term_at[np.minimum(start + place, len(self.term_at) - 1)] == term)
            near = in_place.copy()
            for shift in (s for s in range(-slop, slop + 1) if s):
                there = np.clip(start + place + shift, 0, len(self.term_at) - 1)
                near |= (self.term_at[there] == term) & (self.row[there] == self.row[start])
            which, start, exact = which[near], start[near], (exact & in_place)[near]
        return possible[which], start, exact


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks, at least one; the driver holds one at a time."""
    block, size, found = [], 0, False
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    for row in items.filter("text is not null").distinct().toLocalIterator():
        block.append((row["item"], row["text"]))
        size += len(row["text"].encode())
        if size >= block_bytes:
            yield block
            block, size, found = [], 0, True
    if block or not found:
        yield block or [("", "")]


def _spans(covered: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The runs of covered words of each text, counted from its own start."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[offsets] = True
    padded = np.concatenate([[False], covered, [False]])
    starts = np.flatnonzero(covered & (edge[:-1] | ~padded[:-2]))
    ends = np.flatnonzero(covered & (edge[1:] | ~padded[2:])) + 1
    bounds = np.searchsorted(starts, offsets)
    before = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - before, pa.int32()), pa.array(ends - before, pa.int32())], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def _search(block, slop: int):
    """Look one block of the benchmark up in index rows; one row for each document."""

    def run(batches):
        windows = SimpleNamespace(**block.value)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                index = Postings(*(row.column(c)[0].as_py() for c in ("ends", "terms", "counts", "postings")))
                which, start, exact = index.find(windows, slop)
                n = len(index.offsets) - 1
                found, near = [set() for _ in range(n)], [set() for _ in range(n)]
                for w, place, same in set(zip(which.tolist(), index.row[start].tolist(), exact.tolist(), strict=True)):
                    owners = windows.owners[windows.bounds[w] : windows.bounds[w + 1]]
                    (found if same else near)[place].update(windows.ids[k] for k in owners)
                hit = np.zeros(len(index.term_at) + 1, np.int64)
                np.add.at(hit, start[exact], 1)
                np.add.at(hit, (start + windows.sizes[which])[exact], -1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, row.column("part")[0].as_py()), pa.int64()), pa.array(np.arange(n), pa.int32()),
                    row.column("doc_ids").flatten(), pa.array(np.diff(index.offsets), pa.int64()),
                    _spans(np.cumsum(hit[:-1]) > 0, index.offsets),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    pa.array([sorted(x - y) for x, y in zip(near, found, strict=True)], pa.list_(pa.string())),
                ], names=["part", "place", "doc_id", "n_words", "spans", "items", "near_items"])

    return run


def _united(passes: list[DataFrame]) -> DataFrame:
    """What several blocks of the benchmark found in each document."""
    found = passes[0]
    for other in passes[1:]:
        found = found.unionByName(other)
    together = found.groupBy("part", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")])
    items = F.sort_array(F.array_distinct("items"))
    near = F.sort_array(F.array_except("near_items", "items"))
    return together.withColumns({"spans": F.sort_array("spans"), "items": items, "near_items": near})


def _covered(spans) -> F.Column:
    """Words inside any of some sorted spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda so_far, span: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["reach"]))).alias("words"),
            F.greatest(so_far["reach"], span["end"]).alias("reach")),
        lambda so_far: so_far["words"].cast("long"))


def search(index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where windows of benchmark words occur in the documents of a ``positional_index``.

    ``benchmark`` has item_id and text; other columns are ignored. The result is
    that of ``benchmark_matches``.
    """
    ship_functions()
    context = index.sparkSession.sparkContext
    passes, last = [], None
    for block in _blocks(benchmark, block_bytes):
        if last:
            passes[-1] = materialize(passes[-1], "benchmark-matches")
            last.destroy()
        last = context.broadcast(vars(Windows(block, window)))
        passes.append(index.mapInArrow(_search(last, slop), MATCH_COLUMNS))
    found = passes[0] if len(passes) == 1 else _united(passes)
    return found.select("doc_id", "n_words", _covered("spans").alias("n_hit"), "items", "near_items", "spans")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where windows of benchmark words occur in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lower-cased. A window is ``window`` neighbouring words of an item,
    or all words of a shorter one.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside
    any occurrence), items (sorted ids whose windows occur), near_items
    (further ids that occur only when words may be ``slop`` places away) and spans
    (the words that were hit, as ranges of word numbers). A null
    text has no words. Items without words match nothing; a null item_id is
    reported as an empty string. With an empty benchmark nothing is hit.
    """
    return search(positional_index(docs), benchmark, window, slop, block_bytes)


def contaminated(n_hit="n_hit", n_words="n_words"):
    """True where benchmark passages cover at least a twentieth of a text."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Words, hit words, items and verdict for every document, and how many items come near it."""
    folder = data_dir.rstrip("/")
    found = benchmark_matches(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), slop=2)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that benchmark passages don't contaminate; rows without an id stay."""
    return without_ids(docs, benchmark_matches(docs, benchmark).filter(contaminated()))
