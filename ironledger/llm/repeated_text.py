"""Removing repeated passages of bytes from a corpus by prefix-free parsing.

Every text is parsed into phrases with a rolling hash: each window of the match
length belongs to its trigger, the place in it with the least hash, and
neighbouring windows with one trigger form a phrase. Equal windows have equal
triggers, wherever they stand, so a repeated passage is parsed alike each time.

1. Phrases are counted by trigger and by content. A trigger that occurs once has
   no repeated window. A phrase whose whole content occurred earlier repeats in
   all its windows. This settles nearly all of a repetitive corpus.
2. The phrases left are a dictionary: known triggers in new surroundings, at the
   edges of repeated passages. Their suffixes of the match length are sorted by
   hash and corpus order, which shows each one's first occurrence.

Keys are dealt out by hash. Each task sends a key once and settles its own
repetitions, so a passage in very many documents does not gather in one place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.words import ByteHasher, byte_values, mixed, slices, text_bytes
from ironledger.session import materialize, ship_functions

# Bytes of the rolling hash that chooses triggers.
GRAM = 48
# Text bytes, and with them keys, that one task holds.
BUCKET_BYTES = 10_000_000

_BYTES = np.where(byte_values(lambda b: True) > 0, np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64), np.uint64(0))
# Bytes of a key that are sent beside its part, and of a content hash.
_KEY, _CONTENT = 5, 4
_SCHEMA = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("docs", "counts", "starts", "sizes", "keys", "contents")]])
_COLUMNS = "part int, docs binary, counts binary, starts binary, sizes binary, keys binary, contents binary"

# What is known of a phrase: its trigger occurs elsewhere, or all its windows occurred earlier.
KNOWN, REPEATED = 0, 1


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return np.mod(doc ^ (doc >> 7) ^ (doc >> 17), buckets).astype(np.int32)


def _bucket_column(buckets: int):
    doc = F.col("doc_id")
    return F.pmod(doc.bitwiseXOR(F.shiftright(doc, 7)).bitwiseXOR(F.shiftright(doc, 17)), F.lit(buckets)).cast("int")


class Rolling:
    """Hashes of any byte ranges of some data."""

    def __init__(self, hasher: ByteHasher, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(hasher.powered(data), dtype=np.uint64))
        self.down = hasher.down

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def phrases(hasher: ByteHasher, data: np.ndarray, offsets: np.ndarray, match: int):
    """Phrases of the texts in ``data``: row, first window, end of windows, trigger hash and content hash."""
    n = len(data) - match + 1
    inside = np.zeros(max(0, n) + 1, np.int64)
    long = np.flatnonzero(np.diff(offsets) >= match)
    if not len(long):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - match + 1, -1)
    window = np.flatnonzero(np.cumsum(inside[:-1]))
    rolling = Rolling(hasher, data)
    gram = min(GRAM, match)
    at = np.arange(len(data) - gram + 1)
    grams = rolling(at, at + gram)
    least = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width, size = match - gram + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    trigger = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (trigger[1:] != trigger[:-1]) | (np.diff(window) > 1)))
    start, end = window[first], window[np.append(first[1:], len(window)) - 1] + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start - offsets[row], end - offsets[row], grams[trigger[first]], rolling(start, end + match - 1)


def _planes(numbers: np.ndarray, width: int = 4) -> bytes:
    """Numbers as all their lowest bytes, then all their second ones and so on, which compresses well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _joined(column: pa.ChunkedArray, width: int = 4) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    rows = column.to_pylist()
    out = np.zeros((sum(map(len, rows)) // width, 8), np.uint8)
    at = 0
    for row in rows:
        planes = np.frombuffer(row, np.uint8).reshape(width, -1)
        out[at : at + planes.shape[1], :width] = planes.T
        at += planes.shape[1]
    return out.view(np.uint64).ravel()


def _rows(part: np.ndarray, parts: int, sign: int, doc, start, end, key, content) -> list[tuple]:
    """Entries packed by part; those of one document must stand together in each part."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    out = []
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[k] : bounds[k + 1]]
        first = np.flatnonzero(np.append(True, doc[own][1:] != doc[own][:-1]))
        out.append((k if sign > 0 else -1 - k, doc[own][first].astype(np.int64).tobytes(), _planes(np.diff(first, append=len(own))),
                    _planes(start[own]), _planes((end - start)[own]), _planes(key[own], _KEY), _planes(content[own], _CONTENT)))
    return out


def _entries(table: pa.Table):
    """Document, start, end, key and content of all packed entries."""
    docs = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
    start = _joined(table.column("starts")).astype(np.int64)
    return (np.repeat(docs, _joined(table.column("counts")).astype(np.int64)), start,
            start + _joined(table.column("sizes")).astype(np.int64), _joined(table.column("keys"), _KEY),
            _joined(table.column("contents"), _CONTENT))


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table(list(zip(*rows, strict=True)) or [[]] * len(_SCHEMA), schema=_SCHEMA)


def _sorted_once(key, content, doc, start, end):
    """Entries by key, content and corpus order, each place once: equal rows count as one document."""
    order = np.lexsort((start, doc, content, key))
    columns = [x[order] for x in (key, content, doc, start, end)]
    other = np.zeros(max(0, len(order) - 1), bool)
    for x in columns[:4]:
        other |= x[1:] != x[:-1]
    once = np.append(True, other)[: len(order)]
    return [x[once] for x in columns]


def _facts(doc, start, end, fact, parts: int, sign: int) -> list[tuple]:
    """What is settled about some phrases or windows, packed by bucket of documents."""
    order = np.lexsort((start, doc))
    doc, start, end, fact = doc[order], start[order], end[order], fact[order]
    return _rows(_bucket(doc, parts), parts, sign, doc, start, end, fact, np.zeros(len(doc), np.uint64))


def _dealt(key, content, doc, start, end, parts: int, known: bool) -> pa.Table:
    """Settle repetitions in this task and send the rest to the parts of their keys.

    Of entries with equal key and content the first is sent.
    With ``known``, keys are triggers: one with several contents here is known to
    recur, so all its phrases are settled as such and one entry without a content
    tells the other tasks. What is settled goes to parts below 0.
    """
    key, content, doc, start, end = _sorted_once(key, content | np.uint64(1), doc, start, end)
    new_key = np.append(True, key[1:] != key[:-1])[: len(key)]
    new = new_key | np.append(True, content[1:] != content[:-1])[: len(key)]
    rows = []
    if known and len(key):
        owner = np.cumsum(new_key) - 1
        several = (np.bincount(owner[new], minlength=owner[-1] + 1) > 1)[owner]
        settled, sent = ~new | several, new_key
        content = np.where(several, np.uint64(0), content)
    else:
        settled, sent = ~new, new
    rows += _facts(doc[settled], start[settled], end[settled], np.where(new[settled], KNOWN, REPEATED), parts, -1)
    own = np.flatnonzero(sent)
    own = own[np.lexsort((start[own], doc[own]))]
    part = ((key[own] >> np.uint64(8 * _KEY)) % np.uint64(parts)).astype(np.int32)
    return _table(rows + _rows(part, parts, 1, doc[own], start[own], end[own], key[own], content[own]))


def _parse(match: int, parts: int):
    """All phrases, by trigger and content."""

    def run(batches):
        hasher = ByteHasher(_BYTES)
        for batch in (part for whole in batches for part in slices(whole, size=BUCKET_BYTES)):
            batch = batch.sort_by("doc_id")
            found = []
            for piece in slices(batch):
                doc = piece.column("doc_id").to_numpy()
                row, *rest = phrases(hasher, *text_bytes(piece.column("text")), match)
                found.append((doc[row], *rest))
            doc, start, end, trigger, content = (np.concatenate(c) for c in zip(*found, strict=True))
            yield from _dealt(trigger, content, doc, start, end, parts, known=True).to_batches()

    return run


def _settle(parts: int, known: bool):
    """What a part's keys say about their phrases or windows, by bucket of documents."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        if part < 0:
            return table.set_column(0, _SCHEMA.field(0), pa.array([-1 - part] * len(table), pa.int32()))
        doc, start, end, key, content = _entries(table)
        key, content, doc, start, end = _sorted_once(key, content, doc, start, end)
        new_key = np.append(True, key[1:] != key[:-1])
        new = new_key | np.append(True, content[1:] != content[:-1])
        owner = np.cumsum(new_key) - 1
        several = (np.bincount(owner[new], minlength=owner[-1] + 1) > 1) | (np.bincount(owner, content == 0) > 0)
        told = ~new & (content > 0)
        if known:
            told |= new & several[owner] & (content > 0)
        return _table(_facts(doc[told], start[told], end[told], np.where(new[told], KNOWN, REPEATED), parts, 1))

    return run


def _by_document(facts: pa.Table):
    """A function that gives a document's window ranges with a certain fact."""
    doc, start, end, kind, _ = _entries(facts)
    order = np.argsort(doc, kind="stable")
    doc, start, end, kind = doc[order], start[order], end[order], kind[order]

    def ranges(wanted: int, doc_id: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(doc, [doc_id, doc_id + 1])
        own = np.flatnonzero(kind[low:high] == wanted) + low
        return start[own], end[own]

    return ranges


def _marked(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True for all places inside any range; ranges are cut at ``size``."""
    change = np.bincount(np.minimum(starts, size), minlength=size + 1) - np.bincount(np.minimum(ends, size), minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _dictionary(match: int, parts: int):
    """Keys of the windows of phrases that are known but not repeated as a whole."""

    def run(texts: pa.Table, facts: pa.Table) -> pa.Table:
        if not len(texts) or not len(facts):
            return _table([])
        hasher, ranges = ByteHasher(_BYTES), _by_document(facts)
        found = []
        for doc_id, text in sorted(zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist(), strict=True)):
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) >= match:
                windows = len(data) - match + 1
                at = np.flatnonzero(_marked(*ranges(KNOWN, doc_id), windows) & ~_marked(*ranges(REPEATED, doc_id), windows))
                if len(at):
                    found.append((Rolling(hasher, data)(at, at + match), np.full(len(at), doc_id), at))
        if not found:
            return _table([])
        key, doc, at = (np.concatenate(c) for c in zip(*found, strict=True))
        return _dealt(key, key >> np.uint64(32), doc, at, at + 1, parts, known=False)

    return run


def _removed(match: int):
    """The texts without the bytes of repeated windows."""

    def run(texts: pa.Table, facts: pa.Table) -> pa.Table:
        ranges = _by_document(facts)
        rows = []
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist(), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            start, end = ranges(REPEATED, doc_id)
            gone = _marked(start, end + match - 1, len(data))
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
        return pa.table(list(zip(*rows, strict=True)) or [[]] * 6, schema=pa.schema(list(zip(names, kinds, strict=True))))

    return run


def without_repeated_text(docs: DataFrame, match: int = 100, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``match`` bytes that also starts earlier.

    ``docs`` has doc_id and text; other columns are ignored. Earlier is a smaller
    doc_id, or an earlier start in the same document. Matches may overlap, never
    cross documents and are judged on the texts as given. A null text is empty.
    Rows without a doc_id come first, as document -2**63. Rows that share a
    doc_id should be equal: what is found in one is removed from all.

    Returns one row per row: doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept (the bytes that stay; a cut may fall inside a character) and kept_sha256.
    """
    ship_functions()
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(1, -(-total // bucket_bytes))
    keys = texts.mapInArrow(_parse(match, parts), _COLUMNS)
    facts = materialize(keys.groupBy("part").applyInArrow(_settle(parts, known=True), _COLUMNS), "phrases")
    dealt = texts.withColumn("part", _bucket_column(parts)).groupBy("part")
    windows = dealt.cogroup(facts.groupBy("part")).applyInArrow(_dictionary(match, parts), _COLUMNS)
    more = windows.groupBy("part").applyInArrow(_settle(parts, known=False), _COLUMNS)
    return dealt.cogroup(facts.union(more).groupBy("part")).applyInArrow(
        _removed(match), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string",
    ).withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occurred earlier."""
    return without_repeated_text(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")).drop("kept")
