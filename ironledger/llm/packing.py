"""Packing tokenised documents into training sequences of fixed length.

Only documents longer than a sequence are cut. What is left to pack are pieces
of at most one sequence, of which only the counts by length matter: patterns of
a few lengths that fill a sequence are enumerated, their repeat counts are fitted
to the counts by non-negative least squares and rounded down to what is there,
and the rest is packed best fit, longest first. That plan has a bounded size, so
the driver makes it; tasks then give each piece its place in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.numbering import numbered
from ironledger.llm.words import slices
from ironledger.session import materialize, ship_functions

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Runs of white space that the pattern's lookahead can't go back through are encoded apart.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

# Texts that the vocabulary encodes as one id of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Length and number of the pieces with numbers from ``first`` on, by pattern.
_PLACE = np.dtype([("length", np.int64), ("first", np.int64), ("sequence", np.int64), ("offset", np.int64)])


def encoded(encoding, text: str, special_tokens: dict[str, int]) -> list[int]:
    """The ids of a text of any kind, as the split pattern gives them.

    By that pattern a run of white space is one piece, but for its last character,
    which goes with what follows; at the end or before a special token all of it is.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(special_tokens), run.end())
        end = run.end() if alone else run.end() - 1
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def _tokenized(ranks: bytes, special_tokens: dict[str, int], sequence_length: int, end_id: int):
    """The pieces of each document: place in it, length and checksum of its ids."""

    def run(batches):
        import tiktoken

        lines = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines}, special_tokens=special_tokens)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = np.array([*encoded(encoding, text or "", special_tokens), end_id], "<u4")
                    end = (len(ids) - 1) % sequence_length + 1
                    for piece, start in enumerate([0, *range(end, len(ids), sequence_length)]):
                        own = ids[start : end if piece == 0 else start + sequence_length]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


Plan = list[tuple[tuple[int, ...], int]]


def few_piece_patterns(lengths: np.ndarray, full: int) -> list[tuple[int, ...]]:
    """Pairs and triples of lengths that fill a sequence, one of them over half; the longest piece comes first."""
    a, b = np.meshgrid(np.append(0, lengths), lengths, indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = full - a - b
    ok = (a <= b) & (b <= c) & (2 * c > full) & np.isin(c, lengths)
    return [p if p[2] else p[:2] for p in zip(c[ok].tolist(), b[ok].tolist(), a[ok].tolist(), strict=True)]


def fitted_repeats(patterns: list[tuple[int, ...]], repeats: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat counts, none negative, whose pieces come closest to the counts by length.

    Starts from the given repeats. Each step sets the repeats of the pattern with
    the steepest descent to its best value while the others stay, until no step
    moves more than half a sequence, or a millionth of all pieces.
    """
    repeats = repeats.astype(float)
    sizes = np.array([len(p) for p in patterns])
    starts = np.cumsum(sizes) - sizes
    pieces = np.concatenate([np.array(p) for p in patterns])
    left = counts - np.bincount(pieces, np.repeat(repeats, sizes), len(counts))
    # A length that a pattern holds n times weighs n squared.
    weight = np.array([len(p) if len(set(p)) == len(p) else sum(p.count(x) for x in p) for p in patterns])
    least = max(0.5, 1e-6 * counts.sum())
    while True:
        gain = np.maximum(np.add.reduceat(left[pieces], starts) / weight, -repeats)
        k = int(np.argmax(np.abs(gain)))
        if abs(gain[k]) < least:
            return repeats
        repeats[k] += gain[k]
        np.subtract.at(left, list(patterns[k]), gain[k])


def _best_fit(left: np.ndarray) -> Plan:
    """Each sequence starts with the longest piece left and takes the longest ones that fit."""
    plan: Plan = []
    while left.any():
        pattern, room = [], len(left) - 1
        free = left.copy()
        while len(fits := np.flatnonzero(free[: room + 1])):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        lengths, uses = np.unique(pattern, return_counts=True)
        n = int((left[lengths] // uses).min())
        plan.append((tuple(pattern), n))
        left[lengths] -= n * uses
    return plan


def packing_plan(counts: np.ndarray) -> Plan:
    """Patterns of piece lengths and their repeats, which use up ``counts`` (by length) exactly.

    The fit chooses among patterns that fill a sequence: those of few pieces, and
    those of any pieces that best fit finds, whose repeats it starts from. What the
    rounded repeats leave is packed best fit. Should all that take more sequences
    than best fit alone, which happens where lengths are uniform, best fit is kept.
    """
    full = len(counts) - 1
    left = counts.astype(np.int64).copy()
    known: dict[tuple[int, ...], int] = {}
    alone = _best_fit(left.copy())
    for pattern, n in alone:
        if sum(pattern) == full:
            known[pattern] = known.get(pattern, 0) + n
    for pattern in few_piece_patterns(np.flatnonzero(left[:full]), full):
        known.setdefault(pattern, 0)
    plan: Plan = []
    patterns = list(known)
    repeats = fitted_repeats(patterns, np.array(list(known.values())), left) if patterns else np.zeros(0)
    for k in np.argsort(-repeats, kind="stable"):
        lengths, uses = np.unique(patterns[k], return_counts=True)
        n = min(round(repeats[k]), int((left[lengths] // uses).min()))
        if n > 0:
            plan.append((patterns[k], n))
            left[lengths] -= n * uses
    return min(plan + _best_fit(left), alone, key=lambda found: sum(n for _, n in found))


def _places(plan: Plan) -> np.ndarray:
    """For each length, which numbers of its pieces go to which sequences, and where."""
    rows, used, sequence = [], {}, 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + n
            offset += length
        sequence += n
    return np.sort(np.array(rows, _PLACE), order=["length", "first"])


def _placed(places: np.ndarray):
    key = places["length"] << 48 | places["first"]

    def run(batches):
        for batch in batches:
            number, length = batch.column("number").to_numpy(), batch.column("length").to_numpy()
            at = np.searchsorted(key, length << 48 | number, "right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(places["sequence"][at] + number - places["first"][at]), pa.array(places["offset"][at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def packed(
    docs: DataFrame, ranks: bytes, sequence_length: int = 1024, end_id: int = 2,
    special_tokens: dict[str, int] = SPECIAL_TOKENS,
) -> DataFrame:
    """Pack documents into as few sequences of at most ``sequence_length`` tokens as possible.

    ``docs`` has doc_id and text; other columns are ignored. ``ranks`` is a
    byte-level vocabulary in tiktoken's format, which ``special_tokens`` adds to:
    where one stands in a text, it becomes its own id. A document is the ids of its
    whole text and then ``end_id``; a null or empty text is ``end_id`` alone. A
    longer document is cut into full pieces, only the first of which may be
    shorter.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), sequence_id and offset (the piece's place there).
    """
    ship_functions()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(
        _tokenized(ranks, special_tokens, sequence_length, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = np.zeros(sequence_length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(packing_plan(counts))
    return numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number").mapInArrow(
        _placed(places),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the 50k byte-level vocabulary in a folder, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of 1,024 tokens."""
    return packed(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), vocabulary())
