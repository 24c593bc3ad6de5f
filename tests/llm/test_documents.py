"""Operators on documents against brute force, with odd rows; all texts are made up here."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ironledger.llm import (
    decontamination,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    repeated_text,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, node string, part string"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("ba de fi gu ko la mo ne".split(), k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base, other = words(1, 200), words(2, 150)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(other), " ".join(other[:40] + base[:60]),
        "", None, "one", "ONE", "a b", " \n\t ", "x" * 3000, "ab" * 400, "é" * 300, " ".join(words(3, 3000)),
    ]
    return [(k, text, "en", "n", "p") for k, text in enumerate(texts)] + [(3, " ".join(other), "en", "n", "p"), (None, "one", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {k: k for k in sets if k is not None}
    for a in sorted(group):
        for b in sorted(group):
            both = sets[a] & sets[b]
            if both and 100 * len(both) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    for settings in ({}, {"shard_ngrams": 300, "part_ngrams": 100}):
        found = ngram_join.similar_documents(docs, **settings).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
            k: (len(sets[k]), v) for k, v in group.items()}
    kept = [r.doc_id for r in ngram_join.one_of_each_group(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(group.values()))


def test_benchmark_matches_match_a_scan(spark, docs, rows):
    items = [(1, " ".join(words(1, 200)[20:50])), (2, "one"), (3, None), (3, "nothing here"), (None, "a b")]
    find = re.compile(r"[0-9a-z\x80-\U0010ffff]+").findall
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=20)
    windows = {}
    for item, text in items:
        own = find((text or "").lower())
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add("" if item is None else str(item))
    expected = []
    for doc_id, text, *_ in rows:
        own, hit, ids = find((text or "").lower()), set(), set()
        for window, items_of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= items_of
        expected.append((doc_id, len(own), len(hit), sorted(ids)))
    key = str
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("block_bytes", [30, 1_000_000])
def test_passages_with_words_out_of_place_are_near(spark, block_bytes):
    item = [f"w{k}" for k in range(13)]
    swapped = [*item[:4], item[5], item[4], *item[6:]]
    far = [*item[:2], item[9], *item[3:9], item[2], *item[10:]]
    texts = [(1, item), (2, ["x", *swapped, "x"]), (3, far), (4, item[:12]), (5, [*swapped, *item]), (6, [*item, *item])]
    docs = spark.createDataFrame([(k, " ".join(own)) for k, own in texts], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "other words of another item"), ("c", " ".join(item))], "item_id string, text string")
    index = decontamination.positional_index(docs)

    def found(slop):
        rows = decontamination.search(index, items, slop=slop, block_bytes=block_bytes).collect()
        return {r.doc_id: (r.n_hit, r["items"], r.near_items, [tuple(s) for s in r.spans]) for r in rows}

    both, exact = ["a", "c"], found(0)
    assert exact[1] == (13, both, [], exact[1][3]) and set(exact[1][3]) == {(0, 13)}
    assert exact[5][:3] == (13, both, []) and set(exact[5][3]) == {(13, 26)}
    assert exact[6][0] == 26
    assert all(exact[k] == (0, [], [], []) for k in (2, 3, 4))
    near = found(1)
    assert near[2] == (0, [], both, [])
    assert all(near[k] == exact[k] for k in (1, 3, 4, 5, 6))
    assert found(7)[3] == (0, [], both, [])


def test_repeated_text_is_removed_like_in_a_scan(spark):
    passage = " ".join(words(5, 60))
    texts = [(1, "ab" * 400), (2, passage), (3, "start " + passage + " end"), (4, None), (5, "x" * 99), (6, "x" * 350), (7, passage), (8, "é" * 99)]
    found = repeated_text.without_repeated_text(spark.createDataFrame(texts * 2, "doc_id long, text string"), bucket_bytes=500)
    result = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found.collect()}
    seen = set()
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert result[doc_id] == (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())


def test_shards_keep_equal_texts_together(docs, rows):
    found = sharding.sharded(docs, 3).collect()
    assert len(found) == len(rows)
    for shard in {r.shard for r in found}:
        own = [r.slot for r in found if r.shard == shard]
        assert sorted(own) == list(range(len(own)))
    assert len({r.shard for r in found if r.text_crc32 == zlib.crc32(b"one")}) == 1


def test_a_text_with_many_copies_leaves_no_shard_empty(spark):
    texts = ["c" * 99] * 200 + [f"{k:099}" for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = sorted(r["count"] for r in sharding.sharded(docs, 8).groupBy("shard").count().collect())
    assert len(held) == 8 and held[-1] == 200 and held[0] >= 50 and held[-2] <= 60


def test_smallest_capacity_is_the_least_that_fits():
    sizes = [random.Random(k).randrange(1, 50) for k in range(30)]
    best = sharding.smallest_capacity(sizes, 4)
    assert len(sharding.greedy_cuts(sizes, best)) < 4 <= len(sharding.greedy_cuts(sizes, best - 1)) or best == max(sizes)


def test_even_cuts_match_all_partitions():
    draw = random.Random(5)
    for _ in range(300):
        sizes = [draw.choice([1, 1, 2, 5, 9, 30]) for _ in range(draw.randrange(1, 10))]
        shards = draw.randrange(1, 6)
        parts = min(shards, len(sizes))
        # The least possible largest shard, over every way to cut.
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations(range(1, len(sizes)), parts - 1))
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = sharding.even_cuts(sizes, best, shards)
        held = [sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)])]
        assert len(held) == parts and min(held) > 0 and max(held) == best


@pytest.mark.parametrize("texts", [9, 8, 5, 500])
def test_texts_of_equal_size_are_spread_evenly(spark, texts):
    docs = spark.createDataFrame([(k, f"{k:099}") for k in range(texts)], "doc_id long, text string")
    held = [r["count"] for r in sharding.sharded(docs, 8).groupBy("shard").count().collect()]
    assert sum(held) == texts and len(held) == min(8, texts) and max(held) - min(held) <= 1


def test_packed_pieces_cover_every_document(docs, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.packed(docs, packing.vocabulary(), 256).collect()
    for doc_id, text, *_ in rows[:15]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = {r.piece: r for r in found if r.doc_id == doc_id}
        assert sum(own[k].length for k in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.values())
    for sequence in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256


def test_special_tokens_in_texts_become_one_id(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    # Made-up texts that quote the vocabulary's control token.
    texts = ["a<|endoftext|>b", "<|endoftext|><|endoftext|>", "<|endoftext |>", "x <|ENDOFTEXT|>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.packed(docs, packing.vocabulary()).collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_packing_plan_uses_every_piece_once():
    counts = np.append(0, np.random.default_rng(1).integers(0, 90, 128))
    used = np.zeros(129, int)
    plan = packing.packing_plan(counts)
    for pattern, n in plan:
        assert sum(pattern) <= 128
        np.add.at(used, list(pattern), n)
    assert (used == counts).all()
    # No two pieces over half a sequence fit together.
    least = max((counts * np.arange(129)).sum() / 128, counts[65:].sum())
    assert sum(n for _, n in plan) <= 1.02 * least + 2


def test_fitted_patterns_save_sequences_over_best_fit():
    lengths = np.random.default_rng(3).lognormal(4.4, 0.7, 6000).astype(int).clip(1, 256)
    counts = np.bincount(lengths, minlength=257)
    used = np.zeros(257, int)
    plan = packing.packing_plan(counts)
    for pattern, n in plan:
        np.add.at(used, list(pattern), n)
    assert (used == counts).all()
    assert sum(n for _, n in plan) < sum(n for _, n in packing._best_fit(counts.copy()))


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": "la lo mi ka", "bb": "sch ung ber tz"}
    texts = [(k, " ".join("".join(random.Random(9 * k + j).choices(syllables[lang].split(), k=3)) for j in range(40)), lang)
             for k in range(120) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame([*texts, (500, None, "aa"), (501, "12 34", "bb"), (None, "lalo", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.languages_of(docs, language_id.fitted(docs)).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in texts if zlib.crc32(str(k).encode()) % 5 == 0)
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[500].rejected


def test_a_few_labelled_texts_calibrate_a_model_too():
    texts, labels = ["lalo mika lami", "schung bertz", "kalo mila", "tzung schber"], ["aa", "bb", "aa", "bb"]
    assert language_id.calibration_rows(labels).all()
    assert language_id.calibration_rows(["aa"] * 6 + ["bb"] * 5).nonzero()[0].tolist() == [4, 10]
    assert language_id.train(texts, labels).threshold > 0


def test_all_of_a_long_text_is_learned_from():
    # Only the last parts of these made-up texts differ between the languages.
    texts = ["0 " * 4000 + ("lalo mika " if k % 2 else "schung bertz ") * 400 for k in range(20)]
    model = language_id.train(texts, [("bb", "aa")[k % 2] for k in range(20)])
    scores = language_id._mean_scores(pa.array(["mika lalo", "bertz schung"]), model.scores)
    assert [model.languages[k] for k in scores.argmax(axis=1)] == ["aa", "bb"]


def test_recurring_lines_go_and_others_stay(spark):
    texts = [(k, f"{' '.join(words(k, 12))}\nPage {k} of 90\n\n{' '.join(words(k + 50, 9))}") for k in range(8)]
    docs = spark.createDataFrame([*texts, (90, None), (91, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.without_recurring_lines(docs).collect()}
    for k, text in texts:
        first, _, blank, last = text.split("\n")
        assert found[k].text == "\n".join([first, blank, last]) and found[k].n_dropped == 1
    assert found[90].text is None and found[90].n_lines == 0 and found[91].text == ""


@pytest.mark.parametrize(("shared", "own"), [(20, 20), (60, 15), (100, 5)])
def test_lines_of_a_site_go_from_pages_that_are_mostly_shared(spark, shared, own):
    def line(seed):
        return " ".join(words(seed, 5))

    menu = [line(1000 + k) for k in range(shared)]
    pages = [[*menu[: shared // 2], *[line(5000 + 100 * k + n) for n in range(own)], *menu[shared // 2 :]] for k in range(40)]
    copied = [line(20000 + k) for k in range(30)]
    copies = [[*copied[:k], line(30000 + k), *copied[k + 1 :]] for k in range(20)]
    docs = spark.createDataFrame([(k, "\n".join(text)) for k, text in enumerate(pages + copies)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.without_recurring_lines(docs).collect()}
    assert all(found[k].text.split("\n") == page[shared // 2 : shared // 2 + own] for k, page in enumerate(pages))
    assert all(found[40 + k].n_dropped == 0 for k in range(20))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_documents(empty).count() == 0
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert repeated_text.without_repeated_text(empty).count() == 0
    assert sharding.sharded(empty).count() == 0
    assert line_dedup.without_recurring_lines(empty).count() == 0
    assert language_id.languages_of(empty, language_id.fitted(empty)).count() == 0


def test_long_white_space_is_encoded_like_any_other():
    import base64

    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, packing.vocabulary().splitlines())}
    special = packing.SPECIAL_TOKENS
    encoding = tiktoken.Encoding("ranks", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens=special)
    for run in (" " * 150_000, "\n\t" * 60_000, "\u3000" * 100_000):
        for text in (run, f"a{run}b", f"a {run}\n1{run}<|endoftext|>{run} .", f"{run}\x1cb"):
            assert packing.encoded(encoding, text, special) == encoding.encode(text, allowed_special="all")
    assert len(packing.encoded(encoding, "a" + " " * 5_000_000 + "b", special)) == 5_000_001


def test_line_dedup_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "one\ntwo", 7, 8, 9)], "doc_id long, text string, _row int, dropped int, `a.b` int")
    found = line_dedup.without_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert tuple(found.first()) == (1, "one\ntwo", 7, 8, 9, 2, 0)
