"""Near duplicates against all pairs; all documents are made up here."""

import random
import re

from ironledger.llm import minhash_join

SCHEMA = "doc_id long, text string, node string, block string, signature string"


def made_up():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("ba de fi gu ko la mo ne".split(), k=3)) for _ in range(900)]
    texts = ["", None, " \n", "one", "ONE", "one two", "two one", "é " * 50]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randrange(5, 300))
        for _ in range(draw.randrange(1, 40)):
            share = draw.choice([0, 0.01, 0.03, 0.06])
            texts.append(" ".join(draw.choice(vocabulary) if draw.random() < share else w for w in base))
    return [(k, text, "n", "b", "s") for k, text in enumerate(texts)]


def components(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[k : k + 2]) for k in range(max(1, len(found) - 1))} if found else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_groups_match_all_pairs(spark):
    rows = made_up()
    docs = spark.createDataFrame([*rows, rows[9], (None, rows[9][1], None, None, None), (None, "alone here", None, None, None)], SCHEMA)
    expected = components(rows)
    for settings in ({}, {"part_hashes": 2000}):
        found = minhash_join.near_duplicates(docs.repartition(3), **settings).collect()
        assert len(found) == len(rows) + 3
        assert {r.doc_id: tuple(r)[1:] for r in found if r.doc_id is not None} == expected
        assert {tuple(r)[1:] for r in found if r.doc_id is None} == {(expected[9][0], expected[9][1], False), (1, None, True)}


def test_a_table_without_rows(spark):
    assert minhash_join.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
