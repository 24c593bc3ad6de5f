"""The manifest against a tree built in plain Python; all documents are made up here."""

import hashlib

import pytest

from ironledger.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, hash string, tree long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """The root, and each node's (left, right) neighbours from the bottom up."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k in range(len(run)):
                for m in members[at + k]:
                    paths[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            merged.append(sum(members[at : at + 8], []))
        nodes, members = above, merged
    return nodes[0], paths


def expected(rows):
    leaves = {}
    for row in rows:
        leaves.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), row))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(leaves[lang], key=lambda x: x[:3])]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    out = []
    for lang, above in zip(order, upper):
        for (_, _, own, row), path in zip(sorted(leaves[lang], key=lambda x: x[:3]), trees[lang][1]):
            node = leaf(row[0], row[5], *row[2:5])
            for left, right in path + above:
                node = digest(left, node, right)
            out.append((row[0], own, trees[lang][0], root, digest(*[a + b for a, b in path + above]), node, node == root))
    return sorted(out, key=str)


def rows(n, lang):
    return [(k * 7, f"Text {k} é", lang, "web" if k % 5 else None, k, f"Text {k} é" if k % 3 else "changed", "h", 1) for k in range(n)]


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 9, None: 1, "de": 64, "fr": 65}, {"en": 4700, "é": 513, "z": 8},
    {f"x{k}": 1 + k % 3 for k in range(70)},
])
def test_manifest_matches_a_plain_tree(spark, sizes):
    docs = [row for lang, n in sizes.items() for row in rows(n, lang)]
    docs += [(None, None, "en", None, None, None, None, None), (7, "", "en", "", 0, None, None, None), *docs[:1] * 2]
    found = manifest.checked_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), "received")
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs)


def test_a_table_without_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
