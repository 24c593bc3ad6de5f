"""Repairs against every possible sequence of edits; all conversations are made up here."""

import hashlib
import itertools
import random
import re

from ironledger.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """By trying all edits: rows are (initial, fault)."""
    found = []
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(edit != "D" and fault in ("blank", "duplicate") for edit, (_, fault) in zip(edits, rows)):
            continue
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + edit for n, edit in zip(inserted, edits)) + "I" * inserted[-1]
            left = []
            for n, edit, (initial, _) in zip(inserted, [*edits, "D"], [*rows, ("", "")]):
                left += ["ua"] * n + [initial or "?"] * (edit == "K") + ["ua"] * (edit == "R")
            if any(SOUND.fullmatch("".join(choice)) for choice in itertools.product(*left)):
                cost = 3 * audit.count("I") + 4 * audit.count("D") + 3 * audit.count("R") + 3 * sum(
                    edit != "D" and fault == "truncated" for edit, (_, fault) in zip(edits, rows))
                found.append((cost, audit))
    return min(found)


def test_repairs_are_the_cheapest_of_all_edits():
    draw = random.Random(3)
    steps = repair.Steps()
    for _ in range(60):
        rows = [(draw.choice(["u", "a", "u", "a", "s", ""]), draw.choice(["", "", "", *repair.FAULTS])) for _ in range(draw.randrange(4))]
        one = repair.Repair(steps)
        for row in rows:
            one.add(*row)
        assert one.result() == cheapest(rows), rows


def test_long_conversations_are_compressed_and_read_back(monkeypatch):
    monkeypatch.setattr(repair, "_BLOCK_ROWS", 7)
    one = repair.Repair(repair.Steps())
    for k in range(100):
        one.add("ua"[k % 2] if k != 50 else "s")
    assert one.result() == (3, "K" * 50 + "R" + "K" * 49)


SCHEMA = "conv_id long, turn long, role string, text string, audit string, kind int"


def made_up(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well, I"), (2, 4, None, "?"),
        (3, None, "user", None), (3, 5, "assistant", " \n"),
        (None, 1, "assistant", "Yes!"),
        *[(4, k, ("user", "assistant")[k % 2], f"turn {k}.") for k in range(3000)],
    ]
    return spark.createDataFrame([(*row, "x", 9) for row in rows], SCHEMA).repartition(3)


def test_conversations_and_their_repaired_turns(spark):
    turns = made_up(spark)
    ids = spark.createDataFrame([(1,), (5,), (5,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (2, 0, 1, 1, 2, 11, "KDDR")
    assert tuple(found[3])[1:8] == (0, 2, 0, 0, 0, 8, "DD")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert tuple(found[5])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    left = {}
    for r in sorted(repair.repaired_turns(turns).collect(), key=lambda r: (r.conv_id or 0, r.turn)):
        assert r.turn == len(left.setdefault(r.conv_id, []))
        left[r.conv_id].append(f"{r.role}:{r.text}")
    assert left[2] == ["user:Hi.", "assistant:?"] and left[None] == ["user:", "assistant:Yes!"] and len(left[4]) == 3000
    for conv_id, row in found.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(left.get(conv_id, [])).encode()).hexdigest()


def test_a_table_without_rows(spark):
    assert repair.repair_report(made_up(spark).limit(0)).collect() == []
    assert repair.repaired_turns(made_up(spark).limit(0)).collect() == []
