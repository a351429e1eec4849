"""Conversation repair against a plain table of the least (cost, letters) for every place of the lattice."""

import random
import re
from hashlib import sha256

from logpulse.llm import repair


def least(turns):
    """Cheapest edits by going through the turns once, with every possible role after each."""

    def better(table, role, found):
        if role not in table or found < table[role]:
            table[role] = found
            return True
        return False

    def inserted(table):
        again = True
        while again:
            again = False
            for role, (cost, letters) in list(table.items()):
                again |= better(table, "a" if role == "u" else "u", (cost + 5, letters + "I"))
        return table

    now = inserted({"": (0, "")})
    for initial, fault in turns:
        then = {}
        for role, (cost, letters) in now.items():
            better(then, role, (cost + 2, letters + "D"))
            if fault not in ("blank", "duplicate"):
                late = 5 if fault else 0
                new = "a" if role == "u" else "u"
                better(then, new, (cost + 1 + late, letters + "R"))
                if initial == new or (initial == "s" and role == ""):
                    better(then, initial, (cost + late, letters + "K"))
        now = inserted(then)
    return min(now[r] for r in ("", "a") if r in now)


def test_cheapest_edits_equal_the_table():
    rng = random.Random(1)
    assert repair.cheapest_edits([]) == (0, "")
    for _ in range(4000):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "", " ", "x"]), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(9))]
        assert repair.cheapest_edits(turns) == least(turns), turns
    long = [(rng.choice("ua"), rng.choice([None, None, "truncated"])) for _ in range(700)]
    assert repair.cheapest_edits(long) == least(long)


# The turns below are made up for the test.
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."),
    (2, 0, "user", "One."),
    (2, 3, "user", "Two. "),
    (2, 4, "assistant", "broken of"),
    (3, None, None, None),
    (3, None, "assistant", "\x1c"),
    (4, 5, "user", "\t \r\n"),
    (None, 1, "tool", "Result."),
    (None, 2, "assistant", "Done.\n"),
]


def test_faults_and_repaired_turns(spark):
    table = spark.createDataFrame([(*r, "kept", 1) for r in ROWS], "conv_id long, turn long, role string, text string, audit string, cost int").repartition(3)
    found = {r.conv_id: r for r in repair.repair_conversations(table).collect()}

    def row(key):
        r = found[key]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]

    assert row(1) == (0, 0, 0, 0, 0, 0, "KKK", [(r, t) for _, _, r, t in ROWS[:3]])
    assert row(2) == (2, 0, 1, 1, 2, 5, "KDRD", [("user", "One."), ("assistant", "Two. ")])
    assert row(3) == (0, 1, 0, 1, 1, 4, "DD", [])
    assert row(4) == (0, 1, 0, 0, 0, 2, "D", [])
    assert row(None) == (0, 0, 0, 0, 1, 1, "RK", [("user", "Result."), ("assistant", "Done.\n")])
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repair_digests(table).collect()}
    assert digests[2] == sha256(b"user:One.\nassistant:Two. ").hexdigest()
    assert digests[4] == sha256(b"").hexdigest()


def test_repaired_roles_always_alternate(spark):
    rng = random.Random(2)
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", None]), rng.choice(["A.", "B!", "c", "", "long " * 5000 + "."])) for c in range(80) for _ in range(rng.randrange(1, 9))]
    for r in repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.repaired))


def test_empty_table(spark):
    assert repair.repair_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
