"""Conversation repair against a search through all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from hirescope.llm import conversation_repair as repair

VALID = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(WHITE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute(rows):
    """The cheapest edits and the repaired rows, by trying everything with up to two insertions."""
    found = faults(rows)
    best = None
    options = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in found]
    places = [()] + [(i,) for i in range(len(rows) + 1)] + list(itertools.combinations_with_replacement(range(len(rows) + 1), 2))
    for edits in itertools.product(*options):
        cost = sum({"D": 2, "K": 0}.get(e, 1) + 5 * (f == "truncated" and e != "D") for e, f in zip(edits, found))
        for inserts in places:
            if best and cost + 5 * len(inserts) > best[0]:
                continue
            for roles in itertools.product("ua", repeat=len(inserts)):
                audit, out, new = "", [], list(zip(inserts, roles))
                for i in range(len(rows) + 1):
                    for at, role in new:
                        if at == i:
                            audit += "I"
                            out.append(({"u": "user", "a": "assistant"}[role], ""))
                    if i < len(rows):
                        audit += edits[i][0]
                        if edits[i] != "D":
                            role = {"K": rows[i][1], "Ru": "user", "Ra": "assistant"}[edits[i]]
                            out.append((role, rows[i][2]))
                if all(r for r, _ in out) and VALID.fullmatch("".join(r[0] for r, _ in out)):
                    option = (cost + 5 * len(inserts), audit, out)
                    best = option if best is None or option[:2] < best[:2] else best
    return best


def conversations():
    rng = random.Random(4)
    out = {}
    for conv in range(250):
        turns = sorted(rng.choice([None, 0, 1, 2, 3, 5, 9]) or 0 for _ in range(rng.randint(0, 5)))
        rows = [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), rng.choice(["A.", "B?", "cut", " ", "long\ntext! ", "C."])) for t in turns]
        out[conv] = sorted(rows)
    return out


def test_repairs_equal_a_search_through_all_edits(spark):
    made = conversations()
    rows = spark.createDataFrame([(c, *r, 1) for c, rows in made.items() for r in rows], "conv_id long, turn long, role string, text string, edit int")
    found = {r.conv_id: r for r in repair.summaries(repair.repair(rows.repartition(7))).collect()}
    assert set(found) == {c for c, rows in made.items() if rows}
    for conv, r in found.items():
        rows = made[conv]
        cost, audit, out = brute(rows)
        assert (r.cost, r.audit) == (cost, audit), rows
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        kinds = faults(rows)
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        turns = {t for t, _, _ in rows}
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)
        roles = [role[0] for _, role, _ in rows]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 0, "assistant", "Yes."), (1, 0, "assistant", "Yes."), (None, 3, "user", "Alone.")]
    found = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    edits = [(r.conv_id, r.edit, r.new_role, r.fault) for r in found.collect()]
    assert [e[1:] for e in edits if e[0] == 1] == [("D", None, "blank"), ("K", "user", None), ("K", "assistant", None), ("D", None, "duplicate")]
    assert [e[1:] for e in edits if e[0] is None] == [("D", None, None)]
    assert repair.summaries(repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_inserting_when_it_is_cheapest(monkeypatch):
    monkeypatch.setattr(repair, "INSERT", 1)
    repair.moves.cache_clear()
    rows = [(0, i, "user", text, False) for i, text in enumerate(["A.", "B.", "C."])]
    found = [(e[1], e[4]) for e in repair.repaired_rows(rows)]
    repair.moves.cache_clear()
    assert found == [("K", "user"), ("I", "assistant"), ("K", "user"), ("R", "assistant")]


def test_memory_stays_bounded():
    """Edits leave memory while a long conversation is still being read."""
    search, held = repair.Repair(), 0
    roles = itertools.cycle(["user", "assistant", "assistant", "user", "system"])
    for i, role in zip(range(20_000), roles):
        held += 1 - len(list(search.add((i, role, "A.", None), role[0], None)))
        assert held < 50
