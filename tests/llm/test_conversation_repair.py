"""Repair of conversations against a search over all edits, on turns made up for the tests."""

import hashlib
import random

from fleetstat.llm import conversation_repair
from fleetstat.llm.audit_trails import Trails

SPACE = " \t\n\v\f\r"
TURNS = "conv_id long, turn long, role string, text string, place long, audit string"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.strip(SPACE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, insert=5):
    """Cost, edits and lines of the best repair: every state keeps all its strings' minimum."""
    best = {"": (0, "", ())}
    role_after = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def with_inserts(states):
        for _ in range(3):
            for last, (cost, audit, lines) in list(states.items()):
                role = role_after[last]
                new = (cost + insert, audit + "I", (*lines, f"{role}:"))
                states[role[0]] = min(states.get(role[0], new), new)
        return states

    # All candidates are kept, since an insert may come before or after a deletion.
    pool = {("", 0, "", ())}
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        new = set()
        for last, cost, audit, lines in pool:
            grown = [(last, cost, audit, lines)]
            for _ in range(2):
                at, c, a, li = grown[-1]
                grown.append((role_after[at][0], c + insert, a + "I", (*li, role_after[at] + ":")))
            for at, c, a, li in grown:
                new.add((at, c + 2, a + "D", li))
                if fault in ("blank", "duplicate"):
                    continue
                c += 5 * (fault == "truncated")
                if role[:1] == role_after[at][0] or (at == "" and role[:1] == "s"):
                    new.add((role[:1], c, a + "K", (*li, f"{role}:{text}")))
                new.add((role_after[at][0], c + 1, a + "R", (*li, f"{role_after[at]}:{text}")))
        kept = {}
        for last, cost, audit, lines in new:
            kept[last] = min(kept.get(last, (cost, audit, lines)), (cost, audit, lines))
        pool = {(last, *rest) for last, rest in kept.items()}
    ends = with_inserts({last: tuple(rest) for last, *rest in pool})
    return min(ends[last] for last in ("", "a") if last in ends)


def expected(turns, insert=5):
    """What each conversation's row should hold, and its repaired lines."""
    want = {}
    for conv in {t[0] for t in turns}:
        rows = [(turn, role or " ", text or (" " if text is None else "")) for c, turn, role, text, *_ in turns if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        numbers = {r[0] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = faults_of(rows)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit, lines = cheapest(rows, insert)
        want[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines
    return want


def made_up_turns(seed, conversations, longest):
    """Invented turns with every kind of fault."""
    pick, turns = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(pick.randrange(1, longest)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = pick.choice(["Yes.", "No!", "Why?", "and so", " \n", "", None, f"Answer {turn}.", f"Answer {turn}. \t"])
            number = pick.choice([turn, turn, turn, turn // 2, None])
            turns += [(conv, number, role, text, None, "x")] * pick.choice([1, 1, 1, 3])
    pick.shuffle(turns)
    return turns


def test_repairs_equal_brute_force(spark):
    turns = made_up_turns(1, 150, 9)
    table = spark.createDataFrame(turns, TURNS).repartition(3)
    # Short stretches have to be joined; only cheap inserts are ever worth making.
    for longest, insert in ((4096, 5), (1, 5), (3, 1)):
        want = expected(turns, insert)
        found = conversation_repair.repairs(table, conversation_repair.Costs(insert=insert), longest).cache()
        assert {r["conv_id"]: tuple(r)[1:] for r in found.collect()} == {c: w for c, (w, _) in want.items()}
    lines, edits = {}, {}
    for r in sorted(conversation_repair.repaired_turns(table, found).collect()):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
        edits[r["edit"]] = edits.get(r["edit"], 0) + 1
    assert {c: tuple(li) for c, li in lines.items()} == {c: li for c, (_, li) in want.items() if li}
    assert set(edits) == {"K", "R", "I"}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_repair.repaired_digests(table, found).collect()}
    assert digests == {c: hashlib.sha256("\n".join(li).encode()).hexdigest() for c, (_, li) in want.items() if li}


def test_long_conversation_is_solved_in_stretches(spark):
    turns = [(1, i, "user" if i % 3 else "assistant", f"Line {i}." if i % 7 else "cut", None, None) for i in range(3000)]
    table = spark.createDataFrame(turns, TURNS)
    whole, parts = (conversation_repair.repairs(table, longest=longest).collect() for longest in (5000, 64))
    assert whole == parts and whole[0]["audit"] == cheapest([(t[1], t[2], t[3]) for t in turns])[1]


def test_no_turns_give_no_repairs(spark):
    empty = spark.createDataFrame([], TURNS)
    found = conversation_repair.repairs(empty)
    assert found.count() == 0 and conversation_repair.repaired_turns(empty, found).count() == 0


def test_trails_with_colliding_hashes(monkeypatch):
    monkeypatch.setattr("fleetstat.llm.audit_trails.MODULUS", 3)
    pick, trails, texts = random.Random(2), Trails(), {0: ""}
    level = [0]
    for _ in range(40):
        level = list({texts[p] + c: (p, c) for p in level for c in pick.sample("DKR", 2)}.values())[:6]
        new = []
        for trail, piece in level:
            new.append(trails.add(trail, piece))
            texts[new[-1]] = texts[trail] + piece
        level = new
        for a in level:
            assert trails.text(a) == texts[a]
            for b in level:
                assert trails.before(a, "", b, "") == (texts[a] < texts[b])
