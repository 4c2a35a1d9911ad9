"""Conversation repair and the prefix trie on made-up turns, against plain versions that go through every case."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from tidyfeed.llm.conversation_repair import Grammar, conversation_digests, mark_turns, plan_repairs, repaired_turns
from tidyfeed.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, position int, letter string, key string"
SOUND = re.compile("(s?(ua)+)?")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cheapest(letters):
    """The best of all edits of a few turns, with up to two turns inserted at each place."""
    found = []
    for edits in itertools.product("KRD", repeat=len(letters)):
        for inserts in itertools.product(range(3), repeat=len(letters) + 1):
            roles, audit, cost = "", "", 0
            for edit, letter, n in zip((*edits, ""), (*letters, ""), inserts):
                for _ in range(n):
                    roles, audit, cost = roles + ("a" if roles[-1:] == "u" else "u"), audit + "I", cost + 5
                if edit == "D":
                    cost += 2
                elif edit:
                    cost += 100 * (letter == "d") + 5 * letter.isupper() + (edit == "R")
                    roles += letter.lower() if edit == "K" else "a" if roles[-1:] == "u" else "u"
                audit += edit
            if SOUND.fullmatch(roles):
                found.append((cost, audit))
    return min(found)


def test_every_short_conversation():
    sequences = ["".join(s) for n in range(4) for s in itertools.product("dsuaxUA", repeat=n)]
    grammar = Grammar(sequences)
    assert len(grammar.parts) > 12
    assert [grammar.solve(s) for s in grammar.sequences] == [cheapest(s) for s in sequences]


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: short, long, empty and repeated ones, nulls, and turns at the same place."""
    rnd = random.Random(4)
    out = []
    for c in range(300):
        for turn in range(rnd.choice([1, 2, 3, 4, 5, 60])):
            for _ in range(rnd.choice([1, 1, 1, 1, 2])):
                out.append((c, rnd.choice([turn] * 9 + [None]), rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                            rnd.choice(["Yes.", "No?", "Go on!\n", "and then", " \t", "", None, f"Number {c % 3}."]), 7, "x", "k"))
    rnd.shuffle(out)
    return [*out, out[0], (None, 1, "user", "Lost.", 1, "x", "k"), (None,) * 7]


def in_order(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in found.items()}


def test_repair(spark, rows):
    marked = mark_turns(spark.createDataFrame(rows, SCHEMA))
    plan = plan_repairs(marked)
    repaired = repaired_turns(marked, plan)
    told = {r.conv_id: r for r in plan.collect()}
    turns = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        turns[r.conv_id].append(r)
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    conversations = in_order(rows)
    assert told.keys() == conversations.keys()
    assert digests.keys() == turns.keys()
    for c, want in conversations.items():
        letters, seen = "", set()
        faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        for _, _, role, text in want:
            bare = text.strip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            letter = role[0] if role[:1] in ("s", "u", "a") else "x"
            letters += letter.upper() if fault == "truncated" else "d" if fault else letter
            faults |= {fault: faults[fault] + 1} if fault else {}
        numbers = {turn for known, turn, _, _ in want if known}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(want, want[1:])]
        assert {k: told[c][k] for k in faults} == faults
        assert told[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert told[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        if len(letters) < 5:
            assert (told[c].cost, told[c].audit) == cheapest(letters)
        # The repaired turns are sound, and they are what the edits make of the old ones.
        assert SOUND.fullmatch("".join(r.role[0] for r in turns[c]))
        assert "".join(r.edit for r in turns[c]) == told[c].audit.replace("D", "")
        kept = [t for t, edit in zip(want, told[c].audit.replace("I", ""), strict=True) if edit != "D"]
        assert [t[3] for t in kept] == [r.text for r in turns[c] if r.edit != "I"]
        assert all(r.role == t[2] for t, r in zip(kept, [r for r in turns[c] if r.edit != "I"]) if r.edit == "K")
        if turns[c]:
            assert digests[c] == sha("\n".join(f"{r.role}:{r.text}" for r in turns[c]))


def test_repair_of_nothing(spark, rows):
    marked = mark_turns(spark.createDataFrame(rows[:0], SCHEMA))
    plan = plan_repairs(marked)
    assert plan.count() == conversation_digests(repaired_turns(marked, plan)).count() == 0


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_trie(spark, partitions):
    rnd = random.Random(9)
    turns = [("user", "Hi."), ("user", "Hello."), ("assistant", "Čau"), ("assistant", ""), (None, None), ("", "")]
    conversations = {c: rnd.choices(turns, [9, 3, 2, 1, 1, 1], k=rnd.choice([0, 1, 2, 3, 4, 5])) for c in range(-20, 900)}
    conversations |= {c: [turns[0]] * 90 for c in range(900, 1200)} | {c: [turns[0]] * 50 + [turns[c % 4]] * 40 for c in range(1200, 1260)}
    rows = [(c, n, role, text, n) for c, path in conversations.items() for n, (role, text) in enumerate(path)]
    rows += [(c, None, None, None, 0) for c, path in conversations.items() if not path or c % 7 == 0] + [(None, 1, "user", "Lost.", 0)]
    members, children = defaultdict(list), defaultdict(set)
    for c, path in conversations.items():
        path = tuple((role or "", text or "") for role, text in path)
        for depth in range(len(path) + 1):
            members[path[:depth]].append((c, len(path) == depth))
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    want = [(min(m)[0], len(p), min(members[p[:-1]])[0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
             sha(",".join(str(c) for c, ends in sorted(m) if ends))) for p, m in members.items()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        frame = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, size int")
        assert sorted(map(tuple, prefix_trie(frame).collect())) == sorted(want)
        assert prefix_trie(frame.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
