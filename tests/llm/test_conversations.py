"""Conversation repair against direct searches, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from barflow.llm.conversations import Search, repair_conversations, repair_summary

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
WORD = re.compile(r"[^\x20\x09-\x0D]")


def _all_edits(turns):
    """The cheapest edits by trying all of them, with two insertions at most between turns."""
    inserted = ["".join(new) for size in range(3) for new in itertools.product("ua", repeat=size)]
    choices = [[("D", "", 2)] + ([] if unwanted else [("K", role, 5 * cut), ("R", "u", 1 + 5 * cut), ("R", "a", 1 + 5 * cut)])
               for role, unwanted, cut in turns]
    found = []
    for new in itertools.product(inserted, repeat=len(turns) + 1):
        for chosen in itertools.product(*choices):
            roles = new[0] + "".join(role + more for (_, role, _), more in zip(chosen, new[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(new[0]) + "".join(edit + "I" * len(more) for (edit, _, _), more in zip(chosen, new[1:]))
                found.append((sum(c for _, _, c in chosen) + 5 * sum(map(len, new)), audit))
    return min(found)


def _whole_strings(turns):
    """The cheapest edits by a search that keeps every survivor's edits as one string."""

    def with_inserted(best):
        for last in ("", "s", "a", "u", "a"):
            if last in best:
                new = best[last][0] + 5, best[last][1] + "I"
                best[FOLLOWS[last]] = min(new, best.get(FOLLOWS[last], new))
        return best

    best = with_inserted({"": (0, "")})
    for role, unwanted, cut in turns:
        found = []
        for last, (cost, audit) in best.items():
            found.append((last, cost + 2, audit + "D"))
            if not unwanted:
                found.append((FOLLOWS[last], cost + 1 + 5 * cut, audit + "R"))
                if role == FOLLOWS[last] or role == "s" and not last:
                    found.append((role, cost + 5 * cut, audit + "K"))
        best = with_inserted({last: min(own[1:] for own in found if own[0] == last) for last, _, _ in found})
    return min(best[last] for last in ("", "a") if last in best)


def _search(turns):
    search = Search()
    edits = b"".join([search.add(*turn) for turn in turns]) + search.finish()
    return "".join("DIKR"[edit // 4] for edit in edits)


def test_search_equals_trying_all_edits():
    rng = random.Random(1)
    for _ in range(60):
        turns = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(4))]
        best = _all_edits(turns)
        assert _whole_strings(turns) == best and _search(turns) == best[1], turns


def test_search_equals_whole_strings_on_long_conversations():
    rng = random.Random(2)
    for roles in ["suax", "uuua", "ua", "uuuuuus", "sssu", "a"] * 200:
        share = rng.random()
        turns = [(rng.choice(roles), rng.random() < share / 2, rng.random() < share) for _ in range(rng.randrange(40))]
        assert _search(turns) == _whole_strings(turns)[1], turns


def test_only_open_edits_are_held():
    rng, search, given, most = random.Random(3), Search(), 0, 0
    for number in range(20_000):
        given += len(search.add(rng.choice("ua"), rng.random() < 0.1, False))
        most = max(most, number - given)
    assert most < 200


def _expected(turns):
    """The summary of one conversation, computed directly."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        words = WORD.findall(text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = _whole_strings([(r[:1], f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(turns, faults)])
    lines, rest, last = [], iter(turns), ""
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, None, "")
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[FOLLOWS[last]]
            lines.append(f"{role}:{text}")
            last = role[0]
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \n", None, "Été?", "One. Two"]
    out = {conv: [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", None, "tool", ""]),
                   rng.choice(texts)) for _ in range(rng.randrange(1, 12))] for conv in range(80)}
    out[None] = [(1, "user", "No id."), (2, "assistant", "None.")]
    out[1000] = [(n // 2, ("user", "assistant")[n % 2], f"Turn {n}." + "x" * (n % 7 == 0)) for n in range(5000)]
    return out


def test_summary_equals_a_direct_computation(spark, conversations):
    rows = [(conv, *turn, "x") for conv, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    wanted = spark.createDataFrame([(conv,) for conv in [*conversations, 2000]] * 2, "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair_summary(turns, wanted).collect()}
    assert found == {conv: _expected(turns) for conv, turns in [*conversations.items(), (2000, [])]}
    assert repair_conversations(turns.where("false")).count() == 0
    assert repair_summary(turns.where("false"), wanted.where("false")).count() == 0
    repaired = repair_conversations(turns).where("conv_id = 1000").orderBy("step").collect()
    assert [row["step"] for row in repaired] == list(range(1, len(repaired) + 1))
