"""Repaired conversations against the cheapest of all edit sequences, found turn by turn."""

import hashlib
import random
import re

from tessera.llm import conversations


def cheapest(turns):
    """(cost, audit, lines) of (role, text, fault) turns: the least over all edits, by what the repair ends with."""
    best = {"": (0, "", ())}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(found):
        for _ in range(2):
            for end, (cost, audit, lines) in list(found.items()):
                for new in follows[end].replace("s", ""):
                    option = (cost + 5, audit + "I", (*lines, names[new] + ":"))
                    found[new] = min(found.get(new, option), option)
        return found

    best = inserted(best)
    for role, text, fault in turns:
        after = {}

        def reach(end, option):
            after[end] = min(after.get(end, option), option)

        for end, (cost, audit, lines) in best.items():
            reach(end, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            for new in follows[end]:
                if role[:1] == new:
                    reach(new, (cost + more, audit + "K", (*lines, f"{role}:{text}")))
                elif new != "s":
                    reach(new, (cost + more + 1, audit + "R", (*lines, f"{names[new]}:{text}")))
        best = inserted(after)
    return min(best[end] for end in ("", "a") if end in best)


def audit_of(rows):
    """What is reported of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, lines = cheapest(turns)
    faults = [f for _, _, f in turns]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(seed, count, longest):
    """Turns made up for the test, most of them in order, with faults of every kind."""
    rng = random.Random(seed)
    talks = {}
    for c in range(count):
        size, rows = rng.randint(1, longest), []
        for t in range(size):
            role = ["user", "assistant"][t % 2] if rng.random() < 0.8 else rng.choice(["user", "assistant", "system", "tool", "", None, "User"])
            role = "system" if t == 0 and rng.random() < 0.3 else role
            text = rng.choice(["Yes.", "No!", "So?\n", "why", " ", "", None, f"Turn {t}.", f"Turn {t}."])
            rows += [(None if rng.random() < 0.05 else t + rng.choice([0, 0, 0, 1, 7]), role, text)] * rng.choice([1, 1, 1, 1, 2])
        talks[c] = rows
    return talks


def test_reports_equal_the_cheapest_edits(spark):
    talks = invented(3, 150, 9) | {None: [(0, "user", "Hi."), (1, "assistant", "Hi.")], 500: invented(4, 1, 1200)[0],
                                  501: [(i, "user", "same.") for i in range(40)], 502: [(None, "assistant", "Well.")]}
    rows = [(c, *row, 1, "x") for c, talk in talks.items() for row in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int, key string").repartition(5)
    expected = spark.createDataFrame([(900,), (0,)], "conv_id long")
    want = {c: audit_of(talk) for c, talk in talks.items()}
    want[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    got = [tuple(r) for r in conversations.repair_report(frame, expected).collect()]
    assert len(got) == len(want)
    assert {r[0]: r[1:] for r in got} == want
    assert conversations.repair_report(frame.where("false")).count() == 0


def test_blocks_give_what_one_alignment_gives():
    rng = random.Random(9)
    for _ in range(300):
        turns = "".join(rng.choice("uuuaaasx") + rng.choice("----tbd") for _ in range(rng.randint(1, 14)))
        _, cost, audit = min(conversations.block_options(turns, True), key=lambda o: o[2:])[1:]
        for size in (2, 6, 10):
            pieces = [conversations.block_options(turns[i:i + size], False) for i in range(0, len(turns), size)]
            assert conversations.join_blocks(pieces) == (cost, audit), turns


def test_repaired_turns_alternate(spark):
    talks = invented(5, 40, 12)
    frame = spark.createDataFrame([(str(c), *row) for c, talk in talks.items() for row in talk], "conv_id string, turn int, role string, text string")
    order = {}
    for row in conversations.repair(frame).turns.orderBy("conv_id", "position").collect():
        order[row["conv_id"]] = order.get(row["conv_id"], "") + row["role"][0]
    assert order and all(re.fullmatch("s?(ua)+", roles) for roles in order.values())
