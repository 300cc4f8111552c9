"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from macropanel.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position int"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and turns of the repair of one conversation, by trying every edit everywhere."""
    faults, seen = [], set()
    for role, text in turns:
        written = text.strip(" \t\n\x0b\f\r")
        faults.append("gone" if not written or (role, text) in seen else "cut" if written[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, last, inserted):
        options = []
        if at == len(turns):
            if last in ("", "a"):
                options.append((0, "", ()))
        else:
            role, text = turns[at]
            cost, edits, rest = best(at + 1, last, 0)
            options.append((cost + 3, "D" + edits, rest))
            if faults[at] != "gone":
                for letter, name, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if name[:1] and name[0] in MAY_FOLLOW[last]:
                        cost, edits, rest = best(at + 1, name[0], 0)
                        options.append((cost + price + (faults[at] == "cut"), letter + edits, ((name, text), *rest)))
        for name in ("user", "assistant"):
            if inserted < 2 and name[0] in MAY_FOLLOW[last]:
                cost, edits, rest = best(at, name[0], inserted + 1)
                options.append((cost + 2, "I" + edits, ((name, ""), *rest)))
        return min(options, key=lambda o: o[:2]) if options else (10**6, "", ())

    return best(0, "", 0)


def order(row):
    return row[1] is not None, row[1] or 0, *[(" " if value is None else value).encode() for value in row[2:]]


@pytest.fixture(scope="module")
def conversations():
    random.seed(11)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No?", "so", " ", "", None, "É!"]
    rows = [(7, n, "user" if n % 2 else "assistant", f"Line {n}.") for n in range(12_000)]
    for conv_id in [*range(100, 400), None]:
        for n in range(random.randrange(1, 9)):
            turn = random.choice([None, n, n, n, 2 * n])
            rows.append((conv_id, turn, random.choice(roles), random.choice(texts)))
    random.shuffle(rows)
    return rows


def test_repairs_are_cheapest(spark, conversations):
    table = spark.createDataFrame([(*row, 0) for row in conversations], SCHEMA).repartition(5)
    reports = {r.conv_id: r for r in repair_report(table).collect()}
    repaired = {}
    for r in repaired_turns(table).orderBy("turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    by_id = {}
    for row in sorted(conversations, key=order):
        by_id.setdefault(row[0], []).append(row)
    assert reports.keys() == by_id.keys()
    for conv_id, rows in by_id.items():
        report = reports[conv_id]
        if conv_id == 7:
            # Too long for the search: only the assistant's turn at the start and the missing one at the end are wrong.
            assert (report.cost, report.audit) == (4, "I" + "K" * 12_000 + "I")
            continue
        cost, audit, turns = cheapest([(" " if role is None else role, " " if text is None else text) for *_, role, text in rows])
        assert (report.cost, report.audit) == (cost, audit)
        assert repaired.get(conv_id, []) == list(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        numbers = {turn for _, turn, _, _ in rows if turn is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == repaired_turns(empty).count() == 0
