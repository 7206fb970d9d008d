"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cumulus.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, rank int, digest string"


def _plain(rows):
    """Faults, cost, edits and repaired lines of one conversation: the best edits for each role that spoke last."""
    seen, faults, best = set(), [], {"": (0, "", [])}

    def inserted(best):
        for _ in range(3):
            for last, (cost, edits, lines) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                option = (cost + 5, edits + "I", [*lines, role + ":"])
                best[role[0]] = min(best.get(role[0], option), option, key=lambda o: o[:2])
        return best

    for role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
        faults.append(fault)
        after = defaultdict(list)
        for last, (cost, edits, lines) in inserted(best).items():
            after[last].append((cost + 2, edits + "D", lines))
            if fault in ("", "truncated"):
                cost += 5 if fault else 0
                if last + role[:1] in ("s", "u", "su", "ua", "au"):
                    after[role[0]].append((cost, edits + "K", [*lines, f"{role}:{text}"]))
                new = "assistant" if last == "u" else "user"
                after[new[0]].append((cost + 1, edits + "R", [*lines, f"{new}:{text}"]))
        best = {last: min(options, key=lambda o: o[:2]) for last, options in after.items()}
    cost, edits, lines = min((o for last, o in inserted(best).items() if last in ("", "a")), key=lambda o: o[:2])
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return ([faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    random.seed(11)
    texts = ["Yes.", "No!", "So what?", "and then", "Done. \n", "", " \t", "...", "Ünïcode. 🙂", "last one.\x0b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    found = {i: [(t, random.choice(roles), random.choice(texts)) for t in sorted(random.choices(range(12), k=random.randint(1, 9)))]
             for i in range(300)}
    found[300] = [(t, "user", f"Hello {t}.") for t in range(2000)]
    found[301] = [(t, ("user", "assistant")[t % 2], "x" * t) for t in range(500)]
    return found


def test_repairs_equal_a_plain_search(spark, conversations):
    rows = [(i, *turn, 1, "x") for i, found in conversations.items() for turn in found]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    plans = turns.repair_plans(table).checkpoint()
    hashes = {r.conv_id: r.sha256 for r in turns.transcript_hashes(turns.repaired(table, plans)).collect()}
    got = {r.conv_id: r for r in plans.collect()}
    assert got.keys() == conversations.keys()
    for i, found in conversations.items():
        # Turns of one number are taken by the digest of their content.
        found = sorted(found, key=lambda t: (t[0], hashlib.md5(f"{len(t[1])}:{t[1]}:{t[2]}".encode()).hexdigest()))
        faults, illegal, cost, edits, sha256 = _plain([turn[1:] for turn in found])
        r = got[i]
        assert ([r.blank, r.duplicate, r.truncated], r.illegal, r.cost, r.audit) == (faults, illegal, cost, edits), found
        assert hashes.get(i, hashlib.sha256().hexdigest()) == sha256
        numbers = {turn[0] for turn in found}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_missing_values(spark):
    rows = [(1, None, "user", "A?", 0, ""), (1, None, "user", None, 0, ""), (1, 4, None, "B.", 0, ""), (1, 7, None, None, 0, ""),
            (None, None, None, None, 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in turns.repair_plans(table).collect()}
    assert got[None] == (0, 1, 0, 0, 0, 2, "D")
    assert got[1][0] == 2 and got[1][1] == 2 and got[1][5] == 5  # user's question kept, B. given to the assistant
    assert turns.repair_plans(table.limit(0)).collect() == []
    assert turns.repaired(table.limit(0), turns.repair_plans(table.limit(0))).collect() == []


def test_a_long_run_takes_few_steps():
    cost, edits = turns.cheapest_edits([("u", 10_000_000)])
    assert len(edits) == 10_000_000 and cost == 5_000_000 and edits[:4] == "KRKR"
