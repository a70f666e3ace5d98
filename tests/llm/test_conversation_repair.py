"""Conversation repair against a direct search over all repairs.  The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from saleslake.llm import conversation_repair as repair
from saleslake.llm import queries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        words = re.sub(r"[ \t\n\x0b\f\r]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    return faults


def direct(rows):
    """(cost, audit, repaired turns) by trying the edits of one turn after the other, from every role sequence so far."""
    add = lambda roles: "a" if roles[-1:] == "u" else "u"
    ways = {"": (0, "", ())}  # the last initials of the repaired turns decide what may follow: keep the best way for each

    def keep_best(found):
        best = {}
        for roles, way in found:
            end = "" if roles == "" else roles[-1]
            if end not in best or way[:2] < best[end][:2]:
                best[end] = way
        return best

    def with_inserts(ways):
        found = list(ways.items())
        for roles, (cost, audit, out) in ways.items():
            for _ in range(2):
                role = add(roles)
                roles, cost, audit, out = role, cost + 3, audit + "I", (*out, ({"u": "user", "a": "assistant"}[role], ""))
                found.append((roles, (cost, audit, out)))
        return found

    for (role, text), fault in zip(rows, faults_of(rows)):
        found = []
        for end, (cost, audit, out) in with_inserts(ways):
            found.append((end, (cost + 4, audit + "D", out)))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                new = add(end)
                found.append((new, (cost + 3 + more, audit + "R", (*out, ({"u": "user", "a": "assistant"}[new], text)))))
                if role[:1] and role[0] in ("su" if end == "" else new):
                    found.append((role[0], (cost + more, audit + "K", (*out, (role, text)))))
        ways = keep_best(found)
    return min(way for end, way in with_inserts(ways) if end in ("", "a"))


def rows_of(conversations):
    return [(i, turn, role, text, "x") for i, rows in conversations.items() for turn, (role, text) in enumerate(rows)]


def test_repairs_match_direct_search(spark):
    rng = random.Random(6)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["One.", "Two?", "cut", " \n", "Three! ", "more, cut", "Four."]
    conversations = {i: [(rng.choice(roles[:3] if i % 2 else roles), rng.choice(texts) if i % 3 else f"{rng.random()}.") for _ in range(rng.randrange(1, 12))] for i in range(400)}
    conversations[999] = [(roles[1 + (i + i // 50) % 2], f"Number {i}.") for i in range(700)]
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
    reports = repair.diagnose(turns).cache()
    found = {r.conv_id: r for r in reports.collect()}
    repaired = {}
    for r in sorted(repair.apply_edits(turns, reports).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == set(conversations)
    for i, rows in conversations.items():
        cost, audit, out = direct(rows)
        r, faults = found[i], faults_of(rows)
        assert (r.cost, r.audit, repaired.get(i, [])) == (cost, audit, list(out)), rows
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out))
        pairs = ["".join(x[0][:1] for x in pair) for pair in itertools.pairwise(rows)]
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"))
        assert r.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First?", None), (1, 4, "assistant", "Yes.", None), (1, 9, "user", None, None), (1, 9, None, "Hm.", None),
        (2, 3, "user", "Hi.", None), (2, 3, "user", "Hi.", None), (None, 1, "system", "Be brief.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in queries.conversation_audits(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (4, 1, 0, 0, 2, 8, "KKDD", digest("user:First?\nassistant:Yes.")),
        2: (0, 0, 1, 0, 1, 7, "KDI", digest("user:Hi.\nassistant:")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 4, "D", digest("")),
    }
    assert queries.conversation_audits(turns.limit(0), ids.limit(0)).count() == 0


def test_very_long_conversations_need_little_time_and_depth():
    turns = bytes(random.Random(7).choices(range(16), k=20_000))
    cost, audit = repair.cheapest_edits(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 0


def test_counting_and_moving_shuffle_once_each(spark):
    turns = spark.createDataFrame(rows_of({1: [("user", "Hi.")]}), SCHEMA)
    plan = repair.diagnose(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
