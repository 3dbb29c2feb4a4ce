"""Edits against a search over all of them, and repaired turns against a direct computation."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

from tallyrank.llm.conversations import cheapest_edits, conversation_audits, conversation_digests, repaired_turns


def edits_directly(turns):
    """The least (cost, letters) over all edits, by trying each from every turn and pattern."""

    @lru_cache(maxsize=None)
    def best(i, pattern, inserts):
        found = []
        if i == len(turns) and pattern in ("", "a"):
            found.append((0, ""))
        follow = "a" if pattern == "u" else "u"
        if inserts < 3:
            found.append((5, "I", i, follow, inserts + 1))
        if i < len(turns):
            fault, role = divmod(turns[i], 4)
            found.append((2, "D", i + 1, pattern, 0))
            if fault in (0, 3):
                extra = 5 if fault else 0
                found.append((1 + extra, "R", i + 1, follow, 0))
                if "sua?"[role] == follow or (role == 0 and pattern == ""):
                    found.append((extra, "K", i + 1, "sua"[role], 0))
        ways = [f if len(f) == 2 else (f[0] + best(*f[2:])[0], f[1] + best(*f[2:])[1]) for f in found]
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)[1]


def test_same_edits_as_a_full_search():
    assert cheapest_edits(b"") == ""
    kinds = [0, 1, 2, 3, 5, 9, 12, 13, 14, 15]
    for length in (1, 2, 3):
        for turns in itertools.product(kinds, repeat=length):
            assert cheapest_edits(bytes(turns)) == edits_directly(turns), turns
    rng = random.Random(1)
    for _ in range(1500):
        turns = tuple(rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 5, 13, 14]) for _ in range(rng.randint(4, 40)))
        assert cheapest_edits(bytes(turns)) == edits_directly(turns), turns


def test_a_long_conversation():
    assert cheapest_edits(bytes([1, 2]) * 200_000) == "K" * 400_000


def expected(rows):
    """Audit and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, kinds = set(), []
    for _, role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 1 if not letters else 2 if (role, text) in seen else 3 if letters[-1] not in ".!?" else 0
        seen.add((role, text))
        kinds.append(4 * fault + ("sua".find(role[:1]) if role[:1] and role[:1] in "sua" else 3))
    audit, out, last, at = edits_directly(tuple(kinds)), [], "", 0
    cost = 0
    for letter in audit:
        follow = "assistant" if last == "u" else "user"
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter] + (5 if letter in "KR" and kinds[at] // 4 == 3 else 0)
        if letter in "IR":
            out.append((follow, "" if letter == "I" else rows[at][2]))
        elif letter == "K":
            out.append(rows[at][1:])
        at += letter != "I"
        last = out[-1][0][0] if out else ""
    roles = "".join("sua?"[k % 4] for k in kinds)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
    numbers = [t for t, _, _ in rows if t is not None]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(sum(k // 4 == f for k in kinds) for f in (1, 2, 3)),
        sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None,
    )


def test_conversations_as_computed_directly(spark):
    # Made-up chat turns, with faults of every kind.
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why? ", "Well", " \n", "", None, "é…", "One.\n", "x" * 70 + "a.", "x" * 70 + "b."]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
                rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, rng.choice(texts[:9] if turn % 2 else texts[:3])))
    rows += [(99, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(12_000)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 5) for r in rows], "conv_id bigint, turn bigint, role string, text string, audit int").repartition(5)
    audits = conversation_audits(table).cache()
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(table, audits)).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in audits.collect()}
    convs = {}
    for conv, *row in rows:
        convs.setdefault(conv, []).append(row)
    assert got.keys() == convs.keys()
    long = got.pop(99)
    convs.pop(99)
    assert long[5] == 0 and long[6] == "K" * 12_000
    assert {c: expected(rs) for c, rs in convs.items()} == got


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    audits = conversation_audits(none)
    assert audits.count() == 0
    assert conversation_digests(repaired_turns(none, audits)).count() == 0
