import hashlib
import random
import re
from functools import cache

from recruitflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, text_length int, edit string"


def frame(spark, rows):
    """Besides the messages, columns named like those that the repair adds."""
    return spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)


def plain_repair(rows):
    """Counts, cost, edits and text by trying every edit, for rows (turn, role, text) of one conversation."""
    digest = lambda role, text: hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    lines = sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, digest(*r[1:])))
    faults, seen = [], set()
    for _, role, text in lines:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(at, roles, inserts):
        """The cheapest of all edits from a message on, after the kept roles so far (only the last one matters)."""
        found = []
        if at == len(lines) and roles in ("", "a"):
            found.append((0, "", ()))
        go_on = "a" if roles == "u" else "u"
        add = lambda cost, edit, role, text, rest: (cost + rest[0], edit + rest[1], ((role, text), *rest[2]) if role else rest[2])
        if inserts < 4:
            found.append(add(5, "I", {"u": "user", "a": "assistant"}[go_on], "", best(at, go_on, inserts + 1)))
        if at < len(lines):
            _, role, text = lines[at]
            found.append(add(2, "D", None, None, best(at + 1, roles, 0)))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                found.append(add(1 + extra, "R", {"u": "user", "a": "assistant"}[go_on], text, best(at + 1, go_on, 0)))
                if role[:1] == go_on or (roles == "" and role[:1] == "s"):
                    found.append(add(extra, "K", role, text, best(at + 1, role[0], 0)))
        return min(found, default=(10**6, "", ()), key=lambda f: f[:2])

    cost, audit, kept = best(0, "", 0)
    turns = {t for t, _, _ in lines if t is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(lines, lines[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(3)
    # Messages made up for the test.
    texts = ["Hello.", "How so?", "cut off", "", " \n", "Fine! \t", None, "é😀.", "no end…"]
    rows = []
    for conv in range(250):
        for _ in range(rng.randint(1, 9)):
            row = (conv or None, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    expected = {conv or None: plain_repair([r[1:] for r in rows if r[0] == (conv or None)]) for conv in range(250)}
    messages = frame(spark, rows).repartition(5)
    repaired = conversations.repair(messages).checkpoint()
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repaired.collect()}
    assert found == {conv: want[:-1] for conv, want in expected.items()}
    digests = conversations.text_digests(conversations.repaired_messages(messages, repaired))
    assert {r.conv_id: r.sha256 for r in digests.collect()} == {c: hashlib.sha256(want[-1].encode()).hexdigest() for c, want in expected.items() if want[-1]}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    long = [(1, i, "assistant" if i % 2 else "user", "Same again." if i == 25_001 else f"Line {i}.") for i in range(30_000)]
    repaired = conversations.repair(frame(spark, long + [(1, 25_003, "assistant", "Same again.")])).first()
    assert (repaired.duplicate, repaired.cost, len(repaired.audit), repaired.illegal) == (1, 2, 30_001, 1)


def test_no_messages(spark):
    repaired = conversations.repair(frame(spark, []))
    assert repaired.count() == 0
    assert conversations.text_digests(conversations.repaired_messages(frame(spark, []), repaired)).count() == 0
