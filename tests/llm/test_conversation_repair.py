"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from tablekit.llm.conversation_repair import repair_reports, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(rows):
    """(cost, audit, repaired lines) of every way with at most two insertions between turns."""
    ways = [(0, "", [])]

    def inserted(ways):
        out = []
        for cost, audit, lines in ways:
            for k in range(3):
                for roles in product(("user", "assistant"), repeat=k):
                    out.append((cost + 2 * k, audit + "I" * k, lines + [f"{r}:" for r in roles]))
        return [w for w in out if SOUND.fullmatch("".join(x[0] for x in w[2])) or SOUND.fullmatch("".join(x[0] for x in w[2]) + "a")
                or [x[0] for x in w[2]] == ["s"]]

    seen = set()
    for _, role, text in rows:
        words = text.strip()
        unusable = not words or (role, text) in seen
        extra = not unusable and words[-1] not in ".!?"
        seen.add((role, text))
        ways = [w for cost, audit, lines in inserted(ways) for w in [(cost + 3, audit + "D", lines)] + ([] if unusable else [
            (cost + extra, audit + "K", lines + [f"{role}:{text}"]),
            *((cost + 2 + extra, audit + "R", lines + [f"{r}:{text}"]) for r in ("user", "assistant"))])]
        best = {}
        for w in ways:
            key = tuple(x[:1] for x in w[2])
            best[key] = min(best.get(key, w), w)
        ways = list(best.values())
    return [w for w in inserted(ways) if SOUND.fullmatch("".join(x[:1] for x in w[2]))]


def made_up_conversations():
    rng = random.Random(2)
    for conv in range(150):
        n = rng.randint(1, 5)
        yield conv, sorted((rng.randrange(8), rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
                            rng.choice(["Yes.", "No!", "And then", " ", "Go on."])) for _ in range(n))


def test_cheapest_repair(spark):
    conversations = dict(made_up_conversations())
    rows = [(c, turn, role, text, "x") for c, turns in conversations.items() for turn, role, text in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string").repartition(7)
    turns = {}
    for r in sorted(repaired_turns(df).collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = repair_reports(df).collect()
    assert len(got) == len(conversations)
    for r in got:
        own = conversations[r.conv_id]
        cost, audit, lines = min(all_repairs(own))
        assert (r.cost, r.audit) == (cost, audit), own
        assert turns.get(r.conv_id, []) == lines and r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = {t for t, _, _ in own}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        initials = "".join(role[0] for _, role, _ in own)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.blank == sum(text == " " for _, _, text in own)


def test_long_conversation_and_odd_rows(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001)]
    odd = [(2, None, None, None), (2, None, "user", "Hi."), (2, None, "user", "Hi."), (None, 5, "assistant", "")]
    df = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_reports(df).collect()}
    assert (got[1].cost, got[1].audit) == (2, "K" * 3001 + "I")
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].cost, got[2].audit) == (0, 1, 1, 8, "DKDI")
    assert (got[None].cost, got[None].audit, got[None].repaired_sha256) == (3, "D", hashlib.sha256(b"").hexdigest())
    assert repair_reports(df.limit(0)).count() == 0
