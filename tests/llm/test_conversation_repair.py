"""Conversation repair against a plain search over all edits, whole and in chunks. All chats are made up."""

from __future__ import annotations

import heapq
import itertools
import random

from pyspark.sql import functions as F

from tick_signals.llm import conversation_repair as repair


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """(cost, edits, roles) of the best repair, by cost and then edits, searched edit by edit."""
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        follows = "assistant" if roles and roles[-1] == "user" else "user"
        if at == len(turns) and (not roles or roles[-1] == "assistant"):
            return cost, edits, roles
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        heapq.heappush(queue, (cost + 3, edits + "I", at, (*roles, follows)))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, (*roles, follows)))
                if initial == follows[0] or (initial == "s" and not roles):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*roles, "system" if initial == "s" else follows)))


def test_edits_are_the_cheapest_for_every_short_conversation():
    kinds = list(itertools.product("sua-", "-td"))
    for turns in itertools.chain.from_iterable(itertools.product(kinds, repeat=n) for n in range(4)):
        initials, faults = ("".join(letters) for letters in zip(*turns)) if turns else ("", "")
        found = repair.traced(initials, faults, repair.AT_END, repair.EMPTY, True)
        assert (found.cost, found.audit) == cheapest(list(turns))[:2]


def test_chunks_give_the_same_repair_as_whole_conversations(spark):
    chosen = random.Random(13)
    roles = {0: ["user", "assistant"], 1: ["user"], 2: ["system", "user", "assistant", "tool", None]}
    rows = []
    for talk in range(12):
        for turn in range(chosen.randint(1, 20)):
            role = roles[0][turn % 2] if talk % 4 == 0 and chosen.random() < 0.9 else chosen.choice(roles[talk % 3])
            rows.append((talk, chosen.choice([turn, turn, turn, None]), role, chosen.choice(["Yes.", f"Turn {turn}.", f"and {turn}", f"Well {turn}! \n", " ", None])))
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Nobody's?")], "conv_id long, turn long, role string, text string")
    whole, cut = ({r.conv_id: r for r in repair.repair_digests(turns, size).collect()} for size in (1000, 4))
    assert whole == cut and len(whole) == 13
    assert (whole[None].audit, whole[None].cost) == ("KI", 3)
    pieces = repair.repaired_chunks(turns, chunk_turns=1000).collect()
    for piece in pieces:
        cost, edits, kept = cheapest(list(zip(piece.initials, piece.faults)))
        assert (piece.cost, piece.audit) == (cost, edits)
        assert [t.role[:1] for t in piece.repaired] == [role[:1] for role in kept]


def test_repair_of_a_damaged_chat(spark):
    rows = [(7, 0, "system", "Be kind."), (7, 1, "user", "Hi!"), (7, 2, "assistant", ""), (7, 2, "user", "Hi!"), (7, 5, "user", "One more?"), (7, 6, "assistant", "Sure")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS id", "'x' AS said", "2 AS chunk")
    found = repair.repair_digests(turns).withColumn("same", F.col("repaired_sha256") == F.sha2(F.lit("system:Be kind.\nuser:Hi!\nassistant:\nuser:One more?\nassistant:Sure"), 256)).drop("repaired_sha256")
    assert [tuple(r) for r in found.collect()] == [(7, 2, 1, 1, 1, 1, 14, "KKDDIKK", True)]
    assert repair.repair_digests(turns.limit(0)).count() == 0
