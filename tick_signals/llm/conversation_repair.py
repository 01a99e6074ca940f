"""Cheapest repair of conversations whose turns are missing, repeated, blank or mislabelled.

A repaired conversation is an optional system turn and then pairs of a user
and an assistant turn. Edits have costs, and dynamic programming over the last
role finds the cheapest ones. Long conversations are cut into chunks that run
side by side: every chunk first works back from guessed costs at its end, as
if the conversation ended there. Passes then hand each chunk the costs that
the next one found at its start; the chunk is run again from its end until its
costs differ from the earlier ones by a constant only, which leaves all
choices before that point as they were. When no chunk changes any more, the
costs are right everywhere and the edits are traced from the start.

One pass settles nearly every boundary. Only a long stretch without any
sure role, such as user turns alone, hands a change on from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tick_signals.llm.common import staged
from tick_signals.operators.segments import number_in_order

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added to a kept turn whose text stops in mid-sentence.
TRUNCATED_COST = 3
#: Turns of a conversation that one chunk holds.
CHUNK_TURNS = 256

#: What a repaired part ends with: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each of them, apart from a system turn at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Cost still to pay at the end of a conversation, by what it ends with.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
WHITE_SPACE = " \t\n\x0b\f\r"


def _edits(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a turn."""
    yield DELETE, COSTS[DELETE], state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        role = INITIALS.get(initial)
        if role == FOLLOWS[state] or (role == SYSTEM and state == EMPTY):
            yield KEEP, COSTS[KEEP] + extra, role
        yield REROLE, COSTS[REROLE] + extra, FOLLOWS[state]


@lru_cache(maxsize=None)
def _before(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Costs to the end before a turn from those after it: less their minimum, and that minimum.

    There are few such cost vectors, so every step is worked out once.
    """
    costs = [min(cost + after[to] for _, cost, to in _edits(state, initial, fault)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs), min(costs)


def costs_at_start(initials: str, faults: str, after: tuple[int, ...], guessed: tuple[int, ...] | None = None, found: tuple[int, ...] | None = None) -> tuple[int, ...]:
    """Costs before a chunk, less their minimum, from those after it.

    ``found`` is what the chunk gave for ``guessed``; the run stops where both
    runs have the same costs but for a constant.
    """
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if after == guessed:
            return found
        after = _before(after, initial, fault)[0]
        guessed = guessed and _before(guessed, initial, fault)[0]
    return after


class Trace(NamedTuple):
    """Edits of a chunk: their letters and cost, the turns they leave, and the state after them.

    A turn has its new role or None, and its place in the chunk or None.
    """

    audit: str
    cost: int
    turns: list[tuple[str | None, int | None]]
    state: int


def traced(initials: str, faults: str, after: tuple[int, ...], state: int, last: bool) -> Trace:
    """Cheapest edits of a chunk entered in ``state``; of equal ones the first in the alphabet."""
    steps = [(after, 0)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        steps.append(_before(steps[-1][0], initial, fault))
    edits, turns = [], []
    at = total = 0
    while at < len(initials) or (last and after[state] > 0):
        costs, lowest = steps[len(initials) - at]
        choices = [(INSERT, COSTS[INSERT], FOLLOWS[state])] if costs[state] == COSTS[INSERT] + costs[FOLLOWS[state]] else []
        if at < len(initials):
            later = steps[len(initials) - at - 1][0]
            choices += [choice for choice in _edits(state, initials[at], faults[at]) if choice[1] + later[choice[2]] == costs[state] + lowest]
        edit, cost, to = min(choices)
        edits.append(edit)
        if edit != DELETE:
            turns.append((None if edit == KEEP else ROLES[to], None if edit == INSERT else at))
        at, total, state = at + (edit != INSERT), total + cost, to
    return Trace("".join(edits), total, turns, state)


COST_VECTOR = ArrayType(IntegerType())
TRACE = StructType([
    StructField("audit", StringType()), StructField("cost", LongType()),
    StructField("turns", ArrayType(StructType([StructField("role", StringType()), StructField("source", IntegerType())]))),
])


@F.pandas_udf(COST_VECTOR)
def _first_run(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([list(costs_at_start(i, f, AT_END)) for i, f in zip(initials, faults)])


@F.pandas_udf(COST_VECTOR)
def _run_again(initials: pd.Series, faults: pd.Series, after: pd.Series, guessed: pd.Series, found: pd.Series) -> pd.Series:
    return pd.Series([list(costs_at_start(i, f, *(tuple(map(int, v)) for v in vectors))) for i, f, *vectors in zip(initials, faults, after, guessed, found)])


@F.pandas_udf(COST_VECTOR)
def _exits(initials: pd.Series, faults: pd.Series, after: pd.Series, last: pd.Series) -> pd.Series:
    """The state in which a chunk is left, for each in which it can be entered."""
    return pd.Series([[traced(i, f, tuple(map(int, a)), state, end).state for state in range(4)] for i, f, a, end in zip(initials, faults, after, last)])


@F.pandas_udf(TRACE)
def _traces(initials: pd.Series, faults: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = [traced(i, f, tuple(map(int, a)), int(s), end) for i, f, a, s, end in zip(initials, faults, after, state, last)]
    return pd.DataFrame([(t.audit, t.cost, [{"role": role, "source": source} for role, source in t.turns]) for t in rows], columns=["audit", "cost", "turns"])


def _entered(chunks: pd.DataFrame) -> pd.DataFrame:
    """Follows the chunks of one conversation from state to state."""
    chunks = chunks.sort_values("chunk")
    states = [EMPTY]
    for exits in chunks["exits"]:
        states.append(int(exits[states[-1]]))
    return chunks.drop(columns="exits").assign(state=states[:-1])


def _stitched(chunks: DataFrame) -> DataFrame:
    """For chunks of long conversations: the costs after each, the state it is entered in, whether it is the last."""
    key = ["conversation", "chunk"]
    end = F.array(*map(F.lit, AT_END))
    costs = staged(chunks.withColumn("after", end).withColumn("before", _first_run("initials", "faults")), "conversation-costs")
    while True:
        following = costs.select("conversation", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("told"))
        told = costs.join(following, key, "left")
        if told.where("told != after").isEmpty():
            break
        stale = F.col("told") != F.col("after")
        kept = told.where(~F.coalesce(stale, F.lit(False))).drop("told")
        rerun = told.where(stale).withColumn("before", _run_again("initials", "faults", "told", "after", "before")).withColumn("after", F.col("told")).drop("told")
        costs = staged(kept.unionByName(rerun), "conversation-costs")
    settled = told.select(*key, "initials", "faults", "after", F.col("told").isNull().alias("last"))
    ways = settled.select(*key, "after", "last", _exits("initials", "faults", "after", "last").alias("exits"))
    schema = StructType([ways.schema[name] for name in (*key, "after", "last")] + [StructField("state", IntegerType())])
    return ways.groupBy("conversation").applyInPandas(_entered, schema)


def _fault(first: str) -> F.Column:
    """The first fault of a numbered turn; ``first`` is where its role and text were first said."""
    closing = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    return (
        F.when(closing == "", BLANK).when(F.col("at") > F.col(first), DUPLICATE).when(closing.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    )


def repaired_chunks(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Repairs every conversation; one row for each ``chunk_turns`` of its turns.

    Columns: ``id`` (the conversation's), ``chunk``, the turns' role
    ``initials`` and ``faults`` (a letter each), ``audit`` (the edits' letters), their ``cost``
    and ``repaired``, an array of (role, text). A conversation's chunks in order are the whole of it.

    Turns are taken by number, nulls first, and those with equal numbers by
    role and text. Null roles and texts count as empty; a null conversation
    id is a conversation of its own. Blank turns and those whose role and text
    came before have to go; other turns may stay, take another role or go,
    and empty turns may be put in.
    """
    key = F.coalesce(F.concat(F.lit("c"), F.col(conversation).cast("string")), F.lit("none"))
    rows = turns.select(
        key.alias("conversation"), F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    numbered = staged(number_in_order(rows, "conversation", ("turn", "role", "text"), "at"), "conversation-turns")
    said = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)
    repeated = numbered.groupBy("conversation", said.alias("said")).agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    judged = numbered.withColumn("said", said).join(repeated, ["conversation", "said"], "left")
    initial = F.when(F.left("role", F.lit(1)).isin(*INITIALS), F.left("role", F.lit(1))).otherwise("-")
    one = F.struct("at", initial.alias("initial"), _fault("first").alias("fault"), "role", "text")
    chunk = F.floor((F.col("at") - 1) / chunk_turns).alias("chunk")
    listed = judged.groupBy("conversation", chunk).agg(F.first("id").alias("id"), F.array_sort(F.collect_list(one)).alias("said"))
    chunks = staged(listed.select("*", F.array_join("said.initial", "").alias("initials"), F.array_join("said.fault", "").alias("faults")), "conversation-chunks")

    whole = chunks.select("*", F.array(*map(F.lit, AT_END)).alias("after"), F.lit(True).alias("last"), F.lit(EMPTY).alias("state"))
    long = chunks.where("chunk = 1").select("conversation")
    if not long.isEmpty():
        places = _stitched(chunks.select("conversation", "chunk", "initials", "faults").join(long, "conversation", "left_semi"))
        whole = whole.join(long, "conversation", "left_anti").unionByName(chunks.join(places, ["conversation", "chunk"]))
    found = whole.withColumn("trace", _traces("initials", "faults", "after", "state", "last"))
    source = lambda t: F.get("said", t["source"])
    repaired = F.transform("trace.turns", lambda t: F.struct(F.coalesce(t["role"], source(t)["role"]).alias("role"), F.coalesce(source(t)["text"], F.lit("")).alias("text")))
    return found.select("id", "chunk", "initials", "faults", "trace.audit", "trace.cost", repaired.alias("repaired"))


def repair_digests(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): its faults, its cheapest repair and a hash of the result.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours that may not follow each other. The audit and
    the hash need all of a conversation's letters and repaired text in one row.
    """
    chunks = repaired_chunks(turns, chunk_turns=chunk_turns)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    part = F.struct("chunk", "initials", "faults", "audit", "cost", F.when(F.size("repaired") > 0, lines).alias("lines"))
    whole = chunks.groupBy("id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    joined = whole.select(
        "id", *[F.array_join(f"parts.{name}", "").alias(name) for name in ("initials", "faults", "audit")], F.aggregate("parts.cost", F.lit(0).cast("long"), lambda a, b: a + b).alias("cost"),
        F.sha2(F.array_join("parts.lines", "\n"), 256).alias("repaired_sha256"),
    )
    times = lambda letter: (F.length("faults") - F.length(F.replace("faults", F.lit(letter)))).cast("long")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    gaps = turns.groupBy(F.col("conv_id").alias("_id")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return joined.join(gaps, joined["id"].eqNullSafe(gaps["_id"])).select(
        F.col("id").alias("conv_id"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), times(BLANK).alias("blank"), times(DUPLICATE).alias("duplicate"),
        times(TRUNCATED).alias("truncated"), (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit", "repaired_sha256",
    )
