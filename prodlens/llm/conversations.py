"""Repairs the turn order of chat conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Its turns are
kept, given another role or deleted, and empty turns are inserted. A backward pass finds the least cost from every place
and state to the end; a forward pass then takes the edits that keep to this cost, the first in the alphabet where several do.

Long conversations are cut into blocks of about the square root of the longest one's length. The backward costs are stored only
at the borders of blocks, and each block works out its own costs again when the edits are chosen. So neither a task nor a row
holds more than a block, or one small entry for each block of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.sources.workspace import shared_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; a truncated turn that stays costs its own on top
WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_BLOCK = 8  # as a power of two
NEVER = 1 << 40

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FILLED = (USER, USER, ASSISTANT, USER)  # the state after a turn of the role that fits next
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
_TO_END = (0, 2 * INSERT, INSERT, 0)

#: A turn's sign: first letter of its role (o for any other), in capitals if truncated; digits for turns that must go.
_SIGNS = {sign: (role, extra, gone) for kind, extra, gone in (("suao", 0, False), ("SUAO", TRUNCATED, False), ("0123", 0, True)) for role, sign in zip("suao", kind)}


def _choices(sign: str) -> list[list[tuple[str, int, int]]]:
    """(edit, cost, next state) of every way to treat such a turn, by state, in alphabetical order."""
    role, extra, gone = _SIGNS[sign]
    ways = []
    for state in range(4):
        here = [("D", DELETE, state)]
        if not gone:
            here += [("K", KEEP + extra, _KEPT[role][state])] if state in _KEPT[role] else []
            here += [("R", REROLE + extra, _FILLED[state])]
        ways.append(here)
    return ways


CHOICES = {sign: _choices(sign) for sign in _SIGNS}


def _before(sign: str, after: list[int]) -> list[int]:
    """Least cost to the end from each state before a turn, given that after it."""
    costs = [min(cost + after[state] for _, cost, state in ways) for ways in CHOICES[sign]]
    costs[USER], costs[ASSISTANT] = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + costs[USER]), min(costs[SYSTEM], INSERT + costs[USER]), *costs[USER:]]


def block_costs(signs: str) -> list[int]:
    """Least cost of a block from each state at its start to each state at its end, row by row."""
    ends = []
    for end in range(4):
        costs = [0 if state == end else NEVER for state in range(4)]
        for sign in reversed(signs):
            costs = _before(sign, costs)
        ends.append(costs)
    return [min(ends[end][start], NEVER) for start in range(4) for end in range(4)]


def border_costs(blocks: list[list[int]]) -> list[list[int]]:
    """Least cost to the end of the conversation before its first block and after each block."""
    costs = [list(_TO_END)]
    for block in reversed(blocks):
        costs.append([min(block[4 * start + end] + costs[-1][end] for end in range(4)) for start in range(4)])
    return costs[::-1]


def block_edits(signs: str, after: list[int], last: bool) -> list[tuple[int, list[str], list[str]]]:
    """From each state at the block's start: the state at its end, and the edits of each turn with the resulting roles.

    Edits are the letters D, K and R, and before them I for each insertion; those at the end of the conversation follow its last
    turn. A role is u or a, or = for that of the turn itself.
    """
    costs = [list(after)]
    for sign in reversed(signs):
        costs.append(_before(sign, costs[-1]))
    costs.reverse()
    found = []
    for state in range(4):
        edits, roles = [], []
        for sign, here, then in zip(signs, costs, costs[1:]):
            letters = named = edit = ""
            while edit in ("", "I"):
                tight = [(edit, to) for edit, cost, to in CHOICES[sign][state] if cost + then[to] == here[state]]
                if INSERT + here[_FILLED[state]] == here[state]:
                    tight.append(("I", _FILLED[state]))
                edit, state = min(tight)
                letters, named = letters + edit, named + ("ua"[state == ASSISTANT] if edit in "IR" else "=")
            edits.append(letters)
            roles.append(named)
        while last and state in (SYSTEM, USER):
            state = _FILLED[state]
            edits[-1], roles[-1] = edits[-1] + "I", roles[-1] + "ua"[state == ASSISTANT]
        found.append((state, edits, roles))
    return found


def chosen_starts(ends: list[list[int]]) -> list[int]:
    """The state at the start of each block, from the end states of each block by start state."""
    states = [START]
    for block in ends[:-1]:
        states.append(block[states[-1]])
    return states


def _per_row(function, kind: str):
    return F.pandas_udf(lambda *columns: pd.Series([function(*row) for row in zip(*columns)]), kind)


def _said() -> Column:
    """Tells turns of a conversation apart by role and text."""
    return F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)).alias("said")


_IN_ORDER = ["conv_id", "turn", "role", "said"]  # ascending, so nulls come first


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, said, fault and place of every turn; said stands for its role and text. Places rise by turn, nulls first.

    fault is the first that holds of: blank (no visible text), duplicate (the conversation has had the same role and text), truncated
    (no full stop, question or exclamation mark at the end). Turns of the same number are in a fixed order, equal ones side by side.
    Turns without a conversation id belong to none and are left out.
    """
    shared_dir(turns.sparkSession)
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", _said(), fault)
    # Range partitions are in order, and so are the ids that Spark gives their sorted rows. No conversation needs to fit into one.
    rows = rows.repartitionByRange(*_IN_ORDER).sortWithinPartitions(*_IN_ORDER).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    repeated = rows.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("place") > F.col("first")) & ~F.coalesce(F.col("fault") == "blank", F.lit(False))
    return rows.join(repeated, ["conv_id", "said"], "left").select("conv_id", "turn", "role", "said", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault"), "place")


def _sign() -> Column:
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, "suao", "0123")).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


def _edits(ordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conv_id, place, edits, roles) of every turn, and (conv_id, cost, illegal) of every conversation."""
    longest = ordered.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    width = max(LEAST_BLOCK, math.ceil(math.log2(longest) / 2))
    block = F.shiftright("place", width).alias("block")
    signs = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "sign"))), lambda x: x["sign"]), "").alias("signs")
    blocks = (ordered.select("conv_id", "place", block, _sign().alias("sign")).groupBy("conv_id", "block").agg(F.min("place").alias("first"), signs)
              .withColumn("costs", _per_row(block_costs, "array<bigint>")("signs")).checkpoint())
    in_order = lambda *fields: F.array_sort(F.collect_list(F.struct("block", *fields)))
    roles = F.translate("signs", "SUAO0123", "suaosuao")
    inside = F.expr("aggregate(sequence(1, length(roles)), 0L, (n, i) -> n + int(i > 1 AND substring(roles, i - 1, 2) NOT IN ('su', 'ua', 'au')))")
    border = F.expr("aggregate(sequence(2, size(b)), 0L, (n, i) -> n + int(concat(b[i - 2].final, b[i - 1].initial) NOT IN ('su', 'ua', 'au')))")
    whole = (blocks.withColumn("roles", roles).withColumn("illegal", inside)
             .groupBy("conv_id").agg(in_order("costs", F.left("roles", F.lit(1)).alias("initial"), F.right("roles", F.lit(1)).alias("final")).alias("b"), F.sum("illegal").alias("illegal"))
             .withColumn("borders", _per_row(border_costs, "array<array<bigint>>")("b.costs"))
             .select("conv_id", F.expr("borders[0][0]").alias("cost"), (F.col("illegal") + F.when(F.size("b") > 1, border).otherwise(0)).alias("illegal"), "b.block", "borders").checkpoint())
    after = whole.select("conv_id", F.posexplode("block").alias("i", "block"), "borders").select("conv_id", "block", F.expr("borders[i + 1]").alias("after"), F.expr("i + 2 = size(borders)").alias("last"))
    ways = _per_row(lambda *x: [dict(zip(("state", "edits", "roles"), way)) for way in block_edits(*x)], "array<struct<state:int,edits:array<string>,roles:array<string>>>")
    walked = blocks.join(after, ["conv_id", "block"]).select("conv_id", "block", "first", ways("signs", "after", "last").alias("ways")).checkpoint()
    starts = (walked.groupBy("conv_id").agg(in_order(F.col("ways.state").alias("ends")).alias("b"))
              .select("conv_id", F.explode(F.arrays_zip(F.col("b.block").alias("block"), _per_row(chosen_starts, "array<int>")("b.ends").alias("start"))).alias("x"))
              .select("conv_id", "x.block", "x.start"))
    edits = (walked.join(starts, ["conv_id", "block"]).select("conv_id", "first", F.expr("ways[start]").alias("way"))
             .select("conv_id", "first", "way.roles", F.posexplode("way.edits").alias("i", "edits"))
             .select("conv_id", (F.col("first") + F.col("i")).alias("place"), "edits", F.expr("roles[i]").alias("roles")))
    return edits, whole.select("conv_id", "cost", "illegal")


def _told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives each edit the text of its turn, which comes right before it."""
    text = None
    for batch in batches:
        rows = []
        for conv, role, place, step, edit, named, own in zip(*(column.to_pylist() for column in batch.columns)):
            if place < 0:
                text = own
            else:
                rows.append((conv, place, step, edit, {"u": "user", "a": "assistant"}.get(named, role if edit == "K" else None), "" if edit == "I" else text if edit in "KR" else None))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 6, (batch.schema.field(0).type, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()))],
                                         names=["conv_id", "place", "step", "edit", "role", "text"])


def repair_turns(turns: DataFrame, ordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every edit of ``turns``, which ``ordered_turns`` has put in order, and a row for each conversation.

    The first has conv_id, place, step, edit, role and text. Its rows without edit D are the repaired conversations; a conversation's rows follow each other in
    order. edit is K for kept, R for given another role, I for an inserted turn with an empty text and D for deleted. Blank and duplicate turns are
    always deleted. The second has conv_id, cost and illegal, the number of neighbours whose roles do not follow each other.
    """
    edits, whole = _edits(ordered)
    steps = ordered.join(edits, ["conv_id", "place"]).select("conv_id", "turn", "role", "said", "place", "roles", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    steps = steps.select("conv_id", "turn", "role", "said", "place", "step", "edit", F.substring("roles", F.col("step") + 1, F.lit(1)).alias("named"), F.lit(None).cast("string").alias("text"))
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    texts = turns.where("conv_id is not null").select("conv_id", "turn", "role", _said(), F.lit(-1).cast("bigint").alias("place"), none("step", "int"), none("edit", "string"), none("named", "string"), "text")
    # Sorted like this, texts and edits meet without a join, and texts move once.
    rows = texts.unionByName(steps).repartition("conv_id").sortWithinPartitions(*_IN_ORDER, "place", "step")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "role", "place", "step", "edit", "named", "text").mapInArrow(_told, f"conv_id {kind}, place bigint, step int, edit string, role string, text string"), whole


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a conversation follow each other, perhaps over several batches; only the open one is held."""
    now, audit, digest, lines = None, [], None, 0

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now[0]], kind), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv, edit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now != (conv,):
                if now:
                    yield closed()
                now, audit, digest, lines = (conv,), [], hashlib.sha256(), 0
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) * bool(lines)}{role}:{text}".encode())
                lines += 1
    if now:
        yield closed()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (conv_id) and what its cheapest repair is; one row for each distinct conv_id.

    gaps counts the missing numbers between the first and the last turn. audit holds the letters of all edits in order, and repaired_sha256 the
    digest of the repaired lines ``role:text``. A conversation without turns has zeros, an empty audit and the digest of no bytes. Null roles and
    texts are like empty ones; turns without a number come first. A digest needs its bytes in order, so one task streams each conversation.
    """
    ordered = ordered_turns(turns)
    steps, whole = repair_turns(turns, ordered)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    digests = steps.select("conv_id", "edit", "role", "text").mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    faults = (ordered.groupBy("conv_id", "turn").agg(*(count(x) for x in ("blank", "duplicate", "truncated")))
              .groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *(F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated"))))
    found = conversations.select("conv_id").distinct()
    for part in (faults, whole, digests):
        found = found.join(part, "conv_id", "left")
    number = lambda x: F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
    return found.select("conv_id", *(number(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
