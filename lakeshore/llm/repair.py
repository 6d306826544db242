"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns may be kept, given the other role, deleted or inserted,
each at its cost.  What the rest of a conversation costs depends only on the
role that has to come next, so it is a short vector of costs; less its smallest
entry, it takes few values.  Tables computed once say how each block of four
turns changes each vector (the method of the Four Russians), and a conversation
is priced by one look-up a block, from its last block to its first.  The edits
are then read off in reading order: each block is expanded backward for the
costs within, and of the cheapest edits the alphabetically first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.shipping import ship_by_value

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What is still missing: everything, a user after the system turn, the
#: assistant's reply, or nothing.  The conversation may end in DONE.
START, SYSTEM, REPLY, DONE = range(4)
#: Role that an inserted turn or a changed role has there, and what follows.
ADDED = ("user", "user", "assistant", "user")
AFTER_ADDED = (REPLY, REPLY, DONE, REPLY)
#: What follows a kept turn, by the first letter of its role.
AFTER_KEPT = {"s": {START: SYSTEM}, "u": {START: REPLY, SYSTEM: REPLY, DONE: REPLY}, "a": {REPLY: DONE}, "-": {}}
ROLES = "sua-"
#: A turn is one character: its role, by its fault (none, blank, duplicate, truncated).
FAULTS = {"": "sua-", "blank": "SUA_", "duplicate": "123.", "truncated": "xyz+"}
TURNS = "".join(FAULTS.values())
#: Blocks are padded with a turn that isn't there.
NO_TURN = len(TURNS)
BLOCK = 4
ROWS = 4096
OUT_BYTES = 4 << 20

AUDITS = ("conv_id long, audit string, cost long, blank long, duplicate long, truncated long, illegal long")
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def with_inserts(costs: list[int]) -> list[int]:
    once = [min(cost, INSERT + costs[AFTER_ADDED[k]]) for k, cost in enumerate(costs)]
    return [min(cost, INSERT + once[AFTER_ADDED[k]]) for k, cost in enumerate(once)]


def edit_costs(after: list[int], turn: int) -> list[dict[str, tuple[int, int]]]:
    """For each state, the cost to the end and the next state of each edit of a turn."""
    fault, role = divmod(turn, len(ROLES))
    extra = TRUNCATED if fault == 3 else 0
    out = []
    for state in range(4):
        edits = {"D": (DELETE + after[state], state)}
        if fault in (0, 3):
            kept = AFTER_KEPT[ROLES[role]].get(state)
            if kept is not None:
                edits["K"] = (extra + after[kept], kept)
            edits["R"] = (extra + REROLE + after[AFTER_ADDED[state]], AFTER_ADDED[state])
        out.append(edits)
    return out


def before_turn(after: list[int], turn: int) -> list[int]:
    if turn == NO_TURN:
        return after
    return with_inserts([min(cost for cost, _ in edits.values()) for edits in edit_costs(after, turn)])


class BlockTables:
    """All normalised cost vectors, and what each block of turns makes of them."""

    def __init__(self):
        # Vectors reached from the end of a conversation, closed over all turns.
        self.vectors, step, step_cost = [with_inserts([0, 2 * INSERT, INSERT, 0])], [], []
        for vector in self.vectors:
            before = [before_turn(vector, turn) for turn in range(NO_TURN + 1)]
            step_cost.append([min(costs) for costs in before])
            reduced = [[cost - min(costs) for cost in costs] for costs in before]
            self.vectors += [costs for k, costs in enumerate(reduced) if costs not in self.vectors + reduced[:k]]
            step.append([self.vectors.index(costs) for costs in reduced])
        self.step, step_cost = np.array(step), np.array(step_cost)
        # Blocks grow by one turn in front, the highest digit of their code.
        self.block, self.cost, n = self.step, step_cost, len(step)
        for _ in range(BLOCK - 1):
            self.cost = (self.cost[:, None, :] + step_cost[self.block].transpose(0, 2, 1)).reshape(n, -1)
            self.block = self.step[self.block].transpose(0, 2, 1).reshape(n, -1)
        self.expanded: dict[tuple[int, int, int], tuple[str, int]] = {}

    def expand(self, code: int, after: int, state: int) -> tuple[str, int]:
        """First of the cheapest edits of a block, from a state and the vector behind the block."""
        turns = [code // (NO_TURN + 1) ** k % (NO_TURN + 1) for k in reversed(range(BLOCK))]
        behind, out = [after], ""
        for turn in reversed(turns[1:]):
            behind.append(int(self.step[behind[-1], turn]))
        for turn, vector in zip(turns, reversed(behind)):
            edit = "I" if turn != NO_TURN else ""
            while edit == "I":
                costs = before_turn(self.vectors[vector], turn)
                options = {edit: follow for edit, (cost, follow) in edit_costs(self.vectors[vector], turn)[state].items() if cost == costs[state]}
                if INSERT + costs[AFTER_ADDED[state]] == costs[state]:
                    options["I"] = AFTER_ADDED[state]
                edit = min(options)
                out, state = out + edit, options[edit]
        return out, state

    def cheapest_edits(self, turns: np.ndarray) -> tuple[str, int]:
        """Edits (Delete, Insert, Keep, Rerole) of a conversation and their cost."""
        padded = np.full(-(-len(turns) // BLOCK) * BLOCK, NO_TURN)
        padded[:len(turns)] = turns
        codes = (padded.reshape(-1, BLOCK) @ (NO_TURN + 1) ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, total, behind = 0, 0, []
        for code in reversed(codes):
            behind.append(vector)
            total += int(self.cost[vector, code])
            vector = int(self.block[vector, code])
        total += self.vectors[vector][START]
        state, edits = START, []
        for key in zip(codes, reversed(behind)):
            found = self.expanded.get((*key, state))
            if found is None:
                found = self.expanded[(*key, state)] = self.expand(*key, state)
            edits.append(found[0])
            state = found[1]
        while state not in (START, DONE):
            edits.append("I")
            state = AFTER_ADDED[state]
        return "".join(edits), total


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` (nulls as empty) and two hashes that tell turns apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.xxhash64(role, text).alias("key"), F.xxhash64(text, role).alias("other_key"))


def fault_of(text: Column) -> Column:
    end = F.rtrim(text, F.lit(SPACE))
    return F.when(end == "", "blank").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")


def turn_strings(turns: DataFrame) -> DataFrame:
    """All turns of each conversation in order, one character each.

    Repeated rows are counted before they are sent on, and a turn is compared
    by its hashes, so that little moves for a conversation however long; its
    string needs as much room as the edits that come out for it.
    """
    role = F.left("role", F.lit(1))
    slim = turns.groupBy("conv_id", "turn", "role", "key", "other_key").agg(F.first(fault_of(F.col("text"))).alias("fault"), F.count("*").cast("int").alias("n"))
    earlier = Window.partitionBy("conv_id", "key", "other_key").orderBy("turn")
    at = F.when(role.isin(*"sua"), F.instr(F.lit(ROLES), role)).otherwise(len(ROLES))
    letter = {fault: F.substring(F.lit(letters), at, F.lit(1)) for fault, letters in FAULTS.items()}
    own = F.when(F.col("fault") == "", letter[""]).otherwise(letter["truncated"])
    first = F.when(F.row_number().over(earlier) == 1, F.concat(own, F.repeat(letter["duplicate"], F.col("n") - 1)))
    slim = slim.withColumn("letters", F.when(F.col("fault") == "blank", F.repeat(letter["blank"], F.col("n")))
                           .otherwise(F.coalesce(first, F.repeat(letter["duplicate"], F.col("n")))))
    order = ["conv_id", "turn", "role", "key", "other_key"]
    placed = slim.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.monotonically_increasing_id().alias("at"), "letters")
    joined = lambda name: F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct(name, "letters"))), lambda x: x["letters"])).alias("letters")
    parts = placed.groupBy("conv_id", F.floor(F.col("at") / ROWS).alias("part")).agg(joined("at"))
    return parts.groupBy("conv_id").agg(joined("part"))


def audits(turns: DataFrame) -> DataFrame:
    """Cheapest edits of each conversation, with their cost and its faults."""
    place = np.full(128, NO_TURN)
    place[[ord(letter) for letter in TURNS]] = np.arange(len(TURNS))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BlockTables()
        for batch in batches:
            rows = []
            for conv_id, letters in zip(batch.column("conv_id").to_pylist(), batch.column("letters")):
                own = place[np.frombuffer(letters.as_buffer(), np.uint8)]
                fault, role = np.divmod(own, len(ROLES))
                pairs = role[:-1] * len(ROLES) + role[1:]
                legal = [ROLES.index(a) * len(ROLES) + ROLES.index(b) for a, b in ("su", "ua", "au")]
                edits, cost = known.cheapest_edits(own)
                rows.append((conv_id, edits, cost, *(int((fault == k).sum()) for k in (1, 2, 3)), int((~np.isin(pairs, legal)).sum())))
            names = [field.split()[0] for field in AUDITS.split(", ")]
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 7, kinds)], names)

    return turn_strings(ordered_turns(turns)).select("conv_id", "letters").mapInArrow(audit, AUDITS)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str, str]]:
    """Turns that remain, in order, from each conversation's edits followed by its turns."""
    conv_id, edits, at, state, place = None, "", 0, START, 0

    def added() -> Iterator[tuple[int, int, str, str, str]]:
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            yield conv_id, place, "I", ADDED[state], ""
            at, state, place = at + 1, AFTER_ADDED[state], place + 1

    for batch in batches:
        columns = (batch.column(name) for name in ("conv_id", "edits", "role", "text"))
        for own, header, role, text in zip(*columns):
            if header.is_valid:
                conv_id, edits, at, state, place = own.as_py(), header.as_py(), 0, START, 0
                yield from added()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                role = role.as_py()
                yield conv_id, place, edit, role, text.as_py()
                state, place = AFTER_KEPT[role[0]][state], place + 1
            elif edit == "R":
                yield conv_id, place, edit, ADDED[state], text.as_py()
                state, place = AFTER_ADDED[state], place + 1
            yield from added()


def with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, as one task reads them."""
    rows = ordered_turns(turns).withColumn("edits", F.lit(None).cast("string"))
    heads = found.select("conv_id", F.col("audit").alias("edits"))
    order = ["conv_id", F.col("edits").isNull(), "turn", "role", "key", "other_key"]
    return rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Conversations with sound structure: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A role counts
    by its first letter (s, u or a; no other can stay).  Turns are read by
    ``turn``, nulls first, ties by role and then by a hash of the text; a null
    role or text is empty.  Blank turns and those whose role and text came up
    earlier are deleted; a text that doesn't end in ``.``, ``!`` or ``?`` costs
    extra to keep.  A conversation of which nothing remains has no row.  A
    long conversation is streamed, never held at once.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        rows, size = [], 0
        for row in edited(batches):
            rows.append(row)
            size += len(row[-1]) + 64
            if size > OUT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return with_edits(turns, audits(turns)).mapInArrow(repair, REPAIRED)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what was done, and a digest of the result.

    One row per ``conv_id``: ``gaps`` (numbers missing between its first and
    last turn), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    neighbours, ``cost`` and ``audit`` (initials of the edits in order) and
    ``repaired_sha256``, of all ``role:text`` joined by line ends.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([d.hexdigest() for d in digests], pa.string())], ["conv_id", "digest"])

        ids, digests = [], []
        for conv_id, place, _, role, text in edited(batches):
            if place == 0:
                if len(ids) == ROWS:
                    yield listed()
                    ids, digests = [], []
                ids.append(conv_id)
                digests.append(hashlib.sha256())
            digests[-1].update(f"{role}:{text}".encode() if place == 0 else f"\n{role}:{text}".encode())
        yield listed()

    found = stored(audits(turns), "audits")
    numbers = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    digests = with_edits(turns, found).mapInArrow(digest, "conv_id long, digest string")
    return found.join(numbers, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


ship_by_value(__name__)
