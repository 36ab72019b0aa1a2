"""Chat formatting with minimum-cost role repair.

Roles must follow an automaton: an optional system turn, then user and assistant
in turn, the assistant last.  A dynamic program over its states decides for each
turn whether it stays, is relabelled, joins the turn before or has an empty turn
put ahead of it, at the least total cost for the conversation.

The cost of a run of turns is a small matrix (state before, state after), and
matrices of neighbouring runs combine.  A conversation is therefore cut into
blocks that are solved apart and joined through their border states.  Blocks go
by position, not by turn number, so a conversation that holds a large share of
all turns is spread over many tasks even where its numbers repeat or are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import saved

STATES = ("start", "system", "user", "assistant")
LEGAL = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
RELABEL, MERGE, INSERT = 2, 1, 3  # costs; joining turns of different roles costs both
BLOCK = 1024  # turns in a block
PREFIX = 64  # characters of a text that order turns of equal number and role
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
Step = tuple[int, tuple[str, ...], str]  # cost, roles of empty turns put ahead, action


def _insertions() -> dict[tuple[str, str], tuple[str, ...]]:
    """Shortest runs of empty turns that lead from one state to another."""
    paths: dict[tuple[str, str], tuple[str, ...]] = {(s, s): () for s in STATES}
    for _ in STATES:
        for (a, b), path in list(paths.items()):
            for c in LEGAL[b]:
                paths.setdefault((a, c), (*path, c))
    return paths


PATHS = _insertions()


def _steps(role: str | None) -> dict[tuple[str, str], Step]:
    """Cheapest way from each state to each other one by a turn of this role; ties go to the first way listed."""
    best: dict[tuple[str, str], Step] = {}
    for (before, ready), empty in sorted(PATHS.items(), key=lambda x: len(x[1])):
        ways = [(RELABEL * (to != role), to, "keep" if to == role else "relabel") for to in LEGAL[ready]]
        if ready != "start":
            ways.append((MERGE + RELABEL * (ready != role), ready, "merge"))
        for cost, after, action in ways:
            cost += INSERT * len(empty)
            if cost < best.get((before, after), (1 << 30,))[0]:
                best[before, after] = (cost, empty, action)
    return best


STEPS = {role: _steps(role) for role in (*STATES[1:], None)}


def _costs(role: str | None) -> np.ndarray:
    return np.array([[STEPS[role].get((a, b), (np.inf,))[0] for b in STATES] for a in STATES], float)


COSTS = {role: _costs(role) for role in STEPS}
END = np.array([np.inf if s == "start" else INSERT * len(PATHS[s, "assistant"]) for s in STATES], float)


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in STATES[1:] else None


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second[None]).min(axis=1)


def solve(costs: list[np.ndarray], enter: int, leave: int | None = None) -> list[int]:
    """States after each step of the cheapest way; without ``leave`` the conversation ends here."""
    reach, back = np.where(np.arange(len(STATES)) == enter, 0.0, np.inf), []
    for cost in costs:
        total = reach[:, None] + cost
        back.append(total.argmin(axis=0))
        reach = total.min(axis=0)
    state = int((reach + END).argmin()) if leave is None else leave
    states = []
    for step in reversed(back):
        states.append(state)
        state = int(step[state])
    return states[::-1]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows with equal leading columns; one run is held at a time."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, run in groupby(rows, key=itemgetter(*range(keys)) if keys > 1 else lambda row: (row[0],)):
        yield key, list(run)


def _clean(text: str | None) -> str:
    """Text cannot open or close a turn: a marker in it loses its bar."""
    return (text or "").replace("<|im_", "<im_")


def render(rows: list[tuple], states: list[int], enter: int, last: bool) -> Iterator[tuple[str, str, str]]:
    """(role, action, rendered part) for each turn (role, text); the parts in order are the conversation."""
    state = STATES[enter]
    for at, ((role, text), to) in enumerate(zip(rows, states, strict=True)):
        _, empty, action = STEPS[_known(role)][state, STATES[to]]
        part = "" if state == "start" else CLOSE
        part += "".join(f"{OPEN}{r}\n{CLOSE}" for r in empty)
        if action == "merge":
            part = (part + f"{OPEN}{STATES[to]}\n" if empty else "\n") + _clean(text)
        else:
            part += f"{OPEN}{STATES[to]}\n{_clean(text)}"
        state = STATES[to]
        if last and at == len(rows) - 1:
            part += CLOSE + "".join(f"{OPEN}{r}\n{CLOSE}" for r in PATHS[state, "assistant"])
        yield state, action, part


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, block, position, turn, role, text): each turn's place in its conversation, ``BLOCK`` turns a block.

    The turns are stored range-partitioned and counted inside each part; a
    conversation that goes on in further parts adds the turns of those before.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = (), -1
        for batch in batches:
            places = []
            for conversation in batch.column(0).to_pylist():
                at = at + 1 if current == (conversation,) else 0
                current = (conversation,)
                places.append(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                             ["conv_id", "_part", "turn", "role", "text", "_at"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "_order", "_role", "_prefix", "_hash", "_row"]
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
        F.coalesce(F.col("turn").cast("long"), F.lit(1 << 62)).alias("_order"), F.coalesce("role", F.lit("")).alias("_role"),
        F.substring(text, 1, PREFIX).alias("_prefix"), F.xxhash64(text).alias("_hash"),
        F.monotonically_increasing_id().alias("_row"))
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", F.spark_partition_id().alias("_part"), "turn", "role", "text")
                   .mapInArrow(counted, f"conv_id {kind}, _part int, turn long, role string, text string, _at long"),
                   "chat-turns")
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one conversation goes on from one part to the next, so these rows are no more than the parts.
    offsets = (ranged.groupBy("conv_id", "_part").agg(F.count("*").alias("n"))
               .select(F.col("conv_id").alias("_conv"), F.col("_part").alias("_in"), F.sum("n").over(earlier).alias("_before"))
               .where("_before > 0"))
    place = F.col("_at") + F.coalesce("_before", F.lit(0))
    return (ranged.join(F.broadcast(offsets), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_part") == F.col("_in")),
                        "left")
            .select("conv_id", F.floor(place / BLOCK).alias("block"), (place % BLOCK).alias("position"), "turn", "role",
                    "text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render (conv_id, turn, role, text).

    Returns each turn with its repaired role, the action taken and its part of
    the rendered text; the parts of a conversation in order of ``position``
    within ``block`` give the whole.  Turns go by turn number, then role, then
    the first ``PREFIX`` characters of the text and its hash; a NULL number
    comes last.  An unknown or NULL role can only be relabelled.  Rows with a
    NULL conv_id form one conversation.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ids = to_arrow_type(turns.schema["conv_id"].dataType)
    kind = turns.schema["conv_id"].dataType.simpleString()
    keys = ["conv_id", "block"]
    keyed = numbered_turns(turns)

    def cost_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, block), rows in _groups(batches, 2):
            total = COSTS[_known(rows[0][3])]
            for row in rows[1:]:
                total = _join(total, COSTS[_known(row[3])])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation], ids), pa.array([block]), pa.array([total.ravel().tolist()])],
                ["conv_id", "block", "costs"])

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation,), rows in _groups(batches, 1):
            leave = solve([np.array(row[2]).reshape(len(STATES), -1) for row in rows], 0)
            n = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * n, ids), pa.array([row[1] for row in rows]),
                 pa.array([0, *leave[:-1]], pa.int64()), pa.array(leave, pa.int64()),
                 pa.array([i == n - 1 for i in range(n)])],
                ["conv_id", "block", "enter", "leave", "last"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, block), (border, *rows) in _groups(batches, 2):
            enter, leave, last = border[6:9]
            states = solve([COSTS[_known(row[4])] for row in rows], enter, leave)
            parts = zip(*render([row[4:6] for row in rows], states, enter, last), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * len(rows), ids), pa.array([block] * len(rows), pa.int64()),
                 pa.array([row[2] for row in rows], pa.int64()), pa.array([row[3] for row in rows], pa.int64()),
                 *map(pa.array, parts)],
                ["conv_id", "block", "position", "turn", "role", "action", "rendered"])

    blocks = (keyed.select(*keys, "position", "role").repartition(*keys).sortWithinPartitions(*keys, "position")
              .mapInArrow(cost_of_blocks, f"conv_id {kind}, block long, costs array<double>"))
    entries = saved(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        borders, f"conv_id {kind}, block long, enter long, leave long, last boolean"), "chat-borders")
    # A block's border states come as a row ahead of its turns, so texts are shuffled once and not joined.
    led = keyed.unionByName(entries.withColumn("position", F.lit(-1).cast("long")), allowMissingColumns=True)
    return (led.select(*keys, "position", "turn", "role", "text", "enter", "leave", "last")
            .repartition(*keys).sortWithinPartitions(*keys, "position")
            .mapInArrow(decode, f"conv_id {kind}, block long, position long, turn long, role string, action string, "
                                "rendered string"))
