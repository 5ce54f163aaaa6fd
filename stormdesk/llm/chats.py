"""Repair the order of roles in conversations at least cost, and render them for training."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import table

ROLES = ("system", "user", "assistant")
START = len(ROLES)
# What may follow each role, and the start; a conversation ends after the assistant.
LEGAL = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
# Turn numbers whose turns are repaired together; longer conversations are divided.
SEGMENT = 4096
# Turns without a number stand in segments from here on, beyond those of all numbers.
UNNUMBERED = 1 << 52
_OPEN, _CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
# A marker inside a text, perhaps one that is marked as text already.
_MARKER = re.compile(r"<(\\*)\|im_(start|end)\|>")


def _inserted(before: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make `role` legal after `before`, or None."""
    paths = [((), before)]
    for path, last in paths:
        if role in LEGAL[last]:
            return path
        paths += [((*path, x), x) for x in LEGAL[last] if x not in path]
    return None


def _choices(role: int | None) -> dict[tuple[int, int], tuple[float, bool, tuple[int, ...]]]:
    """For a turn with this role, by the role before it and the one it gets: cost, merged or not, turns inserted."""
    out = {}
    for before in LEGAL:
        for new in range(len(ROLES)):
            cost = 0.0 if new == role else RELABEL
            ways = [(cost + MERGE, True, ())] if new == before else []
            path = _inserted(before, new)
            if path is not None:
                ways.append((cost + INSERT * len(path), False, path))
            if ways:
                out[before, new] = min(ways)
    return out


_TURNS = {role: _choices(role) for role in (*range(len(ROLES)), None)}
_STEPS = {role: np.full((START + 1, START + 1), np.inf) for role in _TURNS}
for _role, _ways in _TURNS.items():
    for _pair, _way in _ways.items():
        _STEPS[_role][_pair] = _way[0]
# Empty turns that end a conversation legally after each role.
_ENDS = {last: (*(_inserted(last, 2) or ()), 2) for last in (START, 0, 1)} | {2: ()}


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs over two stretches of turns, by the role before and the last role."""
    return (first[:, :, None] + second[None]).min(axis=1)


def _number(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else None


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each segment, from rows sorted by conversation and segment."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv"], row["segment"]) != (held[0]["conv"], held[0]["segment"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least cost of each segment for every role before it and at its end."""
    for rows in _segments(batches):
        total = _STEPS[_number(rows[0]["role"])]
        for row in rows[1:]:
            total = _joined(total, _STEPS[_number(row["role"])])
        yield pa.RecordBatch.from_pylist(
            [{"conv": rows[0]["conv"], "segment": rows[0]["segment"], "costs": total.ravel().tolist()}],
            pa.schema([("conv", pa.string()), ("segment", pa.int64()), ("costs", pa.list_(pa.float64()))]),
        )


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The roles before and at the end of each segment on the cheapest way through a conversation."""
    out = []
    for batch in batches:
        for row in batch.to_pylist():
            steps = [np.array(s["costs"]).reshape(START + 1, START + 1) for s in row["segments"]]
            ways = [np.where(np.arange(START + 1) == START, 0.0, np.inf)]
            for step in steps:
                ways.append((ways[-1][:, None] + step).min(axis=0))
            role = int(np.argmin(ways[-1] + [INSERT * len(_ENDS[r]) for r in range(START + 1)]))
            for k in range(len(steps) - 1, -1, -1):
                before = int(np.argmin(ways[k] + steps[k][:, role]))
                out.append({"conv": row["conv"], "segment": row["segments"][k]["segment"], "before": before, "after": role, "closes": k == len(steps) - 1})
                role = before
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conv", pa.string()), ("segment", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("closes", pa.bool_())]))
        out = []


def _repaired(rows: list[dict]) -> None:
    """Choose a role for each turn of a segment and write its part of the rendered conversation."""
    ways = [np.where(np.arange(START + 1) == rows[0]["before"], 0.0, np.inf)]
    steps = [_STEPS[_number(row["role"])] for row in rows]
    for step in steps:
        ways.append((ways[-1][:, None] + step).min(axis=0))
    role = rows[0]["after"]
    for k in range(len(rows) - 1, -1, -1):
        before = int(np.argmin(ways[k] + steps[k][:, role]))
        old = _number(rows[k]["role"])
        _, merged, inserted = _TURNS[old][before, role]
        rows[k]["new_role"] = ROLES[role]
        rows[k]["action"] = "+".join(
            name for name, done in (("merge", merged), ("insert", inserted), ("relabel", old != role)) if done
        ) or "keep"
        empty = "".join(_OPEN.format(ROLES[r]) + _CLOSE for r in inserted)
        start = "\n" if merged else ("" if before == START else _CLOSE) + empty + _OPEN.format(ROLES[role])
        rows[k]["rendered"] = start + _MARKER.sub(r"<\1\\|im_\2|>", rows[k]["text"] or "")
        rows[k]["place"] = k
        role = before
    if rows[0]["closes"]:
        end = "".join(_OPEN.format(ROLES[r]) + _CLOSE for r in _ENDS[rows[0]["after"]])
        rows[-1]["rendered"] += _CLOSE + end


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Make every conversation follow system? (user assistant)+ at least cost, and render it.

    A turn may keep its role, be relabelled, be merged with the one before,
    or get empty turns put before it; an automaton says which orders are
    legal, and dynamic programming finds the cheapest way through it. An
    unknown or null role is always relabelled. A null text is empty. A marker
    of turns inside a text gets a backslash after its "<", one more if it has
    some, so that it ends no turn and the text can be restored.

    Returns a row for each turn: conv_id, turn, role, new_role, action, its
    part of the rendered text, segment and place; the parts of a conversation
    in order of segment and place give the whole. That is the order of turn,
    role and text, with turns that have no number at the end. Turns without a
    conversation keep their text as it is, have no new role, and their action
    is "unrepaired". Long conversations are repaired in segments: first the
    least costs of each segment, then the roles at their borders, then the
    turns, so one conversation may spread over many tasks.
    """
    given = turns.select(
        F.col(conversation).cast("string").alias("conv"),
        F.floor(F.col(turn) / SEGMENT).alias("segment"),
        F.col(turn).cast("long").alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
    )
    placed = given.where("conv is not null")
    loose = placed.where("segment is null")
    parts = loose.groupBy("conv").agg(F.ceil(F.count("*") / SEGMENT).alias("parts"))
    dealt = F.lit(UNNUMBERED) + F.pmod(F.xxhash64("role", "text"), F.col("parts"))
    rows = placed.where("segment is not null").unionByName(loose.join(parts, "conv").withColumn("segment", dealt).drop("parts"))
    order = ["conv", "segment", "turn", "role"]
    narrow = rows.drop("text").repartition("conv", "segment").sortWithinPartitions(*order)
    costs = narrow.mapInArrow(_costs, "conv string, segment long, costs array<double>")
    whole = costs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("segments"))
    borders = whole.mapInArrow(_borders, "conv string, segment long, before int, after int, closes boolean")
    ready = rows.join(borders, ["conv", "segment"]).repartition("conv", "segment").sortWithinPartitions(*order, "text")
    kind = turns.schema[conversation].dataType
    out = T.StructType.fromDDL("conv string, turn long, role string, new_role string, action string, rendered string, segment long, place long")
    names = pa.schema([(f.name, pa.int64() if f.dataType == T.LongType() else pa.string()) for f in out])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for segment in _segments(batches):
            _repaired(segment)
            done += segment
            if len(done) >= SEGMENT:
                yield pa.RecordBatch.from_pylist(done, names)
                done = []
        yield pa.RecordBatch.from_pylist(done, names)

    nothing = F.lit(None)
    apart = given.where("conv is null").select(
        "conv", "turn", "role", nothing.cast("string").alias("new_role"), F.lit("unrepaired").alias("action"),
        F.col("text").alias("rendered"), nothing.cast("long").alias("segment"), nothing.cast("long").alias("place"),
    )
    found = ready.mapInArrow(repair, out).unionByName(apart)
    return found.select(F.col("conv").cast(kind).alias("conv_id"), *out.names[1:])


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of the conversations, with its repaired role and its part of the training text."""
    return format_chats(table(spark, tables_dir, "conversations"))
