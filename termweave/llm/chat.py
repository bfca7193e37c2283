"""Render conversations for training, after applying the minimum-cost repair that makes their role sequence valid.

No task collects an entire conversation of unbounded length. Long conversations are split into parts, each part is
reduced to a cost matrix, and a tree reduction over these matrices resolves the state at every part boundary. The
repair is still optimal for the conversation as a whole.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import Columns, apply_row_udf
from termweave.llm.turn_automaton import (
    START_STATE,
    STATES,
    RepairCosts,
    TurnAutomaton,
    min_plus_product,
    normalize_role,
)
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize
from termweave.operators.ranking import with_group_index

TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
RENDERED_SCHEMA = (
    "text string, assistant_spans array<struct<start: int, stop: int>>, roles array<string>, n_turns int,"
    " n_merged int, n_relabelled int, n_inserted int, cost double, has_marker boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the separator placed between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``. No text is lost or reordered.

    A valid conversation has an optional system message followed by alternating user and assistant messages, and ends
    with the assistant. Tool results must appear between two assistant messages. Returns one row per ``conv_id`` and
    zero-based ``part`` of up to ``part_turns`` turns; concatenating the parts' ``text`` in order gives the full
    conversation. ``assistant_spans`` holds the code point offsets of the assistant turns in a part, and ``roles`` the
    roles of the messages that start in it. The counts and ``cost`` describe the repair; ``has_marker`` flags parts
    in which a turn's own text contains one of the template's markers.

    Duplicate rows are dropped. Turns with a null number sort last, and ties are broken by role and then text. Null
    text is treated as empty, null or unknown roles are inferred, and rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input gives an empty result.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    automaton = TurnAutomaton(costs)
    normalized = turns.select(
        F.to_json(F.struct("conv_id")).alias("key"),
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.col("role").cast("string")).alias("role"),
        F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
            "text"
        ),
    )
    long_convs = materialize(
        normalized.groupBy("key").count().filter(F.col("count") > part_turns),
        most=F.max("count"),
    )
    parts = _with_default_boundary_states(
        _collect_turns(
            skew_aware_join(normalized, long_convs, ["key"], "left_anti"),
            F.lit(0).cast("long"),
        )
    )
    if long_convs.n_rows:
        indexed = with_group_index(
            skew_aware_join(normalized, long_convs, ["key"], "left_semi").distinct(),
            ["key"],
            TURN_SORT_COLUMNS,
            "place",
        )
        long_parts = checkpoint(
            _collect_turns(indexed, F.expr(f"place div {part_turns}"))
        )
        cost_cols = apply_row_udf(
            partial(_turns_cost_matrix, automaton), "matrix array<double>", "turns.role"
        )
        matrices = long_parts.select("key", "part", cost_cols["matrix"].alias("matrix"))
        states = _resolve_boundary_states(
            matrices,
            math.ceil(long_convs.totals["most"] / part_turns),
            part_turns,
            automaton,
        )
        parts = parts.unionByName(long_parts.join(states, ["key", "part"]))
    rendered = apply_row_udf(
        partial(_render_turns, automaton, template),
        RENDERED_SCHEMA,
        "turns.role",
        "turns.text",
        "first",
        "last",
    )
    return parts.select(
        "conv_id", "part", *(value.alias(name) for name, value in rendered.items())
    )


def _collect_turns(df: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*TURN_SORT_COLUMNS)))
    return (
        df.withColumn("part", part)
        .groupBy("key", "conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"first": F.lit(START_STATE), "last": F.lit(None).cast("int")}
    )


def _resolve_boundary_states(
    matrices: DataFrame, n_parts: int, fan_in: int, automaton: TurnAutomaton
) -> DataFrame:
    """Return the ``first`` and ``last`` state of each part; ``last`` is null for a conversation's final part."""
    if n_parts <= 1:
        return _with_default_boundary_states(matrices.select("key", "part"))
    children = F.sort_array(
        F.collect_list(F.struct(F.col("part").alias("child"), "matrix"))
    ).alias("children")
    groups = matrices.groupBy("key", F.expr(f"part div {fan_in}").alias("group")).agg(
        children
    )
    groups = checkpoint(groups.withColumnRenamed("group", "part"))
    combined_matrix = apply_row_udf(
        _combine_cost_matrices, "matrix array<double>", "children.matrix"
    )["matrix"].alias("matrix")
    parent_states = _resolve_boundary_states(
        groups.select("key", "part", combined_matrix),
        math.ceil(n_parts / fan_in),
        fan_in,
        automaton,
    )
    schema = "parts array<struct<part: long, first: int, last: int>>"
    child_states = apply_row_udf(
        partial(_split_states, automaton),
        schema,
        "children.child",
        "children.matrix",
        "first",
        "last",
    )
    return (
        groups.join(parent_states, ["key", "part"])
        .withColumns(child_states)
        .select("key", F.inline("parts"))
    )


def _turns_cost_matrix(automaton: TurnAutomaton, roles: list[str | None]) -> Columns:
    return {
        "matrix": min_plus_product(
            [automaton.matrices[normalize_role(role)] for role in roles]
        ).ravel()
    }


def _combine_cost_matrices(matrices: list[list[float]]) -> Columns:
    return {"matrix": min_plus_product(_reshape_cost_matrices(matrices)).ravel()}


def _split_states(
    automaton: TurnAutomaton,
    parts: list[int],
    matrices: list,
    first: int,
    last: int | None,
) -> Columns:
    states = automaton.cheapest_states(_reshape_cost_matrices(matrices), first, last)
    return {"parts": list(zip(parts, states, [*states[1:-1], last]))}


def _reshape_cost_matrices(matrices: list[list[float]]) -> np.ndarray:
    return np.reshape(matrices, (-1, len(STATES), len(STATES)))


def _render_turns(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    raw_roles: list,
    texts: list[str],
    first: int,
    last: int | None,
) -> Columns:
    input_roles = [normalize_role(raw_role) for raw_role in raw_roles]
    states = automaton.cheapest_states(
        [automaton.matrices[role] for role in input_roles], first, last
    )
    steps = [
        automaton.steps[role][from_state][to_state]
        for role, (from_state, to_state) in zip(input_roles, pairwise(states))
    ]
    trailing_roles = automaton.endings[states[-1]] if last is None else ()

    repaired_turns = []
    for step, state, text in zip(steps, states[1:], texts):
        repaired_turns += [
            *((role, False, "") for role in step.inserted),
            (STATES[state], step.is_merged, text),
        ]
    repaired_turns += [(role, False, "") for role in trailing_roles]

    segments, spans, length = [], [], 0
    for role, is_merged, text in repaired_turns:
        closing = template.closing if segments or first != START_STATE else ""
        segments.append(
            (
                template.separator
                if is_merged
                else closing + template.opening.format(role=role)
            )
            + text
        )
        length += len(segments[-1])
        if role == "assistant" and text:
            spans.append((length - len(text), length))
    return {
        "text": "".join(segments) + (template.closing if last is None else ""),
        "assistant_spans": spans,
        "roles": [role for role, is_merged, _ in repaired_turns if not is_merged],
        "n_turns": len(steps),
        "n_merged": sum(step.is_merged for step in steps),
        "n_relabelled": sum(step.is_relabelled for step in steps),
        "n_inserted": len(repaired_turns) - len(steps),
        "cost": sum(step.cost for step in steps)
        + (automaton.ending_costs[states[-1]] if last is None else 0.0),
        "has_marker": any(
            marker in text for text in texts for marker in template.markers
        ),
    }
