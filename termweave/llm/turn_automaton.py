"""A state machine for valid chat role sequences, with minimum-cost repair of invalid ones.

The state is the role of the last message. Each turn maps to a matrix of state transition costs, and so does any
sequence of turns, so the segments of a long conversation can be processed independently and combined afterwards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

STATES = ("start", "system", "user", "assistant", "tool")
START_STATE = STATES.index("start")
FINAL_STATE = "assistant"
# The roles that may follow each state.
ALLOWED_TRANSITIONS = {
    "start": ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}
# Other names that chat exports use for these roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting an empty one, and changing or inferring a role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    guess: float = 0.5


class RepairStep(NamedTuple):
    cost: float
    is_merged: bool = False
    is_relabelled: bool = False
    inserted: tuple[str, ...] = ()


class TurnAutomaton:
    """``steps[role][s][t]`` is the minimum-cost repair step from state ``s`` to state ``t`` for a turn of that role."""

    def __init__(self, costs: RepairCosts):
        self.steps = {
            role: [
                [
                    _cheapest_step(role, from_state, to_state, costs)
                    for to_state in STATES
                ]
                for from_state in STATES
            ]
            for role in (None, *STATES[1:])
        }
        self.matrices = {
            role: np.array([[s.cost for s in row] for row in rows])
            for role, rows in self.steps.items()
        }
        self.endings = [
            (
                ()
                if state == FINAL_STATE
                else (*_find_filler_roles(state, FINAL_STATE), FINAL_STATE)
            )
            for state in STATES
        ]
        self.ending_costs = np.array(
            [costs.insert * len(ending) for ending in self.endings]
        )

    def cheapest_states(
        self, matrices: Sequence[np.ndarray], start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost (Viterbi) path of states before, between and after the matrices.

        If ``end_state`` is None, the conversation ends here and the ending costs are included.
        """
        path_costs = np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)
        backpointers = []
        for matrix in matrices:
            candidate_costs = path_costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = candidate_costs.min(axis=0)
        states = [
            (
                int((path_costs + self.ending_costs).argmin())
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def normalize_role(role: str | None) -> str | None:
    """Return the canonical role for a name or alias, or None if it is not recognised."""
    name = (role or "").strip().lower()
    return name if name in STATES[1:] else ROLE_ALIASES.get(name)


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of the matrices: the minimum cost between each pair of states across all of them."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


def _cheapest_step(
    role: str | None, from_state: str, to_state: str, costs: RepairCosts
) -> RepairStep:
    # Never relabel a turn as a system instruction or tool output.
    if role != to_state and to_state not in ("user", "assistant"):
        return RepairStep(math.inf)
    role_cost = 0.0 if role == to_state else costs.relabel if role else costs.guess
    candidates = (
        [RepairStep(role_cost + costs.merge, True, role != to_state)]
        if from_state == to_state
        else []
    )
    if (inserted := _find_filler_roles(from_state, to_state)) is not None:
        candidates.append(
            RepairStep(
                role_cost + costs.insert * len(inserted),
                False,
                role != to_state,
                inserted,
            )
        )
    return min(candidates, default=RepairStep(math.inf))


def _find_filler_roles(from_state: str, to_state: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert so that ``to_state`` can follow ``from_state``, if one exists."""
    paths = [(from_state,)]
    for path in paths:
        if to_state in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, role) for role in ALLOWED_TRANSITIONS[path[-1]] if role not in path
        ]
    return None
