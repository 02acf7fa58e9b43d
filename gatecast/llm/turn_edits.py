"""Find the minimum-cost edits that make a sequence of turns a valid conversation.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Each turn is represented by its role initial and a one-character fault code. Edits are encoded as
K (keep), R (change the role), D (delete) and I (insert an empty turn). Cost ties go to the edit
script that sorts first in ASCII order.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, partial
from typing import NamedTuple

from gatecast.llm.trellis import Transition, Trellis

# The state tracks the role of the last turn in the repaired output.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# Maps each state to the expected role and the resulting next state.
_EXPECTED_TURN_BY_STATE = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# Maps each state to the insertions needed to complete the conversation.
_CLOSING_EDITS_BY_STATE = {
    START: "",
    AFTER_SYSTEM: "II",
    AFTER_USER: "I",
    AFTER_ASSISTANT: "",
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; retaining a truncated turn adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion may not be free."
            )

    @property
    def margin(self) -> int:
        """Pruning margin: two insertions to complete any exchange, plus deleting a system turn."""
        return 2 * self.insert + self.delete


class RepairResult(NamedTuple):
    """An edit script and its cost, with each output turn's input index and new role.

    The index is None for inserted turns, and the role is None for turns kept unchanged.
    """

    cost: int
    audit: str
    sources: list[int | None]
    roles: list[str | None]


class SegmentTransition(NamedTuple):
    """The minimum cost of traversing a segment from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


class EditSolver:
    """Finds minimum-cost edit scripts for the given ``costs``."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self.costs = costs
        self._moves = cache(self._moves_over)

    def repair(
        self,
        role_initials: str,
        faults: str,
        entry_state: int = START,
        exit_state: int | None = None,
    ) -> RepairResult:
        """Return the minimum-cost repair from ``entry_state`` to ``exit_state``.

        If ``exit_state`` is None, the repair completes the conversation.
        """
        trellis, finalized_edits = self.search(role_initials, faults, entry_state)
        closing_edits = (
            _CLOSING_EDITS_BY_STATE if exit_state is None else {exit_state: ""}
        )
        candidates = trellis.finish(
            {s: len(edits) * self.costs.insert for s, edits in closing_edits.items()}
        )
        cost, remaining_edits = min(
            (cost, "".join(labels) + closing_edits[s]) for cost, s, labels in candidates
        )
        edit_script = "".join(finalized_edits) + remaining_edits
        turns = list(_apply_edits(edit_script, role_initials, entry_state))
        return RepairResult(
            cost,
            edit_script,
            [source for source, _ in turns],
            [role for _, role in turns],
        )

    def crossings(self, role_initials: str, faults: str) -> list[SegmentTransition]:
        """Summarize a segment as entry-to-exit transitions, in preference order per entry state."""
        final_costs = dict.fromkeys(STATES, 0)
        return [
            SegmentTransition(entry_state, exit_state, cost)
            for entry_state in STATES
            for cost, exit_state, _ in self.search(role_initials, faults, entry_state)[
                0
            ].finish(final_costs)
        ]

    def route(
        self, segments: Iterable[Sequence[SegmentTransition]]
    ) -> Iterator[SegmentTransition]:
        """Yield the optimal repair's transition for each segment as soon as it is finalized."""
        trellis = Trellis(START, self.costs.margin)
        for segment in segments:
            transitions_by_state = [
                [Transition(t.exit, t.cost, t) for t in segment if t.entry == s]
                for s in STATES
            ]
            yield from trellis.advance(transitions_by_state.__getitem__)
        candidates = trellis.finish(
            {
                s: len(edits) * self.costs.insert
                for s, edits in _CLOSING_EDITS_BY_STATE.items()
            }
        )
        yield from min(candidates, key=lambda candidate: candidate[0])[2]

    def search(
        self, role_initials: str, faults: str, entry_state: int = START
    ) -> tuple[Trellis, list[str]]:
        """Run the Viterbi search over all turns and return the trellis and the finalized edits."""
        trellis = Trellis(entry_state, self.costs.margin)
        finalized_edits = []
        for role_initial, fault in zip(role_initials, faults, strict=True):
            finalized_edits += trellis.advance(
                partial(self._moves, role_initial, fault)
            )
        return trellis, finalized_edits

    def _moves_over(
        self, role_initial: str, fault: str, state: int
    ) -> list[Transition]:
        """Return the transitions that consume one turn after 0-2 insertions, sorted by label."""
        costs, transitions = self.costs, []
        for insertions in ("", "I", "II"):
            base_cost, (expected_role, next_state) = (
                len(insertions) * costs.insert,
                _EXPECTED_TURN_BY_STATE[state],
            )
            transitions.append(
                Transition(state, base_cost + costs.delete, insertions + "D")
            )
            if fault not in (BLANK, DUPLICATE):
                base_cost += costs.truncated * (fault == TRUNCATED)
                transitions.append(
                    Transition(next_state, base_cost + costs.rerole, insertions + "R")
                )
                if role_initial == expected_role[0]:
                    transitions.append(
                        Transition(next_state, base_cost, insertions + "K")
                    )
                elif role_initial == "s" and state == START:
                    transitions.append(
                        Transition(AFTER_SYSTEM, base_cost, insertions + "K")
                    )
            state = next_state
        return sorted(transitions, key=lambda transition: transition.label)


def _apply_edits(
    edit_script: str, role_initials: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    position = 0
    for edit in edit_script:
        if edit == "K" and role_initials[position] == "s":
            state = AFTER_SYSTEM
            yield position, None
        elif edit != "D":
            role, state = _EXPECTED_TURN_BY_STATE[state]
            yield None if edit == "I" else position, None if edit == "K" else role
        position += edit != "I"
