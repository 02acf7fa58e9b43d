"""Online Viterbi search that emits labels incrementally as survivor paths coalesce.

Each state keeps only its lowest-cost path, the survivor. Survivors form a reference-counted tree
of back pointers, so a branch is freed as soon as it has no survivors. The prefix up to the
survivors' lowest common ancestor is final, so it is emitted and discarded
(Šrámek et al., "On-line Viterbi Algorithm for Analysis of Long Biological Sequences", 2007).
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to ``state`` with a ``cost``, recorded in the path as ``label``."""

    state: int
    cost: int
    label: object


@dataclass(eq=False, slots=True)
class _Node:
    label: object
    parent: "_Node | None"
    children: list["_Node"] = field(default_factory=list)
    # Reference count: one per child, plus one if a survivor path ends at this node.
    references: int = 1


class Trellis:
    """Tracks the survivor paths of a Viterbi search from the initial state ``start``.

    Cost ties go to the path that takes the preferred transition where the paths first diverge.
    Survivors are kept in this order over their full unresolved suffixes, so ties are broken
    without traversing those suffixes again.

    The remaining cost from any two states must differ by at most ``margin``. A survivor that
    exceeds the best cost by more than that can never win, and is pruned so the rest can coalesce.
    """

    def __init__(self, start: int, margin: int) -> None:
        self._root = _Node(None, None)
        self._survivors = [(start, 0, self._root)]
        self._margin = margin
        self.nodes = 1

    def advance(self, get_transitions: Callable[[int], Iterable[Transition]]) -> list:
        """Advance one step and return the newly finalized labels.

        ``get_transitions`` must return each state's transitions in order of preference.
        """
        best_by_state: dict[int, tuple] = {}
        for rank, (state, cost, node) in enumerate(self._survivors):
            for preference, transition in enumerate(get_transitions(state)):
                if (
                    transition.state not in best_by_state
                    or cost + transition.cost < best_by_state[transition.state][2]
                ):
                    best_by_state[transition.state] = (
                        rank,
                        preference,
                        cost + transition.cost,
                        transition,
                        node,
                    )
        max_cost = (
            min(candidate[2] for candidate in best_by_state.values()) + self._margin
        )
        previous_survivors, self._survivors = self._survivors, []
        for _, _, cost, transition, parent in sorted(best_by_state.values()):
            if cost <= max_cost:
                self._survivors.append(
                    (transition.state, cost, self._attach(transition.label, parent))
                )
        for _, _, node in previous_survivors:
            self._release(node)
        return self._coalesce()

    def finish(self, final_costs: Mapping[int, int]) -> list[tuple[int, int, list]]:
        """Return (cost, state, pending labels) per survivor in a final state, preferred first."""
        return [
            (cost + final_costs[state], state, self._unsettled(node))
            for state, cost, node in self._survivors
            if state in final_costs
        ]

    def _attach(self, label: object, parent: _Node) -> _Node:
        parent.children.append(child := _Node(label, parent))
        parent.references += 1
        self.nodes += 1
        return child

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.nodes -= 1

    def _coalesce(self) -> list:
        finalized_labels = []
        while self._root.references == 1 and self._root.children:
            (self._root,) = self._root.children
            self._root.parent = None
            self.nodes -= 1
            finalized_labels.append(self._root.label)
        return finalized_labels

    def _unsettled(self, node: _Node) -> list:
        labels = []
        while node is not self._root:
            labels.append(node.label)
            node = node.parent
        return labels[::-1]
