"""Online Viterbi decoding, which emits the best path incrementally (Šrámek et al., 2007).

The minimum-cost path to each state is its *survivor path*. Survivors share a reference-counted tree of backpointers,
so a branch is freed as soon as no survivor uses it. When only one node remains at the oldest step, all survivors pass
through it, so it belongs to the result regardless of later input. Memory is therefore only needed for the steps that
are still undecided, and no decision is ever forced.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A trellis edge from a ``source`` state to a ``target`` state."""

    source: int
    target: int
    cost: int
    label: Any


@dataclass(slots=True, eq=False)
class _Node:
    parent: "_Node | None"
    label: Any
    references: int = 1


class ViterbiDecoder:
    """Find the minimum-cost path from a ``start`` state, breaking ties in lexicographic order.

    Survivors are kept sorted by their full undecided suffixes. Two extended paths therefore compare by survivor order,
    or by transition order if they extend the same survivor. This breaks ties at the first difference, however far
    back it is, without traversing the tree.

    ``slack`` is the beam width: survivors whose cost exceeds the minimum by more than this are pruned. Pruning is exact
    if the states' future costs differ by at most ``slack``, and it stops states that are never re-entered from blocking
    all output.
    """

    def __init__(self, start: int, slack: float):
        self._slack = slack
        self._tips: list[tuple[int, int, _Node | None]] = [(start, 0, None)]
        self._undecided: deque[list[_Node]] = deque()

    def __len__(self) -> int:
        """Return the number of undecided steps."""
        return len(self._undecided)

    def advance(self, transitions: Sequence[Transition]) -> list[Any]:
        """Process one step and return the newly finalised labels. ``transitions`` must be in lexicographic order."""
        best = {}
        for state, path_cost, node in self._tips:
            for source, target, cost, label in transitions:
                if source == state and (
                    target not in best or path_cost + cost < best[target][0]
                ):
                    # Reinsert the key so that dict order matches the order in which the best paths were found.
                    best.pop(target, None)
                    best[target] = path_cost + cost, node, label
        cutoff = min(cost for cost, _, _ in best.values()) + self._slack
        tips = [
            (state, cost, _Node(parent, label))
            for state, (cost, parent, label) in best.items()
            if cost <= cutoff
        ]
        for _, _, node in tips:
            if node.parent:
                node.parent.references += 1
        for _, _, node in self._tips:
            self._release(node)
        self._tips = tips
        self._undecided.append([node for _, _, node in tips])
        return list(self._coalesced())

    @staticmethod
    def _release(node: _Node | None) -> None:
        while node:
            node.references -= 1
            node = None if node.references else node.parent

    def _coalesced(self) -> Iterator[Any]:
        while self._undecided:
            ancestor, *other_ancestors = (
                node for node in self._undecided[0] if node.references
            )
            if other_ancestors:
                return
            self._undecided.popleft()
            ancestor.parent = None
            yield ancestor.label

    def follow(self, steps: Iterable[Sequence[Transition]]) -> list[Any]:
        """Call ``advance`` for each step and return all newly finalised labels."""
        return [label for transitions in steps for label in self.advance(transitions)]

    def endings(self) -> Iterator[tuple[int, int, list[Any]]]:
        """Yield each survivor's state, cost and undecided labels, in lexicographic order."""
        for state, cost, node in self._tips:
            labels = []
            for _ in self._undecided:
                labels.append(node.label)
                node = node.parent
            yield state, cost, labels[::-1]
