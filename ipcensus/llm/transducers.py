"""Weighted finite-state transducers that read and write one symbol per transition.

Weights are probabilities: they multiply along a path, and the maximum is taken across paths (the
Viterbi semiring; Mohri, Pereira and Riley, Computer Speech and Language 2002).
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition that emits ``output`` and moves to ``state``."""

    output: str
    state: Hashable
    weight: float = 1.0


class Transducer(NamedTuple):
    """``arcs`` returns a state's transitions for a symbol; ``final`` returns its final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
        for first_arc in first.arcs(state[0], symbol):
            for second_arc in second.arcs(state[1], first_arc.output):
                yield Arc(
                    second_arc.output,
                    (first_arc.state, second_arc.state),
                    first_arc.weight * second_arc.weight,
                )

    def final(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arcs, final)


def tabulate(transducer: Transducer, alphabet: Sequence[str]) -> Transducer:
    """Return an equivalent transducer over ``alphabet`` with a precomputed transition table."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = {}
    for state_id, state in enumerate(states):
        for symbol in alphabet:
            arcs = list(transducer.arcs(state, symbol))
            for arc in arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            table[state_id, symbol] = [
                arc._replace(state=state_ids[arc.state]) for arc in arcs
            ]
    final_weights = [transducer.final(state) for state in states]
    return Transducer(
        0, lambda state, symbol: table[state, symbol], final_weights.__getitem__
    )


def best_path(transducer: Transducer, symbols: Iterable[str]) -> tuple[float, str]:
    """Return the weight and output of the best accepting path; the weight is 0 if there is none."""
    paths = {transducer.start: (1.0, "")}
    for symbol in symbols:
        next_paths = {}
        for state, (weight, output) in paths.items():
            for arc in transducer.arcs(state, symbol):
                path = (weight * arc.weight, output + arc.output)
                next_paths[arc.state] = max(path, next_paths.get(arc.state, path))
        paths = next_paths
    final_paths = [
        (weight * transducer.final(state), output)
        for state, (weight, output) in paths.items()
    ]
    return max(final_paths, default=(0.0, ""))
