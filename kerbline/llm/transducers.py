"""Deterministic weighted finite-state transducers over the probability semiring."""

from collections.abc import Callable, Collection, Hashable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and a multiplicative weight."""

    state: Hashable
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps (state, symbol) to an arc."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding `first`'s output to `second` and multiplying weights."""

    def step(state: tuple[Hashable, Hashable], symbol: str) -> Arc:
        arc1 = first.step(state[0], symbol)
        arc2 = second.step(state[1], arc1.output)
        return Arc((arc1.state, arc2.state), arc2.output, arc1.weight * arc2.weight)

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer, alphabet: Collection[str]
) -> list[dict[str, Arc]]:
    """Return the arcs of all reachable states, indexed by state id. The start state has id 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = {symbol: transducer.step(state, symbol) for symbol in alphabet}
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
        )
    return table
