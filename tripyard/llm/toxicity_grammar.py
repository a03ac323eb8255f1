"""A grammar of toxic clauses, composed from five weighted finite-state transducers.

Each transition reads one symbol and emits one. Words are encoded as :class:`Symbol` values. The
target, insult and threat transducers turn the word that completes a toxic phrase into ``MATCH``,
and the negation and reported-speech transducers down-weight it. Weights multiply along the path.
See Mohri, "Finite-State Transducers in Language and Speech Processing" (1997).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

Symbol = IntEnum(
    "Symbol",
    "WORD STOP QUOTE LINK TARGET INTENT NOT SAY HARM SLUR AIMED_SLUR MATCH",
    start=0,
)

# Punctuation and English words that determine the structure of a clause.
FUNCTION_WORDS = {
    Symbol.STOP: [".", "!", "?", ";", "\n", "but"],
    Symbol.QUOTE: ['"'],
    Symbol.LINK: "a an the are is am was were be to so such all of very really".split(),
    Symbol.TARGET: "you u your yourself yourselves you're he she they him her them".split(),
    Symbol.INTENT: "will shall gonna going should i'll we'll deserve deserves go".split(),
    Symbol.NOT: "not no never nobody isn't aren't wasn't weren't won't don't wouldn't".split(),
    Symbol.SAY: "said says say called calls wrote told claimed quoted shouted alleged".split(),
    Symbol.HARM: "kill hurt murder stab shoot strangle punch beat destroy die suffer".split(),
}
# Number of words after a cue that fall within its scope. LINK words are not counted.
_CUE_WINDOW = 3


@dataclass(frozen=True)
class ClauseWeights:
    """The probability that each pattern is abusive, and multipliers for its context."""

    bare_insult: float = 0.4
    aimed_insult: float = 0.95
    harm_to_target: float = 0.25
    threat: float = 0.9
    negated: float = 0.1
    reported: float = 0.25


class Arc(NamedTuple):
    """A transducer transition: the next state, the output symbol and the weight."""

    state: Hashable
    symbol: int
    weight: float = 1.0


class Transducer(NamedTuple):
    """A deterministic weighted transducer, stored as ``arcs[state][symbol]``. Starts in state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start``."""
        states, arcs = [start], []
        for state in states:
            row = [transition(state, symbol) for symbol in Symbol]
            states += dict.fromkeys(arc.state for arc in row if arc.state not in states)
            arcs.append(
                [
                    Arc(states.index(next_state), int(output), weight)
                    for next_state, output, weight in row
                ]
            )
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding the output of this one into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.symbol]
            return Arc(
                (first.state, second.state), second.symbol, first.weight * second.weight
            )

        return Transducer.of((0, 0), transition)


def build_clause_grammar(weights: ClauseWeights = ClauseWeights()) -> Transducer:
    """Compose the full grammar. Run it from the start state for each clause."""
    stages = [
        (0, _target_arc),
        (0, _insult_arc),
        ((0, 0), _threat_arc),
        (0, _negation_arc),
        (False, _reported_speech_arc),
    ]
    return reduce(
        Transducer.then,
        (
            Transducer.of(start, partial(transition, weights))
            for start, transition in stages
        ),
    )


def _update_cue_window(cue: Symbol, reach: int, symbol: Symbol) -> int:
    """Return the number of words left in the cue's window after reading ``symbol``."""
    if symbol == cue:
        return _CUE_WINDOW
    return reach if symbol == Symbol.LINK else max(reach - 1, 0)


def _target_arc(_: ClauseWeights, reach: int, symbol: Symbol) -> Arc:
    """Rewrite ``SLUR`` to ``AIMED_SLUR`` within the cue window of a ``TARGET``."""
    is_targeted = reach and symbol == Symbol.SLUR
    return Arc(
        _update_cue_window(Symbol.TARGET, reach, symbol),
        Symbol.AIMED_SLUR if is_targeted else symbol,
    )


def _insult_arc(weights: ClauseWeights, state: int, symbol: Symbol) -> Arc:
    """Emit ``MATCH`` for a slur, weighted by whether it targets a person."""
    weight = {
        Symbol.SLUR: weights.bare_insult,
        Symbol.AIMED_SLUR: weights.aimed_insult,
    }.get(symbol)
    return Arc(state, symbol) if weight is None else Arc(state, Symbol.MATCH, weight)


def _threat_arc(
    weights: ClauseWeights, state: tuple[int, float], symbol: Symbol
) -> Arc:
    """Emit ``MATCH`` for ``HARM`` then ``TARGET``, weighted by whether ``INTENT`` precedes them."""
    intent_window, pending_weight = state
    if symbol == Symbol.TARGET and pending_weight:
        return Arc((0, 0), Symbol.MATCH, pending_weight)
    if symbol == Symbol.HARM:
        pending_weight = weights.threat if intent_window else weights.harm_to_target
    elif symbol != Symbol.LINK:
        pending_weight = 0
    return Arc(
        (_update_cue_window(Symbol.INTENT, intent_window, symbol), pending_weight),
        symbol,
    )


def _negation_arc(weights: ClauseWeights, reach: int, symbol: Symbol) -> Arc:
    """Down-weight a match within the cue window of a negation."""
    weight = weights.negated if reach and symbol == Symbol.MATCH else 1.0
    return Arc(_update_cue_window(Symbol.NOT, reach, symbol), symbol, weight)


def _reported_speech_arc(weights: ClauseWeights, reported: bool, symbol: Symbol) -> Arc:
    """Down-weight a match that follows a reporting verb or quotation mark as reported speech."""
    weight = weights.reported if reported and symbol == Symbol.MATCH else 1.0
    return Arc(reported or symbol in (Symbol.SAY, Symbol.QUOTE), symbol, weight)
