"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns are parsed with Python's regex parser, converted to a Glushkov position automaton,
determinised by subset construction and minimised by Moore's partition refinement. Supported syntax
covers literals, character classes, groups, alternation, greedy quantifiers and the ``i`` flag.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Separates texts within a single scan. It never occurs in valid UTF-8 and no pattern matches it.
BARRIER_BYTE = 0xFF
START_STATE = 0
# Bytes per scan lane. All lanes advance by one byte in a single vectorised operation.
_LANE_BYTES = 509


class Automaton(NamedTuple):
    """A table-driven DFA. Bit ``i`` of ``accepts[state]`` is set if pattern ``i`` has matched."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming one byte."""
        return self.transitions.item(state, self.byte_classes[byte])

    def scan(self, data: bytes) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes, each scanned speculatively from the start state. If a lane's
        actual initial state differs, it is rescanned until its states converge with the first pass,
        usually within a few bytes.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        classes = data.translate(self.byte_classes).ljust(
            num_lanes * _LANE_BYTES, b"\0"
        )
        columns = (
            np.frombuffer(classes, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.empty(columns.shape, np.int32)
        current = np.full(num_lanes, START_STATE, np.int32)
        for column, next_states in zip(columns, states):
            current = table.take(
                current * num_classes + column, out=next_states, mode="clip"
            )
        states = states.T.ravel()[: len(data)]
        for lane in np.flatnonzero(current[:-1] != START_STATE).tolist():
            for offset in range((lane + 1) * _LANE_BYTES, len(data)):
                state = self.step(states.item(offset - 1), data[offset])
                if state == states.item(offset):
                    break
                states[offset] = state
        return states

    def longest_match(self, data: bytes, start: int, limit: int) -> int:
        """Return the end offset of the longest match anchored at ``start``, up to ``limit``."""
        state, end = START_STATE, start
        for offset in range(start, limit):
            state = self.step(state, data[offset])
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = offset + 1
        return end


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backward: bool = False
) -> Automaton:
    """Compile all patterns into a single minimal DFA.

    With ``anywhere``, matches can start at any offset. With ``backward``, the DFA expects its
    input in reverse byte order.
    """
    positions = _Positions(backward)
    parse_trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    fragments = [positions.sequence(tree, tree.state.flags) for tree in parse_trees]
    positions.link(
        _ENTRY,
        reduce(_union_fragments, fragments, _NOTHING).first
        | (_ENTRY if anywhere else 0),
    )
    final_masks = [
        fragment.last | (_ENTRY if fragment.may_be_empty else 0)
        for fragment in fragments
    ]

    class_masks = list(dict.fromkeys(positions.reading))
    subsets = [_ENTRY]
    state_ids = {_ENTRY: START_STATE}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            int.__or__, (positions.follow[p] for p in iter_set_bits(subset)), 0
        )
        targets = [reachable & class_mask for class_mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, mask in enumerate(final_masks) if mask & s) for s in subsets
    ]
    return _minimise_automaton(
        bytes(map(class_masks.index, positions.reading)), np.array(transitions), accepts
    )


def iter_set_bits(mask: int) -> Iterator[int]:
    """Yield the indices of the set bits, least significant first."""
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _minimise_automaton(
    byte_classes: bytes, transitions: np.ndarray, accepts: list[int]
) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""

    def assign_group_ids(signatures: Iterable) -> np.ndarray:
        seen: dict = {}
        return np.array(
            [seen.setdefault(sig, len(seen)) for sig in signatures], np.int32
        )

    groups = assign_group_ids(accepts)
    previous_groups = None
    while not np.array_equal(groups, previous_groups):
        state_signatures = np.column_stack((groups, groups[transitions]))
        groups, previous_groups = (
            assign_group_ids(row.tobytes() for row in state_signatures),
            groups,
        )
    _, representatives = np.unique(groups, return_index=True)
    transitions = groups[transitions[representatives]]
    accept_masks = np.array(accepts, object)[representatives]
    is_dead = (transitions == np.arange(len(representatives))[:, None]).all(axis=1) & (
        accept_masks == 0
    )
    dead_state = int(is_dead.argmax()) if is_dead.any() else None
    return Automaton(byte_classes, transitions, accept_masks, dead_state)


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, stored as bitmasks."""

    first: int
    last: int
    may_be_empty: bool


_EMPTY = _Fragment(0, 0, True)
_NOTHING = _Fragment(0, 0, False)
# Bitmask for position 0, which precedes every pattern and matches any byte.
_ENTRY = 1


def _union_fragments(one: _Fragment, other: _Fragment) -> _Fragment:
    return _Fragment(*(left | right for left, right in zip(one, other)))


class _Positions:
    """Glushkov automaton builder tracking the positions that match each byte and the follow sets."""

    def __init__(self, backward: bool) -> None:
        self._direction = -1 if backward else 1
        self.reading = [_ENTRY] * 256
        self.follow = [0]

    def link(self, sources: int, targets: int) -> None:
        for source in iter_set_bits(sources):
            self.follow[source] |= targets

    def sequence(self, nodes: Iterable, flags: int) -> _Fragment:
        fragments = [self._node(opcode, value, flags) for opcode, value in nodes]
        return reduce(self._then, fragments[:: self._direction], _EMPTY)

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        self.link(head.last, tail.first)
        return _Fragment(
            head.first | (tail.first if head.may_be_empty else 0),
            tail.last | (head.last if tail.may_be_empty else 0),
            head.may_be_empty and tail.may_be_empty,
        )

    def _node(self, opcode: int, value: tuple, flags: int) -> _Fragment:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                subpattern = _parser.SubPattern(_parser.State(), [(opcode, value)])
                return self._reader(_compiler.compile(subpattern, flags))
            case _parser.BRANCH:
                return reduce(
                    _union_fragments,
                    (self.sequence(branch, flags) for branch in value[1]),
                )
            case _parser.SUBPATTERN:
                _, added_flags, removed_flags, nodes = value
                return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
            case _parser.MAX_REPEAT:
                return self._repeat(*value, flags)
        raise ValueError(f"a finite automaton cannot express {opcode}")

    def _reader(self, byte_pattern: re.Pattern) -> _Fragment:
        position_mask = 1 << len(self.follow)
        self.follow.append(0)
        for byte in b"".join(byte_pattern.findall(bytes(range(BARRIER_BYTE)))):
            self.reading[byte] |= position_mask
        return _Fragment(position_mask, position_mask, False)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Iterable, flags: int
    ) -> _Fragment:
        tail = _EMPTY
        if max_count == _parser.MAXREPEAT:
            loop = self.sequence(nodes, flags)
            self.link(loop.last, loop.first)
            tail, min_count = (
                (loop, min_count - 1)
                if min_count
                else (_union_fragments(loop, _EMPTY), 0)
            )
        else:
            for _ in range(max_count - min_count):
                tail = _union_fragments(
                    self._then(self.sequence(nodes, flags), tail), _EMPTY
                )
        return reduce(
            self._then, [*(self.sequence(nodes, flags) for _ in range(min_count)), tail]
        )
