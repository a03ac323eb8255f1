"""Detect and mask credentials, using a single automaton for all rules.

The rules are compiled before the job runs. One pass over the bytes finds the end offsets of every
rule's matches; per-rule automata then run only near those offsets to find where each match starts.
Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tripyard.llm.automaton import (
    BARRIER_BYTE,
    START_STATE,
    compile_patterns,
    iter_set_bits,
)
from tripyard.llm.texts import (
    map_text_blocks,
    to_code_point_offsets,
    group_values_by_owner,
    replace_spans,
    to_valid_utf8,
    get_utf8_buffers,
    with_new_text,
)


class SecretRule(NamedTuple):
    """A detection rule: the ``secret`` pattern directly after the longest match of ``context``.

    Matches are leftmost-longest and do not overlap within a kind. Matches whose secret is shorter
    than ``min_bytes`` are then dropped. A span covers only the secret, or the whole match if
    ``with_context`` is set.
    """

    kind: str
    secret: str
    context: str = ""
    min_bytes: int = 1
    with_context: bool = False


# Values assigned to a password-like name, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_bytes=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", context=r"KEY-----", secret=r"[A-Za-z0-9+/=\r\n]+", min_bytes=60
    ),
    SecretRule(
        "bearer", context=r"Bearer ", secret=r"[A-Za-z0-9+/_.=-]+", min_bytes=24
    ),
    SecretRule(
        "service", r"(gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]+", min_bytes=26
    ),
)
RULES = BASE_RULES + FORMAT_RULES
MASK = "[SECRET]"


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by start, then by rule,
    and different kinds may overlap. A null or empty text has no secrets. All rows are preserved,
    including duplicates, and an existing ``secrets`` column is replaced.
    """
    spans = _scan_text_column(
        Scanner.spans, rules, "array<struct<kind string, start long, end long>>"
    )
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, and update ``n_chars``.

    Overlapping secrets share one mask. All rows and other columns are preserved. Texts without
    secrets, including empty and null ones, are unchanged.
    """
    return with_new_text(
        docs, _scan_text_column(partial(Scanner.masked, mask=mask), rules, "string")
    )


def _scan_text_column(
    method: Callable, rules: Sequence[SecretRule], result_type: str
) -> Column:
    scan_block = partial(method, compiled_scanner(tuple(rules)))
    return map_text_blocks(scan_block, result_type, to_valid_utf8())


@cache
def compiled_scanner(rules: tuple[SecretRule, ...]) -> Scanner:
    """Return the scanner for ``rules``, compiled once per process."""
    return Scanner(rules)


class _MatchResolver:
    """Resolves one rule's match end offsets into secret spans."""

    def __init__(self, rule: SecretRule) -> None:
        self.pattern = f"(?:{rule.context})(?:{rule.secret})"
        self._min_bytes = rule.min_bytes
        self._with_context = rule.with_context
        self._backward = compile_patterns([self.pattern], anywhere=True, backward=True)
        self._forward = compile_patterns([self.pattern])
        self._context = compile_patterns([rule.context])
        if self._forward.accepts[START_STATE]:
            raise ValueError(f"the rule {rule.kind} matches the empty text")

    def secrets(self, data: bytes, ends: list[int]) -> Iterator[tuple[int, int]]:
        end = 0
        for start in reversed(self._starts(data, ends)):
            if start >= end:
                end = self._forward.longest_match(data, start, len(data))
                secret_start = self._context.longest_match(data, start, end - 1)
                if end - secret_start >= self._min_bytes:
                    yield (start if self._with_context else secret_start), end

    def _starts(self, data: bytes, ends: list[int]) -> list[int]:
        """Return match start offsets in descending order.

        Only bytes near a match are read, each at most once.
        """
        starts, pos = [], len(data)
        for end in reversed(ends):
            if end > pos:
                continue
            state = START_STATE
            for pos in range(end - 1, -1, -1):
                state = self._backward.step(state, data[pos])
                if state == START_STATE:
                    break
                if self._backward.accepts.item(state):
                    starts.append(pos)
        return starts


class Scanner:
    """Scans blocks of texts for secrets, matching all rules at once."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._resolvers = [_MatchResolver(rule) for rule in rules]
        self._combined = compile_patterns(
            [r.pattern for r in self._resolvers], anywhere=True
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return the secret spans in each text."""
        data, offsets = get_utf8_buffers(texts)
        matches = sorted(
            self._secrets(np.insert(data, offsets[1:], BARRIER_BYTE).tobytes())
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T
        row_ids = np.searchsorted(offsets[1:] + np.arange(len(texts)), starts)
        char_offsets = to_code_point_offsets(
            texts, row_ids, np.stack((starts, ends)) - row_ids
        )
        fields = [self._kinds.take(rule_ids), *char_offsets]
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return group_values_by_owner(spans, row_ids, len(texts))

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return each text with its secrets masked, or null if it has none."""
        masked_texts = [
            replace_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in zip(texts, self.spans(texts).to_pylist())
        ]
        return pa.array(masked_texts, pa.string())

    def _secrets(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self._combined.scan(data)
        accepts = self._combined.accepts
        positions = np.flatnonzero((accepts != 0).take(states))
        ends: list[list[int]] = [[] for _ in self._resolvers]
        for pos, rule_bitmask in zip(positions.tolist(), accepts[states[positions]]):
            for rule_id in iter_set_bits(rule_bitmask):
                ends[rule_id].append(pos + 1)
        for rule_id, resolver in enumerate(self._resolvers):
            for start, end in resolver.secrets(data, ends[rule_id]):
                yield start, rule_id, end
