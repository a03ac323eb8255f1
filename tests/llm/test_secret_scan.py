"""Test the automaton and secret detection against Python's ``re`` module.

All credentials in this file are fake test data.
"""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, edge_case_documents, sha256, table
from tests.support import assert_same_rows, get_physical_plan
from tripyard.llm import queries
from tripyard.llm.automaton import START_STATE, compile_patterns
from tripyard.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    compiled_scanner,
    find_secrets,
    mask_secrets,
)

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Each entry is (kind, regex, capture group of the secret, minimum secret length).
BASE_PATTERNS = [
    ("assign", rf"{ASSIGNMENT}([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    *"password TOKEN Api_Key apikey secret AKIA = : \" ' é 😀 - x".split(),
    *(" ", "\n", "0123abcd", "ABCDEFG7", "deadbeefdeadbee", " " * 600, "f" * 600),
]


def base_secrets(text, with_context=False):
    matches = [
        (match.start(0 if with_context else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_single_pass_scan_matches_per_rule_regexes(texts):
    actual = compiled_scanner(BASE_RULES).spans(pa.array(texts)).to_pylist()
    assert [[tuple(s.values()) for s in spans] for spans in actual] == list(
        map(base_secrets, texts)
    )


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}c?", "(?i:A[^b])+.", "(ab|a)(c|bc){0,2}"]
)
def test_forward_and_backward_automata_match_regex(pattern):
    forward = compile_patterns([pattern])
    backward = compile_patterns([pattern], backward=True)
    for number in range(1, 4**6):
        word = (
            np.base_repr(number, 4)
            .replace("0", "")
            .translate(str.maketrans("123", "abc"))
        )
        for automaton, data in ((forward, word), (backward, word[::-1])):
            state = START_STATE
            for byte in data.encode():
                state = automaton.step(state, byte)
            assert automaton.accepts[state] == bool(re.fullmatch(pattern, word))


def test_automata_are_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).transitions) == 4
    assert len(compile_patterns(["(aa*|a+a?)b|a*ab"]).transitions) == 4


@pytest.mark.parametrize("secret", [r"(a)\1", "a(?=b)", "a+?", "a*"])
def test_rejects_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        compiled_scanner((SecretRule("bad", secret),))


def test_secret_query_matches_regex_reference(spark, medium_dir):
    expected = []
    for row in table(medium_dir, "documents"):
        spans = base_secrets(row["text"], with_context=True)
        counts = [sum(kind == rule.kind for kind, *_ in spans) for rule in BASE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans), serialized_spans)
        )
    result_df = queries.secret_findings(spark, medium_dir)
    assert_same_rows(result_df, expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_secret_query_starts_assignment_spans_at_key_name(spark, tmp_path):
    # Fake credentials mapped to their expected counts, base-rule spans and spans for all rules.
    nested_spans = "assign:3:27,hex:11:27"
    cases = {
        f"é😀 Token: '{'ab12' * 4}'": (1, 0, 1, nested_spans, nested_spans),
        f"api_key=AKIA{'X' * 14}": (
            1,
            1,
            0,
            "assign:0:26,access:8:26",
            "assign:0:26,access:8:26",
        ),
        f"passwd = {'x' * 12}": (1, 0, 0, "assign:0:21", "assign:0:21"),
        f"passwd = {'x' * 11}": (0, 0, 0, "", ""),
        f"Bearer {'Q.' * 15}": (0, 0, 0, "", "bearer:7:37"),
        None: (0, 0, 0, "", ""),
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(base_spans), all_spans)
        for doc_id, (*counts, base_spans, all_spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_secrets_of_every_kind_are_masked_once(spark):
    cases = {
        f"é token: '{'ab12' * 5}' é": "é token: '[SECRET]' é",
        f"AKIA{'X' * 16}.": "[SECRET].",
        f"ghp_{'Zz' * 18} and Bearer {'Q.' * 15}": "[SECRET] and Bearer [SECRET]",
        f"PRIVATE KEY-----\n{'Zm9v' * 16}\n-----END": "PRIVATE KEY-----[SECRET]-----END",
        "token=password = longerthantwelve": "token=password = longerthantwelve",
    }
    docs = documents(spark, cases)
    masked_df = mask_secrets(docs).select("text", "n_chars")
    assert_same_rows(masked_df, [(text, len(text)) for text in cases.values()])
    kinds = {span.kind for row in find_secrets(docs).collect() for span in row.secrets}
    assert kinds == {rule.kind for rule in RULES}


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark, "é" * 1_000_000 + "a" * 100_000)
    spans = [
        [tuple(span) for span in row.secrets] for row in find_secrets(docs).collect()
    ]
    assert sorted(spans) == [[]] * 3 + [[("hex", 1_000_000, 1_100_000)]] * 4
    masked_df = mask_secrets(docs).selectExpr("right(text, 9)", "new")
    assert_same_rows(
        masked_df, [("é[SECRET]", "mine")] * 4 + [(None, "mine")] * 2 + [("", "mine")]
    )
    assert (
        find_secrets(docs.limit(0)).collect()
        == mask_secrets(docs.limit(0)).collect()
        == []
    )
