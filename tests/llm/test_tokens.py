"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
    sha256,
    table,
)
from tests.support import assert_same_rows, get_physical_plan
from tripyard.llm import bpe, memo, queries
from tripyard.llm.byte_vocabulary import (
    ByteVocabulary,
    PreTokenizer,
    resolve_tokenizer_path,
)
from tripyard.llm.token_counts import (
    count_block,
    count_tokens,
    load_tokenizer,
    get_single_token_strings,
)
from tripyard.operators.frames import create_literal_df

BYTES = resolve_tokenizer_path("byte_bpe_50k.json")
PIECES = resolve_tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [
    *"<|endoftext|> <| <s> </s> <unk> <0x41> ▁ ' 's 'll 're 'S the aaaaaaa ---- 12 é 漢 😀".split(),
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
    ),
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)
LONG_TEXT = f"{prose(0, 50_000)} {'ab' * 50_000}{' ' * 5000}<|endoftext|>"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTES)


@pytest.fixture(scope="module")
def encoder():
    return bpe.PrefixEncoder(ByteVocabulary.read(BYTES))


@pytest.fixture(scope="module", params=[BYTES, PIECES], ids=["bytes", "pieces"])
def path(request):
    return request.param


@pytest.fixture(scope="module")
def library_count(path, library):
    encode = library.encode if path == BYTES else SentencePieceProcessor(PIECES).encode
    return lambda text: len(encode(text or ""))


@pytest.fixture(scope="module")
def counter(path):
    model = load_tokenizer(path)
    return model, get_single_token_strings(model)


@given(TEXTS)
def test_prefix_encoder_matches_reference_token_ids(encoder, library, texts):
    actual = encoder.encode_block(pa.array(texts)).to_pylist()
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenizer_matches_reference_for_all_unicode_characters(library):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code >> 11 != 0x1B
    )
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert PreTokenizer([]).split(pa.array([text]))[0].to_pylist() == expected


@given(TEXTS)
def test_count_block_matches_reference_token_counts(counter, library_count, texts):
    assert count_block(*counter, pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_single_token_strings_skip_bpe_merging(counter, monkeypatch):
    model, single_tokens = counter
    merged = []
    monkeypatch.setattr(
        model, "merge", lambda pieces: merged.extend(pieces) or [9] * len(pieces)
    )
    assert count_block(
        model, single_tokens, pa.array(["the qzxj house qzxj"])
    ).to_pylist() == [20]
    assert merged == [" qzxj"]


def test_memo_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(memo, "MEMO_ENTRIES", 3)
    cache = memo.Memo(str)
    assert [cache[n % 5] for n in range(12)] == list("012340123401") and len(cache) <= 3


def test_token_queries_match_reference_without_shuffle(spark, medium_dir, library):
    sp_model = SentencePieceProcessor(PIECES)
    encoded = []
    counted = []
    for doc_id, text, *_ in (row.values() for row in table(medium_dir, "documents")):
        ids = library.encode(text).ids
        count = len(sp_model.encode(text))
        encoded.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
        counted.append((doc_id, len(text.encode()), count, count > 4096))
    expected_by_query = {
        queries.bpe_round_trip: encoded,
        queries.document_token_counts: counted,
    }
    for query, expected in expected_by_query.items():
        actual = query(spark, medium_dir)
        assert_same_rows(actual, expected)
        assert "Exchange" not in get_physical_plan(actual)


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    partial_char = library.encode("😀").ids[:1]
    id_lists = [
        [],
        [50256, 15496],
        partial_char,
        [*partial_char, 64, *partial_char],
        [64, 60_000],
    ]
    df = create_literal_df(
        spark, zip([*id_lists, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df, BYTES).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_round_trip_handles_edge_cases(spark, library):
    docs = edge_case_documents(spark, LONG_TEXT).coalesce(2)
    texts = [row[1] or "" for row in edge_case_rows(LONG_TEXT)]
    expected = [(library.encode(text).ids, text, "mine") for text in texts]
    for actual in (
        bpe.decode(bpe.encode(docs, BYTES), BYTES),
        bpe.round_trip(docs, BYTES),
    ):
        assert_same_rows(actual.select("token_ids", "decoded", "row"), expected)
    assert get_physical_plan(actual).count(") ArrowEvalPython") == 1
    assert bpe.round_trip(docs.limit(0), BYTES).collect() == []


def test_count_tokens_handles_edge_cases(spark, path, library_count):
    docs = edge_case_documents(spark, LONG_TEXT).coalesce(2)
    expected = [(row[0], library_count(row[1])) for row in edge_case_rows(LONG_TEXT)]
    assert_same_rows(count_tokens(docs, path).select("doc_id", "n_tokens"), expected)
    assert count_tokens(docs.limit(0), path).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # These bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.decode(bpe.encode(docs, BYTES), BYTES).first().decoded == "a\ufffdb"


@pytest.mark.parametrize("operator", [bpe.encode, count_tokens])
def test_rejects_unsupported_tokenizer_type(spark, operator):
    with pytest.raises(ValueError, match="byte-level"):
        operator(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
