from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm.queries import document_token_counts
from furrow.llm.tables import BYTE_BPE_FILENAME, resolve_tokenizer_path
from furrow.llm.token_counts import TokenCounter, count_tokens
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    generate_words,
    create_df_with_conflicting_columns,
)

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "a",
    "aa",
    "7",
    "é",
    "漢",
    "!",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILENAME))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(resolve_tokenizer_path(BYTE_BPE_FILENAME))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_very_long_word_matches_reference_token_count(counter, library_count):
    word = "".join(generate_words(Random(0), 100_000))
    assert counter.count(pa.array([word])).tolist() == [library_count(word)]


def test_sample_data_counts_match_reference_tokenizer(
    spark, sample_data, sample_rows, library_count
):
    expected_counts = [
        (row["doc_id"], len(row["text"].encode()), library_count(row["text"]))
        for row in sample_rows("documents")
    ]
    result_df = document_token_counts(spark, sample_data)
    assert_same_rows(result_df, [(*row, row[2] > 1024) for row in expected_counts])
    assert "Exchange" not in get_query_plan(result_df)


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark, library_count):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 300_000),
        (5, "a" * 200_001),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, [(*row, "stale") for row in rows], f"{DOCUMENT_SCHEMA}, n_tokens string"
    )
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(BYTE_BPE_FILENAME))
    assert_same_rows(
        counts_df,
        [(*row, library_count(row[1]), *CONFLICTING_COLUMN_NAMES) for row in rows],
    )
    assert (
        count_tokens(
            docs_df.limit(0), resolve_tokenizer_path(BYTE_BPE_FILENAME)
        ).collect()
        == []
    )


def test_invalid_utf8_counts_as_replacement_character(spark, library_count):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILENAME)
    ).first().n_tokens == library_count("a\N{REPLACEMENT CHARACTER}b")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"))
