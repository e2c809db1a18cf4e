from itertools import chain, cycle, islice, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from furrow.llm.pieces import UnigramScorer, PieceModel, decode_pieces, encode_pieces
from furrow.llm.queries import document_pieces
from furrow.llm.tables import SENTENCEPIECE_FILENAME, resolve_tokenizer_path
from furrow.llm.viterbi import PieceTrie, stream_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    create_df_with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "b",
    "ab" * 20,
    "a" * 70,
    "the",
    " ",
    " " * 9,
    "\n",
    "\x00",
    "1",
    "é",
    "漢",
    "😀",
    "▁",
    "=",
    "<s>",
    "<0x0A>",
]


def write_unigram_model(path) -> str:
    """Write a synthetic, untrained unigram model. Scores are exactly representable as floats, so ties are exact."""
    rng, model = Random(0), ModelProto()
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("ab▁", repeat=length)
    ]
    for piece in [*ngrams, "t", "h", "e", "the", "▁the"]:
        model.pieces.add(piece=piece, score=-rng.randint(4, 12) / 4)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def models(request, tmp_path_factory):
    unigram_path = write_unigram_model(
        tmp_path_factory.mktemp("models") / "unigram.model"
    )
    path = (
        resolve_tokenizer_path(SENTENCEPIECE_FILENAME)
        if request.param == "bpe"
        else unigram_path
    )
    return PieceModel(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILENAME)
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encode_and_decode_match_sentencepiece(models, texts):
    model, reference = models
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


def test_stream_pieces_emits_incrementally_on_unbounded_input():
    trie = PieceTrie({0: [1], 1: [2], 2: [1, 2]})
    pieces = stream_pieces(cycle([1, 2, 2]), trie, UnigramScorer([-1, -1, -1.5]))
    assert list(islice(pieces, 4)) == [(2, 2), (3, 1), (5, 2), (6, 1)]


@pytest.mark.parametrize("run", [200, 201])
def test_stream_pieces_defers_output_when_segmentation_depends_on_last_symbol(run):
    trie = PieceTrie({0: [1], 1: [1, 1], 2: [2], 3: [1, 2]})
    pieces = stream_pieces(chain([1] * run, [2]), trie, UnigramScorer([-5, -1, -9, -1]))
    assert [piece for _, piece in pieces] == [0] * (1 - run % 2) + [1] * (
        (run - 1) // 2
    ) + [3]


def test_sample_data_encoding_matches_sentencepiece(
    spark, sample_data, sample_rows, library
):
    encoded = [
        (row["doc_id"], library.encode(row["text"])) for row in sample_rows("documents")
    ]
    assert_same_rows(
        document_pieces(spark, sample_data),
        [(*row, len(row[1]), True) for row in encoded],
    )


def test_round_trip_handles_edge_cases_and_preserves_columns(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "  é\t"),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 250_000),
        (5, "a" * 30_001),
    ]
    docs_df = create_df_with_conflicting_columns(spark, rows, DOCUMENT_SCHEMA)
    path = resolve_tokenizer_path(SENTENCEPIECE_FILENAME)
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES, library.encode(row[1] or ""), row[1] or "")
        for row in rows
    ]
    assert_same_rows(decode_pieces(encode_pieces(docs_df, path), path), expected)
    assert decode_pieces(encode_pieces(docs_df.limit(0), path), path).collect() == []


def test_round_trip_check_flags_lossy_encoding(spark):
    docs_df = spark.createDataFrame([(1, "a▁b"), (2, "a b")], DOCUMENT_SCHEMA)
    encoded_df = encode_pieces(
        docs_df, resolve_tokenizer_path(SENTENCEPIECE_FILENAME), check=True
    )
    assert_same_rows(encoded_df.select("doc_id", "round_trip"), [(1, False), (2, True)])


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    cases = [
        (None, ""),
        ([1, word_id, None, word_id, 2], "the the"),
        ([lead_byte_id], "\N{REPLACEMENT CHARACTER}"),
        ([-1], " ⁇ "),
    ]
    ids_df = spark.createDataFrame([(ids,) for ids, _ in cases], "piece_ids array<int>")
    assert_same_rows(
        decode_pieces(ids_df, resolve_tokenizer_path(SENTENCEPIECE_FILENAME)), cases
    )
