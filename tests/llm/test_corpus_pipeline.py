from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from furrow.llm.tables import SENTENCEPIECE_FILENAME, resolve_tokenizer_path
from furrow.sources.files import materialize
from tests.llm.corpora import generate_words, create_df_with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_COUNT = 90


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, list]:
    """Return each stage's output rows for a corpus of clean synthetic documents followed by injected edge cases."""
    rng = Random(0)
    texts = [
        " ".join(generate_words(rng, 120, "abcdefgh"))
        for _ in range(CLEAN_DOC_COUNT - 1)
    ]
    texts.append(" ".join(generate_words(rng, 100_000, "abcdefgh")))
    rows = [
        (n, text, "xx" if n % 9 else None, (None, "a", "b")[n % 3], len(text))
        for n, text in enumerate(texts)
    ]
    edge_case_texts = [
        None,
        "",
        "1 2 3",
        " ".join(generate_words(rng, 99, "жзиклмн")),
        texts[0].upper(),
        texts[1] + " had",
    ]
    rows += [
        (n, text, None, "a", None) for n, text in enumerate(edge_case_texts, 100)
    ] + [rows[2], (None, *rows[3][1:])]
    docs = create_df_with_conflicting_columns(spark, rows, SCHEMA)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, "unused"))
        assert (
            docs.dtypes == input_docs.dtypes
            or stage is corpus_pipeline.encode_for_training
        )
        results[name] = docs.collect()
    return results


def count_doc_ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_rows(stages):
    assert count_doc_ids(stages["language_id"]) == Counter(
        [*range(CLEAN_DOC_COUNT), 104, 105, 2, None]
    )
    assert count_doc_ids(stages["exact_dedup"]) == Counter(
        [*range(1, CLEAN_DOC_COUNT), 104, 105]
    )
    assert count_doc_ids(stages["jaccard_near_dedup"]) == Counter(
        [*range(1, CLEAN_DOC_COUNT), 104]
    )


def test_upsamples_highest_weight_source_and_encodes_all_rows(stages):
    mixed_rows = stages["source_mixing"]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILENAME)
    )
    assert {count_doc_ids(mixed_rows)[n] for n in range(1, CLEAN_DOC_COUNT, 3)} == {3}
    decoded = [
        (row.doc_id, tokenizer.decode(row.piece_ids), row.round_trip)
        for row in stages["sentencepiece"]
    ]
    assert sorted(decoded) == sorted((row.doc_id, row.text, True) for row in mixed_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
