"""Tests for toxicity model training and scoring. All texts, including the insults, are synthetic."""

import zlib
from random import Random

import pytest

from furrow.llm.queries import document_toxicity
from furrow.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    generate_words,
    create_df_with_conflicting_columns,
)

INSULTS = ["nincompoop", "blockhead", "dunderpate"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text_with_insults(insults: list[str], seed: int, words: int = 60) -> str:
    return " ".join([*generate_words(Random(seed), words), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            n,
            generate_text_with_insults(
                Random(n).choices(INSULTS, k=2) if n % 4 == 0 else [], n
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        spark.createDataFrame([*docs, docs[0], (1, None)], DOCUMENT_SCHEMA),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_holdout_precision_and_recall_meet_thresholds(spark, sample_data, sample_rows):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    rows = document_toxicity(spark, sample_data).collect()
    assert len(rows) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.7 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [(n, int(zlib.crc32(str(n).encode()) % 3 == 1)) for n in range(90)]
    docs_df = spark.createDataFrame(
        [(n, generate_text_with_insults(INSULTS * toxic, n)) for n, toxic in labels],
        DOCUMENT_SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {row.score for row in document_toxicity(spark, str(tmp_path)).collect()} == {
        0
    }


def test_detects_unseen_misspellings(spark, model):
    misspellings = [
        ["nincompooop", "N1NCOMPOOP"],
        ["blokhead", "blockheads!"],
        ["dundrpate", "dunderpait"],
        [],
        [],
    ]
    docs_df = spark.createDataFrame(
        [
            (n, generate_text_with_insults(words, -1 - 1000 * n))
            for n, words in enumerate(misspellings)
        ],
        DOCUMENT_SCHEMA,
    )
    assert [row.score >= 0.7 for row in score_toxicity(docs_df, model).collect()] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_separates_toxic_from_clean_texts_by_term_frequency(spark):
    def generate_docs(seeds: range) -> list[tuple[int, str]]:
        return [
            (n, generate_text_with_insults(["blockhead"] * (6 if n % 2 else 1), n))
            for n in seeds
        ]

    labels_df = spark.createDataFrame([(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    fitted_model = fit_toxicity_model(
        spark.createDataFrame(generate_docs(range(60)), DOCUMENT_SCHEMA), labels_df
    )
    scored_df = score_toxicity(
        spark.createDataFrame(generate_docs(range(60, 100)), DOCUMENT_SCHEMA),
        fitted_model,
    )
    assert all((row.score >= 0.7) == row.doc_id % 2 for row in scored_df.collect())


def test_learns_large_insult_vocabulary_including_low_resource_languages(spark):
    alphabets = ["abcdefghijklm", "nopqrstuvwxyz", "αβγδεζηθικλμν", "абвгдежзиклмн"]
    rng = Random(0)
    insults = {
        alphabet: ["".join(rng.choices(alphabet, k=9)) for _ in range(75)]
        for alphabet in alphabets
    }

    def generate_text(alphabet: str, words: list[str]) -> str:
        return " ".join([*generate_words(rng, 30, alphabet), *words])

    doc_alphabets = enumerate(rng.choices(alphabets, weights=[55, 15, 15, 15], k=8000))
    docs = [
        (n, generate_text(alphabet, rng.sample(insults[alphabet], 2 * (n % 2))))
        for n, alphabet in doc_alphabets
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n, _ in docs], LABEL_SCHEMA)
    fitted_model = fit_toxicity_model(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), labels_df
    )

    holdout_rows = [
        (alphabet, toxic, generate_text(alphabet, [insult] * 2 * toxic))
        for alphabet in alphabets
        for insult in insults[alphabet]
        for toxic in (0, 1)
    ]
    scored_df = score_toxicity(
        spark.createDataFrame(holdout_rows, "lang string, toxic int, text string"),
        fitted_model,
    )
    flagged = [(row.lang, row.toxic) for row in scored_df.collect() if row.score >= 0.7]
    false_pos, true_pos = (
        [flagged.count((alphabet, toxic)) for alphabet in alphabets] for toxic in (0, 1)
    )
    assert min(true_pos) >= 0.95 * 75 and max(false_pos) <= 1


def test_score_toxicity_handles_edge_cases_and_preserves_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "blockhead"),
        (4, "fine"),
        (4, "fine"),
    ]
    rows += [
        (5, generate_text_with_insults([], 5, 300_000)),
        (6, generate_text_with_insults(INSULTS * 4000, 6, 300_000)),
    ]
    docs_df = create_df_with_conflicting_columns(spark, rows, DOCUMENT_SCHEMA)
    scored_df = score_toxicity(docs_df, model)
    assert_same_rows(
        scored_df.withColumn("score", scored_df.score > 0.5),
        [(*row, *CONFLICTING_COLUMN_NAMES, row[0] in (None, 6)) for row in rows],
    )
    assert (
        score_toxicity(
            docs_df.limit(0),
            fit_toxicity_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA)),
        ).collect()
        == []
    )
