import zlib
from random import Random

import numpy as np
import pytest

from furrow.llm.frames import bounded_sample
from furrow.llm.language_id import (
    drop_unrecognised_languages,
    fit_language_model,
    identify_languages,
)
from furrow.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    generate_words,
    create_df_with_conflicting_columns,
)

# Synthetic languages and their alphabets. The second language uses two scripts.
ALPHABETS = [("one", "abcdef"), ("two", "uvwxyz"), ("two", "αβγδεζ")]


def generate_text(alphabet: str, words: int, seed: int = 0) -> str:
    return " ".join(generate_words(Random(seed), words, alphabet))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(ALPHABETS[n % 3][1], 10 + n, n), ALPHABETS[n % 3][0])
        for n in range(180)
    ]
    rows += [(None, None, "three"), (200, "12", "three"), (201, "unlabelled", None)]
    return fit_language_model(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string")
    )


def test_predicts_language_of_held_out_documents(spark, sample_data, sample_rows):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = document_languages(spark, sample_data).collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 4 == 2]
    assert len(rows) == len(true_labels) and held_out == [
        row for row in rows if row.held_out
    ]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] and not row.rejected
        for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text("abc", 20, n),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "one",
        )
        for n in range(40)
    ]
    spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"one"}


def test_learns_centroid_for_each_script_of_a_language(spark, model):
    docs = spark.createDataFrame(
        [
            (n, generate_text(alphabet, 300, -1))
            for n, (_, alphabet) in enumerate(ALPHABETS)
        ],
        DOCUMENT_SCHEMA,
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["one", "two", "two"] and min(
        row.score for row in rows
    ) > 0.9


def test_classifies_edge_case_rows_and_rejects_unrecognised_text(spark, model):
    mixed_language_text = (
        generate_text("abcdef", 20) + " " + generate_text("uvwxyz", 300_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \N{COMBINING ACUTE ACCENT}!"),
        (4, generate_text("жзиклмнопр", 200)),
    ]
    rows += [(None, "FADE, bead!"), (5, "cab"), (5, "cab"), (6, mixed_language_text)]
    docs = create_df_with_conflicting_columns(spark, rows, DOCUMENT_SCHEMA)
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "rejected", "score = 0"
    )
    expected = (
        [(n, "und", True, True) for n in (1, 2, 3)]
        + [(5, "one", False, False)] * 2
        + [(6, "two", False, False)]
    )
    assert_same_rows(predictions.filter("doc_id != 4"), expected)
    assert_same_rows(
        drop_unrecognised_languages(docs, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[4:]],
    )


@pytest.mark.parametrize("changed_words", [0, 2])
def test_keeps_short_texts_when_training_data_is_heavily_duplicated(
    spark, changed_words
):
    rng = Random(0)
    alphabets = {
        "large": "αβγδεζηθικλμνξοπρστυφχψω",
        "small": "abcdefghijklmnopqrstuvwxyz",
    }
    words = {
        lang: generate_words(rng, 2000, alphabet)
        for lang, alphabet in alphabets.items()
    }
    texts = [
        (rng.choices(words[lang], k=80), lang)
        for lang in ["large"] * 600 + ["small"] * 200
    ]
    for _ in range(400):
        duplicate = texts[600][0].copy()
        for position in rng.sample(range(80), changed_words):
            duplicate[position] = rng.choice(words["small"])
        texts.append((duplicate, "small"))
    rows = [(n, " ".join(text), lang) for n, (text, lang) in enumerate(texts)]
    fitted_model = fit_language_model(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string")
    )

    short_text_rows = [
        (n, " ".join(rng.choices(words["small"], k=3))) for n in range(100)
    ]
    docs = spark.createDataFrame(
        [*short_text_rows, (100, generate_text("жзиклмнопр", 200))], DOCUMENT_SCHEMA
    )
    retained_ids = sorted(
        row.doc_id for row in drop_unrecognised_languages(docs, fitted_model).collect()
    )
    assert retained_ids == list(range(100))


def test_duplicate_texts_do_not_change_fitted_model(spark):
    rows = [
        (n, generate_text("abcdefghijkl", 30, min(n, 199)), "one") for n in range(4000)
    ]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            spark.createDataFrame(training_rows, f"{DOCUMENT_SCHEMA}, lang string"),
            per_language=50,
        )
        for training_rows in (rows[:200], rows)
    )
    assert np.array_equal(
        baseline_model.centroids, model_with_duplicates.centroids
    ) and np.array_equal(baseline_model.noise, model_with_duplicates.noise)


def test_empty_model_does_not_reject_valid_text(spark):
    docs = spark.createDataFrame(
        [(1, "some text", None)], f"{DOCUMENT_SCHEMA}, lang string"
    )
    empty_model = fit_language_model(docs.limit(0))
    assert_same_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score", "rejected"),
        [("und", 0.0, False)],
    )
    assert identify_languages(docs.limit(0), empty_model).collect() == []


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3005).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id % 3 > 0 THEN 'common' END AS lang"
    )
    sample = bounded_sample(df, 50, "lang")
    assert_same_rows(sample.groupBy("lang").count(), [("rare", 5), ("common", 50)])
    assert_same_rows(bounded_sample(df.repartition(7), 50, "lang"), sample)
