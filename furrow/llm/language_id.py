"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams.
Training vectors are clustered with spherical k-means, one task per language, so that
different registers get separate centroids. A text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that similarity is too low.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import bounded_sample, column
from furrow.llm.tasks import with_arrow_columns, count_buckets, sanitise_text
from furrow.llm.text import SPACE_CODE_POINT, normalise_words
from furrow.sources.files import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 25
_ITERATIONS = 10

# Texts are near-duplicates if at least half of their MinHashes over 12-character shingles match.
# Cosine similarity is unsuitable here because it is high for any two long texts in the same language.
_SHINGLE_LENGTH = 12
_MINHASH_PERMUTATIONS = np.random.default_rng(0).integers(
    1 << 32, size=32, dtype=np.uint32
) | np.uint32(1)
_NEAR_DUPLICATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. ``centroids`` has one column per entry of ``languages`` and ``noise``.

    For a text with n distinct n-grams, the expected cosine similarity to its own language is sqrt(n / (n + noise)).
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    noise: np.ndarray

    def classify(self, texts: pa.Array, tolerance: float) -> dict:
        predictions = []
        letter_mask = pc.match_substring_regex(texts, r"\pL").tolist()
        for (buckets, counts), has_letter in zip(_count_ngrams(texts), letter_mask):
            if not (has_letter and self.languages):
                predictions.append((UNDETERMINED, 0.0, not has_letter))
                continue
            similarities = _compute_normalised_tfidf(
                counts, self.idf.take(buckets)
            ) @ self.centroids.take(buckets, axis=0)
            nearest = similarities.argmax()
            score = min(float(similarities[nearest]), 1.0)
            expected_score = math.sqrt(
                len(buckets) / (len(buckets) + self.noise[nearest])
            )
            predictions.append(
                (self.languages[nearest], score, score < tolerance * expected_score)
            )
        return dict(
            zip(("lang_pred", "score", "rejected"), map(list, zip(*predictions)))
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    centroids: int = 4,
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per language on a sample of at most ``per_language`` full texts.

    Rows with no language label or no letters are ignored. Exact duplicates do not increase a
    text's chance of being sampled, and near-duplicates are removed from the sample so that they
    do not bias the expected similarity to a centroid. Supports up to 256 languages.
    """

    def extract_features(texts: pa.Array) -> dict:
        features = zip(
            ("buckets", "counts", "sketch"),
            [*zip(*_count_ngrams(texts)), list(_compute_minhash_signatures(texts))],
        )
        return {
            name: pa.array(values, pa.list_(pa.int64())) for name, values in features
        }

    labelled = docs.select(column(lang_col).cast("string"), sanitise_text(text_col))
    sample = bounded_sample(
        labelled.toDF("lang", "text"), per_language, "lang", repetitive=True
    )
    sample = sample.withColumn("order", F.xxhash64("text"))
    featurised = with_arrow_columns(
        sample,
        F.col("text"),
        extract_features,
        "buckets array<long>, counts array<long>, sketch array<long>",
    )
    featurised = materialize(featurised.drop("text")).filter("size(buckets) > 0")
    vectors = materialize(
        featurised.groupBy("lang")
        .applyInArrow(_deduplicate_samples, featurised.schema)
        .drop("sketch")
    )

    doc_frequencies = count_buckets(
        vectors.select("buckets"),
        lambda batch: [batch[0].flatten().to_numpy()],
        _NUM_BUCKETS,
    )
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(np.float32)

    def cluster_language(language: pa.Table) -> pa.Table:
        return _fit_centroids(language.sort_by("order"), idf, centroids)

    centroid_rows = (
        vectors.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid binary, noise double")
        .collect()
    )
    centroid_rows.sort()
    matrix = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _NUM_BUCKETS)
    return LanguageModel(
        idf,
        tuple(row.lang for row in centroid_rows),
        matrix.T.copy(),
        np.array([row.noise for row in centroid_rows]),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    tolerance: float = 0.4,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, based only on each row's full text.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by language
    order. A text is rejected if its score is below ``tolerance`` times the expected score
    for its length, which avoids penalising short texts.

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. An empty
    model labels every text ``und`` but rejects no additional rows. Rows are classified
    independently, so duplicates get the same result and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(
        docs,
        sanitise_text(text_col),
        lambda texts: broadcast_model.value.classify(texts, tolerance),
        schema,
    )


def drop_unrecognised_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", **options
) -> DataFrame:
    """Filter out rows rejected by ``identify_languages``, preserving the input columns."""
    packed = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    return (
        identify_languages(packed, model, **options)
        .filter("NOT rejected")
        .select("row.*")
    )


def _normalise_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's normalised words as code points, with a space before and after every word."""
    code_points, offsets = normalise_words(texts, r"[\p{L}\p{M}]")
    code_points = np.append(code_points, np.uint32(SPACE_CODE_POINT))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield code_points[start : end + (end > start)]


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text in _normalise_texts(texts):
        ngram_hashes = [text * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + text[offset:]) * _HASH_MULTIPLIER
            )
        counts = np.bincount(np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS))
        buckets = np.flatnonzero(counts != 0)
        yield buckets, counts.take(buckets)


def _compute_minhash_signatures(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's MinHash signature. A text below the shingle length is treated as one shingle."""
    for text in _normalise_texts(texts):
        shingle_hashes = np.zeros(max(len(text) - _SHINGLE_LENGTH + 1, 1), np.uint32)
        for offset in range(min(len(text), _SHINGLE_LENGTH)):
            shingle_hashes = (
                shingle_hashes + text[offset : offset + len(shingle_hashes)]
            ) * _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 15
        yield np.array(
            [
                (shingle_hashes * permutation).min()
                for permutation in _MINHASH_PERMUTATIONS
            ],
            np.int64,
        )


def _deduplicate_samples(language: pa.Table) -> pa.Table:
    """Sort samples by ``order`` and drop near-duplicates of any earlier sample."""
    language = language.sort_by("order")
    signatures = np.stack(language["sketch"].to_numpy())
    max_similarities = [
        (signatures[:index] == signature).mean(axis=1).max(initial=0)
        for index, signature in enumerate(signatures)
    ]
    return language.filter(np.array(max_similarities) < _NEAR_DUPLICATE_THRESHOLD)


def _compute_normalised_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf
    return weights / np.sqrt(weights @ weights)


def _fit_centroids(language: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    buckets, counts = (language[name].to_numpy() for name in ("buckets", "counts"))
    active_buckets = np.flatnonzero(np.bincount(np.concatenate(buckets)))
    vectors = np.zeros((len(buckets), len(active_buckets)), np.float32)
    for vector, doc_buckets, doc_counts in zip(vectors, buckets, counts):
        vector[np.searchsorted(active_buckets, doc_buckets)] = (
            _compute_normalised_tfidf(doc_counts, idf[doc_buckets])
        )

    assignments = np.arange(len(vectors)) % min(
        max_centroids, math.ceil(len(vectors) / _TEXTS_PER_CENTROID)
    )
    for _ in range(_ITERATIONS):
        centroids = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = vectors @ centroids.T
        assignments = similarities.argmax(axis=1)

    noise = np.median(
        np.count_nonzero(vectors, axis=1) * (similarities.max(axis=1) ** -2 - 1)
    )
    full_centroids = np.zeros((len(centroids), _NUM_BUCKETS), np.float32)
    full_centroids[:, active_buckets] = centroids
    rows = [
        {
            "lang": language["lang"][0].as_py(),
            "centroid": centroid.tobytes(),
            "noise": noise,
        }
        for centroid in full_centroids
    ]
    return pa.Table.from_pylist(rows)
