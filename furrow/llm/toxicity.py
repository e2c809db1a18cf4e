"""Toxicity scoring with a bag-of-subwords classifier (based on Joulin et al. and Bojanowski et al., 2017).

Each text is represented by its hashed words and their character 3- to 6-grams. Their
embeddings are averaged and fed to a linear softmax layer, and both layers are trained jointly.
An unseen misspelling shares most n-grams with the original word, so its embedding is similar.

A few insults can determine the label of a text with hundreds of words, so a model trained on a
small sample could overfit to any rare word. Only subwords that occur, or occur repeatedly, in
significantly more toxic texts therefore get an embedding. All others map to the zero vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import bounded_sample, column
from furrow.llm.learning import optimise_with_adam, sigmoid
from furrow.llm.ragged import (
    deduplicate_sequences,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)
from furrow.llm.tasks import (
    with_arrow_columns,
    count_buckets,
    iter_slices,
    sanitise_text,
)
from furrow.llm.text import SPACE_CODE_POINT, normalise_words
from furrow.sources.files import materialize

_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NO_SUBWORD = _NUM_BUCKETS
_NGRAM_LENGTHS = range(3, 7)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# Minimum G statistic for a subword to be significant and get an embedding (p = 0.001).
_G_TEST_THRESHOLD = 10.8
_MIN_SUBWORDS = 64

# Sparse bag entry: a subword's row in the embedding matrix and its relative frequency in the text.
_SPARSE_ENTRY_DTYPE = np.dtype([("row", np.int32), ("share", np.float32)])

_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Trained classifier. ``embeddings`` has one row per subword; ``weights`` and ``bias`` one column per label."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Logit margin per hash bucket, precomputed because averaging commutes with the linear layer."""
        margins = np.zeros(_NUM_BUCKETS + 1, np.float32)
        margins[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        characters, word_offsets, text_offsets = _words(texts)
        characters, word_offsets, word_ids = deduplicate_sequences(
            characters, word_offsets
        )
        subwords = _hash_subwords(characters, word_offsets)
        margin_sums, subword_counts = (
            segment_sum(
                segment_sum(values.sum(axis=0, dtype=np.float64), word_offsets).take(
                    word_ids
                ),
                text_offsets,
            )
            for values in (self._margins.take(subwords), subwords != _NO_SUBWORD)
        )
        return sigmoid(
            margin_sums / np.maximum(subword_counts, 1)
            + float(self.bias[1] - self.bias[0])
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs_per_label: int = 4000,
    embedding_dim: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of up to ``max_docs_per_label`` documents per class, weighting both classes equally.

    ``labels`` contains the id and a label of 0 or 1. Other labels and null ids are ignored, and a
    document with both labels is treated as toxic. Every significant subword gets an embedding. If the
    sample is missing a class, every text scores the sample's fraction of toxic rows, or 0 if it is empty.
    """
    doc_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        column(id_col).alias("id"), sanitise_text(text_col).alias("text")
    )
    labelled = texts.join(
        F.broadcast(bounded_sample(doc_labels, max_docs_per_label, "label")), "id"
    )
    sample = materialize(
        labelled.groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .drop("id")
        .distinct()
    )

    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        bias = np.array([0.0, np.inf if 1 in label_counts else -np.inf])
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
            bias,
        )
    subwords = _select_significant_subwords(
        sample, np.array([[label_counts[0]], [label_counts[1]]])
    )

    examples = with_arrow_columns(
        sample,
        F.col("text"),
        partial(_build_sparse_bags, subwords=subwords),
        "bag binary",
    )
    bags = [
        np.frombuffer(row.bag, _SPARSE_ENTRY_DTYPE)
        for row in sorted(examples.select("label", "bag").collect())
    ]
    return ToxicityModel(
        subwords,
        **_train(
            bags[: label_counts[0]],
            bags[label_counts[0] :],
            len(subwords),
            embedding_dim,
            seed,
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs``: the softmax probability, from 0 to 1, that the full text is toxic.

    Text that is null or has no words maps to the zero vector and scores like text with no significant
    subwords. Rows are scored independently, so duplicates get equal scores and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs,
        sanitise_text(text_col),
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise ``texts`` into characters, word offsets into the characters, and text offsets into the words."""
    characters, offsets = normalise_words(texts, _WORD_CHARACTER)
    word_starts = np.flatnonzero(characters == SPACE_CODE_POINT)
    return (
        characters,
        np.append(word_starts, len(characters)),
        np.searchsorted(word_starts, offsets),
    )


def _hash_subwords(characters: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return subword hash buckets, with one column per start position. Spaces mark word boundaries."""
    num_chars = len(characters)
    word_ids = offsets_to_segment_ids(word_offsets)
    remaining_chars = (
        word_offsets[1:].take(word_ids) - np.arange(num_chars) + 1
    ).astype(np.uint32)
    padded = np.append(
        characters, np.full(max(_NGRAM_LENGTHS), SPACE_CODE_POINT, np.uint32)
    )
    subwords = np.full((len(_NGRAM_LENGTHS) + 1, num_chars), _NO_SUBWORD, np.uint32)
    hashes = np.zeros(num_chars, np.uint32)
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes = (
            hashes + padded[length - 1 : length - 1 + num_chars]
        ) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            np.copyto(
                subwords[_NGRAM_LENGTHS.index(length)],
                hashes >> (32 - _BUCKET_BITS),
                where=remaining_chars >= length,
            )
    char_hashes = (characters * _HASH_MULTIPLIER + remaining_chars) * _HASH_MULTIPLIER
    word_hashes = segment_sum(
        (char_hashes ^ (char_hashes >> 15)) * _HASH_MULTIPLIER, word_offsets
    )
    subwords[-1, word_offsets[:-1]] = word_hashes >> (32 - _BUCKET_BITS)
    return subwords


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted subword buckets of each text."""
    for chunk in iter_slices(texts):
        characters, word_offsets, text_offsets = _words(chunk)
        for bag in np.split(
            _hash_subwords(characters, word_offsets),
            word_offsets[text_offsets[1:-1]],
            axis=1,
        ):
            yield np.sort(bag[bag != _NO_SUBWORD]).astype(np.int64)


def _build_sparse_bags(texts: pa.Array, subwords: np.ndarray) -> dict:
    """Encode each text as packed sparse entries for the ``subwords`` it contains."""
    bucket_to_row = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_row[subwords] = np.arange(len(subwords))
    packed = []
    for bag in map(bucket_to_row.take, _iter_subword_bags(texts)):
        rows, counts = np.unique(bag[bag >= 0], return_counts=True)
        packed.append(
            np.rec.fromarrays(
                [rows, counts / max(len(bag), 1)], dtype=_SPARSE_ENTRY_DTYPE
            ).tobytes()
        )
    return {"bag": packed}


def _iter_buckets_by_label(batch: pa.RecordBatch, times: int) -> Iterator[np.ndarray]:
    for label, bag in zip(batch["label"].tolist(), _iter_subword_bags(batch["text"])):
        run_starts = np.flatnonzero(np.diff(bag, prepend=-1))
        yield label * _NUM_BUCKETS + bag[
            run_starts[np.diff(run_starts, append=len(bag)) >= times]
        ]


def _select_significant_subwords(sample: DataFrame, texts: np.ndarray) -> np.ndarray:
    """Return all buckets significantly more common in toxic texts. ``texts`` is the row count of ``sample`` per label.

    Long clean texts contain many subwords once by chance, so repeated occurrence is tested as well.
    """
    g_stats = np.maximum(
        _compute_g_statistics(sample, texts, times=1),
        _compute_g_statistics(sample, texts, times=2),
    )
    buckets = np.flatnonzero(g_stats)
    num_selected = max(np.count_nonzero(g_stats >= _G_TEST_THRESHOLD), _MIN_SUBWORDS)
    return np.sort(buckets[np.argsort(-g_stats[buckets], kind="stable")[:num_selected]])


def _compute_g_statistics(
    sample: DataFrame, texts: np.ndarray, times: int
) -> np.ndarray:
    """Return each bucket's G statistic for at least ``times`` occurrences, or 0 unless toxic texts have a higher rate."""
    doc_freqs = count_buckets(
        sample, partial(_iter_buckets_by_label, times=times), 2 * _NUM_BUCKETS
    ).reshape(2, _NUM_BUCKETS)
    buckets = np.flatnonzero(doc_freqs[1] * texts[0] > doc_freqs[0] * texts[1])
    observed = np.stack([doc_freqs[:, buckets], texts - doc_freqs[:, buckets]])
    expected = observed.sum(axis=1, keepdims=True) * texts / texts.sum()
    g_stats = np.zeros(_NUM_BUCKETS, np.float32)
    g_stats[buckets] = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / expected), axis=(0, 1)
    )
    return g_stats


def _train(
    clean_bags: list[np.ndarray],
    toxic_bags: list[np.ndarray],
    subwords: int,
    embedding_dim: int,
    seed: int,
) -> dict[str, np.ndarray]:
    """Train the embedding and linear layers on sparse bags. Subword dropout simulates misspellings."""
    rng = np.random.default_rng(seed)
    scale = 1 / max(float(np.median([bag["share"].sum() for bag in toxic_bags])), 1e-4)
    targets = np.repeat(np.eye(2, dtype=np.float32), _BATCH_SIZE // 2, axis=0)
    parameters = {
        "embeddings": np.zeros((subwords, embedding_dim), np.float32),
        "weights": rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        ),
        "bias": np.zeros(2, np.float32),
    }
    embeddings, weights, bias = parameters.values()

    def compute_gradients() -> dict[str, np.ndarray]:
        bags = [
            class_bags[i]
            for class_bags in (clean_bags, toxic_bags)
            for i in rng.integers(len(class_bags), size=_BATCH_SIZE // 2)
        ]
        entries = np.concatenate(bags)
        sizes = [len(bag) for bag in bags]
        keep_mask = rng.random(len(entries), np.float32) >= _DROPOUT
        rows = entries["row"].astype(np.intp)
        freqs = entries["share"] * keep_mask * np.float32(scale / (1 - _DROPOUT))
        offsets = lengths_to_offsets(sizes)
        logits = (
            np.column_stack(
                [
                    segment_sum(freqs * scores.take(rows), offsets)
                    for scores in (embeddings @ weights).T
                ]
            )
            + bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / _BATCH_SIZE
        subword_grads = np.column_stack(
            [
                np.bincount(rows, freqs * grad.repeat(sizes), subwords)
                for grad in logit_grads.T
            ]
        )
        subword_grads = subword_grads.astype(np.float32)
        return {
            "embeddings": subword_grads @ weights.T,
            "weights": embeddings.T @ subword_grads,
            "bias": logit_grads.sum(axis=0),
        }

    optimise_with_adam(parameters, compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return parameters | {"embeddings": embeddings * scale}
