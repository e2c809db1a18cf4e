"""Extract the main text of web pages by classifying each block with a recurrent sequence labeller."""

from functools import partial
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.block_labeller import BlockLabeller
from furrow.llm.frames import bounded_sample
from furrow.llm.html_blocks import (
    NUM_FEATURES,
    WORD_SLOTS,
    Block,
    vectorise_blocks,
    parse_blocks,
)
from furrow.llm.page_layouts import (
    UNLABELLED,
    generate_synthetic_page,
    infer_labels_from_markup,
)
from furrow.llm.tasks import with_arrow_columns, sanitise_text

_BLOCKS_PER_BATCH = 1 << 14


def fit_labeller(
    pages: DataFrame,
    html_col: str = "html",
    sample_size: int = 256,
    window: int = 48,
    num_synthetic: int = 2048,
    steps: int = 500,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on up to ``sample_size`` pages labelled from their markup, plus ``num_synthetic`` synthetic pages.

    Sampled pages with more than ``window`` blocks are cropped to a random window of that size.
    Pages without an ``article`` element contribute no labels. Any table is valid input, even an empty one.
    """
    spark = pages.sparkSession
    schema = "vectors binary, labels binary"
    sample_df = bounded_sample(
        pages.select(sanitise_text(html_col).alias("html")), sample_size
    )
    real_df = with_arrow_columns(
        sample_df, F.col("html"), partial(_build_markup_examples, window=window), schema
    )
    synthetic_df = with_arrow_columns(
        spark.range(num_synthetic),
        F.col("id").cast("string"),
        _build_synthetic_examples,
        schema,
    )
    examples = (
        real_df.select("vectors", "labels").union(synthetic_df.drop("id")).collect()
    )

    labeller = BlockLabeller(NUM_FEATURES, seed)
    training_data = [
        (
            np.frombuffer(vectors, np.float32).reshape(-1, NUM_FEATURES),
            np.frombuffer(labels, np.int8),
        )
        for vectors, labels in sorted(examples)
        if labels
    ]
    labeller.train(training_data, steps, droppable=WORD_SLOTS)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing each page's main-text blocks, in order and joined by single spaces.

    Character references are decoded and whitespace is collapsed. Scripts, styles and hidden
    elements are skipped. Long pages are not truncated. Null or empty pages, and pages without
    main text, yield an empty string. Malformed markup is parsed on a best-effort basis.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    labeller_bc = pages.sparkSession.sparkContext.broadcast(labeller)
    return with_arrow_columns(
        pages,
        sanitise_text(html_col),
        lambda html: {"text": _extract_main_text_batch(html, labeller_bc.value)},
        "text string",
    )


def _extract_main_text_batch(html: pa.Array, labeller: BlockLabeller) -> list[str]:
    pages = [parse_blocks(page) for page in html.to_pylist()]
    block_counts = np.array([len(page) for page in pages])
    if not block_counts.any():
        return [""] * len(pages)
    embeddings = [
        labeller.embed(vectorise_blocks(blocks))
        for blocks in batched(chain(*pages), _BLOCKS_PER_BATCH)
    ]
    content_masks = np.split(
        labeller.logits(np.concatenate(embeddings), block_counts) > 0,
        np.cumsum(block_counts)[:-1],
    )
    return [
        " ".join(block.text for block in compress(page, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _build_markup_examples(html: pa.Array, window: int) -> dict:
    examples = []
    for page in html.to_pylist():
        blocks = parse_blocks(page)
        random_offset = np.random.default_rng(len(page)).integers(-window, len(blocks))
        start = max(0, min(random_offset, len(blocks) - window))
        examples.append(
            (
                blocks[start : start + window],
                infer_labels_from_markup(blocks)[start : start + window],
            )
        )
    return _serialise_examples(examples)


def _build_synthetic_examples(seeds: pa.Array) -> dict:
    return _serialise_examples(
        [generate_synthetic_page(int(seed)) for seed in seeds.to_pylist()]
    )


def _serialise_examples(examples: list[tuple[list[Block], np.ndarray]]) -> dict:
    """Serialise each page's feature vectors and labels to bytes. Unlabelled pages yield empty bytes."""
    columns = {"vectors": [], "labels": []}
    for blocks, labels in examples:
        has_labels = (labels != UNLABELLED).any()
        columns["vectors"].append(
            vectorise_blocks(blocks).tobytes() if has_labels else b""
        )
        columns["labels"].append(
            labels.astype(np.int8).tobytes() if has_labels else b""
        )
    return columns
