"""Convert raw documents to token ids for training, using the operators in ``furrow.llm``.

Each stage takes a session, the output of the previous stage, and the data directory.
All stages except the last preserve the input schema, including any extra columns.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.llm.exact_dedup import drop_exact_duplicates
from furrow.llm.jaccard_join import drop_near_duplicates
from furrow.llm.language_id import drop_unrecognised_languages, fit_language_model
from furrow.llm.mixing import mix_sources, word_count
from furrow.llm.pieces import encode_pieces
from furrow.llm.queries import SOURCE_WEIGHTS
from furrow.llm.tables import SENTENCEPIECE_FILENAME, read_table, resolve_tokenizer_path
from furrow.sources.files import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match none of its languages.

    Null texts and texts with no letters are also dropped. A null ``lang`` only excludes a row from training.
    """
    return drop_unrecognised_languages(docs, fit_language_model(docs))


def keep_distinct_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster.

    Texts with no words never match.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target word share. Copies keep the original id."""
    return mix_sources(docs, SOURCE_WEIGHTS, word_count("text"))


def encode_for_training(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` (no ids for null text) and ``round_trip``, true if they decode back to it."""
    return encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_FILENAME), check=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("jaccard_near_dedup", keep_dissimilar_texts),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
