"""Queries that run each corpus operator on a full table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.embedding_dedup import find_near_duplicate_vectors
from furrow.llm.exact_dedup import find_exact_duplicates
from furrow.llm.frames import text_or_empty
from furrow.llm.html_extraction import extract_main_text, fit_labeller
from furrow.llm.jaccard_join import find_near_duplicates
from furrow.llm.language_id import fit_language_model, identify_languages
from furrow.llm.mixing import explode_copies, plan_mix, word_count
from furrow.llm.pieces import encode_pieces
from furrow.llm.tables import (
    BYTE_BPE_FILENAME,
    SENTENCEPIECE_FILENAME,
    read_table,
    resolve_tokenizer_path,
)
from furrow.llm.token_counts import count_tokens
from furrow.llm.toxicity import fit_toxicity_model, score_toxicity
from furrow.llm.warc_reader import read_warc
from furrow.llm.warc_writer import write_warc
from furrow.sources.files import materialize, create_scratch_dir, table_path

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's UTF-8 bytes and byte-level BPE tokens, and flag documents over ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILENAME, tokenizer_dir),
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return counts_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        documents,
        resolve_tokenizer_path(SENTENCEPIECE_FILENAME, tokenizer_dir),
        check=True,
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Link and group embeddings with cosine similarity of at least ``threshold``, keeping each group's smallest id."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def shingle_duplicates(
    spark: SparkSession, data_dir: str, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Link and group documents whose word shingles have a Jaccard similarity of at least ``threshold``."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), words=words, threshold=threshold
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the source mix, across all of its emitted copies."""
    documents = read_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    sizes_df = materialize(
        documents.select(row_id, "doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = explode_copies(
        plan_mix(sizes_df, SOURCE_WEIGHTS, F.col("size")), keep_unused=True
    )
    counts_df = mixed_df.groupBy(*sizes_df.columns, "source_size", "target").agg(
        F.count("copy").alias("copies")
    )
    return counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC and summarise the records. Revisits use the original response's payload."""
    warc_dir = table_path(create_scratch_dir(spark), "archives")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    stat_cols = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ]
    records = materialize(
        read_warc(spark, warc_dir).select(
            "page_id", *stat_cols, "record_type", "record_id", "refers_to"
        )
    )

    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = revisits.join(originals, "record_id", "left").drop("record_id")
    return (
        responses.drop("record_id")
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved)
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case and keeping each group's largest id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
