"""Read corpus tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from furrow.sources.files import table_path

BYTE_BPE_FILENAME = "byte_bpe_50k.json"
SENTENCEPIECE_FILENAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
