"""Load corpus datasets, each stored as a Parquet file or directory under one data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopstrata.llm.bpe import BytePairCodec
from shopstrata.sources.datasets import dataset_path

DATASETS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``DATASETS``, including any columns beyond its declared schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_file(Path(vocab_dir, VOCABULARY_FILE))
