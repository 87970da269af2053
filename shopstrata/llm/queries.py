"""Queries that run each operator on a full corpus dataset. Each takes ``(spark, data_dir)``."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, size

from shopstrata.llm.chat import render_perspectives
from shopstrata.llm.columns import to_utf8_bytes
from shopstrata.llm.corpus import load, load_codec
from shopstrata.llm.decontamination import find_benchmark_items
from shopstrata.llm.jaccard import cluster_near_duplicates
from shopstrata.llm.language import LanguageModel
from shopstrata.llm.main_text import MainTextModel
from shopstrata.llm.neighbours import find_nearest_neighbours
from shopstrata.llm.quality import QualityModel, quality_signals
from shopstrata.llm.repeats import remove_repeated_passages
from shopstrata.llm.steps import save_result
from shopstrata.llm.urls import ALLOW, BLOCK, apply_url_rules

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

MIN_GOOD_SCORE = 0.7


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding self-matches, for ids divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, count=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% from training."""
    signals_df = save_result(
        load(spark, data_dir, "documents").select(
            "doc_id",
            (_fold(4) == 2).alias("held_out"),
            quality_signals("text").alias("signals"),
        )
    )
    train_df = signals_df.filter(~col("held_out"))
    positive_labels = load(spark, data_dir, "labels").filter(col("quality") == 1)
    model = QualityModel.fit(
        train_df, save_result(train_df.join(positive_labels, "doc_id", "left_semi"))
    )
    return signals_df.select(
        "doc_id", "held_out", model.score(col("signals")).alias("score")
    ).withColumn("predicted", (col("score") >= MIN_GOOD_SCORE).cast("int"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective."""
    return render_perspectives(load(spark, data_dir, "conversations"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item."""
    documents = load(spark, data_dir, "documents")
    return find_benchmark_items(documents, load(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"])
    )
    verdicts = apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes.

    Returns removal statistics and a digest of the remaining text for each document.
    """
    deduplicated_df = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    byte_length = length(to_utf8_bytes("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        byte_length.alias("n_bytes"),
        (byte_length - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def _id_digests(ids: pa.Array) -> pa.Array:
    digests = (sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids)
    return pa.array(digests, pa.string())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_codec()
    encoded_df = load(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_id_digests, "string")("ids").alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training."""
    documents = load(spark, data_dir, "documents").withColumn("held_out", _fold(5) == 0)
    predictions = LanguageModel.fit(documents.filter(~col("held_out"))).predict(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on pages with an ``article`` or ``main`` element."""
    pages = load(spark, data_dir, "pages")
    text = MainTextModel.fit(pages).extract("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )
