"""Five-stage pipeline from raw documents to training token IDs. Each stage can run independently.

Each stage takes the previous stage's output and the directory containing the corpus datasets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from shopstrata.llm.corpus import load, load_codec
from shopstrata.llm.decontamination import drop_contaminated
from shopstrata.llm.jaccard import drop_near_duplicates
from shopstrata.llm.language import LanguageModel
from shopstrata.llm.repeats import remove_repeated_passages
from shopstrata.llm.steps import save_result


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID, text and a ``row`` struct of all columns, avoiding column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain, including those with no text or no letters.

    The model is fit on documents with a language label. If none has one, all are dropped.
    """
    predictions = LanguageModel.fit(docs).predict(_wrap_rows(docs))
    return predictions.filter(~col("rejected")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Identical rows are deduplicated. Documents with no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified documents. All others, including null texts, are
    unchanged.
    """
    is_unchanged = size("removed") == 0
    updated_row = (
        col("row")
        .withField("text", col("kept_text"))
        .withField("n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType))
    )
    has_text_left = col("kept_text").rlike(r"\S")
    output_rows = when(is_unchanged, array("row")).when(
        has_text_left, array(updated_row)
    )
    return remove_repeated_passages(_wrap_rows(docs), min_bytes=200).select(
        inline(output_rows)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = docs.withColumn("token_ids", load_codec().encode("text")).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, writing each result to the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_result(stage(spark, docs, sf_dir))
    return docs
