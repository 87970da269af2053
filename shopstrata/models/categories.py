"""Predict a product's category from the words in its name.

Each word votes for its most frequent category, weighted by the square of that category's share of
the word's occurrences. A category-specific word like "kettle" therefore outweighs brands and
adjectives that appear across categories.

Predictions are out-of-fold: products are hashed into folds, and each fold is predicted from the
labels of the others. A product's own label never leaks into its prediction, so mismatches with the
catalog are worth reviewing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    split,
    struct,
    upper,
    xxhash64,
)

from shopstrata.operators.skew import lookup_join
from shopstrata.session import materialize

NUM_FOLDS = 5

_PRODUCT_COLUMNS = ("product_id", "name", "category")


def _tokenize_name(name: str) -> Column:
    """Return a name's distinct words, plus an empty token acting as a majority-class prior."""
    tokens = split(lower(upper(name)), r"[^\p{L}\p{M}\p{N}]+")
    return array_union(tokens, lit([""]))


def predict_categories(products: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Return a ``predicted_category`` and ``confidence`` for each distinct named product.

    The confidence is the highest category share among the words voting for the prediction. Both
    columns are null only if the other folds contain no labels.
    """
    words = materialize(
        products.dropna(subset=["product_id", "name"])
        .select(*_PRODUCT_COLUMNS)
        .distinct()
        .withColumn("fold", pmod(xxhash64("product_id"), lit(folds)).cast("int"))
        .withColumn("word", explode(_tokenize_name("name")))
    )
    return (
        lookup_join(
            words,
            _compute_word_votes(words, folds),
            ["fold", "word"],
            spread_by=["product_id"],
        )
        .groupBy(*_PRODUCT_COLUMNS, "candidate")
        .agg(F.sum(F.pow("share", 2)).alias("votes"), F.max("share").alias("share"))
        .groupBy(*_PRODUCT_COLUMNS)
        .agg(F.max(struct("votes", "candidate", "share")).alias("winner"))
        .select(
            *_PRODUCT_COLUMNS,
            col("winner.candidate").alias("predicted_category"),
            col("winner.share").alias("confidence"),
        )
    )


def _compute_word_votes(words: DataFrame, folds: int) -> DataFrame:
    """Return the most frequent out-of-fold category and its share for each fold and word."""
    other_folds = array_remove(lit(list(range(folds))), col("fold"))
    # Add one to the denominator so that a word seen only once does not get full confidence.
    smoothed_share = F.max("sightings") / (F.sum("sightings") + 1)
    return materialize(
        words.filter(col("category") != "")
        .select(explode(other_folds).alias("fold"), "word", "category")
        .groupBy("fold", "word", "category")
        .agg(count("*").alias("sightings"))
        .groupBy("fold", "word")
        .agg(
            F.max(struct("sightings", "category"))["category"].alias("candidate"),
            smoothed_share.alias("share"),
        )
    )
