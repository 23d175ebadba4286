"""Fuzzy matching and category prediction for seller names that no rule matches."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    char_length,
    col,
    concat,
    crc32,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    when,
)

from tillwise.functions.text import normalize_text
from tillwise.labels import OTHER
from tillwise.operators.rules import RuleList
from tillwise.operators.spelling import match_within_one_edit
from tillwise.plans.staging import classify_places
from tillwise.sources.readers import Sources
from tillwise.sources.scratch import checkpointed

# Shorter names are too likely to be one edit away from a different shop.
MIN_FUZZY_LENGTH = 6

_NUM_HASH_FEATURES = 2**16


def prepare_places(invoices: DataFrame, rules: RuleList) -> DataFrame:
    """Build the model input: distinct place names, classified by the rules, with an ``is_known`` flag."""
    places = classify_places(invoices.filter(isnotnull("place_name")), rules)
    return places.withColumn("is_known", col("merchant_name") != OTHER)


def index_names(names: DataFrame, name_col: str, *order: Column | str) -> DataFrame:
    """Add the normalized ``text`` and an ``id`` that increases in ``order``, so that joins carry only numeric ids."""
    ranked = names.orderBy(*order).withColumn("id", monotonically_increasing_id())
    return checkpointed(ranked.withColumn("text", normalize_text(name_col)))


def fuzzy_match_places(places: DataFrame) -> DataFrame:
    """Match unknown names to the nearest known name within edit distance 1 after normalization."""
    names = index_names(
        places.select("place_name", "merchant_name", "is_known"),
        "place_name",
        "place_name",
    )
    eligible = names.filter(char_length("text") >= MIN_FUZZY_LENGTH)
    known = eligible.filter("is_known")
    unknown = eligible.filter("NOT is_known")
    return (
        match_within_one_edit(unknown, known)
        .groupBy("id")
        .agg(F.min(struct("distance", "known_id")).alias("nearest"))
        .select("id", "nearest.*")
        .join(unknown.select("id", "place_name"), "id")
        .join(
            known.selectExpr(
                "id AS known_id", "place_name AS known_place", "merchant_name"
            ),
            "known_id",
        )
        .select(
            "place_name",
            "known_place",
            "merchant_name",
            col("distance").alias("edit_distance"),
        )
    )


def predict_categories(places: DataFrame) -> DataFrame:
    """Predict a category for every name with naive Bayes trained on character unigrams and bigrams of known names.

    A fifth of the known names, chosen by checksum, is held out as ``data_split`` 'test'.
    """
    is_holdout = crc32(col("place_name").cast("binary")) % 5 == 0
    names = checkpointed(
        places.select(
            "place_name",
            when(col("is_known"), col("merchant_category")).alias("rule_category"),
            when(~col("is_known"), "unlabelled")
            .when(is_holdout, "test")
            .otherwise("train")
            .alias("data_split"),
        )
    )
    is_training = col("data_split") == "train"
    # Safe to collect: the rule list bounds the number of categories.
    categories = sorted(
        row[0]
        for row in names.filter(is_training)
        .select("rule_category")
        .distinct()
        .collect()
    )
    if not categories:
        return names.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )

    tokenized = names.withColumn("letters", split(lower("place_name"), ""))
    with_bigrams = NGram(n=2, inputCol="letters", outputCol="pairs").transform(
        tokenized
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    features = hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("letters", "pairs"))
    )
    label = array_position(lit(categories), col("rule_category")) - 1
    model = NaiveBayes(smoothing=0.01).fit(
        features.filter(is_training).withColumn("label", label)
    )
    return model.transform(features).select(
        *names.columns,
        lit(categories)[col("prediction").cast("int")].alias("predicted_category"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoices and rule list from ``data_dir`` and apply :func:`prepare_places`."""
    sources = Sources.under(data_dir)
    return prepare_places(
        sources.invoices.read(spark), RuleList.load(sources.rules.read(spark))
    )


def run_place_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match misspelt seller names to known merchants."""
    return fuzzy_match_places(read_places(spark, data_dir))


def run_place_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a merchant category for every seller name that no rule matches."""
    return predict_categories(read_places(spark, data_dir))
