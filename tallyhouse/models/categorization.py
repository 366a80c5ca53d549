"""Category prediction from product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.store import Source, open_store

# Products are hashed into this many folds, and each fold is predicted by a model trained on the others.
NUM_FOLDS = 10

# Pseudo-count added to the confidence denominator to down-weight rare words.
SMOOTHING_COUNT = 2


def _count_out_of_fold(examples: DataFrame, *keys: str) -> DataFrame:
    """Return (keys, fold, count) with each key's out-of-fold example count, omitting zero counts."""
    out_of_fold_counts = F.array(
        *[F.count_if(F.col("fold") != fold_id) for fold_id in range(NUM_FOLDS)]
    )
    counts_by_key = examples.groupBy(*keys).agg(out_of_fold_counts.alias("counts"))
    return counts_by_key.select(
        *keys, F.posexplode("counts").alias("fold", "count")
    ).filter(F.col("count") > 0)


def category_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a category for every product, to label uncategorized products and detect miscategorized ones.

    The model is a decision list: each word predicts the most common category among products with that
    word, and a name takes the prediction of its highest-confidence word. Every name includes the empty
    token, which predicts the largest category. Predictions are out-of-fold, so a product's own category
    links never leak into its suggestion.
    """
    store = open_store(spark, source)
    labels = views.category_links(store).select("product_id", "category_id").distinct()
    words = F.array_union(F.split(fold("name"), r"[\s\p{Punct}]+"), F.array(F.lit("")))
    product_words = materialize(
        views.products(store)
        .join(
            labels.groupBy("product_id").agg(
                F.collect_list("category_id").alias("linked")
            ),
            "product_id",
            "left",
        )
        .withColumn("fold", F.pmod(F.hash("product_id"), F.lit(NUM_FOLDS)))
        .select("product_id", "fold", "linked", F.explode(words).alias("word"))
    )

    examples = product_words.dropna(subset="linked")
    votes = _count_out_of_fold(
        examples.withColumn("category_id", F.explode("linked")), "word", "category_id"
    )
    top_category = F.min(F.struct((-F.col("count")).alias("against"), "category_id"))
    rules = (
        votes.groupBy("word", "fold")
        .agg(
            top_category["category_id"].alias("category_id"),
            F.max("count").alias("votes"),
        )
        .join(_count_out_of_fold(examples, "word"), ["word", "fold"])
        .select(
            "word",
            "fold",
            "category_id",
            (F.col("votes") / (F.col("count") + SMOOTHING_COUNT)).alias("confidence"),
        )
    )

    fallback_category = store["category"].agg(F.min("id")).scalar()
    category_id = F.coalesce("best.category_id", fallback_category)
    return (
        skew_join(product_words, rules, ["word", "fold"], "left")
        .groupBy("product_id", "linked")
        .agg(F.max(F.struct("confidence", "category_id")).alias("best"))
        .select(
            "product_id",
            F.col("linked").isNotNull().alias("has_category"),
            category_id.alias("category_id"),
            F.coalesce("best.confidence", F.lit(0.0)).alias("confidence"),
            F.coalesce(F.array_contains("linked", category_id), F.lit(False)).alias(
                "agrees"
            ),
        )
    )
