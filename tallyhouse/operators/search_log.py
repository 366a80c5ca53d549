"""Batch evaluation of a catalog search log, using the matching rules in `search`.

Term pairs are deduplicated so that each is evaluated once. A pair is keyed by three patterns: `name`,
`category` and `suffix` (the ends-with form of the category term). An absent term has empty patterns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import contains_pattern, ends_with_pattern
from tallyhouse.functions.text import fold
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join, run_concurrently, union_all
from tallyhouse.plans.pattern_join import length_join, pattern_join
from tallyhouse.plans.scratch import materialize, union_materialized
from tallyhouse.sources.store import Store

_TERM_COLUMNS = ["name", "category", "suffix"]


def _summary_aggs(entity: str) -> list[Column]:
    return [
        F.count("*").alias(f"{entity}_count"),
        F.min(f"{entity}_id").alias(f"first_{entity}_id"),
    ]


def _merge_summary_aggs() -> list[Column]:
    return [
        F.sum("product_count").alias("product_count"),
        F.min("first_product_id").alias("first_product_id"),
    ]


def _has_term(term: str) -> Column:
    return F.col(term) != ""


def _with_empty_terms(df: DataFrame) -> DataFrame:
    return df.withColumns({term: F.lit("") for term in _TERM_COLUMNS})


def _with_patterns(searches: DataFrame) -> DataFrame:
    patterns = dict(
        zip(
            _TERM_COLUMNS,
            [
                contains_pattern("name"),
                contains_pattern("category"),
                ends_with_pattern("category"),
            ],
        )
    )
    return materialize(
        searches.withColumns(patterns).select("request_id", *_TERM_COLUMNS).fillna("")
    )


def _prepare_searchable_products(store: Store) -> DataFrame:
    """Return (product_id, text, category_ids): normalized names with the sorted ids of their known categories."""
    links = (
        views.category_links(store)
        .groupBy("product_id")
        .agg(F.collect_set("category_id").alias("linked"))
    )
    category_ids = F.sort_array(F.coalesce("linked", F.array())).alias("category_ids")
    joined = views.products(store).join(links, "product_id", "left")
    return materialize(
        joined.select("product_id", fold("name").alias("text"), category_ids)
    )


def _match_patterns(
    search_patterns: DataFrame, products: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return product counts per name pattern, and (pattern, category_id) matches for category and suffix patterns.

    Counts are per category, with a null `category_id` marking the overall total. Products include their
    category ids before the join, so matches are aggregated map-side and never shuffled.
    """
    tagged = [
        F.struct(
            F.lit(term == "name").alias("is_product"), F.col(term).alias("pattern")
        )
        for term in _TERM_COLUMNS
    ]
    patterns = search_patterns.select(F.inline(F.array(*tagged))).filter(
        _has_term("pattern")
    )
    categories = views.categories(store).select(
        fold("name").alias("text"), F.array("category_id").alias("counts_in")
    )
    rollup_keys = F.array_prepend("category_ids", F.lit(None).cast("bigint")).alias(
        "counts_in"
    )
    texts = union_all([products.select("product_id", "text", rollup_keys), categories])
    texts = texts.withColumn("is_product", F.isnotnull("product_id"))

    def count_by_category(df: DataFrame, key: Column) -> DataFrame:
        exploded = df.withColumn("category_id", F.explode("counts_in"))
        return exploded.groupBy("is_product", key, "category_id").agg(
            *_summary_aggs("product")
        )

    def match_by_text() -> DataFrame:
        return materialize(
            count_by_category(
                pattern_join(patterns, texts, ["is_product"]), F.col("pattern")
            )
        )

    def match_by_length() -> DataFrame:
        joined = length_join(
            patterns,
            count_by_category(texts, F.length("text").alias("length")),
            ["is_product"],
        )
        return materialize(
            joined.groupBy("is_product", "pattern", "category_id").agg(
                *_merge_summary_aggs()
            )
        )

    matches = union_materialized(
        run_concurrently(store.spark, [match_by_text, match_by_length])
    )
    by_name = (
        matches.filter("is_product")
        .drop("is_product")
        .withColumnRenamed("pattern", "name")
    )
    return by_name, matches.filter(~F.col("is_product")).select(
        "pattern", "category_id"
    )


def _summarize_product_matches(
    terms: DataFrame, products: DataFrame, by_name: DataFrame, by_category: DataFrame
) -> DataFrame:
    # Products with the same categories match the same category terms, so pre-aggregate by category set.
    category_set_counts = products.groupBy("category_ids").agg(
        *_summary_aggs("product")
    )
    category_term_counts = (
        category_set_counts.withColumn("category_id", F.explode("category_ids"))
        .join(by_category, "category_id")
        .select(F.col("pattern").alias("category"), "first_product_id", "product_count")
        .distinct()
        .groupBy("category")
        .agg(*_merge_summary_aggs())
    )
    return union_all(
        [
            _with_empty_terms(products.agg(*_summary_aggs("product"))),
            terms.filter(~_has_term("name")).join(category_term_counts, "category"),
            terms.join(
                by_name.filter(F.col("category_id").isNull()).drop("category_id"),
                "name",
            ),
        ]
    )


def _summarize_category_matches(
    terms: DataFrame, store: Store, by_name: DataFrame, by_category: DataFrame
) -> DataFrame:
    product_categories = by_name.select("name", "category_id").dropna()
    substring_matches = terms.filter(_has_term("name")).join(
        by_category.withColumnRenamed("pattern", "category"), "category"
    )
    matches = [
        _with_empty_terms(views.categories(store).select("category_id")),
        terms.filter(~_has_term("name")).join(
            by_category.withColumnRenamed("pattern", "suffix"), "suffix"
        ),
        terms.filter(~_has_term("category")).join(product_categories, "name"),
        substring_matches.join(product_categories, ["name", "category_id"]),
    ]
    return union_all(matches).groupBy(*_TERM_COLUMNS).agg(*_summary_aggs("category"))


def summarize_search_results(store: Store, searches: DataFrame) -> DataFrame:
    """Return the count and lowest id of matching products and categories per `(request_id, name, category)` search."""
    search_patterns, products = run_concurrently(
        store.spark,
        [lambda: _with_patterns(searches), lambda: _prepare_searchable_products(store)],
    )
    by_name, by_category = _match_patterns(search_patterns, products, store)
    terms = search_patterns.select(*_TERM_COLUMNS).distinct()
    summaries = _summarize_product_matches(terms, products, by_name, by_category).join(
        _summarize_category_matches(terms, store, by_name, by_category),
        _TERM_COLUMNS,
        "full",
    )
    return (
        skew_join(search_patterns, summaries, _TERM_COLUMNS, "left")
        .fillna(0, ["product_count", "category_count"])
        .select(
            "request_id",
            "product_count",
            "category_count",
            "first_product_id",
            "first_category_id",
        )
    )
