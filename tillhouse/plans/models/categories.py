"""Predict menu categories with a naive Bayes classifier over tokenized dish names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lower, trim

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize

# Labelled items at every fifth menu position are held out to measure accuracy.
ROLE_EXPR = "CASE WHEN category IS NULL THEN 'unlabelled' WHEN position % 5 = 4 THEN 'test' ELSE 'train' END"

TOKENIZE_EXPR = (
    r"explode(array_distinct(regexp_extract_all(dish, '[\\p{L}\\p{M}\\p{N}]+', 0)))"
)


def predict_categories(items: DataFrame) -> DataFrame:
    """Add `role` and `predicted_category` to each named menu item, fitting on the 'train' split only.

    Each distinct name is scored once. Names with no in-vocabulary words get the most common category.
    """
    dishes = materialize(
        items.withColumns(
            {"role": expr(ROLE_EXPR), "dish": lower(trim("product_name"))}
        )
    )
    train_df = dishes.where("role = 'train'")
    class_counts = materialize(
        train_df.groupBy("category").agg(expr("count(1) AS items"))
    )
    majority_class = (
        class_counts.orderBy(desc("items"), "category")
        .select("category")
        .limit(1)
        .scalar()
    )
    predictions = lookup_join(
        dishes,
        _most_probable_category(
            dishes.select("dish").distinct(), train_df, class_counts
        ),
        ["dish"],
    )
    return predictions.select(
        *items.columns,
        "role",
        coalesce("likeliest", majority_class).alias("predicted_category"),
    )


def _most_probable_category(
    dish_names: DataFrame, train_df: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Return each name's most probable category, among those whose training data contains any of its words."""
    word_counts = materialize(
        train_df.withColumn("word", expr(TOKENIZE_EXPR))
        .groupBy("word", "category")
        .count()
    )
    vocabulary = word_counts.select("word").distinct()
    class_stats = (
        word_counts.groupBy("category")
        .agg(F.sum("count").alias("words"))
        .join(class_counts, "category")
    )

    words = dish_names.withColumn("word", expr(TOKENIZE_EXPR))
    known_counts = (
        lookup_join(words, vocabulary, ["word"], "inner")
        .groupBy("dish")
        .agg(expr("count(1) AS known"))
    )
    # Sum as decimals so that ties are deterministic across runs.
    evidence = expr("sum(CAST(ln(count + 1) AS decimal(12,8))) AS evidence")
    candidates = (
        lookup_join(words, word_counts, ["word"], "inner")
        .groupBy("dish", "category")
        .agg(evidence)
        .join(known_counts, "dish")
    )
    score = expr(f"ln(items) + evidence - known * ln(words + {vocabulary.count()})")
    scored = lookup_join(candidates, class_stats, ["category"], "inner").withColumn(
        "score", score
    )
    return keep_first(scored, ["dish"], [desc("score"), "category"]).selectExpr(
        "dish", "category AS likeliest"
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the classification accuracy on the held-out items."""
    return (
        predictions.where("role = 'test'")
        .agg(expr("avg(int(category <=> predicted_category))"))
        .first()[0]
    )
