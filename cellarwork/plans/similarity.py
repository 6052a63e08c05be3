"""Recommendations and similarity search for reviews and provinces, based on tasting notes."""

from pyspark.sql import DataFrame, SparkSession

from cellarwork.execution import run_concurrently, stage
from cellarwork.features.vocabulary import Vocabulary
from cellarwork.jobs.recommending import (
    vectorize_descriptions,
    recommend,
    find_similar_groups,
)
from cellarwork.plans.dataset import Dataset, resolve_output_layout
from cellarwork.search.neighbors import approximate_neighbors


def province_flavor_similarity(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each province's nearest neighbors by cosine similarity of summed term weights."""
    group_keys = ("country_norm", "province_norm")
    reviews_df, vocabulary = Dataset(spark, data_dir).notes_and_vocabulary(*group_keys)
    return find_similar_groups(
        reviews_df, group_keys, vocabulary, count
    ).withColumnsRenamed(
        {"other_country_norm": "other_country", "other_province_norm": "other_province"}
    )


def recommend_for_requests(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most similar reviews for each free-text taste request, using exact search."""
    dataset = Dataset(spark, data_dir)
    reviews_df, vocabulary = dataset.notes_and_vocabulary("title")
    matches_df = recommend(
        dataset.table("taste_requests"), reviews_df, vocabulary, count
    )
    return matches_df.select("request_id", "rank", "review_id", "title", "similarity")


def similar_reviews(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each review's approximate nearest neighbors by cosine similarity of term weights."""
    reviews_df, vocabulary = Dataset(spark, data_dir).notes_and_vocabulary()
    stored_df = stage(
        vectorize_descriptions(reviews_df, "review_id", vocabulary), "vectors"
    )
    return approximate_neighbors(stored_df, count).withColumnRenamed("id", "review_id")


def similar_to_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return each new review's approximate nearest stored reviews, using the saved vocabulary."""
    dataset = Dataset(spark, data_dir)
    path = resolve_output_layout(spark, output_dir).model("vocabulary")
    reviews_df, fitted_vocabulary = dataset.notes_and_vocabulary()
    fitted_vocabulary.save(spark, path)
    vocabulary = Vocabulary.load(spark, path)
    stored_df = vectorize_descriptions(reviews_df, "review_id", vocabulary)
    new_df = vectorize_descriptions(
        dataset.distinct("description", table="new_reviews"), "review_id", vocabulary
    )
    stored_df, new_df = run_concurrently(
        spark, lambda: stage(stored_df, "vectors"), lambda: stage(new_df, "new")
    )
    return approximate_neighbors(stored_df, count, new_df).withColumnRenamed(
        "id", "review_id"
    )
