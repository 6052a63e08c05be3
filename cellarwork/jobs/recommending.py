"""Similarity search for review recommendations and similar groups, such as regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import stage
from cellarwork.features.sparse import to_sparse_columns
from cellarwork.features.terms import term_totals
from cellarwork.features.vocabulary import Vocabulary
from cellarwork.operators.lookups import Lookup
from cellarwork.search.exact import exact_neighbors
from cellarwork.search.scoring import l2_normalize


def vectorize_descriptions(
    df: DataFrame, id_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return an L2-normalized TF-IDF vector per row, in the format the search functions expect."""
    tfidf_df = vocabulary.weigh_in_batches(df)
    id_expr = F.col(id_col).cast("long").alias("id")
    return l2_normalize(tfidf_df.select(id_expr, *to_sparse_columns("tfidf")))


def recommend(
    requests: DataFrame, reviews: DataFrame, vocabulary: Vocabulary, count: int
) -> DataFrame:
    """Return the exact top ``count`` reviews per ``request_id``, with rank and similarity.

    The reviews are scanned twice, to score them and to fetch the top matches, but never shuffled.
    """
    query_vectors = vectorize_descriptions(requests, "request_id", vocabulary)
    matches = exact_neighbors(
        query_vectors, vectorize_descriptions(reviews, "review_id", vocabulary), count
    )
    match_lookup = Lookup.of(
        matches.toDF("request_id", "rank", "review_id", "similarity")
    )
    return match_lookup.join_to(reviews, ["review_id"], "inner")


def find_similar_groups(
    reviews: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, count: int
) -> DataFrame:
    """Find each group's exact nearest neighbors by summed term weights, as ``other_<key>``."""
    totals = term_totals(reviews.dropna(subset=list(keys)), keys, vocabulary)
    # A profile has at most one entry per term, regardless of the group's review count.
    profile = F.sort_array(F.collect_list(F.struct("term_index", "weight")))
    profiles = totals.groupBy(*keys).agg(
        profile["term_index"].alias("slots"), profile["weight"].alias("values")
    )
    # Assign IDs in key order so that the search breaks ties by group name.
    indexed_profiles = profiles.orderBy(*keys).withColumn(
        "id", F.monotonically_increasing_id()
    )
    group_vectors = stage(l2_normalize(indexed_profiles), "profiles")
    group_names = group_vectors.select("id", *keys)
    other_keys = [f"other_{key}" for key in keys]
    return (
        exact_neighbors(group_vectors, group_vectors, count, skip_own_id=True)
        .join(group_names, "id")
        .join(group_names.toDF("neighbor_id", *other_keys), "neighbor_id")
        .select(*keys, "rank", *other_keys, "similarity")
    )
