"""Content-based movie similarity using plot text, metadata (credits and tags), or both."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, explode, lit

from reelrank.operators import terms
from reelrank.operators.catalog import build_metadata_soups
from reelrank.operators.components import connected_components
from reelrank.operators.joins import lookup_join, spread, union_all
from reelrank.operators.ranking import score_desc_order, top_k
from reelrank.operators.ratings import USER_ITEM_KEYS
from reelrank.operators.search import approximate, sparse
from reelrank.sources.scratch import materialize

NUM_NEIGHBORS = 10
# Plots this similar are usually sequels, remakes or duplicate records.
PLOT_SIMILARITY_THRESHOLD = 0.5

NEIGHBORS_SCHEMA = "query_id bigint, rank int, item_id bigint, similarity double"


def as_neighbors(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename the columns of a movie-to-movie search result to the neighbor list schema."""
    return matches.selectExpr(
        "query_id", "rank", "match_id AS item_id", "score AS similarity", *extra_columns
    )


@dataclass(frozen=True)
class ContentIndex:
    """Materialized unit vectors for a set of movies. ``ids`` also includes movies that have no terms."""

    ids: DataFrame
    vectors: DataFrame

    def neighbors(
        self, queries: DataFrame | None = None, k: int = NUM_NEIGHBORS
    ) -> DataFrame:
        """Return the exact ``k`` most similar other movies for each ``query_id`` (by default, every movie).

        Short lists are padded with movies that share no terms, at similarity 0 and lowest ids first.
        """
        query_ids = (
            self.ids
            if queries is None
            else materialize(queries.select(col("query_id").alias("id")))
        )
        query_vectors = self.vectors if queries is None else self._vectors_of(query_ids)
        matches = sparse.contenders(query_vectors, self.vectors, k, skip_self=True)
        return self._full_lists(query_ids, matches, k)

    def approximate_neighbors(
        self, k: int = NUM_NEIGHBORS, accuracy: float = approximate.ACCURACY
    ) -> DataFrame:
        """Return up to ``k`` neighbors per movie, retaining the fraction ``accuracy`` of the exact neighbors' similarity."""
        return as_neighbors(approximate.text_neighbors(self.vectors, k, accuracy))

    def refresh(
        self,
        previous_neighbors: DataFrame,
        previous: ContentIndex,
        k: int = NUM_NEIGHBORS,
    ) -> DataFrame:
        """Incrementally update the ``previous`` index's neighbor lists for all movies to match ``neighbors``.

        A list is fully recomputed only if the movie's own vector or a neighbor's was changed or removed.
        Every other list can only gain changed movies, so it is searched against those alone.
        """
        changed_ids = materialize(self._changed_since(previous))
        affected_ids = lookup_join(
            previous_neighbors, changed_ids.toDF("item_id"), "item_id", "left_semi"
        ).select("query_id")
        stale_ids = materialize(
            self.ids.join(changed_ids.union(affected_ids), "id", "left_semi")
        )
        unaffected_ids = self.ids.join(stale_ids, "id", "left_anti")
        if unaffected_ids.isEmpty():
            return self.neighbors(k=k)
        reused_neighbors = previous_neighbors.join(
            unaffected_ids.toDF("query_id"), "query_id", "left_semi"
        )
        matches = [
            reused_neighbors.select(
                "query_id",
                col("item_id").alias("match_id"),
                col("similarity").alias("score"),
            ),
            sparse.contenders(
                self._vectors_of(stale_ids), self.vectors, k, skip_self=True
            ).drop("n_shared"),
            sparse.contenders(
                self._vectors_of(unaffected_ids), self._vectors_of(changed_ids), k
            ).drop("n_shared"),
        ]
        return self._full_lists(self.ids, union_all(matches), k)

    def similar_pairs(self, threshold: float = PLOT_SIMILARITY_THRESHOLD) -> DataFrame:
        """Return all pairs ``item_a < item_b`` whose ``similarity`` is at least ``threshold``."""
        return (
            sparse.pairs_above(self.vectors, threshold)
            .drop("n_shared")
            .toDF("item_a", "item_b", "similarity")
        )

    def groups(self, threshold: float = PLOT_SIMILARITY_THRESHOLD) -> DataFrame:
        """Group movies into connected components of similar pairs, with ``group_id`` (lowest id) and ``group_size``.

        Identical vectors are deduplicated before the search and linked directly to the one with the lowest id,
        so a large group of duplicates doesn't expand into all pairs.
        """
        fingerprints = materialize(sparse.fingerprint_vectors(self.vectors))
        duplicates = lookup_join(
            fingerprints,
            fingerprints.groupBy("print").agg(F.min("id").alias("original")),
            "print",
        ).drop("print")
        duplicates = materialize(duplicates.filter(col("id") != col("original")))
        unique_vectors = lookup_join(self.vectors, duplicates, "id", "left_anti")
        edges = sparse.links_above(unique_vectors, threshold).union(duplicates)

        members = self.ids.join(
            connected_components(edges).toDF("id", "root"), "id", "left"
        )
        members = members.select(
            col("id").alias("item_id"), coalesce("root", "id").alias("group_id")
        )
        return lookup_join(
            members,
            members.groupBy("group_id").agg(count("*").alias("group_size")),
            "group_id",
        )

    def closest_to_liked(
        self, liked: DataFrame, rated: DataFrame, k: int = NUM_NEIGHBORS
    ) -> DataFrame:
        """Return each user's top ``k`` unrated movies by total similarity to the movies they liked.

        The total equals one dot product with the sum of the liked vectors, so each user is a single query.
        """
        liked_terms = lookup_join(
            liked.select(*USER_ITEM_KEYS),
            self.vectors.withColumnRenamed("id", "item_id"),
            "item_id",
        )
        user_vectors = liked_terms.groupBy(col("user_id").alias("id"), "term").agg(
            F.sum("weight").alias("weight")
        )
        excluded = lookup_join(
            rated.select(*USER_ITEM_KEYS), liked, "user_id", "left_semi"
        )
        matches = sparse.nearest(
            materialize(user_vectors),
            self.vectors,
            k,
            excluded=excluded.toDF("query_id", "match_id"),
        )
        return matches.select(
            col("query_id").alias("user_id"),
            "rank",
            col("match_id").alias("item_id"),
            "score",
        )

    def explain_best_matches(self, queries: DataFrame) -> DataFrame:
        """Return the terms each ``query_id`` shares with its best match, with each term's ``contribution``."""
        query_vectors = materialize(
            self._vectors_of(queries.select(col("query_id").alias("id")))
        )
        best_matches = materialize(
            as_neighbors(sparse.nearest(query_vectors, self.vectors, 1, skip_self=True))
        )
        query_terms = best_matches.join(
            query_vectors.toDF("query_id", "term", "query_weight"), "query_id"
        )
        shared_terms = lookup_join(
            query_terms,
            self.vectors.withColumnRenamed("id", "item_id"),
            ["item_id", "term"],
        )
        contribution = col("query_weight") * col("weight")
        return shared_terms.select(
            "query_id",
            "item_id",
            "similarity",
            "term",
            contribution.alias("contribution"),
        )

    def _vectors_of(self, ids: DataFrame) -> DataFrame:
        return self.vectors.join(ids, "id", "left_semi")

    def _full_lists(self, queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
        """Rank the matches, padding with the ``k + 1`` lowest ids, which are enough to fill any list."""
        lowest_ids = [row.id for row in self.ids.orderBy("id").limit(k + 1).collect()]
        padding = queries.select(
            "id", explode(lit(lowest_ids).cast("array<bigint>")), lit(0.0)
        )
        candidates = matches.select("query_id", "match_id", "score").union(padding)
        deduplicated = (
            candidates.filter(col("query_id") != col("match_id"))
            .repartition("query_id")
            .groupBy("query_id", "match_id")
            .agg(F.max("score").alias("score"))
        )
        return as_neighbors(
            top_k(deduplicated, score_desc_order("score", "match_id"), k, ["query_id"])
        )

    def _changed_since(self, previous: ContentIndex) -> DataFrame:
        """Return the ids that were added or removed, or whose vector differs by more than rounding error."""
        joined = self.vectors.join(
            previous.vectors.withColumnRenamed("weight", "before"),
            ["id", "term"],
            "full",
        )
        is_unchanged = F.abs(col("weight") - col("before")) < 1e-14
        added_or_removed = (
            self.ids.union(previous.ids).groupBy("id").count().filter(col("count") == 1)
        )
        return (
            joined.filter(~is_unchanged.eqNullSafe(True))
            .select("id")
            .union(added_or_removed.select("id"))
            .distinct()
        )


def _index(movies: DataFrame, vectors: DataFrame) -> ContentIndex:
    return ContentIndex(
        movies.selectExpr("item_id AS id"),
        materialize(vectors.select("id", "term", "weight")),
    )


class PlotTfidfModel:
    """TF-IDF over the movies' ``overview``, since rare words are more informative than common ones."""

    def __init__(self, movies: DataFrame, stop_words: DataFrame):
        self._movies = movies
        self._stop_words = stop_words
        self._counts = materialize(terms.count_terms(movies, "overview", stop_words))
        self.vocabulary = terms.vocabulary(self._counts, movies)

    def vectors(self) -> DataFrame:
        """Return the movies' TF-IDF postings, with both ``term_count`` and ``weight``."""
        return terms.build_tfidf_vectors(self._counts, self.vocabulary)

    def index(self) -> ContentIndex:
        return _index(self._movies, self.vectors())

    def neighbors_of_newcomers(
        self, new_movies: DataFrame, k: int = NUM_NEIGHBORS
    ) -> DataFrame:
        """Return up to ``k`` indexed neighbors for each new movie, without refitting the vocabulary."""
        counts = terms.count_terms(new_movies, "overview", self._stop_words)
        queries = materialize(terms.build_tfidf_vectors(counts, self.vocabulary))
        return as_neighbors(sparse.nearest(queries, self.index().vectors, k))


def plot_index(movies: DataFrame, stop_words: DataFrame) -> ContentIndex:
    """Index movies by their plot."""
    return PlotTfidfModel(movies, stop_words).index()


def metadata_counts(movies: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the terms in each movie's keywords, cast, director and genres, using one shared vocabulary."""
    return terms.count_terms(
        build_metadata_soups(spread(movies, "item_id")), "soup", stop_words
    )


def metadata_index(movies: DataFrame, stop_words: DataFrame) -> ContentIndex:
    """Index movies by their credits and tags. IDF is omitted so that prolific actors aren't down-weighted."""
    return _index(
        movies, terms.build_count_vectors(metadata_counts(movies, stop_words))
    )


INDEX_BUILDERS = {"overview": plot_index, "metadata": metadata_index}


def blend_indexes(*indexes: ContentIndex) -> ContentIndex:
    """Combine indexes of the same movies into one that averages their similarities.

    Concatenating and scaling the vectors gives that average as a single dot product.
    """
    weight = (col("weight") / math.sqrt(len(indexes))).alias("weight")
    scaled_vectors = (
        index.vectors.select("id", concat(lit(f"{i}:"), "term").alias("term"), weight)
        for i, index in enumerate(indexes)
    )
    return ContentIndex(indexes[0].ids, union_all(scaled_vectors))
