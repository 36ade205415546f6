"""Recommend movies that a user has not seen.

A movie's score is the probability that the user picks it next: the probability of picking its
genre, learned from their watches and ratings, times the movie's share of that genre's viewers.
Scores for users with little history are smoothed towards overall popularity.

The ranking within a genre is therefore the same for every user. Movies are ranked once per
`shelf`, which is either a genre or the whole catalog. If a user has seen `s` movies in a ranking,
their top `n` unseen movies are within its first `s + n` positions. This gives the exact top `n`
over the whole catalog at a cost linear in the number of watches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.audience import user_movie_activity
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import lookup_join, spread, union_all
from watchstats.plans.ordering import running_totals, top_n_per_group
from watchstats.plans.staging import stage, stage_counted
from watchstats.schema import MAX_SCORE

# Number of watched movies at which a user's preferences weigh as much as overall popularity.
POPULARITY_WEIGHT = 4

# A watched movie adds 1 to its genre's weight. A top score adds this much; a zero subtracts it.
RATING_WEIGHT = 0.5

_CATALOG_SHELF_SQL = "'catalog'"


@dataclass(frozen=True)
class Recommender:
    """A recommendation model fitted on the stored watches and ratings.

    * `shelves`: movie rankings, with columns `shelf`, `position`, `movie_id` and `viewers`.
    * `fronts`: the first `page` positions of each ranking, usually small enough to broadcast.
    * `tastes`: per user and shelf, the number of movies `seen` and the score per viewer (`pull`).
    * `watched`: the (`user_id`, `movie_id`) pairs to exclude from recommendations.
    """

    shelves: DataFrame
    fronts: DataFrame
    page: int
    tastes: DataFrame
    watched: DataFrame

    def recommend(self, n: int = 10) -> DataFrame:
        """Return each user's top `n` unseen movies as `user_id`, `place`, `movie_id`, `score`."""
        # The first `seen + n` positions of a ranking hold at least `n` unseen movies, so the score
        # there is a lower bound for the top `n`. It prunes most candidates from other rankings.
        cutoffs = self.tastes.withColumn("position", F.col("seen") + n)
        lower_bounds = (
            lookup_join(cutoffs, self.fronts, ["position", "shelf"])
            .groupBy("user_id")
            .agg(F.expr("max(pull * viewers) AS floor"))
        )
        return self._best_unseen(
            lookup_join(self.tastes, lower_bounds, "user_id", "left").fillna(0), n
        )

    def most_popular(self, users: DataFrame, n: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's `n` unseen movies with the most viewers."""
        preferences = self.tastes.filter(f"shelf = {_CATALOG_SHELF_SQL}").join(
            users, "user_id", "left_semi"
        )
        return self._best_unseen(
            preferences.withColumns({"pull": F.lit(1.0), "floor": F.lit(0.0)}), n
        )

    def hits(
        self, recommendations: DataFrame, holdout_watches: DataFrame, n: int = 10
    ) -> DataFrame:
        """Count the recommendations that users later watched, for the model and the baseline."""
        holdout = stage(
            holdout_watches.select("user_id", "movie_id").dropna().distinct()
        )
        baseline = self.most_popular(holdout.select("user_id").distinct(), n)
        combined = recommendations.selectExpr("*", "true AS ours").unionByName(
            baseline.selectExpr("*", "false AS ours")
        )
        return combined.join(holdout, ["user_id", "movie_id"]).selectExpr(
            "count_if(ours) AS hits", "count_if(NOT ours) AS baseline_hits"
        )

    def _best_unseen(self, preferences: DataFrame, n: int) -> DataFrame:
        """Select each user's top `n` unseen movies from the first `seen + n` of each ranking."""
        # Nearly all lookups need only the first page. Deeper ones are split into pages that are
        # distributed across tasks, and only those pages are joined to the full rankings.
        preferences = preferences.withColumn("depth", F.col("seen") + n)
        first_pages = preferences.selectExpr("*", "1L AS start")
        later_pages = preferences.filter(f"depth > {self.page}").selectExpr(
            "*", f"explode(sequence({self.page + 1}L, depth, {self.page})) AS start"
        )
        candidates = [
            self._offers(first_pages, self.fronts),
            self._offers(later_pages, self.shelves),
        ]
        unseen = (
            union_all([*candidates, self.watched], fill=True)
            .groupBy("user_id", "movie_id")
            .agg(
                F.expr("max(score) AS score"),
                F.expr("bool_or(score IS NULL) AS watched"),
            )
            .filter("NOT watched")
        )
        top_movies = top_n_per_group(unseen, "user_id", "score DESC, movie_id", n)
        return top_movies.select("user_id", "place", "movie_id", "score")

    def _offers(self, pages: DataFrame, rankings: DataFrame) -> DataFrame:
        positions_sql = f"explode(sequence(start, least(depth, start + {self.page - 1}))) AS position"
        positions = spread(pages, "user_id", "start").selectExpr("*", positions_sql)
        return (
            lookup_join(positions, rankings, ["position", "shelf"])
            .filter("pull * viewers >= floor")
            .selectExpr("user_id", "movie_id", "pull * viewers AS score")
        )


def fit_recommender(db: Database, page: int = 1024) -> Recommender:
    """Rank the movies and fit preferences for every stored user, including inactive users."""
    movies = db.keyed("movie", "movie_id", "concat_ws(':', 'genre', genre) AS shelf")
    scaled_rating_sql = (
        f"greatest(-1, least(1, 2 * score_sum / ({MAX_SCORE} * ratings) - 1))"
    )
    history, total_viewers = stage_counted(
        lookup_join(user_movie_activity(db), movies, "movie_id").selectExpr(
            *("user_id", "movie_id", "shelf", "watches > 0 AS seen"),
            f"int(watches > 0) + if(ratings > 0, {RATING_WEIGHT}D * {scaled_rating_sql}, 0) AS vote",
        ),
        "count_if(seen)",
    )
    viewer_counts = history.groupBy("movie_id").agg(F.expr("count_if(seen) AS viewers"))
    movie_stats = stage(movies.join(viewer_counts, "movie_id", "left").fillna(0))
    preferences = _compute_user_preferences(
        db.keyed("users", "user_id"), history, movie_stats, max(total_viewers, 1)
    )
    watched = history.filter("seen").select("user_id", "movie_id")
    rankings, preferences = map_together(
        db.spark, stage, [_rank_movies_by_shelf(movie_stats), preferences]
    )
    top_ranked = stage(rankings.filter(f"position <= {page}"))
    return Recommender(rankings, top_ranked, page, preferences, watched)


def _rank_movies_by_shelf(movie_stats: DataFrame) -> DataFrame:
    exploded = movie_stats.withColumn(
        "shelf", F.expr(f"explode(array(shelf, {_CATALOG_SHELF_SQL}))")
    )
    return running_totals(
        exploded, "shelf", [F.desc("viewers"), "movie_id"], {"position": "1"}
    )


def _compute_user_preferences(
    users: DataFrame, history: DataFrame, movie_stats: DataFrame, total_viewers: int
) -> DataFrame:
    user_genres = history.groupBy("user_id", "shelf").agg(
        F.expr("count_if(seen) AS seen"), F.expr("greatest(sum(vote), 0) AS votes")
    )
    genre_totals = movie_stats.groupBy("shelf").agg(
        F.expr("greatest(sum(viewers), 1) AS shelf_viewers")
    )
    catalog_rows = users.selectExpr(
        "user_id", f"{_CATALOG_SHELF_SQL} AS shelf", "0D AS votes"
    )
    user_window = "OVER (PARTITION BY user_id)"
    affinity_sql = (
        f"coalesce(votes / shelf_viewers, 0) + {POPULARITY_WEIGHT} / {total_viewers}"
    )
    return (
        union_all(
            [lookup_join(user_genres, genre_totals, "shelf"), catalog_rows], fill=True
        )
        .selectExpr(
            *("user_id", "shelf", "votes"),
            f"coalesce(seen, sum(seen) {user_window}, 0) AS seen",
            f"({affinity_sql}) / (sum(votes) {user_window} + {POPULARITY_WEIGHT}) AS pull",
            f"bool_or(shelf = {_CATALOG_SHELF_SQL}) {user_window} AS stored",
        )
        .filter(f"stored AND (votes > 0 OR shelf = {_CATALOG_SHELF_SQL})")
        .drop("votes", "stored")
    )
