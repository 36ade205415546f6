"""Graph analytics on the co-star network.

Every job uses the credits as the edges of a bipartite actor-movie graph. Actor-to-actor edges
are never materialized, since a cast of n would produce O(n^2) of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.means import to_tenths
from watchstats.operators.totals import movies_with
from watchstats.plans.components import TASK_ROWS, connected_components
from watchstats.plans.joins import lookup_join, tiled_pairs, union_all
from watchstats.plans.paths import shortest_distances_from
from watchstats.plans.staging import stage, stage_counted, staging_loop

# Number of `actor_influence` iterations between lineage truncations.
_ITERATIONS_PER_STAGE = 4


def known_credits(db: Database) -> DataFrame:
    """Return the distinct credits whose actor and movie both exist."""
    credits = lookup_join(
        db["movie_actor"], db.keyed("actor", "actor_id"), "actor_id", "left_semi"
    )
    return lookup_join(
        credits, db.keyed("movie", "movie_id"), "movie_id", "left_semi"
    ).distinct()


def frequent_costars(db: Database) -> DataFrame:
    """Return actor pairs with two or more movies in common, and the mean rating of those movies.

    With movies ordered by cast size, at most one of a pair's shared movies can be the largest for
    either actor. Each actor's largest movie is therefore excluded from the self-join and looked up
    afterwards for the candidate pairs. This avoids generating pairs for the largest casts.
    """
    credits = stage(known_credits(db))
    movies = (
        credits.groupBy("movie_id")
        .agg(F.expr("count(1) AS cast_size"))
        .join(movies_with(db, "rate").withColumnRenamed("id", "movie_id"), "movie_id")
        .select("movie_id", "cast_size", to_tenths("rate").alias("tenths"))
    )
    enriched = stage(lookup_join(credits, movies, "movie_id"))
    largest = enriched.groupBy("actor_id").agg(
        F.expr("max(struct(cast_size, movie_id)) AS last")
    )
    remaining = (
        lookup_join(enriched, largest, "actor_id")
        .filter("movie_id != last.movie_id")
        .drop("cast_size")
    )
    candidate_pairs = (
        tiled_pairs(stage(remaining), "movie_id", "actor_id")
        .selectExpr(
            "a.actor_id",
            "b.actor_id AS costar_id",
            "a.tenths",
            # The self-join can only miss the smaller of the two actors' largest movies.
            "least(a.last, b.last).movie_id AS last_movie",
            "if(a.last < b.last, b.actor_id, a.actor_id) AS unconfirmed",
        )
        .groupBy("actor_id", "costar_id", "last_movie", "unconfirmed")
        .agg(F.expr("count(1) AS matched"), F.expr("sum(tenths) AS matched_tenths"))
    )
    credit_lookup = enriched.selectExpr(
        "movie_id AS last_movie", "actor_id AS unconfirmed", "tenths"
    )
    return (
        lookup_join(
            candidate_pairs, credit_lookup, ["last_movie", "unconfirmed"], "left"
        )
        .selectExpr("*", "matched + nvl2(tenths, 1, 0) AS shared_movies")
        .filter("shared_movies >= 2")
        .selectExpr(
            "actor_id",
            "costar_id",
            "shared_movies",
            "(matched_tenths + coalesce(tenths, 0)) / (10 * shared_movies) AS mean_rate",
        )
    )


def costar_components(db: Database, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return the lowest actor id and the size of each actor's connected component of co-stars."""
    labels = connected_components(known_credits(db), "actor_id", "movie_id", task_rows)
    actors = stage(
        db.keyed("actor", "actor_id")
        .join(labels, "actor_id", "left")
        .selectExpr("actor_id AS id", "coalesce(component, actor_id) AS component")
    )
    components = actors.groupBy("component").agg(
        F.expr("min(id) AS circle_id"), F.expr("count(1) AS circle_size")
    )
    return lookup_join(actors, components, "component").drop("component")


def actor_separation(db: Database, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each actor's degrees of separation from the most credited actor, or null if unreachable.

    A breadth-first search covers the dense core in a few rounds of joins. Once the frontier stops
    growing, the remaining graph is mostly sparse chains, which are slow to traverse one hop at a
    time. Those are contracted into weighted edges first.
    """
    credits = stage(known_credits(db))
    source_actor = (
        credits.groupBy("actor_id")
        .count()
        .orderBy(F.desc("count"), "actor_id")
        .limit(1)
    )
    frontier, size = stage_counted(source_actor.selectExpr("actor_id", "0 AS degree"))
    source_id = frontier.select("actor_id").scalar()
    levels, previous_size = [frontier], 0
    while size > previous_size:
        degree, previous_size = len(levels), size
        # A neighbor of the frontier is either unvisited or in one of the last two levels.
        discovered = _find_costars(levels[-1], credits).join(
            union_all(levels[-2:]), "actor_id", "anti"
        )
        frontier, size = stage_counted(
            discovered.selectExpr("actor_id", f"{degree} AS degree")
        )
        levels.append(frontier)
    if size:
        levels.append(_search_beyond_frontier(credits, levels, task_rows))
    degrees = db.keyed("actor", "actor_id").join(union_all(levels), "actor_id", "left")
    return degrees.select(
        F.expr("actor_id AS id"), source_id.alias("centre_id"), "degree"
    )


def actor_influence(
    db: Database, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for credited actors, propagating scores through movies to their casts."""
    credits = stage(known_credits(db))
    actors, actor_count = stage_counted(
        credits.groupBy("actor_id").agg(F.expr("count(1) AS movies"))
    )
    uniform_score = 1 / max(actor_count, 1)
    per_cast_member = F.expr("sum(score / movies) / count(1) AS share")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
        "score"
    )
    scores = actors.withColumn("score", F.lit(uniform_score))
    with staging_loop() as keep_only_latest:
        for iteration in range(1, iterations + 1):
            contributions = (
                lookup_join(credits, scores, "actor_id")
                .groupBy("movie_id")
                .agg(per_cast_member)
            )
            by_actor = lookup_join(credits, contributions, "movie_id").groupBy(
                "actor_id"
            )
            scores = by_actor.agg(F.expr("count(1) AS movies"), new_score)
            if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
                scores = stage(scores)
                keep_only_latest()
    return scores.withColumnRenamed("actor_id", "id")


def _find_costars(actors: DataFrame, credits: DataFrame) -> DataFrame:
    movies = (
        lookup_join(credits, actors.select("actor_id"), "actor_id")
        .select("movie_id")
        .distinct()
    )
    return lookup_join(credits, movies, "movie_id").select("actor_id").distinct()


def _search_beyond_frontier(
    credits: DataFrame, levels: list[DataFrame], task_rows: int
) -> DataFrame:
    """Compute degrees of separation for unvisited actors, merging the frontier into one source node."""
    unvisited = lookup_join(credits, union_all(levels), "actor_id", "left_anti")
    frontier_movies = (
        lookup_join(credits, levels[-1], "actor_id", "left_semi")
        .select("movie_id")
        .distinct()
    )
    edges = union_all([unvisited, frontier_movies], fill=True).selectExpr(
        "coalesce('a' || actor_id, 'start') AS a",
        "'m' || movie_id AS b",
        "1L AS length",
    )
    actors = shortest_distances_from("start", edges, task_rows).filter(
        "startswith(node, 'a')"
    )
    return actors.selectExpr(
        "bigint(substr(node, 2)) AS actor_id",
        f"int({len(levels) - 1} + distance / 2) AS degree",
    )
