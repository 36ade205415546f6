"""Suggest a genre for a new movie using naive Bayes over its words, director and producer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.plans.joins import lookup_join, spread, union_all
from watchstats.plans.ordering import top_n_per_group
from watchstats.plans.staging import stage, stage_counted

# Each genre is smoothed with pseudo-counts from the catalog's token distribution: its own token
# count plus this fraction of the total. This keeps small genres close to the catalog distribution
# at any catalog size, so that single words do not dominate their scores.
PADDING_SHARE = 0.02

# Maximum number of (token, genre) weights to broadcast for the most frequent tokens.
COMMON_CELLS = 1 << 17

_TOKENS_SQL = r"""
    explode(concat(
        array_distinct(regexp_extract_all(
            lower(concat_ws(' ', name, summary)), r'[\p{L}\p{M}\p{N}]+', 0)),
        array_compact(array('director:' || director_id, 'producer:' || producer_id))
    )) AS token"""


def suggest_genres(catalog: DataFrame, new_movies: DataFrame) -> DataFrame:
    """Add a `suggested_genre` from the genres in `catalog` to `new_movies`, keyed by `seq`.

    Any existing `genre` in `new_movies` is ignored. The model is a sparse table of observed
    (token, genre) pairs, so it scales to large vocabularies and many genres. Movies with no known
    tokens fall back to the most common genre.
    """
    labelled = catalog.filter("genre IS NOT NULL")
    token_counts, total_tokens = stage_counted(
        labelled.selectExpr("genre", _TOKENS_SQL).groupBy("token", "genre").count(),
        "sum(count)",
    )
    genres, genre_count = stage_counted(
        token_counts.groupBy("genre")
        .agg(F.expr("sum(count) AS own"))
        .withColumn("padding", F.col("own") + PADDING_SHARE * total_tokens)
        .selectExpr("genre", "padding", "ln(padding / (own + padding)) AS token_cost")
        .join(labelled.groupBy("genre").agg(F.expr("ln(count(1)) AS prior")), "genre")
    )
    vocabulary = token_counts.groupBy("token").agg(
        F.expr(f"sum(count) / {total_tokens} AS frequency")
    )
    evidence_sql = "struct(genre, log1p(count / (padding * frequency)) AS evidence)"
    model = stage(
        lookup_join(lookup_join(token_counts, vocabulary, "token"), genres, "genre")
        .groupBy("token")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr(f"collect_list({evidence_sql}) AS cells"),
        )
    )

    genre_evidence = _sum_genre_evidence(new_movies, model, genre_count)
    # Every row matches. The left join forces Spark to stream the repartitioned side.
    scored = lookup_join(genre_evidence, genres, "genre", "left").selectExpr(
        "seq", "genre", "prior + tokens * token_cost + evidence AS score"
    )
    predictions = top_n_per_group(scored, "seq", "score DESC, genre", 1).selectExpr(
        "seq", "genre AS _best"
    )
    fallback_genre = (
        genres.orderBy(F.desc("prior"), "genre").limit(1).select("genre").scalar()
    )
    return new_movies.join(predictions, "seq", "left").select(
        *new_movies.columns,
        F.coalesce("_best", fallback_genre).alias("suggested_genre"),
    )


def _sum_genre_evidence(
    movies: DataFrame, model: DataFrame, genre_count: int
) -> DataFrame:
    """Return the total `evidence` and the movie's count of known `tokens` per `seq` and `genre`.

    Common tokens occur in nearly every genre. Their weights are broadcast-joined after the last
    shuffle, in the task that sums them, to avoid shuffling a copy for each movie with the token.
    """
    common = model.orderBy(F.desc("count"), "token").limit(
        COMMON_CELLS // max(genre_count, 1)
    )
    common = F.broadcast(stage(common.selectExpr("token", "cells AS common_cells")))
    tokens = movies.selectExpr("seq", _TOKENS_SQL)
    rare_tokens = lookup_join(
        tokens.join(common, "token", "left_anti"), model, "token"
    ).select("seq", "cells")
    known_tokens = union_all(
        [tokens.join(common, "token", "left_semi"), rare_tokens], fill=True
    )
    return (
        spread(known_tokens, "seq", into=movies.count() * genre_count)
        .selectExpr("*", "count(1) OVER (PARTITION BY seq) AS tokens")
        .join(common, "token", "left")
        .selectExpr("seq", "tokens", "inline(coalesce(cells, common_cells))")
        .groupBy("seq", "genre", "tokens")
        .agg(F.expr("sum(evidence) AS evidence"))
    )
