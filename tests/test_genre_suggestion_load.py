"""Tests that words common to all genres are not shuffled once per genre."""

from tests.support import collect_sorted_rows
from tests.workload import measured
from watchstats.models import genres

GENRES, NEW_MOVIES = 30, 600


def create_movies_df(spark, count):
    """Create movies with twenty shared words and one genre-specific word each."""
    return spark.range(count).selectExpr(
        "id AS seq",
        f"'genre' || id % {GENRES} AS genre",
        f"'sign' || id % {GENRES} AS name",
        "array_join(sequence(1, 20), ' ') AS summary",
        "id AS director_id",
        "0L AS producer_id",
    )


def test_common_words_are_not_shuffled_per_genre(spark):
    session = spark.newSession()
    # Large enough to broadcast the genre list, but not the vocabulary.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    with measured(session) as metrics:
        suggestions = genres.suggest_genres(
            create_movies_df(session, 900), create_movies_df(session, NEW_MOVIES)
        ).collect()
    assert len(suggestions) == NEW_MOVIES and all(
        row.suggested_genre == row.genre for row in suggestions
    )
    assert metrics.shuffled_rows < 2 * NEW_MOVIES * GENRES


def test_words_beyond_common_word_limit_are_still_scored(spark, monkeypatch):
    monkeypatch.setattr(genres, "COMMON_CELLS", 5 * GENRES)
    suggestions_df = genres.suggest_genres(
        create_movies_df(spark, 90), create_movies_df(spark, 200)
    )
    assert collect_sorted_rows(
        suggestions_df, "seq", "suggested_genre"
    ) == collect_sorted_rows(create_movies_df(spark, 200), "seq", "genre")
