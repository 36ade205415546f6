"""Check known results for the service's sample dataset of seven movies and eleven active users."""

import pytest

from tests.datasets import make_movie, sequence_calls, make_person, user, write_export
from tests.support import collect_sorted_rows
from watchstats import open_database
from watchstats.jobs.loads import load_dataset
from watchstats.operators import reports

# Producer countries and actor ages, ordered by ID starting at 1. Actors 9 to 16 have gender=True.
COUNTRIES = ["USA", "USA", "France", "USA", "USA", "USA", None]
AGES = [30, 20, 43, 22, 28, 36, 41, 19, 28, 20, 50, 39, 47, 70, 34, 24]

# Movie ID -> (director ID, producer ID, genre, actor IDs).
MOVIES = {
    1: (5, 3, "action", [1, 2, 5, 10, 7]),
    2: (1, 3, "horror", [3, 5, 8, 9, 10, 11]),
    3: (1, 3, "horror", [1, 2, 15, 16, 8]),
    4: (4, 7, "drama", [1, 2, 6, 7, 9, 15, 16]),
    5: (3, 6, "action", [4, 5, 8, 12, 13, 16]),
    6: (5, 6, "comedy", [8, 9, 10, 14, 15, 3]),
    7: (6, 5, "action", [5, 11, 4, 6, 12, 13, 16, 7]),
}

# User ID -> {movie ID: rating} for each movie the user watched.
SCORES = {
    2: {3: 5, 6: 7},
    3: {1: 1, 5: 10, 7: 5},
    4: {1: 8, 2: 8, 3: 7, 4: 6, 5: 2, 6: 9, 7: 4},
    5: {5: 9, 7: 8},
    6: {1: 9, 4: 10, 5: 10, 6: 5},
    7: {4: 10},
    8: {1: 2, 2: 7, 3: 3},
    9: {1: 1, 4: 8},
    10: {7: 8},
    11: {1: 7, 3: 7, 6: 5},
    12: {4: 6, 6: 6, 7: 9},
}


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    calls = [
        {
            "user_id": id,
            "movie_ids": [*ratings],
            "rates": [*ratings.values()],
            "seen_mins": [30] * 7,
        }
        for id, ratings in SCORES.items()
    ]
    export = write_export(
        tmp_path_factory.mktemp("sample"),
        users=[user(id) for id in range(1, 13)],
        director=[make_person(id) for id in range(1, 7)],
        actor=[
            make_person(id, age=age, gender=id > 8) for id, age in enumerate(AGES, 1)
        ],
        producer=[
            (id, f"Studio {id}", country) for id, country in enumerate(COUNTRIES, 1)
        ],
        movie=[
            make_movie(id, director_id=director, producer_id=producer, genre=genre)
            for id, (director, producer, genre, _) in MOVIES.items()
        ],
        movie_actor=[
            (id, actor) for id, (*_, cast) in MOVIES.items() for actor in cast
        ],
        watch_calls=sequence_calls(calls),
        rating_calls=sequence_calls(calls),
    )
    store = str(tmp_path_factory.mktemp("store"))
    load_dataset(spark, export, store)
    return open_database(spark, store)


def movie_ids(report):
    return [
        int(name.removeprefix("Movie "))
        for (name,) in collect_sorted_rows(report, "movie")
    ]


def ids(report):
    return [row.id for row in report.collect()]


def test_movie_totals_and_user_log(db):
    _, attendee, rate = zip(*collect_sorted_rows(db["movie"], "id", "attendee", "rate"))
    assert attendee == (6, 2, 4, 5, 4, 5, 5)
    assert rate == (4.7, 7.5, 5.5, 8.0, 7.8, 6.4, 6.8)
    assert collect_sorted_rows(db["user_log"].groupBy("actions").count()) == [
        ("rate", 31),
        ("watch", 31),
    ]


def test_single_key_reports(db):
    assert sorted(ids(reports.movie_viewers(db, 1))) == [3, 4, 6, 8, 9, 11]
    assert movie_ids(reports.watch_history(db, 3)) == [1, 5, 7]
    ratings = collect_sorted_rows(
        reports.rated_history(db, 3), "user_rate", "movie_rate"
    )
    assert ratings == [(1, 4.7), (5, 6.8), (10, 7.8)]
    assert movie_ids(reports.director_filmography(db, 5)) == [1, 6]
    assert movie_ids(reports.actor_filmography(db, 5)) == [1, 2, 5, 7]
    assert movie_ids(reports.producer_catalog(db, 3)) == [1, 2, 3]
    assert movie_ids(reports.genre_catalog(db, "action")) == [1, 5, 7]
    favorites = [
        collect_sorted_rows(reports.favorite_genre(db, u), "genre", "genre_count")
        for u in (4, 2, 1)
    ]
    assert favorites == [[("action", 3)], [("comedy", 1)], []]


def test_full_catalog_reports(db):
    assert movie_ids(reports.popular_us_movies(db)) == [6, 7]
    assert movie_ids(reports.acclaimed_movies(db)) == [2, 4, 5]
    hit_counts = dict(
        collect_sorted_rows(reports.actor_cohort_hits(db), "id", "movies_above_6")
    )
    assert hit_counts == {3: 2, 6: 2, 7: 2, 9: 3, 10: 2, 16: 3}
    high_rating_counts = dict(
        collect_sorted_rows(reports.generous_raters(db), "id", "rates_above_7")
    )
    assert high_rating_counts == {4: 4, 5: 2, 6: 3, 11: 2}
    assert ids(reports.well_attended_movies(db)) == [4, 7, 6, 1]
    top_genres = collect_sorted_rows(reports.top_movie_genres(db))
    assert top_genres == [(1, "action", 6), (2, "drama", 5), (3, "comedy", 5)]
    assert sorted(ids(reports.cast_outrates_director(db))) == [1, 2, 3, 6, 7]
