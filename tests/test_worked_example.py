"""End-to-end tests on a small store built only from raw calls, with hand-computed results."""

from datetime import date

import pytest

from tests.datasets import make_movie, sequence_calls, make_person, user, write_export
from tests.support import (
    assert_same_rows,
    create_database,
    create_df,
    collect_sorted_rows,
)
from watchstats import open_database
from watchstats.jobs.loads import load_dataset
from watchstats.operators import (
    audience,
    co_watching,
    look_alikes,
    network,
    reports,
    scorecards,
)
from watchstats.operators.table_functions import REPORT_KEYS, register_reports

# Per movie: director, producer, genre and cast. Actor 1 is credited twice in movie 2.
MOVIES = {
    1: (1, 1, "noir", [1, 2]),
    2: (1, 2, "noir", [1, 1, 3]),
    3: (2, 1, "farce", [2, 3, 4]),
    4: (2, 1, None, [4]),
    5: (3, 3, "farce", []),
}
ACTORS = {1: (30, False), 2: (30, True), 3: (31, True), 4: (None, False)}
WATCHED = {1: [1, 1, 2, 3], 2: [1, 2, 3, 3], 3: [1, 4, 4], 4: [1, 2, 2, 2]}

# Per user: (movie, score). Mean ratings are 25/4 = 6.3, 16/2 = 8.0, 7.0, 2.0, and 0 for movie 5.
RATED = {
    1: [(1, 6), (1, 6), (2, 9)],
    2: [(1, 7), (3, 7)],
    3: [(1, 6), (4, 2)],
    5: [(2, 7)],
}


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    # Child rows precede their parents here, so the load must apply them in dependency order.
    catalog_calls = [
        *(
            {"kind": "add_cast", "movie_id": m, "actor_ids": row[3]}
            for m, row in MOVIES.items()
        ),
        *(
            make_movie(
                m,
                kind="add_movie",
                director_id=director,
                producer_id=producer,
                genre=genre,
            )
            for m, (director, producer, genre, _) in MOVIES.items()
        ),
        *(
            make_person(a, kind="add_actor", age=age, gender=g)
            for a, (age, g) in ACTORS.items()
        ),
        *(make_person(d, kind="add_director") for d in (1, 2, 3)),
        *(
            {"kind": "add_producer", "name": f"Studio {p}", "country": country}
            for p, country in enumerate(["USA", "usa", None], 1)
        ),
    ]
    calls_dir = write_export(
        tmp_path_factory.mktemp("calls"),
        user_calls=sequence_calls(map(user, range(1, 7)), kind="add_user"),
        catalog_calls=sequence_calls(catalog_calls),
        watch_calls=sequence_calls(
            {"user_id": u, "movie_ids": movie_ids, "seen_mins": [30] * len(movie_ids)}
            for u, movie_ids in WATCHED.items()
        ),
        rating_calls=sequence_calls(
            {
                "user_id": u,
                "movie_ids": [m for m, _ in ratings],
                "rates": [s for _, s in ratings],
            }
            for u, ratings in RATED.items()
        ),
    )
    store = str(tmp_path_factory.mktemp("store"))
    load_dataset(spark, output=store, calls=calls_dir)
    return open_database(spark, store)


def test_ids_start_at_one_and_totals_match_fact_tables(db):
    assert collect_sorted_rows(db["movie"], "id", "attendee", "rate") == [
        (1, 5, 6.3),
        (2, 5, 8.0),
        (3, 3, 7.0),
        (4, 2, 2.0),
        (5, 0, 0.0),
    ]
    assert collect_sorted_rows(
        db["user_log"].groupBy("actions", "log_date").count()
    ) == [
        ("rate", date(2024, 2, 1), 8),
        ("watch", date(2024, 2, 1), 15),
    ]


@pytest.mark.parametrize(
    ("report", "key", "columns", "expected"),
    [
        (reports.movie_viewers, 3, ["id"], [(1,), (2,), (2,)]),
        (
            reports.watch_history,
            3,
            ["movie"],
            [("Movie 1",), ("Movie 4",), ("Movie 4",)],
        ),
        (reports.rated_history, 1, ["user_rate", "movie_rate"], [(6, 6.3), (9, 8.0)]),
        (reports.rated_history, 5, ["movie"], []),
        (reports.director_filmography, 2, ["audiences", "rate"], [(2, 2.0), (3, 7.0)]),
        (
            reports.actor_filmography,
            1,
            ["producer"],
            [("Studio 1",), ("Studio 2",), ("Studio 2",)],
        ),
        (reports.producer_catalog, 3, ["movie", "rate"], [("Movie 5", 0.0)]),
        (reports.genre_catalog, "farce", ["movie"], [("Movie 3",), ("Movie 5",)]),
        (reports.genre_catalog, "Farce", ["movie"], []),
        (reports.favorite_genre, 2, ["genre", "genre_count"], [("farce", 2)]),
        (reports.favorite_genre, 3, ["genre", "genre_count"], [(None, 2)]),
        (reports.favorite_genre, 6, ["genre"], []),
    ],
)
def test_report_filtered_by_key(db, report, key, columns, expected):
    assert collect_sorted_rows(report(db, key), *columns) == expected


def test_catalog_wide_reports(db):
    assert collect_sorted_rows(reports.popular_us_movies(db)) == [("Movie 1", 5)]
    assert collect_sorted_rows(reports.acclaimed_movies(db), "movie") == [
        ("Movie 2",),
        ("Movie 3",),
    ]
    assert collect_sorted_rows(
        reports.actor_cohort_hits(db), "id", "movies_above_6"
    ) == [(1, 3), (2, 2)]
    assert collect_sorted_rows(reports.generous_raters(db), "id", "rates_above_7") == [
        (2, 2)
    ]
    top_genres = collect_sorted_rows(reports.top_movie_genres(db))
    assert top_genres == [(1, "noir", 5), (2, "noir", 5), (3, "farce", 3)]
    # Director 2 averages 4.5. Movie 3's cast averages 37.3 / 6; movie 4's ties, so it is excluded.
    assert collect_sorted_rows(reports.cast_outrates_director(db), "id") == [(2,), (3,)]


def test_well_attended_movies_includes_movie_at_mean_and_sorts_by_rating_desc(db):
    assert [row.id for row in reports.well_attended_movies(db).collect()] == [2, 3, 1]


def test_thresholds_are_configurable(db):
    assert collect_sorted_rows(reports.popular_us_movies(db, 1, "usa")) == [
        ("Movie 2", 5)
    ]
    assert reports.acclaimed_movies(db, min_rate=6.3).count() == 3


def test_scorecards(db):
    assert collect_sorted_rows(
        scorecards.movie_scorecard(db).filter("id IN (2, 5)")
    ) == [
        (2, "Movie 2", 5, 3, 150, 0, 2, 2, 8.0, 9.0),
        (5, "Movie 5", 0, 0, 0, 0, 0, 0, 0.0, None),
    ]
    talent_rows = set(collect_sorted_rows(scorecards.talent_scorecard(db)))
    assert {("actor", 1, 2, 10, 7.15, 2), ("director", 3, 1, 0, 0.0, 5)} <= talent_rows
    assert_same_rows(
        scorecards.genre_ranking(db).collect(),
        [
            ("noir", 2, 10, 4, 41 / 6, 1),
            ("farce", 2, 3, 2, 7.0, 2),
            (None, 1, 2, 1, 2.0, 3),
        ],
    )


def test_fair_ratings_counts_one_vote_per_viewer(db):
    # The six votes sum to 37. User 1 counts once for movie 1; user 5 (no watches) is excluded.
    ratings_df = scorecards.fair_ratings(db, prior_votes=6).filter("id IN (1, 2, 5)")
    expected = [(1, 3, (19 + 37) / 9), (2, 1, (9 + 37) / 7), (5, 0, 37 / 6)]
    assert_same_rows(
        collect_sorted_rows(ratings_df, "id", "voters", "fair_rate"), expected
    )


def test_co_watched_movies_and_actor_separation(db):
    co_watched = collect_sorted_rows(
        co_watching.co_watched_movies(db).filter("movie_id IN (1, 3)")
    )
    assert co_watched == [
        (1, 1, 2, 3),
        (1, 2, 3, 2),
        (1, 3, 4, 1),
        (3, 1, 1, 2),
        (3, 2, 2, 2),
    ]
    assert collect_sorted_rows(network.actor_separation(db)) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 2),
    ]


def test_streaks_cohorts_and_weekly_charts_across_year_boundary(spark):
    sunday = date(2023, 12, 31)
    monday = date(2024, 1, 1)
    march = date(2024, 3, 4)
    days_by_user = {1: [sunday, monday, monday, march, None], 2: [sunday]}
    watches = [
        (user_id, 1, 10, day) for user_id, days in days_by_user.items() for day in days
    ]
    db = create_database(
        spark, users=[user(1), user(2)], movie=[make_movie(1)], user_movie=watches
    )
    profiles = collect_sorted_rows(
        audience.user_activity_profile(db), "id", "watches", "longest_streak"
    )
    assert profiles == [(1, 5, 2), (2, 1, 1)]
    cohorts = collect_sorted_rows(
        audience.retention_cohorts(db), "month_offset", "cohort_size", "retention"
    )
    assert cohorts == [(0, 2, 1.0), (1, 2, 0.5), (3, 2, 0.5)]
    charts_df = scorecards.weekly_genre_charts(db).select(
        "week_start", "watches", "previous_watches"
    )
    assert collect_sorted_rows(charts_df) == [
        (date(2023, 12, 25), 2, 0),
        (monday, 2, 2),
        (march, 1, 0),
    ]


def test_finds_spelling_variants_and_duplicate_calls(spark):
    genres = [
        "com\u00e9die",
        "com\u00e9die",
        "come\u0301die",
        "COM\u00c9DIE ",
        "comedie",
        None,
    ]
    db = create_database(
        spark,
        movie=[
            make_movie(movie_id, genre=genre) for movie_id, genre in enumerate(genres)
        ],
    )
    variants = collect_sorted_rows(
        look_alikes.find_spelling_variants(db), "spelling", "usual", "usual_rows"
    )
    assert variants == [(genres[3], genres[0], 2), (genres[2], genres[0], 2)]
    movie_id_lists = [[1, 2], [2, 1], [1, 2], [], None, [1, 2]]
    calls_df = create_df(
        spark,
        "rating_calls",
        sequence_calls({"movie_ids": ids} for ids in movie_id_lists),
    )
    duplicates_df = look_alikes.find_duplicate_calls({"rating_calls": calls_df})
    assert collect_sorted_rows(duplicates_df, "seq", "first_seq") == [
        (30, 10),
        (60, 10),
    ]


@pytest.fixture(scope="module")
def sql(spark, db):
    register_reports(db.put(users=db["users"].limit(0)))
    register_reports(db)
    return spark.sql


@pytest.mark.parametrize("report", reports.REPORTS)
def test_sql_table_function_matches_dataframe_report(sql, db, report):
    name = report.__name__
    if name not in REPORT_KEYS:
        assert collect_sorted_rows(
            sql(f"SELECT * FROM {name}()")
        ) == collect_sorted_rows(report(db))
        return
    keys = (
        ["noir", "farce", "unknown"] if name == "genre_catalog" else [1, 2, 3, 4, 5, 99]
    )
    named_arg_df = sql(f"SELECT * FROM {name}({REPORT_KEYS[name][0]} => {keys[0]!r})")
    assert (
        collect_sorted_rows(named_arg_df)
        == collect_sorted_rows(report(db, keys[0]))
        != []
    )
    values_sql = ", ".join(f"({key!r})" for key in keys)
    lateral_df = sql(
        f"SELECT r.* FROM VALUES {values_sql}, (NULL) AS t(k), LATERAL {name}(t.k) AS r"
    )
    assert collect_sorted_rows(lateral_df) == collect_sorted_rows(report(db))
    assert sql(f"SELECT * FROM {name}(NULL)").isEmpty() and report(db, None).isEmpty()
