"""Test that jobs counting watches by user and genre use more tasks as the user count grows."""

import pytest

from tests.datasets import make_movie, user, write_export
from tests.support import collect_sorted_rows
from tests.workload import measured
from watchstats.jobs import models, reports
from watchstats.plans import joins

USERS, TASK_ROWS = 16_000, 500
GENRES = ("war", "farce", None)


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write an export with one watch per user."""
    return write_export(
        tmp_path_factory.mktemp("crowd"),
        users=[user(id) for id in range(USERS)],
        movie=[make_movie(id, genre=genre) for id, genre in enumerate(GENRES)],
        user_movie=[(id, id % 3, 1) for id in range(USERS)],
    )


def run_with_small_tasks(spark, job, export, *columns):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    with pytest.MonkeyPatch.context() as patch, measured(spark) as metrics:
        patch.setattr(joins, "TASK_ROWS", TASK_ROWS)
        rows = collect_sorted_rows(job(session, export), *columns)
    assert 0 < metrics.task_rows < 3 * TASK_ROWS
    return rows


def test_favorite_genre(spark, crowd):
    rows = run_with_small_tasks(
        spark, reports.favorite_genre, crowd, "id", "genre", "genre_count"
    )
    assert rows == [(id, GENRES[id % 3], 1) for id in range(USERS)]


def test_viewer_segments(spark, crowd):
    rows = run_with_small_tasks(
        spark, models.viewer_segments, crowd, "user_id", "distance"
    )
    assert rows == [(id, 0.0) for id in range(USERS)]
