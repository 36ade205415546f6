"""Evaluate the models on held-out data and check that they handle edge cases and empty input."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.datasets import make_movie, user
from tests.support import (
    assert_same_rows,
    create_database,
    read_records,
    collect_sorted_rows,
    run_sql,
)
from watchstats import open_database
from watchstats.jobs import models
from watchstats.models import (
    recommendations,
    segments,
    subscriptions,
    suspicious_raters,
)

ASKED_SCORES = """
SELECT seq, pos, rates[pos] AS score,
       coalesce((SELECT avg(rate) FROM movie_rate WHERE movie_id = movie_ids[pos]),
                (SELECT avg(rate) FROM movie_rate)) AS movie_mean
FROM rating_calls, unnest(generate_series(1, len(movie_ids))) p(pos)
WHERE user_id IN (SELECT id FROM users) AND movie_ids[pos] IN (SELECT id FROM movie)"""

WATCHED_GENRES = """
SELECT user_id, coalesce('+' || genre, '-') AS genre
FROM user_movie JOIN movie ON id = movie_id WHERE user_id IN (SELECT id FROM users)"""


def query_to_pandas(folder, sql):
    columns, rows = run_sql(folder, sql)
    return pd.DataFrame(rows, columns=columns)


def test_predicted_ratings_beat_movie_mean_baseline(spark, medium):
    predictions = query_to_pandas(medium, ASKED_SCORES).merge(
        models.predict_ratings(spark, medium).toPandas()
    )
    labeled = predictions[predictions.score.between(0, 10)]
    rmse = np.sqrt(
        (labeled[["predicted", "movie_mean"]].sub(labeled.score, axis=0) ** 2).mean()
    )
    assert len(labeled) > 5000 and rmse.predicted < 0.93 * rmse.movie_mean


def test_each_requested_pair_gets_one_prediction_in_range(spark, odd):
    predictions = models.predict_ratings(spark, odd).toPandas()
    assert (
        len(predictions)
        == len(predictions.merge(query_to_pandas(odd, ASKED_SCORES), how="outer"))
        > 0
    )
    assert predictions.predicted.between(0, 10).all()
    assert predictions.groupby(["user_id", "movie_id"]).predicted.nunique().max() == 1


def rank_unseen_movies(folder):
    """Return each user's unseen movies by descending viewer count, and each movie's viewers."""
    viewers = {row["id"]: set() for row in read_records(folder, "movie")}
    for watch in read_records(folder, "user_movie"):
        viewers.get(watch["movie_id"], set()).add(watch["user_id"])
    ranked = sorted(viewers, key=lambda id: (-len(viewers[id]), id))
    user_ids = [row["id"] for row in read_records(folder, "users")]
    return {id: [m for m in ranked if id not in viewers[m]] for id in user_ids}, viewers


def test_recommendations_beat_popularity_baseline_and_report_hit_counts(
    spark, medium, tmp_path
):
    recommended = collect_sorted_rows(
        models.recommend_movies(spark, medium, str(tmp_path)), "user_id", "movie_id"
    )
    calls = read_records(medium, "watch_calls")
    held_out = {
        (call["user_id"], id) for call in calls for id in call["movie_ids"] or []
    }
    unseen, _ = rank_unseen_movies(medium)
    hits = len(held_out.intersection(recommended))
    baseline = sum(
        (id, m) in held_out for id, movies in unseen.items() for m in movies[:10]
    )
    assert collect_sorted_rows(
        open_database(spark, str(tmp_path))["recommendation_hits"]
    ) == [(hits, baseline)]
    assert len(set(recommended)) == 10 * len(unseen) and hits > 1.5 * baseline


@pytest.mark.concurrent
@pytest.mark.parametrize(("n", "page"), [(3, 1024), (3, 4), (20, 7)])
def test_recommendations_are_top_n_unseen_movies_in_full_catalog(spark, odd, n, page):
    unseen, viewers = rank_unseen_movies(odd)
    genres = {row["id"]: row["genre"] for row in read_records(odd, "movie")}
    genre_weights = defaultdict(Counter)
    genre_popularity = Counter()
    ratings = defaultdict(list)
    for id, audience in viewers.items():
        genre_popularity[genres[id]] += len(audience)
        for viewer in audience:
            genre_weights[viewer][genres[id]] += 1
    for rating in read_records(odd, "movie_rate"):
        if rating["movie_id"] in genres:
            ratings[rating["user_id"], rating["movie_id"]].append(rating["rate"])
    for (rater, id), pair_ratings in ratings.items():
        normalized_rating = np.clip(np.mean(pair_ratings) / 5 - 1, -1, 1)
        genre_weights[rater][genres[id]] += (
            recommendations.RATING_WEIGHT * normalized_rating
        )

    def compute_score(viewer, id):
        weights = +genre_weights[viewer]
        prior = recommendations.POPULARITY_WEIGHT
        affinity = (
            weights[genres[id]] / max(genre_popularity[genres[id]], 1)
            + prior / genre_popularity.total()
        )
        return len(viewers[id]) * affinity / (weights.total() + prior)

    model = recommendations.fit_recommender(open_database(spark, odd), page)
    rows_by_viewer = defaultdict(list)
    for viewer, *row in collect_sorted_rows(model.recommend(n)):
        rows_by_viewer[viewer].append(row)
    assert rows_by_viewer.keys() == unseen.keys()
    for viewer, candidates in unseen.items():
        ranks, movie_ids, scores = zip(*rows_by_viewer[viewer])
        top_scores = sorted(
            (compute_score(viewer, id) for id in candidates), reverse=True
        )[:n]
        assert ranks == tuple(range(1, len(top_scores) + 1))
        assert len(set(movie_ids) & set(candidates)) == len(top_scores)
        assert scores == pytest.approx(top_scores)
        assert [compute_score(viewer, m) for m in movie_ids] == pytest.approx(
            top_scores
        )


def test_subscription_model_meets_auc_threshold_on_held_out_users(spark, medium):
    scored = models.predict_subscription(spark, medium).toPandas()
    assert (
        len(scored) == len(read_records(medium, "users"))
        and scored.probability.between(0, 1).all()
    )
    assert (scored.held_out == (scored.id % 5 == 0)).all()
    held_out = scored[scored.held_out].dropna()
    label = held_out.is_subscribed.astype(bool)
    pairwise_diffs = np.subtract.outer(
        *(held_out.probability[mask].to_numpy() for mask in (label, ~label))
    )
    assert (1 + np.sign(pairwise_diffs).mean()) / 2 > 0.7


def test_held_out_labels_and_subscription_dates_do_not_leak_into_model(spark, odd):
    db = open_database(spark, odd)
    flipped_label = "if(id % 5 = 0, NOT is_subscribed, is_subscribed) AS is_subscribed"
    altered_db = db.put(
        users=db["users"].selectExpr("id", "age", "gender", flipped_label)
    )
    before, after = map(subscriptions.predict_subscription, (db, altered_db))
    assert_same_rows(
        collect_sorted_rows(after, "id", "probability"),
        collect_sorted_rows(before, "id", "probability"),
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["medium", "large"])
def test_genre_inference_meets_accuracy_threshold_on_new_movies(
    spark, datasets, dataset
):
    folder = datasets[dataset]
    suggested = (
        models.infer_movie_genre(spark, folder).toPandas().dropna(subset="genre")
    )
    assert (
        len(suggested) > 300
        and (suggested.genre == suggested.suggested_genre).mean() > 0.7
    )


def test_every_new_movie_gets_an_existing_genre(spark, odd):
    suggested = dict(
        collect_sorted_rows(
            models.infer_movie_genre(spark, odd), "seq", "suggested_genre"
        )
    )
    calls = read_records(odd, "catalog_calls")
    assert suggested.keys() == {
        call["seq"] for call in calls if call["kind"] == "add_movie"
    }
    assert set(suggested.values()) <= {
        row["genre"] for row in read_records(odd, "movie")
    } - {None}


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["odd", "medium"])
def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, datasets, dataset
):
    folder = datasets[dataset]
    watched = query_to_pandas(folder, WATCHED_GENRES)
    counts = pd.crosstab(watched.user_id, watched.genre)
    genre_shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        models.viewer_segments(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result.watches.to_dict() == counts.sum(axis=1).to_dict()
    assert result.segment.between(0, 7).all()
    assert (
        result.segment.groupby(genre_shares.apply(tuple, axis=1)).nunique().max() == 1
    )
    distances = (
        (genre_shares - genre_shares.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.distance.to_numpy() == pytest.approx(distances.to_numpy(), abs=1e-12)
    assert (
        distances.sum()
        < 0.6 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )


def test_segments_separate_viewers_who_differ_only_in_rare_genres(spark):
    common_watches = [(0, id, 90) for id in range(8, 400)] * 20
    rare_watches = [(id, id % 8, 90) for id in range(1, 81)]
    db = create_database(
        spark,
        users=[user(id) for id in range(81)],
        movie=[make_movie(id, genre=f"genre {id}") for id in range(400)],
        user_movie=common_watches + rare_watches,
    )
    result = segments.segment_viewers(db).collect()
    single_cluster_inertia = 80 * 7 / 8
    assert sum(row.distance for row in result) < 0.2 * single_cluster_inertia


def test_flags_repeated_and_unwatched_ratings_but_not_harsh_critics(spark):
    repeat_rater = 100
    non_viewer = 101
    critic = 102
    movies = range(10)
    normal_pairs = [(id, m) for id in range(30) for m in movies]
    watched = [*normal_pairs, (repeat_rater, 4), *((critic, m) for m in movies)]
    db = create_database(
        spark,
        users=[user(id) for id in (*range(30), repeat_rater, non_viewer, critic)],
        movie=[make_movie(m) for m in movies],
        user_movie=[(*pair, 90) for pair in watched],
        movie_rate=[
            *((*pair, 6) for pair in normal_pairs),
            *[(repeat_rater, 4, 10)] * 12,
            *((rater, m, 0) for rater in (non_viewer, critic) for m in movies),
            (0, 0, 7),
        ],
    )
    flagged = {
        row.user_id: row
        for row in suspicious_raters.flag_suspicious_raters(db).collect()
    }
    reasons = {id: row.reason for id, row in flagged.items()}
    assert reasons == {repeat_rater: "repeats", non_viewer: "unwatched"}
    assert flagged[repeat_rater].worst_movie_id == 4
    assert flagged[repeat_rater].worst_shift == pytest.approx(300 / 44 - 190 / 33)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "job",
    [
        models.predict_ratings,
        models.recommend_movies,
        models.predict_subscription,
        models.infer_movie_genre,
        models.viewer_segments,
        models.flag_suspicious_raters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
