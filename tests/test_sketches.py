"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import normalize_rows, collect_sorted_rows, run_sql
from watchstats.jobs import analytics, analytics_sql

DATASETS = ["odd", "medium", "empty"]


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (analytics.approx_unique_viewers, analytics_sql.EXACT_UNIQUE_VIEWERS),
        (analytics.approx_rolling_audience, analytics_sql.EXACT_ROLLING_AUDIENCE),
    ],
    ids=["per maker", "rolling"],
)
def test_viewer_estimates_are_within_tolerance_and_watch_counts_exact(
    spark, datasets, dataset, job, statement
):
    folder = datasets[dataset]
    estimated = collect_sorted_rows(job(spark, folder))
    exact = normalize_rows(run_sql(folder, statement)[1])
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", DATASETS)
def test_completion_quantiles_are_observed_values_within_rank_tolerance(
    spark, datasets, dataset
):
    folder = datasets[dataset]
    completions = dict(run_sql(folder, analytics_sql.SORTED_COMPLETIONS)[1])
    estimates = analytics.approx_completion_quantiles(spark, folder)
    for genre, watch_count, *quantiles in estimates.collect():
        values = completions.pop(genre)
        assert watch_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * watch_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * watch_count
                <= max_rank + tolerance
            )
    assert not completions
