"""Tests that every batch job expressible in SQL exactly matches its reference query."""

import pytest

from tests.support import assert_matches_sql
from watchstats.jobs import (
    analytics,
    analytics_sql,
    checks,
    checks_sql,
    cleanup,
    cleanup_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    weekly_loads,
)

STATEMENTS = {
    **{getattr(reports, name): sql for name, sql in reports_sql.BY_REPORT.items()},
    reports.register_reports: reports_sql.PRODUCER_SUMMARY,
    reports.publish_reports: reports_sql.REPORT_SIZES,
    checks.profile_tables: checks_sql.COLUMN_PROFILES,
    checks.audit_stored_tables: checks_sql.AUDIT_RESULTS,
    checks.assign_ids: checks_sql.NEW_IDS,
    checks.check_not_null: checks_sql.MISSING_VALUES,
    checks.check_length: checks_sql.LENGTH_VIOLATIONS,
    checks.check_domain: checks_sql.VALUES_OUT_OF_RANGE,
    checks.check_unique: checks_sql.DUPLICATE_EMAILS,
    checks.check_references: checks_sql.FOREIGN_KEY_VIOLATIONS,
    checks.repeated_calls: checks_sql.DUPLICATE_CALLS,
    checks.spelling_variants: checks_sql.SPELLING_VARIANTS,
    loads.create_store: loads_sql.STORE_SIZES,
    loads.load_dataset: loads_sql.LOADED_MOVIES,
    loads.preview_rejects: loads_sql.REJECTS_BY_RULE,
    loads.add_users: loads_sql.VALIDATED_USERS,
    loads.add_directors: loads_sql.VALIDATED_DIRECTORS,
    loads.add_actors: loads_sql.VALIDATED_ACTORS,
    loads.add_producers: loads_sql.VALIDATED_PRODUCERS,
    loads.add_movies: loads_sql.VALIDATED_MOVIES,
    loads.add_cast: loads_sql.VALIDATED_CASTS,
    loads.add_watches: loads_sql.VALIDATED_WATCHES,
    loads.add_ratings: loads_sql.VALIDATED_RATINGS,
    loads.rename_users: loads_sql.RENAMED_USERS,
    loads.log_watches: loads_sql.WATCH_LOG,
    loads.log_ratings: loads_sql.RATING_LOG,
    loads.update_attendance: loads_sql.ATTENDANCE_CHANGES,
    loads.update_ratings: loads_sql.RATE_CHANGES,
    weekly_loads.resume_batch_loads: loads_sql.WEEKLY_CONTROL_TOTALS,
    cleanup.repair_store: cleanup_sql.REPAIR_OUTCOMES,
    cleanup.erase_dormant_users: cleanup_sql.TOTALS_AFTER_ERASURE,
    analytics.movie_scorecard: analytics_sql.MOVIE_SCORECARD,
    analytics.fair_ratings: analytics_sql.FAIR_RATINGS,
    analytics.talent_scorecard: analytics_sql.TALENT_SCORECARD,
    analytics.genre_ranking: analytics_sql.GENRE_RANKING,
    analytics.weekly_genre_charts: analytics_sql.WEEKLY_GENRE_CHARTS,
    analytics.rating_trajectory: analytics_sql.RATING_TRAJECTORY,
    analytics.report_changes: analytics_sql.LIST_MOVEMENTS,
    analytics.daily_log_summary: analytics_sql.DAILY_LOG_SUMMARY,
    analytics.user_activity_profile: analytics_sql.USER_ACTIVITY_PROFILE,
    analytics.audience_demographics: analytics_sql.AUDIENCE_DEMOGRAPHICS,
    analytics.retention_cohorts: analytics_sql.RETENTION_COHORTS,
    analytics.co_watched_movies: analytics_sql.CO_WATCHED_MOVIES,
    analytics.frequent_costars: analytics_sql.FREQUENT_COSTARS,
    analytics.costar_components: analytics_sql.COSTAR_COMPONENTS,
    analytics.actor_separation: analytics_sql.ACTOR_SEPARATION,
    analytics.actor_influence: analytics_sql.ACTOR_INFLUENCE,
}


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, datasets, job, dataset):
    assert_matches_sql(
        job(spark, datasets[dataset]), datasets[dataset], STATEMENTS[job]
    )
