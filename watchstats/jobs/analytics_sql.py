"""DuckDB reference queries for the analytics jobs, with exact results for the approximate jobs."""

from watchstats.jobs.shared_sql import (
    FILMS,
    LOADED_ACTIVITY,
    MOVIE_WATCHES,
    build_rating_validation_ctes,
    rounded_mean,
)

_CREDITS = """credits AS (
    SELECT DISTINCT * FROM movie_actor
    WHERE actor_id IN (SELECT id FROM actor) AND movie_id IN (SELECT id FROM movie))"""

_OVERLAPS = """viewers AS (
    SELECT DISTINCT user_id, movie_id FROM user_movie
    WHERE user_id IN (SELECT id FROM users) AND movie_id IN (SELECT id FROM movie)),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers
    FROM viewers a JOIN viewers b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY ALL)"""

MOVIE_SCORECARD = f"""
WITH {FILMS}
SELECT id, name, attendee,
       (SELECT count(DISTINCT user_id) FROM user_movie WHERE movie_id = id) AS viewers,
       (SELECT coalesce(sum(seen_min), 0)::BIGINT FROM user_movie WHERE movie_id = id) AS minutes,
       (SELECT count(*) FROM user_movie WHERE movie_id = id AND seen_min >= duration) AS finished,
       (SELECT count(DISTINCT actor_id) FROM movie_actor WHERE movie_id = id) AS cast_size,
       (SELECT count(*) FROM movie_rate WHERE movie_id = id) AS ratings,
       rate,
       (SELECT {rounded_mean("r.rate")}
        FROM movie_rate r SEMI JOIN user_movie USING (user_id, movie_id)
        WHERE movie_id = id) AS viewer_rate
FROM films"""

FAIR_RATINGS = f"""
WITH {FILMS},
votes AS (
    SELECT movie_id, avg(rate) AS vote
    FROM movie_rate SEMI JOIN user_movie USING (user_id, movie_id) GROUP BY user_id, movie_id)
SELECT id, name, rate, count(vote) AS voters,
       (coalesce(sum(vote), 0) + 10 * (SELECT avg(vote) FROM votes)) / (voters + 10) AS fair_rate
FROM films LEFT JOIN votes ON movie_id = id GROUP BY id, name, rate"""

TALENT_SCORECARD = f"""
WITH {FILMS},
people AS (
    SELECT 'director' AS role, id FROM director
    UNION ALL SELECT 'actor', id FROM actor
    UNION ALL SELECT 'producer', id FROM producer),
work AS (
    SELECT 'director' AS role, director_id AS person, id AS movie_id FROM movie
    UNION SELECT 'actor', actor_id, movie_id FROM movie_actor
    UNION SELECT 'producer', producer_id, id FROM movie)
SELECT people.role, people.id, count(films.id) AS movies,
       coalesce(sum(attendee), 0)::BIGINT AS attendee, avg(rate) AS mean_rate,
       first(films.id ORDER BY rate DESC NULLS LAST, films.id) AS best_movie_id
FROM people
LEFT JOIN work ON work.role = people.role AND person = people.id
LEFT JOIN films ON films.id = movie_id
GROUP BY people.role, people.id"""

GENRE_RANKING = f"""
WITH {FILMS}, {MOVIE_WATCHES},
genres AS (
    SELECT genre, count(*) AS movies, sum(attendee)::BIGINT AS attendee FROM films GROUP BY genre)
SELECT *,
       (SELECT count(DISTINCT user_id) FROM movie_watches w
        WHERE w.genre IS NOT DISTINCT FROM genres.genre) AS viewers,
       (SELECT avg(rate) FROM movie_rate JOIN movie ON id = movie_id
        WHERE movie.genre IS NOT DISTINCT FROM genres.genre) AS mean_score,
       rank() OVER (ORDER BY attendee DESC) AS place
FROM genres"""

WEEKLY_GENRE_CHARTS = f"""
WITH {MOVIE_WATCHES},
weekly AS (
    SELECT date_trunc('week', watch_date)::DATE AS week_start, genre, movie_id, count(*) AS watches
    FROM movie_watches WHERE watch_date IS NOT NULL GROUP BY ALL)
SELECT w.week_start, w.genre,
       row_number() OVER (
           PARTITION BY w.week_start, w.genre ORDER BY w.watches DESC, w.movie_id)::INT AS place,
       w.movie_id, w.watches, coalesce(p.watches, 0) AS previous_watches
FROM weekly w LEFT JOIN weekly p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
QUALIFY place <= 3"""

RATING_TRAJECTORY = f"""
WITH {build_rating_validation_ctes()},
running AS (
    SELECT *, count(*) OVER so_far AS ratings, sum(rate) OVER so_far AS total
    FROM (FROM movie_rate UNION ALL BY NAME FROM new_ratings)
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY seq NULLS FIRST, pos))
SELECT seq, pos, movie_id, running.rate AS score, ratings,
       sign(total) * ((20 * abs(total) + ratings) // (2 * ratings)) / 10 AS rate
FROM running WHERE seq IS NOT NULL"""

LIST_MOVEMENTS = f"""
WITH {LOADED_ACTIVITY},
states AS (
    SELECT 'left' AS movement, * FROM films UNION ALL SELECT 'entered', * FROM later_films),
listed AS (
    SELECT 'acclaimed' AS list_name, id, movement FROM states WHERE rate >= 7
    UNION ALL SELECT 'well_attended', id, movement FROM states
    QUALIFY attendee * count(*) OVER (PARTITION BY movement)
            >= sum(attendee) OVER (PARTITION BY movement))
FROM listed QUALIFY count(*) OVER (PARTITION BY list_name, id) = 1"""

DAILY_LOG_SUMMARY = f"""
WITH {LOADED_ACTIVITY}
SELECT log_date, actions, count(*) AS entries, count(DISTINCT user_id) AS active_users,
       count(DISTINCT movie_id) AS movies, count(*) FILTER (watch_date < log_date) AS backdated
FROM new_log GROUP BY log_date, actions"""

USER_ACTIVITY_PROFILE = """
WITH RECURSIVE days AS (
    SELECT DISTINCT user_id, watch_date FROM user_movie WHERE watch_date IS NOT NULL),
streaks AS (
    SELECT *, 1::BIGINT AS streak FROM days
    UNION ALL
    SELECT days.*, streak + 1 FROM streaks s
    JOIN days ON days.user_id = s.user_id AND days.watch_date = s.watch_date + 1)
SELECT id, count(movie_id) AS watches, count(DISTINCT movie_id) AS movies,
       coalesce(sum(seen_min), 0)::BIGINT AS minutes,
       min(watch_date) AS first_watch, max(watch_date) AS last_watch,
       (SELECT coalesce(max(streak), 0) FROM streaks s WHERE s.user_id = id) AS longest_streak,
       (SELECT count(*) FROM movie_rate r WHERE r.user_id = id) AS ratings,
       (SELECT avg(rate) FROM movie_rate r WHERE r.user_id = id) AS mean_score,
       (SELECT count(*) FROM movie_rate r ANTI JOIN user_movie USING (user_id, movie_id)
        WHERE r.user_id = id) AS blind_ratings
FROM users LEFT JOIN user_movie w ON w.user_id = id GROUP BY id"""

AUDIENCE_DEMOGRAPHICS = f"""
WITH {MOVIE_WATCHES}
SELECT grouping(genre, gender, age_decade)::INT AS total_level, genre, gender, age_decade,
       count(*) AS watches, count(DISTINCT user_id) AS viewers, sum(seen_min)::BIGINT AS minutes
FROM movie_watches
JOIN (SELECT id AS user_id, gender, (10 * floor(age / 10))::INT AS age_decade FROM users)
USING (user_id)
GROUP BY CUBE (genre, gender, age_decade) HAVING count(*) > 0"""

RETENTION_COHORTS = """
WITH active AS (
    SELECT user_id, date_trunc('month', watch_date)::DATE AS month,
           min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM user_movie WHERE watch_date IS NOT NULL AND user_id IN (SELECT id FROM users)),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

CO_WATCHED_MOVIES = f"""
WITH {_OVERLAPS}
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY shared_viewers DESC, other_movie_id)::INT AS place,
       other_movie_id, shared_viewers
FROM shared QUALIFY place <= 5"""

FREQUENT_COSTARS = f"""
WITH {FILMS}, {_CREDITS}
SELECT a.actor_id, b.actor_id AS costar_id, count(*) AS shared_movies, avg(rate) AS mean_rate
FROM credits a JOIN credits b USING (movie_id) JOIN films ON id = movie_id
WHERE a.actor_id < b.actor_id GROUP BY ALL HAVING count(*) >= 2"""

COSTAR_COMPONENTS = f"""
WITH RECURSIVE {_CREDITS},
links AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS costar
    FROM credits a JOIN credits b USING (movie_id)),
reach AS (
    SELECT id AS origin, id FROM actor
    WHERE id NOT IN (SELECT actor_id FROM links WHERE costar < actor_id)
    UNION SELECT origin, costar FROM reach JOIN links ON actor_id = id WHERE costar > origin)
SELECT id, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size
FROM reach GROUP BY id"""

ACTOR_SEPARATION = f"""
WITH RECURSIVE {_CREDITS},
centre AS (SELECT actor_id FROM credits GROUP BY ALL ORDER BY count(*) DESC, actor_id LIMIT 1),
reach(id, degree) USING KEY (id) AS (
    SELECT actor_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT b.actor_id, degree + 1
    FROM reach JOIN credits a ON a.actor_id = id JOIN credits b USING (movie_id)
    WHERE b.actor_id NOT IN (SELECT id FROM recurring.reach))
SELECT id, (FROM centre) AS centre_id, degree FROM actor LEFT JOIN reach USING (id)"""

ACTOR_INFLUENCE = f"""
WITH RECURSIVE {_CREDITS},
actors AS (
    SELECT actor_id, count(*) AS movies, 1 / count(*) OVER () AS even
    FROM credits GROUP BY actor_id),
scores AS (
    SELECT 0 AS step, actor_id, movies, even AS score FROM actors
    UNION ALL
    SELECT step + 1, actor_id, movies, 0.15 * even + 0.85 * sum(share)
    FROM (SELECT step, movie_id, avg(score / movies) AS share
          FROM scores JOIN credits USING (actor_id) WHERE step < 20 GROUP BY ALL)
    JOIN credits USING (movie_id) JOIN actors USING (actor_id)
    GROUP BY step, actor_id, movies, even)
SELECT actor_id AS id, movies, score FROM scores WHERE step = 20"""

EXACT_UNIQUE_VIEWERS = f"""
WITH {MOVIE_WATCHES}
SELECT scope, id, count(*) AS watches, count(DISTINCT user_id) AS viewers
FROM (SELECT user_id, unnest(['movie', 'director', 'producer']) AS scope,
             unnest([movie_id, director_id, producer_id]) AS id FROM movie_watches)
GROUP BY ALL"""

EXACT_ROLLING_AUDIENCE = f"""
WITH {MOVIE_WATCHES}
SELECT d.genre, d.watch_date, count(*) AS watches, count(DISTINCT user_id) AS viewers
FROM (SELECT DISTINCT genre, watch_date FROM movie_watches) d
JOIN movie_watches w
  ON w.genre IS NOT DISTINCT FROM d.genre
 AND w.watch_date BETWEEN d.watch_date - 27 AND d.watch_date
GROUP BY ALL"""

SORTED_COMPLETIONS = f"""
WITH {MOVIE_WATCHES}
SELECT genre, list_sort(list(seen_min / duration)) AS completions
FROM movie_watches WHERE duration > 0 GROUP BY genre"""

EXACT_SIMILAR_AUDIENCES = f"""
WITH {_OVERLAPS},
sizes AS (SELECT movie_id AS id, count(*) AS n FROM viewers GROUP BY ALL HAVING n >= 5)
SELECT shared.*, shared_viewers / (a.n + b.n - shared_viewers) AS similarity
FROM shared JOIN sizes a ON a.id = movie_id JOIN sizes b ON b.id = other_movie_id
WHERE movie_id < other_movie_id AND similarity >= 0.5"""
