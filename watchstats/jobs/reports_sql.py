"""DuckDB reference queries for the report jobs."""

from watchstats.jobs.shared_sql import FILMS, MOVIE_WATCHES

MOVIE_VIEWERS = f"""
WITH {MOVIE_WATCHES}
SELECT movie_id, users.id, first_name, last_name, name AS movie
FROM movie_watches JOIN users ON users.id = user_id"""

WATCH_HISTORY = f"SELECT * EXCLUDE (movie_id) FROM ({MOVIE_VIEWERS})"

RATED_HISTORY = f"""
WITH {FILMS}
SELECT DISTINCT users.id, first_name, last_name, name AS movie,
       scores.rate AS user_rate, films.rate AS movie_rate
FROM movie_rate scores
SEMI JOIN user_movie USING (user_id, movie_id)
JOIN users ON users.id = user_id
JOIN films ON films.id = movie_id"""

DIRECTOR_FILMOGRAPHY = f"""
WITH {FILMS}
SELECT director_id AS id, first_name, last_name, films.name AS movie, producer.name AS producer,
       attendee AS audiences, rate
FROM films JOIN director ON director.id = director_id JOIN producer ON producer.id = producer_id"""

ACTOR_FILMOGRAPHY = f"""
WITH {FILMS}
SELECT actor_id AS id, actor.first_name AS actor_first_name, actor.last_name AS actor_last_name,
       films.name AS movie, director.first_name AS director_first_name,
       director.last_name AS director_last_name, producer.name AS producer, rate
FROM movie_actor JOIN actor ON actor.id = actor_id JOIN films ON films.id = movie_id
JOIN director ON director.id = director_id JOIN producer ON producer.id = producer_id"""

PRODUCER_CATALOG = f"""
WITH {FILMS}
SELECT producer.id, producer.name, films.name AS movie, rate
FROM films JOIN producer ON producer.id = producer_id"""

GENRE_CATALOG = (
    f"WITH {FILMS} SELECT genre, name AS movie, rate FROM films WHERE genre IS NOT NULL"
)

FAVORITE_GENRE = f"""
WITH {MOVIE_WATCHES}
SELECT users.id, first_name, last_name, genre, count(*) AS genre_count
FROM movie_watches JOIN users ON users.id = user_id
GROUP BY users.id, first_name, last_name, genre
QUALIFY row_number() OVER (PARTITION BY users.id ORDER BY genre_count DESC, genre NULLS LAST) = 1"""

POPULAR_US_MOVIES = f"""
WITH {FILMS}
SELECT name AS movie, attendee FROM films
WHERE attendee >= 5 AND producer_id IN (SELECT id FROM producer WHERE country = 'USA')"""

ACCLAIMED_MOVIES = f"""
WITH {FILMS}
SELECT first_name, last_name, name AS movie, rate
FROM films JOIN director ON director.id = director_id WHERE rate >= 7"""

ACTOR_COHORT_HITS = f"""
WITH {FILMS},
hits AS (
    SELECT actor_id AS id, count(*) AS movies_above_6 FROM movie_actor
    WHERE movie_id IN (SELECT id FROM films WHERE rate >= 6) GROUP BY actor_id)
SELECT * EXCLUDE (bio) FROM actor JOIN hits USING (id)
WHERE movies_above_6 >= 2 AND CASE gender WHEN true THEN age <= 30 WHEN false THEN age >= 30 END"""

GENEROUS_RATERS = """
SELECT id, first_name, last_name, count(*) FILTER (rate >= 7) AS rates_above_7
FROM users JOIN movie_rate ON id = user_id
GROUP BY id, first_name, last_name HAVING rates_above_7 >= 2"""

WELL_ATTENDED_MOVIES = f"""
WITH {FILMS}
SELECT id, name, rate, attendee, rank() OVER (ORDER BY rate DESC) AS place
FROM (FROM films QUALIFY attendee * count(*) OVER () >= sum(attendee) OVER ())
ORDER BY place, id"""

TOP_MOVIE_GENRES = f"""
WITH {FILMS}
SELECT row_number() OVER (ORDER BY attendee DESC, id)::INT AS place, genre, attendee
FROM films QUALIFY place <= 3"""

CAST_OUTRATES_DIRECTOR = f"""
WITH {FILMS},
points AS (SELECT id, name, director_id, round(10 * rate)::BIGINT AS tenths FROM films),
director_record AS (
    SELECT director_id, sum(tenths) AS total, count(*) AS n FROM points
    WHERE director_id IN (SELECT id FROM director) GROUP BY director_id),
cast_record AS (
    SELECT member.movie_id AS id, sum(tenths) AS total, count(*) AS n
    FROM (SELECT DISTINCT * FROM movie_actor) member
    JOIN movie_actor credit USING (actor_id) JOIN points ON points.id = credit.movie_id
    GROUP BY member.movie_id)
SELECT id, name
FROM points JOIN director_record d USING (director_id) JOIN cast_record c USING (id)
WHERE d.total * c.n < c.total * d.n"""

PRODUCER_SUMMARY = f"""
SELECT id, name, count(*) AS movies, max(rate) AS best_rate
FROM ({PRODUCER_CATALOG}) GROUP BY id, name"""

BY_REPORT = {
    "movie_viewers": MOVIE_VIEWERS,
    "watch_history": WATCH_HISTORY,
    "rated_history": RATED_HISTORY,
    "director_filmography": DIRECTOR_FILMOGRAPHY,
    "actor_filmography": ACTOR_FILMOGRAPHY,
    "producer_catalog": PRODUCER_CATALOG,
    "genre_catalog": GENRE_CATALOG,
    "favorite_genre": FAVORITE_GENRE,
    "popular_us_movies": POPULAR_US_MOVIES,
    "acclaimed_movies": ACCLAIMED_MOVIES,
    "actor_cohort_hits": ACTOR_COHORT_HITS,
    "generous_raters": GENEROUS_RATERS,
    "well_attended_movies": WELL_ATTENDED_MOVIES,
    "top_movie_genres": TOP_MOVIE_GENRES,
    "cast_outrates_director": CAST_OUTRATES_DIRECTOR,
}

REPORT_SIZES = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in BY_REPORT.items()
)
