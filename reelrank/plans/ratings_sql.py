"""DuckDB reference queries for rating statistics, data quality checks and train/test splits."""

from reelrank.plans.inputs_sql import FINITE_RATINGS, HOLDOUT_BUCKET, TUNING_BUCKET

ITEM_RATING_STATS = f"""
WITH {FINITE_RATINGS}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) >= 25 AS supported
FROM rated GROUP BY item_id"""

RATING_MATRIX_SUMMARY = f"""
WITH {FINITE_RATINGS}
SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM movies) AS n_listed_movies,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_rated_movies,
       count(DISTINCT (user_id, item_id)) AS n_pairs, avg(rating) AS mean_rating,
       n_pairs / nullif(n_users * n_rated_movies, 0) AS density
FROM rated"""

USER_GENRE_PROFILES = f"""
WITH {FINITE_RATINGS},
movie_genres AS (SELECT DISTINCT item_id, trim(unnest(string_split(genres, '|')), ' ') AS genre FROM movies),
profiles AS (
    SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM rated JOIN movie_genres USING (item_id) WHERE genre != '' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genre) = 1 AS is_favorite
FROM profiles JOIN (SELECT user_id, avg(rating) AS user_mean FROM rated GROUP BY user_id) USING (user_id)"""

AUDIT_RATINGS = "\nUNION ALL".join(
    f"""
SELECT '{source}' AS source, * FROM (
    UNPIVOT (
        SELECT count(*) AS "rows",
               count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
               count(*) FILTER (isfinite(rating) AND 2 * rating NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
                   AS off_scale,
               count(*) - count(ts) AS no_time,
               count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unknown_movie,
               count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS no_profile,
               count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS repeated_row,
               count(*) - count(DISTINCT (user_id, item_id)) AS repeated_pair
        FROM {source})
    ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""
    for source in ("ratings", "new_ratings")
)

SAMPLE_TUNING_USERS = (
    "SELECT * FROM ratings WHERE ('0x' || md5('2:' || user_id)[1:8])::BIGINT % 10 = 0"
)

SPLIT_RATINGS = f"""
SELECT user_id, item_id, rating,
       CASE WHEN tuning < 6 THEN 'train' WHEN tuning < 8 THEN 'validation' ELSE 'test' END AS tuning_set,
       CASE WHEN holdout < 8 THEN 'train' ELSE 'test' END AS holdout_set
FROM (SELECT *, {TUNING_BUCKET} AS tuning, {HOLDOUT_BUCKET} AS holdout FROM ratings)"""
