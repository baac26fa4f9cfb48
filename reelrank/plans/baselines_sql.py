"""DuckDB reference queries for the baseline predictions and recommendations."""

from reelrank.plans.inputs_sql import FINITE_RATINGS, HOLDOUT_BUCKET, TUNING_BUCKET

BASELINE_MODEL_SELECTION = f"""
WITH {FINITE_RATINGS},
train AS (SELECT * FROM rated WHERE {TUNING_BUCKET} < 6),
validation AS (SELECT * FROM rated WHERE {TUNING_BUCKET} IN (6, 7)),
errors AS (
    SELECT count(*) AS n_scored, (SELECT count(*) FROM validation) - count(*) AS n_cold,
           [sqrt(avg((rating - (SELECT avg(rating) FROM train)) ** 2)),
            sqrt(avg((rating - movie_mean) ** 2)), sqrt(avg((rating - user_mean) ** 2))] AS by_model
    FROM validation
    JOIN (SELECT item_id, avg(rating) AS movie_mean FROM train GROUP BY item_id) USING (item_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id) USING (user_id))
SELECT model, n_scored, n_cold, rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), place) = 1 AS is_best
FROM (SELECT *, unnest(['global_mean', 'movie_mean', 'user_mean']) AS model, unnest(by_model) AS rmse,
             unnest([1, 2, 3]) AS place
      FROM errors)"""

_BIAS_ITERATIONS = ",".join(
    f"""
movies_{step} AS MATERIALIZED (
    SELECT item_id, count(*) AS n, sum(centered - bias) / (1.1 * count(*)) AS bias
    FROM residuals JOIN users_{step - 1} USING (user_id) GROUP BY item_id),
users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(centered - bias) / (1.1 * count(*)) AS bias
    FROM residuals JOIN movies_{step} USING (item_id) GROUP BY user_id)"""
    for step in range(1, 11)
)

BIAS_BASELINE = f"""
WITH {FINITE_RATINGS},
residuals AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS centered FROM rated),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM rated),
{_BIAS_ITERATIONS}
SELECT side, user_id AS id, n AS n_ratings, bias + (SELECT avg(rating) FROM rated) AS adjusted_mean
FROM (SELECT 'user' AS side, * FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10)"""

BEST_UNSEEN_MOVIES = f"""
WITH {FINITE_RATINGS},
candidates AS (
    SELECT item_id, title, avg(rating) AS mean_rating, count(*) AS n_ratings,
           row_number() OVER (ORDER BY round(mean_rating, 9) DESC, item_id) AS place
    FROM rated JOIN movies USING (item_id) GROUP BY item_id, title HAVING count(*) >= 25),
reach AS (
    SELECT user_id, unnest(generate_series(1, count(DISTINCT item_id) + 25)) AS place
    FROM all_rated GROUP BY user_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank,
       item_id, title, mean_rating, n_ratings
FROM reach JOIN candidates USING (place) ANTI JOIN all_rated USING (user_id, item_id) QUALIFY rank <= 25"""

BASELINE_RANKING_QUALITY = f"""
WITH {FINITE_RATINGS},
train AS (SELECT * FROM rated WHERE {HOLDOUT_BUCKET} < 8),
relevant AS (
    SELECT DISTINCT user_id, item_id FROM rated
    WHERE {HOLDOUT_BUCKET} >= 8 AND rating >= 4 AND user_id IN (SELECT user_id FROM train)),
strategies AS (SELECT unnest(['most_rated', 'best_mean']) AS strategy),
tested AS (
    SELECT user_id, count(*) AS n_relevant, unnest(['most_rated', 'best_mean']) AS strategy
    FROM relevant GROUP BY user_id),
candidates AS (
    SELECT item_id, unnest(['most_rated', 'best_mean']) AS strategy,
           unnest([count(*), round(avg(rating), 9)]) AS merit
    FROM train GROUP BY item_id HAVING count(*) >= 25),
listed AS (
    SELECT * FROM tested JOIN candidates USING (strategy) ANTI JOIN train USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY strategy, user_id ORDER BY merit DESC, item_id) <= 25),
found AS (
    SELECT strategy, user_id, count(*) AS n FROM listed JOIN relevant USING (user_id, item_id) GROUP BY ALL),
outcomes AS (SELECT *, coalesce(n, 0) AS hits FROM tested LEFT JOIN found USING (strategy, user_id))
SELECT strategy, count(user_id) AS n_users, avg(hits / 25) AS precision_at_25,
       avg(hits / n_relevant) AS recall_at_25, avg((hits > 0)::INT) AS hit_rate
FROM strategies LEFT JOIN outcomes USING (strategy) GROUP BY strategy"""
