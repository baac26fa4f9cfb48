"""DuckDB reference queries for neighborhood-based collaborative filtering."""

from reelrank.plans.inputs_sql import FINITE_RATINGS

_MOVIE_PAIRS = f"""{FINITE_RATINGS},
cells AS (
    SELECT user_id, item_id, avg(rating) AS mean, sum(count(*)) OVER movie AS n_ratings,
           sqrt(sum(mean ** 2) OVER movie) AS norm
    FROM rated GROUP BY user_id, item_id WINDOW movie AS (PARTITION BY item_id)),
movie_pairs AS (
    SELECT a.item_id AS query_id, b.item_id, least(a.n_ratings, b.n_ratings) AS support,
           sum(a.mean * b.mean) / any_value(a.norm * b.norm) AS similarity, count(*) AS n_shared
    FROM cells a JOIN cells b USING (user_id) WHERE a.item_id != b.item_id
    GROUP BY ALL HAVING sum(a.mean * b.mean) > 0)"""

SIMILAR_BY_RATINGS = f"""
WITH {_MOVIE_PAIRS}
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, item_id))::INT AS rank,
       item_id, similarity, n_shared
FROM movie_pairs WHERE support >= 25 QUALIFY rank <= 10"""

SIMILAR_USERS = f"""
WITH {FINITE_RATINGS},
cells AS (
    SELECT user_id, item_id, avg(rating) AS mean, sqrt(sum(mean ** 2) OVER (PARTITION BY user_id)) AS norm
    FROM all_rated GROUP BY user_id, item_id),
user_pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id,
           sum(a.mean * b.mean) / any_value(a.norm * b.norm) AS similarity, count(*) AS n_shared
    FROM cells a JOIN cells b USING (item_id)
    WHERE a.user_id != b.user_id AND a.user_id IN (SELECT user_id FROM newly_rated)
    GROUP BY ALL HAVING sum(a.mean * b.mean) > 0 AND count(*) >= 2)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT AS rank,
       neighbor_id, similarity, n_shared
FROM user_pairs QUALIFY rank <= 10"""

NEIGHBOR_RATING_PREDICTIONS = f"""
WITH {_MOVIE_PAIRS},
requests AS (SELECT DISTINCT request_id, user_id, item_id FROM score_requests),
neighbors AS (
    SELECT request_id, mean, similarity
    FROM requests JOIN cells USING (user_id)
    JOIN movie_pairs pair ON pair.query_id = requests.item_id AND pair.item_id = cells.item_id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, pair.item_id) <= 10)
SELECT request_id, user_id, item_id, count(mean)::INT AS n_neighbors,
       sum(mean * similarity) / sum(similarity) AS prediction
FROM requests LEFT JOIN neighbors USING (request_id) GROUP BY ALL"""
