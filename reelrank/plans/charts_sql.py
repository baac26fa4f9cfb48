"""DuckDB reference queries for the chart jobs."""

from reelrank.plans.inputs_sql import CORPUS, FINITE_RATINGS, LIST_ENTRIES

# Ranks movies by weighted rating. Requires a preceding ``votes`` CTE with chart, item_id, vote_count and vote_average.
RANKED_VOTES = """
constants AS (
    SELECT chart, avg(vote_average) AS c, quantile_cont(vote_count::DOUBLE, 0.9) AS m FROM votes GROUP BY chart),
ranked AS (
    SELECT *, (vote_count * vote_average + m * c) / nullif(vote_count + m, 0) AS score,
           row_number() OVER (PARTITION BY chart ORDER BY round(score, 9) DESC NULLS LAST, item_id) AS place
    FROM votes JOIN constants USING (chart) WHERE vote_count >= round(m, 6))"""

_CATALOG_VOTES = "item_id, title, vote_count, if(isfinite(vote_average), vote_average, NULL) AS vote_average"
_CATALOG_CHART = f"{CORPUS}, votes AS (SELECT 0 AS chart, {_CATALOG_VOTES} FROM corpus), {RANKED_VOTES}"

TOP_CHART = f"""
WITH {_CATALOG_CHART}
SELECT place::INT AS rank, item_id, title, vote_count, vote_average, score FROM ranked WHERE place <= 10"""

WEIGHTED_RANKING = f"WITH {_CATALOG_CHART} SELECT item_id, title, vote_count, score, place AS rank FROM ranked"

CHART_THRESHOLDS = f"""
WITH {_CATALOG_CHART}
SELECT (SELECT count(*) FROM corpus) AS n_movies, (SELECT c FROM constants) AS mean_vote,
       (SELECT m FROM constants) AS min_votes, (SELECT count(*) FROM ranked) AS n_qualified"""

TRENDING_MOVIES = f"""
WITH {CORPUS}
SELECT (row_number() OVER (ORDER BY popularity DESC NULLS LAST, item_id))::INT AS rank, *
FROM (SELECT item_id, title, if(isfinite(popularity), popularity, NULL) AS popularity FROM corpus)
QUALIFY rank <= 6"""

GENRE_TOP_CHARTS = f"""
WITH {LIST_ENTRIES},
votes AS (
    SELECT DISTINCT name AS chart, {_CATALOG_VOTES}
    FROM corpus JOIN entries USING (item_id) WHERE list_name = 'genres'),
{RANKED_VOTES}
SELECT chart AS genre, place::INT AS rank, item_id, title, vote_count, score FROM ranked WHERE place <= 10"""

RATINGS_TOP_CHART = f"""
WITH {FINITE_RATINGS},
latest AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
votes AS (
    SELECT 0 AS chart, item_id, title, count(*) AS vote_count, avg(rating) AS vote_average
    FROM latest JOIN movies USING (item_id) GROUP BY item_id, title),
{RANKED_VOTES}
SELECT place::INT AS rank, item_id, title, vote_count, vote_average, score FROM ranked WHERE place <= 10"""

DEMOGRAPHIC_TOP_CHARTS = f"""
WITH {FINITE_RATINGS},
votes AS (
    SELECT age || ':' || gender AS chart, gender, age, item_id, title,
           count(*) AS vote_count, avg(rating) AS vote_average
    FROM rated JOIN movies USING (item_id) JOIN user_profiles USING (user_id)
    WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY ALL),
{RANKED_VOTES}
SELECT gender, age, place::INT AS rank, item_id, title, vote_count AS n_ratings,
       vote_average AS mean_rating, score
FROM ranked WHERE place <= 10"""
