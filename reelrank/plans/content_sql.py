"""DuckDB reference queries for the exact content-based jobs, using brute force over all pairs that share a term."""

from reelrank.plans.inputs_sql import EXPORT_RECORDS, FINITE_RATINGS, TERM_VECTORS

_PAIRS = f"""{TERM_VECTORS},
plot_pairs AS (
    SELECT a.item_id AS query_id, b.item_id, sum(a.weight * b.weight) AS similarity
    FROM plot_vectors a JOIN plot_vectors b USING (term) WHERE a.item_id != b.item_id GROUP BY ALL),
metadata_pairs AS (
    SELECT a.item_id AS query_id, b.item_id, sum(a.weight * b.weight) AS similarity
    FROM metadata_vectors a JOIN metadata_vectors b USING (term) WHERE a.item_id != b.item_id GROUP BY ALL),
blended_pairs AS (
    SELECT query_id, item_id, sum(similarity) / 2 AS similarity
    FROM (SELECT * FROM plot_pairs UNION ALL SELECT * FROM metadata_pairs) GROUP BY ALL),
requested AS (SELECT * FROM corpus WHERE title IN (SELECT title FROM title_requests))"""

# Pad short results with zero-similarity rows. The 11 lowest IDs are enough to fill 10 after excluding the self-match.
_TOP_TEN = """
SELECT query_id, item_id, max(similarity) AS best,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(best, 9) DESC, item_id))::INT AS rank
FROM (SELECT * FROM {pairs} WHERE query_id IN (SELECT item_id FROM {queries})
      UNION ALL SELECT item_id, unnest((SELECT min(item_id, 11) FROM corpus)), 0 FROM {queries})
WHERE query_id != item_id GROUP BY query_id, item_id QUALIFY rank <= 10"""

_NEIGHBOR_LISTS = (
    f"SELECT query_id, rank, item_id, best AS similarity FROM ({_TOP_TEN})"
)
_NEIGHBOR_LISTS_WITH_TITLES = f"""
SELECT query_id, rank, item_id, title, best AS similarity FROM ({_TOP_TEN}) JOIN corpus USING (item_id)"""

SIMILAR_BY_OVERVIEW = f"WITH {_PAIRS} {_NEIGHBOR_LISTS_WITH_TITLES.format(pairs='plot_pairs', queries='requested')}"

SIMILAR_BY_METADATA = f"WITH {_PAIRS} {_NEIGHBOR_LISTS_WITH_TITLES.format(pairs='metadata_pairs', queries='requested')}"

BLENDED_SIMILAR_MOVIES = f"WITH {_PAIRS} {_NEIGHBOR_LISTS.format(pairs='blended_pairs', queries='requested')}"

OVERVIEW_NEIGHBORS_ALL = (
    f"WITH {_PAIRS} {_NEIGHBOR_LISTS.format(pairs='plot_pairs', queries='corpus')}"
)

METADATA_NEIGHBORS_ALL = (
    f"WITH {_PAIRS} {_NEIGHBOR_LISTS.format(pairs='metadata_pairs', queries='corpus')}"
)

BOTH_NEIGHBOR_TABLES = f"""
SELECT 'overview' AS neighbors_by, * FROM ({OVERVIEW_NEIGHBORS_ALL})
UNION ALL SELECT 'metadata', * FROM ({METADATA_NEIGHBORS_ALL})"""

LOOKUP_STORED_NEIGHBORS = f"""
SELECT request_id, neighbors_by, query_id, rank, lists.item_id, neighbor.title, similarity
FROM title_requests JOIN movie_catalog asked USING (title)
JOIN ({BOTH_NEIGHBOR_TABLES}) lists ON query_id = asked.item_id
JOIN movie_catalog neighbor ON neighbor.item_id = lists.item_id"""

CONTENT_NEIGHBOR_QUALITY = f"""
WITH lists AS (FROM ({BOTH_NEIGHBOR_TABLES}) WHERE similarity > 0),
fans AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE isfinite(rating) AND rating >= 4),
sizes AS (SELECT neighbors_by, query_id, count(*) AS n FROM lists GROUP BY ALL),
audiences AS (SELECT item_id AS query_id, count(*) AS n FROM fans GROUP BY ALL),
hits AS (
    SELECT neighbors_by, query_id, count(DISTINCT own.user_id) AS n
    FROM lists JOIN fans own ON own.item_id = query_id
    SEMI JOIN fans other ON other.item_id = lists.item_id AND other.user_id = own.user_id GROUP BY ALL)
SELECT neighbors_by, query_id, coalesce(sizes.n, 0)::INT AS n_neighbors, coalesce(audiences.n, 0) AS n_fans,
       coalesce(hits.n, 0) AS n_hits, n_hits / audiences.n AS hit_rate
FROM (SELECT unnest(['overview', 'metadata']) AS neighbors_by, item_id AS query_id
      FROM movie_catalog SEMI JOIN movie_credits USING (item_id))
LEFT JOIN sizes USING (neighbors_by, query_id) LEFT JOIN audiences USING (query_id)
LEFT JOIN hits USING (neighbors_by, query_id)"""

OVERVIEW_SIMILAR_PAIRS = f"""
WITH {_PAIRS}
SELECT a.item_id AS item_a, b.item_id AS item_b, similarity, coalesce(a.title = b.title, false) AS same_title
FROM plot_pairs pair JOIN corpus a ON a.item_id = pair.query_id JOIN corpus b ON b.item_id = pair.item_id
WHERE a.item_id < b.item_id AND round(similarity, 9) >= 0.5"""

SIMILAR_MOVIE_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (SELECT * FROM plot_pairs WHERE round(similarity, 9) >= 0.5),
reachable(item_id, other) AS (
    SELECT item_id, item_id FROM corpus
    UNION SELECT reachable.item_id, links.item_id FROM reachable JOIN links ON links.query_id = other)
SELECT item_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY item_id"""

EXPLAIN_OVERVIEW_MATCHES = f"""
WITH {_PAIRS},
best AS (
    SELECT * FROM plot_pairs WHERE query_id IN (SELECT item_id FROM requested)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, item_id) = 1)
SELECT best.*, a.term, a.weight * b.weight AS contribution
FROM best JOIN plot_vectors a ON a.item_id = best.query_id
JOIN plot_vectors b ON b.item_id = best.item_id AND b.term = a.term"""

BECAUSE_YOU_LIKED = f"""
WITH {_PAIRS}, {FINITE_RATINGS},
liked AS (SELECT DISTINCT user_id, item_id AS query_id FROM newly_rated WHERE rating >= 4),
scores AS (
    SELECT user_id, item_id, sum(similarity) AS score FROM liked JOIN plot_pairs USING (query_id) GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank,
       item_id, score
FROM scores ANTI JOIN all_rated USING (user_id, item_id) QUALIFY rank <= 10"""

NEIGHBORS_FOR_NEW_MOVIES = rf"""
WITH {TERM_VECTORS}, {EXPORT_RECORDS},
new_weights AS (
    SELECT query_id, term, sum(idf) AS raw, raw / sqrt(sum(raw ** 2) OVER (PARTITION BY query_id)) AS unit
    FROM (SELECT item_id AS query_id,
                 unnest(regexp_extract_all(lower(overview), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
          FROM exported_catalog ANTI JOIN movie_catalog USING (item_id))
    JOIN vocabulary USING (term) GROUP BY query_id, term),
scores AS (
    SELECT query_id, item_id, sum(unit * weight) AS similarity
    FROM new_weights JOIN plot_vectors USING (term) GROUP BY ALL)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, item_id))::INT AS rank,
       item_id, similarity
FROM scores QUALIFY rank <= 10"""
