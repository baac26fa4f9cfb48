"""DuckDB reference queries that fully recompute each maintained table's expected state after all batches."""

from reelrank.plans.content_sql import BOTH_NEIGHBOR_TABLES
from reelrank.plans.inputs_sql import EXPORT_RECORDS, FINITE_RATINGS

APPEND_NEW_RATINGS = """
SELECT user_id, item_id, rating FROM ratings UNION ALL SELECT user_id, item_id, rating FROM new_ratings"""

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"

UPSERT_RATINGS = f"""
WITH {FINITE_RATINGS}
SELECT later.*,
       CASE WHEN earlier.rating IS NULL THEN 'inserted'
            WHEN earlier.rating = later.rating AND earlier.ts IS NOT DISTINCT FROM later.ts THEN 'kept'
            ELSE 'updated' END AS action
FROM (SELECT * FROM all_rated {_CURRENT}) later
LEFT JOIN (SELECT * FROM rated {_CURRENT}) earlier USING (user_id, item_id)"""

MERGE_ITEM_STATS = f"""
WITH {FINITE_RATINGS},
arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_no NULLS FIRST) AS nth
    FROM (SELECT * FROM newly_rated UNION ALL BY NAME SELECT * FROM rated))
SELECT item_id, count(*) - count(batch_no) AS n_before, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(batch_no) FILTER (nth = 25) AS supported_in_batch
FROM arrivals GROUP BY item_id"""

MERGE_CATALOG_EXPORT = f"""
WITH {EXPORT_RECORDS}
SELECT *, 'kept' AS action FROM movie_catalog ANTI JOIN exported_catalog USING (item_id)
UNION ALL
SELECT *, if(item_id IN (SELECT item_id FROM movie_catalog), 'updated', 'inserted') FROM exported_catalog"""

REFRESH_NEIGHBOR_TABLES = f"""
WITH {EXPORT_RECORDS},
movie_catalog AS (FROM main.movie_catalog ANTI JOIN exported_catalog USING (item_id) UNION ALL FROM exported_catalog),
movie_credits AS (FROM main.movie_credits ANTI JOIN exported_credits USING (item_id) UNION ALL FROM exported_credits)
FROM ({BOTH_NEIGHBOR_TABLES})"""

# Applying two exports in order is equivalent to one combined export in which the later export's files sort last.
_BOTH_EXPORTS = """
metadata_files AS (
    SELECT '1' || file_name AS file_name, kind, body FROM main.metadata_files
    UNION ALL SELECT '2' || file_name, kind, body FROM later_metadata_files)"""

MERGE_SUCCESSIVE_EXPORTS = f"WITH {_BOTH_EXPORTS} FROM ({MERGE_CATALOG_EXPORT})"

REFRESH_OVER_SUCCESSIVE_EXPORTS = (
    f"WITH {_BOTH_EXPORTS} FROM ({REFRESH_NEIGHBOR_TABLES})"
)
