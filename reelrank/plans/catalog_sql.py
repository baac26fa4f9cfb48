"""DuckDB reference queries for the catalog views."""

from reelrank.plans.inputs_sql import CORPUS, FEATURES, LIST_ENTRIES

JOIN_CATALOG_CREDITS = f"WITH {CORPUS} SELECT * FROM corpus"

CATALOG_PREVIEW = f"""
WITH {CORPUS} SELECT item_id, title, credit_title, overview FROM corpus ORDER BY item_id LIMIT 5"""

RESOLVE_TITLES = f"""
WITH {CORPUS}
SELECT request_id, title, count(item_id)::INT AS n_matches,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM title_requests LEFT JOIN corpus USING (title) GROUP BY request_id, title"""

METADATA_RECORDS = f"WITH {LIST_ENTRIES} SELECT * FROM entries"

MOVIE_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

METADATA_SOUP = f"""
WITH {FEATURES}
SELECT item_id, array_to_string(
    [coalesce(array_to_string([lower(replace(name, ' ', '')) FOR name IN field], ' '), '')
     FOR field IN [keywords, cast_names, [director], genres]], ' ') AS soup
FROM features"""

_NOT_JSON_ARRAY = "json_type(if(json_valid({0}), {0}, 'null')) != 'ARRAY'"

AUDIT_METADATA = f"""
SELECT item_id, 'no_credits' AS problem FROM movie_catalog ANTI JOIN movie_credits USING (item_id)
UNION SELECT item_id, 'shared_title' FROM movie_catalog QUALIFY count(title) OVER (PARTITION BY title) > 1
UNION SELECT item_id, 'no_overview' FROM movie_catalog WHERE replace(coalesce(overview, ''), ' ', '') = ''
UNION SELECT item_id, 'bad_votes' FROM movie_catalog
      WHERE vote_count IS NULL OR vote_average IS NULL OR NOT isfinite(vote_average)
UNION SELECT item_id, 'bad_keywords' FROM movie_catalog WHERE {_NOT_JSON_ARRAY.format("keywords_json")}
UNION SELECT item_id, 'bad_genres' FROM movie_catalog WHERE {_NOT_JSON_ARRAY.format("genres_json")}
UNION SELECT item_id, 'no_catalog' FROM movie_credits ANTI JOIN movie_catalog USING (item_id)
UNION SELECT item_id, 'repeated_credits' FROM movie_credits GROUP BY item_id HAVING count(*) > 1
UNION SELECT item_id, 'bad_cast' FROM movie_credits WHERE {_NOT_JSON_ARRAY.format("cast_json")}
UNION SELECT item_id, 'bad_crew' FROM movie_credits WHERE {_NOT_JSON_ARRAY.format("crew_json")}
UNION SELECT item_id, 'no_director' FROM movie_credits
      WHERE NOT {_NOT_JSON_ARRAY.format("crew_json")}
        AND len([entry FOR entry IN json_extract(if(json_valid(crew_json), crew_json, NULL), '$[*]')
                 IF (entry ->> 'job') = 'Director' AND (entry ->> 'name') IS NOT NULL]) = 0"""
