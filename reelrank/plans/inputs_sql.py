"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

CORPUS = """
corpus AS (SELECT * FROM movie_catalog JOIN (SELECT DISTINCT * FROM movie_credits) USING (item_id))"""

FINITE_RATINGS = """
rated AS (SELECT * FROM ratings WHERE isfinite(rating)),
newly_rated AS (SELECT * FROM new_ratings WHERE isfinite(rating)),
all_rated AS (SELECT * FROM rated UNION ALL SELECT user_id, item_id, rating, ts FROM newly_rated)"""

TUNING_BUCKET = "('0x' || md5('2:' || user_id || ':' || item_id)[1:8])::BIGINT % 10"
HOLDOUT_BUCKET = "('0x' || md5('0:' || user_id || ':' || item_id)[1:8])::BIGINT % 10"

LIST_ENTRIES = f"""{CORPUS},
list_cells AS (
    SELECT item_id, unnest(['cast', 'crew', 'keywords', 'genres']) AS list_name,
           unnest([cast_json, crew_json, keywords_json, genres_json]) AS cell
    FROM corpus),
lists AS (
    SELECT item_id, list_name, json_extract(CASE WHEN json_valid(cell) THEN cell END, '$[*]') AS elements
    FROM list_cells),
entries AS (
    SELECT item_id, list_name, entry_no::INT AS entry_no, entry ->> 'name' AS name, entry ->> 'job' AS job
    FROM (SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1) AS entry_no FROM lists)
    WHERE (entry ->> 'name') IS NOT NULL)"""

FEATURES = f"""{LIST_ENTRIES},
features AS (
    SELECT item_id, title,
           coalesce((list(name ORDER BY entry_no) FILTER (list_name = 'cast'))[1:3], []) AS cast_names,
           arg_min(name, entry_no) FILTER (list_name = 'crew' AND job = 'Director') AS director,
           coalesce((list(name ORDER BY entry_no) FILTER (list_name = 'keywords'))[1:3], []) AS keywords,
           coalesce((list(name ORDER BY entry_no) FILTER (list_name = 'genres'))[1:3], []) AS genres
    FROM corpus LEFT JOIN entries USING (item_id)
    GROUP BY item_id, title)"""

_TOKEN_PATTERN = r"'[\p{L}\p{N}_]{2,}'"

TERM_VECTORS = f"""{FEATURES},
plot_counts AS (
    SELECT item_id, term, count(*) AS term_count
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(overview), {_TOKEN_PATTERN})) AS term FROM corpus)
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL),
vocabulary AS (
    SELECT term, sum(term_count)::BIGINT AS n_occurrences, count(*) AS df,
           1 + ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) AS idf
    FROM plot_counts GROUP BY term),
plot_vectors AS (
    SELECT item_id, term, term_count,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
    FROM plot_counts JOIN vocabulary USING (term)),
metadata_counts AS (
    SELECT item_id, term, count(*) AS term_count
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(replace(name, ' ', '')), {_TOKEN_PATTERN})) AS term
          FROM (SELECT item_id, unnest(keywords || cast_names || [director] || genres) AS name FROM features))
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL),
metadata_vectors AS (
    SELECT *, term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY item_id)) AS weight
    FROM metadata_counts)"""

EXPORT_RECORDS = r"""
export_rows AS (
    SELECT file_name, kind, generate_subscripts(records, 1) AS place,
           list_transform(
               regexp_extract_all(',' || rtrim(unnest(records), chr(13) || chr(10)), ',((?:"[^"]*")+|[^,]*)', 1),
               lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+\n?') AS records FROM metadata_files)),
export_records AS (
    SELECT record.*, head.cells AS header
    FROM export_rows record JOIN export_rows head ON head.file_name = record.file_name AND head.place = 1
    WHERE record.place > 1),
catalog_cells AS (
    SELECT file_name, place, map(header, list_resize(cells, len(header))) AS cell
    FROM export_records WHERE kind = 'catalog' AND len(cells) = len(header)),
catalog_records AS (
    SELECT file_name, place, try_cast(cell['id'] AS BIGINT) AS item_id, cell['title'] AS title,
           cell['overview'] AS overview,
           if(cell['vote_count'] SIMILAR TO '[+-]?[0-9]+', try_cast(cell['vote_count'] AS BIGINT), NULL) AS vote_count,
           list_filter([try_cast(cell['vote_average'] AS DOUBLE)], lambda x: isfinite(x))[1] AS vote_average,
           list_filter([try_cast(cell['popularity'] AS DOUBLE)], lambda x: isfinite(x))[1] AS popularity,
           cell['keywords'] AS keywords_json, cell['genres'] AS genres_json
    FROM catalog_cells WHERE cell['id'] SIMILAR TO '[+-]?[0-9]+' AND try_cast(cell['id'] AS BIGINT) IS NOT NULL),
credits_records AS (
    SELECT file_name, place, try_cast(cells[1] AS BIGINT) AS item_id, cells[2] AS credit_title,
           cells[3] AS cast_json, cells[4] AS crew_json
    FROM export_records
    WHERE kind = 'credits' AND len(cells) = 4 AND cells[1] SIMILAR TO '[+-]?[0-9]+'
      AND try_cast(cells[1] AS BIGINT) IS NOT NULL),
exported_catalog AS (
    SELECT * EXCLUDE (file_name, place) FROM catalog_records
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, place DESC) = 1),
exported_credits AS (
    SELECT * EXCLUDE (file_name, place) FROM credits_records
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, place DESC) = 1)"""
