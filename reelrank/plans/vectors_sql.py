"""DuckDB SQL equivalents of the term vector plans."""

from reelrank.plans.inputs_sql import TERM_VECTORS

OVERVIEW_VOCABULARY = f"WITH {TERM_VECTORS} SELECT * FROM vocabulary"

OVERVIEW_TFIDF = f"WITH {TERM_VECTORS} SELECT * FROM plot_vectors"

METADATA_TERM_VECTORS = f"WITH {TERM_VECTORS} SELECT * FROM metadata_vectors"

_SHAPE = """(SELECT count(*) FROM corpus) AS n_docs,
    (SELECT count(*) FROM corpus) - count(DISTINCT item_id) AS n_empty_docs,
    count(DISTINCT term) AS n_terms, count(*) AS n_entries"""

TERM_MATRIX_SHAPES = f"""
WITH {TERM_VECTORS}
SELECT 'overview' AS matrix, {_SHAPE} FROM plot_counts
UNION ALL SELECT 'metadata', {_SHAPE} FROM metadata_counts"""
