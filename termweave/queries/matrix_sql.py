"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.matrix`."""

from termweave.queries.features_sql import build_chi2_cte

_CELLS_CTE = """WITH cells AS (
    SELECT row_id, col_id, max(weight) AS weight
    FROM matrix_cells WHERE isfinite(weight) AND weight > 0 GROUP BY ALL)"""

VALIDATED_VECTORS_CTES = """WITH checked AS (
    SELECT *, CASE
        WHEN width IS NULL OR indices IS NULL OR weights IS NULL OR width < 1 OR len(indices) <> len(weights)
            THEN 'bad_shape'
        WHEN len([i FOR i IN indices IF i >= 0 AND i < width]) < len(indices)
             OR indices <> list_sort(list_distinct(indices)) THEN 'bad_index'
        WHEN len([w FOR w IN weights IF isfinite(w) AND w >= 0]) < len(weights) THEN 'bad_weight'
        ELSE 'ok' END AS vector_status,
        CASE WHEN label IN (0, 1) THEN vector_status ELSE 'bad_label' END AS status
    FROM (SELECT example_id, label, features.width, features.indices, features.weights FROM labeled_vectors)),
entries AS (
    SELECT * FROM (SELECT example_id, label, status, unnest(indices) AS feature, unnest(weights) AS weight
                   FROM checked WHERE vector_status = 'ok')
    WHERE weight > 0)"""

COO_TO_EXAMPLES = f"""{_CELLS_CTE}
SELECT row_id, any_value(CASE WHEN label IN (0, 1) THEN label END)::INTEGER AS label,
       list(col_id ORDER BY col_id) AS col_ids, list(weight ORDER BY col_id) AS weights
FROM cells LEFT JOIN matrix_labels USING (row_id) GROUP BY row_id"""

TERM_POSTINGS = f"""{_CELLS_CTE}
SELECT col_id, block, df, list(row_id ORDER BY row_id) AS row_ids, list(weight ORDER BY row_id) AS weights
FROM (SELECT *, ((row_number() OVER (PARTITION BY col_id ORDER BY row_id) - 1) // 10000)::INTEGER AS block,
             count(*) OVER (PARTITION BY col_id) AS df
      FROM cells)
GROUP BY col_id, block, df"""

REDUCE_MATRIX = f"""{_CELLS_CTE},
docs AS (SELECT row_id AS doc_id, label FROM matrix_labels WHERE label IN (0, 1)),
weights AS (SELECT row_id AS doc_id, col_id AS term, weight FROM cells), {build_chi2_cte()}
SELECT row_id, col_id, weight, chi2 FROM cells JOIN ranked ON term = col_id WHERE feature < 1000"""

VALIDATE_EXAMPLES = f"""{VALIDATED_VECTORS_CTES}
SELECT example_id, status, CASE WHEN status = 'ok' THEN len([w FOR w IN weights IF w > 0]) END::INTEGER AS n_nonzero
FROM checked"""

VECTORS_TO_COO = (
    f"{VALIDATED_VECTORS_CTES} SELECT example_id, feature, weight FROM entries"
)
