"""DuckDB SQL equivalents of the :mod:`termweave.queries.training` queries that have a closed-form solution."""

from termweave.queries.features_sql import WEIGHTED
from termweave.queries.matrix_sql import VALIDATED_VECTORS_CTES
from termweave.queries.text_sql import build_analysis_ctes

TRAIN_NAIVE_BAYES = f"""{VALIDATED_VECTORS_CTES},
classes AS (SELECT label::INTEGER AS class, count(*) AS size FROM checked WHERE status = 'ok' GROUP BY ALL),
sums AS (
    SELECT class, feature, sum(if(label = class, weight, 0)) AS mass
    FROM entries, classes WHERE status = 'ok' GROUP BY ALL)
SELECT class AS label, feature,
       ln((mass + 1) / (sum(mass) OVER (PARTITION BY class) + (SELECT max(width) FROM checked WHERE status = 'ok')))
           AS log_prob
FROM sums
UNION ALL SELECT class, -1, ln((size + 1) / (sum(size) OVER () + 2)) FROM classes"""


def _build_em_step_ctes(step: int) -> str:
    """Build the CTEs for one EM step: fit on the previous soft labels and score unlabeled documents as ``soft{step}``."""
    return f"""
sums{step} AS MATERIALIZED (
    SELECT term, sum(tf * p) + 1 AS pos, sum(tf * (1 - p)) + 1 AS neg
    FROM (SELECT term, tf, label AS p FROM terms JOIN docs USING (doc_id)
          UNION ALL SELECT term, tf, p FROM known_terms JOIN soft{step - 1} USING (doc_id))
    GROUP BY term),
soft{step} AS MATERIALIZED (
    SELECT doc_id, log_odds, 1 / (1 + exp(least(-log_odds, 700))) AS p
    FROM (SELECT doc_id, coalesce(sum(tf * log_ratio), 0) + (
                     SELECT ln(coalesce(sum(p), 0) + 1) - ln(coalesce(sum(1 - p), 0) + 1)
                     FROM (SELECT label AS p FROM docs UNION ALL SELECT p FROM soft{step - 1})) AS log_odds
          FROM test_files LEFT JOIN known_terms USING (doc_id) LEFT JOIN (
              SELECT term, ln(pos / sum(pos) OVER ()) - ln(neg / sum(neg) OVER ()) AS log_ratio FROM sums{step}
          ) USING (term)
          GROUP BY doc_id))"""


SEMI_SUPERVISED_NAIVE_BAYES = f"""{WEIGHTED}, {build_analysis_ctes("test_files", "new_")},
known_terms AS MATERIALIZED (SELECT * FROM new_terms WHERE term IN (SELECT term FROM vocabulary)),
soft0 AS (SELECT doc_id, 0::DOUBLE AS p FROM test_files WHERE false),
{",".join(map(_build_em_step_ctes, range(1, 7)))}
SELECT doc_id, log_odds, (log_odds > 0)::INTEGER AS prediction FROM soft6"""
