"""DuckDB SQL that reproduces the final output of the queries in :mod:`termweave.queries.streams`."""

from termweave.queries.features_sql import WEIGHTED
from termweave.queries.grading_sql import GRADE_SUBMISSIONS
from termweave.queries.scoring_sql import SCORED_CTES

STREAM_SCORE_DOCUMENTS = (
    f"{SCORED_CTES} SELECT doc_id, name, margin, prediction FROM scored"
)

STREAM_DAILY_CLASSES = f"""{SCORED_CTES}
SELECT site, make_timestamp(epoch_us(modified_at))::DATE AS day, count(*) AS n_docs,
       sum(prediction)::BIGINT AS n_positive, avg(probability) AS mean_probability,
       count(*) FILTER (epoch_us(received_at) - epoch_us(modified_at) > 86400000000) AS n_late
FROM scored GROUP BY 1, 2"""

STREAM_VOCABULARY = f"""{WEIGHTED}
SELECT term, count(*) FILTER (label = 1) AS df_pos, count(*) FILTER (label = 0) AS df_neg, idf
FROM terms JOIN docs USING (doc_id) JOIN vocabulary USING (term) GROUP BY term, idf"""

STREAM_GRADE_SUBMISSIONS = (
    f"SELECT submission_id, n_lines, n_correct, accuracy FROM ({GRADE_SUBMISSIONS})"
)

STREAM_MATCH_TRUTH = f"""{SCORED_CTES}
SELECT doc_id, name, prediction, bool_and(folder = 'pos')::INTEGER AS label, prediction = label AS is_correct
FROM scored JOIN folder_listing entry ON split_part(entry.file_name, '.', 1) = name
WHERE folder IN ('pos', 'neg')
  AND (epoch_us(entry.received_at) - epoch_us(scored.received_at)) BETWEEN -24 * 3600000000 AND 168 * 3600000000
GROUP BY doc_id, name, prediction"""
