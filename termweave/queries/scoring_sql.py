"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.scoring`."""

from termweave.queries.features_sql import NEWEST_TERMS, TFIDF_TRANSFORM
from termweave.queries.grading_sql import GRADE_SUBMISSIONS, READ_TRUTH_LABELS
from termweave.queries.text_sql import build_analysis_ctes


def _build_scores_sql(clean: bool = True) -> str:
    """Build the query that scores every test document with every saved model."""
    return f"""WITH {build_analysis_ctes("test_files", clean=clean)},
products AS (
    SELECT model_id, doc_id, sum(tf * idf * coef) / nullif(sqrt(sum(pow(tf * idf, 2))), 0) AS product
    FROM terms JOIN saved_terms USING (term) GROUP BY ALL)
SELECT model_id, model_id = max(model_id) OVER () AS is_newest, doc_id, site, modified_at, received_at,
       split_part(file_name, '.', 1) AS name, intercept + coalesce(product, 0) AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM (SELECT * FROM test_files, saved_models) LEFT JOIN products USING (model_id, doc_id)"""


SCORED_CTES = f"""WITH all_scores AS ({_build_scores_sql()}), truth AS ({READ_TRUTH_LABELS}),
scored AS (SELECT * FROM all_scores WHERE is_newest),
graded AS (SELECT * FROM scored JOIN truth USING (name))"""

SCORE_DOCUMENTS = (
    f"{SCORED_CTES} SELECT doc_id, name, margin, probability, prediction FROM scored"
)

WRITE_PREDICTIONS = rf"""{SCORED_CTES}
SELECT name || ',' || prediction AS line FROM scored WHERE NOT regexp_matches(name, '[,\r\n]')"""

EXPORT_PREDICTIONS = (
    f"SELECT line, count(*) AS n_copies FROM ({WRITE_PREDICTIONS}) GROUP BY line"
)

COMPARE_SAVED_MODELS = f"""{SCORED_CTES}
SELECT scored.site, count(*) AS n_docs, count(*) FILTER (scored.prediction > earlier.prediction) AS n_to_positive,
       count(*) FILTER (scored.prediction < earlier.prediction) AS n_to_negative,
       n_to_positive + n_to_negative AS n_disagree, n_disagree / n_docs AS disagree_share
FROM scored JOIN all_scores earlier USING (doc_id)
WHERE earlier.model_id = (SELECT model_id FROM saved_models ORDER BY 1 DESC LIMIT 1 OFFSET 1) GROUP BY 1"""

GRADE_SAVED_MODEL = f"""
WITH prediction_lines AS (
    SELECT 0 AS submission_id, row_number() OVER () AS line_no, line FROM ({WRITE_PREDICTIONS})
    UNION ALL SELECT 0, 0, '')
SELECT * EXCLUDE (submission_id, n_malformed) FROM ({GRADE_SUBMISSIONS})"""

EXPLAIN_PREDICTIONS = f"""WITH {NEWEST_TERMS}
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(abs(weight * coef), 9) DESC, term)::INTEGER AS rank,
       term, weight * coef AS contribution
FROM ({TFIDF_TRANSFORM}) JOIN known USING (term) WHERE coef <> 0 QUALIFY rank <= 5"""

CLEANING_EFFECT = f"""{SCORED_CTES}
SELECT scored.site, count(*) AS n_docs, count(*) FILTER (raw.prediction > scored.prediction) AS n_to_positive,
       count(*) FILTER (raw.prediction < scored.prediction) AS n_to_negative,
       avg(abs(raw.margin - scored.margin)) AS mean_shift
FROM scored JOIN ({_build_scores_sql(clean=False)}) raw USING (model_id, doc_id) GROUP BY 1"""

MODEL_METRICS = f"""{SCORED_CTES},
placed AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY round(margin, 9))
              + (count(*) OVER (PARTITION BY model_id, round(margin, 9)) - 1) / 2 AS mid_rank
    FROM all_scores JOIN truth USING (name))
SELECT model_id,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       avg((prediction = label)::INTEGER) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       avg(ln(1 + exp((1 - 2 * label) * margin))) AS log_loss,
       (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM saved_models LEFT JOIN placed USING (model_id) GROUP BY model_id"""

THRESHOLD_CURVE = f"""{SCORED_CTES}
SELECT step, threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (), 0) AS recall,
       fp / nullif(max(fp) OVER (), 0) AS fpr
FROM (SELECT DISTINCT dense_rank() OVER falling AS step, round(margin, 6) AS threshold,
             (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp
      FROM graded WINDOW falling AS (ORDER BY round(margin, 6) DESC))"""

CALIBRATION_BINS = f"""{SCORED_CTES}
SELECT least(floor(10 * probability), 9)::INTEGER AS bin, count(*) AS n_docs, sum(label)::BIGINT AS n_positive,
       avg(probability) AS mean_probability, avg(label) AS positive_share
FROM graded GROUP BY 1"""

WORST_ERRORS = f"""{SCORED_CTES}
SELECT site, label,
       row_number() OVER (PARTITION BY site, label ORDER BY round(abs(margin), 9) DESC, doc_id)::INTEGER AS rank,
       doc_id, name, margin
FROM graded WHERE prediction <> label QUALIFY rank <= 10"""
