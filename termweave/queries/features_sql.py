"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.features`."""

from termweave.queries.text_sql import build_analysis_ctes

LABELED = "docs AS (SELECT *, (folder = 'pos')::INTEGER AS label FROM train_files WHERE folder IN ('pos', 'neg'))"
NEWEST_TERMS = "known AS (SELECT * FROM saved_terms WHERE model_id = (SELECT max(model_id) FROM saved_models))"


def build_tfidf_ctes(terms: str) -> str:
    """Build the ``vocabulary`` and ``weights`` CTEs from ``docs`` and the given term frequency table."""
    return f"""
vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
    FROM {terms} GROUP BY term),
weights AS (
    SELECT doc_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
    FROM {terms} JOIN vocabulary USING (term))"""


def build_chi2_cte(group_expr: str = "0") -> str:
    """Build the chi-squared ``scores`` CTE from ``docs`` and ``weights``, grouped by ``group_expr``."""
    return f"""
shares AS MATERIALIZED (
    SELECT doc_id, label, {group_expr} AS grp, avg(label) OVER (PARTITION BY {group_expr}) AS share FROM docs),
scores AS (
    SELECT *, (weight_pos + weight_neg) * share AS expected_pos,
           (weight_pos + weight_neg) * (1 - share) AS expected_neg,
           pow(weight_pos - expected_pos, 2) / expected_pos + pow(weight_neg - expected_neg, 2) / expected_neg AS chi2
    FROM (SELECT grp, share, term, sum(if(label = 1, weight, 0)) AS weight_pos,
                 sum(if(label = 0, weight, 0)) AS weight_neg
          FROM weights JOIN shares USING (doc_id) WHERE share > 0 AND share < 1 GROUP BY ALL)),
ranked AS MATERIALIZED (
    SELECT term, (row_number() OVER (ORDER BY round(chi2, 9) DESC, term) - 1)::INTEGER AS feature, chi2 FROM scores)"""


WEIGHTED = f"WITH {LABELED}, {build_analysis_ctes('docs')}, {build_tfidf_ctes('terms')}"
_SCORED = f"{WEIGHTED}, {build_chi2_cte()}"

PROFILE_CORPUS = f"""{WEIGHTED}
SELECT (SELECT count(*) FROM docs) AS n_docs, count(DISTINCT term) AS n_features, count(*) AS n_nonzero,
       ((SELECT count(*) FROM docs)::HUGEINT * count(DISTINCT term) * 8 // 1073741824)::BIGINT AS dense_gib
FROM terms"""

FIT_VOCABULARY = f"{WEIGHTED} SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df, idf FROM vocabulary"

TFIDF_FIT_TRANSFORM = f"{WEIGHTED} SELECT * FROM weights"

TFIDF_TRANSFORM = f"""WITH {build_analysis_ctes("test_files")}, {NEWEST_TERMS}
SELECT doc_id, term, raw / norm AS weight
FROM (SELECT doc_id, term, tf * idf AS raw, sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY doc_id)) AS norm
      FROM terms JOIN known USING (term))
WHERE norm > 0"""

VOCABULARY_COVERAGE = f"""{WEIGHTED}, {build_analysis_ctes("test_files", "new_")},
flagged AS (
    SELECT site, doc_id, term, tf, df IS NULL AS unseen, term LIKE '% %' AS is_pair
    FROM test_files LEFT JOIN new_terms USING (doc_id) LEFT JOIN vocabulary USING (term))
SELECT site, count(DISTINCT doc_id) AS n_docs,
       count(DISTINCT doc_id) - count(DISTINCT doc_id) FILTER (NOT unseen) AS n_blind,
       coalesce(sum(tf) FILTER (NOT is_pair), 0)::BIGINT AS n_stems,
       coalesce(sum(tf) FILTER (NOT is_pair AND unseen), 0)::BIGINT AS n_unseen_stems,
       coalesce(sum(tf) FILTER (is_pair), 0)::BIGINT AS n_pairs,
       coalesce(sum(tf) FILTER (is_pair AND unseen), 0)::BIGINT AS n_unseen_pairs,
       count(DISTINCT term) FILTER (unseen) AS n_new_terms,
       coalesce(sum(tf) FILTER (unseen), 0) / sum(tf) AS unseen_share
FROM flagged GROUP BY site"""

STEM_DRIFT = f"""WITH {LABELED}, {build_analysis_ctes("docs")}, {build_analysis_ctes("test_files", "new_")},
dated AS (
    SELECT doc_id, site, date_trunc('month', make_timestamp(epoch_us(modified_at)))::DATE AS month FROM test_files),
months AS (SELECT site, month, count(*) AS n_docs FROM dated GROUP BY ALL),
trained AS (
    SELECT site, stem, count(*) / sum(count(*)) OVER (PARTITION BY site) AS p
    FROM stems JOIN docs USING (doc_id) GROUP BY site, stem),
arrived AS (
    SELECT site, month, stem, count(*) / sum(count(*)) OVER (PARTITION BY site, month) AS q
    FROM new_stems JOIN dated USING (doc_id) GROUP BY site, month, stem),
parts AS (
    SELECT *, coalesce(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q)), p, q) / 2 AS part
    FROM (SELECT site, month, stem, p FROM trained JOIN months USING (site))
    FULL JOIN arrived USING (site, month, stem)),
drift AS (
    SELECT site, month, sum(part) AS divergence, first(stem ORDER BY round(part, 9) DESC, stem) AS top_stem
    FROM parts GROUP BY site, month HAVING count(p) > 0 AND count(q) > 0)
SELECT * FROM months LEFT JOIN drift USING (site, month)"""

CHI2_SCORES = f"{_SCORED} SELECT term, weight_pos, weight_neg, chi2 FROM scores"

SELECT_TOP_FEATURES = f"{_SCORED} SELECT * FROM ranked WHERE feature < 100000"

SELECTION_REPORT = f"""{_SCORED}
SELECT k, count(term) AS n_total, coalesce(sum(chi2), 0) AS chi2_total, count(*) FILTER (feature < k) AS n_selected,
       coalesce(sum(chi2) FILTER (feature < k), 0) AS chi2_selected,
       count(*) FILTER (feature < k AND term LIKE '% %') AS n_pairs, chi2_selected / nullif(chi2_total, 0) AS share
FROM (VALUES (100), (1000), (10000), (100000), (1000000)) sizes(k) LEFT JOIN ranked ON true GROUP BY k"""

BUILD_EXAMPLES = f"""{_SCORED}
SELECT doc_id, label, (SELECT least(count(*), 100000)::INTEGER FROM ranked) AS width,
       list(feature ORDER BY feature) AS indices, list(weight ORDER BY feature) AS weights
FROM weights JOIN ranked USING (term) JOIN docs USING (doc_id) WHERE feature < 100000 GROUP BY doc_id, label"""

SITE_KEYWORDS = f"""{WEIGHTED}, {build_chi2_cte("site")}
SELECT site, label, row_number() OVER (PARTITION BY site, label ORDER BY round(chi2, 9) DESC, term)::INTEGER AS rank,
       term, chi2
FROM (SELECT grp AS site, (weight_pos > expected_pos)::INTEGER AS label, term, chi2
      FROM scores WHERE round(chi2, 9) > 0)
QUALIFY rank <= 20"""

TOP_SEPARATING_WORDS = f"""
WITH docs AS (SELECT doc_id, text, quality AS label FROM documents JOIN labels USING (doc_id) WHERE quality IN (0, 1)),
{build_analysis_ctes("docs")},
words AS (SELECT doc_id, token AS term, count(*) AS tf FROM tokens GROUP BY ALL),
{build_tfidf_ctes("words")}, {build_chi2_cte()}
SELECT feature + 1 AS rank, term AS word, df, chi2 FROM ranked JOIN vocabulary USING (term) WHERE feature < 20"""
