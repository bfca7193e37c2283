"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.text`, plus shared text analysis CTEs."""

from termweave.functions.porter import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    RESIDUAL_SUFFIXES,
    PLURAL_SUFFIXES,
)

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"
CLEANED_TEXT_EXPR = rf"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''),
    '<[^>\n]*>', ' ', 'g'), '[0-9]+', ' ', 'g'), '[\x22-\x2d\x2f\x3a-\x3e\x40\x5b-\x60\x7b-\x7e]', ' ', 'g'),
    '{WHITESPACE_PATTERN}+', ' ', 'g')"""


def _cv_pattern_expr(word: str) -> str:
    y_marked_expr = rf"regexp_replace({word}, '(^|[aeiouy])y', '\1c', 'g')"
    return f"regexp_replace(regexp_replace({y_marked_expr}, '[^aeiouy]', 'c', 'g'), '[aeiouy]', 'v', 'g')"


def _measure_expr(word: str) -> str:
    return f"len(regexp_extract_all({_cv_pattern_expr(word)}, 'vc'))"


def _is_short_expr(word: str) -> str:
    return f"({_measure_expr(word)} = 1 AND {_cv_pattern_expr(word)} LIKE '%cvc' AND right({word}, 1) NOT IN ('w', 'x', 'y'))"


def _build_replace_suffix_sql(
    words_sql: str, rules: dict[str, str], min_measure: int
) -> str:
    when_clauses = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
    return f"""
    SELECT token, CASE WHEN suffix <> '' AND {_measure_expr("base")} >= {min_measure}
                            AND (suffix <> 'ion' OR right(base, 1) IN ('s', 't'))
                       THEN base || CASE suffix {when_clauses} END ELSE w END AS w
    FROM (SELECT *, regexp_extract(w, '({"|".join(rules)})$') AS suffix, left(w, length(w) - length(suffix)) AS base
          FROM ({words_sql}))"""


def _build_porter_stem_sql(tokens_table: str) -> str:
    words_sql = _build_replace_suffix_sql(
        f"SELECT DISTINCT token, token AS w FROM {tokens_table}", PLURAL_SUFFIXES, 0
    )
    words_sql = f"""
    SELECT token, CASE WHEN w LIKE '%eed' THEN if({_measure_expr("left(w, -3)")} > 0, left(w, -1), w)
                       WHEN base = w OR {_cv_pattern_expr("base")} NOT LIKE '%v%' THEN w
                       WHEN right(base, 2) IN ('at', 'bl', 'iz') OR {_is_short_expr("base")} THEN base || 'e'
                       WHEN {_cv_pattern_expr("base")} LIKE '%cc' AND right(base, 2) = repeat(right(base, 1), 2)
                            AND right(base, 1) NOT IN ('l', 's', 'z') THEN left(base, -1)
                       ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM ({words_sql}))"""
    words_sql = f"""
    SELECT token, if(w LIKE '%y' AND {_cv_pattern_expr("left(w, -1)")} LIKE '%v%', left(w, -1) || 'i', w) AS w FROM ({words_sql})"""
    words_sql = _build_replace_suffix_sql(
        _build_replace_suffix_sql(
            _build_replace_suffix_sql(words_sql, DOUBLE_SUFFIXES, 1),
            DERIVATIONAL_SUFFIXES,
            1,
        ),
        RESIDUAL_SUFFIXES,
        2,
    )
    words_sql = f"""
    SELECT token, if(w LIKE '%e' AND {_measure_expr("base")} > 0 AND NOT {_is_short_expr("base")}, base, w) AS w
    FROM (SELECT *, left(w, -1) AS base FROM ({words_sql}))"""
    return f"""
    SELECT token, CASE WHEN length(token) <= 2 THEN token
                       WHEN w LIKE '%ll' AND {_measure_expr("w")} > 1 THEN left(w, -1) ELSE w END AS stem
    FROM ({words_sql})"""


def build_analysis_ctes(docs_table: str, prefix: str = "", clean: bool = True) -> str:
    """Build the ``tokens``, ``stems``, ``pairs`` and ``terms`` CTEs from a ``(doc_id, text)`` table."""
    text_expr = CLEANED_TEXT_EXPR if clean else "text"
    return f"""
{prefix}tokens AS MATERIALIZED (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1)::INTEGER AS pos, token
    FROM (SELECT doc_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
          FROM (SELECT doc_id,
                       regexp_split_to_array(regexp_replace(lower({text_expr}), '[?!.]', '', 'g'), '{WHITESPACE_PATTERN}+') AS pieces
                FROM {docs_table}))
    WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)),
{prefix}stems AS MATERIALIZED (
    SELECT doc_id, pos, stem, count(*) OVER (PARTITION BY doc_id, stem) AS uses,
           count(*) OVER (PARTITION BY doc_id) AS n
    FROM {prefix}tokens JOIN ({_build_porter_stem_sql(f"{prefix}tokens")}) USING (token)),
{prefix}pairs AS (
    SELECT *, log2(ratio) AS pmi, row_number() OVER (PARTITION BY doc_id ORDER BY ratio DESC, w1, w2)::INTEGER AS rank
    FROM (SELECT a.doc_id, a.stem AS w1, b.stem AS w2, count(*) AS n12, count(*) * a.n / (a.uses * b.uses) AS ratio
          FROM {prefix}stems a JOIN {prefix}stems b ON b.doc_id = a.doc_id AND b.pos = a.pos + 1
          GROUP BY a.doc_id, a.stem, b.stem, a.n, a.uses, b.uses)),
{prefix}terms AS (
    SELECT DISTINCT doc_id, stem AS term, uses AS tf FROM {prefix}stems
    UNION ALL SELECT doc_id, w1 || ' ' || w2, 1 FROM {prefix}pairs WHERE rank <= 20)"""


_ANALYSIS_CTES = "WITH " + build_analysis_ctes("train_files")
_NGRAMS_CTE = """runs AS (
    SELECT doc_id, n, stem AS w1, lead(stem) OVER reading AS w2, lead(stem, 2) OVER reading AS w3,
           uses AS n1, lead(uses) OVER reading AS n2, lead(uses, 2) OVER reading AS n3
    FROM stems WINDOW reading AS (PARTITION BY doc_id ORDER BY pos))"""

CLEAN_TEXT = f"SELECT doc_id, {CLEANED_TEXT_EXPR} AS cleaned FROM train_files"

STRIP_PAGE_TAGS = r"""
SELECT page_id, regexp_replace(coalesce(html, ''), '<[^>\n]*>', ' ', 'g') AS text,
       len(regexp_extract_all(coalesce(html, ''), '<[^>\n]*>')) AS n_tags
FROM pages"""

SPLIT_SENTENCES = rf"""
SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS sent_pos, unnest(pieces) AS sentence
FROM (SELECT doc_id,
             string_split(regexp_replace(trim(cleaned, ' '), '([.?!]) ', '\1' || chr(10), 'g'), chr(10)) AS pieces
      FROM ({CLEAN_TEXT}) WHERE trim(cleaned, ' ') <> '')"""

TOKENIZE = f"{_ANALYSIS_CTES} SELECT doc_id, pos, token FROM tokens"

STEM_CORPUS = f"""{_ANALYSIS_CTES}
SELECT doc_id, coalesce(string_agg(stem, ' ' ORDER BY pos), '') AS stems, count(stem) AS n_stems
FROM train_files LEFT JOIN stems USING (doc_id) GROUP BY doc_id"""

STEM_FAMILIES = f"""{_ANALYSIS_CTES}
SELECT stem, count(*) AS n_words, sum(occurrences)::BIGINT AS occurrences,
       first(token ORDER BY occurrences DESC, token) AS commonest_word
FROM (SELECT stem, token, count(*) AS occurrences FROM stems JOIN tokens USING (doc_id, pos) GROUP BY ALL)
GROUP BY stem"""

BIGRAM_PMI = f"{_ANALYSIS_CTES} SELECT doc_id, w1, w2, n12, pmi FROM pairs"

TOP_COLLOCATIONS = (
    f"{_ANALYSIS_CTES} SELECT doc_id, rank, w1, w2, pmi FROM pairs WHERE rank <= 20"
)

FREQUENT_COLLOCATIONS = f"""{_ANALYSIS_CTES}
SELECT doc_id, place::INTEGER AS rank, w1, w2, n12, pmi
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY rank) AS place FROM pairs WHERE n12 >= 3)
WHERE place <= 20"""

TRIGRAM_COLLOCATIONS = f"""{_ANALYSIS_CTES}, {_NGRAMS_CTE},
triples AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY doc_id, w1, w2, w3) AS n123,
           count(*) OVER (PARTITION BY doc_id, w1, w2) AS n12, count(*) OVER (PARTITION BY doc_id, w1, w3) AS n13
    FROM runs),
cells AS (
    SELECT doc_id, w1, w2, w3, n123,
           unnest([n123, n12 - n123, n13 - n123, n23 - n123, n1 - n12 - n13 + n123, n2 - n12 - n23 + n123,
                   n3 - n13 - n23 + n123, n - n1 - n2 - n3 + n12 + n13 + n23 - n123]) AS observed,
           n * unnest([p * q * r, p * q * (1 - r), p * (1 - q) * r, (1 - p) * q * r, p * (1 - q) * (1 - r),
                       (1 - p) * q * (1 - r), (1 - p) * (1 - q) * r, (1 - p) * (1 - q) * (1 - r)]) AS expected
    FROM (SELECT t.*, tail.n12 AS n23, n1 / n AS p, n2 / n AS q, n3 / n AS r
          FROM triples t JOIN pairs tail ON tail.doc_id = t.doc_id AND tail.w1 = t.w2 AND tail.w2 = t.w3
          WHERE n123 >= 3)),
scored AS (
    SELECT doc_id, w1, w2, w3, n123, sum(pow(observed - expected, 2) / expected) AS chi2
    FROM cells WHERE expected <> 0 GROUP BY ALL)
SELECT * FROM scored
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY printf('%.8e', chi2)::DOUBLE DESC, w1, w2, w3) <= 200"""

EXTRACT_TERMS = f"{_ANALYSIS_CTES} SELECT doc_id, term, tf FROM terms"

NGRAM_COUNTS = f"""{_ANALYSIS_CTES}, {_NGRAMS_CTE}
SELECT n, ngram, count(*) AS occurrences, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, 2 AS n, w1 || ' ' || w2 AS ngram FROM runs
      UNION ALL SELECT doc_id, 3, w1 || ' ' || w2 || ' ' || w3 FROM runs)
WHERE ngram IS NOT NULL GROUP BY ALL"""

CORPUS_COLLOCATIONS = f"""{_ANALYSIS_CTES},
totals AS (SELECT stem, count(*) AS uses FROM stems GROUP BY stem),
together AS (SELECT w1, w2, sum(n12)::BIGINT AS n12, count(*) AS n_docs FROM pairs GROUP BY w1, w2)
SELECT together.*, log2(n12 * (SELECT count(*) FROM stems) / (a.uses * b.uses)) AS pmi
FROM together JOIN totals a ON a.stem = w1 JOIN totals b ON b.stem = w2 WHERE n12 >= 3"""
