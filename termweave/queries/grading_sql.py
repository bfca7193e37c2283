"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.grading`."""

from termweave.queries.text_sql import WHITESPACE_PATTERN

READ_TRUTH_LABELS = """
SELECT split_part(file_name, '.', 1) AS name, bool_and(folder = 'pos')::INTEGER AS label,
       count(DISTINCT folder) = 2 AS in_both
FROM folder_listing WHERE folder IN ('pos', 'neg') GROUP BY 1"""

READ_PREDICTIONS = rf"""
SELECT submission_id, line_no, split_part(bare, ',', 1) AS name,
       CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS prediction
FROM (SELECT DISTINCT submission_id, line_no, regexp_replace(line, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS bare,
             regexp_replace(split_part(bare, ',', 2), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS field
      FROM prediction_lines)
WHERE bare <> ''"""

_PARSED_CTES = f"""WITH truth AS ({READ_TRUTH_LABELS}), lines AS ({READ_PREDICTIONS}),
submissions AS (SELECT DISTINCT submission_id, (SELECT count(*) FROM truth) AS n_truth FROM prediction_lines),
answers AS (
    SELECT submission_id, name, arg_max(prediction, line_no) AS answer
    FROM lines WHERE prediction IN (0, 1) GROUP BY ALL),
sheets AS (
    SELECT submission_id, name, label, answer, coalesce(answer = label, false) AS is_right
    FROM (SELECT * FROM submissions, truth) LEFT JOIN answers USING (submission_id, name))"""

GRADE_SUBMISSIONS = f"""{_PARSED_CTES}
SELECT submission_id, n_truth, count(line_no) AS n_lines, count(line_no) FILTER (prediction IS NULL) AS n_malformed,
       count(line_no) FILTER (label IS NULL) AS n_unknown,
       count(prediction) - count(DISTINCT name) FILTER (prediction IS NOT NULL) AS n_duplicates,
       count(*) FILTER (prediction = label) AS n_correct, n_correct / nullif(n_truth, 0) AS accuracy
FROM submissions LEFT JOIN lines USING (submission_id) LEFT JOIN truth USING (name) GROUP BY submission_id, n_truth"""

UNKNOWN_PREDICTIONS = f"""{_PARSED_CTES}
SELECT submission_id, name, count(*) AS n_lines, min(line_no) AS first_line_no
FROM lines WHERE name NOT IN (SELECT name FROM truth) GROUP BY ALL"""

MISSING_PREDICTIONS = f"""{_PARSED_CTES}
SELECT submission_id, name, label, if(count(line_no) > 0, 'malformed', 'absent') AS reason
FROM sheets LEFT JOIN lines USING (submission_id, name)
GROUP BY submission_id, name, label HAVING count(prediction) = 0"""

SUBMISSION_LEADERBOARD = f"""{_PARSED_CTES}
SELECT * EXCLUDE (n_truth), (tp + tn) / nullif(n_truth, 0) AS accuracy,
       rank() OVER (ORDER BY tp + tn DESC)::INTEGER AS rank
FROM (SELECT submission_id, n_truth,
             count(*) FILTER (answer = 1 AND label = 1) AS tp, count(*) FILTER (answer = 1 AND label = 0) AS fp,
             count(*) FILTER (answer = 0 AND label = 0) AS tn, count(*) FILTER (answer = 0 AND label = 1) AS fn,
             count(name) FILTER (answer IS NULL) AS n_missing
      FROM submissions LEFT JOIN sheets USING (submission_id) GROUP BY ALL)"""

MAJORITY_VOTE = f"""{_PARSED_CTES}
SELECT name, count(*) AS n_votes, count(*) FILTER (answer = 1) AS n_positive, (avg(answer) > 0.5)::INTEGER AS prediction
FROM answers GROUP BY name"""

COMPARE_SUBMISSIONS = f"""{_PARSED_CTES}
SELECT x.submission_id AS submission_a, y.submission_id AS submission_b,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS neither,
       pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS statistic
FROM submissions x JOIN submissions y ON x.submission_id < y.submission_id
LEFT JOIN sheets a ON a.submission_id = x.submission_id
LEFT JOIN sheets b ON b.submission_id = y.submission_id AND b.name = a.name
GROUP BY 1, 2"""
