"""Parse prediction files and grade them against the ground truth.

Lines are first aggregated by submission and name, so downstream joins see each name once per submission however
many duplicates a file contains.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import trim_whitespace
from termweave.operators.joins import member_block_id, with_member_list
from termweave.operators.measured import checkpoint, materialize

_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw ``line`` into ``name`` and ``prediction`` columns.

    A blank line has a null name. A line whose second field is not a finite decimal number is malformed and has a null
    prediction. Quotes and headers get no special handling, and extra fields are ignored.
    """
    fields = F.split(F.nullif(trim_whitespace("line"), F.lit("")), ",", 3)
    number = F.regexp_extract(
        trim_whitespace(F.get(fields, 1)), _DECIMAL_NUMBER_PATTERN, 0
    ).try_cast("double")
    return lines.withColumns(
        {
            "name": F.get(fields, 0),
            "prediction": F.when(F.abs(number) < math.inf, number),
        }
    )


def parse_distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines, then parse them."""
    return parse_lines(lines.select("submission_id", "line_no", "line").distinct())


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("name IS NOT NULL AND prediction IS NULL").select(
        "submission_id", "line_no", "line"
    )


def aggregate_predictions(parsed: DataFrame) -> DataFrame:
    """Aggregate predictions by submission and name. ``answer`` is the last prediction that is exactly 0 or 1.

    Blank lines produce a row with a null name and zero counts, so a submission with only blank lines is still graded.
    """
    return parsed.groupBy("submission_id", "name").agg(
        F.expr("count(name) AS n_lines"),
        F.expr("count(prediction) AS n_numbers"),
        F.expr("count_if(prediction = 0) AS n_zeros"),
        F.expr("count_if(prediction = 1) AS n_ones"),
        F.expr("min(line_no) AS first_line_no"),
        F.expr(
            "int(max_by(prediction, if(prediction = 0 OR prediction = 1, line_no, NULL))) AS answer"
        ),
    )


def with_labels(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Add the ground-truth ``label``, null for unknown names. The result is the ``labelled`` input used below."""
    return predictions.join(truth.select("name", "label"), "name", "left")


def truth_count(truth: DataFrame) -> Column:
    return truth.select(F.count("*")).scalar()


def line_counts(labelled: DataFrame) -> DataFrame:
    """Count total, malformed, unknown, duplicate and correct lines per submission."""
    return labelled.groupBy("submission_id").agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_lines - n_numbers) AS n_malformed"),
        F.expr("sum(if(label IS NULL, n_lines, 0)) AS n_unknown"),
        F.expr("sum(greatest(n_numbers - 1, 0)) AS n_duplicates"),
        F.expr(
            "sum(CASE label WHEN 1 THEN n_ones WHEN 0 THEN n_zeros ELSE 0 END) AS n_correct"
        ),
    )


def grade_accuracy(labelled: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute accuracy as correct lines / ground-truth names. Missing names are wrong; duplicates count each time."""
    counts = line_counts(labelled)
    with_truth_count = counts.select(
        "submission_id", truth_count(truth).alias("n_truth"), *counts.columns[1:]
    )
    return with_truth_count.withColumn("accuracy", F.try_divide("n_correct", "n_truth"))


def unknown_predictions(labelled: DataFrame) -> DataFrame:
    """Return ``(submission_id, name, n_lines, first_line_no)`` for predicted names absent from the ground truth."""
    unknown = labelled.filter("name IS NOT NULL AND label IS NULL")
    return unknown.select("submission_id", "name", "n_lines", "first_line_no")


def missing_predictions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Return ``(submission_id, name, label, reason)`` for ground-truth names a submission has no numeric value for.

    For each name, takes the set difference of all submissions and those that answered it, so only the missing pairs
    are exploded into rows.
    """
    predictions = checkpoint(predictions.select("submission_id", "name", "n_numbers"))
    submissions = materialize(predictions.select("submission_id").distinct())
    submission_id = F.col("submission_id")
    submissions_by_name = (
        predictions.filter("name IS NOT NULL")
        .groupBy("name", member_block_id(submissions, submission_id))
        .agg(
            F.collect_list(F.when(F.col("n_numbers") > 0, submission_id)).alias(
                "answered"
            ),
            F.collect_list(F.when(F.col("n_numbers") == 0, submission_id)).alias(
                "garbled"
            ),
        )
    )
    names = with_member_list(
        truth.select("name", "label"), submissions, submission_id
    ).join(submissions_by_name, ["name", "block"], "left")
    missing = names.withColumn(
        "submission_id",
        F.expr("explode(array_except(roster, coalesce(answered, array())))"),
    )
    return missing.selectExpr(
        "submission_id",
        "name",
        "label",
        "if(array_contains(garbled, submission_id), 'malformed', 'absent') AS reason",
    )
