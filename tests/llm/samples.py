"""Small synthetic corpora with common edge cases, and shared test helpers."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from termweave.llm.batches import as_arrow_schema
from tests.support import sample_dir

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "a\x00b \x00",
    "no\u00a0break é É 😀 \x1c \x85",
    "x" * 100_000 + " tail",
    "echo " * 3000,
    "tick tock " * 40 + "\n\nend \n",
]


def table(spark, rows, schema=DOCS_SCHEMA):
    arrow_schema = as_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def index_by_id(df):
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random lowercase words, some longer than 16 characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        "w" * (1 + n % 7 * 3 * (n % 5 == 0)) + str(n).translate(digits_to_letters)
        for n in word_ids
    ]


def read_sample_rows(name, size="sf0.01"):
    return pq.read_table(f"{sample_dir(size)}/{name}.parquet").to_pylist()


def read_sample_texts(size="sf0.01"):
    return {row["doc_id"]: row["text"] for row in read_sample_rows("documents", size)}


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
