"""A small edge-case dataset. All of its content, including the corrupted text, is synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termweave.functions.analyzer import ENGLISH_STOP_WORDS
from termweave.sources.tables import SCHEMAS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
WORDS_BY_CLASS = {
    "pos": "great superb loved charming delight".split(),
    "neg": "awful boring hated dreary mess".split(),
    None: "film plot actors running scenes story music the of and not".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "the of and",
    "<br /><p>",
    "?!. ...",
    "single",
    "a < b and c > d <open\nnext> <x\ry> <>",
    "Good.Bad don't re-use 3.5 a_b &amp; Mr. X won! Really?! . end",
    "\ufeffCAFÉ cafe\u0301 naïve\xa0word Жил 😀😀ing ～ ﬁled line\u2028break ٣ \x1cgroup\x85",
    "echo " * 50,
    "tick tock " * 30,
    "red green blue " * 4 + "blue green red " * 3,
    "x" * 3000 + "ing",
    "".join(f"w{a}{b} " for a in "bcdfghjklmnpqrtvw" for b in "bcdfghjklmnpqr") * 3,
]
EDGE_CASE_FILE_NAMES = [
    ".7.txt",
    "_u.txt",
    "007.txt",
    "7.txt",
    "7.v2.txt",
    "a+b %20.txt",
    "x,y.txt",
    "Zér",
    " pad .t",
    "a\nb.t",
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \r",
        "name,class",
        "7",
        "7,",
        ",1",
        '"7",1',
        "7;1",
        "  007, 0 \r",
        "7,1,extra",
        "nobody,1",
    ),
    *(
        f"d{i},{value}"
        for i, value in enumerate(
            "+1. .0 -0 1.0e+00 0.73 2 nan 1d 1e999 0x1 . 1e Infinity 1_0".split()
        )
    ),
    *("d20,1\u2028", "d21,１", "d22,\x0b1\f", "d23,1\xa0", "d24,1e-999", "d25 ,1"),
]


def timestamp_at_hour(hour: float) -> datetime:
    return START_TIME + timedelta(hours=hour)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet, replacing the rows of any table named in ``overrides``."""
    for name, rows in (build_tables() | overrides).items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def build_tables() -> dict[str, list[tuple]]:
    """Build skewed tables: one text, name, site, matrix column and edited file each make up a third of their table."""
    rng = random.Random(5)

    def random_text(folder):
        return (
            " ".join(
                rng.choices(
                    WORDS_BY_CLASS[folder] + WORDS_BY_CLASS[None], k=rng.randint(5, 40)
                )
            )
            + "."
        )

    def generate_docs(n):
        folders = rng.choices(["pos", "neg"], k=n)
        fixed_texts = [*EDGE_CASE_TEXTS, *["the same old copied story"] * (n // 3)]
        return zip(
            range(n),
            folders,
            fixed_texts
            + [random_text(folder) for folder in folders[len(fixed_texts) :]],
        )

    train = [
        (i, rng.choice("aab"), folder, f"{i}.txt", text, timestamp_at_hour(10))
        for i, folder, text in generate_docs(120)
    ]
    invalid_folders = [None, "Pos", "neg "]
    train += [
        (200 + i, "a", folder, "s.txt", "stray words", timestamp_at_hour(10))
        for i, folder in enumerate(invalid_folders)
    ]
    train += [
        (-5 - i, "one class", "pos", "o.txt", "lonely words", timestamp_at_hour(10))
        for i in range(6)
    ]
    train += [
        (
            2**40 + i,
            "no terms",
            ("pos", "neg")[i % 2],
            "e.txt",
            None,
            timestamp_at_hour(10),
        )
        for i in range(12)
    ]

    test, listing = [], []
    for i, folder, text in generate_docs(60):
        file_name = (
            EDGE_CASE_FILE_NAMES[i - 50]
            if i >= 50
            else f"note.{i}.txt" if i % 5 < 2 else f"d{i}.txt"
        )
        modified_hour = rng.randint(-48, 900)
        delay = rng.choice([0, 24, 24.001, 300])
        test.append(
            (
                i,
                rng.choice("abc"),
                file_name,
                text,
                timestamp_at_hour(modified_hour),
                timestamp_at_hour(modified_hour + delay),
            )
        )
        label_lag = rng.choice([-24.001, -24, 0, 50, 168, 168.001])
        listing += [
            (file_name, folder, timestamp_at_hour(modified_hour + delay + label_lag))
        ] * rng.choice([0, 1, 1, 1, 2])
    test.append(
        (
            99,
            "blank site",
            "old",
            None,
            datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
            timestamp_at_hour(0),
        )
    )
    listing += [
        ("d2.bak", folder, timestamp_at_hour(3))
        for folder in ("pos", "neg", "POS", None)
    ] + [("gone", "unsure", timestamp_at_hour(0))]

    names = [row[2].partition(".")[0] for row in test]
    prediction_files = {
        1: EDGE_CASE_LINES,
        2: [None, " "],
        2**40: ["note,1", "note,0"] * 40,
    }
    prediction_files |= {
        file_id: [f"{name},{rng.randint(0, 1)}" for name in rng.sample(names, 45)]
        for file_id in (3, 4, -1)
    }
    prediction_files[5] = prediction_files[4]
    lines = [
        (file_id, 3 * i, line, timestamp_at_hour(rng.random()))
        for file_id, file_lines in prediction_files.items()
        for i, line in enumerate(file_lines)
    ]

    contents = [
        None,
        b"",
        b"\xff",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xe2\x82",
        b"\xf4\x90\x80\x80",
    ]
    contents.append("\ufeffé😀\0".encode())
    uploads = [
        (
            i - 3,
            50 if i % 3 == 0 else rng.choice([*range(40, 70), 200, 300, 301, 302]),
            "u",
            rng.choice(["pos", "neg", "pos", "neg", "pos/old", None]),
            "u.txt",
            (
                contents[i // 2]
                if i < 2 * len(contents)
                else f"fresh {random_text(None)}".encode()
            ),
            i % 7 == 6,
            timestamp_at_hour(rng.choice([9, 10, 10, 11, 12])),
            timestamp_at_hour(rng.random()),
        )
        for i in range(90)
    ]

    weights = [
        None,
        0.0,
        -0.0,
        -1.0,
        math.nan,
        math.inf,
        *(rng.random() for _ in range(20)),
    ]
    cells = [
        (rng.randrange(70), max(0, rng.randrange(-10, 20)) * 2**31, rng.choice(weights))
        for _ in range(500)
    ]
    labels = [None, -1.0, 0.5, 2.0, math.nan, -0.0, *[0.0, 1.0] * 10]
    edge_case_vectors = [
        None,
        (None, [], []),
        (5, None, []),
        (5, [], None),
        (0, [], []),
        (5, [1], []),
        (5, [], []),
    ]
    edge_case_vectors += [
        (5, indices, [1.0, 2.0])
        for indices in ([None, 1], [1, None], [-1, 1], [1, 5], [1, 1], [2, 1])
    ]
    edge_case_vectors += [(40, [0, 33], [1.0, weight]) for weight in weights[:6]]
    vectors = [
        (
            30,
            sorted(rng.sample(range(i % 2 * 5, 25), 4)),
            [rng.random() for _ in range(4)],
        )
        for i in range(80)
    ]
    examples = [
        (i, float(i % 2), vector)
        for i, vector in enumerate(vectors + edge_case_vectors)
    ]
    examples += [(500 + i, label, vectors[0]) for i, label in enumerate(labels[:6])]

    coefs = {
        "great": 2.0,
        "love": 2.0,
        "aw": -2.0,
        "bore": -1.5,
        "film": None,
        "plot": 0.0,
        "tick tock": 0.3,
        "b": 1.0,
    }
    terms = [
        (model_id, term, 1.0 + model_id * len(term), coef)
        for model_id in (1, 3, 9)
        for term, coef in coefs.items()
    ]
    return {
        "train_files": train,
        "test_files": test,
        "folder_listing": listing,
        "prediction_lines": lines + rng.sample(lines, 30),
        "file_uploads": uploads + rng.sample(uploads, 10),
        "matrix_cells": cells,
        "matrix_labels": [(row, labels[row % len(labels)]) for row in range(5, 80)],
        "labeled_vectors": examples,
        "stop_words": [(word,) for word in sorted(ENGLISH_STOP_WORDS)],
        "saved_models": [(1, 0.0), (3, -0.1), (2, 0.5)],
        "saved_terms": [*terms, (3, "singl", 0.0, 4.0)],
        "documents": [(row[0], row[4]) for row in train],
        "labels": [
            (row[0], {"pos": 1, "neg": 0, "Pos": 2}.get(row[2])) for row in train[3:]
        ]
        + [(999, 1)],
        "pages": list(
            enumerate([*EDGE_CASE_TEXTS, "<<a>> <script>x</script> <", "<br />"])
        ),
    }
