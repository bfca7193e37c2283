import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termweave.llm import jaccard, queries
from termweave.llm.components import connected_components
from termweave.llm.jaccard import jaccard_components, deduplicate_by_component
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    lower_ascii,
    prose,
    read_sample_texts,
    table,
    words_of,
)
from tests.support import assert_same_rows, sample_dir


def brute_force_components(texts, width=5, percent=80):
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` by comparing all pairs of texts."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(lower_ascii(text))
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    neighbors = {doc_id: [] for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (overlap := len(shingles[a] & shingles[b])) and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component_ids = {}
    for root in sorted(texts):
        queue = [root]
        for doc_id in queue:
            if doc_id not in component_ids:
                component_ids[doc_id] = root
                queue += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in texts
    ]


def build_near_duplicate_corpus():
    """Build one large cluster near the threshold, small clusters, a long chain, exact duplicates and templated texts."""
    rng = random.Random(2)

    def perturb(words):
        words = words[rng.randrange(4) :]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["p", "q", str(rng.random())])
        return words

    cluster_base = prose(rng, 90)
    chain = prose(rng, 500)
    template = prose(rng, 44)
    texts = [perturb(cluster_base) for _ in range(120)] + [cluster_base] * 30
    texts += [
        perturb(base)
        for base in (prose(rng, rng.randint(6, 200)) for _ in range(20))
        for _ in range(3)
    ]
    texts += [chain[start : start + 104] for start in range(0, 400, 8)]
    texts += [
        template + prose(rng, n_extra) for n_extra in (4, 4, 5, 5, 6, 6, 10, 10, 11, 11)
    ]
    texts += [template[::-1] + prose(rng, n_extra) for n_extra in (0, 10, 10, 10)]
    texts += [prose(rng, 60, vocabulary=2) for _ in range(30)] + [
        (long_doc := prose(rng, 20_000)),
        long_doc[900:],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-100, 10**12, 10**9), len(texts)), texts))


def assert_matches_brute_force(spark, count_links, similarity, **block_limits):
    texts = build_near_duplicate_corpus()
    actual = jaccard_components(
        table(spark, texts.items()),
        count_links=count_links,
        **similarity,
        **block_limits,
    )
    assert_same_rows(
        actual.drop("n_rows"),
        [row[: 3 + count_links] for row in brute_force_components(texts, **similarity)],
    )


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize(
    "similarity", [{}, {"width": 2, "percent": 55}, {"percent": 100}], ids=str
)
def test_matches_brute_force_with_many_blocks(
    spark, monkeypatch, similarity, count_links
):
    monkeypatch.setattr(jaccard, "PANEL_COLUMNS", 50)
    assert_matches_brute_force(
        spark, count_links, similarity, block_rows=12, block_bytes=30_000
    )


def test_matches_brute_force_without_broadcasts(spark, as_if_large):
    assert_matches_brute_force(spark, True, {}, block_rows=40)


def test_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_multiply = jaccard._multiply
    row_counts = []
    monkeypatch.setattr(
        jaccard,
        "_multiply",
        lambda *args: row_counts.append(args[0].count()) or original_multiply(*args),
    )

    def count_processed_rows(n_docs):
        rng, texts = random.Random(n_docs), []
        for _ in range(n_docs):
            edits = {
                rng.randrange(150): str(rng.random()) for _ in range(rng.randint(2, 5))
            }
            texts.append(
                " ".join(edits.get(position, f"w{position}") for position in range(150))
            )
        texts.append(" ".join(f"w{position}" for position in range(150)))
        row_counts.clear()
        jaccard_components(
            table(spark, enumerate(texts)), count_links=False, block_rows=100
        )
        return sum(row_counts)

    assert count_processed_rows(4000) < 6 * count_processed_rows(1000)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(9)]
    docs = table(
        spark,
        [
            (1, " ".join(words)),
            (2, " ".join(words[:8]).upper()),
            (3, " ".join(words[2:])),
        ],
    )
    assert {
        doc_id: row.component_id
        for doc_id, row in index_by_id(jaccard_components(docs)).items()
    } == {1: 1, 2: 1, 3: 3}


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (6, "A  b"),
        (7, None),
        (7, "c"),
        (8, None),
        (9, None),
        (None, "d"),
    ]
    docs = table(spark, rows).withColumns(
        {"component_id": F.lit("mine"), "stays": F.lit(0), "row": F.lit(1)}
    )
    deduplicated = deduplicate_by_component(docs, jaccard_components(docs))
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        [(*row, "mine", 0, 1) for row in [(5, "a b"), (7, "c"), (8, None), (9, None)]],
    )


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2000) for leaf in range(1000, 1200)),
        (1000, 2000),
        (7, 7),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in [*range(1000, 1200), 2000]
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "node long, other long")), expected
    )


def test_query_on_sample_data(spark):
    expected = [row[:3] for row in brute_force_components(read_sample_texts())]
    assert_same_rows(queries.jaccard_join(spark, sample_dir("sf0.01")), expected)
