import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termweave.llm import queries
from termweave.llm.url_rules import classify_urls, mine_rules, create_rules_df
from tests.llm.samples import index_by_id, uses_python_udf, read_sample_rows, table
from tests.support import assert_same_rows, sample_dir

LABELLED_URLS_SCHEMA = "url string, is_unwanted boolean"
PAGES_SCHEMA = "page_id long, url string"


def build_labelled_urls():
    """Build synthetic URLs with 3% label noise. Host ``spam`` is unwanted, as is host ``free`` with path ``prize``."""
    rng, rows = random.Random(8), []
    for i in range(900):
        host = rng.choice(["free", "spam", "news", "wiki"])
        path = rng.choice(["prize", "books", "maps"])
        is_unwanted = host == "spam" or (host, path) == ("free", "prize")
        rows.append(
            (
                f"http://{host}.example.org/{path}/{i}",
                is_unwanted != (rng.random() < 0.03),
            )
        )
    return rows


def expected_rule_verdict(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.LISTED_URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        table(
            spark,
            [*build_labelled_urls() * 2, (None, True), ("http://x.example/", None)],
            LABELLED_URLS_SCHEMA,
        )
    )


def test_mined_rules_match_brute_force(mined):
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, is_unwanted in build_labelled_urls():
        _, _, host, path, _ = url.split("/")
        tokens = sorted([*(f"host:{part}" for part in host.split(".")), f"path:{path}"])
        for itemset in (
            " ".join(combo) for n in (1, 2, 3) for combo in combinations(tokens, n)
        ):
            total_counts[itemset] += 1
            unwanted_counts[itemset] += is_unwanted
    expected = [
        (tokens, n, n / total_counts[tokens])
        for tokens, n in unwanted_counts.items()
        if n >= max(10, 0.9 * total_counts[tokens])
    ]
    assert "host:free path:prize" in [rule[0] for rule in expected]
    assert_same_rows(mined.select("tokens", "support", "confidence"), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_longest_matching_listed_rule_takes_precedence(spark, mined, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    cases = {
        None: ("", "", None, "allow"),
        "spam.example.org/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.COM/en/A?b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.b.example.com/en/#://www.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://É.example.com?/en/": ("É.example.com", "", None, "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "x://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://spam.example.com/EN/": ("spam.example.com", "/EN/", "com/", "allow"),
        "x://spam.example.org/": ("spam.example.org", "/", None, "block"),
        "x://free.test/Prize": ("free.test", "/Prize", None, "block"),
        "x://free.test/books": ("free.test", "/books", None, "allow"),
        "x://" + "a." * 50_000: ("a." * 50_000, "", None, "allow"),
    }
    pages = table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA).withColumns(
        {"host": F.lit(1), "tokens": F.lit(2)}
    )
    classified = classify_urls(
        pages, create_rules_df(spark, queries.LISTED_URL_RULES), mined
    )
    expected = [(url, *verdict, 2) for url, verdict in cases.items()] * 2
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict", "tokens"), expected
    )


def test_rule_count_is_bounded_for_urls_with_many_frequent_tokens(spark):
    path = "/".join("".join(pair) for pair in combinations("abcdefghijkl", 2))
    rules = mine_rules(
        table(
            spark,
            [(f"x://spam.test/{path}/{i}", True) for i in range(30)],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert 0 < rules.count() < 200


def test_blocks_host_regardless_of_path_length(spark):
    # Synthetic test URLs.
    path = "/".join("".join(pair) for pair in combinations("abcdefghijkl", 2))
    rules = mine_rules(
        table(
            spark,
            [(f"x://spam.test/{path}/{i}", True) for i in range(30)],
            LABELLED_URLS_SCHEMA,
        )
    )
    classified = index_by_id(
        classify_urls(
            table(spark, [(1, "x://spam.test/other")], PAGES_SCHEMA),
            create_rules_df(spark, []),
            rules,
        )
    )
    assert (classified[1].verdict, classified[1].mined_rule) == ("block", "host:spam")


def test_classification_matches_brute_force_for_long_and_short_urls(spark):
    """Use synthetic URLs of 3 to 16 tokens; those containing ``{a, b, c}`` or ``{d, e}`` are mostly unwanted."""
    rng = random.Random(5)
    rows = []
    itemsets = []
    total_counts = Counter()
    unwanted_counts = Counter()
    for i in range(600):
        words = set(rng.sample("abcdefghijklmnopqr", rng.randint(2, 15)))
        is_unwanted = (words >= set("abc") or words >= set("de")) != (
            rng.random() < 0.03
        )
        rows.append((f"x://site/{'/'.join(sorted(words))}/{i}", is_unwanted))
        tokens = sorted(["host:site", *(f"path:{word}" for word in words)])
        itemsets.append(
            [" ".join(combo) for n in (1, 2, 3) for combo in combinations(tokens, n)]
        )
        total_counts.update(itemsets[i])
        unwanted_counts.update(itemsets[i] * is_unwanted)
    rules = {
        tokens: n / total_counts[tokens]
        for tokens, n in unwanted_counts.items()
        if n >= 10 and n / total_counts[tokens] >= 0.9
    }
    assert {"path:a path:b path:c", "path:d path:e"} <= rules.keys()
    best_rules = [
        min(
            rules.keys() & url_itemsets,
            key=lambda rule: (-rules[rule], len(rule), rule),
            default=None,
        )
        for url_itemsets in itemsets
    ]
    expected = [
        (i, "block" if rule else "allow", rule, rules.get(rule))
        for i, rule in enumerate(best_rules)
    ]

    pages = table(spark, [(i, url) for i, (url, _) in enumerate(rows)], PAGES_SCHEMA)
    classified = classify_urls(
        pages,
        create_rules_df(spark, []),
        mine_rules(table(spark, rows, LABELLED_URLS_SCHEMA)),
    )
    assert_same_rows(
        classified.select("page_id", "verdict", "mined_rule", "confidence"), expected
    )


def test_empty_tables(spark):
    mined_rules = mine_rules(table(spark, [], LABELLED_URLS_SCHEMA))
    listed_rules = create_rules_df(spark, [])
    assert (
        index_by_id(
            classify_urls(
                table(spark, [(1, "x://a/")], PAGES_SCHEMA), listed_rules, mined_rules
            )
        )[1].verdict
        == "allow"
    )
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), listed_rules, mined_rules
        ).collect()
        == []
    )


def test_query_on_sample_data(spark):
    """The sample labels are independent of the URLs, so all mined rules must be pruned."""
    classified = queries.url_filter(spark, sample_dir("sf0.1"))
    expected = [
        (page["page_id"], *expected_rule_verdict(page["url"]))
        for page in read_sample_rows("pages", "sf0.1")
    ]
    assert_same_rows(
        classified.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert not uses_python_udf(classified)
