"""Allow or block URLs using listed rules and rules mined from labelled data. Uses only built-in Spark functions.

FP-growth finds the frequent token itemsets among unwanted URLs. Each itemset's support and confidence are then
computed over all labelled URLs, and those below the thresholds are pruned. Rules are stored in an inverted index
keyed by their rarest token, so a URL is compared only with rules whose most selective token it contains.

FP-growth enumerates every subset of a frequent itemset, which grows exponentially for URLs with many tokens.
Itemsets from those URLs are mined level by level (Apriori) instead, up to the maximum rule length.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.session import get_max_parallelism

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty without ``://``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into distinct lowercase letter sequences, prefixed by component: ``host:example``, ``path:en``."""

    def prefixed_tokens(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            prefixed_tokens("host", 1),
            prefixed_tokens("path", 2),
            prefixed_tokens("query", 3),
        )
    )


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a short list of ``(host, path, verdict)`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<host: string, path: string, verdict: string>>")
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.9,
    max_length: int = 3,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine association rules of the form "tokens => block" from rows of ``url`` and ``is_unwanted``.

    A rule has up to ``max_length`` tokens and matches at least ``min_count`` unwanted URLs and at least a fraction
    ``min_support`` of them. At least ``min_confidence`` of the labelled URLs it matches are unwanted. URLs with more
    than ``max_tokens`` frequent tokens are mined with Apriori. That omits a rule only if a subset of it is a rule with
    equal or higher confidence, so ``max_tokens`` never affects the output of :func:`classify_urls`.

    Returns ``tokens`` (sorted, space-separated), ``token`` (the rarest), ``support`` (a count) and ``confidence``.
    Rows containing nulls are ignored, and a duplicate URL counts once per distinct label. Empty input yields no rules.
    """
    deduplicated = labelled_urls.select("url", "is_unwanted").dropna().distinct()
    urls = deduplicated.repartition(
        get_max_parallelism(labelled_urls.sparkSession), "url"
    )
    examples = materialize(
        urls.withColumn("present", url_tokens("url")),
        n_unwanted=F.count_if("is_unwanted"),
    )
    min_support_count = max(min_count, min_support * examples.totals["n_unwanted"], 1)

    occurrences = examples.rows.select(
        "url", "is_unwanted", F.explode("present").alias("token")
    )
    frequent_tokens = materialize(
        _aggregate_rule_stats(occurrences.groupBy("token")).filter(
            F.col("support") >= min_support_count
        )
    )
    by_url = skew_aware_join(
        occurrences.filter("is_unwanted"), frequent_tokens, ["token"]
    ).groupBy("url")
    is_long = F.size("items") > max_tokens
    baskets = materialize(
        by_url.agg(F.collect_list("token").alias("items")), n_long=F.count_if(is_long)
    )
    short_baskets = (
        materialize(baskets.rows.filter(~is_long))
        if baskets.totals["n_long"]
        else baskets
    )
    itemsets = _mine_itemsets_fp_growth(short_baskets, min_support_count).filter(
        F.size("items") <= max_length
    )
    if baskets.totals["n_long"]:
        # Any frequent itemset not found in the short baskets alone must be a subset of some long basket.
        long_basket_tokens = materialize(
            baskets.rows.filter(is_long)
            .select(F.explode("items").alias("token"))
            .distinct()
        )
        apriori_itemsets = _mine_itemsets_apriori(
            skew_aware_join(occurrences, long_basket_tokens, ["token"], "left_semi"),
            min_support_count,
            max_length,
        )
        itemsets = itemsets.union(
            apriori_itemsets.filter(F.col("confidence") >= min_confidence).select(
                "items"
            )
        )

    itemset_tokens = itemsets.selectExpr(
        "array_join(sort_array(items), ' ') AS tokens", "explode(items) AS token"
    )
    rarest_token = F.min_by("token", F.struct("n_urls", "token")).alias("token")
    candidates = (
        skew_aware_join(itemset_tokens, frequent_tokens, ["token"])
        .groupBy("tokens")
        .agg(rarest_token)
    )
    rule_stats = _aggregate_rule_stats(
        _match_mined_rules(examples.rows, candidates).groupBy("tokens", "token")
    ).drop("n_urls")
    return checkpoint(
        rule_stats.filter(
            (F.col("support") >= min_support_count)
            & (F.col("confidence") >= min_confidence)
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The longest
    match wins; ties go to the longer host, then to ``block``. If no listed rule matches, a URL is blocked when a mined
    rule matches. The reported mined rule is the one with the highest confidence, then the shortest.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Duplicate rows are preserved, existing
    columns with these names are overwritten, listed rules containing nulls are ignored, and any input may be empty.
    """
    urls = pages.select(F.col("url").cast("string")).dropna()
    best_rule = F.min(
        F.struct(-F.col("confidence"), F.length("tokens"), "tokens", "confidence")
    )
    mined_matches = (
        _match_mined_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("best"))
    )
    mined_matches = mined_matches.select("url", "best.tokens", "best.confidence")
    decisions = _match_longest_listed_rule(urls, listed_rules).join(
        mined_matches, "url", "full"
    )

    rows = pages.select(F.col("url").cast("string"), F.struct("*").alias("row"))
    new_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": F.col("rule"),
        "verdict": F.coalesce(
            "verdict", F.when(F.isnull("tokens"), ALLOW).otherwise(BLOCK)
        ),
        "mined_rule": F.col("tokens"),
        "confidence": F.col("confidence"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return (
        skew_aware_join(rows, materialize(decisions), ["url"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group_index), F.lit(""))


def _aggregate_rule_stats(grouped: GroupedData) -> DataFrame:
    counts = grouped.agg(
        F.count("*").alias("n_urls"), F.count_if("is_unwanted").alias("support")
    )
    return counts.withColumn("confidence", F.col("support") / F.col("n_urls"))


def _mine_itemsets_fp_growth(baskets: Measured, min_support_count: float) -> DataFrame:
    if baskets.n_rows < min_support_count:
        return baskets.rows.select("items").limit(0)
    # Spark rounds minSupport up to a count, so subtract an epsilon to avoid overshooting the intended threshold.
    min_support = (min_support_count - 1e-6) / baskets.n_rows
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_max_parallelism(baskets.rows.sparkSession),
    )
    return checkpoint(
        fp_growth.fit(baskets.rows.select("items")).freqItemsets.select("items")
    )


def _mine_itemsets_apriori(
    occurrences: DataFrame, min_support_count: float, max_length: int
) -> DataFrame:
    """Return frequent ``items`` and their ``confidence``, joining itemsets that differ only in their last token.

    An itemset that matches only unwanted URLs is not extended, and one that matches the same URLs as a subset of it
    is pruned: any superset of either has a shorter subset with equal or higher confidence.
    """
    keys = ["prefix", "token"]
    candidates = occurrences.withColumns(
        {"prefix": F.lit(""), "n_part": F.lit(None).cast("long")}
    )
    levels = []
    for length in range(1, max_length + 1):
        frequent = _aggregate_rule_stats(candidates.groupBy(*keys, "n_part")).filter(
            F.col("support") >= min_support_count
        )
        level = materialize(
            frequent.filter("n_part IS NULL OR n_urls < n_part").drop("n_part")
        )
        levels.append(
            level.rows.select(
                F.split(F.concat(*keys), " ").alias("items"), "confidence"
            )
        )
        if length == max_length or not level.n_rows:
            break
        extendable = skew_aware_join(
            candidates, materialize(level.rows.filter("support < n_urls")), keys
        )
        suffixes = F.sort_array(F.collect_list(F.struct("token", "n_urls"))).alias(
            "ends"
        )
        prefix_groups = checkpoint(
            extendable.groupBy("url", "is_unwanted", "prefix").agg(suffixes)
        )
        exploded = prefix_groups.select("*", F.posexplode("ends").alias("place", "one"))
        candidates = exploded.withColumn(
            "other", F.explode(F.slice("ends", F.col("place") + 2, F.size("ends")))
        ).select(
            "url",
            "is_unwanted",
            F.concat("prefix", "one.token", F.lit(" ")).alias("prefix"),
            "other.token",
            F.least("one.n_urls", "other.n_urls").alias("n_part"),
        )
    return reduce(DataFrame.union, levels)


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens all appear in its ``url``."""
    occurrences = urls.withColumn("present", url_tokens("url")).withColumn(
        "token", F.explode_outer("present")
    )
    candidates = skew_aware_join(occurrences, materialize(rules), ["token"])
    return candidates.filter(
        F.size(F.array_except(F.split("tokens", " "), "present")) == 0
    )


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``url`` that matches a listed rule."""
    renamed = listed_rules.select(
        F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    rules = materialize(renamed, depth=F.max(F.size(F.split("domain", r"\."))))
    depths = range(1, (rules.totals["depth"] or 1) + 1)
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -depth) for depth in depths))
    )
    url_domains = urls.withColumn("host", url_host("url")).select(
        "url", F.explode(domains).alias("domain")
    )
    matches = skew_aware_join(url_domains, rules, ["domain"]).filter(
        F.startswith(url_path("url"), "prefix")
    )
    rule = F.concat("domain", "prefix")
    longest_match = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(longest_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
