"""Detect benchmark items in a corpus, even with changed numbers, names or units. Uses only built-in Spark functions.

Each text is normalized to a template: every number, unit or name becomes one typed placeholder (a slot), however many
words it spans, and all other words are lowercased. Documents and items are joined on hashes of short sliding windows
over their templates. Matching windows with the same relative offset form an alignment, which counts only if it fills
the item's slots consistently: the same value wherever the item repeats one, and different values where it does not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join, checkpoint_if_reused
from termweave.operators.measured import Measured, materialize

WORD = r"[\p{L}\p{M}]++|[0-9]++(?:[.,/:][0-9]++)*+|[%$€£¥]"
# Numbers that are written as one word.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
# Units of length, mass, volume, time and money. Abbreviations that are also common words are excluded.
UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile "
    "milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon "
    "second minute hour day week month year cent dollar euro rupee degree"
).split()
UNITS = [
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *"inch inches foot feet mm cm km ft mg kg oz lb lbs ml mph percent yen % $ € £ ¥".split(),
]
_SPELLED = rf"(?:{'|'.join(NUMBER_WORDS)})(?![\p{{L}}\p{{M}}])"
_MEASURE = rf"(?:{'|'.join(filter(str.isalpha, UNITS))})(?![\p{{L}}\p{{M}}])"
_CAPITALISED = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
# Multi-word values. The lookaheads reject ordinary words early, before the long alternations are tried.
NUMBER_PHRASE = (
    r"(?i:[0-9]++(?:[.,][0-9]++)*+ (?:hundred|thousand|million|billion)\b"
    rf"|(?=[befhmnostz][aehinouw]|el){_SPELLED}(?:(?:(?<=hundred|thousand) and)?[ -]{_SPELLED}){{1,12}}+)"
)
UNIT_PHRASE = rf"(?i:(?:square|cubic) {_MEASURE}|(?=[a-z]++(?: per |/)){_MEASURE}(?: per |/){_MEASURE})"
# A run of more than four capitalised words is treated as a heading and tokenized word by word.
NAME_PHRASE = (
    rf"(?={_CAPITALISED}[ -]\p{{Lu}})(?<!\p{{Lu}}[\p{{L}}\p{{M}}]{{1,30}}[ -])"
    rf"{_CAPITALISED}(?:[ -]{_CAPITALISED}){{1,3}}+(?![ -]{_CAPITALISED})"
)
TOKEN = "|".join((NUMBER_PHRASE, UNIT_PHRASE, NAME_PHRASE, WORD))
NUMBER, NAME, UNIT = 1, 2, 3
# The Bloom filter over the benchmark's windows is capped at 2**20 cells of 64 bits, regardless of benchmark size.
FILTER_CELL_BITS = 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_item_words: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs where the document leaks the benchmark item's ``text``.

    A document leaks an item if consistent alignments of ``window`` tokens cover ``min_words`` of the item's words,
    or all of a shorter item. Items under ``min_item_words`` are too short to identify and are ignored. Consistency is
    the number of distinct slot values, on the side that has fewer, divided by the number of distinct value pairs. A
    token is a word or a slot: ``1,200``, ``3/4``, ``two hundred and five``, ``miles per hour`` and ``Mary Ann`` are
    each one token.

    Also returns ``n_matched`` out of the item's ``n_item_words``, and ``is_reworded`` if a slot value differs.
    Null and empty texts match nothing. Items are deduplicated by text, keeping the smallest id. Rows that share a
    ``doc_id`` count as one document, as do rows with a null id. Other columns are ignored; empty input gives no pairs.
    """
    items = benchmark.groupBy(F.col("text").cast("string").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    widths = F.concat_ws(" ", F.collect_set(F.col("width").cast("string")))
    index = materialize(
        _build_item_windows(items, window, min_item_words), widths=widths
    )
    candidates = _build_document_windows(
        docs, sorted(map(int, index.totals["widths"].split())) or [window], index
    )

    slot_pairs = F.zip_with(
        F.split("slots", "\t"), F.split("found", "\t"), _align_slot_values
    )
    matches = skew_aware_join(
        checkpoint_if_reused(candidates, index), index, ["key", "width"]
    ).select(
        "doc_id",
        F.struct("item", "item_id", "n_item_words").alias("item"),
        "form",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.sequence("first_word", F.col("first_word") + F.col("n_words") - 1).alias(
            "places"
        ),
        F.filter(slot_pairs, lambda pair: pair["asked"] != "").alias("pairings"),
    )
    is_verbatim = F.forall("pairings", lambda pair: pair["asked"] == pair["found"])
    # An alignment has at most one window per item word, which bounds the size of the collected sets.
    alignments = matches.groupBy("doc_id", "item", "form", "shift").agg(
        _collect_array_union(F.col("places")).alias("places"),
        _collect_array_union(F.when(is_verbatim, F.col("places"))).alias("verbatim"),
        _collect_array_union(F.col("pairings")).alias("pairings"),
    )
    n_distinct_values = F.least(
        *(F.size(F.array_distinct(f"pairings.{side}")) for side in ("asked", "found"))
    )
    is_consistent = n_distinct_values >= min_consistency * F.size("pairings")
    match_counts = alignments.groupBy("doc_id", "item").agg(
        F.size(
            _collect_array_union(
                F.when(is_consistent, F.col("places")).otherwise(F.col("verbatim"))
            )
        ).alias("n_matched"),
        F.size(_collect_array_union(F.col("verbatim"))).alias("n_verbatim"),
    )
    is_reworded = F.expr("n_matched > n_verbatim AS is_reworded")
    candidate_leaks = match_counts.select(
        "doc_id", "item.item_id", "n_matched", "item.n_item_words", is_reworded
    )
    return candidate_leaks.filter(
        F.col("n_matched") >= F.least("n_item_words", F.lit(min_words))
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report a ``contaminated`` flag, the ``n_items`` leaked and the best-matching item for every row of ``docs``.

    Ties are broken by the smallest ``item_id``.
    """
    best_match = F.min(
        F.struct(
            (-F.col("n_matched")).alias("order"), "item_id", "n_matched", "is_reworded"
        )
    )
    per_document = leaks.groupBy(_document_key()).agg(
        F.count("*").alias("n_items"), best_match.alias("most")
    )
    leak_summary = materialize(per_document.select("document", "n_items", "most.*"))
    return skew_aware_join(
        docs.select("doc_id", _document_key()), leak_summary, ["document"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
        F.coalesce("is_reworded", F.lit(False)).alias("is_reworded"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_keys = materialize(leaks.select(_document_key()).distinct())
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    return skew_aware_join(
        keyed_docs, contaminated_keys, ["document"], "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("document")


def _build_item_windows(
    items: DataFrame, window: int, min_item_words: int
) -> DataFrame:
    """Return one row per item window, with its ``slots`` values and its word span (``first_word``, ``n_words``).

    Slot detection depends on case and punctuation, so each item is also indexed in lowercased and punctuation-free
    variants, identified by ``form``, to match copies that lost either.
    """
    with_word_counts = items.withColumns(
        {"item": F.xxhash64("text"), "n_item_words": F.size(_extract_words("text"))}
    )
    text_variants = [F.col("text"), F.array_join(_extract_words("text"), " ")]
    forms = F.array_distinct(
        F.transform(F.array(*text_variants, *map(F.lower, text_variants)), _tokenize)
    )
    templates = (
        with_word_counts.filter(F.col("n_item_words") >= min_item_words)
        .select(
            "item",
            "item_id",
            "n_item_words",
            F.posexplode(forms).alias("form", "tokens"),
        )
        .withColumns(
            {
                "template": _template_codes(),
                "width": F.least(F.size("tokens"), F.lit(window)),
            }
        )
    )
    slot_values = F.zip_with(
        _slice_window("template"),
        _slice_window("tokens"),
        lambda code, token: F.when(_is_slot(code), token).otherwise(""),
    )
    windows = templates.withColumn("start", F.explode(_starts())).select(
        _window_key(
            F.size(F.filter(_slice_window("template"), _is_slot)),
            _slice_window("template"),
        ).alias("key"),
        "width",
        "item",
        "item_id",
        "n_item_words",
        "form",
        F.col("start").alias("item_start"),
        F.size(_extract_words(F.col("tokens")[F.col("start")])).alias("step"),
        F.size(_extract_words(F.array_join(_slice_window("tokens"), " "))).alias(
            "n_words"
        ),
        F.lower(F.array_join(slot_values, "\t")).alias("slots"),
    )
    first_word = F.sum("step").over(
        Window.partitionBy("item", "form").orderBy("item_start")
    ) - F.col("step")
    return windows.withColumn("first_word", first_word).drop("step")


def _build_document_windows(
    docs: DataFrame, widths: Sequence[int], index: Measured
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the index, with their tokens in ``found``."""
    cell = F.shiftrightunsigned("key", 64 - FILTER_CELL_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = index.rows.groupBy(cell.alias("cell")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    windows = (
        docs.select(
            "doc_id",
            _tokenize(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
                "tokens"
            ),
        )
        .withColumn("template", _template_codes())
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("start", F.explode(_starts()))
        .withColumn("key", _unrolled_window_key(widths))
    )
    might_contain = (cell == F.col("cell")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    window_text = F.lower(F.array_join(_slice_window("tokens"), "\t")).alias("found")
    return windows.join(F.broadcast(bloom_filter), might_contain).select(
        "doc_id", "key", "width", "start", window_text
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(text, r"\s{2,}+|[\t-\r]", " "), F.lit(TOKEN), 0
    )


def _template_codes() -> Column:
    """Encode each of the ``tokens`` as its placeholder code if it is a slot, or as its lowercase hash otherwise."""

    def encode_token(token: Column, lowercased: Column) -> Column:
        is_name = (token != lowercased) & token.rlike(f"^{_CAPITALISED}")
        is_number = F.ascii(token).between(ord("0"), ord("9")) | lowercased.isin(
            NUMBER_WORDS
        )
        is_phrase = token.contains(" ") | token.contains("-") | token.contains("/")
        phrase_code = F.when(token.rlike(f"^{NUMBER_PHRASE}$"), NUMBER).when(
            token.rlike(f"^{UNIT_PHRASE}$"), UNIT
        )
        slot_code = (
            F.when(is_number, NUMBER)
            .when(lowercased.isin(UNITS), UNIT)
            .when(is_phrase, phrase_code.otherwise(NAME))
        )
        return slot_code.when(is_name, NAME).otherwise(F.xxhash64(lowercased))

    return F.zip_with(
        "tokens", F.transform("tokens", lambda token: F.lower(token)), encode_token
    )


def _align_slot_values(asked: Column, found: Column) -> Column:
    """Pair a slot's item value with its document value, which may have been tokenized together with adjacent words."""
    space = F.lit(" ")
    is_same_value = found.startswith(F.concat(asked, space)) | found.endswith(
        F.concat(space, asked)
    )
    return F.struct(
        asked.alias("asked"),
        F.when(is_same_value, asked).otherwise(found).alias("found"),
    )


def _is_slot(code: Column) -> Column:
    return code.isin(NUMBER, NAME, UNIT)


def _starts() -> Column:
    last_start = F.size("template") - F.col("width")
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, "width")


def _window_key(n_slots: Column, *codes: Column) -> Column:
    """Hash a window's template into a join key. Windows over two-thirds slots are too generic, so match verbatim."""
    verbatim_hash = F.xxhash64(F.lower(F.array_join(_slice_window("tokens"), "\t")))
    return F.when(3 * n_slots > 2 * F.col("width"), verbatim_hash).otherwise(
        F.xxhash64(*codes)
    )


def _unrolled_window_key(widths: Sequence[int]) -> Column:
    """Compute :func:`_window_key` without building an array per window.

    The keys match because Spark hashes an array the same way as its elements passed as separate columns.
    """
    key = F.lit(0).cast("long")
    for width in widths:
        codes = [F.col("template")[F.col("start") + i] for i in range(width)]
        n_slots = sum(_is_slot(code).cast("int") for code in codes)
        key = F.when(F.col("width") == width, _window_key(n_slots, *codes)).otherwise(
            key
        )
    return key


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
