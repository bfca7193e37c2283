"""Vectorized Porter stemmer, as published in Porter (1980), *An algorithm for suffix stripping*.

Later extensions are not implemented, and any character outside a-z is treated as a consonant. Each rule is a
pattern that Arrow applies to a whole array of words at once.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Regex conditions on the remaining stem. During stemming, a ``y`` that acts as a consonant is encoded as ``Y``.
_V, _C = "[aeiouy]", "[^aeiouy]"
_MEASURE_GT_0 = _V + _C
_MEASURE_GT_1 = f"{_V}{_C}.*{_V}{_C}"
_SHORT_STEM = f"^{_C}+{_V}[^aeiouywxY]$"

_matches = pc.match_substring_regex


def stem(words: pa.StringArray) -> pa.StringArray:
    """Return the stems of lowercase words. Words of one or two characters are left unchanged."""
    stems = _apply_where(words, pc.match_substring(words, "y"), _mark_consonant_y)
    stems = _replace_suffix(stems, PLURAL_SUFFIXES, condition="")
    stems = _apply_where(stems, _ends_with_any(stems, "ed", "ing"), _strip_inflection)
    stems = _replace_suffix(stems, {"y": "i", "Y": "i"}, _V)
    stems = _replace_suffix(stems, DOUBLE_SUFFIXES, _MEASURE_GT_0)
    stems = _replace_suffix(stems, DERIVATIONAL_SUFFIXES, _MEASURE_GT_0)
    keeps_ion = pc.and_not(
        _ends_with_any(stems, "ion"), _ends_with_any(stems, "sion", "tion")
    )
    stems = pc.if_else(
        keeps_ion, stems, _replace_suffix(stems, RESIDUAL_SUFFIXES, _MEASURE_GT_1)
    )
    stems = _apply_where(stems, _ends_with_any(stems, "e", "ll"), _strip_final_e_and_l)
    return pc.if_else(
        pc.greater(pc.utf8_length(words), 2), pc.ascii_lower(stems), words
    )


def _ends_with_any(words, *suffixes):
    return reduce(pc.or_, (pc.ends_with(words, suffix) for suffix in suffixes))


def _apply_where(words, mask, transform):
    """Transform only the words selected by ``mask``, since regexes are far more expensive than suffix checks."""
    return pc.replace_with_mask(words, mask, transform(words.filter(mask)))


def _replace_suffix(words, rules, condition):
    """Replace each word's longest matching suffix if the remaining stem matches ``condition``."""
    suffixes = sorted(rules, key=len, reverse=True)

    def apply_rules(candidates):
        base = pc.replace_substring_regex(candidates, f"(?:{'|'.join(suffixes)})$", "")
        replacement = pc.case_when(
            pc.make_struct(*(_ends_with_any(candidates, s) for s in suffixes)),
            *map(rules.get, suffixes),
        )
        return pc.if_else(
            _matches(base, condition),
            pc.binary_join_element_wise(base, replacement, ""),
            candidates,
        )

    return _apply_where(words, _ends_with_any(words, *suffixes), apply_rules)


def _mark_consonant_y(words):
    return pc.replace_substring_regex(words, f"(^|{_V})y", r"\1Y")


def _strip_inflection(words):
    base = pc.if_else(
        _ends_with_any(words, "ed"),
        _drop_last_chars(words, 2),
        _drop_last_chars(words, 3),
    )
    last_two_equal = pc.equal(
        pc.utf8_slice_codeunits(base, -1),
        pc.utf8_slice_codeunits(_drop_last_chars(base), -1),
    )
    has_double_consonant = pc.and_not(
        last_two_equal, _ends_with_any(base, *"aeiouylsz")
    )
    adjusted_base = pc.if_else(
        has_double_consonant,
        _drop_last_chars(base),
        _append_e_if_matches(base, f"(at|bl|iz)$|{_SHORT_STEM}"),
    )
    eed_stems = pc.if_else(
        _matches(base, _MEASURE_GT_0), _drop_last_chars(words), words
    )
    return pc.if_else(
        _ends_with_any(words, "eed"),
        eed_stems,
        pc.if_else(_matches(base, _V), adjusted_base, words),
    )


def _strip_final_e_and_l(words):
    words = pc.if_else(
        _matches(words, f"{_MEASURE_GT_0}.*e$"),
        _append_e_if_matches(_drop_last_chars(words), _SHORT_STEM),
        words,
    )
    return pc.if_else(
        _matches(words, f"{_MEASURE_GT_0}.*{_V}{_C}*ll$"),
        _drop_last_chars(words),
        words,
    )


def _drop_last_chars(words, n_chars=1):
    return pc.utf8_slice_codeunits(words, 0, -n_chars)


def _append_e_if_matches(words, pattern):
    return pc.binary_join_element_wise(
        words, pc.if_else(_matches(words, pattern), "e", ""), ""
    )
