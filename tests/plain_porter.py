"""Reference Porter stemmer that processes one word at a time, used to validate the vectorised stemmer."""


def parse_rules(spec):
    return dict(rule.split(">") for rule in spec.split())


# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of Porter's paper.
PLURAL_RULES = parse_rules("sses>ss ies>i ss>ss s>")
DOUBLE_SUFFIX_RULES = parse_rules(
    """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize
    ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"""
)
DERIVATION_RULES = parse_rules("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
ENDING_RULES = parse_rules(
    "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"
)


def shape(word):
    pattern, letter_type = [], "v"
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        pattern.append(letter_type)
    return "".join(pattern)


def measure(word):
    return shape(word).count("vc")


def is_short(word):
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def replace_suffix(word, rules, min_measure):
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    if suffix == "ion" and not base.endswith(("s", "t")):
        return word
    return base + rules[suffix] if measure(base) >= min_measure else word


def strip_inflection(word):
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in shape(base):
        return word
    if shape(base).endswith("cc") and base[-1] == base[-2]:
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or is_short(base) else base


def stem(word):
    if len(word) <= 2:
        return word
    word = strip_inflection(replace_suffix(word, PLURAL_RULES, 0))
    if word.endswith("y") and "v" in shape(word[:-1]):
        word = word[:-1] + "i"
    word = replace_suffix(
        replace_suffix(
            replace_suffix(word, DOUBLE_SUFFIX_RULES, 1), DERIVATION_RULES, 1
        ),
        ENDING_RULES,
        2,
    )
    if word.endswith("e") and measure(word[:-1]) and not is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word
