"""Reference implementation of Porter2 as published, used to test the Spark expression stemmer."""

VOWELS = "aeiouy"


def _parse_mapping(text):
    return dict(pair.split(">") for pair in text.split())


# Porter2 exception words, and the suffix replacements for steps 2 to 4.
EXCEPTIONS = _parse_mapping(
    """skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli
    only>onli singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias
    andes>andes"""
)
STEP_2 = _parse_mapping(
    """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate
    ation>ate ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive
    iviti>ive biliti>ble bli>ble ogi>og fulli>ful lessli>less li>"""
)
STEP_3 = _parse_mapping(
    "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness> ative>"
)
STEP_4 = _parse_mapping(
    "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ism> ate> iti> ous> ive> ize> ion>"
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def stem(word):
    if word in EXCEPTIONS or len(word) < 3:
        return EXCEPTIONS.get(word, word)
    for index, letter in enumerate(word):
        if letter == "y" and (index == 0 or word[index - 1] in VOWELS):
            word = f"{word[:index]}Y{word[index + 1 :]}"
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else _find_region_start(word, 0)
    r2 = _find_region_start(word, r1)

    word = _step_1a(word)
    if word in "inning outing canning herring earring proceed exceed succeed".split():
        return word
    word = _step_1b(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = f"{word[:-1]}i"
    for replacements, region_start in [(STEP_2, r1), (STEP_3, r1), (STEP_4, r2)]:
        base, suffix = _split_suffix(word, replacements)
        if suffix and len(base) >= (r2 if suffix == "ative" else region_start):
            if (
                suffix not in REQUIRED_PRECEDING_LETTERS
                or base[-1] in REQUIRED_PRECEDING_LETTERS[suffix]
            ):
                word = base + replacements[suffix]
    base = word[:-1]
    in_r2 = word.endswith(("e", "ll")) and len(base) >= r2
    if in_r2 or (
        word.endswith("e") and len(base) >= r1 and not _ends_with_short_syllable(base)
    ):
        word = base
    return word.replace("Y", "y")


def _find_region_start(word, start):
    ends = (n + 1 for n in range(start + 1, len(word)) if word[n - 1] in VOWELS)
    return next((end for end in ends if word[end - 1] not in VOWELS), len(word))


def _split_suffix(word, suffixes):
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _ends_with_short_syllable(word):
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")


def _step_1a(word):
    base, suffix = _split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        return f"{base}ss"
    if suffix in ("ied", "ies"):
        return f"{base}i" if len(base) > 1 else f"{base}ie"
    return base if suffix == "s" and set(base[:-1]) & set(VOWELS) else word


def _step_1b(word, r1):
    base, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        return f"{base}ee" if len(base) >= r1 else word
    if not suffix or not set(base) & set(VOWELS):
        return word
    if base.endswith(("at", "bl", "iz")):
        return f"{base}e"
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    return f"{base}e" if len(base) == r1 and _ends_with_short_syllable(base) else base
