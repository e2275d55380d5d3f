"""English full-text analysis modeled on PostgreSQL's `english` configuration.

Provides a tokenizer, the Snowball stop words and the Snowball English (Porter2) stemmer, all as
Spark expressions. The tokenizer recognizes words, hyphenated compounds, numbers, hosts, e-mail
addresses, URLs and paths. Only well-formed markup tags are dropped, so no words are lost between
a stray `<` and `>`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import with_column_computed_once

# The Snowball project's English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the
    and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now
""".split()

# Porter2 tables: irregular stems, words left unchanged after plural removal, and suffix rules.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
} | {word: word for word in "sky news howe atlas cosmos bias andes".split()}
_INVARIANT_WORDS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
_COMPOUND_SUFFIXES = {
    "tion": "tional",
    "ence": "enci",
    "ance": "anci",
    "able": "abli",
    "ent": "entli",
    "ize": "izer|ization",
    "ate": "ational|ation|ator",
    "al": "alism|aliti|alli",
    "ful": "fulness|fulli",
    "ous": "ousli|ousness",
    "ive": "iveness|iviti",
    "ble": "biliti|bli",
    "og": "(?<=l)ogi",
    "less": "lessli",
    "": "(?<=[cdeghkmnrt])li",
}
_ADJECTIVE_SUFFIXES = {
    "tion": "tional",
    "ate": "ational",
    "al": "alize",
    "ic": "icate|iciti|ical",
    "": "ful|ness|ative",
}
_PLAIN_SUFFIXES = {
    "": "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|(?<=[st])ion"
}

_SYLLABLE = "[^aeiouy]*+[aeiouy]++[^aeiouy]"
_SHORT_ENDING = "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])"

_WORD_PART = r"\d*+[a-z\p{L}][a-z\d\p{L}\p{M}]*+"
_HOST = r"[a-z\d]++(?:[._-][a-z\d]++){0,30}\.[a-z]{2,}+(?![a-z\d])"
_URL = rf"{_HOST}(?::\d++)?+/[!#-;=?-\[\]_a-z~]++"
# In JSON text, the double quotes around an attribute's value are escaped.
_ATTRIBUTE = r"""\s++[a-z_:][\w:.-]*+=(?:\\?"[^"<>]*+"|'[^'"<>]*+'|[^\s"'<>=`]++)"""
_TAG = rf"<[a-z][\w:-]*+(?:{_ATTRIBUTE})*+\s*+/?>|</[a-z][\w:-]*+\s*+>"
_TOKEN_KINDS = {
    "plain word": r"[a-z]++(?=[\s\",])",
    "markup": rf"{_TAG}|&#?[a-z\d]++;|[a-z]++://",
    "URL": _URL,
    "host and port": rf"{_HOST}:\d++",
    "e-mail address or host": rf"(?:[a-z\d][\w.-]{{0,63}}+@)?{_HOST}",
    "version": r"\d++(?:\.\d++){2,}+",
    "decimal or signed number": r"[+-]?\d++(?:\.\d++(?:e[+-]?\d++)?|e[+-]?\d++)|[+-]\d++",
    "path": r"[a-z\d]*+(?:/\w[\w-]*+(?:\.\w[\w-]*+)*+)++",
    "word or compound": rf"{_WORD_PART}(?:-{_WORD_PART})*+",
    "whole number": r"\d++",
}
# No token starts with JSON punctuation, so the lookahead skips it without trying each alternative.
_TOKEN = r'(?![\s":,{}])(?:' + "|".join(_TOKEN_KINDS.values()) + ")"


def explode_words(df: DataFrame, text: Column) -> DataFrame:
    """Explode `text` into one row per `word`, emitting compounds and URLs whole and in parts."""
    token = F.col("_token")
    is_compound = token.contains("-") & token.rlike(
        rf"^{_WORD_PART}(?:-{_WORD_PART})++\z"
    )
    host_and_path = F.split(token, "(?=/)", 2)
    parts = F.when(is_compound, F.split(token, "-")).when(
        token.contains("/") & token.rlike(f"^{_URL}"), host_and_path
    )
    is_markup = token.startswith("<") | token.startswith("&") | token.endswith("://")
    return (
        df.withColumn(
            "_token", F.explode(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0))
        )
        .filter(~is_markup)
        .withColumn(
            "word", F.explode(F.coalesce(F.array_prepend(parts, token), F.array(token)))
        )
        .filter(~F.col("word").isin(STOP_WORDS))
        .drop("_token")
    )


def with_stem(df: DataFrame) -> DataFrame:
    """Add a `term` column with the stem of `word`. Non-alphabetic words are left unchanged."""
    word, stem = F.col("word"), F.col("_stem")
    before_r1 = f"^(?>gener|commun|arsen|{_SYLLABLE})"
    df = (
        df.withColumn("_stem", F.regexp_replace(word, "(^|[aeiouy])y", "$1Y"))
        .withColumns(
            {
                "_r1": F.length(F.regexp_extract(stem, f"{before_r1}|.*", 0)),
                "_r2": F.length(
                    F.regexp_extract(stem, f"{before_r1}{_SYLLABLE}|.*", 0)
                ),
                "_stem": _strip_plural_suffix(stem),
            }
        )
        .withColumn("_singular", stem)
    )
    for step in (
        _strip_tense_suffix(stem),
        F.regexp_replace(stem, "(.[^aeiouy])[yY]$", "$1i"),
        _replace_suffix(stem, _COMPOUND_SUFFIXES, F.col("_r1")),
        _replace_suffix(
            stem, _ADJECTIVE_SUFFIXES, F.expr("if(endswith(_stem, 'ative'), _r2, _r1)")
        ),
        _replace_suffix(stem, _PLAIN_SUFFIXES, F.col("_r2")),
        _strip_final_letter(stem),
    ):
        df = df.withColumn("_stem", step)
    result = F.coalesce(
        F.when(~word.rlike(r"^\p{L}[\p{L}\p{M}-]{2,}+\z"), word),
        _map_lookup(_IRREGULAR_STEMS, word),
        F.when(F.col("_singular").isin(_INVARIANT_WORDS), F.col("_singular")),
        F.translate(stem, "Y", "y"),
    )
    return with_column_computed_once(df, "term", result).drop(
        "_stem", "_singular", "_r1", "_r2"
    )


def stem_prefix(word: str) -> Column:
    """Return the prefix that a word always shares with its stem: the first two letters.

    The second letter is omitted if it is e, i or y, since stemming can drop or replace it.
    """
    second_letter = F.substring(word, 2, 1)
    return F.left(word, F.when(second_letter.isin("e", "i", "y"), 1).otherwise(2))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    entries = ", ".join(f"'{name}', '{value}'" for name, value in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key)


def _strip_plural_suffix(stem: Column) -> Column:
    long_suffix_pattern = "(ss)es$|(..i)e[ds]$|(ie)[ds]$"
    without_long_suffix = F.regexp_replace(stem, long_suffix_pattern, "$1$2$3")
    without_s = F.regexp_replace(stem, "^([^aeiouy]*+[aeiouy].*[^us])s$", "$1")
    return F.when(stem.rlike(long_suffix_pattern), without_long_suffix).otherwise(
        without_s
    )


def _strip_tense_suffix(stem: Column) -> Column:
    base = F.regexp_replace(stem, "(?:eed|ed|ing)(?:ly)?$", "")
    is_short = (F.length(base) == F.col("_r1")) & base.rlike(f"{_SHORT_ENDING}$")
    return (
        F.when(
            stem.rlike("eed(?:ly)?$"),
            F.when(
                F.length(base) >= F.col("_r1"), F.concat(base, F.lit("ee"))
            ).otherwise(stem),
        )
        .when((base == stem) | ~base.rlike("[aeiouy]"), stem)
        .when(base.rlike("(?:at|bl|iz)$") | is_short, F.concat(base, F.lit("e")))
        .otherwise(F.regexp_replace(base, r"([bdfgmnprt])\1$", "$1"))
    )


def _replace_suffix(
    stem: Column, rules: Mapping[str, str], region_start: Column
) -> Column:
    """Replace the longest suffix matching `rules`, if it starts at or after `region_start`."""
    replacements = {
        pattern.rpartition(")")[2]: replacement
        for replacement, patterns in rules.items()
        for pattern in patterns.split("|")
    }
    suffix = F.regexp_extract(stem, f"(?:{'|'.join(rules.values())})$", 0)
    base_length = F.length(stem) - F.length(suffix)
    replaced = F.concat(F.left(stem, base_length), _map_lookup(replacements, suffix))
    return F.coalesce(F.when(base_length >= region_start, replaced), stem)


def _strip_final_letter(stem: Column) -> Column:
    base_length = F.length(stem) - 1
    in_r2 = (base_length >= F.col("_r2")) & stem.rlike("(?:e|ll)$")
    in_r1 = (
        (base_length >= F.col("_r1"))
        & stem.endswith("e")
        & ~stem.rlike(f"{_SHORT_ENDING}e$")
    )
    return F.when(in_r2 | in_r1, F.left(stem, base_length)).otherwise(stem)
