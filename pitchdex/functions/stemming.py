"""The Porter stemmer ("An algorithm for suffix stripping", 1980), implemented with regexes.

All words in a space-delimited string are stemmed at once. The string is reversed first, so a suffix
becomes a literal after a space and the condition on its stem becomes a lookahead. Each step is
therefore a linear pass in the JVM, and indexing needs no join between the corpus and its vocabulary.

As in most implementations, words of one or two letters are unchanged, and step 2 includes the `bli`
and `logi` rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, reverse, substr

from pitchdex.functions.text import build_alternation, apply_regex_rules

# Suffix-to-replacement mappings for each step of the Porter algorithm.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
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
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# The input is lowercase, so an uppercase Y can safely mark each y that acts as a consonant. The
# final y of a two-letter word is left unmarked so that step 1c skips it.
_MARK_CONSONANT_Y = ("([ aeiouy])y(?!(?<= [aeiou]y) )", "$1Y")

# Conditions on a reversed stem. A stem's measure is its number of vowel-consonant sequences.
_V, _C = "[aeiouy]", "[^aeiouy ]"
_HAS_VOWEL = f"(?={_C}*+{_V})"
_MEASURE_OVER_0 = f"(?={_V}*+{_C}++{_V})"
_MEASURE_OVER_1 = f"(?={_V}*+{_C}++{_V}++{_C}++{_V})"
_ONE_SHORT_SYLLABLE = f"[^aeiouywxY ]{_V}{_C}++ "


def _build_suffix_patterns(
    rules: Mapping[str, str], condition: str = "", **suffix_conditions: str
) -> dict[str, str]:
    """Build patterns for suffix rules so that only a word's longest matching suffix is tried.

    Each rule removes trailing letters and may append others. The result maps the appended letters
    to one pattern matching the removed ones. `suffix_conditions` adds per-suffix conditions.
    """
    alternatives = defaultdict(list)
    for suffix, replacement in rules.items():
        shared_prefix = commonprefix([suffix, replacement])
        removed, added = suffix.removeprefix(shared_prefix), replacement.removeprefix(
            shared_prefix
        )
        extensions = [
            other.removesuffix(suffix) for other in rules if other.endswith(suffix)
        ]
        longest_match_guard = "".join(
            f"(?!{extension[::-1]})" for extension in extensions if extension
        )
        stem_condition = (
            longest_match_guard + suffix_conditions.get(suffix, "") + condition
        )
        if removed:
            alternatives[added].append(
                f"{removed[::-1]}(?={shared_prefix[::-1]}{stem_condition})"
            )
    return {
        added: build_alternation(patterns) for added, patterns in alternatives.items()
    }


def _replace_suffix_rule(suffix_pattern: str, replacement: str) -> tuple[str, str]:
    return f" {suffix_pattern}", f" {replacement[::-1]}"


def _strip_suffixes_rule(*suffix_patterns: str) -> tuple[str, str]:
    """Combine removal-only steps into one pass, each matching where the previous one ended."""
    return (
        " " + "".join(f"(?:{pattern})?+" for pattern in suffix_patterns) + "(?<! )",
        " ",
    )


_ED_OR_ING = f"(?:de(?!e)|gni){_HAS_VOWEL}"
_DOUBLED_CONSONANT = r"(?:([^aeiouylsz ])(?=\1)|Y(?=y))"
_STEP_1A = _build_suffix_patterns(STEP_1A, s="(?=[^ ]{2})")[""]
_STEP_2 = _build_suffix_patterns(STEP_2, _MEASURE_OVER_0)

_PASSES = [
    # Steps 1a and 1b. Replace -ed or -ing with e after at, bl, iz or a short syllable.
    _replace_suffix_rule(
        f"{_STEP_1A}?+{_ED_OR_ING}(?=ta|lb|zi|{_ONE_SHORT_SYLLABLE})", "e"
    ),
    _strip_suffixes_rule(
        _STEP_1A, f"d(?=ee{_MEASURE_OVER_0})|{_ED_OR_ING}{_DOUBLED_CONSONANT}?"
    ),
    # Step 1c: replace a final y with i.
    _replace_suffix_rule(f"(?:Y|y(?!{_V})){_HAS_VOWEL}", "i"),
    _replace_suffix_rule(_STEP_2["le"], "le"),
    _replace_suffix_rule(_STEP_2["e"], "e"),
    _strip_suffixes_rule(
        _STEP_2[""],
        _build_suffix_patterns(STEP_3, _MEASURE_OVER_0)[""],
        _build_suffix_patterns(STEP_4, ion="(?=[st])")[""] + _MEASURE_OVER_1,
        # Step 5: remove a final e, then reduce a final ll to l.
        f"e{_MEASURE_OVER_0}(?!{_ONE_SHORT_SYLLABLE})",
        f"l(?=l){_MEASURE_OVER_1}",
    ),
]


def stem_words(words: Column) -> Column:
    """Stem each word in a lowercase, space-delimited string, preserving all spaces."""
    padded = regexp_replace(concat(lit(" "), words, lit(" ")), *_MARK_CONSONANT_Y)
    reversed_stems = substr(apply_regex_rules(reverse(padded), _PASSES), lit(2))
    return replace(substr(reverse(reversed_stems), lit(2)), lit("Y"), lit("y"))
