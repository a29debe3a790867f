"""Tokenize texts into templates with typed placeholders for numbers, names and units.

Token types are context-independent, so a passage has the same template wherever it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchdex.llm import arrays

CONTENT, FUNCTION, NUMBER, NAME, UNIT = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units are split by whether their plural is formed by appending -s.
_REGULAR_PLURAL_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    hectare milligram gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre
    gallon quart pint cup teaspoon tablespoon second minute hour day week month year sec min hr
    dollar cent euro rupee peso degree watt kilowatt volt joule calorie byte megabyte gigabyte
""".split()
_OTHER_UNITS = """
    mm cm m km ft yd mi inch inches foot feet mg g kg oz ml l ms mph kph usd eur gbp yen percent
    celsius fahrenheit kelvin kw kwh kb mb gb
""".split()
UNITS = [
    *_REGULAR_PLURAL_UNITS,
    *(f"{unit}s" for unit in _REGULAR_PLURAL_UNITS),
    *_OTHER_UNITS,
]
# Words that are never treated as names, even when capitalized (e.g. at the start of a sentence).
FUNCTION_WORDS = """
    a an the this that these those each every all some any no both if then when while after before
    what which who whose where why how many much and or but so because in on at of for from to with
    by as is are was were be has have had do does did can will would there it its i you we they
    their he she his her him
""".split()
# Pronouns vary with the name they refer to, so all are normalized to the first entry.
_PRONOUNS = ("he", "she", "his", "her", "him")

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_ALNUM_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else arrays.SPACE for b in range(256)
)
_NUMBER_SEPARATORS = np.frombuffer(b".,/:", np.uint8)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: case-folded hashes, types and per-text offsets."""

    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    def template(self) -> np.ndarray:
        """Return token hashes with numbers, names and units replaced by per-type placeholders."""
        placeholders = arrays.mix(np.arange(UNIT + 1, dtype=np.uint64))
        return np.where(self.types >= NUMBER, placeholders[self.types], self.values)


def _split_words(texts: arrays.Texts) -> tuple[pa.Array, np.ndarray]:
    """Return alphanumeric words and per-text offsets. `1,000.5` counts as one word."""
    raw, offsets = arrays.encode_texts(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    data = np.frombuffer(bytearray(raw).translate(_ALNUM_ONLY_TABLE), np.uint8)
    digit_positions = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    between_digits = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
    separator_positions = between_digits[
        np.isin(raw[between_digits], _NUMBER_SEPARATORS)
    ]
    data[separator_positions] = raw[separator_positions]
    starts, ends = arrays.find_word_spans(data)
    words = arrays.to_binary_array(
        data[data != arrays.SPACE], arrays.lengths_to_offsets(ends - starts)
    )
    return words.view(pa.string()), np.searchsorted(starts, offsets)


def tokenize(texts: arrays.Texts) -> Tokens:
    """Tokenize valid UTF-8 texts, classifying each distinct word once. Nulls yield no tokens."""
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(unique_words)), "ß", "ss"
    )

    def is_in(vocabulary) -> pa.Array:
        return pc.is_in(casefolded, pa.array(vocabulary))

    type_masks = {
        NUMBER: pc.or_(
            pc.utf8_is_digit(pc.utf8_slice_codeunits(unique_words, 0, 1)),
            is_in(NUMBER_WORDS),
        ),
        UNIT: is_in(UNITS),
        FUNCTION: is_in(FUNCTION_WORDS),
        NAME: pc.utf8_is_title(unique_words),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()]
    types = np.select(conditions, list(type_masks), CONTENT).astype(np.uint8)
    data, boundaries = arrays.get_binary_buffers(
        pc.if_else(is_in(_PRONOUNS), _PRONOUNS[0], casefolded)
    )
    hashes = arrays.hash_spans(
        np.frombuffer(data, np.uint8), boundaries[:-1], boundaries[1:]
    )
    indices = encoded.indices.to_numpy()
    return Tokens(hashes[indices], types[indices], offsets)
