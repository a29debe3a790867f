"""Detect licenses and rights notices in text using ordered signature rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from pitchdex.llm import arrays
from pitchdex.llm.license_rules import NO_LICENSE, RULES, LicenseRule
from pitchdex.llm.results import with_struct_fields

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else arrays.SPACE for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("rule", pa.int32()),
        ("priority", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("suppressed", pa.bool_()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("detections", pa.list_(_DETECTION_TYPE))]
)


def _suppress_overlaps(detections: list[dict]) -> None:
    """Suppress detections that overlap a higher-priority one or lie within one of equal priority.

    Detections are updated in place. Priority ties are broken by longest match, then by rule order.
    A suppressed detection cannot suppress others.
    """
    accepted_by_position: dict[int, list[dict]] = defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d["priority"], d["start"] - d["end"], d["rule"])
    ):
        positions = range(detection["start"], detection["end"])
        detection["suppressed"] = any(
            other["priority"] > detection["priority"]
            or (
                other["start"] <= detection["start"]
                and detection["end"] <= other["end"]
            )
            for position in positions
            for other in accepted_by_position[position]
        )
        if not detection["suppressed"]:
            for position in positions:
                accepted_by_position[position].append(detection)


class _LicenseScanner:
    """Rule matcher with two prefilters: one pass for any keyword, then each rule's own keyword."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            metadata = {
                "label": rule.label,
                "rule": rule_index,
                "priority": rule.priority,
            }
            self._by_keyword[rule.keyword.encode()].append((pattern, metadata))
        escaped = (
            "".join(rf"\x{byte:02x}" for byte in keyword)
            for keyword in self._by_keyword
        )
        self._any_keyword = "|".join(escaped)

    def _detections(self, text: bytes) -> list[dict]:
        text = b" " + text
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == arrays.SPACE)
        detections = [
            metadata
            | dict(
                zip(("start", "end"), space_offsets.searchsorted(match.span()).tolist())
            )
            for keyword, keyword_rules in self._by_keyword.items()
            if keyword in text
            for pattern, metadata in keyword_rules
            for match in pattern.finditer(text)
        ]
        _suppress_overlaps(detections)
        return sorted(detections, key=lambda d: (d["start"], d["rule"]))

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.collapse_spaces(
            *arrays.encode_texts(texts, _NORMALIZATION_TABLE)
        )
        normalized = arrays.to_binary_array(data, offsets)
        keyword_hits = pc.match_substring_regex(
            normalized, self._any_keyword
        ).to_pylist()
        detections = [
            self._detections(text.as_py()) if hit else []
            for text, hit in zip(normalized, keyword_hits)
        ]
        n_words = arrays.row_sums(data == arrays.SPACE, offsets)
        columns = [pa.array(n_words), pa.array(detections, pa.list_(_DETECTION_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_SCAN_RESULT_TYPE))


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan each row's full `text` and add `n_words`, `detections`, `licenses` and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    `detections` lists every match with its label, index in `rules`, priority, word range
    [`start`, `end`), and whether an overlapping match `suppressed` it. Suppression prevents
    "CC BY-NC" from also counting as "CC BY". `licenses` holds the sorted, distinct labels of the
    unsuppressed license matches, and `score` is their highest priority divided by 100.

    Rows are processed independently, without a shuffle, so duplicates are preserved. Null or empty
    text yields no words, empty lists and a score of 0. Ties on the same words go to the earlier rule.
    """
    scanner = _LicenseScanner(rules)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(texts[chunk]) for chunk in arrays.chunk_by_bytes(texts)]
        )

    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["label"] != NO_LICENSE)
    )
    return with_struct_fields(docs, scan("text"), "n_words", "detections").withColumns(
        {
            "licenses": sort_array(array_distinct(accepted["label"])),
            "score": zeroifnull(array_max(accepted["priority"])) / 100,
        }
    )
