"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. The
bits needed to encode those phrases estimate its cross-entropy, and the language with the lowest
estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from pitchdex.llm import arrays
from pitchdex.llm.results import with_struct_fields
from pitchdex.llm.suffix_automaton import PADDING, count_phrases, build_suffix_automaton
from pitchdex.sources.scratch import measure

UNDETERMINED = "und"

# Texts are parsed in parallel lanes. A lane boundary also ends a phrase, equally for all languages.
LANE_BYTES = 256
_LANES_PER_CHUNK = 1 << 15
# Bits to encode a phrase's length, on top of its offset. Avoids a bias towards tiny references.
_LENGTH_BITS = 8
_LETTER = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else arrays.SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, with the byte length and suffix automaton of each one's reference text."""

    languages: tuple[str, ...]
    n_bytes: tuple[int, ...]
    automata: tuple[np.ndarray, ...]


def _normalize_texts(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, strip ASCII digits and punctuation, and end each word with one space."""
    return arrays.collapse_spaces(
        *arrays.encode_texts(pc.utf8_lower(texts), _LETTERS_ONLY_TABLE)
    )


def _build_reference_automaton(passages: pa.Table) -> pa.Table:
    text = _normalize_texts(passages.sort_by("draw")["passage"])[0].tobytes()
    automaton = build_suffix_automaton(text).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "n": [len(text)], "automaton": [automaton]}
    )


def train_language_model(
    labelled: DataFrame,
    texts_per_language: int = 256,
    passage_chars: int = 384,
    max_languages: int = 200,
) -> LanguageModel:
    """Train a model on (text, lang). Rows with a null label or no letters are ignored.

    A language's reference is a bounded sample: the middle `passage_chars` characters of up to
    `texts_per_language` distinct texts, one per hash bucket. The sample is unaffected by duplicates
    and row order, and a large language does not cause task skew.

    The model is broadcast and takes up to 36 bytes per reference byte, so more than
    `max_languages` labels raises a ValueError.
    """
    texts = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    valid_texts = texts.where(isnotnull("lang") & col("text").rlike(_LETTER))
    buckets = valid_texts.groupBy("lang", pmod("draw", lit(texts_per_language)))
    sample = measure(buckets.agg(F.min("draw").alias("draw")).select("lang", "draw"))
    if (n_languages := sample.df.select("lang").distinct().count()) > max_languages:
        raise ValueError(f"found {n_languages} languages; raise max_languages")
    start = greatest((length("text") - passage_chars) / 2, lit(0)).cast("int") + 1
    passage = make_valid_utf8(substring("text", start, passage_chars)).alias("passage")
    passages = texts.join(sample.join_side, ["lang", "draw"]).select(
        "lang", "draw", passage
    )
    schema = "lang string, n long, automaton binary"
    model_rows = sorted(
        passages.distinct()
        .groupBy("lang")
        .applyInArrow(_build_reference_automaton, schema)
        .collect()
    )
    return LanguageModel(
        tuple(row.lang for row in model_rows),
        tuple(row.n for row in model_rows),
        tuple(
            np.frombuffer(row.automaton, np.int32).reshape(-1, 3) for row in model_rows
        ),
    )


def _compute_entropies(texts: arrays.Texts, model: LanguageModel) -> np.ndarray:
    """Return bits per byte for each text and language, plus a final no-match baseline column."""
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    n_lanes = -(-lengths // LANE_BYTES)
    lane_offsets = arrays.lengths_to_offsets(n_lanes)
    remaining = np.repeat(lengths, n_lanes) - LANE_BYTES * arrays.concat_ranges(
        0, n_lanes
    )
    lanes = np.full((lane_offsets[-1], LANE_BYTES), PADDING, np.uint8)
    lanes[
        np.tri(LANE_BYTES + 1, LANE_BYTES, -1, bool)[np.minimum(remaining, LANE_BYTES)]
    ] = data
    lanes = np.ascontiguousarray(lanes.T)
    n_phrases = [
        arrays.row_sums(count_phrases(automaton, lanes), lane_offsets)
        for automaton in model.automata
    ]
    reference_sizes = np.array([*model.n_bytes, max(model.n_bytes, default=0)])
    bits = np.column_stack([*n_phrases, lengths]) * (
        np.log2(reference_sizes + 1) + _LENGTH_BITS
    )
    return bits / np.maximum(lengths, 1)[:, None]


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    n_lanes = pc.binary_length(texts).fill_null(0).to_numpy() // LANE_BYTES + 1
    chunks = arrays.chunk_by_weight(n_lanes, _LANES_PER_CHUNK)
    entropies = np.vstack([_compute_entropies(texts[chunk], model) for chunk in chunks])
    has_letter = (
        pc.match_substring_regex(texts, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    lang_indices = np.where(
        has_letter, entropies[:, :-1].argmin(axis=1), len(model.languages)
    )
    best, second_best = np.sort(entropies, axis=1).T[:2]
    fields = {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
        "score": pa.array(
            1 - np.divide(best, second_best, out=np.ones_like(best), where=has_letter)
        ),
        "entropy": pa.array(best, mask=~has_letter),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, entropy double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_batch(texts, LanguageModel(**broadcast_model.value))

    return predict(make_valid_utf8("text"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `entropy`, using only the full `text`, without a shuffle.

    `entropy` is the predicted language's bits per byte. `score`, from 0 to 1, is the fraction of
    bits saved relative to the second-best candidate, so it is near 0 for mixed text, noise and
    unknown languages. Ties are broken by language name and score 0. If the text is null or has no
    letters, or the model has no languages, the prediction is `und` with score 0 and null entropy.
    All rows are returned.
    """
    fields = ("lang_pred", "score", "entropy")
    if not model.languages:
        defaults = (lit(UNDETERMINED), lit(0.0), lit(None).cast("double"))
        return docs.withColumns(dict(zip(fields, defaults)))
    return with_struct_fields(
        docs, _prediction_column(docs.sparkSession, model), *fields
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.02,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose text is in one of `languages`.

    Defaults to all languages in the model. Texts that are `und` or score below `min_score` are
    dropped.
    """
    target_languages = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    if not target_languages:
        return docs.limit(0)
    prediction = _prediction_column(docs.sparkSession, model)
    is_target = prediction["entropy"].isNotNull() & prediction["lang_pred"].isin(
        target_languages
    )
    return docs.where(is_target & (prediction["score"] >= min_score))
