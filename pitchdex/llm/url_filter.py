"""Classify URLs with explicit rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from pitchdex.functions.text import null_to_empty
from pitchdex.llm import arrays

ALLOW, BLOCK = "allow", "block"

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 18
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """`N_FEATURES` weights and an intercept that predict the log-odds of blocking a URL."""

    weights: np.ndarray
    intercept: float


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    host = regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL has no `://`."""
    return regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 2)


def _extract_features(
    hosts: arrays.Texts, paths: arrays.Texts
) -> tuple[np.ndarray, ...]:
    """Return hashed n-gram features as a sparse COO matrix (row, feature, value).

    Host and path are hashed separately and weighted equally.
    """
    entries = []
    for field_index, texts in enumerate((hosts, paths)):
        delimited = [f"\2{text}\3" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in delimited], np.int64)
        code_points = np.frombuffer("".join(delimited).encode("utf-32-le"), np.uint32)
        char_hashes = arrays.mix(
            code_points.astype(np.uint64) + np.uint64((field_index + 1) << 32)
        )
        ngram_counts = {size: np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES}
        values = np.maximum(sum(ngram_counts.values()), 1) ** -0.5
        for size, count in ngram_counts.items():
            starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[:-1], count
            )
            hashes = arrays.mix(arrays.hash_windows(char_hashes, size)[starts])
            rows = np.repeat(np.arange(len(delimited)), count)
            entries.append(
                (rows, (hashes % np.uint64(N_FEATURES)).astype(np.int64), values[rows])
            )
    return tuple(map(np.concatenate, zip(*entries)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit(sample: pa.Table, l2: float, n_steps: int) -> UrlModel:
    """Minimize the class-balanced logistic loss with AdaGrad."""
    labels = sample["blocked"].to_numpy().astype(np.int64)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    rows, features, values = _extract_features(sample["host"], sample["path"])
    active_features, columns = np.unique(features, return_inverse=True)
    theta = np.zeros(len(active_features) + 1)
    squared_grad_sum = 1e-12
    for _ in range(n_steps):
        log_odds = np.bincount(rows, theta[columns] * values, len(labels)) + theta[-1]
        errors = (_sigmoid(log_odds) - labels) * sample_weights
        weight_grad = (
            np.bincount(columns, errors[rows] * values, len(active_features))
            + l2 * theta[:-1]
        )
        gradient = np.append(weight_grad, errors.sum())
        squared_grad_sum += gradient @ gradient
        theta -= 4 * gradient / np.sqrt(squared_grad_sum)
    weights = np.zeros(N_FEATURES)
    weights[active_features] = theta[:-1]
    return UrlModel(weights, float(theta[-1]))


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    l2: float = 1e-4,
    n_steps: int = 100,
) -> UrlModel:
    """Train on a small (url, blocked boolean) table, ignoring rows without a label or a host.

    Up to `max_examples` distinct rows, those with the lowest hashes, are collected to the driver.
    A URL with conflicting labels counts towards both classes. With no examples, all URLs score 0.5.
    """
    url = make_valid_utf8("url")
    examples = labelled_urls.select(
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        col("blocked").cast("boolean"),
    ).where("host != '' AND blocked IS NOT NULL")
    sample = (
        examples.distinct().orderBy(xxhash64(*examples.columns)).limit(max_examples)
    )
    return _fit(sample.toArrow(), l2, n_steps)


def _first_matching_rule(rules: Sequence[UrlRule], attribute: str) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    conditions = (
        host.endswith(f".{rule.host}") & path.startswith(rule.path) for rule in rules
    )
    cases = (
        when(cond, getattr(rule, attribute)) for cond, rule in zip(conditions, rules)
    )
    return coalesce(*cases, lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` based on each row's full `url`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    a URL is blocked when the model's probability, `block_score`, exceeds `threshold`. Rows are
    classified independently without a shuffle, so duplicates are preserved. A null URL or one
    without `://` has an empty host and path, matches no rule, and is scored by the intercept alone.
    """
    rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    weights = pages.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    @arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        log_odds = np.full(len(hosts), intercept)
        for chunk in arrays.chunk_by_bytes(paths):
            rows, features, values = _extract_features(hosts[chunk], paths[chunk])
            log_odds[chunk] += np.bincount(
                rows, weights.value[features] * values, len(hosts[chunk])
            )
        return pa.array(_sigmoid(log_odds))

    url = make_valid_utf8("url")
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(
            {
                "rule": _first_matching_rule(rules, "name"),
                "block_score": score("host", "path"),
            }
        )
        .withColumn(
            "verdict", coalesce(_first_matching_rule(rules, "verdict"), model_verdict)
        )
    )
