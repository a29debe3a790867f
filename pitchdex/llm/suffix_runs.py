"""Front coding and multiway merging for sorted runs of fixed-length strings.

The merge uses the longest common prefix (LCP) loser tree of Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

import numpy as np

from pitchdex.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row of a byte matrix, or 0 for the first."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(
    strings: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode rows as (LCP lengths with the previous row in the run, remaining tail bytes)."""
    prefix_lengths = common_prefix_lengths(strings)
    prefix_lengths[run_starts] = 0
    return (
        prefix_lengths,
        strings[np.arange(strings.shape[1]) >= prefix_lengths[:, None]],
    )


def merge_runs(
    run_lengths: np.ndarray, prefix_lengths: np.ndarray, tails: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty front-coded runs into (sort order, LCP lengths with the previous string).

    Each tree node stores its loser and that string's LCP with the winner. Of two strings, the one
    with the longer LCP with the last output sorts first, so most comparisons read no bytes and the
    rest skip the known prefix. Reads always fall within the tails, so no decoding is needed.
    """
    n_runs = len(run_lengths)
    prefix_lengths = prefix_lengths.astype(np.int64)
    boundaries = lengths_to_offsets(run_lengths)
    base_offsets = (
        lengths_to_offsets(width - prefix_lengths)[:-1] - prefix_lengths
    ).tolist()
    next_lcps = np.roll(prefix_lengths, -1)
    next_lcps[boundaries[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()
    leaf_parents = np.repeat((n_runs + np.arange(n_runs)) // 2, run_lengths).tolist()
    losers, loser_lcps = [0] * n_runs, [None] * n_runs

    def sift_up(node: int, candidate: int, lcp: int) -> tuple[int, int]:
        """Propagate the winner of each comparison up to the root or the first empty node."""
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp is None:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if loser_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    losers[node],
                    loser_lcp,
                )
            elif loser_lcp == lcp != _EXHAUSTED:
                candidate_base = base_offsets[candidate]
                loser_base = base_offsets[losers[node]]
                a = tails[candidate_base + loser_lcp]
                b = tails[loser_base + loser_lcp]
                if a == b:
                    a = int.from_bytes(
                        tails[candidate_base + loser_lcp : candidate_base + width]
                    )
                    b = int.from_bytes(
                        tails[loser_base + loser_lcp : loser_base + width]
                    )
                    loser_lcps[node] = width - ((a ^ b).bit_length() + 7) // 8
                if b < a:
                    losers[node], candidate = candidate, losers[node]
            node >>= 1
        return candidate, lcp

    # Comparing identical strings reads one byte past their ends; either ordering is then correct.
    tails += b"\0"
    order, lcps = [], []
    for start in boundaries[:-1].tolist():
        winner, lcp = sift_up(leaf_parents[start], start, 0)
    for _ in range(len(prefix_lengths)):
        order.append(winner)
        lcps.append(lcp)
        winner, lcp = sift_up(leaf_parents[winner], winner + 1, next_lcps[winner])
    return np.array(order, np.int64), np.array(lcps, np.int64)
