"""Longest common subsequence (LCS) of two numeric sequences, computed in linear space."""

import numpy as np


def find_lcs_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the ascending indices in `left` of one longest common subsequence with `right`."""
    indices = np.flatnonzero(np.isin(left, right))
    left, right = left[indices], right[np.isin(right, left)]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _hirschberg_split(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return np.concatenate(
        [
            indices[:prefix_len],
            indices[prefix_len + middle],
            indices[len(indices) - suffix_len :],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _hirschberg_split(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply Hirschberg's step: halve `left`, split `right` optimally and recurse on both parts."""
    if len(left) <= 1 or not len(right):
        return np.flatnonzero(np.isin(left, right))
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split_index = int((forward + backward[::-1]).argmax())
    first_half = find_lcs_indices(left[:mid], right[:split_index])
    second_half = find_lcs_indices(left[mid:], right[split_index:])
    return np.concatenate([first_half, mid + second_half])


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (right == value))
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths
