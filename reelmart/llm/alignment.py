"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, SIGMOD 2003) and banded local alignment."""

import numpy as np

from reelmart.sources.task_io import pickle_module_by_value

# Two texts that share a substring of NGRAM_SIZE + WINDOW_SIZE - 1 bytes always share a fingerprint.
NGRAM_SIZE = 10
WINDOW_SIZE = 6

MATCH, MISMATCH, GAP = 2, -1, -1


def winnow(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of the n-grams with the minimum hash in any window, including ties."""
    num_ngrams = len(data) - NGRAM_SIZE + 1
    if num_ngrams < WINDOW_SIZE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    head, tail = [
        np.ndarray(num_ngrams, "<u8", data, offset, strides=1)
        for offset in (0, NGRAM_SIZE - 8)
    ]
    hashes = (head * 0x9E3779B97F4A7C15 + tail * 0xC2B2AE3D27D4EB4F >> 32).astype(
        np.uint32
    )
    window_minima = _sliding_reduce(np.minimum, hashes)
    # A hash is the minimum of some window if it equals the largest minimum of the windows containing it.
    starts = np.flatnonzero(
        hashes == _sliding_reduce(np.maximum, np.pad(window_minima, WINDOW_SIZE - 1))
    )
    return starts, hashes[starts]


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, reach: int
) -> tuple[int, np.ndarray]:
    """Return the best Smith-Waterman score and that alignment's matching (template, text) position pairs.

    Template position `i` can only align with text positions within `reach` of `i + diagonal`, so the
    runtime is independent of the text length.
    """
    band_width = 2 * reach + 1
    band_start = diagonal - reach
    positions = np.arange(band_start, band_start + len(template) + band_width - 1)
    segment = np.where(
        (positions >= 0) & (positions < len(text)),
        text.take(positions, mode="clip"),
        -1,
    )
    match_scores = np.where(
        np.lib.stride_tricks.sliding_window_view(segment, band_width)
        == template[:, None],
        MATCH,
        MISMATCH,
    )

    scores = np.zeros((len(template) + 1, band_width + 1), np.int32)
    gap_penalties = GAP * np.arange(band_width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0)
        row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties

    row, column = divmod(int(scores.argmax()), band_width + 1)
    best_score, pairs = int(scores[row, column]), []
    while cell_score := scores[row, column]:
        if cell_score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if match_scores[row, column] == MATCH:
                pairs.append((row, band_start + row + column))
        elif cell_score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, np.array(pairs[::-1], np.int64).reshape(-1, 2)


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce each sliding window with `ufunc`, doubling the covered length on each pass."""
    covered = 1
    while covered < WINDOW_SIZE:
        step = min(covered, WINDOW_SIZE - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


pickle_module_by_value(__name__)
