"""Detect license texts and notices in documents, including reflowed, reworded or truncated ones."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.alignment import NGRAM_SIZE, WINDOW_SIZE, align, winnow
from reelmart.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)
from reelmart.llm.batches import map_arrow_columns
from reelmart.llm.words import PUNCTUATION, TokenizedBatch, split_words
from reelmart.sources.task_io import pickle_module_by_value

# Texts or headings of common public licenses and their standard notices, each preceded by a `== name` line.
COMMON_TEMPLATES_PATH = Path(__file__).parent / "license_templates.txt"

# The only bundled license name that isn't an SPDX identifier.
NO_LICENSE = "All-Rights-Reserved"

MIN_COVERAGE = 0.6

# Limit on the combined size of the templates, since all of them are sent to every task.
MAX_TEMPLATE_CHARACTERS = 16 * 1024 * 1024

# Alignment band radius in words: a minimum plus a fraction of the template length, capped at a maximum.
LEAST_REACH = 6
REACH_SHARE = 0.15
MOST_REACH = 400

MATCHES_SCHEMA = (
    "matches array<struct<license: string, coverage: double, start: int, end: int, "
    "spans: array<struct<start: int, end: int>>>>"
)


def load_common_templates() -> list[tuple[str, str]]:
    """Return the bundled (license name, template text) pairs. Braces mark phrases that must match exactly.

    Includes a template for each license's SPDX tag. A tag listing several licenses matches only the first.
    """
    parts = re.split(
        r"^== (.+)\n", COMMON_TEMPLATES_PATH.read_text(), flags=re.MULTILINE
    )
    names, texts = parts[1::2], parts[2::2]
    tags = [
        (name, f"{{SPDX-License-Identifier: {name}}}")
        for name in dict.fromkeys(names)
        if name != NO_LICENSE
    ]
    return [*zip(names, texts), *tags]


def load_templates(directory: str) -> list[tuple[str, str]]:
    """Load one template per `<name>.txt` file (SPDX license list layout). Only the driver needs the directory."""
    return [
        (file.stem, file.read_text("utf-8"))
        for file in sorted(Path(directory).glob("*.txt"))
    ]


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the id and license `matches` for each input row, using the bundled templates by default.

    Each match contains the `license`, its `coverage` (the fraction of template words aligned), its
    `start` and `end`, and the `spans` within it that match word for word. Offsets are in code
    points, with exclusive ends. ASCII case, ASCII punctuation and line breaks are ignored. All
    occurrences are returned in document order. Overlaps are resolved by alignment score, then
    coverage, then template order.

    Null and empty texts have no matches, and long texts are never truncated. Matches depend only on
    the text, so duplicate rows get the same result and ids may be null. Other columns are ignored.
    """
    scanner = LicenseScanner(
        load_common_templates() if templates is None else templates, min_coverage
    )
    input_df = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    return map_arrow_columns(
        input_df, scanner, ["text"], MATCHES_SCHEMA, keep=["id"]
    ).toDF(id_column, "matches")


@dataclass(frozen=True)
class Template:
    """A license template: its token ids, required phrase ranges, and minimum fingerprint hits for a candidate."""

    license: str
    words: np.ndarray
    required: list[range]
    least_votes: float

    @property
    def reach(self) -> int:
        return min(LEAST_REACH + int(REACH_SHARE * len(self.words)), MOST_REACH)

    def most_matches(self, token_ids: np.ndarray, diagonal: int) -> int:
        """Return the bag-of-words overlap with the band around `diagonal`, an upper bound on aligned words."""
        window = token_ids[
            max(diagonal - self.reach, 0) : max(
                diagonal + len(self.words) + self.reach, 0
            )
        ]
        counts = np.bincount(self.words)
        return np.minimum(
            counts,
            np.bincount(window[window >= 0], minlength=len(counts))[: len(counts)],
        ).sum()

    def has_required(self, pairs: np.ndarray) -> bool:
        offsets = {
            template_pos: doc_pos - template_pos
            for template_pos, doc_pos in pairs.tolist()
        }
        offsets_by_phrase = [
            {offsets.get(position) for position in phrase} for phrase in self.required
        ]
        return all(
            len(phrase_offsets) == 1 and None not in phrase_offsets
            for phrase_offsets in offsets_by_phrase
        )


class LicenseScanner:
    """License matcher backed by an inverted index of template fingerprints. Hits vote for alignment diagonals."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"the templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self.least_coverage = min_coverage
        self.vocabulary, _ = split_words(
            pa.array([text for _, text in templates]), PUNCTUATION
        ).vocabulary()
        self.templates, postings = [], []
        for template_id, (name, text) in enumerate(templates):
            words = split_words(pa.array(re.split("[{}]", text)), PUNCTUATION)
            word_bytes, word_bounds = flatten_bytes(words.values)
            starts, fingerprints = winnow(word_bytes)
            if not len(starts):
                raise ValueError(
                    f"a template of {name} has fewer than {NGRAM_SIZE + WINDOW_SIZE - 1} letters and digits"
                )
            positions = np.searchsorted(word_bounds, starts, "right") - 1
            postings.append(
                np.column_stack(
                    [fingerprints, np.full(len(starts), template_id), positions]
                )
            )
            required = [
                range(*bounds) for bounds in zip(words.bounds[1::2], words.bounds[2::2])
            ]
            # A fingerprint spans about three words, so scattered edits affect more fingerprints than words.
            min_votes = max(len(starts) * min_coverage**3 / 4, 1)
            self.templates.append(
                Template(name, self._numbered(words.values), required, min_votes)
            )

        postings = np.concatenate(postings)
        self.postings = postings[np.argsort(postings[:, 0])]
        fingerprints, counts = np.unique(self.postings[:, 0], return_counts=True)
        self.fingerprints = pd.Index(fingerprints.astype(np.uint32))
        self.posting_bounds = lengths_to_bounds(counts)

    def __call__(self, texts: pa.Array) -> tuple[list]:
        words = split_words(texts, PUNCTUATION)
        data, text_bounds = flatten_bytes(texts)
        matches = [[] for _ in range(len(texts))]
        for doc_index, candidates in self._candidates(words).items():
            doc_slice = slice(words.bounds[doc_index], words.bounds[doc_index + 1])
            if alignments := self._best_alignments(
                self._numbered(words.values[doc_slice]), candidates
            ):
                content = np.frombuffer(data, np.uint8)[
                    text_bounds[doc_index] : text_bounds[doc_index + 1]
                ]
                code_points = lengths_to_bounds(content & 0xC0 != 0x80)
                starts = words.starts[doc_slice] - text_bounds[doc_index]
                ends = starts + pc.binary_length(words.values[doc_slice]).to_numpy()
                starts, ends = code_points[starts], code_points[ends]
                matches[doc_index] = [
                    _build_match(template, positions, starts, ends)
                    for template, positions in alignments
                ]
        return (matches,)

    def _numbered(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()

    def _candidates(
        self, words: TokenizedBatch
    ) -> dict[int, list[tuple[Template, np.ndarray]]]:
        """Map each document index to the templates with enough fingerprint hits and the hits' sorted diagonals."""
        word_bytes, word_bounds = flatten_bytes(words.values)
        starts, fingerprints = winnow(word_bytes)
        keys = self.fingerprints.get_indexer(fingerprints)
        starts, keys = starts[keys >= 0], keys[keys >= 0]
        counts = self.posting_bounds[keys + 1] - self.posting_bounds[keys]
        _, template_ids, template_positions = self.postings[
            concat_ranges(self.posting_bounds[keys], counts)
        ].T
        positions = np.repeat(np.searchsorted(word_bounds, starts, "right") - 1, counts)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        pair_keys = doc_indices * len(self.templates) + template_ids
        diagonals = positions - words.bounds[doc_indices] - template_positions

        order = np.lexsort((diagonals, pair_keys))
        group_starts = np.flatnonzero(run_start_mask(pair_keys[order]))
        candidates = defaultdict(list)
        for pair_key, votes in zip(
            pair_keys[order][group_starts].tolist(),
            np.split(diagonals[order], group_starts[1:]),
        ):
            doc_index, template_id = divmod(pair_key, len(self.templates))
            if len(votes) >= self.templates[template_id].least_votes:
                candidates[doc_index].append((self.templates[template_id], votes))
        return candidates

    def _best_alignments(
        self, token_ids: np.ndarray, candidates: list
    ) -> list[tuple[Template, np.ndarray]]:
        """Return the best non-overlapping alignments as (template, word positions) pairs, in document order."""
        alignments = [
            (score, template, pairs[:, 1])
            for template, votes in candidates
            for score, pairs in _find_alignments(
                template, token_ids, votes, self.least_coverage
            )
            if template.has_required(pairs)
        ]
        covered = np.zeros(len(token_ids), bool)
        selected = []
        for _, template, positions in sorted(
            alignments, key=lambda x: (-x[0], -len(x[2]) / len(x[1].words))
        ):
            if not covered[positions[0] : positions[-1] + 1].any():
                covered[positions[0] : positions[-1] + 1] = True
                selected.append((template, positions))
        return sorted(selected, key=lambda x: x[1][0])


def _find_alignments(
    template: Template, token_ids: np.ndarray, votes: np.ndarray, min_coverage: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield alignments for diagonals with enough in-band votes, most voted first, without reusing aligned words.

    Repeated phrases spread a long template's votes across its whole band. When an alignment fails,
    nearby diagonals are therefore skipped too, since their bands are nearly identical.
    """
    diagonals, counts = np.unique(votes, return_counts=True)
    band_votes = votes.searchsorted(
        diagonals + template.reach, "right"
    ) - votes.searchsorted(diagonals - template.reach)
    token_ids = token_ids.copy()
    visited = set()
    skip_radius = template.reach // 4
    min_matches = max(min_coverage * len(template.words), 1)
    order = np.argsort(-counts, kind="stable")
    for diagonal in diagonals[order][
        band_votes[order] >= template.least_votes
    ].tolist():
        while (
            diagonal not in visited
            and template.most_matches(token_ids, diagonal) >= min_matches
        ):
            score, pairs = align(template.words, token_ids, diagonal, template.reach)
            if len(pairs) < min_matches:
                visited.update(
                    range(diagonal - skip_radius, diagonal + skip_radius + 1)
                )
                break
            yield score, pairs
            token_ids[pairs[:, 1]] = -1
            visited.update((pairs[:, 1] - pairs[:, 0]).tolist())


def _build_match(
    template: Template, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
    spans = [(int(starts[run[0]]), int(ends[run[-1]])) for run in runs]
    return (
        template.license,
        len(positions) / len(template.words),
        spans[0][0],
        spans[-1][1],
        spans,
    )


pickle_module_by_value(__name__)
