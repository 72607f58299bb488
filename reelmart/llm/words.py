"""Tokenize batches of text without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelmart.llm.arrays import lengths_to_bounds, to_binary_array, flatten_bytes
from reelmart.sources.task_io import pickle_module_by_value

# Word separator sets: whitespace only, or every non-alphanumeric ASCII byte.
WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts.

    The words of text `i` are `values[bounds[i]:bounds[i + 1]]`. `starts` holds each word's byte
    offset within the whole batch.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Split texts on `separators` and lowercase ASCII letters. Null texts produce no words."""
    data, text_bounds = flatten_bytes(texts)
    word_byte_table = bytearray([True]) * 256
    for code in separators:
        word_byte_table[code] = False
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = to_binary_array(
        data.translate(LOWERCASE_TABLE, separators), lengths_to_bounds(ends - starts)
    )
    return TokenizedBatch(values, np.searchsorted(starts, text_bounds), starts)


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


pickle_module_by_value(__name__)
