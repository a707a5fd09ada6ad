"""NumPy views of texts, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PORTION_BYTES = 4 << 20


class RaggedArray(NamedTuple):
    """The values of several texts laid end to end, and how many belong to each text."""

    values: np.ndarray
    lengths: np.ndarray

    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)])

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def split(self) -> list[np.ndarray]:
        offsets = self.offsets().tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of PORTION_BYTES and one text at most, which bound the memory that work on them takes."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // PORTION_BYTES, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, with the shifts and multipliers of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sliding_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``width`` consecutive values, in log(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's words between ASCII white space, with A-Z in lower case. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def hash_words(words: pa.ListArray) -> RaggedArray:
    """A 64-bit hash for each word."""
    coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return RaggedArray(
        hashes[coded.indices.to_numpy()],
        words.value_lengths().to_numpy().astype(np.int64),
    )
