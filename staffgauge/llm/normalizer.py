"""SentencePiece normalisation with byte-level alignment to the source text. Runs on executors."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()


class CharacterMap(NamedTuple):
    """Compiled rules: a double-array trie over UTF-8 bytes, whose leaves point to null-terminated ``replacements``."""

    trie: np.ndarray
    replacements: np.ndarray
    terminators: np.ndarray

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        trie = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        return cls(trie, replacements, np.flatnonzero(replacements == 0))

    def longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length (0 if no match) and replacement offset of the longest matching rule at each start.

        The trie traversal is vectorised over all starts, advancing one byte per step until none remains active.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int32)
        if not len(self.trie):
            return match_lengths, replacement_offsets
        active = np.arange(len(starts))
        nodes = np.full(len(starts), _child_offsets(self.trie[0]))
        depth = 0
        while len(active):
            positions = starts[active] + depth
            labels = source.take(positions, mode="clip")
            units = self.trie[nodes ^ labels]
            has_transition = (units & 0x800000FF == labels) & (positions < len(source))
            active = active[has_transition]
            nodes = (nodes ^ labels ^ _child_offsets(units))[has_transition]
            units = units[has_transition]
            depth += 1
            has_leaf = units & 0x100 > 0
            match_lengths[active[has_leaf]], replacement_offsets[active[has_leaf]] = (
                depth,
                self.trie[nodes[has_leaf]] & 0x7FFFFFFF,
            )
        return match_lengths, replacement_offsets


class Normalizer(NamedTuple):
    """A character map, the ``reserved`` symbols exempt from it, and whitespace handling options."""

    rules: CharacterMap
    reserved: Sequence[bytes]
    adds_space: bool
    collapses_spaces: bool
    marks_spaces: bool
    space_comes_last: bool

    def align(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text, and an offset into ``text`` for each output byte and the end position."""
        buffer = np.concatenate(
            [np.frombuffer(text, np.uint8), self.rules.replacements]
        )
        starts, buffer_offsets, sizes = self._rewrites(text)
        if self.collapses_spaces:
            past_leading_spaces = np.logical_or.accumulate(
                (sizes != 1) | (buffer[buffer_offsets] != SPACE)
            )
            starts = starts[past_leading_spaces]
            buffer_offsets = buffer_offsets[past_leading_spaces]
            sizes = sizes[past_leading_spaces]
        if not len(starts):
            return b"", np.zeros(1, np.int32)
        source_offsets = np.repeat(starts, sizes)
        shifts = buffer_offsets - (np.cumsum(sizes, dtype=np.int32) - sizes)
        data = buffer[
            np.repeat(shifts, sizes) + np.arange(len(source_offsets), dtype=np.int32)
        ]
        if self.collapses_spaces:
            # In each run of spaces, keep only those produced by the run's first source character.
            run_start = np.maximum.accumulate(
                np.where(data == SPACE, 0, np.arange(1, len(data) + 1))
            )
            keep_mask = (data != SPACE) | (run_start > 0) & (
                source_offsets == source_offsets.take(run_start, mode="clip")
            )
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]
        return self._with_spaces(data, source_offsets, starts[0], len(text))

    def _rewrites(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, and the offset and size of its output in the text + replacements buffer."""
        source = np.frombuffer(text, np.uint8)
        char_boundaries = np.append(
            np.flatnonzero(source & 0xC0 != 0x80), len(text)
        ).astype(np.int32)
        starts = char_boundaries[:-1]
        buffer_offsets = char_boundaries[:-1].copy()
        sizes = np.diff(char_boundaries)
        match_lengths, replacement_offsets = self.rules.longest_matches(source, starts)
        matched = np.flatnonzero(match_lengths)
        terminators = self.rules.terminators
        buffer_offsets[matched] = len(text) + replacement_offsets[matched]
        sizes[matched] = (
            terminators[np.searchsorted(terminators, replacement_offsets[matched])]
            - replacement_offsets[matched]
        )
        for symbol in sorted(
            (symbol for symbol in self.reserved if symbol in text), key=len
        ):
            indices = np.searchsorted(
                starts,
                [
                    match.start()
                    for match in re.finditer(b"(?=%b)" % re.escape(symbol), text)
                ],
            )
            match_lengths[indices], buffer_offsets[indices], sizes[indices] = (
                len(symbol),
                starts[indices],
                len(symbol),
            )
        keep_mask = np.ones(len(starts), bool)
        for index in np.flatnonzero(starts + match_lengths > char_boundaries[1:]):
            if keep_mask[index]:
                keep_mask[
                    index
                    + 1 : np.searchsorted(starts, starts[index] + match_lengths[index])
                ] = False
        return starts[keep_mask], buffer_offsets[keep_mask], sizes[keep_mask]

    def _with_spaces(
        self, data: np.ndarray, source_offsets: np.ndarray, start: int, end: int
    ) -> tuple[bytes, np.ndarray]:
        space = SPACE_MARK if self.marks_spaces else b" "
        dummy_space = space * self.adds_space
        prefix, suffix = (
            (b"", dummy_space) if self.space_comes_last else (dummy_space, b"")
        )
        output = prefix + data.tobytes().replace(b" ", space)
        expanded_offsets = np.repeat(
            source_offsets, 1 + (len(space) - 1) * (data == SPACE)
        )
        source_offsets = np.concatenate(
            [np.full(len(prefix), start), expanded_offsets, [end]], dtype=np.int32
        )
        size = len(output)
        while self.collapses_spaces and output.endswith(space, 0, size):
            size -= len(space)
        return output[:size] + suffix, np.append(
            source_offsets[:size], np.full(len(suffix) + 1, source_offsets[size])
        )


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode the offsets to XOR with each trie unit's position to locate its children."""
    return (units >> 10) << ((units & 0x200) >> 6)
