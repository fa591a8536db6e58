"""An Elias-Fano encoded n-gram trie (based on Pibiri and Venturini, 2017), stored as a single file.

Each level has three arrays. ``pointers`` holds the offset of each parent node's first child. ``keys`` holds each
node's word id, plus one, plus the last key before its sibling group. This keeps the whole level sorted, so a child
can be found by a successor search from its context's base key. ``values`` holds quantised log probabilities.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.elias_fano import EliasFano, PackedInts

# Log10 values are quantised to steps of 1/128 in the range [-24, 8).
STEPS_PER_DECADE = 128
_VALUE_BITS = 12
_MIN_STEP = -24 * STEPS_PER_DECADE


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth, sorted by parent and word. First-level nodes have parent 0."""

    parents: np.ndarray
    words: np.ndarray
    steps: np.ndarray


def quantise(log10_values: np.ndarray) -> np.ndarray:
    """Quantise log10 values to integer steps, so that sums do not depend on summation order."""
    steps = np.rint(log10_values * STEPS_PER_DECADE)
    return np.clip(steps, _MIN_STEP, _MIN_STEP + (1 << _VALUE_BITS) - 1).astype(
        np.int16
    )


def write_trie(uri: str, levels: Sequence[TrieLevel]) -> int:
    """Write a trie and return its size in bytes. Every internal node must have at least one child.

    The write is atomic, so task retries are safe.
    """
    sections = []
    for level in levels:
        pointers = lengths_to_offsets(np.bincount(level.parents))
        base_keys = lengths_to_offsets(level.words[pointers[1:] - 1] + 1)
        keys = np.append(0, base_keys[level.parents] + level.words + 1)
        values = PackedInts.encode(level.steps - _MIN_STEP, _VALUE_BITS)
        sections += [EliasFano.encode(pointers), EliasFano.encode(keys), values]
    content = np.concatenate(
        [np.array([len(sections), *map(len, sections)], np.uint64), *sections]
    )

    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content.view(np.uint8))
    file_system.move(temp_path, path)
    return content.nbytes


class Trie:
    """A reader for a trie file. Files on a mounted file system are memory-mapped; others are loaded in full."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_file(path) as file:
            content = np.frombuffer(file.read_buffer(), "<u8")
        header_end = int(content[0]) + 1
        sections = np.split(
            content[header_end:],
            lengths_to_offsets(content[1:header_end].astype(np.int64))[1:-1],
        )
        self._levels = [
            (EliasFano(pointers), EliasFano(keys), PackedInts(values))
            for pointers, keys, values in zip(
                sections[0::3], sections[1::3], sections[2::3], strict=True
            )
        ]

    def children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the child node at zero-based ``depth`` for each (parent, word id) pair, or -1 if there is none."""
        pointers, keys, _ = self._levels[depth]
        # Consecutive lookups often share a parent, so decode its child range once per run.
        is_run_start = np.diff(parents, prepend=-1) != 0
        run_parents = parents[is_run_start]
        run_indices = np.cumsum(is_run_start) - 1
        base_keys = keys[pointers[run_parents]]
        ends = pointers[run_parents + 1]
        positions, is_exact_match = keys.successor(
            base_keys[run_indices] + word_ids + 1
        )
        return np.where(
            is_exact_match & (positions <= ends[run_indices]), positions - 1, -1
        )

    def longest_match(
        self, paths: Sequence[np.ndarray], steps: np.ndarray
    ) -> np.ndarray:
        """Return the value of each path's longest matching prefix, defaulting to its entry in ``steps``.

        Lookups are fastest when the paths are sorted.
        """
        steps, active_rows, nodes = (
            steps.copy(),
            np.arange(len(steps)),
            np.zeros(len(steps), np.int64),
        )
        for depth, (column, (_, _, values)) in enumerate(
            zip(paths, self._levels, strict=True)
        ):
            word_ids = column[active_rows]
            is_run_start = (np.diff(nodes, prepend=-1) != 0) | (
                np.diff(word_ids, prepend=-1) != 0
            )
            nodes = self.children(depth, nodes[is_run_start], word_ids[is_run_start])[
                np.cumsum(is_run_start) - 1
            ]
            active_rows = active_rows[nodes >= 0]
            nodes = nodes[nodes >= 0]
            steps[active_rows] = values[nodes] + _MIN_STEP
        return steps


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
