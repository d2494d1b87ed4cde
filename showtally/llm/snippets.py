"""Dictionary encoding of texts as sequences of snippet ids, so that each distinct snippet is tokenized only once.

A snippet is roughly one word. Texts are split only where the GPT-2 pre-tokenization pattern, and any tokenizer that
drops whitespace and isolates punctuation, would also split. The tokens of a text are therefore the concatenated
tokens of its snippets.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showtally.llm.arrays import (
    byte_lengths,
    find_sorted,
    flatten_bytes,
    slice_by_weight,
)

# A task clears its snippet cache when it exceeds this size, and rebuilds it as snippets recur.
MAX_CACHE_BYTES = 32 << 20

# Body of a regex character class: Latin letters that Unicode normalization neither splits nor merges with a neighbour.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 4, 8

# UTF-8 lead bytes that may start a non-ASCII whitespace character.
_AMBIGUOUS_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.full(256, _SOLID, np.uint8)
    byte_classes[_AMBIGUOUS_LEAD_BYTES] = 0
    byte_classes[list(string.whitespace.encode())] = _SPACE | _STOP
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(b".,;:!?")] |= _STOP
    return byte_classes


def split_into_snippets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the snippets of all texts, and the number of snippets per text.

    Texts are split before the last character of each non-trailing whitespace run, and between a letter and any
    whitespace or punctuation (``.,;:!?``) that follows it.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] & _SPACE > 0) & (
        byte_classes[1:] & _SOLID > 0
    )
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
        byte_classes[1:] & _STOP > 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    snippets = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (boundaries, data))],
    )
    return snippets, np.diff(np.searchsorted(boundaries, offsets))


def is_plain_word(snippets: pa.Array) -> np.ndarray:
    """Return a mask of the snippets that contain only ``PLAIN_LETTERS``, with an optional leading space.

    Most snippets match, and need no further splitting.
    """
    return pc.match_substring_regex(snippets, f"^ ?[{PLAIN_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``block_bytes`` bytes of ``text``, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch["text"]), block_bytes // 4):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
                # Arrow's allocator would otherwise retain the memory of every old copy of the growing snippet cache.
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.Table.from_batches(buffer)


def expand_ids(id_lists: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace every id in each list with the elements of ``lookup[id]``."""
    expanded = lookup.take(id_lists.flatten())
    offsets = id_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        expanded.offsets.take(offsets - offsets[0]), expanded.values
    )


class StringIndexer:
    """Incrementally assigns zero-based ids to new strings, at a cost independent of the number already indexed.

    Strings are looked up by hash and then compared. On a hash collision, the second string just gets multiple ids.
    """

    def __init__(self):
        self.known = pa.array([], pa.large_string())
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def add(self, strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Index ``strings`` and return the id of each, along with the newly added strings."""
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        distinct_bytes = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_bytes), np.uint64, len(distinct)
        )
        hash_order = np.argsort(hashes)
        found, match_indices = find_sorted(self._hashes, hashes[hash_order])
        ids = np.empty(len(distinct), np.int32)
        ids[hash_order[found]] = self._numbers[match_indices]
        found[found] = pc.equal(
            self.known.take(self._numbers[match_indices]),
            distinct.take(hash_order[found]),
        )

        new_indices = hash_order[~found]
        ids[new_indices] = len(self.known) + np.arange(len(new_indices))
        insert_positions = np.searchsorted(self._hashes, hashes[new_indices])
        new_strings = distinct.take(new_indices)
        self._hashes = np.insert(self._hashes, insert_positions, hashes[new_indices])
        self._numbers = np.insert(self._numbers, insert_positions, ids[new_indices])
        self.known = pa.concat_arrays([self.known, new_strings])
        return ids[encoded.indices.to_numpy()], new_strings
