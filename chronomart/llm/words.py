"""Vectorized word tokenization and hashing, using flat arrays with one offset per text."""

import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_set(members: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(code in members for code in range(256))


NOT_SPACE = byte_set(set(range(256)) - set(string.whitespace.encode()))
ALPHANUMERIC = byte_set(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_hash_constants(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom 64-bit constants that are stable across machines and releases."""
    return mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's numbers into one binary value, which Spark stores and transfers much faster than a list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _is_separator(character: int) -> bool:
    """Return whether a UTF-8 character, packed as a little-endian integer, is not a letter, number or mark."""
    return (
        unicodedata.category(character.to_bytes(4, "little").decode()[0])[0]
        not in "LNM"
    )


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase `texts` and replace non-ASCII separators with spaces, for tokenizing with `ALPHANUMERIC`."""
    lower = pc.utf8_lower(texts)
    validity, offsets, data = lower.buffers()
    codes = np.pad(np.frombuffer(data or b"", np.uint8), (0, 3))
    starts = np.flatnonzero(codes >= 0xC0)
    lengths = 2 + (codes[starts] >= 0xE0) + (codes[starts] >= 0xF0)
    characters = (
        np.ndarray(len(codes) - 3, "<u4", codes, strides=1)[starts]
        & _LOW_BYTES[lengths]
    )
    separators = np.flatnonzero(
        np.isin(
            characters, list(filter(_is_separator, pc.unique(characters).to_pylist()))
        )
    )
    for byte_index in range(4):
        codes[starts[separators[lengths[separators] > byte_index]] + byte_index] = ord(
            " "
        )
    return pa.Array.from_buffers(
        lower.type,
        len(lower),
        [validity, offsets, pa.py_buffer(codes)],
        offset=lower.offset,
    )


class Words:
    """The maximal runs of `word_bytes` in `texts`. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.text_starts = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = (
            terminated.buffers()[2][: self.text_starts[-1]].to_pybytes() + b"\n" * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data.translate(word_bytes), bool), prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads()) + self.lengths.view(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            chunks = self._load(
                self.starts[pending] + offset, self.lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
            pending = pending[self.lengths[pending] > offset + 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending], strict=True
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the new offsets. Sorts `values` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


class WordEncoder:
    """A caching word-to-token-id encoder for tokenizers that encode each word independently.

    Caches up to `capacity` short words. When the cache is full, the newer half is evicted, because
    frequent words tend to be seen early.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], capacity: int = 690_000):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct `words`."""
        keys = words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, keys))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for index in cache_misses:
            packed[index] = array("i", self._encode(keys[index])).tobytes()
            if len(keys[index]) <= _LONG_WORD:
                self._known[keys[index]] = packed[index]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.frombuffer(b"".join(packed), np.int32)
        )


def expand_words(
    words: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map each row's words to lists of values. `expand` receives each distinct word once."""
    encoded = words.flatten().dictionary_encode()
    expanded = expand(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(words.offsets), expanded.values
    )
