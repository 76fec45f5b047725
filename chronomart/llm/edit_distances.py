"""Scalar and vectorized Levenshtein distance using Myers's bit-vector algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from chronomart.llm.words import sizes_to_offsets

_WORDS_PER_BATCH = 2**13
# Fixed per-step overhead of the scalar and vectorized paths, in units of the per-word cost of `edit_distance`.
_COST_OF_ONE, _COST_OF_ARRAYS = 12, 200
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)
_LAST_BIT = np.array(63, np.uint64)


def edit_distance(left: str | bytes, right: str | bytes) -> int:
    """Compute the Levenshtein distance, encoding each column of the DP matrix as integer bit vectors.

    `vp` and `vn` mark positive and negative vertical deltas, `hp` positive horizontal deltas,
    and `d0` zero diagonal deltas.
    """
    match_masks: dict[str | int, int] = {}
    for position, char in enumerate(left):
        match_masks[char] = match_masks.get(char, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for char in right:
        match_mask = match_masks.get(char, 0)
        d0 = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp = (vn | (d0 | vp) ^ column_mask) << 1 | 1
        vp = ((d0 & vp) << 1 | (d0 | hp) ^ column_mask) & column_mask
        vn = hp & d0 & column_mask
    return len(right) + vp.bit_count() - vn.bit_count()


def _letters(texts: list[str], num_bits: int) -> np.ndarray:
    """Return the lowest `num_bits` bits of each character in the concatenated texts."""
    return (
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint8)[::4]
        & 2**num_bits - 1
    )


def half_bytes(texts: pa.Array) -> pa.Array:
    """Pack even-length texts into four bits per character. Character collisions can only reduce distances."""
    nibbles = _letters(texts.to_numpy(zero_copy_only=False).tolist(), 4)
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() // 2).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(nibbles[::2] | nibbles[1::2] << 4),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _aligned_zeros(num_rows: int, num_cols: int) -> np.ndarray:
    """Allocate a zeroed uint64 matrix with cache-line-aligned rows, which makes row operations much faster."""
    stride = num_cols + -num_cols % 8
    buf = np.zeros(num_rows * stride + 8, np.uint64)
    return buf[-buf.ctypes.data % 64 // 8 :][: num_rows * stride].reshape(
        num_rows, stride
    )[:, :num_cols]


class TextPrefixes:
    """Texts, or their `half_bytes` encodings, preprocessed for batched pairwise prefix comparison."""

    def __init__(self, texts: list[str] | list[bytes]):
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        if texts and isinstance(texts[0], bytes):
            packed = np.frombuffer(b"".join(texts), np.uint8)
            num_bits = 4
            self._letters, self.sizes = (
                np.column_stack([packed & 15, packed >> 4]).ravel(),
                2 * self.sizes,
            )
        else:
            self._letters = _letters(texts, num_bits := 6)
        self._starts, word_offsets = sizes_to_offsets(self.sizes), sizes_to_offsets(
            self.sizes // 64 + 1
        )
        padded = np.zeros(64 * word_offsets[-1], np.uint8)
        runs = np.column_stack([self.sizes, 64 - self.sizes % 64])
        padded[np.repeat(np.tile([True, False], len(texts)), runs.ravel())] = (
            self._letters
        )
        # For each 64-character block and each character code, build a bitmask of the matching positions.
        match_masks = np.full((1, word_offsets[-1]), _LOW_BITS[64])
        for bit in range(num_bits):
            is_set = np.packbits(padded & 1 << bit, bitorder="little").view("<u8")
            match_masks = np.vstack([match_masks & ~is_set, match_masks & is_set])
        self._places = match_masks.T.ravel()
        self._words = word_offsets
        self._alphabet = 2**num_bits
        # Pad so that reading the maximum text length from the start of any text stays in bounds.
        self._letters = np.pad(self._letters, (0, self.sizes.max(initial=0)))

    def least_distances(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_lens: np.ndarray,
        right_lens: np.ndarray,
        limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return edit distance lower bounds for each pair's prefixes of length `left_lens` and `right_lens`.

        The bounds are exact unless distinct characters collide in their low bits. A distance above the
        pair's entry in `limits` is reported as that limit plus one, which skips much of the DP matrix.
        """
        limits = np.maximum(left_lens, right_lens) if limits is None else limits
        distances = np.maximum(left_lens, right_lens)
        word_counts = (left_lens + 63) // 64
        # An alignment within the limit stays in this band of diagonals below and above the main diagonal.
        lower = (limits + left_lens - right_lens) // 2
        upper = (limits + right_lens - left_lens) // 2
        order = np.flatnonzero(
            (np.minimum(left_lens, right_lens) > 0) & (np.minimum(lower, upper) >= 0)
        )
        order = order[
            np.argsort(-(word_counts << 32 | right_lens)[order], kind="stable")
        ]
        neg_counts, start = -word_counts[order], 0
        while start < len(order):
            max_words = -neg_counts[start]
            end = min(
                start + 1 + _WORDS_PER_BATCH // max_words,
                np.searchsorted(neg_counts, -(max_words * 2 // 3)),
            )
            batch, start = order[start:end], end
            if len(batch) * (_COST_OF_ONE + max_words) >= _COST_OF_ARRAYS:
                band = lower[batch].max(), upper[batch].max()
                distances[batch] = self._side_by_side(
                    left[batch],
                    right[batch],
                    left_lens[batch],
                    right_lens[batch],
                    *band,
                )
                continue
            for i in batch.tolist():
                left_text, right_text = (
                    self._letters[self._starts[side[i]] :] for side in (left, right)
                )
                distances[i] = edit_distance(
                    left_text[: left_lens[i]].tobytes(),
                    right_text[: right_lens[i]].tobytes(),
                )
        return np.minimum(distances, limits + 1)

    def _side_by_side(
        self, left, right, left_lens, right_lens, lower: int, upper: int
    ) -> np.ndarray:
        """Run a banded `edit_distance` vectorized across pairs, splitting each column into 64-bit blocks.

        Storage is block-major: the first block of every pair, then the second, and so on. Each block runs
        one step behind the block above, whose carries it needs, so all blocks advance as a wavefront.
        A block is updated only while it is within the diagonal band.
        """
        num_pairs = len(left)
        blocks = np.arange((left_lens.max() + 63) // 64)
        word_indices = np.minimum(
            self._words[left] + blocks[:, None], self._words[-1] - 1
        )
        mask_offsets = word_indices.ravel() * self._alphabet
        end_steps = (right_lens + blocks[:, None]).ravel()
        finish_order = np.argsort(end_steps)
        finished_counts = np.cumsum(np.bincount(end_steps)).tolist()
        width = int(right_lens.max())
        steps = np.arange(end_steps.max())
        # Reverse the columns so that the characters read in each step are contiguous.
        chars = (
            sliding_window_view(self._letters, width)[self._starts[right]]
            .T[::-1]
            .ravel()
        )
        starts = (
            np.searchsorted(
                np.minimum(64 * blocks + 64 + upper, width) + blocks,
                steps,
                side="right",
            )
            * num_pairs
        )
        stops = (
            np.searchsorted(
                np.maximum(64 * blocks - lower, 0) + blocks, steps, side="right"
            )
            * num_pairs
        )
        state = _aligned_zeros(7, len(end_steps) + num_pairs)
        deltas = np.empty((2, len(end_steps)), np.uint64)
        span = None
        state[0] = _LOW_BITS[64]
        for step, (lo, hi) in enumerate(zip(starts.tolist(), stops.tolist())):
            if span != (lo, hi):
                span = (lo, hi)
                num_carries = min(hi, len(end_steps) - num_pairs) - lo
                offsets = mask_offsets[lo:hi]
                vp, vn, d0, not_hp, hn, not_hp_carry, hn_carry = state[:, lo:hi]
                carries = state[5:, lo + num_pairs : lo + num_pairs + num_carries]
                mask_indices = not_hp.view(np.int64)
                is_new_span = True
            char_offset = (width - 1 - step) * num_pairs
            mask_indices[:] = chars[lo + char_offset : hi + char_offset]
            mask_indices += offsets
            match_mask = self._places.take(mask_indices, out=hn, mode="clip")
            if len(blocks) > 1:
                match_mask |= hn_carry
            np.bitwise_and(match_mask, vp, out=d0)
            d0 += vp
            d0 ^= vp
            d0 |= match_mask
            d0 |= vn
            # `not_hp` is the complement of `hp`, and `hn` marks negative horizontal deltas.
            # Until the step ends, `vp` and `vn` are reused to hold the shifted `not_hp` and `hn`.
            np.bitwise_or(d0, vp, out=not_hp)
            not_hp ^= vn
            np.bitwise_and(d0, vp, out=hn)
            np.add(not_hp, not_hp, out=vp)
            np.add(hn, hn, out=vn)
            if len(blocks) > 1:
                vp |= not_hp_carry
                vn |= hn_carry
                np.right_shift(not_hp[:num_carries], _LAST_BIT, out=carries[0])
                np.right_shift(hn[:num_carries], _LAST_BIT, out=carries[1])
                if is_new_span:
                    # The block above has left the band and its final carries have been consumed, so clear them.
                    state[5:, lo : lo + num_pairs], is_new_span = 0, False
            vp ^= np.bitwise_and(d0, vp, out=not_hp)
            vp |= vn
            np.bitwise_xor(d0, not_hp, out=vn)
            if finished_counts[step] < finished_counts[step + 1]:
                finished = finish_order[
                    finished_counts[step] : finished_counts[step + 1]
                ]
                deltas[:, finished] = state[:2, finished]
        valid_mask = _LOW_BITS[np.clip(left_lens - 64 * blocks[:, None], 0, 64)]
        vp_count, vn_count = np.bitwise_count(
            deltas.reshape(2, -1, num_pairs) & valid_mask
        ).sum(axis=1, dtype=np.int64)
        return right_lens + vp_count - vn_count
