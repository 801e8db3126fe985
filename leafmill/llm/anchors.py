"""Minimizer-based sampling of the suffixes that must be sorted to find all duplicate windows.

A window's *anchor* (its minimizer) is the position of the minimum hash in its first quarter.
Identical windows have anchors at the same offset, so only suffixes starting at anchors need to be
compared. A *phrase* spans from an anchor to the anchor of the window starting one byte after it. An
anchor's *core* is the run of phrases contained in all its windows; the surrounding bytes are its
*flanks*.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leafmill.llm import batches as arrays

ANCHOR_FIELDS = """
    anchor int, core int, first_window int, windows int, rank long, flanks long, copied boolean,
    partners array<int>
"""

_POSITION_BITS = 24


@dataclass(frozen=True)
class AnchorFinder:
    """Computes anchors and their metadata for windows of ``length`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions per window."""
        return min(max(1, self.length // 4), 256)

    @property
    def _gram(self) -> int:
        return min(self.reach, 8)

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the input row index of each anchor and the ``ANCHOR_FIELDS`` columns.

        Texts must be at least one window long. ``rank`` is a fingerprint of the first phrase, and
        ``partners`` lists the anchor whose rank extends it in each prefix doubling round. If all
        windows of an anchor repeat within a text, the first occurrence is the representative and
        is flagged ``copied``. The duplicates get a null rank, and adjacent duplicates are merged
        into one row.
        """
        data, offsets = arrays.flatten_bytes(texts)
        hasher = arrays.RollingHash(data)
        first_window, anchor = self._choose(data, offsets)
        row = np.searchsorted(offsets, first_window, "right") - 1
        text_start = offsets[row]
        text_end = offsets[row + 1]
        window_stop = np.minimum(
            np.append(first_window[1:], len(data)), text_end - self.length + 1
        )
        num_windows = np.maximum(window_stop - first_window, 0)

        next_idx = np.searchsorted(first_window, anchor + 1, "right") - 1
        limit = (
            np.minimum(anchor + self.length - self.reach + 1, text_end)
            - self.reach
            - self._gram
        )
        chain, num_phrases = _follow_anchor_chain(anchor, next_idx, limit)
        core_end = anchor[chain[-1]]
        flank_end = np.where(num_windows > 0, window_stop - 1 + self.length, core_end)
        flank_hashes = arrays.combine_hashes(
            hasher.of(first_window, anchor),
            hasher.of(core_end, flank_end),
            core_end - anchor,
        )

        nonempty = np.flatnonzero(num_windows)
        context_hashes = arrays.combine_hashes(
            row, flank_hashes, hasher.of(anchor, core_end)
        )[nonempty]
        _, first_idx, inverse, counts = np.unique(context_hashes, True, True, True)
        canonical_idx = np.arange(len(anchor))
        has_duplicates = np.zeros(len(anchor), bool)
        canonical_idx[nonempty], has_duplicates[nonempty] = (
            nonempty[first_idx[inverse]],
            counts[inverse] > 1,
        )
        is_duplicate = canonical_idx != np.arange(len(anchor))

        selected = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        num_windows = np.add.reduceat(num_windows, selected)[num_phrases[selected] > 0]
        selected = selected[num_phrases[selected] > 0]
        num_rounds = np.ceil(np.log2(num_phrases[selected])).astype(int)
        output_idx, round_idx = arrays.expand_counts(num_rounds)
        anchor_idx = selected[output_idx]
        partner_idx = chain[
            np.minimum(2**round_idx, num_phrases[anchor_idx] - 2**round_idx), anchor_idx
        ]
        partners = (anchor[canonical_idx[partner_idx]] - text_start[anchor_idx]).astype(
            np.int32
        )
        return row[selected], {
            "anchor": pa.array((anchor - text_start)[selected], pa.int32()),
            "core": pa.array((core_end - anchor)[selected], pa.int32()),
            "first_window": pa.array((first_window - text_start)[selected], pa.int32()),
            "windows": pa.array(num_windows, pa.int32()),
            "rank": pa.array(
                hasher.of(anchor[selected], anchor[next_idx[selected]]).view(np.int64),
                mask=is_duplicate[selected],
            ),
            "flanks": pa.array(flank_hashes[selected].view(np.int64)),
            "copied": pa.array(has_duplicates[selected]),
            "partners": arrays.list_column(partners, num_rounds),
        }

    def _choose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each run of windows sharing an anchor, and that anchor's position.

        Ties are broken by the rightmost position.
        """
        mask = (1 << _POSITION_BITS) - 1
        size = len(data) + self.reach - 1
        padded = np.concatenate([data, np.zeros(self.reach + 8, np.uint8)])
        ngrams = np.ndarray(size, "<u8", padded, strides=1) & np.uint64(
            256**self._gram - 1
        )
        keys = ngrams * np.uint64(0x9E3779B97F4A7C15) | np.uint64(mask)
        keys -= np.arange(size, dtype=np.uint64)
        span = 1
        while span < self.reach:
            step = min(span, self.reach - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        starts = arrays.distinct(np.append(arrays.run_starts(keys), offsets[:-1]))
        return starts, np.minimum(
            mask - (keys[starts] & mask).astype(np.int64), len(data)
        )


def _follow_anchor_chain(
    anchor: np.ndarray, next_idx: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor indices reached after 0, 1, 2... phrases, and each chain's phrase count.

    Only phrases that start at or before the chain's ``limit`` are followed.
    """
    chain = [np.arange(len(anchor))]
    num_phrases = np.zeros(len(anchor), int)
    while (is_active := anchor[chain[-1]] <= limit).any():
        chain.append(np.where(is_active, next_idx[chain[-1]], chain[-1]))
        num_phrases += is_active
    return np.array(chain), num_phrases
