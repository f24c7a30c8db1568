"""Split text into content-defined phrases, so long repeats split the same way at any position.

In each minimizer span of `stretch` bytes, the n-gram with the smallest hash is an anchor (Roberts
et al., Bioinformatics 2004). A phrase extends from one anchor through the next. A window is a
substring of the minimum repeat length and is more than two spans long. Its content alone therefore
determines its first and last anchors and all phrases between them, of which there is at least one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16


class PhraseParse(NamedTuple):
    """Each anchor's offset, the offset of the first span that selects it, and its phrase hash.

    Hashes are positive, except for a 0 sentinel at the last anchor, which starts no phrase.
    """

    anchors: np.ndarray
    chosen_from: np.ndarray
    phrases: np.ndarray


@dataclass(frozen=True)
class PhraseConfig:
    """Phrase parsing parameters derived from a window size of `window` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor length in bytes."""
        return min(8, self.window // 4)

    @property
    def stretch(self) -> int:
        """The length in bytes of a minimizer span, from which one anchor is selected."""
        return (self.window + 2 * self.anchor_bytes - 2) // 3

    def parse(self, text: bytes) -> PhraseParse:
        """Split a text into phrases. The text must be at least one window long."""
        n_spans = len(text) - self.stretch + 1
        batch_results, prev_anchor = [], -1
        for start in range(0, n_spans, _WINDOWS_PER_BATCH):
            chunk = text[start : start + _WINDOWS_PER_BATCH + self.stretch - 1]
            minimizers = self._choose(chunk) + start
            changes = np.flatnonzero(np.diff(minimizers, prepend=prev_anchor))
            batch_results.append((minimizers[changes], changes + start))
            prev_anchor = minimizers[-1]
        anchors, span_starts = (
            np.concatenate(parts, dtype=np.int32) for parts in zip(*batch_results)
        )
        starts = anchors.tolist()
        ends = (anchors[1:] + self.anchor_bytes).tolist()
        hashes = [xxh3_64_intdigest(text[a:b]) >> 1 or 1 for a, b in zip(starts, ends)]
        return PhraseParse(anchors, span_starts, np.array([*hashes, 0], np.int64))

    def sure_windows(
        self, anchors: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start-offset ranges of windows fully contained in repeated phrases.

        `match_lengths` counts the consecutive phrases from each anchor that also occur elsewhere.
        """
        ends = (
            anchors[np.arange(len(anchors)) + match_lengths]
            + self.anchor_bytes
            - self.window
            + 1
        )
        return anchors[ends > anchors], ends[ends > anchors]

    def possible_until(
        self,
        n_bytes: int,
        span_starts: np.ndarray,
        match_lengths: np.ndarray,
        max_depth: int,
    ) -> np.ndarray:
        """Return each anchor's exclusive upper bound on the starts of candidate duplicate windows.

        A candidate has this anchor as its first, so it starts at or after the anchor's entry in
        `span_starts`, and its last anchor lies within the matched phrases. A match length of
        `max_depth` is only a lower bound, as the actual match may be longer.
        """
        next_span_starts = np.append(span_starts[1:], n_bytes - self.stretch + 1)
        window_bounds = np.minimum(next_span_starts, n_bytes - self.window + 1)
        match_bounds = next_span_starts[
            np.arange(len(match_lengths)) + match_lengths
        ] - (self.window - self.stretch)
        return np.where(
            match_lengths < max_depth,
            np.minimum(window_bounds, match_bounds),
            window_bounds,
        )

    def _choose(self, text: bytes) -> np.ndarray:
        """Return the offset of each span's minimizer: the leftmost n-gram with the smallest hash."""
        count = len(text) - self.anchor_bytes + 1
        ngrams = np.ndarray(count, ">u8", text + bytes(8), strides=(1,))
        minima = (ngrams >> np.uint64(64 - 8 * self.anchor_bytes)) * _HASH_MULTIPLIER
        minima &= np.uint64(0xFFFFFFFF << 32)
        minima |= np.arange(count, dtype=np.uint64)
        n_covered = 1
        n_candidates = self.stretch - self.anchor_bytes + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered += step
        return minima.astype(np.int32)
