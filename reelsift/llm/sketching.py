"""Fast similarity sketches of sets, and LSH banding over them.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017.
"""

import math
from dataclasses import dataclass

import numpy as np

from reelsift.llm.batches import parent_indices
from reelsift.llm.words import GOLDEN_GAMMA, Hashes, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def fast_similarity_sketches(sets: Hashes, n_bins: int) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set.

    Two sketches match in a bin with probability equal to the sets' Jaccard similarity. Each pass
    hashes every element to a bin, which keeps its minimum value; earlier passes take precedence.
    A set is dropped from later passes once its bins are full, which takes one pass for a large
    set. The last ``n_bins`` passes each target a single bin, so a non-empty set always fills every
    bin. The fraction of matching bins is as concentrated as with independent MinHashes.
    """
    sketches = np.full((len(sets.sizes), n_bins), EMPTY_BIN, np.uint64)
    elements = sets.values
    rows = parent_indices(sets.offsets)
    for pass_index in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix64(elements + np.uint64((pass_index + 1) * GOLDEN_GAMMA % 2**64))
        hashed_bins = (hashes % np.uint64(n_bins)).view(np.int64)
        bins = hashed_bins if pass_index < n_bins else pass_index - n_bins
        values = hashes >> np.uint64(64 - _VALUE_BITS) | np.uint64(
            pass_index << _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), rows * n_bins + bins, values)
        has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[rows]
        elements = elements[has_empty_bins]
        rows = rows[has_empty_bins]
    return sketches


@dataclass(frozen=True)
class LshBanding:
    """LSH band layout and the accepted false negative probability for a pair at the threshold."""

    n_bands: int = 48
    band_size: int = 3
    miss_probability: float = 1e-6

    def buckets(self, sets: Hashes) -> np.ndarray:
        """Return one bucket key per set and band. Sets share a key if the whole band matches."""
        sketches = fast_similarity_sketches(sets, self.n_bands * self.band_size)
        keys = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for offset in range(self.band_size):
            keys = mix64(keys + sketches[:, offset :: self.band_size])
        return keys.view(np.int64)

    def assured_bands(self, similarity: float) -> int:
        """Return a lower bound on the number of bands shared by two sets of this similarity.

        The bound fails with probability at most ``miss_probability``.
        """
        n_bins = self.n_bands * self.band_size
        n_bands = self.n_bands
        p_match = math.prod(
            (similarity * n_bins - k) / (n_bins - k) for k in range(self.band_size)
        )
        n_shared, p_miss = 0, (1 - p_match) ** n_bands
        while p_miss <= self.miss_probability:
            n_shared += 1
            p_miss += (
                math.comb(n_bands, n_shared)
                * p_match**n_shared
                * (1 - p_match) ** (n_bands - n_shared)
            )
        if not n_shared:
            raise ValueError(
                f"a similarity of {similarity} needs more or shorter bands"
            )
        return n_shared
