"""Binary codes learnt by iterative quantisation (ITQ), and hash table tuning for search in Hamming space.

See Gong and Lazebnik, "Iterative Quantization", 2011, and Norouzi et al., "Fast search in Hamming space with
multi-index hashing", 2012.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from footfall.llm.vectors import orthonormalise, normalise_rows

SIGNATURE_BITS = 256

_ROTATION_BITS = 64
_ROTATION_STEPS = 20
_KEY_BITS = range(4, 31)
_TABLES = np.arange(1, 257)
# Estimated cost of one table entry, measured in comparisons within a bucket.
_ENTRY_COST = 48
# Candidate centres, as fractions of the mean vector. Smaller is better if some vectors lie close to the mean.
_CENTRING_FACTORS = (1.0, 0.8, 0.5, 0.0)
_TRIALS = 1 << 14


@dataclass(frozen=True)
class TablePlan:
    """Search parameters for unit vectors. Codes are computed relative to ``centre`` and give one key per hash table.

    The first ``SIGNATURE_BITS`` of a code form its signature. Candidates must be within Hamming distance ``radius``.
    """

    centre: list[float] | None = None
    key_bits: int = 0
    tables: int = 1
    radius: int = SIGNATURE_BITS

    @classmethod
    def of_one_bucket(cls, min_cosine: float, recall: float) -> TablePlan:
        """Return a brute-force plan that compares all signatures, or all vectors if ``recall`` is 1."""
        return (
            cls()
            if recall == 1
            else cls(
                radius=_choose_hamming_radius(
                    np.array([math.acos(min_cosine) / math.pi]), recall
                )
            )
        )

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, min_cosine: float, recall: float
    ) -> TablePlan:
        """Return the cheapest plan for ``num_rows`` vectors like ``sample`` that reaches ``recall`` at ``min_cosine``.

        Centring a cluster spreads its vectors in all directions, which balances the bits and keeps buckets small.
        It also widens the angle between similar vectors, so more tables are needed for them to collide.
        """
        unit_vectors = normalise_rows(sample)
        max_distance = math.sqrt(2 - 2 * min_cosine)
        best_plan = cls.of_one_bucket(min_cosine, recall)
        lowest_cost = math.inf
        for centre in np.outer(_CENTRING_FACTORS, unit_vectors.mean(axis=0)):
            norms = np.maximum(np.linalg.norm(unit_vectors - centre, axis=1), 1e-12)
            # Probability that a bit differs between a vector and its furthest possible match, and for each sample pair.
            flip_probs = np.where(
                max_distance < norms,
                np.arcsin(np.minimum(max_distance / norms, 1)) / np.pi,
                1.0,
            )
            centred = (unit_vectors - centre) / norms[:, None]
            pair_flip_probs = (
                np.arccos(
                    np.clip(centred @ centred.T, -1, 1)[
                        np.triu_indices(len(centred), 1)
                    ]
                )
                / np.pi
            )
            for key_bits in _KEY_BITS:
                miss_rates = (
                    (1 - (1 - flip_probs) ** key_bits) ** _TABLES[:, None]
                ).mean(axis=1)
                if miss_rates[-1] > 1 - recall:
                    break
                num_tables = int(_TABLES[miss_rates <= 1 - recall][0])
                collision_rate = ((1 - pair_flip_probs) ** key_bits).mean()
                cost = num_tables * (num_rows * collision_rate + _ENTRY_COST)
                if num_tables * collision_rate < 1 and cost < lowest_cost:
                    best_plan = cls(
                        centre.tolist(),
                        key_bits,
                        num_tables,
                        _choose_hamming_radius(flip_probs, recall),
                    )
                    lowest_cost = cost
                if num_tables * _ENTRY_COST > lowest_cost:
                    break
        return best_plan


def learn_directions(centred: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Learn a projection matrix with one column per code bit from the ``centred`` sample, which may be empty.

    The matrix concatenates several rotations, each learnt in its own random subspace. The rotations therefore differ
    from one another and together cover every component, regardless of dimensionality.
    """
    rng = np.random.default_rng(seed)
    dim = centred.shape[1]
    subspace_dim = min(max(dim // 2, 1), _ROTATION_BITS)
    subspaces = orthonormalise(
        rng.standard_normal((math.ceil(bits / subspace_dim), dim, subspace_dim))
    )
    steps = _ROTATION_STEPS if len(centred) else 0
    return np.hstack(
        [basis @ learn_rotation(centred @ basis, rng, steps) for basis in subspaces]
    )[:, :bits]


@lru_cache(maxsize=4)
def unlearnt_directions(length: int, bits: int, seed: int) -> np.ndarray:
    """Return a random projection matrix, for when there are too few vectors of dimension ``length`` to train on."""
    return learn_directions(np.empty((0, length)), bits, seed)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points, which balances their bits."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(steps):
        # Regularise towards the previous rotation to stabilise directions with zero variance.
        rotation = orthonormalise(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
    return rotation


def extract_table_keys(bits: np.ndarray, key_bits: int, num_tables: int) -> np.ndarray:
    """Return each code's bucket keys for the first ``num_tables`` hash tables."""
    bits_by_table = bits[:, : key_bits * num_tables].reshape(
        len(bits), num_tables, key_bits
    )
    return bits_by_table @ (1 << np.arange(key_bits, dtype=np.int32))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between two sets of signatures, given as rows of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(left.T, right.T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def _choose_hamming_radius(flip_probs: np.ndarray, recall: float) -> int:
    """Choose a Hamming radius that causes only a small fraction of the false negatives that ``recall`` allows."""
    distances = np.random.default_rng(0).binomial(
        SIGNATURE_BITS, np.resize(np.maximum(flip_probs, 1e-3), _TRIALS)
    )
    return int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher"))
