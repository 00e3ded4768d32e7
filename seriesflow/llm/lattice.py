"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice, the densest in eight dimensions."""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import count, product

import numpy as np

# The 240 minimal vectors of E8: the offsets from a lattice point to its adjacent Voronoi cells.
NEIGHBOURS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if sum(map(abs, step)) == 2]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)

# Number and dimension of the random vector pairs that `LatticeHash.sized_for` uses to estimate collision rates.
TRIAL_PAIRS, TRIAL_LENGTH = 8192, 64
# Each probe is a shuffled row and costs about as much as this many pair comparisons.
PAIRS_PER_PROBE = 2


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest lattice point. E8 is D8 (integer vectors of even sum) plus D8 shifted by 1/2."""
    integers = _nearest_of_even_sum(points)
    half_integers = _nearest_of_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each of the `tables` projects a vector to `blocks` 8-dimensional blocks and decodes them.

    `scale` is the standard deviation of the projected coordinates. Each vector also probes the `probes` adjacent
    cells with the nearest boundaries. With the defaults, about 98% of pairs with cosine similarity 0.9 collide,
    versus 1 in 10,000 unrelated pairs. More blocks with more tables improve selectivity; see `sized_for`.
    """

    tables: int = 16
    blocks: int = 3
    probes: int = 5
    scale: float = 0.4
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float = 0.975
    ) -> "LatticeHash":
        """Return the cheapest configuration, no smaller than the default, that achieves `recall` at `min_cosine`.

        Cell width is derived from the threshold. Each extra block sharply reduces random collisions and needs
        about 2.5 times as many tables, so the cost grows much more slowly than the number of pairs.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        single_table = cls(
            tables=1,
            scale=round(cls.scale * math.sqrt(0.1 / max(1 - min_cosine, 0.05)), 3),
        )
        random_collision_rate = replace(single_table, blocks=1, probes=0).meeting_rate(
            0.0
        )
        best, min_cost = single_table, math.inf
        for blocks in count(cls.blocks):
            if not (
                collision_rate := replace(single_table, blocks=blocks).meeting_rate(
                    min_cosine
                )
            ):
                return best
            tables = next(
                tables
                for tables in count(cls.tables)
                if (1 - collision_rate) ** tables <= 1 - recall
            )
            false_positives = (
                num_vectors * (1 + 2 * cls.probes) * random_collision_rate**blocks
            )
            if (
                cost := tables * ((1 + cls.probes) * PAIRS_PER_PROBE + false_positives)
            ) >= min_cost:
                return best
            best = replace(single_table, tables=tables, blocks=blocks)
            min_cost = cost

    def meeting_rate(self, cosine: float) -> float:
        """Estimate the fraction of pairs with this cosine that collide in any table, using a seeded sample."""
        samples = np.random.default_rng(self.seed).standard_normal(
            (TRIAL_PAIRS, TRIAL_LENGTH, 2)
        )
        unit_vectors, orthogonal = np.linalg.qr(samples).Q.transpose(2, 0, 1)
        left_keys = self.cells(unit_vectors)
        right_keys = self.cells(
            cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
        )
        return float(
            ((left_keys[..., :1] == right_keys) | (right_keys[..., :1] == left_keys))
            .any(axis=(1, 2))
            .mean()
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys for each vector and table: the home cell first, then the probed cells."""
        keys = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        rows = np.arange(len(unit_vectors))
        for table, (projection, shift, multipliers, salt) in enumerate(
            _tables(self, unit_vectors.shape[1])
        ):
            points = (unit_vectors @ projection + shift).reshape(-1, 8)
            nearest = nearest_points(points)
            home_keys = (
                salt
                + (2 * nearest).astype(np.int64).reshape(-1, multipliers.size)
                @ multipliers.ravel()
            )
            key_offsets = (multipliers @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
            probe_scores = ((points - nearest) @ NEIGHBOURS.T).reshape(
                -1, len(key_offsets)
            )
            keys[:, table, 0] = home_keys
            for probe in range(1, 1 + self.probes):
                best_neighbour = probe_scores.argmax(axis=1)
                keys[:, table, probe] = home_keys + key_offsets[best_neighbour]
                probe_scores[rows, best_neighbour] = -np.inf
        return keys


def is_first_collision(
    cells: np.ndarray, keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each cell is the first collision for its pair of rows in `keys`, so pairs count only once.

    Two vectors collide in a table if either one's home cell is among the other's cells. The pair is counted in
    the first such table, using the smaller cell key if they collide in two cells.
    """
    is_first = np.zeros(len(cells), bool)
    pending = np.arange(len(cells))
    for table in range(keys.shape[1]):
        left_keys = keys[left[pending], table]
        right_keys = keys[right[pending], table]
        left_hit = (left_keys[:, :1] == right_keys).any(axis=1)
        right_hit = (right_keys[:, :1] == left_keys).any(axis=1)
        collision_cell = np.where(
            left_hit & (~right_hit | (left_keys[:, 0] < right_keys[:, 0])),
            left_keys[:, 0],
            right_keys[:, 0],
        )
        collided = left_hit | right_hit
        is_first[pending] = collided & (collision_cell == cells[pending])
        pending = pending[~collided]
    return is_first


def _nearest_of_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the coordinate with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


@lru_cache(maxsize=8)
def _tables(hashing: LatticeHash, length: int) -> list[tuple]:
    """Build each table's projection, random shift, hash multipliers and salt for vectors of dimension `length`."""
    rng = np.random.default_rng([hashing.seed, length])
    projected_dim = 8 * hashing.blocks
    padded_dim = max(length, projected_dim)
    tables = []
    for _ in range(hashing.tables):
        basis = np.linalg.qr(rng.standard_normal((padded_dim, projected_dim))).Q[
            :length
        ]
        multipliers = rng.integers(2**63, size=(hashing.blocks, 8))
        salt = rng.integers(2**63)
        tables.append(
            (
                basis * hashing.scale * np.sqrt(padded_dim),
                rng.uniform(0, 2, projected_dim),
                multipliers,
                salt,
            )
        )
    return tables
