"""Decision tree growth logic, shared by single-task and distributed node splitting.

All randomness is hash-based: bootstrap sampling hashes (tree, row), and feature subsampling hashes
(tree, node). Nodes are identified by heap index (the children of n are 2n and 2n + 1), so subtrees
grown by different tasks can be merged.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from flowwarden.models.binning import N_BINS

# Heap indices must fit in 64 bits.
MAX_DEPTH = 60
_EXACT_COPIES = 32
_DRAWS_PER_TILE = 1 << 14
# Beyond this many levels, nearly every feature is a split candidate somewhere in the subtree.
_LOOKAHEAD_LEVELS = 4
# Poisson CDFs for means 1 to 32, each offset by its mean so that they form one sorted lookup table.
_POISSON_CDF_TABLE = np.concatenate(
    [
        mean
        + np.cumsum(
            [math.exp(-mean) * mean**n / math.factorial(n) for n in range(96)]
        ).clip(max=1)
        for mean in range(1, _EXACT_COPIES + 1)
    ]
)
# Minimum hash values at which a row with multiplicity 1 is sampled once, twice and so on.
_UNIT_POISSON_THRESHOLDS = (
    np.floor((_POISSON_CDF_TABLE[:4] - 1) * 2**40 + 0.5).astype(np.uint64) << 24
)


def _hash_keys(*keys: np.ndarray) -> np.ndarray:
    """Hash the keys in sequence using the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + 1 + np.asarray(key, np.int64).view(np.uint64)
        for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
            state ^= state >> shift
            state *= factor
        state ^= state >> 31
    return state


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 24) + 0.5) / 2**40


def uniform(*keys: np.ndarray) -> np.ndarray:
    """Return deterministic uniform values in (0, 1) for the integer keys, which are broadcast together."""
    return _hash_to_uniform(_hash_keys(*keys))


def bootstrap(
    seeds: np.ndarray, row_keys: np.ndarray, multiplicity: np.ndarray
) -> np.ndarray:
    """Return the bootstrap sample count for each tree and row.

    Counts are Poisson with mean ``multiplicity``, using a normal approximation for large means.
    """
    counts = np.empty((len(seeds), len(row_keys)))
    tile_size = max(_DRAWS_PER_TILE // len(seeds), 1)
    for start in range(0, len(row_keys), tile_size):
        tile = slice(start, start + tile_size)
        hashes = _hash_keys(seeds[:, None], row_keys[tile])
        # Fast path: most rows have multiplicity 1 and a low count, where comparisons are much faster than a search.
        *low_count_masks, is_tail = (
            hashes >= threshold for threshold in _UNIT_POISSON_THRESHOLDS
        )
        counts[:, tile] = sum(mask.view(np.uint8) for mask in low_count_masks)
        tree, row = np.divmod(
            np.flatnonzero(is_tail | (multiplicity[tile] > 1)), hashes.shape[1]
        )
        cdf_key = np.minimum(
            multiplicity[start + row], _EXACT_COPIES
        ) + _hash_to_uniform(hashes[tree, row])
        counts[tree, start + row] = np.searchsorted(_POISSON_CDF_TABLE, cdf_key) % 96
    large_idx = np.flatnonzero(multiplicity > _EXACT_COPIES)
    u1 = uniform(seeds[:, None], row_keys[large_idx])
    u2 = uniform(seeds[:, None], row_keys[large_idx], 0)
    normal = np.sqrt(-2 * np.log(u1)) * np.cos(np.pi * u2)
    counts[:, large_idx] = np.round(
        multiplicity[large_idx] + np.sqrt(multiplicity[large_idx]) * normal
    ).clip(min=0)
    return counts


class Members(NamedTuple):
    """Bootstrap samples as parallel arrays of node index, row index, class and sample count."""

    owner: np.ndarray
    row: np.ndarray
    class_no: np.ndarray
    draws: np.ndarray

    def of_nodes(self, node_mask: np.ndarray) -> "Members":
        if node_mask.all():
            return self
        idx = np.flatnonzero(node_mask.take(self.owner))
        return Members(
            (node_mask.cumsum() - 1).take(self.owner.take(idx)),
            *(field.take(idx) for field in self[1:]),
        )

    def strata(self) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct (node, class) pairs, their sample counts, and each member's pair index."""
        n_classes = self.class_no.max(initial=0) + 1
        stratum, pairs = pd.factorize(
            self.owner * n_classes + self.class_no, sort=True, size_hint=1024
        )
        return *np.divmod(pairs, n_classes), np.bincount(stratum, self.draws), stratum

    def histograms(
        self, bins: np.ndarray, candidates: np.ndarray, group: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the sample counts by group, candidate feature of the member's node, and bin."""
        offsets = group * N_BINS
        counts = np.empty((n_groups, candidates.shape[1], N_BINS))
        for i, features in enumerate(candidates.T):
            if (features == features[0]).all():
                row_bins = bins[features[0]].take(self.row)
            else:
                row_bins = bins.take(
                    (features * bins.shape[1]).take(self.owner) + self.row
                )
            counts[:, i] = np.bincount(
                offsets + row_bins, self.draws, n_groups * N_BINS
            ).reshape(-1, N_BINS)
        return counts


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees for one set of hyperparameters.

    ``class_weights`` is None for equal weights, regardless of the number of classes.
    """

    features: np.ndarray
    n_tried: int
    class_weights: np.ndarray | None = None
    votes: bool = False
    max_depth: int = MAX_DEPTH
    min_split_rows: int = 2
    min_leaf_rows: int = 1

    def grow(
        self,
        bins: np.ndarray,
        members: Members,
        seeds: np.ndarray,
        root: int | np.ndarray,
    ) -> pd.DataFrame:
        """Grow one ``tree`` per seed from its ``root`` and return the nodes. ``members.owner`` is the tree index."""
        tree = np.arange(len(seeds))
        node = np.full(len(seeds), root)
        levels = []
        while len(node):
            node_idx, class_no, counts, stratum = members.strata()
            level = {"tree": tree, **self.describe(node, node_idx, class_no, counts)}
            # Histograms are sized by the number of classes in a node, rounded up to a power of two.
            rank = np.arange(len(node_idx)) - np.searchsorted(node_idx, node_idx)
            widths = level["is_open"] << np.frexp(
                np.bincount(node_idx, minlength=len(node)) - 1
            )[1].astype(int)
            for width in np.unique(widths[widths > 0]):
                mask = widths == width
                group = members._replace(class_no=rank.take(stratum)).of_nodes(mask)
                n_nodes = mask.sum()
                candidates = self.tried(seeds[tree[mask]], node[mask])
                classes = np.zeros((width, n_nodes), int)
                in_group = mask[node_idx]
                classes[rank[in_group], (mask.cumsum() - 1)[node_idx[in_group]]] = (
                    class_no[in_group]
                )
                histograms = group.histograms(
                    bins,
                    candidates,
                    group.class_no * n_nodes + group.owner,
                    width * n_nodes,
                )
                level["feature_pos"][mask], level["last_bin"][mask] = self.best_splits(
                    candidates, histograms, classes
                )
            levels.append(level)

            is_split = level["feature_pos"] >= 0
            members = members.of_nodes(is_split)
            row_bins = bins.take(
                (level["feature_pos"][is_split] * bins.shape[1]).take(members.owner)
                + members.row
            )
            goes_right = row_bins > level["last_bin"][is_split].take(members.owner)
            members = members._replace(owner=2 * members.owner + goes_right)
            tree = tree[is_split].repeat(2)
            node = (2 * node[is_split, None] + [0, 1]).ravel()
        return pd.DataFrame(
            {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
        )

    def describe(
        self,
        node: np.ndarray,
        node_idx: np.ndarray,
        class_no: np.ndarray,
        counts: np.ndarray,
    ) -> dict:
        """Compute each node's leaf statistics from its class ``counts``, and whether it can be split."""
        weights = counts * self._weights(class_no)
        n_nodes = len(node)
        n_samples = np.bincount(node_idx, counts, n_nodes)
        cover = np.bincount(node_idx, weights, n_nodes).clip(min=1e-300)
        if self.votes:
            value = np.zeros(n_nodes)
            weight_order = np.lexsort((-class_no, weights))
            value[node_idx[weight_order]] = class_no[weight_order]
        else:
            # Quantise probabilities to multiples of 2**-36 so that their sums are exact in any order.
            value = (
                np.round(
                    np.bincount(node_idx, weights * class_no, n_nodes) / cover * 2**36
                )
                / 2**36
            )
        is_impure = np.bincount(node_idx, counts > 0, n_nodes) > 1
        can_split = (
            is_impure
            & (n_samples >= self.min_split_rows)
            & (node < 1 << self.max_depth)
            & (len(self.features) > 0)
        )
        unsplit = {
            "feature_pos": np.full(n_nodes, -1),
            "last_bin": np.zeros(n_nodes, int),
        }
        return {
            "node": node,
            **unsplit,
            "draws": n_samples,
            "cover": cover,
            "node_value": value,
            "is_open": can_split,
        }

    def tried(self, seeds: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate split features for each node."""
        if self.n_tried >= len(self.features):
            return np.tile(self.features, (len(nodes), 1))
        return self.features[
            uniform(seeds[:, None], nodes[:, None], self.features).argsort()[
                :, : self.n_tried
            ]
        ]

    def needed(self, seed: int, roots: np.ndarray, n_features: int) -> np.ndarray:
        """Return a (feature, root) mask of the features each subtree may evaluate, down to the depth limit."""
        feature_mask = np.zeros((n_features, len(roots)), bool)
        near_max_depth = roots >= 1 << max(self.max_depth - _LOOKAHEAD_LEVELS, 0)
        feature_mask[self.features] = ~near_max_depth
        root_idx = np.flatnonzero(near_max_depth)
        node = roots[near_max_depth]
        while (can_split := node < 1 << self.max_depth).any():
            root_idx = root_idx[can_split]
            node = node[can_split]
            feature_mask[self.tried(np.array([seed]), node), root_idx[:, None]] = True
            root_idx = root_idx.repeat(2)
            node = (2 * node[:, None] + [0, 1]).ravel()
        return feature_mask

    def best_splits(
        self, candidates: np.ndarray, histograms: np.ndarray, classes: np.ndarray
    ) -> tuple:
        """Return each node's feature with the highest Gini gain (-1 if none) and the last bin of its left child.

        ``histograms`` is ordered by class, node, candidate feature and bin; ``classes`` holds each node's class labels.
        """
        (n_nodes, n_candidates), counts = candidates.shape, histograms.reshape(
            len(classes), -1
        )
        nonempty_bins = np.flatnonzero(counts.any(axis=0))
        candidate_idx = nonempty_bins // N_BINS
        # Each candidate's bins sum to its node's class counts, so one cumulative sum covers all candidates.
        totals = (
            histograms[:, 0]
            .sum(axis=1)
            .reshape(classes.shape)
            .repeat(n_candidates, axis=1)
        )
        right = totals.cumsum(axis=1).take(candidate_idx, axis=1) - counts.take(
            nonempty_bins, axis=1
        ).cumsum(axis=1)
        left = totals.take(candidate_idx, axis=1) - right
        weights = self._weights(classes).take(candidate_idx // n_candidates, axis=1)
        scores = sum(
            (side**2).sum(axis=0) / (side.sum(axis=0) + 1e-300)
            for side in (left * weights, right * weights)
        )
        scores[np.minimum(left.sum(axis=0), right.sum(axis=0)) < self.min_leaf_rows] = 0

        node_starts = np.searchsorted(candidate_idx, np.arange(n_nodes) * n_candidates)
        max_scores = np.maximum.reduceat(scores, node_starts)
        max_positions = np.flatnonzero(
            scores == max_scores[candidate_idx // n_candidates]
        )
        best = max_positions[np.searchsorted(max_positions, node_starts)]
        midpoint = (
            nonempty_bins[best] + nonempty_bins.take(best + 1, mode="clip") - 1
        ) // 2
        return (
            np.where(max_scores > 0, candidates.ravel()[candidate_idx[best]], -1),
            midpoint % N_BINS,
        )

    def _weights(self, class_no: np.ndarray) -> np.ndarray:
        return (
            np.ones(class_no.shape)
            if self.class_weights is None
            else self.class_weights[class_no]
        )
