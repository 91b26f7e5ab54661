"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is a word's byte-pair encoding if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund and van der Merwe, 2023). Greedy longest match therefore
proposes an encoding, all adjacent pairs are verified in one batch, and only the words that fail
fall back to rule-by-rule merging.
"""

import heapq

import numpy as np
import pandas as pd

from flowwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_NO_RULE = np.iinfo(np.int32).max
_MAX_VECTORIZED_SYMBOLS = 64


class _PairHashTable:
    """A hash table mapping ID pairs to their index in the input. Lookups return -1 for missing pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.keys = pd.Index(left.astype(np.int64) << 32 | right)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(left.astype(np.int64) << 32 | right)


class MergeRules:
    """Ranked BPE merge rules (left ID, right ID, merged ID), each creating a new token from earlier ones.

    Words are passed as a flat array of single-byte token IDs, with offsets. During encoding, each
    token is stored at the position of its first byte and the remaining positions are set to -1.
    """

    def __init__(self, rules: np.ndarray, vocab_size: int):
        left, right, self.merged = rules.astype(np.int32).T
        self.rules = _PairHashTable(left, right)
        self.rank, self.left, self.right = np.full((3, vocab_size), -1, np.int32)
        ranks = np.arange(len(rules), dtype=np.int32)
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = (
            ranks,
            left,
            right,
        )
        if (self.rank[self.merged] != ranks).any() or (
            np.maximum(self.rank[left], self.rank[right]) >= ranks
        ).any():
            raise ValueError("every merge must make a new token from earlier ones")
        self._build_trie(rules[self.compatible(left, right, before=ranks)])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return the flat token array with per-word offsets."""
        slots = self.propose(symbols, offsets)
        starts = np.flatnonzero(slots >= 0)
        word_idx = offsets_to_parent_indices(offsets)[starts]
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_idx[
                pair_idx[
                    ~self.compatible(
                        slots[starts[pair_idx]], slots[starts[pair_idx + 1]]
                    )
                ]
            ]
        ] = True

        sizes = np.diff(offsets)
        failed_short = failed & (sizes <= _MAX_VECTORIZED_SYMBOLS)
        positions = concat_ranges(offsets[:-1][failed_short], sizes[failed_short])
        slots[positions] = self._merge_in_lockstep(
            symbols[positions], sizes[failed_short]
        )
        for long_word_idx in np.flatnonzero(failed & ~failed_short):
            span = slice(offsets[long_word_idx], offsets[long_word_idx + 1])
            slots[span] = self._merge_by_heap(symbols[span].tolist())
        return slots[slots >= 0], lengths_to_offsets(slots >= 0)[offsets]

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match."""
        size = len(symbols)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_token = symbols.copy()
        next_pos = np.minimum(np.arange(1, size + 2), size)
        start, node, depth = np.arange(size), symbols, 1
        while len(start):
            in_bounds = start + depth < ends[start]
            start = start[in_bounds]
            edge = self.trie.find(node[in_bounds], symbols[start + depth])
            start = start[edge >= 0]
            edge = edge[edge >= 0]
            depth = depth + 1
            node = edge + len(self.rank)
            token = self.trie_tokens[edge]
            longest_token[start[token >= 0]], next_pos[start[token >= 0]] = (
                token[token >= 0],
                start[token >= 0] + depth,
            )

        # Traverse each word with pointer doubling, so long words need few iterations.
        next_pos[:-1][next_pos[:-1] == ends] = size
        visited = offsets[:-1]
        while len(reached := next_pos[visited][next_pos[visited] < size]):
            visited = np.concatenate([visited, reached])
            next_pos = next_pos[next_pos]
        slots = np.full(size, -1, np.int32)
        slots[visited] = longest_token[visited]
        return slots

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_RULE
    ) -> np.ndarray:
        """Return, per token pair, whether no rule with rank less than ``before`` would merge across its boundary.

        Merges are undone in reverse order. A rule for the two subtokens at the boundary takes priority
        if its rank is less than that of the merge just undone, or if it is equal and applies further left.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < before
            is_compatible[pending[crosses_boundary]] = False
            is_unresolved = ~crosses_boundary & (
                np.maximum(self.rank[left], self.rank[right]) >= 0
            )
            pending = pending[is_unresolved]
            left = left[is_unresolved]
            right = right[is_unresolved]
            undo_left = self.rank[left] > self.rank[right]
            before = np.where(undo_left, self.rank[left], self.rank[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.rules.find(left, right)
        return np.where(ranks < 0, _NO_RULE, ranks)

    def _build_trie(self, valid_rules: np.ndarray) -> None:
        """Build a trie of the tokens that merging can produce. A single byte's node ID is its token ID."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self.rank < 0).tolist()
        }
        edges, token_by_node = {}, {}
        for left, right, merged in valid_rules.tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[merged] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = edges.setdefault((node, symbol), len(self.rank) + len(edges))
                token_by_node[node] = merged
        self.trie = _PairHashTable(*np.array(list(edges), np.int64).reshape(-1, 2).T)
        self.trie_tokens = np.array(
            [token_by_node.get(node, -1) for node in edges.values()], np.int32
        )

    def _merge_in_lockstep(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Run exact BPE on a batch of short words, applying one highest-priority merge per word in each step."""
        slots = symbols.copy()
        active = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_RULE
            rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(active)), offsets[:-1]),
                1 << 32,
            )
            can_merge = rank != _NO_RULE
            rank, pos = rank[can_merge], pos[can_merge]
            slots[active[pos]], slots[active[pos + 1]] = self.merged[rank], -1
            ranks[pos - 1] = self._ranks(slots[active[pos - 1]], self.merged[rank])
            ranks[pos] = self._ranks(
                self.merged[rank], slots[active.take(pos + 2, mode="clip")]
            )
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[can_merge] - 1
        return slots

    def _merge_by_heap(self, slots: list[int]) -> list[int]:
        """Run exact BPE on one long word in O(n log n) time."""
        size, heap = len(slots), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < size
                and (key := slots[pos] << 32 | slots[next_pos[pos]]) in self.rules.keys
            ):
                heapq.heappush(heap, (self.rules.keys.get_loc(key), pos, key))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos, key = heapq.heappop(heap)
            if (right_pos := next_pos[pos]) < size and slots[pos] << 32 | slots[
                right_pos
            ] == key:
                slots[pos], slots[right_pos] = int(self.merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return slots
