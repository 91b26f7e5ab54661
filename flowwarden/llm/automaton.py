"""A generalised suffix automaton over the words of test items."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    struct_array,
)
from flowwarden.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"
MATCH_SCHEMA = f"n_words bigint, longest_match bigint, spans {SPANS_TYPE}, item_ids array<string>, rejoins boolean"


class _SuffixAutomatonBuilder:
    """Online suffix automaton construction (Blumer et al., 1985), restarted at the root for each item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.moves[last]:
                last = self._tight_target(last, word)
                continue
            state = last
            last = self._new_state({}, 0, self.depth[last] + 1)
            while state >= 0 and word not in self.moves[state]:
                self.moves[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._tight_target(state, word)

    def windows(self, item: list[int], window_size: int) -> set[int]:
        """Return the states that represent the item's n-grams of ``window_size`` words."""
        state, states = 0, set()
        for prefix_length, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.depth[self.link[state]] >= window_size:
                state = self.link[state]
            if prefix_length >= window_size:
                states.add(state)
        return states

    def _new_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1

    def _tight_target(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if its depth exceeds the source depth plus one."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone


class ItemAutomaton:
    """Finds n-gram overlap between texts and test items. Stored as flat arrays for broadcasting.

    ``window_size_fn`` maps an item's word count to its minimum match length in words. Each of the
    item's n-grams of that length is a *window*, stored as its state and length.
    """

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, window_size_fn: Callable[[int], int]
    ):
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        items = [codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])]
        builder = _SuffixAutomatonBuilder()
        for item in items:
            builder.add(item)
        self.item_ids = item_ids
        self.vocabulary = words.distinct
        self.link = np.array(builder.link, np.int32)
        self.depth = np.array(builder.depth, np.int32)
        self._freeze_moves(builder.moves)

        items_by_window = defaultdict(list)
        self.shortest_ending_in = np.full(
            len(self.vocabulary) + 1, np.iinfo(np.int32).max
        )
        for item_idx, item in enumerate(items):
            if item:
                window_size = window_size_fn(len(item))
                np.minimum.at(
                    self.shortest_ending_in, item[window_size - 1 :], window_size
                )
                for state in builder.windows(item, window_size):
                    items_by_window[state << 32 | window_size].append(item_idx)
        self._freeze_windows(items_by_window)

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``MATCH_SCHEMA`` struct for each text.

        Spans are the disjoint ranges covered by matching windows. ``rejoins`` indicates whether
        removing them would create a new match in the remaining text.
        """
        matches = self._find(texts)
        has_match = matches["spans"].value_lengths().to_numpy() > 0
        rejoins = np.zeros(len(texts), bool)
        rejoins[has_match] = (
            self._find(
                _remove_spans(
                    texts.filter(has_match), matches["spans"].filter(has_match)
                )
            )["longest_match"]
            > 0
        )
        return struct_array(**matches, rejoins=rejoins)

    def _find(self, texts: pa.Array) -> dict:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        tokens = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions, states, lengths = self._stream(
            tokens, *self._promising_runs(tokens, words.offsets)
        )
        windows = self._longest_window(states, lengths)
        positions, lengths, windows = (
            values[windows >= 0] for values in (positions, lengths, windows)
        )

        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_match, text_idx, lengths)
        return dict(
            n_words=np.diff(words.offsets),
            longest_match=longest_match,
            spans=_merge_word_ranges(
                words,
                text_idx,
                positions + 1 - (self.windows[windows] & 0xFFFFFFFF),
                positions + 1,
            ),
            item_ids=self._items(text_idx, windows, len(texts)),
        )

    def _freeze_moves(self, transitions: list[dict[int, int]]) -> None:
        keys = np.fromiter(
            (
                state << 32 | word
                for state, row in enumerate(transitions)
                for word in row
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for row in transitions for target in row.values()), np.int32
        )
        order = np.argsort(keys)
        self.moves, self.targets = (
            np.append(keys[order], np.iinfo(np.int64).max),
            targets[order],
        )
        bigrams = (
            first << 32 | second
            for first, state in transitions[0].items()
            for second in transitions[state]
        )
        self.word_pairs = np.append(
            np.sort(np.fromiter(bigrams, np.int64)), np.iinfo(np.int64).max
        )

    def _freeze_windows(self, items_by_window: dict[int, list[int]]) -> None:
        keys = sorted(items_by_window)
        self.windows = np.array(keys, np.int64)
        self.holders = np.array(
            [item for key in keys for item in items_by_window[key]], np.int32
        )
        self.holder_offsets = lengths_to_offsets(
            [len(items_by_window[key]) for key in keys]
        )
        states = self.windows >> 32
        self.first_window = np.searchsorted(states, np.arange(len(self.link) + 1))
        # Precompute the longest window along each state's suffix links, and each window's next shorter suffix window.
        self.inherited = np.full(len(self.link), -1, np.int32)
        for state in np.argsort(self.depth)[1:]:
            start, stop = self.first_window[self.link[state] : self.link[state] + 2]
            self.inherited[state] = (
                stop - 1 if stop > start else self.inherited[self.link[state]]
            )
        self.shorter = self._longest_window(states, (self.windows & 0xFFFFFFFF) - 1)

    def _longest_window(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the index of the longest window that is a suffix of each match, or -1 if there is none."""
        window_idx = np.searchsorted(self.windows, states << 32 | lengths, "right") - 1
        return np.where(
            window_idx >= self.first_window[states], window_idx, self.inherited[states]
        )

    def _promising_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the token runs that could contain a match.

        A match cannot span a bigram that appears in no item, so the tokens are split at those bigrams.
        Most runs can then be skipped, as they are too short for any window ending in one of their words.
        """
        in_vocab_idx = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigrams = tokens[in_vocab_idx].astype(np.int64) << 32 | tokens[in_vocab_idx + 1]
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[in_vocab_idx + 1] = (
            self.word_pairs[np.searchsorted(self.word_pairs, bigrams)] != bigrams
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_idx = np.cumsum(is_boundary[:-1]) - 1
        can_end_window = (
            np.arange(1, len(tokens) + 1) - boundaries[run_idx]
            >= self.shortest_ending_in[tokens]
        )
        candidate_runs = np.unique(run_idx[can_end_window])
        return (
            boundaries[candidate_runs],
            boundaries[candidate_runs + 1] - boundaries[candidate_runs],
        )

    def _stream(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Scan the runs and return each position with the state and length of the longest match ending there."""
        positions = concat_ranges(starts, sizes)
        states = np.empty_like(positions)
        lengths = np.empty_like(positions)
        transitions, targets, link, depth = map(
            memoryview, (self.moves, self.targets, self.link, self.depth)
        )
        for start, size, output_offset in zip(
            starts.tolist(), sizes.tolist(), lengths_to_offsets(sizes).tolist()
        ):
            state = length = 0
            for index, word in enumerate(
                tokens[start : start + size].tolist(), output_offset
            ):
                while (
                    transitions[
                        transition_idx := bisect_left(
                            transitions, key := state << 32 | word
                        )
                    ]
                    != key
                ):
                    state = link[state]
                    length = depth[state]
                states[index] = state = targets[transition_idx]
                lengths[index] = length = length + 1
        return positions, states, lengths

    def _items(
        self, text_idx: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return, per text, the IDs of the items indexed under the given windows or their suffix windows."""
        text_item_keys = [np.empty(0, np.int64)]
        while len(windows):
            text_idx, windows = np.divmod(np.unique(text_idx << 32 | windows), 1 << 32)
            counts = self.holder_offsets[windows + 1] - self.holder_offsets[windows]
            text_item_keys.append(
                np.repeat(text_idx, counts) << 32
                | self.holders[concat_ranges(self.holder_offsets[windows], counts)]
            )
            windows = self.shorter[windows]
            text_idx = text_idx[windows >= 0]
            windows = windows[windows >= 0]
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_keys)), 1 << 32
        )
        return list_array(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )


def _merge_word_ranges(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text. Ranges must be sorted by end position."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    spans = struct_array(
        first_word=starts - words.offsets[text_idx],
        end_word=stops - words.offsets[text_idx],
        first_byte=words.starts[starts],
        end_byte=words.ends[stops - 1],
    )
    return list_array(spans, np.searchsorted(text_idx, np.arange(len(words.offsets))))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends = (
        spans.flatten().field(name).to_numpy() for name in ("first_byte", "end_byte")
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(
            offsets[spans.value_parent_indices().to_numpy()] + starts, ends - starts
        )
    ] = False
    return binary_array(data[keep_mask], lengths_to_offsets(keep_mask)[offsets]).view(
        pa.string()
    )
