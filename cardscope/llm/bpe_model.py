"""Vectorized byte-pair encoding using greedy tokenization followed by verification.

Exact BPE repeatedly merges a word's lowest-ranked pair. However, a token sequence is a valid BPE encoding if and only
if every adjacent pair is compatible, meaning that BPE on the pair's bytes alone produces those two tokens (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Words are therefore tokenized by longest match, all adjacent pairs
are verified in bulk, and only words with an incompatible pair fall back to exact merging.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from cardscope.llm.arrays import lengths_to_offsets, run_indices

# A word's symbols are its bytes, with this offset added to the last byte to mark the end of the word.
WORD_END = 256

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized merging is quadratic in word length, so longer words are merged individually with a heap.
_MAX_VECTORIZED_WORD_LENGTH = 48


class EncodedWords(NamedTuple):
    """Concatenated token ``ids``, the token count per word, and a mask of the words that needed exact merging."""

    ids: np.ndarray
    lengths: np.ndarray
    merged: np.ndarray


class BpeModel:
    """BPE encoder. ``symbol_ids`` maps symbols to tokens; ``merges`` lists (left, right, merged) tokens by rank."""

    def __init__(
        self, symbol_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        self._symbol_ids = np.array(symbol_ids, np.int32)
        self._left, self._right, self._joined = (
            np.array(merges, np.int32).reshape(-1, 3).T.copy()
        )
        self._size = int(max(self._symbol_ids.max(), self._joined.max(initial=0))) + 1
        ranks = np.arange(len(self._joined))
        self._made_at = np.full(self._size, -1, np.int32)
        self._made_at[self._joined] = ranks
        max_child_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._joined] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which ranks after the merges of its parts"
            )
        self._pairs = pd.Index(self._key(self._left, self._right))
        self._rank_of = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._branches, self._token_at = self._trie(
            self.compatible(self._left, self._right, ranks)
        )

    def _key(self, prefix: np.ndarray, token: np.ndarray) -> np.ndarray:
        return prefix.astype(np.int64) * self._size + token

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._key(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _trie(self, can_merge: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens BPE can produce. Edge n leads to node n + 1, which holds a token id or -1."""
        token_symbols = {token: (token,) for token in self._symbol_ids.tolist()}
        for left, right, merged in np.column_stack(
            [self._left, self._right, self._joined]
        )[can_merge].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges, tokens = {}, {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            tokens[node] = token
        return pd.Index(list(edges)), np.array(
            [tokens.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return whether BPE produces each token pair from its bytes without merging it before ``rank_limit``.

        Merges on both sides of the boundary are undone in reverse rank order. A pair is incompatible if, at any step,
        the two boundary tokens have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pairs = pairs[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            split_left = left_rank > right_rank
            rank_limit = np.where(split_left, left_rank, right_rank + 1)
            left = np.where(split_left, self._right[left_rank], left[active])
            right = np.where(split_left, right[active], self._left[right_rank])
        return is_compatible

    def _longest_matches(
        self, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each symbol, and its length, without crossing word boundaries."""
        tokens = symbols.copy()
        lengths = np.ones(len(symbols), np.int32)
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.zeros(len(symbols), np.int32)
        depth = 0
        while len(starts):
            nodes = (
                self._branches.get_indexer(self._key(nodes, symbols[starts + depth]))
                + 1
            )
            node_tokens = self._token_at[nodes]
            match_starts = starts[node_tokens >= 0]
            tokens[match_starts], lengths[match_starts] = (
                node_tokens[node_tokens >= 0],
                depth + 1,
            )
            active = (nodes > 0) & ~is_word_end[starts + depth]
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
        return tokens, lengths

    def _propose(
        self, symbols: np.ndarray, is_word_end: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Tokenize all words greedily, returning each token at the position of its first symbol and -1 elsewhere."""
        tokens, lengths = self._longest_matches(symbols, is_word_end)
        output = np.full(len(symbols), -1, np.int32)
        positions = word_starts
        while len(positions):
            output[positions] = tokens[positions]
            positions = positions + lengths[positions]
            positions = positions[~is_word_end[positions - 1]]
        return output

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Write exact BPE tokens to ``output``. Words are batched by token count and move down one batch per merge."""
        max_length = lengths.max(initial=0)
        batch = np.empty((0, max_length), np.int32)
        offsets = np.empty(0, np.int64)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            batch = np.vstack([batch, symbols[new_starts[:, None] + columns]])
            offsets = np.concatenate([offsets, new_starts])
            ranks = self._ranks(batch[:, :-1], batch[:, 1:])
            min_ranks = ranks.min(axis=1, initial=_NO_MERGE_RANK)
            done = min_ranks == _NO_MERGE_RANK
            output[offsets[done, None] + columns] = batch[done]
            if width > 1:
                batch = batch[~done]
                offsets = offsets[~done]
                merge_positions = ranks[~done].argmin(axis=1)
                batch = np.where(
                    columns[:-1] < merge_positions[:, None], batch[:, :-1], batch[:, 1:]
                )
                batch[np.arange(len(batch)), merge_positions] = self._joined[
                    min_ranks[~done]
                ]

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on a single word, using a heap of candidate pairs over a linked list of tokens."""
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == len(tokens):
                return None
            return self._rank_of.get(tokens[pos] * self._size + tokens[next_pos[pos]])

        def push_pairs(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_pairs(*range(len(tokens)))
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == min_rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._joined[min_rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pairs(prev_pos[pos], pos)
        return [token for token in tokens if token >= 0]

    def encode(self, word_bytes: np.ndarray, lengths: np.ndarray) -> EncodedWords:
        """Encode non-empty words, given their concatenated bytes and their lengths."""
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        is_word_end = np.zeros(len(word_bytes), bool)
        is_word_end[offsets[1:] - 1] = True
        symbols = self._symbol_ids[word_bytes + np.int16(WORD_END) * is_word_end]
        output = self._propose(symbols, is_word_end, starts)

        positions = np.flatnonzero(output >= 0)
        same_word = ~is_word_end[positions[1:] - 1]
        left = positions[:-1][same_word]
        right = positions[1:][same_word]
        failed = np.zeros(len(lengths), bool)
        failed[
            np.searchsorted(
                offsets, right[~self.compatible(output[left], output[right])], "right"
            )
            - 1
        ] = True

        output[run_indices(starts[failed], lengths[failed])] = -1
        failed_short = failed & (lengths <= _MAX_VECTORIZED_WORD_LENGTH)
        self._merge_in_step(
            symbols, starts[failed_short], lengths[failed_short], output
        )
        for start, length in zip(
            starts[failed & ~failed_short], lengths[failed & ~failed_short]
        ):
            tokens = self._merge_alone(symbols[start : start + length].tolist())
            output[start : start + len(tokens)] = tokens
        return EncodedWords(
            output[output >= 0],
            np.diff(lengths_to_offsets(output >= 0)[offsets]),
            failed,
        )
