"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from tillhouse.llm.blocks import HASH_BASE


class Tile(NamedTuple):
    """A run of `length` tokens shared by an item and a text, with its start offset in each."""

    item_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with a mask of tiled tokens and rolling hashes for its windows."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marks = np.zeros(len(tokens), bool)
        powers = np.full(len(tokens), HASH_BASE).cumprod()
        self._unwind = np.full(
            len(tokens), pow(int(HASH_BASE), -1, 2**64), np.uint64
        ).cumprod()
        self._running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all fully unmarked windows of `length` tokens."""
        mark_counts = np.concatenate([[0], np.cumsum(self.marks)])
        starts = np.flatnonzero(mark_counts[length:] == mark_counts[:-length])
        hashes = (
            self._running[starts + length] - self._running[starts]
        ) * self._unwind[starts]
        return starts, hashes


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to `min_match` tokens.

    Ties are broken by start offset in the item, then in the text. Each iteration finds the match
    length by binary search, so repetitive texts cost no more than others.
    """
    item_seq = _MarkedSequence(item)
    text_seq = _MarkedSequence(text)

    def has_no_match(length: int) -> bool:
        item_hashes = item_seq.free_windows(length)[1]
        text_hashes = text_seq.free_windows(length)[1]
        return set(item_hashes.tolist()).isdisjoint(text_hashes.tolist())

    tiles, length = [], min(len(item), len(text))
    while length >= min_match and np.count_nonzero(~item_seq.marks) >= min_match:
        if has_no_match(length):
            length = (
                min_match
                - 1
                + bisect_left(range(min_match, length), True, key=has_no_match)
            )
        else:
            tiles += _mark_matches(item_seq, text_seq, length)
            length -= 1
    return tiles


def _mark_matches(
    item: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    """Mark and return tiles for hash matches that have equal tokens and overlap no earlier tile."""
    text_starts, text_hashes = text.free_windows(length)
    item_starts, item_hashes = item.free_windows(length)
    matched = np.isin(item_hashes, text_hashes)
    tiles = []
    for item_start, window_hash in zip(
        item_starts[matched].tolist(), item_hashes[matched]
    ):
        item_span = slice(item_start, item_start + length)
        if item.marks[item_span].any():
            continue
        for text_start in text_starts[text_hashes == window_hash].tolist():
            text_span = slice(text_start, text_start + length)
            if (
                not text.marks[text_span].any()
                and (item.tokens[item_span] == text.tokens[text_span]).all()
            ):
                item.marks[item_span] = text.marks[text_span] = True
                tiles.append(Tile(item_start, text_start, length))
                break
    return tiles
