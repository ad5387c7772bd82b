"""Lattices of all words of a batch of texts at once, and independent segmentations drawn from them.

A place in a word is numbered by its distance from the word's end first and by the word second, the longest words first.
So all places at one distance lie in a row, and the sums over the ways from there to the end are worked out together.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

#: Bits of a character in the key of a step from one beginning of pieces to the next.
CHARACTER = 21
#: Characters whose steps stand in a table, those that pieces use most; others are searched for.
TABLED = 127


def _characters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


class PieceTree:
    """The pieces by their beginnings, so that those at many places are found step by step."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]], unknown_byte: float):
        """pieces: id and log weight of each piece; unknown_byte: log weight of each byte of a character without a piece."""
        begun = {piece[:size] for piece in pieces for size in range(len(piece))}
        # Beginnings that go on have the smallest numbers, so that the table of steps needs no other rows.
        nodes = {beginning: k for k, beginning in enumerate([*sorted(begun), *sorted(pieces.keys() - begun)])}
        steps = sorted((nodes[x[:-1]] << CHARACTER | ord(x[-1]), k) for x, k in nodes.items() if x)
        self.keys, self.targets = (np.array(x) for x in zip(*steps))
        self.ids, self.weights = np.full(len(nodes), -1, dtype=np.int32), np.zeros(len(nodes))
        for piece, (number, weight) in pieces.items():
            self.ids[nodes[piece]], self.weights[nodes[piece]] = number, weight
        self.inner, self.root, self.unknown_byte = len(begun), nodes[""], unknown_byte
        characters, uses = np.unique(self.keys & ((1 << CHARACTER) - 1), return_counts=True)
        self.columns = np.full(0x110000, TABLED, dtype=np.uint8)
        tabled = characters[np.argsort(-uses, kind="stable")[:TABLED]]
        self.columns[tabled] = np.arange(len(tabled))
        self.table = np.full((len(begun), TABLED + 1), -1, dtype=np.int32)
        self.table[self.keys >> CHARACTER, self.columns[self.keys & ((1 << CHARACTER) - 1)]] = self.targets
        self.table = self.table.ravel()

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The longer beginnings, or -1 where no piece begins like that."""
        columns = self.columns[characters]
        longer = self.table[nodes * (TABLED + 1) + columns]
        rare = np.flatnonzero(columns == TABLED)
        if len(rare):
            wanted = nodes[rare].astype(np.int64) << CHARACTER | characters[rare]
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            longer[rare] = np.where(self.keys[found] == wanted, self.targets[found], -1)
        return longer


class WordLattices:
    """Every piece that fits at every place of some different words, with its share of the ways from there."""

    def __init__(self, tree: PieceTree, words: list[str]):
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-lengths, kind="stable")
        self.rank = np.empty(len(words), dtype=np.int64)
        self.rank[order] = np.arange(len(words))
        ends = np.cumsum(lengths)[order]
        longest = int(lengths.max(initial=0))
        #: First place at each distance; at distance 0 all words have ended.
        counts = np.searchsorted(-lengths[order], -np.arange(longest + 1), side="right")
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self._find_options(tree, _characters(words), ends, counts)
        self._share_out(longest)

    def _find_options(self, tree: PieceTree, characters: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> None:
        distance = np.repeat(np.arange(len(counts)), counts)[counts[0] :]
        places = np.arange(counts[0], self.first[-1])
        at = ends[places - self.first[distance]] - distance
        nodes, size, found = np.full(len(places), tree.root, dtype=np.int32), 0, []
        while len(places):
            nodes = tree.step(nodes, characters[at + size])
            size += 1
            ids = tree.ids[nodes]
            if size == 1:
                ids[nodes < 0] = -1
                weights, unknown = tree.weights[nodes], np.flatnonzero(ids < 0)
                lost = characters[at[unknown]]
                weights[unknown] = (1 + (lost > 0x7F) + (lost > 0x7FF) + (lost > 0xFFFF)) * tree.unknown_byte
                found.append((places, distance, ids, weights))
            else:
                fits = np.flatnonzero((ids >= 0) & (nodes >= 0))
                found.append((places[fits], distance[fits], ids[fits], tree.weights[nodes[fits]]))
            kept = np.flatnonzero((nodes >= 0) & (nodes < tree.inner) & (distance > size))
            places, at, distance, nodes = places[kept], at[kept], distance[kept], nodes[kept]
        options = np.bincount(np.concatenate([own for own, *_ in found]), minlength=self.first[-1])
        self.options = np.concatenate([[0], np.cumsum(options)])
        total, free = self.options[-1], self.options[:-1].copy()
        self.sizes, self.ids = np.empty(total, dtype=np.int32), np.empty(total, dtype=np.int32)
        self.weights, self.after = np.empty(total), np.empty(total, dtype=np.int64)
        # The longest pieces come first, as they are mostly the likeliest.
        while found:
            size = len(found)
            own, distance, ids, weights = found.pop()
            to = free[own]
            free[own] += 1
            self.sizes[to], self.ids[to], self.weights[to] = size, ids, weights
            # The place after a piece is that of the same word at a smaller distance.
            self.after[to] = own - (self.first[distance] - self.first[distance - size])

    def _share_out(self, longest: int) -> None:
        totals, best = np.zeros(self.first[-1]), np.zeros(self.first[-1])
        self.chances = np.empty(len(self.weights))
        for distance in range(1, longest + 1):
            low, high = self.first[distance], self.first[distance + 1]
            begins = self.options[low:high]
            own = slice(begins[0], self.options[high])
            values = self.weights[own] + totals[self.after[own]]
            begins, sizes = begins - own.start, np.diff(self.options[low : high + 1])
            top = np.maximum.reduceat(values, begins)
            totals[low:high] = top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, sizes)), begins))
            self.chances[own] = values - np.repeat(totals[low:high], sizes)
            best[low:high] = np.maximum.reduceat(self.chances[own] + best[self.after[own]], begins)
        self.shares = np.exp(self.chances)
        self._best = best

    def likeliest(self, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log probability of the likeliest way through each word."""
        return self._best[self.first[lengths] + self.rank[words]]

    def draw(self, words: np.ndarray, lengths: np.ndarray, randoms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A way through each of the words in a row: where its pieces begin, and their options.

        `randoms` holds a number between 0 and 1 for each character.
        """
        chosen = np.full(len(randoms), -1)
        at = np.cumsum(lengths) - lengths
        places = self.first[lengths] + self.rank[words]
        while len(places):
            option, last = self.options[places], self.options[places + 1] - 1
            aim = randoms[at] - self.shares[option]
            open_ = np.flatnonzero((aim >= 0) & (option < last))
            while len(open_):
                option[open_] += 1
                aim[open_] -= self.shares[option[open_]]
                open_ = open_[(aim[open_] >= 0) & (option[open_] < last[open_])]
            chosen[at] = option
            at, places = at + self.sizes[option], self.after[option]
            going = places >= self.first[1]
            at, places = at[going], places[going]
        begins = np.flatnonzero(chosen >= 0)
        return begins, chosen[begins]
