"""The merges of a BPE vocabulary, applied to many words or pairs at once."""

from __future__ import annotations

import heapq

import numpy as np

NEVER = np.iinfo(np.int64).max

#: Longest words, in bytes, that are merged side by side in one table.
_WIDTHS = (6, 10, 16, 28, 60)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself where it is printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Which tokens are made of which, and when, for many pairs at once."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str] | str]):
        # One id more than there are, so that -1 is never part of a pair.
        self.size = max(vocab.values()) + 2
        self.left, self.right = np.full((2, self.size), -1)
        self.made = np.full(self.size, -1)  # number of the merge that makes a token
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.made[pairs[:, 2]] = number = np.arange(len(pairs))
        self.makes = pairs[:, 2]
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.rank = dict(zip(keys.tolist(), zip(number.tolist(), pairs[:, 2].tolist())))
        built = (self.made[pairs[:, 0]] < number) & (self.made[pairs[:, 1]] < number)
        if not built.all() or (self.made[pairs[:, 2]] != number).any():
            raise ValueError("each merge must make a new token of earlier ones")

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of the merge that joins ``a`` and ``b``."""
        if not len(self.keys):
            return np.full(a.shape, NEVER)
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def crossing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first merge across the border of neighbours ``a`` and ``b``."""
        first = np.full(len(a), NEVER)
        at, a, b = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        a_until, b_until = first.copy(), first.copy()
        while len(at):
            # Equal merges happen from left to right: the border comes after
            # one inside the left part and before one inside the right part.
            found = self.number(a, b)
            seen = (found < a_until) & (found <= b_until)
            first[at[seen]] = np.minimum(first[at[seen]], found[seen])
            made_a, made_b = self.made[a], self.made[b]
            later = made_b >= made_a
            b_until, a_until = np.where(later, made_b, b_until), np.where(later, a_until, made_a)
            a, b = np.where(later, a, self.right[a]), np.where(later, self.left[b], b)
            left = np.maximum(made_a, made_b) >= 0
            at, a, b, a_until, b_until = at[left], a[left], b[left], a_until[left], b_until[left]
        return first

    def merged(self, words: list[bytes], first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit
        integers: of all pairs the earliest merge is made first, the leftmost
        of equal ones.  ``first`` has the ids of the bytes, ``last`` those of a
        word's last byte."""
        found: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        low = 0
        for high in _WIDTHS:
            at = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            if not len(at):
                continue
            raw = np.frombuffer(b"".join([words[i].ljust(high, b"\0") for i in at.tolist()]), np.uint8).reshape(-1, high)
            ids, ends = first[raw], lengths[at]
            rows = np.arange(len(at))
            ids[rows, ends - 1] = last[raw[rows, ends - 1]]
            ids[np.arange(high) >= ends[:, None]] = -1
            ids = self._merged_rows(ids)
            data = ids[ids >= 0].astype("<u4").tobytes()
            cuts = (4 * np.cumsum((ids >= 0).sum(1))).tolist()
            for i, start, end in zip(at.tolist(), [0, *cuts], cuts):
                found[i] = data[start:end]
        for i in np.flatnonzero(lengths > low).tolist():
            ids = [*first[np.frombuffer(words[i][:-1], np.uint8)].tolist(), int(last[words[i][-1]])]
            found[i] = np.array(self._merged_long(ids), "<u4").tobytes()
        return found

    def _merged_rows(self, ids: np.ndarray) -> np.ndarray:
        """One merge in each row at a time; rows end with -1."""
        result = np.full(ids.shape, -1)
        live, number = np.arange(len(ids)), self.number(ids[:, :-1], ids[:, 1:])
        while number.shape[1]:
            at = number.argmin(1)
            best = np.take_along_axis(number, at[:, None], 1)[:, 0]
            going = best != NEVER
            result[live[~going], : ids.shape[1]] = ids[~going]
            live, ids, number, at, best = live[going], ids[going], number[going], at[going], best[going]
            if not len(live):
                return result
            rows, places = np.arange(len(live)), np.arange(ids.shape[1] - 1)
            ids[rows, at] = self.makes[best]
            ids = np.take_along_axis(ids, places + (places > at[:, None]), 1)
            number = np.take_along_axis(number, places[:-1] + (places[:-1] > at[:, None]), 1)
            for pair in (at - 1, at):
                inside = (pair >= 0) & (pair < number.shape[1])
                r, p = rows[inside], pair[inside]
                number[r, p] = self.number(ids[r, p], ids[r, p + 1])
        result[live, : ids.shape[1]] = ids
        return result

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same for one long word, with a queue, so that time doesn't grow
        with the square of its length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                merge = self.rank.get(ids[i] * self.size + ids[after[i]])
                if merge:
                    heapq.heappush(queue, (merge[0], i, ids[i], ids[after[i]], merge[1]))

        for i in range(len(ids) - 1):
            offer(i)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [i for i in ids if i >= 0]
