"""Search for words at edit distance 1, using search schemes (Kucherov et al., 2016).

A single edit leaves one half of a word intact. A scheme matches that half exactly, from the middle
out to the delimiter. It then reverses direction and scans the other half, trying each extension in
the index as the single edit. The search therefore only branches once few candidate words remain.

A vectorised step costs about the same for one search as for hundreds. Once only a few searches for
very long words remain, each therefore skips ahead over the span in which it cannot branch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kioskflow.llm.spelling.bidirectional import LEFT, BidirectionalIndex, Matches

DELIMITER, FIRST_LETTER = 1, 2

# Skip ahead once the step count exceeds this many steps per active search.
STEPS_PER_LEAP = 32


class _Walks(NamedTuple):
    """State of the active searches: query index, next symbol position, match length and match."""

    word: np.ndarray
    place: np.ndarray
    length: np.ndarray
    matches: Matches

    def take(self, rows: np.ndarray) -> "_Walks":
        return _Walks(
            self.word[rows],
            self.place[rows],
            self.length[rows],
            self.matches.take(rows),
        )

    @staticmethod
    def joined(parts: Sequence["_Walks"]) -> "_Walks":
        *columns, matches = zip(*parts, strict=True)
        fields = map(np.hstack, zip(*matches, strict=True))
        return _Walks(*map(np.hstack, columns), Matches(*fields))


class VocabularyIndex:
    """An index over the code points of distinct, delimited words. A word's ID is its position."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        letters = np.unique(code_points, return_inverse=True)[1] + FIRST_LETTER
        bounds = np.append(0, np.cumsum(self.lengths))
        self._text = np.insert(letters, bounds, DELIMITER)
        self._delimiters = bounds + np.arange(len(bounds))
        self._index = BidirectionalIndex(self._text)

    def one_edit_on(
        self, word_ids: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the words one substitution or insertion away from each query, without duplicates.

        Returns the index into `word_ids` and the ID of the matched word. The edit lies in the half
        that `direction` points to, or between the halves; the left half is never the longer one. A
        deletion is found as an insertion when the other word is the query.
        """
        midpoints = self._delimiters[word_ids] + 1 + self.lengths[word_ids] // 2
        start_positions = midpoints - (direction == LEFT)
        empty_matches = self._index.empty_matches(len(word_ids))
        initial_walks = _Walks(
            np.arange(len(word_ids)),
            start_positions - direction,
            0 * word_ids,
            empty_matches,
        )
        exact_halves = self._to_delimiter(initial_walks, -direction)
        reversed_walks = exact_halves._replace(place=start_positions[exact_halves.word])
        completed = self._to_delimiter(
            _Walks.joined([*self._errors(reversed_walks, direction)]), direction
        )
        positions = self._index.positions[completed.matches.rank]
        return completed.word, np.searchsorted(self._delimiters, positions)

    def _to_delimiter(self, walks: _Walks, direction: int) -> _Walks:
        """Return the walks that exactly match the rest of their word, including the delimiter."""
        completed, steps = [walks.take(slice(0))], 0
        while len(walks.word):
            if (steps := steps + 1) > STEPS_PER_LEAP * len(walks.word):
                walks = self._leap(walks, direction, stop_at_forks=False)
                steps = 0
            symbols = self._text[walks.place]
            matches = self._index.extend(walks.matches, symbols, direction)
            walks = _Walks(
                walks.word, walks.place + direction, walks.length + 1, matches
            )
            if (at_end := symbols == DELIMITER).any():
                completed.append(walks.take((matches.size > 0) & at_end))
            walks = walks.take((matches.size > 0) & ~at_end)
        return _Walks.joined(completed)

    def _errors(self, walks: _Walks, direction: int) -> Iterator[_Walks]:
        """Scan each word, yielding insertion and substitution branches where another differs."""
        yield walks.take(slice(0))
        steps = 0
        # A match with a single occurrence can only be the query word itself.
        while len((walks := walks.take(walks.matches.size > 1)).word):
            if (steps := steps + 1) > STEPS_PER_LEAP * len(walks.word):
                walks = self._leap(walks, direction, stop_at_forks=True)
                steps = 0
            parents, symbols, matches = self._index.branches(walks.matches, direction)
            lengths = walks.length[parents] + 1
            inserted = _Walks(
                walks.word[parents], walks.place[parents], lengths, matches
            )
            advanced = inserted._replace(place=inserted.place + direction)
            query_symbols = self._text[inserted.place]
            is_mismatch = (symbols != query_symbols) & (symbols >= FIRST_LETTER)
            yield inserted.take(is_mismatch)
            yield advanced.take(is_mismatch & (query_symbols != DELIMITER))
            walks = advanced.take(
                (symbols == query_symbols) & (query_symbols != DELIMITER)
            )

    def _leap(self, walks: _Walks, direction: int, *, stop_at_forks: bool) -> _Walks:
        """Advance each walk to its delimiter, or to an earlier branch point if `stop_at_forks`."""
        advanced = []
        for word, position, length, match in map(walks.take, range(len(walks.word))):
            remaining = self._text[position::direction]
            distance = np.argmax(remaining == DELIMITER)
            if stop_at_forks:
                distance = min(
                    distance, self._index.distance_to_fork(match, length, direction)
                )
            matched_symbols = self._text[self._index.positions[match.rank] :][:length]
            pattern = np.append(matched_symbols[::direction], remaining[:distance])[
                ::direction
            ]
            extended = self._index.locate(pattern)
            advanced.append(
                _Walks(word, position + direction * distance, len(pattern), extended)
            )
        return _Walks.joined(advanced)
