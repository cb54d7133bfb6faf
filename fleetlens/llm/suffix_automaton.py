"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

import pickle
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Sentinel between passages. Words are never empty, so a match cannot cross a passage boundary.
SEPARATOR = b""
# Upper bound on serialized size per word (at most two states and three transitions), excluding the word itself.
MAX_BYTES_PER_WORD = 80


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state.

    ``moves`` holds the transitions by word, ``length`` the longest substring length, ``link`` the suffix link and
    ``first`` the first document id. All substrings of a state have the same end positions, so they share that id.
    """

    moves: list[dict[bytes, int]]
    length: list[int]
    link: list[int]
    first: list[int]

    @classmethod
    def compiled(cls, passages: Iterable[tuple[int, list[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from (document id, words) pairs, which must be sorted by ascending id."""
        transitions, length, link, first_doc_id = automaton = cls([{}], [0], [-1], [0])
        interned_words, last = {}, 0
        for doc_id, words in passages:
            for word in (*map(interned_words.setdefault, words, words), SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                length.append(length[state] + 1)
                link.append(0)
                first_doc_id.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = link[state]
                if state < 0:
                    continue
                if length[target] == length[state] + 1:
                    link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                first_doc_id.append(first_doc_id[target])
                link[target] = link[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        return automaton

    @classmethod
    def unpacked(cls, data: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of ``packed``."""
        return cls(*pickle.loads(zlib.decompress(data)))

    def packed(self) -> bytes:
        """Serialize and compress the automaton for use by other tasks in the same application."""
        return zlib.compress(pickle.dumps(tuple(self)), level=1)

    def matching_statistics(
        self, words: Iterable[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, in documents with ids below ``before_doc_id``."""
        transitions, length, link, first_doc_id = self
        state = match_length = 0
        for word in words:
            while state >= 0:
                target = transitions[state].get(word)
                if target is not None and first_doc_id[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                state = link[state]
                match_length = length[state]
            else:
                state = match_length = 0
            yield match_length

    def maximal_matches(
        self, words: list[bytes], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return (start, end) offsets of matches that cannot be extended and have at least ``min_words`` words."""
        match_lengths = np.fromiter(
            self.matching_statistics(words, before_doc_id), np.int64, len(words)
        )
        last_indices = np.flatnonzero(
            (match_lengths >= min_words) & (np.diff(match_lengths, append=0) <= 0)
        )
        return list(
            zip(
                (last_indices + 1 - match_lengths[last_indices]).tolist(),
                (last_indices + 1).tolist(),
                strict=True,
            )
        )
