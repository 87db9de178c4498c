"""A word-level suffix automaton that tracks the first document containing each substring (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: transitions, suffix link, longest substring length and lowest document id."""

    moves: list[dict[bytes, int]]
    link: list[int]
    depth: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build the automaton from ``(doc_id, words)`` passages, which must be sorted by ascending id."""
        moves, link, depth, first_doc = automaton = cls([{}], [-1], [0], [0])
        for doc_id, words in passages:
            last = 0
            for word in words:
                if word in moves[last]:
                    last = automaton._exact_successor(last, word)
                    continue
                state, last = last, len(moves)
                moves.append({})
                link.append(0)
                depth.append(depth[state] + 1)
                first_doc.append(doc_id)
                while state >= 0 and word not in moves[state]:
                    moves[state][word] = last
                    state = link[state]
                if state >= 0:
                    link[last] = automaton._exact_successor(state, word)
        return automaton

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with an id below ``doc_id``."""
        moves, link, depth, first_doc = self
        state = match_length = 0
        for word in words:
            while True:
                target = moves[state].get(word)
                if target and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = depth[state]
            yield match_length

    def maximal_matches(
        self, words: Sequence[bytes], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, stop)`` for matches of at least ``min_words`` that cannot be extended on either side."""
        prev_length = 0
        for position, match_length in enumerate(
            [*self.matching_statistics(words, doc_id), 0]
        ):
            if match_length <= prev_length >= min_words:
                yield position - prev_length, position
            prev_length = match_length

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        moves, link, depth, first_doc = self
        target = moves[state][word]
        if depth[target] == depth[state] + 1:
            return target
        clone = len(moves)
        moves.append(moves[target].copy())
        link.append(link[target])
        depth.append(depth[state] + 1)
        first_doc.append(first_doc[target])
        link[target] = clone
        while state >= 0 and moves[state][word] == target:
            moves[state][word] = clone
            state = link[state]
        return clone
