"""Word-level suffix automaton (Blumer et al., 1985) for a single reference shard."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches word sequences that occur at least twice in the given passages.

    Built from (passage, occurrence count) pairs, in time and space linear in the number of words.
    Matches never cross passage boundaries.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        counts = [0]
        last = 0
        for separator, (words, n_copies) in enumerate(passages):
            last = self._extend(last, [*words, separator], counts, n_copies)
        for state in sorted(
            range(1, len(counts)), key=self._lengths.__getitem__, reverse=True
        ):
            counts[self._links[state]] += counts[state]
        self._repeats = [False, *(count > 1 for count in counts[1:])]

    def _extend(self, last: int, words: list, counts: list[int], n_copies: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            counts.append(n_copies)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            counts.append(0)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return last

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        is_repeated = self._repeats
        state = match_length = 0
        for word in words:
            while not is_repeated[target := transitions[state].get(word, 0)] and state:
                state = links[state]
                match_length = lengths[state]
            if is_repeated[target]:
                state, match_length = target, match_length + 1
            yield match_length

    def maximal_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each maximal match of at least `min_words` words."""
        prev_length = 0
        for position, match_length in enumerate([*self.matching_statistics(words), 0]):
            if match_length <= prev_length and prev_length >= min_words:
                yield position - prev_length, position
            prev_length = match_length
