"""A word-level suffix automaton for computing the matching statistics of a text."""

import pickle
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

Position = tuple[int, int]

_SEPARATOR = -1


class SuffixAutomaton(NamedTuple):
    """An index of every contiguous word sequence in a set of passages and its first occurrence."""

    symbols: dict[bytes, int]
    # Per state: transitions, suffix link, longest length, and the end of its first occurrence.
    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    # Per passage: its (doc_id, word offset), and its range in the indexed sequence.
    places: list[Position]
    extents: list[tuple[int, int]]

    @classmethod
    def of(cls, passages: Iterable[tuple[Position, Sequence[bytes]]]) -> Self:
        """Build the automaton with Blumer's online algorithm. Passages must be in corpus order."""
        symbols = {}
        sequence = []
        positions = []
        extents = []
        for position, words in passages:
            positions.append(position)
            extents.append((len(sequence), len(sequence) + len(words)))
            sequence += [symbols.setdefault(word, len(symbols)) for word in words]
            sequence.append(_SEPARATOR)

        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [0]
        last = 0
        for end, symbol in enumerate(sequence, 1):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(end)
            first_ends.append(end)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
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
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        return cls(symbols, transitions, links, lengths, first_ends, positions, extents)

    def to_bytes(self) -> bytes:
        """Serialize the automaton for transfer to tasks of the same job."""
        return zlib.compress(pickle.dumps(tuple(self)), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of ``to_bytes``."""
        return cls(*pickle.loads(zlib.decompress(data)))

    def repeats(
        self, position: Position, words: Sequence[bytes], width: int
    ) -> Iterator[Position]:
        """Yield the maximal spans of ``words`` covered by windows that occur earlier in the index.

        ``words`` starts at ``position``, and spans are half-open word ranges within its document.
        ``words`` must either be an indexed passage or share no window start with one. The match
        length is capped at ``width``, since a longer match may first occur later than its last
        window does.
        """
        insertion_point = bisect_right(self.places, position)
        is_indexed = (
            insertion_point > 0 and self.places[insertion_point - 1] == position
        )
        passage_start, passage_end = (
            self.extents[insertion_point - 1] if insertion_point else (0, 0)
        )
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        first_ends = self.first_ends

        state = match_length = 0
        span_start = span_end = -1
        for window_end, symbol in enumerate(map(self.symbols.get, words), 1):
            while state and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            if match_length < width:
                continue
            match_length = width
            if lengths[links[state]] >= width:
                state = links[state]
            if first_ends[state] < (
                passage_start + window_end if is_indexed else passage_end + 1
            ):
                if window_end - width > span_end:
                    if span_end > 0:
                        yield position[1] + span_start, position[1] + span_end
                    span_start = window_end - width
                span_end = window_end
        if span_end > 0:
            yield position[1] + span_start, position[1] + span_end
