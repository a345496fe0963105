"""Suffix automaton for matching text against a shard of reference passages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


class RepeatAutomaton(NamedTuple):
    """A word-level suffix automaton that matches sequences occurring at least twice.

    For each state, ``moves`` holds its transitions by word, ``fallback`` its suffix link, and
    ``longest`` the length of the longest sequence that reaches it. All sequences that reach a
    state have the same number of ``occurrences``.
    """

    moves: list[dict[bytes, int]]
    fallback: list[int]
    longest: list[int]
    occurrences: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[bytes, int]]) -> RepeatAutomaton:
        """Build an automaton from ``(content, copies)`` pairs, as in Blumer et al. (1985)."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        occurrences = [0]
        last = 0
        for content, copies in passages:
            for word in (*content.split(), _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                max_lengths.append(max_lengths[state] + 1)
                occurrences.append(copies)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if max_lengths[target] == max_lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                occurrences.append(0)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        for state in sorted(
            range(1, len(transitions)), key=max_lengths.__getitem__, reverse=True
        ):
            occurrences[suffix_links[state]] += occurrences[state]
        return cls(transitions, suffix_links, max_lengths, occurrences)

    def may_match(self, words: Sequence[bytes], min_length: int) -> bool:
        """Prefilter a text with a few short probes, spaced so every long match contains one."""
        probe_length = min_length // 4 + 1
        for start in range(
            0, len(words) - probe_length + 1, min_length - probe_length + 1
        ):
            state = 0
            for word in words[start : start + probe_length]:
                if not (state := self.moves[state].get(word)):
                    break
            else:
                return True
        return False

    def spans(self, words: Sequence[bytes], min_length: int) -> list[list[int]]:
        """Return the maximal ``[start, end)`` spans of repeats of at least ``min_length`` words.

        Uses matching statistics: the length of the longest repeat that ends at each word.
        """
        transitions, suffix_links, max_lengths, occurrences = self
        spans, state, match_length = [], 0, 0
        for end, word in enumerate(words, 1):
            target = transitions[state].get(word)
            while state and not (target and occurrences[target] > 1):
                state = suffix_links[state]
                match_length = max_lengths[state]
                target = transitions[state].get(word)
            if target and occurrences[target] > 1:
                state, match_length = target, match_length + 1
                if match_length < min_length:
                    continue
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans
