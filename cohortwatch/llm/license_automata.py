"""Compiles licence templates into automata over words.

The markup follows the SPDX licence templates, with replaceable regions described in words:

* ``<<beginOptional>>`` ... ``<<endOptional>>`` may be left out, and may be nested;
* ``<<var;name="x";match="one wording|another">>`` is one of the listed wordings;
* ``<<var;name="x";words="1,5">>`` is any one to five words.

Everything else is mandatory and must match word for word; case and punctuation do not count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from cohortwatch.llm.words import tokenize

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_ANY_WORD = None


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per word position in the template."""

    def __init__(self, markup: str):
        self._steps: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        # A text can only match if it contains at least one word from each of these sets.
        self.required: list[frozenset[bytes]] = []
        end_states, optional_stack = {0}, []
        for index, part in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                end_states = self._append(end_states, tokenize(part))
                self.required += [frozenset([word]) for word in tokenize(part)]
            elif part.startswith("beginOptional"):
                optional_stack.append((end_states, list(self.required)))
            elif part == "endOptional" and optional_stack:
                entry_states, self.required = optional_stack.pop()
                end_states = end_states | entry_states
            elif part.startswith("var;"):
                end_states = self._append_variable(
                    end_states, dict(_ATTRIBUTE.findall(part))
                )
            else:
                raise ValueError(f"unexpected <<{part}>> in a licence template")
        if optional_stack or not self.required:
            raise ValueError(
                "a licence template needs mandatory wording and closed regions"
            )
        self._accepting = end_states

    def _append(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        """Chain transitions for ``words`` onto ``end_states`` and return the new end states."""
        for word in words:
            for state in end_states:
                self._steps[state][word].append(len(self._steps))
            end_states = {len(self._steps)}
            self._steps.append(defaultdict(list))
        return end_states

    def _append_variable(
        self, end_states: set[int], attributes: dict[str, str]
    ) -> set[int]:
        if "words" not in attributes:
            alternatives = [
                tokenize(phrase) for phrase in attributes.get("match", "").split("|")
            ]
            if not all(alternatives):
                raise ValueError(
                    "a replaceable region needs wordings to match or a word count"
                )
            self.required.append(frozenset(phrase[-1] for phrase in alternatives))
            return set().union(
                *(self._append(end_states, phrase) for phrase in alternatives)
            )
        min_words, max_words = map(int, attributes["words"].split(","))
        tail_states = end_states = self._append(end_states, [_ANY_WORD] * min_words)
        for _ in range(max_words - min_words):
            tail_states = self._append(tail_states, [_ANY_WORD])
            end_states = end_states | tail_states
        return end_states

    def _longest_from(self, words: Sequence[bytes], start: int) -> int | None:
        states, end = {0}, None
        for index in range(start, len(words)):
            states = {
                next_state
                for state in states
                for word in (words[index], _ANY_WORD)
                for next_state in self._steps[state].get(word, ())
            }
            if not states:
                break
            if states & self._accepting:
                end = index + 1
        return end

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the half-open word span of each match, skipping those contained in another."""
        initial_transitions, max_end = self._steps[0], 0
        starts_with_wildcard = _ANY_WORD in initial_transitions
        for start in [
            i
            for i, word in enumerate(words)
            if starts_with_wildcard or word in initial_transitions
        ]:
            end = self._longest_from(words, start)
            if end is not None and end > max_end:
                max_end = end
                yield start, end
