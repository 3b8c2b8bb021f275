"""A weighted lexicon of abusive terms and its Aho-Corasick matcher."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import ahocorasick

from windrow.llm.folding import fold

# Seed list of common English insults. Terms with fewer benign uses have higher weights.
STARTER_TERMS = {
    "asshole*": 1.0,
    "bastard": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.9,
    "dimwit*": 0.9,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.9,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "moron*": 0.9,
    "piece of shit": 1.0,
    "scumbag*": 1.0,
    "shut up": 0.6,
    "stupid*": 0.7,
}

# Allowlist of benign phrases that could otherwise cause false positives.
STARTER_EXCEPTIONS = (
    "circus clown*",
    "clean and jerk",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases that suppress them, both normalized with ``fold``.

    A term is one or more whole words. A trailing ``*`` marks a stem that matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str]

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon by normalizing raw terms and exception phrases."""
        normalized_weights = {
            _fold_term(term): weight for term, weight in weights.items()
        }
        return cls(normalized_weights, frozenset(map(_fold_term, exceptions)))

    def plus(self, weights: Mapping[str, float]) -> "Lexicon":
        """Return a copy with already normalized terms added, overriding any existing weights."""
        return replace(self, weights={**self.weights, **weights})


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions, 0.0),
        }.items():
            stem = term.removesuffix("*")
            delimiter = "" if term.endswith("*") else " "
            self._automaton.add_word(
                f" {stem}{delimiter}", (len(stem), len(delimiter), term, weight)
            )
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[tuple[str, float]]:
        """Return the ``(term, weight)`` matches in normalized text, in order of occurrence.

        Matches contained in a longer match are dropped. This lets a full word override its stem
        and a zero-weight exception suppress the terms it contains.
        """
        if not len(self._automaton):
            return []
        spans = sorted(
            (
                last_idx - delimiter_len - stem_len,
                -last_idx,
                delimiter_len,
                term,
                weight,
            )
            for last_idx, (
                stem_len,
                delimiter_len,
                term,
                weight,
            ) in self._automaton.iter(f" {normalized_text} ")
        )
        matches, max_end = [], -1
        for _, neg_last_idx, delimiter_len, term, weight in spans:
            end = _word_end(normalized_text, -neg_last_idx - delimiter_len)
            if end > max_end and weight:
                matches.append((term, weight))
            max_end = max(max_end, end)
        return matches


def starter_lexicon() -> Lexicon:
    """Return a lexicon of the built-in English terms and exceptions."""
    return Lexicon.of(STARTER_TERMS, STARTER_EXCEPTIONS)


def _fold_term(term: str) -> str:
    if not fold(term):
        raise ValueError(f"the term {term!r} has no letter or digit")
    return fold(term) + "*" * term.endswith("*")


def _word_end(normalized_text: str, position: int) -> int:
    space_idx = normalized_text.find(" ", position)
    return len(normalized_text) if space_idx < 0 else space_idx
