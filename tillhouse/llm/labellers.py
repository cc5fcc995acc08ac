"""Labelling functions that vote on whether a text is prose, and a label model of their accuracy."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.blocks import Ragged, shingles, split_words, translate_bytes
from tillhouse.llm.documents import WHITE_SPACE

GOOD, ABSTAIN, JUNK = 1, 0, -1
# Character classes. All non-ASCII bytes are treated as lowercase letters (SMALL).
SMALL, CAPITAL, DIGIT, MARK, SYMBOL, BLANK = range(6)
_CHARS_BY_CLASS = {
    SYMBOL: string.punctuation,
    MARK: ".,;:!?'\"()-",
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    BLANK: WHITE_SPACE,
}
_CLASS_BY_BYTE = {
    ord(char): char_class
    for char_class, chars in _CHARS_BY_CLASS.items()
    for char in chars
}
_CHAR_CLASS_TABLE = bytes(_CLASS_BY_BYTE.get(byte, SMALL) for byte in range(256))


class TextBlock:
    """A block of texts with character classes for all bytes and each word's first and last two."""

    def __init__(self, block: Ragged):
        words = split_words(block)
        self.kinds = block.holding(translate_bytes(block.values, _CHAR_CLASS_TABLE))
        self.words = words.hashes
        self.lengths = words.ends - words.starts
        self.first = self.kinds.values[words.starts]
        self.last = self.kinds.values[words.ends - 1]
        self.last_but_one = self.kinds.values[words.ends - 2]

    def of_words(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`."""
        return self.words.sums(mask) / np.maximum(self.words.sizes, 1)

    def of_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's non-whitespace bytes selected by `mask`."""
        return self.kinds.sums(mask) / np.maximum(self.words.sums(self.lengths), 1)

    def echoes(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        repeated = np.append(self.words.values == np.roll(self.words.values, 1), False)
        repeated[self.words.bounds] = False
        return repeated[:-1]


def _letter_ratio(texts: TextBlock) -> np.ndarray:
    return texts.of_bytes(texts.kinds.values <= CAPITAL)


def _uppercase_ratio(texts: TextBlock) -> np.ndarray:
    return texts.of_bytes(texts.kinds.values == CAPITAL)


def _symbol_word_ratio(texts: TextBlock) -> np.ndarray:
    return texts.of_words((texts.first == SYMBOL) | (texts.last == SYMBOL))


def _repeated_punctuation_ratio(texts: TextBlock) -> np.ndarray:
    punctuation = (MARK, SYMBOL)
    return texts.of_words(
        np.isin(texts.last, punctuation) & np.isin(texts.last_but_one, punctuation)
    )


def _plain_word_ratio(texts: TextBlock) -> np.ndarray:
    has_plain_ending = (texts.last == SMALL) | (texts.last == MARK) & (
        texts.last_but_one == SMALL
    )
    return texts.of_words((texts.first <= CAPITAL) & has_plain_ending)


def _function_word_ratio(texts: TextBlock) -> np.ndarray:
    return texts.of_words(
        (texts.lengths <= 3) & (texts.first == SMALL) & (texts.last == SMALL)
    )


def _repeated_word_ratio(texts: TextBlock) -> np.ndarray:
    return texts.of_words(texts.echoes())


def _repeated_phrase_ratio(texts: TextBlock) -> np.ndarray:
    trigrams = shingles(texts.words, 3)
    return 1 - trigrams.distinct()[0].sizes / np.maximum(trigrams.sizes, 1)


def _lexical_diversity(texts: TextBlock) -> np.ndarray:
    """Compute Guiraud's index, which is largely insensitive to text length."""
    return texts.words.distinct()[0].sizes / np.sqrt(np.maximum(texts.words.sizes, 1))


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes good or junk when `measure` is at or beyond that threshold.

    It abstains between the `good` and `junk` thresholds, and on texts with fewer than `min_words`
    words.
    """

    name: str
    measure: Callable[[TextBlock], np.ndarray]
    good: float
    junk: float
    min_words: int = 2

    def votes(self, texts: TextBlock) -> np.ndarray:
        junk_score = (self.measure(texts) - self.good) / (self.junk - self.good)
        votes = np.select([junk_score <= 0, junk_score >= 1], [GOOD, JUNK], ABSTAIN)
        return np.where(texts.words.sizes >= self.min_words, votes, ABSTAIN)


LABELLERS = (
    Labeller("letters", _letter_ratio, good=0.9, junk=0.75),
    Labeller("capitals", _uppercase_ratio, good=0.15, junk=0.4),
    Labeller("symbol_words", _symbol_word_ratio, good=0.03, junk=0.15),
    Labeller("piled_marks", _repeated_punctuation_ratio, good=0.05, junk=0.2),
    Labeller("plain_words", _plain_word_ratio, good=0.85, junk=0.7),
    Labeller(
        "function_words", _function_word_ratio, good=0.15, junk=0.06, min_words=20
    ),
    Labeller("echoes", _repeated_word_ratio, good=0.05, junk=0.3, min_words=8),
    Labeller(
        "repeated_phrases", _repeated_phrase_ratio, good=0.15, junk=0.5, min_words=20
    ),
    Labeller("vocabulary", _lexical_diversity, good=3.5, junk=2.5, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy on good and junk texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_accuracy = self.accuracy_on_good
        junk_accuracy = self.accuracy_on_junk
        log_odds = (
            self.prior_log_odds
            + (votes == GOOD) @ np.log(good_accuracy / (1 - junk_accuracy))
            + (votes == JUNK) @ np.log((1 - good_accuracy) / junk_accuracy)
        )
        return sigmoid(log_odds)


def fit_label_model(votes: np.ndarray, counts: Sequence[int]) -> LabelModel:
    """Estimate labeller accuracies from their agreement using EM (Dawid and Skene, 1979).

    `votes` has one row per distinct vote pattern, and `counts` gives the number of texts with each.
    Labellers are assumed independent given the class, and abstentions carry no information. A weak
    prior (a labeller rarely rejects a good text and detects half of the junk) prevents label
    switching, even in a corpus that contains only one class.
    """
    pseudo_count = 4
    good_prior = 0.98
    junk_prior = 0.5
    counts = np.asarray(counts, float)

    def estimate_accuracy(weights: np.ndarray, label: int, prior: float) -> np.ndarray:
        votes_cast = weights @ (votes != ABSTAIN)
        return (weights @ (votes == label) + pseudo_count * prior) / (
            votes_cast + pseudo_count
        )

    model = LabelModel(
        0.5, np.full(votes.shape[1], good_prior), np.full(votes.shape[1], junk_prior)
    )
    for _ in range(500):
        posterior = model.posterior(votes)
        n_good = counts * posterior
        n_junk = counts * (1 - posterior)
        good_share = (n_good.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_accuracy(n_good, GOOD, good_prior),
            estimate_accuracy(n_junk, JUNK, junk_prior),
        )
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=1e-9):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
