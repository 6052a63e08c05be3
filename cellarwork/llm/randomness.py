"""Distinguish randomly generated keys from identifiers, paths and other non-random tokens.

Each token is assigned the smallest alphabet that contains its characters, and a battery of tests
measures its deviation from uniform sampling over that alphabet. Passing is weak evidence for a
short token, because short non-random tokens also pass. The null hypothesis is therefore reversed:
the p-value is the probability that a non-random token of the same length looks at least as random.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# The most frequent half of the alphabet in European languages.
COMMON_LETTERS = "etaoinsrhldcu"
# Minimum expected contribution to the combined test statistic per character of a non-random token.
NON_RANDOM_EFFECT_SIZE = 1.0
# Significance level for rejecting the hypothesis that a token is random.
SIGNIFICANCE_LEVEL = 1e-5


def _character_class(character: str) -> tuple[bool, ...]:
    is_common = character.lower() in COMMON_LETTERS
    return character.isdigit(), character.isupper(), character.islower(), is_common


CHARACTER_CLASSES = {
    c: _character_class(c) for alphabet in ALPHABETS.values() for c in alphabet
}
CLASS_SIZES = {
    name: Counter(map(CHARACTER_CLASSES.get, alphabet))
    for name, alphabet in ALPHABETS.items()
}


@dataclass(frozen=True)
class RandomnessScores:
    """Test statistics for a token. All but ``classes`` are standard normal for random tokens."""

    length: int
    classes: float
    class_freedom: int
    uniformity: float
    runs: float
    serial_correlation: float

    @property
    def p_value(self) -> float:
        """Probability that a non-random token looks this random, or 1 if randomness is rejected.

        Three tests are one-sided. Non-random tokens repeat characters and cluster in one part of
        the alphabet, while hand-typed keys deviate in the opposite direction but are still secrets.
        """
        one_sided_scores = (self.uniformity, -self.runs, self.serial_correlation)
        statistic = self.classes + sum(max(score, 0) ** 2 for score in one_sided_scores)
        dof = self.class_freedom + len(one_sided_scores) / 2
        if _normal_cdf(-_chi_squared_to_z_score(statistic, dof)) < SIGNIFICANCE_LEVEL:
            return 1.0
        # Patnaik's approximation of the noncentral chi-squared distribution.
        noncentrality = NON_RANDOM_EFFECT_SIZE * self.length
        scale = (dof + 2 * noncentrality) / (dof + noncentrality)
        return _normal_cdf(
            _chi_squared_to_z_score(statistic / scale, (dof + noncentrality) / scale)
        )


def infer_encoding(token: str) -> str | None:
    """Return the smallest matching alphabet's name, if any. Plain words and numbers return None."""
    if token.isdigit() or token.isalpha() and _is_plain_word(token):
        return None
    chars = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if chars.issubset(alphabet)), None
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessScores:
    """Run class and character chi-squared tests, a runs test and a serial correlation test."""
    alphabet, length = ALPHABETS[encoding], len(token)
    alphabet_size = len(alphabet)
    std_dev = math.sqrt(length - 1)
    observed = Counter(map(CHARACTER_CLASSES.get, token))
    expected = {
        char_class: length * size / alphabet_size
        for char_class, size in CLASS_SIZES[encoding].items()
    }
    char_chi_squared = (
        alphabet_size / length * sum(n * n for n in Counter(token).values()) - length
    )
    centered = [
        alphabet.index(character) - (alphabet_size - 1) / 2 for character in token
    ]
    lag_products = [previous * current for previous, current in pairwise(centered)]
    return RandomnessScores(
        length=length,
        classes=sum(
            (observed[char_class] - mean) ** 2 / mean
            for char_class, mean in expected.items()
        ),
        class_freedom=len(expected) - 1,
        uniformity=_chi_squared_to_z_score(char_chi_squared, alphabet_size - 1),
        runs=sum(1 if product < 0 else -1 for product in lag_products) / std_dev,
        serial_correlation=sum(lag_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / std_dev,
    )


def find_random_tokens(tokens: Sequence[str], false_discovery_rate: float) -> set[str]:
    """Return the tokens of a single text that the Benjamini-Hochberg procedure flags as random.

    Tokens are weighted by length, which allocates the error budget where the tests have power.
    """
    p_values = {
        token: run_randomness_tests(token, encoding).p_value
        for token in set(tokens)
        if (encoding := infer_encoding(token))
    }
    total_length = sum(map(len, p_values))
    ranked = sorted(
        (p * total_length / len(token), token) for token, p in p_values.items() if p < 1
    )
    significant_ranks = (
        rank
        for rank, (p, _) in enumerate(ranked, start=1)
        if p <= rank * false_discovery_rate
    )
    return {token for _, token in ranked[: max(significant_ranks, default=0)]}


def _is_plain_word(letters: str) -> bool:
    """Check whether an alphabetic token looks like a natural-language word.

    A short base32 key may have no digits, so an uppercase token counts as a word only if most of
    its letters are in ``COMMON_LETTERS``.
    """
    if letters.isupper():
        return 2 * sum(letter in COMMON_LETTERS for letter in letters.lower()) > len(
            letters
        )
    return letters[1:].islower()


def _chi_squared_to_z_score(chi_squared: float, dof: float) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transform."""
    variance = 2 / (9 * dof)
    return ((max(chi_squared, 0) / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)


def _normal_cdf(z_score: float) -> float:
    return math.erfc(-z_score / math.sqrt(2)) / 2
