"""Random text generators for tests."""

import random


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmno"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmno"
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))
