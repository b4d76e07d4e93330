"""Synthetic text data for the corpus operator tests."""

import random

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor block cell comparison component document drops edition fingerprint id ids key leaf "
    "node place rank result score shard start tokens toxic"
).split()


def prose(seed: int, words: int = 60) -> str:
    """Generate pseudowords mixed with English stop words; different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu han jel kor lim nu pra sto".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    )


# Null, empty and blank text, a null ID, a duplicate row, a duplicate ID, special characters and
# a long document.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, prose(4)),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(6)),
    (6, prose(7)),
    (-8, "Ünï\u00a0cödé ΟΔΟΣ İ e\u0301 漢字 🙂 \x00 <|endoftext|>"),
    (9, prose(9, 40_000)),
]
