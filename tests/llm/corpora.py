"""Small corpora made up for the tests."""

import random

WORDS = ["ab", "cde", "f", "gh", "ijk", "läm", "no", "p,", "Qr", "st."]


def passages(seed: int, texts: int = 60) -> list[str | None]:
    """Texts of random words that share passages, with copies, odd separators, and empty, NULL and uniform ones."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(n)]
    shared = [words(rng.randrange(15, 90)) for _ in range(6)]
    made: list[str | None] = []
    for _ in range(texts):
        parts = [words(rng.randrange(0, 40)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randrange(1, 5))]
        made.append(rng.choice([" ", " ", "\n"]).join(w for part in parts for w in part))
    made += rng.choices(made, k=8)
    made += [None, "", "   ", "x" * 1500, "x" * 450, "a " * 130, "ab " * 40, made[0] + " end", "one  two\t\nthree "]
    return made
