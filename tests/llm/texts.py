"""Texts that the corpus tests share; all of them are made up."""

import random

ODD_TEXTS = [None, "", " ", "\n", "\n\n a \n", "one", "ONE", "two words", "tab\tand\x0bfeed\x0c", "no break é É ß 漢字 😀",
             "x" * 5000, "a " * 3000, "nul\x00byte", "it's 'll 12³ ½ _under_"]


def invented_texts(n: int, seed: int, vocabulary: int = 12, longest: int = 60) -> list[str]:
    """Random texts of few words, so that words, lines and passages repeat by chance."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["The", "of,", "É"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n"]) for _ in range(rng.randint(0, longest)))
            for _ in range(n)]


def table(spark, texts, first_id: int = 0):
    """A documents table; its other columns have names that the operators use too."""
    rows = [(first_id + i, text, "src0", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, matches int")
