"""Helpers for building small synthetic test corpora."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from landfall.session import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "a\x00b \x00",
    "É é ß İ 漢字 🙂",
    "?! -- ...",
]


class TextGenerator:
    """Generate synthetic words from the given syllables, with Zipf-like word frequencies."""

    def __init__(self, seed=0, syllables="ka lo mi ne ru sa té vo wi zu", size=2000):
        self.rng = random.Random(seed)
        parts = syllables.split()
        self._words = [
            "".join(self.rng.choices(parts, k=self.rng.randint(1, 5)))
            for _ in range(size)
        ]
        self._weights = list(accumulate(1 / rank for rank in range(2, size + 2)))

    def words(self, count):
        return self.rng.choices(self._words, cum_weights=self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, n_edits):
        """Return a copy of ``words`` with ``n_edits`` random substitutions, inserts or deletes."""
        words = list(words)
        for _ in range(n_edits):
            pos = self.rng.randrange(len(words))
            new_words = [f"edit{self.rng.randrange(10**9)}"]
            words[pos : pos + 1] = self.rng.choice(
                [new_words, [*new_words, words[pos]], []]
            )
        return words


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame of (doc_id, text) rows with ``n_partitions`` partitions."""
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(n_partitions)


def add_conflicting_columns(df, names):
    """Add columns that collide with an operator's own, plus one whose name needs escaping."""
    return df.withColumns({name: F.lit("decoy") for name in [*names.split(), "a.b`c"]})
