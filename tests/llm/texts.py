"""Test documents and helpers. All words and languages are synthetic."""

import random
import unicodedata
from itertools import groupby

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "?!",
    "\0",
    "x",
    "Ünï 😀 中文 é İß",
    "12 345",
)
# Column names used internally by operators that may collide with a caller's input columns.
CONFLICTING_COLUMN_NAMES = """
    original row_id text_crc id node group tile size key score count kept spans raw slice start
    verdict matches passages target taken left offset split fingerprint n_lines n_links aside place
    toxic sections counts found weight _hash
""".split()


class SyntheticLanguage:
    """Text generator using words of 1-4 syllables, sampled with a skew towards earlier words."""

    def __init__(
        self, syllables: str = "ka lo mi ne su ta ri vo en ash ul dre", seed: int = 0
    ):
        self.random = random.Random(seed)
        lengths = [self.random.randint(1, 4) for _ in range(3000)]
        self._words = [
            "".join(self.random.choices(syllables.split(), k=n)) for n in lengths
        ]

    def words(self, count: int) -> list[str]:
        return [
            self._words[int(3000 * self.random.random() ** 2)] for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"new{self.random.randrange(10**6)}"
        return " ".join(words)


def words_of(text: str | None, categories: str = "LMN") -> list[str]:
    """Split text into lowercase words, mirroring the library's word splitting in pure Python."""
    lowered = "".join(character.lower()[0] for character in text or "")
    runs = groupby(
        lowered, lambda character: unicodedata.category(character)[0] in categories
    )
    return ["".join(run) for is_word, run in runs if is_word]


def compute_expected_clusters(ids: list[int], has_edge) -> list[tuple]:
    """Return (id, degree, minimum id in its connected component, is minimum) for each id."""
    neighbours = [
        [j for j in range(len(ids)) if j != i and has_edge(i, j)]
        for i in range(len(ids))
    ]
    cluster_ids = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = ids[start]
                stack += neighbours[node]
    return [
        (doc_id, len(neighbours[i]), cluster_ids[i], doc_id == cluster_ids[i])
        for i, doc_id in enumerate(ids)
    ]
