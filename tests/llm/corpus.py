"""Small synthetic test corpora, including deliberately unusual and malformed texts."""

from __future__ import annotations

import re
from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "x",
    "12345 67890",
    "Größe ÉLAN élan İstanbul ΣΊΣΥΦΟΣ é ́x",
    "日本語のテキスト 😀😀 no break line\x85next\x1cfield",
    "nul\x00inside it's they'll <|endoftext|> \\ ' \"",
    "a" * 3001,
    "ab " * 700,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a reproducible text of random words that differs for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"z{rng.getrandbits(30)}"
    return " ".join(words)


def tokenize_lowercase(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace, independently of the code under test."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its connected component by propagating minimum labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
