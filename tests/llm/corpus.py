"""Small synthetic test corpora and reference implementations of several operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from tokenizers import Tokenizer

DOCS_SCHEMA = "doc_id bigint, text string"

LONG_TEXT = " ".join(f"w{number % 9973}" for number in range(0, 300_000, 7))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two three four",
    "One  two\tthree\nfour ",
    "one two three four five",
    "É é Straße STRASSE İ 東京 タワー 🙂 🙂",
    "no break space   and　 \u0085 \x1c other\x00controls",
    "it's they're  spaced   out \n\n next <|endoftext|> after",
    "x" * 5000,
    "x" * 4999 + "y",
    "again " * 400,
    LONG_TEXT,
]


def words(text: str | None) -> list[bytes]:
    """Split text into lowercase words. Using bytes limits case folding and whitespace splitting to ASCII."""
    return (text or "").encode().lower().split()


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 3000
) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
