"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "ßi", "qua", "zer", "pil"]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def generate_text(seed: object, n_words: int) -> str:
    """Generate lines of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if index % 12 == 11 else " ") for index, word in enumerate(words)
    ).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_document_rows(
    texts: list[str | None], first_id: int = 0, lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


# Covers nulls in every column; empty, blank and very long texts; duplicate rows and ids; and special characters.
EDGE_CASE_ROWS = [
    (9000, None, "en", "web"),
    (9001, "", None, "web"),
    (9002, " \t\r\n\x0b\x0c ", "en", None),
    (None, generate_text("no id", 70), None, None),
    (None, None, None, None),
    (9003, generate_text("twice", 80), "de", "web"),
    (9003, generate_text("twice", 80), "de", "web"),
    (9004, generate_text("one id", 60), "en", "books"),
    (9004, generate_text("two texts", 60), "en", "books"),
    (
        -9005,
        "É é A\u00a0 b \u2003  c\x1cd\x00 😀 e\u0301 it's\n\n <|endoftext|> ΟΔΟΣ ",
        "el",
        "Web",
    ),
    (9006, generate_text("long", 40_000), "en", "books"),
]
