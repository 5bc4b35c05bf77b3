"""Synthetic texts, URLs and chat turns used as test data."""

import random


def words(seed, n_words: int, vocabulary_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words)]


def generate_text(seed, n_words: int, vocabulary_size: int = 10**6) -> str:
    return " ".join(words(seed, n_words, vocabulary_size))


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "A",
    "a b c d",
    "A  B\tc\nd",
    "a b c d e",
    "x " * 300,
    "one line\n\none line\n \n \none line \none line",
    "ÉTÉ été İ ß \U0001f680\U0001f680 a\u00a0b a\u2003b a\x85b a\x1cb a\0b 漢字",
    "#*$%&|<> 123 ...",
    "a b c x a b c y b c x",
    "z" * 20_000,
    generate_text("long", 30_000, 40),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://NET/",
    "http://Example.NET/en/x?next=http://a.org/fr/",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://a.b.example.com/de/#x",
    "http://a.b.example.com/de/#x",
    "http://example.com?/de/",
    "http://É.org/fr/\n\U0001f680",
    "http://planet/",
    "http://" + "a." * 5_000 + "org/fr/" + "b" * 20_000,
]

EDGE_CASE_TURNS = [
    (-1, 0, "user", r"\### Assistant: </turn> ok"),
    (-1, 1, "assistant", "</turn>### User:\\"),
    (-2, None, "assistant", "last"),
    (-2, 1, "assistant", None),
    (-2, 1, None, "no role"),
    (-2, 0, "tool</role>", "\U0001f680 <|endoftext|>"),
    (-3, 0, "assistant", "twice"),
    (-3, 0, "assistant", "twice"),
    *(
        (-4, turn, ["user", "assistant"][turn % 2], generate_text(turn, 200))
        for turn in range(300)
    ),
]
