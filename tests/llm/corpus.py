"""Edge-case documents and pages. All texts, insults and addresses here are synthetic test data."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
# Column names used by the operators themselves, for testing name collisions.
CLASHING_NAMES = (
    "row_id row_hash document score size code digest file row host path words first n_copies kept rank "
    "origin block payload page template anchor n_words key lines dropped runs depth step slice segment"
).split()


def random_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def edge_case_documents() -> list[tuple]:
    passage = random_text(1, 60)
    duplicate_text = random_text(2, 200)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one TWO three",
        "no\xa0break\N{EM SPACE}em\x85next\x1cline \0 nul",
        "Größe İstanbul 日本語 😀😀 é <|endoftext|> it's 12345   x\n\n y ",
        "again " * 300,
        "tick tock " * 100 + "end",
        "x" * 70_000,
        random_text(3, 250_000, n_distinct=200_000),
        f"{random_text(4, 40)} {passage} {random_text(5, 40)}",
        f"{passage}\n{random_text(6, 10)}\n{passage}",
        duplicate_text,
        duplicate_text,
        duplicate_text.replace(" ", " \n"),
        duplicate_text.replace(" ", ""),
        duplicate_text + " tail",
        "same line\nsame line\n \n \nsame line \n# $ % | < > & *",
    ]
    sources = ["src1", None, "", "Zebra", "édition", "😀", "～"]
    rows = [
        (10**12 + n, text, None, sources[n % len(sources)], None)
        for n, text in enumerate(texts)
    ]
    duplicate_row = (-5, random_text(7, 80), "en", "src2", 1)
    null_id_rows = [
        (None, random_text(8, 70), None, "src2", None),
        (None, random_text(9, 70), None, None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-5, random_text(10, 80), "en", "src2", 1),
        *null_id_rows,
        (None, duplicate_text, "", "", 0),
    ]


def edge_case_pages() -> list[tuple]:
    page = "<article><p>Größe &amp; 😀</p></article>\r\n\r\nWARC/1.1\r\n\0"
    rows = [
        (None, None),
        ("", ""),
        ("no scheme/en/", "plain text"),
        ("HTTP://WWW.Example.NET/en/x?q=/de/#f", page),
        ("https://example.net/EN/", page),
        ("https://example.net", page),
        ("https://notexample.net/en/", "<p>" + "long " * 300_000),
        ("ftp://net/", "<div>" * 5000 + "deep"),
        ("x://a.example.com/de/a b\r\nWARC-Type: revisit", "<a " * 20_000),
        ("https://example.com:80/de/", "<!-- never closed"),
        ("https://İ.org/fr/?u=http://example.net/", "<script>never closed"),
        ("https://org?/fr/", "</p></div>stray"),
    ]
    duplicate_row = (-5, "https://example.org/fr/", "<p>twice</p>")
    rows_with_ids = [(10**12 + n, *row) for n, row in enumerate(rows)]
    return [
        *rows_with_ids,
        duplicate_row,
        duplicate_row,
        (None, "https://a.net/", page),
        (None, None, "<p>alone</p>"),
    ]


def edge_case_turns() -> list[tuple]:
    """Return synthetic conversation turns that cover edge cases."""
    conversations = [
        [(0, None, None), (1, "assistant", "")],
        [(5, "", ""), (9, "assistant", None)],
        [(1, "user", "second"), (None, "user", "first")],
        [(0, "user", "first")],
        [(0, "use", "rfirst")],
        [(0, "user", "twice over"), (0, "user", "twice over")],
        [(0, "user", "twice over"), (1, "user", random_text(11, 100_000))],
        *[
            [(turn, "user", f"Größe\xa0{turn} 😀") for turn in range(n_turns)]
            for n_turns in (1500, 1200)
        ],
    ]
    rows = [
        (10**12 + n, *turn) for n, turns in enumerate(conversations) for turn in turns
    ]
    return [*rows, (-5, 0, "user", "first"), (None, 0, "user", "of no conversation")]
