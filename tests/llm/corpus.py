"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "size copies label score verdict counts key task place span start length ids bucket digest"
    " sketch class_id class_size kept rate draw cell priority _salt _salts a.b value"
).split()

_SYLLABLES = (
    "ka lo mi ne ra to shi ven dor pel un is tra mo le fi ga on est bri".split()
)


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        for _ in range(num_words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "  two\twords\n\n",
    "no\u00a0break\u2003em\u3000wide\u0085next \u00a0 \u2028 \x1c\x00 end",
    "😀 naïve e\u0301 ΟΔΟΣ İstanbul 東京 it's <|endoftext|> they'll, 1,234.5",
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<> !!",
    "x" * 20_000,
    prose(0, 30_000),
]


def documents(
    texts: Iterable[str | None], sources: Iterable[str | None] = ()
) -> DataFrame:
    sources = iter(sources)
    rows = [
        (n, text, "en", next(sources, "web"), len(text or ""))
        for n, text in enumerate(texts)
    ]
    return frame(DOCUMENT_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, nulls in every column, a duplicate and an id collision."""
    rows = [
        (n, text, "en", ("web", "books", None)[n % 3], 0)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (50, prose(1, 80), None, "web", None)
    extra_rows = [(50, prose(2, 70), "de", "web", 1), (-7, prose(3, 60), "en", "", 1)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *extra_rows,
        (None, prose(4, 90), "en", "web", 1),
        (None,) * 5,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
