"""A small test corpus with edge-case rows. All texts and credentials are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}
CLASHING_COLUMNS = (
    "row row_key block score size key cell digest node spans carried epoch".split()
)


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices("nopqruvwé", k=4)) for _ in range(num_words))


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join("zz" if i % n == n - 1 else w for i, w in enumerate(text.split()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, types in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            c: pa.array([row[i] for row in rows], types[c]) for i, c in enumerate(types)
        }
        columns |= dict.fromkeys(
            CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        )
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


BENCHMARK = [
    (2, prose(900, 25)),
    (10, "Short_ITEM"),
    (10, "Short_ITEM"),
    (3, None),
    (4, "?!"),
]
DOCUMENTS = [
    *(
        (100 + i, f"{prose(i, i)} {prose(500, 49 + i % 3)} {prose(50 + i, 99)}", "a")
        for i in range(40)
    ),
    (1, None, None),
    (2, "", "b"),
    (3, " \t\n", "b"),
    (4, prose(600, 300), "b"),
    (4, prose(600, 300), "b"),
    (4, prose(601, 80), "c"),
    (5, replace_every_nth_word(prose(600, 300), 70), None),
    (None, prose(600, 300), "c"),
    (6, prose(602, 60_000), "d"),
    (7, "la " * 500, "é"),
    (8, "One line | #1\n\n\nOne line | #1\nno break \U0001f600\x0bend", "Z"),
    (9, f"{prose(603, 60)} {prose(900, 14)}, short item! {prose(900, 9)}", "c"),
    (
        10,
        f'\U0001f600 API_KEY = "0123456789abcdef01" AKIA{"Q" * 14} token: x {prose(604, 60)}',
        "c",
    ),
    (11, "you stupid 1d10t, you pathetic mоrоn", "c"),
    (12, "ends in short", "c"),
    (13, "item begins this", "c"),
]
_ARTICLE = (
    f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{prose(700, 40)}.</p></article>"
)
PAGES = [
    (3, "http://example.com/a b\r\n", _ARTICLE),
    (2, "http://example.com/", _ARTICLE),
    (None, None, _ARTICLE),
    (4, "", None),
    (5, None, ""),
    (6, "u", "<p>Tiny.</p>"),
    (6, "u", "<p>Tiny.</p>"),
    (7, "u", "<div>" * 3_000 + f"<![x]><p>{prose(701, 60_000)}\r\n\r\n"),
]
LABELS = [(11, 1), (11, 0), (None, 1), (6, None), *((100 + i, 0) for i in range(40))]
