"""Small test corpora. All texts, addresses, card numbers and keys are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators.small_tables import local_table

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}
# Added to every edge-case table to test name collisions with columns the operators create.
CLASHING_COLUMNS = (
    "row text_key score size weight copies host path rule match spans kind value start end shard "
    "fingerprint group n_words weights rank a.b _salt"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu gé ßa".split()
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards box quickly at dawn"
NAN, INF = float("nan"), float("inf")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


def _make_edge_case_documents() -> list[tuple]:
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "Ünïcode ÉCOLE 😀 mit license \x00 MIT-License; mit mit license license",
        "Apache License, GNU General Public License and the APACHE\nlicense",
        f"{generate_text(1, 40)} {PASSAGE} {generate_text(2, 40)}",
        f"{PASSAGE.upper()}! {PASSAGE} {PASSAGE}",
        "the quick brown fox jumps over",
        "the lazy dog while seven wizards",
        generate_text(3, 300),
        generate_text(3, 300),
        generate_text(3, 300) + " tail",
        "😀 a@b.c_d@e.f x@y 1.2.3.4.5 256.1.1.1 0001.2.3.4 4111 1111 1111 1111, 4111111111111112",
        "+1 (202) 555-0143. +12 +4111111111111111 +123456789012345678 é 10.0.0.1@example.org",
        "a" * 30_000,
        "a" * 70 + "é" * 60,
        "7" * 30_000 + " " + "1." * 3_000,
        " ".join(
            f"{generate_text(n, 40)} user{n}@example.org" for n in range(100, 700)
        ),
        "é" * 61 + generate_text(105, 40),
        f"{generate_text(4, 20)} you idiot. {generate_text(5, 20)}",
        f"{generate_text(6, 20)} what an idiot",
    ]
    sources = ["b", "a", None, "é", "B", "b", "b"]
    rows = [
        (i - 2, text, None, sources[i % len(sources)], text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    empty_doc = (2**62, "", "en", "no words", 0)
    return [
        *rows,
        rows[7],
        rows[14],
        empty_doc,
        (None, generate_text(7, 50), None, None, None),
    ]


def _make_edge_case_tables() -> dict[str, list[tuple]]:
    documents = _make_edge_case_documents()
    labels = [(doc[0], None, int("idiot" in (doc[1] or ""))) for doc in documents]
    page_html = "<nav>menu</nav><article><h1>Title</h1><p>One &amp; <b>t</b>wo<br>three</article>"
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net",
        "HTTP://A.EXAMPLE.NET/en/?x=/de/",
        "http://notexample.net/en/",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://example.com/de/x#://org/fr/",
        "http://example.com:80/de/",
        "http://ÉÀ.org/fr/\n",
        "://org?/fr/",
        "http://" + "a." * 5_000 + "net" + "/x" * 5_000,
    ]
    markups = [
        None,
        "",
        "plain words",
        page_html,
        "<p>" + "long " * 50_000,
        "<div>" * 3_000 + "<",
    ]
    pages = [
        (page_id, url, markups[page_id % len(markups)])
        for page_id, url in enumerate(urls)
    ]
    return {
        "documents": documents,
        "labels": [*labels, (3, None, None), (999, 1, 1)],
        "benchmark": [
            (10, PASSAGE),
            (10, PASSAGE),
            (9, "Quick, brown fox"),
            (2, "one"),
            (3, None),
            (4, "?!"),
            (None, "two words"),
            (5, "the quick brown fox jumps over the lazy cat while seven"),
        ],
        "embeddings": [
            (0, [0.5, -0.25, 0.1]),
            (0, [0.5, -0.25, 0.1]),
            (-50, [0.0, 0.0, 0.0]),
            (50, None),
            (100, [NAN, 1.0, 1.0]),
            (150, [-0.001, 0.001]),
            (1, [INF, 1.0, 1.0]),
            (2, [1.0, None, 1.0]),
            (3, []),
            (4, [1e6, 1e6, -1e6]),
            (None, [1.0, 1.0, 1.0]),
            *[(vec_id, [0.25, 0.25, 0.25]) for vec_id in range(5, 45)],
        ],
        "pages": [*pages, pages[3], (None, None, page_html)],
    }


def _write_table(
    folder: Path, name: str, rows: Sequence[tuple], extra_columns: Iterable[str] = ()
) -> None:
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(SCHEMAS[name])))
    for column in extra_columns:
        table = table.append_column(column, pa.array(["extra"] * len(rows), _TEXT))
    pq.write_table(table, folder / f"{name}.parquet")


def write_edge_case_corpus(folder: Path) -> str:
    """Write tables with nulls in every column, empty and very long texts, ties, duplicate rows
    and extra columns."""
    for name, rows in _make_edge_case_tables().items():
        _write_table(folder, name, rows, CLASHING_COLUMNS)
    return str(folder)


def write_empty_corpus(folder: Path) -> str:
    for name in SCHEMAS:
        _write_table(folder, name, [])
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def read_texts(folder: str) -> list[tuple[int | None, str]]:
    return [
        (doc_id, text or "")
        for doc_id, text in read_rows(folder, "documents", "doc_id", "text")
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return local_table(spark, enumerate(texts), "doc_id long, text string")


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )
