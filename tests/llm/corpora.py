"""Synthetic documents and pages, with helpers for running SQL against them."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñe ök".split()
)
_FUNCTION_WORDS = "the the the of of and a to in".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """row_key words spans start node head value salt n_rows kept n_words distance size item
    shard slot row row_no rank position rule host verdict matches labels score payload ids cohort
    count key n_shingles component_id similarity digest record_id""".split()


def random_words(seed, count: int) -> list[str]:
    """Generate synthetic words. Phrase overlap between different seeds is negligible."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(count)
    ]


def random_text(seed, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace `n_edits` randomly chosen words with new tokens."""
    words = text.split()
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30):x}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build documents with a fixed language and source, numbered from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(
        spark, [(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as scalars or tuples, sorted by the first column of `df`, then `columns`."""
    rows = df.orderBy(df.columns[0], *columns).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def write_edge_case_corpus(output_dir: Path) -> str:
    """Write Parquet tables of edge cases and return the directory path.

    Covers nulls, blank and very long texts, duplicates, near-duplicate chains,
    and unusual whitespace and URLs.
    """
    passage = random_text("passage", 60)
    story = random_text("story", 200)
    chain_words = random_words("chain", 160)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "ONE",
            "a b c",
            "a b b c",
            "É b",
            "é b",
        ),
        *(
            "no\xa0break\x1cor\x85here",
            "x\0y",
            "😀 漢字 é",
            "\n".join(["a", " ", "a", " ", "a\r"]),
        ),
        *("la " * 34, "la " * 35, "lo " * 36, "tick tock " * 900, "#*$%&|<> " * 60),
        *(
            story,
            story,
            story.upper(),
            story.replace(" ", " \n\t"),
            replace_random_words(story, 3, 0),
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(60, -1, -10)),
        *(
            f"{random_text(n, 20 + n)} {passage} {random_text(-n - 1, 40)}"
            for n in range(12)
        ),
        *(
            f"{random_text((n, k), 50)} {random_text(n, n)}"
            for n in (33, 34, 35, 36)
            for k in range(2)
        ),
        "Under the MIT license; UNDER\nTHE MIT LICENSE. cc-by-nc cc by ncé"
        " Apache License, Version 2.0",
        "cc by cc by nc_under the mit licenses apache license version 20",
        random_text("long", 30_000) + " " + passage,
    ]
    page = "<p>" + "é" * 47 + "</p>"
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://COM/",
            "x://a.telecom/en/",
        ),
        *(
            "http://WWW.Example.com/en/1",
            "http://a.www.example.com/en/",
            "http://example.com/EN/",
        ),
        *("http://example.com/en/?u=http://b.net/es/", "http://example.com:80/en/"),
        *("a://É.net/fr/", "http://b.net#/es/", "http://b.net/es", "http://b.net?/es/"),
        "http://b.net/es/\r\nX: y#z",
    ]
    htmls = [
        None,
        "",
        None,
        page,
        page,
        page,
        page[:-1],
        page[:-1],
        page[:-2],
        page[:-2],
    ]
    htmls += ["\r\n\r\nWARC/1.1\r\n", "<b>" * 70_000, "<b>" * 70_000]
    htmls += [f"<p>{n}" for n in range(len(urls) - len(htmls))]
    tables = {
        "documents": {
            "doc_id": [(-1) ** n * n**3 for n in range(len(texts))],
            "text": texts,
            "lang": [[None, "en"][n % 2] for n in range(len(texts))],
            "source": [[None, "web", ""][n % 3] for n in range(len(texts))],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "pages": {"page_id": range(9, 9 - len(urls), -1), "url": urls, "html": htmls},
        "benchmark": {
            "item_id": [1, None, 3],
            "text": [random_text("story", 30), "", None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
