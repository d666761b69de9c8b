"""Small test corpora. All texts are synthetic, including the malformed and toxic examples."""

import random
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "  leading and trailing   ",
    "MiXeD Case ÄÖÜ İstanbul ΣΊΣΥΦΟΣ K",
    "mixed case ÄÖÜ İstanbul ΣΊΣΥΦΟΣ K",
    "mixed case äöü İstanbul ΣΊΣΥΦΟΣ k",
    "東京都の天気は晴れです。 한국어 \U0001f9ea\U0001f600 \U0010ffff",
    "nul\x00inside, marks ▁▁ \N{BYTE ORDER MARK} \N{REPLACEMENT CHARACTER}, e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR} space \N{IDEOGRAPHIC SPACE} end",
    "<s> </s> <unk> <0x41> x \n <|endoftext|> it's  they'll\r\n\r\n1234567890",
    "12 34 ?!",
    "=" * 301 + " " * 77 + "aaaaaaaaaaaaaaaaaaaaaaaaa",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "words",
    "digest",
    "count",
    "score",
    "label",
    "weight",
    "ids",
    "shard",
    "_shard",
    "a.b",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ren tus va the on"
) -> str:
    """Generate sentences of random words."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def generate_long_text() -> str:
    """Generate a text larger than the chunks that tasks process."""
    return generate_text(random.Random(0), 120_000)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return make_df(spark, rows, f"doc_id bigint, label {label_type}")


def apply_to_texts(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a Column function to each text and return the results in input order."""
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", column_fn("text"))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables and return their directory. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)
