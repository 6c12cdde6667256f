"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendtrace.llm.tables import SCHEMAS
from spendtrace.session import create_literal_df
from spendtrace.sources.tables import table_path

SYLLABLES = {
    "en": "the ing and th er tion wh ly ed sh of".split(),
    "de": "sch ung keit ein lich ß ü der ge pf tz".split(),
    "fr": "eau oi ç é è que ment ier aux les ê".split(),
    "ru": "ст но то на ен ов ни ра во ко щи".split(),
}
# Names that collide with the operators' temporary columns, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *"DIGEST _digest frequent keep_id place row_key spans verdict group fingerprint".split(),
    *"ids word found statistics label score start length sequence_id claim length_before".split(),
    "a.b",
    "two words",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "two  words",
    "It's 12,345.60 \x00 \x1c\x85\xa0　 ÉCOLE é ́ İ ΟΔΟΣ 日本語 👩‍👩‍👧 ﻿\n\n  x  ",
    "<|endoftext|> they'll've 'S ''s",
]


def generate_text(seed: int, num_words: int = 120, language: str = "en") -> str:
    """Generate reproducible text from random syllables, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(map(str.__add__, words, separators)).capitalize().rstrip() + "."


def make_edge_case_rows(long_text_words: int = 70_000) -> list[tuple]:
    """Ids and texts: nulls, blanks, odd characters, a very long text, repeated rows and ids."""
    base_rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]))
    duplicates = [(50, generate_text(1))] * 3 + [
        (51, generate_text(2)),
        (51, generate_text(3)),
    ]
    return [
        *base_rows,
        *duplicates,
        (None, generate_text(1)),
        (None, generate_text(4)),
        (None, None),
        (-(2**63), "x"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text[, language]) rows. Other columns are null."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_literal_df(spark, padded_rows, SCHEMAS["documents"]).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus_folder(data_dir: Path, **tables: DataFrame) -> str:
    """Write the tables as Parquet and return the data directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), table_path(str(data_dir), name))
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(table_path(data_dir, table), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def query_table(data_dir: str, table: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against one table in the data directory."""
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection.sql(sql)
