"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.definitions import get_sql_definition
from tests.support.rows import make_df, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_bits _salt _slot block content count digest doc_no document group kept label node position "
    "registers result row score size slot source_key text_hash token_ids tokens weight words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two  spaces\n\nand\tcontrols\x00\x0b\x1f ",
    "Ünï-cödé İ K ß 漢字 😀 no break",
    "<|endoftext|> inside <s> a text",
    "x" * 5000,
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words that share no long n-grams with those from other seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def document(
    doc_id: int | None, text: str | list[str] | None, source: str | None = "web"
) -> tuple:
    text = " ".join(text) if isinstance(text, list) else text
    return (doc_id, text, "en", source, None if text is None else len(text))


def make_document_rows(
    texts: Iterable[str | list[str] | None], start: int = 0
) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start)]


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, nulls, duplicates and a reused ID."""
    return [
        *make_document_rows([*EDGE_CASE_TEXTS, random_words(900, 30_000)], start=9000),
        (None, None, None, None, None),
        document(None, random_words(901, 70), source=None),
        *[document(9100, random_words(902, 70))] * 3,
        document(9101, random_words(903, 70)),
        document(9101, random_words(904, 70)),
        document(-5, random_words(905, 70), source=""),
    ]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame that also includes all `CONFLICTING_COLUMNS`."""
    return make_df(DOCUMENT_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def run_reference_sql(query: Callable, docs: DataFrame) -> list[tuple]:
    """Run the query's reference SQL on `docs` in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "text", "source").toArrow()
        )
        return collect_tuples(
            connection.sql(get_sql_definition(query)).to_arrow_table()
        )


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return components


def least_id(rows: list[tuple], indices: Iterable[int]) -> int | None:
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def replace_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced by new ones."""
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]
