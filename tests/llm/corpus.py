"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id key row size digest text_key kind spans copies kept fit label count".split()
)

SYLLABLES = {
    "north": "th an er in ou st ing tion ea ly".split(),
    "south": "ca do ñe que ra lla mi os ez ción".split(),
    "east": "ко на ст ра ли ем по жи ть ов".split(),
    "west": "xu kz wq vy jb uu pf gz yx wk".split(),
}


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    """Generate deterministic text from the syllables of a synthetic language."""
    rng = random.Random(f"{seed}:{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df):
    """Add columns that collide with intermediate column names. Operators must neither read nor fail on them."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_table(folder: Path, name: str, **columns: pa.Array | list) -> str:
    """Write `<name>.parquet` to `folder` and return the folder path."""
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_document_rows(folder: Path, rows: list[tuple]) -> str:
    """Write `documents.parquet` from (doc_id, text) rows with optional trailing lang and source fields."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(column_types.items(), zip(*rows))
    }
    return write_table(
        folder,
        "documents",
        **columns,
        **dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(rows)),
    )


def run_duckdb_query(folder: str, name: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the named Parquet table in `folder` and return the rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(query).fetchall()


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
