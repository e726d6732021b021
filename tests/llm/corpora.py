"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

import duckdb

from feedsieve.operators.summary import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
#: Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row key id size count copies digest place turn lot lane shard spans cut words shared target"
    " expected score label secrets ids n_words keep_id first _lane"
).split()

_SYLLABLES = "ka lo mi ne pu ra si to ve du ba ge hi jo".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(chance: random.Random, length: int) -> str:
    """Generate sentences totaling ``length`` random pseudo-words."""
    words = (
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(length)
    )
    return " ".join(word + "." * (chance.random() < 0.1) for word in words)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 60)
    null_id_text = prose(rng, 60)
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n", None),
        (4, prose(rng, 60_000), "books"),
        (5, duplicate_text, "web"),
        (5, duplicate_text, "web"),
        (6, prose(rng, 40), None),
        (6, prose(rng, 50), "books"),
        (7, null_id_text, "web"),
        (None, null_id_text, "web"),
        (None, None, None),
        (8, "größe  naïve \U0001f600\x00 文字", "web"),
    ]


def make_edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows, with extra columns to expose name collisions."""
    extra_columns = [*COLLIDING_COLUMN_NAMES, "`dotted.name`"]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark,
        [(*row, *["mine"] * len(extra_columns)) for row in make_edge_case_rows()],
        schema,
    )


def make_empty_corpus(spark):
    return create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)


def make_labels(spark, labels):
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(labels), "doc_id bigint, label int")


def run_corpus_sql(sql, data_dir):
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations", "labels"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
