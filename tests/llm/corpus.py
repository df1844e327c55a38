"""Small corpora for the text operator tests. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.tables import create_local_df

Document = tuple[int | None, str | None]

SYLLABLES = ("ta", "re", "in", "on", "ble", "sh", "ing", "an", "ou", "th", "er", "ly")
# Column names that collide with those the operators use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "spans",
    "digest",
    "fingerprint",
    "group",
    "text_key",
    "bytes",
    "piece",
    "offset",
    "a.b",
)


def prose(random: Random, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    separators = [" "] * 12 + [". ", ", ", ".\n"]
    random_words = (
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + random.choice(separators) for word in random_words).strip()


def make_edge_case_documents(long_text_words: int = 30_000) -> list[Document]:
    """Return documents covering null, empty, blank and very long texts, duplicate rows, and null or duplicate IDs."""
    random = Random(0)
    duplicate_text = prose(random, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "É 😀 日本語 ΟΔΟΣ İ"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, prose(random, 60)),
        (6, prose(random, 60)),
        (None, prose(random, 60)),
        (None, None),
        (7, prose(random, long_text_words)),
        (8, "ab" * 5_000),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and a sentinel value in each of the ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def run_documents_sql(docs_df: DataFrame, query: str) -> list[dict]:
    """Run a DuckDB query with ``docs_df`` registered as ``documents`` and return the records."""
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(query).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
