"""Column expressions and joins shared by the document operators. Everything here runs in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import broadcast_if_small

# For operators that materialize every step, so each step's shuffle files can be deleted immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inside a lambda, Spark re-evaluates it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: ColumnLike = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Pure ASCII text uses the much faster ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Using a single-character delimiter avoids a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_key(text: ColumnLike = "text") -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text).alias("text_key")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining documents to a table keyed by ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        F.xxhash64(docs["text"]) == results["text_key"]
    )


def deduplicate_by_group(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return exactly one row of ``docs``, with all its columns, per duplicate group.

    ``decisions`` has each document's ``doc_id``, ``text_key``, ``group``, ``kept`` flag, and the number of rows it
    represents (``copies``). If several rows in a group share the kept id, only one is retained.
    """
    retained = decisions.filter("kept")
    tied_groups = (
        retained.groupBy("group").agg(F.sum("copies").alias("rows")).filter("rows > 1")
    )
    tied_decisions = retained.join(tied_groups, "group", "left_semi")
    dropped_or_tied = materialize(
        decisions.filter("NOT kept")
        .unionByName(tied_decisions)
        .drop("copies")
        .distinct()
    )

    excluded_keys = broadcast_if_small(dropped_or_tied.select("doc_id", "text_key"))
    untied_docs = docs.join(
        excluded_keys, document_join_condition(docs, excluded_keys), "left_anti"
    )
    ties = dropped_or_tied.filter("kept")
    if ties.isEmpty():
        return untied_docs
    grouped = docs.join(ties, document_join_condition(docs, ties)).groupBy(
        ties["group"]
    )
    return untied_docs.union(
        grouped.agg(
            F.min_by(F.struct(docs["*"]), ties["text_key"]).alias("row")
        ).select("row.*")
    )
