"""Search-index documents: bulk index actions for movie rows and report documents
from change rows. Documents are plain rows (``_index``, ``_type``, ``_id`` and the
body); they are written as newline-delimited JSON or kept in a keyed table by
``_id`` so that a later document with the same id replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Index and type names of the movie bulk documents and of the occupation report documents.
MOVIES_INDEX, MOVIES_TYPE = "movies", "document"
REPORT_INDEX, REPORT_TYPE = "movielens", "occupation_n_movie_genres"


def bulk_actions(rows: DataFrame, index: str, doc_type: str, doc_columns: dict[str, str],
                 id_column: str | None = None) -> DataFrame:
    """One index action per row: _index, _type, _id (NULL without ``id_column``) and doc,
    a struct of ``doc_columns`` (document field -> row column) as strings."""
    doc = F.struct(*[F.col(src).cast("string").alias(field) for field, src in doc_columns.items()])
    doc_id = F.col(id_column).cast("string") if id_column else F.lit(None).cast("string")
    return rows.select(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"),
                       doc_id.alias("_id"), doc.alias("doc"))


def actions_as_json(actions: DataFrame) -> DataFrame:
    """Each action as one JSON line (a NULL _id is left out)."""
    return actions.select(F.to_json(F.struct(*actions.columns)).alias("value"))


def movie_documents(movies_csv_rows: DataFrame, id_column: str | None = None) -> DataFrame:
    """Bulk actions for rows of a movieId,title,genres file. Without ``id_column`` the
    actions carry no id, so indexing them twice makes two documents."""
    return bulk_actions(movies_csv_rows, MOVIES_INDEX, MOVIES_TYPE,
                        {"movie_id": "movieId", "title": "title", "genres": "genres"}, id_column)


def report_documents(changes: DataFrame, events: tuple[str, ...] = ("INSERT",),
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents for occupation report changes of the given kinds, keyed occupation:genre.

    The count is the new value, written as a decimal string. Columns named in
    ``carry`` are passed through.
    """
    kept = changes.where(F.col("event_name").isin(*events))
    return kept.select(
        F.lit(REPORT_INDEX).alias("_index"), F.lit(REPORT_TYPE).alias("_type"),
        F.concat_ws(":", "occupation", "genre").alias("_id"),
        "occupation", "genre", F.col("new_movie_count").cast("string").alias("movie_count"), *carry)
