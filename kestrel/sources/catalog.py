"""Catalog tables over raw files: registration with a declared schema, and a
crawler that infers separator and schema before registering."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.paths import uri_to_path

# Separators the crawler tries, in order of preference.
CANDIDATE_SEPARATORS = ["\t", "|", ","]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_delimited_table(spark: SparkSession, database: str, table: str, path: str,
                             schema: T.StructType, sep: str) -> str:
    """Register headerless delimited files as an external catalog table.

    Quote characters are data; an empty field is NULL; a field that does not parse
    as its declared type fails the read.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(
        name, path=path, source="csv", schema=schema,
        sep=sep, header="false", quote="", mode="FAILFAST",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return f"{database}.{table}"


# What a field of each type looks like, by families. Within a family, a type also holds all values of those before it.
FIELD_TYPES = [
    {"int": r"^[+-]?\d+$",
     "bigint": r"^[+-]?\d+$",
     "decimal(38,0)": r"^[+-]?\d+$",
     "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"},
    {"date": r"^\d{4}-\d{2}-\d{2}$",
     "timestamp": r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"},
    {"boolean": r"^(?i)(true|false)$"},
]


def _separator(lines: Column) -> Column:
    """The first candidate found on every one of ``lines``; a comma if there is none. An aggregate."""
    chosen = F.lit(",")
    for sep in reversed(CANDIDATE_SEPARATORS):
        chosen = F.when(F.bool_and(lines.contains(sep)), F.lit(sep)).otherwise(chosen)
    return chosen


def _fields(line: Column, separator: Column) -> Column:
    """``line`` cut at its table's separator."""
    cut = F.array(line)
    for sep in CANDIDATE_SEPARATORS:
        cut = F.when(separator == sep, F.split(line, re.escape(sep), -1)).otherwise(cut)
    return cut


def _narrowest_type(field: Column) -> Column:
    """Family and place in it of the first type that fits ``field``, as 10 * family + place; -1 if none does, null if
    the field is empty."""
    narrowest = F.when(field == "", F.lit(None).cast("int"))
    for family, types in enumerate(FIELD_TYPES):
        for place, (kind, looks) in enumerate(types.items()):
            narrowest = narrowest.when(field.rlike(looks) & field.try_cast(kind).isNotNull(), F.lit(10 * family + place))
    return narrowest.otherwise(F.lit(-1))


def _merged_type(narrowest: Column) -> Column:
    """The first type that fits every non-empty field, from the fields' narrowest types; string if none does or all
    are empty. An aggregate."""
    first, last = F.min(narrowest), F.max(narrowest)
    merged = F.when(F.floor(first / 10) != F.floor(last / 10), F.lit("string"))
    for family, types in enumerate(FIELD_TYPES):
        for place, kind in enumerate(types):
            merged = merged.when(last == 10 * family + place, F.lit(kind))
    return merged.otherwise(F.lit("string"))


def infer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Separator and column types of the delimited files in each folder below ``root``.

    Two passes over all lines of all folders, in one job: the first finds each folder's separator, the second merges
    the types of its fields by folder and position. The separators, one row per folder, are sent to all tasks, so a
    folder's lines stay in the tasks that read them. Nothing is sampled; blank lines don't count. One row per folder
    and column: folder, separator, row_count, position, data_type."""
    path = F.col("_metadata.file_path")
    folder = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
    lines = (spark.read.option("recursiveFileLookup", "true").text(root).where(F.trim("value") != "")
             .select(folder.alias("folder"), "value"))
    folders = lines.groupBy("folder").agg(_separator(F.col("value")).alias("separator"), F.count("value").alias("row_count"))
    fields = lines.join(F.broadcast(folders), "folder").select(
        "folder", "separator", "row_count", F.posexplode(_fields(F.col("value"), F.col("separator"))).alias("position", "field"))
    return (fields.withColumn("narrowest", _narrowest_type(F.col("field")))
            .groupBy("folder", "separator", "row_count", "position")
            .agg(_merged_type(F.col("narrowest")).alias("data_type")))


def name_tables(folders: list[str], root: str) -> dict[str, str]:
    """Map a table name to each folder, made of its path below ``root`` (``a/b c`` gives ``a_b_c``, with a
    number added if that is taken)."""
    base_path = root.split(":", 1)[-1].rstrip("/") + "/"
    found: dict[str, str] = {}
    for folder in sorted(folders):
        below = folder.split(base_path, 1)[-1] if base_path in folder else posixpath.basename(folder)
        name = base = re.sub(r"[^A-Za-z0-9_]", "_", below.strip("/"))
        number = 1
        while name.lower() in map(str.lower, found):
            number += 1
            name = f"{base}_{number}"
        found[name] = folder
    return found


def crawl_tables(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register every folder below ``root`` that holds delimited lines as a table with an inferred schema.

    However many folders there are, one job infers all schemas (see ``infer_tables``); what reaches the driver is one
    row for each column. Returns these: table_name, position, column_name, data_type, separator and row_count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    columns: dict[str, list] = {}
    for row in infer_tables(spark, root).collect():
        columns.setdefault(uri_to_path(row["folder"]), []).append(row)
    described = []
    for table, folder in name_tables(list(columns), root).items():
        found = sorted(columns[folder], key=lambda r: r["position"])
        schema = T.StructType([T.StructField(f"_c{r['position']}", T.DataType.fromDDL(r["data_type"])) for r in found])
        register_delimited_table(spark, database, table, folder, schema, found[0]["separator"])
        described += [(table, r["position"], f"_c{r['position']}", r["data_type"], r["separator"], r["row_count"]) for r in found]
    return spark.createDataFrame(described, "table_name string, position int, column_name string, data_type string, "
                                            "separator string, row_count bigint").orderBy("table_name", "position")
