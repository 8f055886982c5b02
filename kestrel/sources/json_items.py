"""JSON item files: arrays of items, and batch-put files whose attributes carry
type tags (N for numbers, S for strings, SS for string sets).

Large files are read by several tasks (see ``json_scan``). An item's place in its file
is its put order, with the file name, when the items themselves carry no sequence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.json_scan import json_items

TAG = T.StructType([
    T.StructField("N", T.StringType()),
    T.StructField("S", T.StringType()),
    T.StructField("SS", T.ArrayType(T.StringType())),
])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One UTF-8 JSON object per line, with a declared schema; blank lines are skipped
    and a malformed line fails the read. Files split across tasks."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_array(spark: SparkSession, path: str, item_schema: T.StructType) -> DataFrame:
    """Items of JSON files that each hold one array, with their put order.

    Returns the item fields plus ``put_order``, a struct (file, position) that
    orders puts by file name and then by position within the file. Numbers are
    read into the declared types (decimals exactly); a malformed file fails.
    """
    found = json_items(spark, path)
    item = F.from_json("text", item_schema, {"mode": "FAILFAST"})
    return found.select(item.alias("item"), F.struct("file", "pos").alias("put_order")).select("item.*", "put_order")


def read_open_array(spark: SparkSession, path: str) -> DataFrame:
    """Items of JSON array files as variants, for items whose shape is not known: item, put_order.

    Objects keep all their attributes, whatever their types; a malformed item fails the read."""
    return json_items(spark, path).select(F.parse_json("text").alias("item"), F.struct("file", "pos").alias("put_order"))


def read_typed_items(spark: SparkSession, path: str, table: str,
                     schema: T.StructType) -> DataFrame:
    """Decode batch-put files ``{table: [{"PutRequest": {"Item": {...}}}]}`` into typed rows.

    Each attribute's tagged value is cast to its declared type; string sets become
    arrays of distinct values sorted ascending; absent attributes are NULL. The
    read fails when one attribute arrives with two different tags.
    """
    found = json_items(spark, path, level=2)
    name = F.regexp_extract("lead", r'"((?:[^"\\]|\\.)*)"\s*:\s*\[\s*$', 1)
    begun = found.where(name != "").groupBy("file").agg(  # where each table's puts begin: a few entries for each file
        F.array_sort(F.collect_list(F.struct("pos", name.alias("table")))).alias("tables"))
    own = F.element_at(F.filter("tables", lambda x: x["pos"] <= F.col("pos")), -1)["table"]
    request = T.StructType([T.StructField("PutRequest", T.StructType([T.StructField("Item", T.MapType(T.StringType(), TAG))]))])
    # sent to all tasks, as the items' text would be shuffled otherwise
    items = found.join(F.broadcast(begun), "file").where(own == table).select(
        F.from_json("text", request, {"mode": "FAILFAST"})["PutRequest"]["Item"].alias("item"))

    entries = items.select(F.explode("item").alias("attribute", "value"))
    tags = entries.select(
        "attribute",
        (F.col("value.N").isNotNull().cast("int") + F.col("value.S").isNotNull().cast("int")
         + F.col("value.SS").isNotNull().cast("int")).alias("n_tags"),
        F.when(F.col("value.N").isNotNull(), "N").when(F.col("value.S").isNotNull(), "S")
        .when(F.col("value.SS").isNotNull(), "SS").alias("tag"))
    bad = (tags.groupBy("attribute")
           .agg(F.count_distinct("tag").alias("kinds"), F.max("n_tags").alias("most"))
           .where((F.col("kinds") > 1) | (F.col("most") > 1))
           .collect())
    if bad:
        names = ", ".join(sorted(r["attribute"] for r in bad))
        raise ValueError(f"attributes arrive with more than one type tag: {names}")

    return items.select(*decode_tagged_item(F.col("item"), schema))


def decode_tagged_item(item: Column, schema: T.StructType) -> list[Column]:
    """Columns of ``schema`` decoded from a map of type-tagged attribute values
    (a batch-put item, or an old or new image of a change event).

    Numbers and strings are cast to the declared type; string sets become arrays of
    distinct values sorted ascending; absent attributes are NULL."""
    columns = []
    for field in schema.fields:
        value = item[field.name]
        if isinstance(field.dataType, T.ArrayType):
            column = F.array_sort(F.array_distinct(value["SS"]))
        else:
            column = F.coalesce(value["N"], value["S"]).cast(field.dataType)
        columns.append(column.alias(field.name))
    return columns
