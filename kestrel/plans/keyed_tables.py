"""Keyed movie, product, forum and reply tables: loads from puts, key and range
queries, nested projections, secondary indexes, JSON export and incremental upserts.

Queries on the movie table filter on its key columns; Catalyst pushes such a
filter below the latest-put aggregation (it only touches grouping columns) and
into the Parquet scan, so a key or range query reads only matching row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.keyed import (
    assert_unique_keys,
    bulk_put_items,
    global_index,
    latest_puts,
    local_index,
    split_null_keys,
)
from kestrel.operators.projection import project_open_paths, project_paths
from kestrel.sinks.versioned import PutTable
from kestrel.sources.csv_files import read_header_csv
from kestrel.sources.json_items import read_json_array, read_open_array
from kestrel.sources.tables import read_table

MOVIE_KEYS = ["year", "title"]
PRODUCT_KEYS = ["id"]
FORUM_KEYS = ["name"]
REPLY_KEYS = ["id", "reply_date_time"]

MOVIE_INFO = T.StructType([
    T.StructField("directors", T.ArrayType(T.StringType())),
    T.StructField("release_date", T.StringType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("image_url", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("running_time_secs", T.LongType()),
    T.StructField("actors", T.ArrayType(T.StringType())),
])

MOVIE_ITEM = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("info", MOVIE_INFO),
])

PRODUCT_COLUMNS = ["id", "product_category", "title", "price", "isbn", "dimensions", "page_count",
                   "in_publication", "authors", "description", "bicycle_type", "brand", "gender",
                   "color"]
STRING_SETS = ["authors", "color"]


def movie_table(movie_records: DataFrame) -> DataFrame:
    """The keyed movie table: latest put per (year, title); NULL keys ignored."""
    return latest_puts(movie_records, MOVIE_KEYS, "put_seq").select("year", "title", "info")


def movies_by_year(movies: DataFrame, year: int = 1985) -> DataFrame:
    """All movies of one year, in title order (code-point order)."""
    return movies.where(F.col("year") == year).select("year", "title").orderBy("title")


def first_element(array_column: str):
    """First element of an array; NULL for a NULL or empty array."""
    return F.get(F.col(array_column), 0)


def movies_by_year_title_range(movies: DataFrame, year: int = 1992, low: str = "A",
                               high: str = "L") -> DataFrame:
    """Movies of one year with ``low <= title <= high``, with genres and lead actor."""
    return (movies.where((F.col("year") == year) & F.col("title").between(low, high))
            .select("year", "title", F.col("info.genres").alias("genres"),
                    first_element("info.actors").alias("first_actor"))
            .orderBy("title"))


def movie_info_projection(movies: DataFrame) -> DataFrame:
    """Nested attributes and the first actor of every item; missing paths give NULL."""
    return project_paths(movies, {"year": "year", "title": "title", "genres": "info.genres",
                                  "first_actor": "info.actors[0]", "rating": "info.rating"})


def open_movie_info_projection(spark: SparkSession, path: str) -> DataFrame:
    """The same attributes straight from landed JSON arrays, without a declared item shape.

    Only the projected attributes take part in choosing each movie's latest put."""
    puts = project_open_paths(read_open_array(spark, path), "item", {
        "year": ("year", "bigint"), "title": ("title", "string"), "genres": ("info.genres", "array<string>"),
        "first_actor": ("info.actors[0]", "string"), "rating": ("info.rating", "decimal(3,1)")})
    return latest_puts(puts, MOVIE_KEYS, "put_order").drop("put_order")


def movies_decade_scan(movies: DataFrame, low: int = 1950, high: int = 1959) -> DataFrame:
    """Every item with ``low <= year <= high``, with its rating; a full scan, no paging."""
    return movies.where(F.col("year").between(low, high)).select(
        "year", "title", F.col("info.rating").alias("rating"))


def _numbers_as_text(column, dtype):
    """``column`` with every number inside it (at any depth) cast to text."""
    if isinstance(dtype, T.StructType):
        fields = [_numbers_as_text(column.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(column.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(column, lambda x: _numbers_as_text(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(column, lambda _, v: _numbers_as_text(v, dtype.valueType))
    if isinstance(dtype, T.NumericType):
        return column.cast("string")
    return column


def items_as_json(items: DataFrame, numbers: str = "native") -> DataFrame:
    """One JSON object per item; NULL attributes at any depth are omitted and empty
    lists kept. With ``numbers='native'`` numbers are JSON numbers with their exact
    value (decimals keep their digits); with ``'string'`` every number is a string."""
    if numbers == "string":
        columns = [_numbers_as_text(F.col(f.name), f.dataType).alias(f.name) for f in items.schema.fields]
    elif numbers == "native":
        columns = [F.col(c) for c in items.columns]
    else:
        raise ValueError(f"numbers must be 'native' or 'string', not {numbers!r}")
    return items.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}).alias("json"))


def movies_as_json(movies: DataFrame, numbers: str = "native") -> DataFrame:
    """The movie items (year, title, info) as JSON objects; see ``items_as_json``."""
    return items_as_json(movies.select("year", "title", "info"), numbers)


def export_movies_json(movies: DataFrame, dest: str, numbers: str = "native") -> DataFrame:
    """Write the items as JSON text lines under ``dest`` and return the lines written."""
    movies_as_json(movies, numbers).write.mode("errorifexists").text(dest)
    return movies.sparkSession.read.text(dest).select(F.col("value").alias("json"))


def load_movies_from_json_arrays(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Load JSON-array files of movie puts into the keyed movie table at ``dest/movies``.

    Put order is file name, then position in the file; puts with a NULL year or
    title go to ``dest/rejected``.
    """
    puts = read_json_array(spark, path, MOVIE_ITEM)
    valid, rejected = split_null_keys(puts, MOVIE_KEYS)
    rejected.drop("put_order").write.mode("overwrite").parquet(f"{dest}/rejected")
    table = latest_puts(valid, MOVIE_KEYS, "put_order").select("year", "title", "info")
    table.write.mode("overwrite").parquet(f"{dest}/movies")
    return spark.read.parquet(f"{dest}/movies")


def product_catalog(products: DataFrame) -> DataFrame:
    """The product catalog: latest put per id, string sets distinct and sorted
    (normalized on the winning puts only)."""
    catalog = bulk_put_items({"ProductCatalog": ([products], PRODUCT_KEYS, "put_seq")})
    return catalog["ProductCatalog"].select(*PRODUCT_COLUMNS)


def forum_table(forums: DataFrame) -> DataFrame:
    """Forums keyed by name (the put order is unknown, so the table must be keyed already)."""
    return forums.where(F.col("name").isNotNull())


def reply_table(replies: DataFrame) -> DataFrame:
    """Replies keyed by (id, reply_date_time), latest put wins."""
    return latest_puts(replies, REPLY_KEYS, "put_seq").select(
        "id", "reply_date_time", "message", "posted_by")


def load_reply_archive(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Load CSV files of reply puts, whose quoted messages may run over several lines, into the
    keyed reply table at ``dest``.

    Later files (by path) win, and within a file later records. An empty field is an empty string.
    """
    columns = {"Id": "id", "ReplyDateTime": "reply_date_time", "Message": "message", "PostedBy": "posted_by"}
    records = read_header_csv(spark, path, list(columns), fields_span_lines=True)
    puts = records.select(*[F.col(name).alias(column) for name, column in columns.items()],
                          F.struct("file", "line_no").alias("put_order"))
    latest_puts(puts, REPLY_KEYS, "put_order").select(*columns.values()).write.parquet(dest)
    return spark.read.parquet(dest)


def load_product_tables(products: DataFrame, forums: DataFrame, replies: DataFrame,
                        dest: str) -> DataFrame:
    """Write ProductCatalog, Forum and Reply under ``dest``, check each key is unique, and
    return the catalog. Puts with a NULL key are rejected to ``dest/rejected/<table>``."""
    spark = products.sparkSession
    tables = {
        "ProductCatalog": (products, PRODUCT_KEYS, product_catalog),
        "Forum": (forums, FORUM_KEYS, forum_table),
        "Reply": (replies, REPLY_KEYS, reply_table),
    }
    for name, (puts, keys, build) in tables.items():
        _, rejected = split_null_keys(puts, keys)
        rejected.write.mode("overwrite").parquet(f"{dest}/rejected/{name}")
        build(puts).write.mode("overwrite").parquet(f"{dest}/{name}")
        assert_unique_keys(spark.read.parquet(f"{dest}/{name}"), keys, name)
    return spark.read.parquet(f"{dest}/ProductCatalog")


def product_key_lookup(catalog: DataFrame, product_id: int = 103) -> DataFrame:
    """At most one product by its full key."""
    return catalog.where(F.col("id") == product_id).select(
        "id", "price", "product_category", "title", "authors")


def bicycles_over_price(catalog: DataFrame, category: str = "Bicycle", above: str = "10") -> DataFrame:
    """Items of exactly ``category`` whose text price sorts above ``above`` (string order)."""
    return catalog.where((F.col("product_category") == category) & (F.col("price") > above)).select(
        "price", "title", "brand")


def category_price_index(catalog: DataFrame) -> DataFrame:
    """Global index keyed by (product_category, price) with all attributes."""
    return global_index(catalog, "product_category", "price")


def reply_posted_by_index(replies: DataFrame) -> DataFrame:
    """Keys-only local index of the reply table sorted by poster within each id."""
    return local_index(replies, "id", "posted_by", "reply_date_time")


def write_index(index: DataFrame, dest: str) -> DataFrame:
    """Write an index in its clustered order and return it read back in key order."""
    index.write.mode("overwrite").parquet(dest)
    keys = index.columns[:2]
    return index.sparkSession.read.parquet(dest).orderBy(*keys)


def stored_replies(spark: SparkSession, root: str) -> PutTable:
    """The keyed reply table kept at ``root``."""
    return PutTable(spark, root, REPLY_KEYS, "put_seq")


def apply_reply_batch(table: PutTable, batch: DataFrame, version: int) -> DataFrame:
    """Apply a batch of reply puts as ``version`` of the reply table and return the table.

    Only the batch is written. A put older than the stored item loses by its ``put_seq``;
    running the same batch with the same version again changes nothing. NULL-key puts
    are rejected.
    """
    columns = ["id", "reply_date_time", "message", "posted_by"]
    table.commit(latest_puts(batch.select(*columns, "put_seq"), REPLY_KEYS, "put_seq"), version)
    return table.read(below=version + 1).select(*columns)


def movies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_table(read_table(spark, folder, "movie_records"))


def catalog_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_catalog(read_table(spark, folder, "products"))


def movies_by_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movies_by_year(movies_from_tables(spark, folder))


def movies_by_year_title_range_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movies_by_year_title_range(movies_from_tables(spark, folder))


def movie_info_projection_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_info_projection(movies_from_tables(spark, folder))


def movies_decade_scan_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movies_decade_scan(movies_from_tables(spark, folder))


def product_key_lookup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_key_lookup(catalog_from_tables(spark, folder))


def bicycles_over_price_scan_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return bicycles_over_price(catalog_from_tables(spark, folder))


_LATEST_MOVIES_SQL = """
SELECT year, title, info FROM (
  SELECT *, row_number() OVER (PARTITION BY year, title ORDER BY put_seq DESC) AS rn
  FROM movie_records WHERE year IS NOT NULL AND title IS NOT NULL) WHERE rn = 1
"""

_LATEST_PRODUCTS_SQL = """
SELECT id, product_category, title, price, isbn, dimensions, page_count, in_publication,
       CASE WHEN authors IS NULL THEN NULL ELSE list_sort(list_distinct(authors)) END AS authors,
       description, bicycle_type, brand, gender,
       CASE WHEN color IS NULL THEN NULL ELSE list_sort(list_distinct(color)) END AS color
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY put_seq DESC) AS rn
      FROM products WHERE id IS NOT NULL) WHERE rn = 1
"""

_LATEST_REPLIES_SQL = """
SELECT id, reply_date_time, message, posted_by FROM (
  SELECT *, row_number() OVER (PARTITION BY id, reply_date_time ORDER BY put_seq DESC) AS rn
  FROM forum_replies WHERE id IS NOT NULL AND reply_date_time IS NOT NULL) WHERE rn = 1
"""

MOVIES_BY_YEAR_SQL = f"""
SELECT year, title FROM ({_LATEST_MOVIES_SQL}) WHERE year = 1985 ORDER BY title
"""

MOVIES_BY_YEAR_TITLE_RANGE_SQL = f"""
SELECT year, title, info.genres AS genres, info.actors[1] AS first_actor
FROM ({_LATEST_MOVIES_SQL}) WHERE year = 1992 AND title BETWEEN 'A' AND 'L' ORDER BY title
"""

MOVIE_INFO_PROJECTION_SQL = f"""
SELECT year, title, info.genres AS genres, info.actors[1] AS first_actor, info.rating AS rating
FROM ({_LATEST_MOVIES_SQL})
"""

MOVIES_DECADE_SCAN_SQL = f"""
SELECT year, title, info.rating AS rating FROM ({_LATEST_MOVIES_SQL})
WHERE year BETWEEN 1950 AND 1959
"""

MOVIES_KEYED_LOAD_SQL = _LATEST_MOVIES_SQL

PRODUCT_CATALOG_LOAD_SQL = _LATEST_PRODUCTS_SQL

PRODUCT_KEY_LOOKUP_SQL = f"""
SELECT id, price, product_category, title, authors FROM ({_LATEST_PRODUCTS_SQL}) WHERE id = 103
"""

BICYCLES_OVER_PRICE_SCAN_SQL = f"""
SELECT price, title, brand FROM ({_LATEST_PRODUCTS_SQL})
WHERE product_category = 'Bicycle' AND price > '10'
"""

PRODUCT_CATEGORY_PRICE_INDEX_SQL = f"""
SELECT product_category, price, id, title, isbn, dimensions, page_count, in_publication, authors,
       description, bicycle_type, brand, gender, color
FROM ({_LATEST_PRODUCTS_SQL})
WHERE product_category IS NOT NULL AND price IS NOT NULL
ORDER BY product_category, price
"""

REPLY_POSTED_BY_INDEX_SQL = f"""
SELECT id, posted_by, reply_date_time FROM ({_LATEST_REPLIES_SQL})
WHERE posted_by IS NOT NULL ORDER BY id, posted_by
"""

REPLY_UPSERT_INCREMENT_SQL = _LATEST_REPLIES_SQL
