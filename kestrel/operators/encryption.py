"""Envelope encryption of columns and of whole files.

Every write draws a fresh random 256-bit data key. Values are encrypted on the
executors with Spark's ``aes_encrypt`` in GCM mode (a 12-byte random nonce, the
ciphertext and a 16-byte tag, so the output is 28 bytes longer than the input).
The data key reaches the executors as data, through a one-row broadcast join on
its key id, so it never appears in a query plan; it is stored only wrapped by
the caller's ``wrap`` function (for example RSA with a public key), beside the
encrypted rows. Decryption unwraps the stored keys on the driver with the
caller's ``unwrap`` and joins them back the same way.

Strict decryption fails the job on a wrong key or on altered nonce, ciphertext
or tag; lenient decryption returns NULL for such values.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.paths import relative_path, uri_to_path

KEY_SCHEMA = "key_id string, wrapped_key binary, algorithm string"
ALGORITHM = "AES-256-GCM"


def _key_table(spark: SparkSession, keys: dict[str, bytes]) -> DataFrame:
    """Key ids with their data keys, as a small local table.

    The rows are handed to the JVM in memory: ``createDataFrame`` of Python rows would write them,
    and so the unwrapped keys, to a temporary file.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rows = jvm.java.util.ArrayList()
    for key_id, key in keys.items():
        values = gateway.new_array(jvm.java.lang.Object, 2)
        values[0], values[1] = key_id, bytearray(key)
        rows.add(jvm.org.apache.spark.sql.RowFactory.create(values))
    schema = jvm.org.apache.spark.sql.types.StructType.fromDDL("_key_id string, _data_key binary")
    return DataFrame(spark._jsparkSession.createDataFrame(rows, schema), spark)


def new_data_key(wrap: Callable[[bytes], bytes]) -> tuple[str, bytes, bytes]:
    """(key_id, data_key, wrapped_key) for one write."""
    data_key = os.urandom(32)
    return uuid.uuid4().hex, data_key, bytes(wrap(data_key))


def encrypt_columns(df: DataFrame, columns: list[str], wrap: Callable[[bytes], bytes],
                    suffix: str = "_enc") -> tuple[DataFrame, DataFrame]:
    """Encrypt ``columns`` (text as UTF-8, or binary) under a fresh data key.

    Returns (rows with ``<column><suffix>`` in place of each column plus key_id,
    a one-row key table of key_id, wrapped_key and algorithm). NULL stays NULL.
    """
    spark = df.sparkSession
    key_id, data_key, wrapped = new_data_key(wrap)
    keys = _key_table(spark, {key_id: data_key})
    tagged = df.withColumn("_key_id", F.lit(key_id)).join(keys, "_key_id")
    out = []
    for c in df.columns:
        if c in columns:
            plain = F.col(c) if dict(df.dtypes)[c] == "binary" else F.encode(F.col(c), "UTF-8")
            out.append(F.aes_encrypt(plain, F.col("_data_key"), F.lit("GCM")).alias(c + suffix))
        else:
            out.append(F.col(c))
    rows = tagged.select(*out, F.col("_key_id").alias("key_id"))
    key_table = spark.createDataFrame([(key_id, bytearray(wrapped), ALGORITHM)], KEY_SCHEMA)
    return rows, key_table


def decrypt_columns(df: DataFrame, key_table: DataFrame, columns: list[str],
                    unwrap: Callable[[bytes], bytes], strict: bool = True,
                    suffix: str = "_enc", as_text: bool = True) -> DataFrame:
    """Decrypt ``<column><suffix>`` columns back to ``column`` using the stored keys.

    The key table holds one row per write, so it is collected and unwrapped on the
    driver. In strict mode a row whose key is unknown, whose key is wrong, or whose
    value was altered fails the job; otherwise such values come back NULL.
    """
    spark = df.sparkSession
    keys = {r["key_id"]: bytes(unwrap(bytes(r["wrapped_key"]))) for r in key_table.collect()}
    joined = df.join(_key_table(spark, keys), df["key_id"] == F.col("_key_id"), "left")
    missing = F.col("_data_key").isNull() & F.col("key_id").isNotNull()
    out = []
    for c in df.columns:
        name = c[: -len(suffix)] if c.endswith(suffix) else None
        if name in columns:
            if strict:
                checked_key = F.when(missing, F.raise_error(F.lit("no data key for a row's key_id"))
                                     .cast("binary")).otherwise(F.col("_data_key"))
                plain = F.aes_decrypt(F.col(c), checked_key, F.lit("GCM"))
            else:
                plain = F.try_aes_decrypt(F.col(c), F.col("_data_key"), F.lit("GCM"))
            out.append((F.decode(plain, "UTF-8") if as_text else plain).alias(name))
        elif c != "key_id":
            out.append(F.col(c))
    return joined.select(*out)


def write_encrypted(rows: DataFrame, key_table: DataFrame, dest: str) -> tuple[str, str]:
    """Write encrypted rows to ``dest/rows`` and the wrapped key beside them in ``dest/keys``."""
    key_table.write.mode("errorifexists").parquet(f"{dest}/keys")
    rows.write.mode("errorifexists").parquet(f"{dest}/rows")
    return f"{dest}/rows", f"{dest}/keys"


def encrypt_files(spark: SparkSession, root: str, wrap: Callable[[bytes], bytes], dest: str,
                  glob: str | None = None) -> DataFrame:
    """Encrypt every file under ``root`` (read whole, as bytes) under one fresh data key.

    Writes one row per file (path relative to ``root``, content_enc, key_id) to
    ``dest/objects`` and the wrapped key to ``dest/keys``; returns the objects.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    source = reader.load(root)
    scanned = source.select(relative_path(F.col("path"), root).alias("path"), "content")
    # The scan skips zero-length files; the listing has them, so they are added back as
    # empty. Listed paths are URIs, escaped differently from scanned paths, so decode them.
    listed = spark.createDataFrame([(uri_to_path(p),) for p in source.inputFiles()], "path string").select(
        relative_path(F.col("path"), root).alias("path"))
    empty = listed.join(scanned.select("path"), "path", "left_anti").select(
        "path", F.lit(b"").cast("binary").alias("content"))
    files = scanned.unionByName(empty)
    rows, key_table = encrypt_columns(files, ["content"], wrap)
    key_table.write.mode("errorifexists").parquet(f"{dest}/keys")
    rows.select("path", "content_enc", "key_id").write.mode("errorifexists").parquet(f"{dest}/objects")
    return spark.read.parquet(f"{dest}/objects")
