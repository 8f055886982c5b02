"""Envelope encryption: round trips, lengths, fresh nonces, and rejection of altered
content and wrong keys."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators.encryption import decrypt_columns, encrypt_columns, encrypt_files

# A made-up key wrap for the tests only: XOR with a secret pad. Real callers wrap
# with an asymmetric public key.
_PAD = hashlib.sha256(b"test-only pad").digest()


def wrap(key: bytes) -> bytes:
    return bytes(a ^ b for a, b in zip(key, _PAD))


unwrap = wrap


def messages(spark):
    return spark.createDataFrame(
        [(1, "hello"), (2, "hello"), (3, ""), (4, None), (5, "ünïcødé 数据")], "put_seq bigint, message string")


def test_round_trip_and_lengths(spark):
    rows, keys = encrypt_columns(messages(spark), ["message"], wrap)
    enc = {r.put_seq: r for r in rows.collect()}
    assert enc[4].message_enc is None
    assert len(enc[3].message_enc) == 28
    assert len(enc[5].message_enc) == len("ünïcødé 数据".encode()) + 28
    assert enc[1].message_enc != enc[2].message_enc
    assert len({r.key_id for r in enc.values()}) == 1
    back = decrypt_columns(rows, keys, ["message"], unwrap).orderBy("put_seq").collect()
    assert [r.message for r in back] == ["hello", "hello", "", None, "ünïcødé 数据"]


def test_stored_key_is_wrapped_only(spark):
    rows, keys = encrypt_columns(messages(spark), ["message"], wrap)
    stored = keys.first()
    assert len(stored.wrapped_key) == 32 and stored.algorithm == "AES-256-GCM"
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert bytes(unwrap(bytes(stored.wrapped_key))).hex() not in plan


def _flip_byte(enc: bytes, at: int) -> bytearray:
    out = bytearray(enc)
    out[at] ^= 1
    return out


@pytest.mark.parametrize("position", [0, 14, -1])
def test_altered_nonce_ciphertext_or_tag_fails_strict(spark, position):
    rows, keys = encrypt_columns(messages(spark).where("put_seq = 1"), ["message"], wrap)
    row = rows.first()
    tampered = spark.createDataFrame(
        [(row.put_seq, _flip_byte(row.message_enc, position), row.key_id)],
        "put_seq bigint, message_enc binary, key_id string")
    with pytest.raises(Exception):
        decrypt_columns(tampered, keys, ["message"], unwrap, strict=True).collect()
    lenient = decrypt_columns(tampered, keys, ["message"], unwrap, strict=False).collect()
    assert lenient[0].message is None


def test_wrong_key_fails_strict(spark):
    rows, _ = encrypt_columns(messages(spark), ["message"], wrap)
    _, other_keys = encrypt_columns(messages(spark), ["message"], wrap)
    # the other write's key table under this write's key id: a wrong key
    key_id = rows.first().key_id
    wrong = other_keys.withColumn("key_id", F.lit(key_id))
    with pytest.raises(Exception):
        decrypt_columns(rows, wrong, ["message"], unwrap, strict=True).collect()
    with pytest.raises(Exception):
        decrypt_columns(rows, other_keys, ["message"], unwrap, strict=True).collect()


def test_files_round_trip(spark, tmp_dir):
    root = os.path.join(tmp_dir, "files")
    os.makedirs(os.path.join(root, "a"))
    contents = {"a/one.txt": "first line\nsecond\n".encode(), "two.txt": "".encode(),
                "a/three.txt": "zähler\n".encode()}
    for path, data in contents.items():
        with open(os.path.join(root, path), "wb") as f:
            f.write(data)
    objects = encrypt_files(spark, root, wrap, os.path.join(tmp_dir, "out"))
    got = {r.path: r for r in objects.collect()}
    assert set(got) == set(contents)
    assert all(len(got[p].content_enc) == len(contents[p]) + 28 for p in contents)
    keys = spark.read.parquet(os.path.join(tmp_dir, "out", "keys"))
    back = decrypt_columns(objects.withColumnRenamed("content_enc", "content_enc"), keys, ["content"],
                           unwrap, as_text=False).collect()
    assert {r.path: bytes(r.content) for r in back} == contents


def test_file_names_with_escapes_and_empty_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "odd names")
    os.makedirs(root)
    # made-up file names with characters that URIs escape
    names = {"a%23b+c.txt": b"x\n", "sp ace.txt": b"", "ü.txt": "ü\n".encode()}
    for name, data in names.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    objects = encrypt_files(spark, root, wrap, os.path.join(tmp_dir, "out"))
    got = {r.path: len(r.content_enc) for r in objects.collect()}
    assert got == {name: len(data) + 28 for name, data in names.items()}


def test_data_keys_never_reach_a_temporary_file(spark, monkeypatch):
    """Python rows travel to Spark through temporary files; no data key may be among them."""
    seen, drawn = [], []
    context, random_bytes = type(spark.sparkContext), os.urandom
    send = context._serialize_to_jvm
    monkeypatch.setattr(context, "_serialize_to_jvm", lambda self, data, serializer, *more: (
        seen.append(repr(data := list(data))), send(self, data, serializer, *more))[1])
    monkeypatch.setattr(os, "urandom", lambda n: (drawn.append(random_bytes(n)), drawn[-1])[1])
    rows, keys = encrypt_columns(messages(spark), ["message"], wrap)
    assert decrypt_columns(rows, keys, ["message"], unwrap).count() == 5
    secret = [k for k in drawn if len(k) == 32]
    assert secret and seen and not any(repr(bytearray(k)) in text or repr(k)[2:-1] in text for k in secret for text in seen)
