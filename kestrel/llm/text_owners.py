"""Owners of equal texts, found by radix tries over whole texts.

Each task first puts its own rows into a trie, so that a text leaves the task once, however many rows hold it.
The texts are then dealt by their length and content hash, and each task merges its share in another trie, whose ends
hold the owner and the number of rows. Rows find their owner through the place where their own task met the text,
so a text that a third of all rows share is no large join key either. A trie that outgrows its bound hands its heaviest
subtree on to a task of its own.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import lean
from kestrel.llm.storage import small_batches, stored

#: Bytes of text that a trie holds before it is emptied (rows of one task) or hands on a subtree.
TRIE_BYTES = 48 << 20
#: Memory of a trie's node beyond its text.
NODE_BYTES = 400
#: Texts passed on at once.
BATCH_BYTES = 4 << 20
#: Rows of a task are numbered from its partition's number times this.
TASK_ROWS = 1 << 36

OWNERS = "row long, owner long, owner_row long, size long, sha256 binary, text binary, length long, hash long"


class End:
    """A text's owner: the largest (or smallest) id and the row that has it, with the rows and places that hold the text."""

    __slots__ = ("owner", "row", "size", "places")

    def __init__(self) -> None:
        self.owner, self.row, self.size, self.places = None, -1, 0, array("q")

    def add(self, owner: int | None, row: int, size: int, largest: bool) -> None:
        """Count ``size`` rows whose owner is ``owner``; a null id owns nothing that another id could, ties go to the first row."""
        if self.row < 0 or self._rank(owner, row, largest) > self._rank(self.owner, self.row, largest):
            self.owner, self.row = owner, row
        self.size += size

    @staticmethod
    def _rank(owner: int | None, row: int, largest: bool) -> tuple:
        return owner is not None, (owner if largest else -owner) if owner is not None else 0, -row


class Node:
    """A node of the trie: the bytes that lead to it, its children by first byte, and the end of a text."""

    __slots__ = ("edge", "children", "end", "gone")

    def __init__(self, edge: bytes) -> None:
        self.edge, self.children, self.end = edge, {}, None
        self.gone = None  # hash of the path, once the subtree below was handed on


def shared_length(text: bytes, at: int, edge: bytes) -> int:
    """How many bytes of ``edge`` the text has from ``at`` on."""
    if text.startswith(edge, at):
        return len(edge)
    size = min(len(edge), len(text) - at)
    other = np.frombuffer(text, np.uint8, size, at) != np.frombuffer(edge, np.uint8, size)
    return int(other.argmax()) if other.any() else size


class Trie:
    """A Patricia trie of whole byte strings; no node but the root has a single way on and no end."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def find(self, text: bytes) -> End | int:
        """The end of ``text``, new if the text is; or the hash of the handed-on subtree that it belongs to."""
        node, at = self.root, 0
        while True:
            if node.gone is not None:
                return node.gone
            if at == len(text):
                if node.end is None:
                    node.end = End()
                return node.end
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(child.edge) + NODE_BYTES
                child.end = End()
                return child.end
            same = shared_length(text, at, child.edge)
            if same < len(child.edge):
                upper = Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                node.children[text[at]] = upper
                self.held += NODE_BYTES
                child = upper
            node, at = child, at + same

    def texts(self, top: Node | None = None, path: bytes = b"") -> Iterator[tuple[bytes, End]]:
        """All texts below ``top`` (the root) with their ends; ``path`` leads to it."""
        open_ = [(top or self.root, path)]
        while open_:
            node, path = open_.pop()
            if node.end is not None:
                yield path, node.end
            open_.extend((child, path + child.edge) for child in node.children.values())

    def hand_on(self) -> tuple[int, list[tuple[bytes, End]]] | None:
        """Cut off the heaviest subtree below the first fork: its hash, and its texts. None if the trie has no fork."""
        node, path = self.root, b""
        while True:
            below = [child for child in node.children.values() if child.gone is None]
            if len(below) + (node.end is not None) > 1:
                break
            if not below:
                return None
            node = below[0]
            path += node.edge
        weights = []
        for child in below:
            open_, weight = [child], 0
            while open_:
                one = open_.pop()
                weight += len(one.edge) + NODE_BYTES
                open_.extend(one.children.values())
            weights.append(weight)
        top = below[int(np.argmax(weights))]
        path += top.edge
        found = list(self.texts(top, path))
        self.held -= max(weights)
        top.gone = int.from_bytes(hashlib.sha256(path).digest()[:8], "little", signed=True)
        top.children, top.end = {}, None
        return top.gone, found


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from tuples; ``text_at`` is the place of the column with texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[text_at] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _own_texts(largest: bool, trie_bytes: int):
    """Rows (id, text): each as (place of its text, its own number, id), and every text of the task with its owner."""
    schema = pa.schema([("place", pa.int64()), ("self", pa.int64()), ("id", pa.int64()), ("owner", pa.int64()),
                        ("owner_row", pa.int64()), ("size", pa.int64()), ("text", pa.binary())])

    def ends(trie: Trie) -> Iterator[tuple]:
        for text, end in trie.texts():
            yield end.places[0], None, None, end.owner, end.row, end.size, text

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, row = Trie(), TaskContext.get().partitionId() * TASK_ROWS
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                end = trie.find((text.as_py() or "").encode().lower())  # bytes: only A-Z change
                if not end.size:
                    end.places.append(row)
                end.add(id_, row, 1, largest)
                yield end.places[0], row, id_, None, None, None, None
                row += 1
                if trie.held >= trie_bytes:
                    yield from ends(trie)
                    trie = Trie()
        yield from ends(trie)

    return lean(lambda batches: _batches(rows(batches), schema, 6))


def _merge_texts(largest: bool, trie_bytes: int):
    """Rows (row, owner, owner_row, size, length, hash, text): the final owner for each place, or the text again where its subtree is handed on.

    For those, ``length`` and ``hash`` name the subtree."""
    schema = pa.schema([("row", pa.int64()), ("owner", pa.int64()), ("owner_row", pa.int64()), ("size", pa.int64()),
                        ("sha256", pa.binary()), ("text", pa.binary()), ("length", pa.int64()), ("hash", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, task = Trie(), TaskContext.get().partitionId()
        for batch in batches:
            for place, owner, owner_row, size, _, _, text in zip(*(batch.column(i).to_pylist() for i in range(7))):
                end = trie.find(text)
                if isinstance(end, int):
                    yield place, owner, owner_row, size, None, text, task, end
                    continue
                end.add(owner, owner_row, size, largest)
                end.places.append(place)
                while trie.held >= trie_bytes and (cut := trie.hand_on()):
                    for other, old in cut[1]:  # the first place takes the rows so far; the others join it without any
                        for i, one in enumerate(old.places):
                            yield one, old.owner, old.row, 0 if i else old.size, None, other, task, cut[0]
        for text, end in trie.texts():
            digest = hashlib.sha256(text).digest()
            for place in end.places:
                yield place, end.owner, end.row, end.size, digest, None, None, None

    return lean(lambda batches: _batches(rows(batches), schema, 5))


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For every row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical but for the case of A-Z; a null text counts as empty. Of equal texts
    the row with the ``smallest`` or ``largest`` id is kept. A row without an id is kept only where no row of the
    group has one; of rows that repeat the owner's id, exactly one is kept. ``text_sha256`` is taken from the
    text with A-Z in lower case. Other columns are not read; an empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    small_batches(docs.sparkSession)
    largest = keep == "largest"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    met = stored(rows.mapInArrow(
        _own_texts(largest, trie_bytes),
        "place long, self long, id long, owner long, owner_row long, size long, text binary"))
    texts = met.where("text is not null").select(
        F.col("place").alias("row"), "owner", "owner_row", "size", F.length("text").cast("long").alias("length"),
        F.xxhash64("text").alias("hash"), "text")
    total = texts.agg(F.coalesce(F.sum(F.col("length") + NODE_BYTES), F.lit(0))).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // trie_bytes)
    owners = None
    while True:
        merged = texts.repartition(parts, "length", "hash").mapInArrow(_merge_texts(largest, trie_bytes), OWNERS)
        merged = stored(merged)
        done = merged.where("text is null").select("row", "owner", "owner_row", "size", "sha256")
        owners = done if owners is None else owners.unionByName(done)
        texts = merged.where("text is not null").select("row", "owner", "owner_row", "size", "length", "hash", "text")
        if texts.isEmpty():
            break
    found = met.where("text is null").select("place", "self", "id").join(owners, F.col("place") == F.col("row"))
    return found.select(F.col("id").alias(id_col), F.col("owner").alias("keep_id"), F.col("size").alias("group_size"),
                        (F.col("self") == F.col("owner_row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def document_owners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Owner of every text in ``documents``; the row with the largest id stays."""
    return text_owners(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
