"""Chat records of different layouts as one marked-up text with a loss mask.

A record's layout is recognised by a fingerprint: the hash of the nested field paths that it fills.
Each known layout is a declarative mapping from its fields to turns.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEAD, HEAD_END, TAIL = "<turn ", ">\n", "\n</turn>\n"


@dataclass(frozen=True)
class Layout:
    """How one kind of record becomes turns.

    ``turns`` lists (role, columns): the filled columns, joined by a blank line, are the turn's text, and a
    turn without any is left out. ``items`` names an array of messages with the fields ``role`` and ``text``,
    which follow these turns. ``optional`` columns may be missing. ``roles`` renames roles.
    """

    name: str
    items: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        own = [f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"] if self.items else []
        return own + [c for _, columns in self.turns for c in columns]

    def fingerprints(self) -> list[str]:
        """One for each set of filled paths that the layout allows."""
        free = [p for p in self.paths() if p in self.optional]
        fixed = [p for p in self.paths() if p not in self.optional]
        return [fingerprint([*fixed, *some]) for n in range(len(free) + 1) for some in itertools.combinations(free, n)]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


SYSTEM = ("system", ("system",))
LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content", turns=(SYSTEM,), optional=("system",)),
    Layout("turns", items="turns", role="role", text="text", turns=(SYSTEM,), optional=("system",)),
    Layout("exchanges", items="conversations", role="from", text="value", turns=(SYSTEM,), optional=("system",),
           roles={"human": "user", "gpt": "assistant", "bot": "assistant"}),
    Layout("instruction", turns=(SYSTEM, ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
    Layout("prompt_response", turns=(SYSTEM, ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("prompt_completion", turns=(SYSTEM, ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
)


def field_paths(schema: T.StructType) -> list[str]:
    """Paths of all text fields: ``a``, ``a.b`` in a struct, ``a[].b`` in an array of structs."""
    out = []
    for f in schema:
        kind, path = f.dataType, f.name
        if isinstance(kind, T.ArrayType):
            kind, path = kind.elementType, f"{path}[]"
        if isinstance(kind, T.StructType):
            out += [f"{path}.{p}" for p in field_paths(kind)]
        elif isinstance(kind, T.StringType):
            out.append(path)
    return out


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (null: none fits) and ``turns``, an array of (role, text).

    Only paths that some layout names count for the fingerprint, so further columns do not matter.
    A null or empty list of messages is a record without turns, a null role or text within one is
    empty. Columns named ``layout`` or ``turns`` are replaced.
    """
    there = set(field_paths(records.schema))
    usable = [x for x in layouts if {p for p in x.paths() if p not in x.optional} <= there]
    known = sorted({p for x in usable for p in x.paths()} & there)
    filled = F.concat_ws("\n", *[F.when(F.col(f"`{p.split('[]')[0]}`").isNotNull(), p) for p in known])
    marked = records.withColumn("__print", F.sha2(filled, 256))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in usable:
        fits = F.col("__print").isin(layout.fingerprints())
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, _turns(layout, there)).otherwise(turns)
    empty = F.array().cast("array<struct<role:string,text:string>>")
    return marked.withColumns({"layout": name, "turns": F.coalesce(turns, empty)}).drop("__print")


def _turns(layout: Layout, there: set[str]) -> Column:
    def named(role: Column) -> Column:
        pairs = [F.lit(x) for pair in layout.roles.items() for x in pair]
        return F.coalesce(F.create_map(*pairs)[role], role) if pairs else role

    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    turns = []
    for role, columns in layout.turns:
        own = [F.col(f"`{c}`") for c in columns if c in there]
        if own:
            text = F.concat_ws("\n\n", *own)
            turns.append(F.when(F.coalesce(*own).isNotNull(), turn(F.lit(role), text)))
    first = F.filter(F.array(*turns), lambda x: x.isNotNull())
    if not layout.items:
        return first
    items = F.transform(layout.items, lambda x: turn(named(x[layout.role]), x[layout.text]))
    return F.concat(first, items) if turns else items


def escaped(text: Column) -> Column:
    """Put a backslash before whatever could be read as a turn mark; one backslash less restores it."""
    return F.regexp_replace(text, "<(/?turn)", r"\\<$1")


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_runs`` to records with ``turns``.

    A turn is ``<turn ROLE>``, a line break, its escaped text, a line break and ``</turn>``; roles are
    URL-encoded. ``loss_runs`` cuts the formatted text into runs of (chars, loss): the model learns from
    runs with ``loss``, which are exactly the assistant texts. No turns give an empty text and mask.
    """
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(HEAD), F.url_encode(t["role"]), F.lit(HEAD_END)).alias("head"), escaped(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("loss")))
    run = lambda chars, loss: F.struct(chars.cast("int").alias("chars"), loss.alias("loss"))
    return records.withColumn("__marked", marked).withColumns({
        "formatted": F.array_join(F.transform("__marked", lambda m: F.concat(m["head"], m["text"], F.lit(TAIL))), ""),
        "loss_runs": F.flatten(F.transform("__marked", lambda m: F.array(
            run(F.length(m["head"]), F.lit(False)), run(F.length(m["text"]), m["loss"]), run(F.lit(len(TAIL)), F.lit(False))))),
    }).drop("__marked")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted chat."""
    from urllib.parse import unquote_plus

    out = []
    for part in formatted.split(TAIL)[:-1]:
        role, _, text = part[len(HEAD):].partition(HEAD_END)
        out.append((unquote_plus(role), unescaped(text)))
    return out


def unescaped(text: str) -> str:
    return text.replace("\\<turn", "<turn").replace("\\</turn", "</turn")


def read_loss(formatted: str, runs: list[dict]) -> list[str]:
    """The texts under the loss mask."""
    at, out = 0, []
    for run in runs:
        if run["loss"]:
            out.append(unescaped(formatted[at:at + run["chars"]]))
        at += run["chars"]
    return out


def gather_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One record per conversation from rows (id, turn, role, text), its messages in order of turn.

    Repeated rows stay; rows of the same turn follow each other by role and text, null turns first.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list(message)).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the formatted text.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """
    chats = format_chats(canonical_turns(gather_turns(rows))).select("conv_id", "formatted", "loss_runs")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns, loss = read_turns(text), "".join(read_loss(text, runs))
                out.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            n, sha, chars, loss_sha, length = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(chars, pa.int64()),
                 pa.array(loss_sha, pa.string()), pa.array(length, pa.int64())],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
