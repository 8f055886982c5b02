"""Documents that hold a benchmark item, word for word or with a few edits.

An item may be changed by up to a tenth of its characters. Cut into one piece more than that many
edits, at least one piece must be left untouched, so documents are searched for all pieces at once.
A hit is then checked on ever longer stretches of the item: a stretch of p pieces may hold p - 1 edits,
counted by Myers' bit-parallel edit distance. Chance hits end at the first, short stretch.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edits allowed per character of an item.
EDIT_SHARE = 0.1
#: Shorter items say too little to be recognised with edits; they are found word for word.
LEAST_CHARS = 24
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000


def normalised(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def best_match(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """(fewest edits, end) of a pattern of ``size`` characters over all substrings of ``text``.

    ``masks`` has for each character the bits of its places in the pattern. Myers' algorithm: a column of
    the distance table is kept as bits of its rising and falling steps.
    """
    full, last = (1 << size) - 1, 1 << size - 1
    up, down, edits, best, end = full, 0, size, size, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        same = ((equal & up) + up ^ up) | equal | down
        rise, fall = down | ~(same | up) & full, same & up
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
            if edits < best:
                best, end = edits, at
        rise <<= 1
        up, down = (fall << 1 | ~(same | rise)) & full, same & rise & full
    return best, end


def stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether a short item's place in a text begins and ends with a word; a single word has to be the whole text."""
    if " " not in text[begin:end]:
        return begin == 0 and end == len(text)
    return not (text[begin - 1:begin].isalnum() or text[end:end + 1].isalnum())


def masks_of(pattern: str) -> dict[str, int]:
    out: dict[str, int] = {}
    for i, char in enumerate(pattern):
        out[char] = out.get(char, 0) | 1 << i
    return out


class Searcher:
    """All items' pieces in one automaton; each piece knows the stretches of its item that hold it."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items = items
        pieces: dict[str, list] = {}
        for number, (_, item) in enumerate(items):
            count = int(len(item) * edit_share) + 1 if len(item) >= LEAST_CHARS else 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            self._split(number, item, cuts, 0, count, (), pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def _split(self, number, item, cuts, first, last, above, pieces) -> None:
        """Halve a stretch of pieces down to single ones, handing down the stretches passed."""
        a, b = cuts[first], cuts[last]
        if last - first == 1:
            pieces.setdefault(item[a:b], []).append((number, a, b - a, above))
            return
        above = ((a, b - a, last - first - 1, masks_of(item[a:b])), *above)
        middle = (first + last) // 2
        self._split(number, item, cuts, first, middle, above, pieces)
        self._split(number, item, cuts, middle, last, above, pieces)

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item found in the normalised text: (fewest edits, where that match ends)."""
        found: dict[int, tuple[int, int]] = {}
        if not len(self.automaton):
            return found
        for last, places in self.automaton.iter(text):
            for number, offset, size, above in places:
                if found.get(number, (1, 0))[0] == 0:
                    continue
                begin, edits, end = last + 1 - size - offset, 0, last + 1  # where the item would begin without edits
                if len(self.items[number][1]) < LEAST_CHARS and not stands_alone(text, begin, end):
                    continue
                for first, length, allowed, masks in above:
                    low = max(0, begin + first - allowed)
                    edits, end = best_match(masks, length, text[low:begin + first + length + allowed])
                    end += low
                    if edits > allowed:
                        break
                else:
                    if number not in found or edits < found[number][0]:
                        found[number] = edits, end
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text",
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it: id, item_id, edits, item_chars, end.

    Both sides are compared in lower case with single spaces; ``end`` is where the best match ends in that
    form. Whole texts are searched. Items shorter than ``LEAST_CHARS`` are found only word for word, and single words only
    where they are the whole text. Null or blank texts and items match nothing; equal items and repeated rows are each reported. The items go to the tasks in blocks of bounded size, with
    one pass over the documents for each block.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item_id {kinds[1]}, edits int, item_chars int, end long"
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        F.length("text") > 0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        own = [(r["item_id"], t) for r in own if (t := normalised(r["text"]))]
        part = texts.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(own), to_arrow_type(benchmark.schema[item_id_col].dataType)), schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def _search(shared, item_type: pa.DataType):
    def work(batches):
        searcher = Searcher(shared.value)
        for batch in batches:
            rows = [(id_, searcher.items[number][0], edits, len(searcher.items[number][1]), end)
                    for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for number, (edits, end) in searcher.find(normalised(text)).items()]
            if rows:
                ids, items, edits, chars, ends = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.column(0).type), pa.array(items, item_type), pa.array(edits, pa.int32()),
                     pa.array(chars, pa.int32()), pa.array(ends, pa.int64())], ["id", "item_id", "edits", "item_chars", "end"])

    return work


def find_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``: one row per document and item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(docs, items)
