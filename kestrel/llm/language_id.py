"""Language of documents from several pieces of evidence, combined by Bayes' rule.

Evidence for a language: the text (a naive Bayes model of hashed byte trigrams), the language that
the page's markup declares, and the document's address. Declared languages and addresses are
learned from the corpus itself: one grouped aggregation counts what the texts alone suggest for each
declared language and for each host, and host counts are smoothed by those of their domain, of
their address suffix and of the whole corpus, in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import lean, text_blocks
from kestrel.llm.storage import small_batches, stored

BUCKETS = 1 << 16
#: Class of texts in none of the known languages; its trigrams are evenly distributed.
UNKNOWN = "und"
#: Neighbouring trigrams say much the same, so a text's log-likelihood counts by this factor.
TEXT_WEIGHT = 0.2
#: Pseudo-documents by which each level of an address leans on the level above.
SMOOTHING = 5.0
#: Rows that a label must have to be learned.
LEAST_ROWS = 1
#: Stored trigrams that are looked up at once; bounds the temporary arrays.
STEP_ENTRIES = 1 << 17
#: Values of evidence, one for each language and pair of declared language and host, that are sent to every executor.
BROADCAST_VALUES = 500_000


def _byte_classes() -> np.ndarray:
    """ASCII letters in lower case, bytes of other letters as they are, the rest as spaces."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    for i in range(26):
        table[65 + i] = table[97 + i] = 97 + i
    return table


BYTE_CLASSES = _byte_classes()


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte; ``BUCKETS`` where there is none."""
    low = BYTE_CLASSES[data]
    grams = np.full(len(data), BUCKETS, np.int64)
    if len(data) >= 3:
        joined = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        found = ((joined * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
        grams[:-2] = np.where(joined == 0x202020, BUCKETS, found)
    for back in (1, 2):
        last = offsets[1:] - back
        grams[last[last >= offsets[:-1]]] = BUCKETS
    return grams


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram under each language; the last language is the unknown class.

    Only trigrams that a language's sample holds are stored, sorted by bucket: those of bucket ``b`` are
    ``places[starts[b]:starts[b + 1]]`` (of the language) and ``gains`` (over ``absent``, which holds for all other
    trigrams). The size thus grows with what was learned, not with buckets times languages.
    """

    languages: tuple[str, ...]
    absent: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-likelihood of each text under each language."""
        width, grams = len(self.languages), _trigrams(data, offsets)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[grams < BUCKETS]
        grams = grams[grams < BUCKETS]
        out = np.bincount(texts, minlength=len(offsets) - 1)[:, None] * self.absent
        sizes = self.starts[grams + 1] - self.starts[grams]
        ends = np.cumsum(sizes)
        first = 0
        while first < len(grams):
            done = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, done + STEP_ENTRIES, "right")))
            own = sizes[first:last]
            at = np.arange(ends[last - 1] - done) + np.repeat(self.starts[grams[first:last]] - (ends[first:last] - own - done), own)
            low, high = texts[first], texts[last - 1] + 1
            cells = np.repeat((texts[first:last] - low) * width, own) + self.places[at]
            out[low:high] += np.bincount(cells, self.gains[at], (high - low) * width).reshape(-1, width)
            first = last
        return out


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       rows_per_language: int = 2000, least_rows: int = LEAST_ROWS) -> LanguageModel:
    """Trigram model from about ``rows_per_language`` labelled rows of each language.

    Rows are taken by a hash of their id. Every label on ``least_rows`` rows or more is learned, however
    small its share of the corpus, but for blank ones and "und", which name no language. Without any such label only the unknown class remains.
    """
    small_batches(docs.sparkSession)
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.lower(F.trim(label_col)).alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h")).where(
        ~F.col("label").isin("", UNKNOWN))
    counts = {r["label"]: r["n"] for r in
              labelled.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= least_rows).collect()}
    languages = sorted(counts)
    place, bucket, tally = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if languages:
        shares = docs.sparkSession.createDataFrame(
            [(k, i, min(1.0, rows_per_language / counts[k])) for i, k in enumerate(languages)], "label string, l long, share double")
        sample = labelled.join(F.broadcast(shares), "label").where(
            F.pmod("h", F.lit(1_000_000)) < F.col("share") * 1_000_000).select("l", "text")

        def count(batches):
            for rows, data, offsets in text_blocks(batches):
                grams = _trigrams(data, offsets)
                cells = np.repeat(rows.column(0).to_numpy(), np.diff(offsets)) * BUCKETS + grams
                cells, n = np.unique(cells[grams < BUCKETS], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

        found = sample.repartition(max(8, len(languages))).mapInArrow(lean(count), "cell long, n long").groupBy("cell").agg(
            F.sum("n").alias("n")).toArrow()
        place, bucket = np.divmod(found["cell"].to_numpy(), BUCKETS)
        tally = found["n"].to_numpy().astype(np.float64)
    order = np.argsort(bucket, kind="stable")
    place, bucket, tally = place[order], bucket[order], tally[order]
    every = np.bincount(place, tally, len(languages)) + 0.01 * BUCKETS
    return LanguageModel((*languages, UNKNOWN), np.append(np.log(0.01 / every), -np.log(BUCKETS)),
                         np.searchsorted(bucket, np.arange(BUCKETS + 1)), place.astype(np.int32),
                         np.log((tally + 0.01) / 0.01).astype(np.float32))


def _text_scores(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Weighted log-likelihood of each text under each language of the model; a null text counts as empty."""
    rows = pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"])
    found = [model.scores(data, offsets) for _, data, offsets in text_blocks([rows])]
    return np.concatenate(found) * TEXT_WEIGHT if found else np.zeros((0, len(model.languages)))


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities from rows of log-probabilities."""
    raised = np.exp(logs - logs.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def declared_language(markup: Column) -> Column:
    """Language code in a page's ``<html lang=...>``, or in a column that holds just the code."""
    from_tag = F.regexp_extract(markup, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    bare = F.regexp_extract(markup, r"^\s*([A-Za-z]{2,3})(?:[-_][\w-]*)?\s*$", 1)
    code = F.lower(F.coalesce(F.nullif(from_tag, F.lit("")), F.nullif(bare, F.lit("")), F.lit("")))
    return F.when(code == UNKNOWN, "").otherwise(code)


def host_of(address: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(address, r"^(?:[A-Za-z][\w+.-]*://)?([^/:?#]*)", 1), F.lit("")))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", declared_col: str | None = "lang",
                  address_col: str | None = "source", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: (code, confidence, known).

    ``known`` is false for texts without a letter and for texts that fit none of the model's
    languages (code "und"). A null or empty text is judged by its other evidence, but is never
    ``known``. A missing declared language or address is no evidence. Rows, repeated ones too,
    and columns stay as they are, but for a column named ``out``, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width = len(model.languages)

    @F.arrow_udf("array<double>")
    def vote(texts: pa.Array) -> pa.Array:
        shares = _shares(_text_scores(shared.value, texts))
        return pa.ListArray.from_arrays(np.arange(len(shares) + 1, dtype=np.int32) * width, shares.ravel())

    @F.arrow_udf("struct<code:string,confidence:double,known:boolean>")
    def judge(texts: pa.Array, evidence: pa.Array) -> pa.Array:
        scores = _text_scores(shared.value, texts)
        shares = _shares(scores + evidence.flatten().to_numpy().reshape(-1, width))
        best = shares.argmax(1)
        known = (scores != 0).any(1) & (best < width - 1)
        codes = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([codes, pa.array(shares.max(1)), pa.array(known)], ["code", "confidence", "known"])

    def summed(column: str) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(width)]).alias("v")

    declared = declared_language(F.col(declared_col)) if declared_col else F.lit("")
    host = host_of(F.col(address_col)) if address_col else F.lit("")
    keyed = docs.withColumns({"__declared": declared, "__host": host})
    votes = keyed.select("__declared", "__host", vote(F.col(text_col)).alias("p"))
    counted = stored(votes.groupBy("__declared", "__host").agg(summed("p"), F.count("*").alias("n")))  # one row for each pair that occurs

    total = [x or 0.0 for x in counted.agg(summed("v")).first()[0]]
    base = [(x + 1) / (sum(total) + width) for x in total]

    said = counted.groupBy("__declared").agg(summed("v")).select("__declared", F.when(
        F.col("__declared") == "", F.lit([0.0] * width)).otherwise(
        F.zip_with("v", F.lit(total), lambda x, every: F.log((x + 0.5) / (every + 1.0)))).alias("__said"))

    prior = counted.groupBy("__host").agg(summed("v"), F.sum("n").alias("n"))
    prior = prior.withColumns({"__suffix": F.when(F.instr("__host", ".") > 0, F.substring_index("__host", ".", -1)).otherwise(""),
                               "__domain": F.substring_index("__host", ".", -2), "p": F.lit(base)})
    for level in ("__suffix", "__domain", "__host"):
        own = prior.groupBy(level).agg(summed("v").alias("s"), F.sum("n").alias("size"))  # a row's votes add up to 1
        prior = prior.join(own, level).withColumn("p", F.zip_with(
            "s", "p", lambda x, above: (x + SMOOTHING * above) / (F.col("size") + SMOOTHING))).drop("s", "size")
    prior = prior.select("__host", F.transform("p", lambda x: F.log(x)).alias("__prior"))

    evidence = counted.select("__declared", "__host").join(said, "__declared").join(prior, "__host").select(
        "__declared", "__host", F.zip_with("__said", "__prior", lambda x, y: x + y).alias("__evidence"))
    if counted.count() * width <= BROADCAST_VALUES:  # otherwise a shuffle join, whose large keys Spark can split
        evidence = F.broadcast(evidence)
    judged = keyed.join(evidence, ["__declared", "__host"]).withColumn(out, judge(F.col(text_col), F.col("__evidence")))
    return judged.select(*[c for c in docs.columns if c != out], out)


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every row of ``documents``: doc_id, language, confidence, kept (a known language)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = with_language(docs.select("doc_id", "text", "lang", "source"), fit_language_model(docs))
    return found.select("doc_id", F.col("language.code").alias("language"), F.col("language.confidence").alias("confidence"),
                        F.col("language.known").alias("kept"))
