"""Operators on documents, against brute force over small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, hilbert_shards, language_id, repeated_text, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["sun", "moon", "river", "stone", "glass", "wind", "Éclair", "naïve", "tree", "lamp", "road", "sea"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def rows():
    """Made-up documents: plain ones, near and exact copies, a shared passage, and odd rows."""
    passage = prose(1000, 60)
    texts = [prose(i, 80) for i in range(12)]
    texts += [texts[0], texts[0], texts[1] + " one more word", texts[2].replace("moon", "noon", 1), texts[3] + "\n" + passage,
              passage + " " + texts[4], "ha " * 300, None, "", "   \t\n", "three short words", "Three  short\nwords", "x" * 3000, "\0a\0b" * 90]
    out = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return out + [out[5], (100, texts[6], None, None, None), (None, texts[7], "en", "src1", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("family_shingles", [2_000_000, 100])
def test_shingle_components_equal_brute_force(docs, family_shingles):
    own = [(i, shingles(t)) for i, t, *_ in rows() if i is not None]
    label = {i: i for i, _ in own}
    for _ in own:
        for i, a in own:
            for j, b in own:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = shingle_join.shingle_components(docs.withColumn("component", F.lit("clash")), family_shingles=family_shingles).collect()
    assert Counter((r[0], r[1], r[2]) for r in found) == Counter(
        [(i, len(s), label[i]) for i, s in own] + [(None, len(shingles(rows()[7][1])), None)])


def covered(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = set()
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        yield bytes(b for i, b in enumerate(d) if i not in gone)


@pytest.mark.parametrize("common_anchor", [10_000, 2])
def test_repeated_strings_equal_brute_force(docs, common_anchor):
    found = repeated_text.with_repeats(docs, common_anchor=common_anchor).collect()
    expected = Counter((r[0], left) for r, left in zip(rows(), covered([r[1] for r in rows()])))
    assert Counter((r.doc_id, repeated_text.cut((r.text or "").encode(), r["__repeats"])[0]) for r in found) == expected


def test_cutting_keeps_columns_and_whole_characters(spark):
    shared = "é" * 150
    left = repeated_text.without_repeats(spark.createDataFrame(
        [(1, "a" + shared + "b", "n"), (2, "c" + shared + "d", None), (3, None, "n")], "doc_id long, text string, _of string"))
    assert left.columns == ["doc_id", "text", "_of"]
    assert {r[0]: r[1] for r in left.collect()} == {1: "ab", 2: "cd", 3: None}


def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_token_ids_equal_tiktoken_and_decode(docs):
    with open(rank_path(), "rb") as handle:
        coder = byte_bpe.ByteBpe(handle.read())
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(4)
    odd = ["".join(rng.choice("abcdeàñ日🙂 \n\t1'") for _ in range(400)), "".join(rng.choice("etaoin") for _ in range(5000)), " " * 70, "don't"]
    assert [coder.encode(t) for t in odd] == [reference.encode_ordinary(t) for t in odd]
    coded = byte_bpe.encode_documents(docs, rank_path())
    back = byte_bpe.decode_documents(coded, rank_path())
    assert Counter((r.doc_id, tuple(r.ids)) for r in coded.collect()) == Counter(
        (r[0], tuple(reference.encode_ordinary(r[1] or ""))) for r in rows())
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter((r[0], r[1] or "") for r in rows())
    digests = {r.doc_id: r for r in byte_bpe.token_digests(docs, rank_path()).collect()}
    assert digests[18].decoded_sha256 == hashlib.sha256(rows()[18][1].encode()).hexdigest()
    assert digests[19].n_tokens == 0


def distance(pattern, text):
    """Fewest edits between the pattern and any substring."""
    line = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, line = line, [i]
        for j, t in enumerate(text, 1):
            line.append(min(last[j] + 1, line[-1] + 1, last[j - 1] + (p != t)))
    return min(line)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (14, 40))
        assert decontamination.best_match(decontamination.masks_of(a), len(a), b)[0] == distance(a, b)


def test_items_within_a_tenth_of_edits_are_found(spark, docs):
    rng, item = random.Random(5), prose(77, 20)
    texts = []
    for edits in range(0, 40, 3):
        own = list(item)
        for at in rng.sample(range(len(own)), edits):
            own[at] = rng.choice(["", "#", own[at] + "#"])
        texts.append("Before it. " + "".join(own) + " And after.")
    planted = spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).unionByName(docs)
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, item.upper())], "item_id long, text string")
    expected = set()
    for i, text in enumerate(texts):
        edits = distance(decontamination.normalised(item), decontamination.normalised(text))
        if edits <= int(len(item) * decontamination.EDIT_SHARE):
            expected |= {(1000 + i, 1, edits), (1000 + i, 4, edits)}
    for block in (10_000, 100):
        found = decontamination.find_benchmark_items(planted, items, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {e[:2] for e in expected}
        assert all(r.edits <= int(len(item) * decontamination.EDIT_SHARE) for r in found)


def test_language_of_held_out_and_doubtful_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    documents = spark.read.parquet(base)
    held = F.pmod(F.col("doc_id"), F.lit(4)) == 0
    model = language_id.fit_language_model(documents.where(~held))
    found = language_id.with_language(documents.where(held), model, declared_col=None, address_col=None).collect()
    assert sum(r.language.code == r.lang for r in found) >= 0.98 * len(found)

    pages = [(i, f"https://www.site{i % 3}.fr/{i}", '<html lang="fr">', r.text) for i, r in enumerate(found) if r.lang == "fr"]
    odd = [(9000, "https://www.site0.fr/x", '<html lang="fr-CA">', ""), (9001, None, None, None), (9002, "", "en", "12 34 !!")]
    own = spark.createDataFrame(pages + odd, "page long, url string, html string, text string").withColumn("language", F.lit("clash"))
    judged = {r.page: r.language for r in language_id.with_language(own, model, declared_col="html", address_col="url").collect()}
    assert len(judged) == len(pages) + 3
    assert judged[9000].code == "fr"  # by its host and markup alone
    assert not any(judged[i].known for i in (9000, 9001, 9002))


def test_rare_languages_are_learned(spark):
    """Made-up languages: one on nearly all rows, a hundred on five rows each, every one with letters of its own."""
    def text(language, seed):
        rng = random.Random(f"{language} {seed}")
        letters = random.Random(language).sample([chr(c) for c in range(0x10A0, 0x1200)], 12)
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(60))

    rare = [f"q{i:02d}" for i in range(100)]
    rows = [(i, prose(i % 50, 10), "en", "a.example") for i in range(6000)]
    rows += [(10_000 + 10 * n + i, text(k, i), k, "a.example") for n, k in enumerate(rare) for i in range(5)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert model.languages == ("en", *rare, language_id.UNKNOWN)
    held = spark.createDataFrame([(k, text(k, "new"), "a.example") for k in rare] + [("en", prose(99, 10), "a.example")],
                                 "truth string, text string, source string")
    found = language_id.with_language(held, model, declared_col=None).collect()
    assert [r.truth for r in found if r.language.code != r.truth or not r.language.known] == []


def test_shards_are_even_gapless_and_prune(spark, docs):
    found = hilbert_shards.hilbert_shards(docs, shards=4).collect()
    size = Counter(r.shard for r in found)
    assert len(found) == len(rows()) and set(size) == set(range(4)) and max(size.values()) - min(size.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == sorted((s, i) for s, n in size.items() for i in range(n))
    assert hilbert_shards.hilbert_shards(docs.limit(0)).count() == 0

    grid = spark.range(4096).selectExpr("id as doc_id", "cast(id as string) as text", "id % 64 as a", "id div 64 as b")
    shard = hilbert_shards.hilbert_shards(grid, shards=16, columns=("a", "b")).join(grid, "doc_id")
    spans = shard.groupBy("shard").agg(*[f(c).alias(f"{n}_{c}") for c in "ab" for n, f in (("low", F.min), ("high", F.max))]).collect()
    for c in "ab":  # a value of either column lies in few of the 16 shards
        assert max(sum(r[f"low_{c}"] <= v <= r[f"high_{c}"] for r in spans) for v in range(64)) <= 6


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.shingle_components(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert byte_bpe.encode_documents(none, rank_path()).count() == 0
    assert language_id.with_language(none, language_id.fit_language_model(none)).count() == 0
    assert decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
