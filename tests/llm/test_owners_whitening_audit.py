"""Owners of equal texts, whitened vectors and filter orders against plain versions of themselves."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm.filter_audit import FILTERS, failed_filters, failure_counts, filter_orders, lattice_edges
from kestrel.llm.text_owners import Trie, text_owners
from kestrel.llm.whitening import covariances, whitened_components

# Texts made up for these tests: common beginnings, one text inside another, other cases, umlauts, nothing at all.
TEXTS = ["alpha beta", "Alpha Beta", "alpha", "alpha beta gamma", "", None, "ÄRGER", "ärger", "alphabet", "x" * 70_000, "x" * 70_001, "alpha beta"]


def owners_of(rows, keep):
    groups = defaultdict(list)
    for place, (id_, text) in enumerate(rows):
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append((id_, place))
    out = Counter()
    for text, members in groups.items():
        ids = [i for i, _ in members if i is not None]
        owner = (min if keep == "smallest" else max)(ids) if ids else None
        kept = False
        for id_, _ in members:
            stays = id_ == owner and not kept
            kept |= stays
            out[id_, owner, len(members), stays, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("trie_bytes", [2_000, 48 << 20])  # the small one empties tries and hands on subtrees
def test_owner_of_equal_texts(spark, keep, trie_bytes):
    rows = [(i * 7 % 101, text) for i, text in enumerate(TEXTS * 6)] + [(None, "alpha"), (None, "alone"), (None, "alone"), (7, "Alpha Beta")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS size", "0 AS place").repartition(5)
    found = text_owners(docs, keep=keep, trie_bytes=trie_bytes).collect()
    assert Counter(map(tuple, found)) == owners_of(rows, keep)


def test_owners_of_no_rows(spark):
    assert text_owners(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_trie_holds_what_went_in_and_hands_on_subtrees():
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 100, rng.integers(0, 12))) for _ in range(2000)]
    trie = Trie()
    for text in texts:
        trie.find(text).size += 1
    assert {text: end.size for text, end in trie.texts()} == Counter(texts)
    seen = set()
    while cut := trie.hand_on():
        assert cut[1]
        for text, _ in cut[1]:
            assert trie.find(text) == cut[0]
            assert text not in seen
            seen.add(text)
    assert seen | {text for text, _ in trie.texts()} >= set(texts)


def vectors(count, dims=6):
    rng = np.random.default_rng(3)
    return (rng.normal(size=(count, dims)) @ rng.normal(size=(dims, dims)) * 3 + np.arange(dims) * 50).tolist()


def test_whitened_vectors(spark):
    good = vectors(300)
    odd = [None, [], [0.1] * 5 + [None], [0.1] * 5 + [math.nan], [math.inf] * 6, [1.0] * 4]
    df = spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<double>").selectExpr(
        "*", "1 AS component").repartition(7)
    found = whitened_components(df, components=4).toPandas()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in good], object)
    n, sums = len(x), x.sum(0)
    assert sorted(found.vec_id.unique()) == list(range(300))
    assert set(found.component) == {1, 2, 3, 4} and set(found.n) == {300}
    assert found.groupby("vec_id").deviation.first().tolist() == [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert found.identity_error.max() < 1e-9
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    values, directions = np.linalg.eigh(np.cov((x - 1_000_000).astype(float).T, bias=True))
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    plain = (x - sums / n).astype(float) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-7)


def test_whitening_without_variance_or_vectors(spark):
    assert whitened_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    assert whitened_components(spark.createDataFrame([(1, [0.5, 2.0]), (1, [0.5, 2.0])], "vec_id long, embedding array<float>")).collect() == []
    # one constant dimension leaves one component; very large components are cut, not dropped
    rows = whitened_components(spark.createDataFrame([(1, [0.5, 1e300]), (2, [0.5, 0.0]), (None, [0.5, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.component) for r in rows} == {(1, 1), (2, 1), (None, 1)}


def test_covariances_from_variances_alone():
    x = [[3, -1, 4], [1, 5, -9], [2, 6, 5], [-3, 5, 8]]
    columns = list(zip(*x))
    pairs = [[a + b for a, b in zip(columns[i], columns[j])] for i, j in ((0, 1), (0, 2), (1, 2))]
    squares = [sum(v * v for v in c) for c in (*columns, *pairs)]
    assert np.allclose(covariances(4, [sum(c) for c in columns], squares), np.cov(np.array(x).T, bias=True))


def plain_audit(docs, labels):
    first, flags = {}, []
    for id_, text, lang in docs:
        first[text or ""] = min(first.get(text or "", id_), id_)
    for id_, text, lang in docs:
        own = failed_filters(text or "")
        quality, toxic = labels.get(id_, (0, 0))
        flags.append((lang or "", [own >> i & 1 for i in range(4)] + [first[text or ""] < id_], quality == 1, toxic == 1))
    out, shapley = {}, Counter()
    for part in {f[0] for f in flags}:
        mine = [f for f in flags if f[0] == part]
        for order in itertools.permutations(range(5)):
            left, gone = mine, []
            for step, i in enumerate(order):
                removed = [f for f in left if f[1][i]]
                left = [f for f in left if not f[1][i]]
                out[part, "".join(FILTERS[j] for j in order), step + 1] = [
                    len(left), len(removed), sum(f[1][i] for f in gone), sum(f[1][i] and sum(f[1]) == 1 for f in mine),
                    sum(f[2] for f in removed), sum(f[3] for f in removed)]
                shapley[part, i] += len(removed)
                gone = gone + removed
    return {(p, o, s): [*v, shapley[p, FILTERS.index(o[s - 1])]] for (p, o, s), v in out.items()}


def test_filter_orders(spark):
    words = " ".join(f"w{i}" for i in range(210))
    texts = [words, words, "short", "", None, "LOUD " * 250, words + " $", words + " & MORE", words + " again" * 400, "short"]
    docs = [(i, texts[i % len(texts)], [None, "", "de", "en"][i % 4]) for i in range(47)]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 40, 2)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS quality", "2 AS part").repartition(4)
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(99, None, None)], "doc_id long, quality int, toxic int")
    found = filter_orders(failure_counts(frame, marks)).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == plain_audit(docs, labels)
    assert filter_orders(failure_counts(frame.limit(0), marks)).collect() == []


@pytest.mark.parametrize("text, fails", [
    ("", 1), ("a b " * 100, 2), (" ".join(map(str, range(200))), 0), (" ".join(map(str, range(199))), 1),
    ("A" + "b" * 33, 1), ("A" + "b" * 32, 5), ("Ä" * 9, 1), ("50%", 9)])
def test_failed_filters(text, fails):
    assert failed_filters(text) == fails


def test_paths_through_the_lattice():
    edges = lattice_edges(4)
    assert len(edges) == 32
    for f in range(4):
        assert sum(paths for _, added, paths in edges if added == f) == math.factorial(4)
