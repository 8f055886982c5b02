"""Inputs that are easily lost: pages without telling names, deep pages, rare languages, short benchmark items."""

import pytest

from kestrel.llm.decontamination import find_benchmark_items
from kestrel.llm.language_id import fit_language_model, with_language
from kestrel.llm.page_text import extract_text, main_text
from kestrel.llm.repeated_text import with_repeats

# Pages, comments and questions in this file are made up for the tests.


def plain_page(i):
    story = " ".join(f"word{i}x{j}" for j in range(30))
    return (f"<html><body><div><ul><li>Home</li><li>About us</li></ul></div><div><p>Story {i}</p><p>{story}</p></div>"
            f"<div><p>All rights reserved</p></div></body></html>")


def test_templates_remove_menus_without_telling_names(spark):
    pages = spark.createDataFrame([(i, "http://plain.example/" + str(i), plain_page(i)) for i in range(20)], "page_id int, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts == {i: f"Story {i}\n" + " ".join(f"word{i}x{j}" for j in range(30)) for i in range(20)}
    assert "Home" in main_text(plain_page(1), set())  # without a template the menu stays


@pytest.mark.parametrize("pages", [7, 8, 30])
def test_article_keeps_a_sentence_that_all_pages_share(spark, pages):
    rows = [(i, "http://war.example/", f"<article><p>Chapter {i} {'abc ' * i}</p><p>The war ended in 1945.</p></article>") for i in range(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert all(r.text.endswith("\nThe war ended in 1945.") for r in found) and len(found) == pages


@pytest.mark.parametrize("page, text", [
    ("<main><article><p>Story</p></article><div class='comments-area'><article class='comment-body'><p>Nice!</p></article></div></main>", "Story"),
    ("<article><p>Story</p></article><div class='related-posts'><article><p>Teaser</p></article></div>", "Story"),
    ("<div><p>A longer story</p></div><div class='comments-area'><article><p>Nice!</p></article></div>", "A longer story"),
    ("<div class='widget-area'><article><p>A longer story</p></article></div><p>Imprint</p>", "A longer story"),
    ("<div>" * 3000 + "<nav>Menu</nav><p>deep</p><p>text</p>" + "</div>" * 3000, "deep\ntext")])
def test_comments_teasers_and_deep_pages(page, text):
    assert main_text(page, set()) == text


def test_deep_pages_of_one_host(spark):
    rows = [(i, "http://deep.example/", "<div>" * 1200 + f"<p>text {i}</p>") for i in range(12)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {f"text {i}" for i in range(12)}


def test_rare_and_missing_language_labels(spark):
    english, german = "the cat sat on the mat and looked at the old house ", "der Hund lief durch den Wald und bellte die Katze an "
    greek = "η γάτα κάθισε στο χαλί και κοίταξε το παλιό σπίτι "
    rows = [(i, english * 3, "en", "a.example") for i in range(40)] + [(100 + i, german * 3, "de", "b.example") for i in range(40)]
    rows += [(200, greek * 3, "el", "c.example")] + [(300 + i, "zz qq xx jj kk vv " * 5, "und", "d.example") for i in range(20)] + [(400, "qj qj qj xv xv " * 5, "  ", "e.example")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    model = fit_language_model(docs)
    assert model.languages == ("de", "el", "en", "und")
    found = {r.doc_id: r.language for r in with_language(docs, model).collect()}
    assert found[200].code == "el" and found[200].known
    assert found[0].code == "en" and found[100].code == "de"
    assert not any(found[i].known for i in range(300, 320))


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "yes"), (3, ""), (4, None), (5, "the capital of France is")], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "Quiz: who  wrote HAMLET? Shakespeare."), (2, "Who wrote Hamlets?"), (3, "oh yes"), (4, "Yes"), (5, None), (6, ""),
        (7, "the capital f France s")], "doc_id int, text string").selectExpr("*", "0 AS item_id", "'x' AS edits")
    found = {(r.doc_id, r.item_id, r.edits) for r in find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1, 0), (4, 2, 0), (7, 5, 2)}


def test_parts_of_repeated_rows_are_kept_once(spark):
    text = " ".join(f"passage{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text)] * 60 + [(2, "other " + text)], "doc_id int, text string")
    found = with_repeats(docs).collect()
    assert len(found) == 61 and max(len(r["__repeats"]) for r in found) < 60
