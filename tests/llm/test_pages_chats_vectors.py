"""Operators on pages, chats, vectors and edges, over small made-up rows."""

import hashlib
import io
import random
import uuid
import zipfile

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import chat_format, page_text, vector_links, web_archives
from kestrel.llm.components import connected_components


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 400)
    edges = list(zip(nodes[:100], nodes[1:101])) + [(nodes[150], n) for n in nodes[150:300]] + list(zip(nodes[300:], nodes[301:] + nodes[300:301]))
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    groups = [nodes[:101], nodes[150:300], nodes[300:]]
    assert found == {n: min(g) for g in groups for n in g}
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def page(i: int, body: str, lead: str = "<nav><ul><li>Home</li></ul></nav>") -> str:
    """A made-up page of a site whose articles all end with the same line."""
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><script>if (a < b) track('<p>no</p>')</script></head><body>{lead}"
            f"<div class='cookie-notice'>Accept {i}?</div><article><h1>Story {i}</h1>{body}<p>Read on every day.</p></article>"
            f"<div id=comments><p>Reader {i} says hi</p></div><footer>&copy; site</footer></body></html>")


def test_main_text_without_template(spark):
    rows = [(i, f"https://a.example/{i}", page(i, f"<p>Fish &amp;  chips\n{i}<br>now<p>x &lt; y {i}")) for i in range(9)]
    rows += [(100, "https://b.example/1", page(1, "<p>Alone")), (101, None, None), (102, "https://a.example/", ""),
             (103, "https://c.example/", "<div>No <b>article</b> here<aside>menu</aside></div><!-- cut"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("_fixed", F.lit(1))
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found[3] == "Story 3\nFish & chips 3 now\nx < y 3\nRead on every day."  # an article keeps lines that all pages share
    assert found[100] == "Story 1\nAlone\nRead on every day."
    assert (found[101], found[102], found[103]) == ("", "", "No article here")
    assert page_text.extract_text(pages).count() == len(rows)
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_names_do_not_hide_articles():
    text = lambda body: page_text.main_text(f"<html>{body}</html>", set())
    article = "<article class='post comments-open'><h1>Title</h1><p>Words</p></article>"
    for body in (f"<body class='has-sidebar'>{article}", f"<body class='sidebar'>{article}", f"<div class='content-sidebar-wrap'>{article}</div>",
                 f"<div class=widget>Tip</div><div class=widget><div id=share>{article}</div></div>", "<main class=comments><h1>Title</h1><p>Words</main>",
                 "<div class='no-widget'><h1>Title</h1><p>Words</p></div><div class=widget>Tip</div><div class='widget-2'></div>"):
        assert text(body) == "Title\nWords"
    assert text("<pre>a <span class='hljs-comment'># b</span> <span class='token comment'># c</span></pre>") == "a # b # c"
    assert text("<p>Use <code><i class=comment>x</i></code> now</p><div class='comment'>Hi</div><div class='comments-2'>there</div>") == "Use x now\nthere"


def test_recurring_paragraphs_stay(spark):
    """Made-up hosts: revisions of one article, the same beside other pages, and articles that share a paragraph."""
    lines = [f"Paragraph {k} of a long article that was revised." for k in range(8)]
    revised = lambda i: [f"New {i}" if k == i % 8 else line for k, line in enumerate(lines)]
    other = lambda i: [f"Other story {i} tells something else.", f"It ends in place {i} after a while."]
    texts = {f"https://a.example/{i}": revised(i) for i in range(20)}
    texts |= {f"https://b.example/{i}": revised(i) if i < 10 else other(i) for i in range(40)}
    texts |= {f"https://c.example/{i}": [other(i)[0], "A shared rule.", other(i)[1]] for i in range(20)}
    tag = lambda lines: "li" if len(lines) == 8 else "p"  # only the revisions have a list
    pages = spark.createDataFrame([(u, "<article>" + "".join(f"<{tag(x)}>{line}</{tag(x)}>" for line in x) + "</article>")
                                   for u, x in texts.items()], "url string, html string")
    assert {r.url: r.text for r in page_text.extract_text(pages).collect()} == {u: "\n".join(x) for u, x in texts.items()}


def test_tree_matching_aligns_most_nodes():
    tree = lambda label, *children: [label, 1, [], list(children)]
    left = [tree("a"), tree("b", tree("x"), tree("y")), tree("c")]
    right = [tree("b"), tree("n"), tree("b", tree("x"), tree("y")), tree("c")]
    assert page_text.aligned(left, right) == [(1, 2), (2, 3)]


def test_archives_round_trip(spark, tmp_dir):
    same = "<p>" + "same text " * 200
    rows = [(1, "http://a/1", same), (2, "http://a/2\r\nX: y", same), (3, None, same), (4, "http://a/4", None), (5, "u", ""),
            (6, "u", "short"), (7, "u", "short"), (8, "u", "é" * 600_000), (8, "u", "é" * 600_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    archives = web_archives.write_archives(pages.repartition(2), f"{tmp_dir}/archives")
    found = sorted(web_archives.read_archives(archives).collect(), key=lambda r: (r.record_id, r.record_type))
    expected = sorted((f"urn:page:{i}", hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for i, _, h in rows)
    assert [(r.record_id, r.payload_digest, r.payload_bytes) for r in found] == expected
    assert {r.record_id: r.refers_to for r in found if r.record_type == "revisit"} == {f"urn:page:{i}": "urn:page:3" for i in (1, 2)}
    assert all(bytes(r.payload).decode() == (dict((i, h) for i, _, h in rows)[int(r.record_id[9:])] or "") for r in found if r.payload is not None)
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), f"{tmp_dir}/none-{uuid.uuid4().hex}")).count() == 0


def test_zip_directory_with_wide_fields():
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as archive:
        with archive.open("archive/x.warc", "w", force_zip64=True) as out:
            out.write(b"first")
        archive.writestr("indexes/index.cdxj", "second")
        archive.comment = b"a note"

    class Source:
        def read_at(self, length, offset):
            return plain.getvalue()[offset:offset + length]

    members = web_archives.zip_members(Source(), len(plain.getvalue()))
    assert {n: plain.getvalue()[a:a + size] for n, (a, size) in members.items()} == {"archive/x.warc": b"first", "indexes/index.cdxj": b"second"}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * 0.12 * (i % 5)).astype(np.float32).tolist() for i in range(900)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(2000 + i, vectors[0], 0) for i in range(5)]
    odd = [(3000, None, 0), (3001, [0.0] * 16, 0), (3002, [float("nan")] * 16, 0), (3003, [None] * 16, 0), (3004, vectors[0], None),
           (3005, [], 0), (3006, vectors[0][:8], 0)]
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= vector_links.LEAST_COSINE) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    reach = np.arange(len(rows))
    for _ in rows:
        reach = np.minimum(reach, np.where(links, reach, len(rows)).min(1))
    ids = np.array([r[0] for r in rows])
    expected = {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, links.sum(1), reach)}
    expected |= {r[0]: (0, r[0]) for r in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("group", F.lit("clash"))
    for shard_rows in (8192, 120):
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table, shard_rows=shard_rows).collect()}
        assert found == expected
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    """Made-up chats in different layouts, in one table whose rows fill different fields."""
    schema = ("id int, prompt string, response string, instruction string, input string, output string, note string, "
              "messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>")
    ask, say = "What </turn> is \\<turn x>?", "This\n</turn>\n"
    rows = [(1, ask, say, None, None, None, "x", None, None), (2, None, None, ask, None, say, None, None, None),
            (3, None, None, None, None, None, None, [("user", ask), ("assistant", say)], None),
            (4, None, None, None, None, None, None, None, [("human", ask), ("gpt", say)]),
            (5, None, None, None, None, None, "x", None, None), (6, ask, None, None, None, None, None, None, None),
            (7, None, None, None, None, None, None, [("user", None), (None, "a")], None)]
    chats = chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame(rows, schema))).collect()
    turns = {r.id: chat_format.read_turns(r.formatted) for r in chats}
    assert all(turns[i] == [("user", ask), ("assistant", say)] for i in (1, 2, 3, 4))
    assert turns[5] == turns[6] == [] and turns[7] == [("user", ""), ("", "a")]
    assert [r.layout for r in sorted(chats)][:6] == ["prompt_response", "instruction", "messages", "exchanges", None, None]
    assert all(chat_format.read_loss(r.formatted, r.loss_runs) == [say] for r in chats if r.id <= 4)


def test_system_texts_lead_in_every_layout(spark):
    """Made-up chats with a system text, in one table of all layouts and in tables of a single one."""
    pair = lambda a, b: f"array<struct<{a}:string,{b}:string>>"
    kinds = {"system": "string", "prompt": "string", "response": "string", "completion": "string", "instruction": "string", "output": "string",
             "messages": pair("role", "content"), "conversations": pair("from", "value"), "turns": pair("role", "text")}
    chats = [{"prompt": "Q", "response": "A"}, {"prompt": "Q", "completion": "A"}, {"instruction": "Q", "output": "A"},
             {"messages": [("user", "Q"), ("assistant", "A")]}, {"conversations": [("human", "Q"), ("gpt", "A")]},
             {"turns": [("user", "Q"), ("assistant", "A")]}]
    chats = [{"system": "Be brief", **c} for c in chats] + chats
    for rows, columns in [(chats, list(kinds)), *(([c], list(c)) for c in chats[:6])]:
        table = spark.createDataFrame([tuple(c.get(k) for k in columns) for c in rows], ", ".join(f"{k} {kinds[k]}" for k in columns))
        found = [[tuple(t) for t in r.turns] for r in chat_format.canonical_turns(table).collect()]
        assert found == [[("system", "Be brief")] * ("system" in c) + [("user", "Q"), ("assistant", "A")] for c in rows]


def test_conversation_digests_of_odd_rows(spark):
    """Made-up turns: out of order, repeated, without role or text."""
    rows = [(1, 1, "assistant", "B"), (1, 0, "user", "A"), (2, 0, "assistant", None), (2, 0, "assistant", None), (None, None, None, "x")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nA\nassistant\nB\n").hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (1, hashlib.sha256(b"B").hexdigest())
    assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (2, 0, 1)
