import time

from tidemark.llm.main_text import PageTree, aligned, main_text

SCHEMA = "page_id long, url string, html string, host string, places string"


def texts(spark, rows):
    return {row.page_id: row.text for row in main_text(spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)).collect()}


def test_template_goes_where_nothing_marks_the_content(spark):
    page = ("<html><head><title>no</title></head><body><div class=top><div>The Daily Example</div></div><div class=story><div class=title>Title {0}</div>"
            "<div>First&nbsp;part\n of {0} &lt;b&gt;<br>end.</div><div>Second <i>part</i> {0}</div></div><div class=legal>All rights reserved</div></body></html>")
    found = texts(spark, [(k, f"https://News.example/{k}", page.format(k)) for k in range(6)])
    assert found == {k: f"Title {k}\nFirst part of {k} <b> end.\nSecond part {k}" for k in range(6)}


def test_menu_and_footer_without_telling_names_are_learned(spark):
    page = ("<div class=x><ul><li><a>Home</a><li><a>World</a></ul></div><div class=y><h1>Title {0}</h1><p>Story {0}</p><p>Always the same advice</p></div>"
            "<div class=x><p>About us</p><p>Imprint</p></div>")
    found = texts(spark, [(k, "https://plain.example/", page.format(k)) for k in range(5)] + [(9, "https://other.example/", page.format(9))])
    assert found == {k: f"Title {k}\nStory {k}\nAlways the same advice" for k in range(5)} | {
        9: "Home\nWorld\nTitle 9\nStory 9\nAlways the same advice\nAbout us\nImprint"}  # one page alone has no template


def test_pages_with_many_siblings_are_aligned_quickly(spark):
    rows = [(k, "https://long.example/", "<dl>" + f"<dt>word {k}</dt><dd>meaning {k}</dd>" * (5000 + k) + "</dl>") for k in range(3)]
    trees = [PageTree(html) for _, _, html in rows[:2]]
    start = time.process_time()
    assert len(aligned(trees[0].elements, trees[1].elements)) == len(trees[0].elements) < 100
    assert time.process_time() - start < 1
    assert texts(spark, rows)[2].count("word 2\nmeaning 2") == 5002


def test_marked_content_without_other_roles(spark):
    page = ("<nav>Menu {0}</nav><header>Site {0}</header><div class='ad'>Buy {0}</div><article><header><h1>Head {0}</h1></header><p>One {0}<p>Two"
            "<div class='share'>Share this</div><div class='note'>Read our other stories</div><form>Send {0}</form><script>x</script>"
            "<section id='comments'><p>Reader {0}</p></section></article><aside>More {0}</aside><footer>End {0}</footer>")
    found = texts(spark, [(k, "https://a.example/", page.format(k)) for k in range(4)])
    assert found == {k: f"Head {k}\nOne {k}\nTwo" for k in range(4)}


def test_copies_of_one_article_are_no_template(spark):
    rows = [(k, "https://b.example/", f"<nav>{k}</nav><article><h1>Same</h1><p>Text</p></article>") for k in range(9)]
    assert set(texts(spark, rows).values()) == {"Same\nText"}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "no host", "plain & text"), (4, "https://c.example/", "<p>open <b>tags</div></p></p>"),
            (5, "https://c.example/", "<div>" * 3000 + "deep" + "</div>" * 3000), (6, "https://c.example/", "<p>word </p>" * 20_000),
            (7, "https://c.example/", "<script>only()</script><!-- note -->"), (7, "https://c.example/", "<script>only()</script><!-- note -->"), (None, "x", "<p>a")]
    found = texts(spark, rows)
    assert found == {1: "", 2: "", 3: "plain & text", 4: "open tags", 5: "deep", 6: "\n".join(["word"] * 20_000), 7: "", None: "a"}
    assert texts(spark, []) == {}


def test_alignment_keeps_order_and_is_largest():
    left = [[-1, "page"], [0, "a"], [0, "b"], [0, "c"], [3, "x"]]
    right = [[-1, "page"], [0, "b"], [0, "a"], [0, "c"], [3, "y"], [3, "x"]]
    found = aligned(left, right)
    assert found[0] == 0 and found[3] == 3 and found[5] == 4 and len(found) == 4
