"""Main text of web pages, with templates learned by wrapper induction.

The element trees of a host's pages, with all that readers see, are aligned with the host's
most frequent tree by simple tree matching. A place whose text is the same on all pages
belongs to the template, a place whose text varies is a slot for content.

Some slots hold adverts, related links or readers' comments. Their names are the evidence
for that: a slot in an element that says that it is one of these is no content, nor is one
outside of ``article`` and ``main`` on pages that mark their content with them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidemark.llm.tables import written
from tidemark.sources.files import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table td th tr ul".split())
UNSEEN = set("head iframe noscript script select style svg template textarea".split())
OTHER_PARTS = set("aside button dialog footer form menu nav".split())
#: Words in class or id that name something other than the article.
OTHER_ROLES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar "
                  "social sponsored subscribe".split())
MARKED = {"article", "main"}
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}}
#: Elements nested more deeply hang on the one at this depth; their text is kept.
DEPTH = 60
#: From this many places under one element on, further siblings share a place with earlier ones of their tag.
WIDTH = 64
#: Template text is the same on all pages that have its place: so many different ones, and this share of the host's.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5


class Open(NamedTuple):
    """An open element: where its text belongs, whether it is in marked content or another part, and whether readers see it."""

    tag: str
    place: int = 0
    marked: bool = False
    other: bool = False
    unseen: bool = False


class PageTree(HTMLParser):
    """Elements as [parent, name], and the text blocks with the open element that each stands in.

    A run of like siblings, such as paragraphs or list items, is one repeated element.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[list] = [[-1, "page"]]
        self.latest: dict[int, int] = {}
        self.widths: Counter[int] = Counter()
        self.shared: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[Open, str]] = []
        self.open = [Open("page")]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.text = []

    def place_of(self, parent: int, tag: str, name: str) -> int:
        latest = self.latest.get(parent)
        if latest is not None and self.elements[latest][1] == name:
            return latest
        if self.widths[parent] >= WIDTH:
            name = tag
            if (parent, tag) in self.shared:
                return self.shared[parent, tag]
        place = self.latest[parent] = self.shared[parent, tag] = len(self.elements)
        self.widths[parent] += 1
        self.elements.append([parent, name])
        return place

    def leave(self, depth: int) -> None:
        """Closes the open elements from ``depth`` on."""
        if any(x.tag in BLOCKS or x.other or x.unseen for x in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if tag in ENDED_BY.get(name, ()):
                self.leave(depth)
                break
            if name in BLOCKS:
                break
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            self.text.append(" " if tag == "br" else "")
            return
        above = self.open[-1]
        roles = {x for key, value in attrs if key in ("class", "id") for x in re.split(r"[^a-z]+", (value or "").lower())}
        other = tag in OTHER_PARTS or tag == "header" and not above.marked or bool(roles & OTHER_ROLES) and tag not in ("html", "body", "main")
        if (other or tag in UNSEEN) and not (above.other or above.unseen):
            self.end_block()
        place = above.place
        if len(self.open) < DEPTH:
            place = self.place_of(above.place, tag, ".".join([tag, *sorted(roles - {""})]))
        self.open.append(Open(tag, place, above.marked or tag in MARKED and not other, above.other or other, above.unseen or tag in UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.leave(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.text.append(data)


def aligned(left: list[list], right: list[list]) -> dict[int, int]:
    """Simple tree matching: the largest order-keeping match of two element trees, as right place to left place."""
    def children(elements: list[list]) -> list[list[int]]:
        below = [[] for _ in elements]
        for k, (parent, _) in enumerate(elements[1:], 1):
            below[parent].append(k)
        return below

    below = children(left), children(right)
    known: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: int, b: int) -> tuple[int, list]:
        if left[a][1] != right[b][1]:
            return 0, []
        if (a, b) not in known:
            rows, columns = below[0][a], below[1][b]
            best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
            for i, x in enumerate(rows, 1):
                for j, y in enumerate(columns, 1):
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(x, y)[0])
            pairs, i, j = [], len(rows), len(columns)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((rows[i], columns[j]))
            known[a, b] = best[-1][-1] + 1, pairs
        return known[a, b]

    match(0, 0)
    found, waiting = {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        found[b] = a
        waiting += known[a, b][1]
    return found


@lru_cache(10_000)
def places_in_reference(reference: str, elements: str) -> list[int]:
    """For each of a page's elements its place in the reference tree, or -1; most pages of a host share a few trees."""
    own = json.loads(elements)
    if elements == reference:
        return list(range(len(own)))
    found = aligned(json.loads(reference), own)
    return [found.get(k, -1) for k in range(len(own))]


def hashed(texts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts)) - 2**63


def outline(tree: PageTree) -> tuple[str, list[dict], list[dict], int]:
    """The elements that lead to text as JSON, the text blocks, and hashes of each element's own text and of all slots.

    ``slot`` says of a block that it is content if its place isn't part of the template.
    """
    marked, wanted = any(x.marked and not x.other for x, _ in tree.blocks), {0}
    for x, _ in tree.blocks:
        place = x.place
        while place not in wanted:
            wanted.add(place)
            place = tree.elements[place][0]
    new, joined, blocks = {old: k for k, old in enumerate(sorted(wanted))}, {}, []
    for x, text in tree.blocks:
        place = new[x.place]
        joined.setdefault(place, []).append(text)
        blocks.append({"place": place, "slot": not x.other and (x.marked or not marked), "text": text})
    return (json.dumps([[new.get(tree.elements[k][0], -1), tree.elements[k][1]] for k in sorted(wanted)]), blocks,
            [{"place": place, "hash": hashed(x)} for place, x in joined.items()], hashed([x["text"] for x in blocks if x["slot"]]))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host and the outline of each page: elements, blocks, slots and content."""
    @F.pandas_udf("elements string, blocks array<struct<place: int, slot: boolean, text: string>>, slots array<struct<place: int, hash: long>>, content long")
    def parsed(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([outline(PageTree(html or "")) for html in pages], columns=["elements", "blocks", "slots", "content"])

    host = F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1))
    return (pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), parsed("html").alias("page"))
            .select("page_id", "url", "host", "page.*"))


@F.pandas_udf(ArrayType(IntegerType()))
def places(references: pd.Series, elements: pd.Series) -> pd.Series:
    return pd.Series([[] if reference is None else places_in_reference(reference, own) for reference, own in zip(references, elements)])


def reference_trees(parsed: DataFrame) -> DataFrame:
    """The most frequent tree of each host: host, reference."""
    return (parsed.groupBy("host", "elements").agg(F.count("*").alias("n"))
            .groupBy("host").agg(F.max(F.struct("n", "elements"))["elements"].alias("reference")))


def host_templates(parsed: DataFrame, references: DataFrame) -> DataFrame:
    """The hosts with template text, and its places in their reference trees: host, reference, constant."""
    found = (parsed.select("host", "elements", "slots", "content").join(references, "host")
             .select("host", F.col("content").alias("page"), "slots", places("reference", "elements").alias("places"))
             .select("host", "page", "places", F.explode("slots").alias("slot"))
             .select("host", "page", F.get("places", F.col("slot.place")).alias("place"), "slot.hash").where("place >= 0")
             .groupBy("host", "place")
             .agg((F.min("hash") == F.max("hash")).alias("same"), F.approx_count_distinct("page").alias("pages"))
             .groupBy("host").agg(F.collect_list(F.struct("place", "same", "pages")).alias("places"), F.max("pages").alias("most")))
    constant = F.filter("places", lambda x: x["same"] & (x["pages"] >= TEMPLATE_PAGES) & (x["pages"] >= TEMPLATE_SHARE * F.col("most")))
    return (found.select("host", constant["place"].alias("constant")).where(F.size("constant") > 0)
            .join(references, "host").select("host", "reference", "constant"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Text blocks are joined by line breaks, with white space inside a block as one
    space. NULL and empty pages, and pages without content, give an empty text.
    Pages without a host share one template. Repeated rows give equal texts, and
    count as one page for the template. Other columns are ignored.

    Trees and templates are written before they are joined to the pages. Spark then
    knows their size and sends small ones to the pages instead of shuffling texts.
    """
    parsed = written(parsed_pages(pages), "parsed-pages")
    references = written(reference_trees(parsed), "host-trees")
    templates = written(host_templates(parsed, references), "host-templates")
    constant = F.coalesce("constant", F.array().cast("array<int>"))
    content = F.filter("blocks", lambda block: block["slot"] & ~F.coalesce(F.array_contains("constant", F.get("places", block["place"])), F.lit(False)))
    return (parsed.join(templates, "host", "left")
            .select("page_id", "url", "blocks", constant.alias("constant"), places("reference", "elements").alias("places"))
            .select("page_id", "url", F.array_join(content["text"], "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, sf_dir, "pages"))
