"""Main text of web pages, by wrappers learned for each host.

A page's elements form a tree in which equal siblings, such as the paragraphs of an article, are folded into one
slot. Pages of a host that have the same containers share a layout, with a reference page of its own; a page of a rare
layout goes with the frequent one that is most like it. The tree of every page is aligned by simple tree matching with that of its reference
page. A slot that holds the same text on nearly all pages belongs to the template, a slot that varies holds content. Only
pages whose longest slot differs from the reference page's have a say, so copies of one article don't make it a template.

What the markup itself names as menu, header, footer, sidebar, notice, advert, form, script, style or reader comment is
left out on every page. If a page has an article or main element, its text is taken from there. Class names of layouts
read like those of such parts ("layout sidebar-right"), so no element is left out for its name if it holds an article or
main element or the slot with most text outside links. Reader comments don't count there if the page has other text.

A null html gives an empty text. Pages without a host, and hosts with too few different pages to tell, are judged by
markup alone. Rows that repeat a ``page_id`` are extracted each. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table, stored

#: A slot is template if it has the reference page's text on this share of the pages, of which there are so many.
CONSTANT_SHARE = 0.8
LEAST_PAGES = 5

#: What follows a tag's name; a quote counts only where a value may begin.
ATTRIBUTES = r"(?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+"
#: Comments; elements without text of the page, up to their end; the same for controls and drawings that end before the
#: element around them does; and any other tag, with its slash, name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    rf"|<(script|style|template|noscript|iframe|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(button|select|svg|object)\b{ATTRIBUTES}(?<!/)>"
    r"(?:[^<]++|<(?!/(?:div|p|section|article|main|body|html|li|ul|ol|td|tr|table|form|header|footer|aside|nav|h[1-6])\b))*?</\2\s*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("head area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind closes, up to the element that may hold both.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "nav ol p pre section table ul".split())
OUTSIDE = frozenset("nav footer aside form dialog menu button select svg object".split())
MAIN = frozenset(("article", "main"))
#: Elements nested deeper share the slot of their parent.
DEEPEST = 60
#: Words in class, id and role that name a part around the article.
AROUND = frozenset("nav navbar navigation menu breadcrumb breadcrumbs header masthead banner footer sidebar aside widget ad ads advert adverts "
                   "advertisement sponsor sponsored promo cookie cookies consent notice alert popup modal newsletter subscribe share social "
                   "comment comments respond disqus login search contentinfo complementary".split())
COMMENTS = frozenset("comment comments respond disqus".split())
#: Articles that are reader comments.
COMMENT_ARTICLE = re.compile(r"article .*(?<= )comment(?![a-z])")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Node(NamedTuple):
    """A folded element; its children are shapes of their own.

    ``outside`` and ``main`` tell whether its tag or one above it is around the article or holds it. ``named`` is 1 if the
    element's own names are those of a part around the article and 2 for comments; ``within`` is the most up to the root.
    """

    name: str
    parent: int
    children: list[int]
    outside: bool
    main: bool
    named: int
    within: int


@lru_cache(10_000)
def _about(tag: str, attributes: str) -> tuple[str, int]:
    """Name by which elements match, and whether class, id or role name a part around the article (1) or comments (2)."""
    values = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)).lower()
    names = re.split(r"\s+", re.sub(r"\d+", "", values).strip())
    around = set()
    for parts in (re.split(r"[-_]+", n) for n in names):
        if parts[0] not in ("has", "no", "with", "without") and parts[-1] not in ("open", "closed", "enabled", "disabled"):
            # page builders call every block some-widget-text; only widget-text is a part of a sidebar
            around |= AROUND & set(parts) - ({"widget"} if parts[0] != "widget" else set())
    if tag in MAIN or tag in ("html", "body"):
        around = set()
    if tag in ("html", "body"):  # their classes often name the single page
        names = []
    return " ".join([tag, *names]), 2 if around & COMMENTS else int(bool(around))


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]], Counter]:
    """Folded elements in page order, the text blocks with the element that holds each, and its characters outside links."""
    nodes, blocks, prose = [Node("", -1, [], False, False, 0, 0)], [], Counter()
    known: dict[tuple[int, str], int] = {}
    stack, held, at = [("", 0)], [], 0
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            blocks.append((stack[-1][1], text))
            prose[stack[-1][1]] += max(0, len(text) - linked)
        held.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        close_block()
        del stack[depth:]

    for found in MARKUP.finditer(html):
        held.append(html[at:found.start()])
        if in_link:
            linked += found.start() - at
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "a":
            in_link = not found[3] and "href" in found[5].lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            held.append(" ")
            continue
        if found[3]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            pop_to(depth) if depth else close_block()
            continue
        close_block()
        closes = CLOSES.get(tag, ()) if tag not in ENDS_PARAGRAPH else ("p",)
        while stack[-1][0] in closes:
            stack.pop()
        if tag in VOID or tag == "svg" and found[5].endswith("/"):
            continue
        above = stack[-1][1]
        name, named = _about(tag, found[5])
        slot = known.get((above, name), len(nodes))
        if slot == len(nodes):
            parent = nodes[above]
            outside = parent.outside or tag in OUTSIDE or tag == "header" and not parent.main
            main = parent.main or tag in MAIN and not outside
            if len(stack) > DEEPEST and (outside, main) == (parent.outside, parent.main) and named <= parent.within:
                slot = above
            else:
                known[above, name] = slot
                parent.children.append(slot)
                nodes.append(Node(name, above, [], outside, main, named, max(named, parent.within)))
        stack.append((tag, slot))
    held.append(html[at:])
    close_block()
    return nodes, blocks, prose


def shape(nodes: list[Node], at: int = 0) -> tuple:
    """The tree below a node as nested tuples: name, number, children."""
    return nodes[at].name, at, tuple(shape(nodes, c) for c in nodes[at].children)


@lru_cache(20_000)
def simple_tree_matching(a: tuple, b: tuple) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Size and pairs of the largest top-down matching of two trees that keeps the order of siblings."""
    if a[0] != b[0]:
        return 0, ()
    best = [[(0, ())] * (len(b[2]) + 1) for _ in range(len(a[2]) + 1)]
    for i, x in enumerate(a[2], 1):
        for j, y in enumerate(b[2], 1):
            size, pairs = simple_tree_matching(x, y)
            with_both = best[i - 1][j - 1][0] + size, best[i - 1][j - 1][1] + pairs
            best[i][j] = max(best[i - 1][j], best[i][j - 1], with_both, key=lambda m: m[0])
    return best[-1][-1][0] + 1, best[-1][-1][1] + ((a[1], b[1]),)


def slots(blocks: list[tuple[int, str]]) -> dict[int, str]:
    """Text of each element that holds some."""
    texts: dict[int, list[str]] = {}
    for node, text in blocks:
        texts.setdefault(node, []).append(text)
    return {node: "\n".join(parts) for node, parts in texts.items()}


@lru_cache(1_000)
def _reference(html: str) -> tuple[tuple, dict[int, str], str]:
    nodes, blocks, _ = parse(html)
    texts = slots(blocks)
    return shape(nodes), texts, max(texts.values(), key=len, default="")


def constant_slots(html: str, reference: str) -> list[tuple[int, bool]]:
    """Of the reference page's slots that the page has too: number, and whether the text is the same."""
    tree, texts, longest = _reference(reference)
    nodes, blocks, _ = parse(html)
    own = slots(blocks)
    if max(own.values(), key=len, default="") == longest:
        return []
    return [(r, texts[r] == own.get(p)) for r, p in simple_tree_matching(tree, shape(nodes))[1] if r in texts]


def left_out_by_name(nodes: list[Node], prose: dict[int, int]) -> set[int]:
    """Elements in parts whose names put them around the article; ``prose`` sizes the slots that may hold it."""
    held = [n for n, node in enumerate(nodes) if node.name.split(" ")[0] in MAIN and not COMMENT_ARTICLE.match(node.name)]
    # the largest slot: no comments if there is other text, and within article or main if there is one
    held += sorted(prose, key=lambda n: (nodes[n].within < 2, nodes[n].main, prose[n]))[-1:]
    holders = set()
    for n in held:
        while n > 0 and n not in holders:
            holders.add(n)
            n = nodes[n].parent
    out = set()
    for n, node in enumerate(nodes):
        if node.parent in out or node.named and n not in holders:
            out.add(n)
    return out


def main_text(html: str, reference: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, joined by line feeds; ``template`` numbers slots of the reference page to leave out."""
    nodes, blocks, prose = parse(html)
    left_out = {n for n, node in enumerate(nodes) if node.outside}
    if template:
        left_out |= {p for r, p in simple_tree_matching(_reference(reference)[0], shape(nodes))[1] if r in template}
    if any(node.named for node in nodes):
        left_out |= left_out_by_name(nodes, {n: size for n, size in prose.items() if size and n not in left_out})
    kept = [(node, text) for node, text in blocks if node not in left_out]
    inside = [text for node, text in kept if nodes[node].main]
    return "\n".join(inside or [text for _, text in kept])


def host(url: Column) -> Column:
    """Lower-case host of an address; null if it has none."""
    name = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def containers(html: Column) -> Column:
    """The different containers of a page in order, by tag and class without digits; those that hold the article by tag."""
    tags = F.array_distinct(F.regexp_extract_all(html, F.lit(r"(?i)<((?:body|main|article|div|section|nav|aside|header|footer)\b[^>]*)>"), F.lit(1)))
    name = lambda t: F.regexp_replace(F.regexp_extract(t, r"(?i)^(?:(?:body|main|article)\b|\w+(?:.*?\sclass\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+))?)", 0),
                                      r"(?i)\s.*?\sclass\s*=|\sclass\s*=|\d+", " ")
    return F.array_distinct(F.transform(tags, lambda t: F.lower(name(t))))


def with_shape(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, host, shape)``; pages with equal containers have the same shape."""
    return pages.select("page_id", "url", "html", host(F.col("url")).alias("host"), F.xxhash64(containers(F.col("html"))).alias("shape"))


def find_layouts(pages: DataFrame, folder: str) -> DataFrame:
    """``(host, shape, layout, main)``: the shape whose reference page serves pages of a shape, and the host's main one.

    A shape that enough pages have is a layout of its own. For another one every container names the most frequent layout
    that has it, and the layout named most often is taken. The main layout, a frequent one if there is any, has most
    containers over all its pages, so neither empty pages nor a single odd one stand for the host.
    """
    shapes = stored(with_shape(pages).select("host", "shape", containers(F.col("html")).alias("containers")).where("host is not null and containers is not null")
                    .groupBy("host", "shape").agg(F.count("*").alias("n"), F.first("containers").alias("containers")), f"{folder}/shapes")
    frequent = F.col("n") > LEAST_PAGES
    rank = F.struct((frequent & (F.size("containers") > 0)).alias("frequent"), (F.col("n") * F.size("containers")).alias("weight"), "shape")
    mains = shapes.groupBy("host").agg(F.max_by("shape", rank).alias("main"))
    parts = shapes.select("host", "shape", "n", F.explode("containers").alias("container"))
    named = parts.where(frequent).groupBy("host", "container").agg(F.max_by("shape", F.struct("n", "shape")).alias("near"))
    nearest = (parts.where(~frequent).join(named, ["host", "container"]).groupBy("host", "shape", "near").count()
               .groupBy("host", "shape").agg(F.max_by("near", F.struct("count", "near")).alias("near")))
    layout = F.when(frequent, F.col("shape")).otherwise(F.coalesce("near", "main"))
    return shapes.join(mains, "host").join(nearest, ["host", "shape"], "left").select("host", "shape", layout.alias("layout"), "main")


def learn_wrappers(pages: DataFrame, layouts: DataFrame, folder: str) -> DataFrame:
    """``(host, layout, reference, template)``: reference page and template slots of every layout that has any.

    Reference pages are stored first, so that Spark can deal the pages of a busy host to many tasks. Votes on a slot are
    summed per task before they are shuffled.
    """
    hosted = with_shape(pages).where("html is not null").join(layouts, ["host", "shape"])
    references = stored(hosted.where("shape = layout").groupBy("host", "layout")
                        .agg(F.min_by("html", F.struct(F.xxhash64("page_id", "html"), "page_id")).alias("reference")), f"{folder}/references")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, same = Counter(), Counter()
            for name, layout, html, reference in zip(*(batch.column(i).to_pylist() for i in range(4))):
                for slot, equal in constant_slots(html, reference):
                    votes[name, layout, slot] += 1
                    same[name, layout, slot] += equal
            yield pa.RecordBatch.from_pydict(
                {"host": [h for h, _, _ in votes], "layout": [x for _, x, _ in votes], "slot": [s for _, _, s in votes],
                 "pages": list(votes.values()), "same": [same[k] for k in votes]},
                schema=pa.schema([("host", pa.string()), ("layout", pa.int64()), ("slot", pa.int32()), ("pages", pa.int64()), ("same", pa.int64())]))

    constant = (hosted.join(references, ["host", "layout"]).select("host", "layout", "html", "reference")
                .mapInArrow(vote, "host string, layout long, slot int, pages long, same long")
                .groupBy("host", "layout", "slot").agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
                .where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages"))))
    return references.join(constant.groupBy("host", "layout").agg(F.sort_array(F.collect_list("slot")).alias("template")), ["host", "layout"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page.

    Layouts and wrappers are stored first: their size is then known, and few enough reach the pages without a shuffle.
    Pages whose layout has no wrapper, as all of them hold one article, get that of the host's main layout.
    """
    folder = run_dir(pages.sparkSession, "page_wrappers")
    layouts = stored(find_layouts(pages, folder), f"{folder}/layouts")
    wrappers = stored(learn_wrappers(pages, layouts, folder), f"{folder}/wrappers")
    learned = wrappers.select("host", "layout", F.lit(True).alias("learned"))
    used = stored(layouts.join(learned, ["host", "layout"], "left")
                  .select("host", "shape", F.when(F.col("learned"), F.col("layout")).otherwise(F.col("main")).alias("layout"))
                  .join(learned, ["host", "layout"], "left_semi"), f"{folder}/used")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, reference, template = (batch.column(i).to_pylist() for i in (2, 3, 4))
            texts = [main_text(h or "", r, frozenset(t or ())) for h, r, t in zip(html, reference, template)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wrapped = (with_shape(pages).join(used, ["host", "shape"], "left").join(wrappers, ["host", "layout"], "left")
               .select("page_id", "url", "html", "reference", "template"))
    return wrapped.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, tables_root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
