"""Main text of web pages by composite text density.

A page becomes a tree of its block elements.  A node's composite density is
its characters per tag, lowered by the share of link text.  The node whose
children's densities add up highest holds the article; the lowest density on
the path from it to the body is the threshold that its neighbours must reach
to belong to it.  Elements that announce themselves as menus, footers, adverts,
comments and the like are left out from the start, unless they hold the article.

Defined cases: null and empty pages, and pages without text, give an empty
text; unclosed and stray tags are repaired as browsers do; a tag cut off at
the page's end is dropped; pages of any length are read whole; repeated rows
each count; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import read_table

# A comment, a tag with its attributes, a declaration, or a tag that the page's end cuts off.
# Quotes enclose a value only right after an equals sign; any others are part of a name.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>|</?[a-zA-Z][^>]*$", re.S
)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = set("script style textarea title noscript template iframe svg".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
# Elements inside a line of text; all others are blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that never belong to an article's text.
LEFT_OUT = RAW | set("head nav footer aside form button select option input object canvas audio video dialog menu".split())
# Words in class, id or role that mark what surrounds an article, whatever else the name says.
SURROUNDING = set(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead navbar newsletter popup promo sharing sidebar sponsor sponsored".split()
)
# Words that do so only in a name of these and of plain words for a block.
AROUND = SURROUNDING | set(
    "adv alert banner complementary contentinfo menu modal nav navigation notice notification promotion related replies reply "
    "search share social subscribe toolbar widget".split()
)
PLAIN = set("area articles bar block bottom box container global inner left links list outer posts right section site stories top wrap wrapper".split())
# Words that tell what a block has or lacks beside it, not what it is.
BESIDE = set("has no with without".split())
TEXT_BLOCKS = set("h1 h2 h3 h4 h5 h6 p".split())
# An open element that a new one of the same group ends.
ENDS = {t: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in group}
LISTS = set("ul ol dl table tbody thead select".split())


class Node:
    """A block element: its children and texts in page order, and counts over its subtree."""

    __slots__ = ("tag", "parent", "parts", "around", "tags", "link_tags", "chars", "link_chars", "density", "own_density")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.parts: list[Node | str] = []
        self.around = False  # named like something that surrounds an article
        self.tags = self.link_tags = self.chars = self.link_chars = 0
        self.density = self.own_density = 0.0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def names(attributes: str) -> set[str]:
    """Whole names in class, id and role."""
    return {name for value in NAMED.findall(attributes) for name in value.lower().strip("\"'").split()}


def named_around(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether a name tells of an article's surroundings; an article's headings and paragraphs never count."""
    if not attributes or tag in ("html", "body", "article", "main") or inside_article and tag in TEXT_BLOCKS:
        return False
    around = AROUND if inside_article else AROUND | {"header"}
    for name in names(attributes):
        words = set(re.split(r"[-_]+", name)) - {""}
        if words & SURROUNDING and not words & BESIDE or words & around and words <= around | PLAIN:
            return True
    return False


def left_out(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in LEFT_OUT or (tag == "header" and not inside_article):
        return True
    if not attributes:
        return False
    return tag == "article" and bool(names(attributes) & {"comment", "reply"}) or bool(HIDDEN.search(attributes))


def drop_surroundings(root: Node) -> None:
    """Take out the blocks named like surroundings, but none that holds the article.

    That is the longest article or main element and what holds most of its text,
    or else most of the page's text.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children())
    if not any(n.around for n in nodes):
        return
    sizes = {id(n): n.chars for n in nodes}
    for node in reversed(nodes):
        if node.parent:
            sizes[id(node.parent)] += sizes[id(node)]
    article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: sizes[id(n)], default=None)
    holders = {id(n) for n in nodes if not article and 2 * sizes[id(n)] > sizes[id(root)]}
    inside = [article] if article else []
    for node in inside:
        inside.extend(c for c in node.children() if 2 * sizes[id(c)] > sizes[id(article)])
        holders.add(id(node))
    while article:
        holders.add(id(article))
        article = article.parent
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.around or id(p) in holders]


def parse(page: str) -> Node:
    """The page's tree of blocks, without what is left out."""
    root = Node("body", None)
    node, stack = root, []  # open elements: (tag, node to return to, whether it is left out)
    opened: Counter[str] = Counter()
    hidden = links = at = 0

    def close(depth: int) -> None:
        nonlocal node, hidden, links
        while len(stack) > depth:
            tag, back, out = stack.pop()
            node = back
            opened[tag] -= 1
            hidden -= out
            links -= tag == "a"

    def say(text: str) -> None:
        if text and not hidden:
            text = html.unescape(text)
            node.parts.append(text)
            size = len(text) - text.count(" ") if text.strip() else 0
            node.chars += size
            node.link_chars += size * (links > 0)

    while mark := MARKUP.search(page, at):
        ending, tag = mark[1], (mark[2] or "").lower()
        say(page[at : mark.start()])
        at = mark.end()
        if not tag:
            continue
        if ending:
            if opened[tag]:
                close(next(n for n in range(len(stack) - 1, -1, -1) if stack[n][0] == tag))
            continue
        if tag == "br" or tag == "hr":
            say(" ")
        if not hidden:
            node.tags += 1
            node.link_tags += tag == "a"
        if tag in VOID or (mark[3] or "").endswith("/") and tag == "svg":
            continue
        if tag in ("html", "body"):
            continue
        if tag not in INLINE and opened["p"]:  # a new block ends an open paragraph
            for n in range(len(stack) - 1, -1, -1):
                if stack[n][0] == "p":
                    close(n)
                    break
                if stack[n][0] not in INLINE:
                    break
        if tag in ENDS and any(opened[t] for t in ENDS[tag]):
            for n in range(len(stack) - 1, -1, -1):
                if stack[n][0] in ENDS[tag]:
                    close(n)
                    break
                if stack[n][0] in LISTS:
                    break
        if tag in RAW:  # what looks like a tag in there is none
            end = RAW_ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        inside = opened["article"] > 0
        around = named_around(tag, mark[3], inside or opened["main"] > 0)
        out = left_out(tag, mark[3], inside)
        stack.append((tag, node, out))
        opened[tag] += 1
        hidden += out
        links += tag == "a"
        if (tag not in INLINE or around) and not hidden:
            child = Node(tag, node)
            child.around = around
            node.parts.append(child)
            node = child
    say(page[at:])
    drop_surroundings(root)
    return root


def composite_density(tags: int, link_tags: int, chars: int, link_chars: int, body_links: float) -> float:
    """Characters per tag, lowered by the share of link text."""
    tags = max(tags, 1)
    if not link_chars:
        return chars / tags
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + body_links * chars + math.e)
    ratio = chars / link_chars * tags / max(link_tags, 1)
    return chars / tags * math.log(max(ratio, 1.0)) / base


def measure(root: Node) -> list[Node]:
    """All nodes, parents first, with counts over their subtrees and the densities of subtree and own text."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children())
    own = [(n.tags - len(n.children()), n.link_tags, n.chars, n.link_chars) for n in nodes]
    for node in reversed(nodes):
        if node.parent:
            for count in ("tags", "link_tags", "chars", "link_chars"):
                setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
    body_links = root.link_chars / max(root.chars, 1)
    for node, counts in zip(nodes, own):
        node.density = composite_density(node.tags, node.link_tags, node.chars, node.link_chars, body_links)
        node.own_density = composite_density(*counts, body_links)
    return nodes


def density_sum(node: Node) -> float:
    """Densities of the children together; a node's own text counts as one more child."""
    return node.own_density + sum(c.density for c in node.children())


def main_blocks(page: str) -> list[str]:
    """Texts of the article's blocks in page order."""
    root = parse(page)
    nodes = measure(root)
    best = max(nodes, key=density_sum)  # of equals the outermost
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    article = next((n for n in reversed(path) if n.tag in ("article", "main")), best)
    on_path = {id(n) for n in path}
    blocks: list[str] = []
    line: list[str] = []
    todo: list[tuple[Node | str | None, bool]] = [(root, root is article)]  # None: a block ends
    while todo:
        part, whole = todo.pop()
        if isinstance(part, str):
            line += [part] * whole
            continue
        blocks.append("".join(line))
        line = []
        if part is None:
            continue
        todo.append((None, False))
        for child in reversed(part.parts):
            if isinstance(child, str):
                todo.append((child, whole))
            elif whole or id(child) in on_path or child.density >= threshold > 0:
                todo.append((child, whole or child is article or id(child) not in on_path))
    return [b for b in (" ".join(b.split()) for b in blocks) if b]


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text`` (blocks joined by a space) and ``n_chars``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([" ".join(main_blocks(page.as_py())) for page in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    found = rows.mapInArrow(extract, T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType())]))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
