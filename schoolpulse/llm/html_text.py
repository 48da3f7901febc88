"""The main text of web pages, by a style tree of each site.

All pages of a host are laid over each other by the names of their nested
containers. A container whose contents and whose presentation (the elements it
is made of) are new on nearly every page has a high entropy and is important;
one that repeats a few all over the site is part of its template. Until pages
have shown that, a prior stands in: an article is taken to be important, other
containers to be rather so. It fades as pages are added, so small sites need no
rule of their own. Equal pages count once.

Some things are no main text however new they are: menus, adverts, forms and
reader comments. Their tags and class names tell, and they never stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.sources.sinks import cut_lineage

UNIMPORTANT = 0.4
"""Importance below which a container is template."""
PRIOR, PRIOR_PAGES = 0.6, 4
"""Importance of a container that no page has told about, and how many pages it takes to weigh as much."""
ARTICLE_SHARE = 0.5
"""Weight of the mark of an article against all pages that have it."""
CONTENT_SHARE = 0.75
"""Share of the contents in the importance; the rest is that of the presentation."""
FORM_WORDS = 25
"""Words outside fields and labels from which a form is a page with a form around it."""
BROADCAST_BYTES = 16 << 20

# Elements that end a block of text.
BLOCKS = set("""address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol option p pre section select
summary table tbody td template textarea tfoot th thead title tr ul video""".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements that never hold main text.
DROPPED = set("""head script style noscript template iframe object svg canvas audio video map button select option textarea input
label fieldset nav menu aside footer dialog title noembed noframes""".split())
# Words in class names, ids and roles of containers that hold no main text.
ROLES = set("""ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promoted banner
billboard menu menubar nav navbar navigation breadcrumb breadcrumbs sidebar aside complementary footer contentinfo masthead topbar toolbar
cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search form
comment comments commentlist disqus replies reply respond discussion share sharing social related recommended pagination pager widget
copyright disclaimer hidden""".split())
# Words that say nothing about what a container holds.
NEUTRAL = set("""area bar block body bottom box button buttons col column container content footer group head header holder inner item left
link links list main outer page panel right row section site slot top unit widget wrap wrapper""".split())
CONTAINERS = set("div section ul ol dl table main article nav aside header footer form".split())
# Open elements that a new element of the same kind closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|itemprop|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/"'>]|\Z)""", re.I)


@dataclass
class Node:
    """An element, with its texts and elements in order."""

    tag: str
    path: str = ""
    names: frozenset[str] = frozenset()
    aside: bool = False
    children: list[Node | str] = field(default_factory=list)

    def text(self, drop: Callable[[Node], bool]) -> list[str]:
        """Texts below this node, with a blank where a block begins or ends."""
        out, waiting = [], [self]
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                out.append(item)
            elif item is self or not drop(item):
                edge = [" "] if item.tag in BLOCKS else []
                waiting += [*edge, *reversed(item.children), *edge]
        return out


def parse(page: str) -> Node:
    """The tree of a page; unclosed, misplaced and cut-off elements are closed where their parent ends."""
    root = Node("html")
    stack, at = [root], 0
    while True:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else None]
        if text:
            if found is None and (cut := re.search(r"<[a-zA-Z/!][^>]*\Z", text)):
                text = text[: cut.start()]  # the page ends inside a tag
            stack[-1].children.append(html.unescape(text))
        if found is None:
            return root
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in ("html", "body") and not found[1]:
            continue
        if found[1]:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag), 0)
            if depth and not (tag not in CONTAINERS and any(x.tag in CONTAINERS for x in stack[depth + 1 :])):
                del stack[depth:]
            continue
        closing = CLOSES.get(tag, {"p"} if tag in BLOCKS and tag != "br" else set())
        for n in range(len(stack) - 1, 0, -1):
            if stack[n].tag in closing:
                del stack[n:]
                break
            if stack[n].tag in CONTAINERS or stack[n].tag in BLOCKS:
                break
        marks = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(found[3])} if found[3] else {}
        labels = [re.findall("[a-z]+", label) for k in ("class", "id", "role") for label in marks.get(k, "").split()]
        names = frozenset(w for words in labels for w in words)
        aside = "hidden" in marks or marks.get("aria-hidden") == "true" or any(map(names_aside, labels))
        if marks.get("itemprop") == "articlebody":
            names |= {"articlebody"}
        node = Node(tag, stack[-1].path, names, aside)
        if tag in CONTAINERS:
            node.path += f"/{tag}" + "".join(f".{n}" for n in sorted(names))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            if tag not in DROPPED:
                node.children.append(page[at : end.start() if end else None])
            at = end.end() if end else len(page)
        elif tag not in VOID and not found[3].endswith("/"):
            stack.append(node)


def names_aside(words: list[str]) -> bool:
    """Whether a class, id or role (its words) names something other than main text, as site-menu does and share-price-report doesn't."""
    telling = [w for w in words if w in ROLES or w not in NEUTRAL]
    return 2 * sum(w in ROLES for w in telling) >= max(1, len(telling))


def is_template(node: Node) -> bool:
    """Whether the tag or a name of an element tells that it holds no main text."""
    if node.tag == "form" and len("".join(node.text(lambda n: n.tag in DROPPED or n.aside)).split()) < FORM_WORDS:
        return True
    return node.tag in DROPPED or node.tag not in ("main", "article") and node.aside


def is_article(node: Node) -> bool:
    """Whether an element is marked as the main text."""
    return node.tag in ("main", "article") or "articlebody" in node.names or node.names == {"main"}


def main_text(root: Node, unimportant: frozenset[str] | set[str]) -> str:
    """Main text of a page without the containers whose paths are listed."""

    def drop(node: Node) -> bool:
        return is_template(node) or node.path in unimportant and node.tag in CONTAINERS

    articles, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag == "article" or is_article(node) and not _holds_article(node):
            if not node.aside and node.path not in unimportant:
                articles.append(node)
        elif node is root or not is_template(node):
            waiting += [c for c in reversed(node.children) if isinstance(c, Node)]
    if articles:
        return " ".join("".join(t for a in articles for t in (" ", *a.text(drop))).split())
    return " ".join("".join(root.text(lambda n: drop(n) or n.tag == "header")).split())


def _holds_article(node: Node) -> bool:
    waiting = [c for c in node.children if isinstance(c, Node)]
    while waiting:
        node = waiting.pop()
        if node.tag == "article" and not node.aside:
            return True
        if not is_template(node):
            waiting += [c for c in node.children if isinstance(c, Node)]
    return False


def style_tree(pages: DataFrame) -> DataFrame:
    """Containers of each host, merged over its pages (host, html): host, path, pages, content, presentation, importance.

    `content` and `presentation` are entropies as shares of the greatest
    possible one: near 1 if every page has its own, 0 if all pages repeat one.
    They are means of Shannon's, by which a few odd pages don't make a template
    important, and Hartley's, by which many copies of one story don't make a
    template of it. Equal pages of a host count once.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for host, page, number in zip(*(batch.column(c).slice(at, 256).to_pylist() for c in ("host", "html", "page")), strict=True):
                    inside: dict[str, tuple[list[str], list[str], list[bool]]] = {}
                    waiting = [parse(page)]
                    while waiting:
                        node = waiting.pop()
                        below = [c for c in node.children if isinstance(c, Node)]
                        if node.tag in CONTAINERS:
                            text, shape, marked = inside.setdefault(node.path, ([], [], []))
                            text += node.text(lambda n: n.tag in RAW)
                            shape += [c.tag for c in below] + ["."]
                            marked.append(is_article(node))
                        waiting += below if not is_template(node) else []
                    out += [(host, number, path, any(marked), " ".join("".join(text).split()), " ".join(shape)) for path, (text, shape, marked) in inside.items()]
                rows = zip(*out, strict=True) if out else [()] * 6
                kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["host", "page", "path", "marked", "content", "shape"])

    features = F.array(*[F.struct(F.lit(kind).alias("kind"), F.xxhash64(kind).alias("value")) for kind in ("content", "shape")])
    seen = (pages.select("host", "html", F.xxhash64("html").alias("page"))
            .mapInArrow(contents, "host string, page long, path string, marked boolean, content string, shape string")
            .select("host", "path", "page", "marked", features.alias("features")).dropDuplicates(["host", "path", "page"]))
    same = seen.select("host", "path", "marked", F.inline("features")).groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"), F.max("marked").alias("marked"))
    most = F.log(F.sum("n"))
    entropy = (1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * most) + F.log(F.count("*")) / most) / 2
    total = same.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.max("marked").alias("marked"), F.when(F.sum("n") > 1, entropy).alias("entropy"))
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("entropy")))
    merged = total.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("marked").alias("marked"), of("content").alias("content"), of("shape").alias("presentation"))
    found = CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.col("presentation")
    prior = F.when(F.col("marked"), 1.0).otherwise(PRIOR)
    weight = F.when(F.col("marked"), ARTICLE_SHARE * F.col("pages")).otherwise(PRIOR_PAGES)
    importance = F.coalesce((prior * weight + found * F.col("pages")) / (weight + F.col("pages")), prior)
    return merged.select("host", "path", "pages", "content", "presentation", importance.alias("importance"))


def extract_text(pages: DataFrame, html_column: str = "html", url_column: str = "url", text_column: str = "text") -> DataFrame:
    """Add the main text of each page as `text_column`; all other columns stay.

    Character references are decoded, white space becomes single blanks, and
    blocks are joined in page order. A null or empty page has an empty text.
    Pages without a url form a site of their own.
    """
    pages = pages.drop(text_column)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    tree = style_tree(pages.select(host.alias("host"), F.col(html_column).alias("html")).where("html is not null"))
    template = cut_lineage(tree.where(F.col("importance") < UNIMPORTANT)
                           .groupBy(F.col("host").alias("_host")).agg(F.array_sort(F.collect_set("path")).alias("_template")))
    size = template.agg(F.coalesce(F.sum(F.length(F.concat_ws(" ", "_template")) + 64), F.lit(0))).first()[0]
    if size <= BROADCAST_BYTES:
        template = F.broadcast(template)
    joined = pages.withColumn("_host", host).join(template, "_host", "left").drop("_host")
    schema = pages.withColumn(text_column, F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = []
                for page, paths in zip(part.column(html_column).to_pylist(), part.column("_template").to_pylist(), strict=True):
                    root = parse(page or "")
                    # A page that is all template, as on a site that repeats one page, keeps its text.
                    texts.append(main_text(root, set(paths or ())) or main_text(root, set()))
                yield part.drop_columns(["_template"]).append_column(text_column, pa.array(texts, pa.string()))

    return joined.mapInArrow(extract, schema)
