"""The main text of web pages by composite text density.

A page is read into a tree of elements. Elements whose tag, role or class says that they are no
part of an article (menus, adverts, forms, comments and so on) are left out. For each other element
the density is its characters per tag, lowered by the share of both that belongs to links. The
element whose children have the largest sum of densities is the article's core. The text is that of
the whole article or main element around the core, or else of the content block that holds it, so
headings, short paragraphs and lists beside the core stay.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>",
    re.IGNORECASE | re.DOTALL,
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
# An opening tag of the first kind ends an open element of the second, within the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
PARAGRAPH_INSIDE = {"button", "td", "th", "li", "div", "article", "section", "body", "blockquote"}

# Parts of a page that are no part of its article.
LEFT_OUT_TAGS = set("nav footer aside form button select dialog menu head object canvas".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|sponsored|sponsor|promo|promotions?|banner|cookies?|consent|gdpr"
    r"|notices?|notifications?|alert|sidebar|side-bar|aside|widget|menu|nav|navbar|navigation|breadcrumbs?|toolbar"
    r"|footer|foot|site-header|page-header|masthead|comments?|commentlist|disqus|replies|respond|related|recommended"
    r"|share|sharing|social|subscribe|newsletter|signup|login|popup|modal|overlay|pagination|pager|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Reader comments have few links, so their names count wherever they stand.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
# An element of these tags is text of the article around it, whatever its class or id says: an id is
# often only the place that a link leads to.
TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p".split()) | INLINE
# has-sidebar or content-with-menu names a layout, not the part itself.
LAYOUT_NAMES = re.compile(r"(?:(?<=[\s_-])|^)(?:has|with|no)[_-]\S*", re.IGNORECASE)
ATTRIBUTE = re.compile(
    r"""(?<![^\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++))|(?=[\s/]|$))""", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    left_out: bool
    link: bool
    by_name: bool = False  # left out for its id alone, so only if it is mostly links or not in an article
    parts: list = field(default_factory=list)  # texts, and indices of child elements
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def left_out_reason(tag: str, attributes: str, in_article: bool) -> str:
    """What says that an element is no part of an article: "kind" for its tag, role or class, "id" for
    its id alone; empty if nothing does."""
    if tag in LEFT_OUT_TAGS or tag == "header" and not in_article:
        return "kind"
    if "=" not in attributes and "hidden" not in attributes.lower():
        return ""
    found = ""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in LEFT_OUT_ROLES:
            return "kind"
        if name in ("class", "id") and tag not in ("html", "body", "article", "main") and LEFT_OUT_NAMES.search(LAYOUT_NAMES.sub("", value)):
            if in_article and tag in TEXT_TAGS:
                continue
            if name == "class" or COMMENT_NAMES.search(value):
                return "kind"
            found = "id"
    return found


class OpenElements:
    """The elements that are open at a place of the page, and the depths at which each tag is.

    Every step takes the same time, however deep the page."""

    def __init__(self):
        self.stack = [(0, "body")]
        self.depths: dict[str, list[int]] = {"body": [0]}
        self.blocks = [0]

    def __contains__(self, tag: str) -> bool:
        return bool(self.depths.get(tag))

    def open(self, element: int, tag: str) -> None:
        self.depths.setdefault(tag, []).append(len(self.stack))
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append((element, tag))

    def innermost(self, tags: set[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def close(self, tags: set[str], barrier: int) -> None:
        """Ends the innermost element of one of the tags and all within it, if it lies deeper than
        the barrier."""
        depth = self.innermost(tags)
        while depth > barrier and len(self.stack) > depth:
            _, tag = self.stack.pop()
            self.depths[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()


def parse(page: str) -> list[Element]:
    """The page's elements in page order, the body first. Missing end tags are implied."""
    elements = [Element("body", -1, False, False)]
    opened = OpenElements()
    done, rest_is_text = 0, True

    def add_text(text: str) -> None:
        if text:
            elements[opened.stack[-1][0]].parts.append(html.unescape(text) if "&" in text else text)

    # No tag ends after the last ">". Up to there each "<" of a tag has its end, so none is searched in vain.
    for token in TOKEN.finditer(page, 0, page.rfind(">") + 1):
        add_text(page[done : token.start()])
        done = token.end()
        rest_is_text = token["open_comment"] is None and token["open_raw"] is None
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if token["end"]:
            opened.close({tag}, opened.blocks[-1] if tag in INLINE else 0)
            continue
        if tag in VOID:
            elements[opened.stack[-1][0]].parts.append(" " if tag in ("br", "hr") else "")
            continue
        if tag in ENDS:
            ended, within = ENDS[tag]
            opened.close(ended, opened.innermost(within))
        elif tag not in INLINE:
            opened.close({"p"}, opened.innermost(PARAGRAPH_INSIDE))
        parent = opened.stack[-1][0]
        reason = left_out_reason(tag, token["attributes"], "article" in opened or "main" in opened)
        elements[parent].parts.append(len(elements))
        elements.append(Element(tag, parent, bool(reason), elements[parent].link or tag == "a", reason == "id"))
        if not token["attributes"].endswith("/"):
            opened.open(len(elements) - 1, tag)
    if rest_is_text:
        add_text(page[done:])
    settle_left_out(elements)
    return elements


def settle_left_out(elements: list[Element]) -> None:
    """Keeps what holds the page's content, whatever its name, and leaves out all below the rest.

    The content is the main element or article with the most text; a page without one has it in the
    elements that hold more than half of all text. Inside the content an id alone leaves out only what
    is mostly links."""
    chars = [sum(len(x.strip()) for x in element.parts if isinstance(x, str)) for element in elements]
    links = [n if element.link else 0 for n, element in zip(chars, elements)]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        links[elements[i].parent] += links[i]
    content = max((i for i, x in enumerate(elements) if x.tag in ("main", "article")), key=lambda i: (chars[i], -i), default=None)
    if content is None:
        kept = {i for i, n in enumerate(chars) if 2 * n > chars[0]}
    else:
        kept = set()
        while content >= 0:
            kept.add(content)
            content = elements[content].parent
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = element.tag in ("main", "article") or element.parent >= 0 and inside[element.parent]
        if element.by_name and inside[i] and 2 * links[i] <= chars[i]:
            element.left_out = False
        element.left_out = i not in kept and (element.left_out or element.parent >= 0 and elements[element.parent].left_out)


def measure(elements: list[Element]) -> None:
    """Characters, tags and densities of each element, from the innermost outwards."""
    for element in reversed(elements):
        if element.left_out:
            continue
        element.chars += sum(len(x.strip()) for x in element.parts if isinstance(x, str))
        if element.link:
            element.link_chars = element.chars
        if element.parent >= 0:
            parent = elements[element.parent]
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags + (element.tag == "a")
    body = elements[0]
    body_links = body.link_chars / max(body.chars, 1)
    for element in elements:
        c, t, lc, lt = element.chars, max(element.tags, 1), element.link_chars, element.link_tags
        if c and not element.left_out:
            base = log(c * lc / max(c - lc, 1) + body_links * c + e)
            element.density = c / t * log(1 + c / max(lc, 1) * t / max(lt, 1)) / log(base + e - 1)
            if element.parent >= 0:
                elements[element.parent].density_sum += element.density
    for element in elements:
        element.density_sum = element.density_sum or element.density


def text_of(elements: list[Element], i: int, out: list[str]) -> None:
    """Appends the texts below an element, with a space around each block."""
    todo = [i]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not elements[part].left_out:
            gap = "" if elements[part].tag in INLINE else " "
            todo += [gap, *reversed(elements[part].parts), gap]


def content_block(elements: list[Element]) -> int:
    """The outermost article or main element around the core. Without one, the largest element
    around it that adds no more text in links than other text."""
    core = max((i for i, x in enumerate(elements) if not x.left_out), key=lambda i: (elements[i].density_sum, -i))
    named, block, i = -1, core, core
    while i >= 0:
        if elements[i].tag in ("article", "main"):
            named = i
        links = elements[i].link_chars - elements[block].link_chars
        if 2 * links <= elements[i].chars - elements[block].chars:
            block = i
        i = elements[i].parent
    return named if named >= 0 else block


def main_text(page: str | None) -> str:
    """The text of the page's article, white space as single spaces; empty for NULL or no text."""
    if not page:
        return ""
    elements = parse(page)
    measure(elements)
    out: list[str] = []
    text_of(elements, content_block(elements), out)
    return " ".join("".join(out).split())


@F.arrow_udf(StringType())
def extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py()) for x in pages], pa.string())


def with_main_text(pages: DataFrame, into: str = "text", html: str = "html") -> DataFrame:
    """``pages`` with the article's text in column ``into``. NULL and pages without text give the
    empty text. Each row is read alone, so repeated rows get the same text; of parts that are equally
    dense the first is the core."""
    return pages.withColumn(into, extract(F.col(f"`{html}`")))
