"""Main-text extraction from web pages by tag-path ratios.

Every block of text has a root-to-leaf tag path. Per path, text length and punctuation are averaged over
its blocks, smoothed with neighbouring blocks in page order, fused into one score and compared with the
page's best path. Articles repeat a path with long, punctuated text; menus and notices do not. The scores
choose the element that holds the article; of that element, every block outside page furniture is kept.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.frames import with_values
from clicklens.sources.tables import read_table

#: Elements whose whole content is dropped before parsing, because it is not markup.
RAW = "script style textarea template noscript iframe svg annotation object"
#: Elements that are never part of an article.
ASIDE = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in class, id or role that name page furniture. Like in any English compound, the last word says what a thing
#: is: a "site-footer" is a footer, but a "share-price" is a price and "related-work" is work.
FURNITURE = (
    "ad ads advert advertisement adverts alert alerts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget"
).split()
#: Words that say where or in what form something stands, not what it is: a "comment-list" holds comments.
PLACES = (
    "area articles bar block body bottom box button buttons container content entry form group holder icons inner item "
    "items left links list main message outer page panel post posts right row section signup site slot stories text "
    "thread title top unit wrap wrapper"
).split()
#: Elements whose names say nothing about furniture: ids of headings repeat their text, and tables have header rows.
NAMELESS = frozenset("h1 h2 h3 h4 h5 h6 caption thead tbody tfoot tr th td pre code math".split())
BLOCK = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | ASIDE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second kind.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table article section div body main".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW.split())})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>][^\s<>]*)|[^<>])*+)>|<[!?][^<>]*>""",
    re.S | re.I,
)
MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)""", re.I)
KNOWN = "|".join(sorted(PLACES + FURNITURE, key=len, reverse=True))
#: A name that ends in a furniture word, places aside: the words before it, then the furniture word.
NAMED = re.compile(rf"(?:(.*)[_-]+)??((?:{'|'.join(PLACES)})?(?:{'|'.join(FURNITURE)}))(?:[_-]*(?:{KNOWN}|[0-9]+(?:x[0-9]+)?))*+")
HEADING = re.compile(r"\s*<(h[1-6])\b[^<>]*>(.{0,200}?)</\1\s*>", re.S | re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")
THRESHOLD = 0.3


def furniture(tag: str, marks: str, inside: bool) -> int:
    """2 for an element that is page furniture, 1 for one that may also wrap the page's text, else 0.

    ``inside`` the article, a header belongs to the article: it holds the title.
    """
    if tag in ("html", "body", "main", "article"):
        return 0
    if tag in ASIDE and tag != "form":
        return 0 if inside and tag == "header" else 2
    kind = int(tag == "form")
    for name in marks.split() if tag not in NAMELESS else []:
        match = NAMED.fullmatch(name.strip("_-")) if len(name) < 100 else None
        if match and not (inside and match[2].endswith("header")):
            kind = max(kind, 1 if match[1] or match[2] not in FURNITURE else 2)
    return kind


def titled(marks: str, rest: re.Match | None) -> bool:
    """Whether one of an element's names repeats the heading it starts with, as the names of an article's sections do.

    Reader comments may have such headings too, so they never count.
    """
    words = re.findall(r"\w+", html.unescape(re.sub("<[^<>]*>", "", rest[2])).lower()) if rest else []
    return len(words) > 1 and "comments" not in words and any(re.findall(r"[^\W_]+", name) == words for name in marks.split())


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int, tuple[int, ...]]]:
    """Each block of text outside page furniture: tag path, text, characters in links, and the path's element numbers.

    An element that holds ``main``, or a possible wrapper with most of the text, is no furniture.
    """
    found, parts, links, hidden = [], [], 0, 0
    stack: list[tuple[str, str, int, int]] = []  # tag, tag with its class, whether it is furniture, its number
    wrappers: set[int] = set()

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            unsure = [number for _, _, kind, number in stack if kind == 1]
            path = [(label, number) for tag, label, _, number in stack if tag in BLOCK]
            found.append((tuple(label for label, _ in path), text, links, tuple(number for _, number in path), unsure))
        parts.clear()
        links = 0

    def text_until(end: int) -> None:
        nonlocal links
        if end > at and not hidden:
            piece = html.unescape(page[at:end])
            parts.append(piece)
            if any(tag == "a" for tag, *_ in stack[-4:]):
                links += len(piece)

    def close(to: int) -> None:
        nonlocal hidden
        if any(tag in BLOCK for tag, *_ in stack[to:]):
            flush()
        hidden -= sum(kind == 2 for _, _, kind, _ in stack[to:])
        del stack[to:]

    def open_element(kinds: tuple[str, ...]) -> int | None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in kinds:
                return i
            if stack[i][0] in SCOPES:
                return None
        return None

    at = 0
    for token in TOKEN.finditer(page):
        text_until(token.start())
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
        elif tag == "br":
            parts.append(" ")
        elif tag in VOID:
            if tag == "hr":
                flush()
        else:
            ended = open_element(("p",)) if tag in BLOCK else None
            if ended is None and tag in ENDS:
                ended = open_element(ENDS[tag])
            if ended is not None:
                close(ended)
            if tag in BLOCK:
                flush()
            marks = " ".join(m.strip("\"'") for m in MARKS.findall(token[4])).lower() if token[4] else ""
            if tag == "main":
                wrappers.update(number for *_, number in stack)
                stack[:] = [(name, label, 0, number) for name, label, _, number in stack]
                hidden = 0
            inside = any(name in ("article", "main") for name, *_ in stack)
            kind = furniture(tag, marks, inside) if not any(name in ("pre", "code") for name, *_ in stack) else 0
            if kind == 1 and inside:  # what stands inside the article can't wrap it
                kind = 0 if tag != "form" and titled(marks, HEADING.match(page, at)) else 2
            stack.append((tag, f"{tag}.{marks}" if marks else tag, kind, at))
            hidden += kind == 2
    text_until(len(page))
    flush()
    held = defaultdict(int)
    for _, text, links, _, unsure in found:
        for number in [0, *unsure]:
            held[number] += max(0, len(text) - links)
    wrappers.update(number for number, size in held.items() if 2 * size > held[0])
    return [block for *block, unsure in found if wrappers.issuperset(unsure)]


def main_text(page: str | None) -> str:
    """The page's article, one line per block; empty for null, empty or text-free pages."""
    found = blocks(page or "")
    if not found:
        return ""
    tags = lambda path: [label.split(".")[0] for label in path]
    articles = [numbers[tags(path).index("article")] if "article" in tags(path) else None for path, _, _, numbers in found]
    if any(articles):
        found, articles = [b for b, a in zip(found, articles) if a], [a for a in articles if a]
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text, links, _ in found:
        entry = sums[path]
        entry[0] += max(0, len(text) - links)
        entry[1] += len(PUNCTUATION.findall(text))
        entry[2] += 1
    fused = {path: log2(1 + chars / n) + log2(1 + marks / n) for path, (chars, marks, n) in sums.items()}
    row = [fused[path] for path, *_ in found]
    row = [row[0], *row, row[-1]]
    smooth = defaultdict(float)
    for i, (path, *_) in enumerate(found):
        smooth[path] += (row[i] + 2 * row[i + 1] + row[i + 2]) / 4 / sums[path][2]
    best = max(smooth.values())
    good = [smooth[path] >= THRESHOLD * best for path, *_ in found]
    if any(articles):
        whole = {article for article, passed in zip(articles, good) if passed}
    else:
        whole = {
            numbers[-2] for path, _, _, numbers in found
            if smooth[path] == best and len(path) > 1 and tags(path)[-2] not in ("html", "body")
        }
    return "\n".join(text for (_, text, _, numbers), passed in zip(found, good) if passed or not whole.isdisjoint(numbers))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points; same-named columns are replaced.

    Null and empty pages, and pages without text, have an empty text. Repeated rows stay, each with its text.
    """

    def start():
        def both(page: str | None) -> tuple[str, int]:
            text = main_text(page)
            return text, len(text)

        return both

    return with_values(pages, column, {"text": pa.string(), "n_chars": pa.int64()}, start)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every stored page: page_id, url, text, n_chars."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
