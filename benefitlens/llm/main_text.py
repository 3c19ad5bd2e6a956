"""Main text of web pages by the distribution of text over blocks of lines.

Markup is stripped so that each block element gives one line. Text lengths are summed
over a sliding window of lines. The text surges where such a sum first reaches a bound
and dives after the last window that does; the lines in between are the main text. Lines
in menus, footers, forms and the like weigh nothing and are left out. Where a page marks
its article, lines outside it weigh nothing either, and any line inside counts as surge.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.sources.tables import read_table

WINDOW_LINES = 3
#: Characters in a window from which text counts as running text on a page that marks no article.
SURGE_CHARS = 80

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|select|svg|math|iframe|object|title)
        (?=[\s/>])[^>]*>(?:.*?</(?P=raw)\s*>|.*\Z)
      | <(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:"[^"]*"|'[^']*'|[^>"'])*+)>
      | <[a-z/!?][^>]*(?:>|\Z)""", re.X | re.S | re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label "
    "mark meter nobr output picture q rp rt ruby s samp small source span strike strong sub sup "
    "td th time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACED = frozenset("br td th".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noframes".split())
_ROWS = "tbody tfoot thead"
#: Elements that may lack an end tag, and the tags that then end them by starting.
_ENDED_BY = {name: frozenset(by.split()) for name, by in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": f"tr {_ROWS}", "td": f"td th tr {_ROWS}",
    "th": f"td th tr {_ROWS}", "tbody": _ROWS, "tfoot": _ROWS, "thead": _ROWS,
    "p": "address article aside blockquote center details dialog dir div dl fieldset figcaption "
         "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dt dd main menu nav ol p pre search "
         "section summary table ul"}.items()}
_ARTICLE = frozenset(("article", "main"))
_OTHER = frozenset("nav footer aside form menu dialog button fieldset".split())
_ROLES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|)(?<![a-z])(?:
        ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|
        contentinfo|cookies?|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|
        newsletter|notice|pagination|popup|promo|related|search|share|sharing|sidebar|social|
        sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])""", re.X | re.I)


def _ends(skipped: str, inside: list[str], name: str, end: bool) -> bool:
    """Whether a tag ends an element that may lack its end tag; ``inside`` are those open in it."""
    if not end:
        if not inside and name in _ENDED_BY[skipped]:
            return True
        if name not in _INLINE | _VOID and name not in _ENDED_BY:
            inside.append(name)
        return False
    if name in inside:
        while inside.pop() != name:
            pass
        return False
    if name in _ENDED_BY:
        return not inside and (name == skipped or name != "p")
    return name not in _INLINE | _VOID


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """Text of each block outside of page furniture, its characters in links, if in the article."""
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = at = articles = 0
    in_link, skipped, depth = False, "", 0
    inside: list[str] = []

    def close():
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, linked, articles > 0))
        text.clear()
        linked = 0

    for tag in _TOKEN.finditer(page):
        if skipped == "head" and page[at:tag.start()].strip():
            skipped = ""
        if not skipped and tag.start() > at:
            text.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if skipped == "head" and name not in _IN_HEAD:
            skipped = ""
        elif skipped in _ENDED_BY and _ends(skipped, inside, name, bool(tag["end"])):
            own, skipped = tag["end"] and name == skipped, ""
            if own:
                continue
        elif skipped in _ENDED_BY:
            continue
        if skipped:
            if name == skipped and name not in _VOID:
                depth += -1 if tag["end"] else 1
                if not depth:
                    skipped = ""
            continue
        if name == "a":
            in_link = not tag["end"]
        if name in _INLINE:
            if name in _SPACED:
                text.append(" ")
        else:
            close()
        if name in _ARTICLE:
            articles = max(0, articles + (-1 if tag["end"] else 1))
        elif not tag["end"] and name not in _VOID and name != "body" and (
                name in _OTHER or name == "head" or name == "header" and not articles
                or "=" in tag["more"] and _ROLES.search(tag["more"])):
            skipped, depth = name, 1
            inside.clear()
    if not skipped or skipped == "head":
        text.append(page[at:])
    close()
    return lines


def surge_and_dive(lengths: list[int], least: int, width: int = WINDOW_LINES) -> tuple[int, int]:
    """First and last-but-one line of the stretch between the first and the last dense window.

    A window is dense if its lengths sum to ``least`` or more. Without any, all lines are kept.
    """
    dense = [i for i in range(max(1, len(lengths) - width + 1))
             if sum(lengths[i:i + width]) >= least]
    if not dense:
        return 0, len(lengths)
    first, last = dense[0], min(dense[-1] + width, len(lengths))
    while first < last and not lengths[first]:
        first += 1
    while last > first and not lengths[last - 1]:
        last -= 1
    return first, last


def main_text(page: str | None) -> str:
    """The page's main text, one line for each block; empty for a null or textless page."""
    lines = _lines(page or "")
    if any(inside for _, _, inside in lines):
        lengths = [len(line) if inside else 0 for line, _, inside in lines]
        first, last = surge_and_dive(lengths, 1)
        kept = [line for line, _, inside in lines[first:last] if inside]
    else:
        lengths = [0 if 2 * linked > len(line) else len(line) for line, linked, _ in lines]
        first, last = surge_and_dive(lengths, SURGE_CHARS)
        kept = [line for line, _, _ in lines[first:last]]
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.blocks(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def main_text_table(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page below ``base``."""
    return extract(read_table(spark, base, "pages"))
