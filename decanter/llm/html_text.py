"""Extract the main text of web pages with two passes of block rules.

The first pass decides each block on its own: markup that names its purpose, link
density, length and stop-word density.  The second gives short blocks the label of the
nearest decided block in the same part of the page; a long one with few stop words is
text if either neighbour is.  Short blocks in a part without a decided one are text only
if they are headings, or if no other part has any text.  Where the page's language has no
stop words here, long blocks are text by their length.

Defined results: a null or empty page has an empty text; broken and unclosed markup
is read as browsers do, up to the end of the page; rows that repeat a page give a
result each; other columns play no part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be been but by can do for from had has have he her his how i if in into
is it its more my no not of on one or our she so some such than that the their them then there these they this to up
was we were what when which who will with would you your
als am auch auf aus bei bin bis das dass dem den der des die doch du ein eine einem einen einer er es für haben hat
ich ihr im ist man mit nach nicht noch nur oder sich sie sind so um und uns von vor war was wie wir wird zu zum zur
au aux avec ce ces cette dans de du elle en est et être il ils je la le les leur lui mais ne nous on ont ou par pas
plus pour qu que qui sa sans se ses son sont sur un une vous y
al como con del el ella ellos entre era esta este ha hay las lo los más me mi muy nos o para pero por porque se ser
si sin sobre su sus también tiene una uno ya
""".split())
#: Blocks with at least this many characters are judged by their stop words.
LONG = 70
#: Share of stop words from which a long block is text.
STOP_DENSITY = 0.15
#: Share of a block's characters in links from which it is navigation.
LINK_DENSITY = 0.4

#: Elements that run to the end of the page if nothing closes them.
RAW = frozenset("script style template iframe title textarea".split())
#: Elements that hide their content only once they are closed.
HIDDEN = frozenset("noscript object svg math select button canvas audio video".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog header".split())
#: Words of class, id and role that mark what isn't the article.
BOILERPLATE_NAMES = frozenset("""ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
notices overlay pagination popup promo promoted promotion related replies search share sharing sidebar signup skip social
sponsor sponsored subscribe toolbar widget""".split())

#: Words that say where something is or how it is laid out.  A name of several words marks boilerplate
#: only if the others are of these: "site-header" and "share-buttons" do, "has-sidebar" and "social-history" don't.
LAYOUT_NAMES = frozenset("""area aside bar block body bottom box btn button buttons c column container content fixed form
global group heading icon icons id inner item items js label left letter link links list m main message mobile o outer page
panel policy posts primary region right row secondary section site slot sticky stories text thread title top u unit widget
wrap wrapper wp""".split())

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)(%s)\b[^>]*>" % "|".join(sorted(RAW | HIDDEN)), re.S | re.I)
_RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<[a-z/!?][^>]*\Z""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def _boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("body", "html"):
        return False
    for name in " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        marks = words & BOILERPLATE_NAMES
        if marks and words <= BOILERPLATE_NAMES | LAYOUT_NAMES and not (in_article and marks == {"header"}):
            return True
    return False


def _visible(page: str) -> str:
    """The page without comments and hidden elements."""
    hidden: list[tuple[int, int]] = []
    opened: dict[str, list[int]] = {name: [] for name in HIDDEN}
    at = 0
    while tag := _HIDDEN.search(page, at):
        start, at, name = tag.start(), tag.end(), (tag[2] or "").lower()
        # Only drawings and formulas, and what is in them, can close themselves.
        empty = tag[0].endswith("/>") and (name in ("svg", "math") or opened["svg"] or opened["math"])
        if name in RAW and not tag[1] and not empty:
            end = _RAW_ENDS[name].search(page, at)
            at = end.end() if end else len(page)
        elif name in HIDDEN and not empty:
            if not tag[1]:
                opened[name].append(start)
            elif opened[name]:
                start = opened[name].pop()
                while hidden and hidden[-1][0] >= start:
                    hidden.pop()
        hidden.append((start, at))
    pieces, last = [], 0
    for start, end in hidden:
        pieces.append(page[last:start])
        last = end
    return " ".join([*pieces, page[last:]])


def _discarded(found: list[tuple[str, int, tuple[int, int, int, bool]]], marks: list[int]) -> list[bool]:
    """Whether markup calls each block boilerplate; marks has the next outer boilerplate element of each.

    If no article has text outside boilerplate, the marks are of wrappers: then they don't reach
    into articles, nor count on an element with most of the page's text.
    """
    sizes = [len(text) if linked <= LINK_DENSITY * len(text) else 0 for text, linked, _ in found]
    if any(size and in_article and not mark for size, (_, _, (_, mark, _, in_article)) in zip(sizes, found)):
        return [place[1] > 0 for _, _, place in found]
    held = [0] * len(marks)
    for size, (_, _, place) in zip(sizes, found):
        held[place[1]] += size
    for mark in range(len(marks) - 1, 0, -1):
        held[marks[mark]] += held[mark]
    # What is around an element with most of the text has most of it too.
    reaching = [inner if in_article else mark for _, _, (_, mark, inner, in_article) in found]
    return [mark > 0 and 2 * held[mark] <= held[0] for mark in reaching]


def blocks(page: str) -> list[tuple[str, int, bool, int, bool]]:
    """(text, characters in links, whether markup calls it boilerplate, part of the page, heading) per block."""
    page = _visible(page)
    found: list[tuple[str, int, tuple[int, int, int, bool]]] = []
    # Part, innermost boilerplate element, the same up to the innermost article, whether in an article.
    place = outside = (0, 0, 0, False)
    open_tags: list[tuple[str, tuple[int, int, int, bool]]] = []
    headings: list[bool] = []
    parts, marks, links, linked, text = 0, [0], 0, 0, []

    def close() -> None:
        nonlocal linked
        if plain := " ".join(html.unescape("".join(text)).split()):
            found.append((plain, linked, place))
            headings.append(bool(open_tags) and re.fullmatch("h[1-6]", open_tags[-1][0]) is not None)
        text.clear()
        linked = 0

    at = 0
    for tag in _TAG.finditer(page):
        if piece := page[at : tag.start()]:
            text.append(piece)
            linked += links and len(piece.strip())
        at = tag.end()
        closing, name, attributes = tag[1] or tag[4], (tag[2] or tag[5] or "").lower(), tag[3] or tag[6]
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            close()
            if name == "p" or name in VOID:
                continue
            if closing:
                if any(name == x[0] for x in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
            else:
                part, mark, inner, in_article = place
                own, article = _boilerplate(name, attributes, in_article), name in ("article", "main")
                if own or article:
                    parts += 1
                    part, inner = parts, 0 if article else inner
                if own:
                    marks.append(mark)
                    mark = inner = len(marks) - 1
                open_tags.append((name, (part, mark, inner, in_article or article)))
            links = 0
            place = open_tags[-1][1] if open_tags else outside
    text.append(page[at:])
    close()
    bad = _discarded(found, marks)
    return [(plain, linked, out, place[0], heading) for (plain, linked, place), out, heading in zip(found, bad, headings)]


def main_text(page: str | None) -> str:
    """The article's blocks, one a line."""
    found = blocks(page or "")
    labels: list[bool | None] = []
    long, stops, words_seen = [], 0, 0
    for text, linked, bad, *_ in found:
        if bad or linked > LINK_DENSITY * len(text):
            labels.append(False)
            continue
        words = _WORD.findall(text.lower())
        stop = sum(w in STOP_WORDS for w in words)
        if len(text) >= LONG:
            long.append(len(labels))
            stops += stop
            words_seen += len(words)
        labels.append(True if len(text) >= LONG and stop >= STOP_DENSITY * len(words) else None)
    if stops < STOP_DENSITY * words_seen:
        for i in long:
            labels[i] = True
    # The nearest decided block before and after each block, in its own part of the page.
    before, after = [None] * len(found), [None] * len(found)
    for order, near in ((range(len(found)), before), (range(len(found) - 1, -1, -1), after)):
        last: dict[int, int] = {}
        for i in order:
            near[i] = last.get(found[i][3])
            if labels[i] is not None:
                last[found[i][3]] = i
    kept, some = [], any(labels)
    for i, (text, _, _, _, heading) in enumerate(found):
        label = labels[i]
        if label is None:
            near = [(abs(i - j), not labels[j]) for j in (before[i], after[i]) if j is not None]
            if len(text) >= LONG:
                label = not near or not all(no for _, no in near)
            else:
                label = not min(near)[1] if near else heading or not some
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """page_id, url, text and n_chars for every page."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(x) for x in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    rows = pages.select("page_id", "url", pages[page].alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of a tables folder."""
    return extract(table(spark, tables, "pages"))
