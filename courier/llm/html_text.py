"""Main text of web pages by the best-scoring stretch of a page.

A page is read as a row of text blocks with tags between them.  Words score
positive and tags negative; one linear scan finds the contiguous stretch with
the highest sum.  The weights of the tags come from pages that mark their
article themselves: a tag that stands outside articles costs more.  Menus,
forms and the like are left out wherever they stand.  Parts that only their
names call adverts, comments and so on count against a stretch, unless they
hold an article, or most of the page's words under a name that says more.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|object|svg|math|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text and don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no article text.
OTHER_PARTS = set("head nav footer aside form menu dialog button select".split())
# Words in an element's class, id or role that hint at the same.
OTHER_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion promoted "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc "
    "header masthead footer sidebar aside widget widgets complementary contentinfo "
    "notice notices cookie cookies consent gdpr alert popup modal overlay dialog newsletter subscribe subscription "
    "signup login search form share sharing social related recommended "
    "comment comments disqus respond reply replies discussion".split())
ARTICLE = {"article", "main"}
# How names of an article begin that holds a reader's comment.
READER_NAME = re.compile(r"(?:^|\s)(?:comment|reply|response)(?![a-z])", re.IGNORECASE)
# What a word inside a marked article counts, against 1 elsewhere; and what a stretch pays to cross an article's edge.
ARTICLE_WORD = 1.5
ARTICLE_EDGE = 20.0
# What a word counts in a part that its name calls something else.
NAMED_WORD = -0.1


# The parts around a place that may be left out: OTHER for one by its tag, and a number for each with a telling name,
# below OTHER if its names say nothing else.
Parts = frozenset[int]
OTHER = -1


def is_other(tag: str, in_article: bool) -> bool:
    """Whether an element holds something else than article text. A header inside an article belongs to it."""
    return tag in OTHER_PARTS or tag == "header" and not in_article


def named_part(tag: str, rest: str, in_article: bool, number: int) -> Parts:
    """The part that an element begins if its names hint at something else than article text.

    Of articles, only readers' comments begin one.
    """
    if tag == "article" and any(READER_NAME.search("".join(m)) for m in NAMES.findall(rest)):
        return frozenset([OTHER - 1 - number])
    if tag in ("html", "body") or tag in ARTICLE or "=" not in rest:
        return frozenset()
    names = set(re.findall("[a-z]+", " ".join("".join(m) for m in NAMES.findall(rest)).lower()))
    if OTHER_NAMES.isdisjoint(names - {"header"} if in_article else names):
        return frozenset()
    return frozenset([OTHER - 1 - number if names <= OTHER_NAMES else number])


def read_blocks(page: str) -> list[tuple[str, list[tuple[str, bool]], float, bool]]:
    """Each block of a page: its text, the tags before it, what a word of it counts, whether it is in an article.

    With each tag comes whether it belongs to a part that is left out anyway.
    """
    blocks = list(split_page(page))
    words: Counter[int] = Counter()  # of each named part; under OTHER, of the page
    for text, _, parts, _, _ in blocks:
        if OTHER not in parts:
            words.update(dict.fromkeys([*parts, OTHER], len(text.split())))
    wrappers = blocks[-1][4] | {part for part, n in words.items() if part > OTHER and 2 * n > words[OTHER]}
    return [(text, [(tag, bool(own - wrappers)) for tag, own in tags],
             0.0 if OTHER in parts else NAMED_WORD if parts - wrappers else ARTICLE_WORD if inside else 1.0, inside)
            for text, tags, parts, inside, _ in blocks]


def split_page(page: str) -> Iterator[tuple[str, list[tuple[str, Parts]], Parts, bool, Parts]]:
    """Each block: its text, the tags before it with the parts around them, its own parts, whether it is in an article.

    Last come the named parts in which an article has begun so far.
    """
    open_elements: list[tuple[str, Parts]] = []
    text: list[str] = []
    tags: list[tuple[str, Parts]] = []
    articles = at = named = 0
    around_article: Parts = frozenset()

    def block() -> tuple[str, list[tuple[str, Parts]], Parts, bool, Parts]:
        out = (" ".join(html.unescape("".join(text)).split()), tags[:], open_elements[-1][1] if open_elements else frozenset(),
               articles > 0, around_article)
        text.clear()
        tags.clear()
        return out

    for match in TOKENS.finditer(page):
        if match.start() > at:
            text.append(page[at:match.start()])
        at = match.end()
        if match["tag"] is None:
            continue
        tag, inside = match["tag"].lower(), open_elements[-1][1] if open_elements else frozenset()
        other: Parts = frozenset()
        if not match["end"]:
            if is_other(tag, articles > 0):
                other = frozenset([OTHER])
            elif other := named_part(tag, match["rest"], articles > 0, named):
                named += 1
        if tag in INLINE and not other and not (match["end"] and inside):
            if tag == "br":
                text.append(" ")
            tags.append((tag, inside))
            if not match["end"] and tag not in VOID:
                open_elements.append((tag, inside))
                continue
        else:
            if text:
                yield block()
            tags.append((tag, inside | other))
        if match["end"]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == tag:
                    articles -= sum(name in ARTICLE for name, _ in open_elements[i:])
                    del open_elements[i:]
                    break
                if tag in INLINE and open_elements[i][0] not in INLINE:
                    break
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph
                i = len(open_elements)
                while i and open_elements[i - 1][0] in INLINE:
                    i -= 1
                if i and open_elements[i - 1][0] == "p":
                    del open_elements[i - 1:]
            around = open_elements[-1][1] if open_elements else frozenset()
            open_elements.append((tag, around | other))
            if tag in ARTICLE:
                articles += 1
                if not other:
                    around_article |= around - {OTHER}
    text.append(page[at:])
    yield block()


def main_text(page: str, weights: dict[str, float], other_tag: float = -1.0) -> str:
    """The blocks of the best-scoring stretch, joined by line breaks.

    Words inside a marked article count more than others, and a stretch seldom
    crosses an article's edge.  So a marked article wins over somewhat longer
    text beside it, but short teasers marked as articles don't hide the story.
    """
    blocks = read_blocks(page)
    was_inside = False
    best = total = 0.0
    first = start = stop = 0
    for i, (text, tags, worth, inside) in enumerate(blocks):
        total += sum(weights.get(tag, other_tag) for tag, other in tags if not other)
        if inside != was_inside:
            total -= ARTICLE_EDGE
            was_inside = inside
        if total <= 0:
            total, first = 0.0, i
        total += len(text.split()) * worth
        if total > best:
            best, start, stop = total, first, i + 1
    return "\n".join(text for text, _, worth, _ in blocks[start:stop] if text and worth > 0)


def learn_tag_weights(pages: DataFrame, page: str = "html", sample: int = 2000, most_tags: int = 500) -> dict[str, float]:
    """Weight of each tag from about ``sample`` pages that mark an article.

    The weight is the log odds of standing inside an article, between -2 and
    -0.01.  Only the ``most_tags`` most frequent tags of the sample get one.
    """
    marked = pages.select(F.col(page).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    total = marked.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside_article, outside = Counter(), Counter()
        for batch in batches:
            for value in batch.column(0):
                for _, tags, _, inside in read_blocks(value.as_py()):
                    (inside_article if inside else outside).update(tag for tag, _ in tags)
        names = sorted({*inside_article, *outside})
        yield pa.RecordBatch.from_pydict({
            "tag": pa.array(names, pa.string()), "inside": pa.array([inside_article[n] for n in names], pa.int64()),
            "outside": pa.array([outside[n] for n in names], pa.int64())})

    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) <= sample / max(total, 1) * 1_000_003)
    counts = (drawn.mapInArrow(count, "tag string, inside bigint, outside bigint").groupBy("tag")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(most_tags).collect())
    return {r["tag"]: min(-0.01, max(-2.0, math.log((r["inside"] + 1) / (r["outside"] + 1)))) for r in counts}


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of each page; empty if there is none or the page is null."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extracted(page)
