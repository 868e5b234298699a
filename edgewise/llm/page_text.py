"""The main text of web pages by site style trees.

All pages of a host share one style tree: a node is a path of elements with their classes, and
it keeps how many pages have it, how their contents differ, and how their presentation (the
sequence of elements below) differs. A node whose pages all look and read alike is site
furniture: its entropy, the node's importance, is near 0. An article differs from page to page
and has an importance near 1.

Menus, footers, adverts, comments and the like are branches that declare what they are and are
dropped; inside an article only where their names leave no doubt. All other branches are removed where their importance is low, inside ``article`` and ``main`` too. Of what
is left, text in these two elements is the article, unless the page has far more text elsewhere.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import parts, text_or_empty
from edgewise.session import new_work_dir, write_once

# Branches below this importance are removed, on hosts that show them on enough pages.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 4
# A declared article counts as this many times its text beside text that declares nothing.
DECLARED_WEIGHT = 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_MAIN = frozenset(["article", "main"])
_DROPPED = frozenset("aside button dialog footer head menu nav select".split())
# Words in classes, ids and roles of branches that are not part of an article, unless they hold it.
_DROPPED_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice"
    " popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Those that have another meaning inside an article: a notice may be part of its text, a search its subject.
_CERTAIN_NAMES = _DROPPED_NAMES - frozenset("banner comment menu notice promo search sponsor".split())
# Elements that are judged by their names; headings, paragraphs and what is inside them are not.
_BRANCHES = frozenset("div section ul ol dl table".split())
_WORDS = re.compile(r"[a-z]+")

DROP, OPEN, MAIN = 0, 1, 2
# Added to the standing of text in a branch that holds the article although its name speaks against it.
DOUBTED = 4
# Why an element is left out: its tag, or only its names (forms count as such, as some hold a whole page).
_BY_TAG, _BY_NAME = 1, 2


def blocks(page: str) -> list[tuple[str, int, str]]:
    """The text blocks of a page in order, as ``(path, standing, text)``. ``standing`` is
    ``DROP`` or ``MAIN`` where an element declares it, else ``OPEN``; ``DOUBTED`` may be added."""
    # Of each element its parent, tag, path, and why it is left out; parents come first.
    parents, tags, paths, reasons = [0], [""], [""], [0]
    found: list[tuple[int, str]] = []
    stack = [0]
    held: list[str] = []

    def close_block() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            found.append((stack[-1], text))

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            held.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m.group(3) or "").lower()
        if tag in ("br", "hr", "wbr", "img"):
            held.append("" if tag in ("wbr", "img") else " ")
        if not tag or tag in _VOID:
            continue
        if tag in _INLINE:
            continue
        close_block()
        if m.group(2):
            for depth in range(len(stack) - 1, 0, -1):
                if tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
                if tags[stack[depth]] in _MAIN and tag not in ("body", "html"):
                    break  # a stray end tag does not close the article
            continue
        if tag == "p" and tags[stack[-1]] == "p":
            stack.pop()
        names = _names(m.group(4)) if m.group(4) else []
        in_article = any(tags[i] in _MAIN for i in stack)
        if tag in _DROPPED or (tag == "header" and not in_article):
            reason = _BY_TAG
        elif tag == "form" or (tag in _BRANCHES and _left_out(m.group(4) or "", in_article)):
            reason = _BY_NAME
        else:
            reason = 0
        parents.append(stack[-1]), tags.append(tag), reasons.append(reason)
        paths.append(f"{paths[stack[-1]]}/{'.'.join([tag, *names])}")
        stack.append(len(tags) - 1)
    held.append(html.unescape(page[at:]))
    close_block()
    sizes = [0] * len(tags)
    for element, text in found:
        sizes[element] += len(text)
    standings = _standings(parents, tags, reasons, sizes)
    return [(paths[element], standings[element], text) for element, text in found]


def _standings(parents: list[int], tags: list[str], reasons: list[int], sizes: list[int]) -> list[int]:
    """The standing of each element. A branch that holds the article is not left out for its name."""
    article = _article(parents, tags, reasons, sizes) if _BY_NAME in reasons else 0
    holding = set()
    while article:
        holding.add(article)
        article = parents[article]
    standings = [OPEN]
    for i in range(1, len(tags)):
        standing = standings[parents[i]]
        if standing == DROP or reasons[i] == _BY_TAG or (reasons[i] and i not in holding):
            standings.append(DROP)
            continue
        if tags[i] in _MAIN:
            standing = standing & DOUBTED | MAIN
        standings.append(standing | DOUBTED if reasons[i] else standing)
    return standings


def _article(parents: list[int], tags: list[str], reasons: list[int], sizes: list[int]) -> int:
    """The element that holds the page's article, 0 if none is told. Where no ``article``
    stands free of doubtful names, it is the ``article`` or ``main`` with the most text. A page
    with neither may have a wrapper around its heading or around all of its text."""
    n = len(tags)
    left = sizes.copy()  # text in and below each element, without the branches left out
    titled = [tag == "h1" for tag in tags]
    for i in range(n - 1, 0, -1):
        titled[parents[i]] |= titled[i]
        if not reasons[i]:
            left[parents[i]] += left[i]
    above = [0] * n  # reasons in and above each element
    nested = [False] * n  # an article inside an article is a comment or a teaser
    for i in range(1, n):
        above[i] = above[parents[i]] | reasons[i]
        nested[i] = nested[parents[i]] or tags[parents[i]] == "article"
    known = [i for i in range(1, n) if tags[i] in _MAIN and left[i] and not above[i] & _BY_TAG and not nested[i]]
    if not known:
        known = [
            i for i in range(1, n)
            if reasons[i] == _BY_NAME and left[i] > sizes[i] and not above[i] & _BY_TAG and (titled[i] or not left[0])
        ]
    return max(known, key=lambda i: (tags[i] == "article" and not above[i], left[i]), default=0)


def _names(attributes: str) -> list[str]:
    return [w for _, *found in _NAMES.findall(attributes) for w in _WORDS.findall("".join(found).lower())]


def _left_out(attributes: str, in_article: bool) -> bool:
    """Whether a branch's names say that it is no part of an article. Inside one they must leave no
    doubt, and an id, which may repeat a section's heading, must be such a name as a whole."""
    if not in_article:
        return not _DROPPED_NAMES.isdisjoint(_names(attributes))
    for attribute, *found in _NAMES.findall(attributes):
        value = "".join(found).lower()
        if not _CERTAIN_NAMES.isdisjoint([value] if attribute.lower() == "id" else _WORDS.findall(value)):
            return True
    return False


def _digest(*values: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(values)) - 2**63


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each page and node that may hold its article: digests of the whole page, of the
    node's text and of the elements below it."""
    for batch, pages in parts(batches, "html"):
        rows = []
        for i, page in enumerate(pages):
            nodes: dict[str, tuple[list[str], list[str]]] = {}
            found = [(path, text) for path, standing, text in blocks(page) if standing != DROP]
            whole = _digest(*(part for block in found for part in block))
            for path, text in found:
                steps = path.split("/")
                for depth in range(2, len(steps) + 1):
                    below = nodes.setdefault("/".join(steps[:depth]), ([], []))
                    below[0].append(text)
                    below[1].append("/".join(steps[depth:]))
            rows.extend((i, whole, _digest(path), _digest(*t), _digest(*s)) for path, (t, s) in nodes.items())
        which, *digests = zip(*rows) if rows else ((),) * 5
        at = pa.array(which, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(i).take(at) for i in range(3)] + [pa.array(x, pa.int64()) for x in digests],
            ["page_id", "source", "host", "page", "node", "content", "style"],
        )


def importance(nodes: DataFrame) -> DataFrame:
    """``(host, node, pages, importance)`` of every style tree node: the larger of the
    entropies of its contents and of its presentation, 0 if all pages agree and 1 if no two
    do. Copies of a page count once, or they would make its article look like furniture. Each
    value is counted first, so a large host's rows never meet in one task."""
    nodes = nodes.select("host", "page", "node", "content", "style").distinct()

    def entropy(what: str) -> DataFrame:
        counts = nodes.groupBy("host", "node", what).agg(F.count(F.lit(1)).alias("n"))
        total = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
        # -sum p log p, in units of log(pages)
        value = F.when(F.col("pages") > 1, 1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
        return total.select("host", "node", "pages", value.alias(f"{what}_entropy"))

    both = entropy("content").join(entropy("style").drop("pages"), on=["host", "node"])
    return both.select("host", "node", "pages", F.greatest("content_entropy", "style_entropy").alias("importance"))


def _chosen(found: list[tuple[str, int, str]], gone: frozenset[int]) -> list[str]:
    """The article's blocks among those of a page: what is left without site furniture. Text that
    declares itself the article stands alone, unless the rest holds far more."""

    def size(some: list[tuple[str, int, str]]) -> int:
        return sum(len(text) for _, _, text in some)

    kept = [block for block in found if block[1] != DROP and not _inside(block[0], gone)]
    clear = [block for block in kept if not block[1] & DOUBTED]
    if size(clear) > DECLARED_WEIGHT * (size(kept) - size(clear)):
        kept = clear
    main = [block for block in kept if block[1] & MAIN]
    if DECLARED_WEIGHT * size(main) >= size(kept) - size(main):
        kept = main
    return [text for _, _, text in kept]


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in parts(batches, "html"):
        texts = []
        for page, dropped in zip(pages, batch.column(3).to_pylist()):
            texts.append("\n\n".join(_chosen(blocks(page), frozenset(dropped or ()))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _inside(path: str, dropped: frozenset[int]) -> bool:
    steps = path.split("/")
    return bool(dropped) and any(_digest("/".join(steps[:d])) in dropped for d in range(2, len(steps) + 1))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``: each page's article, its blocks joined by an empty line.

    A null page is empty and has an empty text. Pages with a null or odd URL share one style
    tree. Repeated rows and rows without an id are treated like any other. An empty table
    gives an empty result; other columns are not read."""
    spark = pages.sparkSession
    url = pages[url_col]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(pages[id_col].alias("page_id"), url.alias("url"), text_or_empty(pages[html_col]).alias("html"), host.alias("host"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    folder = new_work_dir(spark, "style-trees")
    # Tells rows with the same id, or with none, apart.
    rows = rows.withColumn("source", F.xxhash64("host", "html"))
    nodes = rows.select("page_id", "source", "host", "html").mapInArrow(
        _style_nodes, f"page_id {id_type}, source long, host string, page long, node long, content long, style long"
    )
    nodes = spark.read.parquet(write_once(nodes, f"{folder}/nodes"))
    low = importance(nodes).where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
    dropped = nodes.join(low, on=["host", "node"]).groupBy(F.col("page_id").alias("dropped_id"), F.col("source").alias("dropped_source"))
    # Written first, so that Spark knows its size and moves no page where it is small.
    dropped = spark.read.parquet(write_once(dropped.agg(F.collect_set("node").alias("dropped")), f"{folder}/dropped"))
    same = F.col("page_id").eqNullSafe(F.col("dropped_id")) & (F.col("source") == F.col("dropped_source"))
    known = rows.join(dropped, same, "left").select("page_id", "url", "html", "dropped")
    return known.mapInArrow(_main_text, f"page_id {id_type}, url string, text string")
