"""Main text of web pages, by wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over a host's pages: nested
elements and text slots.  Each page's tokens are aligned with the expression
found so far, element by element.  Where they don't match, an element that some
pages lack becomes optional, and one that stands there again becomes a repeated
group.  Text that differs between pages becomes a slot; text that never differs
is part of the template.  Every task infers wrappers from its own pages, and
those of a host are aligned with each other afterwards.

A page's main text is what stands in slots, and constant text in an element that
holds slots too, such as a heading that all reports share.  Template text in
elements of its own goes, such as a site's header.  Parts that their tags or
names mark as something else go as well.  If the page itself marks an article,
all of it is main text and nothing else; how other pages of the host are marked
does not matter.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.frames import slices, table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)
    |<[!?/a-z][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][\w-]*")
# Elements that stand within a line of text, and those that have no end.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
ASIDE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disclaimer footer header menu modal nav navbar "
                        "navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_TAGS = frozenset(("article", "main"))
TEXT_TAGS = re.compile("p|h[1-6]|li|dt|dd|td|th|tr|tbody|pre|blockquote|figcaption")
# Pages that must agree on a text before it counts as part of the template.
TEMPLATE_PAGES = 5
# Parts of one kind in an element that have places of their own in a wrapper.
PLACES = 8
# Elements nested deeper count as one in a wrapper.
DEPTH = 100

# A block of text: the path of open elements, the text, and what else is known of it.
Block = tuple


class Step(str):
    """An open element: its tag and names.  Two elements can be equal, but are not the same object."""

    def __new__(cls, tag: str, names: set[str]):
        step = super().__new__(cls, ".".join([tag, *sorted(names)]))
        step.tag, step.names = tag, names
        return step


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order: the path of open elements, and the text with its white space joined.

    Inline elements named as an aside, such as a share link, are left out of the block around them.
    """
    path: list[str] = []
    held: list[str] = []

    def ended() -> Iterator[tuple[tuple[str, ...], str]]:
        found = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if found:
            depth = len(path)
            while depth and path[depth - 1].tag in INLINE:
                depth -= 1
            yield tuple(path[:depth]), found

    for token in TOKEN.finditer(page):
        if token["text"]:
            if not path or path[-1].tag not in INLINE:
                held.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in EMPTY and tag != "hr":
            continue
        opened = [i for i, step in enumerate(path) if step.tag == tag]
        if tag in INLINE:
            if token["end"] and opened:
                if opened[-1] < len(path) - 1:
                    yield from ended()
                del path[opened[-1]:]
            elif not token["end"] and not token["rest"].endswith("/") and (opened or _named_aside(token["rest"]) and not any(step.tag == "pre" for step in path)):
                path.append(Step(tag, _names(token["rest"])))
            continue
        yield from ended()
        if token["end"]:
            if opened:
                del path[opened[-1]:]
        elif tag != "hr":
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or re.fullmatch("h[1-6]", tag):  # these end their like
                bound = max((i for i, step in enumerate(path) if step.tag in ("ul", "ol", "table", "dl", "div", "article", "section")), default=-1)
                like = [i for i, step in enumerate(path) if i > bound and step.tag in (tag, "p")]
                if like:
                    del path[like[0]:]
            path.append(Step(tag, _names(token["rest"])))
    yield from ended()


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role, without what it only says to have or lack (``has-sidebar``)."""
    if not attributes:
        return set()
    values = (re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(match)).lower() for match in NAMES.findall(attributes))
    return {word for value in values for word in re.findall(r"[a-z]+", LAYOUT.sub(" ", value))}


def _named_aside(attributes: str) -> bool:
    return bool(attributes) and not ASIDE_NAMES.isdisjoint(_names(attributes))


def beside(path: tuple[str, ...], outer: int = 0) -> bool:
    """Whether tags or names mark a part of the page as something other than its main text.

    Names of the whole page and of the ``outer`` first elements of the path do not count.
    """
    for i, step in enumerate(path):
        if step.tag in ASIDE_TAGS or i >= outer and step.tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(step.names):
            return True
    return False


def _article(path: tuple[str, ...]) -> int | None:
    """Where in the path the outermost article stands."""
    return next((i for i, step in enumerate(path) if step.tag in MAIN_TAGS), None)


def _candidates(found: list[Block]) -> list[Block]:
    """Blocks that the page's own tags and names leave as main text.

    Names such as ``right-sidebar`` may also describe the element around
    everything.  So they do not set aside an article that holds more text than
    the rest of the page, nor all of a page's text.
    """
    clear = [block for block in found if not beside(block[0])]
    if inside := [block for block in clear if _article(block[0]) is not None]:
        return inside
    within = [block for block in found if (at := _article(block[0])) is not None and not beside(block[0], at)]
    if sum(len(block[1]) for block in within) > sum(len(block[1]) for block in clear):
        return within
    return clear or [block for block in found if not beside(block[0], len(block[0]))]


# A part of a wrapper: an element's tag and names (empty for text), the pages
# that have it, whether it repeats, and its parts or its text (None: a slot).
Part = list


def page_parts(found: list[Block]) -> list[Part]:
    """A page as a wrapper of its own, in which every text is template."""
    top: list[Part] = []
    opened: list[tuple[Step, list[Part]]] = []
    for path, text, *_ in found:
        path, depth = path[:DEPTH], 0
        while depth < min(len(path), len(opened)) and path[depth] is opened[depth][0]:
            depth += 1
        del opened[depth:]
        for step in path[depth:]:
            inner: list[Part] = []
            (opened[-1][1] if opened else top).append([str(step), 1, False, inner])
            opened.append((step, inner))
        (opened[-1][1] if opened else top).append(["", 1, False, text])
    return top


def matches(wrapper: list[Part], page: list[Part]) -> Iterator[tuple[int | None, bool, Part]]:
    """Where each part of a page stands in the wrapper, and whether it stands there again; None: the wrapper lacks it.

    A part matches the next of its kind.  If none is left, it repeats the last.
    """
    places: dict[str, list[int]] = {}
    for at, part in enumerate(wrapper):
        places.setdefault(part[0], []).append(at)
    ahead = 0
    for part in page:
        known = places.get(part[0], [])
        following = bisect_left(known, ahead)
        if following < len(known):
            ahead = known[following] + 1
            yield known[following], False, part
        else:
            yield (known[-1] if known else None), True, part


def align(wrapper: list[Part], page: list[Part], counted: bool = False) -> list[Part]:
    """The wrapper of both: what only one has is optional, what stands again is repeated, text that differs is a slot.

    ``counted`` says that the element around them stands again on a page, so its parts count no further page.
    """
    added: dict[int, list[Part]] = {}
    last = -1
    for at, again, part in matches(wrapper, page):
        if at is None:
            # The first few of a kind keep places of their own; the rest repeat the last of them.
            fresh = added.setdefault(last, [])
            like = [other for other in fresh if other[0] == part[0]]
            if len(like) < PLACES:
                fresh.append([*part[:3], align([], part[3]) if part[0] else part[3]])
                continue
            known, again = like[-1], True
        else:
            known, last = wrapper[at], max(at, last)
        known[1] += 0 if again or counted else part[1]
        known[2] = known[2] or part[2] or again
        if part[0]:
            known[3] = align(known[3], part[3], again or counted)
        elif known[3] != part[3]:
            known[3] = None
    return added.get(-1, []) + [part for at, known in enumerate(wrapper) for part in (known, *added.get(at, []))]


def page_wrapper(page: str) -> list[Part]:
    return align([], page_parts(list(blocks(page))))


def expression(wrapper: list[Part], pages: int) -> str:
    """The wrapper of so many pages as a regular expression: ``(...)?`` optional, ``(...)+`` repeated, ``#`` a text slot."""
    out = []
    for name, seen, repeats, inner in wrapper:
        body = f"<{name}>{expression(inner, seen)}</{name.split('.')[0]}>" if name else "#" if inner is None else re.escape(inner)
        sign = ("*" if seen < pages else "+") if repeats else "?" if seen < pages else ""
        out.append(f"({body}){sign}" if sign else body)
    return "".join(out)


def _holds_slot(parts: list[Part]) -> bool:
    return any(_holds_slot(inner) if name else inner is None for name, _, _, inner in parts)


def _template(wrapper: list[Part], page: list[Part], slots: bool = False) -> Iterator[bool]:
    """For each text of a page, in order: whether it belongs to the template and no slot shares its element.

    ``slots`` says whether the element around ``page`` holds any.
    """
    for at, _, (name, _, _, inner) in matches(wrapper, page):
        known = wrapper[at] if at is not None else ["", 0, False, []]
        if not name:
            yield not slots and known[1] >= TEMPLATE_PAGES and known[3] == inner
        else:
            line = TEXT_TAGS.fullmatch(name.split(".")[0])  # a heading or paragraph belongs to the element around it
            yield from _template(known[3], inner, slots if line else _holds_slot(known[3]))


def main_text(page: str, wrapper: list[Part]) -> str:
    """The main text's blocks, joined by two line ends.

    A page whose whole text is template, such as one of many copies, keeps it.
    """
    found = list(blocks(page))
    kept = _candidates([(*block, template) for block, template in zip(found, _template(wrapper, page_parts(found)))])
    return "\n\n".join([text for path, text, template in kept if _article(path) is not None or not template] or [text for _, text, _ in kept])


def infer(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON) for every host of ``pages`` (``host``, ``html``)."""
    def write(found: dict[str, list[Part]]):
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], names=["host", "wrapper"])

    def from_pages(batches):
        found: dict[str, list[Part]] = {}
        for part in slices(batches, "html"):
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                found[host] = align(found.get(host, []), page_parts(list(blocks(page))))
            if len(found) > 10_000:
                yield write(found)
                found = {}
        yield write(found)

    def merged(batches):
        host, wrapper = None, None
        for batch in batches:
            for name, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
                if name != host:
                    if wrapper is not None:
                        yield write({host: wrapper})
                    host, wrapper = name, []
                wrapper = align(wrapper, json.loads(text))
        if wrapper is not None:
            yield write({host: wrapper})

    partial = pages.mapInArrow(from_pages, "host string, wrapper string")
    return partial.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(merged, "host string, wrapper string")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null and empty pages have an empty text.  Pages without a host in their
    url share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Written first, so that the planner knows the wrappers' true size when it chooses the join.
    wrappers = materialize(infer(rows.select("host", "html")), "wrappers")

    def run(batches):
        known: dict[str, list[Part]] = {}
        for part in slices(batches, "html"):
            texts = []
            for name, page, wrapper in zip(*(part.column(c).to_pylist() for c in ("host", "html", "wrapper"))):
                if name not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[name] = json.loads(wrapper)
                texts.append(main_text(page, known[name]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return rows.join(wrappers, "host").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
