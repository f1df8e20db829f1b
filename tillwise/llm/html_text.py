"""Extract the main text of web pages with wrappers inferred from each host's own pages.

A wrapper is a pattern of block elements and text slots without alternatives: nested groups
that occur once, optionally or repeatedly. It starts as one page and is aligned with the next
ones: runs of like groups are folded into a repeated group, groups that one side lacks become
optional, and texts that differ become slots. Aligning wrappers with wrappers works the same
way, so tasks infer partial wrappers that are merged by host in two steps.

The wrapper tells where a host keeps its articles: in ``article`` or ``main`` groups if it has
any, otherwise wherever texts differ between pages. Groups that serve the page rather than the
article (menus, footers, adverts, forms, comments, ...) are not part of it, unless the wrapper
shows that a group only named like one holds most of the text. Nor is a text that the wrapper
finds in one place on nearly all pages; a text that merely recurs stays.
"""

from __future__ import annotations

import html
import json
import operator
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import new_run_dir

_TOKEN = (
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<attributes>%s)|<[!?][^>]*+(?:>|\Z)|(?P<text>[^<]++|<(?!/?[a-z]|[!?]))"
)
#: Attributes may hold ``>`` in quotes; where a quote is never closed, quotes mean nothing from there on.
QUOTED, UNQUOTED = (
    re.compile(_TOKEN % attributes, re.DOTALL | re.IGNORECASE) for attributes in (r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>", r"[^>]*+(?:>|\Z)")
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img input br".split())
EMPTY = set("area base col embed hr img input link meta param source track wbr br".split())
#: Elements, and words in class, id or role, that mark what is not part of an article.
PAGE_ELEMENTS = set("head nav footer aside form button menu dialog".split())
PAGE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer form masthead menu nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = {"article", "main"}
#: An element of these is closed by the next one like it, or when an element around it ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
WIDEST_GROUP = 4
#: Pages that must agree on a text before the wrapper takes it for constant.
SEVERAL_PAGES = 3
#: Pages that must agree on a text within an article, and the share of the host's pages that have its place.
AGREEING_PAGES, NEARLY_ALL = 5, 0.9
#: Elements nested deeper than this count as parts of the one around them, as in browsers.
DEEPEST = 150

TEXT = "#text"


class Group:
    """An element or a text slot. A page's slot has its ``text``.

    A wrapper's slot has ``shared``, the hashes of the texts that every page has there, and
    ``varies`` if pages differ in any text. ``held`` counts the characters in an element that
    may only be named like one that serves the page, and ``rest`` those that its pages have
    without it.
    """

    __slots__ = ("key", "text", "parts", "shared", "varies", "optional", "repeated", "pages", "held", "rest")

    def __init__(self, key: str, text: str = ""):
        self.key, self.text, self.parts = key, text, []
        self.shared = frozenset([xxhash.xxh3_64_intdigest(text)]) if text else frozenset()
        self.varies = self.optional = self.repeated = False
        self.pages, self.held, self.rest = 1, 0, 0

    def constant(self) -> bool:
        return not self.varies and self.pages >= SEVERAL_PAGES

    def like(self, parts: list[Group], **changes: object) -> Group:
        """A copy with other parts."""
        out = Group(self.key)
        for name in ("shared", "varies", "optional", "repeated", "pages", "held", "rest"):
            setattr(out, name, changes.get(name, getattr(self, name)))
        out.parts = parts
        return out

    def to_list(self) -> list:
        return [self.key, [part.to_list() for part in self.parts], sorted(self.shared), self.varies, self.optional, self.repeated, self.pages, self.held, self.rest]

    @classmethod
    def from_list(cls, of: list) -> Group:
        out = cls(of[0])
        out.parts, out.shared = [cls.from_list(part) for part in of[1]], frozenset(of[2])
        out.varies, out.optional, out.repeated, out.pages, out.held, out.rest = of[3:]
        return out


def _key(tag: str, attributes: str) -> str:
    """The element with those of its names that tell its role."""
    words = {word for names in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(names).lower())}
    return " ".join([tag, *sorted(words & (PAGE_WORDS | ARTICLE_WORDS))])


def tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and texts in one pass, however broken the page is."""
    pattern, at = QUOTED, 0
    while at < len(page):
        token = pattern.match(page, at)
        if token:
            yield token
            at = token.end()
        else:
            pattern = UNQUOTED


def parse(page: str) -> Group:
    """The page's block elements and texts; a text holds its line's words with single spaces."""
    root = Group("page")
    open_groups, words = [root], []
    too_deep: Counter[str] = Counter()

    def end_text() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            open_groups[-1].parts.append(Group(TEXT, text))

    for token in tokens(page):
        if token["text"]:
            words.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE:
            continue
        end_text()
        tags = [group.key.split(" ")[0] for group in open_groups]
        if token["end"]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif tag in tags:
                del open_groups[len(tags) - 1 - tags[::-1].index(tag) :]
            continue
        if tags[-1] in SELF_CLOSING.get(tag, ()) or (tags[-1] == "p" and tag in CLOSES_P):
            open_groups.pop()
        group = Group(_key(tag, token["attributes"]))
        if tag not in EMPTY and len(open_groups) > DEEPEST:
            too_deep[tag] += 1
            continue
        open_groups[-1].parts.append(group)
        if tag not in EMPTY:
            open_groups.append(group)
    end_text()
    return root


def merge(a: Group, b: Group, pages: Callable[[int, int], int] = operator.add) -> Group:
    """The wrapper that matches whatever either of two groups of the same key matches.

    ``pages`` tells how many pages both have: the sum, or the larger number for groups of the same pages.
    """
    return a.like(
        align(a.parts, b.parts, pages),
        shared=a.shared & b.shared if pages is operator.add else a.shared | b.shared,
        varies=a.varies or b.varies or a.shared != b.shared,
        optional=a.optional or b.optional,
        repeated=a.repeated or b.repeated,
        pages=pages(a.pages, b.pages),
        held=a.held + b.held,
        rest=a.rest + b.rest,
    )


def fold(parts: list[Group]) -> list[Group]:
    """Fold neighbouring runs of groups with the same keys into one run of repeated groups."""
    out: list[Group] = []
    for part in parts:
        out.append(part)
        for width in range(1, WIDEST_GROUP + 1):
            one, two = out[-2 * width : -width], out[-width:]
            if len(one) == width and [group.key for group in one] == [group.key for group in two]:
                out[-2 * width :] = [merge(x, y, max) for x, y in zip(one, two, strict=True)]
                for group in out[-width:]:
                    group.repeated = True
                break
    return out


def matches(a: list[Group], b: list[Group]) -> list[tuple[int | None, int | None]]:
    """The longest common order of keys, with what only one side has in between."""
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i].key == b[j].key
            longest[i][j] = longest[i + 1][j + 1] + 1 if same else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].key == b[j].key:
            out.append((i, j))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and longest[i + 1][j] >= longest[i][j + 1]):
            out.append((i, None))
            i += 1
        else:
            out.append((None, j))
            j += 1
    return out


def align(a: list[Group], b: list[Group], pages: Callable[[int, int], int] = operator.add) -> list[Group]:
    a, b = fold(a), fold(b)
    out = []
    for i, j in matches(a, b):
        if i is not None and j is not None:
            out.append(merge(a[i], b[j], pages))
        else:
            only = a[i] if j is None else b[j]
            out.append(only.like(only.parts, optional=True))
    return fold(out)


def folded(group: Group) -> Group:
    return group.like(fold([folded(part) for part in group.parts]))


def serves_page(key: str) -> bool:
    tag, *words = key.split(" ")
    return tag in PAGE_ELEMENTS or not PAGE_WORDS.isdisjoint(words)


def named_only(key: str) -> bool:
    """Whether only its names say that a group serves the page, or it is a form: either may stand around an article."""
    return serves_page(key) and key.split(" ")[0] not in PAGE_ELEMENTS - {"form"}


def _chars(group: Group, enter: Callable[[str], bool]) -> int:
    return sum(len(part.text) if part.key == TEXT else _chars(part, enter) for part in group.parts if enter(part.key))


def weigh(group: Group, around: int = 0) -> None:
    """Set ``held`` and ``rest`` of the groups of a page that are only named like ones that serve it."""
    rest = around + _chars(group, lambda key: not serves_page(key))

    def visit(of: Group) -> None:
        for part in of.parts:
            if named_only(part.key):
                part.held, part.rest = _chars(part, lambda key: not serves_page(key) or named_only(key)), rest
                weigh(part, rest)
            elif not serves_page(part.key):
                visit(part)

    visit(group)


def _varies(group: Group) -> bool:
    return any(not part.constant() if part.key == TEXT else _varies(part) for part in group.parts)


def holds_main_text(match: Group | None) -> bool:
    """Whether a wrapper's group has most of its pages' text, and not the same on all."""
    return match is not None and match.held > 2 * match.rest and _varies(match)


def main_texts(page: Group, wrapper: Group) -> list[str]:
    """The texts of a page that its host's wrapper places in the article, in page order."""
    has_slots, in_article = _varies(wrapper), False
    texts: list[tuple[str, bool, int]] = []

    def walk(group: Group, pattern: list[Group], inside: bool) -> None:
        nonlocal in_article
        in_article |= inside
        at = 0
        for part in group.parts:
            # The next group of this key; a repeated one matches again.
            found = next((n for n in range(at, len(pattern)) if pattern[n].key == part.key), None)
            if found is None:
                found = next((n for n, other in enumerate(pattern) if other.key == part.key), None)
            match = pattern[found] if found is not None else None
            if match is not None:
                at = found if match.repeated else found + 1
            if part.key == TEXT:
                agreed = has_slots and match is not None and part.shared <= match.shared
                texts.append((part.text, inside, match.pages if agreed else 0))
            elif (not serves_page(part.key) or (named_only(part.key) and holds_main_text(match))) and (inside or not part.key.startswith("header")):
                walk(part, match.parts if match else [], inside or not ARTICLE_WORDS.isdisjoint(part.key.split(" ")))

    walk(page, wrapper.parts, False)
    if not in_article:
        return [text for text, _, agreeing in texts if agreeing < SEVERAL_PAGES]
    enough = max(AGREEING_PAGES, NEARLY_ALL * wrapper.pages)
    return [text for text, inside, agreeing in texts if inside and agreeing < enough]


def _merged_by(wrappers: DataFrame, *keys: str) -> DataFrame:
    """One wrapper for each value of the keys."""

    def merged(rows: pa.Table) -> pa.Table:
        whole, *others = (Group.from_list(json.loads(of)) for of in rows["wrapper"].to_pylist())
        for other in others:
            whole = merge(whole, other)
        return pa.table({"host": rows["host"][:1], "part": rows["part"][:1], "wrapper": [json.dumps(whole.to_list())]})

    return wrappers.groupBy(*keys).applyInArrow(merged, "host string, part int, wrapper string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from rows of ``host, html``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                page = parse(page.as_py() or "")
                weigh(page)
                page = folded(page)
                found[host] = merge(found[host], page) if host in found else page
        rows = [{"host": host, "part": part % 64, "wrapper": json.dumps(of.to_list())} for host, of in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("part", pa.int32()), ("wrapper", pa.string())]))

    wrappers = pages.select("host", "html").mapInArrow(partial, "host string, part int, wrapper string")
    return _merged_by(_merged_by(wrappers, "host", "part"), "host").select("host", "wrapper")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; blocks are joined by line breaks.

    A null or empty page has an empty text. Pages without a readable host form one host.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    folder = new_run_dir(spark, "wrappers")
    infer_wrappers(rows).write.parquet(folder)  # read back, their real size decides how they are joined
    joined = rows.join(spark.read.parquet(folder), "host").select("page_id", "url", "html", "wrapper")
    schema = joined.drop("html", "wrapper").schema.add("text", "string")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Group] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch["html"], batch["wrapper"].to_pylist(), strict=True):
                if wrapper not in wrappers:
                    if len(wrappers) >= 1000:
                        wrappers.clear()
                    wrappers[wrapper] = Group.from_list(json.loads(wrapper))
                texts.append("\n".join(main_texts(parse(page.as_py() or ""), wrappers[wrapper])))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(extracted, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
