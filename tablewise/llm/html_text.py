"""Main text of web pages, found where most pages of the same host keep theirs.

Pages of one host share a template.  Every page's containers are scored by the text they
hold outside links; the article around the best container votes for its path of tags and
classes, and the path that wins a host's vote says where to read the text of all its pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewise.llm.common import packed, unpacked
from tablewise.sources.sinks import stored
from tablewise.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
# Names such as "has-sidebar" tell what an element stands beside or holds, not what it is.
_BESIDE = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
CONTAINERS = frozenset("article body div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li nav ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
# An opening tag ends an open element of these without a closing tag.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
JUNK_TAGS = RAW | frozenset(
    "aside button dialog footer form head menu nav object select svg template".split()
)
# Words in class or id that mark parts around an article.
JUNK_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words beside them in such names; with any other word, as in "related-work", the name says
# what a section is about.
PLAIN_WORDS = frozenset(
    "area article bar block bottom box button buttons container content entry form global inner item "
    "items left link links list main page panel post posts primary right secondary section site top "
    "wrap wrapper".split()
)
# Paths longer than this are told apart by a hash.
LONG_PATH = 200
# Tags, classes and ids of what stands around the content of every page of a site.
FRAME = frozenset("footer header masthead menu nav navbar navigation".split())
# Never around a whole page.
PARTS = (JUNK_TAGS | {"header"}) - {"form"}
JUNK_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())


def _junk_name(name: str) -> bool | None:
    """Whether a class or id marks what stands around an article; None if it only may."""
    words = re.findall("[a-z]+", name)
    if JUNK_WORDS.isdisjoint(words):
        return False
    return True if all(w in JUNK_WORDS or w in PLAIN_WORDS for w in words) else None


class Page:
    """The elements and text blocks of one page, read in a single pass.

    Elements numbered in ``wrappers`` are kept whatever their tag and attributes say.
    """

    def __init__(self, source: str, wrappers: frozenset[int] = frozenset()) -> None:
        self.parents, self.paths, self.tags, self.junk = [-1], [""], [""], [False]
        # By element: the innermost container, and the innermost element whose name may mark it
        # as junk, around it or itself.
        self.containers, self.doubtful = [0], [0]
        self._wrappers = wrappers
        self._marked: list[int] = []  # elements that are junk themselves
        self._hidden: set[int] = set()
        self._frames: list[int] = []  # the site's headers, menus and footers
        # By element: characters left out, those in links counted against the others.
        self._dropped: Counter[int] = Counter()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open = [0]
        self._count: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._linked = self._links = at = 0
        last = source.rfind(">") + 1  # no markup ends after it
        while match := _MARKUP.search(source, at, last):
            self._add(source[at : match.start()])
            at = match.end()
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(source)
                break
            tag = (match[2] or match[5] or "").lower()
            if not tag:
                continue
            if match[1] or match[4]:
                self._end(tag)
                continue
            self._start(tag, match[3] or match[6] or "")
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = close.start() if close else len(source)
        self._add(source[at:].partition("<!--")[0])
        self._flush()

    def _add(self, text: str) -> None:
        if not text:
            return
        if self.junk[self._open[-1]]:
            size = len(text.strip())
            self._dropped[self._open[-1]] += -size if self._links else size
        else:
            self._text.append(text)
            self._linked += len(text) if self._links else 0

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._flush()
            if self._count["p"]:
                self._end("p")
        elif tag == "br":
            self._add(" ")
        if tag in VOID:
            return
        if (ended := ENDS.get(tag)) and any(self._count[t] for t in ended):
            for above in reversed(self._open):
                if self.tags[above] in ended:
                    self._end(self.tags[above])
                    break
                if self.tags[above] in ("ul", "ol", "dl", "table", "select"):
                    break
        parent = self._open[-1]
        found: dict[str, str] = {}
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            found.setdefault(name.lower(), value.strip("\"'").lower())
        names = found.get("class", "").split()
        inside = self._count["article"] + self._count["main"]
        named = _BESIDE.sub("", f"{found.get('class', '')} {found.get('id', '')}").split()
        if inside:  # an article's own header has its title
            named = [n.replace("header", "") for n in named]
        verdicts = {_junk_name(n) for n in named}
        hidden = "hidden" in found or found.get("aria-hidden") == "true"
        marked = len(self.tags) not in self._wrappers and (
            tag in JUNK_TAGS
            or (tag == "header" and not inside)
            or (tag not in ("html", "body", "article", "main") and True in verdicts)
            or found.get("role") in JUNK_ROLES
            or hidden
        )
        if marked:
            self._marked.append(len(self.tags))
            if hidden:
                self._hidden.add(len(self.tags))
            if tag in FRAME or not FRAME.isdisjoint([*names, found.get("id", "")]):
                self._frames.append(len(self.tags))
        self.junk.append(self.junk[parent] or marked)
        # Digits number single pages or sections, and classes of the whole page tell what
        # kind of page it is, so the path leaves both out.
        names = {re.sub(r"\d+", "", n) for n in names if tag not in ("html", "body")} - {""}
        path = f"{self.paths[parent]}>{'.'.join([tag, *sorted(names)])}".lstrip(">")
        self.paths.append(path if len(path) <= LONG_PATH else xxhash.xxh3_128_hexdigest(path))
        self.containers.append(len(self.tags) if tag in CONTAINERS else self.containers[parent])
        self.doubtful.append(len(self.tags) if None in verdicts else self.doubtful[parent])
        self.tags.append(tag)
        self.parents.append(parent)
        self._open.append(len(self.tags) - 1)
        self._count[tag] += 1
        self._links += tag == "a"

    def _end(self, tag: str) -> None:
        if not self._count[tag]:
            return
        if tag in BLOCKS:
            self._flush()
        while len(self._open) > 1:
            closed = self.tags[self._open.pop()]
            self._count[closed] -= 1
            self._links -= closed == "a"
            if closed == tag:
                break

    def wrappers(self) -> frozenset[int]:
        """Elements left out as junk that in truth hold the page.

        Without such an element the page has no text outside links, or it has less than the
        element, which also holds the page's main part or first heading.
        """
        kept = sum(len(text) - linked for _, text, linked in self.blocks)
        if sum(size for size in self._dropped.values() if size > 0) <= kept:
            return frozenset()
        # The innermost marked element around every element, and what each holds itself.
        marked, around, heads = set(self._marked), [0] * len(self.tags), set()
        own: Counter[int] = Counter()
        for element in range(1, len(self.tags)):
            around[element] = element if element in marked else around[self.parents[element]]
            own[around[element]] += self._dropped[element]
            if self.tags[element] in ("main", "h1"):
                heads.add(around[element])
        inner: dict[int, list[int]] = {}
        total: dict[int, int] = {}
        for element in reversed(self._marked):
            if self.tags[element] in PARTS:
                continue
            below = inner.get(element, ())
            total[element] = max(0, own[element]) + sum(total[e] for e in below)
            if not heads.isdisjoint(below):
                heads.add(element)
            inner.setdefault(around[self.parents[element]], []).append(element)
        found, at = set(), 0
        while around_page := [
            e for e in inner.get(at, ()) if total[e] > kept and (not kept or (e in heads and e not in self._hidden))
        ]:
            at = max(around_page, key=lambda e: (e in heads, total[e], -e))
            found.add(at)
            kept += max(0, own[at])
        return frozenset(found)

    def best_path(self) -> str | None:
        """The path of the article around the container with most text outside links; what
        a container holds only through another one counts half."""
        scores: dict[int, float] = {}
        for element, text, linked in self.blocks:
            own = self.containers[element]
            scores[own] = scores.get(own, 0) + len(text) - linked
            if own > 0:
                above = self.containers[self.parents[own]]
                scores[above] = scores.get(above, 0) + (len(text) - linked) / 2
        return self.paths[self._article(max(scores, key=lambda e: (scores[e], -e)))] if scores else None

    def _article(self, best: int) -> int:
        """The outermost element around container ``best`` that belongs to the same text.

        That is every ``article``, and any other container whose further text is mostly
        outside links.  One that also holds the site's header, menu or footer is the frame
        of the page: it must hold such text itself, not only in other containers.  Nothing
        outside ``main`` belongs to the text.
        """
        above, element = [], best
        while element > 0 and self.tags[element] != "main":
            element = self.parents[element]
            above.append(element)
        if not above:
            return best
        # Where every element meets the line of ancestors.
        line, meets = {best, *above}, [0] * len(self.tags)
        for element in range(1, len(self.tags)):
            meets[element] = element if element in line else meets[self.parents[element]]
        further: dict[int, list[int]] = {}  # characters outside links, in links, held itself
        for element, text, linked in self.blocks:
            if meets[element] != best:
                sums = further.setdefault(meets[element], [0, 0, 0])
                sums[0] += len(text) - linked
                sums[1] += linked
                sums[2] += len(text) - linked if self.containers[element] in line else 0
        frames = {meets[self.parents[e]] for e in self._frames}
        free = links = own = 0
        framed = False
        for element in above:
            sums = further.get(element, (0, 0, 0))
            free, links, own = free + sums[0], links + sums[1], own + sums[2]
            framed = framed or element in frames
            if self.tags[element] == "article" or (
                free > links
                and (own or not framed)
                and (element == 0 or self.tags[element] in CONTAINERS)
            ):
                best, free, links, own = element, 0, 0, 0
        return best

    def text(self, path: str | None) -> str:
        """The blocks inside the containers at ``path``, joined by line breaks.

        Elements whose names only hint at junk are left out if most of their text is links.
        """
        inside = [path == ""]
        for element in range(1, len(self.tags)):
            inside.append(
                inside[self.parents[element]]
                or (self.tags[element] in CONTAINERS and self.paths[element] == path)
            )
        free: Counter[int] = Counter()
        for element, text, linked in self.blocks:
            free[self.doubtful[element]] += len(text) - 2 * linked
        return "\n".join(
            text
            for element, text, _ in self.blocks
            if inside[element] and (not self.doubtful[element] or free[self.doubtful[element]] > 0)
        )


def read_page(source: str) -> Page:
    """The page, with what wraps it as a whole kept."""
    page = Page(source)
    wrappers = page.wrappers()
    return Page(source, wrappers) if wrappers else page


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _mapped(rows: DataFrame, read, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the value of ``read(html, path)`` as ``found``."""
    schema = StructType([*(rows.schema[c] for c in keep), StructField("found", StringType())])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(batch.column("html"), batch.column("path"), strict=True)
            found = [read(source.as_py() or "", path.as_py()) for source, path in values]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found, pa.string())], [*keep, "found"]
            )

    return rows.mapInArrow(over, schema)


def _vote(source: str, _: str | None) -> str | None:
    return read_page(source).best_path()


def _extract(source: str, path: str | None) -> str:
    page = read_page(source)
    return (path is not None and page.text(path)) or page.text(page.best_path())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add to every page its main ``text`` and ``n_chars``, its length in code points.

    ``pages`` has ``url`` and ``html``.  Menus, headers, footers, side bars, notices,
    adverts, forms, scripts and reader comments are left out; character references are
    decoded, white space inside a block becomes one space, and blocks are joined by one line
    break.  Pages that lack their host's winning path, and hosts with a single page, use the
    page's own best container.  A null or empty page has an empty text; pages without a host
    vote together.  Input columns named ``text`` or ``n_chars`` are replaced.
    """
    votes = _mapped(
        pages.select("html", host_of(F.col("url")).alias("host"), F.expr("CAST(NULL AS STRING) path")),
        _vote,
        ["host"],
    )
    winners = (
        votes.filter("found IS NOT NULL")
        .groupBy("host", "found")
        .count()
        .groupBy("host")
        .agg(F.max_by("found", F.struct("count", "found")).alias("path"))
    )
    rows = pages.select(packed(pages).alias("row"), host_of(F.col("url")).alias("host"))
    found = _mapped(
        rows.join(stored(winners, "paths"), "host", "left").select("row", F.col("row.html").alias("html"), "path"),
        _extract,
        ["row"],
    )
    return unpacked(
        found,
        "row",
        pages.columns,
        text=F.col("found"),
        n_chars=F.char_length("found").cast("long"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page of the folder: its address, main text and the text's length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
