"""Main text of web pages, without what their site repeats around it.

Every element of a page gets a hash of its whole subtree.  Spark counts on how
many pages of a host each subtree stands; those that recur on many belong to the
site's template and are deleted, as are elements whose tag, class or role says
plainly that they are no part of the article.  A name that merely contains such a
word, like "alert-levels", is only a hint: in an article, or where none is marked,
that element goes if it recurs on the site too.  What else an article or main
element holds is never template, however often it is copied.
"""

import html as entities
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices, written

#: Elements that never hold article text.
DROPPED_TAGS = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas menu dialog audio video map".split())
#: Words of class, id or role that mark elements outside the article.
DROPPED_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay
    nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead share sharing social related recommended newsletter subscribe signup login search
    comment comments disqus replies pagination pager skip""".split())
#: Those of them that mark what readers wrote.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: Words beside them in names that still say plainly what an element is, such as "comment-list".
PLAIN_WORDS = frozenset("area bar block bottom box container form item left links list main page post posts reader right section site slot thread top unit user widget wrap wrapper".split())
#: Words that make a class tell of other elements, such as "no-sidebar".
OTHER_WORDS = frozenset("no not non has have with without".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements that may stand in a head; any other ends it.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
BLOCK_TAGS = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that end an open element of the same set when they begin.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div footer form header main nav section table td th ul ol dl blockquote".split())

_MARKUP = re.compile(r"""<!--(?:.*?-->|.*\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!][^>]*\Z|</?[a-zA-Z][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_PARTS = re.compile(r"[a-z]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


def _attributes(text: str) -> dict[str, str]:
    """Lower-case names of a tag's attributes and their values; of equal names the first counts."""
    found = {}
    for name, value in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), value.strip("\"'"))
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(attributes.get("style", "")))


def _told(names: str) -> tuple[bool, bool, bool]:
    """Whether the names in a class, id or role say plainly that an element
    holds reader comments, or something else outside the article, or hint at it."""
    comments = plain = hint = False
    for name in names.lower().split():
        parts = set(_PARTS.findall(name))
        if parts & DROPPED_WORDS and not parts & OTHER_WORDS:
            hint = True
            if parts <= DROPPED_WORDS | PLAIN_WORDS:
                plain = True
                comments |= bool(parts & COMMENT_WORDS)
    return comments, plain, hint


class Page:
    """A page as a list of texts (None: a block ends) and its elements, each
    with its range in that list, its subtree hash and what is known of it."""

    #: Why an element is dropped: for its name, which may mislead, for certain,
    #: or for a hint in its name if it also recurs on the site.  Outside articles
    #: a hint is unsure until it is known whether the page has one.
    NAMED, CERTAIN, HINTED, UNSURE = 1, 2, 3, 4

    def __init__(self, html: str):
        self.texts: list[str | None] = []
        self.elements: list[tuple[int, int, int, int, bool]] = []  # begin, end, hash, dropped, in or around an article
        self.articles: list[tuple[bool, bool, int, int]] = []  # whether main, whether not dropped, begin, end
        self._open: list[list] = []  # tag, begin, digest so far, dropped, within an article, around one
        at = 0
        while at < len(html):
            mark = _MARKUP.search(html, at)
            self._text(html[at : mark.start() if mark else len(html)])
            if not mark:
                break
            at = mark.end()
            if tag := (mark[2] or "").lower():
                if mark[1]:
                    self._end(tag)
                else:
                    self._begin(tag, mark[3])
                    if tag in RAW_TAGS:
                        close = re.compile(f"</{tag}", re.I).search(html, at)
                        at = close.start() if close else len(html)
        while self._open:
            self._close()
        self._keep_article()

    def _text(self, text: str):
        if text:
            if self._open and self._open[-1][0] == "head" and not text.isspace():
                self._close()
            self.texts.append(text)
            if self._open:
                self._open[-1][2].update(" ".join(text.split()))

    def _begin(self, tag: str, attributes: str):
        if self._open and self._open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close()
        if tag in BLOCK_TAGS:
            ends = ENDS_OPEN.get(tag, {"p"} if tag != "br" else ())
            for k in range(len(self._open) - 1, -1, -1):
                if self._open[k][0] in ends:
                    while len(self._open) > k:
                        self._close()
                    break
                if self._open[k][0] in CONTAINERS:
                    break
            self.texts.append(None)
        if tag in VOID_TAGS:
            return
        within = bool(self._open) and self._open[-1][4]
        known = _attributes(attributes) if attributes else {}
        if tag in DROPPED_TAGS and tag != "form" or tag == "header" and not within or _hidden(known):
            dropped = self.CERTAIN
        else:
            dropped = self.NAMED if tag == "form" else self._by_name(tag, known, within)
        self._open.append([tag, len(self.texts), xxhash.xxh3_64(tag), dropped, within or tag in ARTICLE_TAGS, False])

    def _by_name(self, tag: str, attributes: dict[str, str], within: bool) -> int:
        """What the class, role and id of an element say about it."""
        if not attributes or tag in ("html", "body"):
            return 0
        comments, plain, hint = _told(f"{attributes.get('class', '')} {attributes.get('role', '')}")
        by_id = _told(attributes.get("id", ""))
        if within and tag not in BLOCK_TAGS:  # such as a comment in program code
            return self.HINTED if hint or by_id[2] else 0
        if within or tag in ARTICLE_TAGS:
            # An id is often the title of a section; only one of comments is plain.
            if comments or by_id[0]:
                return self.CERTAIN if tag != "main" else 0
            if plain:
                return self.CERTAIN if within else self.NAMED
            return self.HINTED if within and (hint or by_id[2]) else 0
        return self.NAMED if plain or by_id[1] else self.UNSURE if hint or by_id[2] else 0

    def _end(self, tag: str):
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                while len(self._open) > k:
                    self._close()
                return

    def _close(self):
        tag, begin, digest, dropped, within, around = self._open.pop()
        value = digest.intdigest()
        if self._open:
            self._open[-1][2].update(value.to_bytes(8))
            self._open[-1][5] |= around or tag in ARTICLE_TAGS
        self.elements.append((begin, len(self.texts), value - 2**63, dropped, within or around))
        if tag == "main" or tag == "article" and dropped != self.CERTAIN:
            self.articles.append((tag == "main", not dropped, begin, len(self.texts)))
        if tag in BLOCK_TAGS:
            self.texts.append(None)

    def _keep_article(self):
        """Elements dropped for their name stay if they hold the article: the
        main element, or an article longer than all that is left without it.
        Beside an article, a hint in the name is enough to drop an element."""
        hint = self.NAMED if self.articles else self.HINTED
        self.elements = [(*e[:3], hint, e[4]) if e[3] == self.UNSURE else e for e in self.elements]
        if not self.articles or not any(e[3] == self.NAMED for e in self.elements):
            return
        size = lambda texts: sum(len(t) for t in texts if t and not t.isspace())
        main, _, first, last = max(self.articles, key=lambda a: (*a[:2], size(self.texts[a[2] : a[3]])))
        holds = [e[3] == self.NAMED and e[0] <= first and last <= e[1] for e in self.elements]
        if any(holds) and (main or size(self.texts[first:last]) > size(self._left(frozenset()))):
            self.elements = [(*e[:3], 0, e[4]) if held else e for e, held in zip(self.elements, holds, strict=True)]

    def _left(self, template, hinted: bool = True) -> list[str | None]:
        left = list(self.texts)
        for begin, end, value, dropped, article in self.elements:
            hint = dropped == self.HINTED
            if dropped and not hint or (hint or not article) and value in template or hint and not hinted:
                left[begin:end] = [None] * (end - begin)
        return left

    def subtrees(self) -> dict[int | None, int | None]:
        """Hashes of the elements with text that may be template, and None for
        the page, each with what is equal for pages of equal text.  For elements
        beside a marked article that is None, as what stands around the text is
        then known."""
        def text_of(left):
            return xxhash.xxh3_64_intdigest(" ".join(" ".join(t.split()) for t in left if t)) - 2**63

        marked = any(e[4] for e in self.elements)
        beside = None if marked else text_of(self._left(frozenset()))
        hinted = text_of(self._left(frozenset(), hinted=False)) if marked and any(e[3] == self.HINTED for e in self.elements) else beside
        found = {None: beside}
        for begin, end, value, dropped, article in self.elements:
            if (not article or dropped == self.HINTED) and (any(self.texts[begin : begin + 8]) or end > begin + 8):
                found[value] = hinted if article else beside
        return found

    def main_text(self, template: set[int]) -> str:
        """The text left without dropped elements and those of the template."""
        blocks, block = [], []
        for text in [*self._left(template), None]:
            if text is not None:
                block.append(text)
            elif block:
                if words := entities.unescape("".join(block)).split():
                    blocks.append(" ".join(words))
                block = []
        return "\n".join(blocks)


def host(url):
    """Lower-case host of a URL column, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, share: float = 0.05, least: int = 10) -> DataFrame:
    """Subtrees that recur across a host: those on at least ``least`` pages and
    the ``share`` of its pages.  Where no article is marked, pages with equal text
    count as one, so that copies of a text are no template.  The share bounds
    the list of each host by the elements of a page over the share."""
    def subtrees(batches):
        for batch in slices(batches, "html"):
            hosts, values, copies = [], [], []
            for name, text in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                found = Page(text or "").subtrees()
                hosts += [name] * len(found)
                values += found
                copies += found.values()
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(values, pa.int64()), pa.array(copies, pa.int64())], ["host", "subtree", "copy_of"])

    counts = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(subtrees, "host string, subtree long, copy_of long").groupBy("host", "subtree", "copy_of").agg(F.count("*").alias("n"))
    counts = counts.groupBy("host", "subtree").agg(F.sum(F.when(F.col("copy_of").isNull(), F.col("n")).otherwise(1)).alias("n"))
    # Only subtrees on enough pages can pass; the host's own count is among them.
    counts = written(counts.where(f"subtree is null or n >= {int(least)}"), "subtree_counts")
    sizes = counts.where("subtree is null").select("host", F.col("n").alias("pages"))
    kept = counts.where("subtree is not null").join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
    return kept.groupBy("host").agg(F.collect_set("subtree").alias("template"))


def extract(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each row of ``pages`` (page_id, url, html).

    Blocks come in page order with one line end between them and single spaces
    inside.  A null or empty html, or a page without an article, gives an empty
    text.  Repeated rows stay; pages without a host share one template.
    """
    def texts(batches):
        for batch in slices(batches, "html"):
            columns = (batch.column(c).to_pylist() for c in ("html", "template"))
            found = [Page(h or "").main_text(set(a or ())) for h, a in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host"))
    return keyed.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(texts, "page_id long, url string, text string")
