"""Main text of web pages by site style trees.

The pages of one host share templates. Merging their element trees shows, for each place in the
tree, how much its content varies from page to page: articles do, slogans and notices don't.
Places with little variety in sections with little variety, and elements whose name says that
they serve navigation, adverts or comments, are cut from every page of the host. What stands in an
article or main element always stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import broadcast_if_small, read_text_table, staged

# What follows a tag's name. Quotes hold a value together only right after an equals sign; any others are letters.
_ATTRIBUTES = r"(?>(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?)*+)"
# A comment, an empty drawing, an element whose content is no text, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|iframe|svg|object|title|textarea|select)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>", re.I | re.S)
NAMES = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin and end a block of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search "
             "section summary table tbody td tfoot th thead tr ul".split())
# Elements that end an open element of the same group when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
NOISE_TAGS = {"nav", "menu", "aside", "footer", "form", "dialog", "head", "button", "search"}
# Roles of parts that are no article.
NOISE_ROLES = set("banner complementary contentinfo dialog menu menubar navigation search".split())
# Whole names: "has-sidebar" and "no-banner" say something about the rest of the page.
NOISE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related share sharing "
                  "sidebar social sponsor sponsored subscribe widget "
                  "ad-banner ad-container ad-slot ad-unit ad-wrapper banner-ad google-ad comment-form comment-list comment-section "
                  "comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice footer-menu footer-nav "
                  "footer-widgets page-footer site-footer site-header main-menu main-nav main-navigation nav-bar nav-links nav-menu "
                  "post-navigation site-nav site-navigation top-nav newsletter-signup related-articles related-links related-posts "
                  "share-buttons share-links social-icons social-links social-share left-sidebar right-sidebar sidebar-left "
                  "sidebar-right widget-area".split())
CONTENT_TAGS = {"html", "body", "main", "article"}
# Elements that hold a line or a paragraph, not a part of the page.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote hgroup figcaption address caption tr td th tbody thead tfoot".split())

LEAST_IMPORTANCE = 0.2
# A place counts as if this many more pages had it, with the importance that elements of its kind have on all hosts.
BORROWED_PAGES = 3
MAX_BROADCAST_HOSTS = 100_000
OUT_CHARS = 4 << 20


@dataclass(slots=True)
class _Element:
    """An open element: its tag, its tag and names as part of a place, and whether it is no part of an article."""
    tag: str
    place: str
    noise: bool


def _is_noise(tag: str, attributes: str, path: list[_Element]) -> bool:
    """Whether an element's tag or names say that it is no part of an article. Numbers at the
    end of a name don't matter."""
    if tag in CONTENT_TAGS:
        return False
    named = NAMES.findall(attributes) if attributes else ()
    names = {w.replace("_", "-").rstrip("-0123456789") for key, *value in named if key.lower() != "role"
             for w in "".join(value).lower().split()}
    roles = {w for key, *value in named if key.lower() == "role" for w in "".join(value).lower().split()}
    if tag in NOISE_TAGS or names & NOISE_NAMES or roles & NOISE_ROLES:
        return True
    return (tag == "header" or "header" in names) and not any(x.tag == "article" for x in path)


def _keep_around(articles: list[tuple[str, tuple[_Element, ...]]]) -> None:
    """Elements around the page's main element or article are no noise, whatever their names.
    ``articles`` holds the tag of each such element and what stands around it. Where some
    articles lie in fewer noise elements than others, the others are teasers or comments."""
    for tag, around in articles:
        if tag == "main":
            for x in around:
                x.noise = False
    depths = [sum(x.noise for x in around) for _, around in articles]
    for depth, (_, around) in zip(depths, articles):
        if depth == min(depths):
            for x in around:
                x.noise = False


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The text blocks of a page outside of noise elements, in order, each with its place: the
    names of the elements around it, or nothing within an article or main element. Character
    references are decoded and white space is turned into single spaces."""
    path: list[_Element] = []
    words: list[str] = []
    parts: list[tuple[tuple[_Element, ...], str]] = []
    articles: list[tuple[str, tuple[_Element, ...]]] = []
    at = 0

    def end_block() -> None:
        text = "".join(words)
        words.clear()
        if text and not text.isspace():
            parts.append((tuple(path), text))

    for found in MARKUP.finditer(page):
        words.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "mtd"):  # a line break, or a cell of a matrix
            words.append("\n")
        if found["end"]:
            if any(x.tag == tag for x in path):
                end_block()
                while path.pop().tag != tag:
                    pass
            continue
        if tag in EMPTY and tag != "hr" or tag == "math" and found["attributes"].endswith("/"):
            continue
        noise = _is_noise(tag, found["attributes"], path)
        if tag in BLOCKS or noise:
            end_block()
            if tag in BLOCKS and path and path[-1].tag == "p":
                path.pop()
            while path and path[-1].tag in CLOSES.get(tag, ()):
                path.pop()
            if tag in ("main", "article") and not any(x.tag in ("main", "article") for x in path):
                articles.append((tag, tuple(path)))
            if tag != "hr":
                names = " ".join(" ".join(x[1:]) for x in NAMES.findall(found["attributes"])) if found["attributes"] else ""
                names = " ".join(names.split())
                path.append(_Element(tag, f"{tag}.{names}" if names else tag, noise))
    words.append(page[at:])
    end_block()
    _keep_around(articles)
    for around, part in parts:
        if not any(x.noise for x in around):
            text = " ".join(html.unescape(part).split())
            if text:
                yield "" if any(x.tag in ("article", "main") for x in around) else "\n".join(x.place for x in around), text


def _section(place: str) -> str:
    """The part of the page that a place belongs to; a place directly in the page's body is its own."""
    parts = place.split("\n")
    while parts and parts[-1].partition(".")[0] in TEXT_TAGS:
        parts.pop()
    return "\n".join(parts) if parts and parts[-1].partition(".")[0] not in CONTENT_TAGS else place


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _page_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, page, blocks): a digest of each page's blocks, and for every block outside of
    articles digests of its place, its section, its kind of element and its text. Equal pages of a
    batch give one row."""
    names = ("place", "section", "kind", "content")
    for batch in batches:
        distinct = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found = list(blocks(page or ""))
            distinct[host, _key(str(found))] = [dict(zip(names, map(_key, (place, _section(place), place.rpartition("\n")[2], text))))
                                                for place, text in found if place]
        yield pa.record_batch([pa.array([host for host, _ in distinct], pa.string()), pa.array([page for _, page in distinct], pa.int64()),
                               pa.array(list(distinct.values()), pa.list_(pa.struct([(name, pa.int64()) for name in names])))],
                              names=["host", "page", "blocks"])


def unimportant_places(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Per host, the places of its style tree that hold no content: host and places.

    The importance of a place is the entropy of its texts over the pages that have it, 1 if all differ
    and 0 if all are equal; that of a section is the mean over its places. A place goes if both
    are low, so a heading that many pages share stays beside texts that differ. Pages with the
    same blocks count as one, as copies of an article don't make it a template. On hosts with few
    pages, what elements of the same kind hold on all hosts counts too.
    """
    kind = "place: long, section: long, kind: long, content: long"
    distinct = pages.select("host", "html").mapInArrow(_page_contents, f"host string, page long, blocks array<struct<{kind}>>")
    distinct = staged(distinct.dropDuplicates(["host", "page"]), "distinct_pages")
    contents = (distinct.select("host", F.inline("blocks"))
                .groupBy("host", "place", "section", "kind", "content").agg(F.count(F.lit(1)).alias("n")))
    places = contents.groupBy("host", "place", "section", "kind").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    entropy = F.when(F.col("n") > 1, (F.log("n") - F.col("nlogn") / F.col("n")) / F.log("n")).otherwise(1.0)
    places = staged(places.select("host", "place", "section", "kind", "n", entropy.alias("own")), "places")
    kinds = places.groupBy("kind").agg((F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("usual"))
    importance = (F.col("n") * F.col("own") + F.lit(BORROWED_PAGES) * F.col("usual")) / (F.col("n") + F.lit(BORROWED_PAGES))
    places = places.join(kinds, "kind").select("host", "place", "section", "n", importance.alias("importance"))
    sections = places.groupBy("host", "section").agg((F.sum(F.col("n") * F.col("importance")) / F.sum("n")).alias("_section"))
    return (places.join(sections, ["host", "section"])
            .filter((F.col("importance") < least_importance) & (F.col("_section") < least_importance))
            .groupBy("host").agg(F.collect_set("place").alias("places")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the columns html and places of each batch by the text outside those places."""
    for batch in batches:
        rest = batch.drop_columns(["html", "places"])
        out, begin, size = [], 0, 0
        for row, (page, places) in enumerate(zip(batch.column("html"), batch.column("places")), 1):
            cut = set(places.as_py() or ())
            out.append(" ".join(text for place, text in blocks(page.as_py() or "") if not (cut and place) or _key(place) not in cut))
            size += len(out[-1])
            if size >= OUT_CHARS or row == len(batch):
                part = rest.slice(begin, row - begin)
                yield pa.record_batch([*part.columns, pa.array(out, pa.string())], names=[*part.schema.names, "text"])
                out, begin, size = [], row, 0


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: the id and url columns and ``text``, the blocks of the
    article in page order, joined by single spaces. A null or empty page gives an empty text.
    Pages whose url is null or has no host share one tree. Repeated rows get equal texts and
    count once in the tree. Other columns are ignored.

    A host's tree is counted in many tasks before it is merged, so a host with very many pages
    is no burden. Its few unimportant places are then joined to the pages, which stay where
    they are while the table of hosts is small.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    places = staged(unimportant_places(rows), "unimportant_places")
    joined = rows.join(broadcast_if_small(places, MAX_BROADCAST_HOSTS), "host", "left").select("id", "url", "html", "places")
    kind = rows.schema["id"].dataType.simpleString()
    return (joined.mapInArrow(_extract, f"id {kind}, url {rows.schema['url'].dataType.simpleString()}, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return main_text(read_text_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
