"""Main text of web pages, by the template that pages of one host and layout share.

The elements of a page are its tokens, told apart by their place in the page. Pages of a host have the
same layout if the same elements stand around and beside their main text, so an error page has a template
of its own. Tokens with the same number of occurrences on every page of a layout form an equivalence
class. The class of the page body is the template: what stands exactly once on each page. Elements of the
template nest in each other and leave slots; the slot that holds the article is read out, less
the parts that the template fills with the same text on every page. A heading stays if it opens text that
stays. Where most of the article is the same on every page, the pages are copies of each other and keep
all of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetstat.operators.dimensions import broadcast_if_small
from fleetstat.session import checkpointed

#: A quoted attribute value may hold any character, also the one that ends a tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(script|style|template|noscript|title|svg|textarea|select)\b.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|([^<]+|<)""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that may hold a page's parts; their nesting is an element's place.
CONTAINERS = set("body div section article main nav header footer aside form ul ol dl table figure details dialog".split())
#: Those that make up a page's layout, unless they stand inside its main text.
FRAME = set("body div main article nav header footer aside form".split())
#: Elements that begin a new block of text.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre figcaption address hr summary fieldset head html".split())
#: Elements without article text, wherever they stand.
ASIDE = set("nav footer aside form dialog".split())
#: Words of a class, id or role that mark menus, notices, adverts, reader comments and the like.
#: They count for elements inside the article slot, not for the slot and what is around it.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Place of an element, whether its kind is outside the article, the depth of the innermost element
#: around it with one of ``ASIDE_NAMES`` (0 for none), its text, and its level if it is a heading (else 0).
Block = tuple[str, bool, int, str, int]


def blocks_of(page: str) -> tuple[list[Block], Counter]:
    """The text blocks of a page in order, and how often each place occurs."""
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    places: Counter = Counter()
    blocks: list[Block] = []
    words: list[str] = []
    level = 0

    def close() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append((*stack[-1][1:], text, level))
        words.clear()

    for token in TOKEN.finditer(page):
        hidden, ends, name, rest, text = token.groups()
        if text is not None:
            words.append(html.unescape(text))
        elif name is None:
            continue
        elif (name := name.lower()) == "br":
            words.append(" ")
        elif name in BLOCKS:
            close()
            level = int(name[1]) if not ends and name[0] == "h" and name[1].isdigit() else 0
            if name not in CONTAINERS:
                continue
            if ends:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                if at:
                    del stack[at:]
                continue
            named = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(rest)}
            marks = set(re.split(r"[^a-z]+", " ".join(named.values())))
            place = f"{stack[-1][1]}/{name}" + "".join(f".{w}" for w in sorted(marks - {""}))
            in_article = "/article" in stack[-1][1] or "/main" in stack[-1][1]
            outside = stack[-1][2] or name in ASIDE or name == "header" and not in_article
            marked = place.count("/") if marks & ASIDE_NAMES and name != "body" else stack[-1][3]
            stack.append((name, place, outside, marked))
            places[place] += 1
    close()
    return blocks, places


def article_chars(blocks: list[Block]) -> Counter:
    """Article text inside each place; what a name inside the place marks is left out."""
    chars: Counter = Counter()
    for place, outside, marked, text, _ in blocks:
        while not outside and place and place.count("/") >= marked:
            chars[place] += len(text)
            place = place.rpartition("/")[0]
    return chars


def has_aside_name(place: str) -> bool:
    """Whether an element on the way to a place, or the place, has one of ``ASIDE_NAMES``; the body's don't count."""
    return any(not ASIDE_NAMES.isdisjoint(e.split(".")[1:]) for e in place.split("/") if e.split(".")[0] != "body")


def layout_of(places: Counter) -> int:
    """A number for the elements around and beside a page's main text."""
    ways = {place: [e.split(".")[0] for e in place.split("/")[1:]] for place in places}
    frame = [p for p, way in ways.items() if FRAME.issuperset(way) and not {"article", "main"} & {*way[:-1]}]
    return text_token("\n".join(sorted(frame)), "")


def text_token(place: str, text: str) -> int:
    """A text at a place, or a place alone, as a signed 64-bit number."""
    number = xxh64_intdigest(f"{place}\t{text}".encode("utf-8", "surrogatepass"))
    return number - (number >> 63 << 64)


def occurrences(pages: DataFrame) -> DataFrame:
    """``(host, layout, token, place, row, n, chars)`` for each place and each text of ``pages(host, row, html)``.

    ``token`` is a hash. A text has no ``place``, and the page as a whole has the place '';
    ``chars`` counts the article text inside a place.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, row, page in zip(batch["host"].to_pylist(), batch["row"].to_pylist(), batch["html"].to_pylist()):
                blocks, places = blocks_of(page)
                chars = article_chars(blocks)
                texts = Counter(text_token(place, text) for place, outside, _, text, _ in blocks if not outside)
                layout = layout_of(places)
                out.append((host, layout, text_token("", ""), "", row, 1, 0))
                out += [(host, layout, text_token(p, ""), p, row, n, chars[p]) for p, n in places.items()]
                out += [(host, layout, t, None, row, n, 0) for t, n in texts.items()]
            kinds = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()
            yield pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

    names = ["host", "layout", "token", "place", "row", "n", "chars"]
    return pages.mapInArrow(counted, "host string, layout long, token long, place string, row long, n long, chars long")


def templates(pages: DataFrame) -> DataFrame:
    """``(host, layout, places, fixed, shared, n_pages)``: the template of a layout, and the texts on all its pages.

    ``fixed`` texts stand once on each page, ``shared`` ones once or more.

    Tokens share an occurrence vector if the exclusive or of a hash of each page and their count
    there is the same; no vector is ever held as a whole.
    """
    vectors = checkpointed(
        occurrences(pages)
        .groupBy("host", "layout", "token", "place")
        .agg(
            F.bit_xor(F.xxhash64("row", "n")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
        )
    )
    whole = vectors.where("place = ''").select("host", "layout", F.col("vector").alias("all"), F.col("pages").alias("n_pages"))
    # Whatever is in the template stands on every page, so a template is no longer than a page.
    template = vectors.join(whole, ["host", "layout"]).where("pages = n_pages AND (vector = all OR place IS NULL)")
    return template.groupBy("host", "layout").agg(
        F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "chars"))).alias("places"),
        F.collect_list(F.when(F.col("place").isNull() & (F.col("vector") == F.col("all")), F.col("token"))).alias("fixed"),
        F.collect_list(F.when(F.col("place").isNull(), F.col("token"))).alias("shared"),
        F.first("n_pages").alias("n_pages"),
    )


def article_slot(places: list[tuple[str, int]]) -> str:
    """The place of the template that holds the articles ('' for the whole page).

    An ``article`` or ``main`` element if the template has one with text, else the innermost
    place that holds most of the text. A place with an aside's name is taken only if it holds
    more text than the best other ``article``, or ten times that of all other places.
    """
    held = [(p, n) for p, n in places if n]
    plain, named = [], []
    for p, n in held:
        (named if has_aside_name(p) else plain).append((p, n))
    for kind in ("article", "main"):
        of_kind = lambda found: [(p, n) for p, n in found if p.rpartition("/")[2].split(".")[0] == kind]
        best = min(of_kind(plain), key=lambda x: (x[0].count("/"), x[0]), default=("", 0))
        if (other := max(of_kind(named), key=lambda x: (x[1], -x[0].count("/"), x[0]), default=("", 0)))[1] > best[1]:
            best = other
        if best[1]:
            return best[0]
    most = max((n for _, n in plain), default=0)
    if max((n for _, n in named), default=0) > 10 * most:
        plain, most = held, max(n for _, n in held)
    return max((p for p, n in plain if n >= 0.7 * most), key=lambda p: (p.count("/"), p), default="")


def blocks_inside(blocks: list[Block], slot: str) -> list[Block]:
    """The blocks in ``slot`` less those that an element's kind or a name inside the slot leaves out."""
    return [b for b in blocks if not b[1] and b[2] <= slot.count("/") and (b[0] == slot or b[0].startswith(f"{slot}/"))]


def main_text(page: str, slot: str, fixed: set[int], shared: set[int], usual: float) -> str:
    """The blocks in ``slot``, one a line, less ``fixed`` ones if the host's articles differ.

    They differ if the ``shared`` texts are at most half of ``usual``, the characters of the
    host's average article. A fixed heading stays if text that isn't fixed, or a lower heading
    that stays, comes next.
    """
    blocks = blocks_of(page)[0]
    chosen = blocks_inside(blocks, slot)
    departs = not chosen or not slot
    if departs:
        articles = {p: n for p, n in article_chars(blocks).items() if "/article" in p}
        own = [b for b in blocks_inside(blocks, "") if "/article" in b[0]]
        chosen = own or articles and blocks_inside(blocks, article_slot([*articles.items()])) or blocks_inside(blocks, "")
    tokens = [text_token(b[0], b[3]) for b in chosen]
    same = sum(len(b[3]) for b, token in zip(chosen, tokens) if token in shared)
    if 2 * same > (sum(len(b[3]) for b in chosen) if departs else usual):
        fixed = set()
    kept: list[str] = []
    below = 0  # the lowest level of a heading that the next block can belong to; 0 for none
    for (*_, text, level), token in zip(reversed(chosen), reversed(tokens)):
        stays = token not in fixed or 0 < level < below
        below = (level or 7) if stays else 0
        if stays:
            kept.append(text)
    return "\n".join(reversed(kept))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` for every row: the article of a page, one block a line.

    A null page counts as empty and has empty text. Pages with a null or odd url share the host
    ''. Repeated rows and null ids are kept; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    known = checkpointed(templates(rows.where("html <> ''").select("host", F.xxhash64("id", "url").alias("row"), "html")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = [layout_of(blocks_of(page)[1]) for page in batch["html"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(layouts, pa.int64())], [*batch.schema.names, "layout"])

    kind = rows.schema["id"].dataType.simpleString()
    pages_of = rows.mapInArrow(placed, f"id {kind}, url string, host string, html string, layout long")
    joined = pages_of.join(broadcast_if_small(known), ["host", "layout"], "left").drop("host", "layout")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, places, fixed, shared, n_pages in zip(*(batch[n].to_pylist() for n in ("html", "places", "fixed", "shared", "n_pages"))):
                chars = {p["place"]: p["chars"] for p in places or []}
                slot = article_slot([*chars.items()])
                texts.append(main_text(page, slot, set(fixed or []), set(shared or []), chars.get(slot, 0) / (n_pages or 1)))
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    return joined.mapInArrow(read, f"id {kind}, url string, text string")
