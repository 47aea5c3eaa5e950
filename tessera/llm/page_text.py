"""Main text of web pages, by deducing the template that pages of one host share.

Every page is a row of structure tokens (a tag with its first class). Over a host's pages each
token has an occurrence vector: how often it stands on which page. Tokens with the same vector
form an equivalence class; the classes that most pages have are the host's template, nested
by the order in which they stand. Among its elements the one that holds the article is chosen:
an article or main element, or else the innermost one that holds all text that differs between
the host's pages by more than its numbers.
What that slot contains on a page is the page's text, without the menus, forms, notices,
adverts and comments inside it. What stands around it excludes nothing: a form may hold the
whole page, and a body may be of class "no-sidebar".

Vectors are never gathered: their sum of hashes is as good for telling them apart, and adds up
in any order, so a host with a third of all pages is summed like any other.

Null html gives an empty text. Pages without a url, or with an odd one, share one host. A page
that lacks the template's element is read by its own article, or else its whole body.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import joinable
from tessera.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|title|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANKS = re.compile(r"[\x20\x09-\x0D]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
MAIN = ("article", "main")
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent notice notices popup modal newsletter "
                        "subscribe share social sidebar related comment comments disqus breadcrumb breadcrumbs menu nav navigation navbar footer header".split())
MENU = 1 << 20  # weight of an aside that never holds a whole page, among others of weight 1
MIN_SUPPORT = 0.5
_DIGITS = re.compile(r"\d+")


def events(page: str) -> Iterator[tuple[str, str, int, int]]:
    """``(kind, value, around, own)`` of a page in order. Kinds: ``text``, ``open`` and ``close``
    (value: the structure token) and ``break`` (a tag that has no end). ``around``: weight of
    the elements around it that are not an article's own text; ``own``: its own weight."""
    stack: list[tuple[str, str, int, int]] = []
    inside = lambda: stack[-1][2] + stack[-1][3] if stack else 0
    done = 0
    for m in TOKEN.finditer(page):
        if m.start() > done:
            yield "text", page[done:m.start()], inside(), 0
        done = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                yield "break", tag, inside(), 0
            while depth is not None and len(stack) > depth:
                yield "close", *stack.pop()[1:]
        elif tag in VOID or m[4].endswith("/"):
            yield "break", tag, inside(), 0
        else:
            if tag in ("p", "li", "b") and stack and stack[-1][0] == tag:
                yield "close", *stack.pop()[1:]
            names = re.split(r"[^a-z0-9]+", " ".join(x for c in _CLASS.findall(m[4]) for x in c if x).lower()) if m[4] else []
            own = MENU if tag in ASIDE_TAGS and tag != "form" else int(tag == "form" or not ASIDE_NAMES.isdisjoint(names))
            token = f"{tag}.{first}" if (first := next(filter(None, names), "")) else tag
            stack.append((tag, token, inside(), own))
            yield "open", *stack[-1][1:]
    if done < len(page):
        yield "text", page[done:], inside(), 0
    while stack:
        yield "close", *stack.pop()[1:]


def page_level(tokens: list[tuple[str, str, int, int]]) -> int:
    """Weight of the elements that hold all text of a page, which so are no asides."""
    level = min((around for kind, value, around, _ in tokens if kind == "text" and not value.isspace()), default=0)
    return level if level < MENU else 0


def main_text(page: str, slot: str | None) -> str:
    """Text inside the element ``slot``; its blocks in page order, joined by one space."""
    tokens = list(events(page))
    opened = [(around, value) for kind, value, around, _ in tokens if kind == "open"]
    if not any(value == slot for _, value in opened):
        slot = min((o for o in opened if o[1].split(".")[0] in MAIN), key=lambda o: o[0], default=(0, None))[1]
    # Of several such elements, those inside an aside are teasers or comments.
    outer = min((around for around, value in opened if value == slot), default=0)
    inside, level, blocks = int(slot is None), page_level(tokens), [[]]
    for kind, value, around, own in tokens:
        if kind in ("open", "close") and value == slot:
            if kind == "open" and not inside:
                level = outer + own if around == outer else -1
            inside += 1 if kind == "open" else -1
        if kind == "text":
            if inside and around <= level:
                blocks[-1].append(value)
        elif value.split(".")[0] not in INLINE:
            blocks.append([])
    clean = (_BLANKS.sub(" ", html.unescape("".join(b))).strip(" ") for b in blocks if b)
    return " ".join(b for b in clean if b)


def host_of(url: str | None) -> str:
    m = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return m[1].lower() if m else ""


def token_vectors(pages: DataFrame) -> DataFrame:
    """Per host and structure token: ``pages`` that have it, ``vector`` (sum of hashes of page
    and count) and mean ``place`` on the page. Of the text right inside it: whether it ``varies``,
    and the first and last path (``low``, ``high``) of elements that hold all of it on a page.
    The token ``""`` stands for the whole page."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for url, page in zip(batch.column(0), batch.column(1), strict=True):
                page, host = page.as_py() or "", host_of(url.as_py())
                number, places, said, holders, path = {}, {}, {}, {}, []
                tokens = list(events(page))
                level = page_level(tokens)
                for i, (kind, value, around, _) in enumerate(tokens):
                    block = kind != "text" and value.split(".")[0] not in INLINE
                    if kind == "text" and around <= level and not value.isspace():
                        token = path[-1] if path else ""
                        said.setdefault(token, []).append(_DIGITS.sub("0", value))
                        held = holders.setdefault(token, path[:])
                        del held[next((n for n, (a, b) in enumerate(zip(held, path)) if a != b), min(len(held), len(path))):]
                    elif kind == "open":
                        number[value] = number.get(value, 0) + 1
                        places.setdefault(value, i)
                        if block:
                            path.append(value)
                    elif kind == "close" and block:
                        path.pop()
                key = xxhash.xxh64_intdigest(page)
                for token in ["", *number]:
                    mark = xxhash.xxh64_intdigest(f"{key}:{number.get(token, 1)}") >> 24  # sums of 2^23 pages and more fit a long
                    text = xxhash.xxh64_intdigest("\n".join(said.get(token, ()))) >> 1
                    held = "".join(f"{h}\n" for h in holders[token]) if token in holders else None
                    row = seen.setdefault((host, token), [0, 0, 0, text, text, held, held])
                    row[:3] = row[0] + 1, row[1] + mark, row[2] + places.get(token, 0)
                    row[3:5] = min(row[3], text), max(row[4], text)
                    if held is not None:
                        row[5:] = (held, held) if row[5] is None else (min(row[5], held), max(row[6], held))
            keys, rows = list(seen), list(seen.values())
            yield pa.RecordBatch.from_pydict({"host": pa.array([k[0] for k in keys], pa.string()), "token": pa.array([k[1] for k in keys], pa.string())} | {
                c: pa.array([r[i] for r in rows], pa.int64() if i < 5 else pa.string()) for i, c in enumerate(("pages", "vector", "place", "least", "most", "low", "high"))})
    parts = pages.select("url", "html").mapInArrow(count, "host string, token string, pages long, vector long, place long, least long, most long, low string, high string")
    return parts.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("vector").alias("vector"), (F.sum("place") / F.sum("pages")).alias("place"),
        (F.min("least") < F.max("most")).alias("varies"), F.min("low").alias("low"), F.max("high").alias("high"))


def host_slots(vectors: DataFrame) -> DataFrame:
    """``host, slot``: the template element that holds each host's articles."""
    classes = vectors.groupBy("host", "pages", "vector").agg(F.collect_list(F.struct("place", "token", "pages", "varies", "low", "high")).alias("tokens"))
    templates = classes.groupBy("host").agg(F.max("pages").alias("all"), F.flatten(F.collect_list("tokens")).alias("tokens"))
    frequent = lambda t: t["pages"] >= MIN_SUPPORT * F.col("all")
    nested = templates.withColumns({"template": F.sort_array(F.filter("tokens", frequent)), "texts": F.filter("tokens", lambda t: t["low"].isNotNull())})
    named = F.filter("template", lambda t: F.split(t["token"], r"\.")[0].isin(*MAIN))
    # Pages that are all alike do not tell what varies: then all text counts.
    varying = F.filter("texts", lambda t: t["varies"] | ~frequent(t))
    nested = nested.withColumn("slot", F.get(named, F.lit(0))["token"]).withColumn("texts", F.when(F.size(varying) > 0, varying).otherwise(F.col("texts")))
    # What the first and the last path in order share, all paths share.
    ends = nested.select("host", "slot", "template", F.split(F.array_min("texts.low"), "\n").alias("low"), F.split(F.array_max("texts.high"), "\n").alias("high"))
    parts = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b) & (a != "")), False)
    shared = F.slice("low", F.lit(1), F.greatest(parts - 1, F.lit(0)).cast("int"))
    holders = F.filter(shared, lambda x: F.array_contains(F.col("template.token"), x) & ~F.split(x, r"\.")[0].isin("p", "b", "br"))
    return ends.select("host", F.coalesce("slot", F.try_element_at(holders, F.lit(-1))).alias("slot"))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with each page's main ``text`` in place of its html."""
    slots = joinable(host_slots(token_vectors(pages)))

    @F.arrow_udf("string")
    def host(url: pa.Array) -> pa.Array:
        return pa.array([host_of(u.as_py()) for u in url], pa.string())

    @F.arrow_udf("string")
    def text(page: pa.Array, slot: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", s.as_py()) for p, s in zip(page, slot, strict=True)], pa.string())
    keyed = pages.select("page_id", "url", "html", host("url").alias("host"))
    return keyed.join(slots, "host", "left").select("page_id", "url", text("html", "slot").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
