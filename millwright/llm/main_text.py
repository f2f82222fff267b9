"""Main text of web pages, by wrappers inferred from pages of the same host.

A page is read as a stream of text slots, each with the elements around it. A
host's wrapper is a union-free regular expression over such slots: pages are
aligned one after the other, and where they differ, a slot becomes optional,
or a repeated group. Each slot also records how much text it held and whether
that was the same on every page. The wrapper then tells in which places the
host's pages keep their articles, one for each layout, and which texts are
furniture.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.joins import broadcast_if_small

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-z][^>]*>?""", re.S | re.I)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article, and words in names that say so.
FURNITURE = frozenset("nav header footer aside form menu button dialog head fieldset".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer form "
    "header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that can surround a whole page, whatever they are named.
AROUND = frozenset("html body div section form fieldset article main table tbody tr td center".split())
#: Different pages on which a text outside an article must be the same to be furniture.
MIN_PAGES = 3
#: Slots of a wrapper; a host's wrapper must not grow with its pages.
MAX_SLOTS = 2048
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def slots(page: str) -> list[tuple[str, str]]:
    """The texts of a page in order, each with the path of block elements
    around it; character references are decoded, white space is as it was."""
    found: list[tuple[str, list[str]]] = []
    path: list[str] = []
    at = 0

    def text(part: str) -> None:
        where = "/".join(path)
        if found and found[-1][0] == where and found[-1][1] is not None:
            found[-1][1].append(part)
        elif part:
            found.append((where, [part]))

    def cut() -> None:
        if found and found[-1][1]:
            found.append(("", []))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            continue
        cut()
        if name in EMPTY:
            continue
        bare = [p.partition(".")[0] for p in path]
        if token[2]:
            if name in bare:
                del path[len(bare) - 1 - bare[::-1].index(name) :]
            continue
        if bare and (bare[-1] == "p" or bare[-1] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
            path.pop()
        names = "" if name in ("html", "body") else " ".join(a or b or c for a, b, c in _NAMED.findall(token[4] or ""))
        path.append(".".join((name, *re.findall(r"[a-z]+", names.lower()))))
    if at < len(page):
        text(page[at:])
    return _unwrapped([(where, html.unescape("".join(parts))) for where, parts in found if parts and not "".join(parts).isspace()])


def _unwrapped(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Take an element around most of a page for one without a name if its name
    says furniture and next to nothing else would be left of the page."""
    total = sum(len(text) for _, text in found)
    while 20 * sum(len(text) for path, text in found if not _furniture(path)) < total:
        held: Counter[str] = Counter()
        for path, text in found:
            parts = path.split("/")
            first = next((i for i, part in enumerate(parts) if _furniture(part)), None)
            if first is not None:
                held["/".join(parts[: first + 1])] += len(text)
        around, chars = held.most_common(1)[0]
        before, _, last = around.rpartition("/")
        if 2 * chars < total or last.partition(".")[0] not in AROUND:
            break
        name = last.partition(".")[0]
        plain = f"{before}/" * bool(before) + (name if name in ARTICLE else "div")
        found = [(plain + path[len(around) :] if (path + "/").startswith(around + "/") else path, text) for path, text in found]
    return found


def _furniture(path: str) -> bool:
    return any(name in FURNITURE or FURNITURE_NAMES.intersection(names)
               for name, *names in (element.split(".") for element in path.split("/")))


def _in_article(path: str) -> bool:
    return any(ARTICLE.intersection(element.split(".")) for element in path.split("/"))


def page_wrapper(page: str) -> list[dict]:
    """A page as a wrapper of its own: a slot for each text, repeats joined."""
    found = slots(page)
    told = crc32("\n".join(text.strip() for path, text in found if not _furniture(path)).encode())
    return _bounded(_folded([
        {"path": path, "many": False, "maybe": False, "pages": 1, "seen": [told], "chars": len(text), "text": _mark(text)}
        for path, text in found]))


def _mark(text: str) -> int:
    return crc32(text.strip().encode())


def _joined(a: dict, b: dict, pages: int, many: bool) -> dict:
    """Two slots as one. ``seen`` names up to ``MIN_PAGES`` pages by what they
    say, so that copies of a page count once."""
    return {"path": a["path"], "many": many, "maybe": a["maybe"] or b["maybe"], "pages": pages,
            "seen": sorted({*a["seen"], *b["seen"]})[:MIN_PAGES], "chars": a["chars"] + b["chars"],
            "text": a["text"] if a["text"] == b["text"] else None}


def _folded(wrapper: list[dict]) -> list[dict]:
    """Join groups of up to three slots that follow themselves: (ab)(ab) is
    (ab)+, kept as repeated slots."""
    out: list[dict] = []
    for slot in wrapper:
        out.append(slot)
        for size in (1, 2, 3):
            a, b = out[-2 * size : -size], out[-size:]
            if len(a) == size and [s["path"] for s in a] == [s["path"] for s in b]:
                out[-2 * size :] = [_joined(x, y, max(x["pages"], y["pages"]), True) for x, y in zip(a, b, strict=True)]
                break
    return out


def aligned(a: list[dict], b: list[dict]) -> list[dict]:
    """The wrapper of all pages of two wrappers: slots in only one of them are
    optional, and what now follows itself is repeated."""
    if not a or not b:
        return a or b
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, [s["path"] for s in a], [s["path"] for s in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y, x["pages"] + y["pages"], x["many"] or y["many"]) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            out += [s | {"maybe": True} for s in (*a[i:j], *b[k:m])]
    return _bounded(_folded(out))


def _bounded(wrapper: list[dict]) -> list[dict]:
    """Bring a wrapper of more than ``MAX_SLOTS`` slots below that number.

    Furniture known by its name needs no slot and articles need one. The text
    of slots that the fewest pages have, such as elements with names of their
    own on every page, is counted to the element around them.
    """
    while len(wrapper) > MAX_SLOTS:
        few = sorted(s["pages"] for s in wrapper)[len(wrapper) // 2]
        out: dict[int | str, dict] = {}
        for place, slot in enumerate(wrapper):
            path = slot["path"]
            if _furniture(path):
                continue
            if not _in_article(path) and slot["pages"] > few:
                out[place] = slot
                continue
            path = "article" if _in_article(path) else path.rpartition("/")[0]
            slot = slot | {"path": path, "maybe": True, "text": None}
            out[path] = _joined(out[path], slot, max(out[path]["pages"], slot["pages"]), True) if path in out else slot
        wrapper = list(out.values())
    return wrapper


def rules(wrapper: list[dict]) -> dict:
    """What a wrapper says about a host: the places outside ``article``
    elements that hold its articles, most text first, and the texts that are
    furniture, by path and checksum."""
    outside = [s for s in wrapper if not _in_article(s["path"]) and not _furniture(s["path"])]
    constant = [s["text"] is not None and len(s["seen"]) >= MIN_PAGES for s in outside]
    left = [s for s, same in zip(outside, constant, strict=True) if not same]
    places = []
    while left:  # what one layout's place doesn't hold may be another layout's article
        places.append(_place(left))
        left = [s for s in left if not _under(s["path"], places[-1])]
    return {"places": places, "drop": [[s["path"], s["text"]] for s, same in zip(outside, constant, strict=True) if same]}


def _under(path: str, place: str) -> bool:
    return not place or (path + "/").startswith(place + "/")


def _place(found: list[dict]) -> str:
    """The innermost element that holds nearly all text of these slots."""
    place, total = "", sum(s["chars"] for s in found)
    while True:
        inner: Counter[str] = Counter()
        for slot in found:
            if _under(slot["path"], place) and slot["path"] != place:
                inner["/".join(slot["path"].split("/")[: place.count("/") + 2 if place else 1])] += slot["chars"]
        path, chars = inner.most_common(1)[0] if inner else ("", 0)
        if not path or chars < 0.8 * total or path.rpartition("/")[2].split(".")[0] in ("p", "li", "td"):
            return place
        place = path


def main_text(page: str, rule: dict) -> str:
    """A page's article by its host's rules, in one line.

    Of the host's places, the one with the most text on this page counts.
    Text in ``article`` elements counts double, as they usually hold the
    article, but may also be cards beside it.
    """
    drop = {(path, text) for path, text in rule["drop"]}
    parts = [(path, text) for path, text in slots(page) if not _furniture(path)]
    told = [(path, text) for path, text in parts if (path, _mark(text)) not in drop] or parts
    held: dict[str | None, list[str]] = {}
    for path, text in told:
        place = None if _in_article(path) else next((p for p in rule["places"] if _under(path, p)), "")
        held.setdefault(place, []).append(text)
    chosen = max(held, key=lambda place: sum(map(len, held[place])) * (2 if place is None else 1), default=None)
    return " ".join(" ".join(held.get(chosen, ())).split())


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper per host from the pages of each batch."""
    for batch in batches:
        hosts: dict[str, list[dict]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            hosts[host] = aligned(hosts.get(host, []), page_wrapper(page.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(hosts), pa.string()), pa.array([json.dumps(w) for w in hosts.values()], pa.string())],
                                         ["host", "wrapper"])


def _merged(table: pa.Table) -> pa.Table:
    whole: list[dict] = []
    for part in table["wrapper"].to_pylist():
        whole = aligned(whole, json.loads(part))
    return pa.table({"host": table["host"][:1], "wrapper": pa.array([json.dumps(whole)], pa.string())})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from all pages with ``host`` and
    ``html``. Each task aligns its own pages; only wrappers are shuffled, and
    those of a large host are joined in two steps."""
    parts = pages.select("host", "html").mapInArrow(_partial, "host string, wrapper string")
    parts = parts.withColumn("part", F.spark_partition_id() % 64)
    some = parts.groupBy("host", "part").applyInArrow(_merged, "host string, wrapper string")
    return some.groupBy("host").applyInArrow(_merged, "host string, wrapper string")


def extract_main_text(df: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``main_text``, the article of every page; empty if it has none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. Null pages count as empty. Pages without a
    host in their address share one wrapper. A column ``main_text`` of ``df``
    is replaced, all others are kept.
    """
    kept = [F.col(c) for c in df.columns if c != "main_text"]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _HOST, 1))
    pages = df.select(F.struct(*kept).alias("row"), host.alias("host"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    wrappers = infer_wrappers(pages).checkpoint()

    @F.arrow_udf("string")
    def extract(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        known: dict[str, dict] = {}
        out = []
        for text, rule in zip(page.to_pylist(), wrapper.to_pylist(), strict=True):
            if rule not in known:
                known[rule] = rules(json.loads(rule))
            out.append(main_text(text, known[rule]))
        return pa.array(out, pa.string())

    joined = pages.join(broadcast_if_small(wrappers, limit_rows=10_000), "host")
    return joined.select("row.*", extract("html", "wrapper").alias("main_text"))
