"""Main text of web pages, by deducing each host's page template from its pages.

Template tokens are markup and text that the pages of one host share.  Elements that occur equally often
on every page have the same occurrence vector and form an equivalence class.  The class with most of the
pages' text is the host's template, nested as its elements are.  What the template leaves open are its
slots.  The article is in the slots of the innermost template element that holds all text but what lies
beside the article, so that a headline or an introduction beside a large element stays.  Text that recurs
on the host's pages, such as a menu, belongs to the template too.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from shoplake.session import job_dir

#: A token belongs to a host's template when at least this share of the pages have it.
SUPPORT = 0.5
#: Text recurs only if at least so many pages have it.
RECURS = 3

# Elements whose content is not the article's.  A header within the article or the main part is.
MAIN = {"article", "main"}
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "select",
          "button", "textarea", "form", "nav", "header", "footer", "aside", "menu", "dialog"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that end an open paragraph or an open element of their own kind.
CLOSES_P = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "dd", "dt", "caption"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Words in class, id and role that hint at something beside the article.  They count for less than half of the
# page, and for whatever holds no main part while another element does.
BESIDE = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|"
    r"sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")

# A tag ends before the next one begins, so that broken markup is read in one pass, too.
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/><]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"(?i)\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
RAW_END = {t: re.compile(rf"(?i)</{t}\s*>") for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
SPACE = re.compile(r"\s+")


class Page:
    """Elements and texts of one page, read in a single pass.

    ``elements`` holds parent, path, depth, whether it is hidden and whether it hints at something beside
    the article; ``texts`` holds element, block number and text.  A path is the hash of an element's name,
    class, id and role and those around it; digits in them do not count.
    """

    def __init__(self, page: str):
        self.elements: list[tuple[int, int, int, bool, bool]] = [(-1, 0, 0, False, False)]
        self.texts: list[tuple[int, int, str]] = []
        self.main: set[int] = set()
        names, numbers, inner, opened = [""], [0], [0], Counter()  # of the open elements
        at = block = 0

        def close(name: str) -> None:
            while opened[name]:
                last = names.pop()
                opened[last] -= 1
                numbers.pop(), inner.pop()
                if last == name:
                    return

        while True:
            m = TAG.search(page, at)
            if text := page[at: m.start() if m else len(page)]:
                self.texts.append((numbers[-1], block, text))
            if not m:
                break
            at = m.end()
            closing, name = m[1], (m[2] or "").lower()
            if not name:
                continue
            if name in BLOCKS:
                block += 1
            if closing:
                close(name)
                continue
            if name == "br":
                self.texts.append((numbers[-1], block, " "))
            if name in VOID or m[3].endswith("/"):
                continue
            if name in RAW_END:
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
                continue
            if name in CLOSES_P:
                close("p")
            while name in SIBLINGS and names[-1] in SIBLINGS[name]:
                close(names[-1])
            label = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(m[3])) if m[3] else ""
            parent = numbers[-1]
            path = xxh3_64_intdigest(f"{name}.{re.sub('[0-9]+', '#', label)}", self.elements[parent][1]) >> 1
            self.elements.append((parent, path, len(names), name in HIDDEN and not (name == "header" and inner[-1]),
                                  bool(label and BESIDE.search(label))))
            names.append(name)
            numbers.append(len(self.elements) - 1)
            inner.append(inner[-1] or name in MAIN)
            opened[name] += 1
            if name in MAIN:
                self.main.add(numbers[-1])
        self._tell_apart()

    def _tell_apart(self) -> None:
        """Sizes of the elements' text without hidden parts, and which elements lie beside the article."""
        hidden = [False] * len(self.elements)
        for k, (parent, _, _, own, _) in enumerate(self.elements[1:], 1):
            hidden[k] = own or hidden[parent]
        sizes = self._sizes(hidden)
        main = [k in self.main and sizes[k] > 0 for k in range(len(sizes))]
        for k in range(len(sizes) - 1, 0, -1):
            main[self.elements[k][0]] |= main[k]
        self.beside = hidden
        for k, (parent, _, _, _, hint) in enumerate(self.elements[1:], 1):
            self.beside[k] = hidden[k] or self.beside[parent] or (
                hint and (2 * sizes[k] < sizes[0] or (main[0] and not main[k])))
        self.sizes = self._sizes(self.beside)

    def _sizes(self, left_out: list[bool]) -> list[int]:
        sizes = [0] * len(self.elements)
        for k, _, text in self.texts:
            if not left_out[k]:
                sizes[k] += len(text.strip())
        for k in range(len(sizes) - 1, 0, -1):  # parents come before their children
            sizes[self.elements[k][0]] += sizes[k]
        return sizes

    def paths(self) -> dict[int, tuple[int, int, int]]:
        """For every path with text, its depth, how often it occurs and its characters of text."""
        found: dict[int, tuple[int, int, int]] = {}
        for (_, path, depth, _, _), size in zip(self.elements, self.sizes):
            if size:
                _, n, before = found.get(path, (0, 0, 0))
                found[path] = depth, n + 1, before + size
        return found

    def blocks(self, root: int | None = None) -> list[str]:
        """The blocks of text inside the element with path ``root``, or all; none that lie beside the article."""
        inside = [root is None] * len(self.elements)
        for k, (parent, path, *_) in enumerate(self.elements):
            inside[k] = inside[k] or path == root or (k > 0 and inside[parent])
        blocks: dict[int, list[str]] = {}
        for k, block, text in self.texts:
            if inside[k] and not self.beside[k]:
                blocks.setdefault(block, []).append(text)
        texts = (SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks.values())
        return [t for t in texts if t]


def text_key(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def article_text(markup: str, root: int | None, recurring: list[int] | None) -> str:
    """Text of the slots inside ``root``; without one, of the whole page but what lies beside the article.

    Blocks that recur on the host's pages are left out, unless they are most of the text.
    """
    page = Page(markup)
    blocks = (page.blocks(root) if root is not None else []) or page.blocks()
    known = set(recurring or ())
    own = [b for b in blocks if text_key(b) not in known]
    return "\n\n".join(own if 2 * sum(map(len, own)) >= sum(map(len, blocks)) else blocks)


def host_templates(pages: DataFrame) -> DataFrame:
    """What the pages of each host share: ``host``, ``root`` (the path of the element that holds the article)
    and ``recurring`` (keys of the texts that most pages have).

    ``pages`` has ``host``, ``page`` (a number) and ``html``.  A path's occurrence vector over the
    host's pages is added up as a sum of hashes of page and count, so paths fall into equivalence
    classes without gathering the pages of a host.
    """
    names = ["host", "page", "path", "depth", "n", "size"]

    def measure(batches):
        for batch in batches:
            rows: list[tuple] = []
            for host, page, text in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
                read = Page(text or "")
                rows += [(host, page, path, *found) for path, found in read.paths().items()]
                rows += [(host, page, key, None, 1, 0) for key in set(map(text_key, read.blocks()))]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             names=names)

    tokens = (pages.select("host", "page", "html")
              .mapInArrow(measure, "host string, page bigint, path bigint, depth bigint, n bigint, size bigint")
              .groupBy("host", "path", "depth")
              .agg(F.count("*").alias("pages"), F.max("n").alias("most"), F.sum("size").alias("size"),
                   F.sum(F.shiftright(F.xxhash64("page", "n"), 20)).alias("vector")))
    whole = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    is_text = F.col("depth").isNull()
    shared = tokens.join(whole, "host").where((F.col("pages") >= SUPPORT * F.col("all_pages"))
                                              & F.when(is_text, F.col("pages") >= RECURS).otherwise(F.col("most") == 1))
    # the texts form one group; a page has at least half of them on average
    classes = shared.groupBy("host", is_text.alias("is_text"), F.when(~is_text, F.col("vector")).alias("vector")).agg(
        F.max("size").alias("size"), F.collect_list(F.struct("depth", "path", "size")).alias("tokens"))
    best = classes.groupBy("host").agg(
        F.max(F.when(~F.col("is_text"), F.struct("size", F.size("tokens").alias("n"), "tokens"))).alias("best"),
        F.max(F.when(F.col("is_text"), F.col("tokens.path"))).alias("recurring"))
    inner = F.filter("best.tokens", lambda t: t["size"] == F.col("best.size"))
    return best.select("host", F.array_max(inner)["path"].alias("root"), "recurring")


def extract_text(pages: DataFrame, url: str = "url", markup: str = "html", id_col: str = "page_id") -> DataFrame:
    """The main text of every page, as the column ``text`` beside the page's id and url.

    Character references are decoded, white space inside a block becomes one space, and the blocks
    stand in page order with an empty line between them.  Pages without a url form one host.  Where
    a page lacks its host's article element, everything but menus, notices and the like is taken.  Null
    and empty pages have an empty text; broken markup is read as far as it goes.  The templates, one
    row for each host, are written to the session's shared folder, so that pages are matched with
    them by size: small ones are sent to the pages, and a busy host is divided otherwise.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url}`").alias("url"), host.alias("host"),
                        F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{url}`")).alias("page"), F.col(f"`{markup}`").alias("html"))
    schema = StructType([*rows.select("page_id", "url").schema, StructField("text", StringType())])

    def extract(batches):
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("html", "root", "recurring"))
            texts = [article_text(*row) if row[0] else "" for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=schema.names)

    templates, path = host_templates(rows), f"{job_dir(pages.sparkSession, 'page_templates')}/{uuid.uuid4().hex}"
    templates.write.parquet(path)
    templates = pages.sparkSession.read.schema(templates.schema).parquet(path)
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "root", "recurring").mapInArrow(extract, schema)
