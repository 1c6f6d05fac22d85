"""Main text of web pages, without what the pages of a site have in common.

Each block's subtree is hashed by its tags and text. A subtree on ``MIN_PAGES`` pages of a host that
otherwise differ is the site's template and is deleted, inside articles as well. Copies of a page count
once, also if small parts of them differ, so that an article published many times is no template.
What a page marks as navigation, form, advert, comments and the like is left out in any case. If the page
has an article, text outside it is left out as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.session import materialize, run_dir

MIN_PAGES = 5  # a template is on this many different pages of its host at least
OWN_SHARE = 0.2  # a page with less text of its own than this is a copy of others

# A quote means something after an equals sign only, so a stray one doesn't swallow the text that follows.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?][^>]*>|<[a-zA-Z/][^>]*\Z""", re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript template iframe xmp".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
DROPPED = set("head nav footer aside button select label legend menu dialog svg canvas object audio video map datalist".split()) | RAW
# A class, id or role that is one of these marks what is not the article. Names with a second meaning, such as
# "menu" or "related", aren't among them: there the other pages of the host decide.
MARKS = set(
    "ad ads advert adverts advertisement advertisements sponsored cookie-banner cookie-consent cookie-notice gdpr nav navbar navigation"
    " breadcrumb breadcrumbs sidebar footer site-footer comments comments-area comment-list comment-respond disqus disqus_thread"
    " share-buttons social-share newsletter-signup pagination contentinfo complementary".split()
)
ROLES = MARKS | {"banner", "search", "menu", "menubar", "toolbar", "dialog", "alertdialog"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
WHOLE = {"html", "body", "main", "article"}  # never a template
# Single items and short paragraphs recur by chance, as "1 cup of sugar" does in recipes. They need this many
# words to be a template of their own; the list, table or section around them needs none.
LEAST_WORDS = dict.fromkeys("li dt dd td th tr caption".split() + sorted(HEADINGS), 8) | dict.fromkeys("p blockquote pre figcaption".split(), 4)
ARTICLE_WORDS = 8  # any other block inside an article needs as many: "Step one" recurs in articles as well
NOTICES = {"ad", "ads", "advert", "advertisement", "advertisements", "anzeige", "annonce", "publicidad", "publicité", "sponsored", "werbung"}
# An open element of the second set ends when one of the first begins.
BLOCKS = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "td", "th", "aside", "nav", "footer", "header", "form"}


def host_of(url: str) -> str:
    """SQL for the host in a column of addresses: lower case, without user and port."""
    return f"lower(regexp_extract({url}, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1))"


def _unwanted(tag: str, attributes: str, inside: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not inside):
        return True
    if not attributes or tag in WHOLE:
        return False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return True
        elif name == "id" and (inside or tag in HEADINGS):
            continue  # an anchor named after the section's title
        elif not (ROLES if name == "role" else MARKS).isdisjoint(value.split()):
            return True
    return False


class _Block:
    """An open element that is no inline one."""

    __slots__ = ("astray", "barred", "content", "first", "size", "within", "words")

    def __init__(self, first: int, barred: bool, astray: bool, within: bool) -> None:
        self.first, self.barred, self.astray = first, barred, astray
        self.within = within  # an article or main
        self.content: list[str] = []  # runs of text and hashes of inner blocks
        self.size = self.words = 0


def _read(page: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The page's main text, and its subtrees: hash, first and last character in the text, and how many
    characters are in no smaller subtree. Subtrees outside the main text have no characters."""
    runs: list[tuple[str, bool]] = []  # text between the bounds of blocks; astray or not
    buffer: list[str] = []
    found: list[tuple[int, int, int, int]] = []  # hash, first run, end, size
    articles: list[tuple[int, int, bool]] = []
    mains: list[tuple[int, int, bool]] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, muted, inside an article
    # Barred text is in an unwanted element. An article or main in there is astray: it is taken if there is no other.
    blocks = [_Block(0, False, False, False)]
    forms: list[tuple[int, int]] = []

    def flush() -> None:
        if buffer:
            text = " ".join("".join(buffer).split())
            buffer.clear()
            block = blocks[-1]
            if text and not block.barred and text.lower() not in NOTICES:
                runs.append((text, block.astray))
                block.content.append(text)
                block.size += len(text) + 1
                block.words += text.count(" ") + 1

    def close(upto: int) -> None:
        while len(stack) > upto:
            tag, _, inside = stack.pop()
            if tag in INLINE:
                continue
            flush()
            block = blocks.pop()
            if (tag == "article" and not inside) or tag == "main":
                (articles if tag == "article" else mains).append((block.first, len(runs), block.astray))
            elif tag == "form":
                forms.append((block.first, len(runs)))
            outer = blocks[-1]
            if not block.content or block.barred:
                continue
            digest = xxhash.xxh64_intdigest(f"{tag} {' '.join(block.content)}") - 2**63
            if tag not in WHOLE and block.words >= LEAST_WORDS.get(tag, ARTICLE_WORDS if block.within else 1):
                found.append((digest, block.first, len(runs), block.size))
                block.size = 0
            if not outer.barred:
                outer.content.append(f"<{digest}>")
                outer.size += block.size
                outer.words += block.words

    position, end = 0, len(page)
    while position < end:
        match = TOKEN.search(page, position)
        stop = match.start() if match else end
        if stop > position and not (stack and stack[-1][1]):
            buffer.append(html.unescape(page[position:stop]) if "&" in page[position:stop] else page[position:stop])
        if not match:
            break
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if stack[i][0] in ("article", "main", "body") and (tag in LEAST_WORDS or tag in INLINE):
                    break  # a stray end tag
            continue
        if tag not in INLINE:
            flush()
        if tag in VOID:
            continue
        if tag in RAW:  # its text is no markup
            ending = re.compile(f"</{tag}", re.I).search(page, position)
            position = ending.start() if ending else end
            after = page.find(">", position)
            position = after + 1 if ending and after >= 0 else end
            continue
        ended = {"p"} if tag in BLOCKS else CLOSES.get(tag)
        if ended:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ended:
                    close(i)
                    break
                if stack[i][0] in SCOPES:
                    break
        inside = bool(stack) and (stack[-1][2] or stack[-1][0] == "article")
        muted = bool(stack) and stack[-1][1]
        unwanted = _unwanted(tag, attributes, inside)
        if tag in INLINE:
            stack.append((tag, muted or unwanted, inside))
            continue
        outer = blocks[-1]
        barred, astray = outer.barred or muted or unwanted, outer.astray
        if barred and not inside and tag in ("article", "main"):
            barred, astray = False, True
        blocks.append(_Block(len(runs), barred, astray, outer.within or tag in ("article", "main")))
        stack.append((tag, False, inside))
    close(0)
    flush()

    spans = [(0, len(runs), False)]
    for choice in ([s for s in some if s[2] == astray] for astray in (False, True) for some in (articles, mains)):
        if choice:
            spans = choice
            break
    # where each run begins in the text; runs that aren't in it take no room
    taken = bytearray(len(runs))
    for first, last, astray in spans:
        for i in range(first, last):
            taken[i] |= runs[i][1] == astray
    # Some sites put whole pages into a form. Any other form goes with all it says.
    sizes = [0, *accumulate(len(text) * wanted for (text, _), wanted in zip(runs, taken, strict=True))]
    for first, last in forms:
        if 2 * (sizes[last] - sizes[first]) <= sizes[-1]:
            taken[first:last] = bytes(last - first)
    starts = [0]
    for (text, _), wanted in zip(runs, taken, strict=True):
        starts.append(starts[-1] + (len(text) + 1 if wanted else 0))
    subtrees = []
    for digest, first, last, size in found:
        within = any(a <= first and last <= b for a, b, _ in spans) and starts[last] > starts[first]
        subtrees.append((digest, starts[first], starts[last], size) if within else (digest, 0, 0, 0))
    return " ".join(text for (text, _), wanted in zip(runs, taken, strict=True) if wanted), subtrees


def _without(text: str, subtrees: list[int], firsts: list[int], lasts: list[int], template: list[int]) -> str:
    cut, kept, position = set(template), [], 0
    for first, last in sorted((a, b) for subtree, a, b in zip(subtrees, firsts, lasts, strict=True) if subtree in cut and b > a):
        if first > position:
            kept.append(text[position : first - 1])
        position = max(position, last)
    if position < len(text):
        kept.append(text[position:])
    return " ".join(kept)


def _templates(parsed: DataFrame, folder: str) -> DataFrame:
    """``host``, ``content`` and ``template``, the subtrees to delete, of each content that has some."""
    contents = parsed.select("host", "content", F.length("text").alias("chars"), "subtrees", "sizes").dropDuplicates(["host", "content"])
    contents = materialize(contents, f"{folder}/contents")
    often = contents.select("host", F.explode(F.array_distinct("subtrees")).alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    often = materialize(often.filter(F.col("pages") >= MIN_PAGES), f"{folder}/often")

    # A page stands for itself if it has text of its own, else for all pages with its rarest subtree.
    held = contents.select("host", "content", "chars", F.explode(F.arrays_zip("subtrees", "sizes")).alias("s"))
    held = held.select("host", "content", "chars", F.col("s.subtrees").alias("subtree"), F.col("s.sizes").alias("size")).join(often, ["host", "subtree"])
    rarest = F.min(F.when(F.col("size") > 0, F.struct("pages", "subtree")))
    held = held.groupBy("host", "content", "chars").agg(F.sum("size").alias("shared"), rarest.alias("rarest"), F.collect_set(F.struct("subtree", "pages")).alias("subtrees"))
    own = (F.col("chars") > 0) & (F.col("chars") - F.col("shared") >= OWN_SHARE * F.col("chars"))
    kind = F.when(own, F.col("content")).otherwise(F.col("rarest.subtree")).alias("kind")
    # What is about as rare as the rarest is a copy's own article, even if other pages quote it.
    least = F.when(own, 0).otherwise(1.25 * F.col("rarest.pages")).alias("least")
    held = held.select("host", "content", kind, least, "subtrees")
    held = materialize(held, f"{folder}/held")
    single = held.select("host", "content", "kind", "least", F.explode("subtrees").alias("s")).select("host", "content", "kind", "least", "s.*")
    common = single.select("host", "subtree", "kind").distinct().groupBy("host", "subtree").agg(F.count("kind").alias("kinds"))
    common = materialize(common.filter(F.col("kinds") >= MIN_PAGES).select("host", "subtree"), f"{folder}/common")
    return single.filter(F.col("pages") >= F.col("least")).join(common, ["host", "subtree"]).groupBy("host", "content").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    White space within a block becomes one space, and blocks are joined by one space in page order. A null
    or empty page has an empty text. Pages without a host in ``url`` form one site. Repeated rows
    count as one page of their site and each give a result; other columns are left out.
    """
    folder = run_dir(pages.sparkSession, "page_text")
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), F.coalesce(F.expr(host_of("url")), F.lit("")).alias("host"))
    page_id = f"page_id {rows.schema['page_id'].dataType.simpleString()}"
    lists = {"subtrees": pa.int64(), "firsts": pa.int32(), "lasts": pa.int32(), "sizes": pa.int32()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, contents, columns = [], [], [[] for _ in lists]
            for page in batch.column("html").to_pylist():
                text, subtrees = _read(page or "")
                texts.append(text)
                parts = list(zip(*subtrees, strict=True)) or [()] * len(lists)
                contents.append(xxhash.xxh64_intdigest(f"{parts[0]} {text}") - 2**63)
                for column, part in zip(columns, parts, strict=True):
                    column.append(part)
            made = [pa.array(texts, pa.string()), pa.array(contents, pa.int64())]
            made += [pa.array(column, pa.list_(kind)) for column, kind in zip(columns, lists.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), *made], ["page_id", "url", "host", "text", "content", *lists])

    schema = f"{page_id}, url string, host string, text string, content long, subtrees array<long>, firsts array<int>, lasts array<int>, sizes array<int>"
    parsed = rows.mapInArrow(parse, schema)  # parsed twice, as that takes less than to write all texts

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (batch.column(c).to_pylist() for c in ("text", "subtrees", "firsts", "lasts", "template"))
            made = [_without(text, *rest, template) if template else text for text, *rest, template in zip(*parts, strict=True)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(made, pa.string()), pa.array(map(len, made), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    cut = parsed.join(_templates(parsed, folder), ["host", "content"], "left").select("page_id", "url", "text", "subtrees", "firsts", "lasts", "template")
    return cut.mapInArrow(texts, f"{page_id}, url string, text string, n_chars long")
