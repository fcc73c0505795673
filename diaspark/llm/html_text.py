"""Main text of web pages by the distribution of text over their lines.

A page is cut into lines, one for each block element. Markup, scripts and styles go, and so do
blocks that say themselves that they are not the article: menus, headers, footers, sidebars,
notices, adverts, forms and comments. If the page has an article or main element, the lines
left inside it are the article.

Otherwise the distribution of text decides. Several set-aside lines in a row end one stretch of
text and begin the next, and text lengths are summed over a sliding window of each stretch's own
lines. Stretches of mere labels have low sums; the article reaches from the first to the last of
the others, so an advert or a list of links in its midst cuts nothing off."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body br button dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing; they never hold back the end of what encloses them.
OPEN_ENDED = frozenset("p li dt dd tr td th option b i em strong a span".split())
#: Elements, and words in names of classes and roles, that mark what is not the article.
ASIDE_TAGS = frozenset("nav footer aside form menu button select dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo promoted related reply respond share sharing sidebar social sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))

#: Lines in one window of the distribution, and set-aside lines in a row that part two stretches.
WINDOW = 3
#: A stretch of labels has less than this share of the text in the page's fullest window.
LABELS = 1 / 8
SENTENCE = re.compile(r"""[.!?…。！？؟।]["'»”’)\]]*$""")


def page_lines(source: str) -> list[tuple[str, bool, bool, bool]]:
    """A page's lines as (text, lies in an article or main element, is set aside, is a title)."""
    lines: list[tuple[str, bool, bool, bool]] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, main, aside
    text: list[str] = []
    at = 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            lines.append((joined, any(t[1] for t in open_tags), any(t[2] for t in open_tags), any(t[0] == "h1" for t in open_tags)))

    for m in TAG.finditer(source):
        text.append(source[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name in BLOCKS:
            close()
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None and (name not in OPEN_ENDED or all(t[0] in OPEN_ENDED for t in open_tags[depth:])):
                del open_tags[depth:]
        elif name not in VOID and not m[4].endswith("/"):
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):  # the next one ends the last
                while open_tags and open_tags[-1][0] in OPEN_ENDED and any(t[0] == name for t in open_tags[-3:]):
                    open_tags.pop()
            words = {w for n in NAMED.finditer(m[4]) for w in re.split(r"[^a-z]+", (n[1] or n[2] or n[3] or "").lower())} if m[4] else set()
            inside = any(t[1] for t in open_tags)
            aside = name in ASIDE_TAGS or name == "header" and not inside or bool(words & ASIDE_NAMES) and name not in MAIN_TAGS and name not in ("html", "body")
            open_tags.append((name, name in MAIN_TAGS, aside))
    text.append(source[at:])
    close()
    return lines


def main_text(source: str) -> str:
    """The article's blocks, joined by newlines; empty if the page has none."""
    lines = page_lines(source)
    inside = [text for text, main, aside, _ in lines if main and not aside]
    if inside:  # the page says where the article is
        return "\n".join(inside)
    stretches: list[list[tuple[str, bool]]] = []
    gap = WINDOW
    for text, _, aside, title in lines:
        if aside:
            gap += 1
            continue
        if gap >= WINDOW:
            stretches.append([])
        gap = 0
        stretches[-1].append((text, title))
    fullest = [max(sum(len(text) for text, _ in s[i : i + WINDOW]) for i in range(len(s))) for s in stretches]
    least = LABELS * max(fullest, default=0)
    belongs = [i for i, s in enumerate(stretches) if fullest[i] >= least or any(title or SENTENCE.search(text) for text, title in s)]
    return "\n".join(text for s in stretches[belongs[0] : belongs[-1] + 1] for text, _ in s) if belongs else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id_col, *keep, text)``: the article of each whole page, character references decoded,
    white space inside a block as one space, blocks in page order joined by one newline.

    A null or empty page, or one without an article, has an empty text; unclosed elements end
    with the page; repeated rows are each returned; columns not in ``keep`` are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(t or "") for t in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])

    rows = pages.select(id_col, *keep, F.col(html_col).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.schema)
