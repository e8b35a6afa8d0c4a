"""Main text of web pages as the best-scoring stretch of words and tags.

Words score for the article and tags against it, by weights learned from pages whose markup names the article.
One scan over a page finds the contiguous stretch with the highest sum. Menus, adverts, forms, scripts and
reader comments inside the stretch are left out by their element or its class and id, unless that element holds
the article itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import hash_sample
from traitcast.session import ship_package

#: Labelled pages that weights are learned from, at most.
SAMPLE_PAGES = 500
#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "object", "select"}
#: Elements that never belong to the article.
ASIDE = RAW | {"nav", "header", "footer", "aside", "form", "button", "head", "dialog", "menu"}
#: Classes, ids and roles of reader comments.
COMMENT_NAMES = re.compile(r"comments?(?:-?(?:list|area|section|form|thread))?|disqus(?:-thread)?|replies|respond", re.I)
#: Classes, ids and roles of such parts, as whole names: `has-sidebar` or `entry-header` say nothing of the kind.
ASIDE_NAMES = re.compile(COMMENT_NAMES.pattern + r"|ads?|ad-(?:slot|unit|container|banner)|advert(?:s|isements?|ising)?|banner|breadcrumbs?|"
                         r"cookies?(?:-(?:notice|banner|consent|bar))?|consent|copyright|(?:site-|main-)?(?:footer|header|menu|nav|navigation|sidebar)|"
                         r"login|masthead|modal|navbar|newsletter(?:-signup)?|notices?|pager|pagination|popup|promo(?:s|tions?)?|related(?:-(?:posts|articles|links))?|"
                         r"search(?:-form)?|(?:share|sharing|social)(?:-(?:buttons|links|icons|bar))?|signup|sponsor(?:s|ed)?|subscribe|toolbar|widget", re.I)
#: Those of adverts and footers, which are no text of a page even if they are all it has.
NEVER_NAMES = re.compile(r"ads?|ad-(?:slot|unit|container|banner)|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|(?:site-|main-)?(?:footer|menu|nav|navigation)", re.I)
#: Elements that begin a block of text of their own.
BLOCK = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p",
         "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "aside"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*(?:>|$)|[^<]+|<", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"[A-Z][a-z]+(?=[A-Z])")


@dataclass
class Part:
    """An article, or an element that would be left out, with the words before its start and its end."""
    start: int
    article: bool
    comments: bool
    never: bool
    before: int
    end: int = 0
    after: int = 0

    def words(self) -> int:
        return self.after - self.before

    def holds(self, other: Part) -> bool:
        return self.start <= other.start and other.end <= self.end


def shown_parts(parts: list[Part], words: int, plain: int) -> set[int]:
    """Starts of the parts that hold the article and so must not be left out.

    The article is the longest one outside reader comments, if no more words (`plain`) stand outside all parts.
    On a page without any, a part that holds most of its `words` stays, but never a footer, menu or advert."""
    comments = [p for p in parts if p.comments]
    articles = [p for p in parts if p.article and not any(c.holds(p) for c in comments)]
    main = max(articles, key=Part.words, default=None)
    return {p.start for p in parts if not p.article and (
        p.holds(main) and main.words() >= plain if main else 2 * p.words() > words and not p.never)}


def tokens(page: str) -> list[tuple[str, str, str, bool]]:
    """(kind, context, text, in article) of every tag and text: kind is a tag like `p` or `/p`, or empty for text.

    The context is the nearest block element, or `-` within parts that don't belong to the article."""
    parts: list[Part] = []
    out = list(_scan(page, set(), parts))
    if not any(not p.article for p in parts[1:]):
        return out
    plain = sum(len(text.split()) for kind, context, text, _ in out if not kind and context != "-")
    shown = shown_parts(parts[1:], parts[0].words(), plain)
    return list(_scan(page, shown, [])) if shown else out


def _scan(page: str, shown: set[int], parts: list[Part]):
    """Tokens of a page where the parts that start at `shown` are not left out; `parts` gets the page, its articles and such parts."""
    open_: list[tuple[str, bool, Part | None]] = []
    aside = article = at = words = 0
    parts.append(Part(0, False, False, False, 0))

    def close() -> tuple[str, bool]:
        name, hidden, part = open_.pop()
        if part:
            part.end, part.after = at, words
        return name, hidden

    block = ""
    while m := TOKEN.match(page, at):
        at = m.end()
        name = m[2]
        if name is None:
            # comments, declarations and tags that never end hold no text
            if m[0] == "<" or m[0][0] != "<":
                if not open_ or open_[-1][0] not in RAW:
                    words += len(m[0].split())
                yield "", "-" if aside else block, m[0], article > 0
            continue
        name = name.lower()
        if m[1]:
            if any(n == name for n, *_ in open_):
                yield "/" + name, "-" if aside else block, "", article > 0
                while True:
                    n, hidden = close()
                    aside -= hidden
                    article -= n == "article"
                    if n == name:
                        break
                block = next((n for n, *_ in reversed(open_) if n in BLOCK), "")
            else:
                yield "/" + name, "-" if aside else block, "", article > 0
            continue
        if name in VOID or m[3].endswith("/") and name not in BLOCK:
            yield name, "-" if aside else block, "", article > 0
            continue
        if name == "p" or name == "li":
            # both end an open element of their kind
            if any(n == name for n, *_ in open_[-4:]) and next(n for n, *_ in reversed(open_) if n in BLOCK) == name:
                while open_[-1][0] != name:
                    aside -= close()[1]
                aside -= close()[1]
        named = [SPACE.sub(lambda w: w[0] + "-", x).replace("_", "-") for g in NAMES.findall(m[3]) for x in " ".join(g).split()] if "=" in m[3] else []
        hidden = name in ASIDE and not (name == "header" and article) or name not in ("article", "body", "html", "main") and any(
            ASIDE_NAMES.fullmatch(x) for x in named)
        part = None
        if name == "article" or hidden and name not in RAW:
            part = Part(m.start(), name == "article", any(COMMENT_NAMES.fullmatch(x) for x in named),
                        name in ("footer", "nav", "menu") or any(NEVER_NAMES.fullmatch(x) for x in named), words)
            parts.append(part)
            hidden = hidden and m.start() not in shown
        open_.append((name, hidden, part))
        aside += hidden
        article += name == "article"
        if name in BLOCK:
            block = name
        yield name, "-" if aside else block, "", article > 0
        if name in RAW:
            # markup inside is no markup; the closing tag alone counts
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
    while open_:
        close()
    parts[0].end, parts[0].after = at, words


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weight of a word per context (`word p`, never below 0) and of every tag (never above 0)."""
    seen: dict[str, Counter] = defaultdict(Counter)
    for page in pages:
        for kind, context, text, inside in tokens(page):
            if kind:
                seen[kind][inside] += 1
            elif n := len(text.split()):
                seen["word " + context][inside] += n
    total = {side: sum(c[side] for c in seen.values()) for side in (True, False)}
    out = {}
    for kind, c in seen.items():
        odds = log((c[True] + 1) / (total[True] + 1)) - log((c[False] + 1) / (total[False] + 1))
        out[kind] = max(odds, 0.0) if kind.startswith("word ") else min(odds, -0.01)
    return out


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the stretch with the highest sum of weights, one line per block; empty if no words score."""
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    items = []
    for k, (kind, context, text, _) in enumerate(tokens(page)):
        items.append((kind, context, text))
        if context == "-":
            continue  # what is left out anyway doesn't part the text around it
        if kind:
            total += max(weights.get(kind, -0.5), -20.0)
        else:
            total += len(text.split()) * weights.get("word " + context, 1.0)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best[0]:
            best = (total, start, k + 1)
    blocks: list[list[str]] = [[]]
    for kind, context, text in items[best[1]:best[2]]:
        if kind.lstrip("/") in BLOCK:
            blocks.append([])
        elif kind == "br":
            blocks[-1].append(" ")
        elif not kind and context != "-":
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """page_id, url and text of every row; a null page and one without article words have an empty text.

    Weights come from at most `sample_pages` pages of under a million characters with an article element, picked
    by a hash.
    Repeated rows each get a row; other columns are not read."""
    spark = pages.sparkSession
    ship_package(spark)
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    labelled = source.where("html like '%<article%' and length(html) < 1000000").select(F.xxhash64("page_id", "html").alias("page"), "html")
    weights = learn_weights([r.html for r in hash_sample(labelled, "page", sample_pages).toLocalIterator()])

    def run(batches):
        for batch in batches:
            text = [main_text(h or "", weights) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])
    kinds = dict(source.dtypes)
    return source.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_text_report(spark, base_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
