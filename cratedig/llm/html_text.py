"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is parsed into its leaf blocks: stretches of text between block-level tags.
Each has features of its surroundings (tags and class or id words of its ancestors)
and of its text (length, share of links, final punctuation).  The model scores each block as
main text or not, and each pair of neighbours, and the best sequence is decoded by Viterbi.

The training pages are up to ``TRAINING_PAGES`` of the table, drawn by a hash of
their id.  Pages with an ``article`` or ``main`` element label themselves; each one's
text is also set into page layouts whose parts are known: menus, headers, sidebars, adverts, notices,
forms, reader comments and footers around and inside the main text.

Defined results: NULL and empty pages, and pages without main text, have an empty text;
unclosed tags and comments are read as browsers do.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.blocks import once


TRAINING_PAGES = 200

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output q ruby rb rp rt "
    "s samp small span strike strong sub sup time tt u var wbr".split())
_HIDDEN = frozenset("script style title noscript template textarea select svg math iframe object canvas audio video head".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_BARRIERS = frozenset("td th table button ul ol dl body html".split())
_BODY_TAGS = frozenset("body nav header main article section div p ul table aside footer form h1 h2".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    main: bool


class BlockReader(HTMLParser):
    """Splits a page into leaf blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, frozenset[str], bool]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around, main = set(), False
            for tag, words, marked in self.stack:
                around.add("in " + tag)
                around |= words
                main |= marked
            last = next((tag for tag, _, _ in reversed(self.stack) if tag not in _INLINE), "")
            share = self.linked / max(1, len(text))
            around.update(("tag " + last, f"size {min(8, len(text.split()).bit_length())}",
                           "links most" if share > 0.6 else "links some" if share else "links none",
                           "end sentence" if text[-1] in ".!?…\"'”»" else "end open"))
            if "©" in text:
                around.add("sign copyright")
            self.blocks.append(Block(text, tuple(around), main))
        self.parts, self.linked = [], 0

    def _pop(self, i: int) -> None:
        for tag, _, _ in self.stack[i:]:
            self.links -= tag == "a"
            self.hidden -= tag in _HIDDEN
        del self.stack[i:]

    def _close(self, names: set[str] | frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in names:
                return self._pop(i)
            if self.stack[i][0] in _BARRIERS:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            if tag == "br":
                self.parts.append(" ")
                return
            if not self.hidden or tag in _BODY_TAGS:
                self._flush()
            if self.hidden and tag in _BODY_TAGS and self.stack and any(t == "head" for t, _, _ in self.stack):
                self._pop(next(i for i, s in enumerate(self.stack) if s[0] == "head"))
            self._close({"p"})
            if tag in _CLOSES:
                self._close(_CLOSES[tag])
        if tag in _VOID:
            return
        words, marked = set(), False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words.update("name " + w.lower() for w in _NAME_WORD.findall(value))
            marked |= name == "data-main"
        self.stack.append((tag, frozenset(words), marked))
        self.links += tag == "a"
        self.hidden += tag in _HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE and not self.hidden:
            self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                return self._pop(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader._flush()
    return reader.blocks


class ChainModel(NamedTuple):
    """Weights of a two-label chain: per feature towards main text, and per pair of labels."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def score(self, block: Block) -> float:
        return sum(self.weights.get(f, 0.0) for f in block.features)

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The best label sequence (Viterbi)."""
        if not blocks:
            return []
        best, back = [0.0, self.score(blocks[0])], []
        for block in blocks[1:]:
            own = (0.0, self.score(block))
            come = [[best[a] + self.pairs[a][b] for a in (0, 1)] for b in (0, 1)]
            back.append([int(c[1] > c[0]) for c in come])
            best = [max(come[b]) + own[b] for b in (0, 1)]
        label = int(best[1] > best[0])
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]


def _log_add(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(-abs(a - b)))


def fit(pages: list[list[Block]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximum likelihood by stochastic gradient steps, with forward-backward sums per page."""
    model = ChainModel({"bias": 0.0}, [[0.0, 0.0], [0.0, 0.0]])
    weights, pairs = model
    order, draw = [p for p in pages if p], random.Random(7)
    for number in range(rounds):
        step = rate / (1 + number)
        draw.shuffle(order)
        for blocks in order:
            own = [(0.0, model.score(b)) for b in blocks]
            ahead, behind = [list(own[0])], [[0.0, 0.0]]
            for o in own[1:]:
                last = ahead[-1]
                ahead.append([_log_add(last[0] + pairs[0][b], last[1] + pairs[1][b]) + o[b] for b in (0, 1)])
            for o in reversed(own[1:]):
                after = behind[-1]
                behind.append([_log_add(pairs[a][0] + o[0] + after[0], pairs[a][1] + o[1] + after[1]) for a in (0, 1)])
            behind.reverse()
            total = _log_add(*ahead[-1])
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i, block in enumerate(blocks):
                error = block.main - math.exp(min(0.0, ahead[i][1] + behind[i][1] - total))
                for f in block.features:
                    weights[f] = weights.get(f, 0.0) * (1 - step * decay) + step * error
                if i:
                    change[blocks[i - 1].main][block.main] += 1
                    for a in (0, 1):
                        for b in (0, 1):
                            change[a][b] -= math.exp(min(0.0, ahead[i - 1][a] + pairs[a][b] + own[i][b] + behind[i][b] - total))
            for a in (0, 1):
                for b in (0, 1):
                    pairs[a][b] += step * change[a][b] / len(blocks)
    return model


#: Elements that hold main text, and elements that hold other parts of a page ({} is their text).
MAIN_PARTS = [
    "<article {m}>{}</article>", "<main {m}>{}</main>", "<main><article {m}>{}</article></main>", '<div class="post-content" {m}>{}</div>',
    '<div id="content"><div class="entry" {m}>{}</div></div>', '<div class="article-body" {m}>{}</div>',
    '<section class="story text" {m}>{}</section>', '<div id="main" {m}>{}</div>', '<div {m}>{}</div>']
OTHER_PARTS = [
    '<nav><ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul></nav>', '<ul class="menu"><li><a href="/c">{}</a></li></ul>',
    '<header><p>{}</p></header>', '<header class="site-header"><a href="/">{}</a><p>{}</p></header>', '<div class="ad">{}</div>',
    '<div class="advert banner"><p>{}</p></div>', '<div class="sponsored promo">{}</div>', '<aside><h3>{}</h3><p>{}</p></aside>',
    '<div class="sidebar widget"><h3>{}</h3><p>{}</p></div>', '<div id="sidebar"><ul><li>{}</li></ul></div>', '<div class="breadcrumb"><a href="/">{}</a></div>',
    '<div class="cookie-notice"><p>{}</p><button>{}</button></div>', '<div class="notice alert consent">{}</div>', '<div role="alert" id="cookie-banner">{}</div>',
    '<form action="/s"><label>{}</label><input name="q"><button>{}</button></form>', '<div class="newsletter subscribe"><form><p>{}</p></form></div>',
    '<section id="comments"><h2>{}</h2><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
    '<div class="comments"><p>{}</p><p>{}</p></div>', '<ol class="comment-list replies"><li><p>{}</p></li></ol>', '<div class="related share social"><a href="/r">{}</a></div>',
    '<footer><p>{}</p></footer>', '<footer>&copy; {}</footer>', '<div class="footer copyright">{}</div>']
_APART = frozenset("nav header footer aside form button".split())
_APART_NAMES = frozenset(
    f"name {w}" for part in OTHER_PARTS for names in re.findall(r'(?:class|id)="([^"]*)"', part) for w in _NAME_WORD.findall(names))


def _labelled(html: str) -> list[Block]:
    """The blocks of a page that marks its main text by an ``article`` or ``main`` element; none for others."""
    blocks = read_blocks(html)
    apart = {f"in {tag}" for tag in _APART} | _APART_NAMES
    marked = [b._replace(main=("in article" in b.features or "in main" in b.features) and not apart & set(b.features))
              for b in blocks]
    return marked if any(b.main for b in marked) else []


def laid_out(texts: list[str], draw: random.Random) -> list[Block]:
    """The texts as a page of a random layout, labelled."""
    def words() -> str:
        source = draw.choice(texts).split()
        start = draw.randrange(len(source))
        return " ".join(source[start:start + draw.choice((1, 2, 4, 8, 16, 40))]) + draw.choice((".", ""))

    def part() -> str:
        shape = draw.choice(OTHER_PARTS)
        return shape.format(*[words() for _ in range(shape.count("{}"))])

    inner = [f"<h1>{texts[0]}</h1>"]
    for text in texts[1:]:
        inner.append(draw.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                  "<blockquote>{}</blockquote>", '<p>{} <a href="/x">more</a></p>')).format(text))
    labels = [b._replace(main=False) for b in read_blocks("".join(part() for _ in range(draw.randrange(1, 6))))]
    shape = draw.choice(MAIN_PARTS)
    at = draw.randrange(1, len(inner) + 1)
    foreign = part() if draw.random() < 0.6 else ""
    # A foreign part inside the main element keeps its own label, so the three stretches are read with the same ancestors.
    for html, main in (("".join(inner[:at]), True), (foreign, False), ("".join(inner[at:]), True)):
        labels += [b._replace(main=main) for b in read_blocks(shape.replace("{m}", "").format(html))]
    return labels + [b._replace(main=False) for b in read_blocks("".join(part() for _ in range(draw.randrange(1, 6))))]


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> ChainModel:
    """A model from at most ``limit`` pages of the table."""
    rows = pages.filter(F.length("html") > 0)
    ids = [r[0] for r in rows.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(limit).collect()]
    sample = [r.html for r in rows.filter(F.col("page_id").isin(ids)).select("page_id", "html").orderBy("page_id").limit(limit).collect()]
    draw, training = random.Random(11), []
    for html in sample:
        marked = _labelled(html)
        texts = [b.text[:2000] for b in marked if b.main] or [b.text[:2000] for b in read_blocks(html)]
        texts = [t.replace("&", "&amp;").replace("<", "&lt;").replace("{", "(").replace("}", ")") for t in texts]
        training.append(marked)
        training += [laid_out(texts, draw) for _ in range(3) if texts]
    return fit(training)


def main_text(html: str, model: ChainModel) -> str:
    blocks = read_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def extracted(pages: DataFrame, limit: int = TRAINING_PAGES) -> DataFrame:
    """Per page: page_id, url and text."""
    model = pages.sparkSession.sparkContext.broadcast(tuple(train(pages, limit)))

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chain = ChainModel(*model.value)
        for column in pages:
            yield pa.array([main_text(html.as_py() or "", chain) for html in column], pa.string())

    return pages.select("page_id", "url", once(extract)("html").alias("text"))
