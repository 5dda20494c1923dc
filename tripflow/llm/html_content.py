"""Main text of web pages: belief propagation over the tree of block elements.

Every block element is content or boilerplate.  What it looks like (tag, class names, text
length, links) gives it odds of its own, and parents and children tend to agree; passing
messages up and down the tree turns both into the probability that the element is content.
The odds are learned from pages whose markup says where the article is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages the model is fitted on, at most, taken in the order of their hash.
TRAINING_PAGES = 2000

#: Elements whose text is never shown as text or belongs to a control.
HIDDEN = frozenset("script style noscript template head title form button select textarea iframe svg object".split())
#: Elements that stand in a page's head; any other one ends it, as </head> may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Hidden elements that don't hold another one of their kind.
NOT_NESTED = frozenset("button form select title".split())
#: Elements that run within a line and don't separate blocks.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link q s
samp small span strike strong sub sup time tt u var wbr input""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key ends an open element of these kinds.
ENDED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
            "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol pre section table ul""".split())

CONTENT_MARKS = frozenset("article main".split())
#: Tags and words in class, id or role attributes that mark boilerplate.
BOILERPLATE_MARKS = frozenset("""ad ads advert advertisement aside banner breadcrumb comment comments consent cookie cookies disqus
footer menu nav navbar navigation newsletter notice pagination popup promo promoted related replies share sidebar social
sponsor sponsored subscribe toolbar widget""".split())
#: Words that only place or shape what they are joined to, as in `comment-list`.
LAYOUT_WORDS = frozenset("""area articles bar block body bottom box buttons container content footer form global group header icons
inner item items left links list main media outer page posts primary right secondary section signup site thread top wrap
wrapper""".split())
#: Tags that say something about their text; lists, tables and divisions are used for anything.
TELLING_TAGS = frozenset("address article aside blockquote figure footer h1 h2 h3 h4 h5 h6 header main nav p pre".split())
#: Features overlap, so their log-odds are not added up in full.
FEATURE_WEIGHT = 0.35
_WORD = re.compile(r"[a-z]+")


class Block:
    """A block element: where it hangs, what it is called and the runs of text directly in it."""

    __slots__ = ("parent", "tag", "names", "chars", "linked")

    def __init__(self, parent: int, tag: str, names: frozenset):
        self.parent, self.tag, self.names, self.chars, self.linked = parent, tag, names, 0, 0


class PageTree(HTMLParser):
    """Block elements in page order, and runs of text with the block they stand in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(-1, "page", frozenset())]
        self.open = [0]
        # The hidden element that the page is in, and what is open inside it.
        self.hidden: list[str] = []
        self.links = 0
        self.texts: list[tuple[int, str]] = []
        self.buffer: list[str] = []
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            self.texts.append((self.open[-1], text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden == ["head"] and tag not in IN_HEAD or self.hidden[:1] == ["form"] and tag in CONTENT_MARKS:
            # Some pages have a form around everything.
            self.hidden.clear()
        if self.hidden:
            if tag not in VOID and not (tag in NOT_NESTED and tag in self.hidden):
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self._end_text()
            self.hidden.append(tag)
            return
        if tag in INLINE:
            if tag == "a":
                self.links = 1
            elif tag == "br":
                self.buffer.append(" ")
            return
        self._end_text()
        self.links = 0
        ended = ENDED_BY.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        while self.blocks[self.open[-1]].tag in ended:
            self.open.pop()
        if tag in VOID:
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.blocks.append(Block(self.open[-1], tag, frozenset(named.lower().split())))
        self.open.append(len(self.blocks) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden:
            if all(self.blocks[i].tag != tag for i in self.open):
                return
            # The end of an element ends all that was left open in it.
            self.hidden.clear()
        if tag in INLINE:
            if tag == "a":
                self.links = 0
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.blocks[self.open[depth]].tag == tag:
                self._end_text()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.buffer.append(data)
            block = self.blocks[self.open[-1]]
            block.chars += len(data)
            block.linked += len(data) * self.links


def _features(block: Block) -> list[str]:
    size = min(4, int(math.log10(block.chars + 1) * 1.5))
    links = "none" if not block.chars else "few" if 2 * block.linked < block.chars else "most"
    found = [f"size {size} links {links}", *(f"name {word}" for word in sorted({w for name in block.names for w in _WORD.findall(name)}))]
    tag = "heading" if re.fullmatch("h[1-6]", block.tag) else block.tag
    return [*found, f"tag {tag}"] if block.tag in TELLING_TAGS else found


def _names_boilerplate(names: frozenset) -> bool:
    """Whether some name says so as a whole, such as `comments` or `comment-list`, but not `social-science`."""
    parts = [set(_WORD.findall(name)) for name in names]
    return any(words & BOILERPLATE_MARKS and words <= BOILERPLATE_MARKS | LAYOUT_WORDS for words in parts)


def _marks(blocks: list[Block]) -> list[int | None]:
    """By block: 1 if its markup names it as the article, 0 if as boilerplate, else None.

    Of several articles beside each other, the one with the most unlinked text is meant; the
    others are teasers.
    """
    told, article = [block.chars - block.linked for block in blocks], [-1] * len(blocks)
    for i in range(len(blocks) - 1, 0, -1):
        told[blocks[i].parent] += told[i]
    for i, block in enumerate(blocks[1:], 1):
        article[i] = article[block.parent]
        if article[i] < 0 and block.tag == "article":
            article[i] = i
    meant = max((i for i in range(1, len(blocks)) if article[i] == i), key=lambda i: told[i], default=-1)
    within, marks = [False] * len(blocks), [None] * len(blocks)
    for i, block in enumerate(blocks[1:], 1):
        within[i] = within[block.parent] or block.tag in CONTENT_MARKS
        if block.tag == "article" and (article[i] != meant or i != meant and _names_boilerplate(block.names)):
            marks[i] = 0
        elif block.tag in CONTENT_MARKS:
            marks[i] = 1
        elif block.tag == "header":
            # A header within the article holds its title.
            marks[i] = None if within[i] else 0
        elif block.tag not in ("html", "body") and (block.tag in BOILERPLATE_MARKS or _names_boilerplate(block.names)):
            marks[i] = 0
    return marks


def _labels(blocks: list[Block]) -> list[int]:
    """1 for the marked article, what is in it and what it is in; 0 for all else."""
    labels: list[int] = []
    for block, mark in zip(blocks, _marks(blocks)):
        labels.append(mark if mark is not None else labels[block.parent] if block.parent >= 0 else 0)
    for i in range(len(blocks) - 1, 0, -1):
        if labels[i]:
            labels[blocks[i].parent] = 1
    return labels


def _example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column(0).to_pylist():
            blocks = PageTree(html or "").blocks
            labels = _labels(blocks)
            if not labels[0]:
                continue
            for block, label in zip(blocks[1:], labels[1:]):
                counts[f"pair {labels[block.parent]}", label] += 1
                for feature in _features(block):
                    counts[feature, label] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([f for f, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.int64()),
         pa.array(list(counts.values()), pa.int64())], names=["feature", "label", "n"])


class ContentModel:
    """Log-odds of features and the agreement between parents and children."""

    #: Log-odds that a page has an article somewhere.
    HAS_CONTENT = 4.0
    #: Examples assumed before any page is seen: blocks side with their parents.
    ASSUMED = {("pair 0", 0): 2000, ("pair 1", 0): 20, ("pair 1", 1): 200, ("tag heading", 1): 20, ("tag p", 1): 20, ("size 0 links most", 0): 20,
               ("size 1 links most", 0): 20, ("size 2 links most", 0): 20, ("size 3 links few", 1): 20, ("size 4 links few", 1): 20}

    def __init__(self, counts: dict[tuple[str, int], int]):
        seen = Counter(counts) + Counter(self.ASSUMED)
        totals = [1 + sum(n for (f, x), n in counts.items() if x == side and f.startswith("pair ")) for side in (0, 1)]
        scale = math.log(totals[0] / totals[1])
        self.odds = {f: FEATURE_WEIGHT * (math.log((seen[f, 1] + 0.5) / (seen[f, 0] + 0.5)) + scale)
                     for f in {f for f, _ in seen} if not f.startswith("pair ")}
        self.stay = [(seen[f"pair {side}", side] + 1) / (seen[f"pair {side}", 0] + seen[f"pair {side}", 1] + 2)
                     for side in (0, 1)]

    def _message(self, odds: float, upward: bool) -> float:
        ratio, (same0, same1) = math.exp(max(-30.0, min(30.0, odds))), self.stay
        if upward:
            return math.log((1 - same1 + same1 * ratio) / (same0 + (1 - same0) * ratio))
        return math.log((1 - same0 + same1 * ratio) / (same0 + (1 - same1) * ratio))

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Log-odds that each block is content, given the whole tree."""
        belief = [sum(self.odds.get(f, 0.0) for f in _features(block)) for block in blocks]
        belief[0] += self.HAS_CONTENT
        for i, mark in enumerate(_marks(blocks)):
            if mark is not None:
                belief[i] = 1000.0 if mark else -1000.0
        sent = [0.0] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            sent[i] = self._message(belief[i], upward=True)
            belief[blocks[i].parent] += sent[i]
        for i in range(1, len(blocks)):
            belief[i] += self._message(belief[blocks[i].parent] - sent[i], upward=False)
        return belief

    def text(self, html: str) -> str:
        page = PageTree(html)
        belief = self.marginals(page.blocks)
        return "\n".join(text for block, text in page.texts if belief[block] > 0)


def learn_content(pages: DataFrame, html_column: str = "html", most_pages: int = TRAINING_PAGES) -> ContentModel:
    """Learns from pages that mark their article, among the first `most_pages` different ones by hash."""
    hashed = pages.select(F.col(html_column).alias("html"), F.xxhash64(html_column).alias("hash"))
    # Only hashes are sorted; the pages below the last of them are found in a second read.
    last = hashed.select("hash").distinct().orderBy("hash").limit(most_pages).agg(F.max("hash")).first()[0]
    sample = hashed.filter(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")
    counted = sample.mapInArrow(_example_counts, "feature string, label long, n long")
    rows = counted.groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()
    return ContentModel({(row["feature"], row["label"]): row["n"] for row in rows})


def main_text(model: ContentModel, html: Column) -> Column:
    """The article's blocks, white space collapsed, joined by line feeds; empty if there is none.

    Null pages count as empty ones.  Markup may be broken or cut off: what is still open at
    the end of the page counts as closed there.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, html_column: str = "html", result_column: str = "main_text") -> DataFrame:
    """`pages` with the main text as one more column, replacing one of that name."""
    return pages.withColumn(result_column, main_text(learn_content(pages, html_column), F.col(html_column)))
