"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. A bidirectional LSTM sees each block's tags,
class names and words as hashed features, and labels it as article text or not with the whole page
in view. It learns from pages whose own markup tells the article apart, laid out anew in many ways
so that it also knows pages that name their parts otherwise.
"""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import Memo, sampled_texts, stable_hash

# Pages to learn from, those whose hashes are smallest.
TRAINING_PAGES = 200

# Long pages are learned whole, in runs of so many blocks, which bounds the memory of a training step.
TRAINING_BLOCKS = 200

INLINE_TAGS = set("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = set("script style noscript template title svg math iframe object select textarea button".split())

# Parts of a page by tag and attributes: where articles stand, and what stands around and in them.
ARTICLE_PARTS = [
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'section class="entry"',
    'div class="article-text"', 'div itemprop="articleBody"', 'div role="main"', "div", "body",
]
OTHER_PARTS = [
    "nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="menu"', 'ul class="navigation"', 'div class="sidebar"',
    'div id="header"', 'div id="footer"', 'div class="cookie-notice"', 'div class="banner notice"', 'div class="advert sponsored"',
    'section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="related links"', 'div class="breadcrumbs"',
    'div class="share social"', 'div class="newsletter signup"', 'div role="navigation"', 'div class="widget"', 'div class="reader-comment"',
]

# Names that tell nothing of a part, as deep markup has them between a part and its text.
WRAPPER_NAMES = "wrap inner outer row col md lg sm grid cell container box flex item block section body layout page module".split()

PATH_FEATURES, WORD_FEATURES, HIDDEN = 96, 24, 16
FEATURES = PATH_FEATURES + WORD_FEATURES + 3


class _BlockReader(HTMLParser):
    """Collects text blocks with the tags and names around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []  # tag, names, whether it hides its text
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(name for _, names, _ in self.open for name in names), text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE_TAGS:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID_TAGS:
            return
        if self.open and self.open[-1][0] == "button":
            self._close()  # holds no blocks, so its end tag was left out
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1][0] in (tag, "p"):
            self._close()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        # A form around an article is part of the page's frame; one inside of it asks its readers something.
        hides = tag in HIDDEN_TAGS or tag == "form" and any(name in ("article", "main") for name, _, _ in self.open)
        self.open.append((tag, (tag, *re.findall("[a-z]+", named.lower())), hides))
        self.hidden += hides

    def handle_endtag(self, tag):
        if tag in INLINE_TAGS:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if any(tag == name for name, _, _ in self.open):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag, _, hides = self.open.pop()
        self.hidden -= hides
        return tag

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page in order: names of the tags around them, text and linked characters."""
    reader = _BlockReader()
    reader.feed(page or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def _place(name: str, size: int) -> tuple[int, float]:
    value = stable_hash(name.encode())
    return value % size, 1.0 if value >> 63 else -1.0


# Each name of a path counts once, so that an outer article or footer weighs the same at any depth.
_path_places = Memo(lambda path: [_place(name, PATH_FEATURES) for name in dict.fromkeys(path)], 100_000)
_word_places = Memo(lambda word: stable_hash(word.lower().encode()) % WORD_FEATURES, 300_000)


def block_features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row of hashed features for each block."""
    features = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (path, text, linked) in zip(features, blocks):
        for place, sign in _path_places[path]:
            row[place] += sign
        places = [*map(_word_places.__getitem__, text.split())]
        row[PATH_FEATURES:-3] = np.bincount(places, minlength=WORD_FEATURES) / len(places)
        row[-3:] = np.log(len(text)) / 5, linked / len(text), 1
    return features


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shape = (2, FEATURES + HIDDEN, 4 * HIDDEN)
        self.weights = [(rng.standard_normal(shape) * 0.1).astype(np.float32), (rng.standard_normal(2 * HIDDEN) * 0.1).astype(np.float32)]

    def _run(self, x: np.ndarray, direction: int) -> tuple[np.ndarray, list]:
        """Hidden states of (time, page, features) and what the backward pass needs."""
        hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs = x @ self.weights[0][direction, :FEATURES]
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            gates = inputs[t] + hidden @ self.weights[0][direction, FEATURES:]
            opened = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            keep, write, show = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = (hidden, cell), keep * cell + write * new
            hidden = show * np.tanh(cell)
            steps.append((*before, keep, write, show, new, cell))
            states[t] = hidden
        return states, steps

    def predict(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of article text for padded pages, as (time, page)."""
        return self._forward(x, lengths)[0]

    def _forward(self, x: np.ndarray, lengths: np.ndarray) -> tuple:
        # The second direction reads each page from its own last block.
        turned = np.where((t := np.arange(len(x))[:, None]) < lengths, lengths - 1 - t, t)
        back = np.take_along_axis(x, turned[:, :, None], axis=0)
        ahead, behind = self._run(x, 0), self._run(back, 1)
        states = np.concatenate([ahead[0], np.take_along_axis(behind[0], turned[:, :, None], axis=0)], axis=2)
        return 1 / (1 + np.exp(-(states @ self.weights[1]))), states, turned, (x, back), (ahead[1], behind[1])

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross-entropy by backpropagation through time."""
        found, states, turned, inputs, steps = self._forward(x, lengths)
        error = np.where(np.arange(len(x))[:, None] < lengths, found - labels, 0) / lengths.sum()
        gradient = np.zeros_like(self.weights[0])
        from_output = error[:, :, None] * self.weights[1]
        for direction in (0, 1):
            into = from_output[:, :, direction * HIDDEN : (direction + 1) * HIDDEN]
            if direction:
                into = np.take_along_axis(into, turned[:, :, None], axis=0)
            recurrent = self.weights[0][direction, FEATURES:]
            to_hidden = to_cell = 0
            for t in range(len(x) - 1, -1, -1):
                hidden, before, keep, write, show, new, cell = steps[direction][t]
                to_hidden = into[t] + to_hidden
                shown = np.tanh(cell)
                to_cell = to_cell + to_hidden * show * (1 - shown**2)
                gates = np.concatenate(
                    [
                        to_cell * before * keep * (1 - keep),
                        to_cell * new * write * (1 - write),
                        to_hidden * shown * show * (1 - show),
                        to_cell * write * (1 - new**2),
                    ],
                    axis=1,
                )
                gradient[direction, :FEATURES] += inputs[direction][t].T @ gates
                gradient[direction, FEATURES:] += hidden.T @ gates
                to_hidden, to_cell = gates @ recurrent.T, to_cell * keep
        return [gradient, np.einsum("tp,tph->h", error, states)]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 10, rate: float = 0.01) -> None:
        """Train with Adam on (features, labels) of each page."""
        rng, step = np.random.default_rng(2), 0
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for _ in range(passes):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), 32):
                x, lengths = _padded([pages[i][0] for i in order[start : start + 32]])
                labels = np.zeros(x.shape[:2], np.float32)
                for column, i in enumerate(order[start : start + 32]):
                    labels[: lengths[column], column] = pages[i][1]
                step += 1
                for weight, (mean, square), gradient in zip(self.weights, moments, self.gradients(x, lengths, labels)):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def article_blocks(self, pages: list[list]) -> list[np.ndarray]:
        """For each page's blocks, which of them are article text."""
        result: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, min(256, 100_000 // longest)) :]  # pages of about one length, in bounded memory
            del order[-len(some) :]
            x, lengths = _padded([block_features(pages[i]) for i in some])
            found = self.predict(x, lengths) >= 0.5
            for column, i in enumerate(some):
                result[i] = found[: lengths[column], column]
        return result


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(page) for page in pages])
    x = np.zeros((lengths.max(), len(pages), FEATURES), np.float32)
    for column, page in enumerate(pages):
        x[: len(page), column] = page
    return x, lengths


def _laid_out(article: list[str], other: list[str], rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page made of real blocks in a random layout, and the label of each of its blocks."""
    parts, labels = [], []
    depth = int(rng.integers(1, 12)) if rng.random() < 0.4 else 0

    def wrappers() -> str:
        return "".join(f'<div class="{" ".join(rng.choice(WRAPPER_NAMES, 2))}">' for _ in range(depth))

    def add(part: str, texts: list[str], label: int, inner: str) -> None:
        tag = part.split()[0]
        parts.append(f"<{part}>{wrappers()}" + "".join(f"<{inner}>{html.escape(text)}</{inner.split()[0]}>" for text in texts) + "</div>" * depth + f"</{tag}>")
        labels.extend([label] * len(texts))

    def around(n: int) -> None:
        for part in rng.choice(OTHER_PARTS, n):
            texts = [str(x) for x in rng.choice(other + article, rng.integers(1, 6))]
            add(part, [" ".join(x.split()[: rng.integers(1, 30)]) for x in texts], 0, str(rng.choice(["li", "p", "div", "h3", "p"])))

    around(rng.integers(0, 4))
    where = str(rng.choice(ARTICLE_PARTS))
    parts.append(f"<{where}>{wrappers()}")
    if rng.random() < 0.7:
        parts.append(f"<h1>{html.escape(' '.join(article[0].split()[:9]))}</h1>")
        labels.append(1)
    for text in article:
        parts.append(f"<p>{html.escape(text)}</p>")
        labels.append(1)
        if rng.random() < 0.05:
            around(1)
    if rng.random() < 0.3:
        around(1)
    parts.append("</div>" * depth + f"</{where.split()[0]}>")
    around(rng.integers(0, 4))
    return "<html><body>" + "".join(parts) + "</body></html>", labels


def train_labeller(pages: DataFrame, html_column: str = "html") -> BlockLabeller:
    """Learn from at most TRAINING_PAGES pages that mark their article, and from new layouts of them."""
    marked = pages.select(html_column).where(F.col(html_column).rlike("(?i)<(article|main)[ >]"))
    rng, examples = np.random.default_rng(4), []
    outside = {"nav", "header", "footer", "aside", "form"}
    for page in sampled_texts(marked, html_column, TRAINING_PAGES):
        blocks = read_blocks(page)
        labels = [int(bool({"article", "main"} & set(path)) and not outside & set(path)) for path, _, _ in blocks]
        for start in range(0, len(blocks), TRAINING_BLOCKS):
            end = start + TRAINING_BLOCKS
            examples.append((blocks[start:end], labels[start:end]))
        article = [text for (_, text, _), label in zip(blocks, labels) if label]
        other = [text for (_, text, _), label in zip(blocks, labels) if not label]
        for _ in range(3 if article else 0):
            page, labels = _laid_out(article[: rng.integers(1, 30)], other, rng)
            if len(found := read_blocks(page)) == len(labels):
                examples.append((found, labels))
    model = BlockLabeller()
    model.fit([(block_features(blocks), np.array(labels, np.float32)) for blocks, labels in examples if blocks])
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html", text: str = "text") -> DataFrame:
    """Add column ``text``: the page's article blocks, one a line, white space within them as one blank.

    A NULL or empty page, or one without article text, gets an empty text. Scripts, styles, forms in an
    article, titles and comments in the markup are never text. Pages may be of any length; repeated rows
    get the same text. A column ``text`` that is there already is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        found = [read_blocks(page) for page in values]
        kept = sent.value.article_blocks(found)
        return pd.Series(
            ["\n".join(block[1] for block, stays in zip(*page) if stays) for page in zip(found, kept)], dtype=object
        )

    return pages.withColumn(text, extract(F.col(html_column)))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, train_labeller(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
