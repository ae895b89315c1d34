"""Main text of web pages, by a recurrent network that labels every block.

A page is cut into leaf blocks of text. Each block becomes a vector of its hashed tag path,
its hashed words and a few measures; a bidirectional LSTM reads the blocks of a page in both directions,
so a block's label depends on the whole page. The network is trained on layouts
composed from known parts, such as menus, comments and articles, filled with text of the pages at hand.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, texts
from cinemetric.sources.tables import read_table

UNSEEN = set("script style noscript template textarea select iframe svg canvas object title button audio video math".split())
CODE, DRAWN = {"script", "style"}, {"svg", "math"}  # parts that hold no text even if unclosed; parts that may be closed by their own tag
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none""", re.I)

PATH_WIDTH, WORD_WIDTH, MEASURES, HIDDEN_UNITS = 64, 16, 6, 16
WIDTH = PATH_WIDTH + WORD_WIDTH + MEASURES

# Parts of made-up training layouts: the marks that real pages give them, as tag and class.
ARTICLES = ["article", "article", "article", "main", "div content", "div post-body", "div entry-content", "div article-text", "section story", "main article", "div page article"]
OTHERS = [
    "nav", "nav", "header", "footer", "footer", "aside", "form", "div ad", "div ad", "div advert", "div banner", "div menu", "ul nav-links", "div sidebar", "div widget",
    "div cookie-notice", "div notice", "div popup", "div newsletter", "div related", "div share", "div breadcrumbs", "div sponsored", "div promo", "div copyright",
]
INSIDE = ["div comments", "section comments", "ol comment-list", "div comment", "aside", "nav", "form", "div ad", "div advert", "footer", "div related", "div share", "div notice", "div newsletter"]


def leaf_blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text blocks in page order, each with the tags and names around it.

    Inline tags do not end a block. Comments, scripts, styles and other parts that a reader
    does not see are left out; unclosed and stray tags are tolerated.
    """
    blocks: list[tuple[str, tuple[str, ...]]] = []
    path: list[tuple[str, str]] = []
    held: list[str] = []
    held_path: tuple[str, ...] = ()
    at = 0

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                blocks.append((text, held_path))
            held.clear()

    def add(text: str) -> None:
        nonlocal held_path
        if text:
            if not held or (not held_path and text.strip()):
                held_path = tuple(mark for _, mark in path)
            held.append(text)

    unclosed: set[str] = set()

    def after(tag: str, start: int) -> int:
        """Where an unseen part ends that begins at ``start``; without a closing tag only code is skipped, up to the next tag."""
        if tag not in unclosed:
            if end := re.compile(rf"</{tag}\s*>", re.I).search(page, start):
                return end.end()
            unclosed.add(tag)
        return page.find("<", start) % (len(page) + 1) if tag in CODE else start

    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in UNSEEN and not match["close"]:
            if tag not in DRAWN or not match["rest"].endswith("/"):
                at = after(tag, at)
            continue
        if tag not in INLINE:
            flush()
        if match["close"]:
            if any(open_tag == tag for open_tag, _ in path):
                while path.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        ended = CLOSED_BY_ITSELF.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        for depth in range(len(path) - 1, -1, -1):
            if path[depth][0] in ended:
                del path[depth:]
                break
            if path[depth][0] not in INLINE:
                break
        rest = match["rest"]
        names = " ".join(v.strip("\"'") for v in NAMES.findall(rest)) if rest else ""
        path.append((tag, f"{tag} {names}{' hidden' if rest and HIDDEN.search(rest) else ''}".strip().lower()))
    add(page[at:])
    flush()
    return blocks


def place(word: str, width: int) -> int:
    return zlib.crc32(word.encode()) % width


@lru_cache(20_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and parts of names around a block; two signed places each, so few of them coincide."""
    vector = np.zeros(PATH_WIDTH, np.float32)
    for mark in path:
        tag, *names = re.split(r"[^a-z0-9]+", re.sub(r"\d+", "0", mark))
        if tag in INLINE:
            continue
        for word in [f"<{tag}>", *(n[:-1] if n.endswith("s") else n for n in names if n)]:
            code = zlib.crc32(word.encode())
            vector[code % PATH_WIDTH] += 1 - 2 * (code >> 30 & 1)
            vector[(code >> 8) % PATH_WIDTH] += 1 - 2 * (code >> 31 & 1)
    return np.clip(vector, -2, 2)


class WordPlaces(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        found = self[word] = place(word, WORD_WIDTH)
        return found


def block_vectors(blocks: list[tuple[str, tuple[str, ...]]], places: WordPlaces) -> np.ndarray:
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for i, (text, path) in enumerate(blocks):
        words = text.split(" ")
        rows[i, :PATH_WIDTH] = path_vector(path)
        rows[i, PATH_WIDTH:-MEASURES] = np.bincount([*map(places.__getitem__, words)], minlength=WORD_WIDTH) / len(words)
        rows[i, -MEASURES:] = (
            min(len(words), 200) / 200,
            np.log1p(len(text)) / 10,
            any(mark.startswith("a") and mark.split(" ")[0] == "a" for mark in path),
            text[-1] in ".!?",
            i == 0,
            1,
        )
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_one_way(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of an LSTM over ``x`` (steps, pages, width), and what its gradient needs."""
    steps, pages, _ = x.shape
    h = c = np.zeros((pages, HIDDEN_UNITS), np.float32)
    states, kept = np.zeros((steps, pages, HIDDEN_UNITS), np.float32), []
    for t in range(steps):
        joined = np.concatenate([x[t], h], axis=1)
        gates = joined @ weights
        i, f, o = np.split(sigmoid(gates[:, : 3 * HIDDEN_UNITS]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN_UNITS :])
        before, c = c, f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        kept.append((joined, i, f, o, g, before, c))
    return states, kept


def slope_one_way(weights: np.ndarray, kept: list[tuple], slopes: np.ndarray) -> np.ndarray:
    """Gradient of the weights, given that of the states."""
    total = np.zeros_like(weights)
    dh = dc = np.zeros_like(slopes[0])
    for t in range(len(kept) - 1, -1, -1):
        joined, i, f, o, g, before, c = kept[t]
        dh = dh + slopes[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        total += joined.T @ gates
        dh, dc = (gates @ weights.T)[:, -HIDDEN_UNITS:], dc * f
    return total


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, the same with each page reversed, and which places are filled."""
    longest = max(len(p) for p in pages)
    there, back = (np.zeros((longest, len(pages), WIDTH), np.float32) for _ in range(2))
    filled = np.zeros((longest, len(pages)), bool)
    for k, p in enumerate(pages):
        there[: len(p), k], back[: len(p), k], filled[: len(p), k] = p, p[::-1], True
    return there, back, filled


def reversed_pages(states: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Turn each page's filled steps round."""
    step = np.arange(len(filled))[:, None]
    source = np.where(filled, filled.sum(axis=0) - 1 - step, step)
    return np.take_along_axis(states, source[:, :, None], axis=0)


def main_odds(pages: list[np.ndarray], model: dict) -> tuple[np.ndarray, np.ndarray, tuple]:
    there, back, filled = padded(pages)
    ahead, kept_ahead = read_one_way(there, model["ahead"])
    behind, kept_behind = read_one_way(back, model["behind"])
    both = np.concatenate([ahead, reversed_pages(behind, filled), there], axis=2)
    return both @ model["out"], filled, (both, kept_ahead, kept_behind)


def made_up_page(rng: np.random.Generator, sentences: list[str]) -> tuple[str, str]:
    """A training page of known parts, and which of its blocks, in order, are main text ("1")."""
    labels: list[str] = []
    pick = lambda options: options[rng.integers(len(options))]

    def opening(part: str) -> tuple[str, str]:
        tag, _, name = part.partition(" ")
        kind = "id" if rng.random() < 0.2 else "class"
        return f'<{tag} {kind}="{name}">' if name else f"<{tag}>", f"</{tag}>"

    def text(label: str) -> str:
        labels.append(label)
        words = " ".join(pick(sentences) for _ in range(rng.integers(1, 4))).split()
        return html.escape(" ".join(words[: rng.integers(1, 4 if rng.random() < 0.3 else 60)]) or "text", quote=False)

    def other(part: str) -> str:
        start, end = opening(part)
        if rng.random() < 0.4:
            return start + "<ul>" + "".join(f'<li><a href="/">{text("0")}</a></li>' for _ in range(rng.integers(1, 7))) + "</ul>" + end
        return start + ("<p>" * (rng.random() < 0.5)).join(["", *(text("0") + "<br>" for _ in range(rng.integers(1, 4)))]) + end

    def article() -> str:
        start, end = opening(pick(ARTICLES)) if rng.random() < 0.95 else ("", "")
        parts = [f"<h1>{text('1')}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 50 if rng.random() < 0.15 else 12)):
            tag = pick(["p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre", "div", "td"])
            parts.append(f"<{tag}>{text('1')}</{tag}>")
            if rng.random() < 0.08:
                parts.append(other(pick(INSIDE)))
        if rng.random() < 0.3:
            parts.append(other(pick(INSIDE)))
        return start + "".join(parts) + end

    wrap = rng.random() < 0.3
    page = "<body>" + '<div class="wrapper">' * wrap + "".join(other(pick(OTHERS)) for _ in range(rng.integers(0, 4)))
    page += article() + "".join(other(pick(OTHERS)) for _ in range(rng.integers(0, 4))) + "</div>" * wrap + "</body>"
    return page, "".join(labels)


def fit_labeller(sentences: list[str], pages: int = 2000, rounds: int = 12, batch: int = 50, rate: float = 0.01) -> dict:
    """Train the network on made-up layouts filled with ``sentences``."""
    rng = np.random.default_rng(11)
    sentences = sentences or ["Some words to fill a page.", "Others follow them."]
    places, known = WordPlaces(), []
    while len(known) < pages:
        page, labels = made_up_page(rng, sentences)
        blocks = leaf_blocks(page)
        if len(blocks) == len(labels):
            known.append((block_vectors(blocks, places), np.array([*labels]) == "1"))
    shape = (WIDTH + HIDDEN_UNITS, 4 * HIDDEN_UNITS)
    model = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name in ("ahead", "behind")}
    model["out"] = np.zeros(2 * HIDDEN_UNITS + WIDTH, np.float32)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    spread = {k: np.zeros_like(v) for k, v in model.items()}
    turn = 0
    for _ in range(rounds):
        order = rng.permutation(len(known))
        for lo in range(0, len(order), batch):
            chosen = [known[k] for k in order[lo : lo + batch]]
            odds, filled, (both, ahead, behind) = main_odds([x for x, _ in chosen], model)
            truth = np.zeros(odds.shape, np.float32)
            for k, (_, labels) in enumerate(chosen):
                truth[: len(labels), k] = labels
            error = ((sigmoid(odds) - truth) * filled / filled.sum()).astype(np.float32)
            back = error[:, :, None] * model["out"]
            slopes = {
                "out": np.einsum("tp,tpw->w", error, both),
                "ahead": slope_one_way(model["ahead"], ahead, back[:, :, :HIDDEN_UNITS]),
                "behind": slope_one_way(model["behind"], behind, reversed_pages(back[:, :, HIDDEN_UNITS : 2 * HIDDEN_UNITS], filled)),
            }
            turn += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                model[k] = model[k] - rate * mean[k] / (1 - 0.9**turn) / (np.sqrt(spread[k] / (1 - 0.99**turn)) + 1e-7)
    return model


def main_texts(pages: list[str], model: dict, places: WordPlaces) -> list[str]:
    """Main text of each page: its blocks that the network accepts, joined by a space."""
    blocks = [leaf_blocks(page) for page in pages]
    found = [""] * len(pages)
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    while order:
        group = order[:128] if len(blocks[order[min(127, len(order) - 1)]]) < 500 else order[:4]
        order = order[len(group) :]
        odds, _, _ = main_odds([block_vectors(blocks[k], places) for k in group], model)
        for column, k in enumerate(group):
            found[k] = " ".join(text for (text, _), odd in zip(blocks[k], odds[:, column]) if odd > 0)
    return found


def fit_on_pages(pages: DataFrame, most: int = 100) -> dict:
    """Train with text from at most ``most`` pages, those whose ids have the smallest hash.

    Of each page the first 20,000 characters are read, and of all their blocks the first 5,000 are used.
    """
    sample = pages.select("page_id", F.substring("html", 1, 20_000).alias("html")).orderBy(F.xxhash64("page_id"), "html").limit(most)
    sentences = [text for r in sample.collect() for text, _ in leaf_blocks(r.html or "")]
    return fit_labeller(sentences[:5000])


def extract_text(pages: DataFrame, model: dict) -> DataFrame:
    """``(page_id, url, text)`` of every page, read from its whole ``html``.

    Null and empty pages, and those without main text, give an empty text. Repeated rows are
    read for themselves, and further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = WordPlaces()
        for batch in by_text_size(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(main_texts(texts(batch.column("html")), model, places), pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, fit_on_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))
