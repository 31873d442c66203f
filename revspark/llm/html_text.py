"""Main text of web pages by a recurrent block labeller.

A page is cut into its blocks of text. A small bidirectional LSTM reads the whole sequence of blocks, each described by its path
of tags with their classes, by hashed words and by its size and links, and labels every block as article text or not, so
that a block is judged in the context of the whole page. The network is written in numpy and trained once per process, in
a few seconds, on page layouts made up by ``page_layouts`` whose article blocks are known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.tables import chunks, read_text_table

HIDDEN = 12
PATH_BUCKETS = 512
WORD_BUCKETS = 2048
TRAINING_PAGES = 400
EPOCHS = 6
BATCH_PAGES = 8
#: Score above which a block belongs to the article; a doubtful one stays.
KEPT_ABOVE = -1

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
#: Elements whose content is no text, elements that never have content, and elements inside a line of text.
_SKIPPED = frozenset("script style noscript template svg math iframe object select textarea title head canvas audio video".split())
#: Skipped elements that have no inner tags: where one is never closed, nothing after it is text.
_RAW = frozenset("script style noscript template iframe textarea title".split())
_EMPTY = frozenset("area base col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_CLOSES_PARAGRAPH = frozenset("li dt dd tr td th option p".split())
#: Signs around a word that don't belong to it.
_SIGNS = ".,;:!?…()[]\"'«»“”„"

#: Words of any text, and words that notices, adverts and reader comments are told by.
_ANY_TEXT = (
    "the of and to in a is that for it was on with as by this are be from at or an we you your i our der die und das ist nicht ein zu den mit von auf für "
    "im wir sie le la les et des est une que dans pour du sur pas nous vous el los de y en un por del se con para una no su"
).split()
_NOTICE = (
    "cookies cookie consent accept privacy policy settings browser subscribe newsletter inbox unsubscribe agree zustimmen akzeptieren datenschutz einwilligung "
    "einstellungen abonnieren accepter confidentialité consentement paramètres abonner aceptar privacidad consentimiento suscríbete boletín"
).split()
_ADVERT = (
    "advertisement sponsored buy sale discount offer shipping deal shop free anzeige gesponsert rabatt angebot kaufen versand publicité sponsorisé promotion "
    "livraison acheter soldes anuncio patrocinado oferta descuento comprar envío"
).split()
_COMMENT = (
    "reply comment commented posted replies disagree thanks lol says author antworten kommentar schrieb stimme danke répondre commentaire merci accord écrit "
    "responder comentario gracias acuerdo dice"
).split()


def blocks(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """The blocks of text of a page in order: text, path of tags (with their class, id and role words), linked characters."""
    out: list[tuple[str, tuple[str, ...], int]] = []
    names: list[str] = []
    path: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            out.append((text, tuple(t for p in path for t in p), linked))
        parts.clear()
        linked = 0

    at, last, never_closed = 0, page.rfind(">"), set()
    while found := _TOKEN.match(page, at) if at <= last else None:
        at = found.end()
        closing, name, told = found.groups()
        if name is None:
            piece = found[0]
            if piece[0] != "<" or piece == "<":
                parts.append(piece)
                linked += len(piece) if links else 0
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name in _INLINE:
            if name == "a":
                links = 0 if closing else 1
            continue
        close()
        if name in _EMPTY or name in ("svg", "math") and told.endswith("/"):
            continue
        if closing:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del names[keep:], path[keep:]
                links = 0
        elif name in _SKIPPED and name != "head":
            end = None if name in never_closed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if end or name in _RAW:
                at = end.end() if end else len(page)
            never_closed.update([] if end else [name])
        else:
            if name in _CLOSES_PARAGRAPH and names and names[-1] == name or names and names[-1] == "p":
                names.pop()
                path.pop()
            words = [w for m in _NAMED.finditer(told) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w]
            names.append(name)
            path.append((name, *words))
    # No tag ends after the last ">": the rest is text, up to a comment.
    rest = page[at:].split("<!--", 1)[0]
    parts.append(rest)
    linked += len(rest) if links else 0
    close()
    return out


def features(page_blocks: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row per block: hashed path parts, all its words hashed, and a few measures."""
    rows = np.zeros((len(page_blocks), PATH_BUCKETS + WORD_BUCKETS + 6), np.float32)
    for row, (text, path, linked) in zip(rows, page_blocks):
        for part in path:
            row[crc32(part.encode()) % PATH_BUCKETS] = 1
        words = text.lower().split()
        different = {word.strip(_SIGNS) for word in words}
        # Long and short blocks weigh alike.
        row[[PATH_BUCKETS + crc32(word.encode()) % WORD_BUCKETS for word in different]] = min(0.3, len(different) ** -0.5)
        row[-6:] = 1, min(len(text), 1000) / 500, linked / max(len(text), 1), text[-1] in ".!?…。", len(words) < 5, "©" in text
    return rows


def page_layouts(seed: int = 5) -> list[tuple[str, list[bool]]]:
    """Made-up pages with a flag for each block that belongs to the article."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    letters = list("aaeeiioouubcdfghjklmnpqrstvwxyzéèöüßñ")
    word = lambda: "".join(rng.choice(letters, rng.integers(2, 10)))

    def sentence(low: int = 4, high: int = 40, telling: tuple[list[str], float] = (_NOTICE + _ADVERT + _COMMENT, 0.005)) -> str:
        """Words of random letters among common ones, with a share of telling ones."""
        kinds = rng.random(rng.integers(low, high))
        words = [pick(telling[0]) if k < telling[1] else pick(_ANY_TEXT) if k > 0.6 else word() for k in kinds]
        return " ".join(words).capitalize() + pick([".", ".", ".", "!", "?", "", ","])

    def worded(low: int, high: int, words: list[str]) -> str:
        return sentence(low, high, (words, 0.3))

    def wrapped(tags: list[str], names: list[str], inner: str) -> str:
        tag, name = pick(tags), pick(names)
        told = pick([f' class="{name}"', f' id="{name}"', f' class="{word()} {name}"', f" class='site-{name}'"])
        return f"<{tag}{told if tag in ('div', 'section', 'ul') or rng.random() < 0.4 else ''}>{inner}</{tag}>"

    def listed(low: int, high: int, linked: bool = True) -> tuple[str, int]:
        items = [word() if rng.random() < 0.7 else sentence(2, 5) for _ in range(rng.integers(low, high))]
        return "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' if linked else f"<li>{w}</li>" for w in items) + "</ul>", len(items)

    def told_by_words() -> str:
        tag, words = pick(["p", "div"]), pick([_NOTICE, _ADVERT, _COMMENT])
        return f"<{tag}>{sentence(3, 5, (words, 1))} {worded(3, 60, words)}</{tag}>"

    def beside() -> tuple[str, int]:
        """Something around the article, with its number of blocks."""
        kind = rng.integers(10)
        if kind == 0:
            inner, n = listed(3, 9)
            return wrapped(["nav", "div", "ul"], ["menu", "nav", "navigation", "navbar", "breadcrumb", "links"], inner), n
        if kind == 1:
            inner, n = listed(2, 6)
            return wrapped(["aside", "div", "section"], ["sidebar", "related", "widget", "recommended", "popular", "aside"], f"<h3>{sentence(1, 4)}</h3>" + inner), n + 1
        if kind == 2:
            return wrapped(["div", "section", "aside"], ["cookie", "notice", "banner", "consent", "alert", "newsletter", "popup", "subscribe", "message"], f"<p>{worded(3, 60, _NOTICE)}</p><button>{word()}</button>"), 2
        if kind in (3, 4):
            text = worded(3, 25, _ADVERT)
            return wrapped(["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor"], pick([text, f"<p>{text}</p>"])), 1
        if kind == 5:
            return f"<form action='/s'><label>{word()}</label><p>{sentence(3, 25)}</p><button>{word()}</button></form>", 3
        if kind == 6:
            n = rng.integers(1, 5)
            inner = "".join(f"<{t}>{worded(3, 40, _COMMENT)}</{t}>" for t in rng.choice(["p", "div", "li"], n))
            return wrapped(["section", "div", "ol"], ["comments", "comment", "replies", "discussion", "responses", "comment-list"], inner), n
        if kind == 7:
            return wrapped(["div", "ul"], ["share", "social", "tags", "author", "meta", "byline", "toolbar"], f"<span>{sentence(1, 6)}</span>"), 1
        if kind == 8:
            return told_by_words(), 1
        return f"<header><div>{sentence(1, 5)}</div><p>{sentence(2, 8)}</p></header>", 2

    def article() -> tuple[str, list[bool]]:
        parts, flags = [f"<h1>{sentence(2, 12)}</h1>"], [True]
        for _ in range(rng.integers(1, 14)):
            kind = rng.integers(12)
            if kind == 0:
                parts.append(f"<{(h := pick(['h2', 'h3', 'h4']))}>{sentence(1, 8)}</{h}>")
            elif kind == 1:
                inner, n = listed(2, 5, False)
                parts.append(inner)
                flags += [True] * (n - 1)
            elif kind == 2:
                parts.append(f"<p><b>{sentence()}<br><p>{sentence()}</p>")
                flags.append(True)
            elif kind == 3:
                parts.append(pick([f"<blockquote>{sentence()}</blockquote>", f"<pre>{sentence()}</pre>", f"<table><tr><td>{sentence(1, 6)}</td></tr></table>", f"<figure><figcaption>{sentence(2, 9)}</figcaption></figure>"]))
            elif kind == 4:
                inner, n = beside()
                parts.append(inner)
                flags += [False] * n
                continue
            elif kind == 5:
                parts.append(told_by_words())
                flags.append(False)
                continue
            else:
                text = sentence(1, 60)
                parts.append(f'<p>{text} <a href="/{word()}">{word()}</a></p>' if rng.random() < 0.2 else f"<p>{text}</p>")
            flags.append(True)
        inner = "".join(parts)
        if rng.random() < 0.7:
            return f"<article>{inner}</article>", flags
        if rng.random() < 0.3:
            return f"<div>{inner}</div>", flags
        return wrapped(["main", "div", "section"], ["content", "post", "article", "entry", "story", "main", "text", "body"], inner), flags

    pages = []
    for _ in range(TRAINING_PAGES):
        around = [beside() for _ in range(rng.integers(0, 4))]
        inner, flags = article()
        after = [beside() for _ in range(rng.integers(0, 3))]
        foot = f"<footer>{pick(['&copy; ', ''])}{sentence(2, 14)}</footer>" if rng.random() < 0.8 else ""
        own = [False] * sum(n for _, n in around) + flags + [False] * (sum(n for _, n in after) + bool(foot))
        pages.append(("<html><body>" + "".join(t for t, _ in around) + inner + "".join(t for t, _ in after) + foot + "</body></html>", own))
    return pages


_INPUTS = PATH_BUCKETS + WORD_BUCKETS + 6


class Labeller:
    """A bidirectional LSTM with one output per block: its chance to be article text, before the logistic function."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.layers = {"in0": draw(_INPUTS, 4 * HIDDEN), "in1": draw(_INPUTS, 4 * HIDDEN), "re0": draw(HIDDEN, 4 * HIDDEN), "re1": draw(HIDDEN, 4 * HIDDEN), "out": draw(2 * HIDDEN + _INPUTS)}
        for name in ("in0", "in1"):
            self.layers[name][-6, HIDDEN : 2 * HIDDEN] += 1  # an open forget gate to begin with

    def _read(self, side: int, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over padded pages (page, block, value); padding leaves the state as it is."""
        given = x @ self.layers[f"in{side}"]
        state = cell = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.zeros((*real.shape, HIDDEN), np.float32), []
        for t in range(real.shape[1])[:: -1 if side else 1]:
            gates = given[:, t] + state @ self.layers[f"re{side}"]
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN])), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), real[:, t, None]
            new = f * cell + i * g
            steps.append((t, state, cell, i, f, o, g, new, m))
            cell = np.where(m, new, cell)
            state = np.where(m, o * np.tanh(new), state)
            states[:, t] = state
        return states, steps

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(0, x, real)[0], self._read(1, x, real)[0], x], axis=2)
        return both @ self.layers["out"]

    def slopes(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss, by back-propagation through both directions."""
        reads = [self._read(side, x, real) for side in (0, 1)]
        both = np.concatenate([reads[0][0], reads[1][0], x], axis=2)
        wrong = np.where(real, 1 / (1 + np.exp(-(both @ self.layers["out"]))) - truth, 0) / real.sum()
        out = {"out": np.einsum("pb,pbv->v", wrong, both)}
        for side in (0, 1):
            weights = self.layers["out"][side * HIDDEN : (side + 1) * HIDDEN]
            to_given = np.zeros((*real.shape, 4 * HIDDEN), np.float32)
            to_state = to_cell = np.zeros((len(x), HIDDEN), np.float32)
            recurrent = np.zeros_like(self.layers["re0"])
            for t, state, cell, i, f, o, g, new, m in reads[side][1][::-1]:
                to_state = to_state + wrong[:, t, None] * weights
                tanh = np.tanh(new)
                inner = np.where(m, to_cell + to_state * o * (1 - tanh**2), 0)
                gates = np.concatenate([inner * g * i * (1 - i), inner * cell * f * (1 - f), np.where(m, to_state * tanh, 0) * o * (1 - o), inner * i * (1 - g**2)], axis=1)
                to_given[:, t] = gates
                recurrent += state.T @ gates
                to_state = np.where(m, gates @ self.layers[f"re{side}"].T, to_state)
                to_cell = np.where(m, inner * f, to_cell)
            out[f"in{side}"], out[f"re{side}"] = np.einsum("pbv,pbg->vg", x, to_given, optimize=True), recurrent
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, _INPUTS), np.float32)
    for own, page in zip(x, pages):
        own[: len(page)] = page
    return x, np.arange(longest) < np.array([len(p) for p in pages])[:, None]


@cache
def trained_labeller() -> Labeller:
    """Fit the labeller to the made-up layouts."""
    labeller = Labeller()
    pages = [(features(blocks(page)), np.array(flags, np.float32)) for page, flags in page_layouts()]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in labeller.layers.items()}
    rng, step = np.random.default_rng(1), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(pages))
        for start in range(0, len(order), BATCH_PAGES):
            own = sorted((pages[k] for k in order[start : start + BATCH_PAGES]), key=lambda p: len(p[0]))
            x, real = _padded([p[0] for p in own])
            truth = np.zeros(real.shape, np.float32)
            truth[real] = np.concatenate([p[1] for p in own])
            step += 1
            for name, slope in labeller.slopes(x, real, truth).items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                labeller.layers[name] -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return labeller


def article_blocks(labeller: Labeller, pages: list[str]) -> list[list[str]]:
    """The article blocks of each page."""
    found = [blocks(page) for page in pages]
    out: list[list[str]] = [[] for _ in pages]
    order = sorted((k for k, own in enumerate(found) if own), key=lambda k: len(found[k]))
    start = 0
    while start < len(order):
        # pages of like length are read together; a run holds about as many blocks whatever their length
        size = max(1, min(64, 4096 // len(found[order[start]])))
        run = order[start : start + size]
        while len(run) > 1 and len(found[run[-1]]) * len(run) > 8192:
            run.pop()
        x, real = _padded([features(found[k]) for k in run])
        for k, scores in zip(run, labeller.scores(x, real)):
            out[k] = [text for (text, _, _), score in zip(found[k], scores) if score > KEPT_ABOVE]
        start += len(run)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_blocks``.

    ``pages`` has ``page_id``, ``url`` and ``html``; more columns are ignored. Blocks of the article are joined in page order by an empty line;
    inside a block, character references are decoded and white space is one space. A null or empty page, or one without
    an article, has an empty text. Every row gives one row; an empty table gives an empty result.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            found = article_blocks(labeller.value, [page or "" for page in batch.column("html").to_pylist()])
            texts, counts = pa.array(["\n\n".join(own) for own in found], pa.string()), pa.array([len(own) for own in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), texts, counts], names=["page_id", "url", "text", "n_blocks"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_blocks long")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page below ``base_dir`` with its length."""
    found = extract_main_text(read_text_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks")
