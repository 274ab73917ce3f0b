"""Extract the article of web pages with a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks.  A bidirectional LSTM,
written in numpy, sees for each block the elements and class names around it,
its hashed words and a few proportions, and remembers what came before and
what comes after.  So a paragraph after the comments have begun can be told
from the same paragraph inside the article.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.hashing import hashes_by_text, text_slices
from boletim.llm.page_blocks import Block, PageMaker, page_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 64, 24
INPUTS = PATH_SIZE + WORD_SIZE + 5
TRAINING_PAGES = 1000


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed names on its path, the mix of its hashed words, and proportions."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return out
    slots: dict[tuple[str, ...], list[int]] = {}
    for row, block in enumerate(blocks):
        if block.path not in slots:
            slots[block.path] = sorted({zlib.crc32(name.encode()) % PATH_SIZE for name in block.path})
        out[row, slots[block.path]] = 1
    hashes = hashes_by_text([b.text.lower() for b in blocks])
    counts = np.array([len(h) for h in hashes])
    cells = np.repeat(np.arange(len(blocks)) * WORD_SIZE, counts) + (np.concatenate(hashes) % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(cells, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = words / np.sqrt(np.maximum(counts, 1))[:, None]
    size = np.array([len(b.text) for b in blocks])
    stops = np.array([b.text.count(".") + b.text.count(",") for b in blocks])
    linked = np.array([b.linked for b in blocks])
    out[:, PATH_SIZE + WORD_SIZE :] = np.stack((np.log1p(size) / 5, linked, np.minimum(1, 10 * stops / size), size < 25, size > 200), axis=1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTM layers side by side, one reading forwards and one backwards, and a logistic output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, seed: int) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        weights = {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(INPUTS, 4 * HIDDEN) * 0.5, f"{way}_state": draw(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}
        return cls(weights)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of (time, page, input); padding leaves the state at zero."""
        w, h = self.weights, np.zeros((x.shape[1], HIDDEN), np.float32)
        c, states, trace = h, [], []
        drive = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        for t in range(len(x)):
            gates = drive[t] + h @ w[f"{way}_state"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = (f * c + i * g) * mask[t][:, None]
            squashed = np.tanh(new)
            trace.append((i, f, o, g, c, squashed, h))
            h, c = o * squashed, new
            states.append(h)
        return np.stack(states), trace

    def _learn(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, from the slopes of its states."""
        state = self.weights[f"{way}_state"]
        dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
        gates, turned = np.empty((*slope.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(state)
        for t in reversed(range(len(x))):
            i, f, o, g, c, squashed, h = trace[t]
            dh = dh + slope[t]
            dc = (dc + dh * o * (1 - squashed**2)) * mask[t][:, None]
            gates[t] = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
            turned += h.T @ gates[t]
            dh, dc = gates[t] @ state.T, dc * f
        flat = gates.reshape(-1, 4 * HIDDEN)
        return {f"{way}_in": x.reshape(-1, INPUTS).T @ flat, f"{way}_state": turned, f"{way}_bias": flat.sum(axis=0)}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, 1
        return x, mask

    def _run(self, x: np.ndarray, mask: np.ndarray) -> tuple:
        ahead, trace = self._read("ahead", x, mask)
        back, trace_back = self._read("back", x[::-1], mask[::-1])
        states = np.concatenate((ahead, back[::-1]), axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[:, :, 0], states, trace, trace_back

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length share a pass; its size is bounded.
            width = max(1, min(64, 20_000 // len(pages[order[-1]])))
            chosen, order = order[-width:], order[:-width]
            scores = self._run(*self._padded([pages[i] for i in chosen]))[0]
            for column, i in enumerate(chosen):
                out[i] = scores[: len(pages[i]), column] >= 0.5
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int, seed: int, rate: float = 0.01) -> None:
        """Adam over batches of 32 pages."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), 32):
                chosen = order[start : start + 32]
                x, mask = self._padded([pages[i] for i in chosen])
                # Some names and words are hidden, so that no single one decides.
                x = x * (rng.random((1, len(chosen), INPUTS)) > 0.05)
                x = x.astype(np.float32)
                truth = np.zeros(mask.shape, np.float32)
                for column, i in enumerate(chosen):
                    truth[: len(labels[i]), column] = labels[i]
                scores, states, trace, trace_back = self._run(x, mask)
                error = ((scores - truth) * mask / mask.sum())[:, :, None].astype(np.float32)
                slope = error @ self.weights["out"].T
                gradients = {"out": np.tensordot(states, error, ([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
                gradients |= self._learn("ahead", x, mask, trace, slope[:, :, :HIDDEN])
                gradients |= self._learn("back", x[::-1], mask[::-1], trace_back, slope[::-1, :, HIDDEN:])
                step += 1
                for name, gradient in gradients.items():
                    first[name] = 0.9 * first[name] + 0.1 * gradient
                    second[name] = 0.99 * second[name] + 0.01 * gradient**2
                    pace = rate * min(1.0, 60 / step**0.5 / 10) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[name] = (self.weights[name] - pace * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)


def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = 8, seed: int = 11) -> BlockLabeller:
    """A labeller fitted on made-up pages, whose article is known; the same every time."""
    maker = PageMaker(seed)
    made = [maker.labelled() for _ in range(pages)]
    labeller = BlockLabeller.fresh(seed)
    labeller.fit([block_vectors(blocks) for blocks, _ in made], [main for _, main in made], epochs, seed)
    return labeller


def extract_articles(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars (code points).

    Character references are decoded and white space inside a block is one
    space; blocks are joined by an empty line.  A NULL or empty page, and one
    without an article, gives an empty text.  Repeated rows are read alike.
    """
    weights = pages.sparkSession.sparkContext.broadcast(trained_labeller().weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller(weights.value)
        for batch in text_slices(batches, "html"):
            read = [page_blocks(page or "") for page in batch.column("html").to_pylist()]
            vectors = np.split(block_vectors([b for blocks in read for b in blocks]), np.cumsum([len(blocks) for blocks in read])[:-1])
            texts = ["\n\n".join(b.text for b, keep in zip(blocks, main) if keep) for blocks, main in zip(read, labeller.main_blocks(vectors))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    key = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string, n_chars long")
