"""Document quality learned by co-training two classifiers on separate views.

One classifier sees only the text's content, the other only what surrounds it: source,
language, length and line layout. In each round either one labels the unlabelled documents
that it is surest of and hands them to the other. Both are then calibrated on labelled
documents that they haven't seen, and a document's score weighs the two views.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text_blocks import SPACE, TextBlock, annotate, text_slices

PAIRS, SOURCES, LANGS, STEPS = 512, 64, 16, 12


def _one_hot(values: list[str | None], size: int) -> np.ndarray:
    out = np.zeros((len(values), size), np.float32)
    out[np.arange(len(values)), [crc32((v or "").encode()) % size for v in values]] = 1
    return out


def _steps(values: np.ndarray, top: float) -> np.ndarray:
    """A logarithmic scale as indicator columns, so that a linear model can bend on it."""
    out = np.zeros((len(values), STEPS), np.float32)
    level = np.log1p(np.maximum(values, 0)) / np.log1p(top) * (STEPS - 1)
    out[np.arange(len(values)), np.clip(level, 0, STEPS - 1).astype(int)] = 1
    return out


def content_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed byte pairs, and how long and how varied the words are."""
    block = TextBlock(texts)
    n, data = len(block), block.data
    out = np.zeros((n, PAIRS + 2 * STEPS), np.float32)
    if len(data) > 1:
        pair = ((data[:-1].astype(np.uint32) * 256 + data[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(23)
        sizes = np.maximum(np.diff(block.bounds), 1)
        for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
            out[i, :PAIRS] = np.sqrt(np.bincount(pair[a : max(a, b - 1)], minlength=PAIRS) / sizes[i])
    starts, ends, first = block.spans(~SPACE[data])
    words = block.fingerprints(starts, ends)
    count = np.diff(first)
    varied = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    out[:, PAIRS : PAIRS + STEPS] = _steps(100 * varied / np.maximum(count, 1), 100)
    out[:, PAIRS + STEPS :] = _steps(block.sums(~SPACE[data]) / np.maximum(count, 1), 50)
    return out


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language, length and line layout of the documents in a batch."""
    block = TextBlock(batch.column("text"))
    size, lines = np.diff(block.bounds), block.sums(block.data == 10) + 1
    return np.hstack(
        [
            _one_hot(batch.column("source").to_pylist(), SOURCES),
            _one_hot(batch.column("lang").to_pylist(), LANGS),
            _steps(size, 100_000),
            _steps(lines, 1000),
            _steps(size / lines, 10_000),
        ]
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    weights: np.ndarray
    bias: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> Linear:
    """Logistic regression by Newton steps."""
    full = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w, ridge = np.zeros(full.shape[1]), np.full(full.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(full @ w)
        step = np.linalg.solve((full * (p * (1 - p) + 1e-6)[:, None]).T @ full + np.diag(ridge), full.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Linear(w[:-1].astype(np.float32), float(w[-1]))


@dataclass
class QualityModel:
    """Either view's classifier and calibration (slope, offset), and the views' weights."""

    content: Linear
    page: Linear
    calibration: list[tuple[float, float]]
    blend: Linear

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Columns: score of the content, of the page, and of both together."""
        logits = [m.logits(v) * a + b for m, v, (a, b) in zip((self.content, self.page), views, self.calibration)]
        return np.stack([*map(sigmoid, logits), sigmoid(self.blend.logits(np.stack(logits, 1)))], 1)


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.05) -> QualityModel | None:
    """Fit both views. ``labels`` has 1, 0, or -1 for unlabelled rows; None if a class lacks."""
    known = np.flatnonzero(labels >= 0)
    held, own = known[::4], np.setdiff1d(known, known[::4])
    if any(len(set(labels[part].tolist())) < 2 for part in (held, own)):
        return None
    told = [labels.copy(), labels.copy()]
    for side in told:
        side[held] = -1
    free = labels < 0
    rate = labels[own].mean()
    for turn in range(rounds + 1):
        models = [fit_linear(v[t >= 0], t[t >= 0]) for v, t in zip(views, told)]
        if turn == rounds:
            break
        logits = [m.logits(v) for m, v in zip(models, views)]
        for giver, taker in ((0, 1), (1, 0)):
            open_rows = np.flatnonzero(free & (told[taker] < 0))
            order = open_rows[np.argsort(logits[giver][open_rows], kind="stable")]
            count = int(len(order) * share)
            low, high = order[: round(count * (1 - rate))], order[len(order) - round(count * rate) :]
            told[taker][low[logits[giver][low] < -2]] = 0
            told[taker][high[logits[giver][high] > 2]] = 1
    calibration, sides = [], []
    for m, v in zip(models, views):
        raw = m.logits(v[held])
        scale = fit_linear(raw[:, None], labels[held])
        calibration.append((float(scale.weights[0]), scale.bias))
        sides.append(raw * scale.weights[0] + scale.bias)
    return QualityModel(*models, calibration, fit_linear(np.stack(sides, 1), labels[held]))


def _inputs(docs: DataFrame) -> dict[str, F.Column]:
    """The columns that the views read; those a table lacks count as null."""
    return {c: (F.col(c) if c in docs.columns else F.lit(None)).cast("string") for c in ("text", "source", "lang")}


def drawn(hashed: F.Column, share: float) -> F.Column:
    """Whether a 64-bit hash falls into a share of all hashes, however small the share is."""
    return F.shiftrightunsigned(hashed, 11) < F.lit(share * 2.0**53)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_labelled: int = 6000, max_pool: int = 6000) -> QualityModel | None:
    """Co-train on at most ``max_labelled`` labelled documents and about ``max_pool`` others.

    Both samples are picked by a hash of the id, and only their feature rows reach the driver.
    A document labelled several times has its mean label. None without labels of both classes.
    """
    spread = F.xxhash64(F.col("id").cast("string"))
    means = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).filter("id is not null and y is not null").groupBy("id").agg((F.avg("y") >= 0.5).cast("int").alias("y"))
    taught = means.orderBy(spread, "id").limit(max_labelled)
    ids = docs.select(F.col(id_col).alias("id"))
    pool = ids.filter(drawn(spread, max_pool / max(1, ids.count()))).join(means, "id", "left_anti").distinct().withColumn("y", F.lit(-1)).orderBy(spread, "id").limit(2 * max_pool)
    rows = F.struct(*(c.alias(name) for name, c in _inputs(docs).items())).alias("row")
    picked = docs.select(F.col(id_col).alias("id"), rows).join(F.broadcast(taught.unionByName(pool)), "id")
    # An id may be repeated any number of times; one of its rows is learned from.
    picked = picked.groupBy("id", "y").agg(F.min("row").alias("row")).select("id", "y", "row.*")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            views = content_view(batch.column("text")), page_view(batch)
            rows = [pa.array([r.tobytes() for r in v.astype(np.float16)], pa.binary()) for v in views]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("y").cast(pa.int32()), *rows], ["id", "y", "content", "page"])

    rows = sorted(picked.mapInArrow(features, "id string, y int, content binary, page binary").toLocalIterator())
    if not rows:
        return None
    views = tuple(np.stack([np.frombuffer(r[c], np.float16) for r in rows]).astype(np.float32) for c in ("content", "page"))
    return co_train(views, np.array([r.y for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``content_score``, ``page_score`` and ``quality_score`` (0 to 1) to every row,
    keeping its other columns (or ``keep``).

    Without a model every score is 1. Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        fitted = shared.value
        scores = np.ones((part.num_rows, 3)) if fitted is None else fitted.score((content_view(part.column("text")), page_view(part)))
        return [pa.array(scores[:, i].astype(np.float64)) for i in range(3)]

    return annotate(docs, _inputs(docs), "content_score double, page_score double, quality_score double", work, keep)
