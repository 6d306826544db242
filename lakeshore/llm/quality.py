"""Quality of a text from a byte-level convolutional network in numpy.

Learned filters slide over overlapping chunks of bytes along the whole
document.  Each filter keeps its largest response (max-pooling), and a small
hidden layer combines the responses into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.samples import fold, sampled_texts
from lakeshore.llm.words import slices, text_bytes
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

CHUNK = 8
STRIDE = 2
FILTERS = 16
HIDDEN = 16
#: Labelled documents of each class that the network is fitted on, about.
DOCS_PER_CLASS = 2000
STEPS = 600
BATCH = 32
RATE = 0.01
#: Chunks worked on at a time, few enough to stay in the processor's cache.
ROWS = 8192

Network = dict[str, np.ndarray]


def convolve(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Responses of all filters to each chunk; a filter is a weight per place and byte."""
    n = (len(data) - CHUNK) // STRIDE + 1
    out, work = np.empty((n, FILTERS), np.float32), np.empty((ROWS, FILTERS), np.float32)
    for at in range(0, n, ROWS):
        end = min(at + ROWS, n)
        rows, more = out[at:end], work[:end - at]
        np.take(filters[0], data[at * STRIDE:end * STRIDE:STRIDE], axis=0, out=rows, mode="clip")
        for k in range(1, CHUNK):
            np.take(filters[k], data[at * STRIDE + k:end * STRIDE + k:STRIDE], axis=0, out=more, mode="clip")
            rows += more
    return out


def framed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one behind the other with line ends between, and each one's first chunk."""
    edge, parts, starts, at = b"\n" * CHUNK, [], [], 0
    for text in texts:
        part = edge + text + edge[len(text) % STRIDE:]
        starts.append(at // STRIDE)
        parts.append(part + b"\n" * (len(part) % STRIDE))
        at += len(parts[-1])
    return np.frombuffer(b"".join(parts) + edge, np.uint8), np.array(starts)


def combine(pooled: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    active = np.maximum(pooled + net["bias"], 0)
    hidden = np.tanh(active @ net["inner"] + net["inner_bias"])
    return active, hidden, 1 / (1 + np.exp(-(hidden @ net["outer"] + net["outer_bias"])))


def gradients(texts: list[bytes], wanted: np.ndarray, net: Network) -> Network:
    """Gradient of the cross-entropy; only each filter's best chunk takes part."""
    data, starts = framed(texts)
    responses = convolve(data, net["filters"])
    pooled = np.maximum.reduceat(responses, starts)
    active, hidden, chance = combine(pooled, net)
    error = (chance - wanted) / len(texts)
    back = np.outer(error, net["outer"]) * (1 - hidden ** 2)
    pooled_error = (back @ net["inner"].T) * (active > 0)
    filters = np.zeros_like(net["filters"])
    for error_row, at, end in zip(pooled_error, starts, [*starts[1:], len(responses)]):
        best = (at + responses[at:end].argmax(axis=0)) * STRIDE
        for k in range(CHUNK):
            np.add.at(filters[k], (data[best + k], np.arange(FILTERS)), error_row)
    return {"filters": filters, "bias": pooled_error.sum(axis=0), "inner": active.T @ back,
            "inner_bias": back.sum(axis=0), "outer": hidden.T @ error, "outer_bias": error.sum()}


def excerpt(text: bytes, random: np.random.Generator) -> bytes:
    size = int(np.exp(random.uniform(np.log(30), np.log(300))))
    at = text.find(b" ", random.integers(0, max(1, len(text) - size))) + 1
    return text[at:at + size]


def train(examples: list[tuple[str, int]], seed: int = 0) -> Network:
    """Fit the network with Adam on whole texts and, for short ones, excerpts.

    Both classes weigh the same.  Without examples of both classes every
    text gets the share of label 1 (or 0.5).
    """
    random = np.random.default_rng(seed)
    shapes = {"filters": (CHUNK, 256, FILTERS), "bias": FILTERS, "inner": (FILTERS, HIDDEN), "inner_bias": HIDDEN,
              "outer": HIDDEN, "outer_bias": ()}
    net = {name: np.asarray(random.normal(0, 0 if "bias" in name else 0.3, shape), np.float32) for name, shape in shapes.items()}
    classes = [[text.encode() for text, label in examples if label == value] for value in (0, 1)]
    if not all(classes):
        share = len(classes[1]) / len(examples) if examples else 0.5
        net["outer"] *= 0
        net["outer_bias"] = np.float32(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    mean, square = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        wanted = np.arange(BATCH) % 2
        texts = [classes[label][random.integers(len(classes[label]))] for label in wanted]
        texts = [excerpt(text, random) if random.random() < 0.25 else text for text in texts]
        for name, slope in gradients(texts, wanted, net).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.999 * square[name] + 0.001 * slope ** 2
            move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-7)
            net[name] = (net[name] - RATE * (1 - step / (STEPS + 1)) * move).astype(np.float32)
    return net


def probabilities(texts: pa.Array, net: Network) -> np.ndarray:
    """Score whole texts; the responses of a very long one are pooled piece by piece."""
    data, bounds = text_bytes(texts)
    pooled = np.full((len(texts), FILTERS), -np.inf, np.float32)
    step = ROWS * STRIDE * 16
    short = np.flatnonzero(np.diff(bounds) <= step)
    if len(short):
        framed_data, starts = framed([data[bounds[row]:bounds[row + 1]].tobytes() for row in short])
        pooled[short] = np.maximum.reduceat(convolve(framed_data, net["filters"]), starts)
    for row in np.flatnonzero(np.diff(bounds) > step):
        whole, _ = framed([data[bounds[row]:bounds[row + 1]].tobytes()])
        for at in range(0, len(whole) - CHUNK + 1, step):
            responses = convolve(whole[at:at + step + CHUNK - STRIDE], net["filters"])
            pooled[row] = np.maximum(pooled[row], responses.max(axis=0))
    return combine(pooled, net)[2]


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (score >= 0.5) of every text.

    A null text is scored as an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            chances = probabilities(batch.column("text"), net).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances), pa.array((chances >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = sampled_texts(docs, labels.where(fold(F.col("doc_id"), 3) != 1), "quality", DOCS_PER_CLASS)
    net = train([(text, label) for text, label in sample.orderBy("doc_id").select("text", "quality").collect()])
    return score_quality(docs, net).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


ship_by_value(__name__)
