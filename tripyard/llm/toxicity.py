"""Toxicity scores from a small convolutional text classifier, trained and run in numpy.

A word's embedding is the sum of one for its stem and one for the whole word, both hashed. In scripts
that are mostly written without spaces, every character counts as a word, with the pair it begins in
place of the whole word. The embeddings pass through filters over one, two and three words; each filter keeps its
largest response in the text, and a linear layer turns these into a score. Stems and words that few
training texts hold share one unknown embedding, so the model can't learn single documents by heart. The
decision threshold is calibrated for each language, which is guessed from the text itself, and
scores are shifted so that every threshold lies at ``THRESHOLD``.

Defined results: NULL and empty texts are scored like a text of unknown words; without labelled
rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.llm.samples import id_remainder, training_sample
from tripyard.sources.tables import table_path

THRESHOLD = 0.3
#: Half of them for stems, half for whole words.
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Characters of a stem, which inflected forms share.
STEM = 5
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Labelled documents that the model is fitted on at most, and texts that must hold a known word.
TRAINING_DOCUMENTS = 5000
LEAST_TEXTS = 8
#: Passes over the sample: as many as give LEAST_STEPS steps, within these bounds.
EPOCHS = (6, 40)
LEAST_STEPS = 800


class Model(NamedTuple):
    known: np.ndarray  # flag for each bucket
    responses: list[list[np.ndarray]]  # for each width and place: bucket to filters
    bias: np.ndarray
    dense: np.ndarray
    offset: float
    language: np.ndarray  # bucket to evidence for each language
    shift: np.ndarray  # logit to add for each language


def _stems_and_words(words: wh.Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, or of every character of three bytes or more; and the hashes of its stem and whole."""
    data = words.data
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    word = np.searchsorted(words.starts, chars, side="right") - 1
    inside = word >= 0
    inside[inside] = chars[inside] < words.ends[word[inside]]
    wide = (data[chars] >= 0xE0) & inside
    first = inside & (wide | np.append(True, wide[:-1]) | np.isin(chars, words.starts, assume_unique=True))
    at = np.flatnonzero(first)
    starts, limits, wide = chars[at], words.ends[word[at]], wide[at]
    chars = np.append(chars, np.full(STEM, len(data)))
    ends = np.minimum(limits, np.append(starts[1:], len(data)))
    stems = np.where(wide, ends, np.minimum(chars[at + STEM], ends))
    ends = np.where(wide, np.minimum(chars[at + 2], limits), ends)
    sums = wh.prefix_sums(wh.BYTE_CODES[data])
    return starts, np.stack([wh.sum_hashes(sums, starts, stems), wh.sum_hashes(sums, starts, ends)], axis=1)


def _padded(texts: pa.Array, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every stem and word, with unknown words after each text so that filters never cross texts."""
    words = wh.words_of(texts, wh.ALPHANUMERIC, lower=True)
    starts, hashes = _stems_and_words(words)
    buckets = (hashes % np.uint64(BUCKETS // 2 - 1)).astype(np.int64) + [1, BUCKETS // 2]
    if known is not None:
        buckets[~known[buckets]] = 0
    pad = max(WIDTHS)
    first = np.searchsorted(starts, wh.text_bytes(texts)[1])
    rows = wh.rows_of(first)
    first = first + pad * np.arange(len(first))
    out = np.zeros((first[-1], 2), np.int64)
    out[np.arange(len(buckets)) + pad * rows] = buckets
    return out, first


def _logits(model: Model, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pooled = []
    for width, parts in zip(WIDTHS, model.responses):
        n = len(words) - width + 1
        total = np.zeros((n, FILTERS), np.float32)
        for k in range(width):
            for kind in words[k : n + k].T:
                total += parts[k][kind]
        pooled.append(np.maximum.reduceat(total, first[:-1], axis=0))
    hidden = np.maximum(np.concatenate(pooled, axis=1) + model.bias, 0)
    language = np.add.reduceat(model.language[words[:, 0]], first[:-1], axis=0).argmax(axis=1)
    return hidden @ model.dense + model.offset, language


def fit(sample: pd.DataFrame, seed: int = 0) -> Model | None:
    """Fit on a sample with ``text``, ``lang`` and ``toxic``; a quarter of it sets the thresholds."""
    sample = sample[sample.toxic.notna()]
    toxic = sample.toxic.to_numpy(np.float64)
    if len(set(toxic)) < 2:
        return None
    draw = np.random.default_rng(seed)
    words, first = wh.in_slices(sample.text, lambda texts: _padded(texts, None))
    rows = np.repeat(np.arange(len(toxic)), np.diff(first))
    held, of = np.divmod(np.unique(words.astype(np.int64) * len(toxic) + rows[:, None]), len(toxic))
    known = np.bincount(held, minlength=BUCKETS) >= min(LEAST_TEXTS, 1 + len(toxic) // 50)
    known[0] = False
    words[~known[words]] = 0

    names, lang = np.unique(sample.lang.fillna("").to_numpy(str), return_inverse=True)
    counts = np.ones((BUCKETS, len(names)))
    np.add.at(counts, (words[:, 0], lang[rows]), 1)
    language = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    language[0] = 0

    sizes = len(WIDTHS) * FILTERS
    table = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    kernels = [draw.normal(0, 0.5, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    dense = draw.normal(0, 0.3, sizes)
    order = draw.permutation(len(toxic))
    training, kept = order[len(order) // 4 :], order[: len(order) // 4]
    # The first dimension starts as what a bucket alone says about a text, and filters start with a view of it.
    texts = np.stack([np.bincount(held[np.isin(of, training[toxic[training] == k])], minlength=BUCKETS) for k in (0, 1)])
    share = toxic[training].mean()
    table[:, 0] = np.log((texts[1] + 2 * share) / (texts.sum(axis=0) + 2) / share) / 2
    table[0, 0] = 0
    for width, kernel, part in zip(WIDTHS, kernels, np.split(dense, len(WIDTHS))):
        kernel[:, 0] = np.sign(part) / width
    values = [table, *kernels, np.zeros(sizes), dense, np.array([-1.0])]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    steps, batches = 0, max(1, len(training) // 32)
    for _ in range(int(np.clip(LEAST_STEPS // batches, *EPOCHS))):
        for batch in np.array_split(draw.permutation(training), batches):
            pooled, places = np.zeros((len(batch), sizes)), np.zeros((len(batch), sizes), np.int64)
            for r, doc in enumerate(batch):
                a, b = first[doc], first[doc + 1]
                vectors = table[words[a:b]].sum(axis=1)
                for w, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
                    n = b - a - width + 1
                    out = sum(vectors[k : n + k] @ kernel[k] for k in range(width))
                    at, part = out.argmax(axis=0), slice(w * FILTERS, (w + 1) * FILTERS)
                    places[r, part], pooled[r, part] = at + a, out[at, np.arange(FILTERS)]
            hidden = np.maximum(pooled + values[-3], 0)
            error = 1 / (1 + np.exp(-(hidden @ values[-2] + values[-1]))) - toxic[batch]
            back = error[:, None] * values[-2] * (hidden > 0) / len(batch)
            slopes = [np.zeros_like(table)]
            for w, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
                part = slice(w * FILTERS, (w + 1) * FILTERS)
                slope = np.zeros_like(kernel)
                for k in range(width):
                    at = words[places[:, part] + k]
                    slope[k] = np.einsum("rf,rfd->df", back[:, part], table[at].sum(axis=2))
                    np.add.at(slopes[0], at, (back[:, part, None] * kernel[k].T)[:, :, None])
                slopes.append(slope)
            slopes += [back.sum(axis=0), error @ hidden / len(batch), np.array([error.mean()])]
            steps += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.01 * mean / (1 - 0.9**steps) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    responses = [[(table @ kernel[k]).astype(np.float32) for k in range(w)] for w, kernel in zip(WIDTHS, kernels)]
    model = Model(known, responses, values[-3], values[-2], float(values[-1][0]), language, np.zeros(len(names)))
    parts = [_logits(model, words[first[a] : first[b]], first[a : b + 1] - first[a]) for a, b in _blocks(len(toxic))]
    logits, guessed = (np.concatenate(x) for x in zip(*parts))
    shared = _threshold(logits[kept], toxic[kept])
    for k in range(len(names)):
        own = kept[guessed[kept] == k]
        enough = len(own) >= 100 and toxic[own].sum() >= 10
        model.shift[k] = np.log(THRESHOLD / (1 - THRESHOLD)) - (_threshold(logits[own], toxic[own]) if enough else shared)
    return model


def _blocks(n: int, size: int = 500) -> list[tuple[int, int]]:
    return [(a, min(a + size, n)) for a in range(0, n, size)]


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap in the logits at which a cut gives the best F1."""
    if not toxic.any():
        return 0.0
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(len(order)) + 1 + toxic.sum())))
    ranked = logits[order]
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``doc_id, text``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text"):
                scores = np.zeros(part.num_rows)
                if model:
                    logits, language = _logits(model, *_padded(part.column("text"), model.known))
                    scores = 1 / (1 + np.exp(-np.clip(logits + model.shift[language], -50, 50)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from three of four folds of the labels."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    labelled = labels.select("doc_id", "toxic").filter(~held_out & F.col("toxic").isNotNull())
    chosen = docs.select("doc_id", "text", "lang").join(labelled, "doc_id")
    return score_texts(docs, fit(training_sample(chosen, TRAINING_DOCUMENTS))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
