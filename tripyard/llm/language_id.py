"""Language of every word, and so of a text, by a linear-chain conditional random field.

A word's evidence comes from its hashed affixes, inner n-grams and itself as a lexicon entry; the
learned transitions say how likely the language changes from one word to the next. Forward-backward
gives each word's probabilities, in chains of ``CHAIN_WORDS`` words that cover the whole text and
are worked through side by side. Training chains are spliced from texts of different languages, so
the transitions are those of code-switched text.

Defined results: ``und`` with score 0 for NULL texts, texts without a letter, and all texts when no
labelled text exists. The score is the language's share of all words.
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

UNKNOWN = "und"
CHAIN_WORDS = 64
BUCKETS = 1 << 17
#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 1500
EPOCHS = 2


class Model(NamedTuple):
    names: list[str]
    weights: np.ndarray  # bucket to evidence for each language
    moves: np.ndarray  # log weight of going from one language to another


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's features, and the first word of each text."""
    words = wh.words_of(texts, lower=True)
    if not len(words.starts):
        return np.zeros((0, 9), np.int64), words.first
    sums = wh.prefix_sums(wh.BYTE_CODES[words.data])
    start, end = words.starts, words.ends
    middle = (start + end) // 2
    spans = [(start, end), *((start, np.minimum(start + k, end)) for k in (2, 3, 4)), *((np.maximum(end - k, start), end) for k in (2, 3, 4))]
    spans += [(np.maximum(middle - 1, start), np.minimum(middle + 2, end)), (np.minimum(start + 1, end), np.minimum(start + 4, end))]
    hashed = [wh.mix(wh.sum_hashes(sums, a, b) + np.uint64(k)) % np.uint64(BUCKETS) for k, (a, b) in enumerate(spans)]
    return np.stack(hashed, axis=1).astype(np.int64), words.first


def marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``scores`` is (chains, words, languages); ``real`` flags words that exist. Returns each word's
    probabilities and the expected number of moves between languages.
    """
    step = np.exp(moves - moves.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~real] = 1
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, local.shape[1]):
        now = (ahead[:, k - 1] @ step) * local[:, k]
        ahead[:, k] = now / now.sum(axis=1, keepdims=True)
    for k in range(local.shape[1] - 2, -1, -1):
        now = (back[:, k + 1] * local[:, k + 1]) @ step.T
        back[:, k] = now / now.sum(axis=1, keepdims=True)
    each = ahead * back
    each /= each.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return each, pairs[real[:, 1:]].sum(axis=0)


def fit(sample: pd.DataFrame, seed: int = 0) -> Model | None:
    """Fit on a sample with ``text`` and ``lang`` by stochastic gradient steps on the likelihood."""
    sample = sample[sample.lang.notna() & sample.text.notna()]
    if not len(sample):
        return None
    names, labels = np.unique(sample.lang.to_numpy(str), return_inverse=True)
    features, first = wh.in_slices(sample.text, _features)
    labels = labels[wh.rows_of(first)]
    draw = np.random.default_rng(seed)
    weights, squares = np.zeros((BUCKETS, len(names))), np.full((BUCKETS, len(names)), 1e-3)
    moves = np.zeros((len(names), len(names)))
    piece = CHAIN_WORDS // 4
    for _ in range(EPOCHS):
        # Pieces of a quarter chain; half of them keep their order, so long and short runs occur.
        starts = np.arange(0, max(len(labels) - piece, 0) + 1, piece)
        half = len(starts) // 2
        starts = np.concatenate([starts[:half], draw.permutation(starts[half:])])
        starts = starts[: len(starts) // 4 * 4] if len(starts) >= 4 else np.resize(starts, 4)
        chains = np.minimum(starts[:, None] + np.arange(piece), len(labels) - 1).reshape(-1, CHAIN_WORDS)
        for chain in np.array_split(draw.permutation(chains), max(1, len(chains) // 64)):
            at, truth = features[chain], np.eye(len(names))[labels[chain]]
            found, pairs = marginals(weights[at].sum(axis=2), moves, np.ones(chain.shape, bool))
            error = (truth - found).reshape(-1, len(names))
            slope = np.zeros_like(weights)
            for k in range(at.shape[2]):
                np.add.at(slope, at[:, :, k].ravel(), error)
            touched = np.unique(at)
            slope = slope[touched]
            squares[touched] += slope**2
            weights[touched] += 0.3 * slope / np.sqrt(squares[touched])
            moves += 0.5 * (np.einsum("cta,ctb->ab", truth[:, :-1], truth[:, 1:]) - pairs) / chain.size
    return Model(names.tolist(), weights.astype(np.float32), moves.astype(np.float32))


def label_words(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and the first word of each text."""
    features, first = _features(texts)
    scores = np.zeros((len(features), len(model.names)), np.float32)
    for k in range(features.shape[1]):
        scores += model.weights[features[:, k]]
    sizes = np.diff(first)
    number = -(-sizes // CHAIN_WORDS)
    begins = np.concatenate([[0], np.cumsum(number)])
    place = np.arange(len(features)) - np.repeat(first[:-1], sizes) + np.repeat(begins[:-1] * CHAIN_WORDS, sizes)
    laid = np.zeros((begins[-1] * CHAIN_WORDS, len(model.names)), np.float32)
    laid[place] = scores
    real = np.zeros(len(laid), bool)
    real[place] = True
    shape = (begins[-1], CHAIN_WORDS)
    if not len(features):
        return scores, first
    return marginals(laid.reshape(*shape, -1), model.moves, real.reshape(shape))[0].reshape(len(laid), -1)[place], first


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``has_letter`` of every row of ``doc_id, text``.

    The id can be of any type, also a whole row, and comes back as it is.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text", wh.SLICE_BYTES // 2):
                names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                data, offsets = wh.text_bytes(part.column("text"))
                letters = np.concatenate([[0], np.cumsum((wh.LOWER[data] >= 0x61) & (wh.LOWER[data] <= 0x7A))])
                lettered = letters[offsets[1:]] > letters[offsets[:-1]]
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode()))
                if model:
                    each, first = label_words(model, part.column("text"))
                    sums = np.concatenate([np.zeros((1, len(model.names))), np.cumsum(each, axis=0, dtype=np.float64)])
                    shares = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                    best = shares.argmax(axis=1)
                    for k in np.flatnonzero(lettered):
                        names[k], scores[k] = model.names[best[k]], min(1.0, shares[k, best[k]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(lettered)],
                    ["doc_id", "lang_pred", "score", "has_letter"],
                )

    result = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("has_letter", "boolean")
    return docs.select("doc_id", "text").mapInArrow(predict, result)


def train_on(docs: DataFrame) -> Model | None:
    """A model from a bounded sample of the rows of ``doc_id, text, lang`` that name a language."""
    return fit(training_sample(docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL"), TRAINING_DOCUMENTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the model learns from two of three folds."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    return identify(docs, train_on(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
