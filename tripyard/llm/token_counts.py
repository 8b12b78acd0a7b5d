"""Greedy longest-match token counts by a linear-time automaton.

The vocabulary becomes a byte trie. Where a byte has no transition, a failure link leads to the
state for what is left once the longest pieces are cut off, and the number of pieces cut on the way
is stored with the link. So each byte is read once and pieces are counted without being built.

A word takes the space before it; other white space stands alone. Every single byte is a piece, so
every text can be split. Defined results: NULL and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import word_hashes as wh
from tripyard.sources.tables import table_path


#: Bytes of a span that are read one after another; longer spans are read in several places at once.
STRETCH = 256


class Automaton(NamedTuple):
    keys: np.ndarray  # sorted state * 256 + byte
    targets: np.ndarray
    fail: np.ndarray
    popped: np.ndarray


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build(pieces: list[bytes]) -> Automaton:
    """Trie, failure links and popped counts; single bytes are added where the pieces lack them."""
    step, whole = [{}], [False]
    for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
        state = 0
        for byte in piece:
            if byte not in step[state]:
                step[state][byte] = len(step)
                step.append({})
                whole.append(False)
            state = step[state][byte]
        whole[state] = True
    fail, popped = [0] * len(step), [0] * len(step)
    level = [0]
    while level:
        following = []
        for state in level:
            for byte, child in step[state].items():
                if whole[child]:
                    popped[child] = 1
                else:
                    at, count = fail[state], popped[state]
                    while byte not in step[at]:
                        count += popped[at]
                        at = fail[at]
                    fail[child], popped[child] = step[at][byte], count
                following.append(child)
        level = following
    edges = sorted((state * 256 + byte, child) for state, row in enumerate(step) for byte, child in row.items())
    keys, targets = np.array(edges, np.int64).T
    return Automaton(keys.copy(), targets.copy(), np.array(fail), np.array(popped))


def _segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the stretches that pieces never cross."""
    inside = wh.SPACED[data]
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    spaced = np.roll(data, 1) == 0x20
    starts = (inside & ~before & ~spaced) | (~inside & before) | ((data == 0x20) & after)
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def _read(automaton: Automaton, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states after one more byte each, and the pieces cut off on the way."""
    keys, targets, fail, popped = automaton
    now, cut, open_ = state.copy(), np.zeros(len(state), np.int32), np.arange(len(state))
    while len(open_):
        wanted = now[open_] * 256 + byte[open_]
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[found] == wanted
        now[open_[hit]] = targets[found[hit]]
        open_ = open_[~hit]
        cut[open_] += popped[now[open_]]
        now[open_] = fail[now[open_]]
    return now, cut


def count_pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each span.

    Spans are cut into stretches that advance together, each from the automaton's start. A stretch
    inside a span is then read again from the state in which the one before it ends, until it meets
    the states of its first reading; that mostly takes a few bytes.
    """
    parts = -(-(ends - starts) // STRETCH)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(starts, parts) + STRETCH * inner
    stops = np.minimum(begins + STRETCH, np.repeat(ends, parts))
    inner = np.append(inner, 0)
    after, cut = np.full(len(data), -1), np.zeros(len(data), np.int32)
    entry, todo = np.zeros(len(begins), np.int64), np.arange(len(begins))
    while len(todo):
        at, stop, state = begins[todo], stops[todo], entry[todo]
        while len(at):
            state, pieces = _read(automaton, state, data[at])
            going = (after[at] != state) & (at + 1 < stop)
            after[at], cut[at] = state, pieces
            at, stop, state = at[going] + 1, stop[going], state[going]
        todo = todo[inner[todo + 1] > 0] + 1
        todo = todo[after[begins[todo] - 1] != entry[todo]]
        entry[todo] = after[begins[todo] - 1]
    sums = np.concatenate([[0], np.cumsum(cut, dtype=np.int64)])
    counts, state = sums[ends] - sums[starts], after[ends - 1] if len(ends) else ends
    while state.any():
        counts += automaton.popped[state]
        state = automaton.fail[state]
    return counts


def count_tokens(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``doc_id, text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text"):
                data, offsets = wh.text_bytes(part.column("text"))
                starts = _segments(data, offsets)
                pieces = count_pieces(automaton, data, starts, np.append(starts[1:], len(data)))
                sums = np.concatenate([[0], np.cumsum(pieces)])[np.searchsorted(starts, offsets)]
                columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(sums))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the whole documents table, by a rank file (by default one in TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), build(read_vocabulary(path)))
