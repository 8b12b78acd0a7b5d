"""Byte-pair encoding of texts and decoding, with the merges of many words done at once.

All symbols of a slice's distinct words lie in one flat array. Each round looks the changed pairs up
in the sorted pair keys by binary search and merges the pairs of lowest rank, until no pair has one.
A pair is merged when its rank is the lowest of its word, or of all pairs close enough that a piece
could reach it: so a long run without spaces takes no more rounds than a short one.

The vocabulary is a tokenizer file with lower-cased words that end in a mark, byte-level symbols and
no decoder: decoded text is the pieces joined by spaces. Characters that Unicode assigned after the
file's own library was built may be split otherwise.

Defined results: NULL and empty texts have no ids and decode to empty text. Names of special tokens
inside a text give their ids. Repeated rows are each encoded; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import word_hashes as wh
from tripyard.sources.tables import table_path

#: A clitic, a run of letters, a single number sign or a run of other marks. White space is dropped.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
NO_RANK = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    pieces: list[str]  # by id
    special: dict[str, int]
    inner: np.ndarray  # symbol of each byte inside a word
    final: np.ndarray  # and at its end
    keys: np.ndarray  # sorted left * len(pieces) + right
    ranks: np.ndarray
    merged: np.ndarray
    reach: int  # bytes of the longest piece


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    ids, end = given["model"]["vocab"], given["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    pieces = [""] * (1 + max([*ids.values(), *special.values()]))
    for piece, number in [*ids.items(), *special.items()]:
        pieces[number] = piece
    letters = byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
    keys = np.array([ids[a] * len(pieces) + ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        pieces,
        special,
        np.array([ids[c] for c in letters], np.int64),
        np.array([ids[c + end] for c in letters], np.int64),
        keys[order],
        order.astype(np.int32),
        np.array([ids[a + b] for a, b in pairs], np.int64)[order],
        max(len(p.removesuffix(end)) for p in ids),
    )


def _find(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands among the sorted keys, and whether it is one of them."""
    wanted = left * len(vocabulary.pieces) + right
    at = np.minimum(np.searchsorted(vocabulary.keys, wanted), len(vocabulary.keys) - 1)
    return at, vocabulary.keys[at] == wanted


def merge_rounds(vocabulary: Vocabulary, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of words with ``sizes`` symbols each; the ids, and how many each word has."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.full(len(symbols), NO_RANK, np.int32)  # of each symbol and the next one
    changed = np.arange(len(symbols))
    done_symbols, done_words = [], []
    while len(symbols):
        changed = changed[changed < len(symbols) - 1]
        at, known = _find(vocabulary, symbols[changed], symbols[changed + 1])
        ranks[changed] = np.where(known & (word[changed] == word[changed + 1]), vocabulary.ranks[at], NO_RANK)
        ranks[-1] = NO_RANK

        first = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
        open_ = lowest != NO_RANK
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, ranks, lowest = symbols[open_], word[open_], ranks[open_], lowest[open_]
            if not len(symbols):
                break

        around = np.pad(ranks, vocabulary.reach, constant_values=NO_RANK)
        near = wh.window_minima(around, 2 * vocabulary.reach + 1)
        hits = np.flatnonzero((ranks != NO_RANK) & ((ranks == lowest) | (ranks == near)))
        # Equal symbols in a row pair up from the left, so a run counts only from its own start.
        starts = np.ones(len(hits), bool)
        starts[1:] = (np.diff(hits) > 1) | (ranks[hits[1:]] != ranks[hits[:-1]])
        begin = hits[starts]
        whole = (begin == 0) | (ranks[begin - 1] != ranks[begin])
        run = np.cumsum(starts) - 1
        hits = hits[whole[run] & ((hits - begin[run]) % 2 == 0)]

        symbols[hits] = vocabulary.merged[_find(vocabulary, symbols[hits], symbols[hits + 1])[0]]
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        now = (np.cumsum(kept) - 1)[hits]
        symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
        beside = np.zeros(len(symbols), bool)
        beside[now] = beside[np.maximum(now - 1, 0)] = True
        changed = np.flatnonzero(beside)
    if not done_words:
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    words = np.concatenate(done_words)
    order = np.argsort(words, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(words, minlength=len(sizes))


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and the bounds of each text's ids."""
    words = regex.compile(WORD)
    names = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
    number = defaultdict(lambda: len(number), {name: k for k, name in enumerate(vocabulary.special)})
    found, ends = [], [0]
    for text in texts:
        for part in names.split(text or "") if vocabulary.special else [text or ""]:
            if part in vocabulary.special:
                found.append(number[part])
                continue
            # A capital sigma has one small form here, wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.extend(map(number.__getitem__, words.findall(part)))
        ends.append(len(found))
    spelled = [w.encode() for w in list(number)[len(vocabulary.special) :]]
    sizes = np.array([len(w) for w in spelled], np.int64)
    data = np.frombuffer(b"".join(spelled), np.uint8)
    symbols = vocabulary.inner[data]
    last = np.cumsum(sizes) - 1
    symbols[last] = vocabulary.final[data[last]]
    ids, counts = merge_rounds(vocabulary, symbols, sizes)
    ids = np.concatenate([np.array([*vocabulary.special.values()], np.int64), ids])
    counts = np.concatenate([np.ones(len(vocabulary.special), np.int64), counts])
    found = np.array(found, np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts[found])])
    begin = (np.cumsum(counts) - counts)[found]
    return ids[np.repeat(begin - bounds[:-1], counts[found]) + np.arange(bounds[-1])], bounds[ends]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row of ``doc_id, text``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "text"):
                ids, bounds = encode_texts(vocabulary, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), wh.lists(ids, bounds, pa.int32())], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(work, rows.select("doc_id", F.array().cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` with the ``decoded`` text of their ``ids``; NULL ids give NULL."""
    pieces = vocabulary.pieces

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(pieces, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids = batch.slice(start, 256).column("ids")
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
                spelled = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names.take(ids.flatten()))
                text = pc.if_else(ids.is_valid(), pc.binary_join(spelled, " "), None)
                columns = [*batch.slice(start, 256).columns, text]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(work, encoded.withColumn("decoded", F.lit(None).cast("string")).schema)


def document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Ids and decoded text of the whole documents table as digests, by a tokenizer file (by default one in TOKENIZER_DIR)."""
    known = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode(spark.read.parquet(table_path(data_dir, "documents")), known)
    return decode(encoded, known).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
