import os
import random

import pytest
from tokenizers import Tokenizer

from tripyard.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    draw = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    fixed = [None, "", " \n", "a" * 777, "aab" * 500, "<|endoftext|> x<|startoftext|>", "ΣΑΣ it's 12² ☃☃\x1c\x85 é", "カタカナテスト" * 300, "😍" * 100]
    long = ["".join(draw.choice(letters) for _ in range(n)) for n in (3_000, 60_000)]
    return fixed * 2 + long + ["".join(draw.choice("aaaaahelont '") for _ in range(draw.randint(0, 300))) for _ in range(300)]


def test_ids_and_texts_equal_the_library(spark, path):
    texts, vocabulary, known = odd_texts(), bpe.read_vocabulary(path), Tokenizer.from_file(path)
    rows = spark.createDataFrame([(k if k % 7 else None, text, k) for k, text in enumerate(texts)], "doc_id long, text string, ids int")
    found = bpe.decode(bpe.encode(rows, vocabulary), vocabulary).collect()
    expected = [known.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [r.ids for r in found] == expected
    assert [r.decoded for r in found] == [known.decode(ids, skip_special_tokens=False) for ids in expected]


def test_an_empty_table_and_missing_ids(spark, path):
    vocabulary = bpe.read_vocabulary(path)
    assert bpe.encode(spark.createDataFrame([], "doc_id string, text string"), vocabulary).collect() == []
    rows = spark.createDataFrame([(1, None), (2, [0])], "doc_id long, ids array<int>")
    assert [r.decoded for r in bpe.decode(rows, vocabulary).collect()] == [None, "!"]
