"""Concatenated sequences against the tokenizer's own library and a plain stream of tokens."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import concatenation
from cumulus.llm.word_bpe import encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    with open(FILE) as file:
        encode = encoder(file.read())
    random.seed(3)
    letters = [*"aabcdeéèñßst ' ' .,!123 \n\tİΣσςΆ\x85\x1c’\"<>|/wABS日本🙂ﬁⅣ½", "'ll", "'re", "<|endoftext|>", "the", "é"]
    texts = ["".join(random.choices(letters, k=random.randint(0, 30))) for _ in range(20_000)]
    texts += ["a" * 50_000, " " * 1_000_000, "!?" * 5_000, "x1" * 5_000]
    for text, found in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encode(text).tolist() == found.ids, ascii(text[:80])


@pytest.mark.parametrize("total", [0, 1, 7, 8, 13, 16, 23, 31])
def test_windows_leave_no_gap_and_no_padding(total):
    random.seed(total)
    cuts = sorted({0, total, *random.choices(range(total + 1), k=5)})
    placed = [piece for begin, end in zip(cuts, cuts[1:]) for piece in concatenation.windows(begin, end, total, 8)]
    filled = defaultdict(int)
    for sequence, offset, length in placed:
        assert offset == filled[sequence] and length > 0
        filled[sequence] += length
    assert list(filled) == list(range(len(filled))) and sum(filled.values()) == total
    assert all(length.bit_count() == 1 for length in filled.values())


def test_every_token_lies_in_one_place(spark, tokenizer):
    random.seed(5)
    texts = [None, "", "  ", "é", "word " * 3000, *(" ".join(random.choices(["The", "cat's", "sat,"], k=k)) for k in range(60))]
    rows = [(i % 60, text, 1, 2) for i, text in enumerate(texts)]  # a few ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, before int").repartition(5)
    pieces = concatenation.concatenated(docs, FILE, size=64).checkpoint()
    want = sorted((i, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1) for i, text, *_ in rows)

    whole = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in concatenation.sequences(pieces).collect()}
    assert sorted(whole) == list(range(len(whole)))
    assert all(len(ids) == 64 or len(ids).bit_count() == 1 for ids in whole.values())
    stream = [token for sequence in sorted(whole) for token in whole[sequence]]
    found, documents = [], []
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and stream[len(found):len(found) + len(ids)] == ids
        found += ids
        if r.start == 0:
            documents.append([r.doc_id])
        assert len(documents[-1]) - 1 == r.start and documents[-1][0] == r.doc_id
        documents[-1] += ids
        if r.start + r.length == r.doc_tokens:
            assert len(documents[-1]) - 1 == r.doc_tokens
    assert found == stream and sorted(map(tuple, documents)) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert concatenation.concatenated(docs, FILE).count() == 0
