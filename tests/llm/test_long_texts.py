"""Very long or unbroken texts, which must neither fail nor take more than seconds. All data here is made up."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import language, packing, pii, quality
from cumulus.llm.queries import rank_file

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_addresses_equal_plain_patterns():
    random.seed(2)
    for _ in range(30_000):
        text = "".join(random.choices("a1..@@9-_ é", k=random.randint(1, 40)))
        want = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
                if kind == "email" or all(int(part) <= 255 for part in m[0].split("."))]
        got = [span for span in pii.base_spans(text) if span[0] in PATTERNS]
        assert sorted(got) == sorted(want), text


@pytest.mark.parametrize("text,spans", [
    ("x" * 1_000_000 + " a@b.example", 1), ("a@b.example " + "x" * 1_000_000, 1), ("é " + "x" * 1_000_000 + "@", 0),
    (" ".join(f"10.{i // 62500}.{i // 250 % 250}.{i % 250}" for i in range(50_000)), 50_000),
    ("1" * 500_000 + "...", 0), ("+1" + " " * 500_000, 0),
], ids=["run", "run after", "run at", "ips", "digits", "blanks"])
def test_personal_data_in_long_texts(text, spans):
    start = time.process_time()
    assert len(pii.all_spans(text, frozenset({"ring number"}))) == spans
    assert time.process_time() - start < 20


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_500_000 + "b c", " " * 1_000_000 + "\x1cd", "e\n" + " " * 99_999 + "f"],
                         ids=["only", "between", "separator", "shorter"])
def test_long_blanks_have_the_ids_of_the_tokenizers_library(text):
    with open(rank_file(), "rb") as ranks:
        encode = packing.encoder(ranks.read())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_ngrams_counted_in_parts_equal_those_of_the_whole():
    random.seed(4)
    texts = ["".join(random.choices("abcÉΣ  .'1\n", k=k)) for k in (0, 5, 300, 900)] + ["x" * 400, " " * 400]
    whole, parts = (sorted(np.transpose(language.ngram_counts(texts, most)).tolist()) for most in (10_000, 50))
    assert whole == parts


def test_quality_learns_from_long_texts(spark):
    random.seed(6)
    words = ["".join(random.choices("aeioulnrst", k=random.randint(3, 8))) for _ in range(20_000)]
    good = [". ".join(" ".join(random.choices(words, k=9)).capitalize() for _ in range(600)) + "." for _ in range(30)]
    poor = [" ".join(w.upper() + "###" for w in random.choices(words, k=4000)) for _ in range(30)]
    assert min(map(len, good + poor)) > 20_000
    scorer = quality.fit(spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string"))
    assert min(map(scorer.score, good)) > 0.5 > max(map(scorer.score, poor))
