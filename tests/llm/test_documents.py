"""Corpus operators on small hand-made documents, each against a plain Python version."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm import fingerprints, language, lm_score, mixing, packing, pii, quality, simhash, toxicity
from cumulus.llm.queries import rank_file

SCHEMA = "doc_id long, text string, score string, bucket int, id int, component_id int, key int, rows int"
WORDS = "the cat sat on a mat while two dogs ran past our old red house and then it rained".split()


def _documents(spark, texts):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4, 5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    prose = [" ".join(random.choices(WORDS, k=random.randint(1, 60))) for _ in range(40)]
    return [None, "", "   ", "é", "<|endoftext|>", "a" * 9000, " ".join(WORDS) * 900, *prose, *prose[:9]]


def test_packing_covers_every_token_once(spark, texts):
    docs = _documents(spark, texts)
    pieces = packing.tokenized_pieces(docs, rank_file(), size=256).checkpoint()
    plan = packing.packed(pieces.drop("ids"), len(texts), size=256, group=20)
    placed = defaultdict(list)
    for r in plan.collect():
        placed[r.sequence_id].append((r.offset, r.length))
    for parts in placed.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.length == 256 or r.piece == 0)
        ids[r.doc_id] += np.frombuffer(bytes(r.ids), dtype="<u4").tolist()
    assert dict(ids) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    whole = packing.sequences(pieces, plan).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(map(len, ids.values()))


def test_best_fit_takes_the_tightest_bin():
    random.seed(1)
    for _ in range(200):
        size = random.randint(1, 30)
        lengths = np.array([random.randint(1, size) for _ in range(random.randint(0, 40))], dtype=np.int64)
        bins, offsets = packing.best_fit(lengths, size)
        room: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fitting = [r for r in room if r >= lengths[i]]
            left = min(fitting, default=size)
            if fitting:
                room.remove(left)
            assert offsets[i] == size - left
            room.append(left - lengths[i])
        assert len(set(bins.tolist())) == len(room)


def test_simhash_groups_match_brute_force(spark, texts):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = Counter(b for run in runs for b in range(64) if xxhash.xxh64_intdigest(run, 42) >> b & 1)
        return sum(1 << b for b, n in bits.items() if 2 * n > len(runs))

    changed = [t.replace("mat", "rug", 1) for t in texts[6:20]]
    own = texts + changed
    prints = [plain(t) for t in own]
    groups = list(range(len(own)))
    for _ in own:
        groups = [min(groups[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id)
           for r in simhash.near_duplicates(_documents(spark, own), tile=4).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}


def test_fingerprints_meet_their_successor(spark, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(_documents(spark, texts), buckets=7).collect()}
    own = [t or "" for t in texts]
    assert len(got) == len(own)
    for i, text in enumerate(own):
        third, following = len(text) // 3, own[i - 1]
        edited = text[:len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text)
        assert [got[i].fingerprint, got[i].edited_fingerprint] == fingerprints.fingerprints([text, edited])
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1


def test_fingerprint_survives_a_shift():
    random.seed(2)
    text = "".join(random.choices("abcdefgh ", k=20_000))
    plain, moved, other = fingerprints.fingerprints([text, "new words " + text, text[::-1]])
    assert fingerprints.containment(plain, moved) > 0.98 and fingerprints.containment(plain, other) < 0.05


def test_toxicity_learns_sentences_from_document_labels(spark):
    # Invented text: "blarg" stands for an insult, in 1 of 3 documents.
    random.seed(3)
    sentences = [" ".join(random.choices(WORDS, k=7)) for _ in range(400)]
    bags = [random.choices(sentences, k=5) for _ in range(240)]
    texts = [". ".join([*bag[:3], "you blarged fool", *bag[3:]] if i % 3 == 0 else bag) for i, bag in enumerate(bags)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (3, None), (999, 1)],
                                   "doc_id long, toxic int")
    docs = _documents(spark, texts + [None, ""])
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    rows = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert all((r.t.score >= 0.5) == (r.doc_id % 3 == 0 and r.doc_id < 240) for r in rows)
    blamed = {texts[r.doc_id][s.start:s.end].strip() for r in rows for s in r.t.sentences}
    assert blamed == {"you blarged fool"}
    clean = ". ".join(random.choices(sentences, k=20_000))
    assert toxicity.score_text(model, clean)[0] < 0.5 <= toxicity.score_text(model, clean + ". you blarged fool")[0]
    assert toxicity.fit([]).weights == {} and toxicity.fit([("a b", 0)] * 9).bias < 0


def test_toxicity_learns_from_up_to_8000_documents(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(9000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic")
    assert len(toxicity.training_sample(docs, labels)) == 8000


def test_toxicity_learns_from_long_documents_within_a_total(spark):
    docs = _documents(spark, ["a" * 30_000, "b" * 30_000, "c", ""])
    labels = spark.createDataFrame([(i, 0) for i in range(4)], "doc_id long, toxic int")
    assert [len(text) for text, _ in toxicity.training_sample(docs, labels)] == [30_000, 30_000, 1]
    assert sorted(len(text) for text, _ in toxicity.training_sample(docs, labels, max_chars=40_000)) == [1, 30_000]
    assert toxicity.training_sample(docs, labels, max_chars=0) == []


def test_language_of_held_out_texts(spark):
    random.seed(4)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erf", "ung", "eit"], "cc": ["ção", "lhe", "ou", "ém"]}
    rows = [(i, " ".join("".join(random.choices(s, k=2)) for _ in range(30)), lang)
            for i, (lang, s) in enumerate(list(sounds.items()) * 20)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !?", None), (92, "", "bb")],
                                 "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 30 or doc_id >= 90"))
    got = {r.doc_id: r.l for r in docs.select("doc_id", language.language(F.col("text"), profiles).alias("l")).collect()}
    assert all(got[i].lang == lang for i, _, lang in rows)
    assert all((got[i].lang, got[i].score) == ("und", 0) for i in (90, 91, 92))
    assert language.nearest(language.learn_profiles(docs.limit(0)), ["ka"])[0][0] == "und"


def test_ngram_counts_match_plain_counting():
    texts = ["Ab, ab!", "", "é1é", "abc abc"]
    owner, gram, n = language.ngram_counts(texts)
    got = {(o, "".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0)).strip("\0")): c
           for o, g, c in zip(owner.tolist(), gram.tolist(), n.tolist())}
    want = Counter()
    for i, text in enumerate(texts):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            padded = f" {word} "
            want.update((i, padded[a:a + k]) for k in (1, 2, 3) for a in range(len(padded) - k + 1)
                        if padded[a:a + k] != " ")
    assert got == want


def test_personal_data_by_format_and_by_context(spark):
    # All contact data here is made up for the test.
    found = pii.base_spans("x a.b@c.de 1.2.3.4, 1.2.3.400, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999")
    assert [kind for kind, *_ in found] == ["email", "ip", "card", "phone"]
    texts = [f"please ring +1 555 01{i:02d} 777 now" for i in range(30)] + ["please ring 0049 555 1234 now", None, ""]
    docs = _documents(spark, texts)
    patterns = pii.learn_patterns(docs)
    assert patterns == {"ring number"}
    assert pii.redacted_text(texts[30], patterns) == "please ring [IDENTIFIER] now"
    rows = docs.select("doc_id", pii.personal_data(F.col("text"), patterns).alias("s")).collect()
    assert [len(r.s) for r in sorted(rows)] == [1] * 31 + [0, 0]


def test_mix_meets_its_targets(spark):
    texts = [" ".join(WORDS[:9]).capitalize() + "." for _ in range(60)] + ["A!! B?? ## $$ %% CC !!"] * 60 + [None, ""]
    docs = _documents(spark, texts)
    labelled = spark.createDataFrame([(i, "good" if i < 60 else "junk") for i in range(0, 120, 2)] + [(None, "junk")],
                                     "doc_id long, domain string")
    described = mixing.described(docs)
    mix = mixing.fit(described, labelled, {"good": 0.8, "junk": 0.2}, whole="good")
    rows = described.select("tokens", mix.posteriors(F.col("features")).alias("p")).withColumn(
        "rate", mix.rate(F.col("p"))).collect()
    good, junk = (sum(r.tokens * r.rate * r.p[k] for r in rows) for k in (0, 1))
    assert abs(good / (good + junk) - 0.8) < 0.001 and min(r.rate for r in rows) >= 0
    empty = mixing.fit(described.limit(0), labelled, {"good": 0.8, "junk": 0.2}, whole="good")
    assert empty.steps == []


@pytest.mark.parametrize("part,bucket", [(4_000_000, 24_000_000), (3_000, 10_000)])
def test_language_model_scores_match_plain_counting(spark, texts, monkeypatch, part, bucket):
    monkeypatch.setattr(lm_score, "_PART", part)
    monkeypatch.setattr(lm_score, "_BUCKET", bucket)
    texts = [*texts, "hello", "Hello", "hello", "unheard"]
    split = [(t or "").lower().split() for t in texts]
    got = {r.doc_id: r for r in lm_score.scores(_documents(spark, texts)).collect()}
    for i, words in enumerate(split):
        others = split[:i] + split[i + 1:]
        uses, pairs = Counter(w for o in others for w in o), Counter(p for o in others for p in zip(o, o[1:]))
        total, logs = sum(uses.values()), 0.0
        for before, word in zip([None, *words], words):
            if pairs[before, word]:
                logs += np.log(pairs[before, word] / uses[before])
            else:
                logs += np.log((0.4 if before else 1) * (uses[word] or 0.5) / total)
        assert got[i].n_words == len(words)
        assert got[i].score == pytest.approx(logs / len(words)) if words else got[i].score is None
        assert not words or got[i].score <= 0


def test_quality_learns_from_votes_alone(spark):
    random.seed(6)
    good = [" ".join(random.choices(WORDS, k=40)).capitalize() + ". And so it was." for _ in range(150)]
    poor = [" ".join(w.upper() + "###" for w in random.choices(WORDS, k=40)) for _ in range(50)]
    scorer = quality.fit(_documents(spark, good + poor + [None, ""]))
    assert min(map(scorer.score, good)) > 0.5 > max(map(scorer.score, poor))
    assert 0 <= scorer.score(None) <= 1


def test_empty_tables(spark):
    none = _documents(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert fingerprints.fingerprint_report(none).count() == 0
    assert packing.packed(packing.tokenized_pieces(none, rank_file()).drop("ids"), 0).count() == 0
    assert lm_score.scores(none).count() == 0
    assert pii.learn_patterns(none) == frozenset()
    assert quality.fit(none).score("x") == 0.5
