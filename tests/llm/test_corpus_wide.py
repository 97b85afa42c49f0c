"""Operators that compare a whole corpus, against plain Python on made-up rows."""

import collections
import math
import os

import corpus_pipeline
import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fundlens.llm import alignment, negatives, repeats
from fundlens.llm.tokens import byte_alphabet

LICENCE = "Permission is granted to anyone to use this text, provided that this notice stays in all copies of it. "
# Made up for the tests: repeated passages, periodic and very long texts, odd spaces, other scripts, special tokens.
TEXTS = [None, "", " ", "a", "x" * 1000, LICENCE * 3, "é" * 130, f"One. {LICENCE}Two.", f"Three {LICENCE}four\n", LICENCE[:99],
         "<|endoftext|> </s> <s>", "a ▁ b", "two  spaces \n and\tmore  　x ", "日本語 テキスト é́ ß 𝒳", "\x00 \x1f\x85 y",
         " ".join(f"word{i % 701}" for i in range(30000)), "ab " * 60, "don't stop 1234567 %%%", "don't stop 1234567 %%%"]
SCHEMA = "doc_id long, text string, bucket string, block string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[7], (None, LICENCE, None, None, None)], SCHEMA).repartition(3)


def cut(texts, length):
    """Each text's removed runs and remaining bytes, by a set of all passages seen."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            passage = data[at:at + length]
            if passage in seen:
                gone[at:at + length] = True
            seen.add(passage)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(int))).reshape(-1, 2)
        found.append((len(data), [tuple(e) for e in edges.tolist()], bytes(np.frombuffer(data, np.uint8)[~gone])))
    return found


@pytest.mark.parametrize("length", [100, 31])
def test_repeated_passages_match_a_set_of_all_passages(docs, length):
    got = collections.defaultdict(list)
    for r in repeats.remove_repeats(docs, length).collect():
        got[r.doc_id].append((r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)))
    want = cut([*TEXTS, LICENCE], length)  # a row without an id comes last
    assert got.pop(None) == [want.pop()]
    assert got.pop(7) == [want[7]] * 2  # a repeated row is no earlier occurrence
    assert got == {i: [w] for i, w in enumerate(want) if i != 7}


def align(texts, folder):
    """Tokens, groups and links of each text by walking over both token lists."""
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet, found = byte_alphabet(), []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                   else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append((0, 0, [], []))
            continue
        a_owner = np.repeat(np.arange(len(a)), [len(t) for t in a_bytes]).tolist()
        b_owner = np.repeat(np.arange(len(b)), [len(t) for t in b_bytes]).tolist()
        links = list(dict.fromkeys(zip(a_owner, b_owner)))
        groups, start = [], 0
        for k in range(1, len(a_owner) + 1):
            if k == len(a_owner) or (a_owner[k] != a_owner[k - 1] and b_owner[k] != b_owner[k - 1]):
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(owner[start:k]))
                                       for ids, owner in ((a, a_owner), (b, b_owner))))
                start = k
        found.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    return found


def test_alignment_matches_a_walk_over_both_token_lists(docs):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*TEXTS, TEXTS[7], LICENCE]
    want = align(texts, folder)
    counts = collections.Counter(pair for w in want for pair in set(w[3]))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = [(i, a, b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), ";".join(groups))
            for i, (a, b, groups, links) in zip([*range(len(TEXTS)), 7, None], want)]
    assert sum(not r[1] for r in rows) == 3  # null, empty, and the text that holds U+2581
    got = alignment.align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(rows)


def test_alignment_encodes_new_parts_together():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(alignment.Vocabularies(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")))
    parts, whole = [*(f"word{i}," for i in range(50)), "x\n", " \ty"], aligner.words.a
    calls = []

    class Counted:
        def encode_ordinary(self, text):
            calls.append(text)
            return whole.encode_ordinary(text)

    aligner.words.a = Counted()
    aligner.learn(parts)
    assert len(calls) == 3  # the words at once, and each part with white space at an end
    for part in parts:
        assert aligner.known[part][1] == len(whole.encode_ordinary(" " + part))


def mine(rows):
    """Hard negatives by scoring all pairs; ``rows`` are id, label and integer vector."""
    found = []
    for i, label, vector in rows:
        if i % 100 == 0:
            order = sorted((-sum(x * y for x, y in zip(vector, v)), j, k == label)
                           for j, k, v in rows if j != i and len(v) == len(vector))
            for score, positive, _ in [o for o in order if o[2]][:5]:
                fitting = [o for o in order if not o[2] and 80 * -score <= 100 * -o[0] <= 100 * -score][:5]
                found += [(i, positive, n + 1, j, -score, -s) for n, (s, j, _) in enumerate(fitting)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_VECTORS", 150)
    monkeypatch.setattr(negatives, "STRIP", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, i % 4, (centres[i % 6] + rng.normal(size=12) * 0.3).tolist()) for i in range(600)]
    rows[100] = (100, 2, [0.0] * 12)  # scores nothing with anybody
    rows[201] = (201, 1, rows[200][2])  # a tie with its neighbour
    rows[202] = (202, 1, rows[200][2])
    rows += [(700, 1, [0.5, 1.0]), (701, 1, [0.5, 1.0]), (702, 2, [0.5, 0.9])]  # shorter vectors
    odd = [(800, None, rows[0][2]), (801, 1, None), (802, 1, []), (803, 1, [math.nan] * 12), (804, 1, [None] * 12),
           (805, 1, [math.inf] * 12), (None, 1, rows[0][2]), rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, size string")
    want = mine([(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows])
    assert sorted(map(tuple, negatives.hard_negatives(table).collect())) == want and len(want) > 50


def test_empty_tables(spark):
    folder, none = os.environ["TOKENIZER_DIR"], spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(none).isEmpty()
    assert alignment.align_documents(none, os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(vectors).isEmpty()


def test_pipeline_keeps_unlabelled_texts(spark):
    # A corpus made up for the test, in which no document has a language.
    docs = spark.createDataFrame([(0, "A plain text.", None), (1, None, None), (2, "12 + 34", None), (3, "Ein Text", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {0, 3}
