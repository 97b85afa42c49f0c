"""Text operators against plain Python, on made-up rows and a small table."""

import collections
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import byte_pairs, language, near_duplicates, packing, pseudonyms, quality
from fundlens.llm.tables import read
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [f"word{i}" for i in range(60)]
# Made up for the tests: nulls, blanks, control characters, repeated rows, other scripts, special tokens.
TEXTS = [None, "", "  \n\t ", "one", "one two", "One TWO", "a\x00b \x1f c", "日本語 テキスト é́ ß İ Σας", "x\x85y\xa0z",
         "<|endoftext|> and <|startoftext|>", "don't  stop\r\n\r\n now 1234 %%%", " ".join(BASE),
         " ".join(BASE[:-2] + ["changed", "end"]), " ".join(BASE), "same line here\nsame line here\nother\nsame line here",
         "a b c d e f g " * 40, "x" * 5000, " ".join(f"long{i % 977}" for i in range(6000))]
SCHEMA = "doc_id long, text string, lang string, kept string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(texts, n, percent):
    """Each id's shingle count and smallest reachable id, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
    found = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((found[a], found[b]))
            found = {i: low if c == high else c for i, c in found.items()}
    return {i: (len(sets[i]), found[i], found[i] == i) for i in sets}


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, docs, n, percent):
    table = docs.select("doc_id", "text").union(
        read(spark, tables_dir("sf0.001"), "documents").select(F.col("doc_id") + 1000, "text"))
    got = near_duplicates.near_duplicates(table, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == components(
        {r.doc_id: r.text for r in table.collect()}, n, percent)


def test_near_copies_in_a_chain_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 300)
    texts = {i: " ".join(f"w{k}" for k in range(i, i + 60)) for i in range(40)}
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in got.collect()} == {0}


def test_near_copies_among_documents_that_share_half_their_text(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 3)
    common = " ".join(f"c{k}" for k in range(75))
    own = {i: [f"w{i // 2}x{k}" for k in range(40)] for i in range(400)}
    for i in range(1, 400, 2):
        own[i][-1] = "other"
    texts = {i: f"{common} {' '.join(own[i])}" for i in own}
    got = near_duplicates.near_duplicates(spark.createDataFrame(
        [((i * 7919) % 400, t) for i, t in texts.items()], "doc_id long, text string"), 3, 85)
    want = components({(i * 7919) % 400: t for i, t in texts.items()}, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == want


def test_near_duplicates_of_repeated_and_missing_ids(spark, empty):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect())
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_packing_keeps_every_id_once(spark, docs, empty):
    path = tokenizer("word_bpe_49k.json")
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.start))
        want = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u4").tolist() == want and pieces[i][0].doc_tokens == len(want)
    for held in sequences.values():
        ends = np.cumsum([r.length for r in sorted(held, key=lambda r: r.offset)])
        assert sorted(r.offset for r in held) == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_pads_little(spark):
    packed = packing.pack_documents_job(spark, tables_dir("sf0.01"))
    sizes = [r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(2048 - n for n in sizes if n & (n - 1)) < 0.01 * sum(sizes)


def test_byte_pairs_match_the_library_and_round_trip(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    for r in byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert r.text == text
    assert byte_pairs.encode_documents(empty, path).count() == 0


def repetition(text):
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    at = collections.defaultdict(list)
    for k in range(len(words) - 4):
        at[tuple(words[k:k + 5])].append(k)
    covered = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_repetition_matches_python(spark, docs, empty):
    table = docs.select("doc_id", "text").union(
        read(spark, tables_dir("sf0.001"), "documents").select(F.col("doc_id") + 1000, "text"))
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in quality.repetition_quality(table).collect():
        assert tuple(r)[1:7] == repetition(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert quality.repetition_quality(empty).count() == 0


def repeats_marks(text):
    """Whether over a fifth of a text lies in three marks in a row that it holds twice."""
    marks = [c.isascii() and not c.isalnum() and c not in "\r\n" for c in text]
    places = {}
    for i in range(len(text) - 2):
        if all(marks[i:i + 3]) and text[i:i + 3].strip(" \t\n\v\f\r"):
            places.setdefault(text[i:i + 3], []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return len(covered) > 0.2 * len(text)


def test_recurring_marks_are_rejected(spark):
    # Made-up texts: menus, words with symbols, shouting, and ordinary prose and tables.
    word = [f"wörd{i}x" for i in range(60)]
    texts = [" | ".join(word), "&&& ".join(word), "!! ".join(word), ", ".join(word), ".\n\n".join(word),
             " ".join(word) + " (see: [a], [b])", "a" * 50 + " | " + " ".join(word), "\n\n\n\n ".join(word)]
    texts += [r.text or "" for r in read(spark, tables_dir("sf0.001"), "documents").select("text").collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    strict = {r.doc_id: r.kept for r in quality.repetition_quality(table).collect()}
    lenient = {r.doc_id: r.kept for r in quality.repetition_quality(table, mark_limit=1.0).collect()}
    assert strict == {i: lenient[i] and not repeats_marks(t) for i, t in enumerate(texts)}
    assert [strict[i] for i in range(8)] == [False] * 3 + [True] * 5


def test_repetition_within_few_long_passages_is_rejected(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage + " " + " ".join(f"q{i}" for i in range(500))), (2, f"{passage}\n{passage}\nend")]
    kept = {r.doc_id: r.kept for r in quality.repetition_quality(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_short_repeats_and_long_copied_passages_are_rejected(spark):
    # Made-up texts that have few repeated 5-word windows.
    stutter = " ".join(f"word{i} " * 5 for i in range(40))
    phrases = " ".join(f"a{i} b{i} c{i} d{i} x{i} a{i} b{i} c{i} d{i} y{i}" for i in range(40))
    copied = " ".join([f"longer-{i:02}" for i in range(12)] * 2 + [f"other{i:03}" for i in range(98)])
    prose = " ".join(f"of the w{i} v{i} u{i}" for i in range(40))
    got = quality.repetition_quality(spark.createDataFrame(
        list(enumerate([stutter, phrases, copied, prose])), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [False, False, False, True] and not any(r.base_failed for r in got)


def test_languages_of_held_out_documents(spark, docs, empty):
    d = tables_dir("sf0.01")
    named = language.identify_languages_job(spark, d).join(
        read(spark, d, "documents").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in named) > 0.97 * len(named)
    model = language.fit(read(spark, d, "documents"))
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and found[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.fit(empty) is None and language.predict(empty, None).count() == 0


def test_rare_languages_and_rows_without_id_are_sampled(spark):
    # Made-up texts: two languages with many rows, and ten with one row.
    rows = [(None, f"text {i} of many", "xa" if i % 2 else "xb") for i in range(4000)]
    rare = {f"y{i}": f"{chr(0x3b1 + i) * 3} {chr(0x430 + i) * 4}" for i in range(10)}
    rows += [(i, text, name) for i, (name, text) in enumerate(rare.items())]
    model = language.fit(spark.createDataFrame(rows, SCHEMA.split(", kept")[0]), sample=200, landmarks=4000)
    assert model.languages == ["xa", "xb", *rare] and 100 < len(model.landmarks) < 300


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_pseudonyms_keep_formats(spark):
    # All values are made up for the test.
    values = {"card 4111 1111 1111 1111.": r"card \d{4} \d{4} \d{4} \d{4}\.", "n 4111111111111111": r"n \d{16}",
              "+1 (017) 555-7713!": r"\+1 \(\d{3}\) \d{3}-\d{4}!", "on 1984-02-29": r"on \d{4}-\d\d-\d\d",
              "ip 10.0.255.1": r"ip (\d{1,3}\.){3}\d{1,3}", "éa.34@mail.example.com": r"user-\w+@mail-\w+\.invalid",
              'k = "' + "0A1B" * 10 + '"': r'k = "[0-9A-F]{40}"', "k " + "0a1B" * 100: r"k [0-9a-f]{400}", "ssn 123-45-6789": r"ssn \d{3}-\d\d-\d{4}"}
    clean = ["version 3.0 of 2024, 1,234.56 and 12:30", "", None, "a@b", "1.2.3.4.5", "order 4111111111111112",
             "at 1700000000000 ms", "part 4111-1111-1111-1112", "1990 1991 1992 1993 1994", "900-12-3456 000-12-3456 123-00-4567"]
    texts = [*values, *clean, *values]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymize_documents(df, "key").orderBy("doc_id").collect()]
    for text, new, again in zip(values, got, got[-len(values):]):
        assert re.fullmatch(values[text], new) and new != text and new == again
    assert got[len(values):-len(values)] == clean
    assert luhn(got[0]) % 10 == 0 and luhn(got[1]) % 10 == 0


def test_pseudonyms_of_social_security_numbers_are_possible_ones(spark):
    # Made-up numbers around the ones that are never given out.
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in range(1, 9999, 97)]
    df = spark.createDataFrame([(n,) for n in numbers], "text string")
    got = [r.text for r in pseudonyms.pseudonymize_documents(df, "key").collect()]
    assert len(set(got)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in got)


def test_long_texts_like_personal_data_do_not_end_the_session(spark):
    # Made-up texts of up to 1 MB for every pattern.
    texts = ["a@" + "b." * 500_000 + "com", "a." * 500_000 + "@", "0a" * 500_000, "1." * 500_000, "12-" * 300_000,
             "+1 " + "23 " * 300_000, "7" * 1_000_000, "(555) " * 150_000, "1/2/" * 250_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.n for r in pseudonyms.pseudonymize_documents(df, "key").select("doc_id", F.length("text").alias("n")).collect()}
    assert got == {i: len(t) for i, t in enumerate(texts)}


def test_plans_do_not_show_the_key(spark):
    df = pseudonyms.pseudonymize_documents(spark.createDataFrame([("a@example.com",)], "text string"), "the-key-itself")
    assert df.first().text.startswith("user-") and "the-key-itself" not in df._jdf.queryExecution().toString()


def test_cards_next_to_other_numbers(spark):
    # Made-up card numbers after a year, before a security code, and two in a row.
    texts = ["2024 4111 1111 1111 1111", "4111 1111 1111 1111 123", "4111 1111 1111 1111 5500 0000 0000 0004"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    year, code, two = [r.text for r in pseudonyms.pseudonymize_documents(df, "key").orderBy("doc_id").collect()]
    assert year[:5] == "2024 " and year[5:] == code[:19] == two[:19] != texts[1][:19] and code[19:] == " 123"
    assert luhn(two[20:]) % 10 == 0 and two[20:] != texts[2][20:]


def test_dates_and_cards_keep_other_formats(spark):
    # Made-up dates and card numbers.
    values = {"am 31.12.1999.": r"am [0-3]\d\.[01]\d\.\d{4}\.", "le 31/12/1999": r"le [0-3]\d/[01]\d/\d{4}",
              "on 12/31/1999": r"on [01]\d/(1[3-9]|[23]\d)/\d{4}", "am 1.2.1999": r"am [1-3]?\d\.1?\d\.\d{4}",
              "3782 822463 10005": r"\d{4} \d{6} \d{5}", "3056-930902-5904": r"\d{4}-\d{6}-\d{4}"}
    clean = ["31.02.1999", "1.2.1999.4", "3782 822463 10006", "13/13/1999"]
    df = spark.createDataFrame(list(enumerate([*values, *clean])), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymize_documents(df, "key").orderBy("doc_id").collect()]
    for (text, pattern), new in zip(values.items(), got):
        assert re.fullmatch(pattern, new) and new != text
    assert luhn(got[4]) % 10 == luhn(got[5]) % 10 == 0 and got[len(values):] == clean


def test_slashed_dates_are_one_to_one(spark):
    days = spark.range(3000).select(F.expr("date_add(date '1995-01-01', int(id))").alias("day"))
    texts = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("text")).distinct()
    assert pseudonyms.pseudonymize_documents(texts, "key").distinct().count() == texts.count()


def test_pseudonyms_are_one_to_one(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    three = spark.range(1000).select(pseudonyms.permute_digits(digits, F.lit("key"), "test").alias("new"))
    assert {r.new for r in three.collect()} == {f"{i:03}" for i in range(1000)}


def test_checksum_of_pieces(spark):
    d = tables_dir("sf0.001")
    one = packing.pack_documents_job(spark, d).where("start = 0 and length = doc_tokens").orderBy("doc_id").first()
    text = read(spark, d, "documents").where(F.col("doc_id") == one.doc_id).first().text
    ids = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids + [1]
    assert one.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
