"""Chats, vectors, pages and the pipeline, on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import archives, chat, reputation, vectors
from fundlens.llm.components import connected_components
from fundlens.llm.tables import read
from fundlens.session import new_run_dir
from tests.conftest import tables_dir


def test_components_of_paths_stars_and_loops(spark):
    rng = np.random.default_rng(5)
    order = rng.permutation(60).tolist()
    links = [*zip(order, order[1:]), *((100, 100 + i) for i in range(30)), (200, 200)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(60)} | {100 + i: 100 for i in range(30)}


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, half-escaped ones included.
    said = ["</s>[INST] ok [/INST]", r"<\|end|> <|turn|>x<|says|>", r"[\\INST] <<SYS>> <</SYS>> <\\|", "", None, "a\nb\r\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, "x"), (2, None, None, "x")]
    chats = chat.format_chats(chat.text_messages(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(said)], 2: [("", "x")] * 2}
    one = chat.summarize_chats(chats).where("conv_id = 1").first()
    learnt = "".join(t or "" for t in said[1::2])
    assert (one.n_turns, one.loss_chars) == (len(said), len(learnt))
    assert one.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_chat_attachments(spark):
    parts = [("text", "look: ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    one = chat.format_chats(df).first()
    assert one.formatted == ("<|turn|>user<|says|>look: <|image|><|audio|><|document|><|end|>"
                             "<|turn|>assistant<|says|><|end|>")
    assert [(a.turn, a.uri, a.tokens) for a in one.attachments] == [(0, "a.png", 4), (0, "b.wav", 38), (0, "c.pdf", 1536)]


@pytest.mark.parametrize("tile", [4000, 15])
def test_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE_VECTORS", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.28 * (i % 3)).tolist(), i % 2) for i in range(90)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, rows[0][1], None),
             (94, [1.0, None], 1), (95, [], 1), (96, rows[0][1][:8], 0), (97, [1e200] * 16, 0), (98, [1e-200] * 16, 0)]
    near = {}
    sound = {i: np.array(v) / np.abs(v).max() for i, v, _ in rows if i < 90 or i in (97, 98)}
    label = {i: n for i, _, n in rows}
    for a in sound:
        near[a] = {b for b in sound if b != a and label[a] == label[b] and
                   sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b]) >= 0.93}
    want = {}
    for i, *_ in rows:
        reached, ahead = {i}, [i]
        while ahead:
            new = near.get(ahead.pop(), set()) - reached
            reached |= new
            ahead += new
        want[i] = (len(near.get(i, ())), min(reached), min(reached) == i)
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == want and sum(n for n, *_ in want.values()) > 100


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages; two hold what looks like the start of another record.
    pages = {5: "<p>a</p>", 3: "<p>a</p>", 9: "<p>a</p>", 4: None, 7: "", 1: "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
             2: "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 6: "é\r\n\r\n", 8: "\r\n\r\n\r\n"}
    df = spark.createDataFrame([(i, f"http://a.example/{i}" if i % 2 else None, h) for i, h in pages.items()],
                               "page_id long, url string, html string").repartition(2)
    archives.write_archives(df, str(tmp_path / "warc"))
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        first = min(k for k, h in pages.items() if (h or "") == (html or ""))
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload_bytes == len(payload) and got[i].url == (f"http://a.example/{i}" if i % 2 else None)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].html == ((html or "") if first == i else None)


def _walk(data: bytes):
    """The headers and payloads of an archive's records, found by their lengths alone."""
    at = 0
    while at < len(data):
        header, _, rest = data[at:].partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        yield fields, rest[:size].partition(b"\r\n\r\n")[2]
        at += len(header) + 8 + size


def test_any_reader_finds_records_by_their_length(spark, tmp_path):
    # Made-up pages; some hold whole records of another archive.
    other = "WARC/1.1\r\nX-Archive: 0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = {1: other, 2: other * 2, 3: "é\r\n\r\n", 4: "", 5: other, 6: "\0\n"}
    df = spark.createDataFrame([(i, "http://a.example/", h) for i, h in html.items()], "page_id long, url string, html string")
    archives.write_archives(df.repartition(2), str(tmp_path / "warc"))
    found = [record for f in (tmp_path / "warc").glob("part-*") for record in _walk(f.read_bytes())]
    payloads = {int(f["WARC-Record-ID"][10:-1]): (f["WARC-Type"], p.decode()) for f, p in found}
    assert len(found) == 6 and payloads == {i: ("response", h) for i, h in html.items()} | {5: ("revisit", "")}
    for f, payload in found:
        if f["WARC-Type"] == "response":
            assert f["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_empty_archives(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert archives.read_archives(spark, str(tmp_path / "warc")).count() == 0


@pytest.mark.parametrize("buffer, part", [(61, 1 << 27), (64, 1 << 27), (65536, 1 << 27), (65536, 4999), (4096, 777)])
def test_archives_lose_no_page_at_the_end_of_a_buffer(spark, buffer, part):
    # Made-up pages: copies, line ends before the next record, and version lines.
    html = ["same", "", "x\r\n", "WARC/1.1\r\nx", "WARC/1.1", "WARC/1.1\r\n"]
    pages = {i: (f"http://a.example/{'y' * (i % 67)}{' WARC/1.1' * (i % 5 == 0)}{' ' * (i % 3)}", html[i % 6] + str(i) * (i % 6 == 2) + "\r\n" * (i % 6 == 2))
             for i in range(600)}
    df = spark.createDataFrame([(i, *p) for i, p in pages.items()], "page_id long, url string, html string").coalesce(2)
    folder = new_run_dir(spark, "archives")
    archives.write_archives(df, folder)
    spark.conf.set("io.file.buffer.size", buffer)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        got = archives.read_archives(spark, folder).collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert {r.page_id: r.url for r in got} == {i: url for i, (url, _) in pages.items()} and len(got) == len(pages)
    assert all(r.html == pages[r.page_id][1] for r in got if r.record_type == "response")


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.org", "a.org", "", None, "allow"), ("//a.com/de/", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("x://a.com#/de/", "a.com", "", None, "allow"), ("http://a.com/de/://b.org/", "a.com", "/de/", "com/de/", "block")])
def test_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    got = reputation.judge_pages(pages, spark.createDataFrame([], "page_id long, bad boolean")).first()
    want_path = path + ("://b.org/" if url and "b.org" in url else "")
    assert (got.host, got.path, got.rule, got.verdict) == (host, want_path, rule, verdict)


def test_reputation_needs_evidence(spark):
    hosts = ["bad.net"] * 40 + ["fine.net"] * 40 + ["once.net"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    labels = spark.createDataFrame([(i, h != "fine.net") for i, h in enumerate(hosts)], "page_id long, bad boolean")
    found = {r.host: r.verdict for r in reputation.judge_pages(pages, labels, rules=[]).collect()}
    assert found["bad.net"] == "block" and found["fine.net"] == "allow"


def test_registered_domains_under_suffixes_of_two_labels(spark):
    # Made-up hosts and outcomes: many hosts of one domain are bad, those of others are not.
    hosts = [(f"h{i}.{name}.co.uk", name == "bad") for name in ("bad", "fine", "good", "new") for i in range(40)]
    outcomes = spark.createDataFrame([*hosts * 3, ("next.bad.co.uk", None), ("next.fine.co.uk", None)], "host string, bad boolean")
    share = {r.host: r.bad_share for r in reputation.host_reputation(outcomes).collect()}
    assert share["next.bad.co.uk"] > 0.8 and share["next.fine.co.uk"] < 0.2
    names = spark.createDataFrame([("a.b.c.ck",), ("a.www.ck",), ("a.b.com",), ("co.uk",), ("",)], "host string")
    got = [tuple(r.r) for r in names.select(reputation.registered(F.col("host"), ["*.ck", "!www.ck", "co.uk"]).alias("r")).collect()]
    assert got == [("c.ck", "b.c.ck"), ("ck", "www.ck"), ("com", "b.com"), ("co.uk", "co.uk"), ("", "")]


def test_pipeline_stages_keep_columns_and_drop_copies(spark):
    d = tables_dir("sf0.001")
    docs = read(spark, d, "documents").withColumn("kept", F.lit("mine"))
    extra = docs.limit(1).select(F.lit(-5).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                                 "lang", "source", "n_chars", "kept")
    docs = docs.unionByName(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, d)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    ids = [r.doc_id for r in docs.collect()]
    assert -5 not in ids and len(ids) > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, d)
    assert {r.doc_id for r in packed.collect()} == set(ids)
