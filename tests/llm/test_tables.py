"""Operators on pages, vectors and sources, checked on small made-up rows."""

from __future__ import annotations

import io

import numpy as np
import pytest
import zstandard

from lakeshore.llm import boilerplate, mixing, nearest, warc


def test_site_lines_go_and_page_lines_stay(spark):
    pages = [(i, f"http://a.example/{i}", ["menu", f"text {i}", f"text {i}", "often" if i < 3 else "else"]) for i in range(10)]
    pages += [(20, "http://b.example/", ["menu", "only"]), (21, None, ["menu"]), (22, "no address", ["menu"]), (23, "http://A.example/", None)]
    found = {r.page_id: r for r in boilerplate.drop_boilerplate(
        spark.createDataFrame(pages, "page_id long, url string, lines array<string>"), ratio=0.5).collect()}
    assert found[0].text == "text 0\ntext 0\noften" and found[0].n_dropped == 1
    assert found[9].text == "text 9\ntext 9" and found[20].text == "menu\nonly" and found[21].text == found[22].text == "menu"
    assert found[23].text == "" and found[23].n_lines == 0


def test_html_lines(spark):
    html = "<p>One <b>bold</b> word<br>two</p><script>var t = '</p>';</script><!-- <p>no</p> --><li> three </li>"
    found = spark.createDataFrame([(html,), (None,)], "html string").select(boilerplate.html_lines("html").alias("lines")).collect()
    assert found[0].lines == ["One bold word", "two", "three"] and found[1].lines is None


def test_neighbours_match_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = np.vstack([pick.integers(-40, 40, (300, 6)), np.tile(pick.integers(-40, 40, 6), (60, 1))]).astype(float)
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, []), (904, [float("inf")] * 6)]
    df = spark.createDataFrame(data + odd, "vec_id long, vector array<double>")
    found = nearest.nearest_vectors(df, df.where("vec_id % 9 = 0"), 4).collect()
    all_ids, all_vectors = np.append(np.arange(360), 903), np.vstack([vectors, np.zeros(6)])
    wanted = set()
    for query in range(0, 360, 9):
        scores = all_vectors @ vectors[query]
        order = [i for i in np.lexsort((all_ids, -scores)) if all_ids[i] != query][:4]
        wanted |= {(query, rank + 1, int(all_ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found if r.query_id < 900} == wanted
    assert nearest.nearest_vectors(df.where("false"), df.where("false")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/?q=ü b\r\nX: y", "<p>same</p>"), (2, None, "<p>same</p>"), (5, "u", "<p>same</p>"), (3, "u", None), (4, "u", "é" * 3000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/out", revisit_bytes=5)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(f"{tmp_path}/out")
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None)}
    assert found[4].payload.decode() == "é" * 3000 and found[1].payload_bytes == 11 and found[3].payload_bytes == 0


def archive(*records: bytes, dictionary: bytes = b"") -> io.BytesIO:
    return io.BytesIO(warc.dictionary_frame(dictionary) + b"".join(zstandard.ZstdCompressor().compress(r) for r in records))


def test_damaged_archives_are_refused():
    # The records below are made up, and damaged on purpose.
    record = warc.encode_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r.headers["warc-record-id"] for r in warc.read_records(archive(record, record))] == ["<urn:page:1>"] * 2
    assert not list(warc.read_records(io.BytesIO()))
    for bad in (record[:-5], record.replace(b"WARC/1.1", b"HTTP/1.1"), record.replace(b"WARC-Date", b"X-Date"), record + b"x"):
        with pytest.raises(ValueError):
            list(warc.read_records(archive(bad)))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(archive(record).getvalue()[:-3])))


def test_dictionaries_may_be_compressed():
    sample = [(f"<html><p>page {i} of the site, word {i % 7} " * 5).encode() for i in range(400)]
    plain = warc.train_dictionary(sample)
    record = warc.encode_record(1, "u", sample[0], None, "2020-01-01T00:00:00Z")
    packed = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(plain)).compress(record)
    for stored in (plain, zstandard.ZstdCompressor().compress(plain)):
        found = list(warc.read_records(io.BytesIO(warc.dictionary_frame(stored) + packed)))
        assert found[0].block.endswith(sample[0])


def test_mix_reaches_targets(spark):
    data = [(i, "w " * (1 + i * 7 % 40), "big" if i % 3 else None) for i in range(900)]
    data += [(1000 + i, "w " * 5, "small") for i in range(20)] + [(2000, None, "empty"), (2001, "", "big"), data[0], data[0]]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    plan = mixing.copies_per_document(docs, weights=(3, 1, 2))
    again = mixing.copies_per_document(docs, weights=(3, 1, 2))
    found = plan.collect()
    assert sorted(map(str, found)) == sorted(map(str, again.collect())) and len({(r.source, r.doc_id) for r in found}) == len(found)
    sizes = {}
    for doc_id, text, source in data:
        sizes[source, doc_id] = sizes.get((source, doc_id), 0) + len((text or "").split())
    for source in ("big", "small", None):
        own = [r for r in found if r.source == source]
        taken = sum(r.copies * sizes[source, r.doc_id] for r in own)
        assert abs(taken - own[0].target) <= 20 and max(r.copies for r in own) <= 2
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_rounding_keeps_expected_shares(spark):
    """Over many seeds a document gets its extra copy as often as its part says."""
    units = spark.createDataFrame([("s", i, 1 + i % 5, (1 + i % 5) * 0.3, 30) for i in range(30)],
                                  "source string, id long, size long, mass double, members long")
    counts = np.zeros(30)
    for seed in range(12):
        for row in mixing.round_copies(units, seed).collect():
            counts[row.id] += row.extra
    assert 0.15 < counts.mean() / 12 < 0.45


@pytest.mark.parametrize("n_distinct", [1, 2, 5, 20])
def test_neighbours_among_repeated_vectors(spark, n_distinct):
    pick = np.random.default_rng(n_distinct)
    vectors = pick.integers(-300, 300, (n_distinct, 7))[pick.integers(0, n_distinct, 200)].astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest_vectors(df, df.where("vec_id % 10 = 0"), 3).collect()}
    for query in range(0, 200, 10):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != query][:3]
        assert [found[query, rank + 1] for rank in range(3)] == [(i, scores[i]) for i in order]
