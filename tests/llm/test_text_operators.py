"""Operators on documents, checked on small made-up rows."""

from __future__ import annotations

import random
import re
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakeshore.llm import decontaminate, language, near_duplicates, quality, shards, toxicity, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def rows(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "en", f"s{i % 3}" if i % 7 else None, len(text or "")) for i, text in enumerate(texts)]


def test_words_match_a_regular_expression(monkeypatch):
    texts = ["The  cat\tsat", None, "", " \n ", "the CAT", "x" * 100, "é É ß", "a b " * 50, "end"]
    plain = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for t in texts]
    for piece in (1 << 20, 16):
        monkeypatch.setattr(words, "PIECE_BYTES", piece)
        found = words.hash_words(pa.array(texts).slice(0))
        assert np.diff(found.bounds).tolist() == [len(p) for p in plain]
        by_word: dict = {}
        for word, value in zip((w for p in plain for w in p), found.hashes):
            assert by_word.setdefault(word, value) == value
        assert len(set(by_word.values())) == len(by_word)


def groups_by_brute_force(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(*(found[k:] for k in range(n)))) if len(found) >= n else {tuple(found)} - {()})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200)
    texts: list[str | None] = [None, "", "one two", "One  two", "short"]
    for k in range(40):
        copy = list(base)
        for at in random.Random(k).sample(range(200), k % 12):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5 + [" ".join(prose(k, 80)) for k in range(9, 14)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows(texts), DOCS), 3, 85).orderBy("doc_id").collect()
    wanted = groups_by_brute_force(texts, 3, 85)
    assert [row.component_id for row in found] == wanted
    assert [row.kept for row in found] == [group == i for i, group in enumerate(wanted)]
    assert found[0].n_shingles == found[1].n_shingles == 0


@pytest.mark.parametrize("sketches,shingles", [(1024, 200_000), (50, 9000)])
def test_edited_copies_without_their_original_form_one_group(spark, monkeypatch, sketches, shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", sketches)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    pick, base, texts = random.Random(5), prose(2, 300), []
    for k in range(400):
        copy = list(base)
        for at in pick.sample(range(300), pick.randint(3, 6)):
            copy[at] = f"edit{k}at{at}"
        texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows(texts), DOCS), 3, 85).orderBy("doc_id").collect()
    assert [row.component_id for row in found] == groups_by_brute_force(texts, 3, 85)


def test_pages_of_one_template_are_not_compared_all_with_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", 40)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 9000)
    dealt, meetings = [], near_duplicates.meetings
    monkeypatch.setattr(near_duplicates, "meetings", lambda *args: dealt.append(meetings(*args)) or dealt[-1])
    template, texts = prose(2, 240), []
    for k in range(300):
        own = prose(1000 + k, 60)
        texts.append(" ".join(template + own))
        if k % 10 == 0:  # a near copy, linked to its page alone
            texts.append(" ".join(template + own[:-1] + ["changed"]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows(texts), DOCS), 3, 85).orderBy("doc_id").collect()
    assert [row.component_id for row in found] == groups_by_brute_force(texts, 3, 85)
    assert dealt[-1].count() < 10 * len(texts)


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    item = prose(3, 40)
    edited = [w for i, w in enumerate(item) if i % 9] + ["more"]
    edited[20] = "other"
    texts = [" ".join(prose(5, 300) + item + prose(6, 300)), " ".join(prose(7, 50) + edited + prose(8, 50)).upper(),
             " ".join(prose(9, 500)), None, "", " ".join(item[:10])]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(spark.createDataFrame(rows(texts), DOCS), bench).collect()}
    assert found.keys() == {0, 1} and {r.item_id for r in found.values()} == {7}
    assert found[0].score == 1 and 0.5 < found[1].score < 1
    assert texts[0].encode()[found[0].start:found[0].end].decode() == " ".join(item)


def test_common_phrases_are_no_match_for_short_items(spark):
    # Made-up texts, in which "what", "is", "the" and "of" are frequent.
    filler = [" ".join(w for pair in zip(prose(k, 200), ["the", "of", "is", "what"] * 50) for w in pair) for k in range(20, 40)]
    texts = [filler[0] + " Madrid is the capital of Spain " + filler[1], filler[2] + " What is the capital of France? " + filler[3], *filler[4:]]
    bench = spark.createDataFrame([(1, "What is the capital of France")], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows(texts), DOCS), bench).collect()
    assert [(r.doc_id, r.score) for r in found] == [(1, 1.0)]


def test_alignment_matches_the_textbook_recurrence():
    pick = np.random.default_rng(1)
    items, windows = pick.integers(2, 6, (30, 9)).astype(np.uint64), pick.integers(2, 6, (30, 14)).astype(np.uint64)
    best, _ = decontaminate.align(items, windows)
    for a, b, score in zip(items, windows, best):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert table.max() == score


def test_languages_of_odd_texts(spark):
    texts = [("the house and the garden of the king", "en"), ("das haus und der garten von dem koenig", "de")] * 20
    odd = [(None, "en"), ("", None), ("12 !? 34", "en"), ("the gardens", None), ("häuser und gärten", "de")]
    docs = spark.createDataFrame([(i, t, lang, 0.5) for i, (t, lang) in enumerate(texts + odd)],
                                 "doc_id long, text string, lang string, score double")
    found = language.detect_languages(docs, language.learn_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de"] * 20 + ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    none = language.detect_languages(docs, language.learn_languages(docs.where("false")))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(language, "PIECE_CHARS", 40)
    text = "word " * 30 + "x" * 90 + " end"
    assert "".join(part for _, _, part in language.stretches([text, None, "a"])).replace("\n", "") == text + "a"


def test_quality_network_learns_and_covers_long_texts(monkeypatch):
    good = [" ".join(prose(k, 40)) for k in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(k, 40)) for k in range(60)]
    monkeypatch.setattr(quality, "STEPS", 120)
    net = quality.train([(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]])
    scores = quality.probabilities(pa.array(good[40:] + bad[40:] + [None, ""]), net)
    assert scores[:20].min() > scores[20:40].max() and np.isfinite(scores).all()
    long = pa.array([" ".join(good) * 30])
    whole = quality.probabilities(long, net)
    monkeypatch.setattr(quality, "ROWS", 64)
    assert np.allclose(quality.probabilities(long, net), whole, atol=1e-4)
    assert quality.probabilities(pa.array(["x"]), quality.train([])).tolist() == [0.5]


def test_toxicity_learns_without_confirmed_harmless_texts():
    toxic = [" ".join(prose(k, 60) + ["vilest"]) for k in range(80)]
    clean = [" ".join(prose(k, 60)) for k in range(100, 500)]
    model = toxicity.train(toxic[:40], clean[:300] + toxic[40:60], prior=20 / 320)
    table = toxicity.presence(toxic[60:] + clean[300:] + ["", None], model.keys)
    scores = 1 / (1 + np.exp(-(table @ model.weights + model.bias)))
    assert scores[:20].min() > 0.5 > scores[20:].max()
    assert toxicity.train([], clean, 0.1).bias == pytest.approx(np.log(0.1 / 0.9), rel=1e-4)


def test_shards_are_contiguous_and_even(spark):
    texts = [None, "", "é" * 500] + ["x" * (k % 90) for k in range(400)]
    docs = spark.createDataFrame([(i, t, -1, "kept") for i, t in enumerate(texts)], "doc_id long, text string, shard int, part string")
    found = shards.shard_by_bytes(docs.repartition(5), 8, [docs["doc_id"]]).orderBy("doc_id").collect()
    assert [r["size"] for r in found] == [len((t or "").encode()) + 1 for t in texts]
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    for shard in range(8):
        assert [r.slot for r in found if r.shard == shard] == list(range(sum(r.shard == shard for r in found)))
    sizes = [sum(r["size"] for r in found if r.shard == shard) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1001 and found[0].part == "kept"
    assert shards.shard_by_bytes(docs.where("false")).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_odd_rows(spark, tmp_path, name, stage):
    spark.createDataFrame([(0, " ".join(prose(2, 30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [" ".join(prose(k, 60)) for k in range(20, 40)]
    extra = "row string, id string, mix int, low int, copies int, dropped_id long, leak_id long, lang_pred string, bucket int"
    data = [r + ("r", "i", 1, 2, 3, 4, 5, "x", 6) for r in rows(texts)]
    odd = [(90, None, None, None, None), (91, "", "en", "s1", 0), (92, "42", "en", "s1", 2), (None, texts[0], "en", None, 1)]
    docs = spark.createDataFrame(data + [r + (None,) * 9 for r in odd] + data[:1], f"{DOCS}, {extra}")
    found = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id for r in found.collect()}
    assert found.columns[:len(docs.columns)] == docs.columns
    assert name == "mixing" or set(range(20)) <= kept
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_letters_of_all_planes(spark):
    # Deseret, Adlam and a rare ideograph are letters; emoji, flags and their tag characters are not.
    codes = np.array([0x41, 0x30, 0xE9, 0x10400, 0x1E900, 0x20000, 0x1F600, 0x1F1E9, 0xE0067, 0x10FFFF], np.uint32)
    assert language.is_letter(codes).tolist() == [chr(code).isalpha() for code in codes]
    every = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    assert (language.is_letter(every) == np.array([chr(code).isalpha() for code in every])).all()
    texts = ["\U00010428\U00010429 \U0001042a", "\U0001F3F4\U000E0067\U000E0062\U000E007F", "\U0001F600"]
    model = language.learn_languages(spark.createDataFrame([(1, "a b", "de"), (2, "c d", "fr")], "doc_id long, text string, lang string"))
    names, _ = language.predict(model, texts)
    assert names[0] != language.UNKNOWN and names[1:] == [language.UNKNOWN] * 2


def test_a_rare_learned_word_decides(spark, monkeypatch):
    monkeypatch.setattr(language, "GRAMS", 5)
    rows = [(k, f"eins zwei drei {'zebra' if k == 3 else ''}", "de") for k in range(40)] + [(100 + k, "zebre zebru zebri zebro", "fr") for k in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language.predict(model, ["zebra"])[0] == ["de"]


def test_contaminated_rows_without_an_id_go(spark):
    item = "the quick violet heron counted eleven silver spoons beside an abandoned lighthouse kitchen"
    docs = spark.createDataFrame([(None, f"So {item} today", 1), (None, "nothing to see in this text", 2), (3, item, 3), (4, "clean words only", 4)],
                                 "doc_id long, text string, leak_id int")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["leak_id"] for r in kept.collect()} == {2, 4}
