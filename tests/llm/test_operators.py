"""Each operator against a plain computation on small rows, odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clinicflow.llm import language, line_templates, mixing, nearest, quality, simhash, suffix_tree, url_filter, warc
from clinicflow.llm.components import connected_components
from clinicflow.llm.storage import shared_folder

DOCS = "doc_id long, text string, fingerprint string, line string, score string"
SYLLABLES = {"aa": "ka lo mi ter un sol ve".split(), "bb": "wro szy ckz gda prz och".split()}


def prose(rng: random.Random, words: int, lang: str = "aa", longest: int = 3) -> str:
    """Invented words, made up for these tests."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, longest))) for _ in range(words))


def frame(spark, texts, first=0):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts, first)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def classes(edges):
    label = {x: x for e in edges for x in e}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(1, 1), (900, 5), (5, 900)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, i) for i in range(500, 600)]
    rows = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    assert {r[0]: r[1] for r in connected_components(rows).collect()} == classes(edges)
    assert not connected_components(rows.limit(0)).count()


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    rules = [("block", "bad.test", "/"), ("allow", "good.bad.test", "/a"), ("block", "bad.test", "/a")]
    urls = ["http://BAD.test/x?q", "http://alias.test/1", "https://good.bad.test/a/b", "http://far.test", "http://free.test/", None, "no address", "http://notbad.test/", ""]
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate([*urls, urls[1]])], "page_id long, url string, host string")
    links = [("http://alias.test/1", "http://unseen.test/"), ("http://unseen.test/", "http://BAD.test/x?q"), ("http://far.test", "http://alias.test/1"), ("https://good.bad.test/a/b", "http://far.test"), ("http://free.test/", None)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, spark.createDataFrame(links, "url string, target string"), rules).collect()}
    assert got == {
        0: ("bad.test", "/x", "bad.test/", "block"),
        1: ("alias.test", "/1", None, "block"),
        2: ("good.bad.test", "/a/b", "good.bad.test/a", "allow"),
        3: ("far.test", "", None, "block"),
        4: ("free.test", "/", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notbad.test", "/", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("alias.test", "/1", None, "block"),
    }
    html = ['<link rel="canonical" href="https://a.test/1">', "<META http-equiv=refresh content=\"0; url=http://b.test/2\">", '<link rel="icon" href="http://c.test/">', None, '<link rel=canonical href="/relative">']
    tagged = spark.createDataFrame([(str(i), h) for i, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in url_filter.canonical_links(tagged).collect()} == {("0", "https://a.test/1"), ("1", "http://b.test/2")}


def test_text_scores_match_plain_counts_and_gain_from_contexts(spark, monkeypatch):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 400), longest=6) for _ in range(60)] + ["", "Ka LO\tmi \n", "\x00 ÄÖ ka"]
    docs = frame(spark, texts)
    train = docs.where("doc_id < 50 or doc_id >= 60")
    kept = [t for i, t in enumerate(texts) if i < 50 or i >= 60]
    counts = Counter(w for t in kept for w in [*words_of(t), None])
    total = sum(counts.values())
    got = {r.doc_id: r for r in suffix_tree.scored(docs, train).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_tokens == 1
    for i, text in enumerate(texts):
        tokens = [*words_of(text), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    held_out = docs.where("doc_id BETWEEN 50 AND 59")
    monkeypatch.setattr(suffix_tree, "LENGTH", 1)
    plain = suffix_tree.scored(held_out, train).agg(F.sum("score")).first()[0]
    monkeypatch.undo()
    assert sum(got[i].score for i in range(50, 60)) > 0.7 * plain
    assert suffix_tree.scored(docs, train.limit(0)).where("n_known = 0 and score < 0").count() == len(texts) + 1
    assert not suffix_tree.scored(docs.limit(0), train).count()


def test_suffix_tree_gives_a_distribution(spark):
    model = suffix_tree.train(frame(spark, [prose(random.Random(4), 3000)]))
    for context in (b"\0\0\0\0\0", b"a ter", b"zzzzz", b"\0\0\0ka"):
        grams = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert (10.0 ** model.cost(grams)).sum() == pytest.approx(1, abs=1e-4)


def test_archives_survive_the_round_trip(spark):
    long, odd = "<p>é</p>" * 300_000, "a\r\n\r\nWARC/1.1\r\n" * 20
    html = [long, "x" * 99, "x" * 99, odd, odd, None, "", odd, "y" * 100]
    pages = spark.createDataFrame([(20 - i, None if i == 3 else f"http://a.test/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    out = shared_folder(spark, "test")
    archives = warc.write_archives(warc.with_revisits(pages.repartition(3)), f"{out}/a", "2026-01-01T00:00:00Z")
    index = warc.normalise_archives(archives, f"{out}/b")
    got = {int(re.findall(r"\d+", r.record_id)[0]): r for r in warc.read_records(index).collect()}
    assert index.count() == len(got) == len(html)
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), got[20 - i]
        first = text == odd and i != 7
        assert row.record_type == ("revisit" if first else "response") and row.refers_to == ("<urn:page:13>" if first else None)
        assert row.payload_bytes == len(payload) and row.digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert row.payload is None if first else bytes(row.payload) == payload
    files, path = warc.opened(index.first().archive + ".idx")
    assert files.open_input_stream(path).read().count(b"\n") == index.where(F.col("archive") == index.first().archive).count()
    assert not warc.read_records(warc.normalise_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), f"{out}/c", ""), f"{out}/d")).count()


MANY = {f"s{i}": 1.0 for i in range(19)} | {"large": 9.5}


@pytest.mark.parametrize("weights", [{"a": 1.0, "b": 1.0}, {"a": 0.613, "b": 0.3, "c": 0.05, None: 0.037}, {"a": 1.0}, MANY, {i: 1 + i % 7 / 3 for i in range(12_000)} | {"large": 9000.0}])
def test_every_prefix_is_less_than_one_block_off(weights):
    exact = np.array(list(weights.values())) / sum(weights.values())
    placed, every = np.zeros(len(exact)), 1 + len(exact) // 20
    for slot, i in zip(range(50_000), mixing.pfair_order(mixing.whole_weights(list(weights.values())), [0] * len(exact))):
        placed[i] += 1
        if slot % every == 0:
            assert (abs(placed - exact * (slot + 1)) < 1 + 1e-9).all()


def test_stretches_continue_one_another(monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 7)
    weights = mixing.whole_weights([0.5, 0.3, 0.21])
    parts, placed = mixing.stretches(weights, [50, 90, 90])
    whole = [i for _, i in zip(range(sum(placed)), mixing.pfair_order(weights, [0] * 3))]
    assert [i for first, end, before in parts for _, i in zip(range(first, end), mixing.pfair_order(weights, before, first))] == whole
    assert placed == [whole.count(i) for i in range(3)] and placed[0] == 50 and len(parts) > 10


def test_mix_keeps_all_rows_and_its_weights(spark):
    rows = [(i, "a" if i % 10 < 7 else "b" if i % 10 < 9 else None, "taken") for i in range(3000)] + [(5, "a", "taken"), (None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, surplus string")
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    got = mixing.mixed(docs, weights, block=10)
    assert got.columns == ["doc_id", "source", "surplus", "block_slot", "surplus_"]
    assert Counter(tuple(r)[:3] for r in got.collect()) == Counter(rows)
    slots = {r.block_slot: (r.source, r.n) for r in got.where("NOT surplus_").groupBy("block_slot", "source").agg(F.count("*").alias("n")).collect()}
    placed = Counter()
    for slot in range(len(slots)):
        source, n = slots[slot]
        placed[source] += 1
        assert n == 10 and all(abs(placed[s] - w * (slot + 1)) < 1.01 for s, w in weights.items())
    assert len(slots) >= 145
    assert mixing.mixed(docs.limit(0), {}).count() == 0
    with pytest.raises(ValueError):
        mixing.mixed(docs, {"a": 1.0})


def fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 30, 400, 900)]
    texts = ["", " \t", "ka", "KA", "ka lo", *base]
    for text in base[2:]:
        for _ in range(40):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append("  ".join(words))
    prints = [fingerprint(t) for t in texts]
    edges = [(i, j) for i in range(len(texts)) for j in range(i + 1) if (prints[i] ^ prints[j]).bit_count() <= 3]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    label = classes(edges)
    assert {i: (got[i].fingerprint % 2**64, got[i].component_id) for i in range(len(texts))} == {i: (prints[i], label[i]) for i in range(len(texts))}
    assert len(set(label.values())) < len(texts) - 60 and got[None].component_id == 0
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, *label.values()}
    assert not simhash.near_duplicates(docs.limit(0)).count()


def test_trees_find_all_pairs_and_large_shards_are_cut(spark, monkeypatch):
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 63, 800).astype(np.uint64)
    values = np.unique(np.concatenate([values, values[:200] ^ np.uint64(0b10101), values[:99] ^ np.uint64(1 << 50)]))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    query, node = simhash.BKTree(values).within(values, 3)
    assert {*zip(query.tolist(), node.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(near)))}
    monkeypatch.setattr(simhash, "TILE_SIZE", 100)
    rows = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(rows).collect()]
    pairs = [(int(a), int(b)) for i, a in enumerate(values.view(np.int64)) for b in values.view(np.int64)[near[i]]]
    found, wanted = classes(links), classes(pairs)
    assert all(found.get(x, x) == y for x, y in wanted.items())


def test_repeated_templates_stay_only_in_the_first_document(spark):
    rng = random.Random(7)
    own = [prose(rng, 20) for _ in range(8)]
    notice = "Page {} of the report was printed for {} on the second floor of our house"
    passage = prose(rng, 60)
    texts = [
        own[0] + "\n" + notice.format(12, "Ana"),
        notice.format(7, "Bo") + "\n" + own[1] + "\n" + passage,
        passage + "\n" + own[2] + "\n" + own[2],
        "yes\nyes\n" + own[3],
        "yes\n" + passage.replace(" ", "  ") + "\n" + own[4] + "\n",
        own[5] + "\n" + own[0],
        "",
        passage,
        "A b 12 d\nA b x d",
        "A b 99 d\nA b y d",
    ]
    docs = frame(spark, texts)
    got = line_templates.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "line_count", "dropped_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == {
        0: texts[0],
        1: own[1] + "\n" + passage,
        2: own[2] + "\n" + own[2],
        3: texts[3],
        4: "yes\n" + own[4] + "\n",
        5: own[5],
        6: "",
        7: "",
        8: texts[8],
        9: "A b y d",
        None: None,
    }
    left = line_templates.remaining(docs.union(docs))
    assert left.columns == docs.columns and Counter(r.doc_id for r in left.collect()) == Counter([0, 1, 2, 3, 4, 5, 6, 8, 9, None] * 2)
    assert not line_templates.without_repeated_lines(docs.limit(0)).count()


@pytest.mark.parametrize("width", [3, 40])
def test_nearest_vectors_match_all_pairs(spark, width):
    rng = np.random.default_rng(8)
    vectors = [rng.normal(size=width).tolist() for _ in range(300)]
    vectors[100:160] = [vectors[100]] * 60
    odd = [None, [0.0] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), []]
    rows = [*enumerate(vectors), *enumerate(odd, 1000), (None, vectors[0])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = defaultdict(list)
    for r in nearest.nearest(docs, every=20, k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    table = np.array(vectors)
    assert sorted(got) == list(range(0, 300, 20))
    for i, found in got.items():
        score = (table * table[i]).sum(1)
        order = [j for j in np.lexsort((np.arange(300), -score)) if j != i][:20]
        assert [j for j, _ in found] == order and [s for _, s in found] == pytest.approx(score[order].tolist(), rel=1e-12)
    assert nearest.nearest(docs.where("vec_id < 5"), every=20, k=20).count() == 4
    assert not nearest.nearest(docs.limit(0), every=20, k=20).count()


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_languages_match_plain_trees_and_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, rng.randint(1, 60), "ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(200)]
    texts = spark.createDataFrame([*rows, (900, "lost", None), (901, None, "aa")], "doc_id long, text string, lang string")
    trees = language.train(texts.where("doc_id < 100 or doc_id >= 900"))
    odd = [(300, None, None), (301, "", None), (302, "12 !?", None), (303, "é", None), (None, "szy", None)]
    got = {r.doc_id: r for r in language.identified(texts.where("doc_id < 900").union(spark.createDataFrame(odd, texts.schema)), trees).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[100:]) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and got[303].lang_pred in ("aa", "bb")
    assert language.identified(texts.limit(3), language.train(texts.limit(0))).where("lang_pred = 'und'").count() == 3

    folded = lambda t: b"\0\0\0" + bytes(language.FOLD[np.frombuffer(t.lower().encode(), np.uint8)]) + b"\0"
    seen = defaultdict(Counter)
    for i, text, lang in [*rows[:100], (901, "", "aa")]:
        data = folded(text)
        for at in range(3, len(data)):
            for size in range(4):
                seen[lang, data[at - size : at]][data[at]] += 1

    def bits(lang, context, byte):
        follow = seen.get((lang, context), Counter())
        total, kinds = sum(follow.values()), len(follow)
        if follow[byte]:
            return -math.log2(follow[byte] / (total + kinds))
        return (-math.log2(kinds / (total + kinds)) if total else 0) + (bits(lang, context[1:], byte) if context else 8)

    for text in ("kalo miter un", "szy", "Ka wro"):
        data = folded(text)
        raw = np.frombuffer(text.lower().encode(), np.uint8)
        found = trees.code_lengths(raw, np.array([0, len(raw)]))[0]
        assert found == pytest.approx([sum(bits(lang, data[at - 3 : at], data[at]) for at in range(3, len(data))) for lang in ("aa", "bb")], rel=1e-4)


def test_marginals_match_all_labellings():
    from itertools import product

    rng = np.random.default_rng(10)
    rows, scores, follow = np.array([0, 4, 5, 8]), rng.normal(size=8), rng.normal(size=(2, 2))
    good, pairs = quality.marginals(scores, follow, rows)
    wanted, both = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(rows[:-1], rows[1:]):
        labels = np.array(list(product((0, 1), repeat=b - a)))
        weight = np.exp(labels @ scores[a:b] + follow[labels[:, :-1], labels[:, 1:]].sum(1))
        weight /= weight.sum()
        wanted[a:b] = weight @ labels
        for x, y in product((0, 1), repeat=2):
            both[x, y] += weight @ ((labels[:, :-1] == x) & (labels[:, 1:] == y)).sum(1)
    assert good == pytest.approx(wanted) and pairs == pytest.approx(both)


def test_quality_tells_held_out_texts_apart(spark):
    rng = random.Random(11)
    junk = lambda: "\n".join(rng.choice([prose(rng, 9).upper().replace(" ", "!! "), "ka " * 30, " | ".join(prose(rng, 8).split())]) for _ in range(rng.randint(1, 9)))
    good = lambda: "\n".join(prose(rng, rng.randint(5, 30)).capitalize() + "." for _ in range(rng.randint(1, 9)))
    texts = [good() if i % 2 else junk() for i in range(400)] + ["", "\n", "word", good() * 500]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7000, 1), (3, None), (None, 0)], "doc_id long, label int")
    field = quality.train(docs, labels)
    got = {r.doc_id: r for r in quality.quality_scores(docs, field).collect()}
    assert len(got) == len(texts) + 1 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert got[None].score == pytest.approx(got[400].score)
    assert np.mean([got[i].predicted == i % 2 for i in range(200, 400)]) > 0.97
    kept = quality.without_bad_documents(docs, field)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}
    assert not quality.train(docs, labels.limit(0)).weights.any()
    assert not quality.quality_scores(docs.limit(0), field).count()
