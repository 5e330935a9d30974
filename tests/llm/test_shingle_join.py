"""The shingle join against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np

from tellerflow.llm import shingle_join


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(d, len(sets[d]), find(d)) for d in sets}


def made_up_texts(seed=3, originals=25):
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = pick.choices(vocabulary, k=40)
    rows = [None, "", " \n", "one", "ONE", "one two", "Zwölf é", "x " * 500, "x " * 501]
    for _ in range(originals):
        text = pick.choices(vocabulary, k=pick.choice([5, 30, 120, 300])) + passage * pick.choice([0, 1])
        for _ in range(pick.choice([1, 2, 12])):
            copy = list(text)
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(" ".join(copy))
    pick.shuffle(rows)
    return list(enumerate(rows))


def test_matches_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((4, 85), (5, 80)):
        got = {tuple(r) for r in shingle_join.near_duplicates(docs, words, percent).collect()}
        assert got == brute_force(rows, words, percent)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)
    rows = made_up_texts(seed=5, originals=12)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in shingle_join.near_duplicates(docs, 4, 85).collect()} == brute_force(rows, 4, 85)


def test_unrelated_texts_stay_out_of_large_groups(spark, monkeypatch):
    """Made-up texts that have some shingles in common by chance, and one copy of each with a changed word."""
    pick, sizes = random.Random(7), []
    rows = []
    for _ in range(400):
        text = pick.choices([f"w{k}" for k in range(60)], k=60)
        rows += [" ".join(text), " ".join([*text[:-1], "changed"])]
    verified = shingle_join._verified

    def measured(docs, groups, *limits):
        sizes.extend(r["count"] for r in groups.groupBy("component").count().collect())
        return verified(docs, groups, *limits)

    monkeypatch.setattr(shingle_join, "_verified", measured)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs, 2, 80).collect()}
    assert got == {k: k - k % 2 for k in range(800)}
    assert max(sizes) <= 4


def test_frequent_keys_connect_within_slices(spark, monkeypatch):
    for paired in (1, 3):
        monkeypatch.setattr(shingle_join, "PAIRED", paired)
        rows = made_up_texts(seed=paired)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {tuple(r) for r in shingle_join.near_duplicates(docs, 4, 85).collect()} == brute_force(rows, 4, 85)


def test_few_frequent_shingles_do_not_connect_unrelated_texts(spark):
    """Made-up texts that all have the same eight sentences, and one copy of each with a changed word.

    The counters are left empty, so that these sentences are not known to be frequent.
    """
    pick, rows = random.Random(11), []
    for k in range(40):
        text = [f"t{k}w{n}" for n in range(200)]
        for sentence in range(8):
            place = 20 * sentence + pick.randrange(5)
            text[place:place] = [f"s{sentence}w{n}" for n in range(5)]
        rows += [" ".join(text), " ".join([*text[:-1], "changed"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    pairs = shingle_join._candidates(docs, np.zeros(shingle_join.COUNTERS, np.int64), 5, 80)
    assert {tuple(pair) for pair in pairs.collect()} == {(k, k + 1) for k in range(0, 80, 2)}


def test_prefix_tree_matches_comparison_of_all_sets():
    pick = random.Random(1)
    for _ in range(100):
        originals = [pick.sample(range(60), pick.randint(1, 30)) for _ in range(4)]
        sets = []
        for _ in range(pick.randint(1, 40)):  # copies with some members gone and one more at times
            original = pick.choice(originals)
            sets.append(sorted({*[x for x in original if pick.random() > 0.08], *pick.choices(range(60), k=pick.choice([0, 1]))} or set(original)))
        starts = np.cumsum([0] + [len(s) for s in sets])
        got = shingle_join.tree_links(np.array(sum(sets, []), np.uint64), starts, 80).tolist()
        texts = [(k, " ".join(f"w{x}" for x in s)) for k, s in enumerate(sets)]
        expected = [component for _, _, component in sorted(brute_force(texts, 1, 80))]
        assert [got.index(c) for c in got] == expected


def test_combined_keys_connect_the_same_documents():
    pick = random.Random(2)
    for _ in range(50):
        pairs = [(pick.randrange(12), pick.randrange(8)) for _ in range(pick.randrange(30))]
        keys, ids = np.array([k for k, _ in pairs], np.uint64), np.array([d for _, d in pairs], np.int64)
        got_keys, got_ids = shingle_join.combine_keys(keys, ids)
        assert connected(pairs) == connected(zip(got_keys.tolist(), got_ids.tolist()))
        assert all((got_keys == k).sum() == 1 for k in set(keys.tolist()))


def connected(pairs):
    groups = {}
    for key, doc_id in pairs:
        groups.setdefault(key, set()).add(doc_id)
    merged = []
    for group in groups.values():
        apart = [other for other in merged if not other & group]
        merged = apart + [set().union(group, *[other for other in merged if other & group])]
    return {frozenset(group) for group in merged}


def test_filter_keeps_every_placed_document(spark, monkeypatch):
    docs, placed = spark.range(5000).withColumnRenamed("id", "doc_id"), spark.range(0, 5000, 50).withColumnRenamed("id", "node")
    for bits, most in ((1 << 26, 100), (1 << 10, 1000)):
        monkeypatch.setattr(shingle_join, "FILTER_BITS", bits)
        got = {r.doc_id for r in shingle_join._likely(docs, placed).collect()}
        assert set(range(0, 5000, 50)) <= got and len(got) <= most


def test_empty_table(spark):
    assert shingle_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
