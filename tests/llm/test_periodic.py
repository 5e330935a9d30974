"""Periodic runs against a plain search over all periods, on texts made up for the test."""

import random
import re

from tellerflow.llm import periodic


def plain_search(words, repeats=4, least=6):
    found = []
    for q in range(1, len(words) // repeats + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[at : end + q]
            if end > at and len(run) >= max(least, repeats * q):
                if not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((at, len(run), q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    pick = random.Random(4)
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "\ta\na  a a a a", "é 漢 " * 4, "x y z " * 3000, "a a a a a a b b b b b b", "same same", "same same"]
    for _ in range(400):
        n, kinds = pick.randrange(80), pick.choice([1, 2, 3, 5, 20])
        words = [f"w{pick.randrange(kinds)}" for _ in range(n)]
        if n and pick.random() < 0.6:
            first = pick.randrange(n)
            period = 1 + (n - first) // pick.randrange(3, 11)
            words = [words[k] if k < first else words[first + (k - first) % period] for k in range(n)]
        texts.append(pick.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_and_collapsed_texts(spark):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(made_up_texts())], "doc_id long, text string, runs string")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", row.text or "") if w]
        runs = plain_search(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_documents(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
