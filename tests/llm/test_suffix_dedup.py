"""Removal of repeated passages against a plain search, on texts made up for the test."""

import random

import numpy as np
import pytest

from tellerflow.llm import suffix_dedup


def plain_search(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(data[k : k + length])
        out[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
    return out


def made_up_rows():
    pick = random.Random(11)
    text = lambda n: "".join(pick.choices("abcdé \n", k=n))
    passages = [text(n) for n in (99, 100, 101, 150, 400)]
    rows = [None, "", "a" * 99, "a" * 100, "a" * 1000, "ab" * 300, "ñ" * 120, passages[3], passages[3], "=" * 101 + text(50)]
    for _ in range(120):
        rows.append("".join(pick.choice([text(pick.randrange(200)), pick.choice(passages), pick.choice(passages)[:-20]]) for _ in range(pick.randrange(1, 6))))
    rows += rows[20:40]
    pick.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("most", [4000, 3])
def test_matches_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "ARRAY_STRETCHES", most)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == plain_search(rows, 100)


@pytest.mark.parametrize("most", [4000, 3])
def test_repeated_rows_are_one_document(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "ARRAY_STRETCHES", most)
    rows = [(doc_id or None, text) for doc_id, text in made_up_rows()]
    docs = spark.createDataFrame(rows + rows[::2] + rows[::4], "doc_id long, text string").repartition(5)
    got = suffix_dedup.remove_repeats(docs).collect()
    want = plain_search([(doc_id or 0, text) for doc_id, text in rows], 100)
    assert len(got) == len(rows) + len(rows[::2]) + len(rows[::4])
    assert all((bytes(r.kept), len(r.removed)) == want[r.doc_id or 0] for r in got)


def test_suffix_order():
    text = np.array([*b"mississippi banana ababab", *[0] * 30], np.uint8)
    wanted = text > 0
    order = suffix_dedup.suffix_order(text, wanted, 30)
    assert order.tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda k: text[k:].tobytes())
