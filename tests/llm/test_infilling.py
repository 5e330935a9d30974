"""Infilling examples, on texts made up for the test."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerflow.llm import infilling

TEXTS = [None, "", "a", "plain words  here\n and there ", "Zwölf 漢字 🦊 ñ", "holds <S> a marker", "<P", "x" * 100_000, "same", "same", " ", " \t lead", "🦊🦊🦊"]


@pytest.mark.parametrize("units", ["characters", "words"])
def test_examples_restore_their_text(spark, units):
    docs = spark.createDataFrame([(k if k != 6 else None, t, "old") for k, t in enumerate(TEXTS * 20)], "doc_id long, text string, form string")
    made = infilling.fill_in_middle(docs, units=units).withColumn("restored", infilling.restore(F.col("example"), F.col("form")))
    rows = made.collect()
    assert len(rows) == len(TEXTS) * 20 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        assert r.restored == text
        if r.form == "plain":
            assert r.example == text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, middle = text[: r.prefix_chars], text[r.prefix_chars : r.prefix_chars + r.middle_chars]
        suffix = text[r.prefix_chars + r.middle_chars :]
        assert r.example == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        if units == "characters":
            digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
            cuts = sorted(int(digest[k : k + 8], 16) % (len(text) + 1) for k in (0, 8))
            assert (r.n_units, r.prefix_chars, r.prefix_chars + r.middle_chars) == (len(text), *cuts)
        else:
            assert r.n_units == max(1, len(text.split()))
            # no word is cut
            assert all(not part or not before or part[0].isspace() for before, part in ((prefix, middle), (prefix + middle, suffix)))


def test_skip_list_finds_every_rank():
    pick = np.random.default_rng(1)
    for size in (0, 1, 15, 16, 17, 300, 5000):
        characters = pick.random(size) < 0.7
        units = characters & (pick.random(size) < 0.3)
        place, before = infilling.SkipList(units, characters).find(np.arange(units.sum() + 1))
        expected = np.append(np.flatnonzero(units), size)
        assert place.tolist() == expected.tolist()
        assert before.tolist() == np.append(0, np.cumsum(characters))[expected].tolist()


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
