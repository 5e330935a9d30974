"""Small tests of the corpus operators; all texts and turns are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellerflow.llm import chat, exact_dedup, fertility, jobs, packing, pieces, sharding, url_filter
from tellerflow.llm.storage import stored
from tellerflow.sources.storage import new_run_dir

ODD_TEXTS = [None, "", " ", "  two  spaces\n\n\tand tab ", "Zwölf Boxkämpfer", "漢字 🦊 ñ", "<s> </s> <0x41>", "a" * 5000, "same", "same"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_codec_equals_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, model_file()), model_file()).collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_quality_measures(spark):
    text = "one two three four five six\none two three four five six\n#|"
    row = fertility.judge(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), model_file()).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words, row[0].base_failed) == (13, 2, 1, 12, True)
    assert (row[1].n_words, row[1].base_failed, row[1].kept) == (0, True, False)


@pytest.mark.parametrize("lengths", [[], [2048], [1] * 3000, list(range(1, 2049)), [1500, 600, 500, 300, 248, 1000]])
def test_sequences_are_gapless_and_tight(lengths):
    sequence, offset = packing.best_two_fit(np.array(lengths, np.int64), 2048)
    for k in set(sequence.tolist()):
        inside = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == k))
        assert [o for o, _ in inside] == np.cumsum([0] + [n for _, n in inside[:-1]]).tolist()
        assert sum(n for _, n in inside) <= 2048
    assert len(set(sequence.tolist())) <= -(-sum(lengths) // 2048) + 1


def test_token_pieces_equal_the_tokenizer(spark, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    # texts made up for the test
    texts = [*ODD_TEXTS, "a  <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "it's 12 o'clock\u00a0 now \n\n x", "one two " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = {}
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 2048 or 2048
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 2048)], range(first, len(ids) + 1, 2048))):
            expected[doc_id, piece] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    got = jobs.best_fit_packing_job(spark, scratch).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected


def test_exact_dedup_over_two_batches(spark):
    index = exact_dedup.open_index(spark, "test_text_index", new_run_dir(spark, "test_index"), 4)
    first = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É"), (5, "É"), (None, "a b")], "doc_id long, text string")
    got = exact_dedup.add_batch(first, index, 4).collect()
    assert sorted(r.doc_id for r in got if r.kept) == [2, 4, 5]
    assert {r.group_size for r in got if r.keep_id == 2} == {3}
    later = spark.createDataFrame([(9, "a b"), (10, "é")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.add_batch(later, index, 4).collect()} == {9: (2, False), 10: (10, True)}


def test_chat_examples_read_back(spark):
    said = "</s>[INST] <|end|>\n <\\|x|> ok [/INST]"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, None, None), (2, None, "user", "last"), (2, 0, "user", "alone")]
    examples = chat.format_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    reply = chat.reply_text(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    got = {(r.conv_id, r.example): r for r in examples.select("*", reply.alias("reply"), chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1, 0].turns] == [("user", said), ("assistant", said)]
    assert [tuple(t) for t in got[1, 1].turns] == [("user", said), ("assistant", said), ("", "")]
    assert [tuple(t) for t in got[2, 0].turns] == [("user", "alone"), ("user", "last")]
    assert (got[1, 0].reply, got[1, 1].reply, got[2, 0].reply) == (said, "", "")


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(960)}
    placed = sharding.first_map(sizes, 24)
    grown = sharding.rebalance(placed, sizes, 25)
    load = [sum(sizes[s] for s in sizes if grown[s] == k) for k in range(25)]
    assert max(load) <= sum(load) / 25 * 1.05
    assert sum(placed[s] != grown[s] for s in sizes) <= 60


def test_second_map_version_moves_few_records(spark):
    sized = spark.range(20000).select("id", (F.col("id") % 90 + 10).alias("size"), F.lit("x").alias("shard"), F.lit(1).alias("place"))
    records = sized.withColumn("virtual_slot", sharding.virtual_slot("id"))
    folder = new_run_dir(spark, "test_slot_maps")
    found = []
    for name, shards in (("first_slot_maps", 24), ("same_slot_maps", 25)):  # the second session finds the stored version
        placed = sharding.place(records, sharding.next_version(records, shards, sharding.open_maps(spark, name, folder)), ["id"])
        found.append(placed.toPandas().set_index("id").sort_index())
    assert sorted(r.version for r in spark.table("same_slot_maps").select("version").distinct().collect()) == [1, 2]
    before, after = found
    assert (before["shard"] != after["shard"]).mean() < 0.06
    for placed, shards in ((before, 24), (after, 25)):
        load = placed.groupby("shard")["size"].sum()
        assert len(load) == shards and load.max() <= 1.03 * load.mean()
        assert all(sorted(rows) == list(range(len(rows))) for _, rows in placed.groupby("shard")["place"])


def test_sharding_of_an_empty_table(spark):
    records = spark.createDataFrame([], "id long, size long, virtual_slot int")
    maps = sharding.open_maps(spark, "no_slot_maps", new_run_dir(spark, "test_slot_maps"))
    assert sharding.place(records, sharding.next_version(records, 3, maps), ["id"]).count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://WWW.Example.NET/en/1?x#y", "https://a.net/", "https://a.net", "nothing", None, "x://internet/"]
    got = url_filter.apply_rules(url_filter.split_url(spark.createDataFrame([(u,) for u in urls], "url string")), rules).collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, None, None, None]
    assert (got[0].host, got[0].path, got[4].host) == ("www.example.net", "/en/1", "")


def test_ordinary_pages_pass_on_every_top_domain(spark, scratch):
    pick = random.Random(5)
    # hosts made up for the test
    hosts = ["".join(pick.choices("aehinorst", k=pick.randrange(5, 10))) + f".example.{top}" for top in ("com", "org", "info") for _ in range(60)]
    hosts += ["casino-win.example.com", "free-bets.example.com", "cheap-pills.example.com"] * 3
    urls = [f"https://{host}/{pick.choice(['en', 'fr', 'de'])}/{pick.randrange(10000)}" for host in hosts for _ in range(8)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    judged = jobs.url_filter_job(spark, scratch).where("rule IS NULL")
    unwanted, held_out = F.col("host").rlike(jobs.UNWANTED_HOSTS), F.crc32("host") % 5 == 0
    blocked = F.avg((F.col("verdict") == "block").cast("double")).alias("blocked")
    shares = judged.where(unwanted | held_out).groupBy(F.substring_index("host", ".", -1).alias("top"), unwanted.alias("unwanted")).agg(blocked).collect()
    assert len(shares) == 4
    assert all(r.blocked > 0.9 if r.unwanted else r.blocked < 0.05 for r in shares), shares


def test_training_sequences_hold_every_text(spark):
    texts = [(1, "many words here " * 2000), (2, "short"), (2, "same id"), (None, "no id"), (3, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {}
    for row in corpus_pipeline.training_sequences(spark, docs, "").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length == sum(p.length for p in row.pieces) <= 2048
        for p in row.pieces:
            found.setdefault((p.doc_id, p.start), []).append(ids[p.offset : p.offset + p.length])
    long_text = [i for key in sorted(k for k in found if k[0] == 1) for i in found[key][0]]
    got = [long_text] + [ids for (doc_id, _), parts in found.items() if doc_id != 1 for ids in parts]
    encode = packing.load_tokens(jobs.vocabulary("byte_bpe_50k.tiktoken")).tokenizer.encode_ordinary
    assert sorted(got) == sorted(encode(text) + [0] for _, text in texts)


def test_ids_take_two_bytes_until_they_are_joined(spark, monkeypatch):
    tables = []

    def keep(df, job):
        tables.append(stored(df, job))
        return tables[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", keep)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    sequences = corpus_pipeline.training_sequences(spark, docs, "")
    assert {r.ids_size / r.length for r in tables[0].select("length", F.octet_length("ids").alias("ids_size")).collect()} == {2}
    assert all(len(r.ids) == 4 * r.length for r in sequences.collect())


def test_ids_that_need_more_bytes_are_refused(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    with pytest.raises(Exception, match="do not fit into 2 bytes"):
        packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"), special={"<|end|>": 65536}, id_bytes=2).collect()
