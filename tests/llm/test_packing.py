import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from trafficlens.llm import packing


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_reference_tokenizer():
    rng, t = random.Random(8), tokenizer()
    encode = packing.encoder(os.environ["TOKENIZER_DIR"])
    bits = ["a", "word", "It's", "é", "漢字", "😀", " ", " ", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "\r\n", "12", "!", "...", "'", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(5000)] + ["", " ", "a" * 5000, " x", "x ", "a  b", "a b",
                                                                                            "a" + " " * 1_000_000 + "b"]
    for text, e in zip(texts, t.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == e.ids, text


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rng, t = random.Random(9), tokenizer()
    rows = [(i, "word " * rng.choice([0, 3, 40, 200, 900])) for i in range(300)] + [(400, None), (401, "the end"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(3)
    got = packing.pack_documents(docs, length=256).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        assert r.length * 4 == len(r.ids)
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        ids, at = b"", 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at
            at, ids = at + r.length, ids + bytes(r.ids)
        assert np.frombuffer(ids, dtype="<u4").tolist() == t.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert at == by_doc[i][0].doc_tokens
    padded = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
        padded += at < 256
    assert padded <= 3


def test_a_level_is_chosen_by_the_sum_of_squares():
    rng = random.Random(1)
    packer = packing.Packer(length=12)
    for i in range(400):
        size = rng.randint(1, 11)
        def cost(level):
            n = packer.levels.copy()
            if level:
                n[level] -= 1
            n[level + size] += 1
            return int((n[1:12] ** 2).sum())
        costs = {level: cost(level) for level in range(13 - size) if not level or packer.levels[level]}
        assert costs[packer.level_for(size)] == min(costs.values())
        packer.add(i, np.arange(size, dtype="<u4"))


def test_report_gives_place_and_checksum_of_every_piece(spark, tmp_path):
    rows = [(1, "one two three"), (2, None), (3, "word " * 5000), (4, "a" + " " * 300_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = packing.packing_report(spark, str(tmp_path)).collect()
    for i, text in rows:
        ids = np.array(tokenizer().encode(text or "", add_special_tokens=False).ids + [packing.END], dtype="<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
