"""The training-data operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import gzip
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.llm import (
    chats, language, mixing, packing, quality, simhash, tokencoder, tokencounts, tokenfiles, tokens, vectors, warc)

DOCS = "doc_id long, text string, lang string, source string, score string"  # score clashes with a result column
WORDS = "the of and river stone lamp winter paper under seven glass road quiet morning".split()
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Two words", "x" * 200_000, "don't  stop\t now\r\n\x1c ok 　é ́ 中文😀", "a " * 9000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) + "." * (k % 9 == 8) for k in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, distinct prose, exact copies, near copies and repeated rows."""
    texts = ODD_TEXTS + [prose(k) for k in range(30)] + [prose(3)] * 5 + [prose(k) + " end" for k in range(4)]
    rows = [(k, text, None, f"s{k % 3}" if k % 5 else None, "own") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def components(prints: list[int], bits: int) -> list[int]:
    labels = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and labels[a] != labels[b]:
                old, new = max(labels[a], labels[b]), min(labels[a], labels[b])
                labels = [new if label == old else label for label in labels]
    return labels


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = docs.select("doc_id", "text").distinct().orderBy("doc_id").collect()
    prints = [simhash.fingerprint(row.text) for row in rows]
    want = {row.doc_id: (f"{p:016x}", c) for row, p, c in zip(rows, prints, components(prints, 3))}
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in got} == want
    assert simhash.near_duplicates(no_docs).count() == 0


def test_keep_one_document_of_each_group(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.near_duplicates(docs).select("component_id").distinct().count()


def test_groups_that_share_ids_keep_a_document_each(spark):
    a, b, c, d, e = (prose(k) for k in range(50, 55))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (2, e), (7, e), (None, e), (9, e)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(None, a), (None, b), (7, c), (7, d), (2, e)], "doc_id long, text string").collect()))


def test_crowded_index_keys_lose_no_pair(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in draw.sample(range(0, 64, 5), draw.randrange(5))) for _ in range(150)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    got = simhash.linked_fingerprints(spark.createDataFrame(signed, "p long"), 3, largest_bucket=8).collect()
    want = {(a, b) for (a,) in signed for (b,) in signed
            if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_mix_reaches_target_shares(spark, docs, no_docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mixing.mix_sources(many, weights={"small": 1, "large": 1}).groupBy("source").count().collect()
    assert all(abs(row["count"] - 10_000) < 500 for row in mixed)
    again = [row.copy for row in mixing.mix_sources(docs).orderBy("doc_id", "copy").collect()]
    assert again == [row.copy for row in mixing.mix_sources(docs).orderBy("doc_id", "copy").collect()]
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(no_docs).count() == 0


def test_word_encoder_equals_the_tokenizer():
    draw = random.Random(2)
    signs = " \n\t\x1c\x85\xa0　'sLla.,!?12é́中😀<|>ΣİA"
    texts = [t or "" for t in ODD_TEXTS] + ["<|endoftext|> A<|endoftext|>", "<|ENDOFTEXT|>"]
    texts += ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(2000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.WordEncoder(tokenizer(name), most=50_000)
        for text in texts:
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, (name, text[:80])
        # Long words without spaces count by their bytes.
        for k in range(300):
            encoder.encode(f"{k}" + "中" * 500)
            assert sum(map(len, encoder.values())) <= 50_000 + 4 * 3 * 503


def test_packing_places_every_piece_once(docs, no_docs):
    file = tokenizer("byte_bpe_50k.json")
    pieces = packing.token_pieces(docs.distinct(), file, capacity=256).cache()
    placed = packing.pack(pieces.drop("ids"), 256, task_pieces=100)
    by_sequence = {}
    for row in placed.collect():
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    lengths = np.array([row.length for row in pieces.select("length").collect()])
    assert len(lengths) == placed.count()
    assert packing.fewest_bins(lengths, 256) <= len(by_sequence) <= packing.fewest_bins(lengths, 256) + 2
    encoder, ids = tokens.WordEncoder(file), {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids.setdefault(row.doc_id, b"")) // 4
        ids[row.doc_id] += row.ids
    assert ids == {row.doc_id: encoder.encode(row.text) + bytes(4) for row in docs.collect()}
    whole = packing.sequences(pieces, placed).collect()
    assert sum(len(row.ids) for row in whole) == 4 * lengths.sum() and len(whole) == len(by_sequence)
    assert packing.pack(packing.token_pieces(no_docs, file).drop("ids")).count() == 0


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(50):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        bins, offsets, left = packing.best_fit(lengths, 100)
        assert (np.bincount(bins, lengths) == 100 - left).all() and (left >= 0).all()
        assert packing.fewest_bins(lengths, 100) <= len(left)


def test_archives_round_trip_in_small_ranges(spark):
    # Pages made up for the test; one holds the start of a gzip member as text.
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, gzip.compress(b"WARC/1.1", mtime=0).decode("latin-1")]
    pages = [(k, f"http://example.org/{k} a", html, "extra") for k, html in enumerate(htmls)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    for size in (97, 1 << 20):
        rows = warc.read_archives(warc.write_archives(pages.coalesce(1)), range_bytes=size).collect()
        by_id = {int(row.record_id.rpartition(":")[2]): row for row in rows}
        assert len(rows) == len(by_id) == len(htmls)
        assert [by_id[k].payload_bytes for k in range(6)] == [len((html or "").encode()) for html in htmls]
        assert {k: by_id[k].refers_to for k in range(6) if by_id[k].record_type == "revisit"} == {
            1: "urn:page:0", 3: "urn:page:2"}
        assert all(bytes(by_id[k].payload) == (htmls[k] or "").encode() for k in (0, 2, 4, 5))
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(3)
    for ids in (np.array([7]), np.zeros(1000), draw.integers(0, 2**22, 3000), draw.zipf(1.3, 50_000) % 49_408,
                np.arange(40_000) % 300):
        ids = ids.astype("u4")
        block = tokencoder.encode_block(ids)
        back, end = tokencoder.decode_block(block)
        assert (back == ids).all() and end == len(block)
    damaged = bytearray(block)
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        tokencoder.decode_block(bytes(damaged))


def test_token_files_round_trip(spark, docs, no_docs):
    file = tokenizer("word_bpe_49k.json")
    rows = docs.distinct()
    back = tokenfiles.read_token_files(spark, tokenfiles.write_token_files(rows, file, 2)).orderBy("start").collect()
    encoder, before = tokens.WordEncoder(file), 0
    for row, doc in zip(back, rows.orderBy("doc_id").collect(), strict=True):
        want = encoder.encode(doc.text) + (2).to_bytes(4, "little")
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc.doc_id, before, len(want) // 4, want)
        assert row.ids_crc32 == zlib.crc32(want)
        before += row.n_tokens
    assert tokenfiles.read_token_files(spark, tokenfiles.write_token_files(no_docs, file, 2)).count() == 0


def test_token_counts_equal_the_model(docs, no_docs, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    file = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    for frequent in (20, 100_000):
        monkeypatch.setattr(tokencounts, "FREQUENT_WORDS", frequent)
        got = {row.doc_id: (row.n_bytes, row.n_tokens) for row in tokencounts.count_tokens(docs.distinct(), file).collect()}
        assert got == {row.doc_id: (len((row.text or "").encode()), len(model.encode(row.text or "")))
                       for row in docs.collect()}
    assert tokencounts.count_tokens(no_docs, file).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e7, 1e9])
def test_nearest_vectors_match_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 400)
    draw = np.random.default_rng(4)
    table = np.round(draw.normal(size=(900, 6)) * scale, 1).tolist()
    table[5:40] = [table[5]] * 35  # ties
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, v) for k, v in enumerate(table + odd)]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [[int(np.floor(64 * x)) for x in v] for v in table]
    want = set()
    for q in range(0, 900, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in enumerate(whole) if k != q)
        # Scores that no long can hold come as the nearest one, but rank by their size.
        want |= {(q, rank + 1, k, min(-score, 2**63 - 1)) for rank, (score, k) in enumerate(scores[:20])}
    got = vectors.nearest_vectors(rows, F.col("vec_id") % 100 == 0, k=20).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)
    assert vectors.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0


def test_language_on_held_out_texts(spark, docs):
    # Made-up words from the letters of each language.
    draw = random.Random(6)
    parts = {"a": ["sch", "ung", "ein", "ü"], "b": ["tion", "eau", "é", "ou"], "c": ["the", "ing", "wh", "ed"]}

    def text(lang):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40))

    rows = [(k, text("abc"[k % 3]), "abc"[k % 3], "s", "") for k in range(300)]
    model = language.train_language_model(spark.createDataFrame(rows, DOCS))
    tested = spark.createDataFrame([(k, text("abc"[k % 3]), "abc"[k % 3], "s", "") for k in range(90)], DOCS)
    found = language.identify_language(tested, model)
    assert found.where("lang_pred = lang").count() > 85
    odd = {row.doc_id: row for row in language.identify_language(docs, model).collect()}
    assert all((odd[k].lang_pred, odd[k].score) == ("und", 0.0) for k in range(4))
    assert all(0 <= row.score <= 1 for row in odd.values())
    assert {row.lang_pred for row in language.identify_language(docs, language.train_language_model(docs)).collect()} == {"und"}


def test_copies_take_one_training_place(spark):
    rows = [(k, prose(k % 40, 20), "a", "s", "") for k in range(40 * 25)]
    sample = language.labelled_windows(spark.createDataFrame(rows, DOCS), per_language=20)
    assert len(set(sample)) == 20


def test_chats_keep_maximal_conversations(spark, monkeypatch):
    # Conversations made up for the test.
    monkeypatch.setattr(chats, "SPAN", 3)
    talk = [("user", f"t{k}") if k % 2 == 0 else ("assistant", None) for k in range(8)]
    logged = {1: talk, 2: talk[:4], 3: talk[:1], 4: talk, 5: talk[:3] + [("user", "else")], 6: [("user", "<|im_end|>")]}
    rows = [(conv, turn, *said, "x") for conv, said_all in logged.items() for turn, said in enumerate(said_all)]
    rows += rows[:3] + [(None, 0, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string")
    texts = {row.conv_id: row.text for row in chats.chat_texts(table).collect()}
    assert set(texts) == {1, 5, 6}
    assert texts[1] == "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in talk)
    assert texts[6].count("<|im_end|>") == 1
    assert chats.chat_texts(table.limit(0)).count() == 0


def test_every_conversation_is_one_row(spark):
    # Turns made up for the test: numbered by time stamp, very many, and with gaps.
    turns = [(1, 1_700_000_000 + 86_400 * k) for k in range(4)] + [(2, turn) for turn in (None, 0, 1, 1023, 1024, 5000)]
    turns += [(3, turn) for turn in range(5000)]
    table = spark.createDataFrame([(*turn, "user", f"{turn[1]}") for turn in turns],
                                  "conv_id long, turn int, role string, text string")
    rows = {row.conv_id: row for row in chats.chat_texts(table).collect()}
    assert {key: row.n_turns for key, row in rows.items()} == {1: 4, 2: 6, 3: 5000}
    assert rows[3].text == "".join(f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(5000))


def test_quality_measures_and_rules(spark, docs, no_docs):
    assert quality.repeated_words("a b c x a b c".encode().split()) == 6
    assert quality.repeated_words("a a a a".encode().split()) == 4
    found = quality.measure("# a\n b\n# a\n\n # a")
    assert (found["n_words"], found["n_symbols"], found["n_dup_lines"], found["word_chars"]) == (7, 3, 1, 7)
    good = prose(1)
    menu = " | ".join(WORDS * 4)
    rows = [(0, good), (1, f"{good}\nAll rights reserved."), (2, f"{good[:300]}\n{menu}\n{menu}x"), (3, None)]
    got = {row.doc_id: row for row in quality.clean_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].kept for k in range(4)] == [True, True, False, False]
    assert got[0].text == got[1].text == good and got[3].text is None
    assert quality.clean_documents(docs).count() == docs.count()
    assert quality.clean_documents(no_docs).count() == 0


def test_long_prose_on_one_line_is_no_repeated_phrase():
    for words in (500, 20_000, 200_000):
        text = prose(2, words)
        assert quality.clean_lines(text) == (text, 0)
        assert quality.clean_lines(f"{prose(2, 40)} " * (words // 40))[0] == ""


def test_prose_may_mention_boilerplate_phrases():
    text = f"{prose(4)} You can read more in our privacy policy, or click here. {prose(5)}"
    assert quality.clean_lines(text) == (text, 0)
    notices = ["Read more", "Privacy policy | Terms of use", "Copyright (c) Example. All rights reserved."]
    assert quality.clean_lines("\n".join([text, *notices]))[0] == text


def test_quality_rules_fit_other_scripts_and_single_symbols():
    urdu, armenian, thai = ("یہ ایک جملہ ہے۔ اور یہ دوسرا لمبا جملہ ہے جو کئی الفاظ پر مشتمل ہے اور ختم ہوتا ہے۔",
                            "Սա երկար նախադասություն է որը բաղկացած է շատ տարբեր հայերեն բառերից և ավարտվում է այստեղ հիմա այսպես։",
                            "นี่ คือ ประโยค ที่ ไม่มี เครื่องหมาย ใด ใด และ ยาว มาก กว่า สิบ ห้า คำ แน่นอน เลย")
    for text in (urdu, armenian, thai, "It cost $5.", "# Introduction"):
        assert quality.clean_lines(text) == (text, 0)


def test_language_of_texts_without_letters_is_undetermined(spark, docs):
    model = language.train_language_model(docs.withColumn("lang", F.lit("en")))
    rows = [(0, "½ ² ①"), (1, "12 _ %"), (2, "½ a")]
    found = language.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {row.doc_id: row.lang_pred for row in found.collect()} == {0: "und", 1: "und", 2: "en"}


def test_the_space_mark_of_the_model_counts_as_a_space(spark):
    from sentencepiece import SentencePieceProcessor
    draw, file = random.Random(8), tokenizer("piece_bpe_32k.model")
    texts = ["▁ ▁ ▁", "▁", *("".join(draw.choices("▁▁ ab\nThé.", k=draw.randrange(14))) for _ in range(500))]
    model = SentencePieceProcessor(model_file=file)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: (row.n_bytes, row.n_tokens) for row in tokencounts.count_tokens(table, file).collect()}
    assert got == {k: (len(text.encode()), len(model.encode(text))) for k, text in enumerate(texts)}


def test_bytes_like_a_record_start_at_the_end_of_an_archive(spark, tmp_path):
    # A sound record, then bytes made up to look like the start of another one.
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    content = gzip.compress(record) + b"\x1f\x8b\x08\x00\x00"
    (tmp_path / "x.warc.gz").write_bytes(content)
    table = spark.createDataFrame([(str(tmp_path / "x.warc.gz"), len(content))], "path string, length long")
    assert [bytes(row.payload) for row in warc.read_archives(table).collect()] == [b"hi"]
