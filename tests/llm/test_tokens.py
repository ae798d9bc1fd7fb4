import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import bpe, packing, token_store, word_ids
from tarmac.llm.storage import new_folder


@pytest.fixture(scope="module")
def byte_vocabulary(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json")


def expected(docs, path):
    tokenizer = Tokenizer.from_file(path)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_transducer_equals_the_tokenizers_library_on_random_texts(byte_vocabulary):
    random.seed(5)
    tokenizer, coder = Tokenizer.from_file(byte_vocabulary), bpe.transducer(byte_vocabulary)
    parts = ["a", "th", "  ", "\n", " ", "'s", "1", "é", "漢", "<|endoftext|>", "　", "\x1c", "\x85", "!!", "x" * 50]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(500)]
    texts += ["".join(random.choices("aethinors"[:n], k=4000)) for n in range(1, 10)]
    for text in texts:
        ids = [i for block in coder.encode(text) for i in block]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert coder.decoder().feed(ids, final=True) == text


def test_long_pieces_come_in_bounded_blocks(byte_vocabulary):
    coder = bpe.transducer(byte_vocabulary)
    blocks = list(coder.stream(b"ab" * 20000))
    assert len(blocks) > 50 and max(map(len, blocks)) <= bpe.STEP + coder.lookahead


def test_lookahead_follows_chains_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 2
    # "bc" reaches back one byte, and "a" + "bc" one more
    assert bpe.sufficient_lookahead([(b"b", b"c"), (b"a", b"bc")]) == 3


def test_decoder_keeps_unfinished_characters(byte_vocabulary):
    coder = bpe.transducer(byte_vocabulary)
    ids = [coder.first[b] for b in "🙂é".encode()]
    decoder = coder.decoder()
    assert [decoder.feed([i]) for i in ids] == ["", "", "", "🙂", "", "é"]


def test_encode_decode_digests(odd_docs, no_docs, byte_vocabulary):
    want = expected(odd_docs, byte_vocabulary)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = bpe.encode_decode(odd_docs, byte_vocabulary).collect()
    assert len(got) == len(want)
    for r in got:
        ids = want[r.doc_id]
        assert r.n_tokens == len(ids) and r.lossless
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert bpe.encode_decode(no_docs, byte_vocabulary).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, byte_vocabulary):
    want = expected(odd_docs, byte_vocabulary)
    pieces = packing.pack(odd_docs, byte_vocabulary, capacity=512, open_sequences=4).collect()
    for doc, ids in want.items():
        ids = ids + [0]
        own = sorted((r for r in pieces if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 512 for r in own[1:])
        assert own[-1].start + own[-1].length == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    check_sequences(pieces, 512)
    assert packing.pack(no_docs, byte_vocabulary).count() == 0


def check_sequences(pieces, capacity):
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    return filled


def test_packing_is_dense(spark, sf001, byte_vocabulary):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    filled = check_sequences(packing.pack(docs, byte_vocabulary).collect(), 2048)
    least = -(-sum(filled.values()) // 2048)
    assert len(filled) <= 1.02 * least + 1


def test_best_fit_closes_the_fullest_sequence():
    packer = packing.BestFit(10, open_sequences=2)
    assert [packer.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert packer.place(8) == (2, 0)  # sequence 1, the fullest, closes
    assert packer.place(3) == (0, 6)
    assert packer.place(2) == (2, 8)


def test_direct_codes_give_any_run():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 1 << 20, 3000)]).astype(np.uint32)
    codes = token_store.DirectCodes(*token_store.DirectCodes.pack(ids))
    for start, stop in [(0, 6000), (0, 0), (5999, 6000), *np.sort(rng.integers(0, 6001, (300, 2))).tolist()]:
        assert (codes[start:stop] == ids[start:stop]).all()


@pytest.mark.parametrize("segment_tokens", [50, 1 << 20])
def test_token_store_round_trip(spark, odd_docs, no_docs, vocabularies, segment_tokens):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    want, folder = expected(odd_docs, path), new_folder(spark, "tokens")
    token_store.write_tokens(odd_docs, folder, path, segment_tokens=segment_tokens)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, folder).collect()}
    assert set(got) == set(want)
    start = 0
    for doc in sorted(want):
        ids = want[doc] + [1]
        r = got[doc]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_store.write_tokens(no_docs, folder + "-none", path)
    assert token_store.read_tokens(spark, folder + "-none").count() == 0


@pytest.mark.parametrize("name, split", [("word_bpe_49k.json", word_ids.spaced_words), ("byte_bpe_50k.json", bpe.UNITS.findall)])
def test_unit_coder_equals_the_tokenizers_library_on_random_texts(vocabularies, name, split):
    random.seed(7)
    path = os.path.join(vocabularies, name)
    tokenizer, coder = Tokenizer.from_file(path), word_ids.UnitCoder(path, split)
    parts = ["a", "the", "Wört", "É", "İ", "ß", "ǅ", "e\u0301", "ª", "Σ", "漢", "'s", "'", ".", ",\"", "$$$", "_", "\\", "]", "^", "-", "7", "²",
             " ", " ", " ", "  ", "\n", "\t", "\xa0", "\u0301", "<|endoftext|>", "endoftext", "<|"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, coder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name, split", [("word_bpe_49k.json", word_ids.spaced_words), ("byte_bpe_50k.json", bpe.UNITS.findall)])
def test_plain_words_are_only_merged(vocabularies, name, split):
    path, text = os.path.join(vocabularies, name), "The queue, Übergröße! déjà vu..."
    coder = word_ids.UnitCoder(path, split)
    want = coder.tokenizer.encode(text, add_special_tokens=False).ids
    for marks in ",", "!", "...":
        list(coder.encode([marks]))
    coder.tokenizer = None  # normalizing and splitting each word costs more than its merges
    assert np.frombuffer(next(coder.encode([text])), coder.kind).tolist() == want
