import os
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import bpe, packing

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return {path: Tokenizer.from_file(path) for path in (WORD_FILE, BYTE_FILE)}


@pytest.fixture(scope="module")
def vocabulary():
    with open(WORD_FILE, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def byte_level():
    with open(BYTE_FILE, encoding="utf-8") as file:
        return packing.byte_level_encoding(file.read())


@pytest.mark.parametrize("text", [":\u058b", "a\u0558b!", "1\U00010940?"])
def test_letters_newer_than_the_library_are_split_like_there(library, vocabulary, text):
    assert vocabulary.encode(text) == library[WORD_FILE].encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8", max_codepoint=0x06FF), st.sampled_from("aethin' \n")), max_size=60))
def test_encoding_equals_the_tokenizers_library(library, vocabulary, text):
    expected = library[WORD_FILE].encode(text, add_special_tokens=False).ids
    assert vocabulary.encode(text) == expected
    assert vocabulary.decode(expected) == library[WORD_FILE].decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8", max_codepoint=0x06FF), st.sampled_from("aethin' \n\u00a0")), max_size=60))
def test_byte_level_encoding_equals_the_tokenizers_library(library, byte_level, text):
    expected = library[BYTE_FILE].encode(text, add_special_tokens=False).ids
    assert byte_level.encode(text, allowed_special="all") == expected


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n", "\u3000"])
def test_long_white_space_is_encoded_like_the_library(library, space):
    with open(BYTE_FILE, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    long = space * (1_000_000 // len(space))
    for text in (f"a{long}b", f"{long}", f"x {long}, {space * 2000}<|endoftext|>{long}"):
        assert encoder.encode(text).tolist() == library[BYTE_FILE].encode(text, add_special_tokens=False).ids


def test_encoded_column_covers_odd_texts(spark, library):
    done = bpe.decode(bpe.encode(odd_documents(spark), WORD_FILE), WORD_FILE).collect()
    assert len(done) == len(ODD_TEXTS) + 1
    for row in done:
        ids = library[WORD_FILE].encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library[WORD_FILE].decode(ids, skip_special_tokens=False)
        assert row.n_words == "clash"
    both = bpe.encode(odd_documents(spark), WORD_FILE, decoded="decoded")
    assert sorted(r.decoded for r in both.collect()) == sorted(r.decoded for r in done)
    assert bpe.encode(no_documents(spark), WORD_FILE).count() == 0


def test_packed_pieces_restore_every_document(spark, library):
    docs = odd_documents(spark)
    rows = packing.pack(docs.coalesce(2), BYTE_FILE).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        ids = library[BYTE_FILE].encode(text or "", add_special_tokens=False).ids + [0]
        copies = 2 if i == 5 else 1
        assert sum(len(r.token_ids) for r in pieces[i]) == copies * len(ids)
        for r in pieces[i]:
            assert r.token_ids == ids[r.start:r.start + len(r.token_ids)] and r.doc_tokens == len(ids)
    padding = 0
    for members in sequences.values():
        members.sort(key=lambda r: r.offset)
        filled = 0
        for r in members:
            assert r.offset == filled
            filled += len(r.token_ids)
        assert filled <= members[0].tier
        padding += members[0].tier - filled
    assert padding < 2 * 1024
    assert packing.pack(no_documents(spark), BYTE_FILE).count() == 0
