import numpy as np
import pyarrow as pa

from squall.llm.words import PieceCache, Texts, Words


def test_words_of_the_thue_morse_sequence_have_different_hashes():
    """Any polynomial hash modulo a power of two gives these two words the same value."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = Words(Texts(pa.array(["".join("ab"[b] for b in bits) + " " + "".join("ba"[b] for b in bits)])))
    assert len(set(words.hash.tolist())) == 2


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = ["one two", None, "", "two " * 5000 + "one", "Two"]
    words = Words(Texts(pa.array(texts)), lower=True)
    names = [word for text in texts for word in (text or "").lower().split()]
    assert len({*zip(names, words.hash.tolist())}) == len(set(words.hash.tolist())) == 2


def test_pieces_with_equal_hashes_stay_apart():
    texts = Texts(pa.array(["ab abcdefghijk abcdefghijl ab", "cd ab"]))
    words = Words(texts)
    cache = PieceCache(lambda pieces: (piece.upper().encode() for piece in pieces), limit=3)
    for hashes in (words.hash, np.zeros(6, np.uint64)):
        got = cache.lookup(texts, hashes, words.start, words.end)
        assert got == [b"AB", b"ABCDEFGHIJK", b"ABCDEFGHIJL", b"AB", b"CD", b"AB"]
