from __future__ import annotations

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tripmart.llm.terms import HashedWords, plain_words

WORD = st.text("aAbé1", min_size=1, max_size=8)
SEPARATOR = st.text(" \t\n\x0b,!_", min_size=1, max_size=3)


@given(st.lists(st.tuples(SEPARATOR, WORD).map("".join)).map("".join))
def test_hashed_words_match_plain_words(text):
    words = plain_words(text[1:])
    hashed = HashedWords.of(text[1:])
    assert hashed.heads.tolist() == [
        int.from_bytes(word[:8], "little") for word in words
    ]
    word_by_hash = dict(zip(hashed.keys.tolist(), words))
    distinct, counts = hashed.counted()
    assert dict(zip(map(word_by_hash.get, distinct.keys.tolist()), counts)) == Counter(
        words
    )
