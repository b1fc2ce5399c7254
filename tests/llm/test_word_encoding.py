"""The word encoder against the library, and how often it is called."""

from tokenizers import Tokenizer

from occurra.llm.trie_encoding import encode_words
from occurra.llm.word_bpe import WordCache, automaton, tokenizer_file


def test_new_words_of_many_texts_are_made_together():
    calls = []
    cache = WordCache(lambda words: calls.append(sorted(words)) or [w.upper() for w in words])
    assert list(cache.of(["a b", "", "b c a"])) == [["A", "B"], [], ["B", "C", "A"]]
    assert list(cache.of(["c d"])) == [["C", "D"]]
    assert calls == [["a", "b", "c"], ["d"]]


def test_words_encode_like_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = ["don't", "'S'll", "''s", "WE'RE", "a1b22", "x" * 90, "--(a.b)--", "\x7f\x01a", "Été's", "a<|endoftext|>b", "İß²", "_"]
    assert list(encode_words(automaton(path), words)) == [library.encode(w, add_special_tokens=False).ids for w in words]
