"""Exact BPE for vocabularies that drop white space and mark word ends, one distinct word at a time.

White space never reaches a token of such a vocabulary, so the encoding of a text is the concatenation of the
encodings of its white-space separated words. The library's own normaliser and pre-tokenizer run once per batch
of new words; the merges are replaced by a deterministic automaton over symbols. Its states keep, for every suffix
of the word read so far that may still grow into a token, the last token before that suffix. They are built when
first needed, so only states that the corpus uses exist.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

END = 0x1000
#: So many pairs of tokens are remembered.
MOST_PAIRS = 2_000_000
NOT_SPACE_TO_PYTHON_ONLY = re.compile("[\x1c-\x1f]")
WORD = re.compile(r"[^\s]+|[\x1c-\x1f]+")
SPACES = re.compile("[^\t-\r\x20\x85\xa0  -     　]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def plain_pieces(spec: dict) -> re.Pattern | None:
    """The pieces of a lower-case word of printable ASCII, if the vocabulary cuts words by one pattern and changes only case and spaces.

    Normal form and byte symbols leave such characters as they are.
    """
    changes = (spec["normalizer"] or {}).get("normalizers", [])
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [c["type"] for c in changes] != ["NFC", "Replace", "Lowercase"] or changes[1]["pattern"] != {"Regex": r"\s+"}:
        return None
    if [c["type"] for c in cuts] != ["Split", "ByteLevel"] or cuts[1]["add_prefix_space"] or cuts[1].get("use_regex", True):
        return None
    pattern = cuts[0]["pattern"].get("Regex", "").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
    return re.compile(pattern) if pattern and "\\p" not in pattern and (cuts[0]["behavior"], cuts[0]["invert"]) == ("Removed", True) else None


def split_words(text: str) -> list[str]:
    """Words between Unicode white space, which leaves out the separators U+001C to U+001F that str.split() adds."""
    return SPACES.findall(text) if NOT_SPACE_TO_PYTHON_ONLY.search(text) else text.split()


class WordCache:
    """What `make` returns for words, kept for later texts until `most` words are known.

    New words are made for a group of texts at once. A group ends when its texts have `together` characters.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], most: int = 800_000, together: int = 1 << 20):
        self.make, self.most, self.together, self.known = make, most, together, {}

    def of(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text, what was made of its words, in order."""
        group, size = [], 0
        for text in texts:
            group.append(split_words(text))
            size += len(text)
            if size >= self.together:
                yield from self._made(group)
                group, size = [], 0
        yield from self._made(group)

    def _made(self, group: list[list[str]]) -> Iterator[list]:
        words = set().union(*group)
        new = list(words.difference(self.known))
        if new and len(self.known) > self.most:
            self.known.clear()
            new = list(words)
        self.known.update(zip(new, self.make(new)))
        for words in group:
            yield list(map(self.known.__getitem__, words))


class WordAutomaton:
    """Deterministic BPE automaton with token counts on its transitions; see the module's description."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model.get("end_of_word_suffix") != "</w>" or model.get("byte_fallback") or model.get("dropout"):
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        vocab = model["vocab"]
        self.shown = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b.removesuffix("</w>") + "</w>" * b.endswith("</w>") for a, b in merges}
        base = sorted((s for s in vocab if s not in made), key=vocab.get)
        # Tokens are numbered in the order of their merges, symbols first.
        number = {s: i for i, s in enumerate(base)}
        self.parts: list[tuple[int, int] | None] = [None] * len(base)
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in merges:
            if a + b not in number:
                number[a + b] = len(self.parts)
                self.parts.append((number[a], number[b]))
            self.merged.setdefault((number[a], number[b]), number[a + b])
        self.ids = [0] * len(number)
        self.token: dict[str, int] = {}
        self.length: list[int] = [0] * len(number)
        self.opens: set[str] = set()
        for s, n in number.items():
            self.ids[n] = vocab[s]
            own = self.symbols(s.removesuffix("</w>")) if s.endswith("</w>") and s != "</w>" else s
            self.length[n] = len(own)
            if self.parts[n] is None or self._stays(*self.parts[n], limit=n):
                self.token[own] = n
                self.opens.update(own[:k] for k in range(1, len(own)))
        self.longest = max(map(len, self.token))
        self.clean: dict[tuple[int, int], bool] = {}
        self.endings: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.plain_piece = plain_pieces(spec)
        self.states: list[tuple] = [("", (), -1)]
        self.known = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    @staticmethod
    def symbols(piece: str) -> str:
        """One character per BPE symbol: the last one of a word stands for itself with the word end."""
        return piece[:-1] + chr(ord(piece[-1]) + END)

    def _stays(self, left: int, right: int, limit: int = 1 << 60) -> bool:
        """Whether no merge before `limit` crosses the border of two tokens.

        The merges that made the two sides are undone from the latest to the earliest. Two symbols that face each
        other at the border would have been joined if their merge comes before the one that removed them.
        """
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            a, b = self.parts[left], self.parts[right]
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                left, limit = a[1], left
            else:
                right, limit = b[0], right + 1

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding."""
        ok = self.clean.get((left, right))
        if ok is None:
            if len(self.clean) >= MOST_PAIRS:
                self.clean.clear()
            ok = self.clean[left, right] = self._stays(left, right)
        return ok

    def ending(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of `read` that may grow into a token, and the tokens that `read` ends with and their lengths, longest first.

        What was open before a symbol, with the symbol, is all that needs to be read: a token's beginnings are open.
        """
        found = self.endings.get(read)
        if found is None:
            ends = [read[k:] for k in range(len(read))]
            tokens = [(self.token[s], len(s)) for s in ends if s in self.token]
            found = self.endings[read] = next((s for s in ends if s in self.opens), ""), tokens
        return found

    def forget_states(self) -> None:
        """Start over with the start state alone, so that the compiled part stays bounded."""
        self.clean.clear()
        self.states = [("", (), -1)]
        self.known = {self.states[0]: 0}
        self.moves = [{}]

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and the change in the number of tokens when a symbol is read."""
        if (known := self.moves[state].get(symbol)) is not None:
            return known
        suffix, before, last = self.states[state]
        suffix, before = suffix + symbol, (*before, (last, 0))
        for k, entry in enumerate(before):
            if entry is None or (t := self.token.get(suffix[k:])) is None:
                continue
            if entry[0] >= 0 and not self.fits(entry[0], t):
                continue
            more = entry[1] + 1
            break
        else:
            raise ValueError(f"no token for symbol {symbol!r}")
        kept = [(e[0], e[1] - more) if e is not None and suffix[k:] in self.opens else None for k, e in enumerate(before)]
        first = next((k for k, e in enumerate(kept) if e is not None), len(kept))
        new = (suffix[first:], tuple(kept[first:]), t)
        number = self.known.get(new)
        if number is None:
            number = self.known[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        self.moves[state][symbol] = out = (number, more)
        return out

    def pieces(self, words: list[str]) -> list[list[str | int]]:
        """What each word is cut into before BPE: symbol strings, and ids of special tokens written out in the text."""
        out: list[list[str | int]] = [[] for _ in words]
        plain, owner = [], []
        for k, w in enumerate(words):
            if self.special_pattern and "<" in w and self.special_pattern.search(w):
                for part in self.special_pattern.split(w):
                    if part in self.special:
                        out[k].append(self.special[part])
                    elif part:
                        out[k] += self.pieces([part])[0]
            elif self.plain_piece and w.isascii() and w.isprintable():
                out[k] += map(self.symbols, self.plain_piece.findall(w.lower()))
            else:
                plain.append(w)
                owner.append(k)
        if not plain:
            return out
        text = self.library.normalizer.normalize_str(" ".join(plain))
        ends, at = [], -1
        for w in text.split(" "):
            at += len(w) + 1
            ends.append(at)
        k = 0
        for piece, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[k]:
                k += 1
            out[owner[k]].append(self.symbols(piece))
        return out


@lru_cache(maxsize=2)
def automaton(path: str) -> WordAutomaton:
    """One automaton for each Python worker, kept between tasks."""
    return WordAutomaton(path)
