"""Infilling, token alignment and shared lines on small odd tables, against plain versions of each."""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from occurra.llm import infilling, repeated_lines, token_alignment
from occurra.llm.word_bpe import tokenizer_file

COLUMNS = "doc_id long, text string, version string, h long, row string, line string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with null, empty, repeated, marked and very long ones, and odd characters and spaces."""
    rng = random.Random(11)
    pieces = ["the", "The", "cats", "don't", "naïve", "größer", "中文", "😀", "12", ".", ",", " ", "  ", "\n", "\n\n", " \n ", "\t", "\x00",
              "\x1c", "\x85", " ", "é", "<|endoftext|>", "</s>", "​", "ß", "'s", "-", "ⅷ", "\xa0"]
    odd = [None, "", " ", "  ", "\n", "a", "a ", " a", "a<P>b", "<S>", "x" * 9000, "a▁b", "é", "\x00", "< P><", "one two", "one two"]
    mixed = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(250)]
    return odd + mixed + ["".join(mixed) * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", i, "y", None) for i, t in enumerate(texts)], COLUMNS).repartition(3)


def test_middles_equal_plain_version(docs, texts):
    found = {r.doc_id: r for r in infilling.ask_for_middles(docs).withColumn(
        "restored", infilling.original_text(infilling.F.col("output"), infilling.F.col("form"))).collect()}
    forms = Counter(r.form for r in found.values())
    assert len(found) == len(texts) and min(forms[f] for f in ("plain", "psm", "spm")) > 10
    for i, text in enumerate(texts):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *want)
        assert r.restored == text


def test_middles_of_null_ids_and_shares(spark):
    rows = spark.createDataFrame([(None, "some words"), (None, "some words"), (2, "a b")], "doc_id int, text string")
    assert len({r.output for r in infilling.ask_for_middles(rows).where("doc_id is null").collect()}) == 1
    assert {r.form for r in infilling.ask_for_middles(rows, plain_percent=100).collect()} == {"plain"}
    assert {r.form for r in infilling.ask_for_middles(rows, plain_percent=0, suffix_first_percent=100).collect()} == {"spm"}


def plain_alignment(texts):
    """Groups and links of each text from whole encodings, by comparing every token with every other that it may overlap."""
    path = tokenizer_file("byte_bpe_50k.json")
    a = Tokenizer.from_file(path)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte = token_alignment.byte_of_character()
    with open(path) as f:
        written = {i: bytes(byte[c] for c in t) for t, i in json.load(f)["model"]["vocab"].items()}
    out = []
    for text in texts:
        groups, links, n = [], [], (0, 0)
        if text:
            left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            x = [written[i] for i in left]
            y = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in right)]
            if b"".join(x) == b"".join(y) == (" " + text).encode():
                n = len(left), len(right)
                ends = [[sum(map(len, s[:k + 1])) for k in range(len(s))] if len(s) < 2000 else None for s in (x, y)]
                if None in ends:
                    ends = []
                    for s in (x, y):
                        at, e = 0, []
                        for t in s:
                            e.append(at := at + len(t))
                        ends.append(e)
                both, i, j = sorted(set(ends[0]) & set(ends[1])), 0, 0
                for end in both:
                    g, h = [], []
                    while i < len(left) and ends[0][i] <= end:
                        g.append(i)
                        i += 1
                    while j < len(right) and ends[1][j] <= end:
                        h.append(j)
                        j += 1
                    groups.append(",".join(str(left[k]) for k in g) + "|" + ",".join(str(right[k]) for k in h))
                    links += [(left[p], right[q]) for p in g for q in h
                              if ends[0][p] - len(x[p]) < ends[1][q] and ends[1][q] - len(y[q]) < ends[0][p]]
        out.append((*n, groups, links))
    return out


@pytest.mark.parametrize("small", [token_alignment.SMALL_PAIRS, 0])
def test_alignment_equals_plain_version(docs, texts, small):
    aligned = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).persist()
    strength = {r.row: r for r in token_alignment.link_strength(aligned, small).collect()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, *(strength[r.row][1:] if r.row in strength else (0, 0)))
             for r in aligned.where("row is not null").collect()}
    want = plain_alignment(texts)
    holders = Counter(pair for *_, links in want for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    assert sum(n_a > 0 for n_a, *_ in want) > 150
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert found[i] == (n_a, n_b, len(groups), len(links), ";".join(groups),
                            sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links)), repr(texts[i])[:200]


def test_long_texts_are_encoded_in_parts(texts):
    text = " " + texts[-1]
    cut = list(token_alignment.parts(text, 1000))
    assert len(cut) > 50 and "".join(cut) == text
    assert [c for p in cut for c in token_alignment.CHUNK.findall(p)] == token_alignment.CHUNK.findall(text)


def plain_lines(rows, shortest, documents):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest:
                holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < documents or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines_equal_plain_version(spark):
    rng = random.Random(4)
    # Made-up lines that differ in case, in white space at their ends, and in letters that ASCII case leaves alone.
    shared = ["A line that many of the documents have in common", "É and é are different letters whatever their case is",
              "é and é are different letters whatever their case is", "short one", "中" * 39, "中" * 40, "\x1cnot white space at all, so it is part of the line"]
    rows = [(None, "x"), (None, shared[0] + "\n" + shared[0]), (-3, None), (-2, ""), (-1, "\n")]
    for i in range(300):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str.lower, str])(rng.choice(shared)) + rng.choice(["", "\r", "  "])
                 if rng.random() < .4 else f"line {rng.randint(0, 70)} of its own text, which few others have" for _ in range(rng.randint(1, 90))]
        rows.append((i, "\n".join(lines)))
    rows += [rows[20], (21, "another text of the same id\n" + shared[0])]
    docs = spark.createDataFrame([(i, t, "x", 0, "y", "z") for i, t in rows], COLUMNS).repartition(5)
    found = [tuple(r) for r in repeated_lines.drop_shared_lines(docs).collect()]
    want = plain_lines(rows, 40, 5)
    assert sorted(found, key=str) == sorted(want, key=str)
    assert sum(w[2] for w in want) > 1000


def test_new_operators_on_empty_tables(spark, docs):
    none = docs.where("false")
    assert infilling.ask_for_middles(none).count() == 0
    assert repeated_lines.drop_shared_lines(none).count() == 0
    aligned = token_alignment.align_documents(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert aligned.where("row is not null").count() == 0
    assert token_alignment.link_strength(aligned).count() == 0
