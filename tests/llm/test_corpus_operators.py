"""Operators on small odd tables, against brute force, the tokenizer libraries or hand-counted results."""

import hashlib
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from occurra.llm import (license_scan, near_duplicates, nearest_vectors, packing, personal_data, quality_rules,
                         repeated_text, token_counts, trie_encoding, weak_labels)
from occurra.llm.word_bpe import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, length long, component string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, copies, near copies, repeats inside a text, odd characters and one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß'中 ", k=rng.randint(1, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(12)]
    near = [b.replace(" ", "\n", 1) + " extra" for b in base[:5]]
    odd = [None, "", " \t\n", "one", "Two words", "ab " * 300, "x" * 5000, "a<|endoftext|>b \x1c\x85 É", "one"]
    return dict(enumerate(odd + base + near + base[3:6] + [base[0][:300] + base[1][50:400], " ".join(base * 4)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, i, "x") for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_library(docs, ids):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = rows(trie_encoding.encode_documents(docs, tokenizer_file("word_bpe_49k.json")))
    for i, want in ids.items():
        assert found[i].n_tokens == len(want)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        shown = library.decode(want, skip_special_tokens=False)
        assert found[i].decoded_sha256 == hashlib.sha256(shown.encode()).hexdigest()


def test_token_counts_equal_library(docs, texts, ids):
    found = rows(token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=100))
    for i, want in ids.items():
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (
            len((texts[i] or "").encode()), len(want), len(want) > 100)


def test_packing_is_gapless_and_tight(docs, ids):
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 256).collect()
    ends, total = {}, 0
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        part = (ids[r.doc_id] + [0])[r.start:r.start + r.length]
        assert r.start == 256 * r.piece and r.length == len(part)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        total += r.length
    assert total == sum(len(x) + 1 for x in ids.values())
    assert max(ends.values()) <= 256 and len(ends) <= -(-total // 256) + 1


def test_packing_finds_the_fewest_sequences():
    for lengths, fewest in (({1048: 30, 400: 30, 300: 60}, 30), ({1024: 7, 1000: 7, 24: 7}, 7), ({6: 500, 9: 500, 2046: 3}, 7), ({}, 0)):
        plan = packing.plan_bins(lengths, 2048)
        ends = plan.groupby("length")["rank"].shift(-1).fillna(plan["length"].map(lengths))
        assert (plan["sequence"] + (ends - plan["rank"]) / plan["copies"]).max() == fewest or not lengths


@pytest.fixture(scope="module")
def edited():
    """Made-up copies of one text with few to many changed words, so that similarities lie on both sides of the limit."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    return {i: " ".join(rng.choice("abcdef") * 3 if rng.random() < i % 12 / 150 else w for w in base) for i in range(90)}


@pytest.mark.parametrize("name", ["texts", "edited"])
def test_near_duplicates_equal_all_pairs(spark, request, name):
    texts = request.getfixturevalue(name)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    sets = {i: set(near_duplicates.shingle_set(t or "", 4).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = rows(near_duplicates.link_documents(docs, width=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_repeated_text_equals_all_windows(docs, texts):
    found, seen = rows(repeated_text.remove_repeats(docs)), set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert (found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_quality_counts():
    assert quality_rules.repeated_words("a b c a b c d".split()) == 6
    assert quality_rules.repeated_words("a a a a".split()) == 4
    assert quality_rules.repeated_lines("x\n\n x\nx\n \nx") == 2


def test_fertility_rejects_junk_among_prose(spark):
    """Made-up prose, with made-up part lists that no fixed limit rejects."""
    rng = random.Random(8)
    words = ("the river keeps moving while people along its banks repair their boats and talk about weather prices school music "
             "travel gardens history bread winter letters friends work evening bridges markets stories children teachers").split()
    texts = {i: " ".join(rng.choices(words, k=rng.randint(150, 220))) for i in range(80)}
    junk = {100 + i: " ".join(f"{rng.choice('AB')}{rng.randint(10, 99)}-{rng.choice('xy')} part" for _ in range(35)) for i in range(4)}
    table = spark.createDataFrame([*texts.items(), *junk.items(), *((200 + i, texts[0]) for i in range(300))], "doc_id long, text string")
    found = rows(quality_rules.score_documents(table, tokenizer_file("piece_bpe_32k.model")))
    assert len(found) == 384 and not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == set(junk)


def test_quality_verdicts(docs, texts):
    found = rows(quality_rules.score_documents(docs, tokenizer_file("piece_bpe_32k.model")))
    assert set(found) == set(texts)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found.values())
    assert not any(r.kept and r.base_failed for r in found.values())


def test_personal_data_rules():
    # The addresses and numbers are made up for the test.
    text = "a@b.c_d@e.f 1.2.3.256 10.0.0.1; 4111 1111 1111 1111 +1 (555) 010-9999 +12"
    spans = [(k, text[a:b]) for k, a, b in personal_data.rule_spans(text)]
    assert spans == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert personal_data.redact("x 10.0.0.1 y", [("ip", 2, 10)]) == "x [ip] y"


def test_personal_data_of_kinds_without_a_rule(spark):
    # All names, numbers and credentials are made up for the test.
    rng = random.Random(6)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def card(valid):
        return next(c for c in iter(lambda: digits(16), "") if personal_data.luhn(c) == valid)

    known = [f"so {t} it goes" for _ in range(120) for t in (
        f'token = "{rng.randbytes(16).hex()}"', f"+1 (555) {digits(3)}-{digits(4)}", card(True), card(False))]
    new = {"SSN: 123-45-6789": "123-45-6789", "password: hunter2secret9": "hunter2secret9", "Tel. 0171 2345678": "0171 2345678"}
    harmless = ["order 123-45-6789", "ISBN 978-3-16-148410-0", "in 1999 2003 2005 2007", f"see {card(False)}", "commit " + rng.randbytes(20).hex()]
    texts = [*known, *(f"my {t} here" for t in new), *(f"and {t} here" for t in harmless)]
    found = rows(personal_data.redact_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, value in enumerate(new.values(), len(known)):
        start = texts[i].index(value)
        assert found[i].spans.split(":")[1:] == [str(start), str(start + len(value))]
    assert not any(found[i].spans for i in range(len(known) + len(new), len(texts)))
    assert [bool(found[i].spans) for i in range(len(known))] == [True, True, True, False] * 120


def test_redaction_without_candidates(docs, texts):
    found = rows(personal_data.redact_documents(docs))
    assert {i: r.redacted for i, r in found.items()} == {i: t or "" for i, t in texts.items()}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 24))
    x[7] = x[9] = x[20]
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (400, None), (420, [0.0] * 24), (440, [float("nan")] * 24), (460, [None] * 24), (480, [1.0])]
    vectors = nearest_vectors.usable(spark.createDataFrame(table, "vec_id long, e array<double>"), "vec_id", "e")
    queries = vectors.where("id % 20 = 0")
    want = {(q, i) for q in range(0, 300, 20) for i in sorted((i for i in range(300) if i != q), key=lambda i: (-(x[q] @ x[i]), i))[:5]}
    every = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest(vectors, queries, 5, probes=64).collect()}
    some = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest(vectors, queries, 5, probes=44).collect()}
    assert every == want
    assert len(some & want) >= 0.9 * len(want)


def test_nearest_vectors_completes_short_queries(spark):
    rng = np.random.default_rng(4)
    for n, turn in ((15, 1), (200, -1)):  # few vectors, and queries that point away from all others
        x = rng.normal(size=(n, 16)) * 0.1 + 1
        x[::20] *= turn
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
        found = nearest_vectors.nearest(vectors, vectors.where("id % 20 = 0"), 20, probes=4).toPandas()
        assert (found.groupby("query_id").size() == min(20, n - 1)).all() and found["query_id"].nunique() == -(-n // 20)
        assert not found.duplicated(["query_id", "vec_id"]).any()


def test_licenses(spark):
    made = [(1, "x " * 40 + "Released under the MIT License. " + "y " * 30), (2, "released under the license of MIT"), (3, None),
            (4, ""), (5, "This work is licensed under the GNU General Public License, version 2.")]
    found = license_scan.find_notices(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, round(r.containment, 2)) for r in found} == {(1, "MIT", 1.0), (5, "GPL-3.0", 0.88)}


def test_full_license_texts_and_short_notices(spark):
    full = {name: texts[-1] for name, texts in license_scan.known_notices().items() if len(texts[-1]) > 500}
    made = [(i, "x " * 50 + text + " y" * 700) for i, text in enumerate(full.values())] + [
        (100, "(c) Someone.\nAll  rights reserved."), (101, "All rights are reserved; overall rights reserved")]
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "MPL-2.0"} <= set(full)
    assert set(enumerate(full)) <= found
    assert {x for x in found if x[0] >= 100} == {(100, "all-rights-reserved")}


def test_classifier_against_labels(spark, data_dir):
    base = str(data_dir / "sf0.01")
    found = weak_labels.document_classes(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").toPandas()
    good = (found["quality"] == 1) & (found["toxic"] == 0)
    assert (found["kept"] == good).mean() > 0.9


def test_classifier_rejects_what_no_labeller_finds(spark, data_dir):
    base = str(data_dir / "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    found = weak_labels.classify(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").join(
        docs.select("doc_id", "text", "lang"), "doc_id").toPandas()
    silent = np.array([weak_labels.votes(t, weak_labels.WORD.findall(t)) == 0 for t in found["text"].fillna("")])
    toxic, good = (found["toxic"] == 1) & silent, (found["toxic"] == 0) & (found["quality"] == 1)
    assert (~found["kept"][toxic]).mean() > 0.5
    assert found["kept"][good].mean() > 0.97


def test_classifier_without_labels(spark):
    # Made-up texts: plain ones, and insults among words of their own.
    def words(first, i, size):
        return " ".join(first + "".join(2 * chr(97 + int(c)) for c in str((i + k * k) % size)) for k in range(1, 60))

    made = [(i, words("w", i, 97)) for i in range(200)] + [(i, words("r", i, 89) + " idiot" * (i % 4 > 0)) for i in range(200, 240)]
    found = rows(weak_labels.classify(spark.createDataFrame(made, "doc_id long, text string")))
    assert all(r.kept == (i < 200) for i, r in found.items() if i % 4 or i < 200)


def test_empty_tables(spark, docs):
    none, path = docs.where("false"), tokenizer_file("word_bpe_49k.json")
    for result in (packing.pack_documents(none, path), token_counts.count_tokens(none, path), near_duplicates.link_documents(none),
                   trie_encoding.encode_documents(none, path), repeated_text.remove_repeats(none), personal_data.redact_documents(none),
                   weak_labels.classify(none), license_scan.find_notices(none)):
        assert result.count() == 0
    vectors = nearest_vectors.usable(spark.createDataFrame([], "vec_id long, e array<double>"), "vec_id", "e")
    assert nearest_vectors.nearest(vectors, vectors).count() == 0


def test_known_labels_anchor_the_labellers():
    # The third labeller fires on good texts only, which votes alone can't tell; one that fires on bad texts stays telling.
    votes = {(0, None): 900, (4, None): 60, (32, None): 40}
    alone, anchored = (weak_labels.fit_labellers(votes | known) for known in ({}, {(0, 0.0): 90, (4, 0.0): 30, (32, 1.0): 10}))
    assert alone[4] > 0 and alone[32] > 0
    assert anchored[4] < 0 < anchored[32]


def test_estimated_labels_train_the_classifier(spark):
    # Made-up texts: known labels tell only of capitals, and words of a kind of their own stand beside insults in other texts.
    plain = [(i, " ".join(f"w{'abcdefghij'[(i * k) % 10] * 3}" for k in range(1, 40))) for i in range(200)]
    loud = [(i, "NOTHING BUT CAPITALS HERE " + "QRS " * (i % 3)) for i in range(200, 220)]
    insults = [(i, " ".join(f"w{'abcdefghij'[(i * k) % 10] * 3}" for k in range(1, 40)) + " idiot") for i in range(220, 260)]
    docs = spark.createDataFrame(plain + loud + insults, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in [*range(0, 100), *range(200, 220)]], "doc_id long, quality int, toxic int")
    fitted = []
    fit = weak_labels.fit_scorer
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(weak_labels, "fit_scorer", lambda estimated, known: fitted.append((estimated, known)) or fit(estimated, known))
        weak_labels.classify(docs, labels).count()
    (estimated, known), = fitted
    assert (len(estimated), sum(label > 0.5 for _, label in estimated)) == (140, 40)
    assert (len(known), sum(label for _, label in known)) == (120, 20)
