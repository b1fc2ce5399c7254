"""Personal data in texts: format rules, and further spans chosen by boosted trees.

Rules find well-formed e-mail addresses, IP addresses, card numbers and phone numbers. Generous generators propose more
spans, among them secrets and numbers in other formats. Boosted one-split trees score these by format and context. They
are trained on a bounded sample of the candidates about which there is evidence: a rule or a name such as `token` or
`phone` in front speaks for personal data, a failed card checksum or a name such as `order` against it. Others are left
out of the training, not taken for harmless. The threshold is the lowest that keeps the wanted precision on a held-out
third. Null and empty texts hold no spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "number")
#: The last branch of the first two skips a run of characters that begins no match, so that long runs cost linear time.
EMAIL = re.compile(r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]++")
IP = re.compile(r"([0-9]++(?:\.[0-9]+){3})|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])")
SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}(?![A-Za-z0-9_+/-])")
#: Words that say what follows: credentials, phone numbers, other personal numbers, and numbers of things.
CREDENTIAL = r"token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key"
TELEPHONE = r"tel|telephone|telefon|phone|mobile|call|fax"
PERSONAL = r"ssn|social security|tax id|passport|iban|konto|account|card"
THING = r"order|invoice|isbn|issn|version|build|sku|item|ticket|commit|sha|serial|article"
AFTER_NAME = r"(?: number| no| nr)?\.?[\"']?\s*[:=#]?\s*[\"']?"
ASSIGNED = re.compile(rf"(?:{CREDENTIAL})[\"']?\s*[:=]\s*[\"']?$", re.I)
PHONE_NAME, PERSONAL_NAME, THING_NAME = (re.compile(rf"(?<![a-z])(?:{names}){AFTER_NAME}$", re.I) for names in (TELEPHONE, PERSONAL, THING))
VALUE = re.compile(rf"(?:{CREDENTIAL})[\"']?\s*[:=]\s*[\"']?([^\s\"',;]{{6,}})", re.I)
SAMPLE, TREES, PRECISION, CONTEXT = 4000, 60, 0.98, 32
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Well-formed spans by kind and start."""
    out = []
    if "@" in text:
        out += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    out += [("ip", *m.span()) for m in IP.finditer(text)
            if m[1] and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[1].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def number_kind(part: str, before: str) -> str:
    digits = re.sub("[^0-9]", "", part)
    if part.startswith(("+", "(")) or PHONE_NAME.search(before):
        return "phone"
    return "card" if len(digits) >= 13 else "number"


def candidates(text: str) -> list[Span]:
    """Spans that may hold personal data; they can overlap."""
    out = [(number_kind(m[0], text[max(0, m.start() - CONTEXT):m.start()]), *m.span()) for m in NUMBER.finditer(text)]
    values = {m.span(1) for m in VALUE.finditer(text)}
    values |= {m.span() for m in SECRET.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])}
    return out + [("secret", *span) for span in sorted(values)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate; the first two say whether a name in front speaks for or against personal data."""
    part, before, after = text[span[1]:span[2]], text[max(0, span[1] - CONTEXT):span[1]], text[span[2]:span[2] + 1]
    digits = re.sub("[^0-9]", "", part)
    counts = np.array(list(Counter(part).values())) / len(part)
    named = any(name.search(before) for name in (ASSIGNED, PHONE_NAME, PERSONAL_NAME))
    return [named, bool(THING_NAME.search(before)), len(part), len(digits), len(digits) / len(part), len(re.findall("[ ().-]", part)),
            part.startswith("+"), float(-(counts * np.log2(counts)).sum()), luhn(digits) if digits else 0,
            len(set(part.lower()) - set("0123456789abcdef")), before.endswith(('"', "'")), after in ('"', "'")]


def evidence(span: Span, ruled: list[Span], x: list[float]) -> float | None:
    """1 for personal data, 0 for none, None where nothing tells."""
    if x[0] or any(a < span[2] and span[1] < b for _, a, b in ruled):
        return 1.0
    return 0.0 if x[1] or span[0] == "card" else None


class BoostedTrees:
    """Logistic boosting of one-split trees with a threshold set on held-out rows."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees, self.threshold = [], math.inf
        held = np.arange(len(y)) % 3 == 0
        train, target = x[~held], y[~held]
        if not len(target) or target.min() == target.max():
            return
        score = np.zeros(len(target))
        splits = [(f, t) for f in range(x.shape[1]) for t in np.unique(np.quantile(train[:, f], np.linspace(0, 1, 17)))[:-1]]
        sides = np.array([train[:, f] > t for f, t in splits])
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            g, h = target - p, p * (1 - p)
            right_g, right_h = sides @ g, sides @ h
            left_g, left_h = g.sum() - right_g, h.sum() - right_h
            best = int(np.argmax(right_g ** 2 / (right_h + 1) + left_g ** 2 / (left_h + 1)))
            low, high = 0.3 * left_g[best] / (left_h[best] + 1), 0.3 * right_g[best] / (right_h[best] + 1)
            self.trees.append((*splits[best], low, high))
            score += np.where(sides[best], high, low)
        scores = self.score(x[held])
        order = np.argsort(-scores)
        precision = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        if len(enough):
            self.threshold = max(0.0, float(scores[order][enough[-1]]))

    def score(self, x: np.ndarray) -> np.ndarray:
        return sum((np.where(x[:, f] > t, high, low) for f, t, low, high in self.trees), np.zeros(len(x)))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Train on the candidates as found, and as they would count behind a name for and against personal data.

    So the trees learn what names say about any format, also where a corpus shows names with few formats only.
    """
    named, thing = x.copy(), x.copy()
    named[:, :2], thing[:, :2] = (1, 0), (0, 1)
    return BoostedTrees(np.vstack([x, named, thing]), np.concatenate([y, np.ones(len(y)), np.zeros(len(y))]))


def fit_candidates(docs: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Train on the `sample` candidates with the smallest hashes among those of all documents that have evidence."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
                if found := candidates(text):
                    ruled = rule_spans(text)
                    for s in found:
                        x = features(text, s)
                        if (y := evidence(s, ruled, x)) is not None:
                            rows.append((doc, s[1], x, y))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "x", "y"])

    found = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, start long, x array<double>, y double")
    rows = found.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(sample).select("x", "y").collect()
    x = np.array([r["x"] for r in rows], float) if rows else np.empty((0, 2))
    return fit_trees(x, np.array([r["y"] for r in rows], float))


def find_spans(text: str, model: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and all spans with those that the model adds outside of them, by kind and start.

    Candidates with evidence against them are left alone.
    """
    ruled = rule_spans(text)
    free = [s for s in candidates(text) if all(s[2] <= a or b <= s[1] for _, a, b in ruled)]
    described = [(s, x) for s in free if evidence(s, [], x := features(text, s)) != 0]
    if not described:
        return ruled, ruled
    free, scores = [s for s, _ in described], model.score(np.array([x for _, x in described], float))
    added: list[Span] = []
    for k in np.argsort(-scores, kind="stable"):
        if scores[k] >= model.threshold and all(free[k][2] <= a or b <= free[k][1] for _, a, b in added):
            added.append(free[k])
    return ruled, sorted(ruled + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """Put the kind in the place of each span; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """doc_id, counts of the rules' spans, their digest, all spans as `kind:start:end`, and the redacted text."""
    model = fit_candidates(docs)

    def shown(spans: list[Span]) -> str:
        return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
                ruled, spans = find_spans(text, model)
                counts = Counter(s[0] for s in ruled)
                rows.append((doc, *(counts[k] for k in KINDS[:4]), hashlib.sha256(shown(ruled).encode()).hexdigest(),
                             shown(spans), redact(text, spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans", "redacted"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, redacted string")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return redact_documents(read_table(spark, base_dir, "documents")).drop("redacted")
