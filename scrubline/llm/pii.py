"""Find personal data: e-mail and network addresses, payment cards and phone numbers.

Strict formats are always reported. Generators with high recall also propose looser spans, which
may overlap; boosted trees judge each one by its format and context, and spans above a
calibrated threshold are added. The trees learn from strict spans rewritten into the looser
forms, whose check is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scrubline.llm.text import Taken, Work, map_texts

KINDS = ("email", "ip", "card", "phone")
MAX_DOCUMENTS = 5_000
MAX_PROPOSALS = 20_000
PRECISION = 0.98
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser forms: spelled-out e-mail signs, and any group of digits with the usual separators.
_LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]{1,63})+"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,4}(?:[.,:][0-9]{1,4}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00|\()?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])"),
}
_CUES = {"email": "mail contact write", "ip": "ip host server address", "card": "card visa credit payment", "phone": "phone tel call mobile fax"}


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def valid(kind: str, value: str) -> bool:
    """The strict check of a span that has the strict format."""
    if kind == "ip":
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in value.split(".")))
    if kind == "email":
        return True
    digits = re.sub("[^0-9]", "", value)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every '@' can belong to one address only, so each is looked at once, from its nearest left end."""
    least, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > least and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
        least = domain.end() if domain else at + 1
        at = text.find("@", least)


def strict_spans(text: str) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, whether the strict check holds), left to right within a kind."""
    found = [(a, b, "email", True) for a, b in _emails(text)]
    for kind, pattern in (("ip", _ADDRESS), ("card", _DIGITS), ("phone", _PHONE)):
        found += [(*m.span(), kind, valid(kind, m[0])) for m in pattern.finditer(text)]
    return found


def proposals(text: str) -> list[tuple[int, int, str]]:
    """Spans of all kinds from the loose generators; they may overlap."""
    if not re.search("[0-9]{2}|[(\\[](?:at|AT)[)\\]]", text):
        return []
    return [(*m.span(), kind) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]


def open_proposals(text: str, strict: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """The proposals that overlap none of the strict spans."""
    found = proposals(text)
    if not found:
        return []
    taken = Taken(len(text), strict)
    return [s for s in found if taken.is_free(s[0], s[1])]


def loosened(kind: str, value: str) -> list[str]:
    """A span of the strict format as people also write it."""
    if kind == "email":
        name, host = value.rsplit("@", 1)
        return [f"{name} [at] {host}", f"{name}(at){host.replace('.', ' (dot) ')}"]
    if kind == "ip":
        return [value.replace(".", ",")]
    if kind == "phone":
        return [value[1:], f"00{value[1:]}"]
    return [".".join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", value)))]


def features(text: str, begin: int, end: int, kind: str) -> list[int]:
    """Small whole numbers on a span's format and surroundings."""
    value, before = text[begin:end], text[max(begin - 40, 0) : begin].lower()
    groups = re.findall("[0-9]+", value)
    return [
        KINDS.index(kind), min(sum(map(len, groups)), 31), min(len(groups), 15), min(max(map(len, groups), default=0), 31),
        min(len(groups[0]) if groups else 0, 15), value.startswith("+"), "(" in value, value.count(" ") > 0, value.count("-") > 0, min(value.count("."), 7),
        value[:1] in "3456", any(c in before for c in _CUES[kind].split()), before[-1:].isspace() or not before, text[end : end + 1].isalnum(),
        valid(kind, re.sub("[,:]", ".", value)),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth. splits: (feature, limit) by level order; leaves: values by path."""

    start: float
    splits: np.ndarray
    leaves: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for splits, leaves in zip(self.splits, self.leaves, strict=True):
            at = np.zeros(len(x), int)
            while at.max(initial=0) < len(splits) and len(x):
                at = 2 * at + 1 + (x[rows, splits[at, 0]] > splits[at, 1])
            total += leaves[at - len(splits)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3) -> Trees:
    """Gradient boosting for yes or no answers on small whole numbers.

    The threshold is the lowest score from which on the share of right answers is at least
    PRECISION on rows held back from the trees; without such a score nothing is selected.
    """
    nothing = Trees(0.0, np.zeros((0, 1, 2), int), np.zeros((0, 2)), np.inf)
    held = np.arange(len(y)) % 4 == 3
    if len(y) < 40 or y[~held].all() or not y[~held].any():
        return nothing
    own, truth = x[~held], y[~held].astype(float)
    start = float(np.log(truth.mean() / (1 - truth.mean())))
    total, all_splits, all_leaves = np.full(len(own), start), [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        first, second = truth - p, p * (1 - p)
        at = np.zeros(len(own), int)
        splits = np.zeros((2**depth - 1, 2), int)
        for node in range(2**depth - 1):
            rows = np.flatnonzero(at == node)
            best = 0.0
            for f in range(own.shape[1]):
                g = np.cumsum(np.bincount(own[rows, f], first[rows], 32))
                h = np.cumsum(np.bincount(own[rows, f], second[rows], 32))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best + 1e-9:
                    best, splits[node] = gain.max(), (f, int(gain.argmax()))
            at[rows] = 2 * node + 1 + (own[rows, splits[node, 0]] > splits[node, 1])
        leaf = at - len(splits)
        leaves = rate * np.bincount(leaf, first, 2**depth) / (np.bincount(leaf, second, 2**depth) + 1)
        total += leaves[leaf]
        all_splits.append(splits)
        all_leaves.append(leaves)
    trees = Trees(start, np.array(all_splits), np.array(all_leaves), np.inf)
    scores = trees.score(x[held])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(scores[order]) != 0, True)
    good = np.flatnonzero((right >= PRECISION) & last)
    return Trees(start, trees.splits, trees.leaves, float(scores[order][good[-1]]) if len(good) else np.inf)


def fit_pii(sample: pd.DataFrame, max_proposals: int = MAX_PROPOSALS) -> Trees:
    """Train on the text column of a sample.

    Strict spans are rewritten into looser forms where they stand: those that pass their check are
    right answers, those that fail it wrong ones. So are all proposals of the text itself that no
    strict span explains. Texts are taken in random order until they have given max_proposals answers.
    """
    x, y = [], []
    for text in sample["text"].sample(frac=1, random_state=1):
        strict = strict_spans(text)
        for s in open_proposals(text, [(a, b) for a, b, _, passed in strict if passed]):
            x.append(features(text, *s))
            y.append(False)
        for begin, end, kind, passed in strict:
            before = text[max(begin - 60, 0) : begin]
            for value in loosened(kind, text[begin:end]):
                changed, stop = before + value + text[end : end + 20], len(before) + len(value)
                for s in open_proposals(changed, [(a, b) for a, b, _, good in strict_spans(changed) if good]):
                    if s[0] < stop and len(before) < s[1]:
                        x.append(features(changed, *s))
                        y.append(passed and s == (len(before), stop, kind))
        if len(x) >= max_proposals:
            break
    return fit_trees(np.array(x, int), np.array(y, bool))


def find_pii(text: str, trees: Trees) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Strict spans, and the selected proposals that overlap none of them; both by start and kind."""
    order = lambda x: (x[0], KINDS.index(x[2]))
    strict = sorted(((a, b, k) for a, b, k, passed in strict_spans(text) if passed), key=order)
    loose = open_proposals(text, [(a, b) for a, b, _ in strict])
    if not loose:
        return strict, []
    scores = trees.score(np.array([features(text, *s) for s in loose], int))
    added: list[tuple[int, int, str]] = []
    taken = Taken(len(text))
    for i in np.argsort(-scores, kind="stable"):
        begin, end, _ = loose[i]
        if scores[i] >= trees.threshold and taken.is_free(begin, end):
            added.append(loose[i])
            taken.take(begin, end)
    return strict, sorted(added, key=order)


def scan_pii(documents: DataFrame, trees: Trees, key: str = "doc_id") -> DataFrame:
    """key, strict and added spans (begin, end, kind; in characters) of every whole text. Null and empty texts have none."""
    shipped = documents.sparkSession.sparkContext.broadcast(trees)

    def start() -> Work:
        model = shipped.value

        def work(texts: list[str]) -> dict[str, list]:
            found = [find_pii(t, model) for t in texts]
            named = lambda spans: [{"begin": a, "end": b, "kind": k} for a, b, k in spans]
            return {"strict": [named(a) for a, _ in found], "added": [named(b) for _, b in found]}

        return work

    spans = "array<struct<begin: int, end: int, kind: string>>"
    return map_texts(documents, key, f"strict {spans}, added {spans}", start)
