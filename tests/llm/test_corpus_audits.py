"""The queries on shared lines, sources and filters against plain Python, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from scrubline.llm import queries, source_divergence

WORDS = "river stone house night walking slowly Größe 漢字 ÇA light bread Evening talking people old paved don't x1 7".split()
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    notice = "This made-up notice stands below very many pages"
    shared = [notice, f"\t {notice.upper()}\r", "  another line that a handful of the texts have in common  ", "short line", "漢" * 40, "é" * 39]
    made = [None, "", "\n", "\n\n", notice, f"{notice}\n{notice}", "A B C", "#" * 50, " \t\v\f"]
    for i in range(160):
        lines = [" ".join(rng.choices(WORDS, k=rng.choice([3, 12, 70]))) for _ in range(rng.randrange(1, 5))]
        lines += rng.choices(shared, k=rng.randrange(3))
        rng.shuffle(lines)
        made.append("\n".join(lines))
    made += made[20:40]
    made.append(" ".join(f"w{i}" for i in range(30_000)) + "\n" + notice)
    ids = rng.sample(range(10_000), len(made))
    return [(i, t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "a", "b", "ç", None]), 0, "x") for i, t in zip(ids, made, strict=True)] + [(20_000, "...", "xx", "a", 0, "x"), (20_001, "no", "xx", "b", 0, "x")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """The rows as tables, with extra columns that the jobs use as names of their own."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mask long, line string").repartition(5).write.parquet(f"{path}/documents.parquet")
    rng = random.Random(6)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in rows if r[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    return path, empty, {i: (q, t) for i, q, t in labels}


def test_shared_lines_stay_in_one_document(spark, rows, folder):
    def key(line):
        core = line.strip(" \t\n\v\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), core) if len(core) >= 40 else None

    holders = {}
    for i, text, *_ in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {None}:
            holders.setdefault(k, []).append(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (k := key(x)) or len(holders[k]) < 5 or i == max(holders[k])]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.texts_without_shared_lines(spark, folder[0]).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 50
    assert queries.texts_without_shared_lines(spark, folder[1]).count() == 0


def test_filters_in_every_order(spark, rows, folder):
    first = {}
    for i, text, *_ in sorted(rows):
        first.setdefault(text or "", i)
    fails, labels = {}, folder[2]
    for i, text, lang, *_ in rows:
        text = text or ""
        words = SPACES.findall(text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] != i}
        fails[i] = (lang or "", {f for f, bad in tests.items() if bad})
    want, shapley = {}, Counter()
    for part in {p for p, _ in fails.values()}:
        for order in permutations("ABCDE"):
            left = {i: f for i, (p, f) in fails.items() if p == part}
            whole = dict(left)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left.items() if name in f]
                good, toxic = (sum(labels.get(i, (0, 0))[j] == 1 for i in gone) for j in (0, 1))
                all_failing = sum(name in f for f in whole.values())
                left = {i: f for i, f in left.items() if name not in f}
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), all_failing - len(gone), sum(f == {name} for f in whole.values()), good, toxic]
    for (part, order, step), x in want.items():
        x.append(shapley[part, order[step - 1]])
    got = queries.filter_interactions(spark, folder[0]).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want and len(got) == len(want)
    assert queries.filter_interactions(spark, folder[1]).count() == 0


@pytest.mark.parametrize("block", [7, 4096])
def test_sources_against_all_pairs(spark, rows, folder, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    counts, documents = {}, {}
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    want = set()
    for lang, groups in counts.items():
        kept = {t for t, n in documents[lang].items() if n >= 3}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p = {s: share(c) for s, c in groups.items()}
        q = share(sum(groups.values(), Counter()))
        gain = lambda a, b: (a - b) * (a - b) // b
        for s in groups:
            pairs = [(-sum(gain(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            best = [(-gain(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:200])):
                want |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    got = queries.source_differences(spark, folder[0]).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert queries.source_differences(spark, folder[1]).count() == 0
