"""Filter audit, fill-in-the-middle and passage removal against plain versions
of the same rules, on the smallest tables and on rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import pytest

from vigil.llm import fill_middle, jobs
from vigil.llm.fill_middle import fill_in_middle
from vigil.llm.filter_audit import audit_orders, failure_masks
from vigil.llm.substring_dedup import drop_repeated_passages

#: Columns that the operators also use inside, with other meanings.
DOCS = "doc_id long, text string, lang string, id int, mask string, digest string, part string, key string, places int, n int, at int"
LABELS = "doc_id long, quality int, toxic int, id int, good string"
LONG = " ".join(f"w{i}x{i % 7}" for i in range(40_000))
PASSAGE = " ".join(f"shared{i}" for i in range(40))
ODD = [None, "", " \t\n ", "one", "LOUD WORDS " * 60, "same words " * 60, LONG, LONG, "a\x0bb\x0cc\r\nd e É é", "cut <M> here " * 9,
       "before it " + PASSAGE + " after it", PASSAGE.replace(" ", "\n"), "x " * 36, "y " * 35, "中文 \U0001f600 mixed é",
       " ".join(f"shared{i}" for i in range(4, 38)), "own " + " ".join(f"shared{i}" for i in range(3, 38)), "5% of # | &"]
WORDS = re.compile("[^\x20\x09-\x0d]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "m", "d", "p", "k", 2, 3, 4) for i, t, lang in rows], DOCS)


@pytest.fixture(scope="module")
def texts(spark, data_root):
    """Rows (doc_id, text, lang): real texts, then odd ones."""
    real = [(r["doc_id"], r["text"], r["lang"]) for r in jobs.table(spark, f"{data_root}/sf0.001", "documents").collect()]
    return real + [(100_000 + i, t, [None, "en", ""][i % 3]) for i, t in enumerate(ODD)]


# Filter audit

def plain_audit(rows, labels):
    """Walks every document through every order of the filters."""
    smallest, cells, out = {}, [], Counter()
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = WORDS.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and smallest[text] < i}
        cells.append((lang or "", fails, *labels.get(i, (0, 0))))
    for part, fails, good, toxic in cells:
        for order in map("".join, permutations("ABCDE")):
            present = True
            for step, f in enumerate(order, 1):
                at = (part, order, step)
                hit = present and fails[f]
                out[at, "removed"] += hit
                out[at, "redundant"] += fails[f] and not present
                out[at, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                out[at, "good_lost"] += hit and good
                out[at, "toxic_lost"] += hit and toxic
                out[part, f] += hit
                present = present and not fails[f]
                out[at, "kept"] += present
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    parts = {c[0] for c in cells}
    return {(p, o, s): (*(out[(p, o, s), n] for n in names), out[p, o[s - 1]])
            for p in parts for o in map("".join, permutations("ABCDE")) for s in range(1, 6)}


def audited(spark, rows, labels):
    given = spark.createDataFrame([(i, q, t, 5, "g") for i, q, t in labels], LABELS)
    found = audit_orders(failure_masks(documents(spark, rows), given)).collect()
    result = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(result) == len(found)
    return result


def test_every_order_is_audited_like_walking_each_document_through_it(spark, texts):
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _, _ in texts if i % 3]
    assert audited(spark, texts, labels) == plain_audit(texts, {i: (q, t) for i, q, t in labels})


def test_copies_without_an_id_or_under_one_id_are_no_later_copies(spark):
    rows = [(None, "same", "en"), (7, "same", "en"), (7, "same", "en"), (9, "same", "en"), (3, "other", None)]
    labels = [(9, 1, 0), (9, None, 1), (None, 1, 1)]
    assert audited(spark, rows, labels) == plain_audit(rows, {9: (1, 1)})
    assert audited(spark, [], labels) == {}


# Fill in the middle

def plain_middle(i, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_arranged_by_rule_and_come_back_whole(spark, texts):
    rows = [*texts, (None, "no id but some words", "en"), (None, None, None)]
    docs = documents(spark, rows)
    expected = Counter((i, *plain_middle(i, t)) for i, t, _ in rows)
    assert Counter(tuple(r) for r in fill_in_middle(docs).collect()) == expected
    digests = Counter(tuple(r) for r in fill_in_middle(docs, digests=True).collect())
    assert digests == Counter((i, *(m := plain_middle(i, t))[:4], sha(m[4]), sha(t or "")) for i, t, _ in rows)
    assert {r[2] for r in digests} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_neighbours_of_a_sentinel_do_not_hide_it():
    for text in (b"<P", b"P><", b"<<M", b">S>", b"<S<M<P"):
        for form in fill_middle.FORMS:
            for a in range(len(text) + 1):
                for b in range(a, len(text) + 1):
                    parts = fill_middle.cut((memoryview(text), 0, len(text)), (a, b))
                    output = fill_middle.joined(fill_middle.arrange(parts, form))
                    assert fill_middle.joined(fill_middle.restore(output, form)) == text


# Repeated passages

def plain_passages(rows, size):
    split = [WORDS.findall(t or "") for _, t, _ in rows]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = Counter()
    for (i, _, _), w in zip(rows, split):
        gone = {k for at in range(len(w) - size + 1) if seen[tuple(w[at:at + size])] > 1 for k in range(at, at + size)}
        out[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("size", [35, 2, 1])
def test_words_under_repeated_windows_go_and_no_others(spark, texts, size):
    rows = [*texts, (5, "shared id " + PASSAGE, None), (5, "a row twice " * 2, None), (5, "a row twice " * 2, None), (None, PASSAGE, None)]
    found = drop_repeated_passages(documents(spark, rows), size=size)
    assert Counter(tuple(r) for r in found.collect()) == plain_passages(rows, size)


def test_a_sketch_that_is_far_too_small_changes_nothing(spark, texts):
    found = drop_repeated_passages(documents(spark, texts), digests=True, max_bits=64)
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        {(*k[:3], sha(k[3])): n for k, n in plain_passages(texts, 35).items()})


def test_tables_without_windows_stay_as_they_are(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
    rows = [(1, None, None), (2, "a few words", None), (3, "a few words", None)]
    assert Counter(tuple(r) for r in drop_repeated_passages(documents(spark, rows)).collect()) == plain_passages(rows, 35)
