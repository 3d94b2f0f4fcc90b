"""Corpus operators against plain versions of the same rules, on the smallest
tables and on odd rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import jobs
from vigil.llm.bpe import encode_texts
from vigil.llm.chat_format import PART, chat_digests, format_chats, read_trained, read_turns
from vigil.llm.decontaminate import contamination, find_passages, without_passages
from vigil.llm.language_id import BITS, ORDERS, codewords, identify, train_languages
from vigil.llm.licenses import NOTICES, TEXTS, license_texts, scan_licenses
from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.ngrams import hashed
from vigil.llm.quality_classifier import score_quality, train_quality
from vigil.llm.quality_rules import judge_quality
from vigil.llm.simhash import fingerprint, near_duplicates
from vigil.llm.url_filter import Rule, judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, key int, row int, text_ string"
LONG = " ".join(f"w{i}x{i % 7}" for i in range(30_000))
ODD = [None, "", " \t\n ", "one", "one two three", "same words " * 30, "same words " * 30, LONG, "a\x0bb\x0cc\r\nd\u00a0e É é",
       "Ends with a gap. \n\n", "\n\nStarts with one.", "\u4e2d\u6587 \U0001f600 mixed", "#*$%&|<> symbols"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 3 else "s", None, "x", i, i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def texts(spark, folder, odd):
    """Real and odd texts in one table with ids 0 and up, and as a dict."""
    given = [r["text"] for r in jobs.table(spark, folder, "documents").orderBy("doc_id").collect()]
    docs = documents(spark, [*given, *ODD]).cache()
    return docs, dict(enumerate([*given, *ODD]))


# Line dedup

def sentences(text):
    """Lines and sentences, each with the blank lines after it."""
    pieces = []
    for piece in re.split(r"(?<=\n)|(?<=[.!?] )", text or ""):
        if pieces and not piece.split("\n")[0].strip():
            pieces[-1] += piece
        else:
            pieces.append(piece)
    return pieces


PASSAGE = ("The first sentence of the passage has a number of words. Then a second one follows it with rather more of "
           "them than before. A third closes it for good. ")


def test_passages_stay_once_and_are_found_inside_paragraphs(spark):
    docs = documents(spark, ["Own start one. " + PASSAGE + "Own end one.", "Quite another beginning\n" + PASSAGE + "And end.",
                             "Nothing here repeats anything that was said before in this small table of texts.", PASSAGE * 2])
    got = {r["row"]["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert got[0]["kept_text"] == "Own start one. " + PASSAGE + "Own end one."
    assert got[1]["kept_text"] == "Quite another beginning\nAnd end."
    assert got[2]["n_removed"] == 0
    assert got[3]["kept_text"] == "" and got[3]["n_removed"] == 6


@pytest.mark.parametrize("passage", [
    "".join(f"item{i}\n" for i in range(60)), "".join(f"verse {i}\n \n\n" for i in range(30)),
    "".join(f"{i}\t{i * i}\t\tcell{i}\n" for i in range(20)), "".join(f"\u4e2d\u6587\u5b57{chr(0x4e00 + i)}\n" for i in range(15))])
def test_passages_of_short_lines_are_found(spark, passage):
    docs = documents(spark, ["Own start.\n" + passage + "Own end.", "\n\nAnother start.\n" + passage + "Another end."])
    got = {r["row"]["doc_id"]: r["kept_text"] for r in drop_repeated_lines(docs).collect()}
    assert got == {0: "Own start.\n" + passage + "Own end.", 1: "\n\nAnother start.\nAnother end."}


def test_every_repeated_passage_of_fifty_words_is_found(spark):
    def line(name, n):
        return " ".join(f"{name}x{i}" for i in range(n)) + "\n"
    passages = [passage for k in range(20) for passage in (line(f"a{k}", 50), line(f"b{k}", 40) + line(f"c{k}", 15), line(f"d{k}", 30) + line(f"e{k}", 20))]
    docs = documents(spark, [line(f"{side}{k}", 25) + passage + line(f"{side}end{k}", 25) for side in ("left", "right") for k, passage in enumerate(passages)])
    got = {r["row"]["doc_id"]: r["kept_text"] for r in drop_repeated_lines(docs).collect()}
    for k, passage in enumerate(passages):
        assert passage in got[k]
        assert got[len(passages) + k] == line(f"right{k}", 25) + line(f"rightend{k}", 25)


def test_line_dedup_deletes_exactly_the_later_runs(texts):
    docs, given = texts
    runs, gone = {}, {doc: set() for doc in given}
    for doc, text in given.items():
        norm = [x.strip(" \t\r\n").lower() for x in sentences(text)]
        words = [len(re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\s\u3040-\u30ff\u4e00-\u9fff]+", x)) for x in norm]
        for i in range(len(norm)):
            ahead = next((n for n in range(1, len(norm) - i + 1) if sum(words[i:i + n]) >= 20), None)
            behind = next((n for n in range(1, i + 2) if sum(words[i + 1 - n:i + 1]) >= 20), None)
            for first, size in ((i, ahead), (i + 1 - (behind or 0), behind)):
                if size:
                    runs.setdefault(tuple(norm[first:first + size]), set()).add((doc, first))
    for run, places in runs.items():
        for doc, first in places - {min(places)}:
            gone[doc].update(range(first, first + len(run)))
    found = {r["row"]["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert len(found) == len(given)
    total = missed = 0
    for doc, text in given.items():
        lines, row = sentences(text), found[doc]
        if not gone[doc]:
            assert row["kept_text"] == text
        total, missed = total + len(gone[doc]), missed + len(gone[doc]) - row["n_removed"]
        assert row["n_removed"] <= len(gone[doc])
        if row["n_removed"] == len(gone[doc]) and text:
            assert row["kept_text"] == "".join(x for i, x in enumerate(lines) if i not in gone[doc])
    assert total > 50 and missed <= 0.1 * total  # runs shorter than a window may be missed


# Chat formatting

def test_chats_read_back_exactly(spark):
    # Made-up turns that hold markup, escapes and nothing.
    turns = [(1, 0, "user", "a <|end|> b \\ <\\|turn|> \\\\|"), (1, 1, "assistant", "<|<|says|>\\"), (1, 2, "assistant", None),
             (2, None, None, "x"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice"), (None, 0, "user<|says|>", "\n"),
             (4, 0, "assistant", LONG)]
    got = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {t[0] for t in turns}:
        own = [t for t in turns if t[0] == conv]
        trained = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(trained), sha(trained))


def test_neighbouring_parts_cannot_forge_a_marker(spark):
    # Markers cut in two at every place, as texts of neighbouring parts.
    cuts = [(m[:i], m[i:]) for m in ("<|turn|>", "<|says|>", "<|end|>", "<|image|>", "<\\;|end|>") for i in range(len(m) + 1)]
    part = dict.fromkeys(["kind", "text", "ref", "width", "height", "seconds", "pages"])
    rows = [(i, 0, "assistant", [tuple((part | {"kind": "text", "text": t}).values()) for t in cut]) for i, cut in enumerate(cuts)]
    docs = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>"))
    got = docs.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_trained(F.col("formatted"), F.col("loss_spans"))).collect()
    assert {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in got} == {i: ([("assistant", a + b)], a + b) for i, (a, b) in enumerate(cuts)}


def test_attachments_become_ordered_placeholders(spark):
    part = dict.fromkeys(["kind", "text", "ref", "width", "height", "seconds", "pages"])
    parts = [part | {"kind": "text", "text": "See "}, part | {"kind": "image", "ref": "a.png", "width": 700, "height": 100},
             part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"kind": "document", "ref": None, "pages": 3}, part]
    rows = spark.createDataFrame([(1, 0, "user", [tuple(p.values()) for p in parts]), (1, 1, "assistant", None)],
                                 f"conv_id long, turn long, role string, parts array<{PART}>")
    got = format_chats(rows).first()
    assert got["formatted"] == ("<|turn|>user<|says|>See <|image|><|audio|><|document|><|end|>"
                                "<|turn|>assistant<|says|><|end|>")
    assert [(a["kind"], a["ref"], a["n_tokens"]) for a in got["attachments"]] == [
        ("image", "a.png", 3 * 144), ("audio", "b.wav", 25), ("document", None, 3 * 512)]


# Quality classifier and language identification

def test_quality_is_learnt(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = jobs.quality_scores(spark, path).join(jobs.table(spark, path, "labels"), "doc_id").filter("held_out").collect()
    good = [r["predicted"] for r in got if r["quality"] == 1]
    bad = [r["predicted"] for r in got if r["quality"] == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_quality_of_odd_texts_and_without_labels(spark, odd):
    labels = spark.createDataFrame([(3, None)], "doc_id long, quality int")
    got = score_quality(odd, train_quality(odd, labels), ["doc_id"]).collect()
    assert len(got) == len(ODD) and all(r["score"] == pytest.approx(0.5) for r in got)


def test_languages_are_told_apart(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = jobs.languages(spark, path).join(jobs.table(spark, path, "documents").select("doc_id", "lang"), "doc_id").filter(
        "held_out AND lang IS NOT NULL").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.97 * len(got)


def test_language_of_odd_texts(spark, odd):
    got = {r["doc_id"]: r for r in identify(odd, train_languages(odd), ["doc_id"]).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {0, 1, 2}
    model = train_languages(odd)
    assert [model.predict(t)[0] for t in ("\u00b2", "\u00bd \u2167", "_1 \u0662", "\u00aa", "\u4e2d", "3 e")] == ["und"] * 3 + ["en"] * 3
    assert train_languages(odd.limit(0)).predict("text") == ("und", 0.0, False)


def test_predictions_follow_from_counts_of_all_ngrams(spark):
    """A plain restatement: per bit of the codewords, the mean log-odds of a text's n-grams."""
    texts = [("abab abba", "x"), ("baab", "x"), ("cdcd dc", "y"), ("abcd efef", "z"), ("fefe \u00e9", "z")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")

    counts = {lang: Counter() for lang in "xyz"}
    for text, lang in texts:
        counts[lang].update(g for part in hashed(text.encode(), ORDERS, BITS) for g in part.tolist())
    total = {lang: sum(c.values()) + 2 ** BITS for lang, c in counts.items()}
    model = train_languages(docs)
    for text in ("ab ba", "dcdc", "efe ab", "zzz", "ab cd"):
        found = [g for part in hashed(text.encode(), ORDERS, BITS) for g in part.tolist()]
        losses = []
        for code in codewords(3):
            loss = 0.0
            for bit, wanted in enumerate(code):
                ones, rest = ([lang for lang, c in zip("xyz", codewords(3)) if (c[bit] > 0) == side] for side in (True, False))
                odds = [math.log(sum((counts[k][g] + 1) / total[k] for k in ones) / len(ones))
                        - math.log(sum((counts[k][g] + 1) / total[k] for k in rest) / len(rest)) for g in found]
                loss += math.log1p(math.exp(-wanted * 12 * sum(odds) / len(odds)))
            losses.append(loss)
        shares = sorted(((math.exp(-x) / sum(math.exp(-y) for y in losses), lang) for x, lang in zip(losses, "xyz")), reverse=True)
        lang, score, ambiguous = model.predict(text)
        assert lang == shares[0][1] and score == pytest.approx(shares[0][0], abs=1e-3)
        assert ambiguous == (shares[1][0] > 0.5 * shares[0][0])


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12])
def test_codewords_differ(n):
    assert len({tuple(c) for c in codewords(n)}) == n


# SimHash

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    """Smallest id reachable over links, by comparing every pair."""
    root = {d: d for d in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_simhash_groups_equal_all_pairs(texts):
    docs, given = texts
    prints = {d: plain_fingerprint(t) for d, t in given.items()}
    assert all(fingerprint(t, 4) == prints[d] for d, t in given.items())
    for distance in (4, 6):
        got = near_duplicates(docs, distance=distance).collect()
        assert {r["doc"]: r["print"] % 2**64 for r in got} == prints
        assert {r["doc"]: r["component"] for r in got} == groups_of(prints, distance)


def test_simhash_links_chains_and_large_groups(spark):
    from vigil.llm.simhash import components, linked
    base, chain = 0x0123456789ABCDEF, [0]
    for i in range(12):  # each three bits from the one before
        chain.append(chain[-1] ^ (0b111 << 3 * i))
    near = [base ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)]
    prints = dict(enumerate([*chain, *near]))
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()], "print long, node long")
    links = linked(rows, 4)
    assert links.count() < 40 * len(prints)
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got | {0: 0, 13: 13} == {i: 0 if i < 13 else 13 for i in prints}


# URL filters

def test_urls(spark):
    urls = {"https://WWW.example.com/en/a?q": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
            "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
            "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "x://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"), "http://a.net": ("a.net", "", None, "allow"),
            "http://a.net?x=/fr/": ("a.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
            "http://a/b://c.net/fr/": ("a", "/b://c.net/fr/", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls)))], "page_id long, url string")
    got = judge_urls(pages, jobs.URL_RULES).collect()
    assert len(got) == len(urls) + 1
    assert {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(urls.values()))


@pytest.mark.parametrize("copied", [0, 1000])
def test_any_number_of_rules_equals_trying_each(spark, copied):
    hosts = ["a.com", "b.a.com", "x.b.a.com", "c.org", "-.net", "b.com"]
    paths = ["/", "/x", "/x/", "/x/y", "/yy/x", "/-/"]
    rules = [Rule("block" if (i + j) % 3 else "allow", h, p) for i, h in enumerate(hosts) for j, p in enumerate(paths) if (i * j) % 4 != 1]
    urls = [f"http://{h}{p}z" for h in [*hosts, "ab.a.com", "a.comb"] for p in paths] + ["http://a.com", None]
    got = judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules, copied=copied).collect()
    assert len(got) == len(urls)
    for row in got:
        fits = [(len(r.host + r.path), r.verdict, r.host + r.path) for r in rules
                if (row["host"] == r.host or row["host"].endswith("." + r.host)) and row["path"].startswith(r.path)]
        assert (row["verdict"], row["rule"]) == (max(fits)[1:] if fits else ("allow", None))


def test_url_patterns_with_gaps_and_without_tokens(spark):
    pages = spark.createDataFrame([(0, "http://a.org/x/12/ad"), (1, "http://a.org/y"), (2, "http://b.org/-")], "page_id long, url string")
    got = judge_urls(pages, [Rule("block", "a.org", "/x/*/ad"), Rule("block", "b.org", "/-")]).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {0: "block", 1: "allow", 2: "block"}
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


# Benchmark decontamination

def test_contamination_equals_a_plain_search(spark, folder, texts):
    docs, given = texts
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(r["item_id"], r["text"]) for r in jobs.table(spark, folder, "benchmark").collect()]
    items += [(9001, "One, two"), (9002, None), (9003, "..."), (9004, LONG[600:900]), (10, "one two")]
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    got = {r["doc_id"]: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    hit_docs = 0
    for doc, text in given.items():
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        hit_docs += bool(hit)
        assert tuple(got[doc]) == (doc, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))
    assert hit_docs > 2


def test_passages_are_cut_out(spark):
    docs = documents(spark, ["(Keep) this, one TWO three four - and this.", "One two three four", "  one two three four five"])
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    got = find_passages(docs, items).select("row.doc_id", without_passages(F.col("row.text"), F.col("hit")).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {0: "(Keep) this, and this.", 1: "", 2: "  five"}


# Quality rules

def test_quality_counts(texts):
    docs, given = texts
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for doc, text in given.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(got[doc])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and got[doc]["kept"])


def test_documents_of_boilerplate_are_rejected_per_host(spark):
    menu = "Home and news and sport and weather and travel and food and more of all that we have here"
    rows = [(i, f"{menu} to read\nOwn words {i}", "busy") for i in range(25)] + [(100, f"{menu} to read\nOwn words", "calm")]
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, kept in got.items() if kept] == [100]


def test_common_lines_are_taken_out_of_the_text(spark):
    own = " ".join(f"own{i}" for i in range(30))
    rows = [(i, f"Home | News\n\n{own} {i}\n  home | NEWS\nend {i}", "busy") for i in range(21)]
    rows += [(100, f"Home | News\n{own}", "calm"), (101, None, "busy"), (102, "Home | News", "busy")]
    got = {r["doc_id"]: r["kept_text"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"\n{own} {i}\nend {i}" for i in range(21)} | {100: f"Home | News\n{own}", 101: None, 102: ""}


def test_copies_of_a_page_count_as_documents_of_their_host(spark):
    page = " ".join(f"login{i}" for i in range(30))
    rows = [(i, page, "many") for i in range(21)] + [(100 + i, page, "few") for i in range(20)] + [(200, page, "one")] * 30
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(r["kept"] == (r["doc_id"] >= 100) for r in got)


# BPE


def test_common_lines_go_from_every_text_and_all_other_lines_stay_in_place(spark):
    menu, own = ["Home | About us", "", "  Contact  "], [f"line {k} of a long own text" for k in range(20_000)]
    texts = {i: "\n".join([menu[0], f"own {i}", menu[1], menu[2].upper(), f"end {i}", menu[0]]) for i in range(30)}
    texts[30] = "\n".join(line for o in own for line in (o, menu[0]))
    rows = [(i, t, "one host") for i, t in texts.items()]
    got = {r["doc_id"]: r["kept_text"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"own {i}\n\nend {i}" for i in range(30)} | {30: "\n".join(own)}


def test_tokens_equal_the_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    docs, given = texts
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    ids = {r["doc_id"]: r["ids"] for r in encode_texts(docs, jobs.vocabulary()).collect()}
    digests = {r["doc_id"]: tuple(r)[1:] for r in encode_texts(docs, jobs.vocabulary(), digests=True).collect()}
    for doc, text in given.items():
        expected = coder.encode(text or "", add_special_tokens=False).ids
        assert ids[doc] == expected
        assert digests[doc] == (len(expected), sha(",".join(map(str, expected))), sha(text or ""))


def test_every_character_and_special_tokens():
    from vigil.llm.bpe import BytePairCoder
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    coder = BytePairCoder(jobs.vocabulary())
    strange = ["".join(map(chr, range(0x3000))), " ".join(f"a{chr(i)}b" for i in range(0xE000, 0x11000)), "a<|endoftext|> b<|endoftext|>",
               "aaaaaaa" * 99, " " * 999, "\r\n\t \n x", "It's we'LL they're"]
    for text, ids in zip(strange, coder.encode(strange), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text


# Licences

def test_licences_are_found_in_any_spelling(spark):
    texts = [f"Intro\n{NOTICES[0][1].upper()}\nmore", "released under the MIT licence", "Copyright (c) 2020 Someone\n\n" + TEXTS[0][1],
             "A text about the MIT License.", None, "Licensed under CC BY-NC v4.0!\nLicensed under CC BY 4.0"]
    got = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: (["Apache-2.0"], 1, None), 1: (["MIT"], 1, "MIT"), 2: (["MIT"], 1, "MIT"), 3: ([], 0, None),
                   4: ([], 0, None), 5: (["CC-BY-4.0", "CC-BY-NC-4.0"], 2, None)}


def test_licences_equal_a_look_up_line_by_line(spark):
    """A plain restatement on made-up licences without special spellings."""
    known = {"the first made up notice": "A", "a second one": "B", "a text in\ntwo lines": "C"}

    def plain(text):
        return " ".join(re.findall("[a-z]+", text.lower()))

    table = {plain(t): name for t, name in known.items()}
    texts = ["A second one!\nnothing\nThe FIRST made-up notice.", "a second\none", "A text in\ntwo lines", "x\n\nA text in\ntwo lines\n\ny",
             "see a second one", "", "a second one\na SECOND one"]
    listed = spark.createDataFrame([(name, t) for t, name in known.items()], "license string, text string")
    for row in scan_licenses(documents(spark, texts), listed).collect():
        text = texts[row["doc_id"]]
        parts = {plain(p) for p in [*text.split("\n"), *re.split(r"\n ?\n", text)]}
        whole = table.get(plain(text))
        assert row["whole_license"] == whole
        assert row["licenses"] == ([whole] if whole else sorted(table[p] for p in parts if p in table))


def test_full_licences_and_file_headers_are_found(spark):
    full = license_texts()
    bsd = next(text for name, text in full if name == "BSD-3-Clause")
    bsd = bsd.replace("the University", "Some Company").replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT OWNER OR")
    header = """/*
 * Copyright 2020 Someone
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
package some.thing;"""
    cases = [*((text, [name], name) for name, text in full), ("ISC License\n\nCopyright (c) 2020 Someone\n\n" + TEXTS[1][1], ["ISC"], "ISC"),
             ("BSD 3-Clause License\n\nCopyright (c) 2020, Someone\n" + bsd, ["BSD-3-Clause"], "BSD-3-Clause"), (header, ["Apache-2.0"], None),
             (header.replace(" *", "#").replace("2020 Someone\n#", "2020 Someone"), ["Apache-2.0"], None)]
    got = {r["doc_id"]: (r["licenses"], r["whole_license"]) for r in scan_licenses(documents(spark, [c[0] for c in cases])).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}


# Empty tables and the whole pipeline

def test_empty_tables_give_empty_results(spark, odd):
    none = odd.limit(0)
    model, tongues = train_quality(none, spark.createDataFrame([], "doc_id long, quality int")), train_languages(none)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (drop_repeated_lines(none), near_duplicates(none), find_passages(none, items), judge_quality(none),
                   encode_texts(none, jobs.vocabulary()), scan_licenses(none), score_quality(none, model, ["doc_id"]),
                   identify(none, tongues, ["doc_id"]), judge_urls(none.selectExpr("doc_id page_id", "text url"), jobs.URL_RULES)):
        assert result.count() == 0
    assert find_passages(odd, items).filter("size(hit) > 0").count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, folder):
    import corpus_pipeline
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns and 0.6 * docs.count() <= after.count() <= docs.count()
        docs = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_one_row_of_every_near_duplicate_group_stays(spark):
    import corpus_pipeline
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in ("sun", "moon", "star", "sky"))
    rows = [(None, one), (None, two), (7, two), (5, three), (5, four), (3, three), (9, "rain " + LONG), (9, "rain " + LONG), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, one), (7, two), (3, three), (5, four), (9, "rain " + LONG), (None, None)], key=repr)
