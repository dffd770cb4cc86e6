"""Quality rules, licenses, repeated lines and secrets against plain computations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from pagefold.llm import license_scan, line_dedup, quality_ledger, secret_scan

BLANK = " \t\n\x0b\x0c\r"


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_ledger_measures_what_a_plain_count_finds(docs, corpus):
    rows = {r.doc_id: r for r in quality_ledger.rule_ledger(docs).collect()}
    for i, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_ablation_counts_what_each_rule_does(spark):
    bits = quality_ledger.BITS
    ledger = spark.createDataFrame([(0,), (bits["symbols"],), (bits["symbols"] | bits["few_words"],)],
                                   "fail_bits long")
    policy = quality_ledger.Policy("two", ("symbols", "few_words"))
    got = {r.rule: (r.failed, r.only_here, r.kept_without)
           for r in quality_ledger.ablation(ledger, policy).collect()}
    assert got == {"symbols": (2, 1, 2), "few_words": (1, 0, 1)}
    assert [r[0] for r in ledger.select(quality_ledger.passes(policy)).collect()] == [True, False, False]


def test_license_phrases_and_changed_notices(spark):
    grant = next(text for label, text in reversed(license_scan.NOTICES) if label == "mit-text")
    texts = ["Under the MIT  License, MIT-license; not mit licensed", grant.replace("charge", "any charge"),
             "Licensed under CC BY-NC 4.0.", "apache. License", "", None, "mit K license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 2, 4, "mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels) == (0, None, "mit-text") and got[1].score < 1
    assert (got[2].n_words, got[2].labels) == (7, "cc-by,cc-by-nc-4.0")
    assert [got[i].base_labels for i in (3, 4, 5, 6)] == ["apache", "", "", ""]
    assert got[5].n_words == 0 and got[5].score == 0 and got[5].spans == []


def test_repeated_words_of_a_notice_are_no_notice(spark):
    notice = "Licensed under CC BY 4.0."
    texts = ["4.0, 4.0, 4.0, 4.0, 4.0", "2.0 " * 7, "mit license " * 4, f"{notice} 4.0 4.0 4.0 4.0 {notice}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert [(got[i].labels, got[i].score) for i in range(3)] == [("", 0), ("", 0), ("mit", 1)]
    assert [(s.first, s.end) for s in got[3].spans if s.label == "cc-by-4.0"] == [(0, 6), (14, 20)]


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_stay_in_the_first_document(docs, corpus, batches):
    key = lambda line: ascii_lower(line.strip(BLANK))
    owner = {}
    for i, text, *_ in corpus:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs, batches, fanout=2).collect()}
    assert len(rows) == len(corpus)
    for i, text, *_ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))


def test_weak_parts_count_only_near_a_complement(spark):
    # None of these credentials is real; they are made up for the test.
    key = "abcdEFGH1234" * 3 + "wxyz"
    access = "AKIA" + "Z9" * 8
    texts = [f"é {access} then {key}", f"{access}{' ' * 900}{key}", key, "see http://host.example/x",
             'Password: "hunter2222" at http://host.example/x', "token=short", "f" * 31 + " " + "f" * 32, None, "",
             f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(rows).collect()}
    assert got[0] == [("access", 2, 22), ("key", 28, 68)]
    assert got[1] == [("access", 0, 20)]
    assert [k for k, *_ in got[4]] == ["assign", "endpoint"]
    assert got[6] == [("hex", 32, 64)]
    assert got[9] == [("access", 18, 38), ("key", 61, 101)]
    assert not any(got[i] for i in (2, 3, 5, 7, 8))


def test_strange_rows_keep_their_places(strange):
    for run in (quality_ledger.rule_ledger, license_scan.scan_licenses, line_dedup.dedup_lines,
                secret_scan.scan_secrets):
        assert run(strange).count() == 5, run
        assert run(strange.limit(0)).count() == 0, run
