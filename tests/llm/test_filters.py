"""Language identification, quality rules and secret scans."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from llm.conftest import ODD_TEXTS
from tallyframe.llm import language
from tallyframe.llm.quality import apply_rules
from tallyframe.llm.secret_scan import LEDGER, RULE_VERSION, find_secrets, read_ledger, redact, scan_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_held_out_languages_are_recognised(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    found = language.document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out AND n_chars > 100")
    right, total = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_odd_texts_have_a_defined_language(documents):
    docs = documents([*ODD_TEXTS, "12 34 ...", "the cat and the dog"])
    sample = {"en": "the and of cat dog", "fr": "le et de chat chien"}
    found = {r.row.doc_id: r for r in language.predict(docs, sample).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, len(ODD_TEXTS))] == ["und"] * 4
    assert found[len(ODD_TEXTS) + 1].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.predict(docs, {}).collect()} == {"und"}
    assert language.learn(documents([])) == {}
    assert language.keep_known(documents([])).count() == 0


def test_every_language_is_learned_from_running_text(documents, prose):
    texts = [*(prose(i, 400) for i in range(20)), "Salut  monde", "the rest", None]
    docs = documents(texts).withColumn("lang", F.when(F.col("doc_id") == 20, "fr").when(F.col("doc_id") == 21, None).otherwise("en"))
    sample = language.learn(docs, pieces=10)
    assert sample["fr"] == "salut monde" and set(sample) == {"en", "fr"}
    assert 500 < len(sample["en"]) < 6_000 and all(any(run in t for t in texts[:20]) for run in re.findall(r"\w+ \w+", sample["en"])[:3])
    many = documents(["ab"] * 300).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id")))
    assert len(language.learn(many)) == 300


def test_phrases_equal_a_plain_search(prose):
    sample = (("a", prose(1, 150)), ("b", f"{prose(2, 150)} xyz"))
    parser = language.Parser(sample)
    for word in [*prose(3, 60).split(), *sample[0][1].split()[:9], "é", "xyzzy", "Abc"]:
        for (_, text), found in zip(sample, parser.phrases(word)):
            rest, count = f" {word.lower()} ", 0
            while rest:
                length = max((n for n in range(1, len(rest) + 1) if rest[:n] in f" {text} "), default=1)
                rest, count = rest[length:], count + 1
            assert found == count


def brute_quality(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_quality_figures_equal_a_plain_count(documents, prose):
    a = prose(1, 30)
    texts = [*ODD_TEXTS, a, f"{a} {a}", f"{a}\n{a}\n x # & |", f" {prose(2, 9)} {a[:60]} {prose(2, 9)} ", "q " * 40]
    for r in apply_rules(documents(texts)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_quality(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_prose_is_kept_and_junk_is_not(documents):
    clean = "The people of the town went to see the river, and it was as high as in the spring of that year when they had built it."
    junk = " ".join(f"{w}###" for w in clean.split())
    kept = {r.doc_id: r.kept for r in apply_rules(documents([clean, junk, clean.upper()])).collect()}
    assert kept == {0: True, 1: False, 2: False}


# All credentials below are made up for the test.
ACCESS = "AKIA" + "Z7" * 8
TEXT = f'é password: "hunter22" x\nAPI_KEY=abcdef1 token=abc {ACCESS} {"0af3" * 7} {"f" * 23}'


def test_findings_are_code_point_spans():
    found = find_secrets(TEXT)
    assert [(k, TEXT[a:b]) for a, k, b in found] == [(0, 'password: "hunter22'), (0, "API_KEY=abcdef1"), (1, ACCESS), (2, "0af3" * 7)]


def plain_findings(text):
    """The base kinds by their patterns alone."""
    kinds = (
        (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""", 2, 6),
        (r"(AKIA[A-Z0-9]+)", 1, 20),
        (r"([0-9a-f]+)", 1, 24),
    )
    found = [(m.start(), k, m.end()) for k, (p, group, least) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[group]) >= least]
    listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
    return [sum(k == kind for _, k, _ in found) for kind in range(3)] + [sha256(listed.encode()).hexdigest()]


def test_base_findings_equal_plain_patterns(documents):
    draw = random.Random(6)
    parts = ["token", "API_KEY", "secret", "=", ": ", '"', "abcdef0", ACCESS, "0af3" * 6, "é", " ", "\n", "AKIA", "x", "https://u:p@", "ſecret"]
    texts = [*ODD_TEXTS, TEXT * 500, *("".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(400))]
    for r in scan_documents(documents(texts)).collect():
        assert list(r.secrets)[:4] == plain_findings(texts[r.doc_id])


def test_long_runs_of_letters_take_no_longer_than_other_text(documents):
    long = "z" * 1_000_000 + "://x " + "http://me:made-up@host"  # invented for the test
    begin = time.monotonic()
    assert [(k, a) for a, k, _ in find_secrets(long)] == [(6, 1_000_005)]
    assert time.monotonic() - begin < 5


def test_private_keys_are_found_whole():
    body = "MIIEow+/IBAAKCAQEA\nq2Zt7w==\n"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,3F17F5316E2BAC89\n\n"
    keys = [f"-----BEGIN {k}-----\n{h}{body}-----END {k}-----" for k, h in (
        ("RSA PRIVATE KEY", header), ("PRIVATE KEY", ""), ("PGP PRIVATE KEY BLOCK", "Comment: made-up - for a test\n\n"))]
    cut_off = f"-----BEGIN RSA PRIVATE KEY-----\n{header}{body}"
    for text in (*keys, *(k.replace("\n", " ") for k in keys), cut_off, cut_off.replace("\n", " ")):
        whole = f"before - {text}- after -----BEGIN CERTIFICATE-----"
        assert [whole[a:b] for a, k, b in find_secrets(whole) if k == 3] == [text]


def test_each_content_is_scanned_once(spark, documents, scratch):
    path = os.path.join(scratch, "ledger")
    docs = documents([TEXT, TEXT, "clean", None, ""]).withColumn("blob", F.lit(1)).withColumn("rule_version", F.lit(2))
    rows = {r.doc_id: r for r in scan_documents(docs, path).collect()}
    assert rows[0].secrets == rows[1].secrets and rows[0].secrets.n_assign == 2
    assert rows[3].secrets.base_sha256 == rows[4].secrets.base_sha256 == sha256(b"").hexdigest()
    assert read_ledger(spark, path).count() == 3
    again = scan_documents(documents([TEXT, "new"]), path)
    assert again.count() == 2 and read_ledger(spark, path).count() == 4
    old = spark.createDataFrame([(sha256(b"old").hexdigest(), RULE_VERSION - 1, 9, 9, 9, "", "")], LEDGER)
    old.write.mode("append").parquet(path)
    assert scan_documents(documents(["old"]), path).first().secrets.n_assign == 0


def test_redaction_masks_only_the_findings(documents):
    docs = documents([TEXT, "clean", None])
    out = {r.doc_id: r.text for r in redact(docs).collect()}
    assert out == {0: f'é [secret]" x\n[secret] token=abc [secret] [secret] {"f" * 23}', 1: "clean", 2: None}
    assert redact(docs).columns == docs.columns and redact(documents([])).count() == 0
    named = docs.withColumns({"secrets": F.lit(7), "_blob": F.lit("b"), "blob": F.lit("c"), "row": F.lit(1)})
    rows = redact(named).collect()
    assert redact(named).columns == named.columns and {(r.secrets, r._blob, r.blob, r.row) for r in rows} == {(7, "b", "c", 1)}
