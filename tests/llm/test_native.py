"""Operators made of column functions, against brute force in plain Python."""

import hashlib
import itertools
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart.llm import chat_format, decontaminate, personal_data, secret_scan
from jobmart.llm import spans as S
from tests.llm.rows import PROSE, documents

# All credentials and personal data below are made up for these tests.
KEY = "AKIA" + "ABCDEFGH23456789"
TEXTS = [
    f'password = "hunter22" and {KEY} at é the end', "secret=token: abcdefgh", "token=abc",
    "API_KEY:'0123456789abcdef0123456789abcdef'", "AKIASHORT", "a" * 5000, "f" * 30,
    "mail bob.b@mail.example.org, %x@y.z%q@r.s or a@b", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (212) 555-0100 and +1 2", "1" * 4000,
    "", None]
SECRETS = {
    "assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, match):
    value, digits = match[0], re.sub("[^0-9]", "", match[0])
    return {"assign": lambda: len(match[2]) >= 6, "access": lambda: len(value) >= 20,
            "hex": lambda: len(value) >= 24, "email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def brute_spans(text, patterns):
    found = []
    for place, (kind, pattern) in enumerate(patterns.items()):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}")
                  for m in re.finditer(pattern, text or "", flags) if holds(kind, m)]
    return ",".join(s for *_, s in sorted(found))


@pytest.mark.parametrize("patterns, find", [
    (SECRETS, lambda d: secret_scan.scan(d)), (PERSONAL, lambda d: personal_data.sanitise_plan(d))])
def test_spans_equal_brute_force(spark, patterns, find):
    rows = list(enumerate(TEXTS))
    got = {r.doc_id: r.s for r in find(documents(spark, rows)).select(
        "doc_id", S.written(F.col("spans")).alias("s")).collect()}
    assert got == {i: brute_spans(t, patterns) for i, t in rows}


def test_running_totals_over_many_numbers(spark):
    row = spark.range(1).select(S.running_totals(F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long")))
                                .alias("t")).first()
    assert row.t == [n * (n + 1) // 2 for n in range(1, 1001)]


@pytest.mark.parametrize("find", [secret_scan.scan, personal_data.sanitise_plan])
def test_every_odd_row_comes_back(spark, find):
    docs = documents(spark)
    assert Counter(r.doc_id for r in find(docs).collect()) == Counter(r.doc_id for r in docs.collect())
    assert find(docs.limit(0)).count() == 0


def test_copied_examples_stay_and_live_secrets_go(spark):
    copied, live = "password=example1", "password=mine4242"
    rows = [(i, f"see {copied}", "en", f"owner{i}", 20) for i in range(30)]
    rows += [(90, f"é my {live} and {copied}", "en", "owner1", 1), (None, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert len(clean) == 32 and clean[3].text == f"see {copied}"
    assert clean[90].text == f"é my password=[SECRET] and {copied}"
    assert clean[90].n_chars == len(clean[90].text) and clean[None].text is None


def test_nickname_beside_an_address_is_disclosing(spark):
    address = "zed@mail.example.org"
    rows = [(i, f"{w} says zebulon at {address} about {w} things")
            for i, w in enumerate(["alpha", "bravo", "delta", "gamma", "omega", "sigma"])]
    rows += [(100 + i, f"people say things about the weather number {i}") for i in range(60)]
    got = {r.doc_id: r for r in personal_data.sanitise_plan(documents(spark, rows)).collect()}
    start = rows[0][1].index("zebulon")
    assert f"removed:{start}:{start + 7}" in S_written(got[0].spans)
    assert got[100].n_terms == 0


def test_two_contexts_are_enough_but_copies_are_not(spark):
    # The addresses are made up for this test.
    rows = [(1, "alpha says zebulon at zed@mail.example.org about boats"),
            (2, "bravo asks zebulon at zed@mail.example.org about trains"),
            (3, "delta says yolanda at yo@mail.example.org about boats"),
            (4, "delta says yolanda at yo@mail.example.org about boats")]
    rows += [(100 + i, f"delta says and bravo asks about the weather number {i}") for i in range(60)]
    got = {r.doc_id: r for r in personal_data.sanitise_plan(documents(spark, rows)).collect()}
    assert [[s.value for s in got[i].spans if s.kind not in PERSONAL] for i in (1, 2, 3, 4)] == [
        ["zebulon"], ["zebulon"], [], []]


def test_a_disclosing_term_is_marked_wherever_it_stands(spark):
    # The addresses are made up for this test.
    far = "words " * 60
    rows = [(1, f"alpha says zebulon at zed@mail.example.org about boats {far} Zebulon again"),
            (2, "bravo asks zebulon at zed@mail.example.org about trains"), (3, "é only zebulon is here"),
            (4, None), (5, "call +1 (212) 555-0100 now")]
    rows += [(100 + i, f"delta says and bravo asks about the weather number {i}") for i in range(60)]
    docs = documents(spark, rows)
    spans = {r.doc_id: [s.value for s in r.spans] for r in personal_data.sanitise_plan(docs, generalise_at=0.8).collect()}
    assert spans[1] == ["zebulon", "zed@mail.example.org", "Zebulon"] and spans[3] == ["zebulon"]
    clean = personal_data.sanitise(docs, generalise_at=0.5, remove_at=2.0)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and len(texts) == len(rows)
    assert texts[1] == f"alpha says [term] at [email] about boats {far} [term] again"
    assert (texts[3], texts[4], texts[5], texts[100]) == ("é only [term] is here", None, "call [phone] now", rows[5][1])
    removed = {r.doc_id: r.text for r in personal_data.sanitise(docs, generalise_at=0.5, remove_at=0.5).collect()}
    assert removed[3] == "é only  is here"


def S_written(spans):
    return [f"{s.kind}:{s.start}:{s.end}" for s in spans]


def test_chat_round_trip_with_hostile_and_odd_turns(spark):
    texts = ["<|end|>", "<\\|end|>", "a<\\\\|start|>b</s>", "", None, "[INST] [/INST][", "<<|end|>>\\", PROSE]
    rows = [(i % 3 if i else None, i // 3, "assistant" if i % 2 else role, t)
            for i, (t, role) in enumerate(zip(texts * 2, ["user", None, "<|message|>", "system"] * 4))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {r.conv_id: r for r in chat_format.digest(chats).collect()}
    for conv in {r[0] for r in rows}:
        said = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in said)
        loss = "".join(x for _, r, x in said if r == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (
            len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_attachments_become_counted_placeholders(spark):
    parts = [("text", "see <|en", None, None, None, None, None), ("text", "d|> ", None, None, None, None, None),
             ("image", None, "a.png", 28, 30, None, None), ("audio", None, "b.wav", None, None, 2.0, None),
             ("text", " ok", None, None, None, None, None), ("document", None, "c.pdf", None, None, None, 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_chats(turns).first()
    assert row.formatted == ("<|start|>user<|message|>see <\\|end|> <|image|><|audio|> ok<|document|><|end|>"
                             "<|start|>assistant<|message|><|end|>")
    assert [(a.position, a.kind, a.ref, a.tokens) for a in row.attachments] == [
        (0, "image", "a.png", 6), (0, "audio", "b.wav", 50), (0, "document", "c.pdf", 2048)]


def test_edited_benchmark_passages_are_found(spark):
    item = PROSE.split()
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    scrambled = sorted(item)
    rows = [(1, "Intro words. " + PROSE.upper() + "!"), (2, "so " + " ".join(edited)), (3, " ".join(scrambled)),
            (4, None), (5, ""), (6, "unrelated " * 50), (1, "Intro words. " + PROSE.upper() + "!")]
    bench = spark.createDataFrame([(10, PROSE), (11, None), (12, "too short"), (10, PROSE)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word)
           for r in decontaminate.contaminated(documents(spark, rows), bench).collect()}
    assert got == {(1, 10, 2), (2, 10, 1)}
    kept = decontaminate.drop_contaminated(documents(spark, rows), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert kept.columns == documents(spark, rows).columns


def test_masks_leave_no_accepted_edit_out():
    for words in range(1, 21):
        edits = words - math.ceil(words * 0.8)
        kept = [{at + p for p in mask} for mask in decontaminate.masks_for(words, 0.8)
                for at in range(words - mask[-1])]
        for changed in itertools.combinations(range(words), edits):
            # In a long item, some 15 neighbours have to agree in 12 places.
            if words <= 15 or any(sum(at <= c < at + 15 for c in changed) <= 3 for at in range(words - 14)):
                assert any(k.isdisjoint(changed) for k in kept), (words, changed)


def test_short_items_are_found_with_and_without_edits(spark):
    words = PROSE.split()
    rows = [(n, "well " + " ".join(words[:n]) + " then") for n in (3, 9, 10, 12)]
    rows += [(112, " ".join(["changed", *words[1:12]])), (109, " ".join([*words[:4], "changed", *words[5:9]])),
             (209, " ".join([*words[:3], "two", "changed", *words[5:9]]))]
    for n, expected in [(3, {3, 9, 10, 12, 109, 209}), (9, {9, 10, 12, 109, 112}), (12, {10, 12, 112})]:
        bench = spark.createDataFrame([(n, " ".join(words[:n])), (99, "of words that stand nowhere")],
                                      "item_id long, text string")
        got = decontaminate.contaminated(documents(spark, rows), bench).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(d, n) for d in expected}


def test_clean_documents_stay_beside_a_contaminated_one_with_their_id(spark):
    rows = [(None, "so " + PROSE), (None, "a clean text without an id"), (7, PROSE), (7, "another clean text")]
    bench = spark.createDataFrame([(10, PROSE)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(documents(spark, rows), bench)
    assert sorted(r.text for r in kept.collect()) == ["a clean text without an id", "another clean text"]
