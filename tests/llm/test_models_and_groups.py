"""Operators with Python inside tasks: brute force, exact round trips and held-out accuracy."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobmart.llm import html_text, language_mixture, packing, quality_model, quality_rules, simhash
from tests.llm.rows import ODD, PROSE, documents


def plain_fingerprint(text, size):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    for text in [t for _, t in ODD if t is None or len(t) < 10_000] + ["AÉ b c", "a b c d e"]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("seed", [5, 6])
def test_links_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    prints = {0, (1 << 64) - 1}
    # Loose groups within 18 bits, so that many meet who are not linked.
    spots = [rng.sample(range(43, 64), 18) for _ in range(3)]
    for place in spots:
        prints |= {sum(1 << b for b in place if rng.random() < 0.5) for _ in range(80)}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base)
            base ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 6])))
    prints = [simhash.signed(p) for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.root for r in simhash.components(simhash.links(df, 4)).collect()}
    parent = {p: p for p in prints}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    assert {p: got.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_large_groups_of_near_copies_need_few_variants(spark):
    rng = random.Random(8)
    prints = {7 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(3000)}
    df = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")
    near = simhash.materialize(simhash.meetings(df, 4))
    assert simhash.unsettled(near, 4)[1].count() < len(prints) / 10
    assert simhash.components(simhash.links(df, 4)).select("root").distinct().count() == 1


def test_groups_that_are_joined_already_take_one_round(spark, monkeypatch):
    tables, write = [], simhash.materialize
    monkeypatch.setattr(simhash, "materialize", lambda df: tables.append(write(df)) or tables[-1])
    edges = spark.createDataFrame([(n, n % 5) for n in range(5, 60)], "a long, b long")
    assert {(r.node, r.root) for r in simhash.components(edges).collect()} == {(n, n % 5) for n in range(5, 60)}
    assert len(tables) <= 5


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(1, 1), (6, 1), (None, 1), (2, 2), (3, 2), (4, 2)} <= groups
    kept = simhash.keep_one_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 7, 8]
    assert kept.columns == docs.columns
    twice = documents(spark, [(1, PROSE), (1, PROSE)])
    assert simhash.keep_one_each(twice).count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_stay_though_their_ids_are_missing_or_equal(spark):
    other, third = " ".join(reversed(PROSE.split())), " ".join(sorted(PROSE.split()))
    rows = [(1, PROSE), (None, PROSE), (None, other), (None, other), (5, third), (5, "one more text"), (5, third)]
    kept = simhash.keep_one_each(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(1, PROSE), (0, other), (5, third), (5, "one more text")])


def test_quality_rules_measure_and_decide(spark):
    line = "one two three four five six\n"
    rows = [*ODD, (20, PROSE + "\n" + PROSE), (21, line + "a b c\n" + line + "\n\n"), (22, "ab* " * 3 + PROSE)]
    got = {r.doc_id: r for r in quality_rules.ledger(documents(spark, rows)).collect()}
    assert got[2].n_words == 0 and got[2].failures & 1
    assert got[20].n_dup_lines == 1 and got[20].n_repeat_words == 2 * len(PROSE.split())
    assert got[21].n_dup_lines == 1 and got[21].n_repeat_words == 12
    assert got[22].n_symbols == 3 and got[22].word_chars == 9 + len(PROSE.replace(" ", ""))
    assert got[8].n_words == 15
    kept = quality_rules.keep_passing(documents(spark, rows))
    assert Counter(r.doc_id for r in kept.collect())[6] == 2 and 7 not in {r.doc_id for r in kept.collect()}
    costs = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(documents(spark, rows)), "v1").collect()}
    failed = [r.failures for r in quality_rules.ledger(documents(spark, rows)).collect()]
    assert costs["too_few_words"].failed == sum(f & 1 for f in failed)
    assert costs["too_few_words"].failed_alone == sum(f == 1 for f in failed)


def test_packing_returns_every_id_once_without_padding(spark):
    rng = random.Random(3)
    rows = ODD + [(100 + i, " ".join(rng.choices(PROSE.split(), k=rng.randrange(1, 900)))) for i in range(200)]
    pieces = packing.pack(documents(spark, rows).repartition(3)).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all()
        assert ends.iloc[-1] == 2048 or ends.iloc[-1].bit_count() == 1
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c
               for i, c in zip(pieces["ids"], pieces["ids_crc32"]))
    read = defaultdict(list)
    for p in pieces[pieces["doc_id"] >= 100].sort_values(["doc_id", "start"]).itertuples():
        assert p.start == len(read[p.doc_id])
        read[p.doc_id] += list(p.ids)
    with open(f"{packing.os.environ['TOKENIZER_DIR']}/{packing.RANKS}", "rb") as file:
        encoding = packing.tokenizer(file.read())
    texts = dict(r for r in rows if r[0] and r[0] >= 100)
    assert {d: encoding.decode(ids[:-1]) for d, ids in read.items()} == texts
    assert packing.pack(documents(spark).limit(0)).count() == 0


def test_packed_ids_equal_those_of_the_slow_tokenizer(spark):
    texts = [t or "" for _, t in ODD] + [" " * 1_000_000 + "end", "a" + "\n" * 1_000_000, "it's  <|endoftext|>\t\n x",
                                         "\u00a0\u2003 \u0301a 12,5 \U0001f600"]
    pieces = packing.pack(documents(spark, list(enumerate(texts)))).collect()
    with open(f"{packing.os.environ['TOKENIZER_DIR']}/{packing.DEFINITION}", encoding="utf-8") as file:
        slow = packing.slow_tokenizer(file.read())
    for i, text in enumerate(texts):
        ids = [x for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i for x in p.ids]
        assert ids == [*slow.encode(text, add_special_tokens=False).ids, packing.END_ID], text[:20]


def test_a_document_goes_where_squared_counts_grow_least():
    rng = random.Random(2)
    packer = packing.Packer(12)
    for _ in range(300):
        length = rng.randrange(1, 12)
        counts = packer.counts.copy()

        def cost(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 12
            return int((after[1:12] ** 2).sum())

        levels = [0] + [n for n in range(1, 13 - length) if counts[n]]
        chosen = packer.level_for(length)
        assert chosen in levels and cost(chosen) == min(map(cost, levels))
        list(packer.add(None, np.arange(length)))


def test_language_mixtures(spark):
    words = {"en": "the and of house water people thing with from".split(),
             "de": "der und die haus wasser leute nicht mit zwischen".split(),
             "fr": "le et les maison eau gens avec depuis toujours".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang)
            for i, lang in enumerate(["en", "de", "fr"] * 40)] + [(900, "x", None), (901, None, "en")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_mixture.fit(labelled)
    mixed = " ".join(rng.choices(words["en"], k=120) + rng.choices(words["fr"], k=60))
    asked = [(1, " ".join(rng.choices(words["de"], k=30))), (2, mixed), (3, None), (4, "123 !?"), (5, "")]
    got = {r.doc_id: r for r in language_mixture.identify(documents(spark, asked), model).collect()}
    assert got[1].lang_pred == "de" and got[1].languages == ["de"] and got[1].score == pytest.approx(1)
    assert got[2].languages == ["en", "fr"] and 0.5 < got[2].score < 0.8
    assert [(got[i].lang_pred, got[i].score) for i in (3, 4, 5)] == [("und", 0.0)] * 3
    nobody = language_mixture.fit(labelled.limit(0))
    assert language_mixture.identify(documents(spark, asked), nobody).first().lang_pred == "und"


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_tables(x[:3000], y[:3000], rounds=40, n_pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_quality_model_separates_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").filter("quality is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fit(docs, labels.filter(~held_out))
    got = quality_model.score(docs, model).join(labels.filter(held_out), "doc_id")
    right = got.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    scores = quality_model.score(documents(spark), model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
<nav><ul><li>Menu</ul></nav><div class="ad-box">Buy</div><header>Site</header>
<article><h1>Title &amp;  more</h1><p><b>First<br>line</b><p>Shared line<script>var a="</p>";</script>
<div class=x><p>Author card of this site</div><p>Own {0}<form>Join</form>
<section id="comments"><p>First!</section></article><footer>&copy;</footer>"""


def test_site_template_and_page_furniture_go(spark):
    rows = [(i, "https://a.example/x", PAGE.format(i)) for i in range(6)]
    rows += [(50, "https://b.example/", PAGE.format(50)), (51, None, None), (52, "nonsense", ""),
             (53, None, "<p>loose <i>te</i>xt &lt;b&gt;"), (54, None, "<div>a<div>b</div>c</div><p>d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[3] == "Title & more\n\nFirst line\n\nShared line\n\nOwn 3"
    assert got[50] == "Title & more\n\nFirst line\n\nShared line\n\nAuthor card of this site\n\nOwn 50"
    assert (got[51], got[52], got[53], got[54]) == ("", "", "loose text <b>", "a\n\nb\n\nc\n\nd")


def texts_of(spark, pages):
    table = spark.createDataFrame([(i, url, page, "x", 1) for i, (url, page) in enumerate(pages)],
                                  "page_id long, url string, html string, host string, row_id int")
    return [r.text for r in html_text.main_text(table).orderBy("page_id").collect()]


def test_names_hide_asides_but_no_part_of_the_article(spark):
    page = """<div class='post social-science'><h2 id='related-work'>Related work</h2><h2 id="search">Search</h2>
    <p class='share-price'>Up.</p><div class="related">More</div><div id=site-footer>Foot</div>
    <div class="comments-area">{}</div></div>"""
    assert texts_of(spark, [("u", page.format("Long comment. " * 50)), ("u", "<div class=related><p>All of it</div>")]) == [
        "Related work\n\nSearch\n\nUp.", "All of it"]


def test_copied_articles_stay_and_rare_boxes_of_large_sites_go(spark):
    copy = "<body><p>Intro</p><div><p>The body of an article that was copied.</p></div>"
    plain = ["<div><p>Story {0} is long enough to be the text.</p></div><p>End {0}</p>".format(i) for i in range(60)]
    promo = [p + "<div>Join our club</div>" for p in plain[:6]]
    got = texts_of(spark, [("http://a.example/", copy)] * 8 + [("http://a.example/", p) for p in promo + plain[6:]])
    assert set(got[:8]) == {"Intro\n\nThe body of an article that was copied."}
    assert got[8:] == [f"Story {i} is long enough to be the text.\n\nEnd {i}" for i in range(60)]


def test_template_boxes_equal_a_count_over_different_pages(spark):
    rng = random.Random(3)
    boxes = [f"<div>box {i}</div>" for i in range(12)]
    pages = [(rng.choice(["http://a.example/1", "http://b.example/2"]), f"<p>{'word ' * 20}{rng.randrange(25)}</p>"
              + "".join(sorted(rng.sample(boxes, rng.randrange(4))))) for _ in range(60)]
    read = [(url, *html_text.parse(page)) for url, page in pages]
    seen = defaultdict(set)
    for url, blocks, _, hashes in read:
        for h in hashes:
            seen[url, h].add(tuple(blocks))
    want = ["\n\n".join(t for t, around in zip(blocks, arounds) if all(len(seen[url, hashes[b]]) < 5 for b in around))
            for url, blocks, arounds, hashes in read]
    assert texts_of(spark, pages) == want and any(len(v) >= 5 for v in seen.values())
    assert texts_of(spark, [("u", None)][:0]) == []
