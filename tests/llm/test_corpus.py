"""The corpus operators on small tables with odd rows, each against a plain computation of the same thing."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cellcohort.llm import (
    benchmark_leaks,
    exact_dedup,
    html_text,
    language,
    personal_data,
    quality,
    repeated_text,
    sentencepiece_table,
    similar_texts,
    toxicity,
)

# Made-up texts: null, empty, blank, repeated, very long, and some whose columns clash with what the operators add.
WORDS = "amber birch cobalt delta ember fjord grove harbor island juniper kelp lagoon meadow nectar orchid".split()
DDL = "doc_id bigint, text string, score string, ids string, id int, size int"


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _text(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    return {
        1: None, 2: "", 3: " \t\n", 4: base, 5: base.upper(), 6: near, 7: f"{_text(2, 50)} {base} {_text(3, 50)}", 8: "É one",
        9: "é one", 10: "x" * 30_000, 11: _text(4, 20_000), 12: "abcde " * 400, 13: "one two", 14: "One  two ", 15: base, 16: "😀 ▁ ﬁ\x00",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "s", "i", 0, None) for k, t in texts.items()], DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DDL)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(text), 1, 0)])
def test_exact_copies_form_groups_even_when_digests_collide(docs, texts, digest):
    groups: dict[str, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault(_lower(t), []).append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    found = exact_dedup.find_duplicates(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want and len(found) == len(want)


def test_repeated_strings_are_removed(docs, texts):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(hash(b[i : i + 200]) for b in data.values() for i in range(len(b) - 199))
    for row in repeated_text.remove_repeats(docs, 200).collect():
        b = data[row.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[hash(b[i : i + 200])] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert row.kept == bytes(c for c, g in zip(b, gone) if not g)
        assert (row.n_bytes, sum(s.end - s.start for s in row.removed)) == (len(b), sum(gone))


def test_documents_that_share_most_shingles_are_linked(docs, texts):
    sets = {}
    for k, t in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", _lower(t))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.link_similar(docs).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in sets}


def test_encoding_equals_the_library_and_decodes_back(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    want = {k: (ids, model.decode(ids)) for k, t in texts.items() for ids in [model.encode(t or "")]}
    in_steps = sentencepiece_table.decode(sentencepiece_table.encode(docs, file), file)
    for found in (in_steps, sentencepiece_table.round_trip(docs, file)):
        assert {r.doc_id: (r.ids, r.decoded) for r in found.collect()} == want


def test_benchmark_items_are_found_in_any_passage(spark, docs, nothing):
    items = [(1, f"{_text(50, 30)}. {_text(51, 6)}"), (2, _text(52, 90)), (3, None), (None, "x"), (4, ""), (5, "the the")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    index = benchmark_leaks.build_index(benchmark)
    held = [f"{_text(60, n)} {items[k][1].upper()}! {_text(61, 200)}" for n, k in ((0, 0), (63, 0), (500, 1), (129, 1))]
    half = f"{_text(50, 30)[:90]} {_text(62, 50)}"
    assert index.leaks([*held, half, None, ""]) == [[1], [1], [2], [2], [], [], []]
    assert benchmark_leaks.find_leaks(docs, benchmark).where("size(leaked_items) > 0").count() == 0
    assert benchmark_leaks.build_index(nothing.select(F.col("doc_id").alias("item_id"), "text")).leaks(["a b"]) == [[]]


def test_large_benchmark_is_searched_in_parts(spark):
    # Made-up items and documents; the documents bring columns of the names that the search uses.
    items = {k: f"{_text(200 + k, 30)}. {_text(300 + k, 6)}" for k in range(12)}
    benchmark = spark.createDataFrame([*items.items(), (None, "x"), (50, None)], "item_id bigint, text string")
    rows = [(k, f"{_text(400 + k, 40)} {items[k]} {items[(k + 5) % 12]}", "own", "own") for k in range(12)] + [(12, None, "own", None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, found string, leaked_items string")
    whole, parts = (benchmark_leaks.find_leaks(docs, benchmark, most=most) for most in (10**6, 1_000))
    assert whole.columns == parts.columns and sorted(whole.collect()) == sorted(parts.collect())
    want = {k: sorted({k, (k + 5) % 12}) for k in items} | {12: []}
    assert {r.doc_id: r.leaked_items for r in parts.collect()} == want and parts.count() == 14
    assert benchmark_leaks.find_leaks(docs, benchmark, keep=["doc_id"], most=1_000).columns == ["doc_id", "leaked_items"]


def test_benchmark_items_are_found_in_any_script_and_beside_any_punctuation():
    # Made-up items.
    items = [
        (1, "水は何度で沸騰しますか。海面では百度です。", ""),
        (2, "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร", ""),
        (3, "Which river flows through the old town of Heidelberg?", "the Neckar"),
        (4, "भारत की राजधानी कौन सा शहर है और क्यों?", "नई दिल्ली"),
    ]
    index = benchmark_leaks.ItemIndex(items)
    texts = [f"前の文章{items[0][1]}後の文章", f"ก่อน{items[1][1]}หลัง", "水は百度です。", "“Neckar”"]
    texts += [f"«{items[k][1]} {items[k][2]}{end} And more." for k in (2, 3) for end in ("”", "»", "…", "’")]
    assert index.leaks(texts) == [[1], [2], [], [], *[[3]] * 4, *[[4]] * 4]


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>if (a > b) "</p>"</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><aside>More</aside>
    <article><h1>A &amp; B</h1><p>First  line<br>goes on, <a href="x>y">linked</a>.<p>Second &lt;line&gt;<form><input>Send</form>
    <ul><li>one<li>two</ul></article><section id="comments"><p>Great post!</p></section><footer>&copy; us</footer></body>"""
    assert html_text.main_text(page) == "A & B\nFirst line goes on, linked.\nSecond <line>\none\ntwo"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<!-- a", "just text", "<div>" * 5000 + "deep")] == [
        "", "", "", "", "just text", "deep",
    ]


def test_main_text_spread_over_siblings_is_whole():
    def part(name: str, seed: int, n: int) -> tuple[str, list[str]]:
        found = [_text(seed + k, n) for k in range(5)]
        return f"<{name}>{''.join(f'<p>{x}</p>' for x in found)}</{name}>", found

    links = "<div>" + "".join(f'<a href="/{k}">Page {k}</a> ' for k in range(30)) + "</div>"
    for name in ("section", "div", "article"):
        (a, first), (b, second), (c, third) = part(name, 70, 60), part(name, 80, 60), part(name, 90, 20)
        page = f"<body>{links}<h1>Title</h1>{a}{links}<div>{b}</div>{c}<div>Page 1 of 1</div></body>"
        assert html_text.main_text(page).split("\n") == ["Title", *first, *second, *third]


def test_main_text_keeps_links_sources_and_short_paragraphs():
    first, second = _text(91, 30), _text(92, 30)
    inside = f"""<img alt='Bob's house'><h2><a href="/a">A linked heading</a></h2><p>{first}</p><p><a href='/b'>A linked sentence.</a></p>
    <p title="a > b">{second}</p><h3>Sources</h3><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul>"""
    lines = ["A linked heading", first, "A linked sentence.", second, "Sources", "One", "Two"]
    assert html_text.main_text(f"<body><nav><a href=/>Home</a></nav><article>{inside}</article></body>").split("\n") == lines
    spread = f"<div><p>{first}</p></div><div><p>It was late.</p></div><div><p>{second}</p></div>"
    menu = "<div>" + "".join(f'<a href="/{k}">Page {k}</a> ' for k in range(30)) + "</div>"
    assert html_text.main_text(f"<body>{menu}{spread}{menu}</body>").split("\n") == [first, "It was late.", second]


def test_removed_elements_end_without_an_end_tag():
    first, second = _text(95, 12), _text(96, 12)
    for page in (
        f'<p class="notice">We use cookies<p>{first}<p>{second}',
        f'<ul><li class="share">Send<li>{first}</ul><p>{second}',
        f'<ul><li class="share">Send</ul><p>{first}<p>{second}',
        f'<div><nav><a href="/">Home</a></div><p>{first}<p>{second}',
        f"<head><meta charset=utf-8><title>T</title><body><p>{first}<p>{second}",
        f"<nav><p>One<div>Two</nav><p>{first}<p>{second}",
        f"<p>{first}<button><div>Send</div></button></p><p>{second}",
    ):
        assert html_text.main_text(page) == f"{first}\n{second}", page


def test_only_elements_named_by_their_purpose_are_removed():
    first, second = _text(97, 12), _text(98, 12)
    figure = "<figure><pre>x = 1</pre><figcaption>A caption</figcaption></figure>"
    for tag in ('div class="content has-sidebar"', 'article class="post comments-open"', 'div class="sidebar"', "form id=login"):
        page = f'<{tag}><p>{first}</p>{figure}<p class="no-share">{second}</p><div class="share-buttons">Send</div></{tag.split()[0]}>'
        assert html_text.main_text(page).split("\n") == [first, "x = 1", "A caption", second], tag
    assert html_text.main_text(f'<div class="x site-footer">Imprint</div><p>{first}</p><p id=\'comments\'>Nice</p>') == first
    assert html_text.main_text(f"<article><p>Short.</p></article><footer>{first}</footer>") == "Short."


def test_pattern_spans_equal_plain_searches():
    draw = random.Random(5)
    parts = ["a", ".", "@", "1", "23", "255", "256", "+", "-", " ", "(", ")", "_", "4111111111111111", "b.c", "é", "\n"]
    for _ in range(3000):
        x = "".join(draw.choice(parts) for _ in range(draw.randrange(20)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", x)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", x) if all(int(p) < 256 for p in m[0].split("."))]
        found = personal_data.pattern_spans(x)
        assert [s for s in found if s[0] in ("email", "ip")] == want


def test_random_field_adds_written_out_addresses():
    model = personal_data.fit([])
    # Made-up contact data.
    text = "Mail kim at example dot org or call (555) 010-7788. Version 3.2.1 of 2021-04-05."
    usual, added = model.find(text)
    assert usual == [] and [text[a:b] for _, a, b in added] == ["kim at example dot org", "(555) 010-7788"]
    assert model.find(None) == ([], []) and model.find("a@b.org")[1] == []


def test_lexicon_sees_through_disguises_and_spares_exceptions(docs):
    model = toxicity.ToxicityModel(dict.fromkeys(["idiot", "moron", "stupid", "clown", "trash"], 3.0), ("clown fish", "trash can"))
    score = lambda text: model.score(model.density(text, model.matcher()))
    disguised = ["You IDIOT!", "such an 1d10t", "mоrоn", "stu­pid people", "𝐢𝐝𝐢𝐨𝐭", "𝐈𝐃𝐈𝐎𝐓", "ïdïot", "a i.d.i.o.t", "m-o-r-o-n!"]
    assert min(map(score, disguised)) > 0.5
    assert max(map(score, ["", None, "a clown fish by the trash can", "kind words"])) == 0
    assert toxicity.score(docs, model).where("score > 0").count() == 0


def test_lexicon_is_learned_with_its_exceptions(spark, nothing):
    # Made-up texts: "grubber" and "schuft" are insults here, but a "grubber plough" is a tool.
    toxic = [(1, f"{_text(k, 20)} {word} {_text(500 + k, 20)}") for k in range(60) for word in ("grubber", "schufte")]
    clean = [(0, _text(1000 + k, 40)) for k in range(600)] + [(0, f"{_text(2000 + k, 20)} grubber plough {_text(k, 9)}") for k in range(12)]
    odd = [(None, "grubber"), (1, None), (0, None), (1, ""), (0, ""), *[toxic[0]] * 50, (1, "word " * 50_000 + "grubber")]
    model = toxicity.fit(spark.createDataFrame(toxic + clean + odd, "label int, text string").repartition(3))
    assert {w for w in ("grubber", "schufte") if any(w.startswith(s) for s in model.weights)} == {"grubber", "schufte"}
    assert len(model.weights) == 2 and "grubber plough" in model.exceptions
    rows = [(1, f"{_text(7, 30)} Grübber"), (2, f"{_text(8, 30)} grubber plough"), (3, _text(9, 30)), (4, None), (5, "")]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()
    assert {r.doc_id: r.score >= 0.5 for r in found} == {1: True, 2: False, 3: False, 4: False, 5: False}
    empty = toxicity.fit(nothing.select(F.col("size").alias("label"), "text"))
    assert empty.weights == {} and empty.density("grubber", empty.matcher()) == 0


def test_classifiers_learn_from_small_samples_and_bear_empty_ones(spark, docs, nothing):
    # Made-up sentences in two languages of one family and one of another.
    said = {"en": "the house of the king was near that old town and they", "de": "das haus und der könig sind nicht bei dem alten turm",
            "fr": "la maison est dans une rue avec les enfants du roi"}
    rows = [(lang, " ".join(random.Random(k).sample(t.split(), 8))) for lang, t in said.items() for k in range(15)]
    model = language.fit(spark.createDataFrame(rows, "label string, text string"))
    assert [model.predict(t)[0] for t in [*said.values(), None, "", "12 !", "12 ² ½"]] == ["en", "de", "fr", *["und"] * 4]
    assert language.fit(nothing.select(F.col("score").alias("label"), "text")).predict("word") == ("und", 0.0)

    rows = [(1, _text(k, 60).replace(" ", ", ", 3)) for k in range(20)] + [(0, f"{WORDS[k % 9]}$$$ " * 40) for k in range(20)]
    judge = quality.fit(spark.createDataFrame(rows, "label int, text string"))
    scores = {r.doc_id: r.score for r in quality.score(docs, judge).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    good, bad = judge.probability([quality.measures(t) for t in (_text(99, 60), f"{WORDS[12]}$$$ " * 30)])
    assert good > 0.3 > bad
    assert quality.fit(nothing.select(F.col("size").alias("label"), "text")).cut == 1.0


def test_language_stage_keeps_texts_of_an_unlabelled_corpus(spark):
    rows = [(1, "plain words", None), (2, "Привет", None), (3, "12 + 3_4", None), (4, "", None), (5, None, None), (6, "中文", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_empty_tables_give_empty_results(nothing):
    for found in (exact_dedup.find_duplicates(nothing), repeated_text.remove_repeats(nothing), similar_texts.link_similar(nothing)):
        assert found.count() == 0


def test_digest_is_sha256_of_the_lowered_text(docs, texts):
    found = exact_dedup.find_duplicates(docs).select("doc_id", "digest").collect()
    assert {r.doc_id: bytes(r.digest).hex() for r in found} == {k: hashlib.sha256(_lower(t).encode()).hexdigest() for k, t in texts.items()}
