from __future__ import annotations

import re

import numpy as np

from tests.llm.texts import ODD, frame, invented
from tidemark.llm.licenses import TEMPLATES, find_notices, scan_licenses
from tidemark.llm.main_text import extract_main_text, fit_labeller, split_blocks
from tidemark.llm.nearest import nearest, usable_vectors
from tidemark.llm.pseudo_likelihood import PRIOR, score_texts
from tidemark.llm.sentencepiece import encode_texts, load_pieces


def test_neighbours_reach_the_true_ones(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 16))
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    usable = usable_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    found: dict[int, list] = {}
    for row in nearest(usable, usable.where("vec_id % 100 = 0"), least=600).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = []
    for query, ids in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        true = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits.append(len(set(true) & set(ids)) / 20)
    assert len(found) == 30 and np.mean(hits) >= 0.9
    few = usable.limit(3)
    assert nearest(few, few).count() == 6
    assert nearest(usable.limit(0), usable).count() == 0


def test_license_notices_are_found_whole_and_changed(spark):
    notice = TEMPLATES["BSD"]
    changed = notice.replace("source and binary", "source or object").upper()
    texts = [f"{invented(50, 1)} {notice}. {invented(50, 2)}", changed, f"{TEMPLATES['Apache-2.0']}. again: {TEMPLATES['Apache-2.0']}", *ODD]
    found = {row.id: row.notices for row in scan_licenses(frame(spark, texts)).collect()}
    assert [(n.license, n.coverage, texts[0][n.start : n.end]) for n in found[0]] == [("BSD", 1.0, notice)]
    assert [n.license for n in found[1]] == ["BSD"] and 0.8 <= found[1][0].coverage < 1
    assert [n.license for n in found[2]] == ["Apache-2.0", "Apache-2.0"]
    assert not any(found[i] for i in range(3, len(texts)))


def test_notices_exactly_at_the_least_coverage_are_found():
    short, long = "Released under the MIT License", TEMPLATES["ISC"]
    templates = {"short": short.lower().split(), "long": re.findall("[a-z]+", long.lower())}
    changed = long.replace("modify", "change").replace("purpose", "use").replace("fee", "charge").replace("hereby", "herewith")
    found = find_notices(f"Licensed under the MIT License. {changed}", templates, 80)
    assert [(n["license"], n["coverage"]) for n in found] == [("short", 0.8), ("long", 0.8)]


def test_variants_of_a_licence_are_told_apart():
    templates = {name: re.findall(r"[^\W_]+", text.lower()) for name, text in TEMPLATES.items()}
    gnu = "This work is licensed under the GNU {} Public License, version {}"
    expected = {
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0": ["CC-BY-4.0", "CC-BY-SA-4.0"],
        gnu.format("Lesser General", "3"): ["LGPL-3.0"],
        gnu.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("Affero General", "3"): ["AGPL-3.0"],
        gnu.format("General", "2"): ["GPL-2.0"],
        gnu.format("General", "3.0"): ["GPL-3.0"],
        "Released under the BSD License": [],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
    }
    assert {text: [n["license"] for n in find_notices(text, templates, 80)] for text in expected} == expected


def test_likely_texts_score_higher(spark):
    corpus = frame(spark, ["abababab abab ababab"] * 200 + ODD[:6])
    texts = frame(spark, ["abab ababab", "aabb qqzzkk", None, "", "abab ababab"])
    rows = {row.id: row for row in score_texts(texts, load_pieces(), corpus).collect()}
    assert rows[0].log_likelihood > rows[1].log_likelihood
    assert rows[0].log_likelihood == rows[4].log_likelihood
    assert (rows[2].n_tokens, rows[2].log_likelihood, rows[3].n_tokens) == (0, 0.0, 0)


def test_fluent_texts_score_higher_than_scrambled_ones_in_every_script(spark):
    # Sentences made up for the test, and the same characters in another order.
    fluent = ["мама мыла раму утром", "η γάτα κοιμάται εδώ", "今天天气很好我们去公园", "call 112 or 911; (not 119)"]
    scrambled = ["".join(np.random.default_rng(3).permutation(list(text))) for text in fluent]
    corpus = frame(spark, fluent * 50)
    rows = {row.id: row.log_likelihood / row.n_tokens for row in score_texts(frame(spark, fluent + scrambled), load_pieces(), corpus).collect()}
    assert all(rows[i] > rows[i + len(fluent)] + 1 for i in range(len(fluent)))


def test_each_token_is_predicted_from_all_other_windows(spark):
    model = load_pieces()
    texts = [invented(40, i, "abc") for i in range(30)] + ["水と火", None, ""] * 2
    cut = []
    for row in encode_texts(frame(spark, texts), model).orderBy("doc_id").collect():
        tokens = []
        for piece in row.pieces or []:
            if piece in model.byte_ids and model.byte_ids.index(piece) & 0xC0 == 0x80:
                tokens[-1] += (piece,)
            else:
                tokens.append((piece,))
        cut.append(tokens)
    windows = [[*zip(["", *t], t, [*t[1:], ""])] for t in cut]
    every = [w for text in windows for w in text]

    def log_probability(window):
        among = every.copy()
        among.remove(window)
        count = lambda *at: sum(all(w[i] == window[i] for i in at) for w in among)
        alone = (count(1) + 1) / (len(among) + len(model.surface))
        after = (count(0, 1) + PRIOR * alone) / (count(0) + PRIOR)
        before = (count(1, 2) + PRIOR * alone) / (count(2) + PRIOR)
        return np.log((count(0, 1, 2) + PRIOR * (after + before) / 2) / (count(0, 2) + PRIOR))

    logs = {w: log_probability(w) for w in set(every)}
    found = {row.id: row for row in score_texts(frame(spark, texts).repartition(4), model).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == [len(w) for w in windows]
    assert np.allclose([found[i].log_likelihood for i in range(len(texts))], [sum(logs[w] for w in text) for text in windows])


def test_main_text_leaves_boilerplate_out(spark):
    # Pages made up for the test.
    page = lambda i, more="": (
        f"<html><head><title>t</title><script>if (a < b) x = '</p>';</script></head><body><nav><a href='/'>{invented(3, i)}</a></nav>"
        f"<article><h1>{invented(5, i + 1)}</h1><p>{invented(60, i + 2)}.<p>Fish &amp;\n chips</article>{more}<footer>&copy; {invented(6, i + 3)}</footer></body></html>"
    )
    pages = [page(10 * i) for i in range(60)]
    odd = [page(5000, f'<div class="comments"><p>{invented(20, 9)}</p></div>'), None, "", "<", "<nav>menu</nav>"]
    rows = lambda htmls: spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string")
    found = {row.id: row.text for row in extract_main_text(rows(odd), fit_labeller(rows(pages))).collect()}
    assert found[0] == f"{invented(5, 5001)} {invented(60, 5002)}. Fish & chips"
    assert found[1] == found[2] == found[4] == ""


def test_a_head_may_be_left_unclosed():
    # Pages made up for the test.
    head = "<html><head><meta charset=utf-8><title>t</title><script>let a = '<p>';</script>\n"
    texts = lambda page: [block.text for block in split_blocks(page)]
    for start in ("<body>", "", "<noscript><style>p {}</style><body>", "</head><body>"):
        assert texts(f"{head}{start}<article><p>One.<p>Two.</article>") == ["One.", "Two."]
    assert texts(f"{head}Plain text<p>Two.") == ["Plain text", "Two."]


def test_quotes_belong_to_a_value_only_after_an_equals_sign():
    # Markup made up for the test.
    texts = lambda page: [block.text for block in split_blocks(page)]
    assert texts('<p title="5" tall">One two.</p>') == ["One two."]
    assert texts("<p title=\"a > b\" data-x = 'c > d'>One</p><p it's=1>Two</p>") == ["One", "Two"]
    assert texts("<p>1 < 2 and a <b") == ["1 < 2 and a <b"]


def test_articles_are_found_where_every_page_is_long(spark):
    # Pages made up for the test, each of 75 blocks.
    def page(i: int) -> tuple[str, str]:
        menu = "".join(f"<li><a href='/{j}'>{invented(2, i + j)}</a></li>" for j in range(20))
        parts = [invented(30, i + 100 + j) for j in range(50)]
        body = "".join(f"<p>{part}</p>" for part in parts)
        return f"<body><nav><ul>{menu}</ul></nav><article>{body}</article><footer>{'<p>a b</p>' * 5}</footer></body>", " ".join(parts)

    pages, expected = zip(*(page(1000 * i) for i in range(40)))
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {row.id: row.text for row in extract_main_text(rows, fit_labeller(rows)).collect()}
    assert sum(found[i] == text for i, text in enumerate(expected)) >= 38
