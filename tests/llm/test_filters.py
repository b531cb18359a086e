"""Language, quality, URL and benchmark filters, and main text of pages."""

import re
import time

import numpy as np
import pytest

from harmonia.llm import decontamination, html_text, languages, quality, urls

ENGLISH = "the quick brown fox jumps over the lazy dog and then the cat sleeps in the warm house with other animals".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund und die katze schläft im warmen haus mit anderen tieren".split()


def sentence(words, seed, n=25):
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, sentence(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", 7) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_languages_of_unseen_and_odd_texts(spark, labelled):
    model = languages.fit_language_codes(labelled.where("doc_id < 150"))
    unseen = languages.identify_languages(labelled.where("doc_id >= 150"), model)
    assert unseen.where("lang <> lang_pred").count() == 0
    assert unseen.columns == ["doc_id", "text", "lang", "lang_pred", "score", "ambiguous"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 34"), (4, "the dog " * 20000), (4, "the dog " * 20000)], "doc_id long, text string")
    found = [(r.doc_id, r.lang_pred, r.score) for r in languages.identify_languages(odd, model).collect()]
    assert found[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert found[3][1] == "en" and found[3] == found[4] and 0.5 < found[3][2] <= 1


def test_language_filter_keeps_columns_and_handles_missing_labels(spark, labelled):
    model = languages.fit_language_codes(labelled)
    clashing = labelled.selectExpr("*", "1 AS lang_pred", "2 AS row")
    kept = languages.keep_identified(clashing, model)
    assert kept.columns == clashing.columns and kept.count() == 200
    nothing = languages.fit_language_codes(labelled.where("false"))
    assert languages.identify_languages(labelled, nothing).where("lang_pred <> 'und'").count() == 0
    assert languages.keep_identified(labelled, nothing).count() == 200


def test_codewords_differ_in_many_places():
    for count in (2, 3, 5, 12):
        code = languages.codewords(count)
        apart = [(code[i] != code[j]).sum() for i in range(count) for j in range(i)]
        assert min(apart) >= (1 if count == 2 else code.shape[1] // 4)


def test_quality_of_unseen_and_odd_texts(spark):
    def text(i):
        return sentence(ENGLISH, i) if i % 3 else " ".join(w for w in ENGLISH[i % 7 :][:6] for _ in range(9))

    rows = spark.createDataFrame([(i, text(i), int(i % 3 > 0)) for i in range(300)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.where("doc_id < 240"))
    assert quality.score_quality(rows.where("doc_id >= 240"), model).where("predicted <> quality").count() == 0
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, ""), (3, "a " * 50000)], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score and all(0 <= r.score <= 1 for r in odd)
    one_label = quality.fit_quality(rows.where("quality = 1"))
    assert one_label is None
    assert {r.score for r in quality.score_quality(rows, one_label).collect()} == {0.5}


def test_url_rules_and_words(spark):
    pages = spark.createDataFrame(
        [
            ("http://a.example.net/en/1", "allow", "example.net/en/"),
            ("http://a.example.net/de/1", "block", "net/"),
            ("HTTPS://WWW.Example.COM/de/x?q#f", "block", "example.com/de/"),
            ("http://xexample.com/de/x", "allow", None),
            ("http://b.org/fr/", "allow", "org/fr/"),
            ("http://casinonight.example.com/en/1", "block", None),
            ("http://warmhouse.example.com/en/1", "allow", None),
            ("http://warmhouse.example.com/en/1", "allow", None),
            ("no address", "allow", None),
            ("", "allow", None),
            (None, "allow", None),
        ],
        "url string, wanted string, rule string",
    )
    counts = spark.createDataFrame([("warm", 50), ("house", 50), ("night", 50), ("example", 50)], "word string, count long")
    found = urls.judge_urls(pages.withColumnRenamed("rule", "by").selectExpr("*", "1 AS host"), counts).collect()
    assert len(found) == 11
    assert [(r.url, r.verdict, r.rule) for r in found if (r.verdict, r.rule) != (r.wanted, r.by)] == []
    assert {(r.host, r.path) for r in found if r.url and "COM" in r.url} == {("www.example.com", "/de/x")}
    words = {r.name: r.words for r in urls.segment_names(spark.createDataFrame([("warmhousenight",), ("",)], "name string"), counts).collect()}
    assert words == {"warmhousenight": ["warm", "house", "night"]}
    assert urls.judge_urls(pages.where("false").drop("rule"), counts).count() == 0
    clashing = urls.judge_urls(pages.selectExpr("url", "1 AS score", "2 AS row"), counts)
    assert clashing.columns == ["url", "score", "row", "host", "path", "rule", "verdict"] and {(r.score, r.row) for r in clashing.collect()} == {(1, 2)}
    long_word = "donaudampfschifffahrtsgesellschaft"
    known = counts.union(spark.createDataFrame([(long_word, 50)], counts.schema))
    assert urls.segment_names(spark.createDataFrame([("warm" + long_word,)], "name string"), known).first().words == ["warm", long_word]


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_benchmark_matches_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["a", "b", "É", "x1", "the", "longerword", "zzz"]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([3, 10, 14, 25, 1, 12])] + [(7, None), (8, "!?"), (None, "null id item text"), (1, "second text of one id")]
    docs = [(i, ", ".join(rng.choice(vocabulary, 60)) + " " + items[i % 6][1].upper().replace("É", "É") * (i % 2)) for i in range(40)]
    docs += [(98, None), (99, ""), (99, "null ID-item text"), (None, "The the THE " * 3000)]
    windows = {}
    for item, text in items:
        w = words_of(text)
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + 10]), set()).add(item)
    wanted = []
    for doc, text in docs:
        w, hit, by = words_of(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    by |= windows[tuple(w[j : j + n])]
        wanted.append((str(doc), len(w), len(hit), sorted(map(str, by))))
    table, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (10**6, 100):
        found = decontamination.find_matches(table, tests, block_bytes=block_bytes).withColumn("hit", decontamination.words_hit("matches"))
        assert sorted((str(r.doc_id), r.n_words, r.hit, sorted({str(m.item) for m in r.matches})) for r in found.collect()) == sorted(wanted)
    clean = decontamination.remove_contaminated(table.selectExpr("*", "1 AS matches"), tests)
    assert clean.columns == ["doc_id", "text", "matches"] and clean.count() == sum(not w[2] for w in wanted)
    assert decontamination.find_matches(table, tests.where("false")).where("size(matches) > 0").count() == 0


def test_benchmark_items_of_repeated_words(spark):
    docs = spark.createDataFrame([(1, "the " * 20000, 5), (2, "the " * 9, 5)], "doc_id long, text string, earlier_matches int")
    items = spark.createDataFrame([(1, "the " * 4000), (2, "The the"), (3, "other words")], "item_id long, text string")
    for block_bytes in (10**6, 100):
        found = decontamination.find_matches(docs, items, block_bytes=block_bytes).withColumn("hit", decontamination.words_hit("matches"))
        assert sorted((r.doc_id, r.earlier_matches, r.hit, sorted((m.item, m.first_word, m.n_words) for m in r.matches)) for r in found.collect()) == [
            (1, 5, 20000, [("1", 0, 20000), ("2", 0, 20000)]),
            (2, 5, 9, [("2", 0, 9)]),
        ]


PAGE = (
    '<!DOCTYPE html><html><head><title>News</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul></nav>'
    '<div class="ad">Buy this now, it is cheap</div>{open}<h1>Big  day</h1><p>It was a <b>very</b> fine day &amp; all\n was well.<p>More to say<br>here.</p>'
    '<div class="comments"><p>I was first to comment here</p></div>{close}<footer>&copy; somebody</footer></body></html>'
)


def test_main_text_of_marked_and_unmarked_pages(spark):
    wanted = "Big day It was a very fine day & all was well. More to say here."
    marked = PAGE.format(open="<article>", close="</article>")
    pages = spark.createDataFrame([(1, marked, 5), (2, PAGE.format(open="<div>", close="</div>"), 5), (3, None, 5), (4, "", 5), (5, "<p>" * 20000 + "word", 5), (6, "<!-- open", 5)], "page_id long, html string, text int")
    weights = html_text.learn_weights(pages)
    texts = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages, weights).collect()}
    assert texts[1] == texts[2] == (wanted, len(wanted))
    assert texts[3] == texts[4] == texts[6] == ("", 0) and texts[5] == ("word", 4)
    assert html_text.learn_weights(pages.where("false")) == {}


def test_lists_and_link_boxes_do_not_cut_an_article(spark):
    links = "".join(f'<li><a href="/{i}">Story {i}</a></li>' for i in range(10))
    box, points = f'<div class="related"><ul>{links}</ul></div>', "<ul><li>first point of the day</li><li>second point of the day</li></ul>"
    menu = f"<nav><ul>{links}</ul></nav>"
    body = f"<p>Short start.</p>{box}<p>Middle of it.</p><ul>{links}</ul><p>Near the end.</p>{points}"
    wanted = f"Short start. Middle of it. {' '.join(f'Story {i}' for i in range(10))} Near the end. first point of the day second point of the day"
    plain = f"<p>Short start.</p>{box}<p>Near the end.</p>{points}{box}"
    pages = [f"<body>{menu}<{tag}>{body}{box}</{tag}>{menu}</body>" for tag in ("article", "main")] + [f"<body>{menu}<div>{plain}</div>{menu}</body>"]
    weights = html_text.learn_weights(spark.createDataFrame([(p,) for p in pages + [PAGE.format(open="<article>", close="</article>")] * 20], "html string"))
    assert [html_text.main_text(p, weights) for p in pages] == [wanted, wanted, "Short start. Near the end. first point of the day second point of the day"]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><p>{}</p></body>',
        '<div class="content no-sidebar"><p>{}</p></div>',
        '<article class="post comments-open"><p>{}</p></article>',
        '<body class="widget"><article class="notice"><p>{}</p></article></body>',
        '<div class="related">Teaser</div><main><div id="widget"><article><p>{}</p></article></div></main>',
        '<div class="widget"><article><p>{}</p></article></div><div class="comments"><article>I was first</article></div>',
        '<p>{}</p><div class="main_menu">Home</div><div class="x related-posts">More</div><div role="navigation">Next</div>',
    ],
)
def test_names_of_wrappers_do_not_hide_the_text(page):
    text = "It was a fine day and all was well."
    assert html_text.main_text(page.format(text), {}) == text


@pytest.mark.parametrize(
    "extra",
    [
        '<article class="comment"><p>I was first</p></article>',
        '<div class="user-comments">I was first</div>',
        '<div id="comments-12">I was first</div>',
        '<div class="ad-300x250">Buy now</div>',
        '<section class="post_ad">Buy now</section>',
    ],
)
def test_comments_and_adverts_are_left_out(extra):
    text = "It was a fine day and all was well."
    assert html_text.main_text(f"<body><article><p>{text}</p>{extra}</article></body>", {}) == text
    assert html_text.main_text(f"<body><article><p>{text}</p></article>{extra}</body>", {}) == text
    assert html_text.main_text(f"<body>{extra}<article><p>{text}</p></article></body>", {}) == text


@pytest.mark.parametrize("broken", ["<a", '<a href="', "<a <b '", "<!", "<script", "</b", "<i></b>", '<a title="x>y</a>', "<i><b></u>"])
def test_broken_pages_are_read_in_one_pass(broken):
    start = time.monotonic()
    found = html_text.main_text("<p>Some words here.</p>" + broken * 50_000, {})
    assert found.startswith("Some words here.") and time.monotonic() - start < 10


def test_quotes_that_do_not_pair_hide_no_text():
    assert html_text.main_text('<article><p>One two</p><a title="x>three</a><p>four</p></article>', {}) == "One two three four"
    assert html_text.main_text("<article><p>One two</p><p>if a <b and c", {}) == "One two if a <b and c"
