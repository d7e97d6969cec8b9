"""URL rules, line quality, page texts and benchmark leaks against plain versions and known answers."""

import os
import re
import tracemalloc
from html import unescape
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from jobsift.llm import decontamination, jobs, line_quality, min_cut, url_rules
from jobsift.llm import main_text as extraction
from jobsift.llm.main_text import extract_main_text, main_text


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def judged(url: str | None, rules) -> tuple:
    rest = re.match(r"[^?#]*", url.split("://", 1)[1])[0] if url and "://" in url else ""
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_urls_are_judged_by_the_longest_rule(spark, folder):
    rules = [*jobs.URL_RULES, ("b.org", "", "block"), ("a.b.org", "/x", "allow"), ("org", "/en/", "block")]
    odd = [None, "", "no host", "http://", "HTTP://ORG/?x", "http://org/", "http://a.b.org/x/y#z", "x://ÀB.org/es/", "a://b://c.org/"]
    odd += [f"https://{h}example.{t}/{p}" for h, t, p in product(["", "www.", "not", "a.b."], ["org", "com"], ["es/1", "en/17", "en/2", "de/", "fr/x?y/z", ""])]
    urls = odd * 2 + [r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [judged(u, rules) for u in urls]
    assert url_rules.judge_urls(pages, listed.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts_are_exact(spark, odd_documents, sample_texts):
    field = line_quality.fit([], np.zeros(0, bool))
    more = sample_texts.where("length(text) < 3000").union(
        spark.createDataFrame([(-1, "a b c a b c\na b c\n\na b c\nx\x1cy  a", "en", "s", 1), (-2, "a b c", "en", "s", 1)], sample_texts.schema)
    )
    for docs in (odd_documents.where("length(text) < 3000 or text is null"), more):
        got = {r.doc_id: tuple(r)[1:6] for r in line_quality.judge_documents(docs, field).collect()}
        assert got == {r.doc_id: plain_counts(r.text or "") for r in docs.collect()}


def test_fitting_works_through_the_texts_in_slices():
    line = b"words made up for the test " * 40
    texts = [b"\n".join([line] * 50)] * 150
    tracemalloc.start()
    line_quality.fit(texts, np.arange(len(texts)) % 2 == 0, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * sum(map(len, texts))


def test_best_labels_are_the_likeliest():
    rng = np.random.default_rng(2)
    field = line_quality.LineField(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    text = np.repeat([0, 2, 3], [1, 6, 4])
    features = rng.normal(size=(len(text), 3))
    labels = line_quality.best_labels(field, features, text)
    for one in (0, 2, 3):
        scores = (features @ field.features)[text == one]
        score = lambda path: sum(s[k] for s, k in zip(scores, path, strict=True)) + sum(field.pairs[p] for p in zip(path, path[1:], strict=False))
        assert score(labels[text == one]) == max(map(score, product([0, 1], repeat=len(scores))))


def test_quality_is_right_on_documents_it_was_not_fitted_on(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = line_quality.fit_on_labels(docs, labels.where("doc_id % 2 = 0"))
    rows = line_quality.judge_documents(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.97 * len(rows) > 50


def test_minimum_cut_is_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        gains = rng.normal(size=n).tolist()
        edges = [(i, j, float(rng.random())) for i in range(n) for j in range(i) if rng.random() < 0.6]
        cost = lambda side: sum(abs(g) for g, s in zip(gains, side, strict=True) if (g > 0) != s) + sum(w for i, j, w in edges if side[i] != side[j])
        assert cost(min_cut.minimum_cut(gains, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


#: A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>var x = "<p>no</p>";</script></head><body class=has-sidebar>
<header><a href=/>Home</a></header><nav><ul><li><a href="/a">Cats</a><li><a href="/b">Dogs</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site work. Do you agree with all of them?</p></div>
<div id=content><h1>About &amp; cats</h1><p>Cats are small animals that live&nbsp;with people,
 and many people <b>like</b> them a lot.<br><p>They   sleep.<ul><li>One</li><li>Two &lt;cats&gt;</li></ul>
<div class="ad">Buy our food for cats now, it is the best food that you can get.</div><p>That is all there is to say about them.</p></div>
<section id="comments"><p>What a fine article, I have read it many times and I will read it again.</p></section>
<form><p>Write to us about anything that you would like to know about cats.</p><input></form><footer>&copy; us</footer>"""


def test_main_text_of_a_page(spark):
    want = """About & cats
Cats are small animals that live with people, and many people like them a lot.
They sleep.
One
Two <cats>
That is all there is to say about them."""
    assert main_text(PAGE) == want
    assert main_text("<p>" * 20_000 + "x" + "</div>" * 20_000 + "<a href='") in ("", "x")
    rows = [(1, PAGE, "u"), (1, PAGE, "u"), (2, None, None), (3, "", "v"), (4, "<nav>Menu</nav><", "w")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()))
    assert got == [(1, want), (1, want), (2, ""), (3, ""), (4, "")]


#: Made-up pages with markup that is valid or that browsers forgive, and their text.
SENTENCE = "Cats are small animals that live with people, and many like them."
FORGIVEN = [
    (f"<form><select><option>One<option>Two</select></form><div><p>{SENTENCE}</p><p>They sleep.</p></div>", f"{SENTENCE}\nThey sleep."),
    (f'<div><p title="5" wide">First one here.</p><p>{SENTENCE}</p><p>"So" it is.</p></div>', f'First one here.\n{SENTENCE}\n"So" it is.'),
    (f'<article class="post comments-open"><p>{SENTENCE}</p></article>', SENTENCE),
    (f'<main class="has-sidebar"><p>{SENTENCE}</p></main><div class="ad-box"><p>{SENTENCE}</p></div>', SENTENCE),
    ("<nav><a href=/>Home</a></nav><div><p>Cats sleep.</p><p>Dogs bark.</p><p>Birds sing</p></div><footer>Us</footer>", "Cats sleep.\nDogs bark.\nBirds sing"),
    (f"<button>Go<p>{SENTENCE}</p>", f"Go {SENTENCE}"),
]


def test_no_text_is_lost_to_odd_markup(spark, folder):
    fitted = extraction.fit_on_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    for weights in (fitted, extraction.START_WEIGHTS):
        for page, want in FORGIVEN[:5]:
            assert main_text(page, weights) == want
    assert SENTENCE in main_text(FORGIVEN[5][0])


def test_articles_are_extracted_whole_and_the_cut_decides_unclear_blocks(spark, folder):
    """Against a plain reading of the stored pages, whose text stands in one article without other markup."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    weights = extraction.fit_on_pages(pages)
    turned = 0
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", row.html or "", re.S)
        parts = re.split(r"</?(?:p|h1|ul|li)(?:\s[^>]*)?>", article[1] if article else "")
        blocks = [" ".join(unescape(re.sub("<[^>]+>", "", part.replace("<br>", " "))).split()) for part in parts]
        assert main_text(row.html or "", weights) == "\n".join(filter(None, blocks))
        page = extraction.read_blocks(row.html or "")
        gains = [around + np.dot(weights, x) for around, x in zip(page.around, page.features, strict=True)]
        bare = [np.dot(weights, x) for x in page.features]  # as if no element told anything
        turned += sum((gain > 0) != label for gain, label in zip(bare, min_cut.minimum_cut(bare, page.edges), strict=True))
        if len(gains) <= 12:
            sides = list(product([False, True], repeat=len(gains)))
            costs = [
                sum(abs(g) for g, x in zip(gains, side, strict=True) if (g > 0) != x) + sum(w for i, j, w in page.edges if side[i] != side[j])
                for side in sides
            ]
            assert tuple(min_cut.minimum_cut(gains, page.edges)) == sides[int(np.argmin(costs))]
    assert turned > 20


def test_weights_without_examples_are_the_start_weights(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>"), (2, None)], "page_id long, html string")
    assert extraction.fit_on_pages(pages) == extraction.fit_on_pages(pages.limit(0)) == extraction.START_WEIGHTS
    assert extract_main_text(pages.limit(0)).collect() == []


def test_leaks_are_found_and_others_left_alone(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    passages = {r.item_id: " ".join(r.text.split()) for r in items.collect() if r.text}
    long = next(x for x in passages.values() if len(x.split()) > 30)
    edited = " ".join(w for i, w in enumerate(long.upper().split()) if i % 6)
    odd = [(-1, None), (-2, ""), (-3, "so " * 90 + edited + " so" * 90), (-4, " ".join(reversed(long.split())))]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    bench = decontamination.fit_benchmark(items, docs)
    got = {r.doc_id: set(r["items"]) for r in decontamination.find_leaks(docs, bench).collect()}
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in docs.collect()}
    want = {i: {k for k, p in passages.items() if p in text} for i, text in texts.items()}
    assert got.pop(-3) and not want.pop(-3)
    assert got == want and any(want.values())
    assert decontamination.fit_benchmark(items.limit(0), docs) is None
    assert decontamination.find_leaks(docs, None).where("leaked").count() == 0


def made_up_words(rng, n: int) -> str:
    return " ".join("".join(rng.choice(list("abcde"), 4)) for _ in range(n))


def leaked_items(spark, passages: list[str], texts: list[str]) -> list[list[int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = decontamination.find_leaks(docs, decontamination.fit_benchmark(items, docs))
    return [r["items"] for r in found.orderBy("doc_id").collect()]


def test_passages_that_most_documents_leak_are_found(spark):
    rng = np.random.default_rng(6)
    passages = [made_up_words(rng, n) for n in (12, 40, 30, 30)]
    leaks = [[k for k, every in enumerate((1, 2, 50)) if i % every == 0] for i in range(100)]
    texts = [" ".join([made_up_words(rng, 60), *(f"{passages[k]} {made_up_words(rng, 60)}" for k in own)]) for own in leaks]
    assert leaked_items(spark, passages, texts) == leaks


def test_long_passages_are_found(spark):
    rng = np.random.default_rng(7)
    passages = [made_up_words(rng, n) for n in (49, 120, 160, 250, 1000) * 4]
    texts = [f"{made_up_words(rng, 100 + i)} {p} {made_up_words(rng, 100)}" for i, p in enumerate(passages)]
    openings = [" ".join(p.split()[: len(p.split()) // 3]) for p in passages]
    assert leaked_items(spark, passages, texts + openings) == [[i] for i in range(20)] + [[]] * 20


def test_pipeline_keeps_columns_and_clean_documents(spark, folder):
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    docs = stored.union(stored.limit(3)).union(stored.limit(1).selectExpr("cast(null as long)", "cast(null as string)", "lang", "source", "n_chars"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, folder).collect(), stored.schema)
        assert kept.columns == stored.columns and 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    last = corpus_pipeline.encode_texts(spark, docs, folder)
    assert last.join(docs, ["doc_id", "text"]).count() == docs.count()
