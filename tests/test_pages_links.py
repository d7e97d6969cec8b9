"""Page routing, extraction precedence, anchors and redirect unwrapping on hand-made pages."""

from __future__ import annotations

from datetime import datetime

from jobsift import jobs
from jobsift.sources import links as lk

PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"


def page_frame(spark, rows):
    return spark.createDataFrame([(i, u, datetime(2026, 1, 1), s, h) for i, (u, s, h) in enumerate(rows)], PAGES)


LEVER_PAGE = """<html><head>
<script type="application/ld+json">{not json</script>
<script type="application/ld+json">{"@graph": [{"@type": "Organization", "name": "Org"},
 {"@type": ["JobPosting"], "name": "Data &amp; ML Intern", "hiringOrganization": {"name": ""},
  "jobLocation": [{"address": {"addressLocality": "Berlin", "addressCountry": {"name": "DE"}}}, "Remote"],
  "baseSalary": {"value": {"minValue": 50, "maxValue": 0, "unitText": "HOUR"}}}]}</script>
<meta property="og:site_name" content="Lever Site"><style>.x{}</style></head>
<body><div class="posting-headline"><h2>Headline <!-- hidden --> Title<br></h2></div>
<div class="posting-categories"><span class="sort-by-location">Berlin</span></div><div>Acme Corp</div>
<div class="content"><p>Requirements: Python.</p><script>var p = "</p>";</script><p>Pay $20 / hour</p></div>
"""


def test_redirects_are_unwrapped_twice(spark):
    hrefs = [
        "//duckduckgo.test/l/?uddg=https%3A%2F%2Fx.test%2Fa%2520b",
        "//duckduckgo.test/l/?uddg=&uddg=https%3A%2F%2Fy.test%2Fp%2Bq+r&rut=1",
        "https://www.bing.test/ck/a?u=x",
        "/settings",
        "",
        "https://boards.greenhouse.test/blue_sky-labs/jobs/1",
    ]
    df = lk.canonicalize_urls(spark.createDataFrame([(h,) for h in hrefs], "href string"))
    got = {r.href: r for r in df.collect()}
    assert got[hrefs[0]].target_url == "https://x.test/a b"
    assert got[hrefs[1]].target_url == "https://y.test/p+q r"
    assert got[hrefs[2]].target_url == hrefs[2] and got[hrefs[2]].domain == "www.bing.test"
    assert got["/settings"].domain == "" and got["/settings"].company_hint == "Settings"
    assert got[""].company_hint == ""
    row = got[hrefs[5]]
    assert row.source == "job-boards.greenhouse.test" and row.company_hint == "Blue Sky Labs"


def test_each_page_is_parsed_once(spark, small, capsys):
    jobs.extract_jsonld(spark, small).explain()
    assert capsys.readouterr().out.count("BatchEvalPython [page_extract(") == 1
