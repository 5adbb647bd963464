"""Card and description extraction on small pages built here (made up for
the test), and crawl requests against a plain-Python expansion."""

from __future__ import annotations

import pytest

import datetime as dt
import urllib.parse

from jobsift.plans import pages as P
from jobsift.sources import html_pages as H
from jobsift.sources.tables import read_table

CARD = """<div class="job_seen_beacon"><table><tr><td class="resultContent">
  <h2 class="jobTitle"><a id="{id}" href="/rc/clk?jk={id}&amp;fccid=ab&amp;vjs=3"><span>{title}</span></a></h2>
  {extra}
  <div class="company_location"><span class="companyName">  {company} </span>
  <div class="companyLocation">{location}</div></div>{salary}{date}</td></tr></table></div>"""

PAGE = "<html><body><div id='cards'>{}</div></body></html>"


def _page():
    cards = [
        CARD.format(id="job_1", title="Data &amp; ML\n   Engineer", extra="", company="Acme &amp; Co.",
                    location="Remote in  Springfield", salary='<div class="metadata salary-snippet-container">'
                    '<div>\n  $90,000 a year\n </div></div>',
                    date='<span class="date"><span class="hidden">Posted</span> 30+ days ago</span>'),
        CARD.format(id="job_2", title="Analyst", extra='<a href="/cmp/x" class="companyLink">reviews</a>',
                    company="Beta", location="Austin, TX",
                    salary='<div class="metadata estimated-salary-container"><span>Estimated $1 a year</span></div>',
                    date=""),
    ]
    return PAGE.format("".join(cards))


def test_card_fields_from_a_page():
    cards = H.page_cards(_page())
    assert [c["job_ID"] for c in cards] == ["job_1", "job_2"]
    first, second = cards
    assert first["job_link"] == "/rc/clk?jk=job_1&fccid=ab&vjs=3"
    assert first["job_title"] == "Data & ML Engineer"
    assert first["company"] == "Acme & Co."
    assert first["location"] == "Remote in Springfield"
    assert first["salary"] == "$90,000 a year"
    assert first["date_posted"] == "Posted 30+ days ago"
    assert second["job_title"] == "Analyst reviews"
    assert second["salary"] == "" and second["estimated_salary"] == "Estimated $1 a year"
    assert second["date_posted"] == ""


def test_broken_pages_give_no_cards():
    assert H.page_cards("") == []
    assert H.page_cards(None) == []
    assert H.page_cards("<html><body><form class='captcha'>are you human?</form></body></html>") == []
    truncated = _page()[: _page().index("job_2") + 20]
    assert [c["job_ID"] for c in H.page_cards(truncated)][0] == "job_1"


def test_description_text_once_without_script():
    html = ('<html><head><script>var s="</p>";</script></head><body>'
            '<div class="jobsearch-JobComponent-description"><div class="jobsearch-jobDescriptionText">'
            '<p>Build &amp; ship</p><p>pipelines<br>daily</p></div></div></body></html>')
    assert H.page_description(html) == "Build & ship pipelines daily"
    assert H.page_description("<div class='expired'>gone</div>") is None
    assert H.page_description("<div class='jobsearch-jobDescriptionText'>  </div>") is None


def test_salary_estimate_flag(spark):
    pages = spark.createDataFrame(
        [(1, "data engineer", dt.datetime(2024, 1, 1), _page())],
        "page_id long, category string, fetched_at timestamp, html string")
    default = {r.job_ID: r.salary for r in H.extract_salary(pages).collect()}
    with_estimate = {r.job_ID: r.salary for r in H.extract_salary(pages, use_estimate=True).collect()}
    assert default == {"job_1": "$90,000 a year", "job_2": ""}
    assert with_estimate == {"job_1": "$90,000 a year", "job_2": "Estimated $1 a year"}


def _form_encode(s: str) -> str:
    return urllib.parse.quote_plus(s, safe="*").replace("~", "%7E")


def test_crawl_plan_against_plain_expansion(spark, sf001):
    got = sorted(tuple(r) for r in P.crawl_plan(spark, sf001).collect())
    expected = []
    for t in read_table(spark, sf001, "crawl_targets").collect():
        if not t.enabled or t.num_pages is None or t.num_pages < 1:
            continue
        for start in range(0, 10 * t.num_pages, 10):
            url = (f"https://jobs.example.com/jobs?q={_form_encode(t.search_term)}"
                   f"&l={_form_encode(t.search_location)}&sort=date&start={start}")
            expected.append((t.target_id, t.search_term, t.search_location, start, url))
    assert got == sorted(expected)


def test_page_queries_run_over_the_tables(spark, odd):
    cards = P.extract_cards(spark, odd)
    n_cards = cards.count()
    attached = P.attach_descriptions(spark, odd)
    assert attached.count() == n_cards
    staged = P.pages_to_postings(spark, odd)
    assert staged.count() == n_cards
    assert staged.filter("job_ID = '' or job_description = ''").count() == 0
    added = P.pages_to_store(spark, odd)
    assert added.select("job_ID").distinct().count() == added.count()
    store_ids = read_table(spark, odd, "posting_store").select("job_ID")
    assert added.join(store_ids, "job_ID").count() == 0
    yields = P.crawl_yield(spark, odd)
    assert yields.count() == read_table(spark, odd, "crawl_targets").count()
    assert yields.agg({"cards": "sum"}).first()[0] == n_cards


def test_omitted_end_tags_do_not_join_cards():
    from jobsift.sources import html_pages

    card = '<td class=resultContent><a id=j{0} href=/v{0}>Title {0}</a><span class=companyName>Firm {0}</span>'
    cards = html_pages.page_cards(f"<table><tr>{card.format(1)}{card.format(2)}<tr>{card.format(3)}</table>")
    assert [(c["job_ID"], c["job_title"], c["company"]) for c in cards] == [(f"j{i}", f"Title {i}", f"Firm {i}") for i in (1, 2, 3)]


@pytest.mark.parametrize("tag", ["<p>", "<li>", "<div>", "<b>"])
def test_thousands_of_unclosed_elements(tag):
    from jobsift.sources import html_pages

    html = "<div class=jobsearch-jobDescriptionText>" + f"{tag}word " * 5000
    assert html_pages.page_description(html) == " ".join(["word"] * 5000)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fetch_plan_lists_new_postings_without_a_saved_page(spark, request, which):
    from jobsift.operators.crawl import detail_fetch_plan

    data_dir = request.getfixturevalue(which)
    cards = P.extract_cards(spark, data_dir)
    saved = read_table(spark, data_dir, "detail_pages").select("job_link")
    store = read_table(spark, data_dir, "posting_store")
    links, stored = {r.job_link for r in saved.collect()}, {r.job_ID for r in store.select("job_ID").collect()}
    expected, new = {}, set()
    for c in cards.collect():
        if c.job_link.startswith("/") and c.job_link not in links:
            expected[c.job_link] = max(c.timeScraped, expected.get(c.job_link, c.timeScraped))
            if c.job_ID and c.job_ID not in stored:
                new.add(c.job_link)
    plan = P.detail_fetch_plan(spark, data_dir)
    assert new and sorted(map(tuple, plan.collect())) == sorted((x, "https://jobs.example.com" + x, expected[x]) for x in new)
    assert detail_fetch_plan(cards, saved.union(plan.select("job_link")), store).isEmpty()
