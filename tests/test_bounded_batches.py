"""Python steps hold a few pages or texts at a time, however large their Arrow batches are."""

from __future__ import annotations

import pyarrow as pa

from jobsift.operators import pos_model
from jobsift.sources import html_pages


def test_pages_are_parsed_a_few_at_a_time():
    # A made-up page with one card.
    html = '<div class="resultContent"><a id="j1" href="/j1">Cook</a></div><div class="jobsearch-jobDescriptionText">soup</div>'
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(250)), "category": ["c"] * 250, "fetched_at": pa.array([0] * 250, pa.timestamp("us", "UTC")),
                                        "html": [html] * 250, "job_link": ["/j1"] * 250})
    for step in (html_pages._cards_of_batches, html_pages._descriptions_of_batches):
        sizes = [part.num_rows for part in step(iter([pages]))]
        assert sum(sizes) == 250 and max(sizes) <= html_pages.PAGES_AT_ONCE


def test_memory_of_read_pages_is_given_back_after_each_batch(monkeypatch):
    given_back = []
    pool = type("Pool", (), {"release_unused": lambda self: given_back.append(1)})()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    pages = pa.RecordBatch.from_pydict({"job_link": ["/j1"] * 150, "fetched_at": pa.array([0] * 150, pa.timestamp("us", "UTC")), "html": ["<p>soup"] * 150})
    assert sum(part.num_rows for part in html_pages._descriptions_of_batches(iter([pages] * 3))) == 450
    assert len(given_back) == 3


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    root = html_pages.parse_html("<div><p>a<p>b</div>")
    assert all(node.parent is None for node in html_pages._walk(root))


def test_each_text_is_tagged_by_its_own_model():
    models = [pos_model.Tagger([("a", tag, 1)], [(pos_model.START, tag, 1)]) for tag in ("NN", "VB")]
    found = pos_model._tagged(models, pa.array([["a"], ["a", "a"], []]), pa.array([1, 0, 1]))
    assert found.to_pylist() == [["VB"], ["NN", "NN"], []]
