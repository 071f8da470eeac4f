"""Distrust far from blocked hosts, on made-up links."""

from __future__ import annotations

from metrotally.llm import url_filters


def test_distrust_reaches_hosts_far_away_and_in_large_graphs(spark):
    chain = [(f"http://h{k + 1}.io/", f"http://h{k}.io/") for k in range(11)]
    # Each of 20,000 links of a host carries a small share of the distrust, three times in a row.
    wide = [(f"http://w{k + 1}.io/" if i == 0 else f"http://x{k}-{i}.io/", f"http://w{k}.io/") for k in range(3) for i in range(20_000)]
    pages = spark.createDataFrame(
        enumerate(["http://h0.io/", "http://h11.io/", "http://w0.io/", "http://w3.io/", "http://alone.io/"]), "page_id long, url string")
    rules = spark.createDataFrame([("h0.io", "/", "block"), ("w0.io", "/", "block")], "host string, path string, verdict string")
    links = spark.createDataFrame(chain + wide, "from_url string, to_url string")
    found = {r.page_id: r.verdict for r in url_filters.judge_pages(pages, links, rules).collect()}
    assert found == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow"}
