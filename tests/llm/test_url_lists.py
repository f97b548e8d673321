"""URL lists: every capture against a plain search through the list's history."""

from __future__ import annotations

import datetime as dt
import random

from fillmark.llm import url_lists


def judged_plainly(host, day, entries):
    for k in range(len(host.split("."))):
        domain = ".".join(host.split(".")[k:])
        past = [(d, url_lists.ACTIONS.index(a)) for n, d, a in entries if n == domain and d and d <= day and a in url_lists.ACTIONS]
        if past and max(past)[1] > 0:
            return domain, max(past)[1] == 2
    return None, False


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rng.randint(0, 30))
    domains = ["a.org", "x.a.org", "y.x.a.org", "b.org", "org", "c.com"]
    entries = [(rng.choice(domains), day(), rng.choice(url_lists.ACTIONS)) for _ in range(80)]
    entries += [(None, day(), "block"), ("c.com", None, "block"), ("c.com", day(), None), ("c.com", day(), "unknown")]
    hosts = ["a.org", "x.a.org", "z.y.x.a.org", "b.org", "notb.org", "c.com", "d.net"]
    captures = [(i, f"HTTP://user@{rng.choice(hosts).upper()}:80/p?q=b.org#a.org", dt.datetime.combine(day(), dt.time(rng.randint(0, 23))), "x")
                for i in range(400)]
    odd = [(900, None, captures[0][2], "x"), (901, "not a url", captures[0][2], "x"), (902, "", None, None), (None, "http://a.org", None, "x"),
           (0, *captures[0][1:])]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures + odd, "page_id long, url string, fetched_at timestamp, domain string"),
        spark.createDataFrame(entries, "domain string, listed_on date, action string")).collect()
    assert len(got) == 405
    for r in got:
        if r.url and r.fetched_at and "://" in r.url:
            host = r.url.split("@")[1].split(":")[0].lower()
            assert (r.host, r.listed_domain, r.blocked) == (host, *judged_plainly(host, r.fetched_at.date(), entries))
        else:
            assert r.listed_domain is None and not r.blocked


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.org", dt.datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "domain string, listed_on date, action string")
    assert not url_lists.judge_captures(captures, entries).first().blocked
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0
