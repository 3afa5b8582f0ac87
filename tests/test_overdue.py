"""Overdue alerts against a plain definition, in one go and with a stop, on made-up scrapes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F
from starhouse.streaming.overdue import follow_books, needed_rows, overdue_scrape_alerts

WEEK = dt.timedelta(days=7)


def _plain(rows):
    """Every scrape that no later one of its book follows until it is overdue."""
    books, end, alerts = defaultdict(list), max(r[2] for r in rows), []
    for book, scraped, landed in rows:
        books[book].append((scraped, landed))
    for book, seen in books.items():
        for scraped in {s for s, _ in seen}:
            due = max(scraped + WEEK, min(l for s, l in seen if s == scraped))
            if due <= end and not any(s > scraped and l <= due for s, l in seen):
                alerts.append((book, scraped, due))
    return alerts


def _scrapes(seed, n=700):
    rng, start, rows = random.Random(seed), dt.datetime(2021, 1, 1), []
    for _ in range(n):
        book = rng.choice("aaaaaaaaaabcdefghij")
        scraped = start + dt.timedelta(hours=rng.randrange(24 * 120))
        late = dt.timedelta(days=rng.randint(2, 40)) if rng.random() < 0.1 else dt.timedelta(hours=rng.choice([0, 1]))
        rows.append((book, scraped, scraped + late))
    rows += rows[:20]
    # the newest row lands overdue
    rows.append(("z", start, start + dt.timedelta(days=170)))
    return sorted(rows, key=lambda r: r[2])


def test_dropped_rows_do_not_change_alerts():
    for seed in range(20):
        rows = _scrapes(seed, 200)
        micros = [(b, int(s.timestamp() * 1e6), int(l.timestamp() * 1e6)) for b, s, l in rows]
        kept = needed_rows(pd.DataFrame(micros, columns=["book", "scraped", "landed"]))
        back = [(b, *map(dt.datetime.fromtimestamp, (s / 1e6, l / 1e6))) for b, s, l in kept.itertuples(index=False) if b]
        assert len(back) < len(rows)
        end = [("end", rows[-1][2], rows[-1][2])]
        assert sorted(_plain(back + end)) == sorted(_plain(rows + end))


def test_all_books_are_followed_in_one_step(spark):
    """Without a call of Python for each book, and from the scrapes that an earlier batch left."""
    day = lambda n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n)
    rows = [("known", day(0), day(0), True), ("known", day(9), day(9), False), ("late", day(0), day(0), False), ("late", day(8), day(8), False)]
    rows += [(f"book {i}", day(3), day(3), False) for i in range(2000)]
    given = spark.createDataFrame(rows, "book string, scraped timestamp_ntz, landed timestamp_ntz, alerted boolean")
    followed = follow_books(given, F.lit(str(day(10))).cast("timestamp_ntz"))
    assert "Python" not in followed._jdf.queryExecution().toString()
    raised = {(r.book, r.scraped, r.due) for r in followed.where("raised").collect()}
    assert raised == {("late", day(0), day(7))} | {(f"book {i}", day(3), day(10)) for i in range(2000)}
    assert followed.where("latest").count() == 2002
