"""Communities, influence and gathering places against plain versions on small and on given posts."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from postsift.operators.places import gathering_places
from postsift.sources.tables import read_table

NOON = dt.datetime(2024, 3, 1, 12)


def given_posts(spark, folder):
    """One dictionary per post, each field from any delivery that has it."""
    posts = {}
    for r in read_table(spark, folder, "account_posts").collect():
        post = posts.setdefault(r["post_id"], {})
        post.update({k: v for k, v in r.asDict().items() if v is not None})
    return posts.values()


def plain_communities(tag_sets, rounds=10):
    links = defaultdict(Counter)
    for tags in tag_sets:
        for t in tags:
            links[t].update(tags - {t})
    now = {t: t for tags in tag_sets for t in tags}
    for _ in range(rounds):
        after = dict(now)
        for t, others in links.items():
            pull = Counter()
            for other, n in others.items():
                pull[now[other]] += n
            if pull:
                after[t] = min(pull, key=lambda c: (-pull[c], c.encode()))
        now = after
    return now


def plain_scores(posts):
    w, names = Counter(), set()
    for p in posts:
        author = p["user_name"].lower()
        named = {n.lower() for n in re.findall("@([A-Za-z0-9_]+)", p.get("text", ""))}
        names |= named | {author}
        w.update((author, n) for n in named - {author})
    names = sorted(names)
    at = {n: i for i, n in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for (b, a), n in w.items():
        passed[at[a], at[b]] = n
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    got = Counter()
    for (_, a), n in w.items():
        got[a] += n
    return {n: (got[n], s) for n, s in zip(names, score)}


def plain_places(posts, km=1.0, least=5):
    posts = [p for p in posts if -90 <= p.get("latitude", 99) <= 90 and -180 <= p.get("longitude", 999) <= 180]
    lat, lon = (np.radians([p[c] for p in posts]) for c in ("latitude", "longitude"))
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(h)) <= km
    crowded, found, seen = set(np.flatnonzero(near.sum(axis=1) >= least)), [], set()
    for start in crowded:
        if start in seen:
            continue
        group, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i not in group:
                group.add(i)
                todo += crowded & set(np.flatnonzero(near[i]))
        seen |= group
        own = [posts[i] for i in group]
        found.append((min(p["post_id"] for p in own), len(own), len({p["user_name"] for p in own}),
                      min(p["created_at"] for p in own), max(p["created_at"] for p in own)))
    return sorted(found)


def test_places_anywhere_on_the_globe(spark):
    rng, rows = np.random.default_rng(4), []
    # Made-up crowds: across the 180th meridian, at a pole, a long chain, one point, two close crowds, and a sparse field.
    for lat, lon, spread, n in ((10, 180, 0.01, 60), (90, 0, 0.01, 40), (-33, 20, 0.02, 150), (5, 5, 0, 30), (50, 8, 0.002, 80), (50.0115, 8, 0.002, 80), (0, 0, 1, 50)):
        for a, b in rng.normal((lat, lon), spread, (n, 2)):
            a, b = (180 - a, b + 180) if a > 90 else (a, b)
            rows.append((float(a), float((b + 180) % 360 - 180)))
    rows += [(5.0, 5.0 + i * 0.008) for i in range(40)] + [(None, None), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)]
    posts = [{"post_id": i, "user_name": f"a{i % 7}", "created_at": NOON + dt.timedelta(seconds=i), "latitude": a, "longitude": b}
             for i, (a, b) in enumerate(rows)]
    table = spark.createDataFrame([tuple(p.values()) for p in posts],
                                  "post_id long, user_name string, created_at timestamp, latitude double, longitude double")
    wanted = plain_places([p for p in posts if p["latitude"] is not None])
    assert len(wanted) > 5 and sorted(map(tuple, gathering_places(table).collect())) == wanted
    assert gathering_places(table.limit(0)).count() == 0
