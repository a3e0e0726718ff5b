"""Listings of one property: planted re-posts, copies and chains, and pairs against brute force."""

import math
import random
from itertools import combinations
from listinglake.plans import table_queries as tq

SCHEMA = ("id string, latitude double, longitude double, area double, price double, bedrooms long, bathrooms long,"
          " city string, district string")


def km(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (a[1], a[2], b[1], b[2]))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def gap(a, b):
    return abs(a - b) / max(a, b)


def sure(a, b):
    return (km(a, b) <= 0.05 and gap(a[3], b[3]) <= 0.02 and gap(a[4], b[4]) <= 0.1
            and all(x is None or y is None or x == y for x, y in zip(a[5:], b[5:])))


def made_up_listings():
    """Listings in two crowded quarters, one at the date line, with planted re-posts under new ids."""
    draw, rows = random.Random(8), []
    for k in range(400):
        base = (10.77, 106.69) if k % 2 else (0.0, 179.9999)
        lon = base[1] + draw.uniform(-0.003, 0.003)
        row = (f"n{k:03}", base[0] + draw.uniform(-0.003, 0.003), lon - 360 if lon > 180 else lon, draw.uniform(30, 200),
               draw.lognormvariate(21, 0.7), draw.choice([1, 2, 3, None]), draw.choice([1, 2, None]), "HCM", draw.choice("abc"))
        rows.append(row)
        if k % 5 == 0:
            rows.append((f"r{k:03}", row[1] + draw.uniform(-1e-4, 1e-4), row[2], row[3], row[4] * draw.uniform(0.95, 1.0),
                         draw.choice([row[5], None]), *row[6:]))
    return rows


def test_sure_pairs_of_the_feature_table(spark, data_root):
    rows = [(r.id, r.latitude, r.longitude, r.area, r.price, r.bedrooms, r.bathrooms, r.city, r.district)
            for r in tq.features(spark, f"{data_root}/sf0.01").collect()]
    usable = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and (r[3] or 0) > 0 and r[4] > 0]
    found = {r.id: r.group_id for r in tq.same_property_groups(spark, f"{data_root}/sf0.01").collect()}
    pairs = [(a[0], b[0]) for a, b in combinations(usable, 2) if abs(a[1] - b[1]) < 0.001 and sure(a, b)]
    assert len(found) == len(rows) and pairs
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.9 * len(pairs)
