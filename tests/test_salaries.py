"""Salary estimates over made-up listings, compared with medians taken ad by ad."""
import math
import random
from statistics import median_low

import pytest

from odflows.operators.salaries import salary_estimates


def test_estimates_are_medians_of_other_ads(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        low = rng.choice([None, 0.0, *[rng.uniform(1e4, 9e4)] * 6])
        rows.append((str(i), str(i - i % 3 if i < 60 else i), rng.choice(["IT", "Law", None]) if i >= 60 else "IT",
                     rng.choice(["Cook", "Clerk "]) if i >= 60 else "cook", low, low and low * 1.2))
    schema = "listing_id string, original_id string, category string, title string, salary_min double, salary_max double"
    data = spark.createDataFrame(rows, schema)
    got = {r[0]: (r[1], r[2]) for r in salary_estimates(data.drop("original_id"), data, enough=30).collect()}
    ads = {}
    for i, ad, category, title, low, high in rows:
        stated = (low + high) / 2 if low else None
        assert got[i][0] == (pytest.approx(stated) if stated else None)
        ads.setdefault(ad, ((category or "", title.strip().lower()), []))[1].extend([math.log(stated)] if stated else [])
    levels = {ad: (group, round(sum(x) / len(x), 3)) for ad, (group, x) in ads.items() if x}
    for i, ad, *_ in rows:
        group = ads[ad][0]
        for size, enough in ((2, 30), (1, 30), (0, 1)):
            others = [x for other, (g, x) in levels.items() if other != ad and g[:size] == group[:size]]
            if len(others) >= enough:
                break
        assert got[i][1] == pytest.approx(math.exp(median_low(others)), rel=2e-3)


def test_no_other_ad_states_a_salary(spark):
    data = spark.createDataFrame([("1", "1", "IT", "Cook", 5.0, 7.0), ("2", "2", None, None, None, 3.0)],
                                 "listing_id string, original_id string, category string, title string, salary_min double, salary_max double")
    got = {r[0]: (r[1], r[2]) for r in salary_estimates(data.drop("original_id"), data).collect()}
    assert got == {"1": (6.0, None), "2": (None, pytest.approx(6.0, rel=1e-3))}
    assert salary_estimates(data.drop("original_id").limit(0), data).count() == 0
