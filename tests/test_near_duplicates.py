"""Employers with nearly equal names, against a comparison of every pair."""

import re
import unicodedata
from itertools import combinations

import pytest

from service_adoption.plans.employers import employer_near_duplicates
from service_adoption.sources.tables import read_source
from tests.conftest import data_folder


def brute_force(rows):
    first = {}
    for i, name in rows:
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", unicodedata.normalize("NFC", name or "").upper())).strip()
        if key:
            first[key] = min(i, first.get(key, i))
    parts = {i: {k[j:j + 3] for j in range(max(len(k) - 2, 1))} for k, i in first.items()}
    near = {}
    for a, b in combinations(sorted(parts), 2):
        shared, together = len(parts[a] & parts[b]), len(parts[a] | parts[b])
        if 10 * shared >= 7 * together:
            near.setdefault(a, []).append((-shared / together, b))
            near.setdefault(b, []).append((-shared / together, a))
    return sorted((i, len(found), min(found)[1], -min(found)[0]) for i, found in near.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extracts_equal_brute_force(spark, folder):
    partners = read_source(spark, data_folder(folder), "res_partner")
    expected = brute_force([(r.id, r.name) for r in partners.collect()])
    assert sorted(map(tuple, employer_near_duplicates(partners).collect())) == expected


def test_made_up_names_equal_brute_force(spark):
    names = ["Müller Maschinenbau GmbH", "Müller  Maschinenbau gmbh", "Müller Maschinenbau AG", "Müler Maschinenbau GmbH", "AB", "ab", "ABC",
             "", None, "   ", "Nordwind Logistik GmbH & Co. KG", "Nordwind Logistik GmbH & Co KG", "x" * 3000, "x" * 2999 + "y"]
    names += [f"Stadtwerke Musterstadt {i % 40} GmbH" for i in range(80)]
    rows = [(1000 - i, name) for i, name in enumerate(names)]
    got = employer_near_duplicates(spark.createDataFrame(rows, "id long, name string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)
    assert employer_near_duplicates(spark.createDataFrame([], "id long, name string")).count() == 0


def test_employers_of_a_frequent_part_are_compared_across_homes(spark):
    rows = [(i, f"Stadtwerke {chr(65 + i % 7)}{i:03d} Musterstadt {'GmbH' if i % 3 else 'AG'}") for i in range(300)]
    got = employer_near_duplicates(spark.createDataFrame(rows, "id long, name string"), most=40)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_employers_are_not_joined_with_each_other(spark):
    """Such a join makes a row of each compared pair, and Spark may send one side of it through the driver."""
    partners = spark.createDataFrame([(1, "Nordwind Logistik GmbH"), (2, "Nordwind Logistik AG")], "id long, name string")
    plan = employer_near_duplicates(partners)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # that of parts with the short list of frequent ones
