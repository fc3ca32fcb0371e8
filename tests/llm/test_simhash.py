import random

import numpy as np
import xxhash

from service_adoption.llm import simhash
from tests.llm.rows import SCHEMA, SENTENCE, documents, odd_texts, with_clashing_columns


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest linked position of each fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprints_and_groups_of_odd_texts(spark):
    rows = odd_texts() + [(20, SENTENCE + " " + SENTENCE), (21, "")]
    docs = with_clashing_columns(documents(spark, rows), "fingerprint", "id", "component_id")
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    first = plain_components(prints, 4)
    expected = sorted((i, f"{p:016x}", min(rows[k][0] for k, g in enumerate(first) if g == first[at]))
                      for at, ((i, _), p) in enumerate(zip(rows, prints)))
    assert sorted(map(tuple, got)) == expected


def clustered_fingerprints(n, seed):
    """Chains and balls of made-up fingerprints that differ in a few bits, and some far apart."""
    rng, found = random.Random(seed), set()
    while len(found) < n:
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            found.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    return sorted(found)[:n]


def check_links(spark, distance, largest):
    prints = clustered_fingerprints(250, distance)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    classes = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    links = simhash.near_links(classes, distance, largest)
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links.collect())
    found = {r.id: r.component_id for r in simhash.components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == plain_components(prints, distance)


def test_no_link_is_missed(spark):
    check_links(spark, 4, 20_000)


def test_crowded_buckets_lose_no_link(spark):
    check_links(spark, 4, 3)


def test_an_odd_distance(spark):
    check_links(spark, 3, 3)


def test_masks_hide_any_few_bits():
    rng = random.Random(1)
    masks = simhash.covering_masks(4)
    for _ in range(2_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & bits for mask in masks)


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component_id for r in simhash.components(chain).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_dropping_near_duplicates_keeps_columns_and_one_row_a_group(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == sorted({r.component_id for r in simhash.near_duplicates(docs).collect()})
    assert simhash.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_and_repeated_ids_lose_no_text(spark):
    other, third = "a wholly different text about ships and harbours in the north", "numbers of the year as the office counted them"
    docs = documents(spark, [(None, SENTENCE + "  "), (1, SENTENCE), (None, other), (None, other), (1, third), (2, third)])
    kept = sorted(((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()), key=lambda r: r[1])
    assert kept == [(None, other), (1, third), (1, SENTENCE)]
