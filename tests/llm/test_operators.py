"""What the corpus operators do beyond the counts that the jobs report."""

import math

import numpy as np

from forgemetrics.llm import decontaminate, fixity, license_scan, near_dedup, packing, quality, secret_scan
from forgemetrics.llm.components import connected_components
from forgemetrics.llm.lattice import Lattice


def test_weak_candidates_count_only_in_company():
    """The credentials are made up."""
    endpoint, user, key = "postgres://db.example/main", "username: maria", "Zk3" + "aB9xQ" * 7
    kinds = lambda text: [kind for kind, _, _ in secret_scan.secrets(text)[1]]
    assert kinds(endpoint) == kinds(user) == kinds(f"see {key} here") == []
    assert kinds(f"{user} {key}") == ["identifier", "secret"]
    assert kinds(f"{user} {'.' * 500} {key}") == []
    assert kinds(f"{endpoint} password=opensesame") == ["endpoint", "assign"]
    assert secret_scan.redact("a password=opensesame b") == "a [ASSIGN] b"
    assert secret_scan.redact(None) is None


def test_key_beside_a_part_that_holds_a_strong_secret():
    """The credentials are made up."""
    key, digits = "Zk3" + "aB9xQ" * 7, "0123456789abcdef" * 2
    kinds = lambda text: [kind for kind, _, _ in secret_scan.secrets(text)[1]]
    assert kinds(f"client_id={digits} {key}") == ["hex", "secret"]
    assert kinds(f"https://host.example/?token=opensesame {key}") == ["assign", "secret"]
    assert kinds(f"https://host.example/{digits} {key}") == ["hex", "secret"]
    assert kinds(f"https://host.example/{'path-' * 60} {key}") == ["endpoint", "secret"]
    assert kinds(f"https://host.example/{digits} {'.' * 250} {key}") == ["hex"]
    assert key not in secret_scan.redact(f"client_id={digits} {key}")


def test_ordinary_addresses_are_no_secrets():
    """The credentials and addresses are made up."""
    kinds = lambda text: [kind for kind, _, _ in secret_scan.secrets(text)[1]]
    for text in ["Read more at https://example.com/Articles/World/Europe/2024/03/12 today.",
                 f"See https://wiki.example/Main_Page about commit {'0123456789abcdef' * 2}.",
                 "https://a.example/getUserAccountByIdentifierAndRegion2024/list"]:
        assert "endpoint" not in kinds(text) and "https" in secret_scan.redact(text)
    assert secret_scan.redact("open postgres://maria:opensesame@host.example/db now") == "open [ENDPOINT] now"
    assert secret_scan.redact("https://a.example/x token=opensesame") == "https://a.example/x [ASSIGN]"


def test_linked_equals_testing_all_pairs():
    rng = np.random.default_rng(8)
    for _ in range(200):
        spans = []
        for kind in secret_scan.KINDS:
            edges = sorted(rng.choice(400, 2 * rng.integers(0, 5), replace=False).tolist())
            spans += [(kind, a, b) for a, b in zip(edges[::2], edges[1::2])]
        parts = [s for s in spans if s[0] in ("assign", "access", "hex")]
        candidates = [s for s in spans if s not in parts]
        within = lambda a, b: a[1] <= b[1] and b[2] <= a[2]
        expected = [c for c in candidates if all(p[2] <= c[1] or c[2] <= p[1] for p in parts) and any(
            s[0] in secret_scan.COMPLEMENTS[c[0]] and s[2] >= c[1] - 30 and s[1] <= c[2] + 30
            and not within(c, s) and not within(s, c) for s in spans)]
        assert secret_scan.linked(parts, candidates, 30) == expected


def test_license_notice_in_other_words(spark):
    """Every text that holds enough of a template's distinct words within a block is found."""
    notice = "Permission is hereby granted, free of charge, to every person obtaining a copy of this software and documentation files"
    texts = ["filler " * 45 + notice, "all rights reserved; no part of this may be reproduced", "permission to land granted", None]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(4)] == ["mit", "proprietary", "", ""]
    assert found[0].score >= 0.8 and found[2].score == 0 and found[0].base_labels == ""


def test_license_notices_that_differ_in_the_name_only(spark):
    cc = "licensed under a Creative Commons Attribution"
    texts = {
        "released under the MIT license": "mit",
        "released under the GNU General Public License": "gpl",
        "released under the GNU Lesser General Public License": "lgpl",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License v3.0": "gpl,gpl-3",
        "released under the ISC license": "",
        f"{cc} 4.0 International License": "cc-by",
        f"{cc}-NonCommercial 4.0 International License": "cc-by-nc",
        f"{cc}-Non-Commercial 4.0 International License": "cc-by-nc",
        f"{cc}-ShareAlike 4.0 International License": "cc-by-sa",
        "Licensed under the Apache License, Version 2.0": "apache-2",
    }
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert dict(zip(texts, (r.labels for r in found.orderBy("doc_id").collect()))) == texts


def test_license_text_longer_than_a_usual_block(spark):
    text = " ".join(f"term{k}" for k in range(150))
    docs = spark.createDataFrame([(k, "filler " * 50 * k + text + " filler" * 90) for k in range(5)], "doc_id long, text string")
    found = license_scan.scan(docs, templates=[("own", text)]).collect()
    assert [(r.labels, r.score) for r in found] == [("own", 1.0)] * 5


def test_similar_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    blocks = [(k, [f"t{x}" for x in rng.choice(14, rng.integers(1, 12), replace=False)]) for k in range(300)]
    templates = [("a", "t0 t1 t2 t3 t4"), ("b", "t3 t4 t5 t6 t7 t8 t9 t10"), ("c", "t13")]
    got = {tuple(r) for r in license_scan.similar(
        spark.createDataFrame(blocks, "row long, tokens array<string>"),
        license_scan.template_table(spark, templates, 0.7)).collect()}
    expected = set()
    for label, text in templates:
        own = set(text.split())
        expected |= {(k, label, len(own & set(b)) / len(own)) for k, b in blocks if len(own & set(b)) >= math.ceil(0.7 * len(own))}
    assert got == expected and len(got) > 20


def test_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 60)
    prints = {int(x) for x in base} | {0, -1}
    for _ in range(400):
        value = int(rng.choice(base))
        for bit in rng.choice(64, rng.integers(1, 4), replace=False):
            value ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
        prints.add(value)
    for most in (0, 1, 2, 3):
        got = sorted(tuple(r) for r in near_dedup.links(
            spark.createDataFrame([(x,) for x in prints], "fingerprint long"), most).collect())
        assert got == sorted((a, b) for a in prints for b in prints
                             if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= most)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(0, 300)] + [(1000, 1000 + k) for k in range(1, 200)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(301)} | {1000 + k: 1000 for k in range(200)}


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    share = dict(zip(pieces, (0.3, 0.2, 0.25, 0.15, 0.1)))

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(x):]) for x, p in share.items() if word.startswith(x))

    words = [b"a", b"abab", b"bbaababa", b"aba" * 5, b"c"]
    got = Lattice(pieces, np.log(list(share.values()))).log_probabilities(words)
    assert np.allclose(np.exp(got), [total(w) for w in words])


def test_offsets_lead_back_to_the_original_text():
    text = "É - the Quick, brown FOX; jumps"
    assert [text[a:b] for a, b in decontaminate.spans(text, [{"first": 1, "last": 3}, {"first": 4, "last": 4}])] == [
        "the Quick, brown", "FOX"]


def test_audit_finds_exactly_the_damaged_records(spark):
    """The damage is made up: changed, lost and added records in files of unequal height."""
    rows = [(f, o * 70_000, f"{f}/{o}".encode()) for f, n in ((1, 3), (2, 400), (3, 1)) for o in range(n)]
    other = dict(((f, o), r) for f, o, r in rows)
    other[2, 70_000 * 17] = b"changed"
    del other[2, 70_000 * 399]
    other[1, 70_000 * 9] = b"added"
    other[4, 0] = b"a file of its own"
    make = lambda rows: spark.createDataFrame(rows, "file long, offset long, record binary")
    found = fixity.audit(make(rows), make([(f, o, r) for (f, o), r in other.items()])).collect()
    assert {(r.file, r.offset, r.digest is None, r.other_digest is None) for r in found} == {
        (2, 70_000 * 17, False, False), (2, 70_000 * 399, False, True), (1, 70_000 * 9, True, False), (4, 0, True, False)}
    assert fixity.audit(make(rows), make(rows)).count() == 0
    assert fixity.audit(make([]), make([])).count() == 0


def test_records_at_one_offset_are_compared_together(spark):
    make = lambda *records: spark.createDataFrame([(1, 0, r) for r in records] + [(1, 9, b"end")], "file long, offset long, record binary")
    assert fixity.audit(make(b"a", b"b", b"b"), make(b"b", b"a", b"b")).isEmpty()
    for other in (make(b"a", b"b"), make(b"a", b"a", b"b"), make(b"a", b"c", b"b")):
        assert [(r.file, r.offset) for r in fixity.audit(make(b"a", b"b", b"b"), other).collect()] == [(1, 0)]


def test_records_follow_each_other_in_files_of_bounded_size(spark):
    """Most records have the same id or none."""
    rows = [(k if k % 5 == 0 else 7 if k % 2 else None, k % 13 + 1, str(k)) for k in range(1000)]
    got = fixity.placed(spark.createDataFrame(rows, "page_id long, length int, digest string").repartition(6), ["page_id"], per_file=40)
    files = {}
    for r in got.collect():
        files.setdefault(r.file, []).append((r.offset, r.length, r.page_id, r.digest))
    assert sorted(x[3] for own in files.values() for x in own) == sorted(r[2] for r in rows)
    assert max(map(len, files.values())) == 40
    ids = []
    for _, own in sorted(files.items()):
        at = 0
        for offset, length, page_id, _ in sorted(own):
            assert offset == at
            at += length
            ids.append(page_id)
    assert ids == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))


def test_classifier_equals_a_plain_solver():
    """The same weighted hinge loss, solved by small steps on the dual with a dense matrix."""
    rng = np.random.default_rng(2)
    labels = rng.random(40) < 0.3
    texts = [np.flatnonzero(rng.random(12) < np.where(np.arange(12) % 2 == label, 0.6, 0.3)) for label in labels]
    ones = np.array([np.isin(np.arange(12), t) for t in texts], float)
    count = lambda own: (ones[own].sum(0) + 1) / (own.sum() + 2)
    scaled = np.column_stack([ones * np.log(count(labels) / count(~labels)), np.ones(40)])
    sign = np.where(labels, 1.0, -1.0)
    most = 0.1 * 40 / (2 * np.where(labels, labels.sum(), (~labels).sum()))
    dual, gram = np.zeros(40), (scaled * sign[:, None]) @ (scaled * sign[:, None]).T
    for _ in range(20_000):
        dual = np.clip(dual + (1 - gram @ dual) / np.linalg.norm(gram, 2), 0, most)
    expected = scaled @ (scaled.T @ (sign * dual))
    weights = quality.fit(texts, labels, cost=0.1, rounds=500)
    assert np.allclose([weights[t].sum() + weights[-1] for t in texts], expected, atol=1e-3)


def test_crossover_keeps_every_piece_once_and_helps():
    """Pieces cut from full sequences, which best fit alone doesn't pack as tightly."""
    rng, capacity = np.random.default_rng(4), 1000
    cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, capacity), 2, replace=False)), capacity]) for _ in range(60)]
    sizes = np.sort(np.concatenate(cuts))[::-1].astype(np.int64)
    start = np.zeros(len(sizes), np.int64)
    packing._best_fit(sizes.tolist(), range(len(sizes)), start, {}, capacity)
    other = np.zeros(len(sizes), np.int64)
    packing._best_fit(sizes.tolist(), rng.permutation(len(sizes)).tolist(), other, {}, capacity)
    child = packing._crossed(sizes, start, other, capacity, rng)
    best = packing.evolve(sizes, [start, other], capacity, seed=1)
    for found in (start, child, best):
        assert len(found) == len(sizes) and found.min() >= 0 and np.bincount(found, sizes).max() <= capacity
    assert packing._fitness(sizes, best) > packing._fitness(sizes, start)


def test_training_takes_one_text_of_each_id(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality, "fit", lambda texts, labels: taken.extend(labels.tolist()))
    docs = spark.createDataFrame([(k % 4 and k, f"text {k}") for k in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int")
    quality.train(docs, labels, parts=1, part=1)
    assert taken == [True, False, True]
