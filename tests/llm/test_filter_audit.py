"""The filter audit against a document-by-document walk through every order, and against its reference SQL."""

import re
from itertools import permutations
from math import factorial

import duckdb

from gapwise.llm import filter_audit

DOCS = "doc_id long, text string, lang string, n long, fails int, digest string"
LABELS = "doc_id long, quality int, toxic int"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": any((t or "") == text and i < doc_id for i, t, *_ in docs)}
    return {k for k, v in tests.items() if v}


def brute_force(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    out = {}
    for part in {lang or "" for _, _, lang, *_ in docs}:
        own = [(i, failed(i, t or "", docs)) for i, t, lang, *_ in docs if (lang or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                fails = sum(f in bad for _, bad in own)
                left = [d for d in left if f not in d[1]]
                totals[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), fails - len(gone), sum(bad == {f} for _, bad in own),
                                          *(sum(marks.get(i, (False, False))[k] for i, _ in gone) for k in (0, 1))]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(totals[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def audited(spark, docs, labels):
    rows = filter_audit.audit(spark, filter_audit.failure_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in FIGURES) for r in rows.collect()}


def test_matches_a_walk_through_every_order(spark):
    """The texts are made up: null, empty, copies across languages, capitals, signs and repeated words."""
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", long, long, long + " $", "A" * 40, "a a a a", long, long.upper(), " \t\n", "x " * 300, "A" * 40, "é" * 50 + " |"]
    docs = [(i, t, (None, "en", "de", "")[i % 4], 7, 9, "x") for i, t in enumerate(texts)]
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, 13, 2)] + [(3, None, 1), (99, 1, 1)]
    assert audited(spark, docs, labels) == brute_force(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audited(spark, [], []) == {}


def test_paths_through_the_lattice_are_orders():
    reach, leave = filter_audit.path_counts(5)
    assert all(reach[s] == factorial(s.bit_count()) and leave[s] == factorial(5 - s.bit_count()) for s in range(32))


def test_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = con.execute(filter_audit.REFERENCE_SQL).fetchall()
    assert sorted(map(tuple, filter_audit.audit_filters(spark, folder).collect())) == sorted(want)
