"""The corpus operators on small tables with odd rows, against plain-Python versions."""

import gzip
import hashlib
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest

from gapwise.llm import contamination, language, licenses, overlap_join, personal_data, quality, substring_dedup, warc
from gapwise.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, key long"


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, a copy, a near copy, repeated rows, a shared passage and clashing column names."""
    long = prose(1, 300)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, long), (6, long), (7, long + " tail"), (7, long + " tail"), (None, prose(2, 60)), (9, prose(3, 80) + " " + " ".join(long.split()[:90])), (10, "é" * 900), (11, prose(4, 200)), (12, "The benchmark item " + prose(5, 30) + " " + prose(6, 100))]
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "x", 1) for k, t in rows], SCHEMA)


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_substrings_match_brute_force(docs):
    data = [(k, t.encode()) for k, t in texts(docs)]
    seen = Counter(x[i : i + 400] for _, x in data for i in range(len(x) - 399))
    want = []
    for key, x in data:
        cut = bytearray(len(x))
        for i in range(len(x) - 399):
            if seen[x[i : i + 400]] > 1:
                cut[i : i + 400] = b"\1" * 400
        want.append((str(key), len(x), sum(cut), bytes(b for b, c in zip(x, cut, strict=True) if not c)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_suffix_array_sorts_suffixes():
    draw = np.random.default_rng(0)
    for _ in range(60):
        text = np.append(draw.integers(1, 4, int(draw.integers(1, 50))), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i, t=text: t[i:].tolist())
        assert common_prefixes(text, order, 63).max() < len(text)


def test_join_groups_copies_and_near_copies(docs):
    rows = {(r.doc_id, r.component_id) for r in overlap_join.group_documents(docs).collect()}
    assert {(5, 5), (6, 5), (7, 5), (1, 1), (2, 2), (4, 4), (9, 9), (None, None)} <= rows
    kept = sorted(str(r.doc_id) for r in overlap_join.keep_one_of_each_group(docs).collect())
    assert kept == sorted(["1", "2", "3", "4", "5", "9", "10", "11", "12", "None"])


def test_quality_measures_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality.rate(docs).collect()}
    assert rows[1].n_words == 0 and rows[1].base_failed and not rows[1].kept
    assert (rows[5].n_words, rows[5].word_chars, rows[5].n_repeat_words) == (300, 1500, 0)
    assert rows[10].word_chars == 900
    assert quality.rate(docs.limit(0)).count() == 0


def test_contamination_finds_the_item(spark, docs):
    items = spark.createDataFrame([(1, prose(5, 30)), (2, None), (3, "too short"), (4, prose(77, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in contamination.find_items(docs, items).collect()] == [(12, 1, 1.0)]
    assert contamination.drop_contaminated(docs, items).count() == docs.count() - 1
    assert contamination.find_items(docs, items.limit(0)).count() == 0


def test_licences_in_whole_texts_and_lines(spark):
    mit = next(t for n, t in licenses.NOTICES if n == "MIT" and len(t) > 500)
    rows = [(1, mit.upper().replace("LICENSE", "LICENCE").replace("\n\n", "\n\nCopyright (c) 2020 A. Person\n\n", 1)), (2, "text\nreleased under the MIT licence"), (3, None), (4, "")]
    found = {(r.doc_id, r.license, r.line) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT", 0), (2, "MIT", 2)}


def test_full_licences_under_any_title_and_owner(spark):
    """The owners are made up for the test."""
    full = {}
    for name, text in licenses.full_texts():
        full.setdefault(name, text.split("\n\n", 1)[1])
    heads = ["", "The MIT License (MIT)\n\nCopyright © 2020 A. Person\n\n", "© 2020 A. Person\n", "(c) A. Person 2020\nAll rights reserved.\n", "Copyright The Example Authors\n\n"]
    rows = [("MIT", head + full["MIT"]) for head in heads]
    for name, text in full.items():
        parts = re.split(r"\n\s*\n", text)
        rows += [(name, "\n\n".join(p if re.search(r"(?i)copyright (\(c\)|©|\[)", p) else textwrap.fill(p, width) for p in parts)) for width in (60, 71, 9999)]
    rows += [("BSD-3-Clause", full["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"))]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(t for _, t in rows)), "doc_id long, text string")).filter("line = 0")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_language_backs_off_to_letter_groups():
    model = language.LanguageModel([("en", "thing", 5), ("en", "the", 9), ("de", "schön", 5), ("de", "und", 9)], {"en": 14, "de": 14})
    assert model.predictor.predict("the things")[0] == "en" and model.predictor.predict("schöner")[0] == "de"
    assert model.predictor.predict("12 34") == model.predictor.predict(None) == ("und", 0.0)


def test_personal_data_patterns_and_mask():
    """The addresses and numbers are made up for the test."""
    text = "mail a.b@x.org_c@d.eu, ip 10.0.0.1 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    spans = personal_data.pattern_spans(text)
    want = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s.start, s.end) for s in spans if s.kind == 0] == want
    assert [personal_data.KINDS[s.kind] for s in spans] == ["email", "email", "ip", "card", "phone"]
    assert personal_data.mask(text, spans) == "mail <email><email>, ip <ip> 300.1.1.1, card <card>, call <phone>."


def test_personal_data_without_digits(spark):
    """The passwords and addresses are made up for the test."""
    draw = np.random.default_rng(5)

    def word(n: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(draw.choice(list(letters), n))

    rows = [(i, f'{prose(i, 30)} password = "{word(16, "abcdefghijklmnopqrstuvwxyz0123456789")}" {prose(i + 900, 30)} {word(6)}@{word(7)}.com {prose(i + 1800, 20)}') for i in range(300)]
    tagger = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f'{prose(7000, 40)} password = "correcthorsebattery" {prose(7001, 40)} someone at example dot com {prose(7002, 40)}'
    (base, spans), (_, plain) = personal_data.all_spans([text, prose(7003, 400)], tagger)
    masked = personal_data.mask(text, spans)
    assert not base and not plain
    assert "correcthorse" not in masked and "example dot" not in masked and len(masked) > 650


def test_tagger_learns_where_personal_data_is_rare(spark):
    """The addresses are made up for the test."""
    rows = [(i, f"{prose(i, 8)} {i}" + (f" a{i}@example.com" if i % 300 == 0 else "")) for i in range(3000)]
    assert personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"), most_docs=10) is not None
    windows, labels = personal_data.labelled_windows(["10.0.0.1 " * 5000, "mail a@example.com"], 2000)
    assert len(windows) <= 100 and (labels == 1).any()


def test_archives_round_trip(spark, tmp_path):
    big = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "u1", big), (2, "u2", big), (3, None, None), (4, "u\n4", "small"), (None, "u5", big)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    found = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert all(r.problem is None for r in found)
    assert Counter((r.record_type, r.payload_bytes) for r in found) == {("response", len(big.encode())): 1, ("revisit", len(big.encode())): 2, ("response", 0): 1, ("response", 5): 1}
    assert {r.payload_sha1 for r in found if r.record_type == "revisit"} == {hashlib.sha1(big.encode()).hexdigest()}


def test_salvage_passes_over_damage():
    """The archives are damaged on purpose."""

    def record(n: int) -> bytes:
        return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % n

    plain = record(1) + record(2).replace(b"Length: 4", b"Length: 9") + record(3)
    assert [x.record_id or x.problem for x in warc.salvage(plain)] == ["<r1>", "content length does not lead to a record end", "<r3>"]
    members = [gzip.compress(record(n)) for n in (1, 2, 3)]
    members[1] = members[1][:12] + b"\xff" * 20 + members[1][32:]
    found = list(warc.salvage(b"".join(members)))
    assert [x.record_id for x in found if x.problem is None] == ["<r1>", "<r3>"] and any(x.problem for x in found)


def test_salvage_keeps_records_before_damage_in_a_small_member():
    """The archive is damaged on purpose."""
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 300\r\n\r\n%s\r\n\r\n" % (n, prose(n, 50).encode() + b"x") for n in range(6)]
    packed = gzip.compress(b"".join(records))
    damaged = packed[:-60] + b"\xff" * 40 + packed[-20:]
    found = [x.record_id for x in warc.salvage(damaged) if x.problem is None]
    assert len(packed) < 4096 and found[:5] == [f"<r{n}>" for n in range(5)]


def test_archives_of_many_members_take_linear_time():
    """Made-up records of random bytes, each in a gzip member of its own."""
    draw = np.random.default_rng(3)
    payload = draw.bytes(20_000)
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)
    member, times = gzip.compress(record, 1), []
    for count in (500, 2000):
        start = time.process_time()
        found = list(warc.salvage(member * count))
        times.append(time.process_time() - start)
        assert len(found) == count and all(f.payload == payload for f in found)
        assert [f.member for f in found] == [i * len(member) for i in range(count)]
    assert times[1] < 8 * times[0] + 1


def test_columns_named_like_our_own_survive(spark):
    """The texts are made up; the columns have names that the operators use for themselves."""
    long = prose(8, 300)
    rows = [(1, long, "en", "s", 5, "mine", "yours"), (2, long + " x", "en", "s", 5, "mine", "yours"), (3, "mail a.b@example.org now", "en", "s", 5, "mine", "yours")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, text_before string")
    for out in (quality.drop_rejected(docs), overlap_join.keep_one_of_each_group(docs), personal_data.mask_documents(docs, None)):
        got = out.collect()
        assert out.columns == docs.columns and got
        assert {(r.row_key, r.text_before) for r in got} == {("mine", "yours")}
