"""What the tagger may add, by its form; all addresses and numbers are made up for the test."""

import pytest

from gapwise.llm.personal_data import KINDS, fits_kind


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("email", ["anna at example dot com", "anna@localhost"], ["ordinary", "look at this", "word word"]),
        ("ip", ["10,0,0,1", "10 dot 0 dot 0 dot 1"], ["1234567812345678", "10.0.1"]),
        ("card", ["4111.1111.1111.1111"], ["4111.1111.1111.1112", "4111"]),
        ("phone", ["0171 234-5678", "(030) 1234567"], ["12345678", "1234567890", "2026-03-02"]),
        ("secret", ["correcthorsebattery"], ["correct horse"]),
    ],
)
def test_form_of_each_kind(kind, good, bad):
    assert all(fits_kind(KINDS.index(kind), x) for x in good)
    assert not any(fits_kind(KINDS.index(kind), x) for x in bad)
