"""Spellings of personal data that only the trained tagger finds. All addresses and numbers are made up."""

import pytest

from offerlens.llm import personal_data


@pytest.fixture(scope="module")
def tagger():
    return personal_data.Tagger(personal_data.LABELLED)


@pytest.mark.parametrize("text,kind,found", [
    ("x" * 90 + ",ann(at)mail.example.com and more", "email", "ann(at)mail.example.com"),
    ("a" * 90 + "(at)mail.example.com wrote", "email", "a" * 90 + "(at)mail.example.com"),
    ("please write to bob at example dot com today", "email", "bob at example dot com"),
    ("the office, tel: 020 7946 0991, is open", "phone", "020 7946 0991"),
])
def test_tagger_finds_whole_spans(tagger, text, kind, found):
    start = text.index(found)
    (base, spans), = personal_data.find_personal_data([text], tagger)
    assert not base and spans == [(kind, start, start + len(found))]


@pytest.mark.parametrize("text", ["Look at the small dot near the end.", "It rose from 4500 in 2019 to 5200 in 2020.",
                                  "Section 12 has 30 pages, 4 tables and 1,250,000 rows."])
def test_tagger_leaves_plain_text_alone(tagger, text):
    assert personal_data.find_personal_data([text], tagger) == [([], [])]
