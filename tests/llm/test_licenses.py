"""Test license scanning against a brute-force phrase search."""

import re

import pytest

from signalbox.llm.jobs import license_scan
from signalbox.llm.license_templates import NOTICE, TEMPLATES, LicenseTemplate
from signalbox.llm.licenses import LicenseIndex, split_words
from tests.llm.support import to_multiset, documents, generate_text, write_documents

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
INDEX = LicenseIndex(TEMPLATES, min_score=0.75, max_shift=10)
NOTICES = {
    template.label: template.text for template in TEMPLATES if template.kind == NOTICE
}


def reference_phrase_search(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def match_notices(text):
    matches = INDEX.matches(split_words(text.encode()))
    return {label: score for label, kind, _, _, score in matches if kind == NOTICE}


def test_declarations_match_brute_force_search(spark, corpus, corpus_rows):
    actual_df = license_scan(spark, corpus).select(BASE_COLUMNS)
    assert to_multiset(actual_df) == to_multiset(
        reference_phrase_search(*row) for row in corpus_rows
    )


def test_counts_all_phrase_occurrences_and_adds_template_labels(spark, tmp_path):
    texts = [
        "Under THE MIT\nLicense; cc-by-nc, CC_BY_NC cc by nc",
        "mit license under the mit",
        "under the mité license, apache license version 20, cc by ncx",
        "cc by cc by nc. Apache License, Version 2.0",
        "Licensed under the GNU General Public License, version 3. All rights reserved.",
        "mit " * 5_000 + "license",
    ]
    rows = list(enumerate(texts))
    scanned_df = license_scan(spark, write_documents(documents(spark, rows), tmp_path))
    assert to_multiset(scanned_df.select(BASE_COLUMNS)) == to_multiset(
        reference_phrase_search(*row) for row in rows
    )
    assert [
        (row.labels, row.score) for row in scanned_df.orderBy("doc_id").collect()
    ] == [
        ("cc-by-nc,mit", 1),
        ("mit", 1),
        ("", 0),
        ("apache-2,cc-by-nc", 1),
        ("all-rights-reserved,gpl,gpl-3", 1),
        ("mit", 1),
    ]


@pytest.mark.parametrize("label", NOTICES)
def test_embedded_notice_matches_only_its_own_license(label):
    assert match_notices(
        f"{generate_text(1)} {NOTICES[label].upper()} {generate_text(2)}"
    ) == {label: 1}


def test_small_edits_lower_notice_score():
    edited = (
        NOTICES["mit"]
        .replace("any person", "each and every user")
        .replace("publish,", "")
    )
    assert 0.9 < match_notices(edited)["mit"] < 1


def test_notice_match_requires_aligned_key_phrases_and_most_other_words():
    assert not match_notices(
        NOTICES["mit"].replace("[without restriction]", "with restriction")
    )
    assert not match_notices(
        NOTICES["mit"].replace("[sublicense]", generate_text(3, 40) + " sublicense")
    )
    only_key_phrases = (
        f"free and unencumbered software {generate_text(4, 3)} public domain"
    )
    assert not match_notices(only_key_phrases)


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseIndex([LicenseTemplate("own", NOTICE, "do as you like")], 0.75, 10)
