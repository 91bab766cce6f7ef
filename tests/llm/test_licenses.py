import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from celltally.llm.licenses import scan_licenses, find_template_matches
from tests.llm.support import (
    document,
    documents,
    make_document_rows,
    edge_case_rows,
    random_words,
)
from tests.support.rows import collect_multiset, collect_tuples


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_matches(texts, templates, threshold):
    template_bigrams = [list(pairwise(tokenize(text))) for _, text in templates]
    stride = max(map(len, template_bigrams))
    for doc_id, text in enumerate(texts):
        doc_bigrams = list(pairwise(tokenize(text)))
        for start in range(0, len(doc_bigrams), stride):
            for template_index, template in enumerate(map(set, template_bigrams)):
                overlap = len(
                    template.intersection(doc_bigrams[start : start + 2 * stride])
                )
                if Fraction(overlap, len(template)) >= Fraction(str(threshold)):
                    yield doc_id, start, template_index, overlap / len(template)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(threshold):
    rng = random.Random(1)

    def random_text(length: int) -> str:
        return " ".join(rng.choices("abcdefg", [8, 6, 4, 3, 2, 1, 1], k=length))

    templates = [
        (f"t{length}", random_text(length)) for length in (2, 3, 5, 6, 8, 11, 16)
    ]
    texts = [random_text(rng.randrange(90)) for _ in range(150)]
    result_df = find_template_matches(
        documents(make_document_rows(texts)), templates, threshold
    )
    expected = collect_multiset(
        brute_force_license_matches(texts, templates, threshold)
    )
    assert len(expected) > 20
    assert (
        collect_multiset(result_df, "doc_id", "first_word", "template", "containment")
        == expected
    )


def test_counts_every_contiguous_phrase_match():
    texts = [
        "The MIT-license, the GNU General\nPublic_License and the mit LICENSE.",
        "submit license; mit licenses; apache, a license; MİT license; émit license",
        "apache",
    ]
    assert sorted(
        collect_tuples(scan_licenses(documents(make_document_rows(texts))))
    ) == [
        (0, 12, 3, 1, 10, "gpl,mit", "gpl,mit", 1.0),
        (1, 11, 0, None, None, "", "", 0.0),
        (2, 1, 0, None, None, "", "", 0.0),
    ]


def test_templates_match_edited_and_wrapped_notices_but_not_scattered_words():
    edited_notice = (
        "# Permission is hereby granted, free of charge, to ANYONE obtaining a copy\n"
        "# of this software and associated documentation files"
    )
    texts = [
        [*random_words(1, 5000), edited_notice, *random_words(2, 33)],
        "Apache License. Photos: CC BY-NC 4.0, all rights reserved.",
        "All the seats are reserved for those with rights.",
    ]
    result_df = scan_licenses(documents(make_document_rows(texts)))
    assert sorted(
        collect_tuples(result_df, "doc_id", "base_labels", "labels", "score")
    ) == [
        (0, "", "mit", 16 / 19),
        (1, "apache", "all-rights-reserved,apache,cc-by-nc", 1.0),
        (2, "", "", 0.0),
    ]


def test_edge_case_rows_are_scanned_independently():
    notice_rows = [
        document(doc_id, "All rights reserved") for doc_id in (None, 9101, 7, 7)
    ]
    expected = [(row[0], len(tokenize(row[1])), "") for row in edge_case_rows()]
    expected += [(row[0], 3, "all-rights-reserved") for row in notice_rows]
    result_df = scan_licenses(documents([*edge_case_rows(), *notice_rows]))
    assert collect_multiset(
        result_df, "doc_id", "n_words", "labels"
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows():
    assert scan_licenses(documents([])).isEmpty()


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        find_template_matches(documents([]), [("mit", "MIT")])
