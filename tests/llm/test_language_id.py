from __future__ import annotations

import unicodedata
import zlib

import numpy as np
import pytest
import regex

from cardwright.llm import language_id
from cardwright.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from cardwright.llm.queries import document_languages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, sample_dir

DIMENSIONS = 250


def reference_trigram_profile(text):
    """Return the sum of a text's trigram vectors, computed one trigram at a time."""
    normalized = regex.sub(
        r"[^\p{L}\p{M}]+", " ", f" {unicodedata.normalize('NFC', text or '').lower()} "
    )
    bits = {
        char: np.random.PCG64(ord(char)).random_raw(DIMENSIONS) & 1
        for char in set(normalized)
    }
    rotated = {
        char: [np.roll(np.where(bits[char], -1, 1), shift) for shift in range(3)]
        for char in bits
    }
    trigrams = zip(normalized, normalized[1:], normalized[2:])
    return sum(
        (rotated[a][2] * rotated[b][1] * rotated[c][0] for a, b, c in trigrams),
        np.zeros(DIMENSIONS, int),
    )


def test_prototypes_and_cosine_scores_match_reference_on_edge_cases(spark):
    docs_df = documents(spark, make_edge_case_rows())
    profiles = fit_language_profiles(docs_df, DIMENSIONS)
    profile_by_text = {
        text: reference_trigram_profile(text) for _, text, *_ in make_edge_case_rows()
    }
    prototypes = [
        sum(
            profile_by_text[text]
            for _, text, lang, _ in make_edge_case_rows()
            if lang == label
        )
        for label in ("aa", "bb")
    ]
    assert profiles.languages == ("aa", "bb")
    assert np.array_equal(profiles.prototypes, prototypes)

    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        if any(map(str.isalpha, text or "")):
            cosines = (
                prototypes
                @ profile_by_text[text]
                / np.linalg.norm(prototypes, axis=1)
                / np.linalg.norm(profile_by_text[text])
            )
            expected.append(
                (
                    doc_id,
                    profiles.languages[cosines.argmax()],
                    round(max(float(cosines.max()), 0.0), 9),
                )
            )
        else:
            expected.append((doc_id, "und", 0.0))
    assert_same_rows(
        collect_rows(identify_languages(docs_df, profiles).drop("key")), expected
    )


@pytest.mark.parametrize("slab", [1, 2, 7, 1000])
def test_profiles_are_independent_of_chunk_boundaries(monkeypatch, slab):
    monkeypatch.setattr(language_id, "SLAB_CHARACTERS", slab)
    texts = ["", "A", " 12 -- b,,,  c ", "?", generate_text(1, 20)]
    profiles = language_id._ProfileEncoder(DIMENSIONS).profiles(
        texts, np.arange(len(texts))
    )
    assert np.array_equal(profiles, [reference_trigram_profile(text) for text in texts])


def test_identifies_language_of_held_out_documents(spark):
    input_dir = sample_dir("sf0.01")
    labels = dict(read_rows(input_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 30),
            "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa",
        )
        for n in range(20)
    ]
    result_df = document_languages(
        spark, write_corpus(tmp_path, documents=make_documents_table(rows))
    )
    assert {row.lang_pred for row in result_df.collect()} == {"aa"}


def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(spark):
    tied_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert (
        collect_rows(
            identify_languages(tied_df, fit_language_profiles(tied_df)),
            "lang_pred",
            "score",
        )
        == [("mm", 1.0)] * 2
    )
    unlabeled_df = documents(spark, [(1, "same words")])
    assert collect_rows(
        identify_languages(unlabeled_df, fit_language_profiles(unlabeled_df)),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


@pytest.mark.parametrize("wanted", [None, ["bb"]])
def test_filter_drops_non_alphabetic_text_and_unknown_or_excluded_languages(
    spark, wanted
):
    rows = [row for row in make_edge_case_rows() if row[0] != -9]
    docs_df = documents(spark, [*rows, (50, generate_text(50, 200, "абвгдежзиклмн"))])
    filtered_df = filter_by_language(docs_df, fit_language_profiles(docs_df), wanted)
    expected = [
        row
        for row in collect_rows(docs_df)
        if row[1] and row[0] in ((2,) if wanted else (1, 2, 6, 7, 8, None))
    ]
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_rows(filtered_df), expected)
