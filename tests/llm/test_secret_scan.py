"""Test secret scanning against Python's regex matching. All credentials are fake."""

import random
import re

import pytest
from claimloom.llm.trigrams import Query, build_trigram_index, trigram_query

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "passwd",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "abc",
    ],
    *[
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "ghp_" + "x" * 36,
        "Bearer ",
        "://user:madeup@host",
        "xoxb-" + "0" * 10,
    ],
]


def matches_term(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(text, subterm) for subterm in term.terms
    )


def collect_secrets(df) -> list[tuple]:
    return [(row.doc_id, *map(tuple, row.secrets)) for row in df.collect()]


def test_builds_query_only_for_patterns_with_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert trigram_query("ab[cd]e").trigrams() == {"abc", "bce", "abd", "bde"}
    assert not any(
        map(
            trigram_query,
            ["[0-9a-f]+", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cd", "a[^b]c"],
        )
    )
