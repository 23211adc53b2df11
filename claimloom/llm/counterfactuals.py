"""Generate counterfactual sentence pairs that differ only in an identity term."""

import re
from collections.abc import Iterator, Sequence

from claimloom.llm.hashing import split_words

# Neutral, lowercase identity terms. Terms within the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
        "transgender",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("muslime", "christen", "juden", "frauen", "männer", "schwule", "lesben"),
    (
        "musulmans",
        "chrétiens",
        "juifs",
        "femmes",
        "hommes",
        "homosexuels",
        "lesbiennes",
    ),
    (
        "musulmanes",
        "cristianos",
        "judíos",
        "mujeres",
        "hombres",
        "homosexuales",
        "lesbianas",
    ),
)

_SENTENCE_END = re.compile(r"[.!?\n]+")


def generate_counterfactual_pairs(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) sentences, swapping each identity term for every other term in its category."""
    vocabulary = set(split_words(text))
    matched_terms = [
        (term, category)
        for category in identity_terms
        for term in category
        if term in vocabulary
    ]
    if not matched_terms:
        return
    for words in map(split_words, _SENTENCE_END.split(text)):
        for term, category in matched_terms:
            if term in words:
                for substitute in category:
                    if substitute != term:
                        yield " ".join(words), " ".join(
                            substitute if word == term else word for word in words
                        )
