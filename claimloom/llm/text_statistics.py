"""Counts and ratios for text quality filtering. All are computed per row using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import texts
from claimloom.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 3
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\x20\x09-\x0D]",
}
# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with the counts below, the ``CHARACTER_CLASSES`` counts and the ``RATIOS``.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace.
    - ``word_chars``: total code points across all words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once, including its first occurrence.

    All statistics are 0 for null or empty text.
    """
    tokenized = texts(docs).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > WINDOW_WORDS, let(F.col("words"), _count_repeated_words)
        ).otherwise(0),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    counts = tokenized.select(
        "doc_id",
        *[expr.cast("bigint").alias(name) for name, expr in count_exprs.items()]
    )
    return counts.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, which avoids quadratic cost."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def filter_repeated(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: ngram.phrase.isin(
                [F.get(ngrams, i + offset).phrase for offset in (-1, 1)]
            ),
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*[ngram["start"] + offset for offset in range(WINDOW_WORDS)])

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram)
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(let(ngrams, filter_repeated), get_word_positions))
        )
    )
