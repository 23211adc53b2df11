"""Convert token lists into feature vectors."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_count_vectorizer(training: DataFrame, tokens_col: str) -> CountVectorizer:
    """Return a vectorizer that outputs ``features``, with a vocabulary sized to include every training token."""
    vocab_size = training.select(F.explode(tokens_col)).distinct().count()
    return CountVectorizer(
        inputCol=tokens_col, outputCol="features", vocabSize=vocab_size
    )
