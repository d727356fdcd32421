"""Sentiment classes of community posts.

Sentiment is a label supplied with each post, never inferred.  Only the
lower-cased exact labels 'positive' and 'negative' count; anything else,
NULL and 'Neutral-Negative' included, is neutral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_positive(sentiment: Column) -> Column:
    return F.coalesce(F.lower(sentiment) == "positive", F.lit(False))


def is_negative(sentiment: Column) -> Column:
    return F.coalesce(F.lower(sentiment) == "negative", F.lit(False))


def net_sentiment(positive: Column, negative: Column, total: Column) -> Column:
    """(positive - negative) / total * 100, unrounded; NULL for no rows."""
    return F.try_divide((positive - negative).cast("double"), total.cast("double")) * 100


def topics(keywords: Column) -> Column:
    """Distinct non-empty keywords of a post, compared exactly."""
    return F.array_distinct(F.filter(keywords, lambda k: k.isNotNull() & (k != "")))
