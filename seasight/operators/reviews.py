"""Guest reviews: masking contact details before publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match may start right after the one before it (\G) although that one's text would else forbid it,
# so that masked text holds nothing more to mask.  Possessive repeats keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"(?:\G|(?<=\G\.)|(?<![0-9])(?<![0-9]\.))(?:0|\+[0-9])(?:[ .()-]{0,2}[0-9]){8,}+"


def _masked(text: str) -> tuple[Column, Column]:
    """The column with contact details masked, and how many there were."""
    no_email = F.regexp_replace(text, EMAIL, "[email]")
    found = F.regexp_count(text, F.lit(EMAIL)) + F.regexp_count(no_email, F.lit(PHONE))
    return F.regexp_replace(no_email, PHONE, "[phone]").alias(text), F.coalesce(found, F.lit(0))


def mask_contacts(reviews: DataFrame) -> DataFrame:
    """Reviews with e-mail addresses as ``[email]`` and phone numbers as ``[phone]``, and the count of both."""
    (title, in_title), (content, in_content) = _masked("review_title"), _masked("review_content")
    return reviews.select("booking_id", "review_date", "score", title, content, (in_title + in_content).alias("masked_count"))
