"""Validation and masking rules for member names, contact details and identity documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.policy import (
    IDENTITY_CARD_DOC_TYPE,
    IDENTITY_CARD_LABEL,
    OTHER_DOCUMENT_LABEL,
    PLACEHOLDER_BIRTH_DATE,
    PLACEHOLDER_NAMES,
)


def has_contact() -> Column:
    """Check whether the member has an email or phone number. Empty strings count as present."""
    return F.col("email").isNotNull() | F.col("phone").isNotNull()


def is_chat_reachable() -> Column:
    """Check whether the member accepts chat messages and has a phone number."""
    return F.col("has_chat").eqNullSafe(True) & F.col("phone").isNotNull()


def has_usable_name() -> Column:
    """Check whether the first name is non-null and not a placeholder.

    The first placeholder name is allowed when paired with the placeholder birth date.
    """
    name = F.col("first_name")
    is_exempt = (name == PLACEHOLDER_NAMES[0]) & (
        F.col("birth_date") == F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")
    )
    return ~name.isin(*PLACEHOLDER_NAMES) | is_exempt


def masked_document() -> Column:
    """Return the document type label plus the last four characters of its number, or null if the number is null."""
    label = F.when(
        F.col("doc_type") == IDENTITY_CARD_DOC_TYPE, IDENTITY_CARD_LABEL
    ).otherwise(OTHER_DOCUMENT_LABEL)
    return F.concat(label, F.right("doc_number", F.lit(4)))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))
