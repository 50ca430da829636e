"""String standardisation, status mapping and row hashes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of an order status that mean the same thing; other values pass
# through trimmed and lower-cased.
STATUS_SYNONYMS: Mapping[str, str] = {
    "complete": "completed",
    "done": "completed",
    "finished": "completed",
    "ship": "shipped",
    "in transit": "shipped",
}

# Customer tiers accepted as delivered (exact, case-sensitive); anything else becomes DEFAULT_SEGMENT.
VALID_SEGMENTS = ("Gold", "Silver", "Bronze", "New")
DEFAULT_SEGMENT = "New"

HASH_SEPARATOR = "|"
WHITE_SPACE = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without the white space around it: spaces, tabs and line breaks."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_status(c: Column | str, synonyms: Mapping[str, str] = STATUS_SYNONYMS) -> Column:
    """Trim and lower-case a status, then fold synonyms onto their canonical name. NULL stays NULL."""
    s = F.lower(strip(c))
    out = s
    for canonical in sorted(set(synonyms.values())):
        spellings = sorted(k for k, v in synonyms.items() if v == canonical)
        out = F.when(s.isin(*spellings), F.lit(canonical)).otherwise(out)
    return out


def title_case(c: Column | str) -> Column:
    """Trim, lower-case everything, upper-case the first letter of each space-separated word."""
    return F.initcap(strip(c))


def clean_email(c: Column | str) -> Column:
    return F.lower(strip(c))


def validate_segment(
    c: Column | str, valid: Iterable[str] = VALID_SEGMENTS, default: str = DEFAULT_SEGMENT
) -> Column:
    c = _col(c)
    return F.when(c.isin(*valid), c).otherwise(F.lit(default))


def sha256_hex(cols: Iterable[Column | str], null_as_empty: bool = True) -> Column:
    """Lower-case hex SHA-256 of the columns joined by '|'.

    With ``null_as_empty`` a NULL contributes an empty field (so the field
    count is fixed); without it NULLs are left out entirely, as
    ``concat_ws`` does.
    """
    parts = [_col(c) for c in cols]
    if null_as_empty:
        parts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


# Email well-formedness: one '@' with something before it, a dotted domain of
# letters, digits, hyphens and dots that neither starts nor ends with a dot,
# and no white space anywhere.
EMAIL_REGEX = r"^[^@\s]+@(?!\.)[\p{L}\p{Nd}.-]*\.[\p{L}\p{Nd}.-]*(?<!\.)$"


def email_is_valid(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.isNotNull(), c.rlike(EMAIL_REGEX))
