"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    trim,
    upper,
)

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(text: Column | str) -> Column:
    """Convert each alphanumeric token to title case, so ``d'URO-vek`` becomes ``D'Uro-Vek``.

    ``initcap`` is not equivalent: it treats only spaces as word boundaries.
    """

    def capitalize(token: Column) -> Column:
        return concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))

    return array_join(
        transform(
            regexp_extract_all(text, lit(_WORD_OR_SEPARATOR_PATTERN), 0), capitalize
        ),
        "",
    )


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))
