"""String normalization for labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

from tillstar.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every sequence of letters, so that ``d'el-on-SEA`` becomes ``D'El-On-Sea``.

    Other characters are unchanged. ``initcap`` would also change cased symbols, such as Unicode Roman numerals.
    """

    def capitalize(token: Column) -> Column:
        word = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"^\p{L}"), word).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0), capitalize), ""
    )


def normalize_label(text: ColumnOrName) -> Column:
    """Return the canonical form of a label: trimmed and in title case."""
    return title_case(strip(text))
