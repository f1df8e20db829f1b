"""Text expressions: missing-value markers, Unicode strip and title case.

All of them are built-in Spark expressions, so they stay inside the JVM and
need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that an export uses for "no value". A field equal to one of these,
# exactly and before any trimming, is treated as missing (NULL). This is the
# default missing-value list of the pandas CSV reader, which the original
# exports were cleaned with.
MISSING_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property, stripped from both ends of
# labels and numbers: tab to carriage return, space, next line, no-break space,
# ogham space, the en quad to hair space block, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """NULL when the value equals a missing-value marker, else the value."""
    c = _col(c)
    return F.when(~c.isin(list(markers)), c)


def is_marker_or_null(c: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """True when the value is NULL or a missing-value marker."""
    c = _col(c)
    return c.isNull() | c.isin(list(markers))


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break and ideographic spaces too) at both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case the first letter of each run of letters and lower-case the rest.

    Characters that are not letters (spaces, hyphens, digits) split runs and are kept as
    they are, so ``walk-in`` becomes ``Walk-In`` and an inner double space survives.
    Spark's ``initcap`` splits on spaces only and does not strip tabs, hence this form.
    """
    c = _col(c)
    runs = F.regexp_extract_all(strip_unicode(c), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))
