"""Lenient parsing of the raw extracts' text columns.

Raw extracts carry every value as text: numbers use ``,`` (mostly) or ``.``
as the decimal mark, and a value may be null, empty, blank, or padded with
spaces or tabs.  These expressions turn such text into typed values without a
Python UDF, so they stay inside whole-stage code generation, and they never
raise under ANSI mode: anything unparsable becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the
# information separators 0x1C-0x1F, NEL, NO-BREAK SPACE and the Unicode space
# separators.  Written once so trimming matches the load's rules exactly.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A number token after trimming and reading ',' as '.': an optional sign, then
# digits, or a dotted decimal with an optional exponent.  '1e3', 'NaN', 'inf'
# and '1,234.5' do not match and parse to NULL.
NUMBER_PATTERN = r"^[+-]?(\d+|(\d+\.\d*|\.\d+)([eE][+-]?\d+)?)$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs included)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def number_token(c: Column | str) -> Column:
    """The trimmed token with ',' read as '.', or NULL if it is not a number."""
    token = F.translate(strip_ws(c), ",", ".")
    return F.when(token.rlike(NUMBER_PATTERN), token)


def double_of_token(token: Column | str) -> Column:
    """A number token (see :func:`number_token`) as a double."""
    return _col(token).try_cast("double")


def long_of_token(token: Column | str) -> Column:
    """A number token as an integer: exact for digit tokens; a dotted token
    only when its fraction is zero (``3.0`` gives 3, ``3.5`` gives NULL)."""
    t = _col(token)
    as_double = t.try_cast("double")
    return F.coalesce(t.try_cast("bigint"),
                      F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))


def parse_double(c: Column | str) -> Column:
    """Parse a decimal number written with ',' or '.'; NULL when malformed."""
    return double_of_token(number_token(c))


def parse_long(c: Column | str) -> Column:
    """Parse an integer code or count (see :func:`long_of_token`)."""
    return long_of_token(number_token(c))


def tokenize(df, columns):
    """Replace ``columns`` of ``df`` by their number tokens, in one projection.

    Typing then reads each token once; because the tokens are computed in
    their own projection, the trimming and pattern test run once per value
    however many typed expressions use them.
    """
    cols = set(columns)
    return df.select(*[number_token(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def booklet_code(c: Column | str) -> Column:
    """Booklet of a performance line: the parsed code, NULL or 0 becoming 1."""
    return F.coalesce(F.nullif(parse_long(c), F.lit(0)), F.lit(1).cast("bigint"))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case the rest.

    The text is cut into runs of letters and runs of non-letters; each letter
    run keeps its first character upper case and the rest lower case.  Unlike
    ``initcap`` this also capitalises after apostrophes and hyphens:
    ``SANTA BÁRBARA D'OESTE`` gives ``Santa Bárbara D'Oeste``.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")
