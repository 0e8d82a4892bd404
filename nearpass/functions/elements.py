"""Column expressions for parsing and validating two-line element sets (TLEs) in ``line1`` and ``line2``."""

from functools import cache, reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    make_date,
    octet_length,
    position,
    replace,
    rint,
    substring,
    when,
)

from nearpass.functions.times import DAY, day_start, add_micros


class Field(NamedTuple):
    """A fixed-width TLE field, defined by its line, character range (1-based, inclusive) and regex pattern."""

    line: str
    first: int
    last: int
    form: str

    def text(self) -> Column:
        return substring(self.line, self.first, self.last - self.first + 1)

    def value(self) -> Column:
        return self.text().try_cast("double")


_DECIMAL = r" *\d+\.\d+"

# TLE field layout. An object number is decimal, Alpha-5 (an uppercase letter and four digits),
# or five base-36 digits starting with a lowercase letter.
NUMBER = Field("line1", 3, 7, r" *\d+|[A-HJ-NP-Z]\d{4}|[a-z][0-9a-z]{4}")
EPOCH_YEAR = Field("line1", 19, 20, r"\d\d")
EPOCH_DAY = Field("line1", 21, 32, _DECIMAL)
DRAG_TERM = Field("line1", 54, 61, r"[ +-]\d{5}[+-]\d")
LINE2_NUMBER = Field("line2", 3, 7, NUMBER.form)
INCLINATION = Field("line2", 9, 16, _DECIMAL)
NODE = Field("line2", 18, 25, _DECIMAL)
ECCENTRICITY = Field("line2", 27, 33, r"\d{7}")
PERIGEE_ARG = Field("line2", 35, 42, _DECIMAL)
MEAN_ANOMALY = Field("line2", 44, 51, _DECIMAL)
MEAN_MOTION = Field("line2", 53, 63, _DECIMAL)
CHECKSUM_COLUMN = 69

# Alpha-5 prefixes encode 10 to 33, in units of 10,000. I and O are excluded because they resemble digits.
_ALPHA5_LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ"
# Pivot year: two-digit years at or above this value map to the 1900s.
_FIRST_LAUNCH_YEAR = 57

_REQUIRED_FIELDS = (
    NUMBER,
    EPOCH_YEAR,
    EPOCH_DAY,
    DRAG_TERM,
    INCLINATION,
    NODE,
    ECCENTRICITY,
    PERIGEE_ARG,
    MEAN_ANOMALY,
    MEAN_MOTION,
)


@cache
def decodes() -> Column:
    """Check that every field required by the orbit models is complete, well formed and in range."""
    is_complete = (length("line1") >= DRAG_TERM.last) & (
        length("line2") >= MEAN_MOTION.last
    )
    is_well_formed = reduce(
        and_,
        (field.text().rlike(rf"\A(?:{field.form})\z") for field in _REQUIRED_FIELDS),
    )
    return when(
        is_complete & is_well_formed,
        (EPOCH_DAY.value() < 367) & (MEAN_MOTION.value() > 0),
    ).otherwise(False)


@cache
def object_number() -> Column:
    """Parse the object number from line 1. Assumes the TLE passes :func:`decodes`."""
    text = NUMBER.text()
    first_char = substring(text, 1, 1)
    ten_thousands = position(first_char, lit(_ALPHA5_LETTERS)) + 9
    return (
        when(first_char >= "a", conv(text, 36, 10).try_cast("long"))
        .when(
            first_char >= "A",
            ten_thousands * 10_000 + substring(text, 2, 4).try_cast("long"),
        )
        .otherwise(text.try_cast("long"))
    )


@cache
def epoch() -> Column:
    """Parse the epoch timestamp, rounded to the nearest microsecond. Assumes the TLE passes :func:`decodes`."""
    two_digit_year = EPOCH_YEAR.text().try_cast("int")
    year = two_digit_year + when(two_digit_year >= _FIRST_LAUNCH_YEAR, 1900).otherwise(
        2000
    )
    day_of_year = EPOCH_DAY.value()
    offset_micros = when(
        day_of_year.between(0, 367), rint((day_of_year - 1.0) * DAY).cast("long")
    )
    return add_micros(day_start(make_date(year, lit(1), lit(1))), offset_micros)


def element_columns() -> dict[str, Column]:
    """Return the typed orbital elements, keyed by column name. Assumes the TLE passes :func:`decodes`."""
    drag = DRAG_TERM.text()
    drag_number = concat(
        drag.substr(1, 1), lit("0."), drag.substr(2, 5), lit("e"), drag.substr(7, 2)
    )
    return {
        "epoch": epoch(),
        "drag_term": drag_number.try_cast("double"),
        "inclination_deg": INCLINATION.value(),
        "node_deg": NODE.value(),
        "perigee_arg_deg": PERIGEE_ARG.value(),
        "mean_anomaly_deg": MEAN_ANOMALY.value(),
        "eccentricity": ECCENTRICITY.value() / 1e7,
        "mean_motion": MEAN_MOTION.value(),
    }


def has_valid_checksum(line_col: str) -> Column:
    """Validate the line's checksum: the sum of the preceding digits modulo 10, with each minus sign counted as 1."""
    body = substring(line_col, 1, CHECKSUM_COLUMN - 1)
    weights = {"-": 1} | {str(digit): digit for digit in range(1, 10)}
    body_length = octet_length(body)
    total = reduce(
        add,
        (
            (body_length - octet_length(replace(body, lit(char)))) * weight
            for char, weight in weights.items()
        ),
    )
    return substring(line_col, CHECKSUM_COLUMN, 1) == (total % 10).cast("string")


def object_numbers_match() -> Column:
    """Check that the raw object number field is identical on both lines."""
    return NUMBER.text() == LINE2_NUMBER.text()
