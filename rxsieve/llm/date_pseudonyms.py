"""Format-preserving date pseudonymization, using a keyed permutation of the dates from 1900 to 2099.

Days 1 to 12 could be mistaken for months, so they are permuted only among themselves. As a result, a pseudonym is
ambiguous only if the original was, it is parsed in the same field order, and distinct dates never collide in any format.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    floor,
    format_string,
    from_json,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
    zip_with,
)

from rxsieve.llm.expressions import let, find_matches, replace_matches
from rxsieve.llm.feistel import between, permute

MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAMES = [*MONTHS, *(month[:3] for month in MONTHS)]
_MONTH_PATTERN = f"(?=[A-Z])(?:{'|'.join(_MONTH_NAMES)})"

DATE_PATTERN = (
    r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|"
    rf"(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d?-\d\d?-|{_MONTH_PATTERN} \d\d?, |\d\d? {_MONTH_PATTERN} )\d{{4}})(?!\d)"
)

_NON_LEAP_YEAR_DATES = [date(2001, 1, 1) + timedelta(offset) for offset in range(365)]

# Each pool is the cross product of years and days (encoded as month * 100 + day). The factors multiply to its size.
_DATE_POOLS = (
    (
        range(1900, 2100),
        [100 * day.month + day.day for day in _NON_LEAP_YEAR_DATES if day.day <= 12],
        [200, 144],
    ),
    (
        range(1900, 2100),
        [100 * day.month + day.day for day in _NON_LEAP_YEAR_DATES if day.day > 12],
        [200, 221],
    ),
    (range(1904, 2100, 4), [229], [7, 7]),
)


def _date_pools_literal() -> Column:
    pools = [
        {"years": list(years), "days": days, "factors": factors}
        for years, days, factors in _DATE_POOLS
    ]
    schema = "array<struct<years: array<int>, days: array<int>, factors: array<int>>>"
    return from_json(lit(json.dumps(pools)), schema)


def _permute_date(year: Column, month_day: Column, key: Column) -> Column:
    """Return the permuted date as a [year, month, day] array, or null if no pool contains the date."""

    def contains_date(pool: Column) -> Column:
        return array_contains(pool["years"], year) & array_contains(
            pool["days"], month_day
        )

    def permute_in_pool(pool: Column) -> Column:
        num_days = size(pool["days"])
        radix = pool["factors"][1]
        ordinal = (
            (array_position(pool["years"], year) - 1) * num_days
            + array_position(pool["days"], month_day)
            - 1
        )
        digits = array(floor(ordinal / radix), ordinal % radix)
        permuted = permute(
            digits, lambda _, index: between(0, pool["factors"][index] - 1), key
        )

        def to_date_parts(new_ordinal: Column) -> Column:
            new_day = pool["days"][new_ordinal % num_days]
            return array(
                pool["years"][(new_ordinal / num_days).cast("int")],
                (new_day / 100).cast("int"),
                new_day % 100,
            )

        return let(let(permuted, lambda pair: pair[0] * radix + pair[1]), to_date_parts)

    return get(
        transform(F.filter(_date_pools_literal(), contains_date), permute_in_pool), 0
    )


def date_pseudonym(value: Column, key: Column, day_first: bool = False) -> Column:
    """Map a ``DATE_PATTERN`` match to a pseudonym in the same format, or null if it is not a valid date in 1900-2099.

    Dot-separated dates are parsed day first. Slash- and hyphen-separated dates may be in either order, and
    ``day_first`` resolves the ambiguous ones.
    """
    month_names = lit(_MONTH_NAMES)

    def parse_part(part: Column) -> Column:
        return coalesce(
            part.try_cast("int"),
            ((array_position(month_names, part) - 1) % 12 + 1).cast("int"),
        )

    def pseudonymize(parts: Column) -> Column:
        numbers = transform(parts, parse_part)
        is_day_first = (numbers[1] <= 12) if day_first else (numbers[0] > 12)
        # The date field of each part: 0 = year, 1 = month, 2 = day.
        field_order = (
            when(value.rlike(r"^\d{4}"), lit([0, 1, 2]))
            .when(
                value.rlike(r"^\d+[. ]") | (value.rlike(r"^\d") & is_day_first),
                lit([2, 1, 0]),
            )
            .otherwise(lit([1, 2, 0]))
        )
        is_padded = when(value.contains(" "), value.rlike(r"\b0")).otherwise(
            ~value.rlike(r"\b\d\b")
        )

        def format_date(new_date: Column) -> Column:
            def format_part(part: Column, field: Column) -> Column:
                month_name = month_names[
                    new_date[1]
                    - 1
                    + when(array_position(month_names, part) > 12, 12).otherwise(0)
                ]
                digits = when(
                    is_padded, format_string("%02d", new_date[field])
                ).otherwise(new_date[field].cast("string"))
                return when(part.rlike(r"\d"), digits).otherwise(month_name)

            return when(
                new_date.isNotNull(),
                replace_matches(
                    value, r"\w+", zip_with(parts, field_order, format_part)
                ),
            )

        permuted = let(
            map_from_arrays(field_order, numbers),
            lambda ymd: _permute_date(ymd[0], 100 * ymd[1] + ymd[2], key),
        )
        return let(permuted, format_date)

    return let(find_matches(value, r"\w+"), pseudonymize)
