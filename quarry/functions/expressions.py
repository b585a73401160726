"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none of them runs Python per row. Several reproduce a warehouse rule whose
obvious Spark translation gives a different answer without an error; the docstrings say
which.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text keys


def text_key(c: ColumnOrName) -> Column:
    """Comparison key for codes and certificate numbers: upper-cased, trailing blanks removed.

    The warehouse compares text ignoring case and trailing blanks; Spark's default compares
    bytes. Joining on this key keeps the comparison a plain equi-join that Parquet
    statistics and hash partitioning understand.
    """
    return F.upper(F.rtrim(_col(c)))


def guid_key(c: ColumnOrName) -> Column:
    """Normalised GUID text: all blanks and braces around it removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^[ {}]+|[ {}]+$", ""))


GUID_PATTERN = r"^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$"


def is_guid(c: ColumnOrName) -> Column:
    """True when a normalised id has the 8-4-4-4-12 hexadecimal GUID shape."""
    return F.coalesce(_col(c).rlike(GUID_PATTERN), F.lit(False))


def collated_equals(c: ColumnOrName, value: str) -> Column:
    """Equality that ignores letter case and trailing blanks but keeps accents and leading blanks."""
    return F.lower(F.rtrim(_col(c))) == F.lower(F.rtrim(F.lit(value)))


def quoted_list_item(*cols: ColumnOrName) -> Column:
    """The pasteable list item ``,'a'`` for one column or ``,('a','b')`` for several.

    Values are quoted as they are (quotes inside are not escaped); any NULL part makes the
    whole item NULL, as string concatenation with NULL does.
    """
    quoted = [F.concat(F.lit("'"), _col(c), F.lit("'")) for c in cols]
    if len(quoted) == 1:
        return F.concat(F.lit(","), quoted[0])
    parts: list[Column] = [F.lit(",(")]
    for i, q in enumerate(quoted):
        if i:
            parts.append(F.lit(","))
        parts.append(q)
    parts.append(F.lit(")"))
    return F.concat(*parts)


# ---------------------------------------------------------------- customer attributes


def age_years(birth: ColumnOrName, as_of: dt.date | str | Column) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    Year difference, less one when the month and day of ``as_of`` come before the birthday.
    Someone born on 29 February completes a year on 1 March in other years. This is not
    ``months_between``, which treats 28 February as a completed month-end.
    """
    b = _col(birth)
    a = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def income_band(income: ColumnOrName, low: int = 40000, high: int = 60000) -> Column:
    """'Low' below ``low``, 'High' above ``high``, else 'Moderate' (bounds and NULL included)."""
    c = _col(income)
    return F.when(c < low, "Low").when(c > high, "High").otherwise("Moderate")


# ---------------------------------------------------------------- calendar


def date_key_year(key: ColumnOrName) -> Column:
    """Calendar year of a yyyymmdd integer date key."""
    return F.floor(_col(key) / 10000).cast("int")


def date_key_month(key: ColumnOrName) -> Column:
    """Month of a yyyymmdd integer date key."""
    return (F.floor(_col(key) / 100) % 100).cast("int")


def fiscal_year(year: ColumnOrName, month: ColumnOrName, first_month: int = 7) -> Column:
    """Fiscal year that starts in ``first_month``: months from it on belong to the next year."""
    return (_col(year) + F.when(_col(month) >= first_month, 1).otherwise(0)).cast("int")


def period_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """``year * 100 + month`` as an int period label, e.g. 202203."""
    return (_col(year).cast("int") * 100 + _col(month).cast("int")).cast("int")


def two_digit_zero_fill(n: ColumnOrName) -> Column:
    """0..99 as two characters ('07'); NULL outside that range or for NULL input."""
    c = _col(n)
    return F.when((c >= 0) & (c <= 99), F.lpad(c.cast("string"), 2, "0"))


def build_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Midnight of a calendar date as timestamp_ntz; NULL in gives NULL, an impossible date raises."""
    return F.make_timestamp_ntz(
        _col(year).cast("int"), _col(month).cast("int"), _col(day).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )


def minimum_date(x: ColumnOrName, y: ColumnOrName) -> Column:
    """The earlier of two dates with a one-sided NULL rule: any NULL returns ``y``.

    (NULL, d) gives d and (d, NULL) gives NULL. ``least`` would skip NULLs and return d for both.
    """
    return F.when(_col(x) <= _col(y), _col(x)).otherwise(_col(y))


# ---------------------------------------------------------------- ID-card formats


def card_date(c: ColumnOrName) -> Column:
    """Card date format: two-digit day, upper-case English month abbreviation, year: 05-FEB-2018."""
    return F.upper(F.date_format(_col(c), "dd-MMM-yyyy"))


def numeric_date(c: ColumnOrName) -> Column:
    """Numeric card date: 05-02-2018."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def network_effective_date(insured: ColumnOrName, plan: ColumnOrName) -> Column:
    """The later of the insured's and the plan's effective dates.

    NULL plan date gives the insured date; a NULL insured date gives the plan date.
    """
    i, p = _col(insured), _col(plan)
    return F.when(p.isNull(), i).when(i > p, i).otherwise(p)


def member_id(master_id: ColumnOrName, own_id: ColumnOrName, width: int = 11) -> Column:
    """The last ``width`` digits of the master's id, else the person's own id, zero-padded.

    Eleven zeros are prefixed and the last eleven characters kept, so longer ids keep their
    last digits and two NULL ids give all zeros. ``lpad`` would keep the first digits instead.
    """
    digits = F.coalesce(_col(master_id).cast("string"), _col(own_id).cast("string"), F.lit(""))
    return F.right(F.concat(F.lit("0" * width), digits), F.lit(width))


def can_send_card(certificate_type: ColumnOrName, indicator: ColumnOrName, frequency: ColumnOrName) -> Column:
    """False only for GROUP certificates with indicator 0 and a known frequency other than 'E'.

    A NULL in any input allows sending. Written as an explicit test rather than a negation so
    that unknown comparisons fall to the permissive branch.
    """
    blocked = (
        (_col(certificate_type) == "GROUP")
        & (_col(indicator) == 0)
        & (_col(frequency) != "E")
    )
    return F.when(blocked, F.lit(False)).otherwise(F.lit(True))


# ---------------------------------------------------------------- recoding


def recode(c: ColumnOrName, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Simple CASE: each key maps to its value, anything else to ``default``."""
    src = _col(c)
    out: Column | None = None
    for key, value in mapping.items():
        out = (F.when(src == key, value) if out is None else out.when(src == key, value))
    dflt = default if isinstance(default, Column) else F.lit(default)
    if out is None:
        return dflt
    return out.otherwise(dflt)


def model_region_label(label: ColumnOrName, region: ColumnOrName) -> Column:
    """``label + ' ' + region``; a NULL part makes the whole label NULL."""
    return F.concat(_col(label), F.lit(" "), _col(region))
