"""SQL registrations of the scalar and table functions, so SQL written against the views can
call them.

They are SQL-bodied temporary functions (``CREATE TEMPORARY FUNCTION ... RETURN``), which
Catalyst inlines like any other expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name, parameter list, return type and body of each SQL function.
_FUNCTIONS = [
    (
        "two_digit_zero_fill", "n INT", "STRING",
        "CASE WHEN n BETWEEN 0 AND 99 THEN lpad(CAST(n AS STRING), 2, '0') END",
    ),
    (
        "build_date", "y INT, m INT, d INT", "TIMESTAMP_NTZ",
        "make_timestamp_ntz(y, m, d, 0, 0, 0)",
    ),
    (
        "minimum_date", "x TIMESTAMP_NTZ, y TIMESTAMP_NTZ", "TIMESTAMP_NTZ",
        "CASE WHEN x <= y THEN x ELSE y END",
    ),
    (
        "income_band", "income DECIMAL(19,4)", "STRING",
        "CASE WHEN income < 40000 THEN 'Low' WHEN income > 60000 THEN 'High' ELSE 'Moderate' END",
    ),
    (
        "card_date", "t TIMESTAMP_NTZ", "STRING",
        "upper(date_format(t, 'dd-MMM-yyyy'))",
    ),
    (
        "member_id", "master_id BIGINT, own_id BIGINT", "STRING",
        "right(concat(repeat('0', 11), coalesce(CAST(master_id AS STRING), CAST(own_id AS STRING), '')), 11)",
    ),
]


# Table functions: name, parameter list, returned columns and body.
_TABLE_FUNCTIONS = [
    (
        # One row per comma-separated token of a party list, with its 1-based position, as
        # ``quarry.operators.lists.split_int_list`` does for a column: blanks around a token are
        # ignored, an empty token means 0, repeats are kept, and a list with any token that is
        # not a 32-bit integer gives no rows. Call it per row with
        # ``FROM t, LATERAL split_int_list(t.party_list)``.
        "split_int_list", "list STRING", "position INT, val BIGINT",
        """SELECT CAST(p + 1 AS INT) AS position,
               CAST(CASE WHEN trim(v) = '' THEN 0
                         ELSE try_cast(regexp_replace(trim(v), '^([+-]?)0+(?=[0-9])', '$1') AS INT) END AS BIGINT) AS val
        FROM posexplode(split(list, ',', -1)) AS x(p, v)
        WHERE forall(split(list, ',', -1), tok -> trim(tok) = ''
                     OR (trim(tok) RLIKE '^[+-]?0*[0-9]{1,10}$'
                         AND coalesce(try_cast(regexp_replace(trim(tok), '^([+-]?)0+(?=[0-9])', '$1') AS BIGINT)
                                      BETWEEN -2147483648 AND 2147483647, false)))""",
    ),
]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the scalar and table functions as temporary SQL functions; returns their names."""
    names = []
    for name, params, columns, body in _TABLE_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({columns}) RETURN {body}"
        )
        names.append(name)
    for name, params, returns, body in _FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
        names.append(name)
    return names
