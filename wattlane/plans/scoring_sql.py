"""Reference SQL (DuckDB dialect) for request validation."""

from __future__ import annotations

from wattlane.operators.requests import DECIMAL_TEXT, FIELDS, FLOAT_FIELDS, INT_RANGES, INTEGER_TEXT


def _ok(f: str) -> str:
    t = f"json_type(body, '$.{f}')"
    s = f"json_extract_string(body, '$.{f}')"
    if f == "country_code":
        return f"coalesce({t} = 'VARCHAR', false)"
    if f in FLOAT_FIELDS:
        return (f"coalesce({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '{DECIMAL_TEXT[1:-1]}')), false)")
    lo, hi = INT_RANGES[f]
    return (f"coalesce(({t} IN ('UBIGINT', 'BIGINT') "
            f"OR ({t} = 'DOUBLE' AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE))) "
            f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '{INTEGER_TEXT[1:-1]}'))) "
            f"AND TRY_CAST({s} AS DOUBLE) BETWEEN {lo} AND {hi}, false)")


def _value(f: str) -> str:
    s = f"json_extract_string(body, '$.{f}')"
    if f == "country_code":
        return s
    if f in FLOAT_FIELDS:
        return f"TRY_CAST({s} AS DOUBLE)"
    return f"CAST(TRY_CAST({s} AS DOUBLE) AS INTEGER)"


VALIDATE_REQUESTS_SQL = f"""
WITH parsed AS (
    SELECT request_id, body, coalesce(json_type(body) = 'OBJECT', false) AS is_object
    FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM score_requests)
),
checked AS (
    SELECT request_id, is_object,
           {", ".join(f"CASE WHEN is_object THEN {_ok(f)} ELSE false END AS ok_{f}" for f in FIELDS)},
           {", ".join(f"CASE WHEN is_object THEN {_value(f)} END AS v_{f}" for f in FIELDS)}
    FROM parsed
),
errs AS (
    SELECT *, CASE WHEN NOT is_object THEN ['body']
                   ELSE list_filter([{", ".join(f"CASE WHEN NOT ok_{f} THEN '{f}' END" for f in FIELDS)}],
                                    lambda x: x IS NOT NULL) END AS errors
    FROM checked
)
SELECT request_id, len(errors) = 0 AS accepted, errors,
       {", ".join(f"CASE WHEN len(errors) = 0 THEN v_{f} END AS {f}" for f in FIELDS)}
FROM errs
"""
