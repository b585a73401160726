-- Periods of cover per insured person, from each single covered day that follows an uncovered one.
WITH rows AS (
    SELECT insrd_id AS insured_id, CAST(computed_effect_dt AS DATE) AS s, CAST(computed_expire_dt AS DATE) AS e,
           upper(rtrim(cert_nbr, ' ')) AS cert
    FROM policy_insured_detail
    UNION ALL
    SELECT dpd_insrd_id, CAST(computed_effect_dt AS DATE), CAST(computed_expire_dt AS DATE), upper(rtrim(cert_nbr, ' '))
    FROM policy_dependant_detail
),
good AS (
    SELECT insured_id, s, coalesce(e, DATE '9999-12-31') AS e, cert FROM rows
    WHERE insured_id IS NOT NULL AND s IS NOT NULL AND (e IS NULL OR e >= s)
),
starts AS (
    SELECT DISTINCT insured_id, s AS period_start FROM good g
    WHERE NOT EXISTS (SELECT 1 FROM good o WHERE o.insured_id = g.insured_id AND o.s < g.s AND o.e >= g.s - 1)
),
placed AS (
    SELECT g.*, (SELECT max(period_start) FROM starts p WHERE p.insured_id = g.insured_id AND p.period_start <= g.s) AS period_start
    FROM good g
),
periods AS (
    SELECT insured_id, period_start, max(e) AS period_end, count(DISTINCT cert) AS certificate_count
    FROM placed GROUP BY insured_id, period_start
)
SELECT insured_id, period_start, nullif(period_end, DATE '9999-12-31') AS period_end,
       CAST(period_start - lag(period_end) OVER (PARTITION BY insured_id ORDER BY period_start) - 1 AS INTEGER) AS gap_days,
       certificate_count
FROM periods
