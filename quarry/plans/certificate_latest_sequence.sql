-- Highest sequence and number of distinct sequences per certificate.
SELECT upper(rtrim(cert_nbr)) AS cert_nbr, max(seq_nbr) AS latest_seq_nbr,
       CAST(count(DISTINCT seq_nbr) AS BIGINT) AS version_count
FROM policy_version GROUP BY 1
