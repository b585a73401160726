-- Insured people at each certificate's latest sequence, the latest taken from the version table.
SELECT DISTINCT rtrim(i.cert_nbr) AS cert_nbr, l.latest_seq_nbr, i.party_id, i.insrd_id
FROM policy_insured_detail i
JOIN (SELECT upper(rtrim(cert_nbr)) AS ck, max(seq_nbr) AS latest_seq_nbr FROM policy_version GROUP BY 1) l
  ON l.ck = upper(rtrim(i.cert_nbr)) AND i.seq_nbr = l.latest_seq_nbr
