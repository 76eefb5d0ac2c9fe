SELECT failed.claim_id, failed.member_id, failed.ndc, failed.claim_status,
       paid.claim_id AS paid_claim_id,
       (paid.service_date - failed.service_date)::INT AS days_later,
       paid.pharmacy_id <> failed.pharmacy_id AS at_other_pharmacy,
       paid.total_cost - failed.total_cost AS cost_increase
FROM claims AS failed
LEFT JOIN (SELECT * FROM claims WHERE claim_status = 'paid') AS paid
    ON paid.member_id = failed.member_id AND paid.ndc = failed.ndc
    AND paid.service_date BETWEEN failed.service_date AND failed.service_date + 14
WHERE failed.claim_status IN ('rejected', 'reversed')
QUALIFY row_number() OVER (PARTITION BY failed.claim_id ORDER BY paid.service_date, paid.claim_id DESC) = 1
