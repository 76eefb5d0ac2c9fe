SELECT claim_id, pharmacy_id, therapeutic_class, diagnosis_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM class_diagnosis m WHERE m.therapeutic_class = claims.therapeutic_class)
                THEN 'unmapped_class'
            WHEN diagnosis_code IS NULL THEN 'missing_code'
            ELSE 'mismatch'
       END AS reason
FROM claims ANTI JOIN class_diagnosis USING (therapeutic_class, diagnosis_code)
