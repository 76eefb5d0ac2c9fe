-- uses: early_refills
SELECT * FROM early_refills
