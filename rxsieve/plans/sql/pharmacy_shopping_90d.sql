-- uses: member_windows
SELECT * FROM member_windows WHERE unique_pharmacies >= 3
