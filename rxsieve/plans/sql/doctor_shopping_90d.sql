-- uses: member_class_windows
SELECT * FROM member_class_windows WHERE unique_prescribers >= 5
