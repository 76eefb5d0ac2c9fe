SELECT pharmacy_id,
       pharmacies.state AS pharmacy_state,
       count(*) AS unique_members,
       count(members.state) AS located_members,
       count(DISTINCT members.state) AS member_states,
       avg((members.state <> pharmacies.state)::INT) AS out_of_state_share
FROM (SELECT DISTINCT pharmacy_id, member_id FROM claims)
LEFT JOIN members USING (member_id)
LEFT JOIN pharmacies USING (pharmacy_id)
GROUP BY pharmacy_id, pharmacies.state
