-- uses: raw_cells
SELECT table_name,
       count(cells) AS row_count,
       column_count,
       coalesce(sum(len([1 FOR cell IN cells IF cell.text IS NULL])), 0)::BIGINT AS null_cells,
       coalesce(sum(list_sum([length(cell.text) FOR cell IN cells IF cell.type = 'VARCHAR'])), 0)::BIGINT AS text_chars,
       avg(is_anomaly::INT) AS anomaly_rate
FROM raw_cells
GROUP BY table_name, column_count
