-- uses: load_summary, raw_cells
SELECT * REPLACE ((
    SELECT coalesce(sum(len([1 FOR cell IN cells IF coalesce(cell.text, '') = ''])), 0)::BIGINT
    FROM raw_cells
    WHERE raw_cells.table_name = load_summary.table_name
) AS null_cells)
FROM load_summary
