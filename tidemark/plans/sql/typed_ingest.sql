SELECT payload_id, CASE WHEN sym_type = 'VARCHAR' THEN sym_raw END AS symbol, parsed_date AS bar_date,
       CASE WHEN (close_number OR close_text) AND close_raw <> 'NaN' THEN CAST(close_raw AS DOUBLE) END AS close,
       CAST(NULL AS DOUBLE) AS sma_fast, CAST(NULL AS DOUBLE) AS sma_slow
FROM payload_checks WHERE j IS NOT NULL
