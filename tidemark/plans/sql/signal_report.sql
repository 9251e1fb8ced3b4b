SELECT d.symbol, d.bar_date, d.action,
       CASE WHEN length(regexp_replace(i.name, '^\s+|\s+$', '', 'g')) > 0 THEN regexp_replace(i.name, '^\s+|\s+$', '', 'g') END AS name,
       i.exchange, i.currency
FROM decisions d LEFT JOIN instruments i USING (symbol) WHERE d.action IN ('buy', 'sell')
