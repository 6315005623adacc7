SELECT trade_id, isin, venue, f.tradetime AS raw_tradetime,
       CASE WHEN regexp_full_match(f.tradetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
                 AND f.tradetime NOT LIKE '0000%'
            THEN TRY_CAST(left(f.tradetime, 26) AS TIMESTAMP) END AS tradetime,
       phase, quantity, if(isnan(price), NULL, price) AS price, received_at
FROM execution_feed f
