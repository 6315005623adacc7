-- uses: real_fills, sound_quotes, listed_instruments
WITH fills AS (
    SELECT o.account_id, f.isin, f.date, f.quantity, f.price
    FROM real_fills f LEFT JOIN parent_orders o USING (order_id)
    WHERE f.isin IS NOT NULL
), balances AS (
    SELECT f.account_id, f.isin, d.date, CAST(sum(f.quantity) AS BIGINT) AS position, sum(-f.quantity * f.price) AS cash
    FROM fills f JOIN (SELECT DISTINCT date FROM fills) d ON f.date <= d.date
    GROUP BY ALL
), closes AS (
    SELECT b.isin, b.date, arg_max(q.mid, q.recency) AS close_mid
    FROM (SELECT DISTINCT isin, date FROM balances) b
    JOIN listed_instruments l USING (isin)
    JOIN sound_quotes q ON q.listing_id = l.id AND q.date <= b.date
    GROUP BY ALL
), valued AS (
    SELECT b.*, c.close_mid, if(position = 0, cash, cash + position * c.close_mid) AS total_pnl
    FROM balances b LEFT JOIN closes c USING (isin, date)
)
SELECT *, total_pnl - lag(total_pnl, 1, 0) OVER (PARTITION BY account_id, isin ORDER BY date) AS daily_pnl
FROM valued
