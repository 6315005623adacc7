-- uses: trade_scores
WITH converted AS (
    SELECT t.*,
           if(c.currency = 'EUR', 1, (
               SELECT eur_per_unit FROM fx_rates f
               WHERE f.currency = c.currency AND rate_date <= t.date AND isfinite(eur_per_unit) AND eur_per_unit > 0
               ORDER BY rate_date DESC, eur_per_unit DESC
               LIMIT 1
           )) AS rate
    FROM trade_scores t
    LEFT JOIN (SELECT isin, min(currency) AS currency FROM refdata GROUP BY isin) c USING (isin)
    WHERE quantity IS NOT NULL AND isfinite(price) AND isfinite(best_bid) AND isfinite(best_ask)
)
SELECT venue, date, count(*) AS num_trades, count(*) - count(rate) AS num_unconverted,
       coalesce(sum(abs(quantity) * price * rate), 0) AS value_eur,
       coalesce(sum(quantity * (price - (best_bid + best_ask) / 2) * rate), 0) AS cost_eur
FROM converted
GROUP BY venue, date
