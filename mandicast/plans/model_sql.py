"""DuckDB SQL equivalent of the baseline evaluation."""

from mandicast.plans.gold_sql import PRICE_LABELS

BASELINE_ERRORS = f"""
WITH labels AS (SELECT *, target_pct_change_7d AS change FROM ({PRICE_LABELS}))
SELECT today.crop_id, count(*) AS n_rows, avg(abs(earlier.change - today.change)) AS mae,
    avg(abs(today.change)) AS zero_mae,
    avg((sign(earlier.change) = sign(today.change))::INT) AS direction_accuracy,
    direction_accuracy > 0.55 AS passed
FROM labels today JOIN labels earlier ON earlier.market_id = today.market_id
    AND earlier.crop_id = today.crop_id AND earlier.date_utc = today.date_utc - 7
WHERE today.change IS NOT NULL GROUP BY today.crop_id
"""
