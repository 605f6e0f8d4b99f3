"""DuckDB reference SQL for `queries.funds`, run against views named after the tables."""

from fundtide.queries.cleaning_sql import HISTORY_CTES, PERIOD_CTE


def _outliers_sql(group_col: str) -> str:
    return f"""WITH {HISTORY_CTES}
SELECT *, avg(pct) OVER peers - 2 * stddev_samp(pct) OVER peers AS lower_bound,
       avg(pct) OVER peers + 2 * stddev_samp(pct) OVER peers AS upper_bound
FROM history WHERE {group_col} IS NOT NULL
WINDOW peers AS (PARTITION BY {group_col})
QUALIFY min(pct) OVER peers < max(pct) OVER peers AND (pct < lower_bound OR pct > upper_bound)"""


OUTLIERS_BY_FUND = _outliers_sql("fund")
OUTLIERS_BY_DAY = _outliers_sql("trade_date")

OUTLIER_REVIEW = f"""WITH {HISTORY_CTES},
scored AS (
    SELECT fund_code, trade_date, fund, pct,
           if(fund IS NOT NULL AND min(pct) OVER f < max(pct) OVER f,
              (pct - avg(pct) OVER f) / stddev_samp(pct) OVER f, NULL) AS fund_z,
           if(min(pct) OVER d < max(pct) OVER d,
              (pct - avg(pct) OVER d) / stddev_samp(pct) OVER d, NULL) AS day_z
    FROM history WINDOW f AS (PARTITION BY fund), d AS (PARTITION BY trade_date))
SELECT *, CASE WHEN abs(fund_z) > 2 AND abs(day_z) > 2 THEN 'both'
               WHEN abs(fund_z) > 2 THEN 'fund' ELSE 'day' END AS scope
FROM scored WHERE abs(fund_z) > 2 OR abs(day_z) > 2"""

SIGNED_VOLATILITY = f"""WITH {HISTORY_CTES}
SELECT fund, stddev_samp(pct) FILTER (pct > 0) AS pct_std_positive,
       stddev_samp(pct) FILTER (pct < 0) AS pct_std_negative
FROM history WHERE fund IS NOT NULL GROUP BY fund"""

_STATISTICS = """
    coalesce(avg(net_assets), 0) AS net_assets_mean,
    coalesce(stddev_samp(net_assets), 0) AS net_assets_std,
    coalesce(min(net_assets), 0) AS net_assets_min, coalesce(max(net_assets), 0) AS net_assets_max,
    coalesce(sum(buys), 0) AS buys_sum, coalesce(avg(buys), 0) AS buys_mean,
    coalesce(stddev_samp(buys), 0) AS buys_std,
    coalesce(sum(sells), 0) AS sells_sum, coalesce(avg(sells), 0) AS sells_mean,
    coalesce(stddev_samp(sells), 0) AS sells_std,
    coalesce(avg(net_inflow), 0) AS net_inflow_mean,
    coalesce(avg(net_outflow), 0) AS net_outflow_mean,
    coalesce(avg(pct), 0) AS pct_mean, coalesce(stddev_samp(pct), 0) AS pct_std,
    coalesce(min(pct), 0) AS pct_min, coalesce(max(pct), 0) AS pct_max,
    coalesce(stddev_samp(pct) FILTER (pct > 0), 0) AS pct_std_positive,
    coalesce(stddev_samp(pct) FILTER (pct < 0), 0) AS pct_std_negative"""

FUND_STATISTICS = f"""WITH {HISTORY_CTES}
SELECT fund, {_STATISTICS} FROM history WHERE fund IS NOT NULL GROUP BY fund"""

_RANKS = """
    dense_rank() OVER (peers ORDER BY round(net_assets_mean, 6) DESC) AS rank_net_assets_mean,
    dense_rank() OVER (peers ORDER BY round(buys_sum, 6) DESC) AS rank_buys_sum,
    dense_rank() OVER (peers ORDER BY round(sells_sum, 6) DESC) AS rank_sells_sum,
    dense_rank() OVER (peers ORDER BY round(net_inflow_mean, 6) DESC) AS rank_net_inflow_mean,
    dense_rank() OVER (peers ORDER BY round(net_outflow_mean, 6)) AS rank_net_outflow_mean,
    dense_rank() OVER (peers ORDER BY round(pct_mean, 6) DESC) AS rank_pct_mean,
    dense_rank() OVER (peers ORDER BY round(pct_std_positive, 6) DESC) AS rank_pct_std_positive,
    dense_rank() OVER (peers ORDER BY round(pct_std_negative, 6)) AS rank_pct_std_negative"""

FUND_RANKINGS = f"""
SELECT fund, {_RANKS} FROM ({FUND_STATISTICS}) WINDOW peers AS ()
ORDER BY rank_net_assets_mean, fund"""

PERIOD_RANKINGS = f"""WITH {HISTORY_CTES}, {PERIOD_CTE},
statistics AS (
    SELECT period_id, fund, count(*) AS row_count, {_STATISTICS}
    FROM periods JOIN winners ON trade_date BETWEEN start_date AND end_date
    WHERE fund IS NOT NULL GROUP BY period_id, fund)
SELECT period_id, fund, row_count, {_RANKS}
FROM statistics WINDOW peers AS (PARTITION BY period_id)"""

# Common table expressions, ending in `matrix`.
CORRELATION_CTES = f"""{HISTORY_CTES},
changes AS (
    SELECT fund, trade_date, fund_code,
           net_assets / lag(net_assets) OVER (
               PARTITION BY fund ORDER BY trade_date, fund_code NULLS LAST) - 1 AS change
    FROM history WHERE fund IS NOT NULL AND net_assets IS NOT NULL),
returns AS (SELECT * EXCLUDE (change), if(isfinite(change), change, NULL) AS ret FROM changes),
cells AS (SELECT trade_date, fund, avg(ret) AS ret FROM returns WHERE ret IS NOT NULL GROUP BY ALL),
funds AS (SELECT DISTINCT fund FROM cells),
overlapping AS (
    SELECT a.fund AS fund_1, b.fund AS fund_2, count(*) AS shared_days,
           if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL)
               AS correlation
    FROM cells a JOIN cells b USING (trade_date) GROUP BY ALL),
matrix AS (
    SELECT * FROM funds a(fund_1) CROSS JOIN funds b(fund_2)
    LEFT JOIN overlapping USING (fund_1, fund_2))"""

ASSET_RETURNS = f"WITH {CORRELATION_CTES} SELECT * FROM returns"
RETURNS_PIVOT = f"WITH {CORRELATION_CTES} SELECT * FROM cells"
CORRELATION_MATRIX = (
    f"WITH {CORRELATION_CTES} SELECT fund_1, fund_2, correlation FROM matrix"
)

CORRELATION_PAIRS = f"""{CORRELATION_MATRIX}
WHERE fund_1 > fund_2 AND correlation IS NOT NULL
ORDER BY round(correlation, 6) DESC, fund_1, fund_2"""

TOP_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY round(correlation, 6) DESC, fund_1, fund_2) AS rank, *,
       printf('Top %d: %s × %s (corr=%.2f)', rank, fund_1, fund_2, correlation) AS label
FROM ({CORRELATION_PAIRS}) ORDER BY rank"""

CORRELATION_SUMMARY = f"""WITH {CORRELATION_CTES},
rounded AS (
    SELECT *, round(correlation, 6) AS r, fund_1 != fund_2 AND r IS NOT NULL AS other FROM matrix)
SELECT fund_1 AS fund,
       first(fund_2 ORDER BY r DESC, fund_2) FILTER (other) AS best_positive_partner,
       first(correlation ORDER BY r DESC, fund_2) FILTER (other) AS best_positive_corr,
       first(fund_2 ORDER BY r, fund_2) FILTER (other) AS best_negative_partner,
       first(correlation ORDER BY r, fund_2) FILTER (other) AS best_negative_corr,
       avg(abs(correlation)) AS avg_abs_corr, avg(correlation) FILTER (r > 0) AS avg_pos_corr
FROM rounded GROUP BY fund_1"""

CORRELATION_PARTNERS = (
    f"SELECT * EXCLUDE (avg_abs_corr, avg_pos_corr) FROM ({CORRELATION_SUMMARY})"
)

CORRELATION_CLUSTERS = f"""WITH RECURSIVE {CORRELATION_CTES},
strong AS (
    SELECT fund_1, fund_2 FROM matrix
    WHERE fund_1 != fund_2 AND shared_days >= 30 AND round(correlation, 6) >= 0.7),
reached(fund, member) AS (
    SELECT fund, fund FROM funds
    UNION SELECT fund, fund_2 FROM reached JOIN strong ON member = fund_1)
SELECT fund, min(member) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM strong WHERE fund_1 = fund) AS links
FROM reached GROUP BY fund"""

FUND_EVOLUTION = f"""WITH {HISTORY_CTES}
SELECT trade_date, fund, net_assets, buys, sells, pct, net_inflow, net_outflow FROM history
WHERE fund IN (SELECT fund FROM fund_requests WHERE kind = 'evolution')
ORDER BY fund, trade_date"""

BUSINESS_DAY_FILL = f"""WITH {HISTORY_CTES},
observed AS (
    SELECT fund, trade_date AS day, avg(net_assets) AS value FROM history
    WHERE fund IS NOT NULL AND net_assets IS NOT NULL GROUP BY ALL),
weekdays AS (SELECT * FROM observed WHERE isodow(day) <= 5),
calendar AS (
    SELECT fund, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM observed GROUP BY fund)
SELECT c.fund, c.day AS trade_date,
       if(b.day IS NULL, a.value,
          a.value + (b.value - a.value) * (c.day - a.day) / (b.day - a.day)) AS net_assets
FROM calendar c
ASOF LEFT JOIN weekdays a ON a.fund = c.fund AND a.day <= c.day
ASOF LEFT JOIN weekdays b ON b.fund = c.fund AND b.day > c.day
WHERE isodow(c.day) <= 5"""

FUND_ASSET_BRIDGE = f"""WITH {HISTORY_CTES},
observed AS (FROM history WHERE fund IS NOT NULL AND net_assets IS NOT NULL),
months AS (
    SELECT fund, fund_code, CAST(date_trunc('month', trade_date) AS DATE) AS month,
           min(trade_date) AS first_date, max(trade_date) AS closing_date,
           arg_max(net_assets, trade_date) AS closing_assets
    FROM observed GROUP BY ALL),
opened AS (
    SELECT *, coalesce((SELECT max(trade_date) FROM observed o
                        WHERE o.fund = m.fund AND o.fund_code IS NOT DISTINCT FROM m.fund_code
                          AND trade_date < month), first_date) AS opening_date
    FROM months m),
traded AS (
    SELECT m.*, max(net_assets) FILTER (trade_date = opening_date) AS opening_assets,
           coalesce(sum(h.buys) FILTER (trade_date > opening_date), 0) AS buys,
           coalesce(sum(h.sells) FILTER (trade_date > opening_date), 0) AS sells
    FROM opened m JOIN history h
      ON h.fund = m.fund AND h.fund_code IS NOT DISTINCT FROM m.fund_code
     AND trade_date BETWEEN opening_date AND closing_date
    GROUP BY ALL)
SELECT fund, fund_code, month, opening_date, opening_assets, buys, sells,
       closing_assets - opening_assets - buys + sells AS market_effect, closing_date, closing_assets
FROM traded"""
