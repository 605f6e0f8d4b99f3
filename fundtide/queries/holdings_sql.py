"""DuckDB SQL equivalents of `queries.holdings`, run against views named after the input tables."""

from fundtide.queries.cleaning_sql import (
    HISTORY_CTES,
    parse_number_sql,
    strip_whitespace_sql,
)
from fundtide.queries.funds_sql import (
    CORRELATION_CTES,
    FUND_STATISTICS,
    OUTLIERS_BY_FUND,
)

# Common table expressions, ending in `holdings`.
_HOLDINGS = rf"""
lots AS (
    SELECT fecha_contenido, nuc, des_produto, nr_unidades,
           if(regexp_full_match(nuc, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              TRY_CAST(nuc AS DECIMAL(38, 18)), NULL) AS id,
           if(id = trunc(id), TRY_CAST(id AS BIGINT), NULL) AS client_id,
           nullif({strip_whitespace_sql("des_produto")}, '') AS fund,
           if(regexp_full_match(fecha_contenido, '\d{{8}}'),
              CAST(try_strptime(fecha_contenido, '%Y%m%d') AS DATE), NULL) AS snapshot_date,
           {parse_number_sql("nr_unidades")} AS units,
           CAST(date_trunc('month', make_timestamp(epoch_us(delivered_at))) AS DATE) AS delivered
    FROM holding_lines),
holdings AS (
    SELECT client_id, fund, snapshot_date, sum(units) AS units,
           CAST(date_trunc('month', snapshot_date) AS DATE) AS month
    FROM lots
    WHERE client_id IS NOT NULL AND fund IS NOT NULL AND snapshot_date IS NOT NULL
      AND lots.units IS NOT NULL
    GROUP BY client_id, fund, snapshot_date)"""

_MOVEMENTS = f"""{_HOLDINGS},
linked AS (
    SELECT *, lag(units) OVER position AS previous, lead(units) OVER position AS next
    FROM holdings WINDOW position AS (PARTITION BY client_id, fund ORDER BY snapshot_date)),
movements AS (
    SELECT *, CASE
        WHEN previous IS NULL
            THEN if(snapshot_date > DATE '2023-11-30' OR next IS NOT NULL, 'buy', 'sell')
        WHEN round(units, 6) > round(previous, 6) THEN 'increase'
        WHEN round(units, 6) < round(previous, 6)
            THEN if(round(units, 6) = 0 OR next IS NULL, 'sell', 'reduce')
        ELSE 'keep' END AS tag
    FROM linked)"""

HOLDINGS_QUARANTINE = f"""WITH {_HOLDINGS}
SELECT fecha_contenido, nuc, des_produto, nr_unidades,
       CASE WHEN snapshot_date IS NULL THEN 'bad_date' WHEN fund IS NULL THEN 'bad_fund'
            WHEN units IS NULL THEN 'bad_units' WHEN client_id IS NULL THEN 'bad_client'
       END AS reason
FROM lots WHERE reason IS NOT NULL"""

PREPARE_HOLDINGS = f"WITH {_HOLDINGS} SELECT * FROM holdings"
TAG_MOVEMENTS = f"WITH {_MOVEMENTS} SELECT * EXCLUDE (previous, next) FROM movements"
MOVEMENTS_INCREMENTAL_MERGE = TAG_MOVEMENTS

FIRST_SNAPSHOT_RULE = f"""WITH {_HOLDINGS}
SELECT *, if(EXISTS (FROM holdings o WHERE o.client_id = h.client_id AND o.fund = h.fund
                                       AND o.snapshot_date > h.snapshot_date), 'buy', 'sell') AS tag
FROM holdings h
WHERE snapshot_date <= DATE '2023-11-30'
  AND NOT EXISTS (FROM holdings o WHERE o.client_id = h.client_id AND o.fund = h.fund
                                    AND o.snapshot_date < h.snapshot_date)"""

FUNDS_PER_CLIENT = f"""WITH {_HOLDINGS}
SELECT client_id, count(DISTINCT fund) AS num_funds FROM holdings GROUP BY client_id"""

FUNDS_PER_CLIENT_KPIS = f"""WITH counts AS ({FUNDS_PER_CLIENT})
SELECT 'mean' AS metric, avg(num_funds) AS value FROM counts
UNION ALL SELECT 'median', median(num_funds) FROM counts
UNION ALL SELECT 'mode', (SELECT num_funds FROM counts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL SELECT 'max', max(num_funds) FROM counts
UNION ALL SELECT 'min', min(num_funds) FROM counts"""

CLIENTS_WITH_MOST_FUNDS = f"""
SELECT * FROM ({FUNDS_PER_CLIENT}) QUALIFY num_funds = max(num_funds) OVER ()"""

CLIENTS_PER_FUND = f"""WITH {_HOLDINGS}
SELECT fund, count(DISTINCT client_id) AS unique_clients FROM holdings GROUP BY fund"""

CLIENTS_PER_FUND_MONTH = f"""WITH {_HOLDINGS}
SELECT month, fund, count(DISTINCT client_id) AS unique_clients FROM holdings GROUP BY ALL"""

CLIENT_PROFILES = f"""WITH {_MOVEMENTS}
SELECT client_id, count(DISTINCT fund) AS quantity, count(*) FILTER (tag != 'keep') AS frequency,
       date_diff('month', max(month), latest) AS recency_months,
       date_diff('month', max(month) FILTER (tag != 'keep'), latest) AS inactivity_months,
       max(month) = latest AS is_current_client,
       if(is_current_client, 0, recency_months) AS months_since_churn
FROM movements, (SELECT max(month) AS latest FROM holdings) GROUP BY client_id, latest"""

_FAMILY = f"""{_HOLDINGS},
family AS (SELECT * FROM holdings WHERE regexp_matches(fund, '[bB][pP][iI]')),
volumes AS (SELECT snapshot_date, sum(units) AS units FROM family GROUP BY snapshot_date)"""

FAMILY_DESCRIBE = f"""WITH {_FAMILY}
SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
       unnest([count(*), avg(units), stddev_samp(units), min(units), quantile_cont(units, 0.25),
               quantile_cont(units, 0.5), quantile_cont(units, 0.75), max(units)]) AS value
FROM family HAVING count(*) > 0"""

FAMILY_VOLUME = f"WITH {_FAMILY} SELECT * FROM volumes ORDER BY snapshot_date"

FAMILY_EXTREMES = f"""WITH {_FAMILY}
(SELECT 'mode' AS stat, round(units, 6) AS units, CAST(NULL AS DATE) AS date
 FROM family GROUP BY 2 ORDER BY count(*) DESC, 2 LIMIT 1)
UNION ALL (SELECT 'date_max_volume', units, snapshot_date FROM volumes
           ORDER BY round(units, 6) DESC, snapshot_date LIMIT 1)
UNION ALL (SELECT 'date_min_volume', units, snapshot_date FROM volumes
           ORDER BY round(units, 6), snapshot_date LIMIT 1)"""

_POSITIONS = (
    f"{_HOLDINGS}, positions AS (SELECT DISTINCT client_id, fund FROM holdings)"
)

FUND_COMBINATIONS = f"""WITH {_POSITIONS}
SELECT array_to_string(funds, ', ') AS funds_combo, count(*) AS count, len(funds) AS num_funds
FROM (SELECT list(fund ORDER BY fund) AS funds FROM positions GROUP BY client_id)
WHERE len(funds) > 1 GROUP BY funds ORDER BY count DESC, funds_combo"""

COMBINATION_COUNT = (
    f"SELECT count(*) AS total_unique_combinations FROM ({FUND_COMBINATIONS})"
)

FUND_PAIR_OVERLAP = f"""WITH {_POSITIONS},
sized AS (SELECT *, count(*) OVER (PARTITION BY fund) AS clients FROM positions)
SELECT a.fund AS fund_1, b.fund AS fund_2, count(*) AS shared_clients,
       a.clients AS clients_1, b.clients AS clients_2,
       count(*) / (a.clients + b.clients - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.client_id = b.client_id AND a.fund > b.fund
GROUP BY a.fund, b.fund, a.clients, b.clients"""

FREQUENT_FUND_SETS = f"""WITH RECURSIVE {_POSITIONS},
everyone AS (SELECT count(DISTINCT client_id) AS total FROM positions),
contained(client_id, funds, total) AS (
    SELECT client_id, [fund], total FROM positions, everyone
    UNION ALL
    SELECT client_id, list_append(funds, fund) AS larger, total
    FROM contained JOIN positions USING (client_id) WHERE fund > funds[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(10, total / 1000))
SELECT funds, len(funds) AS num_funds, count(*) AS clients, count(*) / total AS support
FROM contained WHERE len(funds) > 1 GROUP BY funds, total"""

CHURN_BY_MONTH = f"""WITH {_MOVEMENTS},
flagged AS (
    SELECT *, tag = 'sell' AND NOT EXISTS (
        FROM holdings h WHERE h.client_id = m.client_id AND h.snapshot_date > m.snapshot_date
    ) AS churns FROM movements m)
SELECT month, count(DISTINCT client_id) AS active_clients,
       count(DISTINCT client_id) FILTER (churns) AS clients_churn,
       100 * clients_churn / active_clients AS churn_rate_pct
FROM flagged GROUP BY month"""

CHURN_BY_FUND_MONTH = f"""WITH {_MOVEMENTS}
SELECT month, fund, count(DISTINCT client_id) AS clients_with_fund,
       count(DISTINCT client_id) FILTER (next IS NULL) AS clients_churn_fund,
       100 * clients_churn_fund / clients_with_fund AS churn_rate_fund_pct
FROM movements GROUP BY month, fund"""

RETENTION_BY_FUND_MONTH = f"""WITH {_MOVEMENTS}
SELECT month, fund, count(DISTINCT client_id) AS clients_t,
       count(DISTINCT client_id) FILTER (next IS NOT NULL) AS clients_t_continue,
       100 * clients_t_continue / clients_t AS retention_rate_pct
FROM movements GROUP BY month, fund"""

ACQUISITION_BY_MONTH = f"""WITH {_MOVEMENTS}
SELECT month, count(DISTINCT client_id) AS clients_buy
FROM movements WHERE tag = 'buy' GROUP BY month"""

ACQUISITION_BY_FUND_MONTH = f"""WITH {_MOVEMENTS}
SELECT month, fund, count(DISTINCT client_id) AS clients_buy
FROM movements WHERE tag = 'buy' GROUP BY month, fund"""

TOP_ACQUISITION_FUNDS = f"""WITH {_MOVEMENTS}
SELECT fund, count(DISTINCT client_id) AS unique_buyers
FROM movements WHERE tag = 'buy' GROUP BY fund ORDER BY unique_buyers DESC, fund"""

_ACTIVE = f"""{_HOLDINGS},
active AS (
    SELECT *, min(month) OVER client AS cohort_month,
           date_diff('month', lag(month) OVER client, month) AS gap
    FROM (SELECT DISTINCT client_id, month FROM holdings)
    WINDOW client AS (PARTITION BY client_id ORDER BY month))"""

CLIENT_BASE_BY_MONTH = f"""WITH {_ACTIVE}
SELECT month, count(*) AS active_clients, count(*) FILTER (gap IS NULL) AS new_clients,
       count(*) FILTER (gap = 1) AS continuing_clients,
       count(*) FILTER (gap > 1) AS returning_clients,
       (SELECT count(*) FROM active b WHERE b.month = a.month - INTERVAL 1 MONTH)
           - continuing_clients AS lapsed_clients
FROM active a GROUP BY month"""

COHORT_RETENTION = f"""WITH {_ACTIVE},
ages AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, latest))) AS months_since,
           count(DISTINCT client_id) AS cohort_clients
    FROM active, (SELECT max(month) AS latest FROM active) GROUP BY cohort_month, latest)
SELECT ages.*, count(client_id) AS active_clients,
       100 * active_clients / cohort_clients AS retention_pct
FROM ages LEFT JOIN active ON active.cohort_month = ages.cohort_month
                          AND date_diff('month', active.cohort_month, month) = months_since
GROUP BY ages.cohort_month, months_since, cohort_clients"""

FUND_MONTH_DASHBOARD = f"""WITH {_MOVEMENTS}
SELECT month, fund, count(DISTINCT client_id) AS holders,
       count(*) FILTER (tag = 'buy') AS buy_rows,
       count(*) FILTER (tag = 'increase') AS increase_rows,
       count(*) FILTER (tag = 'reduce') AS reduce_rows,
       count(*) FILTER (tag = 'sell') AS sell_rows,
       count(*) FILTER (tag = 'keep') AS keep_rows,
       coalesce(sum(change) FILTER (change > 0), 0) AS units_added,
       coalesce(sum(-change) FILTER (change < 0), 0) AS units_removed,
       100 * count(DISTINCT client_id) FILTER (next IS NULL) / holders AS churn_rate_fund_pct,
       100 * count(DISTINCT client_id) FILTER (next IS NOT NULL) / holders AS retention_rate_pct
FROM (SELECT *, round(units - coalesce(previous, 0), 6) AS change FROM movements)
GROUP BY month, fund"""

FUND_FLOWS = f"""WITH {_HOLDINGS},
monthly AS (
    SELECT client_id, lag(month) OVER client AS from_month, month AS to_month,
           lag(list(DISTINCT fund)) OVER client AS earlier, list(DISTINCT fund) AS later
    FROM holdings GROUP BY client_id, month
    WINDOW client AS (PARTITION BY client_id ORDER BY month)),
steps AS (
    SELECT *, [f FOR f IN earlier IF NOT list_contains(later, f)] AS exits,
           [f FOR f IN later IF NOT list_contains(earlier, f)] AS entries,
           len(exits) = 1 AND len(entries) = 1 AS is_switch
    FROM monthly WHERE from_month IS NOT NULL)
SELECT client_id, unnest(exits) AS from_fund, if(is_switch, entries[1], '(OUT)') AS to_fund,
       from_month, to_month
FROM steps
UNION ALL
SELECT client_id, '(IN)', unnest(entries), from_month, to_month FROM steps WHERE NOT is_switch"""

FLOW_MATRIX = f"""
SELECT from_fund, to_fund, count(*) AS count FROM ({FUND_FLOWS})
GROUP BY from_fund, to_fund ORDER BY count DESC, from_fund, to_fund"""

SWITCH_CORRELATION = f"""WITH {CORRELATION_CTES},
routes AS (SELECT * FROM ({FLOW_MATRIX}) WHERE from_fund != '(IN)' AND to_fund != '(OUT)')
SELECT r.from_fund, r.to_fund, r.count AS switches, coalesce(back.count, 0) AS reverse_switches,
       coalesce(shared_days, 0) AS shared_days, correlation
FROM routes r
LEFT JOIN routes back ON back.from_fund = r.to_fund AND back.to_fund = r.from_fund
LEFT JOIN overlapping ON fund_1 = r.from_fund AND fund_2 = r.to_fund"""

FUND_SCORECARD = f"""WITH {_MOVEMENTS},
outliers AS ({OUTLIERS_BY_FUND}),
trading AS (
    SELECT fund, net_assets_mean, buys_sum, sells_sum,
           (SELECT count(*) FROM outliers o WHERE o.fund = s.fund) AS outlier_rows
    FROM ({FUND_STATISTICS}) s),
clients AS (
    SELECT fund, count(DISTINCT client_id) AS ever,
           count(DISTINCT client_id) FILTER (tag = 'buy') AS buyers,
           count(DISTINCT client_id) FILTER (month = latest) AS present
    FROM movements, (SELECT max(month) AS latest FROM holdings) GROUP BY fund)
SELECT fund, net_assets_mean, buys_sum, sells_sum, outlier_rows,
       coalesce(ever, 0) AS unique_clients, coalesce(buyers, 0) AS unique_buyers,
       coalesce(present, 0) AS current_clients
FROM trading FULL JOIN clients USING (fund)"""

FUND_NAME_VARIANTS = f"""WITH {HISTORY_CTES},
names AS (
    SELECT fund, coalesce(n, 0) AS daily_rows, coalesce(unique_clients, 0) AS clients,
           lower(nfc_normalize({strip_whitespace_sql("fund")})) AS spelling
    FROM (SELECT fund, count(*) AS n FROM history WHERE fund IS NOT NULL GROUP BY fund)
    FULL JOIN ({CLIENTS_PER_FUND}) USING (fund))
SELECT fund,
       first(fund) OVER (PARTITION BY spelling ORDER BY daily_rows + clients DESC, fund)
           AS usual_name,
       daily_rows, clients
FROM names QUALIFY count(*) OVER (PARTITION BY spelling) > 1"""

FUND_CONCENTRATION = f"""WITH {_HOLDINGS},
shares AS (
    SELECT *, balance / sum(balance) OVER (PARTITION BY snapshot_date, fund) AS share
    FROM (SELECT *, round(units, 6) AS balance FROM holdings) WHERE balance > 0)
SELECT snapshot_date, fund, count(*) AS holders, sum(balance) AS units,
       first(client_id ORDER BY balance DESC, client_id) AS largest_client_id,
       max(share) AS largest_share, sum(share * share) AS herfindahl
FROM shares GROUP BY snapshot_date, fund"""

POSITION_SURVIVAL = f"""WITH {_HOLDINGS},
spans AS (
    SELECT fund, date_diff('month', min(month), max(month)) + 1 AS length,
           max(month) < (SELECT max(month) FROM holdings) AS is_closed
    FROM holdings GROUP BY client_id, fund HAVING min(snapshot_date) > DATE '2023-11-30'),
closings AS (
    SELECT fund, months_held, count(*) AS at_risk, count(*) FILTER (length = months_held) AS closed
    FROM (SELECT DISTINCT fund, length AS months_held FROM spans WHERE is_closed)
    JOIN spans USING (fund)
    WHERE length > months_held OR (length = months_held AND is_closed) GROUP BY ALL)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY fund ORDER BY months_held) AS survival
FROM closings"""

OUTLIER_ATTRIBUTION = f"""WITH {_HOLDINGS},
days AS (
    SELECT fund_code, trade_date, fund, pct, if(pct > upper_bound, 'up', 'down') AS direction,
           CAST(date_trunc('month', trade_date) AS DATE) AS month
    FROM ({OUTLIERS_BY_FUND})),
balances AS (
    SELECT client_id, fund, month, arg_max(units, snapshot_date) AS units
    FROM holdings GROUP BY ALL),
changes AS (
    SELECT d.*, client_id, round(sum(if(b.month = d.month, units, -units)), 6) AS change,
           min(b.month) AS earliest, max(b.month) AS latest
    FROM days d LEFT JOIN balances b
      ON b.fund = d.fund AND b.month BETWEEN d.month - INTERVAL 1 MONTH AND d.month
    GROUP BY ALL),
moves AS (SELECT *, if(if(direction = 'up', change, -change) > 0, change, NULL) move FROM changes),
summed AS (
    SELECT fund_code, trade_date, fund, pct, direction, min(earliest) < max(latest) AS known,
           count(move) AS movers, coalesce(sum(move), 0) AS moved,
           first(client_id ORDER BY abs(move) DESC, client_id) FILTER (move IS NOT NULL) AS client,
           first(move ORDER BY abs(move) DESC, client_id) FILTER (move IS NOT NULL) AS top
    FROM moves GROUP BY ALL)
SELECT fund_code, trade_date, fund, pct, direction, if(known, movers, NULL) AS movers,
       if(known, moved, NULL) AS moved_units, if(known, client, NULL) AS top_client_id,
       if(known, top, NULL) AS top_client_change
FROM summed"""

LIFECYCLE_REVISIONS = f"""WITH {_HOLDINGS},
known AS (
    SELECT as_of_month, client_id, fund, snapshot_date, sum(units) AS units
    FROM lots JOIN (SELECT DISTINCT delivered AS as_of_month FROM lots) ON delivered <= as_of_month
    WHERE client_id IS NOT NULL AND fund IS NOT NULL AND snapshot_date IS NOT NULL
      AND lots.units IS NOT NULL
    GROUP BY ALL),
tagged AS (
    SELECT *, lag(units) OVER position AS previous,
           previous IS NULL AND (snapshot_date > DATE '2023-11-30'
                                 OR lead(units) OVER position IS NOT NULL) AS buys,
           snapshot_date = max(snapshot_date) OVER (PARTITION BY as_of_month, client_id)
               AND coalesce(round(units, 6) < round(previous, 6), NOT buys) AS churns
    FROM known
    WINDOW position AS (PARTITION BY as_of_month, client_id, fund ORDER BY snapshot_date)),
figures AS (
    SELECT as_of_month, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
           count(DISTINCT client_id) AS active_clients,
           count(DISTINCT client_id) FILTER (buys) AS clients_buy,
           count(DISTINCT client_id) FILTER (churns) AS clients_churn
    FROM tagged GROUP BY ALL)
SELECT *, 100 * clients_churn / active_clients AS churn_rate_pct,
       CASE [active_clients, clients_buy, clients_churn]
                = lag([active_clients, clients_buy, clients_churn])
                      OVER (PARTITION BY month ORDER BY as_of_month)
            WHEN true THEN 'unchanged' WHEN false THEN 'revised' ELSE 'new' END AS status
FROM figures"""
