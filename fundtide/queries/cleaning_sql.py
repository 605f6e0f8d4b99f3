"""DuckDB reference SQL for `queries.cleaning`, run against views named after the tables."""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal-comma string as a finite double, or NULL if invalid."""
    normalized = f"translate({expr}, ', ', '.')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({normalized} AS DOUBLE)"
    return f"if(regexp_full_match({normalized}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from a string."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


_TRADE_DATE = r"""CAST(CASE
    WHEN regexp_full_match(trim(fecha_operacion, ' '), '\d{8}')
        THEN try_strptime(trim(fecha_operacion, ' '), '%Y%m%d')
    WHEN regexp_full_match(trim(fecha_operacion, ' '),
                           '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_strptime(trim(fecha_operacion, ' ')[:10], '%Y-%m-%d')
    WHEN regexp_full_match(trim(fecha_operacion, ' '), '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(trim(fecha_operacion, ' '), '%m/%d/%Y')
    END AS DATE)"""

_IN_PERIOD = "trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'"

# Common table expressions, ending in `history`.
HISTORY_CTES = f"""
parsed AS (
    SELECT fum AS fund_code, {_TRADE_DATE} AS trade_date, nombre AS fund,
           {parse_number_sql("patrimonio")} AS net_assets, {parse_number_sql("com")} AS buys, {parse_number_sql("ven")} AS sells,
           {parse_number_sql("com_gt_ven")} AS net_inflow, {parse_number_sql("com_lt_ven")} AS net_outflow,
           {parse_number_sql("pct")} AS pct, source_file, source_row
    FROM daily_lines),
winners AS (
    SELECT * FROM parsed WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fund_code, trade_date, fund
                               ORDER BY source_file DESC, source_row DESC) = 1),
history AS (SELECT * EXCLUDE (source_file, source_row) FROM winners WHERE {_IN_PERIOD})"""

CLEAN_NUMERIC_COLUMNS = f"""WITH {HISTORY_CTES}
SELECT source_file, source_row, net_assets, buys, sells, net_inflow, net_outflow, pct FROM parsed"""

CLEAN_TRADE_DATES = f"""WITH {HISTORY_CTES}
SELECT source_file, source_row, trade_date FROM parsed WHERE trade_date IS NOT NULL"""

FILTER_PERIOD = f"""WITH {HISTORY_CTES}
SELECT source_file, source_row, fund_code, trade_date, fund FROM parsed WHERE {_IN_PERIOD}"""

DEDUP_KEEP_LAST = f"""WITH {HISTORY_CTES}
SELECT fund_code, trade_date, fund, source_file, source_row FROM winners"""

CONSOLIDATE_DAILY = f"""WITH {HISTORY_CTES}
SELECT * FROM history ORDER BY fund_code NULLS LAST, trade_date, fund NULLS LAST"""

DAILY_HISTORY_UPSERT = f"WITH {HISTORY_CTES} SELECT * FROM winners WHERE {_IN_PERIOD}"

PERIOD_CTE = """
periods AS (
    SELECT period_id, coalesce(start_date, DATE '2024-01-02') AS start_date,
           coalesce(end_date, DATE '2025-12-31') AS end_date
    FROM report_periods)"""

REPORT_PERIOD = f"""WITH {HISTORY_CTES}, {PERIOD_CTE}
SELECT period_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
       first_date IS NOT NULL AND start_date = DATE '2024-01-02' AS is_continuous,
       CASE WHEN first_date IS NULL THEN 'NO_DATA'
            WHEN is_continuous THEN 'Dados_Continuos'
            ELSE 'Dados_Filtrados_' || first_date || '_ate_' || last_date END AS report_name
FROM periods LEFT JOIN winners ON trade_date BETWEEN start_date AND end_date
GROUP BY period_id, start_date"""

DAILY_VALUE_AUDIT = f"""
SELECT source_file, source_row, 'fecha_operacion' AS column_name, fecha_operacion AS raw_value,
       'row_dropped' AS effect
FROM daily_lines WHERE {_TRADE_DATE} IS NULL
UNION
SELECT source_file, source_row, column_name, raw_value, 'value_nulled'
FROM daily_lines
UNPIVOT (raw_value FOR column_name IN (patrimonio, com, ven, com_gt_ven, com_lt_ven, pct))
WHERE {parse_number_sql("raw_value")} IS NULL"""

RESTATEMENT_AUDIT = f"""WITH {HISTORY_CTES},
versions AS (
    SELECT *, row_number() OVER (same_key ORDER BY source_file, source_row) AS version,
           count(*) OVER same_key AS versions
    FROM (SELECT DISTINCT * FROM parsed WHERE {_IN_PERIOD})
    WINDOW same_key AS (PARTITION BY fund_code, trade_date, fund))
SELECT a.fund_code, a.trade_date, a.fund, a.versions,
       a.source_file AS first_file, z.source_file AS last_file,
       a.net_assets AS first_net_assets, z.net_assets AS last_net_assets,
       [a.net_assets, a.buys, a.sells, a.net_inflow, a.net_outflow, a.pct] IS DISTINCT FROM
       [z.net_assets, z.buys, z.sells, z.net_inflow, z.net_outflow, z.pct] AS changed
FROM versions a JOIN versions z
  ON a.fund_code IS NOT DISTINCT FROM z.fund_code AND a.trade_date = z.trade_date
 AND a.fund IS NOT DISTINCT FROM z.fund
WHERE a.version = 1 AND z.version = z.versions AND z.versions > 1"""

MISSING_FUND_DAYS = f"""WITH {HISTORY_CTES},
sent AS (
    SELECT DISTINCT fund, trade_date FROM history
    WHERE fund IS NOT NULL AND isodow(trade_date) <= 5),
steps AS (
    SELECT fund, trade_date AS last_seen,
           lead(trade_date) OVER (PARTITION BY fund ORDER BY trade_date) AS next_seen
    FROM sent)
SELECT fund, last_seen, next_seen, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM sent)
    ON last_seen < day AND (day < next_seen OR next_seen IS NULL)
GROUP BY ALL"""

_HEADER_CTES = f"""
cells AS (
    SELECT DISTINCT source_file, source_row, CAST(n AS INT) AS column_number, cells[n] AS cell
    FROM daily_grid, range(1, 10) AS columns(n) WHERE cells[n] IS NOT NULL),
named AS (
    SELECT source_file, column_number, {strip_whitespace_sql("cell")} AS header,
           CASE WHEN header ILIKE 'fecha%' THEN 'trade_date'
                WHEN lower(header) IN ('nombre', 'nome', 'nomb', 'nombre do fundo') THEN 'fund'
                WHEN header = 'FUM' THEN 'fund_code' WHEN header = 'Patrimonio' THEN 'net_assets'
                WHEN header = 'COM' THEN 'buys' WHEN header = 'VEN' THEN 'sells'
                WHEN header = 'COM > VEN' THEN 'net_inflow'
                WHEN header = 'COM < VEN' THEN 'net_outflow'
                WHEN header = '%' THEN 'pct' END AS meaning
    FROM cells WHERE source_row = 11),
headers AS (
    SELECT source_file, column_number, header,
           if(column_number = min(column_number) OVER (PARTITION BY source_file, meaning),
              meaning, NULL) AS field,
           bool_or(meaning IS NOT DISTINCT FROM 'trade_date') OVER (PARTITION BY source_file)
               AS file_usable
    FROM named)"""

NORMALIZE_HEADERS = f"WITH {_HEADER_CTES} SELECT * FROM headers"

UNION_DAILY_BATCHES = f"""WITH {_HEADER_CTES}
SELECT source_file, source_row,
       max(cell) FILTER (field = 'fund_code') AS fund_code,
       max(cell) FILTER (field = 'trade_date') AS trade_date,
       max(cell) FILTER (field = 'fund') AS fund,
       max(cell) FILTER (field = 'net_assets') AS net_assets,
       max(cell) FILTER (field = 'buys') AS buys,
       max(cell) FILTER (field = 'sells') AS sells,
       max(cell) FILTER (field = 'net_inflow') AS net_inflow,
       max(cell) FILTER (field = 'net_outflow') AS net_outflow,
       max(cell) FILTER (field = 'pct') AS pct,
       coalesce(list(header || '=' || cell ORDER BY column_number)
                    FILTER (header IS NOT NULL AND field IS NULL), []) AS other_cells
FROM cells LEFT JOIN headers USING (source_file, column_number)
WHERE source_row > 11 AND source_file IN (SELECT source_file FROM headers WHERE file_usable)
GROUP BY source_file, source_row"""
