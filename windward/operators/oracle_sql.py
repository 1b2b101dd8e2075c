"""Oracle SQL (DuckDB dialect) stating what several queries return.

Each constant reads the pipeline's tables as views named after them and is
used by the tests to check the Spark plans on small data.  ``SILVER_ROWS``
is the shared prelude: distinct silver rows plus their series.
"""

SILVER_ROWS = """
WITH s AS (SELECT DISTINCT * FROM silver_reports),
b AS (SELECT split_part(file_name, '_leaderboard_', 1) AS series, * FROM s)
"""

REJECTED_BRONZE_FILES_SQL = """
SELECT file_name, count(*) AS rows FROM bronze_reports
WHERE NOT regexp_matches(file_name, 'leaderboard_[0-9]{8}_[0-9]{6}\\.csv')
GROUP BY file_name
"""

CURRENT_WATERLINE_SQL = """
SELECT r.series_id, r.race || '-' || r.division AS series,
       coalesce((SELECT max(file_ts) FROM silver_reports s
                 WHERE starts_with(s.file_name, r.race || '-' || r.division || '_leaderboard_')),
                '00000000_000000') AS waterline
FROM race_series r
"""

FETCH_FAILURE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT series_id, coalesce(CAST(http_status AS VARCHAR), 'no response') AS outcome,
       count(DISTINCT attempt_id) AS attempts, count(DISTINCT file_ts) AS snapshots,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM a WHERE http_status IS NULL OR http_status <> 200
GROUP BY 1, 2
"""

LANDED_SNAPSHOTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
f AS (SELECT file_name, min(attempted_at) AS first_success_at, count(*) AS successes
      FROM a WHERE http_status = 200 GROUP BY file_name)
SELECT f.file_name,
       (SELECT min(series_id) FROM a WHERE a.file_name = f.file_name AND http_status = 200) AS series_id,
       (SELECT min(file_ts) FROM a WHERE a.file_name = f.file_name AND http_status = 200) AS file_ts,
       f.first_success_at,
       (SELECT n_bytes FROM a WHERE a.file_name = f.file_name AND http_status = 200
        ORDER BY attempted_at, attempt_id LIMIT 1) AS n_bytes,
       f.successes,
       (SELECT count(*) FROM a WHERE a.file_name = f.file_name AND (http_status IS NULL OR http_status <> 200)
          AND attempted_at < f.first_success_at) AS failures_before
FROM f
"""

READ_URL_LIST_SQL = """
SELECT line_no, line AS url FROM url_lines WHERE regexp_matches(line, '[^\\s]')
"""

HEADING_ROSE_SQL = SILVER_ROWS + """
, h AS (SELECT series, CASE WHEN heading_last_report >= 0 AND heading_last_report < 360
                         THEN CAST(30 * floor(heading_last_report / 30) AS INTEGER) ELSE -1 END AS sector
        FROM b WHERE heading_last_report IS NOT NULL)
SELECT series, sector, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY series) AS share
FROM h GROUP BY series, sector
"""

BOAT_DAILY_SUMMARY_SQL = SILVER_ROWS + """
SELECT series, nation, sail, sailor, CAST(strptime(substr(file_ts, 1, 8), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT file_ts) AS reports,
       avg(CASE WHEN NOT isnan(speed_last_report) THEN CAST(speed_last_report AS DOUBLE) END) AS avg_speed,
       max(speed_24h) AS max_speed_24h,
       min(CASE WHEN NOT isnan(dtf) THEN dtf END) AS min_dtf,
       sum(CAST(distance_last_report AS DOUBLE)) AS distance_sum
FROM b GROUP BY ALL
"""

LATEST_POSITIONS_SQL = SILVER_ROWS + """
SELECT series, nation, sail, sailor, file_ts, time_in_france, latitude, longitude, dtf, rank FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series, nation, sail, sailor
    ORDER BY file_ts DESC, (dtf IS NULL OR isnan(dtf)), CASE WHEN NOT isnan(dtf) THEN dtf END,
             time_in_france NULLS LAST, latitude, longitude, rank DESC NULLS LAST) AS rn
  FROM b) WHERE rn = 1
"""

LEADER_CHANGES_SQL = SILVER_ROWS + """
, v AS (SELECT * FROM b WHERE dtf IS NOT NULL AND NOT isnan(dtf)),
l AS (SELECT series, file_ts, nation, sail, sailor FROM (
        SELECT *, row_number() OVER (PARTITION BY series, file_ts
                                     ORDER BY dtf, nation NULLS FIRST, sail NULLS FIRST, sailor NULLS FIRST) AS rn
        FROM v) WHERE rn = 1),
p AS (SELECT *, lag(nation) OVER w AS pn, lag(sail) OVER w AS ps, lag(sailor) OVER w AS pr,
             row_number() OVER w AS n
      FROM l WINDOW w AS (PARTITION BY series ORDER BY file_ts))
SELECT series, file_ts, nation AS leader_nation, sail AS leader_sail, sailor AS leader_sailor,
       ps AS previous_sail, pr AS previous_sailor
FROM p
WHERE n > 1 AND NOT (nation IS NOT DISTINCT FROM pn AND sail IS NOT DISTINCT FROM ps
                     AND sailor IS NOT DISTINCT FROM pr)
"""

RANK_CONSISTENCY_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM silver_reports),
r AS (SELECT file_name, CAST(regexp_extract(rank, '^([0-9]+)', 1) AS HUGEINT) AS v, dtf FROM s
      WHERE regexp_matches(rank, '^[0-9]+(\\.0)?$') AND dtf IS NOT NULL AND NOT isnan(dtf)),
p AS (SELECT *, rank() OVER (PARTITION BY file_name ORDER BY dtf) AS position FROM r)
SELECT file_name, count(*) AS ranked_rows, count(*) FILTER (WHERE v <> position) AS mismatches
FROM p GROUP BY file_name
"""

DUPLICATE_SILVER_SNAPSHOTS_SQL = """
SELECT file_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_rows
FROM (SELECT *, count(*) AS n FROM silver_reports GROUP BY ALL) GROUP BY file_name
HAVING sum(n) > count(*)
"""

TOP_FASTEST_24H_SQL = SILVER_ROWS + """
, d AS (SELECT series, nation, sail, sailor, CAST(strptime(substr(file_ts, 1, 8), '%Y%m%d') AS DATE) AS day,
               max(speed_24h) AS speed_24h
        FROM b WHERE speed_24h IS NOT NULL AND NOT isnan(speed_24h) GROUP BY ALL)
SELECT * FROM (SELECT series, nation, sail, sailor, day,
                      CAST(rank() OVER (PARTITION BY series, day ORDER BY speed_24h DESC) AS INTEGER) AS rank,
                      speed_24h FROM d) WHERE rank <= 3
"""

REPORTING_ISLANDS_SQL = SILVER_ROWS + """
, t AS (SELECT DISTINCT series, nation, sail, sailor, file_ts,
               epoch(strptime(file_ts, '%Y%m%d_%H%M%S')) AS e FROM b),
l AS (SELECT *, e - lag(e) OVER (PARTITION BY series, nation, sail, sailor ORDER BY file_ts) AS step FROM t),
g AS (SELECT *, sum(CASE WHEN step = 14400 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY series, nation, sail, sailor ORDER BY file_ts ROWS UNBOUNDED PRECEDING) AS island
      FROM l)
SELECT series, nation, sail, sailor, min(file_ts) AS first_ts, max(file_ts) AS last_ts, count(*) AS snapshots
FROM g GROUP BY series, nation, sail, sailor, island
"""

BOAT_REGISTRY_SQL = SILVER_ROWS + """
, last AS (SELECT series, nation, sail, sailor, max(file_ts) AS last_ts FROM b GROUP BY ALL)
SELECT b.series, b.nation, b.sail, b.sailor, min(b.race) AS race, min(b.file_ts) AS first_ts,
       max(b.file_ts) AS last_ts, count(DISTINCT b.file_ts) AS reports,
       min(b.team) FILTER (WHERE b.file_ts = l.last_ts) AS team
FROM b JOIN last l ON b.series IS NOT DISTINCT FROM l.series AND b.nation IS NOT DISTINCT FROM l.nation
     AND b.sail IS NOT DISTINCT FROM l.sail AND b.sailor IS NOT DISTINCT FROM l.sailor
GROUP BY b.series, b.nation, b.sail, b.sailor
"""

FLEET_SPREAD_SQL = SILVER_ROWS + """
, v AS (SELECT * FROM b WHERE dtf IS NOT NULL AND NOT isnan(dtf))
SELECT file_name, min(series) AS series, min(file_ts) AS file_ts,
       count(DISTINCT (nation, sail, sailor)) AS boats, min(dtf) AS leader_dtf, max(dtf) AS last_dtf,
       CAST(max(dtf) AS DOUBLE) - CAST(min(dtf) AS DOUBLE) AS spread,
       quantile_disc(dtf, 0.5) AS median_dtf
FROM v GROUP BY file_name
"""

NATION_SUMMARY_SQL = SILVER_ROWS + """
SELECT CASE grouping(race, nation) WHEN 0 THEN 'nation' WHEN 1 THEN 'race' ELSE 'all' END AS level,
       race, nation, count(DISTINCT (series, nation, sail, sailor)) AS boats, count(*) AS reports,
       avg(CASE WHEN NOT isnan(speed_last_report) THEN CAST(speed_last_report AS DOUBLE) END) AS avg_speed
FROM b GROUP BY ROLLUP (race, nation)
"""

WATERLINE_HEALTH_SQL = """
WITH d AS (""" + CURRENT_WATERLINE_SQL + """),
m AS (SELECT series_id, waterline FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY written_at DESC, waterline DESC NULLS LAST) AS rn
        FROM load_marks) WHERE rn = 1)
SELECT d.series_id, m.waterline AS recorded, d.waterline AS derived,
       CASE WHEN m.waterline IS NULL OR m.waterline = '' THEN 'missing'
            WHEN NOT regexp_full_match(m.waterline, '[0-9]{8}_[0-9]{6}') THEN 'corrupt'
            WHEN m.waterline = d.waterline THEN 'ok'
            WHEN m.waterline = '00000000_000000' THEN 'reset'
            WHEN m.waterline < d.waterline THEN 'behind' ELSE 'ahead' END AS status
FROM d LEFT JOIN m USING (series_id)
"""

RECOVER_MISSING_SNAPSHOTS_SQL = """
WITH f AS (SELECT file_name, regexp_extract(file_name, 'leaderboard_([0-9]{8}_[0-9]{6})\\.csv', 1) AS file_ts,
                  count(*) AS bronze_rows
           FROM bronze_reports GROUP BY file_name),
m AS (SELECT split_part(file_name, '_leaderboard_', 1) AS series, max(file_ts) AS waterline
      FROM silver_reports GROUP BY 1)
SELECT f.file_name, split_part(f.file_name, '_leaderboard_', 1) AS series, f.file_ts, f.bronze_rows,
       coalesce(f.file_ts <= m.waterline, false) AS late
FROM f LEFT JOIN m ON split_part(f.file_name, '_leaderboard_', 1) = m.series
WHERE f.file_ts <> '' AND f.file_name NOT IN (SELECT file_name FROM silver_reports)
"""

PARSE_HEADINGS_SQL = """
SELECT file_name,
""" + ",\n".join(
    f"TRY_CAST(NULLIF(regexp_extract(replace({c}, '°', ''), '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER) AS {c}"
    for c in ["heading_30min", "heading_last_report", "heading_24h"]
) + """
FROM bronze_reports
"""

PARSE_MEASURES_SQL = """
SELECT file_name,
""" + ",\n".join(
    f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.]', '', 'g'), '') AS FLOAT) AS {c}"
    for c in [
        "speed_30min", "avg_speed_30min", "distance_30min", "speed_last_report", "avg_speed_last_report",
        "distance_last_report", "speed_24h", "avg_speed_24h", "distance_24h", "dtf", "dtl",
    ]
) + """
FROM bronze_reports
"""

NEXT_WATERLINE_SQL = """
WITH c AS (""" + CURRENT_WATERLINE_SQL + """),
k AS (SELECT DISTINCT file_name, split_part(file_name, '_leaderboard_', 1) AS series,
             regexp_extract(file_name, 'leaderboard_([0-9]{8}_[0-9]{6})\\.csv', 1) AS key
      FROM bronze_reports),
n AS (SELECT c.series_id, max(k.key) AS top, count(DISTINCT k.file_name) AS new_files
      FROM c JOIN k ON k.series = c.series AND k.key <> '' AND k.key > c.waterline GROUP BY c.series_id)
SELECT c.series_id, c.waterline AS previous, coalesce(n.top, c.waterline) AS waterline,
       n.top IS NOT NULL AS advanced, coalesce(n.new_files, 0) AS new_files
FROM c LEFT JOIN n USING (series_id)
"""

# isnan() is answered from column statistics, which leave NaN out, so the text is compared.
SILVER_QUALITY_TREND_SQL = SILVER_ROWS + """
SELECT series, CAST(strptime(file_ts[1:8], '%Y%m%d') AS DATE) AS day, count(*) AS reports,
       avg((CAST(CAST(latitude AS VARCHAR) = 'nan' AS INT) + CAST(CAST(longitude AS VARCHAR) = 'nan' AS INT)) / 2)
         AS nan_coordinates,
       1 - (count(speed_30min) + count(avg_speed_30min) + count(distance_30min)
            + count(speed_last_report) + count(avg_speed_last_report) + count(distance_last_report)
            + count(speed_24h) + count(avg_speed_24h) + count(distance_24h) + count(dtf) + count(dtl))
           / (11 * count(*)) AS null_measures
FROM b GROUP BY 1, 2
"""

SNAPSHOT_LATENCY_SQL = """
WITH slots AS (
  SELECT series_id, url_template, unnest(generate_series(
           strptime(start_key, '%Y%m%d_%H%M%S'), strptime(end_key, '%Y%m%d_%H%M%S'), to_hours(step_hours))) AS slot
  FROM race_series),
m AS (SELECT series_id, slot, strftime(slot, '%Y%m%d_%H%M%S') AS file_ts,
             split_part(replace(url_template, '{}', strftime(slot, '%Y%m%d_%H%M%S')), '/', -1) AS file_name FROM slots),
t AS (SELECT series_id, slot, file_ts,
             (SELECT min(attempted_at) FROM fetch_attempts a
              WHERE a.file_name = m.file_name AND http_status = 200) AS landed_at,
             CASE WHEN replace(file_name, '.xlsx', '.csv') IN (SELECT file_name FROM silver_reports) THEN
               (SELECT min(written_at) FROM load_marks l WHERE l.series_id = m.series_id
                AND regexp_full_match(waterline, '[0-9]{8}_[0-9]{6}') AND waterline >= m.file_ts) END AS loaded_at
      FROM m)
SELECT series_id, file_ts, landed_at, loaded_at,
       (epoch(landed_at) - epoch(slot)) / 3600 AS fetch_hours, (epoch(loaded_at) - epoch(landed_at)) / 3600 AS load_hours
FROM t
"""

ORACLES = {
    "fetch_failure_report": FETCH_FAILURE_REPORT_SQL,
    "landed_snapshots": LANDED_SNAPSHOTS_SQL,
    "read_url_list": READ_URL_LIST_SQL,
    "heading_rose": HEADING_ROSE_SQL,
    "boat_daily_summary": BOAT_DAILY_SUMMARY_SQL,
    "latest_positions": LATEST_POSITIONS_SQL,
    "leader_changes": LEADER_CHANGES_SQL,
    "rank_consistency_check": RANK_CONSISTENCY_CHECK_SQL,
    "duplicate_silver_snapshots": DUPLICATE_SILVER_SNAPSHOTS_SQL,
    "top_fastest_24h": TOP_FASTEST_24H_SQL,
    "reporting_islands": REPORTING_ISLANDS_SQL,
    "boat_registry": BOAT_REGISTRY_SQL,
    "fleet_spread": FLEET_SPREAD_SQL,
    "nation_summary": NATION_SUMMARY_SQL,
    "silver_quality_trend": SILVER_QUALITY_TREND_SQL,
    "snapshot_latency": SNAPSHOT_LATENCY_SQL,
}
