"""Feed jobs: the landing-area manifest, the daily gate and the raw CSV loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import EXTRACTS, INVENTORY_FEED_COLUMNS, SALES_FEED_COLUMNS
from shelfwise.session import run_folder
from shelfwise.sources import feeds as FD
from shelfwise.sources import landing as L
from shelfwise.sources.tables import read_table


def feed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed path with its extract, date, name form and whether it counts."""
    return L.file_manifest(read_table(spark, root, "landed_files"))


FEED_FILE_MANIFEST_SQL = r"""
WITH m AS (
  SELECT path, size_bytes,
         regexp_extract(path, '^landing/daily/(calendar|inventory|product|sales|store)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[1-9][0-9]?)\.csv(/([^/]+))?$', 1) AS t,
         regexp_extract(path, '^landing/daily/(calendar|inventory|product|sales|store)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[1-9][0-9]?)\.csv(/([^/]+))?$', 2) AS s,
         regexp_extract(path, '^landing/daily/(calendar|inventory|product|sales|store)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[1-9][0-9]?)\.csv(/([^/]+))?$', 4) AS inner_name
  FROM landed_files
), d AS (
  SELECT *, CASE WHEN t = '' THEN NULL
                 WHEN length(s) = 8 THEN TRY_CAST(try_strptime(s, '%Y%m%d') AS DATE)
                 ELSE TRY_CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS dte
  FROM m
)
SELECT path, size_bytes,
       CASE WHEN dte IS NOT NULL THEN t END AS extract, dte AS extract_date,
       CASE WHEN dte IS NOT NULL THEN CASE WHEN length(s) = 8 THEN 'compact' ELSE 'dashed' END END
         AS name_form,
       dte IS NOT NULL AND inner_name <> '' AS in_folder,
       dte IS NOT NULL AND size_bytes > 0
         AND (inner_name = '' OR left(inner_name, 1) NOT IN ('_', '.')) AS counts
FROM d
"""


def feed_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per extract date: whether all five extracts landed, what is missing, and their paths."""
    return L.feed_readiness(feed_file_manifest(spark, root))


def gate_decisions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """What the gate did at 03:00 UTC of each date: launch the build with its paths, or alert.

    Launch requests and alerts are also written as JSON lines, under
    ``launch`` and ``alert`` of the output folder.
    """
    listing = read_table(spark, root, "landed_files")
    found = L.decisions_at_deadline(L.file_manifest(listing), listing).persist()
    out = out_root or run_folder(spark, "gate")
    found.where("action = 'launch'").select("run_date", "launch_conf").write.mode("overwrite").json(f"{out}/launch")
    found.where("action = 'alert'").select("run_date", "missing_tables").write.mode("overwrite").json(f"{out}/alert")
    return found


def feed_readiness_sql(manifest_sql: str = FEED_FILE_MANIFEST_SQL) -> str:
    """Readiness over the manifest SQL, as DuckDB text."""
    names = ", ".join(f"'{n}'" for n in EXTRACTS)
    return f"""
WITH man AS ({manifest_sql}), c AS (
  SELECT extract_date AS run_date, extract, name_form,
         regexp_extract(path, '^(landing/daily/[^/]+\\.csv)', 1) AS unit
  FROM man WHERE counts
), p AS (
  SELECT run_date, extract, arg_min(unit, CASE WHEN name_form = 'compact' THEN 0 ELSE 1 END) AS path
  FROM c GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM c
), agg AS (
  SELECT run_date, list(extract) AS present, map_from_entries(list(struct_pack(k := extract, v := path))) AS paths
  FROM p GROUP BY run_date
)
SELECT d.run_date, coalesce(len(a.present), 0) = 5 AS ready,
       list_sort(list_filter([{names}], lambda x: NOT list_contains(coalesce(a.present, []), x))) AS missing_tables,
       coalesce(a.paths, MAP {{}}) AS table_paths
FROM days d LEFT JOIN agg a USING (run_date)
"""


FEED_READINESS_SQL = feed_readiness_sql()


def _run_load(spark: SparkSession, root: str, kind: str, out_root: str | None) -> DataFrame:
    out = out_root or run_folder(spark, f"{kind}_feed")
    return FD.load_feed(spark, read_table(spark, root, "feed_lines"), kind,
                        f"{out}/staging", f"{out}/quarantine")


def sales_feed_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Loads raw sales CSV drops into a staging table; malformed lines go to quarantine."""
    return _run_load(spark, root, "sales", out_root)


def inventory_feed_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Loads raw inventory CSV drops into a staging table; malformed lines go to quarantine."""
    return _run_load(spark, root, "inventory", out_root)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw drop: lines, loaded rows, quarantined and blank lines, header state, NULL cells."""
    return FD.quality_report(read_table(spark, root, "feed_lines"))


def drop_completeness_gate(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Loads only raw drops with as many rows as their sender declared; tells what became of each."""
    return FD.load_complete_drops(spark, read_table(spark, root, "feed_lines"), read_table(spark, root, "drop_controls"),
                                  out_root or run_folder(spark, "drops"))


_INTEGERS = {"trans_id", "prod_key", "store_key"}
_DATES = {"trans_dt", "cal_dt", "next_delivery_dt"}


def _duck_value(name: str) -> str:
    v = f"v_{name}"
    if name in _INTEGERS:
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
    if name in _DATES:
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({v} AS DATE) END")
    if name == "trans_time":
        return v
    flag = (f"CASE WHEN lower({v}) IN ('1','true','t','yes','y') THEN true "
            f"WHEN lower({v}) IN ('0','false','f','no','n') THEN false END")
    if name == "out_of_stock_flg":
        return f"CAST({flag} AS INT)"
    if name == "promotion_flg":
        return flag
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(round(TRY_CAST({v} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END")


def parsed_feed_sql(kind: str) -> str:
    """Every line of the ``kind`` drops with status and typed values, as DuckDB text."""
    cols = SALES_FEED_COLUMNS if kind == "sales" else INVENTORY_FEED_COLUMNS
    expected = ", ".join(f"'{c}'" for c in sorted(cols))
    raw = ",\n         ".join(
        f"nullif(trim(fields[list_position(names, '{c}')]), '') AS v_{c}" for c in cols)
    typed = ",\n       ".join(f"CASE WHEN status = 'loaded' THEN {_duck_value(c)} END AS {c}"
                              for c in cols)
    return f"""
WITH l AS (
  SELECT source_file, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t
  FROM feed_lines WHERE regexp_matches(source_file, '{kind}_([0-9]{{8}})\\.csv$')
), f AS (
  SELECT *, list_transform(regexp_extract_all(',' || t, ',((?:"[^"]*"|"[^"]*$|[^,"])*)', 1),
                           lambda x: replace(x, '"', '')) AS fields
  FROM l
), h AS (
  SELECT source_file, list_transform(fields, lambda x: lower(trim(x))) AS names FROM f WHERE line_no = 1
), j AS (
  SELECT f.*, h.names, coalesce(list_sort(h.names) = [{expected}], false) AS header_ok
  FROM f LEFT JOIN h USING (source_file)
), s AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'blank'
                 WHEN NOT header_ok OR len(fields) <> len(names) THEN 'quarantined'
                 ELSE 'loaded' END AS status,
         {raw}
  FROM j
)
SELECT source_file, line_no, header_ok, status,
       {typed}
FROM s
"""


def feed_load_sql(kind: str) -> str:
    cols = SALES_FEED_COLUMNS if kind == "sales" else INVENTORY_FEED_COLUMNS
    return (f"SELECT source_file, line_no, {', '.join(cols)} FROM ({parsed_feed_sql(kind)}) p "
            "WHERE status = 'loaded'")


SALES_FEED_LOAD_SQL = feed_load_sql("sales")
INVENTORY_FEED_LOAD_SQL = feed_load_sql("inventory")


def feed_quality_report_sql() -> str:
    parts = []
    for kind, cols in (("sales", SALES_FEED_COLUMNS), ("inventory", INVENTORY_FEED_COLUMNS)):
        nulls = " + ".join(f"CAST({c} IS NULL AS INT)" for c in cols)
        parts.append(f"""
SELECT source_file, '{kind}' AS kind,
       TRY_CAST(try_strptime(regexp_extract(source_file, '{kind}_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE)
         AS file_date,
       count(*) AS n_lines, bool_or(header_ok) AS header_ok,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       CAST(coalesce(sum(CASE WHEN status = 'loaded' THEN {nulls} END), 0) AS BIGINT) AS null_cells
FROM ({parsed_feed_sql(kind)}) p GROUP BY source_file""")
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_REPORT_SQL = feed_quality_report_sql()


def feed_arrival_lateness(spark: SparkSession, root: str, deadline_hour: int = 3) -> DataFrame:
    """Per extract date and extract: when it landed and how many minutes after the deadline."""
    listing = read_table(spark, root, "landed_files")
    return L.arrival_lateness(L.file_manifest(listing), listing, deadline_hour)


FEED_ARRIVAL_LATENESS_SQL = f"""
WITH man AS ({FEED_FILE_MANIFEST_SQL}), c AS (
  SELECT m.extract_date AS run_date, m.extract, m.name_form,
         regexp_extract(m.path, '^(landing/daily/[^/]+\\.csv)', 1) AS unit, l.modified_at
  FROM man m JOIN landed_files l USING (path) WHERE m.counts
), u AS (
  SELECT run_date, extract, name_form, unit, max(modified_at) AS landed_at FROM c GROUP BY ALL
), ch AS (
  SELECT run_date, extract,
         arg_min(unit, (CASE WHEN name_form = 'compact' THEN 0 ELSE 1 END, unit)) AS path,
         arg_min(landed_at, (CASE WHEN name_form = 'compact' THEN 0 ELSE 1 END, unit)) AS landed_at
  FROM u GROUP BY ALL
)
SELECT run_date, extract, path, landed_at,
       CAST(greatest(floor(epoch(landed_at - (CAST(run_date AS TIMESTAMPTZ) + INTERVAL 3 HOUR)) / 60), 0)
            AS BIGINT) AS minutes_late,
       landed_at <= CAST(run_date AS TIMESTAMPTZ) + INTERVAL 3 HOUR AS on_time
FROM ch
"""


DROP_COMPLETENESS_GATE_SQL = f"""
WITH r AS (
  SELECT source_file, count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS received_rows
  FROM feed_lines GROUP BY ALL
), c AS (SELECT source_file, arg_max(row_count, exported_at) AS declared_rows FROM drop_controls GROUP BY ALL),
t AS (SELECT source_file, count(*) AS n FROM (
        SELECT source_file FROM ({SALES_FEED_LOAD_SQL}) UNION ALL SELECT source_file FROM ({INVENTORY_FEED_LOAD_SQL})) GROUP BY ALL),
s AS (
  SELECT source_file, declared_rows, received_rows,
         CASE WHEN received_rows IS NULL THEN 'not_arrived' WHEN declared_rows IS NULL THEN 'no_count'
              WHEN received_rows < declared_rows THEN 'short' WHEN received_rows > declared_rows THEN 'over'
              ELSE 'complete' END AS status
  FROM r FULL JOIN c USING (source_file)
)
SELECT s.*, CASE WHEN status = 'complete' THEN coalesce(n, 0) ELSE 0 END AS loaded_rows FROM s LEFT JOIN t USING (source_file)
"""
