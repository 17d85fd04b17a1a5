"""Common table expressions (CTEs) shared by the queries' DuckDB statements."""

_OCTET_PATTERN = "(?:0+[0-3]?[0-7]{0,2}|25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)"
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)'
_QUOTED_FIELD_PATTERN = r'^"((?:[^"]|"")*)"([^"].*|)$'

# SQL expressions over the file_path and source_ip columns.
ENVIRONMENT_SQL = r"nullif(regexp_extract(file_path, '(?:^|/)([^./ ]* [^./ ]*)(?: [^./ ]*)?\.csv$', 1), '')"
IS_VALID_SQL = rf"coalesce(regexp_full_match(source_ip, '{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}[ \t\n\v\f\r]*'), false)"
IP_NUMBER_SQL = """list_reduce(
    [TRY_CAST(octet AS BIGINT) FOR octet IN regexp_extract_all(source_ip, '[0-9]+')],
    lambda number, octet: number * 256 + octet)"""
PUBLISHED_ROW_NUMBER_SQL = (
    f"row_number() OVER (ORDER BY {IP_NUMBER_SQL}, environment, source_ip)"
)

# feed: all delivered rows.
# logs: feed rows with a valid file name.
# sightings: log rows with a valid address.
FEED_CTES = f"""
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at,
                      make_timestamp(epoch_us(landed_at)) AS landed_at),
           {ENVIRONMENT_SQL} AS environment
    FROM log_records),
logs AS (
    SELECT *, written_at::DATE AS log_date, date_trunc('week', written_at)::DATE AS week_start
    FROM feed WHERE environment IS NOT NULL),
sightings AS (SELECT *, {IP_NUMBER_SQL} AS ip_number FROM logs WHERE {IS_VALID_SQL})"""

# published: all published rows.
# latest: rows from each site's latest publication.
PUBLISHED_CTES = """
published AS (
    SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at) FROM published_rows),
latest AS (
    SELECT * FROM published QUALIFY published_at = max(published_at) OVER (PARTITION BY site_id))"""

# files: every file with its status and parsed rows.
# any_records: data records from readable files that have an address column.
# file_records: any_records rows with a valid file name.
# file_sightings: file_records rows with a valid address.
FILE_CTES = rf"""
texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at),
           {ENVIRONMENT_SQL} AS environment,
           regexp_replace(TRY(decode(file_bytes)), '^\x{{FEFF}}', '') AS text
    FROM log_files),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(?:{_FIELD_PATTERN}[,\r\n])*{_FIELD_PATTERN}') THEN [
        [if(starts_with(field, '"'),
            replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2),
            field)
         FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)]
        FOR line IN regexp_extract_all(text || chr(10), '((?:{_FIELD_PATTERN},)*{_FIELD_PATTERN})[\r\n]', 1)
        IF regexp_matches(line, '[^ \t]')] END AS lines
    FROM texts),
files AS (
    SELECT *, lines[1] AS header, list_position(lines[1], 'Source IP') AS ip_position,
           CASE WHEN environment IS NULL THEN 'bad_name'
                WHEN file_bytes IS NULL THEN 'unfetched'
                WHEN text IS NULL THEN 'bad_encoding'
                WHEN lines IS NULL THEN 'open_quote'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN NOT list_contains(lines[1], 'Source IP') THEN 'no_column'
                ELSE 'usable' END AS status
    FROM parsed),
any_records AS (
    SELECT *, nullif(fields[ip_position], '') AS source_ip,
           TRY_CAST(regexp_extract(fields[list_position(header, 'Count')],
                                   '^ *(-?[0-9]{{1,18}}) *$', 1) AS BIGINT) AS event_count,
           TRY_CAST(regexp_extract(fields[least(list_position(header, 'Events per Second'),
                                                list_position(header, 'Events / Second'))],
                                   '^ *(-?[0-9]{{1,18}}) *$', 1) AS BIGINT) AS events_per_second
    FROM (SELECT file_path, environment, header, ip_position, unnest(lines[2:]) AS fields,
                 generate_subscripts(lines[2:], 1) AS record_no
          FROM files WHERE ip_position IS NOT NULL)),
file_records AS (SELECT * FROM any_records WHERE environment IS NOT NULL),
file_sightings AS (SELECT * FROM file_records WHERE {IS_VALID_SQL})"""
