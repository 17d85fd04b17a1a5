"""Queries that build and publish inventories.

Queries that read a directory tree first restore it from the ``log_files`` archive.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus import storage
from ipcensus.errors import RunStopped
from ipcensus.functions import addresses
from ipcensus.operators import inventory
from ipcensus.operators.inventory import PAIR_KEYS, PAIR_SCHEMA
from ipcensus.plans import publish, staged
from ipcensus.queries.sql_views import (
    FEED_CTES,
    FILE_CTES,
    IS_VALID_SQL,
    PUBLISHED_ROW_NUMBER_SQL,
)
from ipcensus.sinks.csv_files import read_published_file, read_published_folder
from ipcensus.sinks.partials import PartialStore
from ipcensus.sinks.table import Table, overwrite_table
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import SCHEMAS, read_table
from ipcensus.sources.tree import list_tree, restore_tree
from ipcensus.workspace import (
    AppendOnlyTable,
    materialize,
    new_workspace,
    short_lived_results,
    create_literal_frame,
)

# Files are distributed across 18 workers; each of three hosts reduces an equal range of workers.
WORKERS = 18
HOST_RANGES = (range(0, 6), range(6, 12), range(12, 18))

# Files modified at or after this timestamp arrive after the first publication.
SECOND_DELIVERY = datetime(2025, 4, 1, tzinfo=UTC)

# In the traced run, listing a folder with this name raises PermissionError.
GUARDED_FOLDER = "_retry"


@contextmanager
def _run_on_archive(
    spark: SparkSession, data_dir: str, **settings: object
) -> Iterator[staged.Run]:
    """Restore the archived log tree, yield a run over it, and remove the tree afterwards."""
    workspace = new_workspace(spark, "inventory")
    input_dir = restore_tree(
        read_table(spark, data_dir, "log_files"), workspace.path("logs")
    )
    yield staged.Run(
        input_dir, workspace.subfolder("output"), remove=workspace.remove, **settings
    )
    workspace.remove(input_dir)


def ip_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted inventory of the archived log files without writing any output."""
    sightings = inventory.extract_file_sightings(
        read_table(spark, data_dir, "log_files")
    )
    return inventory.sort_by_address(inventory.build_inventory(sightings))


IP_INVENTORY_SQL = (
    f"WITH {FILE_CTES} SELECT DISTINCT source_ip, environment FROM file_sightings"
)


def publish_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inventory of the log tree as a single sorted file and read it back."""
    with _run_on_archive(spark, data_dir) as run:
        return staged.run_inventory(spark, run).read()


PUBLISH_INVENTORY_SQL = (
    f"SELECT {PUBLISHED_ROW_NUMBER_SQL} AS record_no, * FROM ({IP_INVENTORY_SQL})"
)


def publish_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job, aggregating record count, event count and peak rate per pair."""
    with _run_on_archive(spark, data_dir, measures=inventory.TRAFFIC_MEASURES) as run:
        totals = staged.run_inventory(spark, run).read().drop("record_no")
    return totals.withColumn("total_count", F.col("total_count").cast("long"))


PUBLISH_PAIR_TOTALS_SQL = f"""
WITH {FILE_CTES}
SELECT source_ip, environment, count(*) AS records, sum(event_count)::BIGINT AS total_count,
       max(events_per_second) AS max_rate
FROM file_sightings GROUP BY ALL"""


def reduce_to_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign log files to workers round-robin in path order and store each worker's pairs."""
    with _run_on_archive(
        spark, data_dir, workers=WORKERS, sharing=staged.Sharing.POSITION
    ) as run:
        staged.run_inventory(spark, run, staged.Mode.REDUCE)
    store = PartialStore(spark, run.output_dir)
    df = store.read(store.receipts(range(WORKERS)))
    return (
        create_literal_frame(spark, [], SCHEMAS["worker_results"]) if df is None else df
    )


REDUCE_TO_PARTIALS_SQL = f"""
WITH {FILE_CTES},
shares AS (
    SELECT file_path, ((row_number() OVER (ORDER BY file_path) - 1) % {WORKERS})::INT AS worker_no
    FROM files WHERE environment IS NOT NULL)
SELECT DISTINCT worker_no, source_ip, environment
FROM file_sightings JOIN shares USING (file_path)"""


def collect_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the workers' stored partial inventories into the published file."""
    workspace = new_workspace(spark, "collect")
    run = staged.Run(
        None, workspace.subfolder("output"), WORKERS, remove=workspace.remove
    )
    worker_results = read_table(spark, data_dir, "worker_results")
    staged.import_partials(worker_results, PartialStore(spark, run.output_dir))
    return staged.run_inventory(spark, run, staged.Mode.COLLECT).read()


COLLECT_PARTIALS_SQL = f"""
SELECT {PUBLISHED_ROW_NUMBER_SQL} AS record_no, *
FROM (SELECT DISTINCT source_ip, environment FROM worker_results
      WHERE worker_no >= 0 AND worker_no < {WORKERS} AND {IS_VALID_SQL})"""


def audit_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or leftover partials and each worker's contribution before collecting."""
    return inventory.audit_partials(
        read_table(spark, data_dir, "worker_results"), WORKERS
    )


AUDIT_PARTIALS_SQL = f"""
WITH stored AS (
    SELECT worker_no, worker_no >= 0 AND worker_no < {WORKERS} AS in_run, {IS_VALID_SQL} AS valid,
           count(*) FILTER (in_run) OVER (PARTITION BY source_ip, environment) AS holders
    FROM (SELECT DISTINCT * FROM worker_results))
SELECT worker_no,
       CASE bool_or(in_run) WHEN true THEN 'stored' WHEN false THEN 'leftover' ELSE 'missing' END
           AS status,
       count(valid) AS pairs, count(*) FILTER (NOT valid) AS rejected_pairs,
       count(*) FILTER (in_run AND valid AND holders = 1) AS sole_pairs
FROM stored FULL JOIN (SELECT range::INT AS worker_no FROM range({WORKERS})) USING (worker_no)
GROUP BY worker_no"""


def staged_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by interrupting one of three reduce runs halfway and restarting it.

    The collected file counts per pair verify that no file was skipped or counted twice.
    """
    settings = {
        "workers": WORKERS,
        "measures": inventory.FILE_COUNT_MEASURES,
        "cycle": "drill",
    }
    with _run_on_archive(spark, data_dir, **settings) as full_run:
        first, second, third = (
            replace(full_run, own_workers=workers) for workers in HOST_RANGES
        )
        interrupted = replace(
            second, should_stop=lambda worker: worker == second.own_workers[3]
        )
        for run in (first, interrupted, third, second):
            with suppress(RunStopped), short_lived_results():
                staged.run_inventory(spark, run, staged.Mode.REDUCE)
    return (
        staged.run_inventory(spark, full_run, staged.Mode.COLLECT)
        .read()
        .drop("record_no")
    )


STAGED_RUN_WITH_RESTART_SQL = f"""
WITH {FILE_CTES}
SELECT source_ip, environment, count(DISTINCT file_path) AS file_count
FROM file_sightings GROUP BY ALL"""


def republish_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish into the input folder before and after a second delivery, and flag the new pairs."""
    workspace = new_workspace(spark, "republish")
    files = read_table(spark, data_dir, "log_files")
    is_first_delivery = F.col("modified_at") < SECOND_DELIVERY

    def restore_and_publish(delivery: DataFrame) -> DataFrame:
        log_dir = restore_tree(delivery, workspace.path("logs"))
        return (
            publish.publish_tree(spark, log_dir, log_dir, remove=workspace.remove)
            .read()
            .select(PAIR_KEYS)
        )

    first_df = materialize(
        restore_and_publish(files.where(is_first_delivery)).withColumn(
            "is_new", F.lit(False)
        )
    )
    second_df = restore_and_publish(files.where(~is_first_delivery))
    return second_df.join(first_df.hint("merge"), PAIR_KEYS, "left").fillna(
        {"is_new": True}
    )


REPUBLISH_IN_PLACE_SQL = f"""
WITH {FILE_CTES}
SELECT source_ip, environment, min(modified_at) >= DATE '{SECOND_DELIVERY.date()}' AS is_new
FROM file_sightings JOIN files USING (file_path, environment) GROUP BY ALL"""


def follow_log_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job five times as logs rotate and snapshot the output pairs after each run."""
    workspace = new_workspace(spark, "rotation")
    files = read_table(spark, data_dir, "log_files")
    is_old = F.col("modified_at") < SECOND_DELIVERY
    old_dir = restore_tree(files.where(is_old), workspace.path("logs", "old"))
    new_dir = restore_tree(files.where(~is_old), workspace.path("logs", "new"))
    empty_dir = workspace.subfolder("empty")
    output_dir = workspace.subfolder("output")
    runs = [
        (old_dir, staged.Mode.REDUCE),
        (new_dir, staged.Mode.REDUCE_COLLECT),
        (new_dir, staged.Mode.REDUCE),
        (empty_dir, staged.Mode.REDUCE),
        (empty_dir, staged.Mode.COLLECT),
    ]
    snapshots = AppendOnlyTable(
        create_literal_frame(
            spark, [], f"run_no int, {PAIR_SCHEMA}, is_published boolean"
        )
    )
    for run_no, (input_dir, mode) in enumerate(runs, 1):
        with short_lived_results():
            run = staged.Run(input_dir, output_dir, WORKERS, remove=workspace.remove)
            staged.run_inventory(spark, run, mode)
            snapshots.append(
                _read_output_pairs(spark, run).select(
                    F.lit(run_no).alias("run_no"), "*"
                )
            )
    workspace.remove(workspace.path("logs"))
    in_partials = (~F.bool_and("is_published")).alias("in_partials")
    in_publication = F.bool_or("is_published").alias("in_publication")
    return (
        snapshots.read().groupBy("run_no", *PAIR_KEYS).agg(in_partials, in_publication)
    )


def _read_output_pairs(spark: SparkSession, run: staged.Run) -> DataFrame:
    pairs = create_literal_frame(spark, [], f"{PAIR_SCHEMA}, is_published boolean")
    store = PartialStore(spark, run.output_dir)
    if (pending_df := store.read(store.receipts(range(run.workers)))) is not None:
        pairs = pairs.union(pending_df.select(*PAIR_KEYS, F.lit(False)))
    if storage.exists(result_path := storage.join(run.output_dir, publish.RESULT_NAME)):
        pairs = pairs.union(
            read_published_file(spark, result_path, PAIR_KEYS).select(
                *PAIR_KEYS, F.lit(True)
            )
        )
    return pairs


FOLLOW_LOG_ROTATION_SQL = f"""
WITH {FILE_CTES}
SELECT DISTINCT run_no, source_ip, environment, run_no IN (1, 3) AS in_partials,
       run_no > 1 AS in_publication
FROM file_sightings JOIN files USING (file_path, environment)
JOIN (VALUES (1, true), (2, false), (3, false), (4, false)) AS runs(run_no, reads_old)
  ON reads_old = (modified_at < DATE '{SECOND_DELIVERY.date()}')"""


def trace_staged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce and collect with access to retry folders denied, and trace each path's outcome."""

    def list_folder(folder: str) -> list[fs.FileInfo]:
        if folder.endswith(f"/{GUARDED_FOLDER}"):
            raise PermissionError(f"{folder} belongs to the uploader")
        return storage.children(folder)

    def write_table(pairs: DataFrame, output_dir: str, *args: object) -> None:
        overwrite_table(pairs, storage.join(output_dir, "inventory"))

    trace_table = new_workspace(spark, "trace").path("trace")
    with _run_on_archive(
        spark,
        data_dir,
        workers=WORKERS,
        sharing=staged.Sharing.POSITION,
        trace_table=trace_table,
        list_files=partial(list_tree, list_folder=list_folder),
        write_result=write_table,
    ) as run:
        for mode in (staged.Mode.REDUCE, staged.Mode.COLLECT):
            with short_lived_results():
                staged.run_inventory(spark, run, mode)
    return Table(spark, trace_table).read().drop("reason")


TRACE_STAGED_RUN_SQL = f"""
WITH {FILE_CTES},
placed AS (
    SELECT *, regexp_extract(file_path, '^((?:[^/]*/)*?{GUARDED_FOLDER})/', 1) AS guarded
    FROM files),
yields AS (
    SELECT file_path, count(*) AS n, count(DISTINCT source_ip) FILTER ({IS_VALID_SQL}) AS valid
    FROM file_records GROUP BY ALL)
SELECT file_path AS path,
       CASE status WHEN 'usable' THEN 'read' WHEN 'bad_name' THEN status ELSE 'ignored' END
           AS outcome,
       if(status <> 'bad_name', (row_number() OVER (
           PARTITION BY status <> 'bad_name' ORDER BY file_path) - 1) % {WORKERS}, NULL)::INT
           AS worker_no,
       if(status = 'usable', coalesce(n, 0), NULL) AS records,
       if(status = 'usable', coalesce(valid, 0), NULL) AS addresses
FROM placed LEFT JOIN yields USING (file_path) WHERE guarded = ''
UNION ALL BY NAME
SELECT DISTINCT guarded AS path, 'unlisted' AS outcome FROM placed WHERE guarded <> ''"""


def publish_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one inventory per top-level folder and report the outcome of each."""
    workspace = new_workspace(spark, "sites")
    files = read_table(spark, data_dir, "log_files")
    return publish.publish_sites(files, workspace.subfolder("output"), workspace.remove)


PUBLISH_PER_SITE_SQL = f"""
WITH {FILE_CTES}
SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS site,
       count(DISTINCT file_path) FILTER (status = 'usable') AS usable_files,
       count(DISTINCT (source_ip, environment)) FILTER (source_ip IS NOT NULL) AS pairs,
       CASE WHEN usable_files = 0 THEN 'absent' WHEN pairs = 0 THEN 'header_only' ELSE 'rows' END
           AS outcome
FROM files LEFT JOIN file_sightings USING (file_path, environment) GROUP BY site"""


def export_sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records of the top-level CSV files, sorted but unvalidated, and read them back."""
    workspace = new_workspace(spark, "listing")
    top_level_files = read_table(spark, data_dir, "log_files").where(
        ~F.col("file_path").contains("/")
    )
    input_dir = restore_tree(top_level_files, workspace.path("logs"))
    listing = publish.export_listing(spark, input_dir, workspace.path("result"))
    workspace.remove(input_dir)
    return listing


EXPORT_SORTED_LISTING_SQL = rf"""
WITH {FILE_CTES},
listed AS (
    SELECT source_ip, string_split(split_part(file_path, '.csv', 1), ' ') AS pieces,
           [TRY_CAST(regexp_extract(piece, '^[ \t\n\v\f\r]*([0-9]{{1,9}})[ \t\n\v\f\r]*$', 1)
                     AS INT)
            FOR piece IN string_split(source_ip, '.')] AS octets
    FROM any_records WHERE regexp_full_match(file_path, '[^._/][^/]*\.csv')),
named AS (SELECT *, pieces[1] || ' ' || pieces[2] AS environment FROM listed)
SELECT row_number() OVER (
           ORDER BY octets[1] NULLS FIRST, octets[2] NULLS FIRST, octets[3] NULLS FIRST,
                    octets[4] NULLS FIRST, environment NULLS FIRST, source_ip NULLS FIRST
       ) AS record_no, source_ip, environment
FROM named"""


def publish_sorted_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the record feed's inventory as a folder of sorted part files and read it back."""
    output_dir = new_workspace(spark, "parts").path("inventory")
    publish.publish_parts(
        inventory.build_inventory(read_sightings(spark, data_dir)), output_dir
    )
    published_df = read_published_folder(spark, output_dir, PAIR_KEYS)
    return published_df.withColumn("ip_number", addresses.ip_to_long("source_ip"))


PUBLISH_SORTED_PARTS_SQL = f"""
WITH {FEED_CTES}
SELECT {PUBLISHED_ROW_NUMBER_SQL} AS record_no, *
FROM (SELECT DISTINCT source_ip, environment, ip_number FROM sightings)"""


def publish_rolling_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a rolling two-week inventory to the same path weekly and read back each snapshot."""
    workspace = new_workspace(spark, "rolling")
    sightings = read_sightings(spark, data_dir)
    output_dir = workspace.path("inventory")
    snapshots = AppendOnlyTable(
        create_literal_frame(
            spark, [], f"week_start date, record_no long, {PAIR_SCHEMA}"
        )
    )
    for week_start in publish.publish_rolling(
        sightings, output_dir, remove=workspace.remove
    ):
        with short_lived_results():
            published_df = read_published_folder(spark, output_dir, PAIR_KEYS)
            snapshots.append(
                published_df.select(F.lit(week_start).alias("week_start"), "*")
            )
    return snapshots.read()


PUBLISH_ROLLING_INVENTORY_SQL = f"""
WITH {FEED_CTES},
listed AS (
    SELECT DISTINCT week_start + days AS week_start, source_ip, environment, ip_number
    FROM sightings, (VALUES (0), (7)) AS later(days))
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY ip_number, environment, source_ip)
           AS record_no,
       source_ip, environment
FROM listed SEMI JOIN sightings USING (week_start)"""


def combine_file_and_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one inventory from the archive and the record feed, with file counts per source."""
    return inventory.count_files_by_source(
        tree_files=inventory.extract_file_sightings(
            read_table(spark, data_dir, "log_files")
        ),
        feed_files=read_sightings(spark, data_dir),
    )


COMBINE_FILE_AND_FEED_SOURCES_SQL = f"""
WITH {FILE_CTES}, {FEED_CTES}
SELECT source_ip, environment, count(DISTINCT tree_path) AS tree_files,
       count(DISTINCT feed_path) AS feed_files
FROM (SELECT source_ip, environment, file_path AS tree_path FROM file_sightings
      UNION ALL BY NAME SELECT source_ip, environment, file_path AS feed_path FROM sightings)
GROUP BY ALL"""
