"""Parquet storage of the ledger.

A ledger directory holds one Parquet table per ledger table, named
``<table>.parquet``. Changes never overwrite a ledger: a job writes the tables
it changes into a draft folder of the store, with a ``_published`` manifest that
lists where each of the five tables lies (unchanged tables stay where they were),
and renames the draft to the next version number. The rename is one step and
fails if that number exists, so readers see whole versions only, a job that dies
half way leaves them on the previous one, and of two batches made from the same
version one is refused.

A table is a list of places. Appended rows are a place of their own. So are changed
rows, in a file named ``<table>.changes.parquet``: readers take the newest row of each
id. The manifest also keeps the largest id ever given in each table.

Sales moved out of the ledger lie in tables of their own (``archived_sale_headers``
and so on), which every later version of the store goes on listing.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark import schema as S
from ledgerspark.schema import Ledger

SALES_PARTITION = "sale_month"
PUBLISHED_MARKER = "_published"
MANIFEST = "table_name string, position int, path string, last_id bigint"
CHANGES = ".changes.parquet"
ARCHIVED = "archived_"  # begins the names of tables that later versions keep as they are
HERE = "./"  # begins the places that lie in the manifest's own version


def table_path(ledger_dir: str, table: str) -> str:
    return f"{ledger_dir.rstrip('/')}/{table}.parquet"


class Published(NamedTuple):
    """A published version: its store, its own folder, where its tables lie and the largest id each ever held."""

    store: str
    version: str
    tables: dict[str, list[str]]
    last_ids: dict[str, int]


def find_published(spark: SparkSession, ledger_dir: str) -> Published | None:
    """The version that ``ledger_dir`` is, or the newest one of the store that it is.

    None for a plain folder of tables.
    """
    path = ledger_dir.rstrip("/")
    manifest = _scan(spark, f"{path}/{PUBLISHED_MARKER}", MANIFEST)
    store, version = (path.rpartition("/")[0], path) if manifest is not None else (path, latest_version(spark, path))
    if version is None:
        return None
    tables: dict[str, list[str]] = {}
    last_ids: dict[str, int] = {}
    manifest = manifest if manifest is not None else _scan(spark, f"{version}/{PUBLISHED_MARKER}", MANIFEST)
    for row in sorted(manifest.collect(), key=lambda r: r["position"]):  # a row per table and place
        places = tables.setdefault(row["table_name"], [])
        if row["path"]:
            places.append(f"{version}/{row['path'][len(HERE):]}" if row["path"].startswith(HERE) else row["path"])
        last_ids[row["table_name"]] = row["last_id"]
    return Published(store, version, tables, {t: i for t, i in last_ids.items() if i is not None})


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern, on whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]


def rename_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False if ``target`` exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(source)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop.Path(target).getParent())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(place.toUri(), spark._jsc.hadoopConfiguration()).rename(place, hadoop.Path(target), no_options)
    except Py4JJavaError as exc:
        if "FileAlreadyExists" not in exc.java_exception.getClass().getName():
            raise
        return False
    return True


def _scan(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return None


def read_table(
    spark: SparkSession,
    ledger_dir: str,
    table: str,
    schema: StructType,
    months: tuple[str, str] | None = None,
) -> DataFrame:
    """Scan one table of a plain folder with its declared schema; a missing table reads as empty.

    Partition columns written alongside a table (the sales month) are dropped,
    so the result always has exactly the declared columns. ``months``
    ('yyyy-MM', inclusive) keeps only those month folders of a partitioned
    sales table, so period reports never list or open the other months; a
    table that is not partitioned is read whole.
    """
    path = table_path(ledger_dir, table)
    found = _scan(spark, path, None if months else schema)
    return spark.createDataFrame([], schema) if found is None else _declared(found, schema, months)


def _declared(df: DataFrame, schema: StructType, months: tuple[str, str] | None = None) -> DataFrame:
    if months and SALES_PARTITION in df.columns:
        df = df.filter(F.col(SALES_PARTITION).between(months[0], months[1]))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_ledger(
    spark: SparkSession, ledger_dir: str, sales_months: tuple[str, str] | None = None
) -> Ledger:
    """Typed scan of the five ledger tables.

    ``ledger_dir`` is a plain folder of tables, a published version, or a store,
    of which the newest version is read. ``sales_months`` limits the sales to
    those month folders (see read_table).
    """
    published = find_published(spark, ledger_dir)
    t = {}
    for name, sch in S.LEDGER_SCHEMAS.items():
        months = sales_months if name == "sale_headers" else None
        if published is None:
            t[name] = read_table(spark, ledger_dir, name, sch, months)
        else:
            t[name] = _read_places(spark, published.tables.get(name, []), sch, months)
    return Ledger(
        last_ids=published.last_ids if published else {},
        products=t["products"],
        customers=t["customers"],
        sales=t["sale_headers"],
        sale_items=t["sale_items"],
        payments=t["payments"],
    )


def load_requests(spark: SparkSession, ledger_dir: str, name: str) -> DataFrame:
    """Typed scan of one request log (product_requests, cart_events, ...)."""
    return read_table(spark, ledger_dir, name, S.REQUEST_SCHEMAS[name])


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs and stream state, shared by the whole cluster.

    It is the folder the session names in spark.checkpoint.dir. Only a local
    session without one gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root and root.startswith("file:") and not root.startswith("file:/"):
        root = root[len("file:"):]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _write_table(df: DataFrame, path: str, table: str) -> None:
    if table.removeprefix(ARCHIVED) == "sale_headers":
        (
            df.withColumn(SALES_PARTITION, F.substring(F.col("sold_at").cast("string"), 1, 7))
            .hint("rebalance", F.col(SALES_PARTITION))  # few files a month, and large months split
            .write.mode("errorifexists")
            .partitionBy(SALES_PARTITION)
            .parquet(path)
        )
    else:
        df.write.mode("errorifexists").parquet(path)


def write_ledger(ledger: Ledger, ledger_dir: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write every table into a directory that must not exist yet.

    Sales are partitioned by the month of sold_at; a NULL sold_at lands in
    Spark's default partition and reads back as NULL. ``extra`` tables (such as
    refused requests) are written beside the ledger. Returns the directory.
    """
    for table, df in ledger.tables().items():
        _write_table(df, table_path(ledger_dir, table), table)
    for table, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(table_path(ledger_dir, table))
    return ledger_dir


def ledger_locations(spark: SparkSession, ledger_dir: str) -> dict[str, list[str]]:
    """Where the ledger tables of a folder, version or store lie, for publish_ledger; absent ones have no place."""
    published = find_published(spark, ledger_dir)
    if published:
        return {t: published.tables.get(t, []) for t in S.LEDGER_SCHEMAS}
    paths = {t: table_path(ledger_dir, t) for t in S.LEDGER_SCHEMAS}
    return {t: [p] if _scan(spark, p, S.LEDGER_SCHEMAS[t]) is not None else [] for t, p in paths.items()}


def _largest_ids(spark: SparkSession, places: dict[str, list[str]]) -> dict[str, int]:
    """The largest id in the given places of each ledger table."""
    found = [
        spark.read.schema(S.LEDGER_SCHEMAS[t]).parquet(p).agg(F.max(S.LEDGER_KEYS[t]).alias("last_id")).select(F.lit(t).alias("t"), "last_id")
        for t, paths in places.items() for p in paths
    ]
    out: dict[str, int] = {}
    for row in reduce(DataFrame.unionByName, found).collect() if found else []:  # a row per place
        out[row["t"]] = max(out.get(row["t"], 0), row["last_id"] or 0)
    return out


def publish_ledger(
    spark: SparkSession,
    store_root: str,
    written: dict[str, DataFrame],
    kept: dict[str, list[str]] | None = None,
    parent: str | None = None,
    changes: dict[str, DataFrame] | None = None,
    last_ids: dict[str, int] | None = None,
) -> str:
    """Publish a new ledger version under store_root; returns its directory.

    ``written`` tables are written into the new version. ``kept`` names, per table,
    existing places that stay part of it, so an unchanged table is not copied and an
    appended table only writes its new rows. ``changes`` holds rows that replace those
    with the same id. ``parent`` is the version that the tables were made from: if a
    newer one has been published, nothing is, so that no batch undoes another's
    changes. ``last_ids`` are ids given so far, where the tables themselves no longer
    show them.
    """
    root = store_root.rstrip("/")
    draft = f"{root}/_drafts/{uuid.uuid4().hex}"
    newest = latest_version(spark, root)
    before = find_published(spark, newest) if newest else None
    places = {t: list(p) for t, p in before.tables.items() if t.startswith(ARCHIVED)} if parent and before else {}
    places |= {t: list(p) for t, p in (kept or {}).items()}
    made: dict[str, list[str]] = {}
    for table, df in written.items():
        # Rows that readers have seen before lie apart, so that streams of new rows pass them by.
        again = before and before.tables.get(table) and not places.get(table) and table in S.LEDGER_SCHEMAS
        made.setdefault(table, []).append(f"rewritten/{table}.parquet" if again else f"{table}.parquet")
        _write_table(df, f"{draft}/{made[table][-1]}", table)
    for table, df in (changes or {}).items():
        made.setdefault(table, []).append(table + CHANGES)
        _write_table(df, f"{draft}/{table}{CHANGES}", table)
    known = before.tables if before else {}
    unseen = {
        t: [f"{draft}/{p}" for p in made.get(t, [])] + [p for p in places.get(t, []) if p not in known.get(t, [])] for t in S.LEDGER_SCHEMAS
    }
    seen = [_largest_ids(spark, unseen), before.last_ids if before else {}, last_ids or {}]
    manifest = []
    for table in {**places, **made}:
        paths = [*places.get(table, []), *[HERE + p for p in made.get(table, [])]] or [None]
        last_id = max(ids.get(table, 0) for ids in seen) if table in S.LEDGER_SCHEMAS else None
        manifest.extend((table, at, path, last_id) for at, path in enumerate(paths))
    spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.parquet(f"{draft}/{PUBLISHED_MARKER}")
    newest = parent or latest_version(spark, root)
    while not rename_folder(spark, draft, f"{root}/v{_number(newest) + 1:012d}"):
        if parent:
            raise RuntimeError(f"{parent} is no longer the newest version; run the batch again")
        newest = latest_version(spark, root)
    return f"{root}/v{_number(newest) + 1:012d}"


def _number(version: str | None) -> int:
    found = re.search(r"/v(\d+)[^/]*$", version or "")
    return int(found[1]) if found else 0


def published_versions(spark: SparkSession, store_root: str) -> list[str]:
    """Directories of all published versions, oldest first."""
    root = store_root.rstrip("/")
    names = [path.split("/")[-2] for path in list_paths(spark, f"{root}/v*/{PUBLISHED_MARKER}")]
    return sorted((f"{root}/{name}" for name in names), key=lambda v: (_number(v), v))


def latest_version(spark: SparkSession, store_root: str) -> str | None:
    """Directory of the newest published version, or None if there is none."""
    return next(reversed(published_versions(spark, store_root)), None)


def read_version_table(
    spark: SparkSession, version_dir: str, table: str, schema: StructType
) -> DataFrame:
    """One table of a published version."""
    published = find_published(spark, version_dir)
    return _read_places(spark, published.tables.get(table, []) if published else [], schema)


def _read_places(
    spark: SparkSession, paths: list[str], schema: StructType, months: tuple[str, str] | None = None
) -> DataFrame:
    """The rows of all places, each changed row in its newest state only.

    Changed rows are few beside the table, so the join that leaves out their older
    states is a broadcast one wherever Spark measures them as small.
    """
    parts = [_declared((spark.read if months else spark.read.schema(schema)).parquet(p), schema, months) for p in paths if not p.endswith(CHANGES)]
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    changed = [_declared(spark.read.schema(schema).parquet(p), schema).withColumn("_at", F.lit(at)) for at, p in enumerate(paths) if p.endswith(CHANGES)]
    if not changed:
        return rows
    key = schema.names[0]
    newest = reduce(DataFrame.unionByName, changed)
    if len(changed) > 1:
        newest = newest.groupBy(key).agg(F.max_by(F.struct(*schema.names), "_at").alias("_row")).select("_row.*")
    now = newest.select(*schema.names)
    if months:
        now = now.filter(F.substring(F.col("sold_at").cast("string"), 1, 7).between(*months))
    return rows.join(newest.select(key), key, "left_anti").unionByName(now)


def load_version(spark: SparkSession, version_dir: str) -> Ledger:
    """The five ledger tables of a published version."""
    return load_ledger(spark, version_dir)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-insensitive sum of row hashes, in one pass.

    Two tables with the same multiset of rows have the same fingerprint; it is
    used to check that a written table reads back unchanged.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(
            F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")),
            F.lit(0).cast("decimal(38,0)"),
        ).alias("row_hash"),
    )


def open_ledger(spark: SparkSession, path: str) -> Ledger:
    """The newest published version under ``path``, or ``path`` itself as a ledger folder."""
    return load_ledger(spark, path)


def compact_ledger(spark: SparkSession, store_root: str) -> str | None:
    """Rewrite the newest version with one location per table and publish it.

    Batches append their new rows as extra locations of a version; after many
    batches a table is spread over many small segments. Compaction reads each
    table once and writes it whole into a new version, so readers switch to it
    atomically like any other version. Returns the new version, or None when
    the store has no version yet.
    """
    version = latest_version(spark, store_root)
    if version is None:
        return None
    ledger = load_version(spark, version)
    return publish_ledger(spark, store_root, written=dict(ledger.tables()), parent=version)
