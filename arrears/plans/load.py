"""The warehouse load: stage, check, build, publish.

Layout under a target folder (any Hadoop-compatible path)::

    loads/<load_id>/staging/<table>/      Parquet
    loads/<load_id>/warehouse/<table>/    Parquet
    loads/<load_id>/rejects/<report>/     Parquet
    _commits/<load_id>/                   JSON rows (table_name, layer, path, row_count), written last

A load writes every table into its own new folder, checks the written tables,
and only then writes its commit record.  Readers resolve tables through the
newest commit, so a load that stops part-way is never visible, a retry simply
starts a new load folder, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.operators.quality import check_foreign_key, check_unique
from arrears.plans.warehouse import Warehouse, build_fact_in_order, classify_debt_types
from arrears.schemas import (
    PRIMARY_KEYS, REQUIRED, STAGING, STAGING_ORDER, WAREHOUSE, WAREHOUSE_ORDER, WIDTHS,
)
from arrears.session import SMALL_TASKS, settings
from arrears.sources.feeds import Feeds

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feed_fingerprint", T.StringType()),
])
# Independent table writes are submitted as concurrent Spark jobs.
WRITE_THREADS = 8

# Commit records already read, keyed by target, feed fingerprint and the commit folder names.
_COMMIT_CACHE: dict[tuple, list | None] = {}


class LoadError(RuntimeError):
    """The load found constraint violations and published nothing."""


def new_load_id() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Appends rows to a stored Parquet table, matching columns by name and declared type.

    Existing files are left untouched; the new rows land in new files.
    """
    conform(df, schema).write.mode("append").parquet(path)


def _observed_metrics(name: str) -> list:
    metrics = [F.count(F.lit(1)).alias("_rows")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in REQUIRED.get(name, [])]
    metrics += [F.count_if(F.char_length(F.col(c)) > F.lit(w)).alias(f"width:{c}<={w}")
                for c, w in WIDTHS.get(name, {}).items()]
    return metrics


def observed_violations(name: str, metrics: dict) -> list[tuple[str, str, int]]:
    """(table, rule, rows) for the NULL and width rules a written table breaks."""
    return [(name, rule, int(n)) for rule, n in metrics.items() if rule != "_rows" and n]


@dataclass
class TableStore:
    """Versioned Parquet tables under one target folder."""

    spark: SparkSession
    target: str
    observed: dict = field(default_factory=dict)

    def load_path(self, load_id: str, layer: str, name: str) -> str:
        return f"{self.target}/loads/{load_id}/{layer}/{name}"

    def write(self, df: DataFrame, load_id: str, layer: str, name: str) -> str:
        """Writes one table.

        The write also observes, in the same pass, the NULL and over-width
        counts of the table's constrained columns (see ``observed``), so those
        checks need no extra job.  A re-executed stage may count a row twice,
        which can only turn a real violation into a larger one, never clear it.
        """
        path = self.load_path(load_id, layer, name)
        observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        df = df.observe(observation, *_observed_metrics(name))
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self.observed[path] = dict(observation.get)
        return path

    def read(self, path: str, name: str) -> DataFrame:
        """Reads a stored table back with its declared column order and types."""
        df = self.spark.read.parquet(path)
        schema = STAGING.get(name) or WAREHOUSE.get(name)
        return conform(df, schema) if schema is not None else df

    def commit(self, load_id: str, rows: list[tuple[str, str, str, int]], fingerprint: str = "") -> None:
        """Writes the commit record of a load; this is the completion marker."""
        records = [(load_id, name, layer, path, int(count), i + 1, fingerprint)
                   for i, (name, layer, path, count) in enumerate(rows)]
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.target}/_commits/{load_id}"
        )

    def _commit_root_exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.target}/_commits")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def _commit_names(self) -> tuple[str, ...]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.target}/_commits")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return tuple(sorted(st.getPath().getName() for st in fs.listStatus(path)))

    def latest_commit(self, fingerprint: str | None = None) -> list | None:
        """Rows of the newest commit record (optionally for given feeds), or None.

        Commit records hold a dozen rows per load, so they are read eagerly, and
        remembered until the set of commit folders changes.
        """
        if not self._commit_root_exists():
            return None
        key = (self.target, fingerprint, self._commit_names())
        if key in _COMMIT_CACHE:
            return _COMMIT_CACHE[key]
        found = self._read_latest_commit(fingerprint)
        _COMMIT_CACHE[key] = found
        return found

    def _read_latest_commit(self, fingerprint: str | None) -> list | None:
        commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.target}/_commits/*")
        if fingerprint is not None:
            commits = commits.where(F.col("feed_fingerprint") == F.lit(fingerprint))
        rows = commits.collect()
        if not rows:
            return None
        newest = max(r.load_id for r in rows)
        return sorted((r for r in rows if r.load_id == newest), key=lambda r: r.position)

    def loaders(self, commit: list) -> dict:
        """Openers of the committed tables, read only when used."""
        return {r.table_name: (lambda p=r.path, n=r.table_name: self.read(p, n)) for r in commit}


def _violations(checks: list[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def staging_checks(t: dict[str, DataFrame]) -> dict[str, Callable[[], list[DataFrame]]]:
    """Key checks of the staging tables, in one job."""
    return {"staging keys": lambda: [check_unique(t[n], PRIMARY_KEYS[n], n) for n in STAGING_ORDER if n in PRIMARY_KEYS]}


def warehouse_checks(t: dict[str, DataFrame]) -> dict[str, Callable[[], list[DataFrame]]]:
    """Key checks of the warehouse tables and the references of the fact.

    Those of the bridge hold because it is built by semi-joins with the fact and the debtors.
    """
    fact = t["fatos_cdas"]
    return {
        "warehouse keys": lambda: [check_unique(t[n], PRIMARY_KEYS[n], n) for n in WAREHOUSE_ORDER]
        + [check_unique(t["dim_devedores"], ["cpf_cnpj"], "dim_devedores tax id")],
        "fact references": lambda: [
            check_foreign_key(fact, "fk_natureza", t["dim_naturezas"], "id_natureza", "fatos_cdas"),
            check_foreign_key(fact, "fk_situacao", t["dim_situacoes"], "id_situacao", "fatos_cdas"),
        ],
    }


def _raise_on(checks: dict[str, Callable[[], list[DataFrame]]], stage: str,
              observed: list[tuple[str, str, int]] = ()) -> None:
    """Builds and runs the checks of every table as concurrent jobs; raises on any violation,
    including those ``observed`` while the tables were written."""
    def first_violations_of(build):
        frames = build()
        return _violations(frames).limit(20).collect() if frames else []

    results = run_parallel({name: (lambda b=build: first_violations_of(b)) for name, build in checks.items()})
    found = [f"{r.table_name} {r.rule} {r.value} x{r.rows}" for rows in results.values() for r in rows]
    found += [f"{table} {rule} x{n}" for table, rule, n in observed]
    if found:
        raise LoadError(f"{stage}: constraint violations, nothing published: {'; '.join(found[:20])}")


def run_parallel(tasks: dict[str, callable]) -> dict[str, object]:
    """Runs independent Spark actions as concurrent jobs (Spark schedules their tasks together)."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def table_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of written tables in one job (Parquet answers from file footers).

    Counted from the files rather than from write-time metrics, which a
    re-executed stage could count twice.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: r.n for r in union.collect()}


def run_load(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Stages, checks and builds every table into a new load folder, then commits it.

    Returns one row per table (table_name, row_count).  Raises ``LoadError``
    without a commit when any check finds a violation.
    """
    with settings(spark, SMALL_TASKS):
        return _load(spark, feeds, target)


def _load(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    store = TableStore(spark, target)
    load_id = new_load_id()
    fingerprint = feeds.fingerprint() if feeds.feed_dir else ""
    # The staging checks below cover the status key, so staging itself need not run a check job.
    wh = Warehouse.from_feeds(feeds, validate=False)
    staged = {
        "cda": lambda: wh.staged_certificates, "naturezas_divida": lambda: wh.staged_debt_types,
        "situacoes_cda": lambda: wh.staged_statuses, "probabilidades": lambda: wh.staged_scores,
        "cda_devedores": lambda: wh.staged_links, "devedores_pf": lambda: wh.staged_individuals,
        "devedores_pj": lambda: wh.staged_companies,
    }
    written: dict[str, str] = run_parallel({
        name: (lambda n=name: store.write(conform(staged[n](), STAGING[n]), load_id, "staging", n))
        for name in STAGING_ORDER
    })
    stored = {name: store.read(written[name], name) for name in STAGING_ORDER}
    _raise_on(staging_checks(stored), "staging",
              [v for name in STAGING_ORDER for v in observed_violations(name, store.observed[written[name]])])

    built = Warehouse.from_tables(stored)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    star = {
        "dim_naturezas": lambda: built.dim_debt_types, "dim_situacoes": lambda: built.dim_statuses,
        "dim_devedores": lambda: built.dim_debtors,
        # Files by ranges of the number: a lookup reads one file and skips row groups by their statistics.
        "fatos_cdas": lambda: build_fact_in_order(stored["cda"], stored["probabilidades"], ranges),
    }
    written.update(run_parallel({
        name: (lambda n=name: store.write(conform(star[n](), WAREHOUSE[n]), load_id, "warehouse", n))
        for name in star
    }))
    fact = store.read(written["fatos_cdas"], "fatos_cdas")
    debtors = store.read(written["dim_devedores"], "dim_devedores")
    bridge = Warehouse.from_tables({"fatos_cdas": fact, "dim_devedores": debtors,
                                    "cda_devedores": stored["cda_devedores"]}).bridge
    written["jun_cdas_devedores"] = store.write(
        conform(bridge, WAREHOUSE["jun_cdas_devedores"]), load_id, "warehouse", "jun_cdas_devedores"
    )
    # Classified debt types (family, folded-name group) for the reports: a small derived table.
    written["debt_type_groups"] = store.write(
        classify_debt_types(store.read(written["dim_naturezas"], "dim_naturezas")), load_id, "derived",
        "debt_type_groups",
    )
    published = {name: store.read(written[name], name) for name in WAREHOUSE_ORDER}
    _raise_on(warehouse_checks(published), "warehouse",
              [v for name in WAREHOUSE_ORDER for v in observed_violations(name, store.observed[written[name]])])

    counts = table_counts({**stored, **published})
    rows = [(name, "staging", written[name], counts[name]) for name in STAGING_ORDER]
    rows += [(name, "warehouse", written[name], counts[name]) for name in WAREHOUSE_ORDER]
    rows.append(("debt_type_groups", "derived", written["debt_type_groups"], 0))
    store.commit(load_id, rows, fingerprint)
    return _counts_table(spark, [(name, count) for name, layer, _, count in rows if layer != "derived"])


def publish_by_name(spark: SparkSession, target: str, fingerprint: str | None = None) -> DataFrame:
    """Points the declared SQL tables to the newest load at ``target``; returns their row counts, read by name.

    With a ``fingerprint``, only loads of the feeds with that fingerprint count.
    """
    create_empty_tables(spark, target)
    paths = {r.table_name: r.path for r in TableStore(spark, target).latest_commit(fingerprint)}
    for layer, name, _ in TABLE_LAYERS:
        spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{paths[name]}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
    return _counts_table(spark, list(table_counts({n: spark.table(f"{layer}.{n}") for layer, n, _ in TABLE_LAYERS}).items()))


def load_counts(spark: SparkSession, commit: list) -> DataFrame:
    """(table_name, row_count) of the staging and warehouse tables of a commit."""
    return _counts_table(spark, [(r.table_name, r.row_count) for r in commit if r.layer in ("staging", "warehouse")])


def _counts_table(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def resume_load(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Loads only when no completed load exists at the target; otherwise returns its counts."""
    store = TableStore(spark, target)
    commit = store.latest_commit()
    if commit is not None:
        return load_counts(spark, commit)
    return run_load(spark, feeds, target)


def committed_warehouse(spark: SparkSession, target: str, feeds: Feeds | None = None) -> Warehouse | None:
    """The newest completed load at the target as a ``Warehouse``, or None.

    With ``feeds``, only a load made from exactly these feed files counts.
    """
    store = TableStore(spark, target)
    commit = store.latest_commit(feeds.fingerprint() if feeds is not None else None)
    if commit is None:
        return None
    return Warehouse.from_loaders(store.loaders(commit))


# Output column lists of each stored table, as created by ``create_empty_tables``.
TABLE_LAYERS = [("staging", name, STAGING[name]) for name in STAGING_ORDER] + [
    ("warehouse", name, WAREHOUSE[name]) for name in WAREHOUSE_ORDER
]


def create_empty_tables(spark: SparkSession, target: str, feeds: Feeds | None = None) -> DataFrame:
    """Creates the ``staging`` and ``warehouse`` namespaces and their twelve empty tables.

    Existing tables with the same columns are left as they are; one with other
    columns is an error.  When feeds are
    given, their declared schemas (never their rows) are checked to bind.
    Returns one row per table column: table_name, column_name, data_type, position.
    """
    if feeds is not None:
        for name in ("certificate_feed", "score_feed", "debtor_link_feed", "individual_feed",
                     "company_feed", "debt_type_feed", "status_feed"):
            feeds[name].schema  # binds the declared columns; no rows are read
    for layer in ("staging", "warehouse"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{target}/catalog/{layer}'")
    for layer, name, schema in TABLE_LAYERS:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({cols}) USING parquet "
            f"LOCATION '{target}/catalog/{layer}/{name}'"
        )
        found = {f.name: f.dataType for f in spark.table(f"{layer}.{name}").schema.fields}
        if found != {f.name: f.dataType for f in schema.fields}:
            raise LoadError(f"{layer}.{name} exists with other columns: {sorted(found)}")
    parts = []
    for layer, name, _ in TABLE_LAYERS:
        described = spark.table(f"{layer}.{name}")
        parts.append(
            described.limit(0).sparkSession.createDataFrame(
                [(name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(described.schema.fields)],
                "table_name string, column_name string, data_type string, position int",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
