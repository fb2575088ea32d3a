"""The stored tables: transactions, audit log, waiting claims and payload quarantine.

Plain Parquet enforces no key, so the store relies on these habits instead:

* One writer per store. A table is a set of *file groups*, each a partition folder with one
  file. A write deals its rows to new groups by size, so 100,000 small batches fill few files.
  Writing a batch again (a replay after a failure) finds the groups that hold its old rows and
  rewrites them without these, in the same write that adds the new ones.
* Outcomes are materialized under the store's staging folder before anything is
  written, because a plan that reads the stored keys would otherwise see its own
  inserts when it is re-evaluated. The staged copy also survives executor loss.
* Rows already stored before the store was created (an exported ledger) are passed in
  as ``history`` and count as stored for every key check.
* Records skipped because another batch holds their key wait with their values. They are
  the next claimants of the key, should that batch leave (see ``ledgerline.plans.claims``).
* Work on whole tables (packing many loads into few files, repairing keys) writes them into new
  folders. One small file, written last, makes readers and writers turn to these.

Lookups read little of a table: groups follow each other by batch, rows in a group are sorted
by member, and Bloom filters tell which groups hold a transaction, a member or a batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import member_key, transaction_key
from ledgerline.schemas import LOG_SCHEMA, QUARANTINE_SCHEMA, TRANSACTION_SCHEMA

STORED_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The stored form adds the fold keys for lookups, and the record's place in arrival order.
STORE_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("transaction_key", T.StringType()),
        T.StructField("member_key", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)

MOVES_SCHEMA = T.StructType(
    [T.StructField("table", T.StringType()), T.StructField("folder", T.StringType()), T.StructField("version", T.LongType())]
)

ERASED_SCHEMA = T.StructType([T.StructField("transaction_key", T.StringType())])

GROUP = "file_group"
# A group without rows keeps one filler, as writing no row would leave its old file in place.
FILLER = "filler"

# Names a key's row of one batch.
OWN = ["batch_id", "transaction_key"]

LOOKUP_COLUMNS = ["transaction_key", "member_key", "batch_id"]

# Keys follow from the IDs, so they are added after rows were shuffled.
KEYS = {"transaction_key": ("transaction_id", transaction_key), "member_key": ("member_id", member_key)}

# How each table's rows are sorted within a file.
TRANSACTION_ORDER = ["member_key", "transaction_key"]
WAITING_ORDER = ["transaction_key"]
LOG_ORDER = ["log_id"]

# Up to so many batches are looked up by their IDs, which the file statistics can answer.
FEW_BATCHES = 10


def grouped(schema: T.StructType) -> T.StructType:
    """A table's columns as they are written."""
    return T.StructType(schema.fields + [T.StructField(FILLER, T.BooleanType()), T.StructField(GROUP, T.StringType())])


def _matched(rows: DataFrame, some: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with those whose columns equal all columns of a row of ``some``, nulls too."""
    some = some.distinct().select(*[F.col(c).alias(f"_{c}") for c in some.columns])
    same = [rows[c[1:]].eqNullSafe(some[c]) for c in some.columns]
    return rows.join(some, same, how)


class Store:
    """A transactions table, an audit log and a quarantine under one root folder."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history
        self.transactions_path = f"{self.root}/transactions"
        self.log_path = f"{self.root}/audit_log"
        self.waiting_path = f"{self.root}/waiting"
        self.quarantine_path = f"{self.root}/quarantine"
        self.erased_path = f"{self.root}/erased_keys"
        self.dropped_path = f"{self.root}/dropped"
        self.moves_path = f"{self.root}/moves"
        self.staging_path = f"{self.root}/_staging"

    # -- reading -------------------------------------------------------------------

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            # Partition columns come back last; restore the declared column order.
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        """Read a table of this store, or an empty one with ``schema`` if not written yet."""
        found = self._read(path, schema)
        return self._no_rows(schema) if found is None else found

    def _no_rows(self, schema: T.StructType) -> DataFrame:
        """An empty table that Spark knows to be empty when it plans, so it joins nothing with it."""
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return self.spark.range(1).where(F.lit(False)).select(*nulls)

    def _moves(self) -> dict[str, tuple[str, int]]:
        """The present folder and version of each table that was ever rewritten."""
        moves = self._read(self.moves_path, MOVES_SCHEMA)
        if moves is None:
            return {}
        last = moves.groupBy("table").agg(F.max(F.struct("version", "folder")).alias("last"))
        return {r["table"]: (r["last"]["folder"], r["last"]["version"]) for r in last.collect()}

    def current_folder(self, path: str) -> str:
        """Where the table that was first written to ``path`` lies now."""
        name = path.rsplit("/", 1)[-1]
        return f"{self.root}/{self._moves().get(name, (name, 0))[0]}"

    def old_folders(self) -> list[str]:
        """Folders that held tables before a rewrite. The store reads them no more, so they can
        be deleted when no reader is left; until then they also keep rows erased since."""
        moves = self.read_or_empty(self.moves_path, MOVES_SCHEMA).select("table", "folder").collect()
        current = {folder for folder, _ in self._moves().values()}
        return sorted(f"{self.root}/{x}" for x in {y for move in moves for y in move} - current)

    def _table(self, path: str, schema: T.StructType) -> DataFrame:
        return self.read_or_empty(self.current_folder(path), grouped(schema)).where(F.col(FILLER).isNull()).select(*schema.fieldNames())

    def transactions(self) -> DataFrame:
        """Rows this store has written, with their stored columns."""
        return self.keyed_transactions().select(*STORED_COLUMNS)

    def keyed_transactions(self) -> DataFrame:
        """Rows this store has written, with their keys and place in arrival order."""
        return self._table(self.transactions_path, STORE_SCHEMA)

    def log(self) -> DataFrame:
        return self._table(self.log_path, LOG_SCHEMA)

    def waiting(self) -> DataFrame:
        """Records skipped because another batch, or the history, holds their key: at most one
        for each key and batch, in the form in which they would be stored."""
        return self._table(self.waiting_path, STORE_SCHEMA)

    def dropped(self) -> DataFrame:
        """Rows that a repair took out because their key was stored before."""
        return self._table(self.dropped_path, STORE_SCHEMA)

    def erased(self) -> DataFrame:
        """Keys (transaction_key) of erased transactions. They stay taken."""
        return self.read_or_empty(self.erased_path, ERASED_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._table(self.quarantine_path, QUARANTINE_SCHEMA)

    def _found(self, column: str, value: Column) -> DataFrame:
        # Only a plain value reaches the file statistics and Bloom filters.
        value = self.spark.range(1).select(value.alias("v")).first()["v"]
        return self.keyed_transactions().where(F.col(column) == F.lit(value)).select(*STORED_COLUMNS)

    def find_transaction(self, transaction_id: str) -> DataFrame:
        """The stored rows of one transaction ID, in any case and padding."""
        return self._found("transaction_key", transaction_key(F.lit(transaction_id)))

    def find_member(self, member_id: str) -> DataFrame:
        """The stored rows of one member, in any case and padding."""
        return self._found("member_key", member_key(F.lit(member_id)))

    def find_batch(self, batch_id: str) -> DataFrame:
        """The rows that one batch stored."""
        return self._found("batch_id", F.lit(batch_id))

    def all_transactions(self) -> DataFrame:
        """History plus the rows this store has written."""
        own = self.transactions().select(*STORED_COLUMNS)
        if self.history is None:
            return own
        return self.history.select(*STORED_COLUMNS).unionByName(own)

    def stored(self, exclude_batches: DataFrame | None = None) -> DataFrame:
        """Stored rows that count as taken keys, with their ``transaction_key``:
        history, plus this store's rows except those of the batches being (re)ingested,
        so a replay is checked against everything but its own earlier attempt.

        The store's own rows carry the key they were written with; history rows use
        theirs when present (a table laid out by key), else it is computed. ``own`` tells
        the store's rows from those of the history.
        """
        cols = ["transaction_key", "transaction_id", "inserted_at", "batch_id", "own"]
        own = self.keyed_transactions().withColumn("own", F.lit(True)).select(*cols)
        if exclude_batches is not None:
            own = self._without_batches(own, exclude_batches.select("batch_id").distinct())
        erased = self._read(self.erased_path, ERASED_SCHEMA)
        if erased is not None:
            nothing = {c: F.lit(None).cast(own.schema[c].dataType) for c in ("inserted_at", "batch_id")}
            erased = erased.withColumns({"transaction_id": F.col("transaction_key"), "own": F.lit(True), **nothing})
            own = own.select(*cols).unionByName(erased.select(*cols))
        if self.history is None:
            return own.select(*cols)
        history = self.history.withColumn("own", F.lit(False))
        if "transaction_key" not in history.columns:
            history = history.withColumn("transaction_key", transaction_key("transaction_id"))
        return history.select(*cols).unionByName(own.select(*cols))

    def _without_batches(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        """Leave out the rows of ``batches``. Mostly the store holds none or few of them, and then
        its rows need no shuffle for this."""
        held = rows.select("batch_id").distinct().join(batches, "batch_id", "left_semi")
        few = [r["batch_id"] for r in held.limit(FEW_BATCHES + 1).collect()]
        if len(few) > FEW_BATCHES:
            return rows.join(batches, "batch_id", "left_anti")
        return rows.where(F.col("batch_id").isNull() | ~F.col("batch_id").isin(few)) if few else rows

    # -- writing -------------------------------------------------------------------

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the staging folder and read it back, cutting lineage."""
        path = f"{self.staging_path}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _groups_with(self, old: DataFrame, gone: DataFrame | Column) -> list[str]:
        """The file groups that hold rows like those of ``gone``. Their names come to the
        driver, as the names of files do."""
        old = old.where(F.col(FILLER).isNull())
        if isinstance(gone, Column):
            return [r[GROUP] for r in old.where(gone).select(GROUP).distinct().collect()]
        if "batch_id" in gone.columns:
            few = [r["batch_id"] for r in gone.select("batch_id").distinct().limit(FEW_BATCHES + 1).collect()]
            if len(few) <= FEW_BATCHES and None not in few:
                old = old.where(F.col("batch_id").isin(few))
        if gone.columns == ["batch_id"]:
            old = old.select("batch_id", GROUP).distinct()
        return [r[GROUP] for r in _matched(old, gone, "left_semi").select(GROUP).distinct().collect()]

    def _replace(self, path: str, schema: T.StructType, rows: DataFrame, gone: DataFrame | Column, order: list[str]) -> None:
        """Add ``rows`` to a table and take out those whose columns equal a row of ``gone``, or for
        which the condition ``gone`` holds, in one write that leaves either the old state or the
        new one of each file group."""
        path = self.current_folder(path)
        names = schema.fieldNames()
        load = uuid.uuid4().hex[:12]
        keys = {name: key(column) for name, (column, key) in KEYS.items() if name in names}
        new = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys])
        new = new.repartitionByRange("batch_id", *[keys.get(c, F.col(c)) for c in order]).withColumns(keys)
        new = new.select(*names, F.lit(None).cast("boolean").alias(FILLER), F.concat(F.lit(f"{load}-"), F.spark_partition_id()).alias(GROUP))

        old = self._read(path, grouped(schema))
        groups = [] if old is None else self._groups_with(old, gone)
        if groups:
            rest = old.where(F.col(GROUP).isin(groups) & F.col(FILLER).isNull())
            by_row = isinstance(gone, Column)
            rest = rest.where(~F.coalesce(gone, F.lit(False))) if by_row else _matched(rest, gone, "left_anti")
            # Read before it is overwritten.
            rest = self.materialize(rest, "rest")
            left = {r[GROUP] for r in rest.select(GROUP).distinct().collect()}
            if not by_row:  # a join scattered the groups; one task a group keeps it in one file
                rest = rest.repartition(GROUP)
            new = new.unionByName(rest)
            if emptied := [(g,) for g in groups if g not in left]:
                fillers = self.spark.createDataFrame(emptied, f"{GROUP} string").select(
                    *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], F.lit(True).alias(FILLER), GROUP
                )
                new = new.unionByName(fillers)
        writer = new.sortWithinPartitions(GROUP, *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        for column in set(LOOKUP_COLUMNS) & set(names):
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.option("parquet.bloom.filter.adaptive.enabled", "true").option("compression", "zstd").partitionBy(GROUP).parquet(path)

    def rewrite(self, tables: dict[str, tuple[T.StructType, DataFrame, list[str]]]) -> None:
        """Write whole tables anew: for each path its schema, all its rows and their order.

        They go to new folders, and the last write turns to all of these at once. A run that
        stops before it leaves the store as it was, and can be repeated. Old folders stay, for
        readers that still use them (see ``old_folders``)."""
        load, moves = uuid.uuid4().hex[:12], self._moves()
        rows_of_moves = []
        for path, (schema, rows, order) in tables.items():
            name = path.rsplit("/", 1)[-1]
            self._replace(f"{self.root}/{name}-{load}", schema, rows, rows.select("batch_id").limit(0), order)
            rows_of_moves.append((name, f"{name}-{load}", moves.get(name, (name, 0))[1] + 1))
        self.spark.createDataFrame(rows_of_moves, MOVES_SCHEMA).coalesce(1).write.mode("append").parquet(self.moves_path)

    def pack(self) -> None:
        """Gather the files of many small loads into as few as the amount of data asks for,
        without changing a row."""
        self.rewrite(
            {
                self.transactions_path: (STORE_SCHEMA, self.keyed_transactions(), TRANSACTION_ORDER),
                self.waiting_path: (STORE_SCHEMA, self.waiting(), WAITING_ORDER),
                self.log_path: (LOG_SCHEMA, self.log(), LOG_ORDER),
            }
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        known = [c for c in ("received_at", "seq") if c in rows.columns]
        missing = {f.name: F.lit(None).cast(f.dataType) for f in STORE_SCHEMA.fields[-2:] if f.name not in known}
        return rows.select(*STORED_COLUMNS, *known).withColumns(missing)

    def write_transactions(self, rows: DataFrame, gone: DataFrame | Column | None = None) -> None:
        """Write stored rows in place of all earlier rows of the batches in ``gone`` (by
        default, of the batches that ``rows`` has)."""
        gone = rows.select("batch_id") if gone is None else gone
        self._replace(self.transactions_path, STORE_SCHEMA, self._placed(rows), gone, TRANSACTION_ORDER)

    def write_waiting(self, rows: DataFrame, gone: DataFrame | Column) -> None:
        """Write waiting records in place of those that match ``gone``."""
        self._replace(self.waiting_path, STORE_SCHEMA, self._placed(rows), gone, WAITING_ORDER)

    def write_log(self, rows: DataFrame, gone: DataFrame | None = None) -> None:
        """Write audit log rows in place of those that match ``gone`` (by default, of all
        earlier rows of the batches that ``rows`` has)."""
        self._replace(self.log_path, LOG_SCHEMA, rows, rows.select("batch_id") if gone is None else gone, LOG_ORDER)

    def erase_member(self, member_id: str) -> None:
        """Take a member's rows, also those that wait for a key, out of the files for good. Their
        transaction keys stay taken, so the same records sent again are skipped. A second call
        changes nothing. Rows of ``history`` are not the store's own and stay.

        Copies under the staging folder and in ``old_folders`` are not touched; expire these."""
        value = self.spark.range(1).select(member_key(F.lit(member_id)).alias("v")).first()["v"]
        theirs = F.col("member_key") == F.lit(value)
        keys = self.keyed_transactions().where(theirs).select("transaction_key").distinct()
        # The keys come first: if this stops part way, no row is gone whose key is free.
        self.materialize(keys.join(self.erased(), "transaction_key", "left_anti"), "erased").write.mode("append").parquet(self.erased_path)
        none = self.spark.createDataFrame([], STORE_SCHEMA)
        self.write_waiting(none, theirs)
        self.write_transactions(none, theirs)

    def write_quarantine(self, rows: DataFrame, gone: DataFrame | None = None) -> None:
        self._replace(self.quarantine_path, QUARANTINE_SCHEMA, rows, rows.select("batch_id") if gone is None else gone, [])

    def reset(self) -> None:
        """Empty the transactions table, the waiting claims and the audit log; readers get
        empty tables with their columns, not an error."""
        for path, schema in ((self.transactions_path, STORE_SCHEMA), (self.waiting_path, STORE_SCHEMA), (self.log_path, LOG_SCHEMA)):
            empty = self.spark.createDataFrame([], grouped(schema))
            empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(GROUP).parquet(self.current_folder(path))
