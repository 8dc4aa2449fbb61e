"""The output directory of an ingest job: raw lines, telemetry and quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import day_label
from logloom.operators.rows import LINE_KEY, latest_versions, create_empty_df
from logloom.sinks.archive import archive_as_text
from logloom.sinks.forward import Forwarder
from logloom.sinks.tables import Table, append_to_tables
from logloom.sources.tables import LINE_SCHEMA
from logloom.storage import Folder

REQUEST, TRACE = "request", "trace"

# Columns common to all records, followed by those specific to each built-in kind.
RECORD_SCHEMA = """
    source string, seq bigint, event_time timestamp, destination_key string, role_name string,
    role_instance string, properties map<string, string>
"""
REQUEST_SCHEMA = """
    method string, url string, operation_name string, duration_us bigint, response_code string,
    auth_user string, client_ip string, measurements map<string, double>
"""
TRACE_SCHEMA = "message string, line_count bigint, severity string"

_REVISION_SCHEMA = "revision string, withdrawn boolean"
_REPLAY_SCHEMA = (
    f"{RECORD_SCHEMA}, {REQUEST_SCHEMA}, first_reason string, outcome string"
)

# The outcome of a line that failed every replay attempt.
DEAD_LETTER = "dead"


class Output:
    """The tables under one output directory.

    ``raw`` holds every input line unmodified. ``telemetry`` holds the records and ``rejects`` the
    lines that failed processing, both partitioned by ``kind`` and ``day``. ``replays`` holds the
    outcomes of reprocessing rejected lines.

    :param forwarder: also send the written records to an external destination, at least once
    :param text_archive: also append the raw lines to a plain-text archive at this path, at least once
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        forwarder: Forwarder | None = None,
        text_archive: str | None = None,
    ) -> None:
        if not path:
            raise ValueError("an output folder is required")
        self.spark = spark
        self.path = str(path)
        self.forwarder = forwarder
        self.text_archive = text_archive
        self.telemetry = self._by_kind(
            "telemetry", RECORD_SCHEMA, REQUEST_SCHEMA, TRACE_SCHEMA
        )
        self.rejects = self._by_kind("rejects", LINE_SCHEMA, "reason string")
        self.replays = Table(spark, f"{path}/replays", _REPLAY_SCHEMA)
        self.live_batches = Folder(spark, path) / "_batches"

    def loads(self) -> set[str]:
        """Return the IDs of the loads that :meth:`write` has fully committed."""
        return set(self.telemetry.loads()) & set(self.rejects.loads())

    def has_load(self, load_id: str) -> bool:
        """Return whether :meth:`write` has fully committed this load."""
        return self.telemetry.has_load(load_id) and self.rejects.has_load(load_id)

    def raw(self, kind: str) -> Table:
        """Return the table of raw input lines for one record kind."""
        return Table(self.spark, f"{self.path}/raw/{kind}", LINE_SCHEMA)

    def copy_raw(self, lines: DataFrame, kind: str, load_id: str) -> DataFrame:
        """Write the lines to the raw table and return the stored copy, to avoid rereading the input."""
        raw_table = self.raw(kind)
        raw_lines = raw_table.read_load(raw_table.append(lines, load_id))
        if self.text_archive and not self.has_load(load_id):
            archive_as_text(raw_lines.withColumn("log", F.lit(kind)), self.text_archive)
        return raw_lines

    def write(self, df: DataFrame, load_id: str) -> None:
        """Write records and rejects in one pass.

        Every row must have a ``kind``. Rows with a ``reason`` are rejected lines, partitioned by the day
        they were read; all others are records, partitioned by the day of their ``event_time``.
        """
        empty_df = create_empty_df(self.spark, f"{LINE_SCHEMA}, reason string")
        is_record = F.isnull("reason")
        routed = df.unionByName(empty_df, allowMissingColumns=True).withColumns(
            {
                "table": F.when(is_record, "telemetry").otherwise("rejects"),
                "day": day_label(
                    F.when(is_record, F.col("event_time")).otherwise(F.col("ts"))
                ),
                "line": F.when(~is_record, F.col("line")),
            }
        )
        append_to_tables(
            routed, {"telemetry": self.telemetry, "rejects": self.rejects}, load_id
        )
        if self.forwarder is not None:
            schema = df.drop("ts", "line", "reason").schema
            telemetry_table = Table(
                self.spark, self.telemetry.folder.path, schema.toDDL()
            )
            self.forwarder.forward(
                telemetry_table.read_load(load_id).select(*schema.names)
            )

    def reject(self, lines: DataFrame, kind: str, load_id: str | None = None) -> None:
        """Quarantine lines that have a ``reason``, for validation-only jobs that write no records."""
        self.rejects.append(
            lines.withColumns({"kind": F.lit(kind), "day": day_label("ts")}), load_id
        )

    def all_records(self) -> DataFrame:
        """Return the records of every ``kind``, with the request and trace columns."""
        return self._standing(REQUEST_SCHEMA, TRACE_SCHEMA)

    def records(self, kind: str, schema: str) -> DataFrame:
        """Return the records of one kind. ``schema`` declares the columns specific to that kind."""
        return self._standing(schema).filter(F.col("kind") == kind).drop("kind")

    def requests(self) -> DataFrame:
        return self.records(REQUEST, REQUEST_SCHEMA).withColumnRenamed(
            "event_time", "start_time"
        )

    def traces(self) -> DataFrame:
        return self.records(TRACE, TRACE_SCHEMA).withColumnRenamed(
            "event_time", "trace_time"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines that no replay has recovered, with their rejection reasons."""
        if not self.replays.loads():
            return self.rejects.read()
        recovered = self.replays.read().filter(F.col("outcome") != DEAD_LETTER)
        recovered_keys = recovered.select(F.lit(REQUEST).alias("kind"), *LINE_KEY)
        rejected = self.rejects.read()
        return rejected.join(recovered_keys, recovered_keys.columns, "anti").select(
            rejected.columns
        )

    def _standing(self, *schemas: str) -> DataFrame:
        """Read the current telemetry, excluding superseded or retracted live batches."""
        df = self._by_kind(
            "telemetry", RECORD_SCHEMA, *schemas, _REVISION_SCHEMA
        ).read()
        if self.live_batches.exists():
            is_live = (F.col("kind") == TRACE) & F.isnotnull("revision")
            latest = latest_versions(
                df.filter(is_live), ["kind", "day", *LINE_KEY], "revision"
            )
            df = df.filter(~is_live).union(latest.filter("NOT withdrawn"))
        return df.drop("revision", "withdrawn")

    def _by_kind(self, name: str, *schemas: str) -> Table:
        schema = ", ".join([*schemas, "kind string, day string"])
        return Table(self.spark, f"{self.path}/{name}", schema, ["kind", "day"])
