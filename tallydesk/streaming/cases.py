"""Streaming updates of each review case's current state and SLA status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.functions.times import month_key
from tallydesk.operators.cases import (
    CLOSED_STATES,
    STANDARD_SERVICE_LEVELS,
    ServiceLevels,
    get_key_transitions,
    aggregate_case_events,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import CASE_EVENTS, INT, STRING, TIMESTAMP, record
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.bucketed_table import BucketedTable, Upsert
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import stream_dataset
from tallydesk.streaming.job import UpsertJob

CASE_STATUS = record(
    case_id=STRING,
    current_state=STRING,
    reviewer=STRING,
    opened_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    sla_status=STRING,
)

_ASSIGNMENT_SCHEMA = record(state_time=TIMESTAMP, stage_no=INT, reviewer=STRING)
_STORED_CASE_STATUS = record(
    CASE_STATUS, assignment=_ASSIGNMENT_SCHEMA, opened_month=STRING
)


class CaseSla(UpsertJob):
    """Maintains each case's state and SLA status (met, breached, running or overdue).

    Each batch's events are merged into the stored per-case aggregates, so events can arrive out of
    order and no state is held in memory. The current time is the latest event time seen. A case
    can become overdue without receiving an event, so each batch also writes a small watch list
    of the open cases that are still within their SLA.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        levels: ServiceLevels = STANDARD_SERVICE_LEVELS,
    ):
        super().__init__(spark, output)
        self._levels = levels
        path = f"{output}/case_status"
        self.cases = BucketedTable(
            spark, path, _STORED_CASE_STATUS, ["case_id"], period="opened_month"
        )
        self.tables = [self.cases]
        self._watched = AppendTable(
            spark, f"{output}/watched_cases", _STORED_CASE_STATUS
        )

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return stream_dataset(reader, input_dir, CASE_EVENTS)

    def upserts(self, batch: DataFrame, batch_id: int) -> list[Upsert]:
        existing = materialize(self.cases.read_matching(batch))
        combined = union_by_name(
            aggregate_case_events(batch),
            existing.withColumnRenamed("current_state", "final_state"),
        )
        merged = aggregate_case_events(get_key_transitions(combined)).withColumnRenamed(
            "final_state", "current_state"
        )
        changed = materialize(
            merged.withColumn("opened_month", month_key("opened_at")).to(
                _STORED_CASE_STATUS
            )
        )
        watch_list = self._watched.read_batches([batch_id - 1] if batch_id else [])
        (max_event_time,) = (
            changed.unionByName(watch_list)
            .agg(F.max("updated_at").cast(STRING))
            .first()
        )
        now = F.lit(max_event_time).cast(TIMESTAMP)

        deadline = F.col("opened_at") + F.lit(self._levels.overall)
        closed_status = F.when(F.col("updated_at") > deadline, "breached").otherwise(
            "met"
        )
        status = (
            F.when(F.col("current_state").isin(*CLOSED_STATES), closed_status)
            .when(now > deadline, "overdue")
            .otherwise("running")
        )
        cases = changed.unionByName(watch_list.join(changed, "case_id", "left_anti"))
        updates = cases.filter(~status.eqNullSafe(F.col("sla_status")))
        # Retain the most recently updated case so the next batch can recover the current time.
        next_watch_list = cases.filter(
            (status == "running") | (F.col("updated_at") == now)
        )
        self._watched.write(next_watch_list.withColumn("sla_status", status), batch_id)
        return [
            Upsert(
                self.cases, updates.withColumn("sla_status", status), replacing=existing
            )
        ]

    def table(self) -> DataFrame:
        return self.cases.read().to(CASE_STATUS)
