"""CSV reports for downstream jobs and end users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk import schemas
from tallydesk.sources import storage
from tallydesk.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS
from tallydesk.sources.tables import truncate_dataset

# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# ``nullValue`` is set to a sentinel that never appears in the data.
_UNUSED_NULL_MARKER = "\x00null\x00"
_INVALIDATED_MARKER = "_WITHDRAWN"


class ReportError(Exception):
    """A saved report is missing, is incomplete or does not match the expected schema."""


def invalidate_report(spark: SparkSession, path: str) -> None:
    """Truncate the report at ``path``, if it exists, and mark it so readers treat it as missing."""
    if storage.exists(spark, path):
        truncate_dataset(spark, path)
        storage.write_json(
            spark, f"{path}/{_INVALIDATED_MARKER}", "Its inputs have been replaced."
        )


def is_current(spark: SparkSession, path: str) -> bool:
    """Return whether the report at ``path`` is committed and has not been invalidated."""
    return storage.is_committed(spark, path) and not storage.exists(
        spark, f"{path}/{_INVALIDATED_MARKER}"
    )


@dataclass(frozen=True)
class Report:
    """A report definition: its folder name within an output folder, and its schema.

    If ``split_by`` is set, the report is partitioned by that column.
    """

    name: str
    schema: StructType
    split_by: str | None = None

    def path(self, folder: str) -> str:
        """Return the report's path within the output ``folder``."""
        return f"{folder}/{self.name}"

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite the report. Sort order is preserved when its files are read in name order."""
        writer = (
            df.select(*self.schema.names)
            .write.mode("overwrite")
            .options(**WRITE_OPTIONS)
        )
        if self.split_by:
            writer = writer.partitionBy(self.split_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.csv(self.path(folder))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report, failing fast with :class:`ReportError` if it is missing or invalid."""
        path = self.path(folder)
        if not is_current(spark, path):
            raise ReportError(
                f"Report {self.name} is missing or unfinished in {folder}."
            )
        self._check_header(spark, path)
        reader = spark.read.schema(self.schema).options(**READ_OPTIONS)
        return reader.csv(path, nullValue=_UNUSED_NULL_MARKER).select(
            *self.schema.names
        )

    def splits(self, spark: SparkSession, folder: str) -> list[str]:
        """List the saved report's ``split_by`` partition values."""
        names = storage.list_dir(spark, self.path(folder))
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{self.split_by}=")
        ]

    def _check_header(self, spark: SparkSession, path: str) -> None:
        """Validate the first file's header eagerly for a clear error. The scan checks the rest."""
        part_files = [
            name for name in storage.list_dir(spark, path) if name.startswith("part-")
        ]
        if not part_files:
            return
        header_columns = storage.read_first_line(
            spark, f"{path}/{part_files[0]}"
        ).split(",")
        missing = [name for name in self.schema.names if name not in header_columns]
        if missing:
            raise ReportError(
                f"Report {self.name} lacks the columns {', '.join(missing)}."
            )


VARIANCE = Report("flash_variance", schemas.VARIANCE_REPORT)
LOT_DETAIL = Report("realized_lots", schemas.LOT_DETAIL)
LOT_RECONCILIATION = Report("lot_reconciliation", schemas.LOT_RECONCILIATION)
TAX_STAGING = Report("tax_staging", schemas.TAX_STAGING)
TAX_EXCEPTIONS = Report("tax_exceptions", schemas.TAX_EXCEPTIONS)
YEARLY_TAX_STAGING = Report(
    "tax_staging_by_year",
    StructType([*schemas.record(tax_year=schemas.INT), *schemas.TAX_STAGING]),
    split_by="tax_year",
)
ALERTS = Report("alerts", schemas.ALERTS)
OPENED_CASES = Report("opened_cases", schemas.OPENED_CASES)
CASE_LOG = Report("case_log", schemas.CASE_LOG)
CASE_FUNNEL = Report("case_funnel", schemas.CASE_FUNNEL)
REFERRALS = Report("referrals", schemas.REFERRALS)
STATEMENTS = Report(
    "client_statements", schemas.CLIENT_STATEMENTS, split_by="trade_month"
)
STATEMENT_MARKS = Report("statement_marks", schemas.MARKS)
BROKER_SCORECARD = Report("broker_scorecard", schemas.BROKER_SCORECARD)
