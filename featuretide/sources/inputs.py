"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featuretide.sources.folders import Folder

# Arrival order for each log: the broker timestamp, with the log position as a tiebreaker.
EVENT_ARRIVAL_ORDER = ("arrived_at", "event_id")
VERSION_ARRIVAL_ORDER = ("arrived_at", "version_id")
RECORD_ARRIVAL_ORDER = ("arrived_at", "record_id")
MESSAGE_ARRIVAL_ORDER = ("arrived_at", "message_id")

FILE_FORMATS = ("parquet", "json")
# Fail on JSON lines that do not match the schema instead of producing rows of nulls.
_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

BATCH_LIMIT_SETTING = "spark.featuretide.microBatchLimitBytes"
DEFAULT_BATCH_LIMIT = 1024**4

# Spark's minimum file split size, and the amount of JSON payload that justifies a separate decoding task.
_MIN_SPLIT_BYTES = 4 * 1024**2
_PAYLOAD_BYTES_PER_TASK = 128 * 1024


@dataclass(frozen=True)
class InputTable:
    """An input file or directory, read from `<name>.parquet` with a fallback to JSON Lines in `<name>.json`."""

    name: str
    schema: str

    def path(self, data_dir: str, file_format: str = "parquet") -> str:
        return f"{data_dir}/{self.name}.{file_format}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        file_format = self._format_in(spark, data_dir)
        path = self.path(data_dir, file_format)
        return _repartition_for_decoding(
            spark.read.load(path, file_format, self.schema, **_READ_OPTIONS), path
        )

    def stream(
        self, spark: SparkSession, data_dir: str, any_order: bool = False
    ) -> DataFrame:
        """Read the table in place as a stream. New files are picked up in subsequent micro-batches.

        File order does not reflect arrival order, so all available files are read in one micro-batch for the
        job to sort. Order-independent jobs can set `any_order` to read a backlog in size-limited
        micro-batches instead, which reduces reprocessing after a restart.
        """
        file_format = self._format_in(spark, data_dir)
        path = self.path(data_dir, file_format)
        reader = spark.readStream
        if any_order:
            reader = reader.option(
                "maxBytesPerTrigger",
                spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)),
            )
        if not Folder(spark, path).is_file():
            return reader.load(path, file_format, self.schema, **_READ_OPTIONS)
        # The file source accepts a glob but not a single file path. Unlike a directory, the file will not grow.
        pattern = f"{data_dir}/{{{self.name}}}.{file_format}"
        return _repartition_for_decoding(
            reader.load(pattern, file_format, self.schema, **_READ_OPTIONS), path
        )

    def _format_in(self, spark: SparkSession, data_dir: str) -> str:
        for file_format in FILE_FORMATS:
            if Folder(spark, self.path(data_dir, file_format)).exists():
                return file_format
        raise FileNotFoundError(
            f"{data_dir} holds no table {self.name} as {' or '.join(FILE_FORMATS)}"
        )


USER_EVENTS = InputTable(
    "user_events",
    "event_id bigint, shard_no int, arrived_at timestamp, user_id string, content_id string, "
    "event_type string, dwell_time_ms bigint, event_time timestamp",
)
EVENT_MESSAGES = InputTable(
    "event_messages",
    "message_id bigint, shard_no int, arrived_at timestamp, payload string",
)
DAILY_DUMP = InputTable(
    "daily_dump",
    "user_id string, event_type string, event_ts string, dump_date date",
)
CONTENT_METADATA = InputTable(
    "content_metadata",
    "version_id bigint, arrived_at timestamp, content_id string, category string, creator_id string, "
    "publish_timestamp timestamp",
)
METADATA_MESSAGES = InputTable(
    "metadata_messages",
    "message_id bigint, arrived_at timestamp, message_key string, payload string",
)
FEATURE_RECORDS = InputTable(
    "feature_records",
    "record_id bigint, arrived_at timestamp, entity_id string, feature_name string, feature_value string, "
    "computed_at string",
)
FEATURE_MESSAGES = InputTable(
    "feature_messages",
    "message_id bigint, arrived_at timestamp, payload string",
)
LOOKUP_REQUESTS = InputTable(
    "lookup_requests",
    "request_id bigint, requested_at timestamp, search_text string",
)

INPUT_TABLES = (
    USER_EVENTS,
    EVENT_MESSAGES,
    DAILY_DUMP,
    CONTENT_METADATA,
    METADATA_MESSAGES,
    FEATURE_RECORDS,
    FEATURE_MESSAGES,
    LOOKUP_REQUESTS,
)


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the decoded events and content metadata, which many queries use together."""
    return USER_EVENTS.read(spark, data_dir), CONTENT_METADATA.read(spark, data_dir)


def _repartition_for_decoding(df: DataFrame, path: str) -> DataFrame:
    """Repartition raw messages if the files are too small to use every core. Decoding costs far more than a shuffle."""
    if "payload" not in df.columns:
        return df
    spark = df.sparkSession
    size_bytes = Folder(spark, path).size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _PAYLOAD_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, "message_id")
        if num_partitions > 1 + size_bytes // _MIN_SPLIT_BYTES
        else df
    )
