"""Access to the tables of one data folder, and the derived inputs every job shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from livegate.operators import config as C
from livegate.operators.config_over_time import table_versions
from livegate.session import prepare_session
from livegate.streaming.storage import reliable_checkpoint
from livegate.sources.topics import read_notifications, read_records, read_topic_dump, spread_large_splits, topic_records

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("settings_json", T.StringType(), True),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        *CONFIG_SCHEMA.fields,
        T.StructField("valid_from", T.TimestampType(), False),
        T.StructField("deleted", T.BooleanType(), False),
    ]
)

LOG_TOPIC = "log_records"
ACTIVITY_TOPIC = "activity_records"
CHANGE_TOPIC = "change_records"
CONFIG_NOW = "customer_config"
CONFIG_START = "customer_config_start"
CONFIG_HISTORY = "customer_config_history"


class Tables:
    """The topic dumps and config snapshots stored as ``<data_dir>/<name>.parquet``.

    Derived inputs (records, numbered notifications, the configuration at start
    and after all notifications) are built lazily as DataFrames; nothing is
    collected except the validity check of a full configuration load.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir.rstrip("/")
        self._classified: dict[bool, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def raw_topic(self, name: str) -> DataFrame:
        return read_topic_dump(self.spark, self.path(name))

    def records(self, name: str = LOG_TOPIC) -> DataFrame:
        """Records of a topic: ``partition, offset, value_text, arrival_ts`` (copies kept).

        Operators remove copies of a position themselves, after narrowing.
        """
        return topic_records(self.raw_topic(name))

    def distinct_records(self, name: str = LOG_TOPIC) -> DataFrame:
        return read_records(self.spark, self.path(name))

    def notifications(self) -> DataFrame:
        """Change records numbered by ``seq``: ``partition, offset, seq, value_text, arrival_ts``."""
        return read_notifications(self.spark, self.path(CHANGE_TOPIC))

    def classified(self, refresh_requires_id: bool = True) -> DataFrame:
        """Classified notifications with their arrival time, computed once per job.

        Several steps of the configuration jobs read them; they are checkpointed
        to the shared checkpoint folder so the ordering work is not repeated and
        the lineage of later steps starts from files.
        """
        if refresh_requires_id not in self._classified:
            classified = C.classified_notifications(self.notifications(), refresh_requires_id)
            self._classified[refresh_requires_id] = reliable_checkpoint(classified)
        return self._classified[refresh_requires_id]

    def config_table(self, name: str = CONFIG_NOW) -> DataFrame:
        """A config snapshot; its settings are parsed in short tasks however it is stored."""
        return spread_large_splits(self.spark.read.schema(CONFIG_SCHEMA).parquet(self.path(name)), "id")

    def config_versions(self) -> DataFrame:
        """Every version of every config row, each once."""
        return table_versions(self.spark.read.schema(VERSION_SCHEMA).parquet(self.path(CONFIG_HISTORY)))

    @cached_property
    def start_configuration(self) -> DataFrame:
        """The configuration at start: a full load of the start snapshot (fails on invalid rows)."""
        return C.load_configuration(self.config_table(CONFIG_START))

    def final_configuration(self, refresh_requires_id: bool = True) -> DataFrame:
        """The configuration after every notification has been applied in order."""
        return C.apply_config_changes(
            self.start_configuration,
            self.classified(refresh_requires_id),
            self.config_table(CONFIG_NOW),
        )
