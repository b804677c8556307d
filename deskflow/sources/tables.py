"""The four raw help-desk tables, read as lazy scans."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File names of the raw exports inside a data folder, by logical table.
RAW_TABLE_FILES = {
    "accounts": "accounts",
    "agents": "agents",
    "conversations": "support_conversations",
    "conversation_events": "conversation_events",
}


@dataclass(frozen=True)
class RawTables:
    """Untyped, uncleaned inputs, exactly as a loader gets them."""

    accounts: DataFrame
    agents: DataFrame
    conversations: DataFrame
    conversation_events: DataFrame

    def of_conversations(self, wanted: Callable[[Column], Column]) -> RawTables:
        """The same tables with only the conversations, and their events, whose id passes a test.

        The test stands right above the scans, so it reaches the Parquet reader.
        """
        return replace(
            self,
            conversations=self.conversations.where(wanted(F.col("id"))),
            conversation_events=self.conversation_events.where(wanted(F.col("conversation_id"))),
        )


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Scan ``<folder>/<table>.<fmt>`` for each raw table; nothing is read until an action."""

    def scan(stem: str) -> DataFrame:
        path = os.path.join(folder, f"{stem}.{fmt}")
        if fmt == "parquet":
            return spark.read.parquet(path)
        if fmt == "csv":
            return spark.read.option("header", True).csv(path)
        if fmt == "json":
            return spark.read.json(path)
        raise ValueError(f"unsupported format {fmt!r}")

    return RawTables(**{name: scan(stem) for name, stem in RAW_TABLE_FILES.items()})
