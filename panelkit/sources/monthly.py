"""Requests for monthly responses of a web service, or of anything that stands in for it.

:class:`MonthlyResponses` makes the service a data source with a partition for each month:

    spark.dataSource.register(MonthlyResponses)
    spark.read.format("monthly_responses").options(address="https://.../{month}", first="202011", last="202412").load()
"""

from __future__ import annotations

import logging
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from panelkit.session import reliable_checkpoint

Transport = Callable[[str], str]


def web_transport(address: str, timeout: float = 60) -> Transport:
    """Asks a web service; ``{month}`` in ``address`` stands for the month (``YYYYMM``)."""

    def fetch(month: str) -> str:
        with urllib.request.urlopen(address.format(month=month), timeout=timeout) as response:
            return response.read().decode("utf-8")

    return fetch


def file_transport(pattern: str) -> Transport:
    """Reads files that every worker can see, such as ``/shared/responses/{month}.json``."""

    def fetch(month: str) -> str:
        with open(pattern.format(month=month), encoding="utf-8") as file:
            return file.read()

    return fetch


def month_texts(first: str, last: str) -> list[str]:
    """All months (``YYYYMM``) from ``first`` to ``last``, both included."""
    start, stop = (int(month[:4]) * 12 + int(month[4:]) - 1 for month in (first, last))
    return [f"{month // 12}{month % 12 + 1:02d}" for month in range(start, stop + 1)]


class MonthlyResponses(DataSource):
    """Rows (data_base, fetched_at, corpo), one for each month from ``first`` to ``last``.

    ``address`` is a web address or the path of files that every worker can see, with ``{month}`` in
    it; to ask anything else, override :meth:`transport`.  A month whose request fails has a null
    ``corpo``; with ``on_error`` set to ``raise``, it stops the job.  Every read asks again."""

    @classmethod
    def name(cls) -> str:
        return "monthly_responses"

    def schema(self) -> str:
        return "data_base string, fetched_at timestamp, corpo string"

    def transport(self) -> Transport:
        address = self.options["address"]
        return web_transport(address) if address.startswith(("http://", "https://")) else file_transport(address)

    def reader(self, schema) -> DataSourceReader:
        months = month_texts(self.options["first"], self.options["last"])
        return MonthReader(months, self.transport(), self.options.get("on_error", "skip") == "raise")


class MonthReader(DataSourceReader):
    """Reads each month in a task of its own."""

    def __init__(self, months: list[str], fetch: Transport, strict: bool):
        self.months, self.fetch, self.strict = months, fetch, strict

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(month) for month in self.months]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        try:
            body = self.fetch(partition.value)
        except (OSError, ValueError) as error:
            if self.strict:
                raise
            logging.getLogger(__name__).warning("no response for %s: %s", partition.value, error)
            body = None
        yield partition.value, datetime.now(timezone.utc), body


def request_months(spark: SparkSession, months: Sequence[str], fetch: Transport) -> DataFrame:
    """(data_base, fetched_at, corpo): the raw response for each month, one task per month.

    A month whose request fails has a null ``corpo`` and does not stop the others.  The
    responses are written to the checkpoint folder, so later steps don't ask again.
    """
    asked = spark.createDataFrame([(m,) for m in months], "data_base string")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = []
            for month in batch.column(0).to_pylist():
                try:
                    bodies.append(fetch(month))
                except (OSError, ValueError) as error:
                    logging.getLogger(__name__).warning("no response for %s: %s", month, error)
                    bodies.append(None)
            now = pa.array([datetime.now(timezone.utc)] * len(bodies), pa.timestamp("us", "UTC"))
            yield pa.RecordBatch.from_arrays([batch.column(0), now, pa.array(bodies, pa.string())], ["data_base", "fetched_at", "corpo"])

    landed = asked.repartitionByRange(max(1, len(months)), "data_base").mapInArrow(ask, "data_base string, fetched_at timestamp, corpo string")
    return reliable_checkpoint(landed)
