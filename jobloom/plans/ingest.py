"""Incremental ingestion of posting CSV files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobloom.operators import deliveries
from jobloom.operators.balance import repartition_small_scan
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.storage import Folder


class IngestResult(NamedTuple):
    """The stored ``postings`` and the ``quarantine`` of rejected files and records."""

    postings: DataFrame
    quarantine: DataFrame


def ingest_posting_files(files: DataFrame, output: str) -> IngestResult:
    """Append records from new files and quarantine invalid files and records.

    New files are parsed once into a ledger of validated records, whose changes are applied to both
    tables in order. Reruns and failures between writes therefore never create duplicates.
    """
    folder = Folder(files.sparkSession, output)
    ledger = MergedTable(folder / "ledger")
    files = repartition_small_scan(files)
    if ledger.change_count():
        files = files.join(
            ledger.read().select("file_id").distinct(), "file_id", "anti"
        )
    ledger.merge(deliveries.validate_records(files))
    return IngestResult(
        postings=_sync_from_ledger(
            ledger, deliveries.accepted_postings, folder / "postings"
        ),
        quarantine=_sync_from_ledger(
            ledger, deliveries.rejections, folder / "quarantine"
        ),
    )


def _sync_from_ledger(
    ledger: MergedTable, transform: Callable[[DataFrame], DataFrame], folder: Folder
) -> DataFrame:
    """Apply pending ledger changes to the table in ``folder`` and return its rows."""
    table = MergedTable(folder)
    for change_number in range(table.change_count(), ledger.change_count()):
        table.merge(transform(ledger.change(change_number)), change_number)
    return table.read()
