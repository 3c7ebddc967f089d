"""Track the files that a table has ingested, using a ledger table rather than memory."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from roadpulse.session import materialize
from roadpulse.sources.folders import Load
from roadpulse.sources.published import PublishedTable

_LOAD_SOURCE = "merges"


def iter_new_file_loads(
    file_names: DataFrame,
    table: PublishedTable,
    ledger: PublishedTable,
    files_per_load: int | None = None,
) -> Iterator[tuple[DataFrame, Load]]:
    """Yield the ``file_names`` that ``table`` hasn't ingested, split into loads.

    Each load has about ``files_per_load`` files; if that is unset, all files form one load.

    Each load must be applied to ``table`` before the next is requested. It is recorded in
    ``ledger`` first, and its entries count as committed only once the table includes it, so a job
    can safely stop at any point. A table that doesn't exist yet gets a load even with no files.
    """
    next_load_no = max((load.number + 1 for load in table.loads()), default=0)
    if ledger.exists():
        committed = ledger.read().filter(col("merge_no") < next_load_no)
        if not ledger.read().filter(col("merge_no") == next_load_no).isEmpty():
            committed = ledger.replace(committed)
        file_names = file_names.join(committed, "file_name", "anti")
    elif table.exists():
        raise FileNotFoundError(
            "The table exists, but has no ledger of the files in it."
        )

    new_files = materialize(file_names.distinct())
    n_new_files = new_files.count()
    n_loads = (
        math.ceil(n_new_files / files_per_load)
        if files_per_load
        else min(n_new_files, 1)
    )
    n_loads = n_loads if table.exists() else max(n_loads, 1)
    for bucket in range(n_loads):
        bucket_files = new_files.filter(
            pmod(F.hash("file_name"), lit(n_loads)) == bucket
        )
        ledger.append(bucket_files.withColumn("merge_no", lit(next_load_no + bucket)))
        yield bucket_files, Load(_LOAD_SOURCE, next_load_no + bucket)
